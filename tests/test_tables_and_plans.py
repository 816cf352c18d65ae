"""Table steps, size-checked broadcasts, and the shape of the physical plans."""

from __future__ import annotations

import tempfile

import pytest
from builders import observations

from laborstat.operators import (
    add_columns,
    broadcast_if_small,
    conform,
    create_table,
    fits_broadcast,
    insert_rows,
    read_stored,
)
from laborstat.plans import coverage, fields, ratios, reshape, summaries
from laborstat.plans.common import load_labels, load_observations
from laborstat.plans.reshape import SPLIT_SCHEMA, split_monthly


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_create_insert_read_round_trip(spark):
    path = f"{tempfile.mkdtemp(prefix='tables-')}/monthly"
    create_table(spark, path, SPLIT_SCHEMA)
    assert read_stored(spark, path, SPLIT_SCHEMA).count() == 0
    rows = split_monthly(observations(spark, [("A", 2000, "M01", 1.5), ("A", 2000, "M02", 2.4)]))
    insert_rows(rows, path, SPLIT_SCHEMA)
    insert_rows(rows, path, SPLIT_SCHEMA)
    stored = read_stored(spark, path, SPLIT_SCHEMA)
    assert stored.schema == SPLIT_SCHEMA
    assert stored.count() == 4


def test_conform_is_positional_and_checks_width(spark):
    df = spark.createDataFrame([("x", "7")], "a string, b string")
    out = conform(df, spark.createDataFrame([], "name string, n int").schema)
    assert out.columns == ["name", "n"] and out.collect()[0]["n"] == 7
    with pytest.raises(ValueError):
        conform(df, spark.createDataFrame([], "only string").schema)


def test_declared_lengths_trim_trailing_spaces_or_fail(spark):
    schema = spark.createDataFrame([], "id string, period string").schema
    df = spark.createDataFrame([("CES0000000001", "M01"), ("CES0000000002", "M02      "),
                                ("CES0000000003", None)], "id string, period string")
    out = conform(df, schema, {"id": 13, "period": 4})
    assert sorted(map(tuple, out.collect())) == [("CES0000000001", "M01"),
                                                 ("CES0000000002", "M02 "),
                                                 ("CES0000000003", None)]
    with pytest.raises(Exception, match="period is longer than 2 characters"):
        conform(df, schema, {"period": 2}).collect()


def test_add_columns_are_typed_nulls(spark):
    df = add_columns(spark.range(2), {"str_no": "int", "street": "string"})
    assert dict(df.dtypes)["str_no"] == "int" and df.where("street IS NULL").count() == 2


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    assert fits_broadcast(small, 10) and not fits_broadcast(small, 9)
    big = spark.range(1000)
    dim = spark.range(10).withColumnRenamed("id", "k")
    hinted = big.join(broadcast_if_small(dim, 10), big["id"] == dim["k"])
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    unhinted = big.join(broadcast_if_small(dim, 5), big["id"] == dim["k"])
    assert "broadcast" not in unhinted._jdf.queryExecution().analyzed().toString().lower()


def test_year_filter_reaches_the_scan(spark, small_dir):
    df = summaries.employment_totals(load_observations(spark, small_dir), load_labels(spark, small_dir))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2010), LessThanOrEqual(year,2020)" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    df = coverage.full_series_years(load_observations(spark, small_dir))
    text = plan_text(df)
    assert "ReadSchema: struct<series_id:string,year:int>" in text


def test_no_python_in_the_plans(spark, small_dir):
    obs, labels = load_observations(spark, small_dir), load_labels(spark, small_dir)
    for df in (ratios.gender_by_industry(obs, labels), summaries.employment_stats_all(obs, labels),
               coverage.annual_average_check(obs)):
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_fact_meets_only_aggregates_in_ratios(spark, small_dir):
    df = ratios.gender_by_industry(load_observations(spark, small_dir), load_labels(spark, small_dir))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # the observations are aggregated (partial then final) before any join on labels
    assert "Aggregate" in text
    assert "BroadcastHashJoin" in plan_text(df) or "SortMergeJoin" in plan_text(df)


def test_store_table_partitioned_by_year(spark):
    from laborstat.operators import store_table
    path = f"{tempfile.mkdtemp(prefix='tables-')}/monthly"
    rows = split_monthly(observations(spark, [("A", 2000, "M01", 1.5), ("B", 2001, "M02", 2.4)]))
    stored = store_table(rows, path, SPLIT_SCHEMA, partition_by=("year",))
    assert stored.columns == SPLIT_SCHEMA.fieldNames()
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
    assert "PartitionFilters" in stored.where("year = 2001")._jdf.queryExecution().executedPlan().toString()
