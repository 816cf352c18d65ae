"""The jobs read a fact stored as a folder partitioned by year, and prune it."""

from __future__ import annotations

import tempfile

import pytest

from laborstat.plans import coverage, ratios, summaries
from laborstat.sources import TABLES, read_table, table_path

JOBS = [(summaries, "employment_totals"), (ratios, "sector_ratio_to_base"),
        (ratios, "wage_change"), (coverage, "observation_counts")]


@pytest.fixture(scope="module")
def partitioned_dir(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="layout-")
    for name in TABLES:
        df = read_table(spark, small_dir, name)
        writer = df.write.partitionBy("year") if name == "observations" else df.write
        writer.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_same_rows_from_a_partitioned_fact(spark, small_dir, partitioned_dir, module, name):
    job = getattr(module, f"run_{name}")
    expected = sorted(map(tuple, job(spark, small_dir).collect()), key=repr)
    assert sorted(map(tuple, job(spark, partitioned_dir).collect()), key=repr) == expected


def test_year_range_prunes_partitions(spark, partitioned_dir):
    df = summaries.run_employment_totals(spark, partitioned_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
