"""The jobs give the same results when nothing may be broadcast.

On a large catalogue the size checks fail and every join shuffles; adaptive
execution then splits skewed partitions.  These tests force that path on
small tables: the broadcast bound is 0 and Catalyst's own size-based
broadcast is off.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from laborstat.operators.broadcast import MAX_ROWS_KEY
from laborstat.plans import coverage, fields, ratios, reconcile, summaries

JOBS = [
    (summaries, "label_observations"), (summaries, "employment_totals"),
    (summaries, "industry_supersectors"), (summaries, "average_weekly_hours"),
    (summaries, "first_series_years"), (summaries, "employment_title_years"),
    (ratios, "gender_by_industry"), (ratios, "sector_ratio_to_base"), (ratios, "wage_change"),
    (coverage, "annual_average_titles"), (reconcile, "orphan_observation_series"),
    (reconcile, "shared_series_count"), (fields, "parse_series_id"),
]


AGGREGATE_FIRST = {"employment_totals", "average_weekly_hours", "gender_by_industry",
                   "sector_ratio_to_base"}


@pytest.fixture()
def no_broadcast(spark):
    old_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(MAX_ROWS_KEY, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset(MAX_ROWS_KEY)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old_threshold)
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_shuffled_joins_give_the_same_rows(no_broadcast, odd_dir, module, name):
    df = getattr(module, f"run_{name}")(no_broadcast, odd_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    if name != "sector_ratio_to_base":  # its per-year base is broadcast by construction
        assert "BroadcastHashJoin" not in plan and "BroadcastExchange" not in plan
    if name in AGGREGATE_FIRST:
        # without a broadcast the fact is aggregated first, not shuffled to be filtered
        assert "LeftSemi" not in plan
    assert_same_rows(df, odd_dir, getattr(module, f"{name.upper()}_SQL"))
