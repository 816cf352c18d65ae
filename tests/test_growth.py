"""How much the jobs move and hold: rows that many deliveries repeat must not multiply."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import observations, series
from laborstat.operators import narrowed_to
from laborstat.operators.broadcast import MAX_ROWS_KEY
from laborstat.plans import adjustment, reconcile, review, upkeep
from laborstat.streaming import alerts


def shuffles(df, column: str) -> int:
    """Times that rows are dealt out by ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(rf"Exchange hashpartitioning\([^\n]*\b{column}#", plan))


def test_few_series_narrow_the_rows_however_often_they_repeat(spark):
    few = observations(spark, [("A", 2020, f"M{m:02}", m) for m in range(1, 13)])
    rows = observations(spark, [("A", 2020, "M01", 1), ("B", 2020, "M01", 2)])
    spark.conf.set(MAX_ROWS_KEY, "3")
    try:
        assert [r["series_id"] for r in narrowed_to(rows, few).collect()] == ["A"]
    finally:
        spark.conf.unset(MAX_ROWS_KEY)


def test_a_task_gathers_years_instead_of_months_to_judge_changes(spark):
    """One row a year is sorted and collected; odd rows are judged as any others."""
    steady = [("A", year, f"M{month:02}", year + month) for year in range(2000, 2004) for month in range(1, 13)]
    odd = [("A", 2004, "M03", 900), ("A", 2004, "M04", None), ("A", 2004, "m03 ", 900), ("B", 2004, "M03", 5),
           ("C", None, "M01", 1), ("C", None, "M02", 100), ("C", None, "M03", 100), ("C", None, "M04", 100)]
    found = review.suspect_observations(observations(spark, steady + odd))
    assert "month_index" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(map(str, r)) for r in found.collect()) == [
        ("A", "2004", "M03", "900.000", "-1106.000", "1.0000", "0.10000"),
        ("C", "None", "M01", "1.000", "-99.000", "0.0000", "0.10000")]


def test_orphan_series_are_found_without_a_join(spark):
    orphans = reconcile.orphan_observation_series(
        observations(spark, [("A", 2019, "M01", 1), ("a ", 2020, None, 2), ("CES0000000001", 2020, "M01", 3)]),
        series(spark, [("CES0000000001", "Total"), ("CES0000000002", "Without observations")]))
    assert "Join" not in orphans._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in orphans.collect()] == [("A", 2, 2019, 2020)]


def test_merged_spans_lie_with_their_series(spark):
    spans = alerts.delivery_spans(observations(spark, [("A", 2020, "M01", 1)])).localCheckpoint()
    following = F.lead("first").over(Window.partitionBy("series_id").orderBy("span"))
    assert shuffles(alerts.merged_spans(spans).withColumn("following", following), "series_id") == 1


def test_the_trend_adds_up_no_year_anew(spark):
    adjusted = adjustment.seasonal_adjustment(observations(spark, [("CEU0000000001", 2020, "M01", 1)]))
    assert "RangeFrame, -6, 6" not in adjusted._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("at_once", [1, 7, 1000])
def test_phases_do_not_depend_on_how_many_ends_are_fitted_at_once(monkeypatch, at_once):
    x = np.arange(60.0)
    y = np.where(x < 25, 0.01 * x, 0.6 - 0.02 * x) + 0.001 * np.sin(x)
    expected = adjustment.cheapest_phases(x, y)
    assert len(expected) == 2
    monkeypatch.setattr(adjustment, "ENDS_AT_ONCE", at_once)
    assert adjustment.cheapest_phases(x, y) == expected


def test_phases_are_found_without_fitting_every_line(monkeypatch):
    """Of a long series with many phases few lines matter, and of one steady phase only those from its start."""
    fit, lines = adjustment.fitted_lines, []
    monkeypatch.setattr(adjustment, "fitted_lines", lambda sums, starts, ends: lines.append(len(starts) * len(ends)) or fit(sums, starts, ends))
    n = 600
    x = np.arange(float(n))
    turning = np.cumsum(np.where(x // 40 % 2 < 1, 0.02, -0.01)) + 0.002 * np.sin(x * x)
    assert len(adjustment.cheapest_phases(x, turning)) == n // 40
    assert sum(lines) < n * n / 2 / 4
    lines.clear()
    assert len(adjustment.cheapest_phases(x, 0.01 * x + 0.002 * np.sin(x * x))) == 1
    assert sum(lines) <= n


@pytest.mark.parametrize("noise", [0.001, 0.02, 0.1])
def test_phases_equal_a_search_through_all_starts(noise):
    rng = np.random.default_rng(7)
    x = np.cumsum(rng.integers(1, 4, 90)).astype(float)
    y = np.interp(x, [0, 50, 90, 300], [0, 0.6, 0.2, 0.9]) + rng.normal(0, noise, len(x))

    def cost(start, end):
        line = np.polyfit(x[start:end], y[start:end], 1)
        return ((np.polyval(line, x[start:end]) - y[start:end]) ** 2).sum() + adjustment.PHASE_COST

    least, best = adjustment.PHASE_VALUES, {0: 0.0}
    for end in range(least, len(x) + 1):
        best[end] = min(best[start] + cost(start, end) for start in best if start <= end - least)
    phases = adjustment.cheapest_phases(x, y)
    assert [first for first, _, _ in phases] == [0, *[last + 1 for _, last, _ in phases[:-1]]]
    assert phases[-1][1] == len(x) - 1 and min(last - first for first, last, _ in phases) >= least - 1
    assert sum(cost(first, last + 1) for first, last, _ in phases) == pytest.approx(best[len(x)], abs=1e-9)


def test_a_release_is_joined_with_the_years_it_touches_only(spark):
    current = observations(spark, [("A", 2019, "M01", 1), ("A", 2020, "M01", 2)])
    release = spark.createDataFrame([("f", 2, "A", 2020, "M01", None, None)],
                                    "file_name string, line_no bigint, series_id string, year int, period string, "
                                    "value decimal(18,3), footnote_codes string")
    merged = upkeep.apply_release(current, release)
    assert re.search(r"Filter [^\n]*year#\d+ = 2020", merged._jdf.queryExecution().executedPlan().toString())
    assert {r["year"]: r["action"] for r in merged.collect()} == {2019: "kept", 2020: "changed"}
