"""Value history, adjustment, breadth and published files on made-up tables with known results."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest

from builders import T0, observations
from laborstat.plans.adjustment import (
    annual_benchmarking,
    cheapest_phases,
    seasonal_adjustment,
    smoothest_ratios,
    structural_breaks,
)
from laborstat.plans.breadth import diffusion_index, earnings_mix_effect

ADJUSTED, UNADJUSTED = "CES6000000001", "CEU6000000001"


def at(day: float) -> dt.datetime:
    return T0 + dt.timedelta(days=day)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def monthly(sid, first_year, values):
    """One row per value, month after month from January; None leaves the month out."""
    return [(sid, first_year + i // 12, f"M{i % 12 + 1:02d}", v)
            for i, v in enumerate(values) if v is not None]


def test_adjustment_recovers_a_planted_season(spark):
    season = [0.9, 1.1, 1.0, 1.05, 0.95, 1.0, 1.2, 0.8, 1.0, 1.0, 0.97, 1.03]
    obs = observations(spark, monthly(UNADJUSTED, 2010, [100 * s for s in season] * 6)
                       + monthly(ADJUSTED, 2010, [100]) + monthly("CEU6000000002", 2010, [5] * 12))
    got = seasonal_adjustment(obs).orderBy("series_id", "year", "month").collect()
    assert [r.published for r in got][:2] == [D(100), None]
    whole = [r for r in got if r.series_id == UNADJUSTED]
    assert len(whole) == 72 and all(math.isclose(r.adjusted, 100) for r in whole)
    assert all(math.isclose(r.factor, season[r.month - 1]) for r in whole)
    assert [(r.factor, r.adjusted) for r in got if r.series_id != UNADJUSTED] == [(None, None)] * 12


def test_ratios_equal_the_dense_solution():
    rng = np.random.default_rng(1)
    years = np.repeat(np.arange(2000, 2006), 12)[5:]  # the first year is incomplete
    values = rng.uniform(50, 150, len(years))
    averages = {2001: 110.0, 2002: 95.0, 2004: 130.0}
    n, steps = len(years), np.diff(np.eye(len(years)), axis=0)
    bound = np.array([np.where(years == year, values, 0) for year in averages])
    system = np.block([[steps.T @ steps, bound.T], [bound, np.zeros((3, 3))]])
    expected = np.linalg.solve(system, np.concatenate([np.zeros(n), 12 * np.array(list(averages.values()))]))[:n]
    assert np.allclose(smoothest_ratios(values, years, averages), expected)


def test_benchmarked_years_have_the_published_average(spark):
    first = [100 + i for i in range(30)]
    obs = observations(spark, monthly(ADJUSTED, 2020, [*first, None, 0]) + monthly("CES6000000002", 2020, [1] * 12) + [
        (UNADJUSTED, 2020, "M13", 111), (UNADJUSTED, 2021, "m13", 120), (UNADJUSTED, 2022, "M13", 1)])
    got = annual_benchmarking(obs).orderBy("year", "month").collect()
    assert [(r.series_id, r.original) for r in got] == [(ADJUSTED, D(v)) for v in first]
    for year, average in ((2020, 111), (2021, 120)):
        assert math.isclose(sum(r.benchmarked for r in got if r.year == year) / 12, average)
    assert len({round(r.ratio, 9) for r in got[23:]}) == 1  # nothing pulls at the months behind the last bound year


def test_phases_equal_exhaustive_search():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        n, least = 11, 3
        x = np.cumsum(rng.integers(1, 3, n)).astype(float)
        y = np.where(np.arange(n) < rng.integers(2, 9), 0.1, -0.2) * x + rng.normal(0, 0.05, n)

        def cost(cuts):
            total = 0.02 * (len(cuts) - 1)
            for a, b in zip(cuts, cuts[1:]):
                line = np.polyfit(x[a:b], y[a:b], 1)
                total += ((np.polyval(line, x[a:b]) - y[a:b]) ** 2).sum()
            return total

        divisions = [[0, *inner, n] for k in range(n // least) for inner in combinations(range(1, n), k)]
        allowed = [cuts for cuts in divisions if min(np.diff(cuts)) >= least]
        got = cheapest_phases(x, y, least=least)
        assert math.isclose(cost([0, *[last + 1 for _, last, _ in got]]), min(map(cost, allowed)), abs_tol=1e-9)


def test_breaks_tell_phases_of_steady_growth(spark):
    values = [round(1000 * 1.01 ** i, 3) for i in range(24)] + [round(1000 * 1.01 ** 23 * 0.98 ** i, 3) for i in range(1, 25)]
    got = structural_breaks(observations(spark, monthly(ADJUSTED, 2020, values) + monthly("CES6000000002", 2020, [1] * 11)))
    first, second = got.orderBy("first_month").collect()
    assert (first.first_month, first.last_month, first.months) in [(202001, 202112, 24), (202001, 202111, 23)]
    assert second.last_month == 202312 and first.months + second.months == 48
    assert math.isclose(first.growth, 1.01 ** 12 - 1, rel_tol=1e-4)
    assert math.isclose(second.growth, 0.98 ** 12 - 1, rel_tol=1e-4)


@pytest.fixture(scope="module")
def listed(spark):
    """An outline: one industry over three at the bottom."""
    return spark.createDataFrame(
        [(code, f"industry {code}", level, code) for code, level in [(0, 0), (10, 1), (20, 1), (30, 1)]],
        "industry_code bigint, industry_name string, display_level int, sort_sequence bigint")


def test_diffusion_counts_lowest_industries_only(spark, listed):
    obs = observations(spark, monthly("CES0000000001", 2020, [1, 2]) + monthly("CES0000001001", 2020, [5, 5, None, 9])
                       + monthly("CES0000002001", 2020, [5, 6]) + monthly("CES0000003001", 2020, [5, None]))
    assert rows(diffusion_index(obs, listed)) == [(2020, 2, 1, 2, 1, 1, 0, 75.0), (2020, 4, 3, 1, 1, 0, 0, 100.0)]


def test_mix_and_pay_effects_sum_to_the_change(spark, listed):
    def year(y, jobs, pay):
        return [(f"CES000000{code}{kind}", y, "M01", v) for code, j, p in zip((10, 20), jobs, pay)
                for kind, v in (("01", j), ("11", p))]
    got = earnings_mix_effect(observations(spark, year(2020, (1, 1), (10, 30)) + year(2021, (3, 1), (10, 30))
                                           + [("CES0000003001", 2021, "M01", 7)]), listed)
    assert rows(got) == [(2021, 1, 2, 15.0, 20.0, 0.0, -5.0)]
