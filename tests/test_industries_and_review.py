"""Industry jobs, value review and table upkeep on small made-up tables with known results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import pytest

from builders import T0, lookups, observations, series
from laborstat.plans.industries import (
    employment_downturns,
    employment_report,
    industry_month_panel,
    industry_parents,
    industry_rollup_check,
    seasonal_factors,
)
from laborstat.plans.review import extract_value_check, series_forecast, suspect_observations
from laborstat.plans.upkeep import apply_release, known_series, repair_catalogue

LATER = T0 + dt.timedelta(days=30)
TOTAL, BUSINESS = "CES0000000001", "CES6000000001"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def monthly(sid, first_year, values):
    """One row per value, month after month from January; None leaves the month out."""
    return [(sid, first_year + i // 12, f"M{i % 12 + 1:02d}", v)
            for i, v in enumerate(values) if v is not None]


def test_employment_report_compares_calendar_months(spark):
    obs = observations(spark, [
        (TOTAL, 2020, "M01", 1000), (BUSINESS, 2020, "M01", 200),
        (BUSINESS, 2020, "M12", 205), (BUSINESS, 2021, "M01", 999),
        (BUSINESS, 2021, "m01 ", 210, None, LATER), (BUSINESS, 2021, "M13", 1),
        ("CES6000000101", 2021, "M01", 7), ("CEU6000000001", 2021, "M01", 7)])
    got = rows(employment_report(obs, lookups(spark)[1]), "supersector_code", "year", "month")
    name = "Professional and business services"
    assert got == [
        (2020, 1, 0, "Total nonfarm", D(1000), None, None, None, None),
        (2020, 1, 60, name, D(200), None, None, None, None),
        (2020, 12, 60, name, D(205), None, None, None, None),
        # The headline series has no value in this month, only twelve months earlier.
        (2021, 1, 60, name, D(210), D(5), D(10), 0.05, 0.01)]


def test_downturns_run_from_peak_to_recovery(spark):
    obs = observations(spark, monthly(TOTAL, 2020, [10, 10, 8, None, 7, 7, 10, 12, 11])
                       + monthly(BUSINESS, 2020, [1, 2, 3]))
    assert rows(employment_downturns(obs)) == [
        (TOTAL, 202002, D(10), 202005, D(7), 202007, 0.3),
        (TOTAL, 202008, D(12), 202009, D(11), None, 1 / 12)]
    zero = observations(spark, monthly(TOTAL, 2020, [0, -1]))
    assert rows(employment_downturns(zero))[0][-1] is None


def test_panel_sets_figures_side_by_side(spark):
    obs = observations(spark, [
        ("CEU6000000001", 2020, "M01", 2), ("CEU6000000002", 2020, "M01", 40),
        ("CEU6000000003", 2020, "M01", 10), ("CEU6000000003", 2020, "M01", 20, None, LATER),
        ("CES6000000010", 2020, "M01", 5), ("CES1234567811", 2020, "M02", 9),
        ("CES6000000099", 2020, "M03", 5), ("CES6000000001", 2020, "M04", None)])
    name = "Professional and business services"
    assert rows(industry_month_panel(obs, lookups(spark)[0]), "industry_code", "seasonal") == [
        (12345678, None, "S", 2020, 2, None, None, None, None, D(9), None),
        (60000000, name, "S", 2020, 1, None, D(5), None, None, None, None),
        (60000000, name, "U", 2020, 1, D(2), None, D(40), D(20), None, 1600.0)]


OUTLINE = [(0, 0), (10000000, 1), (10100000, 3), (10200000, 2), (10210000, 3), (20000000, 1)]


def outline(spark):
    return spark.createDataFrame(
        [(code, f"industry {code}", level, i) for i, (code, level) in enumerate(OUTLINE)],
        "industry_code bigint, industry_name string, display_level int, sort_sequence bigint")


@pytest.mark.parametrize("range_lines", [1, 2, 4, 10_000])
def test_parent_is_the_nearest_line_indented_less(spark, range_lines):
    got = {r["industry_code"]: r["parent_code"]
           for r in industry_parents(outline(spark), range_lines).collect()}
    assert got == {0: None, 10000000: 0, 10100000: 10000000, 10200000: 10000000,
                   10210000: 10200000, 20000000: 0}
    assert industry_parents(outline(spark).limit(0)).count() == 0


def test_rollup_sums_direct_children_only(spark):
    obs = observations(spark, [(f"CES{code:08d}01", 2020, "M01", value) for code, value in
                               [(0, 100), (10000000, 60), (10100000, 25), (10210000, 5)]])
    assert rows(industry_rollup_check(obs, outline(spark))) == [
        (0, "industry 0", 2020, 1, D(100), 2, 1, D(60), D(40)),
        (10000000, "industry 10000000", 2020, 1, D(60), 2, 1, D(25), D(35))]


def test_seasonal_factors_need_both_series(spark):
    obs = observations(spark, [
        ("CES6000000001", 2020, "M01", 100), ("CEU6000000001", 2020, "M01", 90),
        ("CES6000000001", 2021, "M01", 100), ("CEU6000000001", 2021, "M01", 110),
        ("CES6000000001", 2020, "M02", 0), ("CEU6000000001", 2020, "M02", 5),
        ("CEU6000000001", 2020, "M03", 5), ("CEU7000000001", 2020, "M01", 5)])
    assert rows(seasonal_factors(obs)) == [(60000000, 1, 1, 2, 1.0, 0.9, 1.1)]


def test_suspect_change_lies_beyond_five_spreads(spark):
    # Yearly changes of 1.0 but for one of 1.5 (five times the smallest spread) and one of 1.6.
    values = [10.0] * 12 + [11.0] * 10 + [11.5, 11.6]
    assert rows(suspect_observations(observations(spark, monthly(TOTAL, 2020, values)))) == [
        (TOTAL, 2021, "M12", D("11.6"), D("1.6"), D(1), D("0.1"))]


def test_forecast_follows_season_and_trend(spark):
    values = [100 + i + 10 * (i % 12 == 6) for i in range(72)]
    obs = observations(spark, monthly(TOTAL, 2010, values) + monthly(BUSINESS, 2010, values[:59]))
    got = series_forecast(obs).orderBy("year", "month").collect()
    assert [(r.year, r.month, r.is_test) for r in got] == [
        (y, m, y == 2015) for y in (2015, 2016) for m in range(1, 13)]
    for i, r in enumerate(got, start=60):
        assert math.isclose(r.forecast, 100 + i + 10 * (i % 12 == 6), rel_tol=1e-9)
        assert r.actual == (D(values[i]) if i < 72 else None)


def test_test_forecasts_do_not_see_the_test_months(spark):
    values = [50 + (i * 7) % 11 for i in range(72)]
    changed = values[:60] + [v * 1000 for v in values[60:]]
    a, b = ([(r.month, r.forecast) for r in series_forecast(
        observations(spark, monthly(TOTAL, 2010, v))).where("is_test").orderBy("month").collect()]
        for v in (values, changed))
    assert a == b


def test_forecast_of_a_month_never_seen(spark):
    values = [None if i % 12 == 3 else 5 for i in range(84)]
    got = series_forecast(observations(spark, monthly(TOTAL, 2010, values))).collect()
    assert len(got) == 24 and all(math.isclose(r.forecast, 5) for r in got)


def test_extract_statuses(spark):
    obs = observations(spark, [
        (TOTAL, 2020, "M01", 1), (TOTAL, 2020, "M01", 2, None, LATER), (TOTAL, 2020, "M02", None),
        (TOTAL, 2020, "M03", 3), (TOTAL, 2021, "M01", 4), (BUSINESS, 2020, "M01", 5)])
    held = [(TOTAL, 2020, "M01", 1), (TOTAL.lower() + " ", 2020, "m01", 2), (TOTAL, 2020, "M01", 9),
            (TOTAL, 2020, "M02", None), (TOTAL, 2020, "M04", None)]
    expected = {
        ("M01", D(1), D(2), "outdated"), ("M01", D(2), D(2), "current"),
        ("M01", D(9), D(2), "different"), ("M02", None, None, "current"),
        ("M03", None, D(3), "missing"), ("M04", None, None, "unknown")}
    for extract in (held, held * 2):
        got = rows(extract_value_check(observations(spark, extract), obs))
        assert len(got) == 6 and {r[2:] for r in got} == expected


def test_catalogue_is_completed_from_ids(spark):
    ind, sup, dts, sea = lookups(spark)
    obs = observations(spark, [(BUSINESS, 2020, "M03", 1), (BUSINESS + " ", 2019, "M12", None),
                               (BUSINESS, 2018, "M13", 1), ("CES9999999901", 2020, None, 1),
                               ("other", 2020, "M01", 1)])
    known = known_series(series(spark, [(TOTAL, "b"), (TOTAL, "a"), ("CEU6000000001", None)]), obs)
    got = {r["series_id"]: tuple(r)[1:] for r in
           repair_catalogue(known, ind, sup, dts, sea).collect()}
    business = "Professional and business services"
    employees = "ALL EMPLOYEES, THOUSANDS"
    assert got == {
        TOTAL: ("a", "S", "Seasonally Adjusted", 0, "Total nonfarm", 0, "Total nonfarm", 1,
                employees, True, None, None),
        BUSINESS: (f"{employees}, {business}, Seasonally Adjusted", "S", "Seasonally Adjusted", 60,
                   business, 60000000, business, 1, employees, False, 201912, 202003),
        "CEU6000000001": (f"{employees}, {business}, Not Seasonally Adjusted", "U",
                          "Not Seasonally Adjusted", 60, business, 60000000, business, 1,
                          employees, True, None, None),
        "CES9999999901": (None, "S", "Seasonally Adjusted", 99, None, 99999999, None, 1, employees,
                          False, None, None)}
