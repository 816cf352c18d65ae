"""Hand-computed cases: rounding, NULLs, empty groups and the join shapes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import lookups, observations, series

from laborstat.operators import labeled_series
from laborstat.plans import coverage, ratios, reconcile, reshape, summaries


def labels_for(spark, series_rows, industries=None):
    ind, sup, dts, sea = lookups(spark, industries)
    return labeled_series(series(spark, series_rows), ind, sup, dts, sea)


def year_rows(sid, year, months, annual=False):
    rows = [(sid, year, f"M{m:02d}", 1) for m in months]
    return rows + ([(sid, year, "M13", 1)] if annual else [])


def test_full_and_short_years(spark):
    rows = (year_rows("A", 2000, range(1, 13), annual=True)
            + year_rows("B", 2000, range(1, 13))
            + year_rows("C", 2000, range(1, 12), annual=True)
            + year_rows("D", 2000, range(1, 12)))
    obs = observations(spark, rows)
    assert coverage.full_series_years(obs).collect()[0]["n"] == 1
    assert coverage.short_series_years(obs).collect()[0]["n"] == 1


def test_counts_on_empty_input_give_zero(spark):
    obs = observations(spark, [("A", 2000, "M01", 1)]).limit(0)
    assert coverage.full_series_years(obs).collect()[0]["n"] == 0


def test_counts_normalise_ids_and_sum_to_rows(spark):
    obs = observations(spark, [("ces1 ", 2000, "M01", 1), ("CES1", 2000, "m02", 2),
                               ("CES1", None, None, None)])
    rows = {(r["year"], r["series_id"]): r["observations"]
            for r in coverage.observation_counts(obs).collect()}
    assert rows == {(2000, "CES1"): 2, (None, "CES1"): 1}


def test_annual_rows_keep_unknown_series(spark):
    obs = observations(spark, [("CEU9999999901", 2019, "m13", 5), ("CEU6000000001", 2019, "M13", 6)])
    ser = series(spark, [("CEU6000000001", "All employees, thousands, pbs, not seasonally adjusted")])
    per = spark.createDataFrame([("M13", "AN AV", "Annual Average")],
                                "period string, month_abbr string, month string")
    got = {r["series_id"]: r["series_title"]
           for r in coverage.annual_average_titles(obs, ser, per).collect()}
    assert got == {"CEU9999999901": None,
                   "CEU6000000001": "All employees, thousands, pbs, not seasonally adjusted"}


def test_split_rounds_half_away_and_drops_null_periods(spark):
    obs = observations(spark, [("A", 2000, "M01", 34.4), ("A", 2000, "M02", 34.5),
                               ("A", 2000, "M03", -2.5), ("A", 2000, None, 1),
                               ("A", 2000, " m13", 7.5)])
    monthly = sorted(r["value"] for r in reshape.split_monthly(obs).collect())
    assert monthly == [Decimal(-3), Decimal(34), Decimal(35)]
    annual = reshape.split_annual(obs).collect()
    assert [(r["period"], r["value"]) for r in annual] == [("M13", Decimal(8))]


def test_month_end_dates(spark):
    obs = observations(spark, [("A", 2000, "M02", 1), ("A", 1900, "M02", 1),
                               ("A", 2020, "M13", 1), ("A", None, "M01", 1), ("A", 2020, "M14", 1)])
    got = [r["series_date"] for r in reshape.with_month_end(obs).collect()]
    assert got == [dt.date(2000, 2, 29), dt.date(1900, 2, 28), None, None, None]


def test_totals_truncate_toward_zero(spark):
    sid = "CES6000010001"
    labels = labels_for(spark, [(sid, "All employees, thousands, business support, seasonally adjusted")])
    obs = observations(spark, [(sid, 2012, "M01", 10.6), (sid, 2012, "M02", 10.3),
                               (sid, 2009, "M01", 100)])
    assert summaries.employment_totals(obs, labels).collect()[0]["sum_value"] == 20


def test_weekly_hours_exclude_annual_rows(spark):
    sid = "CEU6000010002"
    labels = labels_for(spark, [(sid, "Average weekly hours, business support, not seasonally adjusted")])
    obs = observations(spark, [(sid, 2015, "M01", 30), (sid, 2015, "M02", 40),
                               (sid, 2015, "M13", 99), (sid, 2015, None, 99)])
    assert summaries.average_weekly_hours(obs, labels).collect()[0]["avg_value"] == Decimal("35.00")


def test_rounded_mean_is_exact_at_a_tie(spark):
    sid = "CEU6000010002"
    labels = labels_for(spark, [(sid, "Average weekly hours, business support, not seasonally adjusted")])
    # twenty values summing to 1234.1: the mean is 61.705 exactly
    values = [61.7] * 19 + [61.8]
    obs = observations(spark, [(sid, 2015, f"M{(i % 12) + 1:02d}", v) for i, v in enumerate(values)])
    assert summaries.average_weekly_hours(obs, labels).collect()[0]["avg_value"] == Decimal("61.71")


def pbs_labels(spark):
    return labels_for(spark, [
        ("CES6000000001", "All employees, thousands, professional and business services, seasonally adjusted"),
        ("CES6000000010", "Women employees, thousands, professional and business services, seasonally adjusted"),
    ])


def test_stats_mean_variance_deviation(spark):
    sid = "CES6000000001"
    obs = observations(spark, [(sid, 2012, "M01", 1), (sid, 2012, "M02", 2), (sid, 2012, "M03", 3),
                               (sid, 2012, "M13", 4)])
    row = summaries.employment_stats_all(obs, pbs_labels(spark)).collect()[0]
    assert (row["avg_employment"], row["variance_employment"], row["sd_employment"]) == \
        (Decimal("2.50"), Decimal("1.67"), Decimal("1.29"))


def test_stats_of_one_value(spark):
    obs = observations(spark, [("CES6000000010", 2012, "M01", 5)])
    row = summaries.employment_stats_women(obs, pbs_labels(spark)).collect()[0]
    assert (row["avg_employment"], row["variance_employment"], row["sd_employment"]) == \
        (Decimal("5.00"), None, None)


def test_women_share_full_join_sides(spark):
    labels = pbs_labels(spark)
    only_total = observations(spark, [("CES6000000001", 2012, "M01", 10)])
    assert [tuple(r) for r in ratios.women_share(only_total, labels).collect()] == \
        [("Professional and business services", None)]
    only_women = observations(spark, [("CES6000000010", 2012, "M01", 10)])
    assert [tuple(r) for r in ratios.women_share(only_women, labels).collect()] == [(None, None)]
    both = observations(spark, [("CES6000000001", 2012, "M01", 8), ("CES6000000010", 2012, "M01", 1)])
    assert ratios.women_share(both, labels).collect()[0]["women"] == Decimal("0.13")


def test_gender_percentages_round_means_first(spark):
    obs = observations(spark, [("CES6000000010", 2012, "M01", 1.004),
                               ("CES6000000001", 2012, "M01", 2.000)])
    row = ratios.gender_percentages(obs, pbs_labels(spark)).collect()[0]
    assert (row["perc_empl_women"], row["perc_empl_men"]) == (Decimal("50.00"), Decimal("50.00"))


def test_series_overlap_counts_pairs(spark):
    ext = observations(spark, [("A", 2020, "M01", 1), ("A", 2020, "M02", 1), ("B", 2020, "M01", 1)])
    obs = observations(spark, [("A", 2020, "M01", 1), ("A ", 2020, "M02", 1), ("a", 2020, "M03", 1),
                               ("C", 2020, "M01", 1), ("D", 2020, "M01", 1)])
    row = reconcile.series_overlap(obs, ext).collect()[0]
    assert (row["in_all"], row["in_extract"], row["matched_pairs"]) == (3, 2, 6)
    row = reconcile.series_overlap_exclusive(obs, ext).collect()[0]
    assert (row["in_both"], row["only_all"], row["only_extract"]) == (1, 2, 1)
    # the pairs figure equals the count of a naive join
    naive = ext.selectExpr("upper(trim(series_id)) AS id").join(
        obs.selectExpr("upper(trim(series_id)) AS id"), "id").count()
    assert naive == 6


def test_data_type_reconciliation_classes(spark):
    dts = spark.createDataFrame([(0, "zero"), (1, "one"), (99, "unused")],
                                "data_type_code bigint, data_type_text string")
    ser = spark.createDataFrame([(1,), (1,), (98,)], "data_type_code bigint")
    got = {r["comparison"]: r["n"] for r in reconcile.data_type_reconciliation(dts, ser).collect()}
    assert got == {"Match": 2, "In_Data_Type_Not_in_Series": 1, "In_Series_Not_in_Data_Type": 2}


def test_sector_ratio_to_base(spark):
    ser = series(spark, [("CES0000000001", "All employees, thousands, total nonfarm, seasonally adjusted"),
                         ("CES6000000001", "All employees, thousands, pbs, seasonally adjusted"),
                         ("CES6000010001", "All employees, thousands, support, seasonally adjusted")])
    _, sup, _, _ = lookups(spark)
    obs = observations(spark, [("CES0000000001", 2016, "M01", 150), ("CES0000000001", 2016, "M01", 250),
                               ("CES6000000001", 2016, "M01", 50), ("CES6000010001", 2016, "M01", 7),
                               ("CES6000000001", 2014, "M01", 50)])
    got = {r["supersector_name"]: (r["avg_total_empl"], r["ratio"])
           for r in ratios.sector_ratio_to_base(obs, ser, sup).collect()}
    assert got == {"Total nonfarm": (200.0, 1.0),
                   "Professional and business services": (50.0, 0.25)}


def test_gender_by_industry_pairs_every_year(spark):
    labels = labels_for(spark, [
        ("CES6000000001", "All employees, thousands, pbs, seasonally adjusted"),
        ("CES6000000010", "Women employees, thousands, pbs, seasonally adjusted")])
    obs = observations(spark, [("CES6000000001", 2015, "M01", 100), ("CES6000000001", 2016, "M01", 200),
                               ("CES6000000010", 2015, "M01", 40), ("CES6000000010", 2016, "M01", 90)])
    got = sorted((r["year"], r["empl_women"]) for r in ratios.gender_by_industry(obs, labels).collect())
    assert got == [(2015, 0.4), (2015, 0.9), (2016, 0.2), (2016, 0.45)]
    for r in ratios.gender_by_industry(obs, labels).collect():
        assert abs(r["empl_women"] + r["empl_men"] - 1) < 1e-12
    aligned = sorted((r["year"], r["empl_women"])
                     for r in ratios.gender_by_industry_aligned(obs, labels).collect())
    assert aligned == [(2015, 0.4), (2016, 0.45)]


def test_wage_change(spark):
    rows = [("CEU6000010011", 2015, "M01", 800), ("CEU6000010011", 2020, "M01", 1000),
            ("CEU6000010011", 2020, "M13", 5000),
            ("CEU6000020011", 2015, "M01", 800),
            ("CEU6000030011", 2015, "M01", 0), ("CEU6000030011", 2020, "M01", 10)]
    labels = labels_for(spark, [(sid, "Average weekly earnings, business support, not seasonally adjusted")
                                for sid in ("CEU6000010011", "CEU6000020011", "CEU6000030011")],
                        industries=[(60000100, "Business support"), (60000200, "Business support 2"),
                                    (60000300, "Business support 3")])
    got = {r["series_id"]: r["perc_change"]
           for r in ratios.wage_change(observations(spark, rows), labels).collect()}
    assert got == {"CEU6000010011": 0.25, "CEU6000030011": None}


def test_year_over_year_change_needs_the_previous_year(spark):
    obs = observations(spark, [("A", 2000, "M01", 10), ("A", 2001, "M01", 15), ("A", 2003, "M01", 30),
                               ("B", 2000, "M01", 0), ("B", 2001, "M01", 5)])
    got = {(r["series_id"], r["year"]): (r["change"], r["pct_change"])
           for r in coverage.year_over_year_change(obs).collect()}
    assert got == {("A", 2001): (5.0, 0.5), ("B", 2001): (5.0, None)}


def test_annual_average_check(spark):
    rows = [("U", 2020, f"M{m:02d}", m) for m in range(1, 13)] + [("U", 2020, "M13", 7),
                                                                  ("V", 2020, "M01", 1),
                                                                  ("V", 2020, "m13", 1)]
    got = {r["series_id"]: (r["stored"], r["months"], r["computed"], r["diff"])
           for r in coverage.annual_average_check(observations(spark, rows)).collect()}
    assert got == {"U": (7.0, 12, 6.5, 0.5), "V": (1.0, 1, None, None)}


def test_series_gaps_across_a_year_end(spark):
    obs = observations(spark, [("A", 2019, "M11", 1), ("A", 2019, "M11", 2), ("A", 2020, "m02", 1),
                               ("A", 2020, "M13", 1), ("A", 2020, None, 1),
                               ("B", 2021, "M05", 1)])
    got = {r["series_id"]: (r["first_month"], r["last_month"], r["months_present"], r["months_missing"])
           for r in coverage.series_gaps(obs).collect()}
    # Nov 2019 to Feb 2020 spans four months, of which December and January are missing
    assert got == {"A": (201911, 202002, 2, 2), "B": (202105, 202105, 1, 0)}


def test_split_keeps_a_chosen_scale(spark):
    obs = observations(spark, [("A", 2000, "M01", 34.456), ("A", 2000, "M13", -2.345)])
    assert reshape.split_monthly(obs, scale=2).collect()[0]["value"] == Decimal("34.46")
    assert reshape.split_annual(obs, scale=2).collect()[0]["value"] == Decimal("-2.35")


def test_title_years_with_totals(spark):
    sid = "CES6000010001"
    labels = labels_for(spark, [(sid, "All employees, thousands, business support, seasonally adjusted")])
    obs = observations(spark, [(sid, 2012, "M01", 10.6), (sid, 2012, "M13", 10.3), (sid, 2013, "M01", 1),
                               (sid, 2009, "M01", 100)])
    plain = [tuple(r) for r in summaries.employment_title_years(obs, labels).collect()]
    title = "All employees, thousands, business support, seasonally adjusted"
    assert plain == [(title, 2012), (title, 2013)]
    totals = [tuple(r) for r in summaries.employment_title_years(obs, labels, with_total=True).collect()]
    assert totals == [(title, 2012, Decimal("20.900")), (title, 2013, Decimal("1.000"))]


def test_long_text_is_stored_whole(spark):
    from laborstat.operators import store_table
    from laborstat.plans.reshape import SPLIT_SCHEMA, split_monthly
    from laborstat.session import work_path
    rows = [("A", 2000, "M01", 1, "f" * 101), ("A", 2000, "M01 and a note", 2, "g  ")]
    stored = store_table(split_monthly(observations(spark, rows)), work_path(spark, "monthly"), SPLIT_SCHEMA)
    assert sorted((r["period"], r["footnote_codes"]) for r in stored.collect()) == [
        ("M01", "f" * 101), ("M01 AND A NOTE", "g  ")]


def test_blank_street_or_city_gives_no_fields(spark):
    from laborstat.plans.fields import parse_address, unparsed_addresses
    rows = [(1, "12 Main Street, , CA 90001"), (2, "12  , Town, CA 90001"), (3, "12 Main Street, Town, CA 90001")]
    parsed = parse_address(spark.createDataFrame(rows, "address_id long, addr string"))
    got = {r["address_id"]: tuple(r)[2:] for r in parsed.collect()}
    assert got == {1: (None,) * 5, 2: (None,) * 5, 3: (12, "Main Street", "Town", "CA", "90001")}
    assert sorted(r["address_id"] for r in unparsed_addresses(parsed).collect()) == [1, 2]


def test_no_delivered_lines_give_no_rows(spark):
    from laborstat.plans.loading import store_flat_files
    from laborstat.session import work_path
    lines = spark.createDataFrame([], "file_name string, line_no long, line string")
    assert store_flat_files(lines, work_path(spark, "lines")).collect() == []
