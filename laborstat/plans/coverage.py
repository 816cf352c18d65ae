"""Coverage audits of the observations: counts per series-year, annual rows, yearly means.

Every audit groups by normalised id and year.  The groups are counted with a
partial aggregate before the shuffle, so the headline series, which is
re-published in every release, adds one partial row per task rather than
its millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborstat.functions import (
    double_mean,
    double_ratio,
    is_annual,
    is_month,
    month_number,
    months_present,
    norm_key,
)
from laborstat.operators import (
    broadcast_if_small,
    distinct_series,
    normalized_observations,
)
from laborstat.plans.common import OBS_CTE, load_observations
from laborstat.sources import read_tables

# A full year: twelve months and the annual average.
FULL_YEAR_ROWS = 13
# Fewer rows than this is a short year.
SHORT_YEAR_ROWS = 12


def _series_year_counts(observations: DataFrame) -> DataFrame:
    return (observations.groupBy("year", norm_key("series_id").alias("series_id"))
            .agg(F.count(F.lit(1)).alias("observations")))


def observation_counts(observations: DataFrame) -> DataFrame:
    """Rows per (year, series_id), every row counted; sorted by year.

    The id is a second sort key so that range partitioning of the sort
    spreads each year over many partitions.
    """
    return _series_year_counts(observations).orderBy("year", "series_id")


def run_observation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return observation_counts(load_observations(spark, source_dir))


OBSERVATION_COUNTS_SQL = """SELECT year, upper(trim(series_id)) AS series_id, count(*) AS observations
FROM observations GROUP BY 1, 2 ORDER BY year"""


def full_series_years(observations: DataFrame, rows: int = FULL_YEAR_ROWS) -> DataFrame:
    """Number of series-years with exactly ``rows`` rows (one row, 0 on no input)."""
    return (_series_year_counts(observations).where(F.col("observations") == rows)
            .agg(F.count(F.lit(1)).alias("n")))


def short_series_years(observations: DataFrame, rows: int = SHORT_YEAR_ROWS) -> DataFrame:
    """Number of series-years with fewer than ``rows`` rows (one row)."""
    return (_series_year_counts(observations).where(F.col("observations") < rows)
            .agg(F.count(F.lit(1)).alias("n")))


def run_full_series_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return full_series_years(load_observations(spark, source_dir))


def run_short_series_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return short_series_years(load_observations(spark, source_dir))


FULL_SERIES_YEARS_SQL = f"""SELECT count(*) AS n FROM (
    SELECT count(*) AS c FROM observations GROUP BY upper(trim(series_id)), year
) WHERE c = {FULL_YEAR_ROWS}"""

SHORT_SERIES_YEARS_SQL = f"""SELECT count(*) AS n FROM (
    SELECT count(*) AS c FROM observations GROUP BY upper(trim(series_id)), year
) WHERE c < {SHORT_YEAR_ROWS}"""


def _period_labels(periods: DataFrame) -> DataFrame:
    return periods.select(norm_key("period").alias("period"), "month")


def annual_average_series(observations: DataFrame, periods: DataFrame) -> DataFrame:
    """Id and month label of every annual-average row (duplicates kept), sorted by id."""
    annual = normalized_observations(observations, periods="annual")
    return (annual.join(broadcast_if_small(_period_labels(periods)), "period")
            .select("series_id", "month").orderBy("series_id"))


def run_annual_average_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return annual_average_series(*read_tables(spark, source_dir, "observations", "periods"))


ANNUAL_AVERAGE_SERIES_SQL = f"""WITH {OBS_CTE}
SELECT o.series_id, p.month FROM obs o JOIN periods p ON o.period = upper(trim(p.period))
WHERE o.period = 'M13' ORDER BY o.series_id"""


def annual_average_titles(observations: DataFrame, series: DataFrame,
                          periods: DataFrame) -> DataFrame:
    """Every annual-average row with its series title (NULL if uncatalogued) and label."""
    annual = normalized_observations(observations, periods="annual")
    titles = distinct_series(series).select("series_id", "series_title")
    return (annual.join(broadcast_if_small(titles), "series_id", "left")
            .join(broadcast_if_small(_period_labels(periods)), "period", "left")
            .select("series_id", "series_title", "year", "month"))


def run_annual_average_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return annual_average_titles(*read_tables(spark, source_dir, "observations", "series",
                                              "periods"))


ANNUAL_AVERAGE_TITLES_SQL = f"""WITH {OBS_CTE}
SELECT o.series_id, s.series_title, o.year, p.month FROM obs o
LEFT JOIN (SELECT upper(trim(series_id)) AS series_id, series_title
           FROM (SELECT DISTINCT * FROM series)) s ON o.series_id = s.series_id
LEFT JOIN periods p ON o.period = upper(trim(p.period))
WHERE o.period = 'M13'"""


def yearly_series_means(observations: DataFrame) -> DataFrame:
    """Per series and year: distinct months, rows, mean, min and max of monthly values."""
    monthly = normalized_observations(observations).where(is_month("period"))
    return (monthly.groupBy("series_id", "year").agg(
        months_present("period").alias("months"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("value").alias("total"),
        F.count("value").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
        .select("series_id", "year", "months", "rows",
                double_mean("total", "n").alias("mean_value"), "min_value", "max_value"))


def run_yearly_series_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return yearly_series_means(load_observations(spark, source_dir))


_MONTHLY_RE = "'^M(0[1-9]|1[0-2])$'"

YEARLY_SERIES_MEANS_SQL = f"""WITH {OBS_CTE}
SELECT series_id, year, count(DISTINCT period) AS months, count(*) AS rows,
       sum(value)::DOUBLE / count(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM obs WHERE regexp_matches(period, {_MONTHLY_RE})
GROUP BY series_id, year"""


def year_over_year_change(observations: DataFrame) -> DataFrame:
    """Each series' yearly mean against the previous year's, where that year exists.

    The yearly table has one row per series-year, so the window over a
    series is small whatever the size of the fact.
    """
    yearly = yearly_series_means(observations).select("series_id", "year", "mean_value")
    w = Window.partitionBy("series_id").orderBy("year")
    return (yearly.select("*", F.lag("year").over(w).alias("prev_year"),
                          F.lag("mean_value").over(w).alias("prev_mean"))
            .where(F.col("prev_year") == F.col("year") - 1)
            .select("series_id", "year", "mean_value", "prev_mean",
                    (F.col("mean_value") - F.col("prev_mean")).alias("change"))
            .select("series_id", "year", "mean_value", "change",
                    double_ratio("change", "prev_mean").alias("pct_change")))


def run_year_over_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return year_over_year_change(load_observations(spark, source_dir))


YEAR_OVER_YEAR_CHANGE_SQL = f"""WITH {OBS_CTE},
y AS (
    SELECT series_id, year, sum(value)::DOUBLE / count(value) AS mean_value
    FROM obs WHERE regexp_matches(period, {_MONTHLY_RE}) GROUP BY series_id, year
)
SELECT c.series_id, c.year, c.mean_value, c.mean_value - p.mean_value AS change,
       CASE WHEN p.mean_value <> 0 THEN (c.mean_value - p.mean_value) / p.mean_value END
         AS pct_change
FROM y c JOIN y p ON c.series_id = p.series_id AND c.year = p.year + 1"""


def annual_average_check(observations: DataFrame) -> DataFrame:
    """Stored annual averages against the mean of the same year's monthly values.

    One row per series-year with an annual row.  ``computed`` is the monthly
    mean only when all twelve months are present.
    """
    obs = normalized_observations(observations)
    annual, month = is_annual("period"), is_month("period")
    grouped = obs.groupBy("series_id", "year").agg(
        F.count_if(annual).alias("annual_rows"),
        F.sum(F.when(annual, F.col("value"))).alias("a_total"),
        F.count(F.when(annual, F.col("value"))).alias("a_n"),
        months_present("period").alias("months"),
        F.sum(F.when(month, F.col("value"))).alias("m_total"),
        F.count(F.when(month, F.col("value"))).alias("m_n"))
    return (grouped.where(F.col("annual_rows") > 0)
            .select("series_id", "year",
                    double_mean("a_total", "a_n").alias("stored"), "months",
                    F.when(F.col("months") == 12, double_mean("m_total", "m_n")).alias("computed"))
            .withColumn("diff", F.col("stored") - F.col("computed")))


def run_annual_average_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return annual_average_check(load_observations(spark, source_dir))


ANNUAL_AVERAGE_CHECK_SQL = f"""WITH {OBS_CTE},
g AS (
    SELECT series_id, year,
           sum(value) FILTER (WHERE period = 'M13')::DOUBLE
             / count(value) FILTER (WHERE period = 'M13') AS stored,
           count(DISTINCT period) FILTER (WHERE regexp_matches(period, {_MONTHLY_RE})) AS months,
           sum(value) FILTER (WHERE regexp_matches(period, {_MONTHLY_RE}))::DOUBLE
             / count(value) FILTER (WHERE regexp_matches(period, {_MONTHLY_RE})) AS monthly_mean
    FROM obs GROUP BY series_id, year
    HAVING count(*) FILTER (WHERE period = 'M13') > 0
)
SELECT series_id, year, stored, months,
       CASE WHEN months = 12 THEN monthly_mean END AS computed,
       stored - CASE WHEN months = 12 THEN monthly_mean END AS diff
FROM g"""


def approx_series_per_year(observations: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct series per year (HyperLogLog++, relative error ``rsd``)."""
    return (observations.where(F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.approx_count_distinct(norm_key("series_id"), rsd).alias("approx_series")))


def run_approx_series_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_series_per_year(load_observations(spark, source_dir))


def series_gaps(observations: DataFrame) -> DataFrame:
    """Months missing inside each series' observed monthly span.

    One row per series with a monthly row: first and last observed month as
    ``year * 100 + month``, the number of distinct months present, and the
    months of the span that have no row.  Months are folded into a 12-bit
    mask per series-year, so the audit is two plain aggregates.
    """
    monthly = (normalized_observations(observations)
               .where(is_month("period") & F.col("year").isNotNull())
               .withColumn("idx", F.col("year") * 12 + month_number("period") - 1))
    per_year = monthly.groupBy("series_id", "year").agg(
        months_present("period").alias("present"),
        F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"))
    per_series = per_year.groupBy("series_id").agg(
        F.sum("present").alias("months_present"),
        F.min("first_idx").alias("first_idx"), F.max("last_idx").alias("last_idx"))

    def as_year_month(idx: str):
        return (F.floor(F.col(idx) / 12) * 100 + F.pmod(F.col(idx), F.lit(12)) + 1).cast("int")

    return per_series.select(
        "series_id", as_year_month("first_idx").alias("first_month"),
        as_year_month("last_idx").alias("last_month"),
        F.col("months_present").cast("bigint").alias("months_present"),
        (F.col("last_idx") - F.col("first_idx") + 1 - F.col("months_present")).cast("bigint")
        .alias("months_missing"))


def run_series_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_gaps(load_observations(spark, source_dir))


SERIES_GAPS_SQL = f"""WITH {OBS_CTE},
m AS (
    SELECT DISTINCT series_id, year, CAST(substr(period, 2, 2) AS INTEGER) AS month
    FROM obs WHERE regexp_matches(period, {_MONTHLY_RE}) AND year IS NOT NULL
)
SELECT series_id, min(year * 100 + month) AS first_month, max(year * 100 + month) AS last_month,
       count(*) AS months_present,
       CAST(max(year * 12 + month - 1) - min(year * 12 + month - 1) + 1 - count(*) AS BIGINT)
         AS months_missing
FROM m GROUP BY series_id"""
