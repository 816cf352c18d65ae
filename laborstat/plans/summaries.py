"""Selections and summaries of labelled observations.

Each analysis filters the labelled catalogue first (seasonal text, industry
name, data type), restricts the observations to those series and years where
they are read, reduces them to per-series moments with a map-side partial
aggregate, and only then joins the labels back and finishes the figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.functions import (
    label_is,
    mentions,
    round_double,
    rounded_mean,
    sample_stddev,
    sample_variance,
)
from laborstat.operators import (
    broadcast_if_small,
    label_observations,
    merge_moments,
    narrowed_to,
    normalized_observations,
    value_moments,
)
from laborstat.plans.common import (
    ALL_EMPLOYEES,
    BUSINESS,
    HOURS_TYPE,
    LABELED_CTE,
    PROFESSIONAL_BUSINESS,
    SEASONALLY_ADJUSTED,
    WOMEN_EMPLOYEES,
    load_labels,
    load_observations,
    sql_label_is,
    sql_mentions,
    sql_round_double,
    sql_rounded_mean,
)


def _adjusted_business(labels: DataFrame) -> DataFrame:
    return labels.where(label_is("seasonal_text", SEASONALLY_ADJUSTED)
                        & mentions("industry_name", BUSINESS))


def _adjusted_business_employment(labels: DataFrame) -> DataFrame:
    return _adjusted_business(labels).where(label_is("data_type_text", ALL_EMPLOYEES))


# --------------------------------------------------------------------------- labelling

def run_label_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observation with its catalogue entry and label texts."""
    return label_observations(load_observations(spark, source_dir), load_labels(spark, source_dir))


LABEL_OBSERVATIONS_SQL = f"""WITH {LABELED_CTE}
SELECT * FROM labeled"""


# --------------------------------------------------------------------------- selections

def industry_observations(observations: DataFrame, labels: DataFrame,
                          first_year: int = 2000, last_year: int = 2020) -> DataFrame:
    """Observation rows of seasonally adjusted business-industry series in a year range.

    One row per observation row (ids repeat); any period counts.
    """
    dim = _adjusted_business(labels).select("series_id", "seasonal_text", "industry_name")
    obs = normalized_observations(observations, first_year, last_year)
    return (obs.join(broadcast_if_small(dim, bound=labels), "series_id")
            .select("series_id", "seasonal_text", "year", "industry_name"))


def run_industry_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return industry_observations(load_observations(spark, source_dir),
                                 load_labels(spark, source_dir))


INDUSTRY_OBSERVATIONS_SQL = f"""WITH {LABELED_CTE}
SELECT series_id, seasonal_text, year, industry_name FROM labeled
WHERE {sql_label_is('seasonal_text', SEASONALLY_ADJUSTED)}
  AND {sql_mentions('industry_name', BUSINESS)} AND year BETWEEN 2000 AND 2020"""


def industry_supersectors(observations: DataFrame, labels: DataFrame,
                          first_year: int = 2000, last_year: int = 2020) -> DataFrame:
    """Sorted distinct supersector names of the rows ``industry_observations`` keeps.

    Only the existence of a series' rows matters, so the observations are
    reduced to distinct ids before they meet the catalogue.
    """
    dim = _adjusted_business(labels)
    obs = normalized_observations(observations, first_year, last_year)
    seen = narrowed_to(obs, dim).select("series_id").distinct()
    return (dim.join(seen, "series_id", "left_semi")
            .select("supersector_name").distinct()
            .orderBy(F.col("supersector_name").asc_nulls_first()))


def run_industry_supersectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return industry_supersectors(load_observations(spark, source_dir),
                                 load_labels(spark, source_dir))


INDUSTRY_SUPERSECTORS_SQL = f"""WITH {LABELED_CTE}
SELECT DISTINCT supersector_name FROM labeled
WHERE {sql_label_is('seasonal_text', SEASONALLY_ADJUSTED)}
  AND {sql_mentions('industry_name', BUSINESS)} AND year BETWEEN 2000 AND 2020
ORDER BY supersector_name NULLS FIRST"""


def employment_title_years(observations: DataFrame, labels: DataFrame,
                           first_year: int = 2010, last_year: int = 2020,
                           with_total: bool = False) -> DataFrame:
    """Distinct (title, year) of adjusted all-employee business series, sorted.

    ``with_total`` adds ``total_value``, the sum of the title's values in the
    year (every period), for a summary of total employment.
    """
    dim = _adjusted_business_employment(labels).select("series_id", "series_title")
    obs = normalized_observations(observations, first_year, last_year)
    narrowed = narrowed_to(obs, dim)
    if with_total:
        moments = value_moments(narrowed, ["series_id", "year"])
        return (merge_moments(moments.join(broadcast_if_small(dim, bound=labels), "series_id"),
                              ["series_title", "year"])
                .select("series_title", "year", F.col("total").alias("total_value"))
                .orderBy("series_title", "year"))
    pairs = narrowed.select("series_id", "year").distinct()
    return (pairs.join(broadcast_if_small(dim, bound=labels), "series_id")
            .select("series_title", "year").distinct()
            .orderBy("series_title", "year"))


def run_employment_title_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return employment_title_years(load_observations(spark, source_dir),
                                  load_labels(spark, source_dir))


EMPLOYMENT_TITLE_YEARS_SQL = f"""WITH {LABELED_CTE}
SELECT DISTINCT series_title, year FROM labeled
WHERE {sql_label_is('data_type_text', ALL_EMPLOYEES)}
  AND {sql_label_is('seasonal_text', SEASONALLY_ADJUSTED)}
  AND {sql_mentions('industry_name', BUSINESS)} AND year BETWEEN 2010 AND 2020
ORDER BY series_title NULLS FIRST, year"""


def first_series_years(observations: DataFrame, labels: DataFrame, first_year: int = 2010,
                       last_year: int = 2020, limit: int = 10) -> DataFrame:
    """The first ``limit`` distinct (series_id, year) pairs of adjusted business series."""
    dim = _adjusted_business(labels).select("series_id")
    obs = normalized_observations(observations, first_year, last_year)
    pairs = narrowed_to(obs, dim).select("series_id", "year").distinct()
    return (pairs.join(broadcast_if_small(dim.distinct(), bound=labels), "series_id", "left_semi")
            .orderBy("series_id", "year").limit(limit))


def run_first_series_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_series_years(load_observations(spark, source_dir),
                              load_labels(spark, source_dir))


FIRST_SERIES_YEARS_SQL = f"""WITH {LABELED_CTE}
SELECT DISTINCT series_id, year FROM labeled
WHERE {sql_label_is('seasonal_text', SEASONALLY_ADJUSTED)}
  AND {sql_mentions('industry_name', BUSINESS)} AND year BETWEEN 2010 AND 2020
ORDER BY series_id, year LIMIT 10"""


# --------------------------------------------------------------------------- summaries

def _series_moments(observations: DataFrame, dim: DataFrame, labels: DataFrame, first_year: int,
                    last_year: int, periods: str = "all") -> DataFrame:
    """Moments per series of the observations of ``dim``'s series in a year range."""
    obs = normalized_observations(observations, first_year, last_year, periods)
    return value_moments(narrowed_to(obs, dim), ["series_id"])


def employment_totals(observations: DataFrame, labels: DataFrame,
                      first_year: int = 2010, last_year: int = 2020) -> DataFrame:
    """Sum of all-employee values per adjusted business series title, truncated to int.

    Every period counts, annual rows and duplicates included.  Sorted by
    title, descending.
    """
    keys = ["series_title", "industry_name", "data_type_text"]
    dim = _adjusted_business_employment(labels).select("series_id", *keys)
    moments = _series_moments(observations, dim, labels, first_year, last_year)
    return (merge_moments(moments.join(broadcast_if_small(dim, bound=labels), "series_id"), keys)
            .select(*keys, F.col("total").cast("int").alias("sum_value"))
            .orderBy(F.col("series_title").desc()))


def run_employment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return employment_totals(load_observations(spark, source_dir), load_labels(spark, source_dir))


EMPLOYMENT_TOTALS_SQL = f"""WITH {LABELED_CTE}
SELECT series_title, industry_name, data_type_text, CAST(trunc(sum(value)) AS INTEGER) AS sum_value
FROM labeled
WHERE {sql_label_is('data_type_text', ALL_EMPLOYEES)}
  AND {sql_label_is('seasonal_text', SEASONALLY_ADJUSTED)}
  AND {sql_mentions('industry_name', BUSINESS)} AND year BETWEEN 2010 AND 2020
GROUP BY series_title, industry_name, data_type_text
ORDER BY series_title DESC NULLS LAST"""


def average_weekly_hours(observations: DataFrame, labels: DataFrame,
                         first_year: int = 2010, last_year: int = 2020) -> DataFrame:
    """Mean weekly hours per business series over a year range, months only.

    Adjusted and unadjusted series both count; the mean is rounded to two
    places.  Sorted by series id.
    """
    keys = ["series_id", "industry_name"]
    dim = (labels.where((F.col("data_type_code") == HOURS_TYPE) & mentions("industry_name", BUSINESS))
           .select(*keys))
    moments = _series_moments(observations, dim, labels, first_year, last_year, periods="months")
    return (merge_moments(moments.join(broadcast_if_small(dim, bound=labels), "series_id"), keys)
            .select("series_id", rounded_mean("total", "n").alias("avg_value"), "industry_name")
            .orderBy("series_id"))


def run_average_weekly_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_weekly_hours(load_observations(spark, source_dir),
                                load_labels(spark, source_dir))


AVERAGE_WEEKLY_HOURS_SQL = f"""WITH {LABELED_CTE}
SELECT series_id, {sql_rounded_mean('sum(value)', 'count(value)')} AS avg_value, industry_name
FROM labeled
WHERE period IS NOT NULL AND period <> 'M13' AND year BETWEEN 2010 AND 2020
  AND {sql_mentions('industry_name', BUSINESS)} AND data_type_code = {HOURS_TYPE}
GROUP BY series_id, industry_name
ORDER BY series_id"""


def employment_stats(observations: DataFrame, labels: DataFrame, data_type_text: str,
                     industry_name: str = PROFESSIONAL_BUSINESS,
                     first_year: int = 2010, last_year: int = 2020) -> DataFrame:
    """Mean, sample variance and sample deviation per adjusted series title of one industry.

    Each figure is rounded to two places; variance and deviation are NULL for
    a single value.  Sorted by title.
    """
    keys = ["series_title", "industry_name"]
    dim = (labels.where(label_is("data_type_text", data_type_text)
                        & label_is("seasonal_text", SEASONALLY_ADJUSTED)
                        & label_is("industry_name", industry_name))
           .select("series_id", *keys))
    moments = _series_moments(observations, dim, labels, first_year, last_year)
    merged = merge_moments(moments.join(broadcast_if_small(dim, bound=labels), "series_id"), keys)
    return (merged.select(
        *keys,
        rounded_mean("total", "n").alias("avg_employment"),
        round_double(sample_variance("total", "total_sq", "n")).alias("variance_employment"),
        round_double(sample_stddev("total", "total_sq", "n")).alias("sd_employment"))
        .orderBy("series_title"))


def employment_stats_all(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """``employment_stats`` of all-employee series."""
    return employment_stats(observations, labels, ALL_EMPLOYEES)


def employment_stats_women(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """``employment_stats`` of women-employee series."""
    return employment_stats(observations, labels, WOMEN_EMPLOYEES)


def run_employment_stats_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return employment_stats_all(load_observations(spark, source_dir),
                                load_labels(spark, source_dir))


def run_employment_stats_women(spark: SparkSession, source_dir: str) -> DataFrame:
    return employment_stats_women(load_observations(spark, source_dir),
                                  load_labels(spark, source_dir))


def _employment_stats_sql(data_type_text: str) -> str:
    return f"""WITH {LABELED_CTE}
SELECT series_title, industry_name,
       {sql_rounded_mean('sum(value)', 'count(value)')} AS avg_employment,
       {sql_round_double('var_samp(value)')} AS variance_employment,
       {sql_round_double('stddev_samp(value)')} AS sd_employment
FROM labeled
WHERE {sql_label_is('data_type_text', data_type_text)}
  AND {sql_label_is('seasonal_text', SEASONALLY_ADJUSTED)}
  AND {sql_label_is('industry_name', PROFESSIONAL_BUSINESS)} AND year BETWEEN 2010 AND 2020
GROUP BY series_title, industry_name
ORDER BY series_title"""


EMPLOYMENT_STATS_ALL_SQL = _employment_stats_sql(ALL_EMPLOYEES)
EMPLOYMENT_STATS_WOMEN_SQL = _employment_stats_sql(WOMEN_EMPLOYEES)
