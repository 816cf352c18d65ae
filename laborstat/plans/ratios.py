"""Shares, ratios to a base series, and change between years.

All of them compare two aggregates of the same fact.  The observations of
every series that either side needs are reduced to per series-year moments
(map-side combined, so the re-published headline series costs nothing extra),
and the two sides are cut from those moments and joined.  The joins are between
aggregates, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborstat.functions import (
    decimal_ratio,
    double_mean,
    double_ratio,
    label_is,
    mentions,
    norm_key,
    round_to,
    rounded_mean,
)
from laborstat.operators import (
    broadcast_if_small,
    distinct_series,
    merge_moments,
    narrowed_to,
    normalized_observations,
    value_moments,
)
from laborstat.plans.common import (
    ALL_EMPLOYEES,
    ALL_EMPLOYEES_TYPE,
    BUSINESS,
    EARNINGS_TYPE,
    HEADLINE_SERIES,
    LABELED_CTE,
    OBS_CTE,
    PROFESSIONAL_BUSINESS,
    SEASONALLY_ADJUSTED,
    WOMEN_EMPLOYEES,
    load_labels,
    load_observations,
    sql_label_is,
    sql_mentions,
    sql_round_decimal,
    sql_round_double,
    sql_rounded_mean,
)
from laborstat.sources import read_tables


def _series_year_moments(observations: DataFrame, dim: DataFrame, labels: DataFrame,
                         first_year: int, last_year: int, periods: str = "all") -> DataFrame:
    obs = normalized_observations(observations, first_year, last_year, periods)
    return value_moments(narrowed_to(obs, dim), ["series_id", "year"])


def _industry_measures(observations: DataFrame, labels: DataFrame, industry_name: str,
                       first_year: int, last_year: int) -> DataFrame:
    """Moments per (industry_name, measure) of adjusted all/women series of one industry."""
    measure = (F.when(label_is("data_type_text", ALL_EMPLOYEES), F.lit("all"))
               .when(label_is("data_type_text", WOMEN_EMPLOYEES), F.lit("women")))
    dim = (labels.where(label_is("seasonal_text", SEASONALLY_ADJUSTED)
                        & label_is("industry_name", industry_name))
           .select("series_id", "industry_name", measure.alias("measure"))
           .where(F.col("measure").isNotNull()))
    moments = _series_year_moments(observations, dim, labels, first_year, last_year)
    return merge_moments(moments.join(broadcast_if_small(dim, bound=labels), "series_id"),
                         ["industry_name", "measure"])


def _all_and_women(measures: DataFrame, figure) -> DataFrame:
    """Full outer join of the all-employee and women figures on industry_name."""
    total = measures.where(F.col("measure") == "all").select(
        "industry_name", figure.alias("t"))
    women = measures.where(F.col("measure") == "women").select(
        F.col("industry_name").alias("women_industry"), figure.alias("w"))
    return total.join(women, total["industry_name"] == women["women_industry"], "full")


def women_share(observations: DataFrame, labels: DataFrame,
                industry_name: str = PROFESSIONAL_BUSINESS,
                first_year: int = 2010, last_year: int = 2020) -> DataFrame:
    """Women's sum over all employees' sum for one industry, adjusted series.

    Both sums are rounded to two places before dividing; the name comes from
    the all-employee side.
    """
    measures = _industry_measures(observations, labels, industry_name, first_year, last_year)
    pair = _all_and_women(measures, round_to("total"))
    return pair.select("industry_name", round_to(decimal_ratio("w", "t")).alias("women"))


def run_women_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return women_share(load_observations(spark, source_dir), load_labels(spark, source_dir))


def _industry_pair_sql(figure: str) -> str:
    def side(text: str, alias: str) -> str:
        return f"""SELECT industry_name, {figure} AS {alias} FROM labeled
    WHERE {sql_label_is('seasonal_text', SEASONALLY_ADJUSTED)} AND year BETWEEN 2010 AND 2020
      AND {sql_label_is('data_type_text', text)}
      AND {sql_label_is('industry_name', PROFESSIONAL_BUSINESS)}
    GROUP BY industry_name"""
    return f"""WITH {LABELED_CTE},
w AS ({side(WOMEN_EMPLOYEES, 'w')}),
a AS ({side(ALL_EMPLOYEES, 't')})"""


WOMEN_SHARE_SQL = f"""{_industry_pair_sql(sql_round_decimal('sum(value)'))}
SELECT a.industry_name,
       CASE WHEN a.t <> 0 THEN {sql_round_double('w.w / a.t')} END AS women
FROM w FULL OUTER JOIN a ON w.industry_name = a.industry_name"""


def gender_percentages(observations: DataFrame, labels: DataFrame,
                       industry_name: str = PROFESSIONAL_BUSINESS,
                       first_year: int = 2010, last_year: int = 2020) -> DataFrame:
    """Percent of women and of men in one industry's employment.

    The women mean ``w`` and all-employee mean ``t`` are rounded to two places
    first; then ``w / t * 100`` and ``(t - w) / t * 100``, rounded.
    """
    measures = _industry_measures(observations, labels, industry_name, first_year, last_year)
    pair = _all_and_women(measures, rounded_mean("total", "n"))
    return pair.select(
        "industry_name",
        round_to(decimal_ratio(F.col("w") * 100, "t")).alias("perc_empl_women"),
        round_to(decimal_ratio((F.col("t") - F.col("w")) * 100, "t")).alias("perc_empl_men"))


def run_gender_percentages(spark: SparkSession, source_dir: str) -> DataFrame:
    return gender_percentages(load_observations(spark, source_dir), load_labels(spark, source_dir))


GENDER_PERCENTAGES_SQL = f"""{_industry_pair_sql(sql_rounded_mean('sum(value)', 'count(value)'))}
SELECT a.industry_name,
       CASE WHEN a.t <> 0 THEN {sql_round_double('w.w * 100 / a.t')} END AS perc_empl_women,
       CASE WHEN a.t <> 0 THEN {sql_round_double('(a.t - w.w) * 100 / a.t')} END AS perc_empl_men
FROM w FULL OUTER JOIN a ON w.industry_name = a.industry_name"""


def sector_ratio_to_base(observations: DataFrame, series: DataFrame, supersectors: DataFrame,
                         first_year: int = 2015, last_year: int = 2020,
                         base_series: str = HEADLINE_SERIES) -> DataFrame:
    """Mean all-employee level of each supersector total per year, over the base series' mean.

    Sector totals are adjusted all-employee series whose industry code,
    written as 8 digits, contains ``000000``.  Means are unrounded doubles;
    years without base rows are dropped.
    """
    obs = normalized_observations(observations, first_year, last_year)
    sectors = (distinct_series(series)
               .where((F.col("data_type_code") == ALL_EMPLOYEES_TYPE)
                      & (norm_key("seasonal") == "S")
                      & F.lpad(F.col("industry_code").cast("string"), 8, "0").contains("000000"))
               .join(supersectors.select("supersector_code", "supersector_name"), "supersector_code")
               .select("series_id", "supersector_code", "supersector_name", F.lit(False).alias("is_base")))
    # The base series is one more group, so the observations are read once.
    base = observations.sparkSession.range(1).select(
        F.lit(base_series), F.lit(None).cast("bigint"), F.lit(None).cast("string"), F.lit(True))
    dim = sectors.union(base)
    moments = value_moments(narrowed_to(obs, dim), ["series_id", "year"])
    means = (merge_moments(moments.join(broadcast_if_small(dim), "series_id"),
                           ["year", "supersector_code", "supersector_name", "is_base"])
             .withColumn("mean", double_mean("total", "n")))
    year = Window.partitionBy("year")  # a row for each supersector
    return (means.withColumn("has_base", F.bool_or("is_base").over(year))
            .withColumn("base_mean", F.max(F.when(F.col("is_base"), F.col("mean"))).over(year))
            .where("has_base AND NOT is_base")
            .select("year", "supersector_name", F.col("mean").alias("avg_total_empl"),
                    double_ratio("mean", "base_mean").alias("ratio")))


def run_sector_ratio_to_base(spark: SparkSession, source_dir: str) -> DataFrame:
    observations, series, supersectors = read_tables(
        spark, source_dir, "observations", "series", "supersectors")
    return sector_ratio_to_base(observations, series, supersectors)


SECTOR_RATIO_TO_BASE_SQL = f"""WITH {OBS_CTE},
base AS (
    SELECT year, sum(value)::DOUBLE / count(value) AS base_mean FROM obs
    WHERE series_id = '{HEADLINE_SERIES}' AND year BETWEEN 2015 AND 2020 GROUP BY year
),
sector AS (
    SELECT o.year, s.supersector_code, p.supersector_name,
           sum(o.value)::DOUBLE / count(o.value) AS avg_total_empl
    FROM obs o
    JOIN (SELECT DISTINCT * FROM series) s ON o.series_id = upper(trim(s.series_id))
    JOIN supersectors p ON s.supersector_code = p.supersector_code
    WHERE lpad(CAST(s.industry_code AS VARCHAR), 8, '0') LIKE '%000000%'
      AND s.data_type_code = {ALL_EMPLOYEES_TYPE} AND upper(trim(s.seasonal)) = 'S'
      AND o.year BETWEEN 2015 AND 2020
    GROUP BY o.year, s.supersector_code, p.supersector_name
)
SELECT s.year, s.supersector_name, s.avg_total_empl,
       CASE WHEN b.base_mean <> 0 THEN s.avg_total_empl / b.base_mean END AS ratio
FROM sector s JOIN base b ON s.year = b.year"""


def _gender_sides(observations: DataFrame, labels: DataFrame, first_year: int, last_year: int):
    adjusted = labels.where(label_is("seasonal_text", SEASONALLY_ADJUSTED))
    totals_dim = (adjusted.where(label_is("data_type_text", ALL_EMPLOYEES))
                  .select("series_id", "series_title", "industry_code"))
    women_dim = (adjusted.where(label_is("data_type_text", WOMEN_EMPLOYEES))
                 .select("series_id", "industry_code", "industry_name"))
    both = totals_dim.select("series_id").unionByName(women_dim.select("series_id"))
    moments = _series_year_moments(observations, both, labels, first_year, last_year)
    totals = (merge_moments(moments.join(broadcast_if_small(totals_dim, bound=labels), "series_id"),
                            ["year", "series_title", "industry_code"])
              .select("year", "series_title", "industry_code",
                      rounded_mean("total", "n").alias("t")))
    women = (merge_moments(moments.join(broadcast_if_small(women_dim, bound=labels), "series_id"),
                           ["industry_code", "industry_name", "year"])
             .select("industry_code", "industry_name", F.col("year").alias("women_year"),
                     rounded_mean("total", "n").alias("w")))
    return totals, women


def _shares(pairs: DataFrame, *keys: str) -> DataFrame:
    return pairs.select(*keys,
                        double_ratio("w", "t").alias("empl_women"),
                        double_ratio(F.col("t") - F.col("w"), "t").alias("empl_men"))


def gender_by_industry(observations: DataFrame, labels: DataFrame,
                       first_year: int = 2015, last_year: int = 2020) -> DataFrame:
    """Women and men shares, each year's total paired with every year's women mean.

    Totals ``t`` are means per (year, title, industry code); women ``w`` means
    per (industry code, year); both rounded to two places.  The pairing is on
    industry code alone, so an industry with six years of both gives 36 rows.
    The output per industry is bounded by (years x titles) x years.
    """
    totals, women = _gender_sides(observations, labels, first_year, last_year)
    return _shares(totals.join(women, "industry_code"),
                   "year", "industry_code", "industry_name")


def gender_by_industry_aligned(observations: DataFrame, labels: DataFrame,
                               first_year: int = 2015, last_year: int = 2020) -> DataFrame:
    """Women and men shares per industry and year, totals and women of the same year."""
    totals, women = _gender_sides(observations, labels, first_year, last_year)
    pairs = totals.join(women, (totals["industry_code"] == women["industry_code"])
                        & (totals["year"] == women["women_year"]))
    return _shares(pairs.select("year", "series_title", totals["industry_code"],
                                "industry_name", "t", "w"),
                   "year", "series_title", "industry_code", "industry_name")


def run_gender_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    return gender_by_industry(load_observations(spark, source_dir), load_labels(spark, source_dir))


def run_gender_by_industry_aligned(spark: SparkSession, source_dir: str) -> DataFrame:
    return gender_by_industry_aligned(load_observations(spark, source_dir),
                                      load_labels(spark, source_dir))


_GENDER_SIDES_SQL = f"""WITH {LABELED_CTE},
a AS (
    SELECT year, series_title, industry_code,
           {sql_rounded_mean('sum(value)', 'count(value)')} AS t
    FROM labeled
    WHERE {sql_label_is('seasonal_text', SEASONALLY_ADJUSTED)}
      AND {sql_label_is('data_type_text', ALL_EMPLOYEES)} AND year BETWEEN 2015 AND 2020
    GROUP BY year, series_title, industry_code
),
b AS (
    SELECT industry_code, industry_name, year,
           {sql_rounded_mean('sum(value)', 'count(value)')} AS w
    FROM labeled
    WHERE {sql_label_is('seasonal_text', SEASONALLY_ADJUSTED)}
      AND {sql_label_is('data_type_text', WOMEN_EMPLOYEES)} AND year BETWEEN 2015 AND 2020
    GROUP BY industry_code, industry_name, year
)"""

_SHARES_SQL = """CASE WHEN a.t <> 0 THEN b.w::DOUBLE / a.t::DOUBLE END AS empl_women,
       CASE WHEN a.t <> 0 THEN (a.t - b.w)::DOUBLE / a.t::DOUBLE END AS empl_men"""

GENDER_BY_INDUSTRY_SQL = f"""{_GENDER_SIDES_SQL}
SELECT a.year, a.industry_code, b.industry_name,
       {_SHARES_SQL}
FROM a JOIN b ON a.industry_code = b.industry_code"""

GENDER_BY_INDUSTRY_ALIGNED_SQL = f"""{_GENDER_SIDES_SQL}
SELECT a.year, a.series_title, a.industry_code, b.industry_name,
       {_SHARES_SQL}
FROM a JOIN b ON a.industry_code = b.industry_code AND a.year = b.year"""


def wage_change(observations: DataFrame, labels: DataFrame, from_year: int = 2015,
                to_year: int = 2020) -> DataFrame:
    """Fractional change of mean weekly earnings between two years, per business series.

    Monthly rows only; adjusted and unadjusted series both count.  One row per
    series with rows in both years; NULL when the first mean is 0.
    """
    dim = (labels.where((F.col("data_type_code") == EARNINGS_TYPE)
                        & mentions("industry_name", BUSINESS))
           .select("series_id"))
    first, last = min(from_year, to_year), max(from_year, to_year)
    obs = normalized_observations(observations, first, last, periods="months")
    moments = (value_moments(narrowed_to(obs.where(F.col("year").isin(from_year, to_year)), dim), ["series_id", "year"])
               .join(broadcast_if_small(dim.distinct(), bound=labels), "series_id", "left_semi"))
    mean = double_mean("total", "n")
    is_from, is_to = F.col("year") == from_year, F.col("year") == to_year
    both = (moments.groupBy("series_id")
            .agg(F.max(F.when(is_from, mean)).alias("m_from"), F.max(F.when(is_to, mean)).alias("m_to"),
                 (F.bool_or(is_from) & F.bool_or(is_to)).alias("has_both"))
            .where("has_both"))
    return both.select("series_id", double_ratio(F.col("m_to") - F.col("m_from"), "m_from")
                       .alias("perc_change"))


def run_wage_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return wage_change(load_observations(spark, source_dir), load_labels(spark, source_dir))


def _wage_year_sql(year: int, alias: str) -> str:
    return f"""SELECT series_id, sum(value)::DOUBLE / count(value) AS {alias} FROM labeled
    WHERE data_type_code = {EARNINGS_TYPE} AND {sql_mentions('industry_name', BUSINESS)}
      AND period IS NOT NULL AND period <> 'M13' AND year = {year}
    GROUP BY series_id"""


WAGE_CHANGE_SQL = f"""WITH {LABELED_CTE},
a AS ({_wage_year_sql(2015, 'm15')}),
b AS ({_wage_year_sql(2020, 'm20')})
SELECT a.series_id, CASE WHEN a.m15 <> 0 THEN (b.m20 - a.m15) / a.m15 END AS perc_change
FROM a JOIN b ON a.series_id = b.series_id"""
