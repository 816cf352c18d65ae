"""Reconciliation of tables against each other.

Ids and codes are reduced to one row per key on each side before they are
compared, so no comparison joins raw rows: the matched-pairs figure of
``series_overlap`` is a sum of products of per-id counts, and the lookup
reconciliations count joined rows from per-code counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.functions import month_number, norm_key, series_id_parts, year_month
from laborstat.functions.dates import is_month
from laborstat.operators import broadcast_if_small, distinct_series, normalized_observations
from laborstat.plans.common import OBS_CTE
from laborstat.sources import read_tables


def _catalogue_ids(series: DataFrame) -> DataFrame:
    return series.select(norm_key("series_id").alias("series_id")).distinct()


def shared_series_count(extract: DataFrame, series: DataFrame) -> DataFrame:
    """Number of distinct extract ids that occur in the catalogue (one row)."""
    ids = extract.select(norm_key("series_id").alias("series_id")).distinct()
    return (ids.join(broadcast_if_small(_catalogue_ids(series)), "series_id", "left_semi")
            .agg(F.count(F.lit(1)).alias("n")))


def run_shared_series_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_series_count(*read_tables(spark, source_dir, "observations_extract", "series"))


SHARED_SERIES_COUNT_SQL = """SELECT count(DISTINCT upper(trim(a.series_id))) AS n
FROM observations_extract a
JOIN (SELECT DISTINCT upper(trim(series_id)) AS series_id FROM series) b
  ON upper(trim(a.series_id)) = b.series_id"""


def series_year_span(extract: DataFrame, series: DataFrame, limit: int = 10) -> DataFrame:
    """First and last extract year of the ``limit`` lowest catalogued extract ids."""
    spans = (extract.groupBy(norm_key("series_id").alias("series_id"))
             .agg(F.min("year").alias("min_year"), F.max("year").alias("max_year")))
    return (spans.join(broadcast_if_small(_catalogue_ids(series)), "series_id", "left_semi")
            .orderBy("series_id").limit(limit))


def run_series_year_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_year_span(*read_tables(spark, source_dir, "observations_extract", "series"))


SERIES_YEAR_SPAN_SQL = """SELECT upper(trim(a.series_id)) AS series_id, min(a.year) AS min_year,
       max(a.year) AS max_year
FROM observations_extract a
WHERE upper(trim(a.series_id)) IN (SELECT upper(trim(series_id)) FROM series)
GROUP BY 1 ORDER BY 1 LIMIT 10"""


def _presence(observations: DataFrame, extract: DataFrame) -> DataFrame:
    """Per id: rows in the observations (``n_all``) and in the extract (``n_extract``).

    One aggregate over the union of both id columns: a single shuffle with a
    map-side partial count.
    """
    ids = norm_key("series_id").alias("series_id")
    tagged = (observations.select(ids, F.lit(1).alias("a"), F.lit(0).alias("b"))
              .unionByName(extract.select(ids, F.lit(0).alias("a"), F.lit(1).alias("b"))))
    return (tagged.where(F.col("series_id").isNotNull()).groupBy("series_id")
            .agg(F.sum("a").alias("n_all"), F.sum("b").alias("n_extract")))


def series_overlap(observations: DataFrame, extract: DataFrame) -> DataFrame:
    """Distinct ids on each side, and the number of equal-id row pairs (one row)."""
    per_id = _presence(observations, extract)
    return per_id.agg(
        F.count_if(F.col("n_all") > 0).alias("in_all"),
        F.count_if(F.col("n_extract") > 0).alias("in_extract"),
        F.coalesce(F.sum(F.col("n_all") * F.col("n_extract")), F.lit(0)).cast("bigint")
        .alias("matched_pairs"))


def series_overlap_exclusive(observations: DataFrame, extract: DataFrame) -> DataFrame:
    """Distinct ids in both tables, only in the observations, only in the extract."""
    per_id = _presence(observations, extract)
    a, b = F.col("n_all") > 0, F.col("n_extract") > 0
    return per_id.agg(F.count_if(a & b).alias("in_both"), F.count_if(a & ~b).alias("only_all"),
                      F.count_if(~a & b).alias("only_extract"))


def run_series_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_overlap(*read_tables(spark, source_dir, "observations", "observations_extract"))


def run_series_overlap_exclusive(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_overlap_exclusive(*read_tables(spark, source_dir, "observations",
                                                 "observations_extract"))


_PRESENCE_SQL = """a AS (SELECT upper(trim(series_id)) AS id, count(*) AS n FROM observations
      WHERE series_id IS NOT NULL GROUP BY 1),
b AS (SELECT upper(trim(series_id)) AS id, count(*) AS n FROM observations_extract
      WHERE series_id IS NOT NULL GROUP BY 1)"""

SERIES_OVERLAP_SQL = f"""WITH {_PRESENCE_SQL}
SELECT count(a.id) AS in_all, count(b.id) AS in_extract,
       CAST(coalesce(sum(a.n * b.n), 0) AS BIGINT) AS matched_pairs
FROM a FULL OUTER JOIN b ON a.id = b.id"""

SERIES_OVERLAP_EXCLUSIVE_SQL = f"""WITH {_PRESENCE_SQL}
SELECT count(*) FILTER (WHERE a.id IS NOT NULL AND b.id IS NOT NULL) AS in_both,
       count(*) FILTER (WHERE b.id IS NULL) AS only_all,
       count(*) FILTER (WHERE a.id IS NULL) AS only_extract
FROM a FULL OUTER JOIN b ON a.id = b.id"""


def approx_shared_series_count(observations: DataFrame, extract: DataFrame,
                               rsd: float = 0.02) -> DataFrame:
    """Estimated distinct ids on each side (HyperLogLog++, relative error ``rsd``)."""
    ids = norm_key("series_id").alias("series_id")
    tagged = (observations.select(ids, F.lit(True).alias("left"))
              .unionByName(extract.select(ids, F.lit(False).alias("left"))))
    return tagged.agg(
        F.approx_count_distinct(F.when(F.col("left"), F.col("series_id")), rsd).alias("in_all"),
        F.approx_count_distinct(F.when(~F.col("left"), F.col("series_id")), rsd)
        .alias("in_extract"))


def run_approx_shared_series_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_shared_series_count(*read_tables(spark, source_dir, "observations",
                                                   "observations_extract"))


# --------------------------------------------------------------------------- lookups

def data_type_reconciliation(data_types: DataFrame, series: DataFrame) -> DataFrame:
    """How many rows a full join of the lookup and the catalogue has in each class.

    A code that both hold gives a ``Match`` for every pair of its rows.  Rows
    without a partner belong to the side they come from, except that lookup
    codes of 0 or less, and missing ones, count as the catalogue's.  The
    counts per code suffice, so no rows are joined.
    """
    code, one, none = F.col("data_type_code").alias("code"), F.lit(1), F.lit(0)
    codes = (data_types.select(code, one.alias("listed"), none.alias("used"))
             .union(series.select(code, none, one))
             .groupBy("code").agg(F.sum("listed").alias("listed"), F.sum("used").alias("used")))
    paired = F.col("code").isNotNull() & (F.col("listed") > 0) & (F.col("used") > 0)
    named = F.coalesce(F.col("code") > 0, F.lit(False))
    counts = {
        "Match": F.when(paired, F.col("listed") * F.col("used")),
        "In_Data_Type_Not_in_Series": F.when(~paired & named, F.col("listed")),
        "In_Series_Not_in_Data_Type": F.when(
            ~paired, F.col("used") + F.when(named, none).otherwise(F.col("listed"))),
    }
    totals = codes.agg(*[F.sum(n).alias(name) for name, n in counts.items()])
    return totals.unpivot([], list(counts), "comparison", "n").where("n > 0")


def run_data_type_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_type_reconciliation(*read_tables(spark, source_dir, "data_types", "series"))


DATA_TYPE_RECONCILIATION_SQL = """WITH listed AS (
    SELECT data_type_code AS code, count(*) AS n FROM data_types GROUP BY ALL
), used AS (
    SELECT data_type_code AS code, count(*) AS n FROM series GROUP BY ALL
), classes AS (
    SELECT 'Match' AS comparison, listed.n * used.n AS n FROM listed JOIN used USING (code)
    UNION ALL
    SELECT if(code > 0, 'In_Data_Type_Not_in_Series', 'In_Series_Not_in_Data_Type'), n
    FROM listed ANTI JOIN used USING (code)
    UNION ALL
    SELECT 'In_Series_Not_in_Data_Type', n FROM used ANTI JOIN listed USING (code)
)
SELECT comparison, CAST(sum(n) AS BIGINT) AS n FROM classes GROUP BY comparison"""


def _code_reconciliation(lookup: DataFrame, series: DataFrame, code: str,
                         only_lookup: str, only_series: str) -> DataFrame:
    listed = lookup.select(code).distinct().withColumn("listed", F.lit(True))
    used = series.select(code).distinct().withColumn("used", F.lit(True))
    joined = listed.join(used, listed[code] == used[code], "full")
    both: Column = F.col("listed").isNotNull() & F.col("used").isNotNull()
    comparison = (F.when(both, F.lit("Match"))
                  .when(F.col("listed").isNotNull(), F.lit(only_lookup))
                  .otherwise(F.lit(only_series)))
    return joined.groupBy(comparison.alias("comparison")).agg(F.count(F.lit(1)).alias("n"))


def industry_reconciliation(industries: DataFrame, series: DataFrame) -> DataFrame:
    """Distinct industry codes in both tables, only in the list, only in the catalogue."""
    return _code_reconciliation(industries, series, "industry_code",
                                "In_Industry_Not_in_Series", "In_Series_Not_in_Industry")


def supersector_reconciliation(supersectors: DataFrame, series: DataFrame) -> DataFrame:
    """Distinct supersector codes in both tables, only in the lookup, only in the catalogue."""
    return _code_reconciliation(supersectors, series, "supersector_code",
                                "In_Supersector_Not_in_Series", "In_Series_Not_in_Supersector")


def run_industry_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return industry_reconciliation(*read_tables(spark, source_dir, "industries", "series"))


def run_supersector_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return supersector_reconciliation(*read_tables(spark, source_dir, "supersectors", "series"))


def _code_reconciliation_sql(table: str, code: str, only_lookup: str, only_series: str) -> str:
    return f"""SELECT CASE WHEN l.{code} IS NOT NULL AND s.{code} IS NOT NULL THEN 'Match'
            WHEN l.{code} IS NOT NULL THEN '{only_lookup}' ELSE '{only_series}' END AS comparison,
       count(*) AS n
FROM (SELECT DISTINCT {code} FROM {table}) l
FULL OUTER JOIN (SELECT DISTINCT {code} FROM series) s ON l.{code} = s.{code}
GROUP BY 1"""


INDUSTRY_RECONCILIATION_SQL = _code_reconciliation_sql(
    "industries", "industry_code", "In_Industry_Not_in_Series", "In_Series_Not_in_Industry")
SUPERSECTOR_RECONCILIATION_SQL = _code_reconciliation_sql(
    "supersectors", "supersector_code", "In_Supersector_Not_in_Series",
    "In_Series_Not_in_Supersector")


# --------------------------------------------------------------------------- catalogue checks

def orphan_observation_series(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Observed ids missing from the catalogue, with row count and year range.

    One aggregate sees the ids of both tables, so nothing is sorted or held
    for a join, however long the catalogue is.
    """
    observed = observations.select(norm_key("series_id").alias("series_id"), "year", F.lit(False).alias("listed"))
    listed = _catalogue_ids(series).where(F.col("series_id").isNotNull()).select(
        "series_id", F.lit(None).cast("int").alias("year"), F.lit(True).alias("listed"))
    return (observed.unionByName(listed).groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("year").alias("first_year"),
                 F.max("year").alias("last_year"), F.bool_or("listed").alias("listed"))
            .where(~F.col("listed")).drop("listed"))


def run_orphan_observation_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_observation_series(*read_tables(spark, source_dir, "observations", "series"))


ORPHAN_OBSERVATION_SERIES_SQL = """SELECT upper(trim(series_id)) AS series_id, count(*) AS rows,
       min(year) AS first_year, max(year) AS last_year
FROM observations
WHERE upper(trim(series_id)) NOT IN (SELECT upper(trim(series_id)) FROM series)
GROUP BY 1"""

# Catalogue columns checked against the id, in report order.
ID_FIELDS = ("seasonal", "supersector_code", "industry_code", "data_type_code")


def catalog_id_mismatch(series: DataFrame) -> DataFrame:
    """Catalogue rows whose codes disagree with the codes packed in their id.

    ``mismatch`` names the differing fields, comma-separated; a NULL on
    either side counts as a difference.
    """
    rows = distinct_series(series)
    parsed = series_id_parts("series_id")
    flags = [F.when(F.coalesce(F.col(name) != parsed[name], F.lit(True)), F.lit(name))
             for name in ID_FIELDS]
    return (rows.select("series_id", F.concat_ws(",", *flags).alias("mismatch"))
            .where(F.col("mismatch") != ""))


def run_catalog_id_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_id_mismatch(*read_tables(spark, source_dir, "series"))


_ID_OK = "regexp_matches(upper(trim(series_id)), '^CE.[0-9]{10}$')"


def _parsed_sql(start: int, length: int, cast: str | None) -> str:
    text = f"substr(upper(trim(series_id)), {start}, {length})"
    return f"CASE WHEN {_ID_OK} THEN {f'CAST({text} AS {cast})' if cast else text} END"


CATALOG_ID_MISMATCH_SQL = f"""WITH p AS (
    SELECT upper(trim(series_id)) AS series_id, seasonal, supersector_code, industry_code,
           data_type_code,
           {_parsed_sql(3, 1, None)} AS p_seasonal,
           {_parsed_sql(4, 2, 'BIGINT')} AS p_supersector,
           {_parsed_sql(4, 8, 'BIGINT')} AS p_industry,
           {_parsed_sql(12, 2, 'BIGINT')} AS p_data_type
    FROM (SELECT DISTINCT * FROM series)
), m AS (
    SELECT series_id, concat_ws(',',
        CASE WHEN coalesce(seasonal <> p_seasonal, true) THEN 'seasonal' END,
        CASE WHEN coalesce(supersector_code <> p_supersector, true) THEN 'supersector_code' END,
        CASE WHEN coalesce(industry_code <> p_industry, true) THEN 'industry_code' END,
        CASE WHEN coalesce(data_type_code <> p_data_type, true) THEN 'data_type_code' END
    ) AS mismatch FROM p
)
SELECT series_id, mismatch FROM m WHERE mismatch <> ''"""


def series_span_check(series: DataFrame, observations: DataFrame) -> DataFrame:
    """Declared begin and end of each catalogued series against its observed months.

    Spans are ``year * 100 + month``.  ``consistent`` is true only when both
    ends agree; a series with no monthly rows is not consistent.
    """
    declared = distinct_series(series).select(
        "series_id",
        (F.col("begin_year") * 100 + month_number("begin_period")).alias("declared_begin"),
        (F.col("end_year") * 100 + month_number("end_period")).alias("declared_end"))
    observed = (normalized_observations(observations).where(is_month("period"))
                .groupBy("series_id")
                .agg(F.min(year_month("year", "period")).alias("observed_begin"),
                     F.max(year_month("year", "period")).alias("observed_end")))
    same = ((F.col("declared_begin") == F.col("observed_begin"))
            & (F.col("declared_end") == F.col("observed_end")))
    return (declared.join(observed, "series_id", "left")
            .select("series_id", "declared_begin", "declared_end", "observed_begin",
                    "observed_end", F.coalesce(same, F.lit(False)).alias("consistent")))


def run_series_span_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_span_check(*read_tables(spark, source_dir, "series", "observations"))


def _ym_sql(year: str, period: str) -> str:
    p = f"upper(trim({period}))"
    return (f"CASE WHEN regexp_matches({p}, '^M(0[1-9]|1[0-2])$') "
            f"THEN {year} * 100 + CAST(substr({p}, 2, 2) AS INTEGER) END")


SERIES_SPAN_CHECK_SQL = f"""WITH {OBS_CTE},
d AS (
    SELECT upper(trim(series_id)) AS series_id,
           {_ym_sql('begin_year', 'begin_period')} AS declared_begin,
           {_ym_sql('end_year', 'end_period')} AS declared_end
    FROM (SELECT DISTINCT * FROM series)
),
o AS (
    SELECT series_id, min({_ym_sql('year', 'period')}) AS observed_begin,
           max({_ym_sql('year', 'period')}) AS observed_end
    FROM obs WHERE regexp_matches(period, '^M(0[1-9]|1[0-2])$') GROUP BY series_id
)
SELECT d.series_id, d.declared_begin, d.declared_end, o.observed_begin, o.observed_end,
       coalesce(d.declared_begin = o.observed_begin AND d.declared_end = o.observed_end, false)
         AS consistent
FROM d LEFT JOIN o ON d.series_id = o.series_id"""
