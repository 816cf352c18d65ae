"""Keeping the stored tables up to date: a release applied, the series catalogue repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from laborstat.functions import norm_key, series_id_parts, year_month
from laborstat.operators import add_columns, latest_by_key, store_table
from laborstat.plans.common import OBS_CTE, load_observations
from laborstat.plans.industries import INDUSTRY_IDS
from laborstat.plans.loading import LOAD_FLAT_FILES_SQL, run_load_flat_files
from laborstat.plans.quality import (
    LATEST_VINTAGE_OBSERVATIONS_SQL,
    OBSERVATION_SCHEMA,
    in_years_of,
    run_latest_vintage_observations,
)
from laborstat.session import work_path
from laborstat.sources import read_tables

_KEY = ("series_id", "year", "period")


def apply_release(current: DataFrame, release: DataFrame) -> DataFrame:
    """The current-values table after a release, with what the release did to each key.

    ``release`` holds loaded lines; the last line of the last file counts for a
    key.  It overrules what is stored, footnotes included.  ``loaded_at`` is
    the moment of the merge for inserted and changed values and stays as it was
    for the others, so a release merged again changes nothing.  Only the
    years that the release touches are joined with it.
    """
    news = latest_by_key(release, _KEY, order=("file_name", "line_no"),
                         payload=("value", "footnote_codes")).select(
        *_KEY, F.col("value").alias("new_value"), F.col("footnote_codes").alias("new_footnote"),
        F.lit(True).alias("released"))
    stored = current.select(*_KEY, F.col("value").alias("old_value"), "footnote_codes", "loaded_at")
    touched = in_years_of(release)
    merged = stored.where(touched).join(news, list(_KEY), "full").unionByName(
        stored.where(~touched), allowMissingColumns=True)
    released = F.col("released").isNotNull()
    action = (F.when(~released, "kept").when(F.col("loaded_at").isNull(), "inserted")
              .when(F.col("old_value").eqNullSafe(F.col("new_value")), "confirmed")
              .otherwise("changed"))
    return (merged.withColumn("action", action)
            .select(*_KEY, "old_value",
                    F.when(released, F.col("new_value")).otherwise(F.col("old_value"))
                    .alias("value"),
                    F.when(released, F.col("new_footnote")).otherwise(F.col("footnote_codes"))
                    .alias("footnote_codes"), "action",
                    F.when(F.col("action").isin("inserted", "changed"), F.current_timestamp())
                    .otherwise(F.col("loaded_at")).alias("loaded_at")))


def current_values(merged: DataFrame) -> DataFrame:
    """The current-values table as an applied release left it."""
    return merged.select(*OBSERVATION_SCHEMA.fieldNames())


def store_release(current: DataFrame, release: DataFrame, folder: str) -> DataFrame:
    """Apply a release and write the merged table to the new ``folder``."""
    apply_release(current, release).write.parquet(folder)
    return current.sparkSession.read.parquet(folder)


def run_apply_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the current values, apply the delivered lines, and report what they did."""
    merged = store_release(run_latest_vintage_observations(spark, source_dir),
                           run_load_flat_files(spark, source_dir),
                           work_path(spark, "observations-released"))
    return merged.select(*_KEY, "old_value", "value", "footnote_codes", "action")


APPLY_RELEASE_SQL = f"""WITH stored AS ({LATEST_VINTAGE_OBSERVATIONS_SQL}),
news AS (
    SELECT * FROM ({LOAD_FLAT_FILES_SQL})
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period
                               ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT series_id, year, period, s.value AS old_value,
       CASE WHEN n.line_no IS NULL THEN s.value ELSE n.value END AS value,
       CASE WHEN n.line_no IS NULL THEN s.footnote_codes ELSE n.footnote_codes END AS footnote_codes,
       CASE WHEN n.line_no IS NULL THEN 'kept' WHEN s.loaded_at IS NULL THEN 'inserted'
            WHEN s.value = n.value THEN 'confirmed' ELSE 'changed' END AS action
FROM stored s FULL JOIN news n USING (series_id, year, period)"""


CATALOGUE_SCHEMA = StructType([
    StructField("series_id", StringType()),
    StructField("series_title", StringType()),
    StructField("seasonal", StringType()),
    StructField("seasonal_text", StringType()),
    StructField("supersector_code", LongType()),
    StructField("supersector_name", StringType()),
    StructField("industry_code", LongType()),
    StructField("industry_name", StringType()),
    StructField("data_type_code", LongType()),
    StructField("data_type_text", StringType()),
    StructField("catalogued", BooleanType()),
    StructField("first_month", IntegerType()),
    StructField("last_month", IntegerType()),
])


def known_series(series: DataFrame, observations: DataFrame) -> DataFrame:
    """Every id that is catalogued or delivered, with its title and first and last month."""
    listed = series.select(norm_key("series_id").alias("series_id"), "series_title",
                           F.lit(True).alias("catalogued"))
    seen = observations.select(norm_key("series_id").alias("series_id"), F.lit(False).alias("catalogued"),
                               year_month("year", "period").alias("month"))
    return add_columns(listed, {"month": "int"}).unionByName(add_columns(seen, {"series_title": "string"})).groupBy("series_id").agg(
        F.min("series_title").alias("series_title"), F.max("catalogued").alias("catalogued"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"))


def repair_catalogue(known: DataFrame, industries: DataFrame, supersectors: DataFrame,
                     data_types: DataFrame, seasonals: DataFrame) -> DataFrame:
    """A catalogue row for each known series with a well-formed id.

    Codes come from the id.  A missing title is put together from the texts of
    the codes, when all of them are known.
    """
    texts = ("data_type_text", "industry_name", "seasonal_text")
    made_title = F.when(F.greatest(*[F.col(t).isNull() for t in texts]), None).otherwise(
        F.concat_ws(", ", *[F.trim(t) for t in texts]))
    return (known.where(F.col("series_id").rlike(INDUSTRY_IDS))
            .withColumns(series_id_parts("series_id"))
            .join(industries.select("industry_code", "industry_name"), "industry_code", "left")
            .join(supersectors.select("supersector_code", "supersector_name"),
                  "supersector_code", "left")
            .join(data_types.select("data_type_code", "data_type_text"), "data_type_code", "left")
            .join(seasonals.select(norm_key("seasonal_code").alias("seasonal"), "seasonal_text"),
                  "seasonal", "left")
            .withColumn("series_title", F.coalesce("series_title", made_title))
            .select(*CATALOGUE_SCHEMA.fieldNames()))


def run_repair_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the repaired catalogue and, apart, the ids of any other form; return the first."""
    folder = work_path(spark, "catalogue")
    known_series(*read_tables(spark, source_dir, "series", "observations")).write.parquet(
        f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    known.where(~F.col("series_id").rlike(INDUSTRY_IDS)).write.parquet(f"{folder}/other-ids")
    lookups = read_tables(spark, source_dir, "industries", "supersectors", "data_types",
                          "seasonals")
    return store_table(repair_catalogue(known, *lookups), f"{folder}/series", CATALOGUE_SCHEMA)


REPAIR_CATALOGUE_SQL = f"""WITH {OBS_CTE},
listed AS (
    SELECT upper(trim(series_id)) AS series_id, min(series_title) AS title FROM series GROUP BY 1
), spans AS (
    SELECT series_id, min(m) AS first_month, max(m) AS last_month
    FROM (SELECT series_id, CASE WHEN regexp_matches(period, '^M(0[1-9]|1[0-2])$')
                 THEN year * 100 + CAST(substr(period, 2) AS INTEGER) END AS m FROM obs)
    GROUP BY series_id
), ids AS (
    SELECT series_id, substr(series_id, 3, 1) AS seasonal,
           CAST(substr(series_id, 4, 2) AS BIGINT) AS supersector_code,
           CAST(substr(series_id, 4, 8) AS BIGINT) AS industry_code,
           CAST(substr(series_id, 12, 2) AS BIGINT) AS data_type_code
    FROM (SELECT series_id FROM listed UNION SELECT series_id FROM spans)
    WHERE regexp_matches(series_id, '{INDUSTRY_IDS}')
)
SELECT i.series_id, coalesce(l.title, trim(d.data_type_text) || ', ' || trim(n.industry_name)
                                      || ', ' || trim(s.seasonal_text)) AS series_title,
       i.seasonal, s.seasonal_text, i.supersector_code, p.supersector_name, i.industry_code,
       n.industry_name, i.data_type_code, d.data_type_text, l.series_id IS NOT NULL AS catalogued,
       o.first_month, o.last_month
FROM ids i LEFT JOIN listed l USING (series_id) LEFT JOIN spans o USING (series_id)
LEFT JOIN industries n ON n.industry_code = i.industry_code
LEFT JOIN supersectors p ON p.supersector_code = i.supersector_code
LEFT JOIN data_types d ON d.data_type_code = i.data_type_code
LEFT JOIN seasonals s ON upper(trim(s.seasonal_code)) = i.seasonal"""
