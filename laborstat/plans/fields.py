"""Field extraction over whole tables: series ids, series titles, postal addresses.

The parsers are native column expressions, so each job is a projection that
runs where the rows are read.  Only ``parse_series_id`` joins: the distinct
observed ids meet the catalogue, which is broadcast when proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from laborstat.functions import address_parts, norm_key, series_id_parts, title_parts
from laborstat.operators import broadcast_if_small, distinct_series, store_table
from laborstat.sources import read_tables
from laborstat.session import work_path

_CATALOGUE_FIELDS = ("seasonal", "supersector_code", "industry_code", "data_type_code",
                     "series_title")


def parse_series_id(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Each distinct observed id split into its packed codes, beside the catalogue's own.

    Ids missing from the catalogue are dropped.
    """
    ids = observations.select(norm_key("series_id").alias("series_id")).distinct()
    catalogue = distinct_series(series).select("series_id", *_CATALOGUE_FIELDS)
    parts = series_id_parts("series_id")
    return (ids.join(broadcast_if_small(catalogue), "series_id")
            .select("series_id", *[parts[k].alias(f"parsed_{k}") for k in
                                   ("seasonal", "supersector_code", "industry_code",
                                    "data_type_code")],
                    *_CATALOGUE_FIELDS))


def run_parse_series_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_series_id(*read_tables(spark, source_dir, "observations", "series"))


_ID_OK = "regexp_matches(i.series_id, '^CE.[0-9]{10}$')"

PARSE_SERIES_ID_SQL = f"""WITH ids AS (SELECT DISTINCT upper(trim(series_id)) AS series_id FROM observations),
cat AS (SELECT upper(trim(series_id)) AS series_id, seasonal, supersector_code, industry_code,
               data_type_code, series_title FROM (SELECT DISTINCT * FROM series))
SELECT i.series_id,
       CASE WHEN {_ID_OK} THEN substr(i.series_id, 3, 1) END AS parsed_seasonal,
       CASE WHEN {_ID_OK} THEN CAST(substr(i.series_id, 4, 2) AS BIGINT) END
         AS parsed_supersector_code,
       CASE WHEN {_ID_OK} THEN CAST(substr(i.series_id, 4, 8) AS BIGINT) END AS parsed_industry_code,
       CASE WHEN {_ID_OK} THEN CAST(substr(i.series_id, 12, 2) AS BIGINT) END
         AS parsed_data_type_code,
       c.seasonal, c.supersector_code, c.industry_code, c.data_type_code, c.series_title
FROM ids i JOIN cat c ON i.series_id = c.series_id"""


def parse_series_title(series: DataFrame) -> DataFrame:
    """Each distinct (series_id, series_title) with its data type, industry and seasonal label."""
    pairs = series.select("series_id", "series_title").distinct()
    parts = title_parts("series_title")
    return pairs.select("series_id", "series_title",
                        *[parts[k].alias(k) for k in ("data_type", "industry", "seasonal_label")])


def run_parse_series_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_series_title(*read_tables(spark, source_dir, "series"))


PARSE_SERIES_TITLE_SQL = """WITH p AS (
    SELECT DISTINCT series_id, series_title FROM series
), s AS (
    SELECT series_id, series_title, string_split(series_title, ',') AS parts FROM p
)
SELECT series_id, series_title,
       CASE WHEN len(parts) >= 3 THEN trim(parts[1]) END AS data_type,
       CASE WHEN len(parts) >= 3 THEN trim(parts[len(parts) - 1]) END AS industry,
       CASE WHEN len(parts) >= 3 THEN trim(parts[len(parts)]) END AS seasonal_label
FROM s"""

# Declared schema of the parsed address table.
ADDRESS_SCHEMA = StructType([
    StructField("address_id", LongType()),
    StructField("addr", StringType()),
    StructField("str_no", IntegerType()),
    StructField("street", StringType()),
    StructField("city", StringType()),
    StructField("st", StringType()),
    StructField("zip", StringType()),
])

_ADDRESS_FIELDS = ("str_no", "street", "city", "st", "zip")


def parse_address(addresses: DataFrame) -> DataFrame:
    """Each address split into number, street, city, state and zip (NULLs if malformed)."""
    parts = address_parts("addr")
    return addresses.select("address_id", "addr", *[parts[k].alias(k) for k in _ADDRESS_FIELDS])


def unparsed_addresses(parsed: DataFrame) -> DataFrame:
    """Addresses that did not parse."""
    return parsed.where(F.col("str_no").isNull() & F.col("street").isNull()).select(
        "address_id", "addr")


def run_parse_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the parsed address table and the list of unparsed addresses; return the first."""
    folder = work_path(spark, "addresses")
    stored = store_table(parse_address(*read_tables(spark, source_dir, "addresses")),
                         f"{folder}/parsed", ADDRESS_SCHEMA)
    unparsed_addresses(stored).write.parquet(f"{folder}/unparsed")
    return stored


_ADDRESS_RE = r"'^\s*(\d+)\s+([^,]*[^,\s][^,]*),(?:.*,)?\s*([^,]*[^,\s][^,]*),\s*([A-Za-z]{2})\s+(\S+)\s*$'"


def _address_group_sql(i: int) -> str:
    return (f"CASE WHEN regexp_matches(addr, {_ADDRESS_RE}) THEN "
            f"nullif(trim(regexp_extract(addr, {_ADDRESS_RE}, {i})), '') END")


PARSE_ADDRESS_SQL = f"""SELECT address_id, addr,
       CASE WHEN regexp_matches(addr, {_ADDRESS_RE})
            THEN TRY_CAST(regexp_extract(addr, {_ADDRESS_RE}, 1) AS INTEGER) END AS str_no,
       {_address_group_sql(2)} AS street,
       {_address_group_sql(3)} AS city,
       {_address_group_sql(4)} AS st,
       {_address_group_sql(5)} AS zip
FROM addresses"""
