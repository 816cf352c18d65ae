"""Raw delivered tables: tab-separated text files with a header line.

The agency publishes each table as a text file whose fields are separated by
tabs and padded with spaces.  ``read_delivered`` reads such files with
Spark's CSV source (splittable, so a large file is read by many tasks) under
a declared schema; nothing is inferred.  A field that does not convert to
its type becomes NULL, and the raw line of such a row is kept in
``_corrupt_record`` when ``keep_corrupt`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Declared schemas of the delivered text files, by table name.
DELIVERED_SCHEMAS = {
    "observations": "series_id string, year int, period string, value decimal(18,3), "
                    "footnote_codes string",
    "series": "series_id string, supersector_code bigint, industry_code bigint, "
              "data_type_code bigint, seasonal string, series_title string, "
              "footnote_codes string, begin_year int, begin_period string, end_year int, "
              "end_period string",
    "industries": "industry_code bigint, naics_code string, publishing_status string, "
                  "industry_name string, display_level int, selectable string, "
                  "sort_sequence bigint",
    "supersectors": "supersector_code bigint, supersector_name string",
    "data_types": "data_type_code bigint, data_type_text string",
    "seasonals": "seasonal_code string, seasonal_text string",
    "periods": "period string, month_abbr string, month string",
}

CORRUPT_COLUMN = "_corrupt_record"


def delivered_schema(name: str, keep_corrupt: bool = False) -> StructType:
    """The declared schema of delivered table ``name``."""
    schema = StructType.fromDDL(DELIVERED_SCHEMAS[name])
    if keep_corrupt:
        schema = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType())])
    return schema


def read_delivered(spark: SparkSession, path: str, name: str,
                   keep_corrupt: bool = False) -> DataFrame:
    """Typed rows of the delivered files of table ``name`` at ``path``.

    Text fields are trimmed of the padding; ids and periods are left as
    delivered, since every job compares them trimmed and upper-cased.
    """
    schema = delivered_schema(name, keep_corrupt)
    reader = (spark.read.schema(schema)
              .option("sep", "\t").option("header", True)
              .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
              .option("mode", "PERMISSIVE"))
    if keep_corrupt:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    df = reader.csv(path)
    return df.select(*[F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
                       and f.name != CORRUPT_COLUMN else F.col(f.name) for f in schema.fields])
