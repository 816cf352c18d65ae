"""The delivered tables: one Parquet file (or folder) per table in a source folder.

Reading is lazy: a job that touches two columns scans two columns, and its
year filters reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the tables a source folder holds.
TABLES = (
    "observations",
    "observations_extract",
    "series",
    "industries",
    "supersectors",
    "data_types",
    "seasonals",
    "periods",
    "release_lines",
    "addresses",
)


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one delivered table."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read several delivered tables, in the order named."""
    return [read_table(spark, source_dir, name) for name in names]
