"""Table steps: declare, fill, widen and store result tables.

The agency's workflow creates typed tables, inserts query results into them
and widens them with new columns.  Here a table is a Parquet folder with a
declared schema: ``create_table`` writes the empty typed table,
``insert_rows`` appends a result converted positionally to the declared types,
and ``add_columns`` widens a DataFrame with typed NULL columns.  Updates are
new DataFrames written to new locations; nothing is changed in place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborstat.functions import text_length


def fit_length(column: Column, name: str, length: int) -> Column:
    """``column`` checked against a declared text length (``VARCHAR(length)``).

    A value that fits, or NULL, is kept.  A longer one loses just enough
    trailing spaces to fit, and if it still does not fit the query fails,
    naming the column, as an insert into a declared-length column does.
    """
    n = F.length(column)
    return (F.when(column.isNull() | (n <= length), column)
            .when(text_length(column) <= length, F.substring(column, 1, length))
            .otherwise(F.raise_error(F.lit(f"{name} is longer than {length} characters"))))


def conform(df: DataFrame, schema: StructType,
            lengths: Mapping[str, int] | None = None) -> DataFrame:
    """``df``'s columns, by position, cast to ``schema``'s names and types.

    ``lengths`` gives the declared length of text columns, by name; see
    ``fit_length``.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"{len(df.columns)} columns do not fit a table of {len(schema.fields)}")
    lengths = lengths or {}
    columns = []
    for c, f in zip(df.columns, schema.fields):
        column = F.col(c).cast(f.dataType)
        if f.name in lengths:
            column = fit_length(column, f.name, lengths[f.name])
        columns.append(column.alias(f.name))
    return df.select(*columns)


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Write an empty table with ``schema`` at ``path``."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def insert_rows(df: DataFrame, path: str, schema: StructType,
                lengths: Mapping[str, int] | None = None) -> None:
    """Append ``df`` to the table at ``path``, converting to its types and lengths."""
    conform(df, schema, lengths).write.mode("append").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by these steps with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def store_table(df: DataFrame, path: str, schema: StructType,
                partition_by: tuple[str, ...] = (),
                lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Create the table, insert ``df`` and return the stored rows.

    ``partition_by`` names columns to lay the folder out by, so later reads
    that filter on them skip whole folders.  ``lengths`` gives declared text
    lengths (see ``fit_length``).
    """
    spark = df.sparkSession
    rows = conform(df, schema, lengths)
    if partition_by:
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return spark.read.parquet(path).select(*schema.fieldNames())
    create_table(spark, path, schema)
    insert_rows(rows, path, schema)
    return read_stored(spark, path, schema)


def add_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Widen ``df`` with NULL columns of the given SQL types."""
    return df.withColumns({name: F.lit(None).cast(t) for name, t in columns.items()})
