"""Row keys and blocks: how operators that compare all texts lay out a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborstat.session import work_path

# Text bytes that one task takes at a time, on average; a longer text makes its block larger.
BLOCK_BYTES = 8 << 20
WHITE_SPACE = " \t\n\x0b\f\r"


def keyed(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``row_key`` (unique long), ``text``, and all other columns of every row as ``row``.

    Where the ids are unique numbers they are the keys.  Otherwise (null or
    repeated ids, ids of another type) the rows are numbered in the order of
    id and text, null ids first, and stored once so that every later read
    sees the same keys.
    """
    others = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    rows = documents.select(F.col(id_column).alias("row_key"), F.struct(*others).alias("row"), "text")
    whole = isinstance(rows.schema["row_key"].dataType, (T.LongType, T.IntegerType, T.ShortType))
    if whole and rows.groupBy("row_key").count().where("count > 1 OR row_key IS NULL").isEmpty():
        return rows.withColumn("row_key", F.col("row_key").cast("long"))
    path = work_path(documents.sparkSession, "keyed")
    (rows.orderBy("row_key", "text").withColumn("row_key", F.monotonically_increasing_id())
     .write.parquet(path))
    return documents.sparkSession.read.parquet(path)


def block_count(rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``block_bytes`` the texts fill."""
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-total // block_bytes))


def hashed_block(blocks: int) -> Column:
    """A row's block when the order of rows does not matter: texts of any source mix evenly."""
    return F.pmod(F.xxhash64("row_key"), F.lit(blocks)).cast("int")


def row_and(rows: DataFrame, columns: str) -> T.StructType:
    """The schema of ``row`` as it is in ``rows``, followed by the columns declared."""
    return T.StructType([rows.schema["row"], *T.DataType.fromDDL(columns).fields])


def unkeyed(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Rows as :func:`keyed` returns them, with the columns of ``documents`` again."""
    return rows.select(*[
        F.col("text") if name == "text" else F.col("row").getField(name).alias(name)
        for name in documents.columns])


def where_measured(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are costly to compute.

    Spark moves a plain filter below the columns it tests and computes them
    there once for each mention.  It does not move a filter on the task number.
    """
    return (rows.withColumn("task", F.spark_partition_id())
            .where(condition & (F.col("task") >= 0)).drop("task"))
