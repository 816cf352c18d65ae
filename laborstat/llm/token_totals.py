"""Token counts by source, language and tokenizer, kept up to date by signed changes.

A store is a folder with two tables: ``changes`` (summed per batch and group)
and ``commits`` (which write of a batch counts).  A batch takes effect with its
row in ``commits``.  Writing it again, after a failure or by mistake, adds rows
that no total reads, so every batch counts once.  Nothing is ever rewritten.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.llm.sentence_pieces import MODEL_FILE, ROWS_AT_ONCE, Pieces, read_model
from laborstat.session import work_path
from laborstat.sources import read_table

GROUP = ("source", "lang", "tokenizer")
CHANGES = "batch string, attempt string, source string, lang string, tokenizer string, docs long, tokens long"


def count_tokens(documents: DataFrame, model: bytes, tokenizer: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens`` of every text.

    Begin and end ids do not count, so a null or empty text has no tokens.
    """
    rows = documents.select("doc_id", "source", "lang", "text")
    shared = documents.sparkSession.sparkContext.broadcast(model)  # one vocabulary, half a megabyte

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = pieces.encode([text or "" for text in batch.column(3).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array([len(x) // 4 - 2 for x in ids], pa.int64())],
                    names=["doc_id", "source", "lang", "tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, source string, lang string, tokens long").select(
        "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens")


def tokenizer_version(model: bytes, name: str = MODEL_FILE) -> str:
    """The model's name and a digest of its content, so that a changed model counts apart."""
    return f"{name}@{hashlib.sha256(model).hexdigest()[:12]}"


def signed(counts: DataFrame, sign: int = 1) -> DataFrame:
    """Counts as inserts (sign 1) or deletes (sign -1)."""
    return counts.select(*GROUP, F.lit(sign).cast("long").alias("docs"), (F.col("tokens") * sign).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """The changes that turn the counts ``before`` into those ``after``, in any group."""
    return signed(before, -1).union(signed(after))


def commit(store: str, batch: str, changes: DataFrame) -> None:
    """Add one batch of signed changes; a batch that was committed before changes nothing."""
    attempt = uuid.uuid4().hex
    summed = changes.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    summed.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *GROUP, "docs", "tokens"
                  ).write.mode("append").parquet(f"{store}/changes")
    # One row in one file: Spark moves it into place whole or not at all.
    (changes.sparkSession.range(1, numPartitions=1)
     .select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at"))
     .write.mode("append").parquet(f"{store}/commits"))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``docs`` and ``tokens`` of every group that has any, over all committed batches.

    A null source or language is a group of its own.
    """
    changes = spark.read.schema(CHANGES).parquet(f"{store}/changes")
    commits = spark.read.schema("batch string, attempt string, at timestamp").parquet(f"{store}/commits")
    valid = commits.groupBy("batch").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))
    return (changes.join(valid, ["batch", "attempt"]).groupBy(*GROUP)
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .where("docs != 0 OR tokens != 0"))


def run_token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commit all ``documents`` to a new store as its first batch, and read the totals."""
    store = work_path(spark, "token-totals")
    documents = read_table(spark, source_dir, "documents")
    model = read_model()
    commit(store, "documents", signed(count_tokens(documents, model, tokenizer_version(model))))
    return totals(spark, store)
