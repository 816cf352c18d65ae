"""Find benchmark items inside documents.

An item counts as found when a document holds at least 80 % of its shingles of
five words.  MinHash narrows the search: the items are partitioned by size,
and each partition has its own number of minimum hashes and of hits that a
document with the whole or most of the item shows.  A short item is looked up
with all its shingles, so it is found inside a document of any length.  The
exact shingles then confirm each pair.

Everything is built-in column expressions and joins.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.llm.corpus import keyed, unkeyed, where_measured
from laborstat.operators import broadcast_if_small
from laborstat.sources import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Largest number of shingles in a partition, and its number of minimum hashes.
SIZE_PARTITIONS = ((32, 32), (256, 48), (1 << 31, 64))
# Chance that a document with just enough of an item shows too few hits.
MISSED = 1e-9
# Minimum hashes that one broadcast holds; further items follow in blocks.
BROADCAST_HASHES = 500_000


def _hits(minima: int, containment: float) -> int:
    """Hits among ``minima`` hashes that only a share MISSED of true matches fails to reach."""
    below = 0.0
    for hits in range(minima + 1):
        below += comb(minima, hits) * containment**hits * (1 - containment)**(minima - hits)
        if below > MISSED:
            return max(1, hits)
    return minima


def words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(parts, "")


def _shingles(of: str, kind: str, size: int = SHINGLE_WORDS) -> Column:
    """Distinct runs of ``size`` words of the array column ``of``: as ``hash`` or as ``text``."""
    each = {"hash": "xxhash64({})", "text": "concat_ws(' ', {})"}[kind].format(
        ", ".join(f"{of}[i + {k}]" for k in range(size)))
    return F.array_distinct(F.expr(
        f"IF(size({of}) < {size}, array(), transform(sequence(0, size({of}) - {size}), i -> {each}))"))


def _signatures(items: DataFrame, containment: float) -> DataFrame:
    """(item, hash, hits): each item's minimum hashes, and how many of them must be found."""
    size = F.size("hashes")
    minima, hits = F.lit(None), F.lit(None)
    for most, number in reversed(SIZE_PARTITIONS):
        minima = F.when(size <= most, number).otherwise(minima)
        hits = F.when(size <= most, _hits(number, containment)).otherwise(hits)
    # With all shingles in the signature, the share itself is the bound.
    hits = F.when(size <= minima, F.ceil(size * containment)).otherwise(hits)
    return (items.select("item", "hashes", minima.alias("minima"), hits.cast("int").alias("hits"))
            .select("item", "hits", F.explode(F.expr("slice(sort_array(hashes), 1, minima)")).alias("hash")))


def _short_items(rows: DataFrame, items: DataFrame) -> DataFrame | None:
    """Items with fewer words than a shingle, found where a document has all their words in a row."""
    short = items.where(F.size("w").between(1, SHINGLE_WORDS - 1)).select(
        "item_id", F.size("w").alias("size"), F.concat_ws(" ", "w").alias("run"))
    sizes = [size for size, in short.select("size").distinct().collect()]
    if not sizes:
        return None
    runs = F.concat(*[_shingles("w", "text", size) for size in sizes])
    return (rows.select("row_key", words(F.col("text")).alias("w")).select("row_key", F.explode(runs).alias("run"))
            .join(broadcast_if_small(short), "run")
            .select("row_key", "item_id", F.lit(1).alias("n_shingles"), F.lit(1).alias("n_found"),
                    F.lit(1.0).alias("containment")))


def find_items(rows: DataFrame, benchmark: DataFrame,
               containment: float = CONTAINMENT) -> DataFrame:
    """(row_key, item_id, n_shingles, n_found, containment) of every item found in a document.

    ``rows`` has ``row_key`` and ``text``.  Case, punctuation and white space
    do not matter.  An item with fewer words than a shingle is one shingle.
    Null and empty items are never found; equal items are each found.
    """
    items = keyed(benchmark, "item_id").select(
        F.col("row_key").alias("item"), F.col("row.item_id").alias("item_id"), words(F.col("text")).alias("w"))
    signatures = _signatures(items.select("item", _shingles("w", "hash").alias("hashes")), containment)
    blocks = max(1, ceil(signatures.count() / BROADCAST_HASHES))
    hashes = (rows.select("row_key", words(F.col("text")).alias("w"))
              .select("row_key", F.explode_outer(_shingles("w", "hash")).alias("hash")))
    candidates = reduce(DataFrame.union, [
        hashes.join(F.broadcast(signatures.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)), "hash")
        .groupBy("row_key", "item").agg(F.count("*").alias("found"), F.first("hits").alias("hits"))
        .where("found >= hits").select("row_key", "item")
        for block in range(blocks)])
    shared = F.size(F.array_intersect("shingles", "wanted"))
    checked = (rows.join(candidates, "row_key")
               .join(items.select("item", "item_id", _shingles("w", "text").alias("wanted")), "item")
               .withColumn("w", words(F.col("text"))).withColumn("shingles", _shingles("w", "text"))
               .select("row_key", "item_id", F.size("wanted").alias("n_shingles"), shared.alias("n_found"))
               .withColumn("containment", F.col("n_found") / F.col("n_shingles")))
    found = where_measured(checked, F.col("n_found") >= F.ceil(F.col("n_shingles") * containment))
    short = _short_items(rows, items)
    return found if short is None else found.unionByName(short)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_id`` of every benchmark item found in a document, with the counts.

    Null and repeated document ids are rows of their own; a null text holds
    nothing.  A document without benchmark text has no rows.
    """
    rows = keyed(documents)
    found = find_items(rows.select("row_key", "text"), benchmark)
    return found.join(rows.select("row_key", "row.doc_id"), "row_key").select(
        "doc_id", "item_id", "n_shingles", "n_found", "containment")


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, unchanged."""
    rows = keyed(documents)
    found = find_items(rows.select("row_key", "text"), benchmark).select("row_key").distinct()
    return unkeyed(rows.join(found, "row_key", "left_anti"), documents)


def run_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return contaminated(read_table(spark, source_dir, "documents").select("doc_id", "text"),
                        read_table(spark, source_dir, "benchmark"))
