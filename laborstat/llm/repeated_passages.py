"""Remove passages that occur more than once in a corpus.

Every run of ``window`` words gets a Rabin-Karp hash.  Spark counts the hashes
over all texts, and overlapping repeated windows merge into maximal spans,
which are cut out.

A block of texts sends each of its distinct hashes once, sorted, to the bucket
that holds that range of hashes, and gets one bit back for each: does another
block have it, too?  So a passage that a third of all texts share costs its
bucket one entry a block, and no list of repeated hashes is ever gathered.
Two windows count as equal when their 64-bit hashes are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.llm import arrays
from laborstat.llm.corpus import (
    BLOCK_BYTES,
    WHITE_SPACE,
    block_count,
    hashed_block,
    keyed,
    row_and,
)
from laborstat.sources import read_table

WINDOW_WORDS = 35
# Base of the rolling hash; it is odd, so it has an inverse modulo 2^64.
BASE = 0x5851F42D4C957F2D
RESULT = ("text string, n_words long, n_removed long, spans array<struct<first:long,end:long>>")


class BlockWindows:
    """The words and window hashes of one block of texts, in the order of their row keys."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.sort_by("row_key")
        self.data, self.starts = arrays.laid_out(arrays.raw_texts(self.table["text"]))
        self.begin, self.end = arrays.word_spans(self.data, self.starts[-1])
        # Number of the first word of each text; one more at the end.
        self.first_word = np.searchsorted(self.begin, self.starts)
        hashes = arrays.word_hashes(self.data, self.begin, self.end)
        n = len(hashes)
        powers = np.full(n, BASE, np.uint64).cumprod(dtype=np.uint64)
        inverse = np.full(n, pow(BASE, -1, 1 << 64), np.uint64).cumprod(dtype=np.uint64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)))
        starts_whole = np.ones(n, bool)
        for back in range(1, window):  # the last words of a text start no whole window
            late = self.first_word[1:] - back
            starts_whole[late[late >= self.first_word[:-1]]] = False
        self.at = np.flatnonzero(starts_whole)
        self.hashes = arrays.spread((sums[self.at + window] - sums[self.at]) * inverse[self.at])


def _ask(window: int, buckets: int):
    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        distinct = np.unique(BlockWindows(table, window).hashes)
        cuts = arrays.bucket_cuts(distinct, buckets)
        sent = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "bucket": pa.array(sent, pa.int32()),
            "block": pa.array([key[0].as_py()] * len(sent), pa.int32()),
            "data": pa.array([arrays.packed(distinct[cuts[b]:cuts[b + 1]]) for b in sent],
                             pa.binary())})
    return ask


def _count(table: pa.Table) -> pa.Table:
    """For each block's hashes in one bucket: one bit each, set if another block has it."""
    lists = [arrays.unpacked(data) for data in table["data"].to_pylist()]
    hashes = np.concatenate(lists)
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(hashes), bool)
    shared[order[1:][equal]] = True
    shared[order[:-1][equal]] = True
    ends = np.cumsum([len(x) for x in lists])
    answers = [np.packbits(x).tobytes() for x in np.split(shared, ends[:-1])]
    return pa.table({"block": table["block"], "bucket": table["bucket"],
                     "data": pa.array(answers, pa.binary())})


def _cut(window: int, buckets: int):
    def cut(key: tuple[pa.Scalar, ...], texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = BlockWindows(texts, window)
        distinct, number, count = np.unique(block.hashes, return_inverse=True, return_counts=True)
        cuts = arrays.bucket_cuts(distinct, buckets)
        repeated = count > 1
        for bucket, data in zip(answers["bucket"].to_pylist(), answers["data"].to_pylist()):
            low, high = cuts[bucket], cuts[bucket + 1]
            bits = np.unpackbits(np.frombuffer(data, np.uint8), count=high - low)
            repeated[low:high] |= bits.astype(bool)
        at = block.at[repeated[number]]
        gone = arrays.covered(len(block.begin), at, at + window)
        return _result(block, gone)
    return cut


def _cut_bytes(block: BlockWindows, opens: np.ndarray, closes: np.ndarray,
               begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of what goes with each span of words, so that one gap stays in its place.

    The white space after the span goes along; at the end of a text, that before it.
    """
    last = begins[closes + 1]
    low = np.where(last, block.end[opens - 1], block.begin[opens])
    high = np.where(last, block.end[closes], np.append(block.begin, 0)[closes + 1])
    whole = np.flatnonzero(last & begins[opens])
    text = np.searchsorted(block.first_word, opens[whole], side="right") - 1
    low[whole], high[whole] = block.starts[text], block.starts[text + 1] - 1
    return low, high


def _result(block: BlockWindows, gone: np.ndarray) -> pa.Table:
    first = block.first_word
    removed = np.concatenate(([0], np.cumsum(gone)))[first]
    # A span ends with its text, even if the next text begins with a removed word.
    begins = np.zeros(len(gone) + 1, bool)
    begins[first] = True
    opens = np.flatnonzero(gone & (begins[:-1] | ~np.concatenate(([False], gone[:-1]))))
    closes = np.flatnonzero(gone & (begins[1:] | ~np.concatenate((gone[1:], [False]))))
    of_text = np.searchsorted(opens, first)
    offset = np.repeat(first[:-1], np.diff(of_text))
    spans = pa.StructArray.from_arrays(
        [pa.array(opens - offset, pa.int64()), pa.array(closes + 1 - offset, pa.int64())],
        names=["first", "end"])
    cuts = _cut_bytes(block, opens, closes, begins)
    stays = ~arrays.covered(block.starts[-1], *cuts)
    sizes = np.concatenate(([0], np.cumsum(stays)))[block.starts].tolist()
    flat = block.data[:len(stays)][stays].tobytes()
    absent = block.table["text"].is_null().to_pylist()
    texts = [None if null else flat[a:b - 1] for null, a, b in zip(absent, sizes[:-1], sizes[1:])]
    return pa.table({
        "row": block.table["row"],
        "text": pa.array(texts, pa.binary()).cast(pa.string()),
        "n_words": pa.array(np.diff(first), pa.int64()),
        "n_removed": pa.array(np.diff(removed), pa.int64()),
        "spans": pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), spans)})


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS,
                             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut every word that lies in a window of words found elsewhere, too.

    One row per input row: its other columns as ``row``, the ``text`` without
    the removed spans and otherwise byte for byte, ``n_words``, ``n_removed``, and the
    removed ``spans`` as word numbers [first, end).  Windows are judged on the input, so every copy
    of a passage goes, also within one text.  A text that loses all its words
    is empty; a null text stays null; texts shorter than the window stay whole;
    null and repeated ids are rows of their own.
    """
    rows = keyed(documents)
    blocks = block_count(rows, block_bytes)
    placed = rows.withColumn("block", hashed_block(blocks))
    asked = placed.groupBy("block").applyInArrow(
        _ask(window, blocks), "bucket int, block int, data binary")
    answers = asked.groupBy("bucket").applyInArrow(_count, "block int, bucket int, data binary")
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _cut(window, blocks), row_and(rows, RESULT))


def single_spaced(text: Column) -> Column:
    """The words of a text joined by single spaces; null counts as empty."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+", " "))


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated passages of ``documents``: what goes from each, and a digest of the words that stay."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(single_spaced(F.col("text")), 256).alias("kept_sha256"))
