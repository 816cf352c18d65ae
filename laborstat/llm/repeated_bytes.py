"""Remove long byte strings that a corpus has held before, with a sparse suffix array.

A string of ``LENGTH`` bytes goes if it also starts earlier: in a text with a
smaller key, or earlier in the same text.  A full suffix array would need an
entry for every byte.  This one sorts only the suffixes that can matter:

1. Every string is assigned to one anchor inside it, the place whose next
   ``ANCHOR`` bytes hash lowest.  Equal strings have equal anchors.  Neighbouring
   strings share anchors, so there is one suffix for about 35 bytes of text.
2. Blocks of texts send each distinct anchor once to a bucket and hear whether
   it is unique (nothing there repeats), whether all around it is a copy of
   something earlier, or whether only part of it may be.
3. Only the last kind is sorted.  Splitters that Spark samples range-partition
   the suffixes by their leading bytes, so suffixes that begin alike meet in
   one partition and none has to be compared across a boundary.  There a
   multikey quicksort over eight bytes at a time finds the equal strings.

Only the first two steps compare hashes, of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.llm import arrays
from laborstat.llm.corpus import block_count, hashed_block, keyed, row_and
from laborstat.sources import read_table

LENGTH = 100
ANCHOR = 32
LEAD = 16
# Text bytes of a block: several numbers are held for each byte of it.
BLOCK_BYTES = 4 << 20
# Strings whose hashes are computed at once; their arrays fit a processor's cache.
TILE = 1 << 17
UNIQUE, COPY, PARTLY = 0, 1, 2
# The bucket number of rows that carry spans instead of answers.
SPANS = -1
ANSWER = "block int, bucket int, data binary"
U64 = np.uint64


class BlockSegments:
    """The anchors of one block of texts, each with the strings [low, high] assigned to it."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by("row_key")
        self.data, self.starts = arrays.laid_out(arrays.raw_texts(self.table["text"]))
        ends = self.starts[1:] - 1
        long = ends - self.starts[:-1] >= LENGTH
        whole = arrays.covered(self.starts[-1], self.starts[:-1][long], ends[long] - LENGTH + 1)
        found = [_anchors(self.data, low, whole[low:low + TILE])
                 for low in range(0, len(whole), TILE)]
        self.key, self.around, self.anchor, self.low, self.high = (
            np.concatenate(columns) for columns in zip(*found))
        # Of equal segments the first one speaks for the block; the others are copies.
        order = np.lexsort((self.around, self.key))
        new = np.ones(len(order), bool)
        new[1:] = ((self.key[order[1:]] != self.key[order[:-1]])
                   | (self.around[order[1:]] != self.around[order[:-1]]))
        self.first = first = order[new]
        self.distinct = self.key[first], self.around[first]
        self.number = np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(new) - 1
        self.owner = self.table["row_key"].to_numpy()[self.text_of(self.low[first])]

    def text_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, at, side="right") - 1

    def statuses(self, answers: pa.Table, buckets: int) -> np.ndarray:
        """The answer for each distinct segment."""
        cuts = arrays.bucket_cuts(self.distinct[0], buckets)
        status = np.zeros(len(self.first), np.uint8)
        for bucket, data in zip(answers["bucket"].to_pylist(), answers["data"].to_pylist()):
            if bucket != SPANS:
                status[cuts[bucket]:cuts[bucket + 1]] = np.frombuffer(data, np.uint8)
        return status


def _anchors(data: np.ndarray, low: int, whole: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, hash of the surroundings, and place of each anchor of the strings from ``low`` on."""
    n = len(whole)
    part = np.pad(data[low:low + n + LENGTH], (0, max(0, low + n + LENGTH - len(data))))
    hashes = {1: arrays.spread(np.arange(1, 257, dtype=np.uint64))[part]}
    size = 1
    while size < 64:  # a hash of 2n bytes is made of those of n bytes
        half = hashes[size]
        joined = half[:-size] * arrays.SPREAD[0] + half[size:]
        hashes[2 * size] = joined ^ (joined >> U64(29))
        size *= 2
    strings = ((hashes[64][:n] * arrays.SPREAD[1] + hashes[32][64:64 + n]) * arrays.SPREAD[2]
               + hashes[4][96:96 + n])
    # The lowest hash and, of equal ones, the first: place and hash in one number.
    least = (hashes[32] >> U64(32) << U64(32)) + np.arange(len(hashes[32]), dtype=np.uint64)
    size, span = 1, LENGTH - ANCHOR + 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[span - size:span - size + n])
    at = np.flatnonzero(whole)
    anchor = (least[at] & U64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    lowest, highest = at[first], at[np.append(first[1:], len(at)) - 1] if len(at) else at
    around = arrays.spread(strings[lowest] ^ arrays.spread(
        strings[highest] + (highest - lowest).astype(np.uint64)))
    return hashes[32][anchor[first]], around, anchor[first] + low, lowest + low, highest + low


def _ask(buckets: int):
    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = BlockSegments(table)
        keys, around = block.distinct
        cuts = arrays.bucket_cuts(keys, buckets)
        sent = np.flatnonzero(np.diff(cuts))
        planes = lambda x: np.ascontiguousarray(x.view(np.uint8).reshape(-1, 8).T).tobytes()
        parts = [slice(cuts[b], cuts[b + 1]) for b in sent]
        return pa.table({
            "bucket": pa.array(sent, pa.int32()),
            "block": pa.array([key[0].as_py()] * len(sent), pa.int32()),
            "keys": pa.array([arrays.packed(keys[part]) for part in parts], pa.binary()),
            "around": pa.array([around[part].tobytes() for part in parts], pa.binary()),
            "owners": pa.array([planes(block.owner[part]) for part in parts], pa.binary())})
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """For each segment of one bucket: UNIQUE, COPY of an earlier one, or PARTLY shared."""
    lists = [arrays.unpacked(data) for data in table["keys"].to_pylist()]
    keys = np.concatenate(lists)
    around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint64)
    owners = np.concatenate([
        np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()
        for data in table["owners"].to_pylist()])
    order = np.lexsort((owners, around, keys))
    keys, around = keys[order], around[order]
    new_key = np.concatenate(([True], keys[1:] != keys[:-1]))
    new = new_key | np.concatenate(([True], around[1:] != around[:-1]))
    number = np.cumsum(new_key) - 1
    kinds = np.bincount(number, weights=new)[number]
    status = np.empty(len(keys), np.uint8)
    status[order] = np.where(new, np.where(kinds > 1, PARTLY, UNIQUE), COPY)
    ends = np.cumsum([len(x) for x in lists])
    return pa.table({"block": table["block"], "bucket": table["bucket"], "data": pa.array(
        [part.tobytes() for part in np.split(status, ends[:-1])], pa.binary())})


def _suffixes(buckets: int):
    def suffixes(key: tuple[pa.Scalar, ...], texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The suffixes still to sort, each with the strings around its anchor."""
        block = BlockSegments(texts)
        segment = block.first[block.statuses(answers, buckets) == PARTLY]
        low, end = block.low[segment], block.high[segment] + LENGTH
        flat = block.data.tobytes()
        text = block.text_of(low)
        cut = lambda a, b: pa.array(map(flat.__getitem__, map(slice, a.tolist(), b.tolist())), pa.binary())
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(segment), pa.int32()),
            "row_key": block.table["row_key"].take(pa.array(text)),
            "at": pa.array(low - block.starts[text], pa.int64()),
            "ahead": pa.array(block.anchor[segment] - low, pa.int64()),
            "lead": cut(block.anchor[segment], block.anchor[segment] + LEAD),
            "body": cut(low, end)})
    return suffixes


def string_groups(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A number for each string data[at:at + length]; equal strings, and only they, share it.

    Multikey quicksort with eight bytes as one character: a string takes part
    in the next comparison only while others are still equal to it.
    """
    view = arrays.eight_bytes(data, ">")
    group, used = np.zeros(len(at), np.int64), 0
    rest = np.arange(len(at))
    for depth in range(0, length, 8):
        if not len(rest):
            break
        part = view[at[rest] + min(depth, length - 8)].astype(np.uint64)
        order = np.lexsort((part, group[rest]))
        rest, part = rest[order], part[order]
        before = group[rest]
        new = np.ones(len(rest), bool)
        new[1:] = (part[1:] != part[:-1]) | (before[1:] != before[:-1])
        number = np.cumsum(new)
        group[rest] = used + number
        used += number[-1]
        rest = rest[np.bincount(number)[number] > 1]
    return group


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of strings, among suffixes of one range of leads, that another one has earlier."""
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    bodies = table["body"].to_pylist()
    data = np.frombuffer(b"".join([*bodies, bytes(8)]), np.uint8)
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
    begins, strings = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    block, row_key, at, ahead = (table[name].to_numpy() for name in ("block", "row_key", "at", "ahead"))
    found = []
    # Equal strings have their anchors equally far ahead, so each distance is compared by itself.
    for distance in range(LENGTH - ANCHOR + 1):
        skip = ahead - distance
        body = np.flatnonzero((skip >= 0) & (skip < strings))
        skip = skip[body]
        group = string_groups(data, begins[body] + skip, LENGTH)
        order = np.lexsort((at[body] + skip, row_key[body], group))
        later = order[1:][group[order[1:]] == group[order[:-1]]]
        found.append(np.column_stack((block[body[later]], row_key[body[later]], at[body[later]] + skip[later])))
    found = np.concatenate(found)
    if not len(found):
        return
    found = found[np.lexsort(found.T[::-1])]
    blocks, cuts = np.unique(found[:, 0], return_index=True)
    yield pa.RecordBatch.from_pydict({
        "block": pa.array(blocks, pa.int32()), "bucket": pa.array([SPANS] * len(blocks), pa.int32()),
        "data": pa.array([_runs(part[:, 1:]).tobytes() for part in np.split(found, cuts[1:])], pa.binary())})


def _runs(found: np.ndarray) -> np.ndarray:
    """Rows (row_key, first, last) for sorted rows (row_key, place)."""
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found, axis=0) != (0, 1)).any(axis=1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found)) - 1
    return np.column_stack((found[first], found[last, 1]))


def _cut(buckets: int):
    def cut(key: tuple[pa.Scalar, ...], texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = BlockSegments(texts)
        copies = (block.statuses(answers, buckets) == COPY)[block.number]
        repeated = np.ones(len(block.number), bool)
        repeated[block.first] = False
        gone = np.flatnonzero(copies | repeated)
        low, high = [block.low[gone]], [block.high[gone]]
        keys = block.table["row_key"].to_numpy()
        for bucket, data in zip(answers["bucket"].to_pylist(), answers["data"].to_pylist()):
            if bucket == SPANS:
                row_key, first, last = np.frombuffer(data, np.int64).reshape(-1, 3).T
                start = block.starts[np.searchsorted(keys, row_key)]
                low.append(start + first)
                high.append(start + last)
        size = block.starts[-1]
        removed = arrays.covered(size, np.concatenate(low), np.concatenate(high) + LENGTH)
        stays = ~removed
        stays[block.starts[1:] - 1] = False  # the line feed after each text
        total = lambda marks: np.add.reduceat(marks, block.starts[:-1], dtype=np.int64)
        ends = np.cumsum(total(stays))
        flat = block.data[:size][stays].tobytes()
        return pa.table({
            "row": block.table["row"],
            "kept": pa.array([flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], pa.binary()),
            "n_bytes": pa.array(np.diff(block.starts) - 1, pa.int64()),
            "n_removed": pa.array(total(removed), pa.int64()),
            "n_spans": pa.array(total(np.diff(removed, prepend=False) & removed), pa.int64())})
    return cut


def remove_repeated_bytes(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut every byte that lies in a string of 100 bytes which also starts earlier.

    One row per input row: its other columns as ``row``, the remaining bytes as
    ``kept`` (binary, as a character may lose some of its bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans``.  Earlier means a smaller id, or an earlier
    place in the same text.  Strings are judged on the input and never run
    from one text into the next.  Null counts as empty; texts under 100 bytes
    stay whole.  Rows with null or repeated ids are ordered by id and text,
    null ids first.
    """
    rows = keyed(documents)
    blocks = block_count(rows, block_bytes)
    placed = rows.withColumn("block", hashed_block(blocks))
    asked = placed.groupBy("block").applyInArrow(
        _ask(blocks), "bucket int, block int, keys binary, around binary, owners binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, ANSWER)
    suffixes = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _suffixes(blocks), "block int, row_key long, at long, ahead long, lead binary, body binary")
    spans = suffixes.repartitionByRange(blocks, "lead").mapInArrow(_compare, ANSWER)
    return placed.groupBy("block").cogroup(answers.union(spans).groupBy("block")).applyInArrow(
        _cut(blocks), row_and(rows, "kept binary, n_bytes long, n_removed long, n_spans long"))


def run_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated byte strings of ``documents``: what goes from each, and a digest of what stays."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(documents).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
