"""Group near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints within two bits of each other agree in at least six of their
eight bytes.  So each distinct fingerprint is looked up under every choice of
six bytes; a choice leaves 16 bits free and no lookup key can have more than
65,536 of them, however many texts are copies.  Under one key the fingerprints
are compared bit-sliced: bit planes stand vertically, carry-save counters add
up the differing bits of 64 fingerprints at a time, and a block is abandoned
once all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from laborstat.llm import arrays
from laborstat.llm.corpus import keyed, unkeyed
from laborstat.session import work_path
from laborstat.sources import read_table

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
# Shingles whose bits are counted at once, and comparisons of 64 held at once.
SHINGLES_AT_ONCE = 1 << 16
BLOCKS_AT_ONCE = 1 << 18
KEYS_PER_BIN = 1 << 20
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """64 bits; each is 1 if set in over half of the shingles' hashes.  No words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    parts = map(joined.__getitem__, map(slice, begins[:n].tolist(), ends[-n:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        some = hashes[at:at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's bits as a long) of every row."""
    rows = documents.select("doc_id", "text")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle) for text in arrays.raw_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["doc_id", "print"])

    return rows.mapInArrow(
        convert, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long")


def _exceeds(digits: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits whose vertical counter is above ``radius``."""
    above, equal = np.zeros_like(digits[0]), np.full_like(digits[0], ALL)
    for place in reversed(range(len(digits))):
        if radius >> place & 1:
            equal &= digits[place]
        else:
            above |= equal & digits[place]
            equal &= ~digits[place]
    return above


def close_pairs(prints: np.ndarray, group_end: np.ndarray,
                radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions i < j < group_end[i] of fingerprints at most ``radius`` bits apart."""
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = np.pad(bits, ((0, -n % 64), (0, 0)))
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    first = np.arange(1, n + 1) // 64
    blocks = np.where(group_end > np.arange(1, n + 1), (group_end - 1) // 64 - first + 1, 0)
    ends = np.cumsum(blocks)
    for low in range(0, int(ends[-1]) if n else 0, BLOCKS_AT_ONCE):
        task = np.arange(low, min(low + BLOCKS_AT_ONCE, int(ends[-1])))
        row = np.searchsorted(ends, task, side="right")
        block = first[row] + task - (ends[row] - blocks[row])
        # Only later fingerprints of the row's own group count.
        after = np.maximum(row + 1 - block * 64, 0).astype(np.uint64)
        spare = np.maximum(block * 64 + 64 - group_end[row], 0).astype(np.uint64)
        over = ~((ALL << after) & (ALL >> spare))
        digits = [np.zeros_like(over) for _ in range(int(radius + 1).bit_length())]
        for plane in range(0, 64, 2):
            # Two planes enter the lowest digit at once; what overflows it moves up.
            x, y = (planes[plane + k][block] ^ np.where(
                prints[row] >> np.uint64(plane + k) & np.uint64(1), ALL, np.uint64(0)) for k in (0, 1))
            either = x ^ y
            carry, digits[0] = (x & y) | (digits[0] & either), digits[0] ^ either
            for place in range(1, len(digits)):
                digits[place], carry = digits[place] ^ carry, digits[place] & carry
            over |= carry
            if plane % 8 == 6:
                over |= _exceeds(digits, radius)
                alive = over != ALL
                row, block, over = row[alive], block[alive], over[alive]
                digits = [digit[alive] for digit in digits]
        hits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        task, bit = np.nonzero(hits)
        yield row[task], block[task] * 64 + bit


def _link(radius: int):
    def link(table: pa.Table) -> pa.Table:
        """Spanning links (print, root) among the close fingerprints of one bin of keys."""
        prints = table["print"].to_numpy()
        kind, key = table["kind"].to_numpy(), table["key"].to_numpy()
        order = np.lexsort((prints, key, kind))
        prints, kind, key = prints[order], kind[order], key[order]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (kind[1:] != kind[:-1])))
        starts = np.append(np.flatnonzero(new), len(new))
        group = np.cumsum(new) - 1
        some = np.diff(starts)[group] > 1
        prints, group = prints[some], group[some]
        distinct, number = np.unique(prints, return_inverse=True)
        root = np.arange(len(distinct))
        group_end = np.searchsorted(group, group, side="right")
        for i, j in close_pairs(prints.view(np.uint64), group_end, radius):
            a, b = number[i], number[j]
            while (root[a] != root[b]).any():
                least = np.minimum(root[a], root[b])
                np.minimum.at(root, root[a], least)
                np.minimum.at(root, root[b], least)
                while (root != root[root]).any():
                    root = root[root]
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"node": distinct[linked], "low": distinct[root[linked]]})
    return link


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(node, low) with node > low: enough links to join all fingerprints within ``radius``.

    ``prints`` holds distinct fingerprints.  Every pair within the radius ends
    up joined by a path of links, though not every pair is a row.
    """
    masks = [sum(0xFF << 8 * byte for byte in kept) for kept in combinations(range(8), 8 - radius)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    bins = max(1, -(-prints.count() * len(masks) // KEYS_PER_BIN))
    keys = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col("print").bitwiseAND(F.lit(mask)).alias("key"))
        for kind, mask in enumerate(signed)]))
    return (prints.select("print", keys.alias("k")).select("print", "k.kind", "k.key")
            .withColumn("bin", F.pmod(F.xxhash64("kind", "key"), F.lit(bins)))
            .groupBy("bin").applyInArrow(_link(radius), "node long, low long").distinct())


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def roots(edges: DataFrame) -> DataFrame:
    """(node, low): each linked node with the least node of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least neighbour, then its smaller ones.  Each round is
    stored, so a lost executor costs one round at most.
    """
    edges, before = _stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        large = (both.where("low > node").join(least, "node")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(least, "node").where("low > least").select(F.col("low").alias("node"), "least")
                 .union(least).distinct().toDF("node", "low"))
        edges = _stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE_WORDS,
                          radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every row.

    Texts link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that a text reaches over any number of
    links, its own included.  Words are compared with A-Z lower-cased.  Null,
    empty and blank texts have the fingerprint 0 and link like any other.  One
    row per input row, also for repeated ids; null ids get a component but
    never name one.
    """
    prints = _stored(fingerprints(documents, shingle), "fingerprints")
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    joined = roots(links(classes.select("print"), radius))
    rooted = (classes.join(joined, F.col("print") == F.col("node"), "left")
              .select("print", "first_id", F.coalesce("low", "print").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.select("print", "root").join(named, "root").drop("root"), "print").select(
        "doc_id", "print", "component_id")


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: the first of each group stays."""
    rows = keyed(documents)
    groups = near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key"))
    return unkeyed(rows.join(first, "row_key", "left_semi"), documents)
