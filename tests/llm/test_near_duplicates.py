"""Fingerprints, close pairs and components against plain loops."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from laborstat.llm import near_duplicates
from laborstat.llm.near_duplicates import close_pairs, fingerprint, links, near_duplicate_groups, roots
from tests.llm.builders import documents, prose


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(part, 42) for part in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprint_equals_definition(monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_AT_ONCE", 7)
    for text in ["", " \n", "One", "one TWO", "É A b\x0bc", prose(1, 50), "a " * 100]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_close_pairs(monkeypatch, radius):
    monkeypatch.setattr(near_duplicates, "BLOCKS_AT_ONCE", 50)
    rng = random.Random(radius)
    prints = [rng.choice([0, 2**64 - 1, 12345]) ^ sum(1 << rng.randrange(64) for _ in range(3))
              & (2**64 - 1) for _ in range(300)]
    ends = np.repeat([1, 3, 150, 151, 300], [1, 2, 147, 1, 149])
    got = {(int(i), int(j)) for a, b in close_pairs(np.array(prints, np.uint64), ends, radius)
           for i, j in zip(a, b)}
    assert got == {(i, j) for i in range(300) for j in range(i + 1, ends[i])
                   if (prints[i] ^ prints[j]).bit_count() <= radius}


def test_links_join_all_close_prints(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "KEYS_PER_BIN", 500)
    rng = random.Random(9)
    prints = {0, 2**64 - 1}
    for _ in range(250):  # chains of small changes, and prints without a neighbour
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
        prints.add(rng.getrandbits(64))
    prints = sorted(np.array(sorted(prints), np.uint64).view(np.int64).tolist())
    found = {r.node: r.low for r in roots(links(spark.createDataFrame(
        [(p,) for p in prints], "print long"))).collect()}
    expected = plain_components([p % 2**64 for p in prints], 2)
    assert [found.get(p, p) for p in prints] == [prints[g] for g in expected]


def test_long_chain_has_one_root(spark):
    chain = spark.range(60).select((F.col("id") + 1).alias("node"), F.col("id").alias("low"))
    assert {(r.node, r.low) for r in roots(chain).collect()} == {(i, 0) for i in range(1, 61)}


def test_groups_of_texts(spark):
    text = prose(2, 400)
    rows = [(7, text), (3, text.upper().replace("É", "é").replace("Ï", "ï")), (9, prose(3, 400)), (5, None), (4, " "), (8, ""),
            (None, text), (9, prose(3, 400))]
    got = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == [
        ("3", 3), ("4", 4), ("5", 4), ("7", 3), ("8", 4), ("9", 9), ("9", 9), ("None", 3)]
    assert near_duplicate_groups(documents(spark, [])).collect() == []
