"""Benchmark items in documents against a plain comparison of shingle sets."""

from __future__ import annotations

import re

import pytest

from laborstat.llm import decontamination
from laborstat.llm.decontamination import contaminated, keep_clean
from tests.llm.builders import documents, prose


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text: str | None, size: int) -> set:
    words = plain_words(text)
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize("broadcast", [150, 500_000])
def test_equals_plain_comparison(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", broadcast)
    items = [(i, prose(i, n)) for i, n in enumerate([9, 14, 36, 40, 300, 900, 3])] + [
        (20, None), (21, ""), (22, prose(1, 14)), (22, prose(30, 20)),
        (23, "Oak3, elm7"), (24, "oak3"), (25, "fir1 elm2 fir1 elm2"), (26, prose(7, 4))]
    texts = [prose(100, 3000) + " " + text.upper().replace(" ", ",  ") + "! " + prose(101, 50)
             for _, text in items[:7]]
    cut = prose(4, 300).split()
    texts += [" ".join(cut[:keep]) for keep in (230, 247, 248, 260)] + [prose(102, 500), None, "", prose(1, 14) * 2,
              "x OAK3 elm7", "elm7 oak3", "fir1 elm2 fir1", prose(7, 5)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contaminated(documents(spark, list(enumerate(texts))), benchmark).collect()
    expected = []
    for d, text in enumerate(texts):
        for i, item in items:
            size = min(5, len(plain_words(item)))  # a short item is one shingle
            wanted = shingles(item, size) if size else set()
            found = wanted & shingles(text, size)
            if wanted and len(found) >= 0.8 * len(wanted):
                expected.append((d, i, len(wanted), len(found)))
    assert sorted((r.doc_id, r.item_id, r.n_shingles, r.n_found) for r in got) == sorted(expected)


def test_keeps_clean_rows_and_their_columns(spark):
    benchmark = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    rows = documents(spark, [(1, "a " + prose(1, 20)), (1, "b"), (None, "c"), (None, prose(1, 20)), (2, None)])
    got = keep_clean(rows, benchmark)
    assert got.columns == rows.columns
    assert sorted(map(str, got.collect())) == sorted(
        str(r) for r in rows.collect() if r.text in ("b", "c", None))
    assert keep_clean(rows.limit(0), benchmark).collect() == []
    assert keep_clean(rows, benchmark.limit(0)).count() == 5
    short = spark.createDataFrame([(1, "B!")], "item_id long, text string")
    assert sorted(str(r.text) for r in keep_clean(rows, short).collect() if len(str(r.text)) < 5) == ["None", "c"]
