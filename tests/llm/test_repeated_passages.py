"""Repeated passages against a brute-force count of all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from laborstat.llm import arrays
from laborstat.llm.repeated_passages import remove_repeated_passages, single_spaced
from tests.llm.builders import documents, prose


def expected(texts: list[str | None], window: int) -> list[tuple]:
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1
                for j in range(i, i + window)}
        spans = [i for i in sorted(gone) if i - 1 not in gone], [i + 1 for i in sorted(gone) if i + 1 not in gone]
        out.append((b" ".join(x for i, x in enumerate(w) if i not in gone).decode(),
                    len(w), len(gone), list(zip(*spans))))
    return out


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_equals_brute_force(spark, block_bytes):
    shared = prose(1, 12)
    texts = [prose(2, 30) + " " + shared, shared, shared + "\n" + prose(3, 9, "\t"), None, "", " \n ",
             "one two three", prose(4, 40), prose(4, 40), "a b " * 20, prose(5, 6) + " " + shared,
             "w" * 5000 + " " + shared[:40], shared + " " + shared]
    got = (remove_repeated_passages(documents(spark, list(enumerate(texts))), 5, block_bytes)
           .withColumn("text", single_spaced(F.col("text"))).collect())
    rows = {r.row.doc_id: (r.text, r.n_words, r.n_removed, [tuple(s) for s in r.spans]) for r in got}
    assert [rows[i] for i in range(len(texts))] == expected(texts, 5)


def test_white_space_of_kept_words_stays(spark):
    shared = prose(7, 40)
    texts = {"\n a\tb  c\r\n\nd \n": None, "": None, "\n\n": None, None: None,
             f" a\n\n{shared}\n b  c\n": " a\n\nb  c\n", f"a  b\n\n{shared}\n": "a  b\n",
             f"\t{shared}\n\na  b": "\ta  b", f"\n{shared} ": ""}
    docs = documents(spark, list(enumerate(texts)))
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(
        spark, docs.withColumn("n_chars", F.length("text")), "").collect()}
    want = [before if after is None else after for before, after in texts.items()]
    assert [got[i] for i in range(len(want))] == [(t, None if t is None else len(t)) for t in want]


def test_repeated_and_null_ids_are_rows_of_their_own(spark):
    text = prose(6, 8)
    got = remove_repeated_passages(documents(spark, [(1, text), (1, text), (None, "a b")]), 5).collect()
    assert sorted((str(r.row.doc_id), r.text, r.n_removed) for r in got) == [
        ("1", "", 8), ("1", "", 8), ("None", "a b", 0)]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, []), 5).collect() == []


def test_packed_numbers_round_trip():
    values = np.unique(np.random.default_rng(0).integers(0, 2**64, 1000, dtype=np.uint64))
    assert (arrays.unpacked(arrays.packed(values)) == values).all()
