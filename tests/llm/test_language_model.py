"""Counts and base scores against plain Python; the model against held-out texts."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborstat.llm.language_model import Share, Vocabulary, contexts, score_texts
from tests.llm.builders import documents, prose


@pytest.mark.parametrize("block_bytes", [500, 1 << 20])
def test_counts_and_base_score(spark, block_bytes):
    texts = {i: prose(i, 40) for i in range(20)} | {20: None, 21: "", 22: "One ONE é É new", 23: " \x0b"}
    got = score_texts(documents(spark, list(texts.items())), F.col("doc_id") % 7 == 2, block_bytes).collect()
    tokens = {i: ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w.decode())
                  for w in (t or "").encode().split()] + [0] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if i % 7 != 2 for w in words)
    total = sum(counts.values())
    assert len(got) == len(texts)
    for r in got:
        words = tokens[r.row.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (
            len(words), sum(w in counts for w in words), total, r.row.doc_id % 7 == 2)
        assert r.base_score == pytest.approx(
            sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r.score < 0


def test_learns_what_follows_what(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]

    def text() -> str:  # each word is followed by one of two
        at, out = rng.randrange(30), []
        for _ in range(150):
            out.append(words[at])
            at = (at * 7 + rng.choice([1, 2])) % 30
        return " ".join(out)

    got = score_texts(documents(spark, [(i, text()) for i in range(1500)]), F.col("doc_id") % 5 == 0)
    score, base = got.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.6 * base  # both are negative


@pytest.mark.parametrize("known", [1, 5, 40, 3000])
def test_chances_sum_to_one(known):
    rng = np.random.default_rng(0)
    ids = np.array([0, *np.unique(np.geomspace(1, known, 9).astype(int)), known + 1])
    vocabulary = Vocabulary(99, known, known, ids, np.append(np.linspace(0, 99, len(ids) - 1), 100))
    share = Share(vocabulary)
    share.weights = rng.normal(size=share.weights.shape).astype(np.float32)
    # Every known word, and the number of all unknown ones, after the same two words.
    every = np.arange(known + 1)
    features = contexts(np.repeat([[3], [1]], len(every), axis=1))
    assert share.chances(features, every).sum() == pytest.approx(1, abs=1e-4)


def test_context_tells_rare_words_apart(spark):
    # 2,000 names, each always followed by its own number: no word is among the most frequent ones.
    rng = random.Random(3)
    pairs = [f"name{i} number{i}" for i in range(2000)]
    texts = [(i, " ".join(rng.choice(pairs) for _ in range(100))) for i in range(1500)]
    got = score_texts(documents(spark, texts), F.col("doc_id") % 5 == 0, 1 << 19)
    score, base = got.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.8 * base  # both are negative; by their counts alone it is the same


def test_odd_tables(spark):
    text = prose(1, 30)
    got = score_texts(documents(spark, [(1, text), (1, text), (None, text)]), F.col("doc_id") == 1).collect()
    assert sorted(r.held_out for r in got) == [False, True, True]
    assert score_texts(documents(spark, []), F.lit(False)).collect() == []
    alone = score_texts(documents(spark, [(1, text)]), F.lit(True)).collect()
    assert (alone[0].n_known, alone[0].train_tokens, alone[0].n_tokens) == (0, 0, 31)
