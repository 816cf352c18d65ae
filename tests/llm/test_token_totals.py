"""Totals after inserts, deletes, revisions and repeated commits."""

from __future__ import annotations

from laborstat.llm.sentence_pieces import read_model
from laborstat.llm.token_totals import commit, count_tokens, revised, signed, tokenizer_version, totals
from laborstat.session import work_path


def test_batches_count_once(spark):
    rows = [(1, "a", "en", "one two"), (2, "a", "en", "one"), (3, None, "fr", "un"), (4, "b", "en", None), (2, "a", "en", "one")]
    documents = spark.createDataFrame([(*r, "made up") for r in rows],
                                      "doc_id long, source string, lang string, text string, tokens string")
    counts = count_tokens(documents, read_model(), "v1")
    read = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in totals(spark, store).collect()}
    store = work_path(spark, "totals")
    commit(store, "first", signed(counts))
    first = {("a", "en", "v1"): (3, 4), (None, "fr", "v1"): (1, 1), ("b", "en", "v1"): (1, 0)}
    assert read() == first
    commit(store, "first", signed(counts))  # the same batch again
    assert read() == first
    commit(store, "second", signed(counts.where("doc_id = 3"), -1))
    del first[None, "fr", "v1"]
    assert read() == first
    longer = spark.createDataFrame([(1, "c", "en", "one two three")], "doc_id long, source string, lang string, text string")
    commit(store, "third", revised(counts.where("doc_id = 1"), count_tokens(longer, read_model(), "v2")))
    assert read() == {("a", "en", "v1"): (2, 2), ("b", "en", "v1"): (1, 0), ("c", "en", "v2"): (1, 3)}


def test_a_changed_model_is_another_version():
    versions = {tokenizer_version(model) for model in (b"one", b"two", b"one")}
    assert len(versions) == 2


def test_empty_batch(spark):
    store = work_path(spark, "totals")
    none = spark.createDataFrame([], "doc_id long, source string, lang string, text string")
    commit(store, "nothing", signed(count_tokens(none, read_model(), "v1")))
    assert totals(spark, store).collect() == []
