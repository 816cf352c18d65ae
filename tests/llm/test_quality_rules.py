"""Measures and verdicts against plain Python."""

from __future__ import annotations

from laborstat.llm.quality_rules import SYMBOLS, judge, keep_good
from tests.llm.builders import documents, prose


def plain(text: str | None) -> tuple:
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text),
            len(lines) - len(set(lines)), len(hit),
            len(words) < 50 or 100 * len(hit) > 50 * len(words))


def test_measures(spark):
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "x x x x", "a\n a\n\na\na\r\nb|<>%",
             "a\xa0b é c", prose(1, 200), prose(2, 60) + "\n" + prose(2, 60), "w " * 500,
             prose(3, 40) + " " + prose(4, 30) + " " + prose(3, 30), "#$" * 200 + " end"]
    got = judge(documents(spark, list(enumerate(texts)))).collect()
    measures = {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                               r.base_failed) for r in got}
    assert [measures[i] for i in range(len(texts))] == [plain(text) for text in texts]


def test_long_text_of_different_words_repeats_nothing(spark):
    # Short hashes of so many windows would meet by chance.
    long = spark.range(1).selectExpr(
        "id AS doc_id", "array_join(transform(sequence(1, 4000000), i -> hex(i)), ' ') AS text")
    assert [(r.n_words, r.n_repeat_words) for r in judge(long).collect()] == [(4_000_000, 0)]


def test_verdicts(spark):
    good = "the " + " the ".join(prose(5, 80).split())
    rows = documents(spark, [(1, good), (1, good), (None, good), (2, prose(6, 80)), (3, good + " #$%" * 30),
                             (4, None), (5, "\n".join([good[:30]] * 9) + good)])
    kept = keep_good(rows)
    assert kept.columns == rows.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "None"]
    assert keep_good(rows.limit(0)).collect() == []
