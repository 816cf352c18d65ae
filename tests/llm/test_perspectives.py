"""Dialogues from every speaker's side; all turns are made up for the tests."""

from __future__ import annotations

from laborstat.llm.perspectives import rotate_perspectives


def test_every_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "ann", "Hi"), (1, 1, "bob", "Yes<|end|>"), (1, 2, "cat", None), (1, 3, None, "Hm"),
             (2, 0, "ann", "Alone"), (None, 0, "dan", "x"), (None, 0, "dan", "x")]
    frame = spark.createDataFrame([(*t, "made up") for t in turns],
                                  "conv_id long, turn long, role string, text string, speaker string")
    rows = rotate_perspectives(frame).collect()
    samples: dict = {}
    for r in sorted(rows, key=lambda r: r.turn):
        samples.setdefault((r.conv_id, r.speaker), []).append(r)
    assert set(samples) == {(1, "ann"), (1, "bob"), (1, "cat"), (2, "ann"), (None, "dan")}
    assert "".join(r.rendered for r in samples[1, "bob"]) == (
        "<|start|>user name=ann\nHi<|end|>\n<|start|>assistant\nYes< |end|><|end|>\n"
        "<|start|>user name=cat\n<|end|>\n<|start|>user name=unknown\nHm<|end|>\n")
    trained = [r.rendered[r.mask_start:r.mask_start + r.mask_length] for r in samples[1, "bob"]]
    assert trained == ["", "Yes< |end|><|end|>", "", ""]
    assert [(r.role, r.name) for r in samples[1, "ann"]] == [
        ("assistant", None), ("user", "bob"), ("user", "cat"), ("user", "unknown")]
    assert len(samples[None, "dan"]) == 2
    assert len({r.tie for r in samples[None, "dan"]}) == 1
    assert rotate_perspectives(frame.limit(0)).collect() == []


def test_turns_with_one_number_keep_their_order_in_every_sample(spark):
    turns = [(1, 4, who, text) for who in ("ann", "bob", "cat") for text in ("one", "two", None)]
    rows = rotate_perspectives(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string")).collect()
    orders = set()
    for speaker in ("ann", "bob", "cat"):
        sample = sorted((r for r in rows if r.speaker == speaker), key=lambda r: (r.turn, r.tie))
        orders.add(tuple((r.name or speaker, r.rendered.split("\n")[1]) for r in sample))
    assert len(orders) == 1 and len(next(iter(orders))) == 9
