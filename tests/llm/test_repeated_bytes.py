"""Removal of repeated byte strings against a brute-force scan in order."""

from __future__ import annotations

import random

import numpy as np
import pytest

from laborstat.llm import repeated_bytes
from laborstat.llm.repeated_bytes import remove_repeated_bytes, string_groups
from tests.llm.builders import documents, prose


def expected(texts: list[str | None]) -> list[tuple]:
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(raw[i:i + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((kept, len(raw), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
    return out


def edited(text: str, rng: random.Random) -> str:
    at = rng.randrange(len(text))
    return text[:at] + rng.choice(["", "é", "xyz", "\n"]) + text[at + rng.randrange(3):]


@pytest.mark.parametrize("block_bytes, tile", [(3000, 1 << 17), (1 << 20, 700)])
def test_equals_brute_force(spark, monkeypatch, block_bytes, tile):
    monkeypatch.setattr(repeated_bytes, "TILE", tile)
    rng = random.Random(tile)
    passage, base = prose(1, 25), prose(2, 150)
    texts = [None, "", "short", base, base, "a" * 450, "ab" * 90 + "a" * 150, "x" * 99, "x" * 100, "x" * 100,
             passage[:100], passage[:101], "é" * 120, "日本" * 60 + passage]
    for i in range(30):
        texts.append(edited(edited(base, rng), rng))
        texts.append(prose(100 + i, rng.randrange(30)) + passage[rng.randrange(60):] + prose(200 + i, 20))
    got = remove_repeated_bytes(documents(spark, list(enumerate(texts))), block_bytes).collect()
    rows = {r.row.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got}
    assert [rows[i] for i in range(len(texts))] == expected(texts)


def test_repeated_and_null_ids(spark):
    text = prose(3, 30)
    got = remove_repeated_bytes(documents(spark, [(1, text), (1, text), (None, text)])).collect()
    assert sorted((str(r.row.doc_id), r.n_removed > 0) for r in got) == [
        ("1", True), ("1", True), ("None", False)]
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_string_groups():
    data = np.frombuffer(b"abcabcabcabcabdabcabcabcabcabd" + bytes(8), np.uint8)
    at = np.arange(18)
    group = string_groups(data, at, 12)
    for i in at:
        for j in at:
            assert (group[i] == group[j]) == (data[i:i + 12].tobytes() == data[j:j + 12].tobytes())
