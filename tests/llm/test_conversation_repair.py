"""Cheapest repairs against a search over all edits; the conversations are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from laborstat.llm.conversation_repair import repair, repair_report

SOUND = re.compile("(s?(ua)+)?")
DDL = "conv_id long, turn long, role string, text string, place int, start string"
SPACE = " \t\n\x0b\x0c\r"


def faults(turns: list[tuple]) -> list[str]:
    out = []
    for i, turn in enumerate(turns):
        bare = turn[1].strip(SPACE)
        out.append("b" if not bare else "d" if turn in turns[:i] else "t" if bare[-1] not in ".!?" else "-")
    return out


def search(turns: list[tuple]) -> tuple[int, str, str]:
    """The cheapest edits, least in ASCII order, by best-first search over whole edit strings."""
    found, heap, seen = faults(turns), [(0, "", 0, ())], set()
    while True:
        cost, audit, i, made = heapq.heappop(heap)
        roles = "".join(role[:1] or "-" for role, _ in made)
        if i == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in made)
        state = (i, roles[-1:] if "u" in roles else roles)
        if state in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, (*made, (role, ""))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, made))
            if found[i] in "t-":
                extra = 5 * (found[i] == "t")
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, (*made, turns[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + extra, audit + "R", i + 1, (*made, (role, turns[i][1]))))


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or " ", x or " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    numbers, turns = [t for t, _, _ in rows if t is not None], [row[1:] for row in rows]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, text = search(turns)
    return (gaps, *map(faults(turns).count, "bdt"), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "tool", None]
    texts = ["Yes.", "No!", "Why?", "so", " \n", None, "Ünd. ", "More."] + [f"{i}." for i in range(9)]
    turns = [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 12))]
    return turns if seed % 3 else [(i, ["user", "assistant"][i % 2], f"{i}.") for i in range(seed % 7)] + turns[:2]


@pytest.mark.parametrize("block_turns", [3, 1024])
def test_equals_search(spark, block_turns):
    conversations = {i: made_up(i) for i in range(120)} | {None: made_up(1)}
    rows = [(i, *turn, 1, "x") for i, turns in conversations.items() for turn in turns]
    named = spark.createDataFrame([(1,), (1,), (500,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, DDL), named, block_turns).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got.pop(500) == (0, 0, 0, 0, 0, 0, "", nothing)
    assert got.keys() == {i for i, turns in conversations.items() if turns}
    for i, values in got.items():
        assert values == expected(conversations[i]), conversations[i]


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi.", 1, "x"), (1, 1, "user", "Hello.", 1, "x"), (1, 2, "user", "Bye.", 1, "x")]
    repaired, audits = repair(spark.createDataFrame(rows, DDL))
    assert [r.audit for r in audits.collect()] == ["DKR"]
    assert [(r.edit, r.role, r.text) for r in repaired.orderBy("place", "step").collect()] == [
        ("K", "user", "Hello."), ("R", "assistant", "Bye.")]
    assert repair_report(spark.createDataFrame([], DDL)).collect() == []
