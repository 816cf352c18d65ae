"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Turns may be kept, deleted, given another role or
inserted.  The least cost from a turn to the end depends only on the role
before it, so it is a vector of four numbers, worked out from the end back.

The vectors are kept at checkpoints only, about as many as the square root of
the longest conversation's length.  Between two checkpoints lies a block of
turns.  The blocks of a conversation are worked on apart: first the cost of
passing each block, then the vectors behind them all, and then, with a block's
vectors worked out again, the edits forward through it.  So one conversation
may hold most of the rows; a task sees a block, or a few numbers for each
block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborstat.llm.corpus import WHITE_SPACE
from laborstat.session import work_path

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
# Least number of turns between two checkpoints.
BLOCK_TURNS = 1024
# What stands before a turn: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The turn that a new role or an inserted turn makes, by what stands before it.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
        (USER, "a"): ASSISTANT}
# Turns to insert behind the last one.
MISSING_AT_END = (0, 2, 1, 0)
LEGAL_PAIRS = {"su", "ua", "au"}
NEVER = 1 << 60


def _options(state: int, initial: str, fault: str) -> list[tuple[str, int, int]]:
    """Edit, cost and next state of everything that may be done with a turn."""
    options = [("D", DELETE, state)]
    if fault not in ("b", "d"):
        extra = TRUNCATED if fault == "t" else 0
        if (state, initial) in KEPT:
            options.append(("K", extra, KEPT[state, initial]))
        options.append(("R", REROLE + extra, NEXT[state]))
    return options


# By initial (s, u, a or another) and fault (blank, duplicate, truncated or none).
OPTIONS = {(initial, fault): [_options(state, initial, fault) for state in STATES]
           for initial in "sua-" for fault in "bdt-"}


def _cost_before(turn: tuple[str, str], after: list[int]) -> list[int]:
    """The least cost from before a turn, given that from behind it."""
    costs = [min(cost + after[to] for _, cost, to in options) for options in OPTIONS[turn]]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, the cost between every state before it and every state behind it."""
    for batch in batches:
        costs, illegal = [], []
        for initials, faults in zip(batch["initials"].to_pylist(), batch["faults"].to_pylist()):
            turns = list(zip(initials, faults))
            for end in STATES:
                after = [0 if state == end else NEVER for state in STATES]
                for turn in reversed(turns):
                    after = _cost_before(turn, after)
                costs.append(after)
            illegal.append(sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])))
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch["conv_id"], "start": batch["start"],
            "costs": pa.array([sum(costs[i:i + 4], []) for i in range(0, len(costs), 4)], pa.list_(pa.int64())),
            "ends": pa.array([x[0] + x[-1] for x in batch["initials"].to_pylist()], pa.string()),
            "illegal": pa.array(illegal, pa.int64())})


def _checkpoints(table: pa.Table) -> pa.Table:
    """The cost vector behind each block of one conversation."""
    blocks = table.sort_by("start").to_pylist()
    after, vectors = [INSERT * turns for turns in MISSING_AT_END], []
    for block in reversed(blocks):
        vectors.append(after)
        after = [min(block["costs"][4 * end + state] + after[end] for end in STATES) for state in STATES]
    between = sum(a["ends"][1] + b["ends"][0] not in LEGAL_PAIRS for a, b in zip(blocks, blocks[1:]))
    n = len(blocks)
    return pa.table({
        "start": pa.array([block["start"] for block in blocks], pa.int64()),
        "after": pa.array(vectors[::-1], pa.list_(pa.int64())),
        "is_last": [False] * (n - 1) + [True],
        "cost": pa.array([after[START]] + [0] * (n - 1), pa.int64()),
        "illegal": pa.array([sum(block["illegal"] for block in blocks) + between] + [0] * (n - 1), pa.int64())})


def _walk(turns: list[tuple[str, str]], costs: list[list[int]], state: int) -> tuple[str, int]:
    """The edits of least cost, and of those the least in ASCII order, and the state behind them."""
    edits = []
    for i, turn in enumerate(turns):
        done = False
        while not done:
            options = sorted([*OPTIONS[turn][state], ("I", INSERT, NEXT[state])])
            edit, state = next(
                (edit, to) for edit, cost, to in options
                if cost + costs[i if edit == "I" else i + 1][to] == costs[i][state])
            edits.append(edit)
            done = edit != "I"
    return "".join(edits), state


def _walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, the edits from every state before it and the states that they lead to."""
    for batch in batches:
        edits, states = [], []
        for block in batch.select(["initials", "faults", "after", "is_last"]).to_pylist():
            turns, costs = list(zip(block["initials"], block["faults"])), [block["after"]]
            for turn in reversed(turns):
                costs.append(_cost_before(turn, costs[-1]))
            found = [_walk(turns, costs[::-1], state) for state in STATES]
            edits.append([x + "I" * MISSING_AT_END[state] * block["is_last"] for x, state in found])
            states.append([state for _, state in found])
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch["conv_id"], "start": batch["start"],
            "edits": pa.array(edits, pa.list_(pa.string())), "states": pa.array(states, pa.list_(pa.int32()))})


def _entered(table: pa.Table) -> pa.Table:
    """The state in which each block of one conversation is entered."""
    table, state, entered = table.sort_by("start"), START, []
    for states in table["states"].to_pylist():
        entered.append(state)
        state = states[state]
    return pa.table({"start": table["start"], "entered": pa.array(entered, pa.int32())})


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every edit with the place of its turn; an inserted one has that of the turn behind it."""
    for batch in batches:
        out: dict[str, list] = {name: [] for name in ("conv_id", "place", "step", "edit", "new_role")}
        for block in batch.to_pylist():
            place, state = block["start"], block["entered"]
            for step, edit in enumerate(block["edits"]):
                if edit == "K":
                    state = KEPT[state, block["initials"][place - block["start"]]]
                elif edit != "D":
                    state = NEXT[state]
                for name, value in zip(out, (block["conv_id"], place, step, edit,
                                             ROLES[state] if edit in "IR" else None)):
                    out[name].append(value)
                place += edit != "I"
        yield pa.RecordBatch.from_pydict(
            {"conv_id": pa.array(out["conv_id"], batch["conv_id"].type), "place": pa.array(out["place"], pa.int64()),
             "step": pa.array(out["step"], pa.int32()), "edit": pa.array(out["edit"], pa.string()),
             "new_role": pa.array(out["new_role"], pa.string())})


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns with their ``place`` in the order of conversation and turn, and their ``fault``.

    The places of a conversation ascend; those that one task has sorted follow
    each other without gaps.  Null turns come first; equal ones are ordered by
    role and text.  Null roles and texts count as one space.
    """
    spark, folder = turns.sparkSession, work_path(turns.sparkSession, "turns")
    filled = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    (turns.select("conv_id", "turn", *filled).orderBy("conv_id", "turn", "role", "text")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered"))
    ordered = spark.read.parquet(f"{folder}/ordered")
    first = ordered.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("is_first"))
    bare = F.btrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(bare == "", "b").when(F.col("is_first").isNull(), "d")
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))
    ordered.join(first, "place", "left").select(
        "conv_id", "turn", "role", "text", "place", fault.alias("fault")).write.parquet(f"{folder}/judged")
    return spark.read.parquet(f"{folder}/judged")


def _blocks(ordered: DataFrame, block_turns: int) -> DataFrame:
    """The initials and faults of the turns between two checkpoints, as two strings."""
    longest = ordered.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    length = max(block_turns, isqrt(longest))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    turns = F.sort_array(F.collect_list(F.struct("place", initial.alias("initial"), "fault")))
    return (ordered.groupBy("conv_id", F.expr(f"place div {length}").alias("block"))
            .agg(F.min("place").alias("start"), turns.alias("turns"))
            .select("conv_id", "start", F.array_join("turns.initial", "").alias("initials"),
                    F.array_join("turns.fault", "").alias("faults")))


def _beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``conv_id`` in which null equals null."""
    right = right.withColumnRenamed("conv_id", "of")
    return left.join(right, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")


def _digests(repaired: DataFrame) -> DataFrame:
    """The digest of each conversation's lines, read one after the other."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        emit = lambda: pa.RecordBatch.from_pydict({
            "conv_id": pa.array([current], kind), "repaired_sha256": pa.array([state.hexdigest()], pa.string())})
        for batch in batches:
            kind = batch["conv_id"].type
            for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is not None and conversation == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        yield emit()
                    current, state = conversation, hashlib.sha256()
                state.update(line.encode())
        if state is not None:
            yield emit()

    lines = repaired.select("conv_id", "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string"))


def repair(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Repaired turns, and what each conversation's repair was.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored, and rows with a null ``conv_id`` are one conversation.  See
    :func:`ordered_turns` for the order and for nulls.

    The first result has ``conv_id``, ``place`` and ``step`` (by which to sort),
    ``edit``, ``role`` and ``text``; inserted turns are empty.  The second has
    ``conv_id``, ``cost``, ``audit`` (the initials of all edits) and ``illegal``
    (neighbours whose roles may not follow each other).
    """
    return _repair(ordered_turns(turns), block_turns)


def _repair(ordered: DataFrame, block_turns: int) -> tuple[DataFrame, DataFrame]:
    spark, folder = ordered.sparkSession, work_path(ordered.sparkSession, "repairs")
    kind = ordered.schema["conv_id"].dataType.simpleString()
    _blocks(ordered, block_turns).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    (blocks.mapInArrow(_passages, f"conv_id {kind}, start long, costs array<long>, ends string, illegal long")
     .groupBy("conv_id").applyInArrow(
         _checkpoints, "start long, after array<long>, is_last boolean, cost long, illegal long")
     .write.parquet(f"{folder}/checkpoints"))
    checkpoints = spark.read.parquet(f"{folder}/checkpoints")
    (blocks.join(checkpoints, "start").select(*blocks.columns, "after", "is_last")
     .mapInArrow(_walks, f"conv_id {kind}, start long, edits array<string>, states array<int>")
     .write.parquet(f"{folder}/walks"))
    walks = spark.read.parquet(f"{folder}/walks")
    entered = walks.select("conv_id", "start", "states").groupBy("conv_id").applyInArrow(
        _entered, "start long, entered int")
    chosen = walks.join(entered, "start").select(
        "conv_id", "start", "entered", F.get("edits", F.col("entered")).alias("edits"))
    steps = chosen.join(blocks.select("start", "initials"), "start").mapInArrow(
        _steps, f"conv_id {kind}, place long, step int, edit string, new_role string")
    texts = ordered.select("place", "role", "text")
    inserted = F.col("edit") == "I"
    repaired = steps.where("edit <> 'D'").join(texts, "place", "left").select(
        "conv_id", "place", "step", "edit", F.coalesce("new_role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"))
    audit = F.array_join(F.sort_array(F.collect_list(F.struct("start", "edits")))["edits"], "")
    audits = (chosen.join(checkpoints.select("start", "cost", "illegal"), "start").groupBy("conv_id")
              .agg(F.sum("cost").alias("cost"), audit.alias("audit"), F.sum("illegal").alias("illegal")))
    return repaired, audits


def repair_report(turns: DataFrame, conversations: DataFrame | None = None,
                  block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its edits, and a digest.

    ``gaps`` counts the turn numbers that are missing between the first and the
    last.  A turn counts as blank, else as duplicate, else as truncated.
    ``repaired_sha256`` is the digest of the repaired turns, each as
    ``role:text``, in lines.  ``conversations`` names further ``conv_id`` that
    may have no turns; these have zeros and empty texts.
    """
    ordered = ordered_turns(turns)
    repaired, audits = _repair(ordered, block_turns)
    count = lambda fault: F.count_if(F.col("fault") == fault)
    faults = ordered.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"))
    named = faults.select("conv_id") if conversations is None else conversations.select("conv_id").union(
        faults.select("conv_id")).distinct()
    all_parts = _beside(_beside(_beside(named, faults), audits), _digests(repaired))
    number = lambda name: _or(name, F.lit(0)).cast("long").alias(name)
    return all_parts.select(
        "conv_id", *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        _or("audit", F.lit("")), _or("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))


def _or(name: str, value: Column) -> Column:
    return F.coalesce(F.col(name), value).alias(name)
