"""Finds faulty turns in conversations and the cheapest edits that mend them.

A sound conversation has a system turn or none, then user and assistant turns in
pairs. The edits come from dynamic programming over the turns, last to first:
the state is the role before a turn, the value what the rest costs. Only the
values at about the square root of n checkpoints are kept. The blocks between
them are computed again while the edits are chosen from first to last.

Turns are sorted over the whole table and cut into blocks wherever a block is
full, so a conversation of any length spreads over many tasks. What a block does
to the values after it, and to the role before it, is a small table; chaining
those tables gives every block its checkpoint and the state it starts in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import stage

WHITE_SPACE = " \t\n\x0b\f\r"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
_LEAST_BLOCK = 1024

# States: the last role so far.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
# What an open conversation still costs after its last turn, by state.
_END = (0.0, 2.0 * INSERT_COST, 1.0 * INSERT_COST, 0.0)
_Costs = tuple[float, ...]


def mark_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the whole table, gapless within a
    conversation, the ``initial`` of its role, and its ``fault``.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored. Null
    roles and texts count as one space. Turns go by number (nulls first), then
    role and text. The first fault that applies counts: ``blank`` (white space
    alone), ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (no end mark last); sound turns have null.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    ordered = stage(filled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), "turns")
    task = F.shiftright("_row", 33)  # each task numbers its own rows
    tasks = ordered.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tasks.select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))  # a row for each task
    placed = ordered.withColumn("_task", task).join(F.broadcast(offsets), "_task").withColumn("place", F.col("_before") + F.col("_row") - F.shiftleft("_task", 33))

    first = placed.groupBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("_first"))
    content = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(content == "", "blank").when(F.col("_first").isNull(), "duplicate").when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    marked = placed.join(first, "place", "left").withColumn("initial", F.substring("role", 1, 1)).withColumn("fault", fault)
    return stage(marked.select("conv_id", "place", "turn", "role", "text", "initial", "fault"), "marked-turns")


def count_faults(marked: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers (``gaps``), ``blank``, ``duplicate``
    and ``truncated`` turns, and neighbours whose roles may not follow (``illegal``)."""
    before = marked.select((F.col("place") + 1).alias("place"), F.struct("conv_id").alias("_conv"), F.col("initial").alias("_initial"))
    follows = marked.select("conv_id", "place", "turn", "initial", "fault").join(before, "place", "left")
    neighbours = F.when(F.struct("conv_id").eqNullSafe(F.col("_conv")), F.concat("_initial", "initial"))
    return follows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(~neighbours.isin("su", "ua", "au")).alias("illegal"),
    )


def _edits(initial: str, fault: str | None, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in alphabetical order: letter, cost and next state."""
    yield "D", DELETE_COST, state
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED_COST if fault else 0
    if state in _KEPT.get(initial, {}):
        yield "K", extra, _KEPT[initial][state]
    yield "R", REROLE_COST + extra, _NEXT[state]


@lru_cache(1 << 16)
def _before(initial: str, fault: str | None, after: _Costs) -> tuple[_Costs, float]:
    """Costs from a turn on, given those after it, less their least; and that."""
    costs = [min(cost + after[to] for _, cost, to in _edits(initial, fault, state)) for state in range(4)]
    for _ in range(2):  # no more than two turns are ever missing in a row
        costs = [min(cost, INSERT_COST + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@lru_cache(1 << 16)
def _choose(initial: str, fault: str | None, after: _Costs, state: int) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """The edits up to and at a turn, first by cost and then by letter, each
    with the role that it writes; and the next state."""
    costs, least = _before(initial, fault, after)
    done: list[tuple[str, str | None]] = []
    while True:
        fitting = {letter: to for letter, cost, to in _edits(initial, fault, state) if cost + after[to] == costs[state] + least}
        if INSERT_COST + costs[_NEXT[state]] == costs[state] and "D" not in fitting:
            state = _NEXT[state]
            done.append(("I", _ROLES[state]))
            continue
        letter = min(fitting)
        state = fitting[letter]
        return (*done, (letter, _ROLES[state] if letter == "R" else None)), state


def _segments(block: pa.Table) -> list[tuple[object, list[tuple[int, str, str | None]]]]:
    """The turns (place, initial, fault) of each conversation in a block, in order."""
    rows = block.select(["conv_id", "place", "initial", "fault"]).sort_by("place").to_pydict()
    return [(conv, [row[1:] for row in found]) for conv, found in groupby(zip(*rows.values()), key=lambda row: row[0])]


def _afters(turns: list[tuple[int, str, str | None]], after: _Costs) -> list[_Costs]:
    """The costs after every turn of a block, given those after its last."""
    found = [after]
    for _, initial, fault in reversed(turns[1:]):
        found.append(_before(initial, fault, found[-1])[0])
    return found[::-1]


def plan_repairs(marked: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation; on ties the first by letter.

    Rows (conv_id, place, nth, edit, new_role), in order of place and nth: ``D``
    deletes the turn at ``place``, ``K`` keeps it, ``R`` gives it ``new_role``
    and ``I`` inserts an empty turn of that role beside it.
    """
    conv = f"conv_id {marked.schema['conv_id'].dataType.simpleString()}"
    rows = max(_LEAST_BLOCK, isqrt(marked.count()))
    blocks = marked.select("conv_id", "place", "initial", "fault", F.floor(F.col("place") / rows).alias("block"))

    def table(rows: list[tuple], names: str, like: pa.Table) -> pa.Table:
        columns = list(zip(*rows)) or [()] * len(names.split())
        kinds = {"conv_id": like.schema.field("conv_id").type, "costs": pa.list_(pa.float64()), "after": pa.list_(pa.float64()), "exits": pa.list_(pa.int32())}
        kinds |= {"last": pa.bool_(), "state": pa.int32(), "nth": pa.int32(), "edit": pa.string(), "new_role": pa.string()}
        return pa.table({name: pa.array(column, kinds.get(name, pa.int64())) for name, column in zip(names.split(), columns)})

    def edge_costs(block: pa.Table) -> pa.Table:
        """How the first and last conversation of a block, which may go on in
        others, turn the costs after it into those before it: four by four."""
        segments, number, found = _segments(block), block["block"][0].as_py(), []
        for conv, turns in segments[:1] + segments[1:][-1:]:
            costs: list[float] = []
            for state in range(4):
                after, total = tuple(0.0 if s == state else inf for s in range(4)), 0.0
                for _, initial, fault in reversed(turns):
                    after, least = _before(initial, fault, after)
                    total += least
                costs += [cost + total for cost in after]
            found.append((conv, number, costs))
        return table(found, "conv_id block costs", block)

    def checkpoints(edges: pa.Table) -> pa.Table:
        after, found = _END, []
        for edge in reversed(edges.sort_by("block").to_pylist()):
            found.append((edge["conv_id"], edge["block"], after, not found))
            costs = [min(after[to] + edge["costs"][4 * to + state] for to in range(4)) for state in range(4)]
            after = tuple(cost - min(costs) for cost in costs)
        return table(found, "conv_id block after last", edges)

    def exits(block: pa.Table, checks: pa.Table) -> pa.Table:
        """The state after a block for each state before it."""
        after, found = {c["conv_id"]: c for c in checks.to_pylist()}, []
        for conv, turns in _segments(block):
            if conv in after:
                ends = list(range(4))
                for (_, initial, fault), costs in zip(turns, _afters(turns, tuple(after[conv]["after"]))):
                    ends = [_choose(initial, fault, costs, state)[1] for state in ends]
                found.append((conv, after[conv]["block"], after[conv]["after"], after[conv]["last"], ends))
        return table(found, "conv_id block after last exits", block)

    def starts(parts: pa.Table) -> pa.Table:
        state, found = START, []
        for part in parts.sort_by("block").to_pylist():
            found.append((part["conv_id"], part["block"], part["after"], part["last"], state))
            state = part["exits"][state]
        return table(found, "conv_id block after last state", parts)

    def edits(block: pa.Table, checks: pa.Table) -> pa.Table:
        known, found = {c["conv_id"]: c for c in checks.to_pylist()}, []
        for conv, turns in _segments(block):
            check = known.get(conv, {"after": _END, "last": True, "state": START})
            state = check["state"]
            for (place, initial, fault), costs in zip(turns, _afters(turns, tuple(check["after"]))):
                done, state = _choose(initial, fault, costs, state)
                found += [(conv, place, nth, *edit) for nth, edit in enumerate(done)]
            while check["last"] and _END[state]:
                state = _NEXT[state]
                found.append((conv, place, found[-1][2] + 1, "I", _ROLES[state]))
        return table(found, "conv_id place nth edit new_role", block)

    edges = blocks.groupBy("block").applyInArrow(edge_costs, f"{conv}, block long, costs array<double>")
    ends = stage(edges.groupBy("conv_id").applyInArrow(checkpoints, f"{conv}, block long, after array<double>, last boolean"), "checkpoints")
    ways = blocks.groupBy("block").cogroup(ends.groupBy("block")).applyInArrow(exits, f"{conv}, block long, after array<double>, last boolean, exits array<int>")
    begun = stage(ways.groupBy("conv_id").applyInArrow(starts, f"{conv}, block long, after array<double>, last boolean, state int"), "block-starts")
    return blocks.groupBy("block").cogroup(begun.groupBy("block")).applyInArrow(edits, f"{conv}, place long, nth int, edit string, new_role string")


def apply_repairs(marked: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with the ``role`` and ``text`` that each edit leaves (deleted
    turns: null), the ``cost`` of each, and ``fault`` of the turn."""
    turns = marked.select("place", F.col("role").alias("_role"), F.col("text").alias("_text"), "fault")
    edit, left = F.col("edit"), F.col("edit").isin("K", "R")
    cost = F.when(edit == "D", DELETE_COST).when(edit == "I", INSERT_COST).when(edit == "R", REROLE_COST).otherwise(0)
    return plan.join(turns, "place").select(
        "conv_id",
        "place",
        "nth",
        "edit",
        F.coalesce("new_role", F.when(left, F.col("_role"))).alias("role"),
        F.when(left, F.col("_text")).when(edit == "I", "").alias("text"),
        (cost + F.when(left & (F.col("fault") == "truncated"), TRUNCATED_COST).otherwise(0)).cast("long").alias("cost"),
    )
