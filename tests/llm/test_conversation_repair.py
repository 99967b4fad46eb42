"""Conversation repairs against a plain search for the cheapest edits."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import conversation_repair, jobs

TURNS = "conv_id long, turn long, role string, text string, place string, edit string"  # the last two clash with names used inside


def plain_repair(turns):
    """Faults and cheapest repair of one conversation of (turn, role, text), by
    trying edits in order of cost and then of their letters."""
    turns = sorted(((n, " " if role is None else role, " " if text is None else text) for n, role, text in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    seen, faults = set(), []
    for _, *said in turns:
        content = said[1].strip(" \t\n\x0b\f\r")
        faults.append("blank" if not content else "duplicate" if tuple(said) in seen else None if content[-1] in ".!?" else "truncated")
        seen.add(tuple(said))
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, left = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, edits + "I", at, role[0], (*left, f"{role}:")))
        if at < len(turns):
            _, old, text = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, left))
            if faults[at] in (None, "truncated"):
                cost += 3 if faults[at] else 0
                if old[:1] == role[0] or (old[:1] == "s" and not last):
                    heapq.heappush(heap, (cost, edits + "K", at + 1, old[:1], (*left, f"{old}:{text}")))
                heapq.heappush(heap, (cost + 3, edits + "R", at + 1, role[0], (*left, f"{role}:{text}")))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(left).encode()).hexdigest()


def check(spark, rows):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).repartition(3)
    by_conv = defaultdict(list)
    for conv, *turn in rows:
        by_conv[conv].append(turn)
    found = {r.conv_id: tuple(r)[1:] for r in jobs.repaired_conversations(table, table).collect()}
    assert found == {conv: plain_repair(turns) for conv, turns in by_conv.items()}


def drawn(draw, conv, n):
    """Made-up turns, many of them faulty."""
    roles, texts = ["user", "assistant", "system", None, "tool", ""], ["Yes.", "no", "", " \n", None, "Why?", "Because"]
    return [(conv, draw.choice([i, i, i, None]), draw.choices(roles, [5, 5, 1, 1, 1, 1])[0], draw.choice([*texts, f"Turn {i}.", f"Turn {i}!"])) for i in range(n)]


def test_short_conversations(spark):
    draw = random.Random(11)
    check(spark, [row for conv in range(400) for row in drawn(draw, conv, draw.randrange(1, 9))] + [(None, 1, "user", "Hi."), (None, 1, "user", "Hi.")])


@pytest.mark.parametrize("least", [3, 1024])
def test_conversations_across_blocks(spark, monkeypatch, least):
    monkeypatch.setattr(conversation_repair, "_LEAST_BLOCK", least)
    draw = random.Random(12)
    check(spark, [row for conv, n in enumerate([1500, 2, 1, 700, 40, 3]) for row in drawn(draw, conv, n)])


def test_very_long_text_and_missing_turns(spark):
    check(spark, [(1, 0, "user", "word " * 200_000 + "."), (1, 1, "assistant", ". " * 100_000)])
    turns = spark.createDataFrame([], TURNS)
    assert jobs.repaired_conversations(turns, turns).collect() == []
    (row,) = jobs.repaired_conversations(turns, spark.range(1).select(F.col("id").alias("conv_id"))).collect()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
