"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a hash of their text and then of their id, so copies of a
text lie side by side. The shard boundaries come from exact byte counts:

1. sum the bytes in each range of the leading key bits;
2. in the ranges that hold a wanted boundary, count again with more bits;
3. stop when each boundary is within the tolerance of its target.

Then one exchange brings every row to its place. A shard is sorted in several
parts, so no task has to hold a whole one.
"""

from __future__ import annotations

import json
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import stage

ROW_OVERHEAD = 16
FIRST_BITS, MORE_BITS = 12, 8
LOWEST, HIGHEST = -(2**63), 2**63 - 1


class Boundary(NamedTuple):
    """First key (text hash, row hash) right of a cut, and the rows left of it."""

    text: int
    row: int
    rows_before: int


class Range(NamedTuple):
    """Keys that share ``bits`` leading bits; ``text`` is set once a range
    holds a single text and its row hashes are being divided."""

    text: int | None
    bits: int
    prefix: int
    bytes_before: int
    rows_before: int

    def first_key(self, prefix: int) -> tuple[int, int]:
        start = prefix << (64 - self.bits)
        if self.text is None:
            return (start, LOWEST) if start <= HIGHEST else (HIGHEST, HIGHEST)
        return (self.text, start) if start <= HIGHEST else (min(self.text + 1, HIGHEST), LOWEST)


def row_bytes(text: Column) -> Column:
    """Stored size of a row: UTF-8 bytes of its text (none for null) plus 16."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def _count_ranges(keys: DataFrame, parents: list[Range], bits: int) -> dict:
    """Bytes, rows and key limits of each filled subrange of ``parents``."""
    old = parents[0].bits
    key = "text" if parents[0].text is None else "row"
    parent = F.shiftright(key, 64 - old) if old else F.lit(0).cast("long")
    wanted = parent.isin([p.prefix for p in parents]) if old else F.lit(True)
    if key == "row":
        wanted &= F.col("text").isin([p.text for p in parents])
    found = (
        keys.where(wanted)
        .groupBy(
            F.col("text") if key == "row" else F.lit(None).cast("long").alias("text"),
            parent.alias("parent"),
            F.shiftright(key, 64 - bits).alias("prefix"),
        )
        .agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            F.min(keys["text"]).alias("low_text"),
            F.max(keys["text"]).alias("high_text"),
            F.min(keys["row"]).alias("low_row"),
            F.max(keys["row"]).alias("high_row"),
        )
        .collect()
    )
    by_parent = defaultdict(list)
    for r in sorted(found, key=lambda r: r.prefix):
        by_parent[r.text, r.parent].append(r)
    return by_parent


def find_boundaries(keys: DataFrame, parts: int, tolerance_bytes: float) -> list[Boundary]:
    """Cut ``keys`` (text, row, size) into ``parts`` ranges of near-equal bytes.

    The driver receives counts only: at most 2^12 ranges in the first pass and
    2^8 for each boundary in later ones, whatever the number of rows.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    open_ranges = {Range(None, 0, 0, 0, 0): [total * i / parts for i in range(1, parts)]}
    boundaries: list[Boundary] = []
    while open_ranges:
        by_level = defaultdict(list)
        for r in open_ranges:
            by_level[r.text is None, r.bits].append(r)
        following: dict[Range, list[float]] = defaultdict(list)
        for (_, old), parents in by_level.items():
            bits = min(64, old + (MORE_BITS if old else FIRST_BITS))
            counted = _count_ranges(keys, parents, bits)
            for parent in parents:
                targets = open_ranges[parent]
                before_bytes, before_rows = parent.bytes_before, parent.rows_before
                for child in counted[parent.text, parent.prefix]:
                    here = Range(parent.text, bits, child.prefix, before_bytes, before_rows)
                    after_bytes, after_rows = before_bytes + child.bytes, before_rows + child.rows
                    while targets and targets[0] <= after_bytes:
                        target = targets.pop(0)
                        left, right = target - before_bytes, after_bytes - target
                        one_text = child.low_text == child.high_text
                        one_row = one_text and child.low_row == child.high_row
                        if min(left, right) <= tolerance_bytes or one_row:
                            if left <= right:
                                boundaries.append(Boundary(*here.first_key(child.prefix), before_rows))
                            else:
                                boundaries.append(Boundary(*here.first_key(child.prefix + 1), after_rows))
                        elif one_text and parent.text is None:
                            following[Range(child.low_text, 0, 0, before_bytes, before_rows)].append(target)
                        else:
                            following[here].append(target)
                    before_bytes, before_rows = after_bytes, after_rows
                boundaries += [Boundary(HIGHEST, HIGHEST, before_rows)] * len(targets)
        open_ranges = following
    return sorted(boundaries)


def _part(boundaries: list[Boundary], text: Column, row: Column) -> Column:
    """How many boundaries a key has reached: those below its leading byte by
    table, the few that share the byte by comparison."""
    below = [sum((b.text >> 56) < lead for b in boundaries) for lead in range(-128, 129)]
    # One literal, not one for each boundary: there may be many thousands.
    keys = F.from_json(F.lit(json.dumps([{"text": b.text, "row": b.row} for b in boundaries])), "array<struct<text:bigint,row:bigint>>")
    lead = (F.shiftright(text, 56) + 128).cast("int")
    start, end = F.get(F.lit(below), lead), F.get(F.lit(below), lead + 1)
    near = F.slice(keys, start + 1, end - start)
    return start + F.size(F.filter(near, lambda b: b <= F.struct(text.alias("text"), row.alias("row"))))


def shard_by_bytes(
    docs: DataFrame, shards: int = 40, tolerance: float = 0.01, part_bytes: int = 1 << 30, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in it).

    Each cut lies within ``tolerance`` of a shard's bytes from its target, or
    at the nearest row where single rows are larger than that. Copies of a text
    stay together, save where a cut must go through a group. Null texts are
    rows of 16 bytes; rows equal in text and id are never parted. An empty
    table gives an empty result. A shard is sorted in parts, eight or as many as
    it takes to hold about ``part_bytes`` each. Columns named ``shard`` or ``slot`` are replaced.
    """
    text, row = F.xxhash64(F.col(text_column)), F.xxhash64(F.col(id_column))
    keys = stage(docs.select(text.alias("text"), row.alias("row"), row_bytes(F.col(text_column)).alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts_per_shard = max(8, -(-total // (shards * part_bytes)))
    parts = shards * parts_per_shard
    boundaries = find_boundaries(keys, parts, tolerance * total / shards)
    part_starts = [0, *(b.rows_before for b in boundaries)]
    offsets = [start - part_starts[i - i % parts_per_shard] for i, start in enumerate(part_starts)]

    placed = docs.drop("shard", "slot").withColumns({"_text_key": text, "_row_key": row})
    placed = placed.withColumn("_part", _part(boundaries, F.col("_text_key"), F.col("_row_key")) if boundaries else F.lit(0))
    order = Window.partitionBy("_part").orderBy("_text_key", "_row_key")
    return (
        placed.withColumn("_place", F.row_number().over(order))
        .withColumn("shard", F.floor(F.col("_part") / parts_per_shard).cast("int"))
        .withColumn("slot", F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_part")) + F.col("_place") - 1)
        .drop("_text_key", "_row_key", "_part", "_place")
    )
