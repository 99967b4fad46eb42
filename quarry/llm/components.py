"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import stage


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Hang neighbours on the smallest node around each node.

    ``upward``: the larger neighbours of every node, else the smaller ones and
    the node itself. A node's minimum is aggregated before its neighbours are
    joined to it, so a node with very many edges needs no task of its own.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not upward:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("low"))
    hung = both.where("b > a") if upward else both
    pairs = hung.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not upward:
        pairs = pairs.unionByName(least.select("a", F.col("low").alias("b")))
    return pairs.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every
    node in ``edges`` (a, b, both of one orderable type).

    Alternating star contractions; the edge table is written after each round
    and never gathered in one place. Nodes with no edge but to themselves are
    left out. An empty table gives an empty result.
    """
    current = stage(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        current = stage(_stars(_stars(current, upward=True), upward=False), "edges")
        now = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    low = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(low)
