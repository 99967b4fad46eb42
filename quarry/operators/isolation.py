"""Isolation forest: how few random cuts set a record apart from others.

Every draw is a hash of what it decides, so a table always gives the same trees.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so tasks do not
# need the package installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREES, SAMPLE, DEPTH = 100, 256, 8
NODES = "tree int, node int, feature int, cut double, rest double"


def _draw(text: str) -> float:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def mean_path(n: int) -> float:
    """Expected cuts to set one of ``n`` records apart."""
    return 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n if n > 1 else 0.0


def grow_tree(tree: int, rows: np.ndarray) -> list[tuple[int, int, int, float, float]]:
    """Nodes (tree, node, feature, cut, rest) on a sample; node n has the children
    2n and 2n + 1. A leaf has feature -1 and in ``rest`` the path that its records
    have behind and, by expectation, before them."""
    nodes, waiting = [], [(1, 0, rows)]
    while waiting:
        node, depth, inside = waiting.pop()
        low, high = (inside.min(axis=0), inside.max(axis=0)) if len(inside) else (np.zeros(0), np.zeros(0))
        varying = np.flatnonzero(low < high)
        if depth == DEPTH or not len(varying):
            nodes.append((tree, node, -1, 0.0, depth + mean_path(len(inside))))
            continue
        feature = int(varying[int(len(varying) * _draw(f"{tree}:{node}:feature"))])
        cut = float(low[feature] + (high[feature] - low[feature]) * _draw(f"{tree}:{node}:cut"))
        left = inside[:, feature] <= cut
        nodes.append((tree, node, feature, cut, 0.0))
        waiting += [(2 * node, depth + 1, inside[left]), (2 * node + 1, depth + 1, inside[~left])]
    return nodes


def draw_samples(rows: DataFrame, key: Column) -> DataFrame:
    """(tree, features): for each tree the 256 records, copies once, whose hash
    of tree and ``key`` is smallest, or all if there are fewer.

    Only records below a limit that some 1000 for each tree pass are compared;
    in the unlikely case that a tree gets too few, the limit rises.
    """
    # A row for each record and tree, not an array of hashes for each record: generated
    # code then hashes and compares one at a time and builds only the rows that pass.
    each = rows.select(key.alias("key"), "features").select("*", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    hashed = each.withColumn("hash", F.md5(F.concat_ws(":", F.col("tree").cast("string"), "key")))
    total, share = rows.count(), 0.0
    while True:
        share = min(1.0, max(2 * share, 4 * SAMPLE / max(total, 1)))
        limit = F.lit(f"{min(int(share * 16**8), 16**8 - 1):08x}" + "g" * (share == 1.0))
        near = hashed.where(F.col("hash") < limit)
        place = F.row_number().over(Window.partitionBy("tree").orderBy("hash", "key"))
        chosen = near.dropDuplicates(["tree", "key"]).withColumn("place", place).where(F.col("place") <= SAMPLE)
        chosen = chosen.select("tree", "features").persist()
        sizes = [n for _, n in chosen.groupBy("tree").count().collect()]
        if share == 1.0 or (len(sizes) == TREES and min(sizes) == SAMPLE):
            return chosen
        chosen.unpersist()


def isolation_scores(rows: DataFrame, key: Column) -> DataFrame:
    """``rows`` with ``score``, near 1 for the most unusual records and about 0.5
    or less for common ones.

    ``rows`` holds ``features``, arrays of numbers of one length; ``key`` names a
    record. The score is null if there is but one record. Trees grow in parallel
    on samples of 256; their nodes, at most 511 each, then go to every task.
    """

    def grow(sample: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(grow_tree(int(sample["tree"].iloc[0]), np.stack(sample["features"].to_list())), columns=["tree", "node", "feature", "cut", "rest"])

    samples = draw_samples(rows, key)
    nodes = samples.groupBy("tree").applyInPandas(grow, NODES).collect()
    size = samples.where("tree = 0").count()
    samples.unpersist()
    if size < 2:
        return rows.withColumn("score", F.lit(None).cast("double"))
    feature, cut, rest = np.full((TREES, 2 << DEPTH), -1), np.zeros((TREES, 2 << DEPTH)), np.zeros((TREES, 2 << DEPTH))
    for n in nodes:
        feature[n.tree, n.node], cut[n.tree, n.node], rest[n.tree, n.node] = n.feature, n.cut, n.rest
    # Below a leaf come copies of it, so that every record goes down to the last depth without being asked whether it has arrived.
    for node in range(1, 1 << DEPTH):
        leaf = np.flatnonzero(feature[:, node] < 0)
        for child in (2 * node, 2 * node + 1):
            rest[leaf, child] = rest[leaf, node]
    feature = np.maximum(feature, 0)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.flatten().to_numpy().reshape(len(batch), -1)
            starts, path = np.arange(len(values)) * values.shape[1], np.zeros(len(values))
            for tree in range(TREES):
                at = np.ones(len(values), dtype=np.int64)
                for _ in range(DEPTH):
                    at = 2 * at + (values.take(starts + feature[tree].take(at)) > cut[tree].take(at))
                path += rest[tree].take(at)
            yield pa.array(2 ** (-path / TREES / mean_path(size)))

    return rows.withColumn("score", score("features"))
