"""Near-duplicate embeddings by a dual traversal of a cover tree.

The tree's nested levels have halving radii; its centres come from a bounded
sample, but every vector is assigned to a leaf and widens its covering radius.
Two nodes whose centres are farther apart than both radii and the threshold
cannot hold a link, so the traversal drops them with all below. The leaf pairs
left are compared exactly, in blocks, on the cluster. Blocks are written once and
read by each task that compares them: where no tree can prune, the work grows with
the square of the table, but the disk space only with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from quarry.llm.components import connected_components
from quarry.llm.staging import stage

LEAST_COSINE = 0.95
BLOCK = 2048
_SLICE = 256
_LINKS_HELD = 1 << 20
_BLOCKS = "leaf int, radius double, nodes binary, copies binary, vectors binary"


class Node(NamedTuple):
    centre: np.ndarray
    children: list  # of Node; a leaf has none
    leaf: int


def unit_vectors(x: np.ndarray) -> np.ndarray:
    """The rows of ``x``, none of them zero, at length 1 in double precision."""
    x = np.asarray(x, dtype=np.float64)
    x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1))[1][:, None])  # exact, and squares stay in range
    return x / np.sqrt((x * x).sum(axis=1))[:, None]


def build_cover_tree(sample: np.ndarray, most_leaves: int = 128) -> tuple[Node, np.ndarray]:
    """The root, and the leaves' centres, for unit vectors ``sample``.

    Each level keeps the centres above it and adds the points that lie farther
    than its radius from all of them, until there would be too many.
    """
    chosen, parents, radius = [0], [[-1]], 2.0
    levels = [1]
    while radius > 0.01:
        radius /= 2
        nearest = np.min([((sample - sample[c]) ** 2).sum(axis=1) for c in chosen], axis=0)
        added, above = [], []
        while nearest.max() > radius**2 and len(chosen) + len(added) <= most_leaves:
            point = int(nearest.argmax())
            above.append(int(((sample[chosen] - sample[point]) ** 2).sum(axis=1).argmin()))
            added.append(point)
            nearest = np.minimum(nearest, ((sample - sample[point]) ** 2).sum(axis=1))
        if len(chosen) + len(added) > most_leaves:
            break
        chosen += added
        parents.append(above)
        levels.append(len(chosen))
    nodes = [Node(sample[c], [], i) for i, c in enumerate(chosen)]
    for above, size in zip(reversed(parents[1:]), reversed(levels[:-1])):
        below = nodes
        nodes = [Node(node.centre, [node], -1) for node in below[:size]]
        for parent, child in zip(above, below[size:]):
            nodes[parent].children.append(child)
    return nodes[0], sample[chosen]


def leaf_pairs(root: Node, radii: dict[int, float], most_distance: float) -> list[tuple[int, int]]:
    """Pairs of filled leaves that may hold vectors within ``most_distance``."""
    covered: dict[int, float] = {}

    def cover(node: Node) -> float:
        reach = radii.get(node.leaf, -np.inf)
        for child in node.children:
            reach = max(reach, cover(child) + float(np.linalg.norm(node.centre - child.centre)))
        covered[id(node)] = reach
        return reach

    cover(root)
    found, open_pairs, seen = [], [(root, root)], set()
    while open_pairs:
        a, b = open_pairs.pop()
        key = (min(id(a), id(b)), max(id(a), id(b)))
        reach = covered[id(a)] + covered[id(b)]
        if key in seen or np.linalg.norm(a.centre - b.centre) > reach + most_distance + 1e-9:
            continue
        seen.add(key)
        if not a.children and not b.children:
            found.append((min(a.leaf, b.leaf), max(a.leaf, b.leaf)))
        elif not b.children or (a.children and covered[id(a)] >= covered[id(b)]):
            open_pairs += [(child, b) for child in a.children]
        else:
            open_pairs += [(a, child) for child in b.children]
    return found


def _spanning_links(rows: np.ndarray, columns: np.ndarray, of_rows: np.ndarray, of_columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever the linked pairs (row, column) connect: each
    node with the smallest id in its part of the block."""
    low_row, low_column = of_rows.copy(), of_columns.copy()
    while True:
        before = low_row.sum(), low_column.sum()
        np.minimum.at(low_column, columns, low_row[rows])
        np.minimum.at(low_row, rows, low_column[columns])
        if (low_row.sum(), low_column.sum()) == before:
            break
    nodes, low = np.concatenate([of_rows, of_columns]), np.concatenate([low_row, low_column])
    return nodes[low < nodes], low[low < nodes]


def _compare(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, copies_a: np.ndarray, copies_b: np.ndarray, same: bool, least_cosine: float) -> Iterator[tuple]:
    """Links between two blocks of unit vectors as (node, other, links): how many
    each node has, and a spanning set. ``same``: both are one block."""
    links_a, links_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    for at in range(0, len(a), _SLICE):
        linked = a[at : at + _SLICE] @ b.T >= least_cosine
        if same:
            linked[np.arange(len(linked)), np.arange(at, at + len(linked))] = False
        if linked.any():
            rows, columns = np.nonzero(linked)
            links_a[at : at + _SLICE] = np.bincount(rows, copies_b[columns], len(linked)).astype(np.int64)
            links_b += np.bincount(columns, copies_a[at + rows], len(b)).astype(np.int64)
            node, other = _spanning_links(rows, columns, of_a[at : at + _SLICE], of_b)
            yield node, other, np.zeros(len(node), dtype=np.int64)
    for nodes, links in [(of_a, links_a)] if same else [(of_a, links_a), (of_b, links_b)]:
        yield nodes[links > 0], nodes[links > 0], links[links > 0]


def _merged(found: list[tuple]) -> tuple:
    """One row for each node of ``found``: the smallest node it reaches there, and all its links."""
    node, other, links = map(np.concatenate, zip(*found))
    nodes, places = np.unique(np.concatenate([node, other]), return_inverse=True)
    rows, columns = np.split(places, 2)
    low, before = nodes.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, columns, low[rows])
        np.minimum.at(low, rows, low[columns])
    return nodes, low, np.bincount(rows, links, len(nodes)).astype(np.int64)


def _linked_blocks(blocks: DataFrame, near: list[tuple[int, int]], dtype: type, least_cosine: float) -> DataFrame:
    """(node, other, links) over all pairs of ``blocks`` whose leaves are ``near``."""
    partners: dict[int, list[int]] = {}
    for one, other in {pair for a, b in near for pair in ((a, b), (b, a))}:
        partners.setdefault(one, []).append(other)
    of_leaf = blocks.sparkSession.createDataFrame(list(partners.items()), "leaf int, partners array<int>")
    left = blocks.join(F.broadcast(of_leaf), "leaf").select("partners", *[F.col(c).alias(f"{c}_a") for c in ("block", "nodes", "copies", "vectors")])
    right = blocks.select("leaf", *[F.col(c).alias(f"{c}_b") for c in ("block", "nodes", "copies", "vectors")])
    # Each task reads its share of both sides, so no block is shuffled or written again.
    meet = F.expr("block_a <= block_b AND array_contains(partners, leaf)")
    pairs = left.join(right.hint("shuffle_replicate_nl"), meet).drop("partners", "leaf")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column) for column in found[0]], ["node", "other", "links"])

        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch[name][at] for name in batch.schema.names}
                sides = []
                for side in "ab":
                    nodes, copies = (np.frombuffer(row[f"{c}_{side}"].as_buffer(), dtype=np.int64) for c in ("nodes", "copies"))
                    vectors = np.frombuffer(row[f"vectors_{side}"].as_buffer(), dtype=dtype).reshape(len(nodes), -1)
                    sides.append((unit_vectors(vectors), nodes, copies))
                same = row["block_a"] == row["block_b"]
                links = [part for part in _compare(*[x for pair in zip(*sides) for x in pair], same, least_cosine) if len(part[0])]
                found += links
                held += sum(len(part[0]) for part in links)
                if held > _LINKS_HELD:
                    found, held = [_merged(found)], 0
        if found:
            found = [_merged(found)]
            yield rows()

    return pairs.mapInArrow(compare, "node long, other long, links long")


def embedding_classes(vectors: DataFrame, least_cosine: float = LEAST_COSINE, most_sampled: int = 2048) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors``.

    Vectors are linked when their cosine, in double precision, is at least
    ``least_cosine``. Vectors that are null, zero or hold null or non-finite
    components are linked with nothing; others must have one length. Equal
    vectors are compared once. Rows that share an id and a vector are copies.
    Other columns are ignored; an empty table gives an empty result.
    """
    single = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    dtype = np.float32 if single else np.float64
    parts = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists(parts, lambda x: x != 0), F.lit(False))
    # Rows find their class by a digest of the vector, which is much shorter.
    key = F.when(sound, F.unhex(F.sha2(parts.cast("string"), 256)))
    read = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("vector"), key.alias("key"))
    usable = read.where("key IS NOT NULL")

    share = min(1.0, most_sampled / max(1, usable.agg(F.approx_count_distinct("key")).first()[0]))
    chosen = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < max(1, int(share * 1_000_000))
    sample = usable.where(chosen).select("vector").distinct().limit(2 * most_sampled).collect()
    sample = sample or usable.select("vector").limit(1).collect()
    if not sample:
        return read.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    root, centres = build_cover_tree(unit_vectors(np.array([r.vector for r in sample])))

    @F.pandas_udf("leaf int, distance double")
    def nearest(vector: pd.Series) -> pd.DataFrame:
        x = unit_vectors(np.stack(vector))
        leaf = (x @ centres.T).argmax(axis=1)
        return pd.DataFrame({"leaf": leaf.astype(np.int32), "distance": np.sqrt(((x - centres[leaf]) ** 2).sum(axis=1))})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of at most BLOCK vectors of one leaf, from rows in order of leaf."""
        for batch in batches:
            leaf, distance, node, copies = (batch[c].to_numpy() for c in ("leaf", "distance", "node", "copies"))
            x = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            for run in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(leaf)) + 1):
                for rows in np.array_split(run, -(-len(run) // BLOCK)) if len(run) else []:
                    packed = [[c[rows].tobytes()] for c in (node, copies, x)]
                    columns = [pa.array([leaf[rows[0]]], pa.int32()), pa.array([distance[rows].max()]), *[pa.array(c, pa.binary()) for c in packed]]
                    yield pa.RecordBatch.from_arrays(columns, ["leaf", "radius", "nodes", "copies", "vectors"])

    nodes = usable.groupBy("key", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    placed = nodes.withColumn("_at", nearest("vector")).select("node", "copies", "vector", "_at.leaf", "_at.distance")
    dealt = placed.repartitionByRange("leaf", "node").sortWithinPartitions("leaf", "node")
    blocks = stage(dealt.mapInArrow(pack, _BLOCKS).withColumn("block", F.monotonically_increasing_id()), "blocks")
    radii = {r.leaf: r.radius for r in blocks.groupBy("leaf").agg(F.max("radius").alias("radius")).collect()}
    near = leaf_pairs(root, radii, float(np.sqrt(2 - 2 * least_cosine)))
    found = stage(_linked_blocks(blocks, near, dtype, least_cosine), "links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    classes = usable.groupBy("key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = classes.join(links, "node", "left").join(components, "node", "left")
    classes = classes.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return read.select("vec_id", "key").join(classes, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
