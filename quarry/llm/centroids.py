"""Exact k-means over integer vectors, with bounds that save most distances.

Every vector remembers its nearest and second-nearest centroid, an upper bound
on the distance to the first and a lower bound on that to all others. While the
bounds part, nothing is computed. Otherwise the vector measures its two
remembered centroids and searches from the closer one: the others come in order
of their distance from that centroid, until they lie outside a ball that shrinks
with each closer second centroid found. Bounds only rule centroids out;
distances themselves are compared as integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import stage

SCALE = 1024
# Components below this keep sums of 2^12 squared differences within 64 bits.
MOST = 1 << 24
_MARGIN = 1e-9  # relative; more than rounding can add to a bound
_ROWS_AT_ONCE = 4096
_STATE = "id long, vector array<int>, nearest int, second int, upper double, lower double"


def scaled_vectors(vectors: DataFrame, width: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector``, each component x as the integer floor(1024 * x).

    Left out are vectors that are null or of another width, and those with a
    component that is null, not finite or 2^14 or more in size.
    """
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < MOST // SCALE, F.lit(False)))
    return vectors.where((F.size(vector_column) == width) & usable).select(F.col(id_column).cast("long").alias("id"), whole.cast("array<int>").alias("vector"))


def _squared(rows: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances; ``centroid`` is one, or one for each row."""
    apart = rows - centroid
    return np.einsum("ij,ij->i", apart, apart)


class Search:
    """Nearest centroids for a fixed set of them, and how far each has moved."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray):
        self.centroids, self.moved = centroids, moved
        self.apart = np.sqrt(np.array([_squared(centroids, c) for c in centroids], dtype=float))
        own = np.eye(len(centroids), dtype=bool)
        self.neighbours = np.argsort(np.where(own, -1, self.apart), axis=1, kind="stable")  # itself first
        self.half_gap = np.where(own, np.inf, self.apart).min(axis=1) / 2
        most = int(moved.argmax())
        rest = np.delete(moved, most)
        self.moved_others = np.full(len(moved), moved[most])
        self.moved_others[most] = rest.max() if len(rest) else 0

    def update(self, rows: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the four arrays up to date in place."""
        upper += self.moved[nearest]
        lower -= self.moved_others[nearest]
        open_rows = self._open(np.arange(len(rows)), nearest, upper, lower)
        upper[open_rows] = np.sqrt(_squared(rows[open_rows], self.centroids[nearest[open_rows]]))
        open_rows = self._open(open_rows, nearest, upper, lower)
        for at in range(0, len(open_rows), _ROWS_AT_ONCE):
            part = open_rows[at : at + _ROWS_AT_ONCE]
            nearest[part], second[part], first_sq, second_sq = self._scan(rows[part], nearest[part], second[part])
            upper[part], lower[part] = np.sqrt(first_sq), np.sqrt(second_sq)

    def _open(self, chosen: np.ndarray, nearest: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Those rows whose nearest centroid the bounds don't prove."""
        limit = np.maximum(lower[chosen], self.half_gap[nearest[chosen]])
        return chosen[upper[chosen] * (1 + _MARGIN) >= limit * (1 - _MARGIN)]

    def _scan(self, rows: np.ndarray, nearest: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        if len(self.centroids) == 1:
            return nearest, second, _squared(rows, self.centroids[0]), np.full(len(rows), np.inf)
        first_sq, second_sq = _squared(rows, self.centroids[nearest]), _squared(rows, self.centroids[second])
        swap = (second_sq < first_sq) | ((second_sq == first_sq) & (second < nearest))
        nearest, second = np.where(swap, second, nearest), np.where(swap, nearest, second)
        first_sq, second_sq = np.where(swap, second_sq, first_sq), np.where(swap, first_sq, second_sq)
        start, remembered = nearest.copy(), second.copy()
        from_start = np.sqrt(first_sq)
        active = np.arange(len(rows))
        for step in range(1, len(self.centroids)):
            other = self.neighbours[start[active], step]
            ball = from_start[active] + np.sqrt(second_sq[active])
            inside = self.apart[start[active], other] * (1 - _MARGIN) <= ball * (1 + _MARGIN)
            active, other = active[inside], other[inside]
            if not len(active):
                break
            fresh = (other != remembered[active]) & (other != start[active])
            at, other = active[fresh], other[fresh]
            found = _squared(rows[at], self.centroids[other])
            first = (found < first_sq[at]) | ((found == first_sq[at]) & (other < nearest[at]))
            closer = first | (found < second_sq[at])
            second[at] = np.where(first, nearest[at], np.where(closer, other, second[at]))
            second_sq[at] = np.where(first, first_sq[at], np.where(closer, found, second_sq[at]))
            nearest[at], first_sq[at] = np.where(first, other, nearest[at]), np.where(first, found, first_sq[at])
        return nearest, second, first_sq, second_sq


def _assigned(state: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` with nearest centroids and bounds for the new ``centroids``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(centroids, moved)
        for batch in batches:
            rows = batch["vector"].flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
            bounds = [batch[name].to_numpy(zero_copy_only=False).copy() for name in ("nearest", "second", "upper", "lower")]
            search.update(rows, *bounds)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], *map(pa.array, bounds)], ["id", "vector", "nearest", "second", "upper", "lower"])

    return state.mapInArrow(assign, _STATE)


def _sums(state: DataFrame, width: int) -> dict[int, tuple[int, list[int]]]:
    """Size and exact component sums of every non-empty cluster."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            nearest = batch["nearest"].to_numpy()
            found = np.unique(nearest)
            sums = [np.append(rows[nearest == c].sum(axis=0, dtype=np.int64), np.count_nonzero(nearest == c)) for c in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(found, width + 1)), pa.array(np.tile(np.arange(width + 1, dtype=np.int32), len(found))), pa.array(np.concatenate(sums))],
                ["cluster", "at", "total"],
            )

    parts = state.select("vector", "nearest").mapInArrow(add, "cluster int, at int, total long")
    totals = parts.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    clusters: dict[int, dict[int, int]] = {}
    for cluster, at, total in totals.collect():  # k rows of width + 1 numbers
        clusters.setdefault(cluster, {})[at] = int(total)
    return {c: (found[width], [found[i] for i in range(width)]) for c, found in clusters.items()}


def cluster_vectors(vectors: DataFrame, first: Column, k: int, rounds: int, width: int) -> tuple[DataFrame, list[list[int]]]:
    """Clusters after ``rounds`` rounds of k-means, and the final centroids.

    ``vectors`` holds ``id`` and ``vector`` as ``scaled_vectors`` gives them. The
    k vectors with the smallest ``first`` (ties: smallest vector) are the first
    centroids, or all vectors if there are fewer. A round assigns every vector to
    its nearest centroid (ties: smallest number) and moves every non-empty
    centroid to the floor of its vectors' mean. The result has ``id``,
    ``cluster`` and ``distance`` (squared) from a last assignment; repeated rows
    are kept, and an empty table gives an empty result.
    """
    start = vectors.select("vector", first.alias("_first")).orderBy("_first", "vector").limit(k)
    centroids = np.array([r.vector for r in start.collect()], dtype=np.int64).reshape(-1, width)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    unknown = [F.lit(0).alias("nearest"), F.lit(min(1, len(centroids) - 1)).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")]
    state, moved = vectors.select("id", "vector", *unknown), np.zeros(len(centroids))
    for _ in range(rounds):
        state = stage(_assigned(state, centroids, moved), "clusters", replaces=state)
        before = centroids.copy()
        for cluster, (size, sums) in _sums(state, width).items():
            centroids[cluster] = [total // size for total in sums]
        moved = np.sqrt(_squared(centroids, before)) * (1 + _MARGIN)
    final = stage(_assigned(state, centroids, moved), "clusters", replaces=state)
    return final.select("id", F.col("nearest").alias("cluster"), _distance(F.col("vector"), F.col("nearest"), centroids).alias("distance")), centroids.tolist()


def _distance(vector: Column, cluster: Column, centroids: np.ndarray) -> Column:
    """Exact squared distance of each vector from its own centroid."""

    @F.arrow_udf("long")
    def measure(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)
        return pa.array(_squared(rows, centroids[clusters.to_numpy()]))

    return measure(vector, cluster)
