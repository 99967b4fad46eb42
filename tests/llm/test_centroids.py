"""k-means with bounds against plain k-means."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import centroids, jobs


def plain_kmeans(rows, start, rounds):
    """Clusters, distances and centroids, comparing every vector with every centroid."""
    rows, middle = np.array(rows, dtype=np.int64), np.array(start, dtype=np.int64)

    def assign():
        apart = ((rows[:, None] - middle[None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        nearest, _ = assign()
        for c in set(nearest.tolist()):
            own = rows[nearest == c]
            middle[c] = [int(total) // len(own) for total in own.sum(axis=0)]
    return *assign(), middle


@pytest.mark.parametrize("k, spread", [(1, 50), (7, 3), (40, 200)])  # a small spread gives many ties
def test_clusters_equal_plain_kmeans(spark, k, spread):
    draw = np.random.default_rng(5)
    rows = draw.integers(-spread, spread, (600, 6))
    rows[100:200] = rows[:100]
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rows.tolist())], "id long, vector array<int>").repartition(5)
    found, final = centroids.cluster_vectors(table, F.col("id"), k=k, rounds=6, width=6)
    nearest, apart, middle = plain_kmeans(rows, rows[:k], 6)
    assert final == middle.tolist()
    assert sorted(map(tuple, found.collect())) == [(i, int(c), int(d)) for i, (c, d) in enumerate(zip(nearest, apart))]


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.25]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [1.0, float("nan")]), (6, [float("inf"), 0.0]), (7, [1e30, 0.0]), (8, [0.0, 0.0])]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, vector string")
    assert sorted(map(tuple, centroids.scaled_vectors(table, 2).collect())) == [(1, [512, -256]), (8, [0, 0])]
    none = centroids.scaled_vectors(table.limit(0), 2)
    assert centroids.cluster_vectors(none, F.col("id"), k=3, rounds=2, width=2)[0].collect() == []


@pytest.mark.parametrize("folder", ["odd_tables", "tables"])
def test_clustered_embeddings(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    read = spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()
    usable = [(r.vec_id, r.embedding) for r in read if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]
    rows = {i: [math.floor(1024 * float(x)) for x in v] for i, v in usable}
    first = sorted(rows, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    nearest, apart, middle = plain_kmeans(list(rows.values()), [rows[i] for i in first], 10)
    hashes = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middle.tolist()]
    inertia = np.bincount(nearest, weights=apart, minlength=8)
    want = [(i, int(c), int(d), int(inertia[c]), int(apart.sum()), hashes[c]) for i, c, d in zip(rows, nearest, apart)]
    assert sorted(map(tuple, jobs.clustered_embeddings(spark, tables_dir).collect())) == sorted(want)
