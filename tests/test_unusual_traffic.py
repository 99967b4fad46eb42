"""Choice of k and isolation scores against plain Python."""

import hashlib
import math

import numpy as np
import pytest
from quarry.operators.isolation import draw_samples, isolation_scores
from quarry.plans import traffic


def plain_separation(rows, centroids):
    """Compares every row with every other."""
    rows = np.array(rows)
    nearest = ((rows[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2).argmin(axis=1)
    if len(set(nearest)) < 2:
        return None
    apart, found = ((rows[:, None] - rows[None]) ** 2).sum(axis=2), []
    for i, own in enumerate(nearest):
        means = {c: apart[i][nearest == c].mean() for c in set(nearest)}
        n = (nearest == own).sum()
        a, b = means.pop(own) * n / max(n - 1, 1), min(means.values())
        found.append((b - a) / max(a, b) if n > 1 and max(a, b) else 0)
    return np.mean(found)


def test_best_k_job_saves_the_chosen_clusters(spark, small_tables, scratch):
    rows = traffic.traffic_best_k_job(spark, small_tables, ks=(4, 8, 12), out=f"{scratch}/out").collect()
    vectors = [r.features for r in traffic.traffic_standardized_features(spark, small_tables).collect()]
    for r in rows:
        assert r.separation == pytest.approx(plain_separation(vectors, r.centroids), rel=1e-6)
    (chosen,) = [r for r in rows if r.chosen]
    assert chosen.separation == max(r.separation for r in rows)
    scored = traffic.cluster_lines(traffic._lines(spark, small_tables), f"{scratch}/out/model").collect()
    assert len(scored) == len(vectors)
    nearest = ((np.array([r.features for r in scored])[:, None] - np.array(chosen.centroids)[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert [r.cluster for r in scored] == nearest.tolist()
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == traffic.traffic_rejected_lines(spark, small_tables).count()


def plain_isolation(rows):
    """``rows``: name -> features. Follows every record down every tree by itself."""

    def draw(text):
        return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32

    def expected(n):
        return 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n if n > 1 else 0

    def path(tree, node, depth, inside, record):
        varying = [f for f in range(len(record)) if len({r[f] for r in inside}) > 1]
        if depth == 8 or not varying:
            return depth + expected(len(inside))
        f = varying[math.floor(len(varying) * draw(f"{tree}:{node}:feature"))]
        low, high = min(r[f] for r in inside), max(r[f] for r in inside)
        cut = low + (high - low) * draw(f"{tree}:{node}:cut")
        left = record[f] <= cut
        return path(tree, 2 * node + (not left), depth + 1, [r for r in inside if (r[f] <= cut) == left], record)

    samples = [[rows[k] for k in sorted(rows, key=lambda k: hashlib.md5(f"{t}:{k}".encode()).hexdigest())[:256]] for t in range(100)]
    size = len(samples[0])
    return {k: 2 ** (-np.mean([path(t, 1, 0, s, r) for t, s in enumerate(samples)]) / expected(size)) for k, r in rows.items()}


def test_isolation_scores(spark):
    draw = np.random.default_rng(6)
    rows = {f"r{i}": draw.normal(size=3).round(1).tolist() for i in range(300)} | {"far": [40.0, -40.0, 0.0]}
    table = spark.createDataFrame([(k, r) for k, r in [*rows.items(), ("r7", rows["r7"])]], "name string, features array<double>").repartition(3)
    found = {r.name: r.score for r in isolation_scores(table, table["name"]).collect()}
    assert found == {k: pytest.approx(s, rel=1e-9) for k, s in plain_isolation(rows).items()}
    assert max(found, key=found.get) == "far"
    assert [r.score for r in isolation_scores(table.where("name = 'far'"), table["name"]).collect()] == [None]
    assert isolation_scores(table.limit(0), table["name"]).collect() == []


def test_every_good_line_has_a_score(spark, odd_tables):
    rows = traffic.traffic_isolation_scores(spark, odd_tables).collect()
    assert len(rows) == traffic.traffic_numeric_features(spark, odd_tables).count() and all(0 < r.score < 1 for r in rows)


def test_hashes_are_compared_in_generated_code(spark, capsys):
    # Lambda functions over arrays are interpreted; a record without a name still counts as one.
    rows = spark.createDataFrame([("a", [1.0]), ("a", [1.0]), (None, [2.0])], "name string, features array<double>")
    samples = draw_samples(rows, rows["name"])
    assert sorted(r.features for r in samples.where("tree = 7").collect()) == [[1.0], [2.0]]
    samples.explain(True)
    samples.unpersist()
    assert "lambda" not in capsys.readouterr().out
