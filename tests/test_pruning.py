"""Cost-complexity pruning against a search through all pruned trees."""

import random
from fractions import Fraction

from pyspark.ml.classification import DecisionTreeClassificationModel

from quarry.operators import classification, cover, pruning
from quarry.plans import cover as plans

SCHEMA = "node_id BIGINT, split_feature INT, train_errors BIGINT, validation_errors BIGINT"


def _random_tree(rng, node=1, depth=0):
    """Made-up nodes {id: (is split, train errors, validation errors)}."""
    if depth == 3 or (depth and rng.random() < 0.3):
        return {node: (False, rng.randrange(4), rng.randrange(6))}
    below = _random_tree(rng, 2 * node, depth + 1) | _random_tree(rng, 2 * node + 1, depth + 1)
    errors = below[2 * node][1] + below[2 * node + 1][1] + rng.choice([0, 0, 1, 2, 5])
    return below | {node: (True, errors, rng.randrange(12))}


def _prunings(tree, node=1):
    """The leaves of every pruned tree below ``node``."""
    yield (node,)
    if tree[node][0]:
        for left in _prunings(tree, 2 * node):
            for right in _prunings(tree, 2 * node + 1):
                yield left + right


def _expected(tree):
    sizes = {leaves: (sum(tree[n][1] for n in leaves), len(leaves)) for leaves in _prunings(tree)}
    costs = set(sizes.values())
    prices = {Fraction(0)} | {Fraction(b[0] - a[0], a[1] - b[1]) for a in costs for b in costs if a[1] > b[1] and b[0] >= a[0]}
    best = {p: min(sizes, key=lambda t: (sizes[t][0] + p * sizes[t][1], sizes[t][1])) for p in sorted(prices)}

    def splits(leaves):
        return {n >> up for n in leaves for up in range(1, n.bit_length())}

    price = {n: next(float(p) for p, t in best.items() if n not in splits(t)) if tree[n][0] else None for n in tree}
    chosen = min(best.values(), key=lambda t: (sum(tree[n][2] for n in t), len(t)))
    return {n: (price[n], n in chosen or n in splits(chosen)) for n in tree}


def test_equals_a_search_through_all_pruned_trees(spark):
    rng = random.Random(5)
    for _ in range(6):
        tree = _random_tree(rng)
        rows = [(n, 0 if split else None, errors, held_out) for n, (split, errors, held_out) in tree.items()]
        got = {r.node_id: (r.price, r.kept) for r in pruning.prune(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == _expected(tree)


def test_a_tree_without_splits_is_kept(spark):
    row = pruning.prune(spark.createDataFrame([(1, None, 3, 2)], SCHEMA)).first()
    assert row.price is None and row.kept


def test_saved_tree_predicts_like_the_kept_nodes(spark, odd_tables, scratch):
    nodes = {r.node_id: r for r in plans.cover_pruned_tree_job(spark, odd_tables, f"{scratch}/job").collect()}
    assert all(n == 1 or nodes[n // 2].price is not None for n in nodes)
    assert all(r.price is None or n == 1 or r.price <= nodes[n // 2].price for n, r in nodes.items())
    kept = {n for n, r in nodes.items() if r.kept}
    leaves = [nodes[n] for n in kept if 2 * n not in kept]
    assert 0 < len(kept) < len(nodes)

    model = DecisionTreeClassificationModel.load(f"{scratch}/job/tree")
    assert model.numNodes == len(kept)
    points = plans.split_points(spark, odd_tables)
    frame = classification.to_ml_frame(points, plans.WIDTH, cover.CATEGORICAL, cover.N_CLASSES, keep=("split",))
    wrong = model.transform(frame).where("label <> prediction").groupBy("split").count().collect()
    wrong = {r.split: r["count"] for r in wrong}
    assert wrong.get("train", 0) == sum(r.train_errors for r in leaves)
    assert wrong.get("validation", 0) == sum(r.validation_errors for r in leaves)
    assert spark.read.parquet(f"{scratch}/job/quarantine").count() == plans.cover_rejected_lines(spark, odd_tables).count()
