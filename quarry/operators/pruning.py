"""Cost-complexity pruning of a fitted classification tree, on its node table.

Nodes are numbered as in ``tree_nodes``: the root is 1 and node n has the
children 2n and 2n + 1. At a price p for each leaf, a pruned tree costs its
wrongly predicted train rows plus p times its leaves. The cheapest trees for
rising prices are nested, so one price for each split states them all: the
lowest at which the split is given up.

Rows are counted where they lie, once for each leaf and label. What follows
works on tables no longer than the tree, which its fit held in one place.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.sources.tables import written


def _walk() -> WindowSpec:
    """Nodes in the order of a walk that takes left branches first."""
    return Window.orderBy(F.bin("node_id"))


def _path(node: Column) -> Column:
    """The node itself and all nodes above it."""
    ups = F.sequence(F.lit(0), F.length(F.bin(node)) - 1)
    return F.transform(ups, lambda up: F.call_function("shiftright", node, up))


def node_errors(nodes: DataFrame, model: DecisionTreeClassificationModel, points: DataFrame) -> DataFrame:
    """``nodes`` with ``train_errors`` and ``validation_errors``: the rows of each
    part that reach a node with another label than its prediction.

    ``points`` are rows for ``model`` with ``label`` and ``split``."""
    leaves = nodes.where("split_feature IS NULL").select("node_id", (F.row_number().over(_walk()) - 1).alias("leaf"))
    placed = model.copy().setLeafCol("leaf").transform(points.where(F.col("split").isin("train", "validation")))
    counts = placed.groupBy(F.col("leaf").cast("int").alias("leaf"), "label", "split").agg(F.count("*").alias("n"))
    reached = counts.join(leaves, "leaf").select(F.explode(_path(F.col("node_id"))).alias("node_id"), "label", "split", "n")
    wrong = reached.join(nodes.select("node_id", "prediction"), "node_id").where("label <> prediction")
    errors = wrong.groupBy("node_id").agg(
        *[F.sum(F.when(F.col("split") == part, F.col("n")).otherwise(0)).alias(f"{part}_errors") for part in ("train", "validation")]
    )
    return nodes.join(errors, "node_id", "left").fillna(0, ["train_errors", "validation_errors"])


def split_prices(nodes: DataFrame) -> DataFrame:
    """``node_id`` and ``price`` of every split of ``nodes`` (node_id,
    split_feature, train_errors).

    From the deepest splits up, each subtree is summed up by its errors, its
    leaves and the list of changes that rising prices make to it. A split is
    given up where its own errors as a leaf cost no more than what is left below.
    """
    event = "struct<price: double, node_id: bigint, errors: bigint, leaves: bigint>"
    none = F.array().cast(f"array<{event}>")
    depth = F.length(F.bin("node_id")) - 1
    deepest = nodes.agg(F.max(depth)).first()[0]
    if not deepest:
        return nodes.select("node_id", F.lit(0.0).alias("price")).limit(0)
    below = None
    for level in range(deepest, -1, -1):
        here = nodes.where(depth == level)
        subtrees = here.where("split_feature IS NULL").select("node_id", F.col("train_errors").alias("errors"), F.lit(1).cast("long").alias("leaves"), none.alias("events"))
        if below is not None:
            children = below.groupBy(F.shiftright("node_id", 1).alias("node_id")).agg(
                F.sum("errors").alias("errors"), F.sum("leaves").alias("leaves"), F.sort_array(F.flatten(F.collect_list("events"))).alias("events")
            )
            subtrees = subtrees.unionByName(_give_up(here.select("node_id", "train_errors").join(children, "node_id"), event))
        below = written(subtrees, "subtrees")
    first = below.select(F.inline("events")).select(F.col("node_id").alias("above"), "price")
    splits = nodes.where("split_feature IS NOT NULL").select("node_id", F.explode(_path(F.col("node_id"))).alias("above"))
    return splits.join(first, "above").groupBy("node_id").agg(F.min("price").alias("price"))


def _give_up(splits: DataFrame, event: str) -> DataFrame:
    """Add to each split's events the one that makes it a leaf, in place of all
    that would come later."""

    def price(state: Column) -> Column:
        return (F.col("train_errors") - state["errors"]) / (state["leaves"] - 1)

    def change(state: Column, e: Column) -> Column:
        after = F.struct((state["errors"] + e["errors"]).alias("errors"), (state["leaves"] + e["leaves"]).alias("leaves"))
        return F.when(price(state) > e["price"], after).otherwise(state)

    left = splits.withColumn("left", F.aggregate("events", F.struct("errors", "leaves"), change)).withColumn("price", price(F.col("left")))
    own = F.struct("price", "node_id", F.col("train_errors") - F.col("left.errors"), 1 - F.col("left.leaves")).cast(event)
    events = F.concat(F.filter("events", lambda e: e["price"] < F.col("price")), F.array(own))
    return left.select("node_id", "errors", "leaves", events.alias("events"))


def prune(nodes: DataFrame) -> DataFrame:
    """``nodes`` (node_id, split_feature, train_errors, validation_errors) with
    each split's ``price`` and ``kept``, true for the nodes of the chosen tree.

    Of the cheapest trees for all prices from 0, the chosen one predicts the
    fewest validation rows wrongly; on a tie it is the smallest.
    """
    prices = split_prices(nodes)
    above = prices.select(F.explode(F.array(2 * F.col("node_id"), 2 * F.col("node_id") + 1)).alias("node_id"), F.col("price").alias("above"))
    priced = written(nodes.join(prices, "node_id", "left").join(above, "node_id", "left"), "priced-nodes")
    # A node is a leaf from its own price on, until the split above it is given up.
    appears = priced.select(F.coalesce("price", F.lit(0.0)).alias("at"), F.col("validation_errors").alias("errors"), F.lit(1).alias("leaves"))
    goes = priced.where("above IS NOT NULL").select(F.col("above").alias("at"), (-F.col("validation_errors")).alias("errors"), F.lit(-1).alias("leaves"))
    changes = appears.unionByName(goes).groupBy("at").agg(F.sum("errors").alias("errors"), F.sum("leaves").alias("leaves"))
    so_far = Window.orderBy("at")
    trees = changes.select("at", F.sum("errors").over(so_far).alias("errors"), F.sum("leaves").over(so_far).alias("leaves"))
    best = trees.orderBy("errors", "leaves").first()
    kept = F.coalesce(F.col("above") > F.lit(best["at"] if best else 0.0), F.lit(True))
    return priced.withColumn("kept", kept).drop("above")


def save_pruned(saved_path: str, pruned: DataFrame, path: str) -> None:
    """Save the kept part of a tree as a model of its own at ``path``.

    ``saved_path`` is where the whole tree was saved; ``pruned`` comes from
    ``prune``. ``DecisionTreeClassificationModel.load`` reads the result.
    """
    spark = pruned.sparkSession
    places = pruned.select("node_id", "kept", (F.row_number().over(_walk()) - 1).alias("id"))
    kept = written(places.where("kept").select("node_id", "id", (F.row_number().over(_walk()) - 1).alias("place")), "kept-nodes")
    right = kept.select(F.shiftright("node_id", 1).alias("node_id"), F.col("place").alias("right")).where(kept["node_id"] % 2 == 1).where("node_id > 0")
    whole = spark.read.parquet(f"{saved_path}/data")
    placed = whole.join(kept.join(right, "node_id", "left").drop("node_id"), "id")
    changed = {
        "id": F.col("place"),
        "leftChild": F.when(F.col("right").isNotNull(), F.col("place") + 1).otherwise(-1),
        "rightChild": F.coalesce("right", F.lit(-1)),
    }
    nodes = placed.select(*[changed[c].cast("int").alias(c) if c in changed else c for c in whole.columns])
    nodes.write.parquet(f"{path}/data")
    spark.read.text(f"{saved_path}/metadata").coalesce(1).write.text(f"{path}/metadata")
