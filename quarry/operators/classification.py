"""Decision trees on labelled points with declared categorical features.

Points are (label DOUBLE, features ARRAY<DOUBLE>). Before fitting, the
vector is assembled with nominal attribute metadata on the categorical
positions and on the label, so ``pyspark.ml`` makes set splits on the
categories instead of treating them as magnitudes.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IMPURITIES = ("gini", "entropy")
DEPTHS = (1, 20)
BINS = (40, 100)


def _nominal(n: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": int(n)}}


def to_ml_frame(points: DataFrame, width: int, categorical: Mapping[int, int], n_classes: int, keep: Sequence[str] = ()) -> DataFrame:
    """``label`` with class metadata and ``features`` as an ML vector whose
    categorical positions carry their arity."""
    cols = []
    for i in range(width):
        c = F.col("features")[i]
        cols.append(c.alias(f"_f{i}", metadata=_nominal(categorical[i])) if i in categorical else c.alias(f"_f{i}"))
    flat = points.select(*keep, F.col("label").alias("label", metadata=_nominal(n_classes)), *cols)
    assembler = VectorAssembler(inputCols=[f"_f{i}" for i in range(width)], outputCol="_vec", handleInvalid="error")
    return assembler.transform(flat).select(*keep, "label", "_vec")


def tree_fit(
    train: DataFrame,
    width: int,
    categorical: Mapping[int, int],
    n_classes: int,
    impurity: str = "gini",
    max_depth: int = 20,
    max_bins: int = 100,
    seed: int = 42,
    max_memory_mb: int = 512,
) -> DecisionTreeClassificationModel:
    """Fit one classification tree; categorical features get set splits.

    ``max_memory_mb`` bounds the split statistics gathered per pass over the
    data; more memory splits more nodes per pass, with the same tree."""
    frame = train if "_vec" in train.columns else to_ml_frame(train, width, categorical, n_classes)
    return DecisionTreeClassifier(
        featuresCol="_vec",
        labelCol="label",
        impurity=impurity,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        maxMemoryInMB=max_memory_mb,
    ).fit(frame)


def tree_predict(model: DecisionTreeClassificationModel, points: DataFrame, width: int, categorical: Mapping[int, int], n_classes: int, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """(keep..., label, prediction) for every point."""
    frame = to_ml_frame(points, width, categorical, n_classes, keep)
    return model.transform(frame).select(*keep, "label", "prediction")


def multiclass_accuracy(predictions: DataFrame) -> DataFrame:
    """One row (rows, accuracy): the share of rows predicted correctly."""
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Rows per (label, prediction)."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def declared_categories(frame: DataFrame, col: str = "_vec") -> dict[int, int]:
    """Categorical positions and arities that a vector column declares."""
    attrs = frame.schema[col].metadata.get("ml_attr", {}).get("attrs", {})
    return {int(a["idx"]): int(a["num_vals"]) for a in attrs.get("nominal", [])}


def tree_summary(
    model: DecisionTreeClassificationModel,
    saved: DataFrame,
    impurity: str,
    max_depth: int,
    max_bins: int,
    train_rows: int,
    categorical: Mapping[int, int] | None = None,
) -> dict:
    """Shape of a fitted tree; ``set_splits`` counts splits on category sets.

    ``saved`` is the node table that ``pyspark.ml`` writes with the model;
    ``tree_nodes`` lists its nodes."""
    return {
        "impurity": impurity,
        "categorical_features": dict(categorical or {}),
        "max_depth": max_depth,
        "max_bins": max_bins,
        "num_classes": model.numClasses,
        "num_nodes": model.numNodes,
        "depth": model.depth,
        "train_rows": train_rows,
        "set_splits": saved.where((F.col("leftChild") >= 0) & (F.col("split.numCategories") >= 0)).count(),
        "feature_importances": [float(v) for v in model.featureImportances.toArray()],
    }


TREE_SUMMARY_SCHEMA = (
    "impurity STRING, categorical_features MAP<INT,INT>, max_depth INT, max_bins INT, num_classes INT, num_nodes INT, depth INT, "
    "train_rows BIGINT, set_splits INT, feature_importances ARRAY<DOUBLE>"
)


def tree_nodes(saved: DataFrame) -> DataFrame:
    """The nodes of a saved tree, one row each.

    ``saved`` is the node table that ``pyspark.ml`` writes with a model. The
    root is node 1 and node n has the children 2n and 2n + 1. Only the tree's
    shape, three numbers a node, passes through the driver, which held the
    whole tree to fit it.
    """
    numbers = {0: 1}
    for node, left, right in saved.select("id", "leftChild", "rightChild").orderBy("id").toLocalIterator():
        if left >= 0:  # a parent's id is smaller than its children's
            numbers[left], numbers[right] = 2 * numbers[node], 2 * numbers[node] + 1
    numbered = saved.sparkSession.createDataFrame(
        [(i, n, n.bit_length() - 1) for i, n in numbers.items()], "id INT, node_id BIGINT, depth INT"
    )
    inner, split = F.col("leftChild") >= 0, F.col("split")
    in_sets = split["numCategories"] >= 0
    return saved.join(numbered, "id").select(
        "node_id",
        "depth",
        F.when(inner, split["featureIndex"]).alias("split_feature"),
        F.when(inner & ~in_sets, F.get(split["leftCategoriesOrThreshold"], 0)).alias("threshold"),
        F.when(inner & in_sets, F.sort_array(split["leftCategoriesOrThreshold"].cast("array<int>"))).alias("left_categories"),
        F.col("rawCount").alias("rows"),
        "prediction",
    )


def class_scores(predictions: DataFrame, n_classes: int) -> DataFrame:
    """Per label, also those without rows: rows that have it, rows predicted
    as it, rows that are both, precision and recall (null without a divisor)."""
    n, hit = F.col("rows"), F.col("label") == F.col("prediction")
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("label").alias("label"), n.alias("test_rows"), none.alias("predicted_rows"), F.when(hit, n).otherwise(none).alias("correct")),
        F.struct(F.col("prediction").alias("label"), none.alias("test_rows"), n.alias("predicted_rows"), none.alias("correct")),
    )
    counts = ["test_rows", "predicted_rows", "correct"]
    found = confusion_counts(predictions).select(F.inline(sides)).groupBy("label").agg(*[F.sum(c).alias(c) for c in counts])
    labels = predictions.sparkSession.range(n_classes).select(F.col("id").cast("double").alias("label"))
    filled = labels.join(found, "label", "left").fillna(0, counts)
    return filled.select(
        "label",
        *counts,
        F.try_divide("correct", "predicted_rows").alias("precision"),
        F.try_divide("correct", "test_rows").alias("recall"),
    )


def tree_grid_search(
    train: DataFrame,
    validation: DataFrame,
    width: int,
    categorical: Mapping[int, int],
    n_classes: int,
    impurities: Sequence[str] = IMPURITIES,
    depths: Sequence[int] = DEPTHS,
    bins: Sequence[int] = BINS,
    seed: int = 42,
    parallelism: int | None = None,
) -> DataFrame:
    """Fit one tree per (impurity, depth, bins), score each on validation and
    rank them by ascending accuracy, ties in grid order (best has the top rank).

    Train and validation frames are assembled and persisted once and shared
    by all fits, which run as up to ``parallelism`` concurrent Spark jobs
    (default: all, capped at the default parallelism).
    """
    spark = train.sparkSession
    tr = to_ml_frame(train, width, categorical, n_classes).persist(StorageLevel.MEMORY_AND_DISK)
    va = to_ml_frame(validation, width, categorical, n_classes).persist(StorageLevel.MEMORY_AND_DISK)
    grid = list(itertools.product(impurities, depths, bins))
    try:
        def run(params):
            impurity, depth, n_bins = params
            model = tree_fit(tr, width, categorical, n_classes, impurity, depth, n_bins, seed)
            acc = multiclass_accuracy(model.transform(va).select("label", "prediction")).first()["accuracy"]
            return acc

        if parallelism is None:
            parallelism = max(1, min(len(grid), spark.sparkContext.defaultParallelism))
        if parallelism > 1:
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                accs = list(pool.map(run, grid))
        else:
            accs = [run(p) for p in grid]
    finally:
        tr.unpersist()
        va.unpersist()
    order = sorted(range(len(grid)), key=lambda i: (float("-inf") if accs[i] is None else accs[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(imp, d, b, accs[i], rank[i]) for i, (imp, d, b) in enumerate(grid)]
    return spark.createDataFrame(rows, "impurity STRING, max_depth INT, max_bins INT, accuracy DOUBLE, rank INT").orderBy("rank")


def tree_holdout_evaluation(
    train: DataFrame,
    validation: DataFrame,
    test: DataFrame,
    width: int,
    categorical: Mapping[int, int],
    n_classes: int,
    impurity: str = "gini",
    max_depth: int = 20,
    max_bins: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Refit one tree on train plus validation (duplicates kept) and score
    it on the held-out test part: one row (train_rows, test_rows, accuracy)."""
    spark = train.sparkSession
    fit_on = train.unionByName(validation).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = tree_fit(fit_on, width, categorical, n_classes, impurity, max_depth, max_bins, seed)
        train_rows = fit_on.count()
    finally:
        fit_on.unpersist()
    preds = model.transform(to_ml_frame(test, width, categorical, n_classes)).select("label", "prediction")
    acc = multiclass_accuracy(preds).first()
    return spark.createDataFrame(
        [(train_rows, acc["rows"], acc["accuracy"])], "train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE"
    )
