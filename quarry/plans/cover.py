"""The cover classification job and its parts, from ``cover_lines``
(line_id, survey_area, line)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import classification, cover, pruning
from quarry.plans.commits import VersionedTable
from quarry.plans.ingest import COVER_QUARANTINE_SCHEMA, ingest_cover_lines
from quarry.session import run_dir
from quarry.sources.tables import read_table, written

WIDTH = cover.N_MEASUREMENTS + 2


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cover_lines")


def cover_line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cover.line_fields(_lines(spark, tables_dir))


def cover_collapsed_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cover.collapsed_categories(_lines(spark, tables_dir))


def cover_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cover.labeled_features(_lines(spark, tables_dir))


def cover_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cover.rejected_lines(_lines(spark, tables_dir))


def split_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled points with their keyed split part."""
    return cover.split_dataset(cover_labeled_points(spark, tables_dir))


def cover_keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_points(spark, tables_dir).select("line_id", "split")


def cover_random_split(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    return cover.random_split(cover_labeled_points(spark, tables_dir), seed).select("line_id", "split")


def cover_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cover.class_balance(split_points(spark, tables_dir))


def cover_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cover.duplicate_lines(_lines(spark, tables_dir))


def cover_soil_majority_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cover.soil_majority_accuracy(split_points(spark, tables_dir))


def _part(points: DataFrame, *names: str) -> DataFrame:
    return points.where(F.col("split").isin(*names))


def _fit(points: DataFrame, *parts: str, impurity="gini", depth=20, bins=100):
    train = _part(points, *parts)
    return classification.tree_fit(train, WIDTH, cover.CATEGORICAL, cover.N_CLASSES, impurity, depth, bins)


def cover_tree_fit(spark: SparkSession, tables_dir: str, impurity: str = "gini", max_depth: int = 20, max_bins: int = 100) -> DataFrame:
    """One row describing a tree fitted on the train part."""
    points = split_points(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = classification.to_ml_frame(_part(points, "train"), WIDTH, cover.CATEGORICAL, cover.N_CLASSES)
        model = classification.tree_fit(
            train, WIDTH, cover.CATEGORICAL, cover.N_CLASSES, impurity, max_depth, max_bins
        )
        train_rows = train.count()
        declared = classification.declared_categories(train)
    finally:
        points.unpersist()
    path = run_dir(spark, "tree")
    model.save(path)
    saved = spark.read.parquet(f"{path}/data")
    summary = classification.tree_summary(model, saved, impurity, max_depth, max_bins, train_rows, declared)
    return spark.createDataFrame([summary], classification.TREE_SUMMARY_SCHEMA)


def cover_tree_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation points with the prediction of a gini / 20 / 100 tree fitted on train."""
    points = split_points(spark, tables_dir)
    model = _fit(points, "train")
    return classification.tree_predict(model, _part(points, "validation"), WIDTH, cover.CATEGORICAL, cover.N_CLASSES)


def cover_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification.confusion_counts(cover_tree_predictions(spark, tables_dir))


def cover_tree_grid_search(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The classification job: parse the survey lines once, quarantine the
    bad ones (a table under ``out``, by default a fresh folder in the shared
    folder), split the good ones once and score eight trees on the one
    validation part."""
    out = out or run_dir(spark, "tree-grid")
    classified = cover.classify_lines(_lines(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        VersionedTable(spark, f"{out}/quarantine", COVER_QUARANTINE_SCHEMA).write(
            classified.where(F.col("reason").isNotNull())
        )
        points = cover.split_dataset(classified.where(F.col("reason").isNull()).select("line_id", "label", "features"))
        return classification.tree_grid_search(
            _part(points, "train"), _part(points, "validation"), WIDTH, cover.CATEGORICAL, cover.N_CLASSES
        )
    finally:
        classified.unpersist()


def cover_tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nodes of a gini / 20 / 100 tree fitted on the train part."""
    path = run_dir(spark, "tree")
    _fit(split_points(spark, tables_dir), "train").save(path)
    return classification.tree_nodes(spark.read.parquet(f"{path}/data"))


def cover_best_tree_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Choose the best of the eight trees, refit it on train plus validation,
    save it and judge it class by class on the test part.

    The tree is saved as ``tree`` and the bad lines as ``quarantine`` under
    ``out``, a new folder (by default in the shared folder). Load the tree with
    ``DecisionTreeClassificationModel.load``."""
    out = out or run_dir(spark, "best-tree")
    best = cover_tree_grid_search(spark, tables_dir, out).orderBy(F.desc("rank")).first()
    points = split_points(spark, tables_dir)
    model = _fit(points, "train", "validation", impurity=best["impurity"], depth=best["max_depth"], bins=best["max_bins"])
    model.save(f"{out}/tree")
    predicted = classification.tree_predict(model, _part(points, "test"), WIDTH, cover.CATEGORICAL, cover.N_CLASSES)
    choice = [F.lit(best[c]).alias(c) for c in ("impurity", "max_depth", "max_bins")]
    scores = classification.class_scores(predicted, cover.N_CLASSES)
    return scores.select("label", *choice, "test_rows", "predicted_rows", "correct", "precision", "recall")


def cover_pruned_tree_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fit a gini / 20 / 100 tree on the train part and cut it back to the size
    that predicts the validation part best. One row per node of the whole tree.

    The chosen tree is saved as ``tree``, the whole one as ``whole-tree`` and the
    bad lines as ``quarantine`` under ``out``, a new folder (by default in the
    shared folder). Load a tree with ``DecisionTreeClassificationModel.load``."""
    out = out or run_dir(spark, "pruned-tree")
    classified = cover.classify_lines(_lines(spark, tables_dir))
    written(classified.where(F.col("reason").isNotNull()).select("line_id", "reason", "line"), "quarantine", f"{out}/quarantine")
    good = classified.where(F.col("reason").isNull()).select("line_id", "label", "features")
    points = written(cover.split_dataset(good), "points")
    model = _fit(points, "train")
    model.save(f"{out}/whole-tree")
    nodes = written(classification.tree_nodes(spark.read.parquet(f"{out}/whole-tree/data")), "nodes")
    frame = classification.to_ml_frame(points, WIDTH, cover.CATEGORICAL, cover.N_CLASSES, keep=("split",))
    pruned = written(pruning.prune(written(pruning.node_errors(nodes, model, frame), "node-errors")), "pruned-nodes")
    pruning.save_pruned(f"{out}/whole-tree", pruned, f"{out}/tree")
    return pruned.select("node_id", "prediction", "train_errors", "validation_errors", "price", "kept")


def cover_tree_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit gini / 20 / 100 on train plus validation; accuracy on test."""
    points = split_points(spark, tables_dir)
    return classification.tree_holdout_evaluation(
        _part(points, "train"), _part(points, "validation"), _part(points, "test"), WIDTH, cover.CATEGORICAL, cover.N_CLASSES
    )


def cover_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land labelled points with their split part, and the quarantine, into
    a fresh folder; returns the labelled table."""
    job = ingest_cover_lines(spark, _lines(spark, tables_dir), run_dir(spark, "cover-ingest"))
    return job.points.read().select("line_id", "label", "features", "split")


# DuckDB SQL stating what the cover queries return, over the table
# cover_lines. Tests compare the queries with it.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_IS_NUMBER = "regexp_full_match(trim(x, ' '), '" + _NUMBER + "')"
_IS_ONE = f"(CASE WHEN {_IS_NUMBER} THEN CAST(trim(x, ' ') AS DOUBLE) = 1.0 ELSE false END)"
_COVER_CTE = r"""
fields_raw AS (
  SELECT line_id, line, regexp_replace(line, '\r$', '') AS body FROM cover_lines
),
fields AS (
  SELECT line_id, line,
         CASE WHEN regexp_replace(body, ',+$', '') = '' AND body <> '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(body, ',+$', ''), ',') END AS fields
  FROM fields_raw
),
blocks AS (
  SELECT *,
    CASE WHEN len(fields) = 55 THEN
      coalesce(list_position(list_transform(fields[11:14], lambda x: """ + _IS_ONE + r"""), true), 0) - 1 END AS wilderness,
    CASE WHEN len(fields) = 55 THEN
      coalesce(list_position(list_transform(fields[15:54], lambda x: """ + _IS_ONE + r"""), true), 0) - 1 END AS soil
  FROM fields
),
classified AS (
  SELECT *,
    CASE WHEN len(fields) <> 55 THEN 'width'
         WHEN NOT list_bool_and(list_transform(fields, lambda x: """ + _IS_NUMBER + r""")) THEN 'number'
         WHEN wilderness < 0 OR soil < 0 THEN 'category'
         WHEN NOT (CAST(trim(fields[55], ' ') AS DOUBLE) = floor(CAST(trim(fields[55], ' ') AS DOUBLE))
                   AND CAST(trim(fields[55], ' ') AS DOUBLE) BETWEEN 1 AND 7) THEN 'label'
    END AS reason
  FROM blocks
),
points AS (
  SELECT line_id, CAST(trim(fields[55], ' ') AS DOUBLE) - 1 AS label,
         list_concat(list_transform(fields[1:10], lambda x: CAST(trim(x, ' ') AS DOUBLE)),
                     [CAST(wilderness AS DOUBLE), CAST(soil AS DOUBLE)]) AS features,
         CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8
                THEN 'train'
              WHEN CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.9
                THEN 'validation'
              ELSE 'test' END AS split
  FROM classified WHERE reason IS NULL
)"""

COVER_LINE_FIELDS_SQL = "WITH" + _COVER_CTE + """
SELECT line_id, CAST(len(fields) AS INTEGER) AS n_fields, fields FROM fields"""

COVER_COLLAPSED_CATEGORIES_SQL = "WITH" + _COVER_CTE + """
SELECT line_id, CAST(wilderness AS INTEGER) AS wilderness, CAST(soil AS INTEGER) AS soil
FROM blocks WHERE len(fields) = 55"""

COVER_LABELED_POINTS_SQL = "WITH" + _COVER_CTE + """
SELECT line_id, label, features FROM points"""

COVER_REJECTED_LINES_SQL = "WITH" + _COVER_CTE + """
SELECT line_id, reason, line FROM classified WHERE reason IS NOT NULL"""

COVER_KEYED_SPLIT_SQL = "WITH" + _COVER_CTE + """
SELECT line_id, split FROM points"""

COVER_INGEST_SQL = "WITH" + _COVER_CTE + """
SELECT line_id, label, features, split FROM points"""

COVER_CLASS_BALANCE_SQL = "WITH" + _COVER_CTE + """
SELECT split, label, count(*) AS rows FROM points GROUP BY split, label"""

COVER_DUPLICATE_LINES_SQL = "WITH" + _COVER_CTE + """
SELECT c.line, count(*) AS copies, min(c.line_id) AS first_line_id,
       CAST(count(DISTINCT p.split) AS INTEGER) AS n_splits
FROM classified c LEFT JOIN points p ON c.line_id = p.line_id
GROUP BY c.line HAVING count(*) >= 2"""

COVER_SOIL_MAJORITY_ACCURACY_SQL = "WITH" + _COVER_CTE + """,
train AS (SELECT label, features[12] AS soil FROM points WHERE split = 'train'),
per_soil AS (SELECT soil, label, count(*) AS n FROM train GROUP BY soil, label),
best AS (SELECT soil, arg_min(label, (-n, label)) AS predicted FROM per_soil GROUP BY soil),
overall AS (SELECT arg_min(label, (-n, label)) AS fallback
            FROM (SELECT label, count(*) AS n FROM train GROUP BY label)),
parts AS (SELECT * FROM (VALUES ('validation'), ('test')) AS t(split)),
scored AS (
  SELECT p.split, p.label, coalesce(b.predicted, (SELECT fallback FROM overall)) AS prediction
  FROM points p LEFT JOIN best b ON p.features[12] = b.soil
  WHERE p.split IN ('validation', 'test')
)
SELECT parts.split, count(s.label) AS rows,
       count(s.label) FILTER (WHERE s.prediction = s.label) AS correct,
       CASE WHEN count(s.label) > 0
            THEN (count(s.label) FILTER (WHERE s.prediction = s.label)) / count(s.label) END AS accuracy
FROM parts LEFT JOIN scored s ON parts.split = s.split
GROUP BY parts.split"""
