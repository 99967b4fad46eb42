"""Survey lines as a stream, classified by a tree fitted beforehand."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import classification, cover
from quarry.plans.commits import CommittedTable
from quarry.streaming.runner import batch_unit, run_available

PREDICTION_SCHEMA = "line_id BIGINT, label DOUBLE, prediction DOUBLE"
REJECTED_SCHEMA = "line_id BIGINT, reason STRING, line STRING"
WIDTH = cover.N_MEASUREMENTS + 2


class TreeScoringSink:
    """Per batch, predictions for good lines and a quarantine for bad ones."""

    def __init__(self, spark: SparkSession, root: str, model: DecisionTreeClassificationModel):
        self.model = model
        self.predictions = CommittedTable(spark, f"{root}/predictions", PREDICTION_SCHEMA)
        self.rejected = CommittedTable(spark, f"{root}/rejected", REJECTED_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        unit = batch_unit(batch_id)
        classified = cover.classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = classified.where(F.col("reason").isNull()).select("line_id", "label", "features")
            preds = classification.tree_predict(self.model, good, WIDTH, cover.CATEGORICAL, cover.N_CLASSES)
            self.predictions.write(unit, preds)
            self.rejected.write(unit, classified.where(F.col("reason").isNotNull()).select("line_id", "reason", "line"))
        finally:
            classified.unpersist()


def stream_tree_scoring(
    spark: SparkSession, lines: DataFrame, root: str, checkpoint: str, model: DecisionTreeClassificationModel
) -> TreeScoringSink:
    sink = TreeScoringSink(spark, root, model)
    run_available(lines, sink, checkpoint)
    return sink
