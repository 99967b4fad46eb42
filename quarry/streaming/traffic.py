"""Capture lines as a stream: running label counts, and scoring against
fixed scaling statistics and centroids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering, traffic
from quarry.operators.scaling import ScalerModel
from quarry.plans.commits import CommittedTable
from quarry.streaming.runner import batch_unit, run_available

LABEL_COUNT_SCHEMA = "label STRING, rows BIGINT"
SCORED_SCHEMA = "capture_file STRING, line_no BIGINT, cluster INT, sq_distance DOUBLE"
REJECTED_SCHEMA = "capture_file STRING, line_no BIGINT, reason STRING, line STRING"


class LabelCountSink:
    """Per batch, the count of good lines per label; the running count of a
    label is the sum over committed batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.counts = CommittedTable(spark, f"{root}/label_counts", LABEL_COUNT_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(batch_unit(batch_id), traffic.label_counts(traffic.project_numeric_features(batch)))

    def label_counts(self) -> DataFrame:
        return self.counts.read().groupBy("label").agg(F.sum("rows").cast("bigint").alias("rows"))


class ScoringSink:
    """Per batch, good lines standardised and assigned to the nearest
    centroid (appended to the scored table), bad lines quarantined."""

    def __init__(self, spark: SparkSession, root: str, scaler: ScalerModel, centroids: Sequence[Sequence[float]]):
        self.scaler = scaler
        self.centroids = [list(c) for c in centroids]
        self.scored = CommittedTable(spark, f"{root}/scored", SCORED_SCHEMA)
        self.rejected = CommittedTable(spark, f"{root}/rejected", REJECTED_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        unit = batch_unit(batch_id)
        classified = traffic.classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = classified.where(F.col("reason").isNull()).select("capture_file", "line_no", "features")
            scored = clustering.assign_clusters(self.scaler.transform(good), self.centroids)
            self.scored.write(unit, scored)
            self.rejected.write(unit, classified.where(F.col("reason").isNotNull()))
        finally:
            classified.unpersist()

    def scored_rows(self) -> DataFrame:
        return self.scored.read()

    def rejected_lines(self) -> DataFrame:
        return self.rejected.read()


def stream_label_counts(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str) -> LabelCountSink:
    sink = LabelCountSink(spark, root)
    run_available(lines, sink, checkpoint)
    return sink


def stream_scoring(
    spark: SparkSession, lines: DataFrame, root: str, checkpoint: str, scaler: ScalerModel, centroids: Sequence[Sequence[float]]
) -> ScoringSink:
    sink = ScoringSink(spark, root, scaler, centroids)
    run_available(lines, sink, checkpoint)
    return sink
