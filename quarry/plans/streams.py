"""The continuous jobs run over whole tables: each reads its table as a
file stream until caught up and returns the resulting table.

Output and checkpoint folders are fresh folders under the shared folder
(``spark.checkpoint.dir``); to resume a stream, call the functions in
``quarry.streaming`` with the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import scaling
from quarry.plans import cover as cover_plans
from quarry.plans import traffic as traffic_plans
from quarry.session import run_dir
from quarry.sources.tables import read_table, table_path
from quarry.streaming import cover as cover_stream
from quarry.streaming import pages as page_stream
from quarry.streaming import traffic as traffic_stream
from quarry.streaming.runner import table_stream


def _page_sink(spark, tables_dir, name, **kw):
    root = run_dir(spark, name)
    stream = table_stream(spark, table_path(tables_dir, "dump_records"))
    return page_stream.stream_pages(spark, stream, f"{root}/tables", f"{root}/checkpoint", **kw)


def dump_stream_latest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _page_sink(spark, tables_dir, "stream-pages")
    return sink.page_table()


def stream_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _page_sink(
        spark,
        tables_dir,
        "stream-tf",
        lexicon=read_table(spark, tables_dir, "lemma_lexicon", spread_small=False),
        stop_words=read_table(spark, tables_dir, "stop_words", spread_small=False),
        terms=True,
    )
    return sink.term_table()


def stream_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _page_sink(
        spark,
        tables_dir,
        "stream-df",
        lexicon=read_table(spark, tables_dir, "lemma_lexicon", spread_small=False),
        stop_words=read_table(spark, tables_dir, "stop_words", spread_small=False),
        doc_freq=True,
    )
    return sink.document_frequency()


def traffic_stream_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-labels")
    stream = table_stream(spark, table_path(tables_dir, "traffic_lines"))
    return traffic_stream.stream_label_counts(spark, stream, f"{root}/tables", f"{root}/checkpoint").label_counts()


def traffic_stream_scoring_with(spark: SparkSession, tables_dir: str, centroids) -> DataFrame:
    """Score the capture-line stream against fixed statistics (fitted once on
    the table) and the given centroids."""
    scaler = scaling.scaler_from_statistics(traffic_plans.traffic_feature_statistics(spark, tables_dir))
    root = run_dir(spark, "stream-scoring")
    stream = table_stream(spark, table_path(tables_dir, "traffic_lines"))
    sink = traffic_stream.stream_scoring(spark, stream, f"{root}/tables", f"{root}/checkpoint", scaler, centroids)
    return sink.scored_rows()


def cover_stream_tree_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a gini / 20 / 100 tree on the train part, then classify the
    survey-line stream with it."""
    points = cover_plans.split_points(spark, tables_dir)
    model = cover_plans._fit(points, "train")
    root = run_dir(spark, "stream-cover")
    stream = table_stream(spark, table_path(tables_dir, "cover_lines"))
    sink = cover_stream.stream_tree_scoring(spark, stream, f"{root}/tables", f"{root}/checkpoint", model)
    return sink.predictions.read()
