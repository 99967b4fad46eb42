"""Turns raw documents into packed training sequences.

Every stage takes a session, the documents its predecessor kept and the folder
of tables. Between stages the documents are written as parquet in the shared
folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from quarry.llm.staging import stage
from quarry.sources.tables import table_path

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on all labels, finds toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by its kind; all documents stay."""
    clean = secret_scan.with_secrets_redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
