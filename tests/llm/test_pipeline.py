"""The corpus pipeline on its tables: what each stage drops, and what comes out."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_token_of_every_kept_document_is_packed_once(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    kept = docs
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, kept, odd_tables)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, odd_tables)
    by_document = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in by_document} == ids and all(r.n == r["all"] for r in by_document)
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert 0 < filled <= 2048


def test_empty_documents_give_no_sequences(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").limit(0)
    for _, apply in corpus_pipeline.STAGES:
        docs = apply(spark, docs, odd_tables)
    assert docs.count() == 0
