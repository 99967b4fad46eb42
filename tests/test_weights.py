import math

from pyspark.sql import functions as F

from quarry.operators import text
from quarry.plans import corpus


def test_weights_and_keywords(spark):
    # Made-up counts: "all" is in both documents, "b" and "a" tie in the first.
    tf = spark.createDataFrame([(1, "all", 5), (1, "b", 2), (1, "a", 2), (1, "c", 3), (2, "all", 1)], "doc_id BIGINT, term STRING, tf BIGINT")
    weights = text.term_weights(tf, 2)
    got = {(r.doc_id, r.term): (r.df, r.weight) for r in weights.collect()}
    assert got == {(1, "all"): (2, 0.0), (2, "all"): (2, 0.0), (1, "a"): (1, 2 * math.log(2)), (1, "b"): (1, 2 * math.log(2)), (1, "c"): (1, 3 * math.log(2))}
    top = sorted((r.doc_id, r["rank"], r.term) for r in text.keywords(weights, 3).collect())
    assert top == [(1, 1, "c"), (1, 2, "a"), (1, 3, "b"), (2, 1, "all")]


def test_written_weights_are_replaced(spark, odd_tables, scratch):
    first = {(r.doc_id, r.term): r for r in corpus.corpus_tf_idf(spark, odd_tables, scratch).collect()}
    again = corpus.corpus_tf_idf(spark, odd_tables, scratch).collect()
    assert len(again) == len(first) and all(first[r.doc_id, r.term] == r for r in again)
    expected = {(r.doc_id, r.term): r.tf for r in corpus.term_frequency(spark, odd_tables).collect()}
    assert {k: r.tf for k, r in first.items()} == expected
    n_docs = corpus.dump_latest_pages(spark, odd_tables).count()
    assert all(r.n_docs == n_docs and math.isclose(r.weight, r.tf * math.log(n_docs / r.df)) for r in again)


def test_heavy_terms_among_more_terms_than_tracked(spark):
    # A made-up vocabulary of 300,000 rare terms beside two that are near the limits.
    n = 300_000
    rare = spark.range(n).select(F.concat(F.lit("t"), F.col("id")).alias("term"))
    frequent = spark.range(400).select(F.lit("often").alias("term")).unionByName(spark.range(100).select(F.lit("seldom").alias("term")))
    got = {r.term: r.est_total for r in text.approx_top_terms(rare.unionByName(frequent).repartition(8)).collect()}
    assert set(got) == {"often"} and abs(got["often"] - 400) <= 0.0001 * n
    assert text.approx_top_terms(rare.limit(0)).count() == 0


def test_preview_holds_the_maps_of_the_first_pages(spark, odd_tables):
    expected = {r.doc_id: r.term_counts for r in corpus.term_frequency_maps(spark, odd_tables).collect()}
    got = {r.doc_id: r.term_counts for r in corpus.corpus_term_preview(spark, odd_tables).collect()}
    assert got == {doc: expected[doc] for doc in sorted(expected)[:30]}
