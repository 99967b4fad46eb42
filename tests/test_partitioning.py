"""Results must not depend on how the input is partitioned."""

from pyspark.sql import functions as F

from quarry.operators import cover, pages, text, traffic


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_corpus_counts_ignore_partitioning(spark, odd_tables):
    records = spark.read.parquet(f"{odd_tables}/dump_records.parquet")
    lex = spark.read.parquet(f"{odd_tables}/lemma_lexicon.parquet")
    stop = spark.read.parquet(f"{odd_tables}/stop_words.parquet")

    def tf(recs):
        docs = pages.latest_pages(pages.filter_valid_pages(pages.extract_pages(recs))).select("doc_id", "text")
        return text.term_frequency(text.corpus_terms(docs, lex, stop, keep_empty=False))

    base = _rows(tf(records))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _rows(tf(records.repartition(7))) == base
        assert _rows(tf(records.orderBy(F.desc("byte_offset")).coalesce(1))) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_line_parsing_ignores_partitioning(spark, odd_tables):
    lines = spark.read.parquet(f"{odd_tables}/traffic_lines.parquet")
    assert _rows(traffic.project_numeric_features(lines)) == _rows(traffic.project_numeric_features(lines.repartition(5)))
    cov = spark.read.parquet(f"{odd_tables}/cover_lines.parquet")
    a = cover.split_dataset(cover.labeled_features(cov))
    b = cover.split_dataset(cover.labeled_features(cov.repartition(9)))
    assert _rows(a) == _rows(b)


def test_keyed_split_parts_are_disjoint_and_complete(spark, odd_tables):
    cov = spark.read.parquet(f"{odd_tables}/cover_lines.parquet")
    points = cover.labeled_features(cov)
    split = cover.split_dataset(points)
    assert split.count() == points.count() == split.select("line_id").distinct().count()
    parts = {r.split for r in split.select("split").distinct().collect()}
    assert parts <= set(cover.SPLIT_NAMES)
    per_part = [split.where(F.col("split") == p).select("line_id") for p in cover.SPLIT_NAMES]
    for i in range(3):
        for j in range(i + 1, 3):
            assert per_part[i].intersect(per_part[j]).count() == 0
