import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import pages, text, traffic
from quarry.plans import corpus as corpus_plans
from quarry.plans import traffic as traffic_plans
from quarry.streaming.pages import stream_pages
from quarry.streaming.runner import table_stream
from quarry.streaming.traffic import stream_label_counts


def _split_into_files(df, folder, n, order):
    """Write a table as ``n`` parquet files, a slice each, so a stream sees
    several batches."""
    rows = df.withColumn("_slice", F.abs(F.hash(*order)) % n)
    for i in range(n):
        rows.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(os.path.join(folder, f"slice{i:02d}"))


def _copy_slices(src, dst, names):
    import shutil

    os.makedirs(dst, exist_ok=True)
    for name in names:
        for f in os.listdir(os.path.join(src, name)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(src, name, f), os.path.join(dst, f"{name}-{f}"))


@pytest.fixture(scope="module")
def dump_slices(spark, odd_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("slices"))
    records = spark.read.parquet(f"{odd_tables}/dump_records.parquet")
    _split_into_files(records, folder, 5, ["dump_file", "byte_offset"])
    return folder


def test_page_streams_resume_and_match_batch(spark, odd_tables, dump_slices, scratch):
    src = os.path.join(scratch, "incoming")
    names = sorted(os.listdir(dump_slices))
    _copy_slices(dump_slices, src, names[:2])
    lex = spark.read.parquet(f"{odd_tables}/lemma_lexicon.parquet")
    stop = spark.read.parquet(f"{odd_tables}/stop_words.parquet")
    root, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")

    def run():
        stream = table_stream(spark, src, max_files_per_trigger=1)
        return stream_pages(spark, stream, root, ckpt, lex, stop, terms=True, doc_freq=True, compact_every=2)

    run()
    _copy_slices(dump_slices, src, names[2:])
    sink = run()
    assert len(sink.page_log.commits()) == 5
    assert sorted(sink.snap["pages"].commits()) == ["000000000001", "000000000003"]

    expected_pages = corpus_plans.dump_latest_pages(spark, odd_tables)
    cols = pages.PAGE_COLUMNS
    assert sorted(map(tuple, sink.page_table().select(*cols).collect())) == sorted(map(tuple, expected_pages.collect()))
    expected_tf = corpus_plans.term_frequency(spark, odd_tables)
    assert sorted(map(tuple, sink.term_table().collect())) == sorted(map(tuple, expected_tf.collect()))
    expected_df = corpus_plans.document_frequency(spark, odd_tables)
    assert sorted(map(tuple, sink.document_frequency().collect())) == sorted(map(tuple, expected_df.collect()))
    rejected = corpus_plans.dump_rejected_records(spark, odd_tables)
    assert sink.rejected_records().count() == rejected.count()


def test_page_stream_survives_a_failed_batch(spark, odd_tables, dump_slices, scratch):
    src = os.path.join(scratch, "incoming")
    _copy_slices(dump_slices, src, sorted(os.listdir(dump_slices)))
    root, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    from quarry.streaming import pages as page_stream
    from quarry.streaming.runner import run_available

    class Failing(page_stream.PageStreamSink):
        def _write_terms(self, unit, batch_id, changed):
            super()._write_terms(unit, batch_id, changed)
            if batch_id == 2:
                raise RuntimeError("simulated loss of the job after batch 2 wrote its tables")

    lex = spark.read.parquet(f"{odd_tables}/lemma_lexicon.parquet")
    stop = spark.read.parquet(f"{odd_tables}/stop_words.parquet")
    failing = Failing(spark, root, lex, stop, terms=True, doc_freq=True, compact_every=2)
    with pytest.raises(Exception):
        run_available(table_stream(spark, src, max_files_per_trigger=1), failing, ckpt)
    sink = stream_pages(
        spark, table_stream(spark, src, max_files_per_trigger=1), root, ckpt, lex, stop, terms=True, doc_freq=True, compact_every=2
    )
    expected_tf = corpus_plans.term_frequency(spark, odd_tables)
    assert sorted(map(tuple, sink.term_table().collect())) == sorted(map(tuple, expected_tf.collect()))
    expected_df = corpus_plans.document_frequency(spark, odd_tables)
    assert sorted(map(tuple, sink.document_frequency().collect())) == sorted(map(tuple, expected_df.collect()))


def test_label_count_stream_resumes(spark, odd_tables, scratch):
    lines = spark.read.parquet(f"{odd_tables}/traffic_lines.parquet")
    slices = os.path.join(scratch, "slices")
    _split_into_files(lines, slices, 4, ["capture_file", "line_no"])
    src = os.path.join(scratch, "incoming")
    names = sorted(os.listdir(slices))
    root, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    _copy_slices(slices, src, names[:1])
    stream_label_counts(spark, table_stream(spark, src, 1), root, ckpt)
    _copy_slices(slices, src, names[1:])
    sink = stream_label_counts(spark, table_stream(spark, src, 1), root, ckpt)
    sink = stream_label_counts(spark, table_stream(spark, src, 1), root, ckpt)
    expected = traffic.label_counts(traffic.project_numeric_features(lines))
    assert sorted(map(tuple, sink.label_counts().collect())) == sorted(map(tuple, expected.collect()))


def test_tree_scoring_stream_resumes(spark, odd_tables, scratch):
    from quarry.operators import classification, cover
    from quarry.streaming.cover import stream_tree_scoring

    lines = spark.read.parquet(f"{odd_tables}/cover_lines.parquet")
    points = cover.split_dataset(cover.labeled_features(lines))
    model = classification.tree_fit(points.where(F.col("split") == "train"), 12, cover.CATEGORICAL, 7, "gini", 5, 40)
    slices = os.path.join(scratch, "slices")
    _split_into_files(lines, slices, 3, ["line_id"])
    src = os.path.join(scratch, "incoming")
    names = sorted(os.listdir(slices))
    root, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    _copy_slices(slices, src, names[:2])
    stream_tree_scoring(spark, table_stream(spark, src, 1), root, ckpt, model)
    _copy_slices(slices, src, names[2:])
    sink = stream_tree_scoring(spark, table_stream(spark, src, 1), root, ckpt, model)
    expected = classification.tree_predict(model, cover.labeled_features(lines), 12, cover.CATEGORICAL, 7)
    assert sorted(map(tuple, sink.predictions.read().collect())) == sorted(map(tuple, expected.collect()))
    assert sink.rejected.read().count() == cover.rejected_lines(lines).count()
