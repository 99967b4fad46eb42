import os

from quarry.__main__ import JOBS, main


def test_jobs_are_the_table_functions():
    assert {"corpus_term_preview", "traffic_kmeans_sweep", "cover_tree_grid_search", "stream_term_frequency"} <= set(JOBS)
    assert "traffic_stream_scoring_with" not in JOBS


def test_writes_a_result(spark, small_tables, scratch):
    out = os.path.join(scratch, "labels")
    main(["traffic_label_counts", small_tables, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_explain_prints_the_plan(spark, small_tables, capsys):
    main(["term_frequency", small_tables, "--explain"])
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "BroadcastHashJoin" in out
