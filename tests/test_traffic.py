import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import  traffic
from quarry.plans import traffic as plans
from tests.compare import assert_same, duckdb_rows, spark_rows

SQL = {
    "traffic_line_fields": plans.TRAFFIC_LINE_FIELDS_SQL,
    "traffic_numeric_features": plans.TRAFFIC_NUMERIC_FEATURES_SQL,
    "traffic_rejected_lines": plans.TRAFFIC_REJECTED_LINES_SQL,
    "traffic_label_counts": plans.TRAFFIC_LABEL_COUNTS_SQL,
    "traffic_duplicate_records": plans.TRAFFIC_DUPLICATE_RECORDS_SQL,
    "traffic_file_quality": plans.TRAFFIC_FILE_QUALITY_SQL,
    "traffic_feature_statistics": plans.TRAFFIC_FEATURE_STATISTICS_SQL,
    "traffic_standardized_features": plans.TRAFFIC_STANDARDIZED_FEATURES_SQL,
    "traffic_ingest": plans.TRAFFIC_NUMERIC_FEATURES_SQL,
    "traffic_capture_drift": plans.TRAFFIC_CAPTURE_DRIFT_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_odd_table(spark, odd_tables, name):
    assert_same(spark_rows(getattr(plans, name)(spark, odd_tables)), duckdb_rows(odd_tables, SQL[name]))


def _line(*nums, label="normal."):
    # A made-up 42-field capture line: number, three text fields, 37 numbers, label.
    body = [str(nums[0]), "tcp", "http", "SF"] + [str(x) for x in nums[1:]]
    return ",".join(body + [label])


def test_classification_reasons(spark):
    good = _line(*range(38))
    rows = [
        ("f", 0, good),
        ("f", 1, good + ",,"),
        ("f", 2, good + "\r"),
        ("f", 3, good.replace(",5,", ", 5 ,", 1)),
        ("f", 4, good.replace(",5,", ",?,", 1)),
        ("f", 5, good.replace(",5,", ",,", 1)),
        ("f", 6, "duration,protocol"),
        ("f", 7, ""),
        ("f", 8, good.replace("normal.", "normal.,extra")),
    ]
    df = spark.createDataFrame(rows, "capture_file STRING, line_no BIGINT, line STRING")
    got = {r.line_no: r.reason for r in traffic.classify_lines(df).collect()}
    assert got == {0: None, 1: None, 2: None, 3: None, 4: "number", 5: "number", 6: "width", 7: "width", 8: "width"}
    feats = {r.line_no: r.features for r in traffic.project_numeric_features(df).collect()}
    assert feats[0] == [float(x) for x in range(38)] and feats[3] == feats[0]
    labels = {r.label for r in traffic.project_numeric_features(df).collect()}
    assert labels == {"normal."}


def test_duplicates_ignore_spacing(spark):
    a = _line(*range(38))
    rows = [("f", 0, a), ("f", 1, a.replace(",5,", ", 5,", 1)), ("g", 0, a + ",,"), ("g", 1, _line(*range(1, 39)))]
    df = spark.createDataFrame(rows, "capture_file STRING, line_no BIGINT, line STRING")
    dups = traffic.duplicate_records(traffic.project_numeric_features(df)).collect()
    assert len(dups) == 1 and dups[0].copies == 3


def test_quantiles_within_rank_error(spark, tables):
    feats = plans.traffic_numeric_features(spark, tables)
    x = np.array([r.features for r in feats.collect()])
    n = len(x)
    for r in plans.traffic_approx_feature_quantiles(spark, tables).collect():
        col = x[:, r.feature_idx]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(col)
            assert (col < v).sum() <= (q + 0.01) * n
            assert (col <= v).sum() >= (q - 0.01) * n


def test_approx_distinct_within_five_percent(spark, tables):
    row = plans.traffic_approx_distinct_records(spark, tables).first()
    feats = plans.traffic_numeric_features(spark, tables)
    exact = feats.select("label", "features").distinct().count()
    assert row.rows == feats.count()
    assert abs(row.approx_distinct - exact) <= 0.05 * exact


def test_parse_runs_once_per_line(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plans.traffic_numeric_features(spark, tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("split(") == 1 and plan.count("RLIKE") == 1
    assert "Python" not in plan
