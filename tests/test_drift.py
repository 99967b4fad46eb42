from quarry.operators.drift import feature_drift

SCHEMA = "file STRING, features ARRAY<DOUBLE>"


def _drift(spark, rows):
    found = feature_drift(spark.createDataFrame(rows, SCHEMA), "file", 2).collect()
    return {(r.file, r.feature_idx): (r.rows, r.drift) for r in found}


def test_equal_and_separate_values(spark):
    rows = [("a", [1.0, 1.0]), ("a", [2.0, 2.0])] + 2 * [("b", [1.0, 7.0]), ("b", [2.0, 8.0])]
    assert _drift(spark, rows) == {("a", 0): (2, 0.0), ("a", 1): (2, 1.0), ("b", 0): (4, 0.0), ("b", 1): (4, 1.0)}


def test_the_gap_may_open_between_a_files_own_values(spark):
    rows = [("a", [0.0, 0.0]), ("a", [9.0, 0.0])] + [("b", [float(v), -0.0]) for v in range(1, 9)]
    assert _drift(spark, rows)["a", 0] == (2, 0.5)
    assert _drift(spark, rows)["a", 1] == (2, 0.0)


def test_one_file_alone_has_no_drift(spark):
    assert _drift(spark, [("a", [1.0, 2.0])]) == {("a", 0): (1, None), ("a", 1): (1, None)}
    assert _drift(spark, []) == {}
