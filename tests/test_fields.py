import pytest
from pyspark.sql import functions as F

from quarry.functions.fields import doubles_at, is_number, split_fields, to_double
from quarry.functions.hashing import cut_by_weights, keyed_uniform


@pytest.mark.parametrize(
    "line, expected",
    [
        ("0,tcp,http,SF,215,45076,normal.", ["0", "tcp", "http", "SF", "215", "45076", "normal."]),
        ("0,tcp,http,SF,215,45076,normal.,,", ["0", "tcp", "http", "SF", "215", "45076", "normal."]),
        ("a,b,,", ["a", "b"]),
        ("a,,b", ["a", "", "b"]),
        (",a", ["", "a"]),
        ("", [""]),
        (",,,", []),
        ("a,b\r", ["a", "b"]),
        ("a,b,\r", ["a", "b"]),
        ("a,b\r\r", ["a", "b\r"]),
        (" a , b ", [" a ", " b "]),
        ("\r", [""]),
    ],
)
def test_split_fields_matches_jvm_split(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line STRING").select(split_fields("line")).first()[0]
    assert got == expected


def test_split_fields_of_null_is_null(spark):
    assert spark.createDataFrame([(None,)], "line STRING").select(split_fields("line")).first()[0] is None


@pytest.mark.parametrize(
    "text, ok, value",
    [
        ("12", True, 12.0),
        (" 12", True, 12.0),
        ("12 ", True, 12.0),
        ("-3.5", True, -3.5),
        ("+4", True, 4.0),
        (".5", True, 0.5),
        ("1.", True, 1.0),
        ("1e3", True, 1000.0),
        ("2.5E-1", True, 0.25),
        ("?", False, None),
        ("", False, None),
        (" ", False, None),
        ("NA", False, None),
        ("1,0", False, None),
        ("0x10", False, None),
        ("nan", False, None),
        ("inf", False, None),
        ("1e", False, None),
        ("\t1", False, None),
        ("0\r", False, None),
        ("0\n", False, None),
        (None, False, None),
    ],
)
def test_numbers(spark, text, ok, value):
    row = spark.createDataFrame([(text,)], "x STRING").select(is_number(F.col("x")), to_double(F.col("x"))).first()
    assert row[0] is ok
    assert row[1] == value


def test_keyed_uniform_matches_md5_rule(spark):
    import hashlib

    ids = [7000000002, 1, 0, -5, 123456789012]
    df = spark.createDataFrame([(i,) for i in ids], "id BIGINT")
    got = dict(df.select("id", keyed_uniform(F.col("id"), 42).alias("u")).collect())
    for i in ids:
        h = hashlib.md5(f"42:{i}".encode()).hexdigest()
        assert got[i] == int(h[:8], 16) / 2**32


def test_cut_by_weights(spark):
    df = spark.createDataFrame([(0.0,), (0.79999,), (0.8,), (0.89999,), (0.9,), (0.99999,)], "u DOUBLE")
    got = [r[0] for r in df.select(cut_by_weights(F.col("u"), ["a", "b", "c"], [0.8, 0.1, 0.1])).collect()]
    assert got == ["a", "a", "b", "b", "c", "c"]


def test_doubles_at(spark):
    fields = F.array(*[F.lit(t) for t in (" 1 ", "tcp", "-2.5e1", "1e999", "", "x", ".5")])
    assert spark.range(1).select(doubles_at(fields, range(1), range(2, 7))).first()[0] == [1.0, -25.0, float("inf"), None, None, 0.5]
    assert spark.range(1).select(doubles_at(F.lit(None).cast("array<string>"), range(2))).first()[0] is None
