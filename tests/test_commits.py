import os

import pytest

from quarry.plans.commits import CommittedTable, VersionedTable

SCHEMA = "k BIGINT, v STRING"


def test_units_are_written_once_and_read_together(spark, scratch):
    table = CommittedTable(spark, os.path.join(scratch, "t"), SCHEMA)
    a = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    b = spark.createDataFrame([(3, "c")], SCHEMA)
    assert table.write("capture 1/ä.csv", a)
    assert not table.write("capture 1/ä.csv", b), "a committed unit is never written again"
    assert table.write("000000000002", b)
    assert set(table.commits()) == {"capture 1/ä.csv", "000000000002"}
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b"), (3, "c")]
    assert sorted(map(tuple, table.read(units=["000000000002"]).collect())) == [(3, "c")]


def test_uncommitted_attempts_are_invisible(spark, scratch):
    root = os.path.join(scratch, "t")
    table = CommittedTable(spark, root, SCHEMA)
    # Rows written without a marker, as a job stopped before its commit leaves them.
    spark.createDataFrame([(9, "lost")], SCHEMA).write.parquet(f"{root}/data/unit=u1/attempt=stopped")
    assert table.read().count() == 0
    table.write("u1", spark.createDataFrame([(1, "kept")], SCHEMA))
    assert [tuple(r) for r in table.read().collect()] == [(1, "kept")]


def test_versions_replace(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "v"), SCHEMA)
    assert table.read().count() == 0
    table.write(spark.createDataFrame([(1, "old")], SCHEMA))
    table.write(spark.createDataFrame([(2, "new")], SCHEMA))
    assert table.versions() == ["v000001", "v000002"]
    assert [tuple(r) for r in table.read().collect()] == [(2, "new")]


def test_looking_for_one_unit_lists_no_others(spark, scratch, monkeypatch):
    table = CommittedTable(spark, f"{scratch}/t", "a INT")
    assert table.write("day 1.csv", spark.createDataFrame([(1,)], "a INT"))
    monkeypatch.setattr(CommittedTable, "commits", lambda self: pytest.fail("listed all units"))
    assert table.is_committed("day 1.csv") and not table.is_committed("day 1")
    assert not table.write("day 1.csv", spark.createDataFrame([(2,)], "a INT"))
