"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from quarry.session import run_dir

_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stage(df: DataFrame, name: str, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as parquet under the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was
    running, and later joins plan with the table's real size. ``replaces``, a
    table that an earlier call returned and that nothing reads any more, then
    gives its space back; any other frame is left alone.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[staged] = path
    if replaces is not None and replaces in _made:
        context = df.sparkSession.sparkContext
        old = context._jvm.org.apache.hadoop.fs.Path(_made.pop(replaces))
        old.getFileSystem(context._jsc.hadoopConfiguration()).delete(old, True)
    return staged
