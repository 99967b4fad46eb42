"""Named parquet tables inside one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import run_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a frame over at least the default parallelism.

    A table stored as a few large row groups is read by as few tasks, which
    leaves the parsing that follows on one or two cores. Frames that already
    have enough partitions, as any large table split into many files or row
    groups does, are returned as they are.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_small: bool = True) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, spread over the cores when it
    arrives in fewer splits than the default parallelism."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if spread_small else df


# Spark gives a task at most 32 small files, so it reads no more than about a million rows.
ROWS_OF_A_SMALL_FILE = 1 << 15


def written(df: DataFrame, name: str, folder: str | None = None, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as parquet to ``folder``, which must not exist yet, or to a
    fresh one under the shared folder, and read it back.

    Steps that follow then don't repeat the work, also after a lost executor,
    and plan with the table's real size. With ``rows_per_file`` no file holds more
    rows, which bounds what a task reads where rows take far less room on disk
    than in memory.
    """
    path = folder or run_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
