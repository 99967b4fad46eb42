"""Starting file streams and running them until they have caught up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _stream_path(spark: SparkSession, path: str) -> str:
    """File sources watch folders or globs; a single file becomes a glob that
    matches only itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file or folder read as a stream, with the schema of its files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None) -> None:
    """Process everything the source holds now, in as many micro-batches as
    its limits ask for, then stop. Progress is kept in ``checkpoint``, so a
    later call resumes after the last committed batch."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def batch_unit(batch_id: int) -> str:
    """Unit name of a micro-batch, ordered as text like the ids."""
    return f"{int(batch_id):012d}"
