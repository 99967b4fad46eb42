"""Tables written unit by unit, each unit exactly once.

A unit is a micro-batch or an input file. Its rows go to a fresh folder
``data/unit=<name>/attempt=<id>``; only then is an empty marker file
``_commits/<name>@<id>`` created. Units written in one job share a folder
``data/group=<id>`` and still have a marker each. Readers see committed
attempts only, so a unit interrupted before its marker is invisible, and a
replayed unit whose marker exists is skipped: no row is lost or counted twice,
and nothing is ever deleted. All paths go through the Hadoop file system API,
so the root may be on any shared file system the cluster uses.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


_SAFE = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._-")


def _quote(name: str) -> str:
    """A file-name-safe form of a unit name: itself when it uses only
    letters, digits, '.', '_' and '-', else 'x' and its UTF-8 bytes in hex."""
    name = str(name)
    if name and name[0] != "x" and set(name) <= _SAFE:
        return name
    return "x" + name.encode("utf-8").hex()


def _unquote(name: str) -> str:
    return bytes.fromhex(name[1:]).decode("utf-8") if name.startswith("x") else name


class CommittedTable:
    """A table under ``root`` made of committed units."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    # markers -------------------------------------------------------------
    def commits(self) -> dict[str, str]:
        """Committed units, mapped to the attempt that holds their rows."""
        fs, p = _jpath(self.spark, f"{self.root}/_commits")
        if not fs.exists(p):
            return {}
        out: dict[str, str] = {}
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            unit, _, attempt = name.rpartition("@")
            unit = _unquote(unit)
            out[unit] = min(attempt, out.get(unit, attempt))
        return out

    def is_committed(self, unit: str) -> bool:
        # Only this unit's markers: listing all for every write takes longer with each unit.
        fs, p = _jpath(self.spark, f"{self.root}/_commits/{_quote(unit)}@*")
        return bool(fs.globStatus(p))

    def _data_path(self, unit: str, attempt: str) -> str:
        if attempt.startswith("g"):  # written together with others
            return f"{self.root}/data/group={attempt}/unit={_quote(unit)}"
        return f"{self.root}/data/unit={_quote(unit)}/attempt={attempt}"

    # writing -------------------------------------------------------------
    def write(self, unit: str, df: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        """Write ``df`` as ``unit`` unless the unit is already committed.

        Returns False when it was skipped.
        """
        unit = str(unit)
        if self.is_committed(unit):
            return False
        attempt = uuid.uuid4().hex
        # Column metadata, such as category counts, is stored with the files.
        columns = [F.col(f.name).alias(f.name, metadata=f.metadata) for f in self.schema.fields]
        writer = df.select(*columns).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._data_path(unit, attempt))
        fs, p = _jpath(self.spark, f"{self.root}/_commits/{_quote(unit)}@{attempt}")
        fs.create(p, False).close()
        return True

    def write_units(self, units: Sequence[str], df: DataFrame, unit_col: str) -> None:
        """Write the rows of several units, named in ``unit_col``, in one job. Then
        commit the units one by one in the given order, also those without rows."""
        done = self.commits()
        units = [u for u in map(str, units) if u not in done]
        if not units:
            return
        attempt = "g" + uuid.uuid4().hex
        name = F.col(unit_col).cast("string")
        # As in _quote.
        folder = F.when(name.rlike(r"\A[A-Za-wyz0-9._-][A-Za-z0-9._-]*\z"), name).otherwise(F.concat(F.lit("x"), F.lower(F.hex(name))))
        columns = [F.col(f.name).alias(f.name, metadata=f.metadata) for f in self.schema.fields]
        rows = df.where(name.isin(units)).select(*columns, folder.alias("unit")).hint("rebalance", F.col("unit"))
        rows.write.mode("errorifexists").partitionBy("unit").parquet(f"{self.root}/data/group={attempt}")
        fs, group = _jpath(self.spark, f"{self.root}/data/group={attempt}")
        present = {status.getPath().getName() for status in fs.listStatus(group)}
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for unit in map(_quote, units):
            if f"unit={unit}" not in present:  # no rows
                fs.mkdirs(path(group, f"unit={unit}"))
            fs.create(path(f"{self.root}/_commits/{unit}@{attempt}"), False).close()

    # reading -------------------------------------------------------------
    def read(self, units: Sequence[str] | None = None) -> DataFrame:
        """Rows of the committed units (all, or those listed) in one scan.
        Writers that need to know a row's unit store it as a column."""
        commits = self.commits()
        wanted = None if units is None else set(map(str, units))
        paths = [self._data_path(u, a) for u, a in sorted(commits.items()) if wanted is None or u in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class VersionedTable:
    """A table replaced as a whole by each write: versions are committed
    units ``v000001``, ``v000002``, ... and readers see the highest one."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.table = CommittedTable(spark, root, schema)

    def versions(self) -> list[str]:
        return sorted(u for u in self.table.commits() if u.startswith("v"))

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        versions = self.versions()
        version = f"v{(int(versions[-1][1:]) + 1) if versions else 1:06d}"
        self.table.write(version, df, partition_by)
        return version

    def read(self) -> DataFrame:
        versions = self.versions()
        return self.table.read(units=versions[-1:]) if versions else self.table.read(units=[])
