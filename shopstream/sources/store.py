"""A small versioned table store on shared storage.

Each write of a table goes to a new version folder; a version becomes current
only once Spark's job commit has written its ``_SUCCESS`` marker.  Readers pick
the newest committed version, so

* the previous table stays readable until the new one is complete,
* a job stopped half-way leaves an uncommitted folder that nobody reads, and
* a rerun simply commits another version with the same rows.

Older versions are kept; removing them is a retention decision for whoever
operates the storage.  Paths go through Hadoop's FileSystem API, so the store
works on any storage Spark can write to.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_PREFIX = "v-"
_GROUP_MARKER = "_committed"
# Ids, which fill most of an event, take far less room than with Parquet's usual codec.
_CODEC = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory())


def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` under ``path``; Spark replaces the partitions of ``columns`` in it once all are written."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", _CODEC)
    writer.partitionBy(*columns).parquet(path)


class TableStore:
    """Tables under one root folder, each a series of committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        """Path of the newest committed version of ``name``, or None."""
        table_dir = self.table_dir(name)
        for version in reversed(_children(self.spark, table_dir)):
            if version.startswith(_VERSION_PREFIX) and _exists(
                self.spark, f"{table_dir}/{version}/_SUCCESS"
            ):
                return f"{table_dir}/{version}"
        return None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``name`` and return the version path."""
        path = self.new_version_path(name)
        writer = df.write.mode("errorifexists").option("compression", _CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = self.current_version(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> None:
        """Write ``df`` to an unversioned table, replacing just the partitions of ``column`` that it has rows for."""
        replace_partitions(df, self.table_dir(name), column)

    def read_partitions(self, name: str, schema: StructType) -> DataFrame:
        """All partitions of an unversioned table, in one scan; no rows if there are none yet."""
        if not _exists(self.spark, self.table_dir(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.table_dir(name)).select(*schema.names)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def new_version_path(self, name: str) -> str:
        """A folder that sorts after all versions there are, whatever the clock says."""
        numbers = [int(v.split("-")[1]) for v in _children(self.spark, self.table_dir(name)) if v.startswith(_VERSION_PREFIX)]
        return f"{self.table_dir(name)}/{_VERSION_PREFIX}{max(numbers, default=0) + 1:012d}-{uuid.uuid4().hex[:8]}"

    def write_group(self, name: str, tables: dict[str, DataFrame],
                    derived: Callable[[str], dict[str, DataFrame]] | None = None) -> str:
        """Write several tables as one version of ``name``, which becomes current when all are written.

        ``derived``, if given, is called with the version path after those writes
        and returns further members computed from the stored ones.
        """
        path = self.new_version_path(name)
        for more in (lambda path: tables, derived or (lambda path: {})):
            for member, df in more(path).items():
                df.write.mode("errorifexists").parquet(f"{path}/{member}")
        self.spark.range(1).write.mode("errorifexists").parquet(f"{path}/{_GROUP_MARKER}")
        return path

    def current_group(self, name: str) -> str | None:
        """Path of the newest fully committed group version of ``name``, or None."""
        table_dir = self.table_dir(name)
        for version in reversed(_children(self.spark, table_dir)):
            if version.startswith(_VERSION_PREFIX) and _exists(
                self.spark, f"{table_dir}/{version}/{_GROUP_MARKER}/_SUCCESS"
            ):
                return f"{table_dir}/{version}"
        return None

    def tables(self, prefix: str = "") -> list[str]:
        """Names of the tables under the root that start with ``prefix``."""
        return [n for n in _children(self.spark, self.root) if n.startswith(prefix)]

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Commit ``df`` as the new content of ``name`` and return the stored table."""
        self.write(name, df, partition_by)
        return self.read(name, df.schema if not partition_by else None)
