"""The clickstream jobs over a live feed, with Structured Streaming.

Events are read as a file stream; every job keeps its progress and operator
state in a checkpoint, so a stopped job resumes where it left off without
losing or repeating rows, and rows that arrive days late are still counted
(no watermark drops them).  Results are written per micro-batch through the
versioned ``TableStore``: a batch that is replayed after a failure commits a
new version with the same content, so the sinks are effectively exactly-once.

Large state (distinct day/user pairs, per-key earliest times) is kept in the
RocksDB state store, on local disk of the executors and in the checkpoint,
not in JVM memory.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.sources.store import TableStore, is_directory

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (must be chosen before a query first starts)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != _ROCKSDB:
        spark.conf.set(key, _ROCKSDB)


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a Parquet table: a folder whose new files are new data, or one file.

    Each file is taken whole, in one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_available(stream: DataFrame, checkpoint: str, output_mode: str,
                  sink: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, in micro-batches, then stop.

    The same call later resumes from the checkpoint and handles only new data.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def snapshot_sink(store: TableStore, name: str) -> Callable[[DataFrame, int], None]:
    """Sink for complete-mode results: each batch commits the whole (small) result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(name, batch)

    return write


def batch_sink(store: TableStore, prefix: str,
               transform: Callable[[DataFrame, int], dict[str, DataFrame]] | None = None
               ) -> Callable[[DataFrame, int], None]:
    """Sink that commits each micro-batch as its own table ``<prefix><batch id>``.

    ``transform`` may turn a batch into several tables committed together.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"{prefix}{batch_id:012d}"
        if transform is None:
            store.write(name, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        else:
            store.write_group(name, transform(batch, batch_id))

    return write


def read_batches(store: TableStore, prefix: str, schema: StructType, member: str | None = None,
                 before: int | None = None) -> DataFrame:
    """All committed batch tables ``<prefix>*`` (those ahead of batch ``before``) as one DataFrame."""
    paths = []
    for name in store.tables(prefix):
        if before is not None and int(name.removeprefix(prefix)) >= before:
            continue
        if member is None:
            path = store.current_version(name)
        else:
            group = store.current_group(name)
            path = f"{group}/{member}" if group else None
        if path:
            paths.append(path)
    if not paths:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*paths)

