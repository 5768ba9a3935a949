"""Jobs that build the event warehouse: merge, de-duplicate, enrich, store.

The warehouse is one lazy plan: scan the history (name filter and column
pruning pushed into Parquet), aggregate repeats away, join the catalog, write.
Jobs whose purpose is to replace a stored table write it through the
versioned ``TableStore`` under the session's checkpoint folder and return the
stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from shopstream.functions.columns import floor_to_month
from shopstream.operators.dedup import burst_ids as annotate_bursts
from shopstream.operators.dedup import collapse_bursts, keep_first
from shopstream.operators.enrich import enrich, enrich_one_item
from shopstream.operators.merge import empty_like, has_template, matching_tables, merge_tables, template_table
from shopstream.schemas import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    MERGE_PATTERN,
    TEMPLATE_PATTERN,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_SCHEMA,
)
from shopstream.session import dataset_root, prepare
from shopstream.sources.store import TableStore
from shopstream.sources.tables import event_log, item_catalog

MERGED_TABLE = "customers"
MERGED_SCHEMA = StructType([StructField("table_name", StringType()), *EVENT_SCHEMA.fields])


def table_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The store holding the tables these jobs write for one input data set."""
    return TableStore(spark, dataset_root(spark, data_dir, "tables"))


# ----------------------------------------------------------------- lazy plans


def merged(spark: SparkSession, data_dir: str, merge_pattern: str = MERGE_PATTERN,
           template_pattern: str = TEMPLATE_PATTERN) -> DataFrame:
    """The monthly tables of the history merged into one (six event columns)."""
    prepare(spark)
    return merge_tables(event_log(spark, data_dir), merge_pattern, template_pattern)


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged events with only the earliest row of each event key."""
    return keep_first(merged(spark, data_dir))


def burst_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged events with bursts of repeats (gaps up to one second) collapsed."""
    return collapse_bursts(merged(spark, data_dir))


def warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched warehouse: keep-first events left-joined to the catalog (nine columns)."""
    return enrich(deduplicated(spark, data_dir), item_catalog(spark, data_dir))


def burst_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse built with burst collapsing instead of keep-first."""
    return enrich(burst_collapsed(spark, data_dir), item_catalog(spark, data_dir))


# ----------------------------------------------------------------------- jobs


def list_matching_tables(spark: SparkSession, data_dir: str, pattern: str = MERGE_PATTERN) -> DataFrame:
    """Loaded monthly tables matching a LIKE pattern, numbered in name order."""
    prepare(spark)
    return matching_tables(event_log(spark, data_dir), pattern)


def pick_template_table(spark: SparkSession, data_dir: str, pattern: str = TEMPLATE_PATTERN) -> DataFrame:
    """The first table in name order matching the template pattern (no row if none)."""
    prepare(spark)
    return template_table(event_log(spark, data_dir), pattern)


def create_empty_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the empty merged-events table with the template table's columns.

    Nothing is created when no table matches the template pattern.
    """
    prepare(spark)
    history = event_log(spark, data_dir)
    empty = empty_like(history)
    if not has_template(history):
        return empty
    return table_store(spark, data_dir).replace(MERGED_TABLE, empty)


def merge_monthly_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the monthly tables into the ``customers`` table, replacing an earlier merge.

    It is stored with a partition for each monthly table, so that further tables
    can be appended to it.
    """
    prepare(spark)
    history = event_log(spark, data_dir)
    if not has_template(history):
        return empty_like(history)
    rows = history.where(F.col("src_file").like(MERGE_PATTERN)).withColumnRenamed("src_file", "table_name")
    path = table_store(spark, data_dir).write(MERGED_TABLE, rows, partition_by=["table_name"])
    return read_merged(spark, path).select(*EVENT_COLUMNS)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The stored merge at ``path``: ``table_name`` and the event columns."""
    return spark.read.schema(MERGED_SCHEMA).parquet(path).select(*MERGED_SCHEMA.names)


def merged_table_path(spark: SparkSession, data_dir: str) -> str:
    """Where the merged table is stored; it is merged first if something else is stored in its place."""
    store = table_store(spark, data_dir)
    path = store.current_version(MERGED_TABLE)
    if path is None or "table_name" not in spark.read.parquet(path).columns:
        merge_monthly_tables(spark, data_dir)
        path = store.current_version(MERGED_TABLE)
    return path


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the merged table with one row per event key, the earliest."""
    return table_store(spark, data_dir).replace(MERGED_TABLE, deduplicated(spark, data_dir))


def dedup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the merged table with the first event of every burst of repeats."""
    return table_store(spark, data_dir).replace(MERGED_TABLE, burst_collapsed(spark, data_dir))


def burst_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged event with previous time, gap, burst flag, burst number and position."""
    return annotate_bursts(merged(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored event table with every history row enriched from the catalog."""
    prepare(spark)
    enriched = enrich(event_log(spark, data_dir), item_catalog(spark, data_dir))
    return table_store(spark, data_dir).replace(MERGED_TABLE, enriched)


def enrich_one_item_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep-first events enriched from one catalog row per product (no fan-out)."""
    return enrich_one_item(deduplicated(spark, data_dir), item_catalog(spark, data_dir))


def partition_warehouse_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse as a folder partitioned by calendar month.

    Only the months present in the new data are replaced (dynamic partition
    overwrite, committed by Spark's output committer), so reports and reloads
    touch only the months they need and a rerun gives the same folder.
    """
    df = warehouse(spark, data_dir).withColumn("month", floor_to_month("event_time"))
    path = dataset_root(spark, data_dir, "warehouse_by_month")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
    schema = StructType([*WAREHOUSE_SCHEMA.fields, StructField("month", TimestampType())])
    return spark.read.schema(schema).parquet(path).select(*WAREHOUSE_COLUMNS, "month")

