"""Jobs that bring newly landed files into the history and the warehouse.

Landing files are checked and parsed once per run.  The history is then the
loaded monthly tables with every table that an accepted file reloads replaced
as a whole -- an anti-join on the table name against the (small) list of
reloaded tables, plus the new rows.

``upsert_warehouse`` keeps the warehouse up to date incrementally: only event
keys touched by removed or added rows, and only products that gained or lost
catalog rows, are recomputed, and only months that change are written.  Which
rows those are is found from hashes of the keys, so whole events that stay as
they are never move between tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from shopstream.functions.columns import packed_uuid, unpacked_uuid
from shopstream.operators.dedup import collapse_bursts, keep_first
from shopstream.operators.enrich import enrich
from shopstream.operators.joins import broadcast_if_small, broadcast_max_rows
from shopstream.operators.merge import has_template, merge_tables, table_list
from shopstream.plans.landing import TYPED_EVENTS_TABLE, TYPED_ITEMS_TABLE
from shopstream.plans.warehouse import table_store
from shopstream.schemas import (
    EVENT_COLUMNS,
    EVENT_KEY,
    EVENT_SCHEMA,
    HISTORY_SCHEMA,
    ITEM_SCHEMA,
    ITEM_TABLE_COLUMNS,
    MERGE_PATTERN,
    TEMPLATE_PATTERN,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_SCHEMA,
)
from shopstream.session import prepare
from shopstream.sources import landing as parse
from shopstream.sources.store import TableStore, replace_partitions
from shopstream.sources.tables import event_log, item_catalog, landing_lines

CHECKED_FILES = "checked_files"
HISTORY_TABLE = "history"
WAREHOUSE_TABLE = "warehouse"
UPSERT_STATE = "upsert_ledger"
UPSERT_WAREHOUSE = "upsert_warehouse_by_source"
UPSERT_TABLES = "upsert_tables"
FRESH_FILES = "fresh_files"
NEW_ROWS = "upsert_rows"
CHANGED_MONTHS = "upsert_months"
CHANGED_TABLES = "upsert_changed_tables"
CHANGED_PRODUCTS = "upsert_changed_products"
SHARED_KEYS = "upsert_shared_keys"


@dataclass
class Landed:
    """The result of checking the landing files once."""

    events: DataFrame  # typed customer rows of accepted files (LANDED_SCHEMA)
    items: DataFrame  # typed item rows of accepted files
    files: DataFrame  # one row per landing file with its status and table

    def reloaded_tables(self) -> DataFrame:
        """Table names that accepted customer files load into (empty files included)."""
        return (
            self.files.where(
                (F.col("folder") == parse.CUSTOMER_FOLDER) & F.col("accepted") & F.col("table_name").isNotNull()
            )
            .select(F.col("table_name").alias("src_file"))
            .distinct()
        )


def stage_landing(spark: SparkSession, data_dir: str, only: DataFrame | None = None) -> Landed:
    """Validate every landing file (or ``only`` some) once, and give the rows of those that load.

    Lines are parsed and stored once, with the reason why a line is bad; rows
    are filtered from them when they are read.  Rejected files are listed with
    their first bad line and contribute no rows.  Two accepted files naming the
    same table fail the job.
    """
    prepare(spark)
    lines = landing_lines(spark, data_dir)
    store = table_store(spark, data_dir)
    chosen = lines if only is None else lines.join(broadcast_if_small(only), ["folder", "file_name"], "left_semi")
    events = store.replace(TYPED_EVENTS_TABLE, parse.typed_lines(chosen, parse.CUSTOMER_FOLDER))
    items = store.replace(TYPED_ITEMS_TABLE, parse.typed_lines(chosen, parse.ITEM_FOLDER))
    judged = ["folder", "file_name", "line_no", "reason"]
    return Landed(
        events=parse.named_rows(events, lines),
        items=parse.accepted_lines(items, parse.ITEM_FOLDER).select("file_name", "line_no", *ITEM_TABLE_COLUMNS),
        files=store.replace(CHECKED_FILES, parse.landing_files(lines, events.select(judged).unionByName(items.select(judged)))),
    )


def replace_tables(history: DataFrame, landed: Landed) -> DataFrame:
    """History rows of tables no accepted file reloads, plus the rows of every accepted file."""
    reloaded = broadcast_if_small(landed.reloaded_tables())
    kept = history.join(reloaded, "src_file", "left_anti").select(*HISTORY_SCHEMA.names)
    new_rows = landed.events.select(*EVENT_COLUMNS, F.col("table_name").alias("src_file"))
    return kept.unionByName(new_rows)


def all_items(spark: SparkSession, data_dir: str, landed: Landed) -> DataFrame:
    """The catalog plus the rows of every accepted item file."""
    return item_catalog(spark, data_dir).unionByName(landed.items.select(*ITEM_TABLE_COLUMNS))


def reload_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted customer files into the history, replacing earlier loads of their tables.

    The new history is committed as one version, partitioned by table, so no
    partial history is ever visible and a rerun commits the same rows.
    """
    landed = stage_landing(spark, data_dir)
    history = replace_tables(event_log(spark, data_dir), landed)
    store = table_store(spark, data_dir)
    store.write(HISTORY_TABLE, history, partition_by=["src_file"])
    return store.read(HISTORY_TABLE, HISTORY_SCHEMA).select(*HISTORY_SCHEMA.names)


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What tables delivered again would change in the history: events whose number of rows differs.

    Only tables that are in the history and in an accepted file are compared; the
    history stays as it is.
    """
    landed, history = stage_landing(spark, data_dir), event_log(spark, data_dir)
    again = broadcast_if_small(landed.reloaded_tables().join(table_list(history).toDF("src_file"), "src_file", "left_semi"))
    event = [F.col("src_file").alias("table_name"), *EVENT_COLUMNS]
    old = history.join(again, "src_file", "left_semi").select(*event, F.lit(1).alias("old"), F.lit(0).alias("new"))
    rows = landed.events.withColumnRenamed("table_name", "src_file").join(again, "src_file", "left_semi")
    both = old.union(rows.select(*event, F.lit(0), F.lit(1)))
    counts = both.groupBy("table_name", *EVENT_COLUMNS).agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"))
    return counts.where("old_rows != new_rows")


def _build(spark: SparkSession, data_dir: str, bursts: bool) -> DataFrame:
    landed = stage_landing(spark, data_dir)
    history = replace_tables(event_log(spark, data_dir), landed)
    merged = merge_tables(history, MERGE_PATTERN, TEMPLATE_PATTERN)
    events = collapse_bursts(merged) if bursts else keep_first(merged)
    built = enrich(events, all_items(spark, data_dir, landed)).select(*WAREHOUSE_COLUMNS)
    return table_store(spark, data_dir).replace(WAREHOUSE_TABLE, built)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the loaded tables and the newly landed files.

    Validate and load the landing files, merge the monthly tables by name
    pattern, keep the first event of each key, join the products, and commit
    the result as the new warehouse version.
    """
    return _build(spark, data_dir, bursts=False)


def build_warehouse_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier warehouse build, collapsing only bursts of repeats at most one second apart."""
    return _build(spark, data_dir, bursts=True)


# ------------------------------------------------------------------ upserts


def _broadcast_numbers(numbers: DataFrame) -> DataFrame:
    """``numbers`` marked for broadcast if few; rows of one number take far less room than rows of a dimension."""
    return broadcast_if_small(numbers, 4 * broadcast_max_rows(numbers))


_LEDGER = "folder string, file_name string, n_lines bigint, content bigint, table_name string, accepted boolean"


def file_contents(lines: DataFrame) -> DataFrame:
    """Each landing file with its number of lines and a hash of them, to notice new and corrected files."""
    return lines.groupBy("folder", "file_name").agg(
        F.count("*").alias("n_lines"), F.expr("bit_xor(xxhash64(line_no, line))").alias("content")
    )


_DELIVERED = StructType([*EVENT_SCHEMA.fields, StructField("table_name", StringType()), StructField("content", LongType())])
_STORED = StructType([*WAREHOUSE_SCHEMA.fields, StructField("source", LongType())])
_BY_MONTH = StructType([*_STORED.fields, StructField("kept", BooleanType()), StructField("month", StringType())])
_ITEMS = StructType([*ITEM_SCHEMA.fields, StructField("item_file", StringType())])


def _history(store: TableStore, loaded: DataFrame, applied: DataFrame) -> DataFrame:
    """The ``loaded`` history with the tables of the accepted files in ``applied`` in place of older ones."""
    files = applied.where(F.col("accepted") & (F.col("folder") == parse.CUSTOMER_FOLDER) & F.col("table_name").isNotNull())
    current = broadcast_if_small(files.select("table_name", "content"))
    rows = store.read_partitions(UPSERT_TABLES, _DELIVERED).join(current, ["table_name", "content"], "left_semi")
    replaced = current.select(F.col("table_name").alias("src_file"))
    return loaded.join(replaced, "src_file", "left_anti").select(*HISTORY_SCHEMA.names).union(rows.select(*EVENT_COLUMNS, "table_name"))


def _merged(history: DataFrame) -> DataFrame:
    """The merged events, each with the hash of its table's name as ``source``."""
    rows = merge_tables(history, columns=[*EVENT_COLUMNS, "src_file"])
    return rows.select(*EVENT_COLUMNS, F.xxhash64("src_file").alias("source"))


def _key_hash() -> Column:
    return F.xxhash64(*EVENT_KEY).alias("key")


def _shared_keys(some: DataFrame, others: DataFrame) -> DataFrame:
    """Hashes of the event keys that occur on both sides; only the hashes are shuffled."""
    sides = some.select(_key_hash(), F.lit(1).alias("side")).union(others.select(_key_hash(), F.lit(2)))
    return sides.groupBy("key").agg(F.bit_or("side").alias("side")).where("side = 3").select("key")


def _build_rows(events: DataFrame, items: DataFrame) -> DataFrame:
    """Warehouse rows of ``events`` with the source of each first event and its month."""
    short = events.withColumn("user_session", packed_uuid("user_session"))
    rows = enrich(keep_first(short, first=["source"]), items).withColumn("user_session", unpacked_uuid("user_session"))
    return rows.select(*_STORED.names, F.coalesce(F.date_format("event_time", "yyyy-MM"), F.lit("none")).alias("month"))


def _differing_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose rows differ, by their number and the sum of their hashes."""
    def hashes(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select("month", F.lit(sign).alias("n"), (F.xxhash64(*_STORED.names).cast("decimal(20,0)") * sign).alias("hash"))

    sums = hashes(before, -1).union(hashes(after, 1)).groupBy("month").agg(F.sum("n").alias("n"), F.sum("hash").alias("hash"))
    return sums.where("n != 0 or hash != 0").select("month")


def _replace_months(store: TableStore, rows: DataFrame, months: DataFrame) -> None:
    """Write the rows of ``months`` in place of what the warehouse has for them.

    Each month gets a marker row as well, so that one without rows is replaced too.
    """
    marks = months.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in _STORED], F.lit(False).alias("kept"), "month")
    rows = rows.join(months, "month", "left_semi").select(*_STORED.names, F.lit(True).alias("kept"), "month")
    store.replace_partitions(UPSERT_WAREHOUSE, rows.union(marks), "month")


def upsert_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new and corrected landing files to the warehouse in place.

    Starts from the warehouse of the loaded tables and catalog alone.  Files
    whose content is in the ledger of applied files are not parsed again, so a
    rerun changes nothing.  For the others, rows of the tables they load into
    are replaced; a file that is now rejected gives its table back to the loaded
    history.  Only event keys that lost or gained rows get their earliest event
    recomputed, and only products that lost or gained catalog rows are joined
    again.

    Each warehouse row names the table of its event.  So the rows that a changed
    table may affect are those from the table itself and those whose key occurs both
    in it and in another table, which are few; only they are computed again.

    The warehouse is partitioned by month, and only months in which a row
    changes are written.  Delivered tables are stored by content, beside those
    that they replace, and the ledger comes last: after a stop, a rerun finds all
    that it needs to apply the same files again.
    """
    prepare(spark)
    store, loaded = table_store(spark, data_dir), event_log(spark, data_dir)
    if store.current_group(UPSERT_STATE) is None:
        catalog = item_catalog(spark, data_dir)
        rows = _build_rows(_merged(loaded), catalog).withColumn("kept", F.lit(True))
        store.replace_partitions(UPSERT_WAREHOUSE, rows, "month")
        items = catalog.withColumn("item_file", F.lit(None).cast("string"))
        store.write_group(UPSERT_STATE, {"items": items, "applied": spark.createDataFrame([], _LEDGER)})
    state = store.current_group(UPSERT_STATE)
    applied = spark.read.schema(_LEDGER).parquet(f"{state}/applied")
    items = spark.read.schema(_ITEMS).parquet(f"{state}/items")
    warehouse = store.read_partitions(UPSERT_WAREHOUSE, _BY_MONTH).where("kept")

    contents = file_contents(landing_lines(spark, data_dir))
    known = broadcast_if_small(applied.select("folder", "file_name", "n_lines", "content"))
    fresh = store.replace(FRESH_FILES, contents.join(known, ["folder", "file_name", "n_lines", "content"], "left_anti"))
    if fresh.isEmpty():
        return warehouse.select(*WAREHOUSE_COLUMNS)
    names = broadcast_if_small(fresh.select("folder", "file_name"))
    landed = stage_landing(spark, data_dir, only=names)
    content = broadcast_if_small(fresh.where(F.col("folder") == parse.CUSTOMER_FOLDER).select("file_name", "content"))
    delivered = landed.events.join(content, "file_name").select(*_DELIVERED.names)
    replace_partitions(delivered, store.table_dir(UPSERT_TABLES), "table_name", "content")

    statuses = fresh.join(landed.files.select("folder", "file_name", "table_name", "accepted"), ["folder", "file_name"])
    ledger = applied.join(names, ["folder", "file_name"], "left_anti").unionByName(statuses)
    before, after = _history(store, loaded, applied), _history(store, loaded, ledger)
    item_files = names.where(F.col("folder") == parse.ITEM_FOLDER).select(F.col("file_name").alias("item_file"))
    new_items = landed.items.select(*ITEM_TABLE_COLUMNS, F.col("file_name").alias("item_file"))
    items_after = items.join(item_files, "item_file", "left_anti").unionByName(new_items)

    merged = _merged(after)
    if has_template(before) != has_template(after):
        kept, events = warehouse.limit(0), merged
    else:
        changed = applied.join(names, ["folder", "file_name"], "left_semi").unionByName(statuses).where("accepted and table_name is not null")
        changed = broadcast_if_small(store.replace(CHANGED_TABLES, changed.select(F.xxhash64("table_name").alias("source")).distinct()))
        others, added = merged.join(changed, "source", "left_anti"), merged.join(changed, "source", "left_semi")
        removed = warehouse.join(changed, "source", "left_semi").select(*added.columns)
        shared = _broadcast_numbers(store.replace(SHARED_KEYS, _shared_keys(others, added.unionByName(removed))))
        products = items.join(item_files, "item_file", "left_semi").unionByName(new_items).select("product_id").where("product_id is not null").distinct()
        products = _broadcast_numbers(store.replace(CHANGED_PRODUCTS, products))
        same = warehouse.join(changed, "source", "left_anti").withColumn("key", _key_hash()).join(shared, "key", "left_anti")
        kept, again = same.join(products, "product_id", "left_anti"), same.join(products, "product_id", "left_semi")
        rivals = others.withColumn("key", _key_hash()).join(shared, "key", "left_semi")
        events = added.unionByName(rivals.drop("key")).unionByName(again.select(*added.columns))

    new = store.replace(NEW_ROWS, _build_rows(events, items_after.select(*ITEM_TABLE_COLUMNS)))
    rows = kept.select(*new.columns).union(new)
    months = store.replace(CHANGED_MONTHS, _differing_months(warehouse, rows))
    _replace_months(store, rows, broadcast_if_small(months))
    store.write_group(UPSERT_STATE, {"items": items_after, "applied": ledger})
    return store.read_partitions(UPSERT_WAREHOUSE, _BY_MONTH).where("kept").select(*WAREHOUSE_COLUMNS)
