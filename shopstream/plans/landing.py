"""Jobs over newly landed CSV files: validate, quarantine, load, name tables.

All jobs read the raw landing lines; parsing and checking run in parallel on
the executors (see ``shopstream.sources.landing``).  Loads write their tables
through the versioned store, so a reader never sees half a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.joins import broadcast_if_small
from shopstream.operators.merge import empty_like, has_template, table_list
from shopstream.plans.warehouse import merged_table_path, read_merged, table_store
from shopstream.schemas import EVENT_COLUMNS, ITEM_TABLE_COLUMNS, LANDED_SCHEMA, MERGE_PATTERN
from shopstream.session import prepare
from shopstream.sources import landing as parse
from shopstream.sources.store import replace_partitions
from shopstream.sources.tables import event_log, landing_lines

QUARANTINE_TABLE = "quarantine"
CHECKED_TABLE = "landing_checked"
LOADED_EVENTS_TABLE = "customer_tables"
ITEM_TABLE = "item"
TYPED_EVENTS_TABLE = "customer_lines"
TYPED_ITEMS_TABLE = "item_lines"
NEW_FILES = "new_event_files"
NEW_LINES = "new_event_lines"
UNFIT_TABLES = "unfit_event_tables"
REJECTED_EVENTS_TABLE = "rejected_customer_files"
REJECTED_ITEMS_TABLE = "rejected_item_files"
#: Lines of one landing file that go to one stored file.
_FILE_ROWS = 2_000_000


def by_table(rows: DataFrame) -> DataFrame:
    """Bring the rows of a table together, so that it is stored in few files; large tables in several."""
    return rows.repartition("table_name", F.floor(F.col("line_no") / _FILE_ROWS))


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: data lines, bad lines, the first bad line, and whether it can load."""
    prepare(spark)
    return parse.file_status(parse.check_lines(landing_lines(spark, data_dir))).select(
        "folder", "file_name", "data_lines", "bad_lines", "first_bad_line", "accepted"
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every bad landing line, with the first reason it fails, to the quarantine table."""
    prepare(spark)
    store = table_store(spark, data_dir)
    # The check is stored first; the quarantine then filters the stored reason,
    # which Parquet answers with a pushed-down filter.
    checked = store.replace(CHECKED_TABLE, parse.check_lines(landing_lines(spark, data_dir)))
    bad = checked.where(F.col("reason").isNotNull()).select(
        "folder", "file_name", "line_no", "line", "reason"
    )
    return store.replace(QUARANTINE_TABLE, bad)


def table_names_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table each landing file loads into, and whether two files would share it."""
    prepare(spark)
    lines = landing_lines(spark, data_dir)
    return parse.table_names(lines.where(F.col("line_no") == 1)).select(
        "folder", "file_name", "table_name", "collides"
    )


def load_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid customer file into typed event rows, one table per file.

    Returns the rows of this delivery.  The tables are partitions of one stored
    table: a load replaces those it delivers, also by a file without data lines,
    and leaves those of earlier loads (``loaded_customer_tables`` reads them
    all).  Rejected files are listed in a table of their own, with their first
    bad line.
    """
    prepare(spark)
    store = table_store(spark, data_dir)
    lines = landing_lines(spark, data_dir)
    typed = store.replace(TYPED_EVENTS_TABLE, parse.typed_lines(lines, parse.CUSTOMER_FOLDER))
    store.write(REJECTED_EVENTS_TABLE, parse.file_status(typed).where("not accepted"))
    # Header lines come along, so that a file with nothing else replaces its table as well.
    store.replace_partitions(LOADED_EVENTS_TABLE, by_table(parse.named_rows(typed, lines, first_line=1)), "table_name")
    return parse.named_rows(typed, lines)


def loaded_customer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customer tables loaded so far, each as its latest delivery left it."""
    return table_store(prepare(spark), data_dir).read_partitions(LOADED_EVENTS_TABLE, LANDED_SCHEMA).where("line_no > 1")


def append_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly landed monthly tables to the stored merged table by column position.

    The merged table is the one that ``merge_monthly_tables`` writes; if a later
    step has replaced it, or none is stored yet, it is merged first.  It has a
    partition for each monthly table.  A delivery adds only tables that it
    lacks, so a rerun adds nothing, and a table appears as a whole or not at all.
    Tables whose columns don't fit are listed in a table of their own.  Without a
    template table in the history there is no merged table, and nothing is
    appended.
    """
    history, lines = event_log(prepare(spark), data_dir), landing_lines(spark, data_dir)
    if not has_template(history):
        return empty_like(history)
    store = table_store(spark, data_dir)
    path = merged_table_path(spark, data_dir)
    known = table_list(history, "src_file").union(table_list(read_merged(spark, path), "table_name")).distinct()
    new = parse.event_files(lines).where(F.col("table_name").like(MERGE_PATTERN))
    files = store.replace(NEW_FILES, new.join(broadcast_if_small(known), "table_name", "left_anti"))
    store.write(UNFIT_TABLES, files.where("not fits"))
    if not files.where("fits").isEmpty():
        typed = store.replace(NEW_LINES, parse.rows_of_files(lines, files.where("fits")))
        rows = parse.accepted_lines(typed, parse.CUSTOMER_FOLDER)
        if not rows.isEmpty():
            replace_partitions(by_table(rows).select("table_name", *EVENT_COLUMNS), path, "table_name")
    return read_merged(spark, path).select(*EVENT_COLUMNS)


def load_customer_files_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer files as the first loader did: untyped text limited to 255 characters."""
    prepare(spark)
    return parse.load_customer_rows(landing_lines(spark, data_dir), bounded=True)


def load_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the item table with the rows of every valid item file, and list the rejected files."""
    prepare(spark)
    store = table_store(spark, data_dir)
    typed = store.replace(TYPED_ITEMS_TABLE, parse.typed_lines(landing_lines(spark, data_dir), parse.ITEM_FOLDER))
    store.write(REJECTED_ITEMS_TABLE, parse.file_status(typed).where("not accepted"))
    return store.replace(ITEM_TABLE, parse.accepted_lines(typed, parse.ITEM_FOLDER).select("file_name", "line_no", *ITEM_TABLE_COLUMNS))


def load_file_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer files into the fixed six-column schema by field position."""
    prepare(spark)
    return parse.load_rows_by_position(landing_lines(spark, data_dir))


def rejected_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that cannot load, with their first bad line."""
    prepare(spark)
    return parse.rejected_files(landing_lines(spark, data_dir)).select(
        "folder", "file_name", "first_bad_line"
    )


def canonical_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a session id in the landing customer files with its canonical form."""
    prepare(spark)
    return parse.session_spellings(landing_lines(spark, data_dir))
