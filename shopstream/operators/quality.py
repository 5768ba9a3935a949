"""Data-quality profiles of the event history and the catalog.

These jobs size and explain the cleaning steps before they run: how many
copies each file holds, which products fan out or are missing, which users
dominate, how the two repeat-removal rules differ.  All of them are
aggregations combined map-side; counts of distinct rows are computed as
aggregations of aggregations, so a hot key or a big group of copies shrinks
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import timestamp_from_hhmm
from shopstream.operators.dedup import later_bursts, rule_counts
from shopstream.schemas import EVENT_COLUMNS, EVENT_KEY, ITEM_TABLE_COLUMNS

_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def duplicate_items(items: DataFrame) -> DataFrame:
    """Products listed two or more times: rows, distinct rows and distinct non-null brands."""
    rows = items.groupBy(*ITEM_TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        rows.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("_n").alias("item_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("brand").alias("brands"),
        )
        .where(F.col("item_rows") >= 2)
    )


def unmatched_products(events: DataFrame, items: DataFrame) -> DataFrame:
    """Products events mention that the catalog lacks (and NULL), with counts and first/last times.

    Events are summarised per product first, so the anti-join against the
    catalog works on one row per product.
    """
    per_product = events.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    known = items.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return per_product.join(known, "product_id", "left_anti")


def duplicate_rate_by_file(history: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, verbatim repeats and distinct event keys."""
    copies = history.groupBy("src_file", *EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = copies.groupBy("src_file", *EVENT_KEY).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return (
        per_key.groupBy("src_file")
        .agg(
            F.sum("_rows").alias("rows"),
            F.sum("_distinct").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
        )
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        .select("src_file", "rows", "distinct_rows", "repeated_rows", "distinct_keys")
    )


def burst_summary(merged: DataFrame) -> DataFrame:
    """Per event type: merged rows, rows kept by burst collapsing, rows kept by keep-first."""
    return rule_counts(merged, "event_type")


def dedup_rule_difference(merged: DataFrame) -> DataFrame:
    """Rows burst collapsing keeps but keep-first drops, as a bag difference."""
    return later_bursts(merged)


def file_month(name: Column) -> Column:
    """First instant of the month a ``data_YYYY_mon...`` file is named for, else NULL."""
    pattern = r"^data_(\d{4})_(" + "|".join(_MONTHS) + ")"
    year = F.regexp_extract(name, pattern, 1)
    mon = F.regexp_extract(name, pattern, 2)
    month_no = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]), mon)
    return F.when(
        name.rlike(pattern),
        F.try_make_timestamp(year.cast("int"), month_no.cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")),
    )


def late_rows_by_file(history: DataFrame) -> DataFrame:
    """Per monthly file: rows before, at-or-after the next month, and with no time."""
    named = history.withColumn("_month", file_month(F.col("src_file")))
    t = F.col("event_time")
    start = F.col("_month")
    end = F.add_months(start, 1).cast("timestamp")
    stats = named.groupBy("src_file").agg(
        F.first("_month", ignorenulls=True).alias("file_month"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(t < start, 1)).alias("late_rows"),
        F.count(F.when(t >= end, 1)).alias("after_rows"),
        F.count(F.when(t.isNull(), 1)).alias("null_time_rows"),
    )
    has_month = F.col("file_month").isNotNull()
    return stats.select(
        "src_file",
        "file_month",
        "rows",
        F.when(has_month, F.col("late_rows")).alias("late_rows"),
        F.when(has_month, F.col("after_rows")).alias("after_rows"),
        "null_time_rows",
    )


def heaviest_users(history: DataFrame, total_rows: int, k: int = 10) -> DataFrame:
    """The ``k`` users with the most events and their share of all rows, ranked."""
    counts = (
        history.where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    )
    order = [F.desc("events"), F.asc("user_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        "user_id",
        "events",
        (F.col("events") / F.lit(total_rows)).alias("share"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def summarize_by_file(history: DataFrame) -> DataFrame:
    """Per source file: rows, NULLs per event column and the time range covered."""
    nulls = {
        "null_time": "event_time",
        "null_type": "event_type",
        "null_product": "product_id",
        "null_price": "price",
        "null_user": "user_id",
        "null_session": "user_session",
    }
    return history.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(name) for name, c in nulls.items()],
        F.min("event_time").alias("min_time"),
        F.max("event_time").alias("max_time"),
    )


def event_type_spellings(history: DataFrame) -> DataFrame:
    """Each exact event type text with its count and its trimmed lower-case form."""
    counts = history.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
    normalized = F.lower(F.regexp_replace(F.col("event_type"), r"(?U)^\s+|\s+$", ""))
    return counts.select(
        "event_type",
        "rows",
        normalized.alias("normalized"),
        (F.col("event_type") == normalized).alias("exact"),
    )


def key_fingerprint(columns: list[str]) -> Column:
    """A value equal for two rows exactly when they agree on ``columns``, NULLs equal.

    NULL flags are part of it, so a NULL never looks like a value.
    """
    return F.struct(*[F.col(c) for c in columns], *[F.col(c).isNull().alias(f"_{c}_null") for c in columns])


def approx_distinct_keys(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source file and overall (``src_file`` NULL): rows and estimated distinct event keys."""
    return history.rollup("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key_fingerprint(EVENT_KEY), rsd).alias("est_keys"),
    )


def hhmm_times(history: DataFrame) -> DataFrame:
    """Year, month, day and HHMM clock time of each timed event, and the timestamp rebuilt from them."""
    t = F.col("event_time")
    parts = history.where(t.isNotNull()).select(
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        (F.hour(t) * 100 + F.minute(t)).alias("hhmm"),
    )
    return parts.withColumn("made_time", timestamp_from_hhmm("year", "month", "day", "hhmm"))

