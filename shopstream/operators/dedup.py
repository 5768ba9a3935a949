"""Removing repeated events.

Two events are repeats when they agree on the event key (type, product, price,
user, session; NULLs equal).  Two rules are offered:

* ``keep_first``: one row per key, the earliest, however far apart the repeats
  are.  This is the warehouse's rule.
* ``collapse_bursts``: within a key, events whose consecutive gaps are at most
  one second form a burst (a double click, a retried request); only the first
  event of each burst is kept, so genuine repeat purchases days apart survive.

``burst_ids`` annotates every event with the quantities the burst rule is
built from, for inspection.

Scale: nearly all keys have few rows.  Their rows are brought together and put in
order of time once, which is the only time that they are shuffled.

But a single key or a group of verbatim copies may hold a third of all rows.  So
keys that may have very many rows are told apart first, by counting rows per hash
of the key, and no step puts all rows of such a key into one task:

* copies are counted with a map-side partial aggregation first, so a group of
  copies shrinks to one row per input partition before any shuffle;
* keep-first is an aggregation (``min`` of the time), combined map-side;
* burst detection works on ``(key, second)`` buckets.  A gap of at most one
  second can only reach back into the previous bucket, so each bucket receives
  one carried-in row (the last time of the bucket before) and is processed on
  its own; a hot key is spread over all the seconds it is active in;
* running positions are summed in three levels: within a second, over the
  seconds of a day and over the days of a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import MICROS_PER_SECOND, floor_to_multiple, time_gap_micros
from shopstream.operators.joins import null_safe_condition
from shopstream.schemas import EVENT_KEY, TIME

DEFAULT_GAP_MICROS = MICROS_PER_SECOND
# Copies of one row expanded per task when numbering repeats.
_EXPAND_CHUNK = 100_000
# Buckets that are placed together before the days of a key are: a day of seconds.
_DAY_BUCKETS = 86_400
# Hashes of keys by which rows are counted, and the rows of one hash that a task may put in order.
_KEY_SLOTS = 65_536
_TASK_ROWS = 500_000
# Rows among which a few distinct keys are looked for before all rows are.
_FIRST_ROWS = 10_000
# Places rows without a time after all others.
_NO_TIME = 2**63 - 1


def keep_first(events: DataFrame, key: list[str] = EVENT_KEY, time: str = TIME, first: Sequence[str] = ()) -> DataFrame:
    """One row per key holding its earliest time; NULL only when the key has no time.

    Rows tied on the earliest time are identical in every column, so the
    result is the same whatever order the rows arrive in, and applying it to
    its own output changes nothing.  Columns in ``first`` are taken from one of
    the earliest rows as well.
    """
    order = F.coalesce(F.unix_micros(time), F.lit(_NO_TIME))
    taken = [F.min_by(c, order).alias(c) for c in first]
    return events.groupBy(*key).agg(F.min(time).alias(time), *taken).select(time, *key, *first)


def some_keys(events: DataFrame, n: int, key: list[str] = EVENT_KEY) -> list[Row]:
    """Any ``n`` distinct keys, or all if there are fewer.

    The first rows nearly always have enough; only otherwise are all rows read.
    """
    few = events.select(*key).limit(_FIRST_ROWS).distinct().limit(n).collect()
    return few if len(few) == n else events.select(*key).distinct().limit(n).collect()


def of_keys(events: DataFrame, keys: list[Row], key: list[str] = EVENT_KEY) -> DataFrame:
    """Events with one of a few keys, as a filter that the Parquet scan can apply."""
    matches = [reduce(and_, [F.col(c).eqNullSafe(F.lit(k[c])) for c in key]) for k in keys]
    return events.where(reduce(or_, matches, F.lit(False)))


def _by_size(events: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """Events of keys that one task can put in order, and those of keys that may be too large (None if there are none).

    Only the hashes with very many rows are collected, so few at any size.
    """
    slot = F.pmod(F.xxhash64(*key), F.lit(_KEY_SLOTS))
    counts = events.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("rows"))
    large = [r.slot for r in counts.where(F.col("rows") > _TASK_ROWS).collect()]
    return (events.where(~slot.isin(large)), events.where(slot.isin(large))) if large else (events, None)


def _in_order(events: DataFrame, key: list[str], time: str, gap: int, keep_null_time: bool = False) -> DataFrame:
    """Events with their position ``_rn`` in their key and whether a burst collapse keeps them, ``_kept``.

    Rows without a time follow the rule of ``_null_time_keep``: the first one
    after a timed row continues its burst, the second one is kept.
    """
    ordered = Window.partitionBy(*key).orderBy(F.asc_nulls_last(time))
    placed = events.select(
        time, *key, F.row_number().over(ordered).alias("_rn"),
        F.lag(time).over(ordered).alias("_prev"), F.lag(time, 2).over(ordered).alias("_prev2"),
    )
    prev = F.col("_prev")
    untimed = prev.isNotNull() if keep_null_time else prev.isNull() & F.col("_prev2").isNotNull()
    starts = F.when(F.col(time).isNull(), untimed).otherwise(time_gap_micros(time, prev) > gap)
    return placed.select(time, *key, "_rn", ((F.col("_rn") == 1) | starts).alias("_kept"))


def _counted(events: DataFrame, key: list[str], time: str) -> DataFrame:
    """``(key, time, copies)``: identical rows counted once, combined map-side."""
    return events.groupBy(*key, time).agg(F.count(F.lit(1)).alias("_copies"))


def _bucketed(counted: DataFrame, key: list[str], time: str, gap: int) -> DataFrame:
    """Counted rows with epoch micros and their bucket; NULL times get a NULL bucket.

    No row is filtered here, so every consumer shares one scan and one shuffle
    of the counted rows.
    """
    us = F.unix_micros(F.col(time))
    return counted.select(*key, "_copies", us.alias("_us")).withColumn(
        "_b", floor_to_multiple(F.col("_us"), gap)
    )


def _null_time_keep(buckets: DataFrame, key: list[str], time: str, always: bool = False) -> DataFrame:
    """The NULL-time row a burst collapse keeps per key, if any.

    NULL times sort after all others.  The first NULL row continues the key's
    last burst (its gap is unknown), each further one starts a new burst, and
    all NULL rows tie with each other.  So a key keeps one NULL-time row when it
    has no timed row, or when it has two or more NULL-time rows.  With
    ``always`` it keeps one whenever it has any.
    """
    stats = buckets.groupBy(*key).agg(
        F.sum(F.when(F.col("_b").isNull(), F.col("_n"))).alias("_nulls"),
        F.count("_last").alias("_timed"),
    )
    keep = ((F.col("_nulls") >= 1) & (F.col("_timed") == 0)) | (
        (F.col("_nulls") >= 2) & (F.col("_timed") > 0)
    )
    return stats.where(F.col("_nulls") >= 1 if always else keep).select(F.lit(None).cast("timestamp").alias(time), *key)


def collapse_bursts(events: DataFrame, key: list[str] = EVENT_KEY, time: str = TIME,
                    gap_micros: int = DEFAULT_GAP_MICROS, keep_null_time: bool = False) -> DataFrame:
    """Keep the first event of every burst of repeats.

    Within a key, ordered by time, an event starts a burst when it is the first
    or comes strictly more than ``gap_micros`` after the previous one; a gap of
    exactly the limit continues the burst, and equal times share one.  NULL
    times follow the rule of ``_null_time_keep``; with ``keep_null_time`` every
    key with rows without a time keeps one of them.
    """
    usual, large = _by_size(events, key)
    kept = _in_order(usual, key, time, gap_micros, keep_null_time).where("_kept").select(time, *key)
    if large is None:
        return kept
    return kept.unionByName(_collapse_counted(_counted(large, key, time), key, time, gap_micros, keep_null_time))


def later_bursts(events: DataFrame, key: list[str] = EVENT_KEY, time: str = TIME,
                 gap_micros: int = DEFAULT_GAP_MICROS) -> DataFrame:
    """The events that ``collapse_bursts`` keeps and ``keep_first`` drops, as a bag difference.

    Both keep the first event of a key, so these are the other ones that start a burst.
    """
    usual, large = _by_size(events, key)
    later = _in_order(usual, key, time, gap_micros).where("_kept and _rn > 1").select(time, *key)
    if large is None:
        return later
    bursts = _collapse_counted(_counted(large, key, time), key, time, gap_micros)
    return later.unionByName(bursts.exceptAll(keep_first(large, key, time)))


def rule_counts(events: DataFrame, by: str, key: list[str] = EVENT_KEY, time: str = TIME,
                gap_micros: int = DEFAULT_GAP_MICROS) -> DataFrame:
    """Per value of the key column ``by``: all rows, and the rows that each of the two rules keeps.

    Columns ``merged_rows``, ``burst_rows`` and ``first_rows``.
    """
    usual, large = _by_size(events, key)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    parts = _in_order(usual, key, time, gap_micros).select(
        by, one.alias("merged_rows"), F.col("_kept").cast("bigint").alias("burst_rows"),
        (F.col("_rn") == 1).cast("bigint").alias("first_rows"),
    )
    if large is not None:
        # Both counts come from one count of identical rows, which is shuffled once.
        counted = _counted(large, key, time)
        keys = counted.groupBy(*key).agg(F.sum("_copies").alias("merged_rows"))
        bursts = _collapse_counted(counted, key, time, gap_micros)
        parts = parts.unionByName(keys.select(by, "merged_rows", none.alias("burst_rows"), one.alias("first_rows")))
        parts = parts.unionByName(bursts.select(by, none.alias("merged_rows"), one.alias("burst_rows"), none.alias("first_rows")))
    return parts.groupBy(by).agg(*[F.sum(c).alias(c) for c in ("merged_rows", "burst_rows", "first_rows")])


def _collapse_counted(counted: DataFrame, key: list[str], time: str, gap_micros: int,
                      keep_null_time: bool = False) -> DataFrame:
    """``collapse_bursts`` over rows already counted as ``(key, time, _copies)``.

    With ``keep_null_time`` every key with rows without a time keeps one of them.
    """
    # Every branch below reads the same counted rows with the same columns,
    # so Spark computes and shuffles them once and reuses that exchange.
    rows = _bucketed(counted, key, time, gap_micros)
    buckets = rows.groupBy(*key, "_b").agg(F.max("_us").alias("_last"), F.sum("_copies").alias("_n"))
    carried = buckets.select(
        *key, (F.col("_b") + gap_micros).alias("_b"), F.col("_last").alias("_us"),
        F.col("_n").alias("_copies"), F.lit(True).alias("_carried"),
    )
    candidates = rows.select(*key, "_b", "_us", "_copies", F.lit(False).alias("_carried")).unionByName(carried)
    in_bucket = Window.partitionBy(*key, "_b").orderBy("_us")
    starts = (
        candidates.withColumn("_prev", F.lag("_us").over(in_bucket))
        .where(
            ~F.col("_carried") & F.col("_us").isNotNull() & (F.col("_copies") > 0)
            & (F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > gap_micros))
        )
        .select(F.timestamp_micros("_us").alias(time), *key)
    )
    return starts.unionByName(_null_time_keep(buckets, key, time, keep_null_time))


def _placed(items: DataFrame, group: list[str], order: str, gap: int) -> DataFrame:
    """Place every item in its group: what comes before it, seen from the group alone.

    An item stands for one or more rows: ``_first`` and ``_last`` time, number
    of ``_rows``, and ``_inside``, the bursts that start after its first row.
    Adds ``_prev`` (last time of the item before), ``_rows_before`` and
    ``_starts``, the bursts that start in the group up to the item's first row.
    The group's own first row is left to the level above.
    """
    ordered = Window.partitionBy(*group).orderBy(F.asc_nulls_last(order))
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return (
        items.withColumn("_prev", F.lag("_last").over(ordered))
        .withColumn("_start", F.coalesce((F.col("_first") - F.col("_prev") > gap).cast("int"), F.lit(0)))
        .withColumn("_rows_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .withColumn("_starts", F.col("_start") + F.coalesce(F.sum(F.col("_inside") + F.col("_start")).over(before), F.lit(0)))
    )


def _summed(placed: DataFrame, group: list[str]) -> DataFrame:
    """Each group of placed items as one item of the level above."""
    return placed.groupBy(*group).agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_rows").alias("_rows"),
        F.sum(F.col("_inside") + F.col("_start")).alias("_inside"),
    )


def _placed_above(items: DataFrame, groups: DataFrame, group: list[str]) -> DataFrame:
    """Placed items, moved on by the place of their group in the level above."""
    i, g = items.alias("i"), groups.select(*group, "_prev", "_rows_before", "_starts").alias("g")
    moved = {
        "_prev": F.coalesce("i._prev", "g._prev"),
        "_rows_before": F.col("i._rows_before") + F.col("g._rows_before"),
        "_starts": F.col("i._starts") + F.col("g._starts"),
    }
    joined = i.join(g, null_safe_condition(i, g, group))
    return joined.select(*[moved.get(c, F.col(f"i.{c}")).alias(c) for c in items.columns])


def _numbered(rows: DataFrame, start: str, copies: str) -> DataFrame:
    """Turn a row carrying ``copies`` into that many rows numbered ``rn = start, start+1, ...``.

    Rows are cut into chunks of at most ``_EXPAND_CHUNK`` numbers, which are dealt
    out evenly before they are expanded, so that a group of copies holding a big
    share of the data is numbered by many tasks.
    """
    last = F.col(start) + F.col(copies) - 1
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = rows.withColumn("_low", F.explode(F.sequence(F.col(start), last, F.lit(_EXPAND_CHUNK).cast("bigint"))))
    dealt = chunks.repartition(tasks)
    high = F.least(last, F.col("_low") + _EXPAND_CHUNK - 1)
    return dealt.withColumn("rn", F.explode(F.sequence("_low", high))).drop("_low", start, copies)


def burst_ids(events: DataFrame, key: list[str] = EVENT_KEY, time: str = TIME,
              gap_micros: int = DEFAULT_GAP_MICROS) -> DataFrame:
    """Every event with its previous time, gap, burst flag, burst number and position.

    Within a key, rows ordered by time with NULL times last:

    * ``prev_time``: the previous row's time, NULL for the first;
    * ``gap_us``: the gap to it in microseconds, NULL when either is NULL;
    * ``new_burst``: 1 when there is no previous time or the gap exceeds the limit;
    * ``burst``: running sum of ``new_burst``, equal times (NULLs too) counted together;
    * ``rn``: the row's 1-based position; identical rows take their positions in any order.

    """
    usual, large = _by_size(events, key)
    ordered = Window.partitionBy(*key).orderBy(F.asc_nulls_last(time))
    gap = F.col("gap_us")
    placed = (
        usual.select(time, *key, F.lag(time).over(ordered).alias("prev_time"), F.row_number().over(ordered).alias("rn"))
        .withColumn("gap_us", time_gap_micros(time, "prev_time"))
        .withColumn("new_burst", F.when(F.col("prev_time").isNull() | (gap > gap_micros), 1).otherwise(0))
        .withColumn("burst", F.sum("new_burst").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
        .select(time, *key, "prev_time", "gap_us", "new_burst", "burst", "rn")
    )
    return placed if large is None else placed.unionByName(_large_burst_ids(large, key, time, gap_micros))


def _large_burst_ids(events: DataFrame, key: list[str], time: str, gap_micros: int) -> DataFrame:
    """``burst_ids`` for keys of any size.

    Rows are placed within their second, seconds within their day and days
    within the key, so no task holds more of a key than a day's seconds or its
    days.  NULL times form the last second and day of a key.
    """
    seconds, days = [*key, "_day", "_b"], [*key, "_day"]
    rows = _bucketed(_counted(events, key, time), key, time, gap_micros).select(
        *key, "_b", floor_to_multiple(F.col("_b"), _DAY_BUCKETS * gap_micros).alias("_day"), "_us",
        F.col("_us").alias("_first"), F.col("_us").alias("_last"), F.col("_copies").alias("_rows"), F.lit(0).alias("_inside"),
    )
    rows = _placed(rows, seconds, "_us", gap_micros)
    in_day = _placed(_summed(rows, seconds), days, "_b", gap_micros)
    in_key = _placed(_summed(in_day, days), key, "_day", gap_micros)
    r = _placed_above(rows, _placed_above(in_day, in_key, days), seconds)

    us, prev, copies = F.col("_us"), F.col("_prev"), F.col("_rows")
    # Every NULL-time copy after the first starts a burst of its own, and all
    # of them tie, so each carries the burst count through the last of them.
    burst = 1 + F.col("_starts") + F.when(us.isNull(), copies - 1).otherwise(0)
    # Each distinct (key, time) yields its first row, then one segment for the
    # remaining copies: a timed copy follows its own time (gap 0, no new
    # burst); a NULL-time copy has no previous time and starts a burst.
    first = F.struct(
        F.lit(1).cast("bigint").alias("n"),
        (F.col("_rows_before") + 1).cast("bigint").alias("rn"),
        prev.alias("prev"),
        F.when(prev.isNull(), 1).otherwise(F.col("_new")).cast("int").alias("new_burst"),
    )
    others = F.struct(
        (copies - 1).cast("bigint").alias("n"),
        (F.col("_rows_before") + 2).cast("bigint").alias("rn"),
        us.alias("prev"),
        us.isNull().cast("int").alias("new_burst"),
    )
    segments = r.withColumn("_new", F.coalesce((us - prev > gap_micros).cast("int"), F.lit(0))).select(
        F.timestamp_micros(us).alias(time), *key, "_us", burst.cast("bigint").alias("burst"),
        F.explode(F.when(copies > 1, F.array(first, others)).otherwise(F.array(first))).alias("_s"),
    )
    flat = segments.select(
        time, *key,
        F.timestamp_micros("_s.prev").alias("prev_time"),
        (us - F.col("_s.prev")).alias("gap_us"),
        F.col("_s.new_burst").alias("new_burst"),
        "burst",
        F.col("_s.rn").alias("_from"),
        F.col("_s.n").alias("_n"),
    )
    return _numbered(flat, "_from", "_n").withColumn("rn", F.col("rn").cast("int"))
