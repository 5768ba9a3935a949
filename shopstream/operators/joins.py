"""Join helpers: broadcast a side only after checking that it is small."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast.  Larger sides
# are joined by shuffling both sides on the key, with adaptive execution
# splitting skewed key partitions.  Override per session with the setting
# ``shopstream.broadcastMaxRows``.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def broadcast_max_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("shopstream.broadcastMaxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large; then no hint is given and Spark shuffles.
    """
    limit = broadcast_max_rows(df) if max_rows is None else max_rows
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def null_safe_condition(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality on all ``columns`` where NULL matches NULL, as grouping does."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])
