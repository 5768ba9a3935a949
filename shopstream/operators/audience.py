"""Distinct buyers over any range of days, from one small summary for each day.

A summary is a mergeable sketch of the day's buyers, so a customer who buys on
several days counts once, and no event is read again for another range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.aggregates import purchases, with_day

#: Size of a sketch as a power of two; this one errs by about 0.3%.
SKETCH_SIZE = 17


def daily_buyers(events: DataFrame) -> DataFrame:
    """``day`` and a sketch of its ``buyers``; a missing user is one of them."""
    buyer = F.coalesce(F.col("user_id").cast("string"), F.lit("unknown"))
    known = with_day(purchases(events).where("event_time is not null"))
    return known.groupBy("day").agg(F.hll_sketch_agg(buyer, SKETCH_SIZE).alias("buyers"))


def buyers_of_last_days(daily: DataFrame, days: int) -> DataFrame:
    """For each day of ``daily``, its buyers together with those of the ``days - 1`` days before."""
    last = daily.select(F.col("day").alias("last_day"))
    counted_on = F.explode(F.sequence("day", F.col("day") + F.expr(f"INTERVAL {days - 1} DAYS"), F.expr("INTERVAL 1 DAY")))
    return (
        daily.select("buyers", counted_on.alias("last_day"))
        .join(last, "last_day")
        .groupBy(F.col("last_day").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
    )
