"""Events in their order: customers' visits, paths to a purchase, and price periods.

One automated user, session or product may hold a large share of all events.  So
order is looked at within a day first, which leaves a few rows of each day, and
then among those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.aggregates import PURCHASE

#: Kinds of steps on the way to a purchase, in the order in which events at the same time count.
STEPS = ["view", "cart", "remove_from_cart"]


def visits(events: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """One row per visit: a user's events with no pause of more than ``pause`` between them.

    Events without a user or time belong to no visit.  Parts of visits that
    reach over midnight are joined afterwards.
    """
    kind = F.col("event_type") == PURCHASE
    parts = (
        events.where("user_id is not null and event_time is not null")
        .groupBy("user_id", F.to_date("event_time").alias("date"), F.session_window("event_time", pause))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("events"),
            F.count(F.when(kind, 1)).alias("purchases"),
            F.sum(F.when(kind, F.col("price"))).alias("sales"),
        )
    )
    by_user = Window.partitionBy("user_id").orderBy("started_at")
    latest = F.lag("ended_at").over(by_user) + F.expr(f"INTERVAL {pause}")
    numbered = parts.withColumn("new", F.coalesce(F.col("started_at") > latest, F.lit(True)).cast("int"))
    return (
        numbered.withColumn("visit", F.sum("new").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(20,2)").alias("sales"),
        )
        .drop("visit")
    )


def changes(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """The rows at which ``value`` differs from the row before in ``group``, the first one included.

    ``order`` begins with a time.
    """
    day = F.to_date(order[0])
    for parts in ([F.col(group), day], [F.col(group)]):
        before = F.lag(value).over(Window.partitionBy(*parts).orderBy(*order))
        rows = rows.withColumn("before", before).where(f"before is null or before != {value}").drop("before")
    return rows


def purchase_paths(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common orders of steps up to a session's first purchase.

    Successive equal steps are one; ties rank by path.
    """
    known = events.where(F.col("event_type").isin(*STEPS, PURCHASE) & F.col("event_time").isNotNull() & F.col("user_session").isNotNull())
    bought = known.where(F.col("event_type") == PURCHASE).groupBy("user_session").agg(F.min("event_time").alias("bought_at"))
    step = F.array_position(F.lit(STEPS), F.col("event_type")).cast("int")
    earlier = known.where(F.col("event_type") != PURCHASE).select("user_session", "event_time", step.alias("step")).distinct()
    earlier = earlier.join(bought, "user_session").where("event_time <= bought_at")
    steps = F.transform(F.array_sort(F.collect_list(F.struct("event_time", "step"))), lambda x: F.element_at(F.lit(STEPS), x["step"]))
    before = changes(earlier, "user_session", ["event_time", "step"], "step").groupBy("user_session").agg(steps.alias("steps"))
    path = F.array_join(F.concat(F.coalesce("steps", F.array().cast("array<string>")), F.array(F.lit(PURCHASE))), ">")
    counts = bought.join(before, "user_session", "left").groupBy(path.alias("path")).agg(F.count("*").alias("sessions"))
    total = bought.agg(F.count("*").alias("total"))
    first = counts.orderBy(F.desc("sessions"), "path").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("sessions"), "path"))  # over k rows
    return first.join(F.broadcast(total)).select("path", "sessions", (F.col("sessions") / F.col("total")).alias("share"), rank.alias("rank"))


def price_periods(events: DataFrame) -> DataFrame:
    """How long each product had each price: ``valid_from`` and ``valid_to`` (exclusive, NULL for the last one).

    Prices of 0 and below are refunds; the lowest counts if several have the same time.
    """
    known = events.where("price > 0 and product_id is not null and event_time is not null")
    prices = known.groupBy("product_id", F.col("event_time").alias("valid_from")).agg(F.min("price").alias("price"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return changes(prices, "product_id", ["valid_from"], "price").select("product_id", "price", "valid_from", following.alias("valid_to"))
