"""What shoppers do: funnels, returning customers, left carts, products seen together, and prices they saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import floor_to_month
from shopstream.operators.aggregates import PURCHASE, with_day
from shopstream.schemas import EVENT_COLUMNS
from shopstream.session import stored

#: Pairs of products, in both orders, that one task counts users for, about.
_TASK_PAIRS = 4_000_000


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per month, distinct sessions with a view, with a cart and with a purchase event.

    Each count stands alone; rows without a session count nowhere.
    """
    sessions = lambda kind: F.count_distinct(F.when(F.col("event_type") == kind, F.col("user_session")))
    return events.groupBy(floor_to_month("event_time").alias("month")).agg(
        sessions("view").alias("viewed"), sessions("cart").alias("carted"), sessions(PURCHASE).alias("purchased")
    )


def share_of_users(history: DataFrame, users: DataFrame) -> DataFrame:
    """Per nearest day, all events and those of ``users`` (a few rows with ``user_id``)."""
    chosen = F.broadcast(users.select("user_id", F.lit(True).alias("heavy")))
    return (
        with_day(history.select("event_time", "user_id").join(chosen, "user_id", "left"))
        .groupBy("day")
        .agg(F.count("*").alias("events"), F.count("heavy").alias("heavy_events"))
        .withColumn("share", F.col("heavy_events") / F.col("events"))
    )


def retention(events: DataFrame) -> DataFrame:
    """How many customers of each first month of purchase buy in each later month."""
    bought = (
        events.where((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", floor_to_month("event_time").alias("month"))
        .distinct()
    )
    cohorts = bought.groupBy("user_id").agg(F.min("month").alias("cohort"))
    buyers = bought.join(cohorts, "user_id").groupBy("cohort", "month").agg(F.count("*").alias("buyers"))
    own = F.max(F.when(F.col("month") == F.col("cohort"), F.col("buyers"))).over(Window.partitionBy("cohort"))
    return buyers.withColumn("cohort_size", own).withColumn("share", F.col("buyers") / F.col("cohort_size"))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products put into a session's cart after which the session neither bought nor removed them."""
    kind, time = F.col("event_type"), F.col("event_time")
    carted = F.when(kind == "cart", time)
    return (
        events.where(kind.isin("cart", "remove_from_cart", PURCHASE) & time.isNotNull())
        .where("user_session is not null and product_id is not null")
        .groupBy("user_session", "product_id")
        .agg(
            F.min(F.when(kind == "cart", F.col("user_id"))).alias("user_id"),
            F.max(carted).alias("carted_at"),
            F.max(F.when(kind != "cart", time)).alias("settled_at"),
        )
        .where("carted_at is not null and (settled_at is null or carted_at > settled_at)")
        .drop("settled_at")
    )


def _session_pieces(events: DataFrame, block: int) -> DataFrame:
    """Each session's viewed products against each other: ``user_id`` and the lists ``some`` and ``others``.

    Both lists have at most ``block`` products in ascending order.  Every two
    products of a session meet in one row, the smaller one in ``some``.
    """
    sessions = (
        events.where("event_type = 'view' and product_id is not null and user_id is not null and user_session is not null")
        .groupBy("user_id", "user_session")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .where(F.size("products") > 1)
    )
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(block))
    cut = sessions.select("user_id", F.transform(starts, lambda start: F.slice("products", start, block)).alias("lists"))
    each = cut.select("user_id", "lists", F.posexplode("lists").alias("n", "some"))
    return each.select("user_id", "some", F.explode(F.slice("lists", F.col("n") + 1, F.size("lists"))).alias("others"))


def also_viewed(events: DataFrame, k: int = 5, block: int = 1000) -> DataFrame:
    """The ``k`` products that most users viewed in one session with each product.

    Repeated views are removed before products are paired, so a pair arises once
    for each session that holds both, and each user counts once for a pair.
    Sessions of more than ``block`` products, as crawlers leave them, are paired
    in parts of that many, so that many tasks share one session.  Pairs are
    counted first and dealt to as many tasks as they need, so a task's memory
    does not grow with the events.
    """
    pieces = stored(_session_pieces(events, block))
    pairs = pieces.agg(F.sum(F.size("some").cast("bigint") * F.size("others"))).first()[0] or 0
    tasks = max(pairs // _TASK_PAIRS + 1, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    users = (
        pieces.repartition(tasks)
        .select("user_id", "others", F.explode("some").alias("product_id"))
        .select("user_id", "product_id", F.explode("others").alias("related_id"))
        .where("product_id < related_id")
        .repartition(tasks, "product_id", "related_id")
        .distinct()
        .groupBy("product_id", "related_id")
        .agg(F.count("*").alias("users"))
    )
    swapped = F.struct(F.col("related_id").alias("product_id"), F.col("product_id").alias("related_id"))
    both_ways = F.inline(F.array(F.struct("product_id", "related_id"), swapped))
    order = Window.partitionBy("product_id").orderBy(F.desc("users"), "related_id")
    return (
        users.select("users", both_ways.alias("product_id", "related_id"))
        .repartition(tasks, "product_id")
        .select("product_id", "related_id", "users", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= k)
    )


def fill_prices(events: DataFrame) -> DataFrame:
    """Events with ``filled_price`` and ``source_time``: a missing price is the product's last known one.

    Known are prices above 0; the lowest counts if several have the same time.
    Before a product's first known price, that first one is taken.  Times are
    searched within a day first and then among whole days, so a popular
    product's events are spread over all days it was seen on.
    """
    known = (
        events.where("price > 0 and product_id is not null and event_time is not null")
        .groupBy("product_id", "event_time")
        .agg(F.min("price").alias("known_price"))
        .select("product_id", "event_time", F.struct("event_time", "known_price").alias("source"))
    )
    gaps = events.where("price is null and product_id is not null and event_time is not null").select("product_id", "event_time").distinct()
    day = F.to_date("event_time").alias("date")
    times = known.select("product_id", "event_time", "source", day).unionByName(
        gaps.select("product_id", "event_time", F.lit(None).cast(known.schema["source"].dataType).alias("source"), day)
    )
    in_day = Window.partitionBy("product_id", "date").orderBy("event_time")
    before = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = in_day.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    by_day = Window.partitionBy("product_id").orderBy("date")
    earlier, later = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)
    days = (
        times.groupBy("product_id", "date")
        .agg(F.min("source").alias("first"), F.max("source").alias("last"))
        .select(
            "product_id", "date",
            F.last("last", ignorenulls=True).over(earlier).alias("day_before"),
            F.first("first", ignorenulls=True).over(later).alias("day_after"),
        )
    )
    found = (
        times.select(
            "product_id", "date", "event_time", F.col("source").isNull().alias("gap"),
            F.last("source", ignorenulls=True).over(before).alias("before"),
            F.first("source", ignorenulls=True).over(after).alias("after"),
        )
        .where("gap")
        .join(days, ["product_id", "date"])
        .select("product_id", "event_time", F.coalesce("before", "day_before", "after", "day_after").alias("source"))
    )
    # Events with a price, nearly all, need no search and are not moved for it.
    priced = events.where("price is not null").select(
        *EVENT_COLUMNS, F.col("price").alias("filled_price"), F.lit(None).cast("timestamp").alias("source_time")
    )
    missing = events.where("price is null").join(found, ["product_id", "event_time"], "left")
    return priced.unionByName(
        missing.select(*EVENT_COLUMNS, F.col("source.known_price").alias("filled_price"), F.col("source.event_time").alias("source_time"))
    )
