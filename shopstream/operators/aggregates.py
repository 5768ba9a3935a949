"""Aggregates behind the chart reports.

Every aggregate groups on a small set of values (event types, days, months,
brands), so Spark combines rows map-side and shuffles only partial results.
Where a share of a total is needed, the total comes from a window over the
already-aggregated rows, which are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import floor_to_month, month_label, millions_label, percent_label, round_to_day

PURCHASE = "purchase"


def purchases(df: DataFrame, kind: str = PURCHASE) -> DataFrame:
    """Rows whose ``event_type`` is exactly ``kind``; case and spaces count, NULL is dropped."""
    return df.where(F.col("event_type") == kind)


def strict_sum(col: str = "price") -> Column:
    """Exact decimal sum that is NULL as soon as one value is NULL (no skipping)."""
    return F.when(F.count(F.lit(1)) == F.count(col), F.sum(col))


def distinct_with_null(col: str) -> Column:
    """Exact number of distinct values, a NULL counting as one more value."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))


def count_by(df: DataFrame, col: str = "event_type") -> DataFrame:
    """Rows per value of ``col``; NULL is a group of its own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def share_of_total(counts: DataFrame, count_col: str = "count", name: str = "percentage") -> DataFrame:
    """Each count divided by the sum of all counts (a fraction from 0 to 1)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(name, F.col(count_col) / total)


def event_mix(df: DataFrame) -> DataFrame:
    """Share of each event type: count, fraction of all rows and a pie label, largest first.

    Ties in count are ordered by event type, NULL last.
    """
    counts = count_by(df, "event_type")
    total = F.sum("count").over(Window.partitionBy())
    return (
        counts.select(
            "event_type",
            "count",
            (F.col("count") / total).alias("percentage"),
            percent_label(F.col("event_type"), F.col("count"), total).alias("label_text"),
        )
        .orderBy(F.desc("count"), F.asc_nulls_last("event_type"))
    )


def with_month(df: DataFrame, time: str = "event_time") -> DataFrame:
    return df.withColumn("month", floor_to_month(time))


def with_day(df: DataFrame, time: str = "event_time") -> DataFrame:
    return df.withColumn("day", round_to_day(time))


def daily_customers(df: DataFrame) -> DataFrame:
    """Distinct purchasing users per nearest UTC day (NULL user counts once), with a month label."""
    return (
        with_day(purchases(df))
        .groupBy("day")
        .agg(distinct_with_null("user_id").alias("customer_count"))
        .select("day", "customer_count", month_label("day").alias("month_label"))
        .orderBy("day")
    )


def monthly_sales(df: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Exact purchase value per calendar month.

    By default one missing price blanks the month's total, as an R ``sum``
    would; ``skip_nulls`` adds up the known prices instead.
    """
    total = F.sum("price") if skip_nulls else strict_sum("price")
    return with_month(purchases(df)).groupBy("month").agg(total.alias("sales"))


def monthly_sales_report(df: DataFrame) -> DataFrame:
    """Bar-chart rows: month, sales, sales in millions as text, month name."""
    return (
        monthly_sales(df)
        .select(
            "month",
            "sales",
            millions_label("sales").alias("sales_label"),
            month_label("month").alias("month_label"),
        )
        .orderBy("month")
    )


def monthly_sales_skip_nulls(df: DataFrame) -> DataFrame:
    """Monthly totals over known prices, with counts of priced and unpriced purchases."""
    return (
        with_month(purchases(df))
        .groupBy("month")
        .agg(
            F.sum("price").alias("sales"),
            F.count("price").alias("priced_rows"),
            F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced_rows"),
        )
        .orderBy("month")
    )


def monthly_buyers(df: DataFrame) -> DataFrame:
    """Distinct purchasing users per calendar month, NULL counting once."""
    return (
        with_month(purchases(df)).groupBy("month")
        .agg(distinct_with_null("user_id").alias("buyers"))
        .orderBy("month")
    )


def spend_per_customer(df: DataFrame) -> DataFrame:
    """Monthly sales, distinct buyers and their ratio."""
    return (
        with_month(purchases(df))
        .groupBy("month")
        .agg(strict_sum("price").alias("sales"), distinct_with_null("user_id").alias("buyers"))
        .withColumn("spend_per_customer", F.col("sales").cast("double") / F.col("buyers"))
        .orderBy("month")
    )


def daily_sales(df: DataFrame) -> DataFrame:
    """Purchase value and count per nearest UTC day."""
    return (
        with_day(purchases(df))
        .groupBy("day")
        .agg(strict_sum("price").alias("sales"), F.count(F.lit(1)).alias("purchases"))
        .orderBy("day")
    )


def monthly_sales_by(df: DataFrame, col: str) -> DataFrame:
    """Purchase value and count per month and value of ``col`` (exact text, NULL a group)."""
    return (
        with_month(purchases(df))
        .groupBy("month", col)
        .agg(strict_sum("price").alias("sales"), F.count(F.lit(1)).alias("purchases"))
    )


def event_mix_by_month(df: DataFrame) -> DataFrame:
    """Count and in-month share of each event type per calendar month."""
    counts = with_month(df).groupBy("month", "event_type").agg(F.count(F.lit(1)).alias("count"))
    month_total = F.sum("count").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("count") / month_total)


def top_products(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased products (ties to the smaller id), ranked 1..k."""
    counts = (
        purchases(df).where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases"))
    )
    top = counts.orderBy(F.desc("purchases"), F.asc("product_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("purchases"), F.asc("product_id")))
    return top.select("product_id", "purchases", rank.cast("int").alias("rank"))


def top_brands(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` brands with the highest known purchase value, ranked 1..k.

    Brands whose prices are all unknown are left out; ties go to the brand
    that sorts first by code point.
    """
    sales = (
        purchases(df).where(F.col("brand").isNotNull())
        .groupBy("brand").agg(F.sum("price").alias("sales"))
        .where(F.col("sales").isNotNull())
    )
    top = sales.orderBy(F.desc("sales"), F.asc("brand")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("sales"), F.asc("brand")))
    return top.select("brand", "sales", rank.cast("int").alias("rank"))


def approx_distinct_with_null(col: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct values, plus one when a NULL occurs."""
    return F.approx_count_distinct(F.col(col), rsd) + F.max(F.col(col).isNull().cast("int"))


def approx_daily_customers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct purchasing users per nearest UTC day (1% standard error)."""
    return (
        with_day(purchases(df)).groupBy("day")
        .agg(approx_distinct_with_null("user_id", rsd).alias("customer_count"))
        .orderBy("day")
    )


def approx_monthly_buyers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct purchasing users per calendar month (1% standard error)."""
    return (
        with_month(purchases(df)).groupBy("month")
        .agg(approx_distinct_with_null("user_id", rsd).alias("buyers"))
        .orderBy("month")
    )
