"""Jobs on shoppers' behaviour, for the shop's marketing and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import audience, journeys, shoppers
from shopstream.operators.segments import purchase_habits, segment
from shopstream.plans.quality import heaviest_users
from shopstream.plans.warehouse import burst_collapsed, deduplicated, merged, table_store
from shopstream.session import prepare
from shopstream.sources.tables import event_log


def conversion_funnel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the sessions that viewed, carted and purchased, to see where shoppers drop out."""
    return shoppers.conversion_funnel(deduplicated(spark, data_dir))


def bot_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the share of events from the ten heaviest users, to watch automated traffic."""
    prepare(spark)
    return shoppers.share_of_users(event_log(spark, data_dir), heaviest_users(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers won in each month buy again in later months."""
    return shoppers.retention(deduplicated(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in carts without being bought or removed, for reminders."""
    return shoppers.abandoned_carts(merged(spark, data_dir))


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others that most shoppers viewed in the same session."""
    return shoppers.also_viewed(merged(spark, data_dir))


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with missing prices filled from the same product's last known price."""
    return shoppers.fill_prices(deduplicated(spark, data_dir))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying customers in four segments by recency, frequency and value of purchases, for targeted offers."""
    store = table_store(spark, data_dir)
    return segment(store.replace("purchase_habits", purchase_habits(deduplicated(spark, data_dir))))


def build_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's visits, cut at half-hour pauses, with or without a session, for reports on sales per visit."""
    return journeys.visits(burst_collapsed(spark, data_dir))


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most common orders of steps that lead sessions to their first purchase."""
    return journeys.purchase_paths(merged(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's price periods, to look up what it cost at any moment."""
    return journeys.price_periods(merged(spark, data_dir))


def rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, an estimate of the distinct buyers of the last 30 days, from stored daily summaries."""
    daily = table_store(spark, data_dir).replace("daily_buyers", audience.daily_buyers(deduplicated(spark, data_dir)))
    return audience.buyers_of_last_days(daily, days=30)
