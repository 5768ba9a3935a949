"""Chart-ready report jobs over the warehouse.

Each report reads the input tables, builds the warehouse lazily (keep-first
de-duplication, then the catalog join) and aggregates it; only the small
aggregated rows reach the caller.  Charts themselves are left to a plotting
tool: the rows carry the labels a chart would print.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import aggregates as agg
from shopstream.operators.dedup import keep_first, of_keys, some_keys
from shopstream.operators.enrich import enrich
from shopstream.plans.warehouse import burst_warehouse, merged, warehouse
from shopstream.schemas import REPORT_COLUMNS
from shopstream.sources.tables import item_catalog


def event_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie data: count, fraction and label of each event type, largest first."""
    return agg.event_mix(warehouse(spark, data_dir))


def event_mix_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event mix of the warehouse built with burst collapsing."""
    return agg.event_mix(burst_warehouse(spark, data_dir))


def daily_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line data: distinct purchasing customers per nearest UTC day, with month names."""
    return agg.daily_customers(warehouse(spark, data_dir))


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar data: purchase value per calendar month, labelled in millions."""
    return agg.monthly_sales_report(warehouse(spark, data_dir))


def monthly_sales_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly purchase value of the burst-collapsed warehouse, which keeps real repeat purchases."""
    report = agg.monthly_sales_report(burst_warehouse(spark, data_dir))
    return report.select("month", "sales", "sales_label")


def monthly_sales_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly purchase totals over known prices, with priced and unpriced counts."""
    return agg.monthly_sales_skip_nulls(warehouse(spark, data_dir))


def monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchasing customers per calendar month."""
    return agg.monthly_buyers(warehouse(spark, data_dir))


def spend_per_customer_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales divided by the month's distinct buyers."""
    return agg.spend_per_customer(warehouse(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase value and count per nearest UTC day."""
    return agg.daily_sales(warehouse(spark, data_dir))


def monthly_sales_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase value and count per month and brand."""
    return agg.monthly_sales_by(warehouse(spark, data_dir), "brand").orderBy("month", "brand")


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase value and count per month and category code."""
    return agg.monthly_sales_by(warehouse(spark, data_dir), "category_code").orderBy("month", "category_code")


def event_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-type counts and in-month shares per calendar month."""
    return agg.event_mix_by_month(warehouse(spark, data_dir)).orderBy("month", "event_type")


def top_products_by_purchases(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Best-seller list: the most purchased products, ranked."""
    return agg.top_products(warehouse(spark, data_dir), k)


def top_brands_by_sales(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The brands with the highest purchase value, ranked."""
    return agg.top_brands(warehouse(spark, data_dir), k)


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct purchasing customers per nearest UTC day."""
    return agg.approx_daily_customers(warehouse(spark, data_dir))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct purchasing customers per calendar month."""
    return agg.approx_monthly_buyers(warehouse(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """A handful of warehouse rows of the report columns, for a quick look.

    Which rows come back is not defined.  Only the events of a few keys are
    searched for repeats, so nothing but those is shuffled.
    """
    events = merged(spark, data_dir)
    first = keep_first(of_keys(events, some_keys(events, n)))
    return enrich(first, item_catalog(spark, data_dir)).select(*REPORT_COLUMNS).limit(n)
