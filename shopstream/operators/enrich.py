"""Adding product details to events.

The catalog is joined on ``product_id`` with a left outer join: events whose
product is unknown, or NULL, keep one row with NULL item columns, and a product
listed several times multiplies its events, exactly as a relational LEFT JOIN
does.  ``one_item_per_product`` reduces the catalog first for callers that must
not fan out.

The catalog grows with the data, so it is broadcast only after a row-count
check; beyond that the join shuffles both sides on ``product_id`` and adaptive
execution splits the partitions of the few very popular products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.joins import broadcast_if_small
from shopstream.schemas import ITEM_COLUMNS


def enrich(events: DataFrame, items: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Events left-joined to catalog rows on ``product_id``: event columns, then item columns."""
    catalog = items.select("product_id", *ITEM_COLUMNS).where(F.col("product_id").isNotNull())
    joined = events.join(broadcast_if_small(catalog, max_broadcast_rows), "product_id", "left")
    return joined.select(*events.columns, *ITEM_COLUMNS)


def one_item_per_product(items: DataFrame) -> DataFrame:
    """One catalog row per product: the least of its rows, the same for every event.

    An aggregation combined map-side, so a product listed many times costs no
    more than one listed once.
    """
    least = F.min(F.struct(*[F.col(c) for c in ITEM_COLUMNS])).alias("_item")
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(least)
        .select("product_id", *[F.col(f"_item.{c}").alias(c) for c in ITEM_COLUMNS])
    )


def enrich_one_item(events: DataFrame, items: DataFrame) -> DataFrame:
    """Enrich with one catalog row per product, so no event is repeated."""
    return enrich(events, one_item_per_product(items))
