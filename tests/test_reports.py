"""Report aggregates on the hand-made golden files."""

from decimal import Decimal

import pytest

from fixtures import golden_landing, history, items, ts
from shopstream.functions import columns as C
from shopstream.operators import aggregates as agg
from shopstream.operators.dedup import keep_first
from shopstream.operators.enrich import enrich, enrich_one_item
from shopstream.operators.merge import merge_tables
from shopstream.schemas import EVENT_COLUMNS
from shopstream.sources import landing as parse


@pytest.fixture()
def warehouse(spark):
    lines = golden_landing(spark)
    loaded = parse.load_customer_rows(lines).withColumnRenamed("table_name", "src_file")
    merged = merge_tables(loaded.select(*EVENT_COLUMNS, "src_file"))
    catalog = parse.load_item_rows(lines).select("product_id", "category_id", "category_code", "brand")
    return enrich(keep_first(merged), catalog), keep_first(merged), catalog


def test_enrich_fans_out_and_keeps_unmatched(warehouse):
    w, _, _ = warehouse
    rows = w.collect()
    assert len(rows) == 9
    assert sum(r.category_id is None for r in rows) == 3


def test_enrich_one_item_never_multiplies(warehouse):
    _, first, catalog = warehouse
    assert enrich_one_item(first, catalog).count() == first.count()


def test_event_mix(warehouse):
    w, _, _ = warehouse
    rows = agg.event_mix(w).collect()
    assert [(r.event_type, r["count"]) for r in rows] == [("purchase", 7), ("cart", 1), ("view", 1)]
    assert rows[0].label_text == "purchase\n77.8%"
    assert rows[1].label_text == "cart\n11.1%"
    assert abs(sum(r.percentage for r in rows) - 1) < 1e-12


def test_daily_customers(warehouse):
    w, _, _ = warehouse
    rows = [(r.day, r.customer_count, r.month_label) for r in agg.daily_customers(w).collect()]
    assert rows == [
        (ts("2022-10-31 00:00:00"), 1, "Oct"),
        (ts("2022-11-01 00:00:00"), 2, "Nov"),
        (ts("2023-01-15 00:00:00"), 1, "Jan"),
    ]


def test_monthly_sales(warehouse):
    w, _, _ = warehouse
    rows = {r.month: r.sales for r in agg.monthly_sales(w).collect()}
    assert rows == {
        ts("2022-10-01 00:00:00"): Decimal("22.50"),
        ts("2022-11-01 00:00:00"): Decimal("-1.50"),
        ts("2023-01-01 00:00:00"): None,
    }
    skipped = {r.month: r.sales for r in agg.monthly_sales(w, skip_nulls=True).collect()}
    assert skipped[ts("2023-01-01 00:00:00")] == Decimal("7.00")


def test_labels_round_half_up_exactly(spark):
    df = spark.createDataFrame(
        [("a", 1, 8, Decimal("-40000.00")), (None, 1, 2000, Decimal("1250000.00")), ("b", 2, 3, Decimal("-50000.00"))],
        "name string, part bigint, whole bigint, amount decimal(20,2)",
    )
    rows = df.select(
        C.percent_label("name", "part", "whole").alias("p"), C.millions_label("amount").alias("m")
    ).collect()
    assert [r.p for r in rows] == ["a\n12.5%", "NA\n0.1%", "b\n66.7%"]
    assert [r.m for r in rows] == ["0.0", "1.3", "-0.1"]


def test_time_functions(spark):
    df = spark.createDataFrame(
        [(ts("2022-10-31 11:59:59"), 2022, 10, 1, 517), (ts("2022-10-31 12:00:00"), 2022, 10, 1, 2400)],
        "t timestamp, y int, m int, d int, hhmm int",
    )
    rows = df.select(
        C.round_to_day("t").alias("day"), C.timestamp_from_hhmm("y", "m", "d", "hhmm").alias("made")
    ).collect()
    assert [r.day for r in rows] == [ts("2022-10-31 00:00:00"), ts("2022-11-01 00:00:00")]
    assert [r.made for r in rows] == [ts("2022-10-01 05:17:00"), ts("2022-10-02 00:00:00")]


def test_top_k_and_shares(spark):
    rows = [
        (ts("2022-10-01 10:00:00"), "purchase", p, Decimal(price), u, None, "data_2022_oct")
        for p, price, u in [(1, "5.00", 1), (1, "5.00", 2), (2, "9.00", 3), (3, "1.00", 3)]
    ]
    events = history(spark, rows)
    catalog = items(spark, [(1, 1, "a", "x"), (2, 2, "b", ""), (3, 3, "c", None)])
    w = enrich(keep_first(events.select(*EVENT_COLUMNS)), catalog)
    top = [(r.product_id, r.purchases, r["rank"]) for r in agg.top_products(w, 2).collect()]
    assert top == [(1, 2, 1), (2, 1, 2)]
    brands = [(r.brand, r.sales, r["rank"]) for r in agg.top_brands(w).collect()]
    assert brands == [("x", Decimal("10.00"), 1), ("", Decimal("9.00"), 2)]
