"""Jobs without a fixed result, checked against exact values on the small and odd tables."""

import math
import os
from collections import Counter

import pytest

from shopstream.operators import aggregates as agg
from shopstream.operators.quality import approx_distinct_keys
from shopstream.plans import quality, reports, warehouse
from shopstream.schemas import EVENT_KEY, REPORT_COLUMNS, WAREHOUSE_COLUMNS
from shopstream.sources.tables import event_log


def within(estimate, exact):
    return abs(estimate - exact) <= math.ceil(0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    w = warehouse.warehouse(spark, data_dir)
    exact_days = {r.day: r.customer_count for r in agg.daily_customers(w).collect()}
    approx_days = {r.day: r.customer_count for r in reports.approx_daily_customers(spark, data_dir).collect()}
    assert set(exact_days) == set(approx_days)
    assert all(within(approx_days[d], n) and approx_days[d] >= 1 for d, n in exact_days.items())
    exact_months = {r.month: r.buyers for r in agg.monthly_buyers(w).collect()}
    approx_months = {r.month: r.buyers for r in reports.approx_monthly_buyers(spark, data_dir).collect()}
    assert set(exact_months) == set(approx_months)
    assert all(within(approx_months[m], n) for m, n in exact_months.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_key_estimates(spark, data_root, folder):
    history = event_log(spark, os.path.join(data_root, folder))
    rows = history.select("src_file", *EVENT_KEY).collect()
    exact = {}
    for r in rows:
        exact.setdefault(r.src_file, set()).add(tuple(r)[1:])
    total = set().union(*exact.values())
    for r in approx_distinct_keys(history).collect():
        want = len(total) if r.src_file is None else len(exact[r.src_file])
        assert within(r.est_keys, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_quartiles_are_values_near_their_rank(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    w = warehouse.warehouse(spark, data_dir).select("price").collect()
    values = sorted(float(r.price) for r in w if r.price is not None)
    k = len(values)
    row = {r.column_name: r for r in quality.approx_summarize(spark, data_dir).collect()}["price"]
    for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        ranks = [i + 1 for i, v in enumerate(values) if v == q]
        assert ranks and min(abs(rank - p * k) for rank in ranks) <= 0.01 * k + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_item_per_product_and_preview(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    first = warehouse.deduplicated(spark, data_dir)
    enriched = warehouse.enrich_one_item_per_product(spark, data_dir)
    assert enriched.count() == first.count()
    choices = enriched.select("product_id", "category_id", "category_code", "brand").distinct()
    assert choices.where("product_id IS NOT NULL").groupBy("product_id").count().where("count > 1").count() == 0
    w_rows = Counter(tuple(r) for r in warehouse.warehouse(spark, data_dir).select(*REPORT_COLUMNS).collect())
    preview = reports.preview_rows(spark, data_dir).collect()
    assert len(preview) == min(6, sum(w_rows.values()))
    assert not Counter(tuple(r) for r in preview) - w_rows
    assert WAREHOUSE_COLUMNS == enriched.columns
