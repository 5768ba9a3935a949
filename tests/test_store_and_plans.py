"""The versioned table store, and the shape of the physical plans."""

import os

from fixtures import event, history, items
from shopstream.operators.dedup import collapse_bursts, keep_first
from shopstream.operators.shoppers import fill_prices
from shopstream.plans import reports, shoppers, warehouse
from shopstream.session import prepare
from shopstream.sources.store import TableStore


def test_only_committed_versions_are_read(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(3))
    # A version folder without its commit marker, as a stopped job leaves it.
    os.makedirs(os.path.join(scratch, "t", "v-000000000007-deadbeef"))
    assert store.read("t").count() == 3
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5
    group = store.write_group("g", {"a": spark.range(2), "b": spark.range(4)})
    assert store.current_group("g") == group


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans_and_one_shuffle_for_keep_first(spark):
    df = history(spark, [event("2022-10-01 10:00:00"), event("2022-10-01 10:00:01")])
    first = plan_text(keep_first(df))
    assert first.count("Exchange") == 1
    for plan in (first, plan_text(collapse_bursts(df))):
        assert "Python" not in plan and "ArrowEval" not in plan


def test_report_plan_pushes_filters_and_prunes_columns(spark, data_root):
    df = reports.monthly_sales_report(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The purchase filter reaches the event scan, below the keep-first aggregate.
    assert "EqualTo(event_type,purchase)" in plan
    # Only the join key of the catalog is read for a sales report.
    assert "ReadSchema: struct<product_id:int>" in plan
    assert "Python" not in plan


def test_partitioned_writes_do_not_sort(spark, scratch):
    """A task that sorted all its rows by partition would need memory for them."""
    prepare(spark)
    spark.sql(f"create table by_table (product_id int, table_name string) using parquet partitioned by (table_name) location '{scratch}/t'")
    try:
        plan = spark.sql("explain insert into by_table select cast(id as int), cast(id % 3 as string) from range(9)").first()[0]
    finally:
        spark.sql("drop table by_table")
    assert "InsertIntoHadoopFsRelation" in plan and "Sort" not in plan


def event_shuffles(job, spark, scratch):
    """How often the job's plan moves whole events between tasks."""
    history(spark, [event("2022-10-01 10:00:00"), event("2022-10-01 10:00:09")]).write.parquet(f"{scratch}/event_log.parquet")
    items(spark, [(1, 10, "a.b", "x")]).write.parquet(f"{scratch}/item_catalog.parquet")
    return plan_text(job(spark, scratch)).count("Exchange hashpartitioning(event_type")


def test_burst_warehouse_moves_events_once(spark, scratch):
    assert event_shuffles(warehouse.burst_warehouse, spark, scratch) == 1


def test_event_mix_of_bursts_moves_events_once(spark, scratch):
    # The other one adds up the counts of each event type.
    assert event_shuffles(reports.event_mix_bursts, spark, scratch) == 2


def test_visits_move_events_once(spark, scratch):
    assert event_shuffles(shoppers.build_visits, spark, scratch) == 1


def test_only_events_without_a_price_are_joined_with_prices(spark):
    df = history(spark, [event("2022-10-01 10:00:00"), event("2022-10-01 10:00:09", price=None)])
    join = plan_text(fill_prices(df)).split("Union", 1)[1]
    priced = join[: join.index("Join")]
    assert "isnotnull(price" in priced and "Exchange" not in priced
