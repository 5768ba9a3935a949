"""Landing files that arrive in parts, again under their old name, or one after another."""

import os
import random

import pytest
from pyspark.sql import functions as F

from fixtures import ITEMS, JAN, NOV, OCT, event, history, items, landing
from shopstream.functions.columns import packed_uuid, unpacked_uuid
from shopstream.plans import history as builds
from shopstream.plans import landing as loads
from shopstream.plans import warehouse
from shopstream.sources.landing import parse_price
from shopstream.sources.store import TableStore

OCTOBER = ("customer", "data_2022_oct.csv")


def bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


class Shop:
    """A data folder whose landing lines can be replaced by another delivery."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        history(spark, [event("2022-10-02 10:00:00", kind="view", user=5)]).write.parquet(f"{folder}/event_log.parquet")
        items(spark, [(1, 10, "a.b", "x")]).write.parquet(f"{folder}/item_catalog.parquet")

    def deliver(self, files):
        landing(self.spark, files).coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/landing_lines.parquet")


def test_corrected_and_rejected_files_equal_a_full_rebuild(spark, scratch, monkeypatch):
    shop = Shop(spark, scratch)
    files = {OCTOBER: OCT, ("customer", "data_2022_nov.csv"): NOV, ("item", "item.csv"): ITEMS}
    deliveries = [
        files,
        files | {OCTOBER: OCT.replace("2.50", "3.75"), ("item", "item.csv"): ITEMS.replace("zenith", "nadir")},
        files | {OCTOBER: OCT + "\nno time,view,1,2.50,100,"},  # now rejected
        files | {("customer", "data_2023_jan.csv"): JAN},
    ]
    for delivery in deliveries:
        shop.deliver(delivery)
        assert bag(builds.upsert_warehouse(spark, scratch)) == bag(builds.build_warehouse(spark, scratch))

    def parse_again(*args, **kwargs):
        raise AssertionError("applied files are parsed again")

    monkeypatch.setattr(builds, "stage_landing", parse_again)
    assert builds.upsert_warehouse(spark, scratch).count() > 0


def test_a_load_leaves_the_tables_of_earlier_loads(spark, scratch):
    shop = Shop(spark, scratch)
    shop.deliver({OCTOBER: OCT, ("customer", "bad.csv"): OCT + "\nx"})
    loads.load_customer_files(spark, scratch)
    rejected = loads.table_store(spark, scratch).read(loads.REJECTED_EVENTS_TABLE).collect()
    assert [(r.file_name, r.first_bad_line) for r in rejected] == [("bad.csv", 10)]
    shop.deliver({("customer", "data_2022_nov.csv"): NOV})
    assert {r.table_name for r in loads.load_customer_files(spark, scratch).collect()} == {"data_2022_nov"}
    shop.deliver({OCTOBER: "\n".join(OCT.split("\n")[:3])})
    loads.load_customer_files(spark, scratch)
    counts = dict(map(tuple, loads.loaded_customer_tables(spark, scratch).groupBy("table_name").count().collect()))
    assert counts == {"data_2022_oct": 2, "data_2022_nov": 3}


def test_landed_tables_are_appended_once_and_by_position(spark, scratch):
    shop = Shop(spark, scratch)
    renamed = NOV.replace("event_type", "what_happened", 1)
    swapped = JAN.replace("product_id,price", "price,product_id", 1).replace("1,2.50,", "2.50,1,").replace("1,,", ",1,").replace("3,7.00,", "7.00,3,")
    shop.deliver({
        OCTOBER: OCT,  # in the history already
        ("customer", "data_2022_nov.csv"): renamed,
        ("customer", "data_2023_jan.csv"): swapped,
        ("customer", "data_2023_feb.csv"): NOV + "\nx",
        ("customer", "other.csv"): NOV,
    })
    first = bag(loads.append_landed_tables(spark, scratch))
    assert len(first) == 1 + 3 and sum("'cart'" in r for r in first) == 1
    unfit = loads.table_store(spark, scratch).read(loads.UNFIT_TABLES).collect()
    assert [r.table_name for r in unfit] == ["data_2023_jan"]
    assert bag(loads.append_landed_tables(spark, scratch)) == first
    shop.deliver({("customer", "data_2022_nov.csv"): OCT, ("customer", "data_2023_feb.csv"): JAN})
    assert len(bag(loads.append_landed_tables(spark, scratch))) == len(first) + 3


def test_nothing_is_appended_without_a_template(spark, scratch):
    history(spark, [event("2022-10-02 10:00:00", src="data_2021_dec")]).write.parquet(f"{scratch}/event_log.parquet")
    landing(spark, {OCTOBER: OCT}).write.parquet(f"{scratch}/landing_lines.parquet")
    assert loads.append_landed_tables(spark, scratch).collect() == []


def test_the_stored_merged_table_holds_appended_rows(spark, scratch):
    shop = Shop(spark, scratch)
    store = loads.table_store(spark, scratch)
    stored = lambda: bag(spark.read.parquet(store.current_version("customers")).select(*loads.EVENT_COLUMNS))
    shop.deliver({("customer", "data_2022_nov.csv"): NOV})
    merged = bag(warehouse.merge_monthly_tables(spark, scratch))
    version = store.current_version("customers")
    appended = bag(loads.append_landed_tables(spark, scratch))
    assert stored() == appended and len(appended) == len(merged) + 3
    assert store.current_version("customers") == version  # added to, not copied
    # A later step has put something else in its place: the merge comes back.
    warehouse.enrich_events(spark, scratch)
    assert bag(loads.append_landed_tables(spark, scratch)) == appended == stored()


def test_a_file_without_data_lines_empties_its_table(spark, scratch):
    shop = Shop(spark, scratch)
    shop.deliver({OCTOBER: OCT, ("customer", "data_2022_nov.csv"): NOV})
    loads.load_customer_files(spark, scratch)
    shop.deliver({OCTOBER: OCT.split("\n")[0]})
    assert loads.load_customer_files(spark, scratch).count() == 0
    assert {r.table_name for r in loads.loaded_customer_tables(spark, scratch).collect()} == {"data_2022_nov"}


def test_prices_are_rounded_once(spark):
    texts = ["0.00499999999999999999", "0.00500000000000000000", "-1.005", "1.00499999999999999999999999999999999999999", "99999999.994999", "99999999.995", "7"]
    rows = spark.createDataFrame([(t,) for t in texts], "price string").select(parse_price(F.col("price")).cast("string").alias("price"))
    assert [r.price for r in rows.collect()] == ["0.00", "0.01", "-1.01", "1.00", "99999999.99", None, "7.00"]


def test_only_months_that_change_are_written(spark, scratch):
    shop = Shop(spark, scratch)
    shop.deliver({OCTOBER: OCT, ("customer", "data_2022_nov.csv"): NOV})
    builds.upsert_warehouse(spark, scratch)
    folder = builds.table_store(spark, scratch).table_dir(builds.UPSERT_WAREHOUSE)
    files = lambda: {m: sorted(os.listdir(f"{folder}/{m}")) for m in os.listdir(folder) if m.startswith("month=")}
    before = files()
    shop.deliver({OCTOBER: OCT, ("customer", "data_2022_nov.csv"): NOV, ("customer", "data_2023_jan.csv"): JAN})
    assert bag(builds.upsert_warehouse(spark, scratch)) == bag(builds.build_warehouse(spark, scratch))
    after = files()
    assert [m for m in after if after[m] != before.get(m)] == ["month=2023-01"]


def test_an_update_moves_no_stored_rows_between_tasks(spark, scratch, monkeypatch):
    shop = Shop(spark, scratch)
    shop.deliver({OCTOBER: OCT})
    builds.upsert_warehouse(spark, scratch)
    plans, write = [], TableStore.replace_partitions

    def watched(store, name, df, column):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(store, name, df, column)

    monkeypatch.setattr(TableStore, "replace_partitions", watched)
    shop.deliver({OCTOBER: OCT, ("customer", "data_2022_nov.csv"): NOV, ("item", "item.csv"): ITEMS})
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        builds.upsert_warehouse(spark, scratch)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert len(plans) == 1 and "Exchange hashpartitioning" not in plans[0]


def test_events_shared_by_tables_survive_deliveries_and_stops(spark, scratch, monkeypatch):
    """Made-up events with few different keys and times, so that most occur in several tables, often at the same time."""
    rng = random.Random(5)
    tables = ["data_2022_oct", "data_2022_nov", "data_2023_jan"]
    times = ["2022-10-05 10:00:00", "2022-11-05 10:00:00", "2023-01-05 10:00:00"]
    loaded = [event(rng.choice([*times, None]), product=rng.randint(1, 9), user=rng.randint(1, 4), src=rng.choice(tables)) for _ in range(60)]
    history(spark, loaded).write.parquet(f"{scratch}/event_log.parquet")
    items(spark, [(1, 10, "a.b", "x"), (1, 10, "a.b", "x"), (2, 20, None, "y")]).write.parquet(f"{scratch}/item_catalog.parquet")

    def csv():
        lines = [f"{rng.choice(times)} UTC,view,{rng.randint(1, 9)},1.00,{rng.randint(1, 4)},s" for _ in range(12)]
        return "\n".join([OCT.split("\n")[0], *lines])

    def deliver(files):
        landing(spark, files).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/landing_lines.parquet")

    def stop(*args, **kwargs):
        raise InterruptedError

    files = {("item", "item.csv"): ITEMS}
    for table in ["data_2023_jan", "data_2022_oct", "data_2023_jan"]:
        files[("customer", f"{table}.csv")] = csv()
        deliver(files)
        if table == "data_2022_oct":  # the job stops before it notes the files as applied
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(TableStore, "write_group", stop)
                builds.upsert_warehouse(spark, scratch)
        assert bag(builds.upsert_warehouse(spark, scratch)) == bag(builds.build_warehouse(spark, scratch))


def test_packed_session_ids_come_back(spark):
    plain = "0a1b2c3d-0000-4000-8000-00000000000f"
    texts = [plain, plain.upper(), plain + "\n", plain.replace("-", ""), "", "s", "\x01" + "a" * 16, "é", None]
    rows = spark.createDataFrame([(t,) for t in texts], "id string").select("id", packed_uuid("id").alias("packed"))
    assert [r.back for r in rows.select(unpacked_uuid("packed").alias("back")).collect()] == texts
    assert len(rows.first().packed) == 17
