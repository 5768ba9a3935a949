"""Visits, purchase paths, price periods and rolling buyers against direct computations on made-up events."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fixtures import ITEMS, NOV, OCT, event, history, items, landing
from shopstream.operators import audience, journeys
from shopstream.plans.history import delivery_changes

SCHEMA = "event_time timestamp, event_type string, product_id int, price decimal(10,2), user_id bigint, user_session string"
START = dt.datetime(2022, 10, 1)


@pytest.fixture(scope="module")
def shop(spark):
    draw = random.Random(8)
    pauses = [0, 1, 600, 1799, 1800, 1801, 4000, 90_000]
    rows = []
    for user in [None, *range(12)]:
        at = draw.randrange(10**6)
        for _ in range(draw.choice([3, 60, 200])):
            at += draw.choice(pauses)
            rows.append((
                None if draw.random() < 0.02 else START + dt.timedelta(seconds=at),
                draw.choice(["view", "view", "cart", "remove_from_cart", "purchase", "PURCHASE", None]),
                draw.choice([1, 2, None]), draw.choice([None, Decimal("-2.00"), Decimal("3.50"), Decimal("4.00"), Decimal("4.00")]),
                user, draw.choice([None, f"s{user}-{at // 20_000}"]),
            ))
    rows += draw.choices(rows, k=50)
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_visits(shop):
    rows, df = shop
    expected = set()
    for user in range(12):
        mine = sorted((r for r in rows if r[4] == user and r[0]), key=lambda r: r[0])
        parts = []
        for r in mine:
            if not parts or r[0] - parts[-1][-1][0] > dt.timedelta(minutes=30):
                parts.append([])
            parts[-1].append(r)
        for p in parts:
            bought = [r for r in p if r[1] == "purchase"]
            expected.add((user, p[0][0], p[-1][0], len(p), len(bought), sum((r[3] or 0 for r in bought), Decimal(0))))
    found = [tuple(r) for r in journeys.visits(df).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_purchase_paths(shop):
    rows, df = shop
    order = [*journeys.STEPS, "purchase"]
    sessions = defaultdict(set)
    for at, kind, *_, session in rows:
        if at and session and kind in order:
            sessions[session].add((at, order.index(kind)))
    paths = Counter()
    for steps in sessions.values():
        kinds = [order[k] for _, k in sorted(steps)]
        if "purchase" in kinds:
            paths[">".join(k for k, _ in groupby(kinds[: kinds.index("purchase") + 1]))] += 1
    expected = sorted(paths.items(), key=lambda x: (-x[1], x[0]))[:20]
    found = sorted(journeys.purchase_paths(df).collect(), key=lambda r: r["rank"])
    assert [(r.path, r.sessions, r["rank"]) for r in found] == [(p, n, i) for i, (p, n) in enumerate(expected, 1)]
    assert [r.share for r in found] == [n / sum(paths.values()) for _, n in expected]


def test_price_periods(shop):
    rows, df = shop
    expected = set()
    for product in (1, 2):
        prices = {}
        for at, _, p, price, *_ in rows:
            if p == product and at and price and price > 0:
                prices[at] = min(price, prices.get(at, price))
        periods = [(next(g)) for _, g in groupby(sorted(prices.items()), key=lambda x: x[1])]
        ends = [at for at, _ in periods[1:]] + [None]
        expected |= {(product, price, at, end) for (at, price), end in zip(periods, ends)}
    found = [tuple(r) for r in journeys.price_periods(df).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_rolling_buyers(spark):
    draw = random.Random(2)
    bought = [(draw.choice([0, 1, 2, 30, 31, 45]), None if draw.random() < 0.01 else draw.randrange(3000)) for _ in range(9000)]
    rows = [(START + dt.timedelta(days=d, hours=draw.randrange(-12, 12)), "purchase", 1, None, u, None) for d, u in bought]
    rows += [(START, "view", 1, None, 10**6, None), (None, "purchase", 1, None, 10**6, None)]
    found = audience.buyers_of_last_days(audience.daily_buyers(spark.createDataFrame(rows, SCHEMA)), 30).collect()
    assert len(found) == 6
    for r in found:
        exact = len({u for d, u in bought if 0 <= (r.day - START).days - d < 30})
        assert abs(r.buyers - exact) <= 0.02 * exact + 1


def test_delivery_changes(spark, scratch):
    same = "\n".join([NOV.split("\n")[0], *reversed(NOV.split("\n")[1:])])
    files = {("customer", "data_2022_oct.csv"): OCT, ("customer", "data_2022_nov.csv"): same, ("customer", "data_2022_dec.csv"): OCT,
             ("customer", "data_2023_jan.csv"): OCT.split("\n")[0], ("item", "item.csv"): ITEMS, ("customer", "data_2023_feb.csv"): "event_time\nx"}
    first = dict(price="2.50", user=100, session="aaaaaaaa-0000-4000-8000-000000000001")
    rows = [event("2022-10-01 10:00:00", **first), event("2022-10-09 10:00:00", **first)]
    rows += [event("2022-10-09 10:00:00", src=f"data_2023_{m}", **first) for m in ("jan", "feb", "mar")]
    history(spark, rows).write.parquet(f"{scratch}/event_log.parquet")
    landing(spark, files).write.parquet(f"{scratch}/landing_lines.parquet")
    items(spark, [(1, 10, "a.b", "x")]).write.parquet(f"{scratch}/item_catalog.parquet")
    found = delivery_changes(spark, scratch)
    per_table = {r.table_name: (r.old, r.new) for r in found.groupBy("table_name").agg(F.sum("old_rows").alias("old"), F.sum("new_rows").alias("new")).collect()}
    assert per_table == {"data_2022_oct": (2, 8), "data_2023_jan": (1, 0)}
    assert {(r.old_rows, r.new_rows) for r in found.where("event_time = '2022-10-01 10:00:00'").collect()} == {(1, 2)}
