"""Shopper reports on hand-made events, and price filling against a direct search."""

import datetime as dt
import random
import re
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

from fixtures import event, history
from shopstream.operators import shoppers
from shopstream.operators.segments import MEASURES, purchase_habits, segment
from shopstream.schemas import EVENT_COLUMNS

SCHEMA = "event_time timestamp, event_type string, product_id int, price decimal(10,2), user_id bigint, user_session string"


def events(spark, rows):
    at = lambda t: None if t is None else dt.datetime(2022, 10, 1) + dt.timedelta(hours=t)
    return spark.createDataFrame([(at(t), kind, p, price, user, session) for t, kind, p, price, user, session in rows], SCHEMA)


def test_funnel_retention_and_carts(spark):
    month = 24 * 31
    df = events(spark, [
        (1, "view", 1, None, 1, "a"), (2, "view", 2, None, 1, "a"), (3, "cart", 1, None, 1, "a"), (4, "purchase", 1, None, 1, "a"),
        (5, "cart", 2, None, 2, "b"), (6, "remove_from_cart", 2, None, 2, "b"), (7, "cart", 2, None, None, "b"), (8, "cart", 3, None, 2, "b"),
        (8, "purchase", 3, None, 2, "b"), (9, "purchase", 3, None, 3, None), (month + 1, "purchase", 1, None, 1, "c"), (None, "view", 1, None, 1, "d"),
    ])
    funnel = {r.month and r.month.month: (r.viewed, r.carted, r.purchased) for r in shoppers.conversion_funnel(df).collect()}
    assert funnel == {10: (1, 2, 2), 11: (0, 0, 1), None: (1, 0, 0)}
    kept = {(r.cohort.month, r.month.month): (r.buyers, r.cohort_size) for r in shoppers.retention(df).collect()}
    assert kept == {(10, 10): (3, 3), (10, 11): (1, 3)}
    carts = [(r.user_session, r.product_id, r.user_id, r.carted_at.hour) for r in shoppers.abandoned_carts(df).collect()]
    assert carts == [("b", 2, 2, 7)]


def test_products_seen_together_count_users(spark):
    views = [(u, s, p) for u in (1, 2, 3) for s in "xy" for p in (10, 20)] + [(1, "x", 30), (9, "z", 10), (9, "z2", 30)]
    df = events(spark, [(1, "view", p, None, u, f"{u}{s}") for u, s, p in views * 2])
    found = {(r.product_id, r.related_id): (r.users, r["rank"]) for r in shoppers.also_viewed(df).collect()}
    assert found == {(10, 20): (3, 1), (20, 10): (3, 1), (10, 30): (1, 2), (20, 30): (1, 2), (30, 10): (1, 1), (30, 20): (1, 2)}


def test_large_sessions_are_paired_in_parts(spark):
    rng = random.Random(8)
    views = {(u, f"{u}{rng.randrange(2)}", rng.randrange(12)) for u in range(6) for _ in range(14)}
    df = events(spark, [(1, "view", p, None, u, s) for u, s, p in views])
    users = Counter((p, r) for p, r, _ in {(p, r, u) for u, s, p in views for v, t, r in views if (u, s) == (v, t) and p != r})
    best = {p: sorted((-n, r) for (q, r), n in users.items() if q == p)[:5] for p in range(12)}
    expected = {(p, r, -n, i) for p, found in best.items() for i, (n, r) in enumerate(found, 1)}
    for block in (1, 3, 1000):
        assert {tuple(r) for r in shoppers.also_viewed(df, block=block).collect()} == expected


def test_pairs_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(shoppers, "_TASK_PAIRS", 100)
    df = events(spark, [(1, "view", p, None, 1, "s") for p in range(100)])
    plan = shoppers.also_viewed(df)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(product_id#\d+, related_id#\d+, 101\)", plan)


def test_share_of_heavy_users(spark):
    df = history(spark, [event("2022-10-01 10:00:00", user=1), event("2022-10-01 11:00:00", user=2), event("2022-10-01 12:00:00", user=1), event(None, user=None)])
    days = {r.day and r.day.day: (r.events, r.heavy_events, r.share) for r in shoppers.share_of_users(df, df.where("user_id = 1").select("user_id").distinct()).collect()}
    assert days == {1: (2, 1, 0.5), 2: (1, 1, 1.0), None: (1, 0, 0.0)}


def test_filled_prices_equal_a_direct_search(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice([None, *range(0, 200, 7)]), "view", rng.choice([1, 2, 3, None]), rng.choice([None, None, Decimal("-1.00"), Decimal("0.00"), Decimal(rng.randrange(100, 900)) / 100]), i, None)
        for i in range(300)
    ] + [(5, "view", 77, None, 999, None)]
    df = events(spark, rows)
    known = [(t, price, p) for t, _, p, price, _, _ in rows if price and price > 0 and None not in (t, p)]
    got = shoppers.fill_prices(df).collect()
    assert len(got) == len(rows) and got[0].__fields__ == [*EVENT_COLUMNS, "filled_price", "source_time"]
    found = {r.user_id: (r.filled_price, r.source_time) for r in got}
    for t, _, p, price, user, _ in rows:
        source = None
        if price is None and None not in (t, p):
            mine = [(s, c) for s, c, q in known if q == p]
            times = [s for s, _ in mine if s <= t]
            at = max(times) if times else min((s for s, _ in mine), default=None)
            source = min(((s, c) for s, c in mine if s == at), default=None)
        expected = (price, None) if source is None else (source[1], dt.datetime(2022, 10, 1) + dt.timedelta(hours=source[0]))
        assert found[user] == expected


def test_purchase_habits(spark):
    got = purchase_habits(events(spark, [
        (0, "purchase", 1, Decimal("5.00"), 1, "a"), (30, "purchase", 1, Decimal("-2.00"), 1, "a"), (30, "purchase", 1, None, 2, None),
        (100, "purchase", 2, Decimal("1.00"), 3, "b"), (200, "view", 2, None, 3, "b"), (None, "purchase", 2, None, 4, "b"), (1, "purchase", 2, None, None, "b"),
    ]))
    assert {tuple(r) for r in got.collect()} == {(1, 2, 2, Decimal("3.00")), (2, 2, 1, Decimal("0.00")), (3, 0, 1, Decimal("1.00"))}


def test_segments_hold_the_customers_nearest_to_their_centre(spark):
    rng = random.Random(3)
    kinds = [(rng.randrange(120), rng.randrange(1, 9), Decimal(rng.randrange(-500, 90_000)) / 100) for _ in range(150)]
    schema = "user_id bigint, recency_days int, frequency bigint, monetary decimal(20,2)"
    rows = [(i, *kinds[i % len(kinds)]) for i in range(400)]
    got = segment(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r)[:4] for r in got) == rows
    scales = [(statistics.fmean(map(float, c)), statistics.pstdev(map(float, c))) for c in zip(*[r[1:] for r in rows])]
    place = lambda r: [(float(r[m]) - mean) / spread for m, (mean, spread) in zip(MEASURES, scales)]
    members = defaultdict(list)
    for r in got:
        members[r.segment].append(r)
    assert sorted(members) == [1, 2, 3, 4]
    spent = [statistics.fmean(float(r.monetary) for r in members[i]) for i in (1, 2, 3, 4)]
    assert spent == sorted(spent, reverse=True)
    centres = {i: [statistics.fmean(c) for c in zip(*map(place, rs))] for i, rs in members.items()}
    distance = lambda r, i: sum((a - b) ** 2 for a, b in zip(place(r), centres[i]))
    strays = sum(min(centres, key=lambda i: distance(r, i)) != r.segment for r in got)
    assert strays <= 0.01 * len(got)
    assert len({(tuple(r)[1:4], r.segment) for r in got}) == len({r[1:] for r in rows})


def test_few_kinds_of_customers_are_a_segment_each(spark):
    schema = "user_id bigint, recency_days int, frequency bigint, monetary decimal(20,2)"
    for kinds in (0, 1, 3, 4, 5):
        rows = [(i, 0, 1, Decimal(10 ** min(i, kinds - 1))) for i in range(40 if kinds else 0)]
        got = segment(spark.createDataFrame(rows, schema)).collect()
        assert len({r.segment for r in got}) == min(kinds, 4)
