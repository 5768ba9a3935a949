"""Keep-first and burst collapsing, checked against direct Python versions of the rules."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import event, golden_landing, history, ts
from shopstream.operators import dedup
from shopstream.operators.dedup import burst_ids, collapse_bursts, keep_first, later_bursts, of_keys, rule_counts, some_keys
from shopstream.operators.merge import merge_tables
from shopstream.schemas import EVENT_COLUMNS
from shopstream.sources import landing as parse

SECOND = dt.timedelta(seconds=1)


def as_events(df):
    return sorted((tuple(r[c] for c in EVENT_COLUMNS) for r in df.collect()), key=repr)


def golden_merged(spark):
    loaded = parse.load_customer_rows(golden_landing(spark))
    return merge_tables(loaded.withColumnRenamed("table_name", "src_file").select(*EVENT_COLUMNS, "src_file"))


def brute_keep_first(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1:]].append(r[0])
    out = []
    for key, times in groups.items():
        known = [t for t in times if t is not None]
        out.append((min(known) if known else None, *key))
    return sorted(out, key=repr)


def brute_annotate(rows):
    """The burst columns as a SQL engine computes them: NULL times last, RANGE peers."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[1:]].append(r[0])
    out = []
    for key, times in groups.items():
        times.sort(key=lambda t: (t is None, t or dt.datetime.min))
        flags, prevs = [], []
        for i, t in enumerate(times):
            prev = times[i - 1] if i else None
            gap = None if prev is None or t is None else (t - prev)
            flags.append(1 if prev is None or (gap is not None and gap > SECOND) else 0)
            prevs.append((prev, gap))
        for i, t in enumerate(times):
            peers = [j for j, u in enumerate(times) if u == t]
            burst = sum(flags[: max(peers) + 1])
            prev, gap = prevs[i]
            gap_us = None if gap is None else gap // dt.timedelta(microseconds=1)
            out.append((t, *key, prev, gap_us, flags[i], burst, i + 1))
    return out


def brute_bursts(rows):
    annotated = brute_annotate(rows)
    seen = set()
    out = []
    for row in sorted(annotated, key=lambda r: r[-1]):
        key, burst = row[1:6], row[9]
        if (key, burst) not in seen:
            seen.add((key, burst))
            out.append(row[:6])
    return sorted(out, key=repr)


def random_rows(seed, n=400):
    rng = random.Random(seed)
    base = dt.datetime(2022, 10, 1, 10, 0, 0)
    gaps = [0, 0.2, 1, 1.000001, 2, 0.999999, 3600]
    rows = []
    for _ in range(n):
        hot = rng.random() < 0.4
        key = (
            rng.choice(["view", "cart", "purchase", None]) if not hot else "view",
            rng.choice([1, 2, None]) if not hot else 7,
            rng.choice([Decimal("1.00"), None]) if not hot else Decimal("9.99"),
            rng.choice([5, 6]) if not hot else 999,
            rng.choice(["s1", None]) if not hot else None,
        )
        if rng.random() < 0.05:
            t = None
        else:
            base = base + dt.timedelta(seconds=rng.choice(gaps))
            t = base - dt.timedelta(seconds=rng.choice([0, 0, 5, 2.5]))
        copies = rng.choice([1, 1, 1, 2, 3])
        rows.extend([(t, *key)] * copies)
    rng.shuffle(rows)
    return rows


def test_golden_keep_first(spark):
    kept = keep_first(golden_merged(spark)).collect()
    assert len(kept) == 8
    kinds = sorted(r.event_type for r in kept)
    assert kinds == ["cart"] + ["purchase"] * 6 + ["view"]
    assert ts("2023-01-15 08:05:00") not in {r.event_time for r in kept}


def test_golden_bursts(spark):
    kept = collapse_bursts(golden_merged(spark)).collect()
    assert len(kept) == 10
    views = sorted(r.event_time for r in kept if r.event_type == "view")
    assert views == [ts("2022-10-01 10:00:00"), ts("2022-10-01 10:00:04")]
    assert sum(r.event_type == "purchase" for r in kept) == 7


def test_gap_boundaries(spark):
    base = dt.datetime(2022, 10, 1)
    secs = [0, 0, 1, 2, 4, 5, 6.000001, 60]
    rows = [event(base + dt.timedelta(seconds=s)) for s in secs]
    kept = sorted(r.event_time for r in collapse_bursts(history(spark, rows)).collect())
    assert kept == [base + dt.timedelta(seconds=s) for s in (0, 4, 6.000001, 60)]


def test_null_times(spark):
    t = "2022-10-01 10:00:00"
    only_null = [event(None, user=1)] * 3
    one_null = [event(t, user=2), event(None, user=2)]
    two_null = [event(t, user=3), event(None, user=3), event(None, user=3)]
    df = history(spark, only_null + one_null + two_null)
    kept = sorted(((r.user_id, r.event_time) for r in collapse_bursts(df).collect()), key=repr)
    assert kept == sorted([(1, None), (2, ts(t)), (3, None), (3, ts(t))], key=repr)
    firsts = sorted(((r.user_id, r.event_time) for r in keep_first(df).collect()), key=repr)
    assert firsts == sorted([(1, None), (2, ts(t)), (3, ts(t))], key=repr)


def test_rules_against_brute_force(spark):
    for seed in (1, 2, 3):
        rows = random_rows(seed)
        df = spark.createDataFrame(rows, "event_time timestamp, event_type string, product_id int, "
                                         "price decimal(10,2), user_id bigint, user_session string")
        assert as_events(keep_first(df)) == brute_keep_first(rows)
        assert as_events(collapse_bursts(df)) == brute_bursts(rows)


def test_burst_ids_against_brute_force(spark):
    rows = random_rows(7)
    df = spark.createDataFrame(rows, "event_time timestamp, event_type string, product_id int, "
                                     "price decimal(10,2), user_id bigint, user_session string")
    got = sorted((tuple(r) for r in burst_ids(df).collect()), key=repr)
    want = brute_annotate(rows)
    # Identical rows may take their positions in any order: compare per row
    # identity the multiset of annotations, which is order-free.
    assert len(got) == len(want) == len(rows)
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_rule_counts_equal_the_rows_each_rule_keeps(spark):
    rows = random_rows(5)
    df = spark.createDataFrame(rows, "event_time timestamp, event_type string, product_id int, "
                                     "price decimal(10,2), user_id bigint, user_session string")
    counts = rule_counts(df, "event_type")
    got = {r.event_type: (r.merged_rows, r.burst_rows, r.first_rows) for r in counts.collect()}
    kept = [[r[1] for r in part] for part in (rows, brute_bursts(rows), brute_keep_first(rows))]
    assert got == {kind: tuple(part.count(kind) for part in kept) for kind in {r[1] for r in rows}}


def test_a_few_keys_are_found_behind_many_copies(spark):
    rows = [event("2022-10-01 10:00:00")] * 10_000 + [event("2022-10-01 11:00:00", user=None, price=None)] * 3
    df = history(spark, rows).coalesce(1)
    keys = some_keys(df, 2)
    assert {k.user_id for k in keys} == {1, None}
    assert len(some_keys(df, 5)) == 2 and some_keys(df.limit(0), 5) == []
    assert of_keys(df, [k for k in keys if k.user_id is None]).count() == 3
    assert of_keys(df, []).count() == 0


def test_laws(spark):
    rows = random_rows(11)
    df = spark.createDataFrame(rows, "event_time timestamp, event_type string, product_id int, "
                                     "price decimal(10,2), user_id bigint, user_session string")
    first = keep_first(df)
    assert as_events(keep_first(first)) == as_events(first)
    assert as_events(keep_first(df.orderBy("user_id").repartition(3))) == as_events(first)
    bursts = collapse_bursts(df)
    assert as_events(collapse_bursts(bursts.unionByName(bursts))) == as_events(bursts)
    assert first.exceptAll(bursts).count() == 0
    assert bursts.exceptAll(df.select(*EVENT_COLUMNS)).count() == 0


def test_huge_group_of_copies_is_numbered_completely(spark):
    n = 100_050
    copies = spark.range(n).select(
        F.lit(ts("2022-10-01 10:00:00")).alias("event_time"),
        F.lit("view").alias("event_type"),
        F.lit(7).alias("product_id"),
        F.lit(Decimal("1.00")).cast("decimal(10,2)").alias("price"),
        F.lit(1).cast("bigint").alias("user_id"),
        F.lit(None).cast("string").alias("user_session"),
    )
    out = burst_ids(copies)
    stats = out.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("rn").alias("positions"),
        F.min("rn").alias("low"),
        F.max("rn").alias("high"),
        F.sum("new_burst").alias("starts"),
        F.max("burst").alias("bursts"),
    ).collect()[0]
    assert (stats.rows, stats.positions, stats.low, stats.high) == (n, n, 1, n)
    assert (stats.starts, stats.bursts) == (1, 1)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def random_events(spark, seed):
    rows = random_rows(seed)
    return rows, spark.createDataFrame(rows, "event_time timestamp, event_type string, product_id int, "
                                             "price decimal(10,2), user_id bigint, user_session string")


def test_burst_ids_shuffle_events_once(spark):
    assert shuffles(burst_ids(random_events(spark, 13)[1])) == 1


def test_burst_ids_of_keys_too_large_for_a_task(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_TASK_ROWS", 20)
    rows, df = random_events(spark, 13)
    usual, large = dedup._by_size(df, dedup.EVENT_KEY)
    assert usual.count() and large.count() and usual.count() + large.count() == len(rows)
    assert sorted(map(tuple, burst_ids(df).collect()), key=repr) == sorted(brute_annotate(rows), key=repr)


def test_collapse_shuffles_events_once(spark):
    assert shuffles(collapse_bursts(random_events(spark, 13)[1])) == 1


def test_collapse_of_keys_too_large_for_a_task(spark, monkeypatch):
    rows, df = random_events(spark, 14)
    always = as_events(collapse_bursts(df, keep_null_time=True))
    monkeypatch.setattr(dedup, "_TASK_ROWS", 20)
    assert as_events(collapse_bursts(df)) == brute_bursts(rows)
    assert as_events(collapse_bursts(df, keep_null_time=True)) == always
    timed = brute_bursts([r for r in rows if r[0]])
    assert always == sorted(timed + list({r for r in rows if r[0] is None}), key=repr)


def test_later_bursts_are_the_difference_of_the_rules(spark, monkeypatch):
    rows, df = random_events(spark, 15)
    assert shuffles(later_bursts(df)) == 1
    want = Counter(brute_bursts(rows)) - Counter(brute_keep_first(rows))
    assert want and Counter(as_events(later_bursts(df))) == want
    monkeypatch.setattr(dedup, "_TASK_ROWS", 20)
    assert Counter(as_events(later_bursts(df))) == want


def test_rule_counts_of_keys_too_large_for_a_task(spark, monkeypatch):
    df = random_events(spark, 16)[1]
    assert shuffles(rule_counts(df, "event_type")) == 2  # events by key, then a few sums
    want = sorted(map(tuple, rule_counts(df, "event_type").collect()), key=repr)
    monkeypatch.setattr(dedup, "_TASK_ROWS", 20)
    assert sorted(map(tuple, rule_counts(df, "event_type").collect()), key=repr) == want
