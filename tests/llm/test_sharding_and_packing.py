"""Shards hold every row once in random order; packed sequences keep to size and conflicts."""

import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm import jobs, packing, sharding

SCHEMA = "doc_id long, text string, source string, slot string"


def invented_documents(n=300):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["a", "bé", "c\n", "d"], k=rng.randrange(1, 120))), rng.choice(["s1", "s1", "s2", None]), "x") for i in range(n)]
    rows += [(n, None, None, None), (n + 1, "", "s1", ""), (n + 2, "same", "s1", ""), (n + 2, "same", "s1", ""), (None, "same", "s2", "")]
    return rows + [(n + 3, "  " + "\t".join(f"w{i}" for i in range(1_050)) + " ", "s2", "")]


def test_shards_hold_every_row_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 40)
    rows = invented_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sharding.write_shards(docs, f"{scratch}/a", shards=7, seed=3)
    kept = found.collect()
    assert Counter((r.doc_id, r.text, r.source) for r in kept) == Counter(r[:3] for r in rows)
    counts = Counter(r.shard for r in kept)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r.shard, r.slot) for r in kept) == [(s, i) for s in range(7) for i in range(counts[s])]
    again = sharding.write_shards(docs.repartition(5), f"{scratch}/b", shards=7, seed=3)
    order = lambda df: [r.doc_id for r in df.orderBy("shard", "slot").collect()]
    assert order(again) == order(found)
    ids = [i for i in order(found) if i is not None]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.2
    assert order(sharding.write_shards(docs, f"{scratch}/c", shards=7, seed=4)) != order(found)


def test_few_and_no_rows_in_shards(spark, scratch):
    docs = spark.createDataFrame(invented_documents()[:3], SCHEMA)
    assert sharding.write_shards(docs, f"{scratch}/few", shards=5).count() == 3
    assert sharding.write_shards(docs.limit(0), f"{scratch}/none", shards=5).count() == 0


def test_each_document_goes_to_the_fullest_bin_that_takes_it():
    rng = np.random.default_rng(1)
    sizes, sources, clusters = rng.integers(1, 60, 500), rng.integers(0, 4, 500), rng.integers(0, 300, 500)
    clusters[:60] = 7
    bins = packing.best_fit(sizes, sources, clusters, capacity=100, per_source=3)
    rooms, held = {}, {}
    for i in np.lexsort((clusters, -sizes)):
        fits = {
            b for b, room in rooms.items()
            if room >= sizes[i] and clusters[i] not in held[b][0] and held[b][1][sources[i]] < 3
        }
        if fits:
            assert bins[i] in fits and rooms[bins[i]] == min(rooms[b] for b in fits)
        else:
            assert bins[i] not in rooms
        room, (ids, used) = rooms.get(bins[i], 100), held.setdefault(bins[i], (set(), Counter()))
        rooms[bins[i]] = room - sizes[i]
        ids.add(clusters[i])
        used[sources[i]] += 1


def test_packing_keeps_every_word(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 100)
    rows = invented_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    packed = packing.pack_documents(docs, F.col("text"), capacity=200, per_source=4).collect()
    bins = {}
    for r in packed:
        assert len(r.text.split()) == r.n_words if r.text else r.n_words == 0
        assert (r.bin_id is None) == (r.n_words == 0)
        if r.bin_id is not None:
            bins.setdefault(r.bin_id, []).append(r)
    for pieces in bins.values():
        assert sum(r.n_words for r in pieces) <= 200
        assert sorted(r.position for r in pieces) == list(range(len(pieces)))
        assert len({r.text for r in pieces}) == len(pieces)
        assert max(Counter(r.source for r in pieces).values()) <= 4
    words = lambda texts: Counter(w for t in texts for w in (t or "").split())
    assert words(r.text for r in packed) == words(r[1] for r in rows)
    long = sorted((r.first_word, r.n_words) for r in packed if r.doc_id == 303)
    assert long == [(0, 200), (200, 200), (400, 200), (600, 200), (800, 200), (1000, 50)]
    assert len(bins) < 1.25 * sum(words(r[1] for r in rows).values()) / 200
    assert packing.pack_documents(docs.limit(0), F.col("text")).count() == 0


def test_near_copies_never_share_a_sequence(spark, scratch):
    rng = random.Random(5)
    text = lambda: " ".join("".join(rng.choices("abcdeé", k=6)) for _ in range(150))
    copied = text()
    rows = [(i, f"{copied} {word}", f"s{i}") for i, word in enumerate(["one", "two", "three", "four", "five"])]
    rows += [(5, copied.upper(), "s5"), (6, copied, "s6"), (6, copied, "s6"), (None, copied, None), (7, None, "s7"), (8, "", "s8")]
    rows += [(i, text(), f"s{i}") for i in range(10, 40)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    packed = jobs.packed_documents(spark, scratch).collect()
    assert Counter((r.doc_id, r.text or "") for r in packed) == Counter((i, t or "") for i, t, _ in rows)
    copies = [r.bin_id for r in packed if r.n_words and (r.doc_id is None or r.doc_id < 7)]
    assert len(copies) == len(set(copies)) == 9
    assert len({r.bin_id for r in packed if r.n_words}) == 9


def test_many_copies_of_one_text_take_time_in_proportion():
    def seconds(copies):
        start = time.process_time()
        bins = packing.best_fit(np.full(copies, 10), np.arange(copies) % 50, np.zeros(copies, int), capacity=2048, per_source=4)
        assert len(set(bins)) == copies
        return time.process_time() - start

    assert seconds(40_000) < 8 * seconds(10_000) + 0.5
