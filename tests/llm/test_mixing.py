"""Source targets, the permutation and the words taken, against plain recomputation."""

import random

import numpy as np

from shopstream.llm import mixing


def slow_targets(sizes, weights=(5, 2, 1)):
    """Share everything by weight, stop sources at three times their size, share again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if shares[s] > 3 * sizes[s]}
        if not over:
            return fixed | shares
        fixed |= over


def invented_documents():
    rng = random.Random(2)
    rows = []
    for i in range(400):
        source = "big" if i % 2 else rng.choice(["a", "é", "Z", None, "tiny"])
        rows.append((i, " ".join(f"w{n}" for n in range(rng.choice([0, 1, 7, 60, 300 if source != "tiny" else 2]))), source, 0, "x"))
    rows += [(400, None, "a", None, None), (401, "one  two\nthree ", "alone", 15, ""), (None, "no id here", "a", 1, ""), (None, None, None, None, None)]
    rows += [(500, " ".join(["long"] * 40_000), "long", 0, "")]
    return rows


SCHEMA = "doc_id long, text string, source string, n_chars long, taken string"


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(4)
    for _ in range(3):
        sizes = {s: rng.choice([0, 1, 50, 5_000, 100_000]) for s in ["b", "a", "é", "Z", None, "c1", "c10", "c2"]}
        df = spark.createDataFrame(list(sizes.items()), "source string, size long")
        found = {r.source: r.target for r in mixing.source_targets(df, (5, 2, 1)).collect()}
        expected = slow_targets(sizes)
        assert all(abs(found[s] - expected[s]) < 1e-6 * max(1, expected[s]) for s in sizes)


def test_permutation_reaches_every_place_once():
    for count in (1, 2, 3, 17, 1000):
        index = np.arange(count)
        orders = [mixing.permuted(index, np.full(count, count), np.full(count, key, np.uint64)) for key in (1, 2)]
        assert all(sorted(o) == index.tolist() for o in orders)
    assert (orders[0] != orders[1]).any() and (orders[0] != index).any()


def test_words_taken_meet_the_targets(spark):
    rows = invented_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    drawn, targets = mixing.mix(docs, (5, 2, 1), block_words=128, shards=5)
    drawn, targets = drawn.collect(), {r.source: r for r in targets.collect()}
    taken, words = {}, {}
    for r in drawn:
        part = (r.to_word or 0) - (r.from_word or 0)
        taken[r.source] = taken.get(r.source, 0) + part
        words.setdefault((r.doc_id, r.text_key), [r.size, 0])[1] += part
        assert r.shard is None or 0 <= r.from_word < r.to_word <= r.size
    assert len(words) == len(rows)
    assert all(abs(taken[s] - t.target) <= 1 for s, t in targets.items())
    assert all(used <= 3 * size for size, used in words.values())
    again, _ = mixing.mix(docs.repartition(7), (5, 2, 1), block_words=128, shards=5)
    assert sorted(map(str, again.collect())) == sorted(map(str, drawn))


def test_mixed_documents_are_whole_or_passages(spark):
    rows = invented_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mixed_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    texts = {r[0]: r[1] for r in rows}
    found = mixed.collect()
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in found if r.doc_id is not None)
    assert {r.text for r in found if r.doc_id == 401} == {"one  two\nthree "}
    total = sum(len((r[1] or "").split()) for r in rows)
    assert abs(sum(len(r.text.split()) for r in found) - total) < 10


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(docs, (5, 2, 1))[0].count() == 0
    assert mixing.mixed_documents(docs, (5, 2, 1)).count() == 0


def test_repeated_rows_count_each_time(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"{i}w{n}" for n in range(rng.randrange(1, 90)))) for i in range(60)]
    rows = [(i, text, "ab"[i % 2], 0, str(i)) for i, text in rows for _ in range(1 + (i % 6 == 0) * 40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = {s: sum(len(r[1].split()) for r in rows if r[2] == s) for s in "ab"}
    drawn, targets = mixing.mix(docs, (5, 2, 1), block_words=128, shards=5)
    expected = slow_targets(sizes)
    assert {r.source: r.source_size for r in targets.collect()} == sizes
    drawn = drawn.collect()
    assert len({(r.doc_id, r.copy) for r in drawn}) == len(rows)
    mixed = mixing.mixed_documents(docs, (5, 2, 1)).collect()
    for source, target in expected.items():
        assert abs(sum((r.to_word or 0) - (r.from_word or 0) for r in drawn if r.source == source) - target) <= 1
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == source) - target) <= 1
    assert all(r.taken == str(r.doc_id) for r in mixed)


def test_many_copies_are_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_STRETCH_ROWS", 10)
    docs = spark.createDataFrame([(1, "a b", "s", 0, "")] * 35 + [(2, "c", "s", 0, "")] * 10, SCHEMA)
    laid = mixing.lay_out(docs).collect()
    assert sorted((r.doc_id, r.copy) for r in laid) == [(1, n) for n in range(35)] + [(2, n) for n in range(10)]
    assert sorted(r.first + k for r in laid for k in range(r.size)) == list(range(80))
