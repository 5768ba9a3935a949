"""Groups by shared n-grams against a direct comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from shopstream.llm import similar_sets


def slow_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def slow_components(rows, percent=90):
    sets = [slow_set(t) for _, t in rows]
    roots = list(range(len(rows)))

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                roots[max(root(i), root(j))] = min(root(i), root(j))
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[root(i)] = min(doc_id, smallest.get(root(i), doc_id))
    return {doc_id: (len(sets[i]), smallest[root(i)]) for i, (doc_id, _) in enumerate(rows)}


def invented_documents(seed, groups=25):
    """Made-up texts: copies with few and with many changes, chains of copies of copies, and a line that many share."""
    draw = random.Random(seed)
    word = lambda: draw.choice(["the", "of", "and"]) if draw.random() < 0.4 else f"w{draw.randrange(3000)}"
    line = " ".join(word() for _ in range(30))
    texts = [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "É a b", "é a b"]
    for _ in range(groups):
        words = [word() for _ in range(draw.choice([4, 60, 300, 900]))]
        if draw.random() < 0.5:
            words += line.split()
        texts += [" ".join(words)] * draw.choice([1, 2])
        for _ in range(draw.choice([0, 6])):
            changed = list(words)
            for _ in range(max(1, int(len(words) * draw.choice([0.005, 0.015, 0.018, 0.03])))):
                changed[draw.randrange(len(changed))] = word()
            texts.append("\n".join(changed))
            if draw.random() < 0.5:
                words = changed
    texts.append(" ".join(word() for _ in range(60_000)))
    draw.shuffle(texts)
    return list(enumerate(texts, 7))


def groups(spark, rows):
    found = similar_sets.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found}


def test_equals_comparing_all_pairs(spark):
    rows = invented_documents(1)
    assert groups(spark, rows) == slow_components(rows)


def test_crowded_lists_and_neighbourhoods(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "MOST_ENTRIES", 20)
    monkeypatch.setattr(similar_sets, "MOST_SHINGLES", 4000)
    draw = random.Random(4)
    base = [f"w{draw.randrange(900)}" for _ in range(200)]
    rows = invented_documents(2, groups=6)
    for _ in range(90):  # one large group, in which not all are similar to each other
        words = list(base)
        for _ in range(draw.choice([1, 2, 5, 6, 7])):
            words[draw.randrange(200)] = f"x{draw.randrange(50)}"
        rows.append((len(rows) + 7, " ".join(words)))
    assert groups(spark, rows) == slow_components(rows)


def test_overlaps_are_derived_from_similar_sets():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 10**6, 300)
    sets = [np.unique(np.concatenate([base[draw.random(300) > 0.05], draw.integers(0, 10**6, draw.integers(0, 20))])) for _ in range(60)]
    parent = list(range(60))
    for a, b in similar_sets.similar_sets(sets, 90):
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 90 * len(np.union1d(sets[a], sets[b]))
        parent = [parent[a] if p == parent[b] else p for p in parent]
    slow = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 90 * len(np.union1d(sets[a], sets[b])):
                slow = [slow[a] if p == slow[b] else p for p in slow]
    assert {frozenset(np.flatnonzero(np.array(parent) == p)) for p in parent} == {frozenset(np.flatnonzero(np.array(slow) == p)) for p in slow}


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "a b c d", "x"), (5, "a b c d", "x"), (None, "a b c d", None), (9, "e f g", "x"), (None, "h i", "x")]
    found = similar_sets.similar_documents(spark.createDataFrame(rows, "doc_id int, text string, node string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 1, 0), (0, 2, 5), (5, 2, 5), (5, 2, 5), (9, 1, 9)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_nothing_to_link(spark, rows):
    assert groups(spark, rows) == {i: (0, i) for i, _ in rows}
