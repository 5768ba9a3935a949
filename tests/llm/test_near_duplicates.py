"""SimHash groups against a direct comparison of all pairs."""

import random
import re

import pytest
import xxhash

from shopstream.llm import near_duplicates
from shopstream.llm.components import connected_components


def slow_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance=4):
    """Root of each fingerprint in the graph of all pairs within the distance."""
    roots = {p: p for p in prints}

    def root(p):
        while roots[p] != p:
            p = roots[p]
        return p

    for a in roots:
        for b in roots:
            if (a ^ b).bit_count() <= distance:
                low, high = sorted((root(a), root(b)))
                roots[high] = low
    return {p: root(p) for p in roots}


def invented_documents():
    rng = random.Random(5)
    vocabulary = ["Ba" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(300)]
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "naïve café au lait", "É é"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 400]))
        texts += [" ".join(words)] * rng.choice([1, 1, 3])
        for _ in range(rng.choice([0, 3])):
            near = list(words)
            near[rng.randrange(len(near))] = "changed"
            texts.append("\n".join(near))
    texts.append(" ".join(rng.choices(vocabulary, k=70_000)))
    return list(enumerate(texts, 10))


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_groups_equal_comparing_all_pairs(spark):
    rows = invented_documents()
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {i: slow_fingerprint(t) for i, t in rows}
    roots = slow_groups(set(prints.values()))
    smallest = {}
    for i, p in prints.items():
        smallest[roots[p]] = min(i, smallest.get(roots[p], i))
    assert {r.doc_id: r.fingerprint for r in got} == {i: signed(p) for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == {i: smallest[roots[p]] for i, p in prints.items()}
    assert len(got) == len(rows)


@pytest.mark.parametrize("cell_rows", [20_000, 50])
def test_crowded_fingerprints_stay_connected(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_duplicates, "CELL_ROWS", cell_rows)
    rng = random.Random(1)
    base = rng.getrandbits(64)
    crowd = {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(600)}
    crowd |= {rng.getrandbits(64) for _ in range(100)}
    df = spark.createDataFrame([(signed(p),) for p in crowd], "fingerprint long")
    links = near_duplicates.link_fingerprints(df)
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 4 for r in links.collect())
    found = {r.node % 2**64: r.root % 2**64 for r in connected_components(links).collect()}
    groups, expected = {}, {}
    for p in crowd:
        groups.setdefault(found.get(p, p), set()).add(p)
    for p, root in slow_groups(crowd).items():
        expected.setdefault(root, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_long_chains_have_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


def test_one_row_of_each_group_stays_with_all_columns(spark):
    text = "a text of some words that comes again and again"
    rows = [(3, text, "x"), (2, text, "y"), (2, text, "y"), (None, text, "z"), (None, "alone without an id", "w"), (9, None, None), (8, "", "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_key string")
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, text, "y"), (None, "alone without an id", "w"), (8, "", "v")], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert near_duplicates.keep_one_per_group(docs).count() == 0
