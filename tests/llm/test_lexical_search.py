import math
import random
import re
from collections import Counter

import pytest

from shopstream.llm import lexical_search
from shopstream.llm.lexical_search import search, write_index

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, queries, k):
    known = [(i, Counter(terms_of(t))) for i, t in docs if i is not None and terms_of(t)]
    n, length = len(known), sum(sum(c.values()) for _, c in known)
    df = Counter(t for _, c in known for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms_of(text))
    rows = set()
    for item, words in asked.items():
        scored = []
        for i, c in known:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words if c[t]
            )
            if score > 0:
                scored.append((-score, i))
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ROWS", 50)
    monkeypatch.setattr(lexical_search, "_FIRST_LOOK", 3)


def check(spark, tmp_path, docs, queries, k=10):
    index = write_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), str(tmp_path / "index"))
    found = search(index, spark.createDataFrame(queries, "item_id int, text string"), k).collect()
    assert len(found) == len({(r.item_id, r.rank) for r in found})
    assert {tuple(r) for r in found} == brute_force(docs, queries, k)


def test_equals_brute_force(spark, tmp_path, small_blocks):
    # Made-up texts of words from frequent to rare; some documents share a passage.
    draw = random.Random(3)
    word = lambda: draw.choice(["the", "Of", "año", "x1"]) if draw.random() < 0.4 else f"w{int(draw.paretovariate(0.6)) % 900}"
    text = lambda n: draw.choice([" ", "-", "\n"]).join(word() for _ in range(n))
    docs = [(i, text(draw.choice([1, 5, 40, 400]))) for i in range(700)]
    queries = [(i, text(draw.choice([1, 2, 3, 8, 30]))) for i in range(60)]
    docs += [(1000 + i, f"{text(9)} {queries[7][1]}") for i in range(25)]
    check(spark, tmp_path, docs, queries)


def test_odd_rows(spark, tmp_path, small_blocks):
    docs = [(1, None), (2, ""), (3, " .,! "), (4, "Été ÉTÉ été"), (None, "kept out"), (5, "same words"), (6, "SAME words"), (7, "same, words"), (8, "words " * 50_000)]
    queries = [(1, None), (2, "unknown"), (3, "été"), (4, "same"), (4, "words"), (None, "same"), (5, ""), (5, "same same")]
    check(spark, tmp_path, docs, queries, k=2)


@pytest.mark.parametrize("docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([], [])])
def test_empty_tables(spark, tmp_path, docs, queries):
    check(spark, tmp_path, docs, queries)
