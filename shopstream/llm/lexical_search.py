"""Ranked search for the documents that best match a text's words.

``write_index`` stores, for each block of documents, a list for every term: the
documents that have it and how often.  ``search`` gives each query its best
documents by a sum of term impacts (rare terms weigh more, long documents less).

A block is searched without adding up all of its lists.  The terms of a query are
paired off; for each pair, the documents that have both terms are intersected
once, and the most that one of them gets from the pair is stored.  No document
gets more from a pair than that or the better of its two terms alone, which is
well below the sum of the two best impacts.  Pairs are added up from the
strongest down.  As soon as those left can't lift a document to the k-th best
score so far, no new documents are looked at, and known ones drop out when their
own bound falls below it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from shopstream.llm.shared import computed_once, if_small

#: Documents and text bytes in a block of the index, about.
BLOCK_ROWS = 10_000
BLOCK_BYTES = 16 << 20
#: Queries that are searched at a time.
QUERIES_AT_ONCE = 10_000
#: One block in so many is searched first, for a score that each query's best documents must reach.
_FIRST_LOOK = 32

# A term is a run of letters, digits and characters beyond ASCII, with A to Z in lower case.
_TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """All terms of a text, with repeats."""
    return text.translate(_TERM_BYTES).split()


@F.arrow_udf(ArrayType(StringType()))
def _distinct_terms(texts: pa.Array) -> pa.Array:
    return pa.array([sorted({w.decode() for w in terms(t.as_py() or b"")}) for t in texts.cast(pa.large_binary())], pa.list_(pa.string()))


def _block(number: int, ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    """The lists of one block, by term; that of the empty term has the ids of all documents and their lengths."""
    order = np.argsort(ids, kind="stable")
    ids, texts = np.array(ids)[order], [texts[i] for i in order]
    lengths = np.array([len(t) for t in texts], np.int64)
    numbers = defaultdict(count().__next__)
    found = np.fromiter((numbers[w] for t in texts for w in t), np.int64, lengths.sum())
    postings, counts = np.unique(found * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    names = pa.array([b"", *numbers], pa.binary()).cast(pa.string())
    edges = np.searchsorted(postings, np.arange(len(numbers) + 1) * len(texts)) + len(ids)
    starts = pa.array([0, *edges], pa.int32())
    lists = pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(names), number)),
            names,
            pa.array(np.diff([0, *edges])),
            pa.ListArray.from_arrays(starts, pa.array(np.concatenate([ids, postings % len(texts)]))),
            pa.ListArray.from_arrays(starts, pa.array(np.concatenate([lengths, counts]))),
        ],
        names=["block", "term", "n_docs", "docs", "counts"],
    )
    return lists.sort_by("term")


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of ``docs`` (``doc_id``, ``text``) to ``path`` and return it as read back.

    One row for each term of each block: ``block``, ``term``, ``n_docs``,
    ``docs`` (numbers of documents in the block) and ``counts``.  The row of the
    empty term lists the block's documents: their ids and numbers of terms.
    Documents without terms or without a doc_id are left out.  Repeated rows are
    documents of their own.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary())):
                if found := terms(text.as_py()):
                    ids.append(i)
                    texts.append(found)
                    size += len(text.as_py())
                if len(ids) == BLOCK_ROWS or size >= BLOCK_BYTES:
                    yield _block(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield _block(number, ids, texts)

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    rows.mapInArrow(run, "block long, term string, n_docs long, docs array<long>, counts array<long>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _weights(index: DataFrame, used: DataFrame) -> tuple[DataFrame, int, int]:
    """Weight of each term of ``used`` that occurs, the number of documents and that of their terms."""
    totals = index.where("term = ''").agg(F.sum("n_docs"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    documents, length = totals[0] or 0, totals[1] or 0
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.sum("n_docs") + 1)))
    return index.join(used, "term").groupBy("term").agg(weight.alias("weight")), documents, length


class _Lists:
    """The lists of one block, with the impact of each term on each document."""

    def __init__(self, block: pa.Table, documents: int, length: int) -> None:
        names, docs, counts = block["term"].to_pylist(), block["docs"].combine_chunks(), block["counts"].combine_chunks()
        starts = docs.offsets.to_numpy()
        docs, counts = (x.values.to_numpy() for x in (docs, counts))
        self.places = {name: slice(a, b) for name, a, b in zip(names, starts, starts[1:])}
        everything = self.places.pop("")
        self.ids = docs[everything]
        long = 10 + 90 * counts[everything] * documents // length
        self.docs, self.parts = docs, np.zeros(len(docs), np.int64)
        for part in self.places.values():
            tf = counts[part]
            self.parts[part] = 10**9 * tf // (1000 * tf + 8 * long[docs[part]])

    def impacts(self, term: str, weight: int) -> tuple[np.ndarray, np.ndarray]:
        place = self.places[term]
        return self.docs[place], weight * self.parts[place]


def _paired(lists: _Lists, query: Row) -> list[tuple[tuple[str, int], ...]]:
    """The query's terms that occur in the block, each with the next weaker one."""
    known = sorted(((t.term, t.weight) for t in query.terms if t.term in lists.places and t.weight > 0), key=lambda t: (-t[1], t[0]))
    return [tuple(known[i : i + 2]) for i in range(0, len(known), 2)]


def _most(lists: _Lists, pair: tuple[tuple[str, int], ...]) -> int:
    """The most that any document gets from the terms of ``pair``."""
    found = [lists.impacts(*term) for term in pair]
    most = max(int(impacts.max()) for _, impacts in found)
    if len(found) == 2:
        (a, x), (b, y) = found
        both, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        if len(both):
            most = max(most, int((x[i] + y[j]).max()))
    return most


def _reached(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def _best(lists: _Lists, pairs: list, most: dict, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the block's best documents, ``k`` and all that score as high, none below ``least``."""
    pairs = sorted(pairs, key=lambda p: -most[p])
    rest = np.cumsum([0, *(most[p] for p in reversed(pairs))])[::-1]  # from each pair on
    scores, at, least = np.zeros(len(lists.ids), np.int64), 0, max(1, least)
    while at < len(pairs) and rest[at] >= least:
        for term in pairs[at]:
            docs, impacts = lists.impacts(*term)
            scores[docs] += impacts
        at += 1
        least = max(least, _reached(scores, k))
    left = np.flatnonzero(scores + rest[at] >= least)
    for number, pair in enumerate(pairs[at:], at + 1):
        for term in pair:
            docs, impacts = lists.impacts(*term)
            place = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
            scores[left] += np.where(docs[place] == left, impacts[place], 0)
        least = max(least, _reached(scores[left], k))
        left = left[scores[left] + rest[number] >= least]
    return left, scores[left]


def search(index: DataFrame, queries: DataFrame, k: int = 10, item: str = "item_id", text: Column | None = None) -> DataFrame:
    """The ``k`` best documents of each query: ``item``, ``rank`` from 1, ``doc_id``, ``score``.

    ``queries`` has a column named ``item`` and a text (``text`` by default).
    Rows of the same item are one query with the terms of all of them; a missing
    item is one as well.  Documents that score 0 are never returned, so queries
    without known terms give no rows.  Equal scores rank by doc_id.
    """
    found = queries.select(F.col(item).alias("item"), F.explode(_distinct_terms(F.col("text") if text is None else text)).alias("term"))
    found = computed_once(found.distinct())
    used = if_small(found.select("term").distinct())
    weights, documents, length = _weights(index, used)
    asked = computed_once(
        found.join(weights, "term").groupBy("item").agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("terms"))
    )
    item_type = queries.schema[item].dataType.simpleString()
    lists = index.join(if_small(used.union(used.sparkSession.createDataFrame([("",)], "term string"))), "term").select("block", "term", "docs", "counts")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")

    def ranked(lists: DataFrame, part: list[Row], least: dict) -> DataFrame:
        def run(block: pa.Table) -> pa.Table:
            lists = _Lists(block, documents, length)
            pairs = [_paired(lists, query) for query in part]
            most = {pair: _most(lists, pair) for pair in {p for ps in pairs for p in ps}}
            rows = [_best(lists, ps, most, k, least.get(q.item, 0)) for q, ps in zip(part, pairs)]
            return pa.table(
                {
                    "item": pa.array([q.item for q, (docs, _) in zip(part, rows) for _ in docs], item_arrow),
                    "doc_id": np.concatenate([np.empty(0, np.int64), *(lists.ids[docs] for docs, _ in rows)]),
                    "score": np.concatenate([np.empty(0, np.int64), *(scores for _, scores in rows)]),
                }
            )

        best = lists.groupBy("block").applyInArrow(run, f"item {item_type}, doc_id long, score long")
        return best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)

    item_arrow = queries.select(item).limit(0).toArrow().schema.field(0).type
    parts, results = ceil(asked.count() / QUERIES_AT_ONCE), []
    for number in range(parts):
        part = asked.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == number).collect()
        look = lists.where(F.pmod(F.xxhash64("block"), F.lit(_FIRST_LOOK)) == 0)
        least = {r.item: r.score for r in ranked(look, part, {}).where(F.col("rank") == k).collect()}
        results.append(ranked(lists, part, least))
    if not results:
        results = [ranked(lists.limit(0), [], {})]
    every = results[0]
    for more in results[1:]:
        every = every.union(more)
    return every.select(F.col("item").alias(item), F.col("rank").cast("int").alias("rank"), "doc_id", "score")
