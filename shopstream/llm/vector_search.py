"""Exact nearest vectors by inner product, by branch and bound over dimensions.

Vectors lie in columns, one for each dimension.  Scores are summed up block of
dimensions by block; after each block, what the remaining dimensions can still
add is bounded by the vectors' remaining lengths, and candidates that can no
longer reach the best ``k`` are dropped before the next block is read.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that one task searches, and queries that it answers, at a time.
CANDIDATE_ROWS = 8_192
QUERY_ROWS = 8_192
_DIMENSIONS = 16


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries``: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers
    without NULL.  The score is the inner product; ties go to the smaller
    vec_id.  A query never finds rows of its own vec_id.  Vectors are compared
    with those of the same number of dimensions only.  NULL vectors and ids
    take no part.
    """
    vectors, queries = (df.where("vec_id is not null and vector is not null").select("vec_id", "vector") for df in (vectors, queries))
    rows, asked = ceil(vectors.count() / CANDIDATE_ROWS), ceil(queries.count() / QUERY_ROWS)
    mine = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(max(1, parts) - 1)))
    dimensions = F.size("vector").alias("dimensions")
    candidates = vectors.select("*", dimensions, mine(rows).alias("part"), every(asked).alias("query_part"))
    questions = queries.select("*", dimensions, every(rows).alias("part"), mine(asked).alias("query_part"))
    keys = ["dimensions", "part", "query_part"]

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = _search(*_columns(asked), *_columns(given), k) if len(asked) and len(given) else []
        columns = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
        return pa.table([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        questions.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and components with a row for each dimension."""
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), np.ascontiguousarray(values.reshape(len(rows), -1).T)


def _remaining(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector's part from every block of dimensions on."""
    squares = np.square(vectors.astype(float))
    return np.array([np.sqrt(squares[d:].sum(axis=0)) for d in range(0, len(vectors) + _DIMENSIONS, _DIMENSIONS)])


def _search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    queries_left, vectors_left = _remaining(queries), _remaining(vectors)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * len(vectors)
    if largest < 2**53:  # floating point is exact here, and faster
        queries, vectors = queries.astype(float), vectors.astype(float)
    results = []
    for i, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        scores = np.zeros((), vectors.dtype)
        for block, d in enumerate(range(0, len(vectors), _DIMENSIONS)):
            query, part = queries[d : d + _DIMENSIONS, i], vectors[d : d + _DIMENSIONS]
            scores = scores + (query @ part[:, alive] if block else (query @ part)[alive])
            if len(alive) > k:
                open_mass = queries_left[block + 1, i] * vectors_left[block + 1, alive] * (1 + 1e-9)
                certain = np.partition(scores - open_mass, -k)[-k]
                reach = scores + open_mass >= certain - 1e-9 * abs(certain)
                alive, scores = alive[reach], scores[reach]
        order = np.lexsort((ids[alive], -scores))[:k]
        results.append(np.array([np.full(len(order), query_id), ids[alive][order], scores[order].astype(np.int64)]))
    return results
