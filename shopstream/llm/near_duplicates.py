"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in at most a few bits are linked;
every group of documents connected by links counts as one text.

Links are found without comparing all pairs.  A fingerprint is cut into blocks;
two fingerprints with at most ``max_distance`` differing bits agree in all but
that many blocks, so they meet under at least one choice of the agreeing blocks.
Fingerprints that meet are compared bit by bit.  Where thousands meet, a search
outwards from one of them reports a tree of links instead of every pair; that
leaves the groups the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.shared import computed_once

BITS = 64
#: Fingerprints of one meeting point that a task compares at a time.
CELL_ROWS = 20_000
_STEP = 1 << 16


def simhash(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """Fingerprint of one text: bit j is set if it is set in over half the shingle hashes.

    Only A-Z are lower-cased.  A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[shingle_words:] or starts[-1:]
    total, ones = len(ends), np.zeros(BITS, np.int64)
    for at in range(0, total, _STEP):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[a : b - 1], seed) for a, b in zip(starts[at : at + _STEP], ends[at : at + _STEP])),
            np.uint64,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """SimHash of a text column as a signed bigint; a missing text counts as an empty one."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = [simhash(t.as_py() or b"", shingle_words, seed) for t in texts.cast(pa.large_binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text)


def choose_blocks(fingerprints: int, max_distance: int) -> int:
    """Smallest number of blocks with which few unrelated fingerprints meet.

    Any number above ``max_distance`` finds every link.  More blocks mean more
    keys for each fingerprint but longer ones, so fewer meetings by chance.
    """
    for blocks in range(max_distance + 3, BITS):
        agreeing = blocks - max_distance
        if comb(blocks, agreeing) * fingerprints / 2 ** (BITS * agreeing // blocks) <= 8:
            return blocks
    return BITS


def link_fingerprints(prints: DataFrame, max_distance: int = 4, blocks: int | None = None) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one bigint column ``fingerprint`` of distinct values.  Each
    link joins two fingerprints within the distance; pairs connected through
    other links are left out.
    """
    blocks = blocks or choose_blocks(prints.count(), max_distance)
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")), F.lit(i)) for i, m in enumerate(signed)])
    met = prints.select("fingerprint", F.explode(keys).alias("cell"))

    # Where very many meet, each pair of slices becomes a cell of its own.
    crowded = met.groupBy("cell").count().where(F.col("count") > CELL_ROWS)
    slices = F.ceil(F.col("count") / CELL_ROWS)
    mine = F.pmod(F.xxhash64("fingerprint"), slices)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), slices - 1),
        lambda other: F.xxhash64("cell", F.least(mine, other), F.greatest(mine, other)),
    )
    cells = met.join(crowded, "cell", "left").select(
        "fingerprint", F.explode(F.when(F.col("count").isNull(), F.array("cell")).otherwise(pairs)).alias("cell")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches):
            links = [np.array(x, np.uint64).view(np.int64) for x in zip(*_tree(group, max_distance))]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], names=["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long").distinct()


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Fingerprints of each cell that holds two or more, from batches sorted by cell."""
    prints, cells = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
        cells = np.concatenate([cells, batch.column("cell").to_numpy()])
        starts = np.flatnonzero(np.diff(cells)) + 1
        edges = np.concatenate([[0], starts])
        for i in np.flatnonzero(np.diff(edges) > 1):
            yield prints[edges[i] : edges[i + 1]]
        prints, cells = prints[edges[-1] :], cells[edges[-1] :]
    if len(prints) > 1:
        yield prints


def _tree(group: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected in ``group``, each within the distance."""
    waiting = np.unique(group.view(np.uint64))
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = np.bitwise_count(waiting ^ at) <= max_distance
            if near.any():
                found, waiting = waiting[near], waiting[~near]
                yield from ((at, x) for x in found)
                reached.extend(found)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, seed: int = 42
) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with its group.

    Columns: ``doc_id``; ``text_key``, a hash of the text; ``fingerprint`` as
    bigint; ``group_key``, the same for all rows of a group; ``component_id``,
    the smallest doc_id of the group (NULL if none of its rows has one).
    Missing and empty texts have fingerprint 0 and are linked like any other.
    """
    prints = computed_once(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint(F.col("text"), shingle_words, seed).alias("fingerprint"))
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group_key")
    )
    first = grouped.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(first, "group_key").select("fingerprint", "group_key", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "group_key", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the smallest doc_id.

    All columns stay as they are.  Of rows that share that doc_id, the one with
    the smallest hash of its text stays; a group without any doc_id keeps one
    row as well.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, seed)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    copies = groups.groupBy("group_key", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    kept = computed_once(
        copies.groupBy("group_key").agg(F.min_by(F.struct("doc_id", "text_key", "copies"), rank).alias("kept")).select("kept.*")
    ).toDF("kept_id", "kept_key", "kept_copies")
    same = docs["doc_id"].eqNullSafe(F.col("kept_id")) & (F.xxhash64(docs["text"]) == F.col("kept_key"))
    single = docs.join(kept.where("kept_copies = 1"), same, "left_semi")
    if kept.where("kept_copies > 1").isEmpty():
        return single
    repeated = docs.join(kept.where("kept_copies > 1"), same, "left_semi")
    return single.union(repeated.dropDuplicates(["doc_id", "text"]))
