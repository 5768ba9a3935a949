"""Groups of documents that share nearly all of their word n-grams: an exact set similarity join.

Two documents are linked if the Jaccard similarity of their sets of word n-grams
(shingles) reaches a threshold; everything that links connect is one group.

Sets are not compared pair by pair.  Similar sets differ little, so among the
first few shingles of both, in any fixed order, there is a common one: each set is
listed under those only, the rarest first.  A list is sorted by position, as two
sets whose common shingle comes late in both have missed each other too often
before it; the search skips that whole part of the list.  Sets that may be similar
by all this form a neighbourhood, whose full sets meet once.  There, the overlaps
of one set with all others are derived from those of a set much like it: only the
few shingles in which the two differ are looked up.

Sets above ``PART_SHINGLES`` are listed in parts.  If two sets are similar, they
are so in at least one part, as their differences can't be above average in all.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.shared import computed_once, if_small
from shopstream.session import checkpoint_root

PART_SHINGLES = 250
#: Shingles in more than one of so many documents come last in the order that lists go by.
COMMON_SHARE = 500
#: List entries, and shingles of full sets, that meet in one task.
MOST_ENTRIES = 50_000
MOST_SHINGLES = 4_000_000
_CHUNK_ROWS = 10_000


class _WordHashes(dict):
    """Hash of each word, worked out when it is first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = xxhash.xxh64_intdigest(word)
        return self[word]


def shingle_set(text: bytes, words: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; with fewer words, of all of them as one."""
    found = text.lower().split()
    if not found:
        return np.empty(0, np.int64)
    of_words = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    words = min(words, len(found))
    shingles = np.zeros(len(found) - words + 1, np.uint64)
    for i in range(words):  # the order and the number of words count
        shingles = (shingles ^ of_words[i : i + len(shingles)]) * np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles.view(np.int64))


def _key(shingles: np.ndarray) -> int | None:
    """Hash of a set; None for an empty one, which is linked with nothing."""
    return np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).view(np.int64).item() if len(shingles) else None


def _sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    hashes = _WordHashes()
    return [shingle_set(t.as_py() or b"", words, hashes) for t in batch.column("text").cast(pa.large_binary())]


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``node`` (a hash of the set, NULL if empty) and ``n_shingles`` of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch, words)
            columns = [pa.array([_key(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "text_key")), *columns], names=["doc_id", "text_key", "node", "n_shingles"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, f"doc_id {id_type}, text_key long, node long, n_shingles long")


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles in more than one of ``COMMON_SHARE`` documents, the rarest first.

    What is common among all documents is so in some stretch of them, so each
    stretch reports only its own common ones.  There are at most
    ``COMMON_SHARE`` times as many as a document has on average.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                sets += _sets(batch, words)
            if sets and (batch is None or len(sets) >= _CHUNK_ROWS):
                found, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts > max(1, len(sets) // COMMON_SHARE)
                yield pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(counts[often])], names=["shingle", "found"])
                sets = []

    least = docs.count() / COMMON_SHARE
    counted = docs.select("text").mapInArrow(run, "shingle long, found long").groupBy("shingle").agg(F.sum("found").alias("found"))
    rows = counted.where(F.col("found") > least).orderBy("found", "shingle").select("shingle").toArrow()
    return rows["shingle"].to_numpy()


def _part_counts(size: int, percent: int) -> set[int]:
    """Numbers of parts in which a set is listed: its own, and that of smaller sets it may be similar to."""
    return {1 << max(0, ceil(n / PART_SHINGLES) - 1).bit_length() for n in (size, -(-percent * size // 100))}


def list_entries(shingles: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """Rows (cell, position, size of the part, two bitmaps) under which a set is listed.

    ``ranks`` order the shingles, rarest first.  The bitmaps hold the parity of
    the number of shingles at each of 128 places: two parts differ in at least as
    many shingles as their bitmaps do in bits.
    """
    rows = []
    for parts in _part_counts(len(shingles), percent):
        part = shingles & (parts - 1)
        order = np.lexsort((shingles, ranks, part))
        sizes = np.bincount(part, minlength=parts)
        position = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = part[order]
        odd = np.bincount(part * 128 + (shingles[order] >> 20 & 127), minlength=parts * 128).astype(np.uint8) & 1
        bitmaps = np.packbits(odd).view(np.int64).reshape(-1, 2)
        first = position <= sizes[part] - -(-percent * sizes[part] // 100)
        part = part[first]
        rows.append(np.column_stack([shingles[order][first] ^ parts << 48, position[first], sizes[part], bitmaps[part]]))
    return np.concatenate(rows)


def _entries(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    by_value = np.argsort(common)
    values = common[by_value]
    names = ["node", "cell", "position", "size", "bits1", "bits2"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies within a task are listed once
        for batch in batches:
            nodes, rows = [], [np.empty((0, 5), np.int64)]
            for shingles in _sets(batch, words):
                node = _key(shingles)
                if node is None or node in seen:
                    continue
                seen.add(node)
                ranks = np.zeros(len(shingles), np.int64)
                if len(values):
                    place = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
                    ranks = np.where(values[place] == shingles, by_value[place] + 1, 0)
                rows.append(list_entries(shingles, ranks, percent))
                nodes.append(np.full(len(rows[-1]), node))
            columns = np.concatenate(rows).T
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *nodes])), *map(pa.array, columns.copy())], names=names)

    return docs.select("text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of complete cells, from batches sorted by cell and slice, with the edges between cells."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest else table
        cell, piece = table["cell"].to_numpy(), table["slice"].to_numpy()
        edges = np.flatnonzero((cell[1:] != cell[:-1]) | (piece[1:] != piece[:-1])) + 1
        if len(edges):
            yield table.slice(0, edges[-1]), np.concatenate([[0], edges])
        rest = table.slice(edges[-1] if len(edges) else 0)
    if rest:
        yield rest, np.array([0, len(rest)])


def _reaching(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what ``near(at, others)`` connects among ``count`` nodes, without trying all pairs."""
    waiting = np.arange(count)
    while len(waiting) > 1:
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            close = near(at, waiting)
            yield from ((at, other) for other in waiting[close].tolist())
            reached.extend(waiting[close].tolist())
            waiting = waiting[~close]


def neighbours(position: np.ndarray, size: np.ndarray, bits: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links among the entries of one list, sorted by position, that may be similar sets."""

    def near(at: int, others: np.ndarray) -> np.ndarray:
        # Partners are at most 100 / percent times as large, which bounds how late the common shingle may come.
        latest = (100 - percent) * size[at] // percent - position[at]
        end = np.searchsorted(position[others], latest, "right")
        close = np.zeros(len(others), bool)
        others = others[:end]
        differ = np.bitwise_count((bits[others] ^ bits[at]).view(np.uint64)).sum(1, dtype=np.int64)
        differ = np.maximum(np.maximum(differ, np.abs(size[others] - size[at])), position[others] + position[at])
        close[:end] = (100 + percent) * differ <= (100 - percent) * (size[others] + size[at])
        return close

    return _reaching(len(position), near)


def similar_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which similar ones connect: 100 times the common shingles reach ``percent`` of all."""
    size = np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    shared, known = np.zeros(len(sets), np.int64), np.empty(0, np.int64)

    def holders(shingles: np.ndarray) -> np.ndarray:
        """How many of the shingles each set has."""
        starts, ends = np.searchsorted(values, shingles, "left"), np.searchsorted(values, shingles, "right")
        found = np.repeat(starts - np.cumsum(ends - starts) + (ends - starts), ends - starts) + np.arange((ends - starts).sum())
        return np.bincount(owners[found], minlength=len(sets))

    def near(at: int, others: np.ndarray) -> np.ndarray:
        nonlocal shared, known
        new = np.setdiff1d(sets[at], known, assume_unique=True)
        gone = np.setdiff1d(known, sets[at], assume_unique=True)
        if len(new) + len(gone) < size[at]:
            shared = shared + holders(new) - holders(gone)
        else:
            shared = holders(sets[at])
        known = sets[at]
        both = shared[others]
        return 100 * both >= percent * (size[others] + size[at] - both)

    return _reaching(len(sets), near)


def _meet(rows: DataFrame, weight: Column, most: int, find: Callable[[pa.Table], Callable[[int, int], Iterable[tuple[int, int]]]]) -> DataFrame:
    """Links ``(a, b)`` that connect the nodes which ``find`` links within each ``cell`` of ``rows``.

    A cell that weighs over ``most`` is dealt into slices.  After links within
    slices are found, most of its nodes are connected already; only the others
    have to meet all slices.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _whole_cells(batches):
            nodes, links = table["node"].to_numpy(), find(table)
            ends = np.append(edges[1:], len(nodes))
            pairs = [(a + i, a + j) for a, b in zip(edges.tolist(), ends.tolist()) if b - a > 1 for i, j in links(a, b)]
            if pairs:
                a, b = nodes[np.array(pairs).T]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def links(placed: DataFrame) -> DataFrame:
        order = ["cell", "slice", *[c for c in ("position",) if c in rows.columns]]
        return placed.repartition("cell", "slice").sortWithinPartitions(*order).mapInArrow(run, "a long, b long").where("a != b").distinct()

    heavy = computed_once(rows.groupBy("cell").agg(F.ceil(F.sum(weight) / most).alias("slices")).where("slices > 1"))
    if heavy.isEmpty():
        return links(rows.withColumn("slice", F.lit(0)))
    mine = F.when(F.col("slices").isNull(), 0).otherwise(F.pmod(F.xxhash64("node"), F.col("slices"))).cast("int")
    placed = rows.join(if_small(heavy), "cell", "left").withColumn("slice", mine)
    found = computed_once(links(placed.drop("slices")))
    roots = connected_components(found).withColumnRenamed("node", "of_node")
    crowd = placed.where("slices is not null").join(roots, F.col("node") == F.col("of_node"), "left").withColumn("root", F.coalesce("root", "node"))
    largest = crowd.groupBy("cell", "root").count().groupBy("cell").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    crowd = crowd.join(if_small(largest), "cell")
    everywhere = F.sequence(F.lit(0), F.col("slices").cast("int") - 1)
    again = crowd.withColumn("slice", F.explode(F.when(F.col("root") == F.col("largest"), F.array("slice")).otherwise(everywhere)))
    return found.union(links(again.select(*rows.columns, "slice")))


def _stored(df: DataFrame) -> DataFrame:
    """``df``, written to the shared checkpoint folder as Parquet and read back."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/similar-sets/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _find_neighbours(percent: int) -> Callable:
    def find(table: pa.Table) -> Callable:
        position, size, first, second = (table[c].to_numpy() for c in ("position", "size", "bits1", "bits2"))
        bits = np.column_stack([first, second])
        return lambda a, b: neighbours(position[a:b], size[a:b], bits[a:b], percent)

    return find


def _find_similar(percent: int) -> Callable:
    def find(table: pa.Table) -> Callable:
        lists = table["shingles"].combine_chunks()
        starts, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        return lambda a, b: similar_sets([values[starts[i] : starts[i + 1]] for i in range(a, b)], percent)

    return find


def _full_sets(docs: DataFrame, sets: DataFrame, neighbourhoods: DataFrame, words: int) -> DataFrame:
    """The shingles of each node in a neighbourhood (``cell``), from one document that has them."""
    chosen = (
        sets.join(if_small(neighbourhoods), "node")
        .groupBy("cell", "node")
        .agg(F.min_by(F.struct("doc_id", "text_key"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("of"))
        .select("cell", "node", F.col("of.doc_id").alias("of_id"), F.col("of.text_key").alias("of_text"))
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            new = [i for i, node in enumerate(batch.column("node").to_pylist()) if not (node in seen or seen.add(node))]
            batch = batch.take(pa.array(new, pa.int64()))
            shingles = pa.array(_sets(batch, words), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("cell"), batch.column("node"), shingles], names=["cell", "node", "shingles"])

    same = docs["doc_id"].eqNullSafe(F.col("of_id")) & (F.xxhash64(docs["text"]) == F.col("of_text"))
    return docs.select("doc_id", "text").join(if_small(chosen), same).select("cell", "node", "text").mapInArrow(run, "cell long, node long, shingles array<long>")


def similar_documents(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest doc_id that links reach, itself included.
    Only A to Z are lower-cased.  Missing texts and texts without words have an
    empty set and are linked with nothing.  Repeated rows are copies of each
    other; a row without a doc_id is grouped like any other, but never names its
    group.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sets = computed_once(document_sets(docs, words))
    entries = _stored(_entries(docs, words, percent, common_shingles(docs, words)))
    near = connected_components(_meet(entries, F.lit(1), MOST_ENTRIES, _find_neighbours(percent)))
    neighbourhoods = near.union(near.select("root", "root").distinct()).toDF("node", "cell")
    full = _stored(_full_sets(docs, sets, neighbourhoods, words))
    roots = connected_components(_meet(full, F.size("shingles"), MOST_SHINGLES, _find_similar(percent)))

    known = sets.where("node is not null")
    grouped = (
        known.groupBy("node").agg(F.min("doc_id").alias("first_id"))
        .join(roots, "node", "left")
        .select("node", "first_id", F.coalesce("root", "node").alias("group"))
    )
    first = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "group").select("node", "component_id")
    alone = sets.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return known.join(named, "node").select("doc_id", "n_shingles", "component_id").union(alone)
