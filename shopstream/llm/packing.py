"""Documents packed into training sequences of a fixed number of words.

Best fit with conflicts: open sequences ("bins") are kept in order of the room
left.  Each carries a bitmap of the duplicate clusters in it and one of how
often each source is in it.  A document goes to the fullest bin that has room
and no conflict; the search moves on to the next roomier bin until one is found.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shopstream.llm.shared import WORD, word_count

#: Documents and text bytes that are packed together, about.
GROUP_ROWS = 10_000
GROUP_BYTES = 48 << 20
_WORD = re.compile(WORD)


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int, per_source: int) -> list[int]:
    """Bin of each document; no size may exceed ``capacity``.

    Documents are placed from the largest down.  No bin gets two of a cluster or
    more than ``per_source`` of a source.
    """
    _, sources = np.unique(sources, return_inverse=True)
    _, clusters, members = np.unique(clusters, return_inverse=True, return_counts=True)
    bits = np.cumsum(members > 1) - 1  # a cluster of one document conflicts with nothing
    order: list[tuple[int, int]] = []  # room left and number of each open bin
    held: list[list[int]] = []  # bitmaps of each bin: clusters, sources
    bins = [0] * len(sizes)
    copies, ended = None, {}  # size and cluster of the last document, and where the search for each source of such ended
    for i in np.lexsort((clusters, -sizes)).tolist():
        size, place = int(sizes[i]), int(sources[i]) * per_source
        cluster = 1 << int(bits[clusters[i]]) if members[clusters[i]] > 1 else 0
        full = 1 << place + per_source - 1
        # Copies of one text come one after another; what was passed over for one is no use for the next of its source.
        if copies != (size, clusters[i]):
            copies, ended = (size, clusters[i]), {}
        at = bisect_left(order, ended.get(place, (size, -1)))
        while at < len(order) and (held[order[at][1]][0] & cluster or held[order[at][1]][1] & full):
            at += 1
        if at < len(order):
            ended[place] = order[at]
            room, bins[i] = order.pop(at)
        else:
            ended[place] = (capacity, len(held))
            room, bins[i] = capacity, len(held)
            held.append([0, 0])
        bitmaps = held[bins[i]]
        bitmaps[0] |= cluster
        used = bitmaps[1] >> place & (1 << per_source) - 1
        bitmaps[1] |= (used << 1 | 1) << place
        if room > size:
            insort(order, (room - size, bins[i]))
    return bins


def pack_documents(
    docs: DataFrame, cluster: Column, capacity: int = 2048, per_source: int = 4, near: DataFrame | None = None
) -> DataFrame:
    """Sequences of at most ``capacity`` words: a row for each piece of a document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``cluster`` says which
    documents count as duplicates of each other (NULL: of nothing).  ``near``
    unites clusters: the result of ``near_duplicate_groups`` for the same rows
    with ``cluster`` as their text.  Columns:
    ``bin_id``; ``position`` in the bin, from 0; ``doc_id``; ``source``;
    ``first_word`` of the piece; ``n_words``; ``text``.  Longer documents fill
    bins of their own and only their rest shares one.  Documents without words
    need no room: one row each, with a NULL bin.  Nothing is dropped, repeated
    rows are packed like others, and a missing source counts as one source.

    Documents are dealt at random into groups that fit in memory, each packed by
    one task, so every source and cluster is spread over all tasks.
    """
    total = docs.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    groups = max(1, ceil(total.rows / GROUP_ROWS), ceil((total.bytes or 0) / GROUP_BYTES))
    own = F.xxhash64(F.lit("no cluster"), "doc_id", "text")
    rows = docs.select(
        "doc_id",
        "source",
        "text",
        word_count(F.col("text")).alias("n_words"),
        F.when(cluster.isNotNull(), F.xxhash64(cluster)).otherwise(own).alias("cluster"),
    )

    def dealt(rows: DataFrame, content: str) -> GroupedData:
        return rows.groupBy(F.pmod(F.xxhash64(F.lit("group"), "doc_id", content), F.lit(groups)).alias("packing_group"))

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        return _pack_group(key[0].as_py(), group, capacity, per_source)

    def pack_united(key: tuple, group: pa.Table, near: pa.Table) -> pa.Table:
        return pack(key, _unite_clusters(group, near))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"bin_id long, position int, doc_id {id_type}, source string, first_word long, n_words long, text string"
    if near is None:
        return dealt(rows, "text").applyInArrow(pack, schema)
    # Both sides are dealt alike, so the texts are shuffled once and not for a join as well.
    near = near.select("doc_id", F.col("text_key").alias("cluster"), "group_key")
    return dealt(rows, "cluster").cogroup(dealt(near, "cluster")).applyInArrow(pack_united, schema)


def _unite_clusters(group: pa.Table, near: pa.Table) -> pa.Table:
    """``group`` with the ``group_key`` of each cluster that ``near`` knows in its place."""
    clusters = group["cluster"].to_numpy()
    known, first = np.unique(near["cluster"].to_numpy(), return_index=True)
    if len(known):
        place = np.minimum(np.searchsorted(known, clusters), len(known) - 1)
        clusters = np.where(known[place] == clusters, near["group_key"].to_numpy()[first][place], clusters)
    return group.set_column(group.column_names.index("cluster"), "cluster", pa.array(clusters))


def _pack_group(number: int, group: pa.Table, capacity: int, per_source: int) -> pa.Table:
    sizes = group["n_words"].to_numpy()
    rest = np.flatnonzero(sizes % capacity)
    sources = group["source"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    bins = best_fit(sizes[rest] % capacity, sources[rest], group["cluster"].to_numpy()[rest], capacity, per_source)
    rows, placed, starts, lengths = [rest], [np.array(bins, np.int64)], [sizes[rest] // capacity * capacity], [sizes[rest] % capacity]
    used = max(bins, default=-1) + 1
    for i in np.flatnonzero(sizes >= capacity).tolist():  # whole bins of long documents
        count = int(sizes[i]) // capacity
        rows.append(np.full(count, i))
        placed.append(np.arange(used, used + count))
        starts.append(np.arange(count) * capacity)
        lengths.append(np.full(count, capacity))
        used += count
    empty = np.flatnonzero(sizes == 0)
    rows, placed, starts, lengths = (
        np.concatenate([*x, y]) for x, y in ((rows, empty), (placed, np.full(len(empty), -1)), (starts, 0 * empty), (lengths, 0 * empty))
    )
    order = np.lexsort((starts, rows, placed))
    rows, placed, starts, lengths = (x[order] for x in (rows, placed, starts, lengths))
    first = np.flatnonzero(np.diff(placed, prepend=-2))
    position = np.arange(len(placed)) - np.repeat(first, np.diff([*first, len(placed)]))
    taken = group.select(["doc_id", "source"]).take(pa.array(rows))
    none = placed < 0
    return pa.table(
        {
            "bin_id": pa.array((number << 32) + placed, mask=none),
            "position": pa.array(position.astype(np.int32), mask=none),
            "doc_id": taken["doc_id"],
            "source": taken["source"],
            "first_word": pa.array(starts),
            "n_words": pa.array(lengths),
            "text": _cut(group["text"], rows, lengths < sizes[rows], starts, lengths),
        }
    )


def _cut(texts: pa.ChunkedArray, rows: np.ndarray, split: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.ChunkedArray:
    """The text of each piece: that of its row, or the words it holds of a row that was split."""
    pieces, index, current = [], rows.copy(), -1
    places = np.flatnonzero(split)
    for i in places[np.argsort(rows[places], kind="stable")].tolist():
        if rows[i] != current:
            current, text = rows[i], texts[int(rows[i])].as_py()
            spans = [m.span() for m in _WORD.finditer(text)]
        index[i] = len(texts) + len(pieces)
        pieces.append(text[spans[starts[i]][0] : spans[starts[i] + lengths[i] - 1][1]])
    return pa.chunked_array([*texts.chunks, pa.array(pieces, texts.type)]).take(pa.array(index))
