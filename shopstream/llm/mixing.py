"""A mix of sources in stated proportions.

The words of each source are laid end to end and cut into blocks of a fixed
length.  The mix has slots for blocks, drawn at random over output shards.  The
slots of a source run through a pseudorandom permutation of its blocks, and
through another one when all are used; slots and blocks are joined by number.
So any source can be taken partly or several times, evenly and repeatably.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.shared import WORD, computed_once, if_small, word_count

BLOCK_WORDS = 1024
SHARDS = 64
#: A source is never taken more often than this.
MOST_TIMES = 3
#: Documents of a source that are laid end to end by one task, about.
_STRETCH_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Words that each source gives to the mix: ``source``, ``source_size``, ``number``, ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, a
    missing one last, take the weights in turn and share the sum of all sizes.
    A target stops at ``MOST_TIMES`` its source's size, and what is over goes to
    the others by weight.  The table has one short row for each source.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    by_limit = everything.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    over = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    level = (over("source_size", everything) - over("most", by_limit)) / (over("weight", everything) - over("weight", by_limit))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.array(*map(F.lit, weights))[F.col("number") % len(weights)].cast("double"))
        .withColumn("most", MOST_TIMES * F.col("source_size"))
        # Words for each unit of weight if just the sources before this one stop at
        # their limit: this grows as long as they have to, and falls after that.
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", "number", F.least("most", F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each ``index`` in a pseudorandom permutation of ``range(count)``, one for each ``key``.

    A Feistel network permutes the next larger power of four; places outside of
    the range are permuted again until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(count, 2)) / 2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    place, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = place[todo] >> half[todo], place[todo] & low[todo]
        for turn in range(4):
            seed = key[todo].astype(np.uint64) * np.uint64(8) + np.uint64(turn)
            left, right = right, left ^ (_mixed(right + _mixed(seed + np.uint64(1))) & low[todo])
        place[todo] = left << half[todo] | right
        todo = todo[place[todo] >= count[todo].astype(np.uint64)]
    return place.astype(np.int64)


def draw_slots(targets: DataFrame, seed: int, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """Slots of the mix: ``shard``, ``source``, ``epoch``, ``block`` and ``block_take``, the words taken from its start.

    The slots of a source add up to its target exactly.
    """

    @F.arrow_udf("array<long>")
    def starts(numbers: pa.Array, slots: pa.Array) -> pa.Array:
        drawn = (
            np.random.default_rng([seed, n]).multinomial(m, np.full(shards, 1 / shards))
            for n, m in zip(numbers.to_pylist(), slots.to_pylist())
        )
        return pa.array([[0, *np.cumsum(counts).tolist()] for counts in drawn], pa.list_(pa.int64()))

    @F.arrow_udf("long")
    def place(index: pa.Array, count: pa.Array, number: pa.Array, epoch: pa.Array) -> pa.Array:
        key = _mixed(number.to_numpy().astype(np.uint64) + np.uint64(seed << 32)) + epoch.to_numpy().astype(np.uint64)
        return pa.array(permuted(index.to_numpy(), count.to_numpy(), key))

    size, words = F.col("source_size"), F.round("target").cast("long")
    full, epochs, rest = F.expr(f"source_size div {block_words}"), F.col("words") - F.col("words") % size, F.col("words") % size
    plan = (
        targets.where("source_size > 0")
        .withColumn("words", words)
        .select(
            "source", "source_size", "number",
            full.alias("full"),
            F.ceil(size / block_words).alias("blocks"),
            (epochs / size).cast("long").alias("epochs"),
            rest.alias("rest"),
        )
        .withColumn("slots", F.col("epochs") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
        .withColumn("starts", starts("number", "slots"))
    )
    ranges = plan.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).select(
        *[c for c in plan.columns if c != "starts"], "shard", F.col("starts")[F.col("shard")].alias("first"), F.col("starts")[F.col("shard") + 1].alias("end")
    )
    turn = F.col("slot") % F.col("blocks")
    length = F.least(F.lit(block_words), size - F.col("block") * block_words)
    return (
        ranges.where("end > first")
        .repartition("number", "shard")
        .withColumn("slot", F.explode(F.sequence("first", F.col("end") - 1)))
        .withColumn("epoch", F.expr("slot div blocks"))
        # the last, shorter block keeps its place, so that all others are full
        .withColumn("block", F.when(turn < F.col("full"), place(turn, F.greatest("full", turn + 1), F.col("number"), F.col("epoch"))).otherwise(turn))
        .withColumn("block_take", F.when(F.col("epoch") < F.col("epochs"), length).otherwise(F.least(length, F.col("rest") - turn * block_words)))
        .select("shard", "source", "epoch", "block", "block_take")
    )


def lay_out(docs: DataFrame) -> DataFrame:
    """All documents with ``size`` and ``first``, the place of their first word among their source's words.

    Rows equal in doc_id, source and text are told apart by ``copy``, from 0 to
    ``copies`` - 1.  A source's documents are ordered within stretches that one
    task can sort; each stretch begins where those before it end.
    """
    rows = computed_once(
        docs.groupBy("doc_id", "source", F.xxhash64("text").alias("text_key"))
        .agg(F.max(word_count(F.col("text"))).alias("size"), F.count("*").alias("copies"))
        # in two steps, so that no array grows with the number of copies
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(_STRETCH_ROWS).cast("long"))))
        .withColumn("copy", F.explode(F.sequence("copy", F.least(F.col("copy") + _STRETCH_ROWS, "copies") - 1)))
    )
    stretches = rows.count() // _STRETCH_ROWS + 1
    rows = rows.withColumn("stretch", F.pmod(F.xxhash64("doc_id", "text_key", "copy"), F.lit(stretches)))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        rows.groupBy("source", "stretch")
        .agg(F.sum("size").alias("words"))
        .select(
            F.col("source").alias("of_source"),
            F.col("stretch").alias("of_stretch"),
            F.coalesce(F.sum("words").over(before), F.lit(0)).alias("begin"),
        )
    )
    within = Window.partitionBy("source", "stretch").orderBy("doc_id", "text_key", "copy").rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("stretch") == F.col("of_stretch"))
    return (
        rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(if_small(begins), same)
        .select("doc_id", "text_key", "source", "copy", "copies", "size", (F.col("begin") + F.col("inside")).alias("first"))
    )


def mix(docs: DataFrame, weights: Sequence[int], seed: int = 0, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of each document, and the targets of the sources.

    First table: a row for each slot that a document has words in, with
    ``doc_id``, ``text_key`` (a hash of the text), ``source``, ``copy``,
    ``copies``, ``size``, ``shard``, ``epoch``, ``from_word`` and ``to_word``
    (exclusive).  Documents of which nothing is taken, such as empty ones, have
    one row without a slot.  Repeated rows are documents of their own, numbered
    by ``copy``; a missing source is a source.  The same documents and seed give
    the same mix.
    """
    laid = computed_once(lay_out(docs))
    targets = computed_once(source_targets(laid, weights))
    slots = draw_slots(targets, seed, block_words, shards).withColumnRenamed("source", "slot_source")
    touched = F.sequence(F.expr(f"first div {block_words}"), F.expr(f"(first + size - 1) div {block_words}"))
    pieces = laid.withColumn("piece_block", F.explode_outer(F.when(F.col("size") > 0, touched)))
    begin = F.col("piece_block") * block_words
    same = F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("piece_block") == F.col("block"))
    start = F.greatest(F.lit(0), begin - F.col("first"))
    end = F.least("size", begin + F.col("block_take") - F.col("first"))
    drawn = (
        pieces.join(slots, same, "left")
        .withColumn("from_word", start)
        .withColumn("to_word", end)
        .withColumn("used", F.col("shard").isNotNull() & (F.col("to_word") > F.col("from_word")))
        .select(
            "doc_id", "text_key", "source", "copy", "copies", "size",
            *[F.when(F.col("used"), F.col(c)).alias(c) for c in ("shard", "epoch", "from_word", "to_word")],
        )
    )
    return drawn, targets


def mixed_documents(docs: DataFrame, weights: Sequence[int], seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them, with all their columns.

    A document taken several times has several rows.  One taken whole keeps its
    text; of others, each row has a passage.  ``n_chars``, if present, follows.
    Of rows equal in doc_id, source and text, one lends its other columns to all.
    """
    drawn, _ = mix(docs, weights, seed)
    keys = ["doc_id", "text_key", "source"]
    parts = F.array_sort(F.collect_list(F.struct("from_word", "to_word")))
    taken = (
        drawn.where("to_word is not null")
        .groupBy(*keys, "copy", "copies", "size", "epoch")
        .agg(F.sum(F.col("to_word") - F.col("from_word")).alias("words"), parts.alias("parts"))
        .select(
            *[F.col(k).alias(f"taken_{k}") for k in keys],
            (F.col("copies") > 1).alias("repeated"),
            (F.col("words") == F.col("size")).alias("whole"),
            F.explode(F.when(F.col("words") == F.col("size"), F.slice("parts", 1, 1)).otherwise(F.col("parts"))).alias("part"),
        )
    )
    names = docs.columns
    rows = lambda df: df.select(F.struct(*names).alias("doc"))
    same = (
        F.col("doc.doc_id").eqNullSafe(F.col("taken_doc_id"))
        & F.col("doc.source").eqNullSafe(F.col("taken_source"))
        & (F.xxhash64("doc.text") == F.col("taken_text_key"))
    )
    words = F.regexp_extract_all("doc.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    passage = F.array_join(F.slice(words, F.col("part.from_word") + 1, F.col("part.to_word") - F.col("part.from_word")), "")
    text = F.when(F.col("whole"), F.col("doc.text")).otherwise(F.regexp_replace(passage, r"[\x20\x09-\x0D]+$", ""))
    if drawn.where("copies > 1").isEmpty():
        joined = rows(docs).join(taken, same)
    else:
        repeats = rows(docs).join(taken.where("repeated"), same, "left_semi").select("doc.*").dropDuplicates(["doc_id", "source", "text"])
        joined = rows(docs).join(taken.where("not repeated"), same).union(rows(repeats).join(taken.where("repeated"), same))
    joined = joined.withColumn("taken_text", text)
    changed = {"text": F.col("taken_text")}
    if "n_chars" in names:
        changed["n_chars"] = F.length("taken_text").cast(docs.schema["n_chars"].dataType)
    return joined.select(*[changed.get(n, F.col(f"doc.`{n}`")).alias(n) for n in names])
