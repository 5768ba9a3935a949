"""The text, page and vector jobs: each reads its table under a data folder and returns its result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (
    fill_in_middle,
    html_text,
    lexical_search,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    similar_sets,
    toxicity,
    vector_search,
)
from shopstream.llm.measures import text_measures
from shopstream.llm.shared import computed_once, if_small
from shopstream.session import dataset_root, prepare
from shopstream.sources.tables import read_table

#: Weights of sources in the training mix, in turn.
MIX_WEIGHTS = (5, 2, 1)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document, with its fingerprint in hexadecimal digits."""
    docs = read_table(prepare(spark), data_dir, "documents")
    return near_duplicates.near_duplicate_groups(docs, shingle_words=4, max_distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the adaptive quality rules keep it."""
    docs = read_table(prepare(spark), data_dir, "documents")
    measured = computed_once(docs.select("doc_id", "lang", "source", text_measures(F.col("text")).alias("measures")))
    return quality_rules.judge(measured, quality_rules.adaptive_limits(measured)).select(
        "doc_id",
        *[f"measures.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed",
        "kept",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from its text and from its site and section."""
    prepare(spark)
    return quality_classifier.quality_scores(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, positions, and a hash of the positions of the base kinds."""
    docs = read_table(prepare(spark), data_dir, "documents")
    found = docs.select("doc_id", pii.find_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"] < len(pii.BASE_KINDS))
    return found.select(
        "doc_id",
        *[
            F.size(pii.spans_of_kind(F.col("found"), i)).cast("long").alias(f"n_{kind.name}")
            for i, kind in enumerate(pii.BASE_KINDS)
        ],
        F.sha2(pii.describe_spans(base), 256).alias("base_sha256"),
        pii.describe_spans(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    prepare(spark)
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def pages_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(prepare(spark), data_dir, "pages")
    return pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in 40 shards: where each one went, with a checksum of the stored text."""
    docs = read_table(prepare(spark), data_dir, "documents")
    path = dataset_root(spark, data_dir, "shuffled", uuid.uuid4().hex)
    stored = F.coalesce(F.col("text"), F.lit(""))
    return sharding.write_shards(docs, path, shards=40, seed=20_240).select(
        "doc_id",
        (F.octet_length(stored) + 16).cast("long").alias("size"),
        F.crc32(stored).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors most similar to each hundredth one, by inner product in steps of 1/1024."""
    table = read_table(prepare(spark), data_dir, "embeddings").where(vector_search.usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = computed_once(table.select(F.col("vec_id").cast("long"), steps.alias("vector")))
    return vector_search.exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document, with its source's size and target."""
    drawn, targets = mixing.mix(read_table(prepare(spark), data_dir, "documents"), MIX_WEIGHTS)
    taken = drawn.groupBy("doc_id", "text_key", "source", "copy", "size").agg(
        F.coalesce(F.sum(F.col("to_word") - F.col("from_word")), F.lit(0)).alias("taken")
    )
    of = if_small(targets.select(F.col("source").alias("of_source"), "source_size", "target"))
    return taken.join(of, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words that hold no text twice, nor near copies of it."""
    docs = read_table(prepare(spark), data_dir, "documents")
    folded = F.lower("text")
    near = near_duplicates.near_duplicate_groups(docs.select("doc_id", folded.alias("text")), shingle_words=4, max_distance=4)
    return packing.pack_documents(docs, cluster=folded, capacity=2048, near=near)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that best match the words of each benchmark item."""
    docs = read_table(prepare(spark), data_dir, "documents")
    index = lexical_search.write_index(docs, dataset_root(spark, data_dir, "lexical_index", uuid.uuid4().hex))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k=10)


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with checksums of the new text and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(read_table(prepare(spark), data_dir, "documents"), seed=1)
    original = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of documents that share at least 90 of 100 three-word shingles, of every document."""
    return similar_sets.similar_documents(read_table(prepare(spark), data_dir, "documents"), words=3, percent=90)
