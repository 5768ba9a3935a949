"""From raw documents to packed training sequences, in stages that each store their result.

Every stage takes ``(spark, docs, data_dir)``: the documents that the stage
before it left, and the folder of the original tables.  All but the last return
the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.jobs import MIX_WEIGHTS
from shopstream.llm.mixing import mixed_documents
from shopstream.llm.near_duplicates import keep_one_per_group
from shopstream.llm.packing import pack_documents
from shopstream.llm.pii import mask_documents
from shopstream.llm.quality_rules import keep_good
from shopstream.session import dataset_root, prepare
from shopstream.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what the adaptive quality rules accept."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source what its weight asks for: passages, whole documents, or several copies."""
    return mixed_documents(docs, MIX_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 words, never twice from one document's copies."""
    return pack_documents(docs, cluster=docs["doc_id"], capacity=2048)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents table; returns the packed sequences.

    Each stage's result is written under the shared checkpoint folder, so a lost
    executor never costs more than the stage it worked on.
    """
    docs = read_table(prepare(spark), data_dir, "documents")
    folder = dataset_root(spark, data_dir, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
