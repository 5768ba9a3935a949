"""What the text operators have in common: word rules and results kept between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.session import checkpoint_root

#: A word is a run of anything but ASCII white space (blank, tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a missing one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def computed_once(df: DataFrame) -> DataFrame:
    """``df``, written to the shared checkpoint folder so that later steps read it.

    Cuts the lineage: a lost executor costs a re-read of that folder, never a
    second run of the steps before.  Meant for narrow tables (ids and numbers).
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


#: Rows up to which a table of group statistics is sent to every executor.
SMALL_TABLE_ROWS = 100_000


def if_small(statistics: DataFrame) -> DataFrame:
    """``statistics`` (one short row for each group), marked for a broadcast if its row count allows it.

    Larger tables are joined by shuffle, where skewed keys are split.
    """
    known = computed_once(statistics)
    return F.broadcast(known) if known.count() <= SMALL_TABLE_ROWS else known


def held_out(row_id: Column) -> Column:
    """A fixed fifth of all rows that no model learns from, to measure it on."""
    return F.coalesce(F.crc32(row_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """About ``most_rows`` labelled documents that models may learn from, or all if there are fewer.

    Returns ``doc_id``, ``text``, the other columns of ``docs`` and ``label`` as
    a double column of that name.  The choice depends on ids only.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max(label).cast("double").alias("learned_label")
    )
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The chosen ids are as few as the sample, so the texts need not be shuffled for them.
    return docs.join(F.broadcast(chosen), "doc_id").withColumnRenamed("learned_label", label)
