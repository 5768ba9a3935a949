"""A random order for a whole collection, written as shards of equal row counts.

Two passes, as for a deck too large for one table: rows are first dealt into
buckets that fit in memory by a seeded hash, then each bucket is shuffled by
Fisher-Yates.  The buckets one after another are a uniformly random order, which
is cut into shards.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Text bytes and rows of a bucket, about.
BUCKET_BYTES = 48 << 20
BUCKET_ROWS = 200_000


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, text: str = "text") -> DataFrame:
    """Write the rows of ``docs`` in random order to ``shards`` folders under ``path`` and return them as read back.

    Each row gets ``shard`` (from 0) and ``slot``, its place in the shard (from
    0, without gaps); they replace columns of these names.  Row counts of shards
    differ by one at most; with fewer rows than shards, some stay empty.  The
    same rows and seed give the same order, however the input is partitioned.
    Rows that are equal in all columns are interchangeable.
    """
    docs = docs.drop("shard", "slot")
    row_key = F.xxhash64(F.lit(seed), *docs.columns)
    total = docs.agg(F.count("*").alias("rows"), F.sum(F.octet_length(text)).alias("bytes")).first()
    buckets = max(1, ceil((total.bytes or 0) / BUCKET_BYTES), ceil(total.rows / BUCKET_ROWS))
    keyed = docs.withColumn("_row_key", row_key).withColumn("_bucket", F.pmod("_row_key", F.lit(buckets)).cast("int"))
    sizes = dict(keyed.groupBy("_bucket").count().collect())  # one number for each bucket
    starts = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[b] for b in sorted(sizes))]).tolist()))
    least, more = divmod(total.rows, shards)
    first_rows = np.array([s * least + min(s, more) for s in range(shards)])

    def shuffle(key: tuple, bucket: pa.Table) -> pa.Table:
        number = key[0].as_py()
        order = bucket["_row_key"].to_numpy().argsort(kind="stable")
        np.random.default_rng([seed, number]).shuffle(order)  # Fisher-Yates
        places = starts[number] + np.arange(len(order))
        shard = np.searchsorted(first_rows, places, "right") - 1
        return (
            bucket.drop_columns(["_row_key", "_bucket"])
            .take(pa.array(order))
            .append_column("slot", pa.array(places - first_rows[shard]))
            .append_column("shard", pa.array(shard.astype(np.int32)))
        )

    written = StructType([*docs.schema.fields, StructField("slot", LongType()), StructField("shard", IntegerType())])
    keyed.groupBy("_bucket").applyInArrow(shuffle, written).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(written).parquet(path)
