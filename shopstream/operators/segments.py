"""Customers grouped by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.aggregates import PURCHASE

MEASURES = ["recency_days", "frequency", "monetary"]
_DAY = 86_400_000_000
#: Starting points that are tried until every segment has customers.
_TRIES = 20


def purchase_habits(events: DataFrame) -> DataFrame:
    """One row per buying customer: ``user_id``, ``recency_days``, ``frequency`` and ``monetary``.

    ``recency_days`` are whole days from the customer's last purchase to the
    latest of all, ``monetary`` is the sum of known prices, refunds included.
    """
    bought = events.where((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    customers = bought.groupBy("user_id").agg(
        F.unix_micros(F.max("event_time")).alias("last"),
        F.count("*").alias("frequency"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("monetary"),
    )
    latest = customers.agg(F.max("last").alias("latest"))
    return customers.join(F.broadcast(latest)).select(  # a single row
        "user_id", F.expr(f"(latest - last) div {_DAY}").cast("int").alias("recency_days"), "frequency", "monetary"
    )


def segment(customers: DataFrame, segments: int = 4) -> DataFrame:
    """Add ``segment``, from 1 (spends most on average) to ``segments``.

    The measures are brought to a common scale and grouped by k-means, so
    customers of a segment are alike in all three.  Customers with equal measures
    share a segment.  With fewer different customers than segments, each kind is a
    segment.  ``customers`` is read many times and should be a stored table.
    """
    kinds = customers.select(*MEASURES).distinct().limit(segments + 1).count()
    if kinds == 0:
        return customers.withColumn("segment", F.lit(None).cast("int"))
    numbers = VectorAssembler(inputCols=MEASURES, outputCol="measures")
    measured = numbers.transform(customers.select("user_id", *[F.col(c).cast("double").alias(c) for c in MEASURES], F.col("monetary").alias("spent")))
    scaled = StandardScaler(inputCol="measures", outputCol="scaled", withMean=True).fit(measured).transform(measured).cache()
    for seed in range(_TRIES):
        means = KMeans(k=segments, featuresCol="scaled", predictionCol="cluster", seed=seed, maxIter=200, tol=1e-6)
        grouped = means.fit(scaled).transform(scaled)
        spending = grouped.groupBy("cluster").agg(F.avg("monetary").alias("mean")).collect()
        if len(spending) == min(kinds, segments):
            break
    scaled.unpersist()
    order = [r.cluster for r in sorted(spending, key=lambda r: (-r.mean, r.cluster))]
    number = F.array_position(F.array(*map(F.lit, order)), F.col("cluster")).cast("int")
    return grouped.select("user_id", F.col("recency_days").cast("int"), F.col("frequency").cast("bigint"), F.col("spent").alias("monetary"), number.alias("segment"))
