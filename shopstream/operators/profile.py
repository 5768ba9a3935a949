"""Column profiles: count, missing values, minimum, quartiles, mean and maximum.

Numbers and times are profiled as doubles (times as seconds since 1970-01-01
UTC, fractions kept).  Quartiles are the 0.25, 0.5 and 0.75 quantiles with
linear interpolation: for sorted values x1..xk, quantile p sits at position
1 + (k - 1) p between its neighbours (1, 2, 3, 4 gives 1.75, 2.5, 3.25).

Exact quartiles are found without sorting a column in one task:

1. values are counted (one row per distinct value, combined map-side, so a
   value repeated a billion times is one row);
2. the distinct values are cut into ``buckets`` ranges at approximate
   quantiles, and each range's running counts are computed in parallel;
3. per-range totals (a few rows per column) give each range its offset;
4. the values whose running count covers the wanted ranks are picked by a
   join against the handful of target ranks, which is broadcast.

``approx_profile`` uses ``percentile_approx`` instead, which needs one pass and
bounded memory; its quartiles are actual values whose rank is within
``1 / accuracy`` of the wanted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["event_time", "event_type", "price", "user_id"]
QUARTILES = [0.25, 0.5, 0.75]
_STAT_COLUMNS = ["min", "q1", "median", "mean", "q3", "max"]


def _numeric_value(df: DataFrame, name: str):
    dtype = dict(df.dtypes)[name]
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(name)) / F.lit(1_000_000.0)
    if dtype in ("string", "binary", "boolean"):
        return None
    return F.col(name).cast("double")


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every non-null numeric value of ``columns``."""
    parts = []
    for name in columns:
        value = _numeric_value(df, name)
        if value is not None:
            parts.append(F.struct(F.lit(name).alias("column_name"), value.alias("value")))
    if not parts:
        return df.sparkSession.createDataFrame([], "column_name string, value double")
    return (
        df.select(F.explode(F.array(*parts)).alias("_v"))
        .select("_v.column_name", "_v.value")
        .where(F.col("value").isNotNull())
    )


def _counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: n (all rows) and n_missing."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"m_{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', m_{i}" for i, c in enumerate(columns))
    return row.selectExpr("n", f"stack({len(columns)}, {pairs}) as (column_name, n_missing)")


def _moments(values: DataFrame) -> DataFrame:
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_k"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
    )


def _exact_quartiles(values: DataFrame, moments: DataFrame, buckets: int) -> DataFrame:
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))

    probes = [i / buckets for i in range(1, buckets)]
    bounds = counted.groupBy("column_name").agg(
        F.percentile_approx("value", probes, 10 * buckets).alias("_bounds")
    )
    bucketed = counted.join(F.broadcast(bounds), "column_name").withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("value")))
    ).drop("_bounds")

    totals = bucketed.groupBy("column_name", "_bucket").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy("column_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bc").over(before), F.lit(0))).drop("_bc")

    within = Window.partitionBy("column_name", "_bucket").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = (
        bucketed.join(F.broadcast(offsets), ["column_name", "_bucket"])
        .withColumn("_cum", F.col("_off") + F.sum("_c").over(within))
        .select("column_name", "value", "_c", "_cum")
    )

    targets = []
    for label, p in zip(["q1", "median", "q3"], QUARTILES):
        position = F.lit(1.0) + (F.col("_k") - 1) * F.lit(p)
        targets.append(F.struct(F.lit(label).alias("q"), F.lit("lo").alias("end"),
                                F.floor(position).cast("bigint").alias("rank"),
                                (position - F.floor(position)).alias("frac")))
        targets.append(F.struct(F.lit(label).alias("q"), F.lit("hi").alias("end"),
                                F.ceil(position).cast("bigint").alias("rank"),
                                (position - F.floor(position)).alias("frac")))
    wanted = moments.select("column_name", F.explode(F.array(*targets)).alias("_t")).select(
        "column_name", "_t.*"
    )
    c = cumulative.alias("c")
    w = wanted.alias("w")
    hit = c.join(
        F.broadcast(w),
        (F.col("c.column_name") == F.col("w.column_name"))
        & (F.col("c._cum") - F.col("c._c") < F.col("w.rank"))
        & (F.col("w.rank") <= F.col("c._cum")),
    ).select(F.col("w.column_name").alias("column_name"), "w.q", "w.end", "w.frac", "c.value")

    def quantile(label: str):
        lo = F.max(F.when((F.col("q") == label) & (F.col("end") == "lo"), F.col("value")))
        hi = F.max(F.when((F.col("q") == label) & (F.col("end") == "hi"), F.col("value")))
        frac = F.max(F.when(F.col("q") == label, F.col("frac")))
        return (lo + (hi - lo) * frac).alias(label)

    return hit.groupBy("column_name").agg(quantile("q1"), quantile("median"), quantile("q3"))


def _approx_quartiles(values: DataFrame, accuracy: int) -> DataFrame:
    q = F.percentile_approx("value", QUARTILES, accuracy)
    return values.groupBy("column_name").agg(q.alias("_q")).select(
        "column_name",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def _assemble(df: DataFrame, columns: list[str], moments: DataFrame, quartiles: DataFrame) -> DataFrame:
    stats = moments.join(quartiles, "column_name", "left")
    out = _counts(df, columns).join(F.broadcast(stats), "column_name", "left")
    return out.select(
        "column_name",
        F.col("n").cast("bigint").alias("n"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
        *[F.col(c).cast("double").alias(c) for c in _STAT_COLUMNS],
    )


def profile(df: DataFrame, columns: list[str] = PROFILE_COLUMNS, buckets: int = 64) -> DataFrame:
    """Exact profile of ``columns``; text columns get counts only."""
    values = _long_values(df, columns)
    moments = _moments(values)
    return _assemble(df, columns, moments, _exact_quartiles(values, moments, buckets))


def approx_profile(df: DataFrame, columns: list[str] = PROFILE_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """Profile with approximate quartiles (rank error at most ``1 / accuracy``)."""
    values = _long_values(df, columns)
    return _assemble(df, columns, _moments(values), _approx_quartiles(values, accuracy))
