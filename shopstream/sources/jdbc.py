"""Reading the warehouse's report columns from a relational database.

Reports can run against a copy of the warehouse kept in a relational
database.  The read goes through Spark's JDBC source: the caller supplies the
URL, the table and credentials; the column list and the purchase filter are
pushed into the database query; with a numeric partition column and bounds
the read is split into parallel range queries.  Connection and query errors
are raised, never swallowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.schemas import REPORT_COLUMNS


def read_report_columns(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    *,
    purchases_only: bool = False,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """``event_time, event_type, price, user_id`` of every row of ``table``.

    With ``purchases_only`` only rows whose ``event_type`` is exactly
    ``'purchase'`` are read.  Times are read as UTC instants.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load().select(
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.col("event_type").cast("string").alias("event_type"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.col("user_id").cast("bigint").alias("user_id"),
    )
    if purchases_only:
        df = df.where(F.col("event_type") == "purchase")
    return df.select(*REPORT_COLUMNS)

