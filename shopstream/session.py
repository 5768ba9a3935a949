"""Session settings every job relies on, and where jobs keep their tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that change results or the plan shape.  Times are instants and all
# calendar logic (days, months, labels) is defined in UTC.
_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows go straight to the files of their partitions.  Otherwise each task first
    # sorts all its rows by partition; it still does with more partitions than this.
    "spark.sql.maxConcurrentOutputFileWriters": "20",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and make sure adaptive execution is on.

    Adaptive execution re-plans joins from runtime sizes and splits skewed
    join partitions, which matters because one automated shopper and a few
    popular products carry a large share of all events.
    """
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage that every executor can reach, and
    all tables and stream checkpoints of these jobs live under it.  Only a
    local session may leave it unset: it then gets a fresh local folder, which
    becomes the session's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share; "
            f"a session on {sc.master} cannot keep tables on one machine's disk"
        )
    root = tempfile.mkdtemp(prefix="shopstream-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint directory, for steps that read it repeatedly."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def dataset_root(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder under the checkpoint root that belongs to one input data set.

    Jobs over different inputs never share tables, while reruns over the same
    input find the tables an earlier run wrote.  The input path is resolved by
    its own file system, so a URI means the same data from any working folder.
    """
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(data_dir)
    resolved = path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path)
    tag = hashlib.sha1(resolved.toString().rstrip("/").encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark).rstrip("/"), "shopstream", tag, *parts])
