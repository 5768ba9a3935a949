"""Readers for the input tables.

A data folder holds one Parquet table per name (``<data_dir>/<name>.parquet``),
either a single file or a folder of part files.  Reads are lazy: filters and
column selections applied later are pushed into the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import HISTORY_SCHEMA, ITEM_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events already loaded from monthly files; ``src_file`` names the table each came from."""
    return read_table(spark, data_dir, "event_log").select(*HISTORY_SCHEMA.names)


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension; a product may have several rows."""
    return read_table(spark, data_dir, "item_catalog").select(*ITEM_SCHEMA.names)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly arrived CSV files, one row per raw line (``folder, file_name, line_no, line``)."""
    return read_table(spark, data_dir, "landing_lines").select(
        "folder", "file_name", "line_no", "line"
    )
