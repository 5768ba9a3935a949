"""Data-quality and profiling jobs over the history, the catalog and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import quality
from shopstream.operators.profile import approx_profile, profile
from shopstream.plans.warehouse import merged, warehouse
from shopstream.session import prepare
from shopstream.sources.tables import event_log, item_catalog


def duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products the catalog lists more than once: the cause of fan-out in enrichment."""
    prepare(spark)
    return quality.duplicate_items(item_catalog(spark, data_dir))


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products events mention but the catalog lacks, with counts and first/last sightings."""
    prepare(spark)
    return quality.unmatched_products(event_log(spark, data_dir), item_catalog(spark, data_dir))


def duplicate_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file: verbatim repeats and distinct event keys."""
    prepare(spark)
    return quality.duplicate_rate_by_file(event_log(spark, data_dir))


def burst_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows merged, kept by burst collapsing and kept by keep-first, per event type."""
    return quality.burst_summary(merged(spark, data_dir))


def dedup_rule_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events the keep-first rule drops but the burst rule keeps."""
    return quality.dedup_rule_difference(merged(spark, data_dir))


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows outside the month the file is named for."""
    prepare(spark)
    return quality.late_rows_by_file(event_log(spark, data_dir))


def heaviest_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The users with the most events, to spot automated traffic and skewed keys.

    The share's denominator is the row count, which Parquet answers from file
    metadata without reading rows.
    """
    prepare(spark)
    history = event_log(spark, data_dir)
    return quality.heaviest_users(history, history.count(), k)


def summarize_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file: rows, NULLs per event column and the time range."""
    prepare(spark)
    return quality.summarize_by_file(event_log(spark, data_dir))


def event_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of event types in the history, with its normalized form."""
    prepare(spark)
    return quality.event_type_spellings(event_log(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct event keys per loaded file and overall, to size de-duplication."""
    prepare(spark)
    return quality.approx_distinct_keys(event_log(spark, data_dir))


def summarize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of the report columns of the warehouse."""
    return profile(warehouse(spark, data_dir))


def approx_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the report columns of the warehouse with approximate quartiles."""
    return approx_profile(warehouse(spark, data_dir))


def timestamp_from_hhmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamps rebuilt from year, month, day and HHMM columns derived from the history."""
    prepare(spark)
    return quality.hhmm_times(event_log(spark, data_dir))
