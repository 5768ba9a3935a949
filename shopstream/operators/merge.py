"""Selecting monthly tables by name pattern and merging them into one table.

Each loaded monthly file is a table; in the event history the ``src_file``
column names it.  A merge takes every table whose name matches a LIKE pattern
(case-sensitive; ``%`` any run, ``_`` any one character), but only when some
table matches the template pattern: the first such table, in name order,
supplies the merged table's columns.  Without a template nothing is merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.schemas import EVENT_COLUMNS, MERGE_PATTERN, TEMPLATE_PATTERN


def table_list(history: DataFrame, name_column: str = "src_file") -> DataFrame:
    """The distinct table names of a history, as column ``table_name``."""
    return history.select(F.col(name_column).alias("table_name")).distinct()


def matching_tables(history: DataFrame, pattern: str = MERGE_PATTERN,
                    name_column: str = "src_file") -> DataFrame:
    """Tables whose whole name matches ``pattern``, with their 1-based position in name order.

    Names compare by code point.  The table list has one row per table, so the
    numbering window runs over a handful of rows, not over events.
    """
    names = table_list(history, name_column).where(F.col("table_name").like(pattern))
    order = Window.orderBy("table_name")
    return names.select("table_name", F.row_number().over(order).cast("int").alias("position"))


def template_table(history: DataFrame, pattern: str = TEMPLATE_PATTERN,
                   name_column: str = "src_file") -> DataFrame:
    """One row holding the least table name matching ``pattern``, or no row."""
    names = history.where(F.col(name_column).like(pattern))
    return names.agg(F.min(name_column).alias("table_name")).where(F.col("table_name").isNotNull())


def has_template(history: DataFrame, pattern: str = TEMPLATE_PATTERN,
                 name_column: str = "src_file") -> bool:
    """Whether any table matches the template pattern.

    Reads only the name column and stops at the first match.
    """
    return bool(history.select(name_column).where(F.col(name_column).like(pattern)).limit(1).count())


def empty_like(history: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """An empty table with the template's columns and types."""
    return history.select(*columns).limit(0)


def merge_tables(history: DataFrame, merge_pattern: str = MERGE_PATTERN,
                 template_pattern: str = TEMPLATE_PATTERN,
                 columns: list[str] = EVENT_COLUMNS, name_column: str = "src_file") -> DataFrame:
    """All rows of the tables matching ``merge_pattern``, repeats kept (UNION ALL).

    Returns an empty table when no table matches ``template_pattern``.
    """
    if not has_template(history, template_pattern, name_column):
        return empty_like(history, columns)
    return history.where(F.col(name_column).like(merge_pattern)).select(*columns)


def union_by_position(tables: list[DataFrame], template: DataFrame) -> DataFrame:
    """Append tables by column position, cast to the template's names and types.

    A table with more or fewer columns than the template fails.
    """
    fields = template.schema.fields
    out = template.limit(0)
    for table in tables:
        if len(table.columns) != len(fields):
            raise ValueError(f"a table with columns {table.columns} does not fit {template.columns}")
        cols = [F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(table.columns, fields)]
        out = out.unionAll(table.select(*cols))
    return out
