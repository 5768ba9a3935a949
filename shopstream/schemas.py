"""Column names, types and keys of the event and item tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TIME = "event_time"

# The six columns of an event, in table order.
EVENT_COLUMNS = ["event_time", "event_type", "product_id", "price", "user_id", "user_session"]

# Two events are repeats when these five columns agree (NULLs equal each other).
# The time is not part of the key, so repeats can be any distance apart.
EVENT_KEY = ["event_type", "product_id", "price", "user_id", "user_session"]

# Columns the catalog adds to an event.
ITEM_COLUMNS = ["category_id", "category_code", "brand"]
ITEM_TABLE_COLUMNS = ["product_id", *ITEM_COLUMNS]

# The enriched warehouse: the six event columns, then the three item columns.
WAREHOUSE_COLUMNS = [*EVENT_COLUMNS, *ITEM_COLUMNS]

# Columns the chart reports read.
REPORT_COLUMNS = ["event_time", "event_type", "price", "user_id"]

EVENT_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("product_id", IntegerType()),
        StructField("price", DecimalType(10, 2)),
        StructField("user_id", LongType()),
        StructField("user_session", StringType()),
    ]
)

# Typed rows of a landed customer file, with the table the file loads into.
LANDED_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        *EVENT_SCHEMA.fields,
    ]
)

HISTORY_SCHEMA = StructType([*EVENT_SCHEMA.fields, StructField("src_file", StringType())])

ITEM_SCHEMA = StructType(
    [
        StructField("product_id", IntegerType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
    ]
)

WAREHOUSE_SCHEMA = StructType([*EVENT_SCHEMA.fields, *ITEM_SCHEMA.fields[1:]])

# Default LIKE patterns of the monthly merge: tables named like the template
# pattern must exist for a merge to happen; tables named like the merge pattern
# are merged.
TEMPLATE_PATTERN = "data_2022_%"
MERGE_PATTERN = "data_202%_%"
