"""Small hand-made inputs shared by the tests.

All rows here are made up for the tests: a few monthly event files, an item
file, and the dirty cases the loaders must handle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import HISTORY_SCHEMA, ITEM_SCHEMA

OCT = """event_time,event_type,product_id,price,user_id,user_session
2022-10-01 10:00:00 UTC,view,1,2.50,100,aaaaaaaa-0000-4000-8000-000000000001
2022-10-01 10:00:00 UTC,view,1,2.50,100,aaaaaaaa-0000-4000-8000-000000000001
2022-10-01 10:00:01 UTC,view,1,2.50,100,AAAAAAAA-0000-4000-8000-000000000001
2022-10-01 10:00:02 UTC,view,1,2.50,100,aaaaaaaa-0000-4000-8000-000000000001
2022-10-01 10:00:04 UTC,view,1,2.50,100,aaaaaaaa-0000-4000-8000-000000000001
2022-10-31 11:59:59 UTC,purchase,1,2.50,100,aaaaaaaa-0000-4000-8000-000000000001
2022-10-31 12:00:00 UTC,purchase,2,10.00,200,bbbbbbbb-0000-4000-8000-000000000002
2022-10-31 23:59:59 UTC,cart,3,1.005,300,"""

NOV = """event_time,event_type,product_id,price,user_id,user_session
2022-11-01 00:00:00 UTC,cart,3,1.01,300,
2022-11-01 09:00:00 UTC,purchase,3,-4.00,,
2022-11-01 13:30:00+02,purchase,1,2.50,200,bbbbbbbb-0000-4000-8000-000000000002"""

JAN = """event_time,event_type,product_id,price,user_id,user_session
2023-01-15 08:00:00 UTC,purchase,1,,100,aaaaaaaa-0000-4000-8000-000000000001
2023-01-15 08:05:00 UTC,purchase,1,2.50,100,aaaaaaaa-0000-4000-8000-000000000001
2023-01-15 08:10:00 UTC,purchase,3,7.00,100,aaaaaaaa-0000-4000-8000-000000000001"""

ITEMS = """product_id,category_id,category_code,brand
1,1500000000000000001,tools.brush,acme
2,1500000000000000002,,""
2,1500000000000000002,,zenith
4,,,"""


def landing(spark: SparkSession, files: dict[tuple[str, str], str]) -> DataFrame:
    """landing_lines rows for whole files given as text."""
    rows = []
    for (folder, name), text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((folder, name, i, line))
    return spark.createDataFrame(rows, "folder string, file_name string, line_no bigint, line string")


def golden_landing(spark: SparkSession) -> DataFrame:
    return landing(
        spark,
        {
            ("customer", "data_2022_oct.csv"): OCT,
            ("customer", "data_2022_nov.csv"): NOV,
            ("customer", "data_2023_jan.csv"): JAN,
            ("item", "item.csv"): ITEMS,
        },
    )


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def history(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def items(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ITEM_SCHEMA)


def event(t, kind="view", product=1, price="1.00", user=1, session="s", src="data_2022_oct"):
    return (
        ts(t) if isinstance(t, str) else t,
        kind,
        product,
        None if price is None else Decimal(price),
        user,
        session,
        src,
    )
