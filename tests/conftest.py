import os
import sys
import tempfile
import time

# Spark turns Python datetimes into instants with the process time zone; the
# tests write and read times as UTC.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoint = tempfile.mkdtemp(prefix="shopstream-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shopstream-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shopstream-case-")
