"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clickforge-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("clickforge-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "6g")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.clickforge.output.root", os.path.join(scratch, "output"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def normal(value, places: int = 6):
    """A comparable form of one value: floats rounded, NaN and -0.0 made canonical."""
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        r = round(value, places)
        return 0.0 if r == 0 else r
    if isinstance(value, bool) or value is None or isinstance(value, (str, date, datetime)):
        return value
    if isinstance(value, int):
        return value
    return value


def bag(rows, places: int = 6) -> Counter:
    return Counter(tuple(normal(v, places) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for table in ["ad_impressions", "score_requests", "train_csv_lines", "feature_roles",
                  "model_versions", "request_clicks"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(folder, table + '.parquet')}')")
    return con.execute(sql).fetchall()
