"""Declared schemas of the click-model tables and how to read them.

Tables are read from a folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``).  Reads are lazy; Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEATURE_FIELDS = [
    T.StructField("uid", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("advertiser_id", T.IntegerType()),
    T.StructField("campaign_id", T.IntegerType()),
    T.StructField("ad_id", T.IntegerType()),
    T.StructField("site_id", T.IntegerType()),
    T.StructField("c1", T.IntegerType()),
    T.StructField("c2", T.IntegerType()),
    T.StructField("n1", T.DoubleType()),
    T.StructField("n2", T.DoubleType()),
    T.StructField("c3", T.IntegerType()),
]

IMPRESSIONS_SCHEMA = T.StructType([
    T.StructField("imp_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
    T.StructField("label", T.DoubleType()),
    *FEATURE_FIELDS,
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
    *FEATURE_FIELDS,
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "ad_impressions": IMPRESSIONS_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
    "train_csv_lines": CSV_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def impressions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_impressions")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_csv_lines")


def feature_roles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_roles")


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_versions")
