"""Landed feed tables, read with explicit schemas.

Each feed is one Parquet dataset ``<base>/<name>.parquet``.  Reading with a
declared schema skips inference, fails fast on drift and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_FEED = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

TAG_FEED = T.StructType([
    T.StructField("recv_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("gateway", T.StringType()),
    T.StructField("line", T.StringType()),
])

COUNTER_FEED = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

APP_LOG_LINES = TEXT_LINES

STUDENT_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("indexed_at", T.TimestampType()),
])

STUDENT_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

DOC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

TAG_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sensor_feed": SENSOR_FEED,
    "tag_feed": TAG_FEED,
    "counter_feed": COUNTER_FEED,
    "text_lines": TEXT_LINES,
    "app_log_lines": APP_LOG_LINES,
    "student_docs": STUDENT_DOCS,
    "student_updates": STUDENT_UPDATES,
    "doc_requests": DOC_REQUESTS,
    "tag_requests": TAG_REQUESTS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stream_table(spark: SparkSession, base: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed feed folder as a stream of new files (file source)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(base, name))
