"""Small readings tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

READING_SCHEMA = ("partition int, offset long, arrival_ts timestamp, sensor_id string, "
                  "event_ms long, value double")


def readings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (sensor_id, arrival seconds, value[, event_ms]) in arrival order."""
    out = []
    for i, r in enumerate(rows):
        sensor, seconds, value = r[0], r[1], r[2]
        event_ms = r[3] if len(r) > 3 else int((EPOCH.timestamp() + seconds) * 1000)
        out.append((0, i, EPOCH + dt.timedelta(seconds=seconds), sensor, event_ms, float(value)))
    return spark.createDataFrame(out, READING_SCHEMA)


def seconds_of(ts: dt.datetime) -> float:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH).total_seconds()
