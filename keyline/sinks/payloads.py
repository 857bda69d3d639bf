"""Sink payloads: pure DataFrame steps that shape what each store receives.

Every external sink is split in two: a payload projection here (testable
against an oracle, and reduced to one row per key where the store keeps
only the latest value) and a thin writer in ``keyline.sinks.writers``.
Reducing to the latest row per key before writing makes a replayed batch
leave the store unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.functions.text import render_double
from keyline.functions.time import utc_day_of_ms
from keyline.operators.parsing import READING_COLUMNS, arrival_order_cols
from keyline.operators.routing import reading_text


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """The reading last in arrival order per sensor (a partial ``max_by`` aggregate)."""
    last = readings.groupBy("sensor_id").agg(
        F.max_by(F.struct("value", "event_ms"), F.struct(*arrival_order_cols())).alias("r"))
    return last.select("sensor_id", F.col("r.value").alias("value"), F.col("r.event_ms").alias("event_ms"))


def hash_payload(readings: DataFrame, name: str = "sensor_temp") -> DataFrame:
    """Key-value hash fields: ``HSET name sensor_id value`` with the value as text."""
    return latest_per_sensor(readings).select(
        F.lit(name).alias("hash"), F.col("sensor_id").alias("field"), render_double(F.col("value")).alias("value"))


def document_payload(readings: DataFrame, index: str = "sensor") -> DataFrame:
    """One JSON document per reading with string fields; the id makes a replay overwrite."""
    body = F.to_json(F.struct(F.col("sensor_id").alias("id"), F.col("event_ms").cast("string").alias("time"),
                              render_double(F.col("value")).alias("val")))
    doc_id = F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string"))
    return readings.select(F.lit(index).alias("index"), doc_id.alias("doc_id"), body.alias("body"))


def jdbc_payload(readings: DataFrame) -> DataFrame:
    """Rows for a table keyed by sensor id: the latest value of each sensor."""
    return latest_per_sensor(readings).select(F.col("sensor_id").alias("id"), F.col("value").alias("val"))


def message_payload(readings: DataFrame) -> DataFrame:
    """Unkeyed text messages for an output topic."""
    return readings.select(reading_text(readings).alias("value"))


def readings_by_day(readings: DataFrame) -> DataFrame:
    """Readings with the UTC day of their event time, the partition column of the day table."""
    return readings.select(*[c for c in READING_COLUMNS if c != "arrival_ts"],
                           utc_day_of_ms(F.col("event_ms")).alias("day"))
