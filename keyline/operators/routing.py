"""Stateless projections, filters and routing over raw lines and readings.

These are column expressions only: no shuffle, no Python, and filters on
raw columns are pushed into the Parquet scan where Spark can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions.text import render_double, split_fields

THRESHOLD = 36.5  # high-temperature threshold of the routing jobs


def is_high(value: Column, threshold: float = THRESHOLD) -> Column:
    """``value > threshold``; NaN is never high (Spark orders NaN above all numbers)."""
    return (value > F.lit(threshold)) & ~F.isnan(value)


def line_lengths(messages: DataFrame) -> DataFrame:
    """Length in code points of every non-null raw line."""
    return (messages.filter(F.col("line").isNotNull())
            .select("partition", "offset", F.char_length("line").alias("length")))


def explode_fields(messages: DataFrame, sep: str = ",") -> DataFrame:
    """One row per field of each raw line; trailing empty fields dropped."""
    return messages.select("partition", "offset",
                           F.posexplode(split_fields(F.col("line"), sep)).alias("pos", "field"))


def filter_prefix(messages: DataFrame, prefix: str = "sensor_1") -> DataFrame:
    """Raw lines starting with ``prefix``, compared exactly."""
    return (messages.filter(F.col("line").startswith(prefix))
            .select("partition", "offset", "line"))


def route_threshold(readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Main output with a ``route`` column; high and low outputs are its two filters."""
    return readings.select("partition", "offset", "sensor_id", "event_ms", "value",
                           F.when(is_high(F.col("value"), threshold), F.lit("high"))
                           .otherwise(F.lit("low")).alias("route"))


def split_threshold(readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``main`` for high readings, ``side`` for the rest; each reading in exactly one."""
    return readings.select("partition", "offset", "sensor_id", "event_ms", "value",
                           F.when(is_high(F.col("value"), threshold), F.lit("main"))
                           .otherwise(F.lit("side")).alias("output"))


def project_values(readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """High readings narrowed to (id, value)."""
    return (readings.filter(is_high(F.col("value"), threshold))
            .select("partition", "offset", F.col("sensor_id").alias("id"), "value"))


def merge_status(high: DataFrame, low: DataFrame) -> DataFrame:
    """Connect two routed outputs into one status stream; duplicates are kept."""
    return (high.select("partition", "offset", "id", "value",
                        F.lit("high temp warn").alias("status"))
            .unionByName(low.select("partition", "offset", F.col("sensor_id").alias("id"), "value",
                                    F.lit("normal").alias("status"))))


def low_readings(readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return readings.filter(~is_high(F.col("value"), threshold))


def key_lengths(readings: DataFrame) -> DataFrame:
    """Length in code points of each reading's sensor id."""
    return readings.select("partition", "offset", F.char_length("sensor_id").alias("length"))


def reading_text(readings: DataFrame) -> Column:
    """``Sensor(id=…, timestamp=…, value=…)`` with the value printed as the JVM does."""
    return F.concat(F.lit("Sensor(id="), F.col("sensor_id"),
                    F.lit(", timestamp="), F.col("event_ms").cast("string"),
                    F.lit(", value="), render_double(F.col("value")), F.lit(")"))


def format_readings(readings: DataFrame) -> DataFrame:
    return readings.select("partition", "offset", reading_text(readings).alias("text"))


def label_rows(readings: DataFrame, label: str | None = "sensor") -> DataFrame:
    """Readings rendered as text behind ``label> ``, as printed for inspection."""
    text = reading_text(readings)
    if label:
        text = F.concat(F.lit(f"{label}> "), text)
    return readings.select("partition", "offset", text.alias("text"))
