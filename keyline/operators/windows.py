"""Processing-time windows per sensor.

Time windows are epoch-aligned and half-open, built with ``F.window``; the
counts and sums are partial aggregates, so a hot sensor is reduced before
the shuffle.  Arrival time stands for processing time, which makes a replay
of a landed table reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.functions.time import floor_to, parse_duration_ms
from keyline.operators.parsing import arrival_order_cols


def _window_cols(size: str):
    return F.window("arrival_ts", size).alias("w")


def tumbling_count(readings: DataFrame, size: str = "15 seconds") -> DataFrame:
    """Readings per sensor and non-empty window."""
    return (readings.groupBy("sensor_id", _window_cols(size)).agg(F.count(F.lit(1)).alias("n"))
            .select("sensor_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n"))


def sliding_count(readings: DataFrame, size: str = "1 minute", slide: str = "10 seconds") -> DataFrame:
    """Readings per sensor in windows of ``size`` starting every ``slide``.

    Readings are counted once, in the short slots that make up the windows; each slot then adds the windows that begin since
    the sensor's slot before it.  No reading is copied into its windows, which a task would have to hold all at once.
    """
    size_us, slide_us = parse_duration_ms(size) * 1000, parse_duration_ms(slide) * 1000
    slot_us = math.gcd(size_us, slide_us)
    reach = size_us - slot_us  # from a window's start to its last slot
    slots = (readings.where("arrival_ts is not null").groupBy("sensor_id", floor_to(F.unix_micros("arrival_ts"), slot_us).alias("slot"))
             .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("sensor_id").orderBy("slot")
    near = slots.select("sensor_id", "slot", F.lag("slot").over(w).alias("before"),
                        F.collect_list(F.struct("slot", "n")).over(w.rangeBetween(0, reach)).alias("slots"))
    since = F.greatest(F.col("slot") - reach, F.col("before") + slot_us)
    first, last = floor_to(since + (slide_us - 1), slide_us), floor_to(F.col("slot"), slide_us)
    starts = near.select("sensor_id", "slots", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(slide_us).cast("long")))).alias("start"))
    inside = F.filter("slots", lambda x: x["slot"] <= F.col("start") + reach)
    return starts.select("sensor_id", F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + size_us).alias("window_end"),
                         F.aggregate(inside, F.lit(0).cast("long"), lambda n, x: n + x["n"]).alias("n"))


def window_apply(readings: DataFrame, size: str = "15 seconds",
                 fn: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                 schema: str | None = None) -> DataFrame:
    """Apply a function to each sensor's window: key, exclusive end (ms) and its result.

    Without ``fn`` the result is the row count, computed as a partial
    aggregate.  A custom ``fn`` receives a window's rows as a pandas frame
    (with ``sensor_id`` and ``window_end_ms``) and runs with
    ``applyInPandas``; it must return rows of ``schema``.
    """
    if fn is None:
        return (readings.groupBy("sensor_id", _window_cols(size)).agg(F.count(F.lit(1)).alias("n"))
                .select("sensor_id", F.unix_millis("w.end").alias("window_end_ms"), "n"))
    keyed = readings.withColumn("window_end_ms", F.unix_millis(F.window("arrival_ts", size).end))
    return keyed.groupBy("sensor_id", "window_end_ms").applyInPandas(fn, schema)


def tumbling_sum(readings: DataFrame, size: str = "15 seconds") -> DataFrame:
    """Sum of values per sensor and window; event time of the window's first reading."""
    clean = readings.filter(~F.isnan("value"))
    return (clean.groupBy("sensor_id", _window_cols(size))
            .agg(F.sum("value").alias("value_sum"),
                 F.min_by("event_ms", F.struct(*arrival_order_cols())).alias("event_ms"))
            .select("sensor_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "event_ms", "value_sum"))
