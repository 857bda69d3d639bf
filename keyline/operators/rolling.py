"""Rolling per-key operators over readings in arrival order.

All of them are ordered scans (``keyline.operators.scan``) keyed by sensor
and segmented by arrival time, so a sensor that dominates the feed is spread
over many tasks.  Arrival order is (arrival_ts, partition, offset), which is
unique per message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.operators.parsing import arrival_order_cols
from keyline.operators.scan import (Lookback, RunningExtreme, RunningSum,
                                    ordered_scan, segment_bounds, time_segment)


def arrival_segment(readings: DataFrame, segments: int | Sequence[int] | None = None) -> Column:
    """Segments of arrival time by a width or by bounds in microseconds; by bounds found in the data when none are given."""
    if segments is None:
        segments = segment_bounds(readings, F.unix_micros("arrival_ts"))
    return time_segment(F.col("arrival_ts"), segments)


def running_count(readings: DataFrame, segments: int | Sequence[int] | None = None, counted: DataFrame | None = None) -> DataFrame:
    """1-based position of each reading among its sensor's readings.

    ``counted`` (sensor_id, counted) continues earlier readings: each of its rows goes before all readings and weighs as much
    as those that it stands for, so no reading is joined with its sensor's count.
    """
    segment = arrival_segment(readings, segments)
    if counted is None:
        rows, weight = readings, F.lit(1)
    else:
        rows = readings.select("partition", "offset", "arrival_ts", "sensor_id", F.lit(1).cast("long").alias("_weight"), F.lit(False).alias("_earlier")).union(
            counted.select(F.lit(None).cast("int"), F.lit(None).cast("long"), F.lit(None).cast("timestamp"), "sensor_id", "counted", F.lit(True)))
        weight = F.col("_weight")
    out = ordered_scan(rows, ["sensor_id"], arrival_order_cols(), segment, sums=[RunningSum("n", weight)])
    out = out if counted is None else out.where("not _earlier")
    return out.select("partition", "offset", "sensor_id", "n")


def running_total(readings: DataFrame, segments: int | Sequence[int] | None = None) -> DataFrame:
    """Global 1-based position in arrival order, and position within the bus partition."""
    seg = arrival_segment(readings, segments)
    order = arrival_order_cols()
    globally = ordered_scan(readings.select("partition", "offset", "arrival_ts"), [], order, seg,
                            sums=[RunningSum("n", F.lit(1))], keep_segment=True)
    both = ordered_scan(globally, ["partition"], order, F.col("_seg"),
                        sums=[RunningSum("shard_n", F.lit(1))])
    return both.select("partition", "offset", "n", "shard_n")


def running_max_by(readings: DataFrame, segments: int | Sequence[int] | None = None) -> DataFrame:
    """The whole record of each sensor's highest reading so far (earliest wins ties).

    NaN values are left out: they are not comparable as temperatures.
    """
    clean = readings.filter(~F.isnan("value"))
    best = F.struct(F.col("value"), (-F.unix_micros("arrival_ts")).alias("_a"),
                    (-F.col("partition")).alias("_p"), (-F.col("offset")).alias("_o"),
                    F.col("event_ms"))
    out = ordered_scan(clean, ["sensor_id"], arrival_order_cols(), arrival_segment(clean, segments),
                       extremes=[RunningExtreme("best", best)])
    return out.select("partition", "offset", "sensor_id",
                      F.col("best.event_ms").alias("event_ms"), F.col("best.value").alias("value"))


def running_reduce(readings: DataFrame, segments: int | Sequence[int] | None = None) -> DataFrame:
    """Each sensor's highest value so far, paired with the current reading's time."""
    clean = readings.filter(~F.isnan("value"))
    out = ordered_scan(clean, ["sensor_id"], arrival_order_cols(), arrival_segment(clean, segments),
                       extremes=[RunningExtreme("best", F.col("value"))])
    return out.select("partition", "offset", "sensor_id", "event_ms", F.col("best").alias("value"))


def key_history(readings: DataFrame, limit: int = 5, segments: int | Sequence[int] | None = None) -> DataFrame:
    """Values of each sensor's up to ``limit`` previous readings, oldest first."""
    out = ordered_scan(readings, ["sensor_id"], arrival_order_cols(), arrival_segment(readings, segments),
                       lookbacks=[Lookback("history", F.col("value"), limit)])
    return out.select("partition", "offset", "sensor_id", "history")


def keyed_state(readings: DataFrame, limit: int = 5, segments: int | Sequence[int] | None = None) -> DataFrame:
    """Running count and bounded history per sensor, from one scan."""
    out = ordered_scan(readings, ["sensor_id"], arrival_order_cols(), arrival_segment(readings, segments),
                       sums=[RunningSum("n", F.lit(1))],
                       lookbacks=[Lookback("history", F.col("value"), limit)])
    return out.select("partition", "offset", "sensor_id", "n", "history")


def count_window_avg(readings: DataFrame, size: int = 10, slide: int = 2,
                     segments: int | Sequence[int] | None = None) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the mean of its last ``size`` readings.

    Partial windows fire; a NaN inside the window makes the mean NaN.
    """
    out = ordered_scan(readings, ["sensor_id"], arrival_order_cols(), arrival_segment(readings, segments),
                       sums=[RunningSum("n", F.lit(1))],
                       lookbacks=[Lookback("prev", F.col("value"), size - 1)])
    fired = out.filter(F.col("n") % F.lit(slide) == 0)
    window = F.concat(F.col("prev"), F.array(F.col("value")))
    total = F.aggregate(window, F.lit(0.0), lambda acc, x: acc + x)
    return fired.select("partition", "offset", "sensor_id", "n",
                        (total / F.size(window)).alias("avg"))


def count_window_size(readings: DataFrame, size: int = 10, slide: int = 3,
                      segments: int | Sequence[int] | None = None) -> DataFrame:
    """On every ``slide``-th reading of a sensor, how many rows its count window holds."""
    positions = running_count(readings, segments)
    return (positions.filter(F.col("n") % F.lit(slide) == 0)
            .select("partition", "offset", "sensor_id", "n",
                    F.least(F.col("n"), F.lit(size)).cast("bigint").alias("size")))


def hour_entry(event_ms: Column) -> Column:
    """Two-digit UTC hour of an epoch-millisecond time, ``00`` to ``23``."""
    return F.lpad(F.pmod(F.floor(event_ms / F.lit(3_600_000)), F.lit(24)).cast("string"), 2, "0")


def map_change_log(readings: DataFrame) -> DataFrame:
    """Per-sensor map operations: remove on NaN or negative values, else put."""
    remove = F.isnan("value") | (F.col("value") < 0)
    return readings.select(
        "sensor_id", hour_entry(F.col("event_ms")).alias("entry"),
        F.when(remove, F.lit("remove")).otherwise(F.lit("put")).alias("op"),
        "value", "arrival_ts", "partition", "offset")


def key_map(changes: DataFrame, keys: tuple[str, ...] = ("sensor_id", "entry")) -> DataFrame:
    """Replay a change log: the final map entries whose last operation is a put.

    ``max_by`` over the arrival order is a partial aggregate, so a hot key is
    reduced on the map side before its rows are shuffled.
    """
    last = (changes.groupBy(*keys).agg(F.max_by(F.struct("op", "value"),
                                                 F.struct(*arrival_order_cols())).alias("last")))
    return (last.filter(F.col("last.op") == "put")
            .select(*keys, F.col("last.value").alias("value")))
