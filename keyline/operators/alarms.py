"""Stateful alarms on keyed readings, replayed in arrival order.

* ``jump_alarm``: a value differs from the previous one of its key by at
  least a threshold.
* ``sustained_rise``: a rise arms a deadline ``duration`` later, a cancelling
  row clears it, and a deadline that survives fires.  A fired deadline lets the
  next rise re-arm, so each depends on those before it; ``deadlines`` replays
  that chain segment by segment, and neither a busy key nor one that never
  falls lands in one task.
* ``delayed_events``: each row sets a timer; equal timers of a key fire once.
* ``gap_alarm``: each row restarts its key's timer, which fires when the key
  stays silent for longer than a timeout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.functions.time import floor_to, parse_duration_ms
from keyline.session import checkpoint_root
from keyline.operators.parsing import arrival_order_cols
from keyline.operators.rolling import arrival_segment
from keyline.operators.deadlines import replay_deadlines
from keyline.operators.scan import Lookback, RunningExtreme, ordered_scan


def jumps(readings: DataFrame, threshold: float = 10.0,
          segments: int | Sequence[int] | None = None, busy: Sequence[str] | None = None) -> DataFrame:
    """Readings, with arrival_ts, whose value moved by ``threshold`` or more since the key's previous reading.

    A comparison involving NaN never fires (Spark orders NaN above every
    number, so NaN is tested explicitly).
    """
    out = ordered_scan(readings, ["sensor_id"], arrival_order_cols(),
                       arrival_segment(readings, segments),
                       lookbacks=[Lookback("prev", F.col("value"), 1)], busy=busy)
    prev = F.get(F.col("prev"), 0)
    diff = F.abs(prev - F.col("value"))
    fired = prev.isNotNull() & ~F.isnan(diff) & (diff >= F.lit(threshold))
    return (out.filter(fired)
            .select("partition", "offset", "arrival_ts", "sensor_id", prev.alias("prev_value"), "value"))


def jump_alarm(readings: DataFrame, threshold: float = 10.0,
               segments: int | Sequence[int] | None = None) -> DataFrame:
    """The alarms of ``jumps``."""
    return jumps(readings, threshold, segments).drop("arrival_ts")


def rising_deadlines(df: DataFrame, key: str, order: Sequence[Column], time_col: str,
                     segment: Column, duration: str | int = "10 seconds", cancel_on_equal: bool = True,
                     drop_copies: Sequence[str] = (), pending: DataFrame | None = None,
                     busy: Sequence[str] | None = None) -> DataFrame:
    """Deadlines (key, deadline in microseconds, fired) of values that keep rising for ``duration``.

    With ``cancel_on_equal`` an equal value, or NaN on either side, cancels a
    pending deadline; without it only a strict fall cancels and NaN neither
    arms nor cancels.  ``time_col`` must not decrease along ``order``.  ``pending`` (key, deadline)
    continues earlier rows; the last of these must then be among the rows of ``df``, to compare with.
    """
    base = df.select(F.col(key).alias("key"), "value", F.unix_micros(time_col).alias("t"), *order, *drop_copies)
    with_prev = ordered_scan(base, ["key"], order, segment,
                             lookbacks=[Lookback("_prev", F.col("value"), 1)], drop_copies=drop_copies,
                             keep_segment=True, busy=busy)
    prev = F.get(F.col("_prev"), 0)
    both = prev.isNotNull() & ~F.isnan(prev) & ~F.isnan("value")
    rise = both & (F.col("value") > prev)
    cancel = prev.isNotNull() & ~rise if cancel_on_equal else both & (F.col("value") < prev)
    # The replay reads these events twice; writing them once to the checkpoint folder
    # runs the parse and the scan once and cuts the lineage a lost executor would otherwise replay.
    checkpoint_root(df.sparkSession)
    events = with_prev.where(rise | cancel).select("key", F.col("_seg").alias("seg"), "t", cancel.alias("cancel"), *order).checkpoint()
    return replay_deadlines(events, order, parse_duration_ms(duration) * 1000, pending)


def sustained_rise(df: DataFrame, key: str, order: Sequence[Column], time_col: str,
                   segment: Column, duration: str | int = "10 seconds",
                   cancel_on_equal: bool = True, drop_copies: Sequence[str] = (),
                   busy: Sequence[str] | None = None) -> DataFrame:
    """Alarm times per key for values that keep rising for ``duration``; see ``rising_deadlines``.

    Pending deadlines fire at the end of input.
    """
    found = rising_deadlines(df, key, order, time_col, segment, duration, cancel_on_equal, drop_copies, busy=busy)
    return found.select(F.col("key").alias(key), F.timestamp_micros("deadline").alias("alarm_time"))


def rise_alarm(readings: DataFrame, duration: str | int = "10 seconds",
               segments: int | Sequence[int] | None = None, busy: Sequence[str] | None = None) -> DataFrame:
    """Sensor alarm: values rising for ``duration`` of arrival time; equal values cancel."""
    return sustained_rise(readings, "sensor_id", arrival_order_cols(), "arrival_ts",
                          arrival_segment(readings, segments), duration, cancel_on_equal=True, busy=busy)


def steady_clock(rows: DataFrame, order: Sequence[Column], time_col: str, segment: Column) -> DataFrame:
    """Rows timed by the newest ``time_col`` so far in one order of all keys.

    A receiver's clock may be set back; timers then wait until it is past where it was, as deadlines can only be replayed in ascending time.
    """
    timed = ordered_scan(rows, [], order, segment, extremes=[RunningExtreme("_newest", F.col(time_col))])
    return timed.withColumn(time_col, F.col("_newest")).drop("_newest")


def tag_rise_alarm(samples: DataFrame, segment: Column, duration: str | int = "10 seconds") -> DataFrame:
    """Tag alarm: values that do not fall for ``duration`` of receive time, naming the tag."""
    order = [F.col("recv_id")]
    timed = steady_clock(samples.select("name", "recv_id", "received_at", "value"), order, "received_at", segment)
    return tag_messages(sustained_rise(timed, "name", order, "received_at", segment, duration, cancel_on_equal=False))


def tag_messages(raised: DataFrame) -> DataFrame:
    return raised.select("name", "alarm_time", F.concat(F.lit("tag: ["), F.col("name"), F.lit("] trigger...")).alias("message"))


def delayed_events(readings: DataFrame, after: str | int = "5 seconds") -> DataFrame:
    """Timers at arrival + ``after`` per sensor; equal timers of a key fire once."""
    after_us = parse_duration_ms(after) * 1000
    return (readings.select("sensor_id",
                            F.timestamp_micros(F.unix_micros("arrival_ts") + F.lit(after_us)).alias("fire_time"))
            .distinct())


def reporting_spans(readings: DataFrame, timeout_us: int, seen: DataFrame | None = None) -> DataFrame:
    """Per sensor and stretch of ``timeout_us``: its first arrival, and the last with whether the silence after it was already reported.

    Within a stretch no silence can be too long, so these few rows hold all that matters, and a busy sensor shrinks to them before
    any shuffle.  ``seen`` (sensor_id, at, alarmed) continues earlier readings.
    """
    rows = readings.select("sensor_id", F.unix_micros("arrival_ts").alias("at"), F.lit(False).alias("alarmed"))
    rows = rows if seen is None else rows.union(seen)
    # Plain numbers are aggregated by hashing, structs would have every reading sorted.
    spans = rows.groupBy("sensor_id", floor_to(F.col("at"), timeout_us).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("at"), F.max(F.when(F.col("alarmed"), F.col("at"))).alias("reported"))
    return spans.select("sensor_id", "stretch", "first", F.struct("at", F.coalesce(F.col("reported") == F.col("at"), F.lit(False)).alias("alarmed")).alias("last"))


def silences(spans: DataFrame, timeout_us: int) -> DataFrame:
    """What follows each span: the sensor's next one, or the newest arrival of any sensor after its ``final`` span."""
    now = spans.agg(F.max("last.at")).first()[0]
    following = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("stretch"))
    rows = spans.select("sensor_id", "last.at", "last.alarmed", following.alias("until"))
    return rows.select("sensor_id", "at", "alarmed", F.col("until").isNull().alias("final"),
                       (F.coalesce("until", F.lit(now).cast("long")) - F.col("at") > timeout_us).alias("too_long"))


def silence_alarms(found: DataFrame, timeout_us: int) -> DataFrame:
    """One row per silence that is too long and not yet reported."""
    return found.where("too_long and not alarmed").select("sensor_id", F.timestamp_micros("at").alias("last_seen"),
                                                          F.timestamp_micros(F.col("at") + timeout_us).alias("alarm_time"))


def gap_alarm(readings: DataFrame, timeout: str | int = "6 hours") -> DataFrame:
    """Sensors that stopped reporting for longer than ``timeout``: one row per silence, however long.  Copies change nothing."""
    length = parse_duration_ms(timeout) * 1000
    return silence_alarms(silences(reporting_spans(readings, length), length), length)
