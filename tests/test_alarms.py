"""Alarm operators: golden cases and a sequential model of the replay rules."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import readings, seconds_of
from keyline.operators import alarms, parsing
from keyline.operators.scan import numeric_segment
from keyline.plans import feeds, sensor
from keyline.sources.tables import read_table
from oracle import data_dir


def _alarm_seconds(df):
    return sorted(seconds_of(r.alarm_time) for r in df.collect())


def test_jump_alarm_golden(spark):
    df = readings(spark, [("a", 1, 20), ("a", 2, 30), ("a", 3, 39.5), ("a", 4, 25), ("b", 5, 100)])
    out = alarms.jump_alarm(df, 10.0, segments=1_500_000)
    assert sorted((r.prev_value, r.value) for r in out.collect()) == [(20.0, 30.0), (39.5, 25.0)]


def test_jump_alarm_never_fires_on_nan(spark):
    df = readings(spark, [("a", 1, 20), ("a", 2, float("nan")), ("a", 3, 90), ("a", 4, float("inf")),
                          ("a", 5, float("inf"))])
    out = alarms.jump_alarm(df, 10.0, segments=1_000_000)
    assert [(r.prev_value, r.value) for r in out.collect()] == [(90.0, float("inf"))]


@pytest.mark.parametrize("rows,sensor_expected,tag_expected", [
    ([(0, 1), (1, 2), (5, 3), (12, 4), (30, 0)], [11, 22], [11, 22]),
    ([(0, 1), (1, 2), (5, 2), (6, 3), (20, 0)], [16], [11]),
    ([(0, 1), (1, 2), (11, 0)], [], []),
    ([(0, 1), (1, 2)], [11], [11]),
])
def test_rise_alarm_golden(spark, rows, sensor_expected, tag_expected):
    df = readings(spark, [("a", t, v) for t, v in rows])
    assert _alarm_seconds(alarms.rise_alarm(df, "10 seconds", segments=3_000_000)) == sensor_expected
    tags = df.select(F.col("sensor_id").alias("name"), F.col("offset").alias("recv_id"),
                     F.col("arrival_ts").alias("received_at"), "value")
    out = alarms.tag_rise_alarm(tags, numeric_segment(F.col("recv_id"), 2), "10 seconds")
    assert _alarm_seconds(out) == tag_expected
    assert all(r.message == "tag: [a] trigger..." for r in out.collect())


def sequential_rise(rows, duration_us, cancel_on_equal):
    """Literal per-key replay: rows of (time_us, value) in order; returns alarm times."""
    prev, deadline, first, fired = None, None, True, []
    for t, v in rows:
        if deadline is not None and deadline < t:
            fired.append(deadline)
            deadline = None
        if first:
            first = False
        else:
            both = not math.isnan(prev) and not math.isnan(v)
            rise = both and v > prev
            cancel = (not rise) if cancel_on_equal else (both and v < prev)
            if rise and deadline is None:
                deadline = t + duration_us
            elif cancel:
                deadline = None
        prev = v
    if deadline is not None:
        fired.append(deadline)
    return fired


def _model(pdf, key, order, time_col, cancel_on_equal):
    out = set()
    for k, g in pdf.sort_values(order).groupby(key):
        for a in sequential_rise(list(zip(g[time_col], g["value"])), 10_000_000, cancel_on_equal):
            out.add((k, a))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rise_alarm_matches_sequential_model(spark, scale):
    base = data_dir(scale)
    got = {(r.sensor_id, r.t) for r in sensor.rise_alarm(spark, base)
           .select("sensor_id", F.unix_micros("alarm_time").alias("t")).collect()}
    pdf = (parsing.valid_readings(read_table(spark, base, "sensor_feed"))
           .select("sensor_id", "partition", "offset", F.unix_micros("arrival_ts").alias("t"), "value").toPandas())
    assert got == _model(pdf, "sensor_id", ["t", "partition", "offset"], "t", True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tag_rise_alarm_matches_sequential_model(spark, scale):
    base = data_dir(scale)
    got = {(r.name, r.t) for r in feeds.tag_rise_alarm(spark, base)
           .select("name", F.unix_micros("alarm_time").alias("t")).collect()}
    pdf = (parsing.valid_tag_samples(read_table(spark, base, "tag_feed"))
           .select("name", "recv_id", F.unix_micros("received_at").alias("t"), "value").toPandas())
    assert got == _model(pdf, "name", ["recv_id"], "t", False)


def test_delayed_events_fire_once_per_key_and_time(spark):
    df = readings(spark, [("a", 1, 1), ("a", 1, 2), ("b", 1, 3), ("a", 2, 4)])
    out = alarms.delayed_events(df, "5 seconds")
    assert sorted((r.sensor_id, seconds_of(r.fire_time)) for r in out.collect()) == [("a", 6), ("a", 7), ("b", 6)]


def test_tag_alarms_wait_for_a_clock_that_was_set_back(spark):
    rows = [("a", 0, 1), ("b", 30, 5), ("a", 2, 2), ("b", 3, 6), ("b", 4, 1), ("a", 35, 3), ("a", 41, 4), ("a", 60, 0)]
    tags = readings(spark, rows).select(F.col("sensor_id").alias("name"), F.col("offset").alias("recv_id"), F.col("arrival_ts").alias("received_at"), "value")
    for width in (1, 3, 100):
        assert _alarm_seconds(alarms.tag_rise_alarm(tags, numeric_segment(F.col("recv_id"), width), "10 seconds")) == [40, 51]
