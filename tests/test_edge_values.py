"""Values at the edges: text after JSON, doubles with short decimals, event times beyond any calendar."""

from pyspark.sql import functions as F

from keyline.functions.text import render_double
from keyline.functions.time import utc_day_of_ms
from keyline.operators import documents, lateness

HIGHEST = 2**63 - 1


def test_only_whole_json_objects_count(spark):
    texts = {'{"a":1}': True, ' {} ': True, '{"a":1} junk': False, "{}{}": False, "{},{}": False, "{}]": False, "{}}": False,
             '{},"y":{}': False, "[{}]": False, "1": False, "": False, '{"a":': False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", documents.is_json_object(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_shortest_decimals(spark):
    want = {2e23: "2.0E23", 1e23: "1.0E23", 36.6: "36.6", -0.1234567890123456: "-0.1234567890123456", 1e7: "1.0E7", 0.001: "0.001",
            1234567.1234567891: "1234567.1234567892", 2.0**-44: "5.684341886080802E-14", 0.1 + 0.2: "0.30000000000000004", -0.0: "-0.0"}
    got = {r.v: r.t for r in spark.createDataFrame([(v,) for v in want], "v double").select("v", render_double(F.col("v")).alias("t")).collect()}
    assert got == want
    assert all(float(t) == v for v, t in got.items())


def test_event_times_beyond_the_calendar(spark):
    rows = [(0, 1, 1_000, "a", 5_000, 1.0), (0, 2, 2_000, "a", HIGHEST, 2.0), (0, 3, 3_000, "a", -HIGHEST - 1, 3.0)]
    readings = spark.createDataFrame(rows, "partition int, offset long, ms long, sensor_id string, event_ms long, value double").withColumn(
        "arrival_ts", F.timestamp_millis("ms")).drop("ms")
    timed = {r.offset: r for r in lateness.with_event_time(readings, segments=1_000_000).collect()}
    assert [timed[k].event_time is None for k in (1, 2, 3)] == [False, True, True]
    assert timed[3].watermark_ms == HIGHEST - 2_001
    classes = {r.offset: r["class"] for r in lateness.classify_lateness(readings, segments=1_000_000).collect()}
    assert classes == {1: "on_time", 2: "on_time", 3: "late"}
    days = readings.select(utc_day_of_ms(F.col("event_ms")).cast("string").alias("d")).collect()
    assert sorted(str(r.d) for r in days) == ["1970-01-01", "None", "None"]
