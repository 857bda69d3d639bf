"""Parsing of raw feed lines, with made-up dirty lines like those on the bus."""

import datetime as dt

from pyspark.sql import functions as F

from keyline.functions.text import split_fields
from keyline.operators import parsing, text

TS = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _feed(spark, lines):
    rows = [(i, 0, None, line, TS) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "offset long, partition int, msg_key string, line string, arrival_ts timestamp")


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,",), (" ",), (None,)], "s string")
    got = [r[0] for r in df.select(split_fields(F.col("s"))).collect()]
    assert got == [["a", "", "b"], [""], [], [" "], None]


def test_sensor_lines_and_first_reason(spark):
    lines = ["sensor_1,1772409613091,19.0", "sensor_1, 1772409613091 ,19.0 ", " sensor_1,5,NaN",
             "sensor_1,1772409613091.0,1", "sensor_1,5,n/a", "sensor_1,5", "", None, "s;1;2",
             "s,1,19.0e1,x", "s,+7,-.5", "s,9223372036854775808,1", "s,1,1e5,", "s,1,Infinity"]
    out = {r.offset: r for r in parsing.parse_readings(_feed(spark, lines)).collect()}
    assert out[0].reason is None and out[0].event_ms == 1772409613091 and out[0].value == 19.0
    assert out[1].reason is None and out[1].sensor_id == "sensor_1"
    assert out[2].reason is None and out[2].sensor_id == " sensor_1" and out[2].value != out[2].value
    assert [out[i].reason for i in (3, 4, 5, 6, 7, 8)] == [
        "bad_timestamp", "bad_value", "too_few_fields", "too_few_fields", "null_line", "too_few_fields"]
    assert out[9].reason is None and out[9].value == 190.0
    assert out[10].reason is None and out[10].event_ms == 7 and out[10].value == -0.5
    assert out[11].reason == "bad_timestamp"
    assert out[12].reason is None and out[13].reason == "bad_value"


def test_redelivered_messages_count_once(spark):
    feed = _feed(spark, ["a,1,2", "b,1,2"]).unionByName(_feed(spark, ["a,1,2"]))
    assert parsing.valid_readings(feed).count() == 2


def test_counters_and_alarms(spark):
    rows = [(i, 0, v, TS) for i, v in enumerate(["hi0", "hi1", "ab0002000", "cd-1000", "ab+3000 ", "h", None,
                                                   "ab99999999999", "éx5000", "ab 1 000"])]
    feed = spark.createDataFrame(rows, "offset long, partition int, value string, produced_at timestamp")
    msgs = sorted(r.message for r in parsing.multiple_alarm(parsing.valid_counters(feed)).collect())
    assert msgs == ["alarm: ab2000", "alarm: ab3000", "alarm: cd-1000", "alarm: hi0", "alarm: éx5000"]
    reasons = {r.offset: r.reason for r in parsing.counter_rejects(feed).collect()}
    assert reasons == {5: "too_short", 6: "null_value", 7: "bad_number", 9: "bad_number"}


def test_tokenize_keeps_inner_and_leading_empty_words(spark):
    lines = spark.createDataFrame([("p", 1, "a  b  "), ("p", 2, " a"), ("p", 3, ""), ("p", 4, "  "),
                                   ("p", 5, "x\ty z")], "path string, line_no long, line string")
    words = text.tokenize(lines)
    got = {}
    for r in words.orderBy("line_no", "pos").collect():
        got.setdefault(r.line_no, []).append(r.word)
    assert got == {1: ["a", "", "b"], 2: ["", "a"], 3: [""], 5: ["x\ty", "z"]}
