"""Episodes, lags, exceptions and document versions on invented rows, where one key fills many segments."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import readings
from keyline.operators import documents, episodes, lateness, logs

EVENT = "2026-03-02 10:00:0{}.000 [main] {} app.Job - {}"


def log_lines(spark, texts, path="a.log"):
    return spark.createDataFrame([(path, i, t) for i, t in enumerate(texts, 1)], "path string, line_no long, line string")


def test_a_sensor_that_stays_high_is_one_episode(spark):
    rows = [("hot", k, 40 + k % 7, k * 1000) for k in range(500)]
    random.Random(1).shuffle(rows)
    rows = [(s, i, v, e) for i, (s, _, v, e) in enumerate(rows)] + [("b", 600, 50, 1), ("b", 601, float("nan"), 2), ("b", 602, 36.5, 3), ("b", 603, 37, 3), ("b", 604, 1, 9)]
    got = sorted(tuple(r)[2:] for r in episodes.high_episodes(readings(spark, rows), 10_000).collect())
    assert got == [("b", 1, 1, 1, 50.0, 2), ("b", 3, 3, 1, 37.0, 9), ("hot", 0, 499_000, 500, 46.0, None)]


def test_lags_equal_sorted_values(spark):
    rng = random.Random(5)
    rows = [("s", k * 400, 1, 1_000_000 + k * 1000 - rng.choice([0, 0, 0, 1500, 2500, rng.randrange(100_000)])) for k in range(600)]
    got = {r["day"].isoformat(): tuple(r)[1:] for r in lateness.disorder_report(readings(spark, rows), "2 seconds", 50_000_000_000).collect()}
    newest, days = None, {}
    for _, seconds, _, event in rows:
        days.setdefault(f"2026-03-0{2 + seconds // 86400}", []).append(max(0, (newest or event) - event))
        newest = event if newest is None else max(newest, event)
    for day, lags in days.items():
        lags.sort()
        at = lambda percent: lags[-(-len(lags) * percent // 100) - 1]
        assert got[day] == (len(lags), sum(x > 2000 for x in lags), at(50), at(90), at(99), lags[-1])


@pytest.mark.parametrize("per_segment", [7, 100_000])
def test_frames_belong_to_their_exception(spark, per_segment):
    stack = ["java.lang.IllegalStateException: bad", "\tat a.B.first(B.java:1)", *["\tat a.B.more(B.java:2)"] * 200, "Caused by: x.Y", "x.y.IOError",
             "\tat no parenthesis", "\tat late.One(1)", "x..Exception: no name", "Exception: one part", "x.Error:\tat c.D(3)"]
    lines = log_lines(spark, ["x.Lost: y", "x.LostException", EVENT.format(1, "ERROR", "m"), *stack, EVENT.format(2, "INFO", "headers curl"), "a.b$C_Exception\n\tat in.Line(4)"])
    found = logs.exceptions(lines, per_segment)
    got = [(r["exception"], r["frame"], r["event_line"]) for r in found.orderBy("place").collect()]
    assert got == [("java.lang.IllegalStateException", "a.B.first", 3), ("x.y.IOError", None, 3), ("x.Error", None, 3), ("a.b$C_Exception", "in.Line", 3 + len(stack) + 1)]
    assert {r["exception"]: (r["n"], r["files"]) for r in logs.exception_groups(found.union(found.withColumn("path", F.lit("b.log")))).collect()}["x.Error"] == (2, 2)


def test_requests_follow_their_thread(spark):
    other = "2026-03-02 10:00:09.000 [pool] ERROR app.Job - {}"
    lines = log_lines(spark, [EVENT.format(0, "ERROR", "before"), EVENT.format(1, "INFO", "headers "), other.format("headers x"), EVENT.format(2, "WARN", "m"),
                              EVENT.format(3, "ERROR", "m"), "a.FirstError", EVENT.format(4, "ERROR", "m"), "a.NextError", EVENT.format(5, "INFO", "headers -")])
    got = {r["line_no"]: tuple(r)[3:] for r in logs.request_traces(lines, logs.exceptions(lines), 2).collect()}
    assert got == {2: ("main", "", 4, 2, 5, "a.FirstError"), 3: ("pool", "x", 1, 1, 3, None), 9: ("main", "-", 1, 0, None, None)}


def test_versions_of_a_popular_document(spark):
    stamp = lambda c: (F.timestamp_seconds(F.col(c) + 1_772_000_000)).alias(c)
    bodies = [f'{{"v": {k // 3}}}' for k in range(90)]  # each body is sent three times
    updates = spark.createDataFrame([(k, "d", k // 2, b) for k, b in enumerate(bodies)] + [(900, "d", 1, "not json"), (901, "new", 0, "{}"), (902, "d", 80, None)],
                                    "update_id long, doc_id string, sent_at long, body string").withColumn("sent_at", stamp("sent_at"))
    docs = spark.createDataFrame([("d", '{"v": 0}', 99), ("old", "x", 1)], "doc_id string, body string, indexed_at long").withColumn("indexed_at", stamp("indexed_at"))
    bounds = [(1_772_000_000 + k) * 1_000_000 for k in range(5, 45, 5)]
    got = documents.change_history(docs, updates, bounds).orderBy("doc_id", "version").collect()
    own = [r for r in got if r["doc_id"] == "d"]
    assert [(r["version"], r["update_id"], r["body"]) for r in own] == [(k + 1, 3 * k if k else None, f'{{"v": {k}}}') for k in range(30)]
    assert [r["valid_to"] for r in own] == [r["valid_from"] for r in own[1:]] + [None]
    assert [(r["doc_id"], r["version"], r["valid_to"]) for r in got if r["doc_id"] != "d"] == [("new", 1, None), ("old", 1, None)]
