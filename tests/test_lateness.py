"""Late-data handling on a hand-checked sequence of one sensor."""

import pytest

from helpers import readings
from keyline.operators import lateness
from keyline.plans import sensor
from oracle import data_dir

# (time in ms, value) in arrival order, 15 s windows, 2 s delay, 60 s lateness.
SEQUENCE = [(1000, 30), (14999, 28), (16999, 35), (5000, 27), (17000, 36), (6000, 26), (76999, 40),
            (7000, 26), (77000, 41), (8000, 1)]


def _df(spark):
    return readings(spark, [("s", i, v, t) for i, (t, v) in enumerate(SEQUENCE)])


def test_classes(spark):
    out = lateness.classify_lateness(_df(spark), segments=2_000_000)
    classes = [r["class"] for r in out.orderBy("offset").collect()]
    assert classes == ["on_time"] * 5 + ["allowed", "on_time", "allowed", "on_time", "late"]


def test_window_revisions_and_late_side_output(spark):
    classified = lateness.classify_lateness(_df(spark), segments=3_000_000)
    fired = lateness.window_revisions(classified, segments=1_000_000)
    got = sorted((r.window_start.timestamp() if r.window_start.tzinfo else
                  r.window_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp(),
                  r.revision, r.offset) for r in fired.collect())
    assert got == [(0.0, 1, 3), (0.0, 2, 5), (0.0, 3, 5), (15.0, 1, 2), (75.0, 1, 6)]
    assert [r.offset for r in lateness.late_rows(classified).collect()] == [9]


def test_tumbling_min_by_drops_late_rows(spark):
    classified = lateness.classify_lateness(_df(spark), segments=3_000_000)
    assert sorted(r.offset for r in lateness.tumbling_min_by(classified).collect()) == [2, 3, 6]


def test_watermark_never_decreases(spark):
    out = lateness.with_event_time(_df(spark), "2 seconds", segments=2_000_000)
    marks = [r.watermark_ms for r in out.orderBy("offset").collect()]
    assert marks[0] is None
    assert all(a <= b for a, b in zip(marks[1:], marks[2:]))
    assert marks[1] == 1000 - 2001


def test_the_late_data_job_notices_lost_readings(spark, scratch):
    base = data_dir("sf0.001")
    sensor.late_window_job(spark, base, scratch)
    readings, fired, late = sensor.sensor_feed_ingest(spark, base), spark.read.parquet(f"{scratch}/window_revisions"), spark.read.parquet(f"{scratch}/late_rows")
    sensor.check_coverage(readings, fired, late)
    for fired, late in ((fired.where("window_start > '2026-03-03'"), late), (fired, late.limit(3))):
        with pytest.raises(AssertionError, match="dropped"):
            sensor.check_coverage(readings, fired, late)
