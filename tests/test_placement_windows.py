"""Placement invariants, custom window functions and timer streams."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import EPOCH, readings, seconds_of
from keyline.operators import partitioning, windows
from keyline.streaming import jobs


def test_partition_by_key_keeps_rows_and_groups_keys(spark):
    df = readings(spark, [(f"s{i % 7}", i, float(i)) for i in range(200)])
    placed = partitioning.with_partition_id(partitioning.partition_by_key(df, ["sensor_id"], 5))
    assert placed.count() == 200
    per_key = placed.groupBy("sensor_id").agg(F.countDistinct("task").alias("tasks")).collect()
    assert all(r.tasks == 1 for r in per_key)


def test_shuffle_gather_and_profile(spark):
    df = readings(spark, [("hot" if i % 3 else f"c{i}", i, 1.0) for i in range(300)])
    spread = partitioning.with_partition_id(partitioning.shuffle_rows(df, 4))
    assert spread.select("task").distinct().count() == 4 and spread.count() == 300
    assert partitioning.gather(df.groupBy("sensor_id").count()).rdd.getNumPartitions() == 1
    profile = partitioning.partition_profile(df, "sensor_id", 4).collect()
    assert sum(r.rows for r in profile) == 300
    assert max(profile, key=lambda r: r.share).hottest == "hot"


def test_window_apply_with_a_custom_function(spark):
    df = readings(spark, [("a", 1, 1.0), ("a", 2, 3.0), ("a", 16, 5.0), ("b", 3, 7.0)])

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sensor_id": [pdf["sensor_id"].iloc[0]], "window_end_ms": [pdf["window_end_ms"].iloc[0]],
                             "spread": [float(pdf["value"].max() - pdf["value"].min())]})

    out = windows.window_apply(df, "15 seconds", spread, "sensor_id string, window_end_ms long, spread double")
    assert sorted((r.sensor_id, r.spread) for r in out.collect()) == [("a", 0.0), ("a", 2.0), ("b", 0.0)]
    counts = windows.window_apply(df, "15 seconds")
    assert sorted((r.sensor_id, r.n) for r in counts.collect()) == [("a", 1), ("a", 2), ("b", 1)]


def test_delayed_events_stream_fires_timers_once(spark, tmp_path):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(0, i, base + dt.timedelta(seconds=s), k, 0, 1.0)
            for i, (k, s) in enumerate([("a", 1), ("a", 1), ("b", 2), ("a", 3), ("a", 60)])]
    src = tmp_path / "landing" / "sensor_readings"
    spark.createDataFrame(rows, "partition int, offset long, arrival_ts timestamp, sensor_id string, "
                                "event_ms long, value double").write.parquet(str(src))
    stream = (spark.readStream.schema("partition int, offset long, arrival_ts timestamp, sensor_id string, "
                                      "event_ms long, value double").parquet(str(src))
              .withColumn("arrival_us", F.unix_micros("arrival_ts")))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run(jobs.append_batches(jobs.delayed_events_stream(stream, 5_000_000), out, ck))
    got = sorted((r.sensor_id, seconds_of(r.fire_time)) for r in spark.read.parquet(out).collect())
    # timers at or before the final watermark (60 s) have fired; later ones wait for more input
    assert got == [("a", 6.0), ("a", 8.0), ("b", 7.0)]


@pytest.mark.parametrize("size,slide", [(60, 10), (10, 10), (25, 10), (10, 25)])
def test_sliding_counts_hold_no_copies_of_readings(spark, size, slide):
    times = [-12, -3, 0, 0.5, 9.999, 10, 59, 60, 61, 200, 204]
    out = windows.sliding_count(readings(spark, [("a", t, 1) for t in times] + [("b", 7, 1)]), f"{size} seconds", f"{slide} seconds")
    got = {(r.sensor_id, seconds_of(r.window_start), seconds_of(r.window_end)): r.n for r in out.collect()}
    base = int(EPOCH.timestamp())  # windows start at multiples of the slide since 1970
    starts = [s for s in range(-100, 300) if (base + s) % slide == 0]
    found = {(k, s, s + size): sum(s <= t < s + size for t in own) for k, own in (("a", times), ("b", [7])) for s in starts}
    assert got == {k: n for k, n in found.items() if n}
    assert "Expand" not in out._jdf.queryExecution().toString()
