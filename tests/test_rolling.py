"""Golden cases of the rolling operators, with segments small enough to split every key."""

from pyspark.sql import functions as F

from helpers import readings
from keyline.operators import rolling


def _ordered(df, col):
    return [r[col] for r in df.orderBy("offset").collect()]


def test_running_max_by_keeps_earliest_record_of_the_maximum(spark):
    df = readings(spark, [("a", 1, 30, 1), ("a", 2, 20, 2), ("a", 3, 30, 3), ("a", 4, 31, 4)])
    out = rolling.running_max_by(df, segments=1_500_000)
    assert [(r.event_ms, r.value) for r in out.orderBy("offset").collect()] == [(1, 30), (1, 30), (1, 30), (4, 31)]


def test_running_reduce_pairs_maximum_with_current_time(spark):
    df = readings(spark, [("a", 1, 30, 1), ("a", 2, 20, 2), ("a", 3, 30, 3), ("a", 4, 31, 4)])
    out = rolling.running_reduce(df, segments=1_500_000)
    assert [(r.event_ms, r.value) for r in out.orderBy("offset").collect()] == [(1, 30), (2, 30), (3, 30), (4, 31)]


def test_count_window_avg_fires_partial_windows(spark):
    df = readings(spark, [("a", i, i) for i in range(1, 14)] + [("b", 100, 5.0)])
    out = rolling.count_window_avg(df, 10, 2, segments=3_000_000)
    assert _ordered(out, "avg") == [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]


def test_count_window_avg_nan_poisons_window(spark):
    df = readings(spark, [("a", 1, 1.0), ("a", 2, float("nan")), ("a", 3, 3.0), ("a", 4, 4.0)])
    out = rolling.count_window_avg(df, 10, 2, segments=1_000_000)
    assert all(v != v for v in _ordered(out, "avg"))


def test_count_window_size(spark):
    df = readings(spark, [("a", i, i) for i in range(1, 14)])
    assert _ordered(rolling.count_window_size(df, 10, 3, segments=2_000_000), "size") == [3, 6, 9, 10]


def test_key_history_is_bounded_and_oldest_first(spark):
    df = readings(spark, [("a", i, float(i)) for i in range(1, 9)] + [("b", 3, 99.0)])
    out = rolling.key_history(df, 5, segments=2_000_000).filter(F.col("sensor_id") == "a")
    hist = _ordered(out, "history")
    assert hist[0] == [] and hist[1] == [1.0] and hist[7] == [3.0, 4.0, 5.0, 6.0, 7.0]


def test_running_count_and_total(spark):
    df = readings(spark, [("a", 1, 1), ("b", 2, 1), ("a", 3, 1), ("a", 4, 1), ("b", 5, 1)])
    assert _ordered(rolling.running_count(df, segments=1_000_000), "n") == [1, 1, 2, 3, 2]
    total = rolling.running_total(df, segments=2_000_000)
    assert _ordered(total, "n") == [1, 2, 3, 4, 5] and _ordered(total, "shard_n") == [1, 2, 3, 4, 5]


def test_key_map_keeps_last_put_and_drops_removed(spark):
    hour = 3_600_000
    df = readings(spark, [("a", 1, 5.0, 1 * hour), ("a", 2, 6.0, 1 * hour), ("a", 3, -1.0, 2 * hour),
                          ("a", 4, 7.0, 2 * hour), ("a", 5, float("nan"), 3 * hour)])
    out = rolling.key_map(rolling.map_change_log(df))
    assert sorted((r.entry, r.value) for r in out.collect()) == [("01", 6.0), ("02", 7.0)]
