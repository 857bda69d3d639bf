"""The segmented ordered scan gives the same results as one window per key, for any segmentation."""

import random

import pytest
from pyspark.sql import functions as F

from keyline.operators.scan import (Lookback, RunningExtreme, RunningSum, busy_keys, numeric_segment, ordered_scan,
                                    segment_bounds, window_scan)


def _table(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        # one hot key holding about half of the rows, a few cold ones, a NaN now and then
        key = "hot" if rng.random() < 0.5 else f"k{rng.randint(0, 6)}"
        value = float("nan") if rng.random() < 0.03 else round(rng.uniform(-5, 50), 1)
        rows.append((key, i * 7 + rng.randint(0, 6), i, value))
    return spark.createDataFrame(rows, "k string, pos long, id long, value double")


def _collect(df, cols):
    def norm(v):
        if isinstance(v, float) and v != v:
            return "NaN"
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return v
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.mark.parametrize("width", [1, 13, 250, 10_000, [], [5], [0, 40, 41, 700, 2000, 9000]])
@pytest.mark.parametrize("keys", [["k"], []])
def test_segmented_equals_plain_window(spark, width, keys):
    df = _table(spark, str(width))
    order = [F.col("pos"), F.col("id")]
    spec = dict(
        sums=[RunningSum("n", F.lit(1)), RunningSum("before", F.lit(1), inclusive=False)],
        extremes=[RunningExtreme("hi", F.struct(F.col("value"), -F.col("id"))),
                  RunningExtreme("lo_before", F.col("pos"), inclusive=False, minimum=True)],
        lookbacks=[Lookback("prev3", F.col("value"), 3), Lookback("prev1", F.col("id"), 1)])
    got = ordered_scan(df, keys, order, numeric_segment(F.col("pos"), width), **spec)
    want = window_scan(df, keys, order, **spec)
    cols = ["id", "n", "before", "hi", "lo_before", "prev3", "prev1"]
    assert _collect(got, cols) == _collect(want, cols)


@pytest.mark.parametrize("rows", [100, 1000])
def test_only_busy_keys_are_cut_into_segments(spark, rows):
    df, order = _table(spark, 3), [F.col("pos"), F.col("id")]
    busy = busy_keys(df, "k", rows)
    assert busy == (["hot"] if rows == 100 else [])
    spec = dict(sums=[RunningSum("n", F.lit(1))], lookbacks=[Lookback("prev", F.col("value"), 1)])
    got = ordered_scan(df, ["k"], order, numeric_segment(F.col("pos"), 250), keep_segment=True, busy=busy, **spec).cache()
    assert _collect(got, ["id", "n", "prev"]) == _collect(window_scan(df, ["k"], order, **spec), ["id", "n", "prev"])
    segments = {r["k"]: r["n"] for r in got.groupBy("k").agg(F.count_distinct("_seg").alias("n")).collect()}
    assert (segments.pop("hot") > 5) == (rows == 100) and set(segments.values()) == {1}


def test_segment_must_only_add_columns(spark):
    df = _table(spark, 1)
    out = ordered_scan(df, ["k"], [F.col("pos"), F.col("id")], numeric_segment(F.col("pos"), 50),
                       sums=[RunningSum("n", F.lit(1))])
    assert out.columns == ["k", "pos", "id", "value", "n"]
    assert out.count() == df.count()


def test_segments_stay_small_with_an_outlier_and_a_burst(spark):
    week = spark.range(4000).select((F.lit(1_700_000_000_000_000) + F.col("id") * 150_000_000).alias("pos"))
    burst = spark.range(4000).select((F.lit(1_700_300_000_000_000) + F.col("id")).alias("pos"))
    rows = week.union(burst).union(spark.createDataFrame([(31_536_000_000_000,), (None,)], "pos long"))
    bounds = segment_bounds(rows, F.col("pos"), min_segments=40)
    sizes = [r["count"] for r in rows.groupBy(numeric_segment(F.col("pos"), bounds)).count().collect()]
    assert len(sizes) >= 35 and sum(sizes) == 8002 and max(sizes) <= 2 * 8002 / 40
    assert segment_bounds(rows.limit(0), F.col("pos")) == []
