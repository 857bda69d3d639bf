"""Property tests: random sequences against sequential models of the replay rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import readings, seconds_of
from keyline.operators import alarms, lateness
from keyline.operators.scan import numeric_segment
from test_alarms import sequential_rise

values = st.one_of(st.sampled_from([1.0, 2.0, 3.0]), st.just(float("nan")))
steps = st.lists(st.tuples(st.integers(0, 12), values, st.sampled_from(["a", "b"])), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(steps, st.booleans())
def test_sustained_rise_matches_model(spark, seq, cancel_on_equal):
    t, rows = 0, []
    for gap, v, k in seq:
        t += gap
        rows.append((k, t, v))
    df = readings(spark, rows)
    out = alarms.sustained_rise(df, "sensor_id", [F.col("arrival_ts"), F.col("offset")], "arrival_ts",
                                numeric_segment(F.col("offset"), 4), "10 seconds", cancel_on_equal)
    got = sorted((r.sensor_id, seconds_of(r.alarm_time)) for r in out.collect())
    want = []
    for k in ("a", "b"):
        mine = [(s * 1_000_000, v) for kk, s, v in rows if kk == k]
        want += [(k, a / 1_000_000) for a in sequential_rise(mine, 10_000_000, cancel_on_equal)]
    assert got == sorted(want)


def lateness_model(events, size, delay, late):
    out, seen = [], None
    for t in events:
        end = t - t % size + size
        if seen is None or seen < end + delay:
            out.append("on_time")
        elif seen < end + delay + late:
            out.append("allowed")
        else:
            out.append("late")
        seen = t if seen is None else max(seen, t)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 200_000), min_size=1, max_size=30))
def test_lateness_classes_match_model(spark, times):
    df = readings(spark, [("s", i, 1.0, t) for i, t in enumerate(times)])
    out = lateness.classify_lateness(df, "15 seconds", "2 seconds", "1 minute", segments=3_000_000)
    got = [r["class"] for r in out.orderBy("offset").collect()]
    assert got == lateness_model(times, 15_000, 2_000, 60_000)
