"""Daily tables, unusual readings and thinned histories on invented rows, where one key fills many segments."""

import datetime as dt
import math
import random
from collections import Counter

from helpers import readings
from keyline.operators import anomalies, tags, thinning
from keyline.operators.daily import DailyTable
from keyline.plans import sensor
from oracle import data_dir

NAN = float("nan")


def utc_date(ts):
    return ts.astimezone(dt.timezone.utc).date()


def samples(spark, rows):
    return spark.createDataFrame([(i, name, t, float(v)) for i, (name, t, v) in enumerate(rows)], "recv_id long, name string, tag_s long, value double")


def kept_one_by_one(values, band=1.0):
    kept = []
    for place, value in enumerate(values):
        last = values[kept[-1]] if kept else None
        if last is None or math.isnan(value) != math.isnan(last) or abs(value - last) >= band:
            kept.append(place)
    return {k: following - k - 1 for k, following in zip(kept, [*kept[1:], len(values)])}


def test_thinning_follows_the_last_kept_value_across_segments(spark):
    rng = random.Random(3)
    histories = {
        "drift": [k / 8 for k in range(300)],  # passes never agree by chance
        "still": [5.0] * 300,
        "noise": [rng.choice([rng.uniform(0, 4), NAN]) if k % 9 == 0 else rng.uniform(0, 4) for k in range(300)],
        "one": [NAN], "example": [20, 20.5, 20.9, 21, 20.5, 19.9]}
    rows = [(name, k // 2, v) for name, values in histories.items() for k, v in enumerate(values)]
    ids = {(name, k): i for i, (name, k) in enumerate((n, k) for n, values in histories.items() for k in range(len(values)))}
    want = {ids[name, k]: skipped for name, values in histories.items() for k, skipped in kept_one_by_one(values).items()}
    got = thinning.thinned(samples(spark, rows).orderBy("value"), 1.0, 40, per_segment=70).collect()
    assert {r["recv_id"]: r["skipped"] for r in got} == want and len(got) == len(want)


def test_values_hold_until_the_next_sample(spark):
    rows = [("a", 1800, 10), ("a", 7200, 99), ("a", 7200, 40), ("a", 7200 + 8 * 3600, 1), ("b", 0, 1), ("c", 10, 2), ("c", 20, NAN), ("c", 30, 3), ("c", 40, 5)]
    for segments in ((), 3600):
        got = {(r["name"], int(r["hour_start"].timestamp()) // 3600): (r["held_s"], r["mean"]) for r in tags.hourly_mean(samples(spark, rows), segments=segments).collect()}
        assert got == {("a", 0): (1800, 10), ("a", 1): (3600, 10), **{("a", h): (3600, 40) for h in range(2, 8)}, ("c", 0): (20, 2.5)}


def test_unusual_values_of_a_quarter(spark):
    hour = 3_600_000
    rows = [("s", 0, 20, hour), ("s", 1, 21, 25 * hour), ("s", 2, 31, -20 * hour), ("s", 3, NAN, hour), ("s", 4, 50, 7 * hour), ("t", 5, -0.5, 0), ("t", 6, 9.5, 0)]
    assert [tuple(r)[2:] for r in anomalies.unusual_readings(readings(spark, rows)).collect()] == [("s", -20 * hour, 31.0, 21.0)] + [("t", 0, 9.5, -0.5)]


def test_runs_correct_earlier_days_and_can_be_repeated(spark, scratch):
    table, day = DailyTable(spark, f"{scratch}/days"), 86_400_000
    runs = {dt.date(1970, 1, 2): [("s", 0, 5, day), ("s", 1, NAN, day), ("s", 2, 7, -1)], dt.date(1970, 1, 3): [("s", 3, 1, day + 5), ("s", 4, 2, 2 * day), ("t", 5, NAN, 0)]}
    for at, rows in runs.items():
        table.run(at, readings(spark, rows))
    want = {(2, "s", 2, 2, 2, 5.0, 5.0), (3, "s", 2, 1, 3, 1.0, 5.0), (3, "s", 3, 1, 1, 2.0, 2.0), (3, "t", 1, 1, 1, None, None)}
    changes = lambda: [(r["run_day"].day, r["sensor_id"], r["day"].day, r["added"], r["n"], r["min_value"], r["max_value"]) for r in table.changes().collect()]
    assert set(changes()) == want and len(changes()) == 4
    for at, rows in runs.items():
        table.run(at, readings(spark, rows))
    assert set(changes()) == want and len(changes()) == 4
    assert {(r["sensor_id"], r["day"].day): (r["n"], r["min_value"], r["max_value"]) for r in table.lines().collect()} == {
        ("s", 2): (3, 1.0, 5.0), ("s", 3): (1, 2.0, 2.0), ("t", 1): (1, None, None)}


def test_health_counts_what_each_job_reports(spark):
    base = data_dir("sf0.001")
    rows = sensor.sensor_feed_ingest(spark, base).collect()
    arrived = {(r["partition"], r["offset"]): utc_date(r["arrival_ts"]) for r in rows}
    want = Counter()
    for r in rows:
        want[r["sensor_id"], utc_date(r["arrival_ts"]), "readings"] += 1
        want[r["sensor_id"], utc_date(r["arrival_ts"]), "high"] += r["value"] > 36.5
    for name, found in (("late", sensor.late_rows), ("jumps", sensor.jump_alarm)):
        for r in found(spark, base).collect():
            want[r["sensor_id"], arrived[r["partition"], r["offset"]], name] += 1
    for name, found in (("rises", sensor.rise_alarm), ("silences", sensor.gap_alarm)):
        for r in found(spark, base).collect():
            want[r["sensor_id"], utc_date(r["alarm_time"]), name] += 1
    health = sensor.sensor_daily_health(spark, base).collect()
    got = Counter({(r["sensor_id"], r["day"], c): r[c] for r in health for c in ("readings", "high", "late", "jumps", "rises", "silences")})
    assert +got == +want and len(health) == len({k[:2] for k in +want})
