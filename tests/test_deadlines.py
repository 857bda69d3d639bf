"""Deadline replay by segments against a row-by-row model."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyline.operators.deadlines import NONE, SAME, Segments, replay_deadlines


def one_by_one(events, duration, deadline=None):
    out = []
    for t, cancel in events:
        if deadline is not None and deadline < t:
            out.append(deadline)
            deadline = None
        if cancel:
            deadline = None
        elif deadline is None:
            deadline = t + duration
    return out, deadline


def invented(rng, n, cancels):
    t = 0
    for _ in range(n):
        t += rng.choice([0, 1, 1, 2, 5, 12])
        yield t, rng.random() < cancels


@pytest.mark.parametrize("cancels", [0, 0.05, 0.5, 1])
def test_segments_compose_to_the_whole(cancels):
    rng = random.Random(int(cancels * 100))
    for _ in range(150):
        events = list(invented(rng, rng.randint(4, 40), cancels))
        begin = np.array([0, *sorted(rng.sample(range(1, len(events)), 3)), len(events)])
        segments = Segments(np.array([t for t, _ in events]), np.array([c for _, c in events]), begin, 10)
        since, after, first, fresh = segments.steps()
        pending = [NONE]
        for k in range(4):
            own = slice(first[k], first[k + 1])
            step = after[own][np.searchsorted(since[own], pending[-1], "right") - 1]
            pending.append(fresh[k] if pending[-1] == NONE else pending[-1] if step == SAME else step)
        fired, where = segments.alarms(np.array(pending[:-1]))
        assert (fired, None if pending[-1] == NONE else pending[-1]) == one_by_one(events, 10)
        assert where == sorted(where)


def test_a_key_that_never_falls_is_spread_over_tasks(spark):
    rng = random.Random(2)
    rows = {"steady": list(invented(rng, 3000, 0)), "busy": list(invented(rng, 3000, 0.2)), "waiting": [(3, False)], "cancelled": [(8, True)]}
    events = spark.createDataFrame([(k, i // 100, i, t, c) for k, own in rows.items() for i, (t, c) in enumerate(own)],
                                   "key string, seg long, i long, t long, cancel boolean")
    before = spark.createDataFrame([("cancelled", 8), ("steady", 4), ("silent", 7)], "key string, deadline long")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows into one task
    usual = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        got = replay_deadlines(events, ["i"], 10, before).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(merging, usual)
    start = {"cancelled": 8, "steady": 4}
    for key, own in rows.items():
        fired, pending = one_by_one(own, 10, start.get(key))
        assert sorted(r["deadline"] for r in got if r["key"] == key and r["fired"]) == fired
        assert [r["deadline"] for r in got if r["key"] == key and not r["fired"]] == [d for d in [pending] if d is not None]
    assert [(r["deadline"], r["fired"]) for r in got if r["key"] == "silent"] == [(7, False)]
    assert len({r["task"] for r in got if r["key"] == "steady" and r["fired"]}) > 1
