"""Stream jobs over files landed in several rounds, restarted from their checkpoints.

The union of what the streams emit must equal the batch results, whatever
the batch boundaries; redelivered copies may straddle two files.
"""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from keyline.plans import feeds, sensor
from keyline.streaming import jobs
from oracle import data_dir, spark_rows


def _land(src: str, name: str, folder: str, order: list[str], pieces: int) -> list[str]:
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    os.makedirs(os.path.join(folder, name), exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, name, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), _staged(path))
        paths.append(path)
    return paths


def _staged(path):
    """Hidden name (leading dot) under which a file waits; the stream source skips it."""
    head, tail = os.path.split(path)
    return os.path.join(head, "." + tail)


def _publish(paths):
    for p in paths:
        os.replace(_staged(p), p)


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    src = data_dir("sf0.001")
    sensor_parts = _land(src, "sensor_feed", folder, ["arrival_ts", "partition", "offset"], 5)
    text_parts = _land(src, "text_lines", folder, ["path", "line_no"], 3)
    return folder, src, sensor_parts, text_parts


def _run_in_rounds(spark, make_query, parts, rounds):
    for chunk in rounds:
        _publish([parts[i] for i in chunk])
        jobs.run(make_query())


def test_keyed_streams_survive_restarts(spark, landed, scratch):
    folder, src, parts, _ = landed

    def stream():
        return jobs.stream_readings(jobs.read_landed_stream(spark, folder, "sensor_feed", files_per_batch=1))

    def jump():
        return jobs.append_batches(jobs.jump_alarm_stream(stream()), f"{scratch}/jump", f"{scratch}/ck-jump")

    def count():
        return jobs.append_batches(jobs.running_count_stream(stream()), f"{scratch}/count", f"{scratch}/ck-count")

    def windows():
        return jobs.upsert_batches(jobs.tumbling_count_stream(stream()), f"{scratch}/win", f"{scratch}/ck-win",
                                   ["sensor_id", "window_start"])

    def keyed():
        return jobs.append_batches(jobs.keyed_state_stream(stream()), f"{scratch}/keyed", f"{scratch}/ck-keyed")

    def keyed_map():
        return jobs.upsert_map(jobs.keyed_state_stream(stream()), f"{scratch}/map", f"{scratch}/ck-map")

    rounds = [[0, 1], [2], [3, 4]]
    for i, chunk in enumerate(rounds):
        _publish([parts[j] for j in chunk])
        for q in (jump, count, windows, keyed, keyed_map):
            jobs.run(q())
        # a restart with nothing new emits nothing and changes nothing
        jobs.run(count())

    got_jump = spark.read.parquet(f"{scratch}/jump").drop("batch")
    assert sorted(spark_rows(got_jump)) == sorted(spark_rows(sensor.jump_alarm(spark, src)))
    got_count = spark.read.parquet(f"{scratch}/count").drop("batch")
    assert sorted(spark_rows(got_count)) == sorted(spark_rows(sensor.running_count(spark, src)))
    got_keyed = spark.read.parquet(f"{scratch}/keyed").select("partition", "offset", "sensor_id", "n", "history")
    assert sorted(spark_rows(got_keyed)) == sorted(spark_rows(sensor.keyed_state_job(spark, src)))
    got_map = jobs.current_map(spark, f"{scratch}/map")
    assert sorted(spark_rows(got_map)) == sorted(spark_rows(sensor.key_map(spark, src)))
    got_win = jobs.current_rows(spark, f"{scratch}/win", ["sensor_id", "window_start"]).select("sensor_id", "window_start", "window_end", "n")
    assert sorted(spark_rows(got_win)) == sorted(spark_rows(sensor.tumbling_count(spark, src)))


def test_word_count_stream_upserts_final_counts(spark, landed, scratch):
    folder, src, _, parts = landed

    def count():
        lines = jobs.read_landed_stream(spark, folder, "text_lines", files_per_batch=1)
        return jobs.upsert_batches(jobs.word_count_stream(lines), f"{scratch}/words", f"{scratch}/ck", ["word"])

    _run_in_rounds(spark, count, parts, [[0], [1, 2]])
    got = jobs.current_rows(spark, f"{scratch}/words", ["word"]).select("word", "n")
    assert sorted(spark_rows(got)) == sorted(spark_rows(feeds.text_word_count(spark, src)))


def test_ingest_stream_writes_readings_and_quarantine_once(spark, landed, scratch):
    folder, src, parts, _ = landed
    _publish([p for p in parts if not os.path.exists(p)])

    def ingest():
        feed = jobs.read_landed_stream(spark, folder, "sensor_feed", files_per_batch=2)
        return jobs.ingest_sensor_stream(feed, f"{scratch}/readings", f"{scratch}/rejects", f"{scratch}/ck")

    jobs.run(ingest())
    jobs.run(ingest())
    got = spark.read.parquet(f"{scratch}/readings").drop("batch")
    assert sorted(spark_rows(got)) == sorted(spark_rows(sensor.sensor_feed_ingest(spark, src)))
    bad = spark.read.parquet(f"{scratch}/rejects").drop("batch")
    assert sorted(spark_rows(bad)) == sorted(spark_rows(sensor.sensor_feed_rejects(spark, src)))


def test_half_written_batches_leave_upserted_rows_alone(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n long")
    rows.write.parquet(f"{scratch}/table/batch=0")
    rows.where("word = 'b'").withColumn("n", rows.n + 5).write.parquet(f"{scratch}/table/batch=1")
    os.makedirs(f"{scratch}/table/batch=2/_temporary/0")  # what a driver lost during its write leaves
    assert sorted(spark_rows(jobs.current_rows(spark, f"{scratch}/table", ["word"]))) == [("a", 1), ("b", 7)]


class Offsets(dict):
    """Map state of one key, kept in memory."""
    containsKey, getValue, updateValue = dict.__contains__, dict.__getitem__, dict.__setitem__
