"""Bus partitions that land out of step lose no message, and copies in another file count once."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyline.operators import alarms, parsing
from keyline.streaming import jobs
from oracle import data_dir


def test_lagging_partitions_lose_nothing(spark, tmp_path, scratch):
    feed = pq.read_table(f"{data_dir('sf0.001')}/sensor_feed.parquet")
    folder = tmp_path / "sensor_feed"
    folder.mkdir()
    partition = feed.column("partition").to_pylist()
    for p in sorted(set(partition)):  # a file for each bus partition, each over the whole week, then one of copies
        pq.write_table(feed.filter(pa.array([x == p for x in partition])), folder / f"part-{p:04d}.parquet")
    pq.write_table(feed.slice(0, 300), folder / "part-9999.parquet")

    def stream():
        return jobs.read_landed_stream(spark, str(tmp_path), "sensor_feed", files_per_batch=1)

    batch = parsing.classify_sensor_messages(spark.createDataFrame(feed.to_pandas()).dropDuplicates(["partition", "offset"]))
    messages, readings = batch.count(), batch.where("reason is null").count()
    jobs.run(jobs.ingest_sensor_stream(stream(), f"{scratch}/readings", f"{scratch}/rejects", f"{scratch}/ck-ingest"))
    landed = spark.read.parquet(f"{scratch}/readings").count()
    assert (landed, landed + spark.read.parquet(f"{scratch}/rejects").count()) == (readings, messages)

    jobs.run(jobs.append_batches(jobs.running_count_stream(jobs.stream_readings(stream())), f"{scratch}/count", f"{scratch}/ck-count"))
    counts = spark.read.parquet(f"{scratch}/count")
    assert counts.count() == counts.select("partition", "offset").distinct().count() == readings
    assert counts.groupBy("sensor_id").agg({"n": "max", "*": "count"}).where("`max(n)` <> `count(1)`").count() == 0

    jobs.run(jobs.upsert_batches(jobs.tumbling_count_stream(jobs.stream_readings(stream())), f"{scratch}/win", f"{scratch}/ck-win",
                                 ["sensor_id", "window_start"]))
    assert jobs.current_rows(spark, f"{scratch}/win", ["sensor_id", "window_start"]).agg({"n": "sum"}).first()[0] == readings


def test_timers_of_lagging_partitions_fire(spark, tmp_path, scratch):
    feed = pq.read_table(f"{data_dir('sf0.001')}/sensor_feed.parquet")
    (tmp_path / "sensor_feed").mkdir()
    partition = feed.column("partition").to_pylist()
    for p in sorted(set(partition)):  # each file spans the whole week, so all but the first lie behind the watermark
        pq.write_table(feed.filter(pa.array([x == p for x in partition])), tmp_path / f"sensor_feed/part-{p:04d}.parquet")
    readings = parsing.valid_readings(spark.read.parquet(f"{tmp_path}/sensor_feed")).cache()
    newest = readings.groupBy("partition").agg(F.max("arrival_ts").alias("t")).agg(F.min("t")).first()[0]
    whole = readings.groupBy("sensor_id").agg(F.countDistinct("partition").alias("n")).where("n = 1").select("sensor_id")

    def fired(job, name):
        stream = jobs.stream_readings(jobs.read_landed_stream(spark, str(tmp_path), "sensor_feed", files_per_batch=1))
        jobs.run(jobs.append_batches(job(stream, delay="0 seconds"), f"{scratch}/{name}", f"{scratch}/ck-{name}"))
        return spark.read.parquet(f"{scratch}/{name}")

    def times(df, column):
        return {tuple(r) for r in df.where(F.col(column) < F.lit(newest)).select("sensor_id", F.unix_micros(column)).collect()}

    got = times(fired(jobs.delayed_events_stream, "timers"), "fire_time")
    assert got == times(alarms.delayed_events(readings), "fire_time")
    got = times(fired(jobs.rise_alarm_stream, "rises").join(whole, "sensor_id"), "alarm_time")
    assert got and got == times(alarms.rise_alarm(readings.join(whole, "sensor_id")), "alarm_time")
