"""Jobs that write their outputs: the main one against reference SQL, the others read from disk."""

import json

import pytest
from pyspark.sql import functions as F

from keyline.plans import deliveries, feeds_sql, sensor, sensor_sql
from keyline.streaming import ingest, jobs, ledger
from oracle import data_dir, diff, duck, spark_rows

CASES = [(n, sensor_sql) for n in ("sensor_feed_ingest", "route_threshold", "split_threshold", "keyed_state_job")] + [
    (n, feeds_sql) for n in ("tag_feed_ingest", "counter_feed_ingest", "log_ingest", "text_word_count", "counter_alarm", "log_event_export")]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_main_output_matches_sql(spark, name, sql):
    base = data_dir("odd")
    assert diff(getattr(deliveries, name)(spark, base), duck(base), getattr(sql, name.upper())) == ""


def test_side_outputs_are_on_disk(spark, scratch):
    base = data_dir("odd")
    deliveries.sensor_feed_ingest(spark, base, f"{scratch}/ingest")
    bad = spark.read.parquet(f"{scratch}/ingest/rejected=true").select("partition", "offset", "arrival_ts", "line", "reason")
    assert sorted(map(str, spark_rows(bad))) == sorted(map(str, spark_rows(sensor.sensor_feed_rejects(spark, base))))
    deliveries.route_threshold(spark, base, f"{scratch}/routes")
    assert spark.read.parquet(f"{scratch}/routes/route=high").count() == sensor.project_values(spark, base).count()
    deliveries.keyed_state_job(spark, base, f"{scratch}/state")
    assert sorted(spark_rows(spark.read.parquet(f"{scratch}/state/map"))) == sorted(spark_rows(sensor.key_map(spark, base)))
    exported = deliveries.log_event_export(spark, base, f"{scratch}/export")
    assert exported.count() == len([json.loads(r["value"]) for r in spark.read.text(f"{scratch}/export/json").collect()])
    documents = deliveries.sensor_documents(spark, base, f"{scratch}/documents")
    assert sorted(spark_rows(documents)) == sorted(spark_rows(sensor.sensor_documents(spark, base)))
    assert deliveries.print_readings(spark, base, f"{scratch}/printed").count() == spark.read.text(f"{scratch}/printed/text").count()


def test_topics_land_once_across_restarts(spark, scratch):
    base = data_dir("odd")
    feed = spark.read.parquet(f"{base}/sensor_feed.parquet")
    place = F.col("offset")
    middle = feed.approxQuantile("offset", [0.5], 0.01)[0]
    for piece in (feed.where(place <= middle), feed.where(place >= middle)):  # the second holds old copies
        piece.coalesce(1).write.mode("append").parquet(f"{scratch}/landing/sensor_feed")
        stream = jobs.read_landed_stream(spark, f"{scratch}/landing", "sensor_feed", files_per_batch=1)
        jobs.run(ledger.start(stream, f"{scratch}/topic", ingest.sensor_topic()))
    for name, job in (("readings", sensor.sensor_feed_ingest), ("quarantine", sensor.sensor_feed_rejects), ("relay", sensor.sensor_relay)):
        assert sorted(map(str, spark_rows(ledger.read(spark, f"{scratch}/topic", name)))) == sorted(map(str, spark_rows(job(spark, base))))
    assert ledger.read(spark, f"{scratch}/topic", "skipped").agg({"n": "sum"}).first()[0] >= 1


def test_received_lines_feed_the_keyed_streams(spark, scratch):
    """Text files stand in for a socket, which gives the same two columns."""
    texts = [[f"s{k % 3},{k},{k}.5" for k in range(20 * part, 20 * part + 20)] for part in range(3)]
    for part, lines in enumerate(texts):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{scratch}/lines")
        source = spark.readStream.option("maxFilesPerTrigger", "1").text(f"{scratch}/lines").select(F.col("value").alias("line"), F.current_timestamp().alias("arrival_ts"))
        jobs.run(ledger.start(source, f"{scratch}/received", ingest.received_lines()))
    feed = ledger.read(spark, f"{scratch}/received", "feed")
    assert [r["line"] for r in feed.orderBy("offset").collect()] == sum(texts, []) and feed.select("offset").distinct().count() == 60
    readings = jobs.stream_readings(jobs.read_landed_stream(spark, f"{scratch}/received", "feed", files_per_batch=1, schema_of="sensor_feed"))
    jobs.run(jobs.append_batches(jobs.running_count_stream(readings), f"{scratch}/count", f"{scratch}/count-checkpoint"))
    assert sorted(r["n"] for r in spark.read.parquet(f"{scratch}/count").collect()) == sorted(list(range(1, 21)) * 3)


def test_bus_messages_have_the_columns_of_the_feed(spark):
    """A stand-in for the connector: the reader records its options and returns one message."""
    class Reader:
        options = {}

        def format(self, name):
            return self.option("format", name)

        def option(self, key, value):
            self.options[key] = value
            return self

        def load(self):
            return spark.sql("select 3 as partition, 7L as offset, binary('k') as key, binary('s,1,2.5') as value, timestamp'2026-03-02' as timestamp")

    class Session:
        readStream = Reader()
    feed = jobs.read_kafka(Session(), "host:1", "sensor", "group", {"startingOffsets": "earliest"})
    assert Reader.options == {"format": "kafka", "kafka.bootstrap.servers": "host:1", "subscribe": "sensor", "kafka.group.id": "group", "startingOffsets": "earliest"}
    assert [(r["partition"], r["offset"], r["sensor_id"], r["value"]) for r in jobs.stream_readings(feed).collect()] == [(3, 7, "s", 2.5)]
