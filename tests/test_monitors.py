"""Monitoring streams over several micro-batches and restarts, against batch jobs and plain models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyline.operators import alarms, parsing
from keyline.plans import feeds, sensor
from keyline.session import scratch_path
from keyline.sources.tables import read_table
from keyline.streaming import jobs, ledger, monitors
from helpers import EPOCH
from oracle import data_dir, spark_rows


def replay(spark, feed, order, cuts, name, root, step, columns):
    """Land the feed in pieces by the values of ``order``; each is a micro-batch, and every second one a restart."""
    feed = feed.withColumn("_piece", sum((F.col(order) >= F.lit(c)).cast("int") for c in cuts))
    for k in range(len(cuts) + 1):
        feed.where(F.col("_piece") == k).drop("_piece").coalesce(1).write.mode("append").parquet(f"{root}/landing/{name}")
        if k % 2 or k == len(cuts):
            stream = jobs.read_landed_stream(spark, f"{root}/landing", name, files_per_batch=1)
            jobs.run(ledger.start(stream.select(*columns), root, step))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tag_monitor_equals_the_batch_jobs(spark, scale):
    base, root, step = data_dir(scale), scratch_path(spark, "monitor"), monitors.tag_monitor()
    feed = read_table(spark, base, "tag_feed")
    top = feed.agg(F.max("recv_id")).first()[0]
    replay(spark, feed, "recv_id", [top // 5, top // 3, top // 3 + 2, top - 3], "tag_feed", root, step, ["recv_id", "received_at", "line"])
    ledger.close(spark, root, step, monitors.TAG_FEED)
    expected = feeds.tag_rise_alarm(spark, base)
    assert sorted(spark_rows(ledger.read(spark, root, "alarms"))) == sorted(spark_rows(expected))
    status = {r["name"]: r for r in monitors.tag_status(ledger.read_newest(spark, root, "tags")).collect()}
    counts = {r["name"]: r for r in expected.groupBy("name").agg(F.count("*").alias("n"), F.max("alarm_time").alias("last")).collect()}
    current = feeds.tag_current_values(spark, base).collect()
    assert len(status) == len(current)
    for r in current:
        own = status[r["name"]]
        assert (own["tag_s"], str(own["value"]), own["n"]) == (r["tag_s"], str(r["value"]), r["n"])
        assert (own["alarms"], own["last_alarm"]) == ((counts[r["name"]]["n"], counts[r["name"]]["last"]) if r["name"] in counts else (0, None))
    assert ledger.read(spark, root, "quarantine").count() == feeds.tag_feed_rejects(spark, base).count()
    assert ledger.last_done(spark, root) == 4


@pytest.mark.parametrize("cuts", [[8], [3, 5]])
def test_tag_monitor_keeps_time_when_the_clock_is_set_back(spark, cuts):
    rows = [("a", 0, 1), ("b", 30, 5), ("a", 2, 2), ("b", 3, 6), ("b", 4, 1), ("a", 35, 3), ("a", 41, 4), ("a", 60, 0)]
    feed = spark.createDataFrame([(i, EPOCH + dt.timedelta(seconds=t), "g", f"{t},{name},{value}") for i, (name, t, value) in enumerate(rows)],
                                 "recv_id long, received_at timestamp, gateway string, line string")
    root, step = scratch_path(spark, "monitor"), monitors.tag_monitor()
    replay(spark, feed, "recv_id", cuts, "tag_feed", root, step, ["recv_id", "received_at", "line"])
    ledger.close(spark, root, step, monitors.TAG_FEED)
    raised = ledger.read(spark, root, "alarms").select("name", F.unix_seconds("alarm_time").alias("at")).collect()
    assert sorted((r["name"], r["at"] - int(EPOCH.timestamp())) for r in raised) == [("a", 40), ("a", 51)]


def gaps(readings, timeout):
    """Row by row over (sensor, seconds), sorted."""
    last, out = {}, []
    for s, t in readings:
        if s in last and t - last[s] > timeout:
            out.append((s, last[s]))
        last[s] = t
    return sorted(out + [(s, t) for s, t in last.items() if max(last.values()) - t > timeout])


def test_silences_by_batch_and_stream(spark):
    hours = 3600
    rows = [("a", 0), ("b", 1), ("a", 6 * hours), ("c", 6 * hours + 2), ("a", 12 * hours + 0.000001), ("b", 30 * hours), ("a", 36 * hours + 0.000002), ("d", 36 * hours + 1)]
    feed = spark.createDataFrame([(i, 0, s, f"{s},1,2.0", EPOCH + dt.timedelta(seconds=t)) for i, (s, t) in enumerate(rows)] + [
        (90, 0, "a", "not a reading", EPOCH + dt.timedelta(hours=20))], "offset long, partition int, msg_key string, line string, arrival_ts timestamp")
    expected = [(s, round(t * 1e6)) for s, t in gaps(rows, 6 * hours)]
    assert len(expected) == 5
    seconds = lambda df: sorted((r["sensor_id"], r["at"]) for r in df.select("sensor_id", (F.unix_micros("last_seen") - int(EPOCH.timestamp()) * 1_000_000).alias("at")).collect())
    assert seconds(alarms.gap_alarm(parsing.valid_readings(feed))) == expected
    root = scratch_path(spark, "silence")
    replay(spark, feed, "arrival_ts", [EPOCH + dt.timedelta(hours=h) for h in (1, 7, 13, 31)], "sensor_feed", root, monitors.silence_monitor(),
           ["partition", "offset", "arrival_ts", "line"])
    assert seconds(ledger.read(spark, root, "alarms")) == expected


def test_silences_of_the_feed(spark):
    base = data_dir("sf0.001")
    rows = [(r[0], r[1]) for r in sensor.sensor_feed_ingest(spark, base).select("sensor_id", F.unix_micros("arrival_ts").alias("t")).orderBy("t").collect()]
    got = alarms.gap_alarm(sensor.sensor_feed_ingest(spark, base)).select("sensor_id", F.unix_micros("last_seen")).collect()
    assert sorted(tuple(r) for r in got) == gaps(rows, 6 * 3600 * 1_000_000)


def test_word_numbers_continue_across_restarts(spark):
    base, root = data_dir("sf0.001"), scratch_path(spark, "words")
    lines = read_table(spark, base, "text_lines").orderBy("path", "line_no").toPandas()
    lines["place"] = range(len(lines))
    feed = spark.createDataFrame(lines, "path string, line_no long, line string, place long")
    replay(spark, feed, "place", [20, 21, 150], "text_lines", root, monitors.word_numbers(), ["path", "line_no", "line"])
    assert sorted(spark_rows(ledger.read(spark, root, "words"))) == sorted(spark_rows(feeds.running_word_count(spark, base)))


def test_a_failed_batch_is_replayed_from_the_state_before_it(spark):
    root, broken = scratch_path(spark, "replay"), [True]

    def step(batch, page):
        page.write("rows", batch.select("line_no"))
        total = page.before("total", "n long").groupBy().agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
        page.hold("total", spark.createDataFrame([(total + batch.count(),)], "n long"))
        if page.number == 1 and broken[0]:
            raise RuntimeError("made to fail")
    lines = spark.range(30).select(F.lit("p").alias("path"), F.col("id").alias("line_no"), F.lit("x").alias("line"))
    for k in range(3):
        lines.where(F.col("line_no") % 3 == k).coalesce(1).write.mode("append").parquet(f"{root}/landing/text_lines")
    stream = jobs.read_landed_stream(spark, f"{root}/landing", "text_lines", files_per_batch=1)
    with pytest.raises(Exception, match="made to fail"):
        jobs.run(ledger.start(stream, root, step))
    assert ledger.read(spark, root, "rows").count() == 10  # the failed batch's rows are there, but not done
    broken[0] = False
    jobs.run(ledger.start(stream, root, step))
    assert ledger.read(spark, root, "rows").count() == 30 and ledger.read_newest(spark, root, "total").first()["n"] == 30


def test_reading_numbers_go_on_across_batches(spark, scratch):
    base, step = data_dir("sf0.001"), monitors.reading_numbers()
    feed = read_table(spark, base, "sensor_feed").withColumn("us", F.unix_micros("arrival_ts"))
    cuts = feed.agg(F.percentile_approx("us", [0.2, 0.5, 0.7])).first()[0]
    replay(spark, feed, "us", cuts, "sensor_feed", scratch, step, ["partition", "offset", "arrival_ts", "line"])
    assert sorted(spark_rows(ledger.read(spark, scratch, "numbers"))) == sorted(spark_rows(sensor.running_count(spark, base)))
