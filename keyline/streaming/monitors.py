"""Streams with state and outputs in tables: tag alarms with a status table, sensors that fall silent, running counts.

All are steps for ``keyline.streaming.ledger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.functions.time import parse_duration_ms
from keyline.operators import alarms, parsing, rolling, text
from keyline.operators.scan import numeric_segment, segment_bounds
from keyline.streaming.ingest import unseen
from keyline.streaming.ledger import Page, Step

#: Per tag: its latest sample by sample time, the last one received, counts, and the deadline of an ongoing rise.
TAG_STATE = ("name string, latest struct<tag_s: bigint, recv_id: bigint, value: double>, n bigint, "
             "received struct<recv_id: bigint, received_at: timestamp, value: double>, alarms bigint, last_alarm timestamp, deadline bigint")
TAG_FEED = "recv_id bigint, received_at timestamp, line string"
SEEN = "sensor_id string, at bigint, alarmed boolean"


def tag_monitor(duration: str = "10 seconds") -> Step:
    """Samples, quarantined lines, rise alarms and the state of every tag, from tag lines in receiving order.

    Writes ``samples``, ``quarantine``, ``alarms`` and ``tags``.  An alarm is written once: in the batch whose lines show that its deadline has
    passed, for whichever tag they are, or when the feed is closed.
    """
    def step(batch: DataFrame, page: Page) -> None:
        lines = parsing.classify_tag_lines(batch)
        page.write("quarantine", lines.where("reason is not null").select("recv_id", "received_at", "line", "reason"))
        samples = page.write("samples", lines.where("reason is null").select("recv_id", "received_at", "tag_s", "name", "value"))
        known = page.before("tags", TAG_STATE)

        segment = numeric_segment(F.col("recv_id"), segment_bounds(samples, F.col("recv_id")))
        compared = page.hold("compared", alarms.steady_clock(
            samples.select("name", "recv_id", "received_at", "value").union(known.select("name", "received.*")), [F.col("recv_id")], "received_at", segment))
        deadlines = page.hold("deadlines", alarms.rising_deadlines(
            compared, "name", [F.col("recv_id")], "received_at", segment, duration, cancel_on_equal=False,
            pending=known.where("deadline is not null").select(F.col("name").alias("key"), "deadline")))
        now = compared.agg(F.max(F.unix_micros("received_at"))).first()[0]
        over = F.col("fired") | F.lit(page.last) | (F.col("deadline") < F.lit(now))
        raised = page.write("alarms", alarms.tag_messages(deadlines.where(over).select(
            F.col("key").alias("name"), F.timestamp_micros("deadline").alias("alarm_time"))))

        none = {c.split()[0]: F.expr(f"cast(null as {c.split(' ', 1)[1]})") for c in (
            "latest struct<tag_s: bigint, recv_id: bigint, value: double>", "n bigint",
            "received struct<recv_id: bigint, received_at: timestamp, value: double>", "alarms bigint", "last_alarm timestamp", "deadline bigint")}
        part = lambda rows, **own: rows.select("name", *((own.get(c, none[c])).alias(c) for c in none))
        news = part(samples, latest=F.struct("tag_s", "recv_id", "value"), n=F.lit(1).cast("long"))
        news = news.union(part(compared, received=F.struct("recv_id", "received_at", "value")))
        news = news.union(part(raised, alarms=F.lit(1).cast("long"), last_alarm=F.col("alarm_time")))
        news = news.union(part(deadlines.where(~over).withColumnRenamed("key", "name"), deadline=F.col("deadline")))
        page.hold("tags", news.union(known.withColumn("deadline", none["deadline"])).groupBy("name").agg(
            F.max("latest").alias("latest"), F.sum("n").alias("n"), F.max("received").alias("received"),
            F.coalesce(F.sum("alarms"), F.lit(0)).alias("alarms"), F.max("last_alarm").alias("last_alarm"), F.max("deadline").alias("deadline")))
    return step


def tag_status(tags: DataFrame) -> DataFrame:
    """The status table: each tag's current value, number of samples, and alarms."""
    return tags.select("name", "latest.tag_s", "latest.value", "n", "alarms", "last_alarm")


def silence_monitor(timeout: str = "6 hours") -> Step:
    """Alarms for sensors that stop reporting, from the sensor topic in order of arrival.

    Writes ``alarms`` and ``seen``, when each sensor last reported.  Every reading restarts its sensor's timer; the newest arrival of any sensor is the clock.
    So a silence is reported once, in the batch that shows it is too long, and not again when the sensor returns.
    """
    length = parse_duration_ms(timeout) * 1000

    def step(batch: DataFrame, page: Page) -> None:
        readings = parsing.valid_readings(batch, drop_copies=False)
        spans = page.hold("spans", alarms.reporting_spans(readings, length, page.before("seen", SEEN)))
        silences = page.hold("silences", alarms.silences(spans, length))
        page.write("alarms", alarms.silence_alarms(silences, length))
        page.hold("seen", silences.where("final").select("sensor_id", "at", (F.col("alarmed") | F.col("too_long")).alias("alarmed")))
    return step


def reading_numbers() -> Step:
    """Numbers each sensor's readings 1, 2, 3 in order of arrival, from the sensor topic; redelivered messages count once.

    Writes ``numbers`` (partition, offset, sensor_id, n) and the counts so far.  A busy sensor's readings within a batch are spread over tasks.
    """
    def step(batch: DataFrame, page: Page) -> None:
        before = page.before("counts", "sensor_id string, counted bigint")
        checked = parsing.classify_sensor_messages(unseen(batch, page))
        readings = page.hold("readings", checked.where("reason is null").select(*parsing.READING_COLUMNS))
        numbers = page.write("numbers", rolling.running_count(readings, counted=before))
        page.hold("counts", numbers.select("sensor_id", F.col("n").alias("counted")).union(before).groupBy("sensor_id").agg(F.max("counted").alias("counted")))
    return step


def word_numbers() -> Step:
    """Numbers every occurrence of each word, from text lines in order of path and line.

    Writes ``words`` (path, line_no, pos, word, n) and the counts so far.  A frequent word's occurrences within a batch are spread over tasks.
    """
    def step(batch: DataFrame, page: Page) -> None:
        before = page.before("counts", "word string, n bigint")
        words = page.write("words", text.running_word_count(text.tokenize(batch), counted=before))
        page.hold("counts", words.select("word", "n").union(before).groupBy("word").agg(F.max("n").alias("n")))
    return step
