"""Jobs that deliver: each writes its outputs under ``out_dir`` and returns the main one as read back.

Without ``out_dir`` they write to a fresh folder under the session's checkpoint root.  The functions of ``sensor`` and ``feeds`` with the same
names give the same rows without writing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import parsing, rolling
from keyline.plans import feeds, sensor
from keyline.session import scratch_path
from keyline.sinks import writers
from keyline.sinks.tables import quarantined, routed, stored
from keyline.sources.tables import read_table


def _folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)


def sensor_feed_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Valid readings and quarantined messages as two tables."""
    checked = parsing.parse_readings(read_table(spark, base, "sensor_feed"))
    return quarantined(checked, _folder(spark, out_dir, "readings"))[0].select(*parsing.READING_COLUMNS)


def tag_feed_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Valid tag samples and quarantined lines as two tables."""
    checked = parsing.classify_tag_lines(read_table(spark, base, "tag_feed"))
    return quarantined(checked, _folder(spark, out_dir, "samples"))[0].select("recv_id", "received_at", "tag_s", "name", "value")


def tag_history_compress(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The thinned tag history as a table for long-term storage."""
    return stored(feeds.tag_history_compress(spark, base), _folder(spark, out_dir, "thin-history"))


def counter_feed_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Valid counters and quarantined messages as two tables."""
    checked = parsing.classify_counters(read_table(spark, base, "counter_feed"))
    return quarantined(checked, _folder(spark, out_dir, "counters"))[0].select("partition", "offset", "produced_at", "code", "n")


def log_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Log events, and the lines that belong to none, as two tables."""
    root = _folder(spark, out_dir, "log-events")
    stored(feeds.log_rejects(spark, base), f"{root}/rejects")
    return stored(feeds.log_ingest(spark, base), f"{root}/events")


def route_threshold(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """All readings, with the high and the low ones in tables of their own."""
    return routed(sensor.route_threshold(spark, base), _folder(spark, out_dir, "routes"), "route")


def split_threshold(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """High readings in the main output's table, all others in the side output's."""
    return routed(sensor.split_threshold(spark, base), _folder(spark, out_dir, "outputs"), "output")


def text_word_count(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return stored(feeds.text_word_count(spark, base), _folder(spark, out_dir, "word-counts"))


def counter_alarm(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return stored(feeds.counter_alarm(spark, base), _folder(spark, out_dir, "counter-alarms"))


def log_event_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Log events as JSON lines, beside a table that says which event each line is."""
    root = _folder(spark, out_dir, "log-export")
    events = stored(feeds.log_event_export(spark, base), f"{root}/events")
    writers.write_json_lines(events, f"{root}/json")
    return events


def sensor_documents(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One document per reading as JSON lines, read back from them."""
    path = _folder(spark, out_dir, "documents")
    writers.write_documents_jsonl(sensor.sensor_documents(spark, base), path)
    return spark.read.text(path).select(*(F.get_json_object("value", f"$.{c}").alias(c) for c in ("index", "doc_id", "body")))


def print_readings(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every reading as a labelled line in text files, beside a table that says which reading each line is."""
    root = _folder(spark, out_dir, "printed")
    rows = stored(sensor.print_readings(spark, base), f"{root}/rows")
    writers.write_json_lines(rows, f"{root}/text", "text")
    return rows


def keyed_state_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Count and history of every reading, and each sensor's final map of entries, as two tables."""
    root = _folder(spark, out_dir, "keyed-state")
    readings = stored(sensor.sensor_feed_ingest(spark, base), f"{root}/readings")
    stored(rolling.key_map(rolling.map_change_log(readings)), f"{root}/map")
    return stored(rolling.keyed_state(readings, 5), f"{root}/rows")
