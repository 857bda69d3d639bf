"""Jobs over the sensor topic, each a function of (spark, base folder).

``base`` holds the landed feeds as ``<base>/<name>.parquet``.  Every job
reads the whole feed; the per-key ordered jobs size their arrival-time
segments from a pruned scan of ``arrival_ts`` on the raw feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.time import US_PER_DAY, floor_to, ms_to_timestamp, utc_day_of_ms, utc_hour_of_ms, utc_hour_start
from keyline.operators import alarms, anomalies, episodes, health, lateness, parsing, rolling, routing, windows
from keyline.operators import partitioning as placement
from keyline.operators.daily import DailyTable
from keyline.operators.routing import THRESHOLD
from keyline.sinks import payloads, writers
from keyline.sinks.tables import stored
from keyline.operators.scan import busy_keys, segment_bounds
from keyline.session import scratch_path
from keyline.sources.tables import read_table


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_feed")


def _readings(spark: SparkSession, base: str) -> tuple[DataFrame, list[int]]:
    """Readings, one per message, and the arrival-time segment bounds for the ordered scans.

    Copies are dropped by a partial aggregate before its shuffle, so even a
    message delivered a huge number of times collapses on the map side.
    """
    feed = _feed(spark, base)
    return parsing.valid_readings(feed), segment_bounds(feed, F.unix_micros("arrival_ts"))


def _readings_with_copies(spark: SparkSession, base: str) -> DataFrame:
    """Readings for results that copies cannot change (latest value, distinct timers)."""
    return parsing.valid_readings(_feed(spark, base), drop_copies=False)


# --- parsing and quarantine -------------------------------------------------

def sensor_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings: one row per message, redelivered copies dropped."""
    return parsing.valid_readings(_feed(spark, base))


def sensor_feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Messages that are not readings, with the first reason each fails."""
    return parsing.sensor_rejects(_feed(spark, base))


# --- raw lines ----------------------------------------------------------------

def line_lengths(spark: SparkSession, base: str) -> DataFrame:
    return routing.line_lengths(parsing.sensor_messages(_feed(spark, base)))


def explode_fields(spark: SparkSession, base: str) -> DataFrame:
    return routing.explode_fields(parsing.sensor_messages(_feed(spark, base)))


def filter_prefix(spark: SparkSession, base: str, prefix: str = "sensor_1") -> DataFrame:
    feed = _feed(spark, base).filter(F.col("line").startswith(prefix))
    return routing.filter_prefix(parsing.sensor_messages(feed), prefix)


# --- routing -----------------------------------------------------------------

def route_threshold(spark: SparkSession, base: str) -> DataFrame:
    return routing.route_threshold(sensor_feed_ingest(spark, base))


def split_threshold(spark: SparkSession, base: str) -> DataFrame:
    return routing.split_threshold(sensor_feed_ingest(spark, base))


def project_values(spark: SparkSession, base: str) -> DataFrame:
    return routing.project_values(sensor_feed_ingest(spark, base))


def merge_status(spark: SparkSession, base: str) -> DataFrame:
    readings = sensor_feed_ingest(spark, base)
    return routing.merge_status(routing.project_values(readings), routing.low_readings(readings))


def key_lengths(spark: SparkSession, base: str) -> DataFrame:
    return routing.key_lengths(sensor_feed_ingest(spark, base))


def sensor_relay(spark: SparkSession, base: str) -> DataFrame:
    return routing.format_readings(sensor_feed_ingest(spark, base))


def print_readings(spark: SparkSession, base: str) -> DataFrame:
    return routing.label_rows(sensor_feed_ingest(spark, base), "sensor")


# --- rolling state -------------------------------------------------------------

def running_count(spark: SparkSession, base: str) -> DataFrame:
    readings, bounds = _readings(spark, base)
    return rolling.running_count(readings, bounds)


def running_total(spark: SparkSession, base: str) -> DataFrame:
    readings, bounds = _readings(spark, base)
    return rolling.running_total(readings, bounds)


def running_max_by(spark: SparkSession, base: str) -> DataFrame:
    readings, bounds = _readings(spark, base)
    return rolling.running_max_by(readings, bounds)


def running_reduce(spark: SparkSession, base: str) -> DataFrame:
    readings, bounds = _readings(spark, base)
    return rolling.running_reduce(readings, bounds)


def key_history(spark: SparkSession, base: str, limit: int = 5) -> DataFrame:
    readings, bounds = _readings(spark, base)
    return rolling.key_history(readings, limit, bounds)


def key_map(spark: SparkSession, base: str) -> DataFrame:
    return rolling.key_map(rolling.map_change_log(_readings_with_copies(spark, base)))


def keyed_state_job(spark: SparkSession, base: str) -> DataFrame:
    """Running count and 5-value history per reading (the map state is ``key_map``)."""
    readings, bounds = _readings(spark, base)
    return rolling.keyed_state(readings, 5, bounds)


def count_window_avg(spark: SparkSession, base: str) -> DataFrame:
    readings, bounds = _readings(spark, base)
    return rolling.count_window_avg(readings, 10, 2, bounds)


def count_window_size(spark: SparkSession, base: str) -> DataFrame:
    readings, bounds = _readings(spark, base)
    return rolling.count_window_size(readings, 10, 3, bounds)


# --- alarms and timers -------------------------------------------------------

def jump_alarm(spark: SparkSession, base: str) -> DataFrame:
    readings, bounds = _readings(spark, base)
    return alarms.jump_alarm(readings, 10.0, bounds)


def rise_alarm(spark: SparkSession, base: str) -> DataFrame:
    readings, bounds = _readings(spark, base)
    return alarms.rise_alarm(readings, "10 seconds", bounds)


def delayed_events(spark: SparkSession, base: str) -> DataFrame:
    return alarms.delayed_events(_readings_with_copies(spark, base), "5 seconds")


# --- processing-time windows -------------------------------------------------

def tumbling_count(spark: SparkSession, base: str) -> DataFrame:
    return windows.tumbling_count(sensor_feed_ingest(spark, base))


def window_apply(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_apply(sensor_feed_ingest(spark, base))


def tumbling_sum(spark: SparkSession, base: str) -> DataFrame:
    return windows.tumbling_sum(sensor_feed_ingest(spark, base))


def sliding_count(spark: SparkSession, base: str) -> DataFrame:
    return windows.sliding_count(sensor_feed_ingest(spark, base))


# --- event time and late data --------------------------------------------------

def _classified(spark: SparkSession, base: str, lateness_ms: str | int = "1 minute") -> tuple[DataFrame, list[int]]:
    readings, bounds = _readings(spark, base)
    return lateness.classify_lateness(readings, "15 seconds", "2 seconds", lateness_ms, bounds), bounds


def with_event_time(spark: SparkSession, base: str) -> DataFrame:
    readings, bounds = _readings(spark, base)
    return lateness.with_event_time(readings, "2 seconds", bounds)


def lateness_classes(spark: SparkSession, base: str) -> DataFrame:
    classified, _ = _classified(spark, base)
    return classified.select("partition", "offset", "sensor_id", "window_start", "class")


def event_time_count(spark: SparkSession, base: str) -> DataFrame:
    readings, bounds = _readings(spark, base)
    return lateness.event_time_count(readings, "15 seconds", "2 seconds", bounds)


def tumbling_min_by(spark: SparkSession, base: str) -> DataFrame:
    classified, _ = _classified(spark, base)
    return lateness.tumbling_min_by(classified)


def window_revisions(spark: SparkSession, base: str) -> DataFrame:
    classified, bounds = _classified(spark, base)
    return lateness.window_revisions(classified, bounds)


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    classified, _ = _classified(spark, base)
    return lateness.late_rows(classified)


def late_data_report(spark: SparkSession, base: str) -> DataFrame:
    classified, _ = _classified(spark, base)
    return lateness.late_data_report(classified)


def check_coverage(readings: DataFrame, revisions: DataFrame, late: DataFrame) -> None:
    """Fail unless every reading but NaN ones is a late row or lies in a window that fired."""
    window = ms_to_timestamp(floor_to(F.col("event_ms"), 15_000))
    open_ones = readings.where(~F.isnan("value")).withColumn("window_start", window).join(late.select("partition", "offset"), ["partition", "offset"], "left_anti")
    fired = revisions.select("sensor_id", F.col("window_start").alias("_start")).distinct()
    lost = open_ones.join(fired, (open_ones["sensor_id"] == fired["sensor_id"]) & open_ones["window_start"].eqNullSafe(fired["_start"]), "left_anti").count()
    if lost:
        raise AssertionError(f"the late-data job dropped {lost} readings")


def late_window_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Window minima with revisions; late readings to a side output; nothing dropped.

    The classified readings are written once under ``out_dir`` (default: a
    fresh folder under the checkpoint root), both outputs are derived from
    that table and written beside it, and the job compares what it wrote with
    the parsed feed: no reading may be missing from both.
    """
    classified, bounds = _classified(spark, base)
    out_dir = out_dir or scratch_path(spark, "late-window-job")
    classified.write.mode("overwrite").parquet(f"{out_dir}/classified")
    stored = spark.read.parquet(f"{out_dir}/classified")
    revisions = lateness.window_revisions(stored, bounds)
    revisions.write.mode("overwrite").parquet(f"{out_dir}/window_revisions")
    lateness.late_rows(stored).write.mode("overwrite").parquet(f"{out_dir}/late_rows")
    check_coverage(_readings(spark, base)[0], spark.read.parquet(f"{out_dir}/window_revisions"), spark.read.parquet(f"{out_dir}/late_rows"))
    return spark.read.parquet(f"{out_dir}/window_revisions")


# --- reports -------------------------------------------------------------------

def sensor_hourly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and event-time hour: count, high count and value range."""
    readings = sensor_feed_ingest(spark, base)
    clean = F.when(~F.isnan("value"), F.col("value"))
    return (readings.groupBy("sensor_id", utc_hour_of_ms(F.col("event_ms")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(routing.is_high(F.col("value"), THRESHOLD), 1)).alias("n_high"),
                 F.min(clean).alias("min_value"), F.max(clean).alias("max_value"),
                 F.avg(clean).alias("avg_value")))


def top_sensors_by_volume(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` sensors with the most readings and their share of all readings."""
    counts = sensor_feed_ingest(spark, base).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    top = counts.orderBy(F.desc("n"), F.asc("sensor_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("n"), F.asc("sensor_id"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "sensor_id", "n",
                         (F.col("n") / total).alias("share"))


def feed_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of arrival: all rows, redelivered copies, valid messages and rejects by reason."""
    feed = _feed(spark, base)
    copies = (feed.groupBy("partition", "offset")
              .agg(F.count(F.lit(1)).alias("copies"), F.first("line").alias("line"),
                   F.first("arrival_ts").alias("arrival_ts")))
    classified = parsing.classify_sensor_messages(copies)
    reason = F.col("reason")
    return (classified.groupBy(utc_hour_start(F.col("arrival_ts")).alias("hour_start"))
            .agg(F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("redelivered"),
                 F.count(F.when(reason.isNull(), 1)).alias("valid"),
                 F.count(F.when(reason == "null_line", 1)).alias("null_line"),
                 F.count(F.when(reason == "too_few_fields", 1)).alias("too_few_fields"),
                 F.count(F.when(reason == "bad_timestamp", 1)).alias("bad_timestamp"),
                 F.count(F.when(reason == "bad_value", 1)).alias("bad_value")))


def approx_distinct_sensors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors per UTC day of event time (HyperLogLog++)."""
    readings = sensor_feed_ingest(spark, base)
    return (readings.groupBy(utc_day_of_ms(F.col("event_ms")).alias("day"))
            .agg(F.approx_count_distinct("sensor_id", rsd).cast("double").alias("sensors")))


# --- sinks -----------------------------------------------------------------------

def sensor_latest_hash(spark: SparkSession, base: str) -> DataFrame:
    """Hash ``sensor_temp``: latest value per sensor, as text (write with ``writers.write_hash``)."""
    return payloads.hash_payload(_readings_with_copies(spark, base), "sensor_temp")


def sensor_documents(spark: SparkSession, base: str) -> DataFrame:
    """One JSON document per reading for the ``sensor`` index, id ``partition-offset``."""
    return payloads.document_payload(sensor_feed_ingest(spark, base), "sensor")


def sensor_jdbc_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Table content after upserting every reading by sensor id (write with ``writers.upsert_rows``)."""
    return payloads.jdbc_payload(_readings_with_copies(spark, base))


def readings_by_day_write(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Readings written partitioned by event day (only the days present are replaced), read back."""
    rows = payloads.readings_by_day(sensor_feed_ingest(spark, base))
    out_path = out_path or scratch_path(spark, "readings-by-day")
    writers.write_partitioned_by_day(rows, out_path)
    return spark.read.parquet(out_path)


# --- placement -------------------------------------------------------------------

def partition_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Readings hash-partitioned by sensor id; the rows themselves are unchanged."""
    readings = sensor_feed_ingest(spark, base).select("partition", "offset", "sensor_id", "event_ms", "value")
    return placement.partition_by_key(readings, ["sensor_id"])


def shuffle_rows(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Readings spread round-robin over ``n`` partitions (default: the session's parallelism)."""
    n = n or spark.sparkContext.defaultParallelism
    return placement.shuffle_rows(sensor_feed_ingest(spark, base), n)


def gather_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor reading counts (a reduced result) moved into one partition."""
    counts = sensor_feed_ingest(spark, base).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"))
    return placement.gather(counts)


def partition_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, keys and hottest sensor per task after keying readings by sensor id."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placement.partition_profile(sensor_feed_ingest(spark, base), "sensor_id", n)


# --- reports on whole feeds ---------------------------------------------------

def gap_alarm(spark: SparkSession, base: str) -> DataFrame:
    """Sensors that stopped reporting for over six hours."""
    return alarms.gap_alarm(_readings_with_copies(spark, base), "6 hours")


def high_temp_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken runs of high readings per sensor, in measured order.

    Event time follows arrival but for late readings, so the arrival bounds, in milliseconds, also cut event time evenly.
    """
    readings, bounds = _readings(spark, base)
    return episodes.high_episodes(readings, sorted({b // 1000 for b in bounds}))


def event_disorder_report(spark: SparkSession, base: str) -> DataFrame:
    """Per day, how far readings lag behind the newest event time, to choose the watermark's delay."""
    readings, bounds = _readings(spark, base)
    return lateness.disorder_report(readings, "2 seconds", bounds)


def sensor_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Single readings 10 degrees or more from what their sensor usually shows at that time of day."""
    return anomalies.unusual_readings(stored(sensor_feed_ingest(spark, base), scratch_path(spark, "readings")), 10.0)


def sensor_daily_health(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and day: readings, high and late ones, and jump, rise and silence alarms."""
    readings, bounds = _readings(spark, base)
    readings = stored(readings, scratch_path(spark, "readings"))
    busy = busy_keys(readings, "sensor_id")
    return health.daily_health(
        lateness.classify_lateness(readings, segments=bounds), alarms.jumps(readings, 10.0, bounds, busy),
        alarms.rise_alarm(readings, "10 seconds", bounds, busy), alarms.gap_alarm(readings, "6 hours"))


def sensor_daily_refresh(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Bring the daily table under ``table_path`` up to date, one run per day of arrival; returns what each run changed.

    Each run's filter on arrival_ts reaches the scan, so it reads that day's messages alone.
    """
    feed = _feed(spark, base)
    table = DailyTable(spark, table_path or scratch_path(spark, "sensor-days"))
    days = feed.select(F.floor(F.unix_micros("arrival_ts") / F.lit(US_PER_DAY)).alias("day")).distinct().where("day is not null").orderBy("day").collect()
    for (day,) in days:
        start, end = (F.timestamp_micros(F.lit(d * US_PER_DAY)) for d in (day, day + 1))
        arrived = feed.where((F.col("arrival_ts") >= start) & (F.col("arrival_ts") < end))
        table.run(dt.date(1970, 1, 1) + dt.timedelta(day), parsing.valid_readings(arrived))
    return table.changes().select("run_day", "sensor_id", "day", "added", "n", "min_value", "max_value")
