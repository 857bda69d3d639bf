"""Event time, watermarks and late data, replayed exactly over a table.

A bounded-disorder watermark after a row is ``M - delay - 1 ms`` where ``M``
is the highest event time seen so far over *all* keys.  Replaying a table,
``M`` for each row is a global running maximum in arrival order, computed
with the segmented ordered scan (one carry row per arrival-time segment, so
no single task sees the whole feed).  With ``E`` the exclusive end of the
row's window:

* ``on_time``: no earlier row, or ``M < E + delay``;
* ``allowed``: ``E + delay <= M < E + delay + lateness``;
* ``late``: otherwise; these go to a side output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions.time import LONG_MAX, floor_to, ms_to_timestamp, parse_duration_ms, plus_ms, utc_day, utc_hour_start
from keyline.session import checkpoint_root
from keyline.operators.parsing import READING_COLUMNS, arrival_order_cols
from keyline.operators.rolling import arrival_segment
from keyline.operators.scan import RunningExtreme, RunningSum, numeric_segment, ordered_scan, segment_bounds


def with_max_seen(df: DataFrame, order: Sequence[Column], segment: Column,
                  event_ms: str = "event_ms", drop_copies: Sequence[str] = ()) -> DataFrame:
    """Add ``max_seen_ms``: highest ``event_ms`` among rows strictly earlier in ``order``."""
    return ordered_scan(df, [], order, segment,
                        extremes=[RunningExtreme("max_seen_ms", F.col(event_ms), inclusive=False)],
                        drop_copies=drop_copies)


def with_event_time(readings: DataFrame, delay: str | int = "2 seconds",
                    segments: int | Sequence[int] | None = None) -> DataFrame:
    """Event time and the watermark in force when each reading arrived.

    Event times beyond the range of timestamps are null; they still move the watermark.
    """
    delay_ms = parse_duration_ms(delay)
    seen = with_max_seen(readings, arrival_order_cols(), arrival_segment(readings, segments))
    return seen.select("partition", "offset", "sensor_id",
                       ms_to_timestamp(F.col("event_ms")).alias("event_time"),
                       plus_ms(F.col("max_seen_ms"), -delay_ms - 1).alias("watermark_ms"))


def with_tag_time(samples: DataFrame, segment: Column, delay: str | int = "1 second") -> DataFrame:
    """Event time (ms) from epoch seconds and the watermark, in receiving order.

    Samples whose seconds overflow 64-bit milliseconds are left out.
    """
    delay_ms = parse_duration_ms(delay)
    bound = LONG_MAX // 1000
    fits = samples.filter(F.col("tag_s").between(-bound, bound))
    timed = fits.withColumn("event_ms", F.col("tag_s") * F.lit(1000))
    seen = with_max_seen(timed, [F.col("recv_id")], segment)
    return seen.select("recv_id", "name", "event_ms",
                       plus_ms(F.col("max_seen_ms"), -delay_ms - 1).alias("watermark_ms"))


def classify_lateness(readings: DataFrame, size: str | int = "15 seconds",
                      delay: str | int = "2 seconds", lateness: str | int = "1 minute",
                      segments: int | Sequence[int] | None = None) -> DataFrame:
    """Reading columns plus ``window_start_ms``, ``window_start`` and ``class``."""
    size_ms = parse_duration_ms(size)
    delay_ms = parse_duration_ms(delay)
    late_ms = parse_duration_ms(lateness)
    seen = with_max_seen(readings, arrival_order_cols(), arrival_segment(readings, segments))
    start = floor_to(F.col("event_ms"), size_ms)
    m = F.col("max_seen_ms")
    cls = (F.when(m.isNull() | (m < plus_ms(start, size_ms + delay_ms)), F.lit("on_time"))
           .when(m < plus_ms(start, size_ms + delay_ms + late_ms), F.lit("allowed"))
           .otherwise(F.lit("late")))
    return seen.select(*READING_COLUMNS, start.alias("window_start_ms"),
                       ms_to_timestamp(start).alias("window_start"), cls.alias("class"))


def lateness_classes(readings: DataFrame, **kw) -> DataFrame:
    return classify_lateness(readings, **kw).select("partition", "offset", "sensor_id",
                                                    "window_start", "class")


def late_rows(classified: DataFrame) -> DataFrame:
    """Side output: readings past their window's allowed lateness, unchanged."""
    return classified.filter(F.col("class") == "late").select(*READING_COLUMNS)


def event_time_count(readings: DataFrame, size: str | int = "15 seconds",
                     delay: str | int = "2 seconds", segments: int | Sequence[int] | None = None) -> DataFrame:
    """Readings per sensor and event-time window, dropping rows after their window closed."""
    size_ms = parse_duration_ms(size)
    classified = classify_lateness(readings, size, delay, 0, segments)
    counted = (classified.filter(F.col("class") == "on_time")
               .groupBy("sensor_id", "window_start_ms").agg(F.count(F.lit(1)).alias("n")))
    return counted.select("sensor_id", ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
                          ms_to_timestamp(plus_ms(F.col("window_start_ms"), size_ms)).alias("window_end"),
                          "n")


def _lowest_first(*extra: Column) -> Column:
    """Struct ordering by value, then arrival order; the minimum is the wanted record."""
    return F.struct(F.col("value"), F.col("arrival_ts"), F.col("partition"), F.col("offset"),
                    F.col("event_ms"), *extra)


def tumbling_min_by(classified: DataFrame) -> DataFrame:
    """Lowest-valued on-time reading per sensor and event-time window (earliest wins ties)."""
    best = (classified.filter((F.col("class") == "on_time") & ~F.isnan("value"))
            .groupBy("sensor_id", "window_start_ms").agg(F.min(_lowest_first()).alias("b")))
    return best.select("sensor_id", ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
                       F.col("b.partition").alias("partition"), F.col("b.offset").alias("offset"),
                       F.col("b.event_ms").alias("event_ms"), F.col("b.value").alias("value"))


def window_revisions(classified: DataFrame, segments: int | Sequence[int] | None = None) -> DataFrame:
    """Window minima fired once for on-time rows and again for each allowed late row.

    Revision 1 covers a window's on-time rows (an aggregate).  Each allowed
    row, in arrival order, adds a firing covering the on-time rows and the
    allowed ones up to it: a running minimum over the allowed rows of the
    window (a segmented scan keyed by sensor and window) combined with the
    on-time minimum.
    """
    kept = classified.filter((F.col("class") != "late") & ~F.isnan("value"))
    # Both firing kinds read the classified rows; writing them once to the
    # checkpoint folder runs the global watermark scan once and cuts lineage.
    checkpoint_root(classified.sparkSession)
    kept = kept.checkpoint(eager=True)
    keys = ["sensor_id", "window_start_ms"]
    on_time = (kept.filter(F.col("class") == "on_time").groupBy(*keys)
               .agg(F.min(_lowest_first()).alias("first_best")))
    allowed = kept.filter(F.col("class") == "allowed")
    scanned = ordered_scan(allowed, keys, arrival_order_cols(), arrival_segment(allowed, segments),
                           sums=[RunningSum("k", F.lit(1))],
                           extremes=[RunningExtreme("run_best", _lowest_first(), minimum=True)])
    refires = (scanned.join(on_time, on=keys, how="left")
               .select(*keys,
                       (F.col("k") + F.when(F.col("first_best").isNotNull(), 1).otherwise(0)).alias("revision"),
                       F.least(F.col("first_best"), F.col("run_best")).alias("b")))
    firsts = on_time.select(*keys, F.lit(1).cast("bigint").alias("revision"), F.col("first_best").alias("b"))
    fired = firsts.unionByName(refires)
    return fired.select("sensor_id", ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
                        F.col("revision").cast("int").alias("revision"),
                        F.col("b.partition").alias("partition"), F.col("b.offset").alias("offset"),
                        F.col("b.event_ms").alias("event_ms"), F.col("b.value").alias("value"))


def late_data_report(classified: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: readings on time, allowed late and late."""
    hour = utc_hour_start(F.col("arrival_ts"))
    return (classified.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.when(F.col("class") == "on_time", 1)).alias("on_time"),
                 F.count(F.when(F.col("class") == "allowed", 1)).alias("allowed"),
                 F.count(F.when(F.col("class") == "late", 1)).alias("late")))


def disorder_report(readings: DataFrame, delay: str | int = "2 seconds", segments: int | Sequence[int] | None = None) -> DataFrame:
    """Per UTC day of arrival: how far readings lag behind the newest event time seen before them, with exact percentiles.

    Readings shrink to counts of each day's distinct lags.  Running sums over these, again by segments, show which lag
    half, 90 and 99 percent of the day's readings do not exceed; so no day is ever sorted in one place.
    """
    seen = with_max_seen(readings.select("event_ms", *arrival_order_cols()), arrival_order_cols(), arrival_segment(readings, segments))
    ahead = F.coalesce(F.col("max_seen_ms"), F.col("event_ms"))
    lag = F.when(ahead > F.col("event_ms"), F.coalesce(F.try_subtract(ahead, F.col("event_ms")), F.lit(LONG_MAX))).otherwise(0)
    checkpoint_root(readings.sparkSession)
    counts = seen.groupBy(utc_day(F.col("arrival_ts")).alias("day"), lag.alias("lag")).agg(F.count("*").alias("n")).checkpoint()
    days = counts.groupBy("day").agg(F.sum("n").alias("total"), F.sum(F.when(F.col("lag") > parse_duration_ms(delay), F.col("n")).otherwise(0)).alias("beyond_delay"),
                                     F.max("lag").cast("double").alias("max_ms"))
    running = ordered_scan(counts, ["day"], [F.col("lag")], numeric_segment(F.col("lag"), segment_bounds(counts, F.col("lag"))),
                           sums=[RunningSum("up_to", F.col("n"))]).join(days, "day")
    share = lambda percent: F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("lag"))).cast("double").alias(f"p{percent}_ms")
    return running.groupBy("day").agg(F.first("total").alias("n"), F.first("beyond_delay").alias("beyond_delay"), *map(share, (50, 90, 99)),
                                      F.first("max_ms").alias("max_ms"))
