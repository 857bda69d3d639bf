"""Tag samples: current values, point-in-time snapshots, hourly statistics.

A snapshot answers "latest sample of each requested tag received at or
before the request".  Requests and samples are unioned into one stream per
tag ordered by receive time (samples before requests at equal times), and a
running maximum of (tag_s, recv_id, value) over the samples is read off at
each request row.  That is the segmented ordered scan, so a tag holding a
large share of the samples is spread over many tasks and there is no
request x sample join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.operators.scan import Lookback, RunningExtreme, numeric_segment, ordered_scan

MAX_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59 UTC, the last representable second


def request_names(requests: DataFrame) -> DataFrame:
    """One row per request and distinct non-empty name after the first ``tagname=``."""
    rest = F.regexp_extract(F.col("body"), r"(?s)tagname=(.*)$", 1)
    names = F.array_distinct(F.filter(F.split(rest, ",", -1), lambda x: x != ""))
    has = F.col("body").contains("tagname=")
    return (requests.filter(has)
            .select("request_id", "requested_at", F.explode(names).alias("name")))


def tag_snapshot(samples: DataFrame, requests: DataFrame, segment_of: Callable[[Column], Column]) -> DataFrame:
    """Per request and name: the latest sample by (tag_s, recv_id) received by the request time."""
    wanted = request_names(requests)
    sample_rows = samples.join(wanted.select("name").distinct(), "name", "left_semi").select(
        "name", F.col("received_at").alias("t"), F.lit(0).alias("kind"), F.col("recv_id").alias("id"),
        F.struct("tag_s", "recv_id", "value").alias("s"))
    request_rows = wanted.select(
        "name", F.col("requested_at").alias("t"), F.lit(1).alias("kind"), F.col("request_id").alias("id"),
        F.lit(None).cast("struct<tag_s:bigint,recv_id:bigint,value:double>").alias("s"))
    stream = sample_rows.unionByName(request_rows)
    scanned = ordered_scan(stream, ["name"], [F.col("t"), F.col("kind"), F.col("id")], segment_of(F.col("t")),
                           extremes=[RunningExtreme("latest", F.col("s"))])
    return (scanned.filter(F.col("kind") == 1)
            .select(F.col("id").alias("request_id"), "name",
                    F.col("latest").isNotNull().alias("found"),
                    F.col("latest.tag_s").alias("tag_s"), F.col("latest.value").alias("value")))


def current_values(samples: DataFrame) -> DataFrame:
    """Per tag: the latest sample by (tag_s, recv_id) and the number of samples."""
    return (samples.groupBy("name")
            .agg(F.max(F.struct("tag_s", "recv_id", "value")).alias("s"), F.count(F.lit(1)).alias("n"))
            .select("name", F.col("s.tag_s").alias("tag_s"), F.col("s.value").alias("value"), "n"))


def hourly_stats(samples: DataFrame) -> DataFrame:
    """Per tag and UTC hour of sample time: count and range of non-NaN values."""
    ok = samples.filter(F.col("tag_s").between(0, MAX_SECONDS))
    clean: Column = F.when(~F.isnan("value"), F.col("value"))
    hour = F.timestamp_seconds(F.col("tag_s") - F.pmod(F.col("tag_s"), F.lit(3600)))
    return (ok.groupBy("name", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(clean).alias("min_value"),
                 F.max(clean).alias("max_value"), F.avg(clean).alias("avg_value")))


def hourly_mean(samples: DataFrame, longest_s: int = 6 * 3600, segments: int | Sequence[int] = ()) -> DataFrame:
    """Per tag and UTC hour: for how many seconds a value holds, and the mean weighted by these.

    A value holds until the tag's next sample, ``longest_s`` at most; the last one and NaN do not hold.  Of samples with equal
    tag_s the one with the highest recv_id counts.  ``segments`` cuts tag_s, so a busy tag is spread over many tasks.
    """
    counted = samples.where(F.col("tag_s").between(0, MAX_SECONDS)).groupBy("name", "tag_s").agg(F.max(F.struct("recv_id", "value"))["value"].alias("value"))
    scanned = ordered_scan(counted, ["name"], [F.col("tag_s")], numeric_segment(F.col("tag_s"), segments),
                           lookbacks=[Lookback("before", F.struct("tag_s", "value"), 1)])
    held = scanned.select("name", F.col("tag_s").alias("next_s"), F.explode("before").alias("b")).select(
        "name", F.col("b.value").alias("value"), F.col("b.tag_s").alias("since"), F.least(F.col("next_s"), F.col("b.tag_s") + longest_s).alias("until")).where(~F.isnan("value"))
    hour = lambda t: F.floor(t / F.lit(3600))
    hours = held.withColumn("hour", F.explode(F.sequence(hour(F.col("since")), hour(F.col("until") - 1)))).withColumn(
        "seconds", F.least(F.col("until"), (F.col("hour") + 1) * 3600) - F.greatest(F.col("since"), F.col("hour") * 3600))
    return hours.groupBy("name", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start")).agg(
        F.sum("seconds").alias("held_s"), (F.sum(F.col("value") * F.col("seconds")) / F.sum("seconds")).alias("mean"))
