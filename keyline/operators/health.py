"""A daily health table: readings and alarms of every sensor, side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions.time import utc_day
from keyline.operators.routing import THRESHOLD, is_high

COUNTS = ("readings", "high", "late", "jumps", "rises", "silences")


def daily_counts(rows: DataFrame, time: str, **counts: Column) -> DataFrame:
    """Per sensor and UTC day of ``time``: how many rows meet each condition."""
    return rows.groupBy("sensor_id", utc_day(F.col(time)).alias("day")).agg(*(F.count_if(c).alias(name) for name, c in counts.items()))


def daily_health(classified: DataFrame, jumps: DataFrame, rises: DataFrame, silences: DataFrame) -> DataFrame:
    """One row per sensor and day with a reading or an alarm; counts are 0 where there is nothing.

    ``classified`` holds readings with their lateness ``class``; it and ``jumps`` count on the day of arrival_ts, ``rises`` and ``silences`` on that of
    alarm_time.  Each input shrinks to daily counts before these meet.
    """
    every = F.lit(True)
    parts = [
        daily_counts(classified, "arrival_ts", readings=every, high=is_high(F.col("value"), THRESHOLD), late=F.col("class") == "late"),
        daily_counts(jumps, "arrival_ts", jumps=every), daily_counts(rises, "alarm_time", rises=every), daily_counts(silences, "alarm_time", silences=every)]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("sensor_id", "day").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS))
