"""Readings far from what their sensor usually shows at that time of day.

What is usual is an exact median per sensor and quarter of the day.  Readings shrink to counts of distinct values first; running
sums over these, by segments of the value range, show where half of the readings lie, so no sensor is ever sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions.time import MS_PER_DAY
from keyline.operators.scan import RunningSum, numeric_segment, ordered_scan, segment_bounds
from keyline.session import checkpoint_root

QUARTER_MS = MS_PER_DAY // 4


def thousandths(value: Column) -> Column:
    """A long that rises with ``value``, for segments; values beyond a trillion share the ends."""
    return F.floor(F.greatest(F.least(value, F.lit(1e12)), F.lit(-1e12)) * 1000).cast("long")


def usual_values(readings: DataFrame) -> DataFrame:
    """Per sensor_id and quarter: the smallest value that at least half of the readings do not exceed."""
    keys = ["sensor_id", "quarter"]
    checkpoint_root(readings.sparkSession)
    counts = readings.groupBy(*keys, "value").agg(F.count("*").alias("n")).checkpoint()
    place = thousandths(F.col("value"))
    running = ordered_scan(counts, keys, [F.col("value")], numeric_segment(place, segment_bounds(counts, place)), sums=[RunningSum("up_to", F.col("n"))])
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    return running.join(totals, keys).where("2 * up_to >= total").groupBy(*keys).agg(F.min("value").alias("usual"))


def unusual_readings(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings that lie ``threshold`` or more from their sensor's median in the same quarter of any UTC day.  NaN counts nowhere.

    ``readings`` is read twice and should be a written table.
    """
    quarter = F.floor(F.pmod(F.col("event_ms"), F.lit(MS_PER_DAY)) / QUARTER_MS).cast("int")
    rows = readings.where(~F.isnan("value")).withColumn("quarter", quarter)
    far = F.abs(F.col("value") - F.col("usual")) >= threshold
    return rows.join(usual_values(rows), ["sensor_id", "quarter"]).where(far).select("partition", "offset", "sensor_id", "event_ms", "value", "usual")
