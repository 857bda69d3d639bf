"""Episodes: unbroken runs of high readings, in the order they were measured.

The readings that are not high are numbered per sensor; all high readings behind the same number form an episode, and the
next number ends it.  Numbering is a segmented scan and each episode a partial aggregate, so neither a busy sensor
nor one that stays high for the whole feed ends up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.operators.parsing import arrival_order_cols
from keyline.operators.routing import THRESHOLD
from keyline.operators.scan import RunningSum, numeric_segment, ordered_scan


def high_episodes(readings: DataFrame, segments: int | Sequence[int], threshold: float = THRESHOLD) -> DataFrame:
    """One row per longest run of a sensor's readings above ``threshold``, a single reading included.

    Readings are ordered by ``event_ms``, then arrival; ``segments`` cuts event time (milliseconds).  ``partition`` and ``offset`` name the first reading;
    ``cleared_ms`` is when the sensor was next measured and not high, null if it never was.  NaN is not high.
    """
    high = (F.col("value") > threshold) & ~F.isnan("value")
    scanned = ordered_scan(readings.withColumn("_low", (~high).cast("int")), ["sensor_id"], [F.col("event_ms"), *arrival_order_cols()],
                           numeric_segment(F.col("event_ms"), segments), sums=[RunningSum("_lows", F.col("_low"))])
    is_high = F.col("_low") == 0
    first = F.min(F.when(is_high, F.struct("event_ms", "arrival_ts", "partition", "offset")))
    runs = scanned.groupBy("sensor_id", (F.col("_lows") - F.col("_low")).alias("run")).agg(
        first.alias("first"), F.max(F.when(is_high, F.col("event_ms"))).alias("end_ms"), F.count(F.when(is_high, 1)).alias("n"),
        F.max(F.when(is_high, F.col("value"))).alias("peak"), F.min(F.when(~is_high, F.col("event_ms"))).alias("cleared_ms"))
    return runs.where("n > 0").select("first.partition", "first.offset", "sensor_id", F.col("first.event_ms").alias("start_ms"),
                                      "end_ms", "n", "peak", "cleared_ms")
