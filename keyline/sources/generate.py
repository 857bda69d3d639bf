"""Deterministic generated readings for load tests and demos.

Each of ``sensors`` ids (``sensor_1`` … ``sensor_N``) reports once per tick.
A sensor's value is one Gaussian draw that never changes; it is computed
from a seeded hash of the id (Box-Muller), so it does not depend on how the
rows are partitioned.  Rows come from ``spark.range`` split into (tick,
sensor) arithmetically, with no join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.time import parse_duration_ms


def _uniform(col, seed: int):
    """A value in (0, 1) from a 64-bit hash of ``col``."""
    h = F.xxhash64(col, F.lit(seed))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def generate_readings(spark: SparkSession, ticks: int, sensors: int = 5, mean: float = 60.0, sd: float = 20.0,
                      period: str = "1 second", start_ms: int = 0, seed: int = 42) -> DataFrame:
    """``ticks * sensors`` readings: id, timestamp (epoch ms) and a per-sensor constant value."""
    period_ms = parse_duration_ms(period)
    ids = spark.range(ticks * sensors)
    tick = F.floor(F.col("id") / F.lit(sensors))
    sensor_id = F.concat(F.lit("sensor_"), (F.pmod(F.col("id"), F.lit(sensors)) + 1).cast("string"))
    u1, u2 = _uniform(sensor_id, seed), _uniform(sensor_id, seed + 1)
    gauss = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return ids.select(sensor_id.alias("id"),
                      (F.lit(start_ms) + tick * F.lit(period_ms)).cast("bigint").alias("timestamp"),
                      (F.lit(mean) + F.lit(sd) * gauss).alias("value"))
