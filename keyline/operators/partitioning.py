"""Explicit data placement: by key, round robin, gathered, and a skew profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_by_key(df: DataFrame, keys: Sequence[str], n: int | None = None) -> DataFrame:
    """Hash-partition so equal keys share a partition (rows unchanged)."""
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def shuffle_rows(df: DataFrame, n: int) -> DataFrame:
    """Round-robin redistribution over ``n`` partitions, regardless of key."""
    return df.repartition(n)


def gather(df: DataFrame) -> DataFrame:
    """Everything in one partition.  Only for results already reduced to a bounded size."""
    return df.coalesce(1)


def with_partition_id(df: DataFrame, column: str = "task") -> DataFrame:
    """Tag each row with the index of the partition (task) that holds it."""
    return df.withColumn(column, F.spark_partition_id())


def partition_profile(df: DataFrame, key: str, n: int | None = None) -> DataFrame:
    """Per partition after keying by ``key``: distinct keys, rows, share and hottest key.

    A large ``share`` points at a hot key; everything is a partial aggregate,
    so the profile costs one shuffle of (task, key) counts.
    """
    tagged = with_partition_id(partition_by_key(df, [key], n))
    per_key = tagged.groupBy("task", key).agg(F.count(F.lit(1)).alias("rows"))
    per_task = per_key.groupBy("task").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("rows").alias("rows"),
        F.max_by(F.col(key), F.col("rows")).alias("hottest"))
    total = per_task.select(F.sum("rows")).scalar()
    return per_task.select("task", "keys", "rows", (F.col("rows") / total).alias("share"), "hottest")
