"""Tables that a job leaves behind, returned as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def routed(rows: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``rows`` in one pass so that each value of ``column`` is a table of its own, ``<path>/<column>=<value>``; together they are the main table."""
    rows.write.mode("overwrite").partitionBy(column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def quarantined(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed messages and those with a ``reason`` against them to two tables, parsing each message once; returns both."""
    table = routed(checked.withColumn("rejected", F.col("reason").isNotNull()), path, "rejected")
    return table.where("not rejected").drop("rejected", "reason"), table.where("rejected").drop("rejected")
