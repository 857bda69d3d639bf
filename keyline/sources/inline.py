"""Small bounded sources: records, scalar values, inclusive sequences, text files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_records(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A table from a list of records with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def from_values(spark: SparkSession, values: Iterable, data_type: str = "long") -> DataFrame:
    """A one-column table ``value`` from scalars."""
    return spark.createDataFrame([(v,) for v in values], f"value {data_type}")


def from_sequence(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Longs from ``lo`` to ``hi`` with both ends included, generated on the executors."""
    return spark.range(lo, hi + 1).select(F.col("id").alias("value"))


def read_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per line of the text files under ``path`` (``line``), as a batch or a stream."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).select(F.col("value").alias("line"))
