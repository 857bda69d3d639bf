"""A daily table per sensor that is kept up to date run by run, without reading old messages again.

Every run adds one line per sensor and day that it has readings for: what it added, and the totals after it.  A day written earlier
is corrected by a newer line.  A run reads its own readings and the lines of the runs before it, and replaces
its own lines only; so repeating one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.time import utc_day_of_ms

LINE = "sensor_id string, day date, added long, n long, min_value double, max_value double"
#: Event times that count, in milliseconds: 1970 to 9999.
EVENT_MS = (0, 253_402_300_799_999)


class DailyTable:
    """The lines under ``path``, one folder per run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def changes(self) -> DataFrame:
        """Every run's lines, with its date as run_day; none before the first run."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        schema = f"{LINE}, run_day date"
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def lines(self) -> DataFrame:
        """The table as it stands: one line per sensor and day, covering all readings so far."""
        return self.changes().groupBy("sensor_id", "day").agg(F.sum("added").alias("n"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))

    def run(self, day: dt.date, readings: DataFrame) -> None:
        """Take in the readings that arrived on ``day``.  Runs go in the order of their dates; NaN counts but is no lowest or highest value."""
        clean = F.when(~F.isnan("value"), F.col("value"))
        own = readings.where(F.col("event_ms").between(*EVENT_MS)).groupBy("sensor_id", utc_day_of_ms(F.col("event_ms")).alias("day")).agg(
            F.count("*").alias("added"), F.min(clean).alias("min_value"), F.max(clean).alias("max_value"))
        earlier = self.changes().where(F.col("run_day") < F.lit(day))
        parts = own.withColumn("own", F.lit(True)).unionByName(earlier.select(*own.columns, F.lit(False).alias("own")))
        lines = parts.groupBy("sensor_id", "day").agg(
            F.sum(F.when(F.col("own"), F.col("added"))).alias("added"), F.sum("added").alias("n"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
        lines.where("added is not null").write.mode("overwrite").parquet(f"{self.path}/run_day={day.isoformat()}")
