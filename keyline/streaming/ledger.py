"""Streams that keep their state and several outputs in tables which commit together.

Each micro-batch writes its outputs, and the state after it, to folders that bear its number, then marks that number as done.  It
starts from the state that the batch before left.  A batch replayed after a failure overwrites its own folders, so nothing is counted
twice, and readers see a batch's outputs all at once or not at all.  A step is ordinary DataFrame code: a key that fills
a micro-batch is spread over tasks as in a batch job.

Rows must arrive in order from batch to batch; within one they may come in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class Page:
    """The folders of one micro-batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str, number: int, last: bool = False):
        self.spark, self.root, self.number, self.last = spark, root, number, last
        self.passing: list[str] = []

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write an output of this batch; returns it as read back."""
        path = f"{self.root}/{name}/batch={self.number}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def hold(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a state or an intermediate result, which goes once two later batches are done."""
        self.passing.append(f"{self.root}/{name}/batch={self.number}")
        return self.write(name, rows)

    def before(self, name: str, schema: str) -> DataFrame:
        """What the batch before held under ``name``; no rows for the first batch."""
        if not self.number:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch={self.number - 1}")


Step = Callable[[DataFrame, Page], None]


def start(stream: DataFrame, root: str, step: Step, trigger_once: bool = True) -> StreamingQuery:
    """Run ``step`` on every micro-batch; progress is kept under ``root`` too, where a stopped query resumes."""
    passing: dict[int, list[str]] = {}

    def run(batch: DataFrame, number: int) -> None:
        page = Page(batch.sparkSession, root, number)
        turn(batch, page, step)
        passing[number] = page.passing
        for old in [k for k in passing if k < number - 1]:  # a batch may be replayed from the state before it
            for path in passing.pop(old):
                remove(page.spark, path)
    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(run)
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="60 seconds")).start()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def turn(batch: DataFrame, page: Page, step: Step) -> None:
    step(batch, page)
    page.write("done", page.spark.range(1).select(F.lit(page.last).alias("closed")))


def last_done(spark: SparkSession, root: str) -> int:
    """The number of the last batch that is done, the closing one aside; -1 if there is none."""
    try:
        done = spark.read.parquet(f"{root}/done")
    except AnalysisException:
        return -1
    number = done.where("not closed").agg(F.max("batch")).first()[0]
    return -1 if number is None else int(number)


def close(spark: SparkSession, root: str, step: Step, schema: str) -> None:
    """Tell ``step`` that the feed is over: it runs once more, without rows and with ``page.last`` set.

    If the feed goes on after all, its next batch takes the place of what this wrote.
    """
    turn(spark.createDataFrame([], schema), Page(spark, root, last_done(spark, root) + 1, last=True), step)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of an output, from batches that are done."""
    newest = spark.read.parquet(f"{root}/done").agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{root}/{name}").where(F.col("batch") <= newest).drop("batch")


def read_newest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A state as the last finished batch left it."""
    newest = spark.read.parquet(f"{root}/done").agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{root}/{name}/batch={newest}")
