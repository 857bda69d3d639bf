"""Topics landed as tables by a stream: typed rows, quarantined messages, and what the feed's relay and alarm jobs send on.

All are steps for ``keyline.streaming.ledger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.operators import parsing, routing
from keyline.streaming.ledger import Page, Step

HIGHEST = "partition int, highest bigint"


def unseen(batch: DataFrame, page: Page) -> DataFrame:
    """Each message of the batch once, without copies of earlier ones.

    Offsets rise within a bus partition, so the highest one of each is all that is remembered.  A partition's files must therefore arrive
    in order.  ``skipped`` counts what lay at or below the highest offset: copies, and any message that came out of order.
    """
    known = page.before("offsets", HIGHEST)
    messages = batch.dropDuplicates(["partition", "offset"]).join(F.broadcast(known), "partition", "left")  # one row per bus partition
    old = F.coalesce(F.col("offset") <= F.col("highest"), F.lit(False))
    page.write("skipped", messages.where(old).groupBy("partition").agg(F.count("*").alias("n")))
    page.hold("offsets", messages.groupBy("partition").agg(F.max("offset").alias("highest")).union(known).groupBy("partition").agg(F.max("highest").alias("highest")))
    return messages.where(~old).drop("highest")


def sensor_topic() -> Step:
    """Writes ``readings``, ``quarantine`` and ``relay``, the readings as text messages for an output topic."""
    def step(batch: DataFrame, page: Page) -> None:
        checked = page.hold("checked", parsing.classify_sensor_messages(unseen(batch.select("partition", "offset", "arrival_ts", "line"), page)))
        page.write("quarantine", checked.where("reason is not null").select("partition", "offset", "arrival_ts", "line", "reason"))
        readings = page.write("readings", checked.where("reason is null").select(*parsing.READING_COLUMNS))
        page.write("relay", routing.format_readings(readings))
    return step


def counter_topic(every: int = 1000) -> Step:
    """Writes ``counters``, ``quarantine`` and ``alarms`` for counts that are a multiple of ``every``."""
    def step(batch: DataFrame, page: Page) -> None:
        checked = page.hold("checked", parsing.classify_counters(unseen(batch, page)))
        page.write("quarantine", checked.where("reason is not null").select("partition", "offset", "value", "reason"))
        counters = page.write("counters", checked.where("reason is null").select("partition", "offset", "produced_at", "code", "n"))
        page.write("alarms", parsing.multiple_alarm(counters, every))
    return step


def received_lines() -> Step:
    """Lands lines from a source without positions, such as a socket, as a feed that other streams can read again.

    Writes ``feed`` with the columns of the sensor topic.  Offsets rise in the order of receipt and never repeat, also across restarts; they are not contiguous.
    """
    def step(batch: DataFrame, page: Page) -> None:
        first = page.before("next", "offset bigint").agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0]
        rows = page.write("feed", batch.select((F.monotonically_increasing_id() + first).alias("offset"), F.lit(0).alias("partition"),
                                               F.lit(None).cast("string").alias("msg_key"), "line", "arrival_ts"))
        page.hold("next", rows.agg(F.coalesce(F.max("offset") + 1, F.lit(first)).alias("offset")))
    return step
