"""Streaming sources, sinks and the stream forms of the keyed jobs.

Sources: landed feed files (replayable, used for tests and backfills),
Kafka topics and sockets.  Sinks write each micro-batch idempotently: a
batch's rows go to a folder named by its batch id (overwritten on replay),
so a batch replayed after a failure leaves the result unchanged.  Upserts do
the same with the newest row of each key that a batch touches; readers take the latest of them.
Progress and state live under the checkpoint folder, which must be shared storage on a cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyline.operators import parsing, text
from keyline.session import ship_code
from keyline.streaming import processors
from keyline.sources.tables import SCHEMAS
from keyline.streaming.processors import (DelayedEventsProcessor, JumpAlarmProcessor, KeyedStateProcessor,
                                         RiseAlarmProcessor, RunningCountProcessor)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landed_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None,
                       single_file: bool = False, schema_of: str | None = None) -> DataFrame:
    """Stream a landed feed: the files of ``folder/name`` or, with ``single_file``, ``folder/name.parquet``, be that a file or a folder of files.

    ``schema_of`` names the feed whose columns the files have, where that is not ``name``.
    """
    reader = spark.readStream.schema(SCHEMAS[schema_of or name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if single_file:
        # Spark streams a folder or a pattern, but not the path of one file; this pattern matches that path alone.
        return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")
    return reader.parquet(f"{folder.rstrip('/')}/{name}")


def read_kafka(spark: SparkSession, servers: str, topic: str, group: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Message values as text with their partition, offset and arrival time (Kafka connector needed)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    if group:
        reader = reader.option("kafka.group.id", group)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(F.col("partition"), F.col("offset"), F.col("key").cast("string").alias("msg_key"),
                                F.col("value").cast("string").alias("line"), F.col("timestamp").alias("arrival_ts"))


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket, stamped with its arrival time.

    A socket cannot replay after a failure.  Land its lines with ``ingest.received_lines``, which numbers them;
    the keyed streams then read that feed and survive restarts.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .select(F.col("value").alias("line"), F.current_timestamp().alias("arrival_ts")))


def stream_readings(feed: DataFrame) -> DataFrame:
    """Valid readings of a sensor stream with an integer arrival clock; copies are removed downstream."""
    parsed = parsing.classify_sensor_messages(feed.select("partition", "offset", "arrival_ts", "line"))
    return (parsed.filter(F.col("reason").isNull())
            .select("partition", "offset", "arrival_ts", F.unix_micros("arrival_ts").alias("arrival_us"),
                    "sensor_id", "event_ms", "value"))


def drop_copies(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """Each message of a stream once, by bus partition and offset.

    By default no message is ever dropped for its age, and the state holds a key per
    message.  A ``delay`` bounds the state, but loses messages that arrive more than that behind
    the newest; set it only where bus partitions never lag so far.
    """
    if delay is None:
        return messages.dropDuplicates(["partition", "offset"])
    return messages.withWatermark("arrival_ts", delay).dropDuplicatesWithinWatermark(["partition", "offset"])


def ingest_sensor_stream(feed: DataFrame, readings_path: str, rejects_path: str, checkpoint: str,
                         dedupe_delay: str | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Land the sensor topic: valid readings to one table, quarantined messages to another.

    Redelivered copies are dropped across micro-batches (see ``drop_copies``).  Each batch writes both outputs
    under its batch id, so a batch replayed after a failure overwrites its
    own files and a restart resumes from the checkpoint without loss or
    repeats.
    """
    messages = drop_copies(feed.select("partition", "offset", "arrival_ts", "line"), dedupe_delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parsing.classify_sensor_messages(batch)
        parsed.filter(F.col("reason").isNull()).select(*parsing.READING_COLUMNS) \
            .write.mode("overwrite").parquet(f"{readings_path}/batch={batch_id}")
        parsed.filter(F.col("reason").isNotNull()).select("partition", "offset", "arrival_ts", "line", "reason") \
            .write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="60 seconds")
    return writer.start()


def _use_rocksdb(spark: SparkSession) -> None:
    """RocksDB state for the stateful processors, whose code the workers import from this package."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    ship_code(processors)


def jump_alarm_stream(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    _use_rocksdb(readings.sparkSession)
    return readings.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=JumpAlarmProcessor(threshold), outputStructType=JumpAlarmProcessor.OUTPUT,
        outputMode="Append", timeMode="None")


def running_count_stream(readings: DataFrame) -> DataFrame:
    _use_rocksdb(readings.sparkSession)
    return readings.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=RunningCountProcessor(), outputStructType=RunningCountProcessor.OUTPUT,
        outputMode="Append", timeMode="None")


def keyed_state_stream(readings: DataFrame, limit: int = 5) -> DataFrame:
    """Per reading: running count, bounded history and its map operation, from checkpointed state."""
    _use_rocksdb(readings.sparkSession)
    out = readings.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=KeyedStateProcessor(limit), outputStructType=KeyedStateProcessor.OUTPUT,
        outputMode="Append", timeMode="None")
    # Arrow turns NaN inside Python lists into null; readings never hold null values.
    history = F.transform("history", lambda x: F.coalesce(x, F.lit(float("nan"))))
    return out.withColumn("history", history)


def _on_arrival_clock(readings: DataFrame, delay: str) -> DataFrame:
    """Readings whose timers fire once the newest arrival is ``delay`` past them.

    Spark drops rows behind the watermark where it finds the watermark's column.  Without that column,
    which ``arrival_us`` stands in for, every reading reaches its processor, however far its bus partition lags.
    """
    return readings.withWatermark("arrival_ts", delay).drop("arrival_ts")


def rise_alarm_stream(readings: DataFrame, duration_us: int = 10_000_000, *, delay: str) -> DataFrame:
    """Rise alarms with timers on the arrival clock.

    ``delay`` is how far bus partitions may lag behind each other.  Readings that lag further still count, but a
    deadline may have fired before a reading that would have cancelled it.
    """
    _use_rocksdb(readings.sparkSession)
    return (_on_arrival_clock(readings, delay).groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=RiseAlarmProcessor(duration_us), outputStructType=RiseAlarmProcessor.OUTPUT,
        outputMode="Append", timeMode="EventTime"))


def delayed_events_stream(readings: DataFrame, after_us: int = 5_000_000, delay: str = "0 seconds") -> DataFrame:
    """Timers ``after_us`` past each arrival per sensor, fired as the arrival watermark passes them.

    ``delay`` is how far bus partitions may lag behind each other.  Readings that lag further set their timers too; one
    that equals a timer already fired fires again.
    """
    _use_rocksdb(readings.sparkSession)
    return (_on_arrival_clock(readings, delay).groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=DelayedEventsProcessor(after_us), outputStructType=DelayedEventsProcessor.OUTPUT,
        outputMode="Append", timeMode="EventTime"))


def tumbling_count_stream(readings: DataFrame, size: str = "15 seconds", dedupe_delay: str | None = None) -> DataFrame:
    """Per-sensor processing-time window counts, updated per micro-batch; copies are dropped (see ``drop_copies``)."""
    return (drop_copies(readings, dedupe_delay)
            .groupBy("sensor_id", F.window("arrival_ts", size).alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Counts per word over a stream of text lines, updated per micro-batch."""
    return text.word_count(text.tokenize(lines))


# --- sinks ------------------------------------------------------------------------


def append_batches(df: DataFrame, path: str, checkpoint: str, trigger_once: bool = True,
                   output_mode: str = "append") -> StreamingQuery:
    """Write each micro-batch to ``path/batch=<id>``; a replayed batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="60 seconds")
    return writer.start()


def upsert_batches(df: DataFrame, path: str, checkpoint: str, keys: Sequence[str], order: Sequence[str] = (),
                   trigger_once: bool = True, output_mode: str = "update") -> StreamingQuery:
    """Keep a table current by ``keys``; ``current_rows`` reads it.

    A batch adds only the rows it changes, the last by ``order`` where it holds several of a key, and
    never touches what earlier batches wrote.  To shorten a table with many batches, write its ``current_rows`` elsewhere.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = newest(batch, keys, order) if order else batch.dropDuplicates(list(keys))
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="60 seconds")
    return writer.start()


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row by ``order`` of each key, by partial aggregates."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_newest")).select(*keys, "_newest.*")


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The rows of a table kept by ``upsert_batches``."""
    return newest(spark.read.parquet(path), keys, ["batch"]).drop("batch")


def upsert_map(changes: DataFrame, path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep the map table (sensor_id, entry, value) from per-reading map operations; ``current_map`` reads it."""
    return upsert_batches(changes.select("sensor_id", "entry", "op", "value", "n"), path, checkpoint,
                          ["sensor_id", "entry"], ["n"], trigger_once, "append")


def current_map(spark: SparkSession, path: str) -> DataFrame:
    """Map entries whose last operation is a put."""
    return current_rows(spark, path, ["sensor_id", "entry"]).where("op = 'put'").select("sensor_id", "entry", "value")


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, however long its backlog, and surface its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
