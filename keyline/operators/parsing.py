"""Parsing raw feed messages into typed rows, with a quarantine side output.

Each parser returns every input message once, with typed fields and a
``reason`` column that is null for good rows and names the first check a bad
row fails.  ``valid`` and ``rejects`` views are two filters over that one
projection, so a message can never land in both or neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions.text import parse_double, parse_int, parse_long, split_fields, strip_ws

# Arrival order of sensor messages: arrival time, then position on the bus.
ARRIVAL_ORDER = ("arrival_ts", "partition", "offset")

# Columns identifying one message on the bus; redelivered copies share them.
MESSAGE_ID = ("partition", "offset")

READING_COLUMNS = ("partition", "offset", "arrival_ts", "sensor_id", "event_ms", "value")


def arrival_order_cols() -> list[Column]:
    return [F.col(c) for c in ARRIVAL_ORDER]


def sensor_messages(feed: DataFrame) -> DataFrame:
    """One row per message: redelivered copies share (partition, offset).

    Only the columns the parser needs are kept before the shuffle, so the
    de-duplication exchange carries the line and its position, nothing more.
    """
    return (feed.select("partition", "offset", "arrival_ts", "line")
            .dropDuplicates(["partition", "offset"]))


def classify_sensor_messages(messages: DataFrame) -> DataFrame:
    """Parse ``sensor id,epoch ms,value`` lines; bad ones get a reason.

    The split comes out of a one-row generator, so it is computed once per
    line: filters on the parsed fields stay above the generator instead of
    re-evaluating the split inside a pushed-down predicate.
    """
    fields = messages.select("*", F.explode(F.array(split_fields(F.col("line")))).alias("_f"))
    trimmed = fields.select("*", strip_ws(F.get("_f", 1)).alias("_t2"), strip_ws(F.get("_f", 2)).alias("_t3"))
    event_ms = parse_long(F.col("_t2"))
    value = parse_double(F.col("_t3"))
    typed = trimmed.select("*", F.get("_f", 0).alias("sensor_id"), event_ms.alias("event_ms"),
                           value.alias("value"))
    reason = (F.when(F.col("line").isNull(), F.lit("null_line"))
              .when(F.size("_f") < 3, F.lit("too_few_fields"))
              .when(F.col("event_ms").isNull(), F.lit("bad_timestamp"))
              .when(F.col("value").isNull(), F.lit("bad_value")))
    return typed.select("*", reason.alias("reason")).drop("_f", "_t2", "_t3")


def parse_readings(feed: DataFrame) -> DataFrame:
    """Every sensor message once, parsed, with a null ``reason`` when valid."""
    return classify_sensor_messages(sensor_messages(feed))


def valid_readings(feed: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Valid readings: partition, offset, arrival_ts, sensor_id, event_ms, value.

    Copies are dropped with ``dropDuplicates``, a partial aggregate: each
    task collapses its copies before the shuffle, so even one message
    redelivered a huge number of times never lands whole in one task.  With
    ``drop_copies=False`` copies are kept, for consumers whose result does
    not change with copies (latest value, distinct timers, last map
    operation) and which reduce them in their own partial aggregate.
    """
    messages = sensor_messages(feed) if drop_copies else feed.select("partition", "offset", "arrival_ts", "line")
    return (classify_sensor_messages(messages).filter(F.col("reason").isNull())
            .select(*READING_COLUMNS))


def sensor_rejects(feed: DataFrame) -> DataFrame:
    """Quarantine output: messages that are not readings, with the first failed check."""
    return (parse_readings(feed).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "arrival_ts", "line", "reason"))


def classify_tag_lines(feed: DataFrame) -> DataFrame:
    """Parse ``epoch seconds,tag name,value`` lines; bad ones get a reason.

    Every received row is a sample, including lines received twice.
    """
    fields = feed.select("recv_id", "received_at", "line",
                         F.explode(F.array(split_fields(F.col("line")))).alias("_f"))
    trimmed = fields.select("*", strip_ws(F.get("_f", 0)).alias("_t1"), strip_ws(F.get("_f", 2)).alias("_t3"))
    typed = trimmed.select("*", parse_long(F.col("_t1")).alias("tag_s"), F.get("_f", 1).alias("name"),
                           parse_double(F.col("_t3")).alias("value"))
    reason = (F.when(F.col("line").isNull() | (F.size("_f") < 3), F.lit("too_few_fields"))
              .when(F.col("tag_s").isNull(), F.lit("bad_time"))
              .when(F.col("value").isNull(), F.lit("bad_value")))
    return typed.select("recv_id", "received_at", "line", "tag_s", "name", "value", reason.alias("reason"))


def valid_tag_samples(feed: DataFrame) -> DataFrame:
    """Valid tag samples: recv_id, received_at, tag_s, name, value."""
    return (classify_tag_lines(feed).filter(F.col("reason").isNull())
            .select("recv_id", "received_at", "tag_s", "name", "value"))


def tag_rejects(feed: DataFrame) -> DataFrame:
    return (classify_tag_lines(feed).filter(F.col("reason").isNotNull())
            .select("recv_id", "received_at", "line", "reason"))


def classify_counters(feed: DataFrame, width: int = 2) -> DataFrame:
    """Split coded counters into a ``width``-character code and a 32-bit count."""
    value = F.col("value")
    code = F.substring(value, 1, width)
    n = parse_int(strip_ws(F.substring(value, width + 1, 1 << 30)))
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(F.length(value) < width + 1, F.lit("too_short"))
              .when(n.isNull(), F.lit("bad_number")))
    return feed.select("partition", "offset", "produced_at", "value",
                       code.alias("code"), n.alias("n"), reason.alias("reason"))


def valid_counters(feed: DataFrame) -> DataFrame:
    return (classify_counters(feed).filter(F.col("reason").isNull())
            .select("partition", "offset", "produced_at", "code", "n"))


def counter_rejects(feed: DataFrame) -> DataFrame:
    return (classify_counters(feed).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason"))


def multiple_alarm(counters: DataFrame, every: int = 1000) -> DataFrame:
    """Alarm text for every counter whose count is a multiple of ``every``."""
    return (counters.filter(F.col("n") % F.lit(every) == 0)
            .select("partition", "offset",
                    F.concat(F.lit("alarm: "), F.col("code"),
                             F.col("n").cast("string")).alias("message")))
