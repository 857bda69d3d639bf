"""Application log files as a table of events.

Lines follow ``yyyy-MM-dd HH:mm:ss.SSS [thread] LEVEL logger - message``.
Lines that are not events (stack-trace continuations) belong to the event
before them in the same file.  Finding that event is a running maximum of
event line numbers per file, computed with the segmented ordered scan so a
single huge file is still spread over many tasks; the stack text of an
event is then one group per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions.time import utc_day, utc_hour_start
from keyline.operators.scan import RunningExtreme, numeric_segment, ordered_scan

# Log levels, lowest first.
LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR")

EVENT_LINE = (r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) \[([^\]]*)\] "
              r"(TRACE|DEBUG|INFO|WARN|ERROR) +([^ ]+) - (?s)(.*)$")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Each line with its event fields when it is an event line, else nulls."""
    line = F.col("line")
    stamp = F.regexp_extract(line, EVENT_LINE, 1)
    ts = F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSXXX"))
    is_event = line.rlike(EVENT_LINE) & ts.isNotNull()
    message = F.regexp_extract(line, EVENT_LINE, 5)
    return lines.select(
        "path", "line_no", "line",
        is_event.alias("is_event"),
        F.when(is_event, ts).alias("ts"),
        F.when(is_event, stamp).alias("stamp"),
        F.when(is_event, F.regexp_extract(line, EVENT_LINE, 2)).alias("thread"),
        F.when(is_event, F.regexp_extract(line, EVENT_LINE, 3)).alias("level"),
        F.when(is_event, F.regexp_extract(line, EVENT_LINE, 4)).alias("logger"),
        F.when(is_event, message).alias("message"),
    )


def attach_to_events(parsed: DataFrame, lines_per_segment: int = 100_000) -> DataFrame:
    """Add ``event_line``: line number of the latest event at or before each line in its file."""
    marker = F.when(F.col("is_event"), F.col("line_no"))
    return ordered_scan(parsed, ["path"], [F.col("line_no")],
                        numeric_segment(F.col("line_no"), lines_per_segment),
                        extremes=[RunningExtreme("event_line", marker)])


def log_events(lines: DataFrame, lines_per_segment: int = 100_000) -> DataFrame:
    """One row per event line, with its user agent and attached stack lines."""
    attached = attach_to_events(parse_log_lines(lines), lines_per_segment)
    events = attached.filter("is_event")
    stacks = (attached.filter(~F.col("is_event") & (F.col("line") != "") & F.col("event_line").isNotNull())
              .groupBy("path", F.col("event_line").alias("line_no"))
              .agg(F.concat_ws("\n", F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))),
                                                 lambda x: x["line"])).alias("stack")))
    return (events.join(stacks, ["path", "line_no"], "left")
            .select("path", "line_no", "ts", "stamp", "thread", "level", "logger",
                    "message", user_agent().alias("user_agent"), "stack"))


def log_rejects(lines: DataFrame, lines_per_segment: int = 100_000) -> DataFrame:
    """Non-empty non-event lines before the first event of their file."""
    attached = attach_to_events(parse_log_lines(lines), lines_per_segment)
    return (attached.filter(~F.col("is_event") & (F.col("line") != "") & F.col("event_line").isNull())
            .select("path", "line_no", "line"))


#: A dotted name of ASCII letters, digits, _ and $ whose last part ends in Exception or Error, at the start of a line, before a colon or the end.
EXCEPTION = r"^((?:[A-Za-z0-9_$]+\.)+[A-Za-z0-9_$]*(?:Exception|Error))(?::|\z)"


def exceptions(lines: DataFrame, lines_per_segment: int = 100_000) -> DataFrame:
    """One row per exception line in the stacks of events: path, event_line and ts of its event, place, exception and frame.

    ``frame`` is where it was thrown: the first ``at`` line behind it and before the stack's next exception.  Lines are told apart by a running scan,
    and frames join their exception in a partial aggregate, so a stack of any length is spread over tasks and never put together.
    """
    parsed = parse_log_lines(lines)
    texts = F.when(F.col("is_event"), F.array(F.lit(""))).otherwise(F.split("line", "\n"))
    parts = parsed.select("path", "line_no", "is_event", "ts", F.posexplode(texts).alias("part", "text"))
    name = F.regexp_extract("text", EXCEPTION, 1)
    marks = parts.select("path", "line_no", "part", "is_event", "ts", F.when(name != "", name).alias("exception"),
                         F.when(F.col("text").startswith("\tat "), F.col("text")).alias("at"))
    marks = marks.where("is_event or exception is not null or at is not null")
    found = ordered_scan(marks, ["path"], [F.col("line_no"), F.col("part")], numeric_segment(F.col("line_no"), lines_per_segment), extremes=[
        RunningExtreme("event", F.when(F.col("is_event"), F.struct("line_no", "ts"))),
        RunningExtreme("head", F.when(F.col("is_event") | F.col("exception").isNotNull(), F.struct("line_no", "part", "exception")))])
    frame = F.when(F.col("at").contains("("), F.regexp_extract("at", r"^\tat ([^(]*)", 1))
    return (found.where("event is not null and head.exception is not null")
            .groupBy("path", F.struct("head.line_no", "head.part").alias("place"))
            .agg(F.max("head.exception").alias("exception"), F.max("event").alias("event"),
                 F.min(F.when(F.col("at").isNotNull(), F.struct("line_no", "part", frame.alias("frame")))).alias("first"))
            .select("path", F.col("event.line_no").alias("event_line"), "event.ts", "place", "exception", "first.frame"))


def exception_groups(found: DataFrame) -> DataFrame:
    """Exceptions by type and place of origin: how often, in how many files, first and last."""
    return found.groupBy("exception", "frame").agg(
        F.count("*").alias("n"), F.countDistinct("path").alias("files"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def request_traces(lines: DataFrame, found: DataFrame, lines_per_segment: int = 100_000) -> DataFrame:
    """Every logged request with what its thread logged until its next request: events, errors, and the first of the ``found`` exceptions."""
    events = parse_log_lines(lines).where("is_event").select("path", "line_no", "ts", "thread", "level", user_agent().alias("user_agent"))
    first = found.groupBy("path", F.col("event_line").alias("line_no")).agg(F.min(F.struct("place", "exception")).alias("thrown"))
    covered = ordered_scan(events, ["path", "thread"], [F.col("line_no")], numeric_segment(F.col("line_no"), lines_per_segment), extremes=[
        RunningExtreme("request", F.when(F.col("user_agent").isNotNull(), F.col("line_no")))]).where("request is not null")
    error = F.when(F.col("level") == "ERROR", F.col("line_no"))
    return (covered.join(first, ["path", "line_no"], "left").groupBy("path", "thread", "request")
            .agg(F.min(F.struct("line_no", "ts", "user_agent")).alias("own"), F.count("*").alias("n"), F.count(error).alias("errors"),
                 F.min(error).alias("first_error"), F.min("thrown").alias("thrown"))
            .select("path", F.col("request").alias("line_no"), "own.ts", "thread", "own.user_agent", "n", "errors", "first_error", "thrown.exception"))


def user_agent() -> Column:
    """The client that a request's event names; null for other events."""
    return F.when(F.col("message").startswith("headers "), F.substring(F.col("message"), 9, 1 << 30))


def level_rank(level):
    return F.array_position(F.array(*[F.lit(x) for x in LEVELS]), level)


def log_event_export(events: DataFrame, min_level: str = "INFO") -> DataFrame:
    """Events at or above ``min_level`` as JSON bodies, as a JSON log appender ships them."""
    keep = events.filter(level_rank(F.col("level")) >= LEVELS.index(min_level) + 1)
    body = F.to_json(F.struct(
        F.concat(F.regexp_replace(F.col("stamp"), " ", "T"), F.lit("Z")).alias("@timestamp"),
        F.col("level"), F.col("thread").alias("thread_name"), F.col("logger").alias("logger_name"),
        F.col("message"), F.col("stack").alias("stack_trace")))
    return keep.select("path", "line_no", body.alias("body"))


def user_agent_counts(events: DataFrame) -> DataFrame:
    """Requests per UTC day and exact user agent."""
    return (events.filter(F.col("user_agent").isNotNull())
            .groupBy(utc_day(F.col("ts")).alias("day"), "user_agent")
            .agg(F.count(F.lit(1)).alias("n")))


def log_level_counts(events: DataFrame) -> DataFrame:
    """Events per UTC hour, level and logger; how many carried a stack trace."""
    return (events.groupBy(utc_hour_start(F.col("ts")).alias("hour_start"), "level", "logger")
            .agg(F.count(F.lit(1)).alias("n"), F.count("stack").alias("with_stack")))
