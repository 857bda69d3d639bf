"""Jobs over the counter, tag, text, log and student feeds: functions of (spark, base)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import alarms, documents, lateness, logs, parsing, search, tags, text, thinning
from keyline.operators.search_index import SearchIndex
from keyline.operators.scan import numeric_segment, segment_bounds, time_segment
from keyline.session import scratch_path
from keyline.sources.tables import read_table, table_path

# --- counters ------------------------------------------------------------------


def counter_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    return parsing.valid_counters(read_table(spark, base, "counter_feed"))


def counter_feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    return parsing.counter_rejects(read_table(spark, base, "counter_feed"))


def counter_alarm(spark: SparkSession, base: str) -> DataFrame:
    return parsing.multiple_alarm(counter_feed_ingest(spark, base), 1000)


def counter_code_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per code: valid counters, alarms raised and the largest count."""
    counters = counter_feed_ingest(spark, base)
    return (counters.groupBy("code")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("n") % 1000 == 0, 1)).alias("alarms"),
                 F.max("n").alias("max_n")))


# --- tags ------------------------------------------------------------------------


def _tag_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tag_feed")


def tag_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    return parsing.valid_tag_samples(_tag_feed(spark, base))


def tag_feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    return parsing.tag_rejects(_tag_feed(spark, base))


def with_tag_time(spark: SparkSession, base: str) -> DataFrame:
    feed = _tag_feed(spark, base)
    bounds = segment_bounds(feed, F.col("recv_id"))
    return lateness.with_tag_time(parsing.valid_tag_samples(feed),
                                  numeric_segment(F.col("recv_id"), bounds), "1 second")


def tag_rise_alarm(spark: SparkSession, base: str) -> DataFrame:
    feed = _tag_feed(spark, base)
    bounds = segment_bounds(feed, F.col("recv_id"))
    return alarms.tag_rise_alarm(parsing.valid_tag_samples(feed),
                                 numeric_segment(F.col("recv_id"), bounds), "10 seconds")


def tag_current_values(spark: SparkSession, base: str) -> DataFrame:
    return tags.current_values(tag_feed_ingest(spark, base))


def tag_hourly_stats(spark: SparkSession, base: str) -> DataFrame:
    return tags.hourly_stats(tag_feed_ingest(spark, base))


def _tag_times(samples: DataFrame) -> list[int]:
    return segment_bounds(samples, F.col("tag_s"))


def tag_hourly_mean(spark: SparkSession, base: str) -> DataFrame:
    """Hourly means of every tag, each value weighted by how long it held."""
    samples = tag_feed_ingest(spark, base)
    return tags.hourly_mean(samples, segments=_tag_times(samples))


def tag_history_compress(spark: SparkSession, base: str) -> DataFrame:
    """The tag history without samples that moved by less than 1.0 since the last one kept."""
    samples = tag_feed_ingest(spark, base)
    return thinning.thinned(samples, 1.0, _tag_times(samples))


def tag_snapshot(spark: SparkSession, base: str) -> DataFrame:
    feed = _tag_feed(spark, base)
    bounds = segment_bounds(feed, F.unix_micros("received_at"))
    return tags.tag_snapshot(parsing.valid_tag_samples(feed), read_table(spark, base, "tag_requests"),
                             lambda t: time_segment(t, bounds))


# --- text ------------------------------------------------------------------------


def _words(spark: SparkSession, base: str) -> DataFrame:
    return text.tokenize(read_table(spark, base, "text_lines"))


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    return _words(spark, base)


def text_word_count(spark: SparkSession, base: str) -> DataFrame:
    return text.word_count(_words(spark, base))


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    return text.running_word_count(_words(spark, base))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    return text.approx_top_words(_words(spark, base), 100)


# --- logs ------------------------------------------------------------------------

LOG_EVENT_COLUMNS = ("path", "line_no", "ts", "thread", "level", "logger", "message", "user_agent", "stack")


def _events(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_events(read_table(spark, base, "app_log_lines"))


def log_ingest(spark: SparkSession, base: str) -> DataFrame:
    return _events(spark, base).select(*LOG_EVENT_COLUMNS)


def log_rejects(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_rejects(read_table(spark, base, "app_log_lines"))


def log_event_export(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_event_export(_events(spark, base), "INFO")


def user_agent_counts(spark: SparkSession, base: str) -> DataFrame:
    return logs.user_agent_counts(_events(spark, base))


def log_level_counts(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_level_counts(_events(spark, base))


def exception_groups(spark: SparkSession, base: str) -> DataFrame:
    """Exceptions in the logs by type and place of origin."""
    return logs.exception_groups(logs.exceptions(read_table(spark, base, "app_log_lines")))


def request_traces(spark: SparkSession, base: str) -> DataFrame:
    """Each logged request with the errors and the first exception of its thread until the next request."""
    lines = read_table(spark, base, "app_log_lines")
    return logs.request_traces(lines, logs.exceptions(lines))


# --- student documents ------------------------------------------------------------


def student_docs_quality(spark: SparkSession, base: str) -> DataFrame:
    return documents.document_problems(read_table(spark, base, "student_docs"))


def student_update_rejects(spark: SparkSession, base: str) -> DataFrame:
    return documents.update_rejects(read_table(spark, base, "student_updates"))


def student_index_upsert(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply the pending writes to the student index and write the result as a new snapshot.

    The index must exist; rejected writes are recorded with their update id
    beside the snapshot.  Returns the new snapshot.
    """
    out_dir = out_dir or scratch_path(spark, "student-index")
    return documents.write_snapshot(spark, table_path(base, "student_docs"),
                                    read_table(spark, base, "student_updates"),
                                    f"{out_dir}/snapshot", f"{out_dir}/rejects")


def student_index_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every student document with its time span."""
    updates = read_table(spark, base, "student_updates")
    return documents.change_history(read_table(spark, base, "student_docs"), updates, segment_bounds(updates, F.unix_micros("sent_at")))


def student_lookup(spark: SparkSession, base: str) -> DataFrame:
    return documents.lookup(read_table(spark, base, "doc_requests"), read_table(spark, base, "student_docs"))


def match_search(spark: SparkSession, base: str) -> DataFrame:
    return search.address_search(read_table(spark, base, "student_docs"), "mill lane", 10)


def search_after_upsert(spark: SparkSession, base: str) -> DataFrame:
    return search.address_search(student_index_upsert(spark, base), "mill lane", 10)


def _updated_index(spark: SparkSession, base: str) -> SearchIndex:
    """A new index of the student addresses, with the pending writes applied."""
    index = SearchIndex(spark, scratch_path(spark, "search-index"))
    addresses = lambda docs: docs.select("doc_id", search.string_field(F.col("body"), "address").alias("text"))
    index.add(addresses(read_table(spark, base, "student_docs")), 0)
    index.add(addresses(documents.latest_writes(read_table(spark, base, "student_updates"))), 1)
    return index


def student_search_index(spark: SparkSession, base: str) -> DataFrame:
    """The stored full-text index of student addresses after the pending writes."""
    return _updated_index(spark, base).entries()


def indexed_address_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten best addresses for a query, from the stored index alone."""
    return _updated_index(spark, base).search("mill lane", 10)
