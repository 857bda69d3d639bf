"""Every batch job against independent reference SQL over the same tables."""

import pytest

from keyline.plans import feeds, feeds_sql, sensor, sensor_sql
from oracle import data_dir, diff, duck

SENSOR = ["sensor_feed_ingest", "sensor_feed_rejects", "line_lengths", "explode_fields", "filter_prefix",
          "route_threshold", "split_threshold", "project_values", "merge_status", "key_lengths",
          "running_count", "running_total", "running_max_by", "running_reduce", "key_history", "key_map",
          "keyed_state_job", "count_window_avg", "count_window_size", "jump_alarm", "delayed_events",
          "tumbling_count", "window_apply", "tumbling_sum", "sliding_count", "with_event_time",
          "lateness_classes", "event_time_count", "tumbling_min_by", "window_revisions", "late_rows",
          "late_data_report", "sensor_hourly_summary", "top_sensors_by_volume", "feed_quality_report",
          "sensor_jdbc_upsert", "readings_by_day_write", "partition_by_key",
          "gap_alarm", "high_temp_episodes", "event_disorder_report",
          "sensor_anomalies", "sensor_daily_refresh"]
FEEDS = ["counter_feed_ingest", "counter_feed_rejects", "counter_alarm", "counter_code_totals",
         "tag_feed_ingest", "tag_feed_rejects", "with_tag_time", "tag_current_values", "tag_hourly_stats",
         "tag_snapshot", "tokenize", "text_word_count", "running_word_count", "log_ingest", "log_rejects",
         "log_event_export", "user_agent_counts", "log_level_counts", "student_docs_quality",
         "student_update_rejects", "student_index_upsert", "student_lookup", "match_search",
         "search_after_upsert", "exception_groups", "request_traces", "student_index_history",
         "student_search_index", "tag_hourly_mean", "tag_history_compress"]

CASES = ([(sensor, sensor_sql, n) for n in SENSOR] + [(feeds, feeds_sql, n) for n in FEEDS])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    base = data_dir(request.param)
    return base, duck(base)


@pytest.mark.parametrize("plans,sql,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql(spark, dataset, plans, sql, name):
    base, con = dataset
    assert diff(getattr(plans, name)(spark, base), con, getattr(sql, name.upper())) == ""
