"""Hours, days and log times are UTC whatever the session time zone."""

import pytest

from keyline.plans import feeds, feeds_sql, sensor, sensor_sql
from oracle import data_dir, diff, duck


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("plans,sql,name", [
    (sensor, sensor_sql, "sensor_hourly_summary"), (sensor, sensor_sql, "readings_by_day_write"),
    (sensor, sensor_sql, "late_data_report"), (feeds, feeds_sql, "user_agent_counts"),
    (feeds, feeds_sql, "log_event_export"), (feeds, feeds_sql, "tag_hourly_stats")])
def test_results_do_not_depend_on_session_zone(far_zone, plans, sql, name):
    base = data_dir("sf0.001")
    assert diff(getattr(plans, name)(far_zone, base), duck(base), getattr(sql, name.upper())) == ""
