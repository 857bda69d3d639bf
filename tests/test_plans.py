"""Physical plans: no Python in batch operators, pruned scans, no single-task window over all rows."""

import re

import pytest

from keyline.plans import feeds, sensor
from oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sensor.jump_alarm, sensor.running_count, sensor.lateness_classes,
                                 sensor.rise_alarm, sensor.window_revisions, feeds.running_word_count,
                                 feeds.log_ingest, feeds.tag_snapshot, feeds.match_search])
def test_batch_jobs_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [sensor.running_count, sensor.jump_alarm, sensor.keyed_state_job,
                                 sensor.running_max_by, feeds.running_word_count])
def test_row_windows_are_partitioned_by_key_and_segment(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[(.*?)\]", plan)
    assert windows, plan
    # windows over rows (ordered by more than the segment) carry the segment among their
    # partition keys; the others run over the carry table of one row per key and segment
    for part, order in windows:
        if not re.fullmatch(r"_seg#\d+L? ASC NULLS FIRST", order):
            assert "_seg" in part, (part, order)


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(sensor.key_lengths(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: struct<(.*?)>", plan).group(1)
    assert "msg_key" not in schema
