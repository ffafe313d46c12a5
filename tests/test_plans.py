"""Plan shape: no row-at-a-time Python, pruned scans, and no single-task window over a whole input."""

import re

import pytest

from rillet.plans import sensors, words

JOBS = [sensors.over_arrival_count_max, sensors.watermark_per_reading, sensors.jump_alerts,
        sensors.no_drop_alerts_event_time, sensors.session_count_5s, words.running_word_count,
        words.repeat_words_set_filter, sensors.slide_count_late]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_specs(plan: str) -> list[str]:
    """The first argument of every window specification: a partition key, or the first sort key."""
    return re.findall(r"windowspecdefinition\(([^,)]*)", plan)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_and_partitioned_windows(spark, tiny_dir, job):
    plan = plan_of(job(spark, tiny_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for first in window_specs(plan):
        if " ASC" in first or " DESC" in first:
            # Only the prefix over the per-chunk table (one row per chunk) may be unpartitioned.
            assert first.startswith("__chunk"), f"unpartitioned window ordered by {first}"


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    df = words.word_count_batch(spark, tiny_dir).select("word")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,log_time:timestamp,value:string>" in plan


def test_window_specs_are_found(spark, tiny_dir):
    specs = window_specs(plan_of(sensors.watermark_per_reading(spark, tiny_dir)))
    assert any(s.startswith("__chunk") and " ASC" in s for s in specs)
    assert any(s.startswith("__chunk") and " ASC" not in s for s in specs)
