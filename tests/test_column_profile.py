"""Tests for how column profiling partitions its aggregation across tasks."""

from random import Random

import pytest

from orderloom.plans import quality
from orderloom.session import scoped_settings
from tests.support import assert_matches_sql, write_tables

BYTES_PER_TASK = 32 * 2**10

# Default to a single aggregation task, but allow even small files to be split.
LOW_PARALLELISM_CONF = {
    "spark.orderloom.countingBytes": BYTES_PER_TASK,
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.files.minPartitionNum": 1,
    "spark.sql.files.openCostInBytes": 1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
}


def count_tasks_per_stage(spark, tag):
    context = spark.sparkContext
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    job_ids = context._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = sorted(
        {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
    )
    return [
        num_tasks
        for stage_id in stage_ids
        if (info := tracker.getStageInfo(stage_id))
        and (num_tasks := info.numCompletedTasks)
    ]


@pytest.mark.parametrize("row_count", [10_000, 40_000])
def test_task_count_scales_with_input_size(spark, tmp_path, row_count):
    rng = Random(0)
    lines = [
        {"order_line": rng.getrandbits(63), "order_id": rng.getrandbits(63)}
        for _ in range(row_count)
    ]
    data_dir = write_tables(tmp_path, {"order_lines": lines}, files=row_count // 1000)
    min_tasks = (
        sum(path.stat().st_size for path in tmp_path.glob("order_lines.parquet/*"))
        // BYTES_PER_TASK
    )
    spark.sparkContext.addJobTag(tmp_path.name)
    try:
        with scoped_settings(spark, LOW_PARALLELISM_CONF):
            assert_matches_sql(
                quality.column_profile(spark, data_dir),
                data_dir,
                quality.COLUMN_PROFILE_SQL,
            )
    finally:
        spark.sparkContext.removeJobTag(tmp_path.name)
    scan_tasks, merge_tasks, *_ = count_tasks_per_stage(spark, tmp_path.name)
    assert min(scan_tasks, merge_tasks) >= min_tasks > 1


def test_profiling_preserves_session_config(spark, odd_dir):
    original_conf = spark.conf.getAll
    quality.column_profile(spark, odd_dir).collect()
    assert spark.conf.getAll == original_conf
