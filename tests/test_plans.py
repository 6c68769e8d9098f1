"""Plan shapes that matter at scale: pruned partitions, pushed filters, no Python in the hot path."""

import datetime as dt

import pytest

from landfall.jobs import extract as extract_jobs
from landfall.jobs import views as view_jobs
from landfall.operators import extract, landing, views
from landfall.session import scratch_database


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def landed(spark):
    db = scratch_database(spark, "plans")
    table = f"`{db}`.`t`"
    rows = [(i, dt.datetime(2024, 1, 1 + i % 3, i % 24), f"2024-01-0{1 + i % 3}") for i in range(30)]
    landing.land_create(spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, ods_date string"), table)
    return spark.table(table)


def test_snapshot_view_prunes_partitions(landed):
    plan = _plan(views.snapshot_view(landed, "2024-01-02"))
    assert "PartitionFilters: [isnotnull(ods_date" in plan and "(ods_date#" in plan
    assert views.snapshot_view(landed, "2024-01-02").count() == 10


def test_yesterday_watermark_reads_one_partition(landed):
    frame = extract.watermark_frame(landed, "ts", "2024-01-03 02:00:00", "yesterday")
    plan = _plan(frame)
    assert "PartitionFilters" in plan and "2024-01-02" in plan


def test_hot_paths_run_no_python(spark, small_dir):
    for job in (view_jobs.current_view_update, view_jobs.daily_change_feed, view_jobs.history_replay_daily,
                view_jobs.reconcile_source_view):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_history_analyses_read_the_history_at_most_twice(spark, small_dir):
    for job, scans in ((view_jobs.daily_change_feed, 2), (view_jobs.history_replay_daily, 2),
                       (view_jobs.history_validity_intervals, 2), (extract_jobs.high_watermark, 0)):
        assert _plan(job(spark, small_dir)).count("FileScan") == scans
