"""Extraction windows, sentinels and watermarks on small built rows."""

import datetime as dt

import pytest

from landfall.operators import extract, landing

T = dt.datetime


@pytest.fixture()
def source(spark):
    rows = [(1, T(2024, 1, 1, 10)), (2, None), (3, T(2024, 1, 2, 1, 0, 0, 500000)), (4, T(2024, 1, 2, 2)),
            (5, T(2024, 1, 3, 2))]
    return spark.createDataFrame(rows, "id bigint, ts timestamp_ntz")


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_sentinel(source):
    assert extract.null_time_sentinel(source, "ts", "2024-01-02") == T(2023, 12, 31)
    empty = source.filter("id < 0")
    assert extract.null_time_sentinel(empty, "ts", "2024-01-02") == T(2024, 1, 1)


def test_history_load_dates(source):
    sentinel = extract.null_time_sentinel(source, "ts", "2024-01-02 02:00:00")
    rows = landing.stamp_event_date(extract.history(source, "ts", "2024-01-02 02:00:00", sentinel), "ts")
    assert sorted((r.id, r.ods_date) for r in rows.collect()) == [
        (1, "2024-01-01"), (2, "2023-12-31"), (3, "2024-01-02")]
    assert rows.columns == ["id", "ts", "ods_date"]


def test_incremental_bounds_are_strict_by_default(source):
    assert _ids(extract.incremental(source, "ts", "2024-01-02 02:00:00", "2024-01-03 02:00:00")) == []
    assert _ids(extract.incremental(source, "ts", "2024-01-02 02:00:00", "2024-01-03 02:00:00",
                                    include_lower=True)) == [4]
    assert _ids(extract.incremental(source, "ts", "2024-01-02 01:00:00.5", "2024-01-03 02:00:00")) == [4]


def test_watermark_policies(spark, source):
    landed = spark.createDataFrame(
        [(1, T(2024, 1, 1, 10), "2024-01-01"), (3, T(2024, 1, 2, 1, 0, 0, 500000), "2024-01-02"),
         (2, T(2023, 12, 31), "2023-12-31")], "id bigint, ts timestamp_ntz, ods_date string")
    assert extract.watermark(landed, "ts", "2024-01-03 02:00:00", "latest") == T(2024, 1, 2, 1, 0, 0, 500000)
    assert extract.watermark(landed, "ts", "2024-01-03 02:00:00", "fixed") == T(2024, 1, 2, 2)
    # A skipped run on 2024-01-03: 'latest' reaches back to the newest landed day, 'yesterday' does not.
    lo_latest = extract.watermark(landed, "ts", "2024-01-04 02:00:00", "latest")
    lo_yesterday = extract.watermark(landed, "ts", "2024-01-04 02:00:00", "yesterday")
    assert _ids(extract.incremental(source, "ts", lo_latest, "2024-01-04 02:00:00")) == [4, 5]
    assert _ids(extract.incremental(source, "ts", lo_yesterday, "2024-01-04 02:00:00")) == [5]
    assert extract.watermark(None, "ts", "2024-01-04 02:00:00", "latest") == T(2024, 1, 3)


def test_filters_reach_the_scan(spark, small_dir):
    from landfall.sources.files import read_table

    trades = read_table(spark, small_dir, "src_trade")
    plan = extract.incremental(trades, "create_time", "2025-12-30 02:00:00", "2025-12-31 02:00:00") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(create_time), GreaterThan(create_time" in plan


def test_latest_watermark_from_partitions_matches_aggregate(spark):
    from landfall.session import scratch_database

    db = scratch_database(spark, "wm")
    table = f"`{db}`.`t`"
    rows = [(1, T(2024, 1, 1, 10), "2024-01-01"), (2, T(2024, 1, 2, 1, 0, 0, 500000), "2024-01-02"),
            (3, None, "2024-01-03"), (4, T(2024, 1, 9), "2024-01-09")]
    landing.land_create(spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, ods_date string"), table)
    for run_at in ["2024-01-02 02:00:00", "2024-01-04 02:00:00", "2024-01-09 02:00:00", "2024-01-01 02:00:00",
                   "2024-02-01 02:00:00"]:
        assert extract.latest_watermark(spark, table, "ts", run_at) == \
            extract.watermark(spark.table(table), "ts", run_at, "latest")
    assert landing.landed_days(spark, table) == ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-09"]
