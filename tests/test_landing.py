"""Landing writes: create, day overwrite, reruns, sub-partitions, and the load table."""

import datetime as dt

import pytest

from landfall.operators import landing
from landfall.operators.views import Mode
from landfall.plans.ingest import IngestTask, repair_day, run_ingest
from landfall.session import scratch_database

T = dt.datetime


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def db(spark):
    return scratch_database(spark, "landing_test")


def test_create_keeps_ods_date_a_string(spark, db):
    df = spark.createDataFrame([(1, "a", "2024-01-01")], "id int, v string, ods_date string")
    out = landing.land_create(df, f"`{db}`.`t`")
    assert dict(out.dtypes)["ods_date"] == "string"
    with pytest.raises(landing.LandingError):
        landing.land_create(df, f"`{db}`.`t`")


def test_overwrite_day_replaces_only_that_day(spark, db):
    table = f"`{db}`.`t`"
    landing.land_create(spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "id int, ods_date string"), table)
    rows = spark.createDataFrame([(7,), (8,)], "id int")
    landing.overwrite_day(rows, table, "2024-01-02")
    landing.overwrite_day(rows, table, "2024-01-02")
    assert _rows(spark.table(table), "id", "ods_date") == [(1, "2024-01-01"), (7, "2024-01-02"), (8, "2024-01-02")]
    with pytest.raises(landing.LandingError):
        landing.overwrite_day(rows, table, "2024-01-01")
    landing.overwrite_day(rows.limit(0), table, "2024-01-02")
    assert _rows(spark.table(table), "id", "ods_date") == [(1, "2024-01-01")]


def test_missing_landing_column_fails_before_writing(spark, db):
    table = f"`{db}`.`t`"
    landing.land_create(spark.createDataFrame([(1, "x", "2024-01-01")], "id int, v string, ods_date string"), table)
    with pytest.raises(landing.LandingError):
        landing.overwrite_day(spark.createDataFrame([(2,)], "id int"), table, "2024-01-02")
    assert spark.table(table).count() == 1


def test_subpartitions_are_cleared_with_their_day(spark, db):
    table = f"`{db}`.`s`"
    schema = spark.createDataFrame([], "id int, area string").schema
    landing.land_create_empty(spark, schema, table, sub_partitions=("area",))
    landing.overwrite_day(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, area string"), table, "d1")
    landing.overwrite_day(spark.createDataFrame([(4, "c")], "id int, area string"), table, "d2")
    landing.overwrite_day(spark.createDataFrame([(5, "a")], "id int, area string"), table, "d1", force=True)
    assert _rows(spark.table(table), "id", "area", "ods_date") == [(4, "c", "d2"), (5, "a", "d1")]


def test_repair_day(spark, db):
    table = f"`{db}`.`r`"
    landing.land_create(spark.createDataFrame([(1, "d1"), (1, "d1"), (2, "d1"), (3, "d2")], "id int, ods_date string"),
                        table)
    repair_day(spark, table, "d1")
    assert _rows(spark.table(table), "id", "ods_date") == [(1, "d1"), (2, "d1"), (3, "d2")]


def test_load_table(spark, db):
    src = spark.createDataFrame([(1, T(2024, 1, 1, 10)), (2, None), (3, T(2024, 1, 2, 1)), (4, T(2024, 1, 2, 3))],
                                "id bigint, ts timestamp_ntz")
    metrics = f"`{db}`.`run_metric`"
    snap = IngestTask("snap", Mode.COMPLETE, f"`{db}`.`snap`")
    run_ingest(spark, snap, src, "2024-01-02 02:00:00", metrics)
    run_ingest(spark, snap, src, "2024-01-02 02:00:00", metrics)
    assert spark.table(snap.landing_table).count() == 4
    hist = IngestTask("hist", Mode.UPDATE, f"`{db}`.`hist`", time_column="ts")
    first = run_ingest(spark, hist, src, "2024-01-02 02:00:00", metrics)
    assert first.action == "history"
    assert _rows(spark.table(hist.landing_table), "id", "ods_date") == [
        (1, "2024-01-01"), (2, "2023-12-31"), (3, "2024-01-02")]
    delta = run_ingest(spark, hist, src, "2024-01-03 02:00:00", metrics)
    assert delta.action == "delta" and delta.rows == 1
    assert _rows(spark.table(hist.landing_table).filter("ods_date = '2024-01-03'"), "id") == [(4,)]
    window = IngestTask("win", Mode.APPEND, f"`{db}`.`win`", time_column="ts", ignore_history=True)
    assert run_ingest(spark, window, src, "2024-01-02 02:00:00", metrics).action == "window"
    assert _rows(spark.table(window.landing_table), "id", "ods_date") == [(1, "2024-01-02"), (3, "2024-01-02")]
    ledger = spark.table(metrics).collect()
    assert len(ledger) == 5
    assert all(r.completion_time >= r.submission_time and r.elapsed_seconds >= 0 for r in ledger)
    assert sorted(r.output_rows for r in ledger) == [1, 2, 3, 4, 4]


def test_an_empty_string_as_partition_value_is_refused_before_writing(spark, db):
    table = f"`{db}`.`areas`"
    rows = lambda *areas: spark.createDataFrame([(1, a) for a in areas], "id int, area string")
    landing.land_create_empty(spark, rows("a").schema, table, sub_partitions=("area",))
    landing.overwrite_day(rows("a", None), table, "2024-01-01")
    with pytest.raises(landing.LandingError):
        landing.overwrite_day(rows("b", ""), table, "2024-01-01")
    assert {r.area for r in spark.table(table).collect()} == {"a", None}
