"""Streams over built files: results equal the batch answer, and a restart neither loses nor repeats rows."""

import datetime as dt

from pyspark.sql import functions as F

from landfall.operators import views
from landfall.session import scratch_database, scratch_path
from landfall.streaming import current_view, ingest, runs

T = dt.datetime


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_landing_restart(spark):
    schema = "id bigint, ts timestamp_ntz"
    folder, landed, held, ck = (scratch_path(spark, n) for n in ("in", "landed", "held", "ck"))
    first = spark.createDataFrame([(1, T(2024, 1, 2, 5)), (2, None), (3, T(2024, 1, 3))], schema)
    # Row 4 arrives late: its time is older than rows already landed.
    second = spark.createDataFrame([(4, T(2023, 12, 30, 23, 59)), (5, T(2024, 1, 3, 1)), (6, None)], schema)
    first.coalesce(1).write.mode("append").parquet(folder)
    ingest.stream_land_append(spark, folder, first.schema, "ts", landed, held, ck)
    ingest.stream_land_append(spark, folder, first.schema, "ts", landed, held, ck)
    second.coalesce(1).write.mode("append").parquet(folder)
    ingest.stream_land_append(spark, folder, first.schema, "ts", landed, held, ck)
    got = sorted((r.id, r.ods_date) for r in ingest.read_landed(spark, landed, first.schema).collect())
    assert got == [(1, "2024-01-02"), (3, "2024-01-03"), (4, "2023-12-30"), (5, "2024-01-03")]
    assert sorted(r.id for r in ingest.read_quarantined(spark, held, first.schema).collect()) == [2, 6]


def test_stream_current_view_equals_batch(spark):
    schema = "k bigint, ts int, v string, ods_date string"
    rows = [(1, 1, "a", "d1"), (2, 5, "b", "d1"), (1, 3, "c", "d2"), (2, 5, "b2", "d2"), (1, 2, "late", "d3"),
            (3, 1, "x", "d3"), (None, 9, "n", "d3"), (3, 1, "x", "d4")]
    df = spark.createDataFrame(rows, schema)
    folder, location, ck = (scratch_path(spark, n) for n in ("in", "view", "ck"))
    table = f"`{scratch_database(spark, 'stream_view')}`.`view`"
    for day in ["d1", "d2"]:
        df.filter(F.col("ods_date") == day).coalesce(1).write.mode("append").parquet(folder)
    current_view.stream_current_view(spark, folder, df.schema, ["k"], "ts", table, location, ck)
    for day in ["d3", "d4"]:
        df.filter(F.col("ods_date") == day).coalesce(1).write.mode("append").parquet(folder)
    current_view.stream_current_view(spark, folder, df.schema, ["k"], "ts", table, location, ck)
    got = current_view.read_view(spark, table)
    assert _rows(got) == _rows(views.latest_per_key(df, ["k"], "ts"))


def test_stream_run_reports(spark):
    log_schema = "id bigint, task_id bigint, task_kind string, state string, content string, ts timestamp_ntz"
    log = spark.createDataFrame([(i, i % 3, "ingest", "failure" if i % 2 else "success", None,
                                  T(2024, 1, 1) + dt.timedelta(minutes=i)) for i in range(20)], log_schema)
    folder, location, ck = (scratch_path(spark, n) for n in ("log", "fail", "ck"))
    table = f"`{scratch_database(spark, 'failures')}`.`counts`"
    log.filter("id < 10").coalesce(1).write.mode("append").parquet(folder)
    runs.stream_failure_counts(spark, folder, log.schema, table, location, ck)
    log.filter("id >= 10").coalesce(1).write.mode("append").parquet(folder)
    runs.stream_failure_counts(spark, folder, log.schema, table, location, ck)
    want = (log.filter("state = 'failure'").groupBy("task_kind", "task_id")
            .agg(F.count(F.lit(1)).alias("failures"), F.max("ts").alias("last_failure")))
    assert _rows(spark.table(table)) == _rows(want)

    m_schema = ("id bigint, name string, submission_time timestamp_ntz, completion_time timestamp_ntz, "
                "elapsed_seconds bigint, input_rows bigint, input_data bigint, output_rows bigint, output_data bigint")
    # Completion times arrive up to two minutes out of order.
    times = [T(2024, 1, 1, 0, 58), T(2024, 1, 1, 1, 1), T(2024, 1, 1, 0, 59), T(2024, 1, 1, 1, 59),
             T(2024, 1, 1, 2, 1), T(2024, 1, 1, 1, 59, 30)]
    metrics = spark.createDataFrame([(i, "t", t, t, 1, 10 * i, 0, i, 0) for i, t in enumerate(times)], m_schema)
    folder, location, ck = (scratch_path(spark, n) for n in ("m", "hourly", "ck2"))
    table = f"`{scratch_database(spark, 'hourly')}`.`totals`"
    for lo, hi in [(0, 2), (2, 4), (4, 6)]:
        metrics.filter(f"id >= {lo} AND id < {hi}").coalesce(1).write.mode("append").parquet(folder)
        runs.stream_hourly_totals(spark, folder, metrics.schema, table, location, ck)
    got = {r.window_start: (r.runs, r.input_rows, r.output_rows) for r in spark.table(table).collect()}
    assert got == {T(2024, 1, 1, 0): (2, 20, 2), T(2024, 1, 1, 1): (3, 90, 9), T(2024, 1, 1, 2): (1, 40, 4)}


def test_replayed_view_batch_changes_nothing(spark):
    from landfall.streaming.changes import batches, changes_table

    schema = "k bigint, ts int, v string"
    b0 = spark.createDataFrame([(1, 1, "a"), (2, 2, "b"), (3, 3, "c")], schema)
    b1 = spark.createDataFrame([(1, 5, "a2"), (2, 2, "b-tie"), (3, 1, "old")], schema)
    b2 = spark.createDataFrame([(1, 4, "late"), (4, 1, "d")], schema)
    table = f"`{scratch_database(spark, 'replay')}`.`view`"
    current_view.create_view(spark, table, b0.schema, ["k"], "ts", scratch_path(spark, "view"))
    current_view.apply_batch(b0, 0, table, ["k"], "ts")
    current_view.apply_batch(b1, 1, table, ["k"], "ts")
    once = _rows(current_view.read_view(spark, table))
    current_view.apply_batch(b1, 1, table, ["k"], "ts")
    assert _rows(current_view.read_view(spark, table)) == once
    assert once == [(1, 5, "a2"), (2, 2, "b"), (2, 2, "b-tie"), (3, 3, "c")]
    assert spark.table(changes_table(table)).count() == 6  # a batch writes its own rows alone

    current_view.compact_view(spark, table)
    assert _rows(current_view.read_view(spark, table)) == once == _rows(spark.table(table))
    current_view.apply_batch(b1, 1, table, ["k"], "ts")  # replayed after it was folded
    current_view.apply_batch(b2, 2, table, ["k"], "ts")
    current_view.compact_view(spark, table)
    assert _rows(current_view.read_view(spark, table)) == [*once, (4, 1, "d")]
    assert batches(spark, table) == [2]
