"""Jobs whose result has no exact SQL form, checked against brute force over the same tables."""

import datetime as dt
import os

import duckdb
import numpy as np
from landfall.jobs import catalog, landing, runs


def _table(data_dir, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")


def test_run_quantiles_ranks(spark, sf_dir):
    got = {r.run_date: (r.p50, r.p95) for r in runs.approx_run_quantiles(spark, sf_dir).collect()}
    rows = _table(sf_dir, "run_metric").fetchall()
    by_day = {}
    for r in rows:
        by_day.setdefault(r[2].date(), []).append(r[4])
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, v in zip((0.5, 0.95), got[day]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= slack + 1


def test_elapsed_model_is_least_squares(spark, sf_dir):
    got = {r.term: r.estimate for r in runs.run_elapsed_model(spark, sf_dir).collect()}
    data = _table(sf_dir, "run_metric").fetchnumpy()
    design = np.c_[np.ones(len(data["input_rows"])), data["input_rows"], data["input_data"]].astype(float)
    coef = np.linalg.lstsq(design, data["elapsed_seconds"].astype(float), rcond=None)[0]
    assert np.allclose([got["intercept"], got["input_rows"], got["input_data"]], coef, rtol=1e-6, atol=1e-9)


def test_registry_plan(spark, sf_dir):
    got = {r.task_id: (r.landing_exists, r.action) for r in catalog.ingest_task_entry(spark, sf_dir).collect()}
    landed = {r[0] for r in _table(sf_dir, "column_meta").filter("side = 'landing'").select("task_id").fetchall()}
    for task_id, mode in _table(sf_dir, "ingest_task").select("id, upper(trim(mode))").fetchall():
        exists = task_id in landed
        action = "snapshot" if mode == "COMPLETE" else ("delta" if exists else "history")
        assert got[task_id] == (exists, action)


def test_metrics_ledger_row(spark, small_dir):
    rows = landing.run_metrics_ledger(spark, small_dir).collect()
    assert len(rows) == 1
    row = rows[0]
    moved = landing.ingest_delta(spark, small_dir).count()
    assert row.name == "ods_member_delta"
    assert row.input_rows == row.output_rows == moved
    assert row.completion_time >= row.submission_time
    assert row.elapsed_seconds == int((row.completion_time - row.submission_time).total_seconds())
    assert row.input_data >= 0 and row.output_data >= 0
    if moved == 0:
        assert row.input_data == 0 and row.output_data == 0
