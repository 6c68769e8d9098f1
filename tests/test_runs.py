"""Run reports checked against brute force on built run logs."""

import datetime as dt

import numpy as np

from landfall.operators import runs

T = dt.datetime


def test_health_streak_brute_force(spark):
    log = [(1, 7, "ingest", "success", T(2024, 1, 1)), (2, 7, "ingest", "failure", T(2024, 1, 2)),
           (3, 7, "ingest", "failure", T(2024, 1, 2)), (4, 7, "ingest", "failure", T(2024, 1, 3)),
           (5, 8, "ingest", "failure", T(2024, 1, 1)), (6, 8, "ingest", "success", T(2024, 1, 2)),
           (7, 9, "export", "failure", T(2024, 1, 1)), (8, 9, "export", None, T(2024, 1, 2)),
           (9, 9, "export", "failure", T(2024, 1, 2))]
    df = spark.createDataFrame(log, "id bigint, task_id bigint, task_kind string, state string, ts timestamp_ntz")
    got = {(r.task_kind, r.task_id): (r.runs, r.failures, r.last_state, r.failing_streak)
           for r in runs.run_health(df).collect()}
    want = {}
    for key in {(k, t) for _, t, k, _, _ in log}:
        rows = sorted([r for r in log if (r[2], r[1]) == key], key=lambda r: (r[4], r[0]), reverse=True)
        streak = 0
        for r in rows:
            if r[3] != "failure":
                break
            streak += 1
        want[key] = (len(rows), sum(r[3] == "failure" for r in rows), rows[0][3], streak)
    assert got == want


def test_recent_logs_top_ten(spark):
    df = spark.createDataFrame([(i, 1, "ingest", "success", T(2024, 1, 1) + dt.timedelta(hours=i % 7))
                                for i in range(30)], "id bigint, task_id bigint, task_kind string, state string, "
                               "ts timestamp_ntz")
    got = sorted(r.id for r in runs.recent_logs(df, 10).collect())
    want = sorted(sorted(range(30), key=lambda i: (i % 7, i), reverse=True)[:10])
    assert got == want


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x1 = rng.integers(0, 10 ** 6, 500)
    x2 = x1 * 120 + rng.integers(0, 10 ** 7, 500)
    y = 3 + x1 * 2e-4 + x2 * 1e-6 + rng.normal(0, 1, 500)
    df = spark.createDataFrame([(int(a), int(b), float(c)) for a, b, c in zip(x1, x2, y)], "a bigint, b bigint, y double")
    fit = dict(runs.fit_linear(df, "y", ["a", "b"]))
    design = np.c_[np.ones(500), x1, x2].astype(float)
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose([fit["intercept"], fit["a"], fit["b"]], coef, rtol=1e-6, atol=1e-9)


def test_since_midnight(spark):
    df = spark.createDataFrame([(1, T(2025, 12, 30, 23, 59, 59), 5), (2, T(2025, 12, 31), 7), (3, T(2026, 1, 2), 1)],
                               "id bigint, submission_time timestamp_ntz, elapsed_seconds bigint")
    assert sorted(r.id for r in runs.since_midnight(df, "2025-12-31").collect()) == [2, 3]
    row = runs.since_midnight_summary(df, "2026-02-01").first()
    assert (row.runs, row.total_seconds) == (0, None)
