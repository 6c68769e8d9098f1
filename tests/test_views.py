"""Current views and history analyses on small built rows."""

import datetime as dt

from landfall.operators import views


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_per_key_keeps_ties_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (2, 5, "c"), (2, 5, "d"), (3, None, "e"), (None, 9, "f"), (4, None, "g"),
         (4, 3, "h")], "k int, ts int, v string")
    out = views.latest_per_key(df, ["k"], "ts")
    assert out.columns == ["k", "ts", "v"]
    assert sorted(r.v for r in out.collect()) == ["b", "c", "d", "h"]


def test_latest_per_key_keeps_repeated_rows(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 5, "x"), (1, 4, "y")], "k int, ts int, v string")
    assert _rows(views.latest_per_key(df, ["k"], "ts"), "k", "v") == [(1, "x"), (1, "x")]


def test_latest_per_key_plans_a_partial_limit(spark):
    df = spark.range(1000).selectExpr("id % 3 AS k", "id AS ts", "id AS v")
    plan = views.latest_per_key(df, ["k"], "ts")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_current_view_modes(spark):
    land = spark.createDataFrame(
        [(1, 1, "2024-01-01"), (1, 2, "2024-01-02"), (2, 1, "2024-01-02")], "k int, ts int, ods_date string")
    assert views.current_view(land, "APPEND").count() == 3
    assert views.current_view(land, "COMPLETE", as_of_day="2024-01-02").count() == 2
    assert views.current_view(land, "COMPLETE", as_of_day="2024-01-03").count() == 0
    assert _rows(views.current_view(land, "UPDATE", ["k"], "ts"), "k", "ts") == [(1, 2), (2, 1)]
    assert _rows(views.view_as_of(land, ["k"], "ts", "2024-01-01"), "k", "ts") == [(1, 1)]


def test_late_row_in_newer_partition_does_not_win(spark):
    land = spark.createDataFrame([(1, 5, "2024-01-01"), (1, 3, "2024-01-05")], "k int, ts int, ods_date string")
    assert _rows(views.current_view(land, "UPDATE", ["k"], "ts"), "k", "ts") == [(1, 5)]


def test_validity_intervals_brute_force(spark):
    t = dt.datetime
    rows = [(1, "a", t(2024, 1, 1, 10)), (1, "b", t(2024, 1, 1, 12)), (1, "c", t(2024, 1, 3)),
            (1, "c2", t(2024, 1, 3)), (2, "z", t(2024, 1, 2)), (1, "a", t(2024, 1, 1, 10)), (None, "n", t(2024, 1, 1))]
    df = spark.createDataFrame([(k, v, ts, "d") for k, v, ts in rows], "k int, v string, ts timestamp_ntz, ods_date string")
    out = views.validity_intervals(df, "k", "ts", ["k", "v", "ts"])
    got = sorted((r.k, r.v, r.valid_from, r.valid_to, r.is_current) for r in out.collect())
    want = []
    for k, v, ts in sorted(set(r for r in rows if r[0] is not None)):
        later = [x[2] for x in rows if x[0] == k and x[2] > ts]
        nxt = min(later) if later else None
        want.append((k, v, ts, nxt, nxt is None))
    assert got == sorted(want)


def test_change_feed_counts(spark):
    cols = ["k", "v"]
    df = spark.createDataFrame(
        [(1, "a", "d1"), (1, "a", "d1"), (2, "b", "d1"), (1, "a", "d2"), (1, "b", "d2"), (3, "c", "d2")],
        "k int, v string, ods_date string")
    out = {(r.ods_date, r.change_kind): r.n_rows for r in views.change_feed(df, "k", cols).collect()}
    assert out == {("d1", "new_key"): 2, ("d1", "repeat"): 1, ("d2", "repeat"): 1, ("d2", "changed"): 1,
                   ("d2", "new_key"): 1}


def test_replay_daily_brute_force(spark):
    rows = [(1, 1, "d1"), (2, 1, "d1"), (1, 2, "d2"), (1, 2, "d2"), (2, 0, "d2"), (3, 5, "d3"), (2, 1, "d3")]
    df = spark.createDataFrame(rows, "k int, ts int, ods_date string")
    out = {r.ods_date: (r.live_keys, r.changed_keys) for r in views.replay_daily(df, "k", "ts", ["k", "ts"]).collect()}

    def state(day):
        seen = [r for r in rows if r[2] <= day]
        top = {}
        for k, ts, _ in seen:
            top[k] = max(top.get(k, ts), ts)
        return {k: {(kk, tt) for kk, tt, _ in seen if kk == k and tt == m} for k, m in top.items()}

    days = ["d1", "d2", "d3"]
    want = {}
    for i, d in enumerate(days):
        now, before = state(d), state(days[i - 1]) if i else {}
        want[d] = (len(now), sum(1 for k in now if now[k] != before.get(k)))
    assert out == want


def test_reconcile(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    view = spark.createDataFrame([(1, "a"), (2, "x"), (3, None), (4, "d")], "k int, v string")
    out = dict((r.k, r.diff) for r in views.reconcile(src, view, "k", ["k", "v"]).collect())
    assert out == {2: "changed", 4: "missing_in_source"}
