"""Export alignment, upserts and catalog sinks on small built rows."""

import pytest

from landfall.operators import export


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def target(spark):
    return spark.createDataFrame([(1, "a", "n1"), (2, "b", "n2"), (2, "c", "n3"), (3, "d", "n4")],
                                 "K int, V string, NOTE string")


@pytest.fixture()
def batch(spark):
    return spark.createDataFrame([(1, None, 0), (2, "x", 0), (4, "y", 0), (None, "z", 0)],
                                 "k int, v string, extra int")


def test_align_to_target(target, batch):
    aligned = export.align_to_target(batch, target.columns)
    assert aligned.columns == ["K", "V"]


def test_upsert_any_key(target, batch):
    out = export.upsert_result(target, export.align_to_target(batch, target.columns), ["K"])
    assert _rows(out) == _rows(target.sparkSession.createDataFrame(
        [(1, None, "n1"), (2, "x", "n2"), (2, "x", "n3"), (3, "d", "n4"), (4, "y", None), (None, "z", None)],
        target.schema))


def test_upsert_unique(spark, batch):
    tgt = spark.createDataFrame([(1, "a", "n1"), (2, "b", "n2"), (3, "d", "n4")], "K int, V string, NOTE string")
    rows = export.align_to_target(batch.filter("k IS NOT NULL"), tgt.columns)
    out = export.upsert_result(tgt, rows, ["K"])
    assert _rows(out) == [(1, None, "n1"), (2, "x", "n2"), (3, "d", "n4"), (4, "y", None)]
    again = export.upsert_result(out, rows, ["K"])
    assert _rows(again) == _rows(out)


def test_one_per_key_picks_latest(spark):
    df = spark.createDataFrame([(1, 5, "old"), (1, 9, "new"), (1, None, "none"), (2, 1, "only")],
                               "k int, ts int, v string")
    assert sorted((r.k, r.v) for r in export.one_per_key(df, ["k"], "ts").collect()) == [(1, "new"), (2, "only")]


def test_batch_conflicts_and_preview(spark):
    batch = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (2, 3, "x"), (2, 3, "x"), (3, 1, "p"), (3, 2, "q"),
                                   (4, 1, "new"), (None, 1, "z")], "K int, T int, V string")
    conflicts = {r.K: (r.n_rows, r.n_distinct, r.unresolved) for r in export.batch_conflicts(batch, "K", "T").collect()}
    assert conflicts == {1: (2, 2, True), 2: (2, 1, False), 3: (2, 2, False)}
    tgt = spark.createDataFrame([(2, 3, "x"), (3, 1, "p")], "K int, T int, V string")
    actions = {r.K: r.action for r in export.upsert_preview(tgt, batch, "K", "T").collect()}
    assert actions == {1: "conflict", 2: "unchanged", 3: "update", 4: "insert"}


def test_resolve_keys(spark):
    tasks = spark.createDataFrame(
        [(1, "db", "t", '["ID"]'), (2, "db", "t", None), (3, "db", "u", "[]"), (4, "db", "t", "[id]"),
         (5, "DB", "T", '[ "a", "b" ]'), (6, "db", "t", '[1]')],
        "id long, sink_db string, sink_table string, pks string")
    key_sets = spark.createDataFrame([("db", "t", ["id"]), ("db", "t", ["a", "b"])],
                                     "_lf_db string, _lf_table string, _lf_set array<string>")
    pks = spark.createDataFrame([("db", "t", ["id"])], "_lf_db string, _lf_table string, pk_columns array<string>")
    out = {r.id: (r["keys"], r.key_source, r.constrained) for r in export.resolve_keys(tasks, key_sets, pks).collect()}
    assert out == {1: (["ID"], "config", True), 2: (["id"], "primary_key", True), 3: ([], "none", False),
                   4: (None, "invalid", None), 5: (["a", "b"], "config", True), 6: (None, "invalid", None)}


def test_upsert_keeps_null_key_target_rows(spark):
    tgt = spark.createDataFrame([(None, "orphan", "n0"), (1, "a", "n1"), (1, "a2", "n1b")], "K int, V string, NOTE string")
    batch = spark.createDataFrame([(1, "new"), (None, "null-key")], "K int, V string")
    out = export.upsert_result(tgt, batch, ["K"])
    assert _rows(out) == _rows(spark.createDataFrame(
        [(None, "orphan", "n0"), (1, "new", "n1"), (1, "new", "n1b"), (None, "null-key", None)], tgt.schema))
