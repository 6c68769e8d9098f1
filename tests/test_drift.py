"""Schema drift, severity and alert merging on small built catalogs."""

from landfall.operators import drift

INTEGER, BIGINT, VARCHAR, DOUBLE, DATE = 4, -5, 12, 8, 91
COLS = "task_id bigint, side string, db_name string, table_name string, ordinal int, column_name string, " \
       "type_code int, type_name string, comment string"


def _meta(spark, rows):
    return spark.createDataFrame([(t, s, "db", f"t{t}", o, n, c, tn, None) for t, s, o, n, c, tn in rows], COLS)


CASES = [
    # task 1: ID INTEGER vs id BIGINT (+ ods_date): clean
    (1, "source", 1, "ID", INTEGER, "INTEGER"), (1, "landing", 1, "id", BIGINT, "BIGINT"),
    (1, "landing", 2, "ods_date", VARCHAR, "VARCHAR"),
    # task 2: x INTEGER vs x DOUBLE: clean (INTEGER is also real)
    (2, "source", 1, "x", INTEGER, "INTEGER"), (2, "landing", 1, "x", DOUBLE, "DOUBLE"),
    # task 3: x BIGINT vs x DOUBLE: unmatched on both sides
    (3, "source", 1, "x", BIGINT, "BIGINT"), (3, "landing", 1, "x", DOUBLE, "DOUBLE"),
    # task 4: a new source column only
    (4, "source", 1, "id", INTEGER, "INTEGER"), (4, "source", 2, "n", VARCHAR, "VARCHAR"),
    (4, "landing", 1, "id", INTEGER, "INTEGER"),
    # task 5: a landing column the source lost
    (5, "source", 1, "id", INTEGER, "INTEGER"), (5, "landing", 1, "id", INTEGER, "INTEGER"),
    (5, "landing", 2, "gone", DATE, "DATE"),
    # task 6: no landing side yet, not assessed
    (6, "source", 1, "q", INTEGER, "INTEGER"),
]


def test_drift_and_severity(spark):
    meta = _meta(spark, CASES + [CASES[0]])
    found = sorted((r.task_id, r.side, r.column_name) for r in drift.schema_drift(meta).collect())
    assert found == [(3, "landing", "x"), (3, "source", "x"), (4, "source", "n"), (5, "landing", "gone")]
    sev = {r.task_id: (r.level, r.source_unmatched, r.landing_unmatched)
           for r in drift.drift_severity(meta).collect()}
    assert sev == {3: (0, ["x BIGINT"], ["x DOUBLE"]), 4: (1, ["n VARCHAR"], []), 5: (0, [], ["gone DATE"])}


def test_alert_merge(spark):
    meta = _meta(spark, CASES)
    alerts = spark.createDataFrame(
        [(10, 1, "SCHEMA_NOT_MATCH", 1, "old1"), (11, 1, "SCHEMA_NOT_MATCH", 3, "old3"),
         (12, 0, "SCHEMA_NOT_MATCH", 4, "old4"), (13, 0, "RUN_FAILED", 1, None),
         (14, 1, "SCHEMA_NOT_MATCH", 6, "unassessed"), (15, 1, "SCHEMA_NOT_MATCH", 99, "orphan")],
        "id bigint, level tinyint, type string, batch_task_id bigint, msg string")
    out = drift.reconcile_alerts(alerts, drift.drift_severity(meta), drift.assessed_tasks(meta))
    rows = {(r.type, r.batch_task_id): (r.id, r.level, r.msg) for r in out.collect()}
    assert ("SCHEMA_NOT_MATCH", 1) not in rows
    assert rows[("RUN_FAILED", 1)] == (13, 0, None)
    assert rows[("SCHEMA_NOT_MATCH", 3)][:2] == (11, 0) and "x BIGINT" in rows[("SCHEMA_NOT_MATCH", 3)][2]
    assert rows[("SCHEMA_NOT_MATCH", 4)] == (12, 0, "old4")
    new = rows[("SCHEMA_NOT_MATCH", 5)]
    assert new[0] > 15 and new[1] == 0 and "gone DATE" in new[2]
    assert rows[("SCHEMA_NOT_MATCH", 6)] == (14, 1, "unassessed")
    assert rows[("SCHEMA_NOT_MATCH", 99)] == (15, 1, "orphan")
    assert out.count() == 6


def test_key_constraints_and_split_plan(spark):
    cons = spark.createDataFrame(
        [("db", "t1", "PRIMARY", "PRIMARY KEY", "ID", 1), ("db", "t2", "PRIMARY", "PRIMARY KEY", "b", 2),
         ("db", "t2", "PRIMARY", "PRIMARY KEY", "a", 1), ("db", "t2", "fk", "FOREIGN KEY", "u", 1),
         ("db", "t1", "PRIMARY", "PRIMARY KEY", "ID", 1)],
        "db_name string, table_name string, constraint_name string, constraint_type string, column_name string, "
        "position int")
    keys = {(r.table_name, r.constraint_name): (r.columns, r.is_key) for r in drift.key_constraints(cons).collect()}
    assert keys == {("t1", "PRIMARY"): (["ID"], True), ("t2", "PRIMARY"): (["a", "b"], True),
                    ("t2", "fk"): (["u"], False)}
    tasks = spark.createDataFrame([(1, "DB", "T1"), (2, "db", "t2"), (3, "db", "t3")],
                                  "id bigint, source_db string, source_table string")
    meta = _meta(spark, [(1, "source", 1, "id", BIGINT, "BIGINT"), (2, "source", 1, "a", VARCHAR, "VARCHAR"),
                         (2, "source", 2, "b", INTEGER, "INTEGER")])
    plan = {r.task_id: (r.strategy, r.key_columns) for r in drift.split_strategy_plan(tasks, meta, cons).collect()}
    assert plan == {1: ("range", ["ID"]), 2: ("hash", ["a", "b"]), 3: ("none", [])}


def test_live_warehouse_inventory_feeds_drift(spark):
    from pyspark.sql import functions as F

    from landfall.operators import landing
    from landfall.session import scratch_database
    from landfall.sources.catalog import type_code_sql, warehouse_columns

    db = scratch_database(spark, "inventory")
    landing.land_create(spark.createDataFrame([(1, "a", 2.5, "2024-01-01")], "id bigint, name string, score double, "
                                              "ods_date string"), f"`{db}`.`orders`")
    inv = warehouse_columns(spark, [db])
    cols = sorted((r.ordinal, r.column_name, r.type_code, r.type_name) for r in inv.collect())
    assert cols == [(1, "id", BIGINT, "BIGINT"), (2, "name", VARCHAR, "VARCHAR"), (3, "score", DOUBLE, "DOUBLE"),
                    (4, "ods_date", VARCHAR, "VARCHAR")]
    names = spark.createDataFrame([("int",), ("VARCHAR2",), ("datetime",), ("geometry",)], "t string")
    codes = [r.c for r in names.select(F.expr(type_code_sql("t")).alias("c")).collect()]
    assert codes == [INTEGER, VARCHAR, 93, 1111]
    source = _meta(spark, [(1, "source", 1, "ID", INTEGER, "INT"), (1, "source", 2, "name", VARCHAR, "VARCHAR"),
                           (1, "source", 3, "score", DOUBLE, "DOUBLE"), (1, "source", 4, "added", DATE, "DATE")])
    landed = inv.selectExpr("CAST(1 AS BIGINT) AS task_id", "side", "db_name", "table_name", "ordinal",
                            "column_name", "type_code", "type_name", "comment")
    found = sorted((r.side, r.column_name) for r in drift.schema_drift(source.unionByName(landed)).collect())
    assert found == [("source", "added")]
