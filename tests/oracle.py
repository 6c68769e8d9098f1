"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["src_member", "src_trade", "ods_member", "tgt_member_pk", "tgt_member_any", "ingest_task",
          "export_task", "sync_ingest_task", "sync_export_task", "target_column", "storage_file", "column_meta", "key_constraint", "run_log", "run_metric", "alert"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return rows_of(duck(data_dir).sql(sql).fetchall())


def assert_same(df, data_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = sql_rows(data_dir, sql)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}; "
            f"only spark {sorted(gs - ws, key=repr)[:5]}; only sql {sorted(ws - gs, key=repr)[:5]}")
