"""Export jobs: preparing and writing warehouse batches into export targets.

The targets are copied from ``data_dir`` into a fresh scratch catalog database
(the export then writes into that copy, never into the inputs) and each job
returns the target as read back after the write.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import drift, export
from landfall.plans.entry import open_export_rows
from landfall.plans.export import ExportTask, run_export
from landfall.plans.mirror import mirror_snapshot, read_mirror
from landfall.session import scratch_database, scratch_path
from landfall.sinks import catalog
from landfall.sources.files import read_table

log = logging.getLogger(__name__)

BATCH_DAY = "2025-12-31"
AS_OF = "2026-01-01"
MACRO_PREDICATE = "ods_date>=date('yyyy-MM-01') and ods_date<=date('yyyy-MM-dd')"
SCAN_PREDICATE = "status = 'active' AND ods_date >= '2025-12-25'"
ROWS_TASK = "member_report"

_BATCH_ANY = (f"SELECT member_id AS Member_Id, nick_name AS NICK_NAME, area_code, balance AS Balance, "
              f"status AS STATUS, update_time AS UPDATE_TIME FROM ods_member WHERE ods_date = '{BATCH_DAY}'")
_BATCH_PK = (f"SELECT member_id AS MEMBER_ID, nick_name AS Nick_Name, area_code AS AREA_CODE, "
             f"member_level AS Member_Level, balance AS BALANCE, update_time AS UPDATE_TIME "
             f"FROM ods_member WHERE ods_date = '{BATCH_DAY}'")

ALIGN_TO_TARGET_SQL = ("SELECT member_id AS MEMBER_ID, nick_name AS Nick_Name, area_code AS AREA_CODE, "
                       "member_level AS Member_Level, balance AS BALANCE, update_time AS UPDATE_TIME FROM ods_member")

DATE_MACRO_FILTER_SQL = "SELECT * FROM ods_member WHERE ods_date >= '2025-12-01' AND ods_date <= '2025-12-31'"

WAREHOUSE_SCAN_SQL = f"SELECT * FROM ods_member WHERE {SCAN_PREDICATE}"

EXPORT_TASK_ROWS_SQL = "SELECT * FROM ods_member WHERE ods_date = '2025-12-25' AND status = 'active'"

EXPORT_APPEND_SQL = f"""
SELECT * FROM tgt_member_any
UNION ALL
SELECT Member_Id, NICK_NAME, area_code, Balance, STATUS, UPDATE_TIME, NULL AS NOTE FROM ({_BATCH_ANY})
"""

REPLACED_TARGET_SQL = f"SELECT Member_Id, NICK_NAME, area_code, Balance, STATUS, UPDATE_TIME, NULL AS NOTE FROM ({_BATCH_ANY})"

UPSERT_UNIQUE_SQL = f"""
WITH b AS (
  SELECT * FROM ({_BATCH_PK})
  QUALIFY row_number() OVER (PARTITION BY MEMBER_ID ORDER BY UPDATE_TIME DESC NULLS LAST,
    Nick_Name ASC NULLS FIRST, AREA_CODE ASC NULLS FIRST, Member_Level ASC NULLS FIRST,
    BALANCE ASC NULLS FIRST) = 1)
SELECT t.MEMBER_ID,
       CASE WHEN b.MEMBER_ID IS NULL THEN t.Nick_Name ELSE b.Nick_Name END AS Nick_Name,
       CASE WHEN b.MEMBER_ID IS NULL THEN t.AREA_CODE ELSE b.AREA_CODE END AS AREA_CODE,
       CASE WHEN b.MEMBER_ID IS NULL THEN t.BALANCE ELSE b.BALANCE END AS BALANCE,
       CASE WHEN b.MEMBER_ID IS NULL THEN t.Member_Level ELSE b.Member_Level END AS Member_Level,
       CASE WHEN b.MEMBER_ID IS NULL THEN t.UPDATE_TIME ELSE b.UPDATE_TIME END AS UPDATE_TIME,
       t.SYNC_NOTE
FROM tgt_member_pk t LEFT JOIN b ON t.MEMBER_ID = b.MEMBER_ID
UNION ALL
SELECT MEMBER_ID, Nick_Name, AREA_CODE, BALANCE, Member_Level, UPDATE_TIME, NULL AS SYNC_NOTE FROM b
WHERE NOT EXISTS (SELECT 1 FROM tgt_member_pk t WHERE t.MEMBER_ID = b.MEMBER_ID)
"""

UPSERT_ANY_KEY_SQL = f"""
WITH b AS (
  SELECT * FROM ({_BATCH_ANY})
  QUALIFY row_number() OVER (PARTITION BY Member_Id ORDER BY UPDATE_TIME DESC NULLS LAST,
    NICK_NAME ASC NULLS FIRST, area_code ASC NULLS FIRST, Balance ASC NULLS FIRST,
    STATUS ASC NULLS FIRST) = 1)
SELECT t.Member_Id,
       CASE WHEN b.Member_Id IS NULL THEN t.NICK_NAME ELSE b.NICK_NAME END AS NICK_NAME,
       CASE WHEN b.Member_Id IS NULL THEN t.area_code ELSE b.area_code END AS area_code,
       CASE WHEN b.Member_Id IS NULL THEN t.Balance ELSE b.Balance END AS Balance,
       CASE WHEN b.Member_Id IS NULL THEN t.STATUS ELSE b.STATUS END AS STATUS,
       CASE WHEN b.Member_Id IS NULL THEN t.UPDATE_TIME ELSE b.UPDATE_TIME END AS UPDATE_TIME,
       t.NOTE
FROM tgt_member_any t LEFT JOIN b ON t.Member_Id = b.Member_Id
UNION ALL
SELECT Member_Id, NICK_NAME, area_code, Balance, STATUS, UPDATE_TIME, NULL AS NOTE FROM b
WHERE NOT EXISTS (SELECT 1 FROM tgt_member_any t WHERE t.Member_Id = b.Member_Id)
"""

UPSERT_BATCH_CONFLICTS_SQL = f"""
WITH b AS ({_BATCH_PK}),
r AS (SELECT *, rank() OVER (PARTITION BY MEMBER_ID ORDER BY UPDATE_TIME DESC) AS rk FROM b WHERE MEMBER_ID IS NOT NULL),
c AS (SELECT MEMBER_ID, count(*) AS n_rows,
             count(DISTINCT (Nick_Name, AREA_CODE, Member_Level, BALANCE, UPDATE_TIME)) AS n_distinct
      FROM r GROUP BY MEMBER_ID HAVING count(*) >= 2),
u AS (SELECT MEMBER_ID, count(DISTINCT (Nick_Name, AREA_CODE, Member_Level, BALANCE, UPDATE_TIME)) >= 2 AS unresolved
      FROM r WHERE rk = 1 GROUP BY MEMBER_ID)
SELECT c.MEMBER_ID, c.n_rows, c.n_distinct, coalesce(u.unresolved, false) AS unresolved
FROM c LEFT JOIN u ON u.MEMBER_ID = c.MEMBER_ID
"""

UPSERT_PREVIEW_SQL = f"""
WITH b AS ({_BATCH_PK}),
r AS (SELECT *, rank() OVER (PARTITION BY MEMBER_ID ORDER BY UPDATE_TIME DESC) AS rk FROM b WHERE MEMBER_ID IS NOT NULL),
w AS (SELECT MEMBER_ID, count(DISTINCT (Nick_Name, AREA_CODE, Member_Level, BALANCE, UPDATE_TIME)) AS n,
             any_value(Nick_Name) AS Nick_Name, any_value(AREA_CODE) AS AREA_CODE,
             any_value(Member_Level) AS Member_Level, any_value(BALANCE) AS BALANCE,
             any_value(UPDATE_TIME) AS UPDATE_TIME
      FROM r WHERE rk = 1 GROUP BY MEMBER_ID)
SELECT w.MEMBER_ID,
       CASE WHEN w.n >= 2 THEN 'conflict'
            WHEN NOT EXISTS (SELECT 1 FROM tgt_member_pk t WHERE t.MEMBER_ID = w.MEMBER_ID) THEN 'insert'
            WHEN NOT EXISTS (SELECT 1 FROM tgt_member_pk t WHERE t.MEMBER_ID = w.MEMBER_ID AND NOT (
                   t.Nick_Name IS NOT DISTINCT FROM w.Nick_Name AND t.AREA_CODE IS NOT DISTINCT FROM w.AREA_CODE
                   AND t.Member_Level IS NOT DISTINCT FROM w.Member_Level AND t.BALANCE IS NOT DISTINCT FROM w.BALANCE
                   AND t.UPDATE_TIME IS NOT DISTINCT FROM w.UPDATE_TIME)) THEN 'unchanged'
            ELSE 'update' END AS action
FROM w
"""

EXPORT_KEY_RESOLUTION_SQL = """
WITH k AS (SELECT DISTINCT ON (db_name, table_name, constraint_name, position) * FROM key_constraint),
cons AS (
  SELECT lower(db_name) AS db, lower(table_name) AS tbl, any_value(constraint_type) AS ctype,
         list(column_name ORDER BY position) AS cols
  FROM k GROUP BY db_name, table_name, constraint_name),
pk AS (SELECT db, tbl, any_value(cols) AS pk_columns FROM cons WHERE ctype = 'PRIMARY KEY' GROUP BY db, tbl),
sets AS (SELECT DISTINCT db, tbl, list_sort(list_distinct(list_transform(cols, lambda x: lower(x)))) AS s
         FROM cons WHERE ctype IN ('PRIMARY KEY', 'UNIQUE')),
t AS (
  SELECT id, lower(sink_db) AS db, lower(sink_table) AS tbl, pks,
         CASE WHEN pks IS NULL THEN true
              WHEN json_valid(pks) AND json_type(pks::JSON) = 'ARRAY' THEN
                coalesce(list_bool_and(list_transform(json_extract(pks, '$[*]'), lambda x: json_type(x) = 'VARCHAR')), true)
              ELSE false END AS valid
  FROM export_task),
r AS (
  SELECT t.id, t.db, t.tbl,
         CASE WHEN NOT t.valid THEN NULL
              WHEN t.pks IS NOT NULL AND len(json_extract_string(t.pks, '$[*]')) > 0 THEN json_extract_string(t.pks, '$[*]')
              WHEN pk.pk_columns IS NOT NULL THEN pk.pk_columns
              ELSE CAST([] AS VARCHAR[]) END AS keys,
         CASE WHEN NOT t.valid THEN 'invalid'
              WHEN t.pks IS NOT NULL AND len(json_extract_string(t.pks, '$[*]')) > 0 THEN 'config'
              WHEN pk.pk_columns IS NOT NULL THEN 'primary_key'
              ELSE 'none' END AS key_source
  FROM t LEFT JOIN pk ON pk.db = t.db AND pk.tbl = t.tbl)
SELECT r.id, r.keys, r.key_source,
       CASE WHEN r.key_source = 'invalid' THEN NULL
            WHEN len(r.keys) = 0 THEN false
            ELSE EXISTS (SELECT 1 FROM sets WHERE sets.db = r.db AND sets.tbl = r.tbl
                         AND sets.s = list_sort(list_distinct(list_transform(r.keys, lambda x: lower(x))))) END AS constrained
FROM r
"""

EXPORT_MIRROR_SQL = """
SELECT m.member_id AS MEMBER_ID, m.nick_name AS Nick_Name, m.area_code AS AREA_CODE, m.balance AS BALANCE,
       m.member_level AS Member_Level, m.update_time AS UPDATE_TIME, t.SYNC_NOTE
FROM src_member m LEFT JOIN tgt_member_pk t ON t.MEMBER_ID = m.member_id
"""


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ods_member")


def _batch(spark: SparkSession, data_dir: str, target_columns: list[str]) -> DataFrame:
    day = _history(spark, data_dir).filter(F.col("ods_date") == F.lit(BATCH_DAY))
    return export.align_to_target(day, target_columns)


def _target_copy(spark: SparkSession, data_dir: str, name: str) -> str:
    """Copy the named target into a fresh scratch database; return the copy's table name."""
    db = scratch_database(spark, "export")
    table = f"`{db}`.`{name}`"
    catalog.create_like(spark, read_table(spark, data_dir, name), table)
    return table


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed member history aligned to the primary-key target's columns and spelling."""
    return export.align_to_target(_history(spark, data_dir), read_table(spark, data_dir, "tgt_member_pk").columns)


def date_macro_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed members filtered by a month-to-date predicate written with date macros."""
    return export.date_macro_filter(_history(spark, data_dir), MACRO_PREDICATE, AS_OF, -1)


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed members under a plain SQL predicate."""
    return export.warehouse_scan(_history(spark, data_dir), SCAN_PREDICATE)


def export_task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members that the weekly report's export task would send, opened by the task's name."""
    return open_export_rows(ROWS_TASK, read_table(spark, data_dir, "sync_export_task"),
                            lambda _, table: read_table(spark, data_dir, table), AS_OF)


def export_filter_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export task's filter expanded for one as-of date, with a status per task."""
    return export.expand_task_filters(read_table(spark, data_dir, "export_task"), AS_OF)


def export_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export task's upsert keys, where they come from, and whether they form a unique key."""
    cons = drift.key_constraints(read_table(spark, data_dir, "key_constraint"))
    key_sets = (cons.filter("is_key")
                .select(F.lower("db_name").alias("_lf_db"), F.lower("table_name").alias("_lf_table"),
                        F.array_sort(F.array_distinct(F.transform("columns", F.lower))).alias("_lf_set")))
    pks = drift.primary_keys(read_table(spark, data_dir, "key_constraint"))
    return export.resolve_keys(read_table(spark, data_dir, "export_task"), key_sets, pks)


def upsert_batch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated in the day's upsert batch, and whether the latest time settles them."""
    batch = _batch(spark, data_dir, read_table(spark, data_dir, "tgt_member_pk").columns)
    return export.batch_conflicts(batch, "MEMBER_ID", "UPDATE_TIME")


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the day's upsert: insert, update, unchanged or conflict per key."""
    target = read_table(spark, data_dir, "tgt_member_pk")
    return export.upsert_preview(target, _batch(spark, data_dir, target.columns), "MEMBER_ID", "UPDATE_TIME")


def export_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the day's aligned batch to the reporting copy; returns the target afterwards."""
    table = _target_copy(spark, data_dir, "tgt_member_any")
    catalog.append(_batch(spark, data_dir, spark.table(table).columns), table)
    return spark.table(table)


def export_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the reporting copy's rows with the day's batch by truncate-and-load."""
    table = _target_copy(spark, data_dir, "tgt_member_any")
    catalog.truncate_load(_batch(spark, data_dir, spark.table(table).columns), table)
    return spark.table(table)


def export_atomic_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the reporting copy's rows with the day's batch in one switch."""
    table = _target_copy(spark, data_dir, "tgt_member_any")
    catalog.atomic_replace(_batch(spark, data_dir, spark.table(table).columns), table)
    return spark.table(table)


def export_upsert_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the day's batch into the primary-key target; the latest version per key wins."""
    table = _target_copy(spark, data_dir, "tgt_member_pk")
    catalog.upsert(_batch(spark, data_dir, spark.table(table).columns), table, ["MEMBER_ID"], "UPDATE_TIME",
                   unique_target=True)
    return spark.table(table)


def export_upsert_any_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the day's batch into the reporting copy on a key that is not unique there."""
    table = _target_copy(spark, data_dir, "tgt_member_any")
    catalog.upsert(_batch(spark, data_dir, spark.table(table).columns), table, ["Member_Id"], "UPDATE_TIME")
    return spark.table(table)


def export_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the primary-key target mirror the member snapshot, deletes included; returns the target."""
    table = _target_copy(spark, data_dir, "tgt_member_pk")
    done = mirror_snapshot(read_table(spark, data_dir, "src_member"), table, ["MEMBER_ID"], scratch_path(spark, "mirror_changes"))
    log.info("mirrored members: %s", done)
    return read_mirror(spark, table, ["MEMBER_ID"])


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one export task end to end (macro filter, align, upsert, run log); returns the target."""
    db = scratch_database(spark, "export_task")
    source = f"`{db}`.`ods_member`"
    catalog.create_like(spark, _history(spark, data_dir), source)
    target = f"`{db}`.`tgt_member_pk`"
    catalog.create_like(spark, read_table(spark, data_dir, "tgt_member_pk"), target)
    task = ExportTask(id=1, name="ods_member_to_tgt_member_pk", source_table=source, target_table=target,
                      mode="UPDATE", where_exp="ods_date=date('yyyy-MM-dd')", day_offset=-1,
                      pks='["member_id"]', order_by="update_time", primary_key=("MEMBER_ID",))
    outcome = run_export(spark, task, as_of=dt.date.fromisoformat(AS_OF), run_log_table=f"`{db}`.`run_log`",
                         metrics_table=f"`{db}`.`run_metric`")
    log.info("export %s finished: %s", task.name, outcome)
    return spark.table(target)
