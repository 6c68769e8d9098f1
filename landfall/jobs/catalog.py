"""Catalog jobs: inventory, drift, alerts, constraints and task checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import drift, landing
from landfall.plans import audit
from landfall.plans.entry import plan_registry
from landfall.session import scratch_database
from landfall.sinks.catalog import create_like
from landfall.sources.files import read_table

# Datasources whose DATE columns carry a time of day and are read as TIMESTAMP.
WIDENING_DATASOURCES = [3, 7]
# Landing partitions before this day are past a retention window of 30 days.
RETAINED_SINCE = "2025-12-02"

COLUMN_INVENTORY_SQL = """
SELECT DISTINCT side, db_name, table_name, ordinal, column_name, type_code, type_name, comment FROM column_meta
"""

TIME_COLUMN_CANDIDATES_SQL = """
SELECT task_id, ordinal, column_name, type_name FROM column_meta
WHERE side = 'source' AND type_code IN (91, 92, 93)
"""

WIDEN_DATES_SQL = """
SELECT c.task_id, c.ordinal, c.column_name, c.type_code,
       CASE WHEN t.datasource_id IN (3, 7) AND c.type_code = 91 THEN 93 ELSE c.type_code END AS read_type_code
FROM column_meta c LEFT JOIN ingest_task t ON t.id = c.task_id
WHERE c.side = 'source'
"""

_FAMILY_MATCH = """(
  a.type_code = b.type_code
  OR (a.type_code IN (-6, 5, 4, -5) AND b.type_code IN (-6, 5, 4, -5))
  OR (a.type_code IN (2, 7, 3, 4, 6, 8) AND b.type_code IN (2, 7, 3, 4, 6, 8))
  OR (a.type_code IN (1, 12, -9, -1, -16) AND b.type_code IN (1, 12, -9, -1, -16))
  OR (a.type_code IN (91, 93, 2014) AND b.type_code IN (91, 93, 2014))
  OR (a.type_code IN (-2, -7, 16, -3) AND b.type_code IN (-2, -7, 16, -3)))"""

SCHEMA_DRIFT_SQL = f"""
WITH cm AS (SELECT DISTINCT ON (task_id, side, ordinal) * FROM column_meta),
both_sides AS (
  SELECT task_id FROM cm GROUP BY task_id
  HAVING count(*) FILTER (WHERE side = 'source') > 0 AND count(*) FILTER (WHERE side = 'landing') > 0),
s AS (SELECT * FROM cm WHERE side = 'source' AND task_id IN (SELECT task_id FROM both_sides)),
l AS (SELECT * FROM cm WHERE side = 'landing' AND lower(column_name) <> 'ods_date'
      AND task_id IN (SELECT task_id FROM both_sides))
SELECT a.task_id, 'source' AS side, a.ordinal, a.column_name, a.type_name FROM s a
WHERE NOT EXISTS (SELECT 1 FROM l b WHERE b.task_id = a.task_id
                  AND lower(b.column_name) = lower(a.column_name) AND {_FAMILY_MATCH})
UNION ALL
SELECT a.task_id, 'landing' AS side, a.ordinal, a.column_name, a.type_name FROM l a
WHERE NOT EXISTS (SELECT 1 FROM s b WHERE b.task_id = a.task_id
                  AND lower(b.column_name) = lower(a.column_name) AND {_FAMILY_MATCH})
"""

DRIFT_SEVERITY_SQL = f"""
WITH d AS ({SCHEMA_DRIFT_SQL})
SELECT task_id,
       CAST(CASE WHEN count(*) FILTER (WHERE side = 'landing') > 0 THEN 0 ELSE 1 END AS TINYINT) AS level,
       coalesce(list(column_name || ' ' || type_name ORDER BY ordinal) FILTER (WHERE side = 'source'), [])
         AS source_unmatched,
       coalesce(list(column_name || ' ' || type_name ORDER BY ordinal) FILTER (WHERE side = 'landing'), [])
         AS landing_unmatched
FROM d GROUP BY task_id
"""

ALERT_REPORT_SQL = """
SELECT a.id, a.level, a.type, a.batch_task_id, a.msg, t.name AS task_name
FROM alert a LEFT JOIN ingest_task t ON t.id = a.batch_task_id
"""

KEY_CONSTRAINTS_SQL = """
WITH k AS (SELECT DISTINCT ON (db_name, table_name, constraint_name, position) * FROM key_constraint)
SELECT db_name, table_name, constraint_name, any_value(constraint_type) AS constraint_type,
       list(column_name ORDER BY position) AS columns,
       coalesce(any_value(constraint_type) IN ('PRIMARY KEY', 'UNIQUE'), false) AS is_key
FROM k GROUP BY db_name, table_name, constraint_name
"""

_PRIMARY_KEYS = """
SELECT lower(db_name) AS db, lower(table_name) AS tbl,
       list(column_name ORDER BY position) AS pk_columns
FROM (SELECT DISTINCT ON (db_name, table_name, constraint_name, position) * FROM key_constraint)
WHERE constraint_type = 'PRIMARY KEY'
GROUP BY lower(db_name), lower(table_name)
"""

TASK_CONFIG_CHECK_SQL = f"""
WITH src AS (SELECT DISTINCT ON (task_id, side, ordinal) * FROM column_meta WHERE side = 'source'),
pk AS ({_PRIMARY_KEYS}),
t AS (
  SELECT t.*,
         EXISTS (SELECT 1 FROM src WHERE src.task_id = t.id) AS has_src,
         (t.time_column IS NULL OR trim(t.time_column) = '') AS blank_time,
         (SELECT max(CASE WHEN type_code IN (91, 92, 93) THEN 1 ELSE 0 END) FROM src
          WHERE src.task_id = t.id AND lower(src.column_name) = lower(t.time_column)) AS is_time,
         EXISTS (SELECT 1 FROM pk WHERE pk.db = lower(t.source_db) AND pk.tbl = lower(t.source_table)) AS has_pk
  FROM ingest_task t)
SELECT id AS task_id, 'no_source_columns' AS problem FROM t WHERE NOT has_src
UNION ALL SELECT id, 'missing_time_column' FROM t WHERE upper(trim(mode)) IN ('UPDATE', 'APPEND') AND blank_time
UNION ALL SELECT id, 'time_column_not_found' FROM t WHERE NOT blank_time AND has_src AND is_time IS NULL
UNION ALL SELECT id, 'time_column_not_time' FROM t WHERE NOT blank_time AND is_time = 0
UNION ALL SELECT id, 'no_primary_key' FROM t WHERE upper(trim(mode)) = 'UPDATE' AND NOT has_pk
"""

SPLIT_STRATEGY_PLAN_SQL = f"""
WITH src AS (
  SELECT task_id, lower(column_name) AS col, any_value(type_code) AS type_code
  FROM (SELECT DISTINCT ON (task_id, side, ordinal) * FROM column_meta WHERE side = 'source')
  GROUP BY task_id, lower(column_name)),
pk AS ({_PRIMARY_KEYS}),
tk AS (
  SELECT t.id AS task_id, coalesce(pk.pk_columns, []) AS key_columns
  FROM ingest_task t LEFT JOIN pk ON pk.db = lower(t.source_db) AND pk.tbl = lower(t.source_table)),
cols AS (
  SELECT tk.task_id, k.col AS key_col, src.type_code
  FROM tk, unnest(tk.key_columns) AS k(col)
  LEFT JOIN src ON src.task_id = tk.task_id AND src.col = lower(k.col)),
agg AS (
  SELECT task_id, count(*) AS n,
         bool_and(coalesce(type_code IN (-6, 5, 4, -5, 6, 8, 3), false)) AS all_num,
         bool_and(coalesce(type_code IN (-6, 5, 4, -5, 6, 8, 3, 1, -15, 12, -9), false)) AS all_ok
  FROM cols GROUP BY task_id)
SELECT tk.task_id,
       CASE WHEN agg.n IS NULL THEN 'none'
            WHEN agg.n = 1 AND agg.all_num THEN 'range'
            WHEN agg.all_ok THEN 'hash' ELSE 'none' END AS strategy,
       tk.key_columns
FROM tk LEFT JOIN agg ON agg.task_id = tk.task_id
"""


def _meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_meta")


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog-wide listing of databases, tables and columns on both sides."""
    return drift.column_inventory(_meta(spark, data_dir))


def time_column_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest task, the source columns that can drive an incremental load."""
    return drift.time_column_candidates(_meta(spark, data_dir))


def widen_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source columns with the type they are read as (DATE widened for time-bearing vendors)."""
    return drift.widen_dates(_meta(spark, data_dir), read_table(spark, data_dir, "ingest_task"),
                             WIDENING_DATASOURCES)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and landing columns without a compatible partner, for every ingest task."""
    return drift.schema_drift(_meta(spark, data_dir))


def drift_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity and unmatched columns of each drifted task."""
    return drift.drift_severity(_meta(spark, data_dir))


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert with its ingest task's name (NULL for orphans)."""
    return drift.alert_report(read_table(spark, data_dir, "alert"), read_table(spark, data_dir, "ingest_task"))


def key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table constraints with ordered column lists and a key flag."""
    return drift.key_constraints(read_table(spark, data_dir, "key_constraint"))


def task_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration problems of every ingest task, found before it runs."""
    return drift.task_config_check(read_table(spark, data_dir, "ingest_task"), _meta(spark, data_dir),
                                   read_table(spark, data_dir, "key_constraint"))


def split_strategy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each ingest task's source would be read in parallel, from its primary key."""
    return drift.split_strategy_plan(read_table(spark, data_dir, "ingest_task"), _meta(spark, data_dir),
                                     read_table(spark, data_dir, "key_constraint"))

SCHEMA_DRIFT_AUDIT_SQL = f"""
WITH sev AS ({DRIFT_SEVERITY_SQL}),
f AS (
  SELECT task_id AS batch_task_id, level AS nl,
         CASE WHEN level = 0 THEN 'DANGER' ELSE 'WARN' END || ' ' || concat_ws('; ',
           CASE WHEN len(source_unmatched) > 0 THEN 'source unmatched: ' || array_to_string(source_unmatched, ', ') END,
           CASE WHEN len(landing_unmatched) > 0 THEN 'landing unmatched: ' || array_to_string(landing_unmatched, ', ') END)
           AS nmsg
  FROM sev),
cm AS (SELECT DISTINCT ON (task_id, side, ordinal) * FROM column_meta),
assessed AS (
  SELECT task_id FROM cm GROUP BY task_id
  HAVING count(*) FILTER (WHERE side = 'source') > 0 AND count(*) FILTER (WHERE side = 'landing') > 0),
clean AS (SELECT task_id FROM assessed WHERE task_id NOT IN (SELECT batch_task_id FROM f)),
sa AS (SELECT * FROM alert WHERE type = 'SCHEMA_NOT_MATCH'),
kept AS (
  SELECT sa.id, CAST(CASE WHEN f.nl < sa.level THEN f.nl ELSE sa.level END AS TINYINT) AS level, sa.type,
         sa.batch_task_id, CASE WHEN f.nl < sa.level THEN f.nmsg ELSE sa.msg END AS msg
  FROM sa LEFT JOIN f ON f.batch_task_id = sa.batch_task_id
  WHERE sa.batch_task_id NOT IN (SELECT task_id FROM clean)),
fresh AS (SELECT * FROM f WHERE batch_task_id NOT IN (SELECT batch_task_id FROM sa)),
base AS (SELECT coalesce((SELECT max(id) FROM alert), 0) + 1 - (SELECT min(batch_task_id) FROM fresh) AS b)
SELECT * FROM alert WHERE type <> 'SCHEMA_NOT_MATCH' OR type IS NULL
UNION ALL SELECT * FROM kept
UNION ALL
SELECT base.b + fresh.batch_task_id, CAST(fresh.nl AS TINYINT), 'SCHEMA_NOT_MATCH', fresh.batch_task_id, fresh.nmsg
FROM fresh, base
"""


def schema_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess every task's drift and merge the findings into a copy of the open alerts; returns it."""
    db = scratch_database(spark, "drift_audit")
    table = f"`{db}`.`alert`"
    create_like(spark, read_table(spark, data_dir, "alert"), table)
    return audit.schema_drift_audit(spark, table, _meta(spark, data_dir))


def ingest_task_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the ingest entry point for every registered task: which load each would run."""
    return plan_registry(read_table(spark, data_dir, "ingest_task"), _meta(spark, data_dir))


EXPORT_COLUMN_DRIFT_SQL = """
WITH w AS (
  SELECT DISTINCT t.id AS task_id, c.column_name FROM export_task t JOIN column_meta c
  ON c.side = 'landing' AND lower(c.db_name) = lower(t.source_db) AND lower(c.table_name) = lower(t.source_table)),
g AS (SELECT DISTINCT task_id, column_name FROM target_column WHERE task_id IN (SELECT id FROM export_task))
SELECT task_id, 'warehouse' AS side, column_name FROM w
WHERE task_id IN (SELECT task_id FROM g)
  AND NOT EXISTS (SELECT 1 FROM g WHERE g.task_id = w.task_id AND lower(g.column_name) = lower(w.column_name))
UNION ALL
SELECT task_id, 'target' AS side, column_name FROM g
WHERE task_id IN (SELECT task_id FROM w)
  AND NOT EXISTS (SELECT 1 FROM w WHERE w.task_id = g.task_id AND lower(w.column_name) = lower(g.column_name))
"""

LANDING_RETENTION_SQL = f"""
SELECT db_name, table_name, ods_date, CAST(NULL AS BIGINT) AS version, count(*) AS files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes,
       EXISTS (SELECT 1 FROM ingest_task t WHERE t.sink_db = f.db_name AND t.sink_table = f.table_name)
       AND NOT EXISTS (SELECT 1 FROM ingest_task t WHERE t.sink_db = f.db_name AND t.sink_table = f.table_name
                       AND t.mode <> 'COMPLETE') AS removable
FROM storage_file f WHERE ods_date < '{RETAINED_SINCE}' GROUP BY db_name, table_name, ods_date
UNION ALL
SELECT db_name, table_name, NULL, version, count(*), CAST(sum(size_bytes) AS BIGINT), true
FROM storage_file f WHERE ods_date IS NULL AND version < (
  SELECT max(version) FROM storage_file n
  WHERE n.ods_date IS NULL AND n.db_name = f.db_name AND n.table_name = f.table_name)
GROUP BY db_name, table_name, version
"""


def export_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export task's columns that its target lacks, and target columns that no export fills."""
    return drift.export_column_drift(read_table(spark, data_dir, "export_task"), _meta(spark, data_dir),
                                     read_table(spark, data_dir, "target_column"))


def landing_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old landing partitions and superseded export versions, with their sizes and whether they can go."""
    return landing.retention_plan(read_table(spark, data_dir, "storage_file"),
                                  read_table(spark, data_dir, "ingest_task"), RETAINED_SINCE)
