"""Reports over the run log and the run-metrics ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import runs
from landfall.sources.files import read_table

TODAY = "2025-12-31"
FRESHNESS_AS_OF = "2026-01-01 00:00:00"

RUNS_TODAY_DETAIL_SQL = f"SELECT * FROM run_metric WHERE submission_time >= TIMESTAMP '{TODAY} 00:00:00'"

RUNS_TODAY_SUMMARY_SQL = f"""
SELECT count(*) AS runs, CAST(sum(elapsed_seconds) AS BIGINT) AS total_seconds
FROM run_metric WHERE submission_time >= TIMESTAMP '{TODAY} 00:00:00'
"""

RECENT_RUN_LOGS_SQL = """
SELECT id, task_id, task_kind, state, content, ts FROM run_log
QUALIFY row_number() OVER (PARTITION BY task_kind, task_id ORDER BY ts DESC, id DESC) <= 10
"""

TASK_RUN_HEALTH_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY task_kind, task_id ORDER BY ts DESC, id DESC) AS rn FROM run_log),
b AS (
  SELECT task_kind, task_id, min(rn) AS first_ok FROM o
  WHERE state IS NULL OR state <> 'failure' GROUP BY task_kind, task_id)
SELECT o.task_kind, o.task_id, count(*) AS runs, count(*) FILTER (WHERE state = 'failure') AS failures,
       max(CASE WHEN rn = 1 THEN state END) AS last_state,
       CAST(count(*) FILTER (WHERE state = 'failure' AND (b.first_ok IS NULL OR rn < b.first_ok)) AS BIGINT)
         AS failing_streak
FROM o LEFT JOIN b ON o.task_kind = b.task_kind AND o.task_id = b.task_id
GROUP BY o.task_kind, o.task_id
"""

EXPORT_STALENESS_SQL = """
WITH l AS (SELECT DISTINCT id, lower(sink_db) AS db, lower(sink_table) AS tbl FROM ingest_task),
ok AS (SELECT * FROM run_log WHERE state = 'success'),
e AS (SELECT ok.id, ok.task_id, ok.ts, lower(t.source_db) AS db, lower(t.source_table) AS tbl
      FROM ok JOIN export_task t ON t.id = ok.task_id WHERE ok.task_kind = 'export'),
i AS (SELECT DISTINCT l.db, l.tbl, ok.ts FROM ok JOIN l ON l.id = ok.task_id WHERE ok.task_kind = 'ingest')
SELECT e.id AS log_id, e.task_id, e.ts AS exported_at, max(i.ts) AS loaded_at,
       max(i.ts) IS NULL OR CAST(max(i.ts) AS DATE) < CAST(e.ts AS DATE) AS stale
FROM e LEFT JOIN i ON i.db = e.db AND i.tbl = e.tbl AND i.ts <= e.ts
WHERE EXISTS (SELECT 1 FROM l WHERE l.db = e.db AND l.tbl = e.tbl)
GROUP BY e.id, e.task_id, e.ts
"""

TASK_FRESHNESS_SQL = f"""
WITH l AS (SELECT task_id, max(ts) AS last_success FROM run_log
           WHERE task_kind = 'ingest' AND state = 'success' GROUP BY task_id)
SELECT t.id AS task_id, t.name, l.last_success,
       epoch_us(TIMESTAMP '{FRESHNESS_AS_OF}' - l.last_success) / 3600000000.0 AS hours_since
FROM ingest_task t LEFT JOIN l ON l.task_id = t.id
"""

RUN_METRICS_BY_DAY_SQL = """
SELECT CAST(submission_time AS DATE) AS run_date, count(*) AS runs,
       CAST(sum(elapsed_seconds) AS BIGINT) AS total_seconds,
       CAST(sum(input_rows) AS BIGINT) AS input_rows, CAST(sum(output_rows) AS BIGINT) AS output_rows
FROM run_metric GROUP BY 1
"""


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_metric")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def runs_today_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of the runs submitted since midnight of the as-of day."""
    return runs.since_midnight(_metrics(spark, data_dir), TODAY)


def runs_today_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total seconds of the runs submitted since midnight of the as-of day."""
    return runs.since_midnight_summary(_metrics(spark, data_dir), TODAY)


def recent_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest run-log records of every task."""
    return runs.recent_logs(_log(spark, data_dir), 10)


def task_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task: runs, failures, newest state and current failure streak."""
    return runs.run_health(_log(spark, data_dir))


def task_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since each ingest task last succeeded."""
    return runs.freshness(read_table(spark, data_dir, "ingest_task"), _log(spark, data_dir), FRESHNESS_AS_OF)


def run_metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of ingest runs."""
    return runs.metrics_by_day(_metrics(spark, data_dir))


def approx_run_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of run seconds per day."""
    return runs.duration_quantiles(_metrics(spark, data_dir))


def run_elapsed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of run seconds from rows and bytes read."""
    return runs.fit_linear_frame(_metrics(spark, data_dir), "elapsed_seconds", ["input_rows", "input_data"])


def export_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which exports sent data that hadn't been loaded that day."""
    return runs.export_staleness(_log(spark, data_dir), read_table(spark, data_dir, "export_task"), read_table(spark, data_dir, "ingest_task"))
