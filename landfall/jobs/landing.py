"""Landing and ingest jobs: creating landing tables and running loads into them.

Each job works in a fresh scratch catalog database. Jobs that continue an
existing history first register the given landed member history
(``ods_member``) as a partitioned landing table there, then run the load and
return what it landed, read back through the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.jobs.common import LANDING_COLUMNS, MEMBER_COLUMNS, MEMBER_KEY, MEMBER_TIME, TRADE_COLUMNS
from landfall.operators import extract, landing
from landfall.operators.views import Mode
from landfall.plans.deletes import record_deletes, view_without_deleted
from landfall.plans.ingest import IngestTask, catch_up, repair_day, run_ingest
from landfall.session import scratch_database
from landfall.sources.files import read_table
from landfall.sources.schemas import SRC_TRADE

CREATE_DAY = "2025-12-01"
SNAPSHOT_RUN = "2026-01-01 00:00:00"
HISTORY_RUN = "2025-12-01 02:00:00"
DELTA_RUN = "2026-01-01 02:00:00"
RERUN = "2025-12-31 02:00:00"
CATCH_UP_RUNS = ["2026-01-01 02:00:00", "2026-01-02 02:00:00", "2026-01-03 02:00:00"]
INCREMENTAL_RUNS = ["2025-12-30 02:00:00", "2025-12-31 02:00:00", "2026-01-01 02:00:00"]
SUB_DAY = "2025-12-31"
SUB_WINDOW = ("2025-12-30 00:00:00", "2025-12-31 00:00:00")
METRIC_TASK = "ods_member_delta"

_TRADE_TIME_LAST = ", ".join(c for c in TRADE_COLUMNS if c != "create_time")

LAND_CREATE_SQL = f"SELECT *, '{CREATE_DAY}' AS ods_date FROM src_member"

LAND_CREATE_EMPTY_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS ods_date FROM src_trade WHERE false"

LAND_OVERWRITE_DAY_SQL = f"""
WITH per AS (SELECT ods_date, count(*) AS c FROM ods_member GROUP BY {", ".join(LANDING_COLUMNS)}),
d AS (SELECT ods_date FROM (SELECT ods_date, sum(c - 1) AS reps FROM per GROUP BY ods_date)
      ORDER BY reps DESC, ods_date DESC LIMIT 1)
SELECT * FROM ods_member WHERE ods_date <> (SELECT ods_date FROM d)
UNION ALL
SELECT DISTINCT * FROM ods_member WHERE ods_date = (SELECT ods_date FROM d)
"""

LAND_SUBPARTITIONS_SQL = f"""
SELECT *, '{SUB_DAY}' AS ods_date FROM src_trade
WHERE create_time >= TIMESTAMP '{SUB_WINDOW[0]}' AND create_time < TIMESTAMP '{SUB_WINDOW[1]}'
"""

INGEST_SNAPSHOT_SQL = "SELECT *, '2026-01-01' AS ods_date FROM src_member"

INGEST_HISTORY_LOAD_SQL = f"""
WITH s AS (SELECT coalesce(CAST(CAST(min(create_time) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP),
                           TIMESTAMP '2025-11-30 00:00:00') AS sentinel FROM src_trade)
SELECT {_TRADE_TIME_LAST}, coalesce(create_time, s.sentinel) AS create_time,
       strftime(coalesce(create_time, s.sentinel), '%Y-%m-%d') AS ods_date
FROM src_trade, s
WHERE create_time IS NULL OR create_time < TIMESTAMP '{HISTORY_RUN}'
"""

INGEST_IGNORE_HISTORY_SQL = f"""
SELECT *, '2025-12-01' AS ods_date FROM src_trade
WHERE create_time >= TIMESTAMP '2025-11-30 00:00:00' AND create_time < TIMESTAMP '{HISTORY_RUN}'
"""


def _latest_sql(before_day: str) -> str:
    return (f"(SELECT arg_max(m, ods_date) FROM (SELECT ods_date, max(update_time) AS m FROM ods_member "
            f"WHERE ods_date < '{before_day}' GROUP BY ods_date) WHERE m IS NOT NULL)")


INGEST_DELTA_SQL = f"""
SELECT *, '2026-01-01' AS ods_date FROM src_member
WHERE update_time > coalesce({_latest_sql('2026-01-01')}, TIMESTAMP '2025-12-31 00:00:00')
  AND update_time < TIMESTAMP '{DELTA_RUN}'
"""

INGEST_RERUN_DAY_SQL = f"""
SELECT * FROM ods_member WHERE ods_date <> '2025-12-31'
UNION ALL
SELECT *, '2025-12-31' AS ods_date FROM src_member
WHERE update_time > coalesce({_latest_sql('2025-12-31')}, TIMESTAMP '2025-12-30 00:00:00')
  AND update_time < TIMESTAMP '{RERUN}'
"""

INGEST_CATCH_UP_SQL = f"""
WITH w1 AS (SELECT {_latest_sql('2026-01-01')} AS data_lo),
d1 AS (SELECT s.*, '2026-01-01' AS ods_date FROM src_member s, w1
       WHERE update_time > coalesce(w1.data_lo, TIMESTAMP '2025-12-31 00:00:00')
         AND update_time < TIMESTAMP '2026-01-01 02:00:00'),
w2 AS (SELECT coalesce((SELECT max(update_time) FROM d1), (SELECT data_lo FROM w1)) AS data_lo),
d2 AS (SELECT s.*, '2026-01-02' AS ods_date FROM src_member s, w2
       WHERE update_time > coalesce(w2.data_lo, TIMESTAMP '2026-01-01 00:00:00')
         AND update_time < TIMESTAMP '2026-01-02 02:00:00'),
w3 AS (SELECT coalesce((SELECT max(update_time) FROM d2), (SELECT data_lo FROM w2)) AS data_lo),
d3 AS (SELECT s.*, '2026-01-03' AS ods_date FROM src_member s, w3
       WHERE update_time > coalesce(w3.data_lo, TIMESTAMP '2026-01-02 00:00:00')
         AND update_time < TIMESTAMP '2026-01-03 02:00:00')
SELECT * FROM d1 UNION ALL SELECT * FROM d2 UNION ALL SELECT * FROM d3
"""


_MEMBER_TIME_LAST = "member_id, member_no, nick_name, phone, area_code, member_level, balance, status, create_time"

INGEST_INCREMENTAL_SQL = f"""
WITH s AS (SELECT coalesce(CAST(CAST(min(update_time) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP),
                           TIMESTAMP '2025-12-29 00:00:00') AS sentinel FROM src_member),
h AS (SELECT {_MEMBER_TIME_LAST}, coalesce(update_time, s.sentinel) AS update_time,
             strftime(coalesce(update_time, s.sentinel), '%Y-%m-%d') AS ods_date
      FROM src_member, s WHERE update_time IS NULL OR update_time < TIMESTAMP '2025-12-30 02:00:00'),
w1 AS (SELECT (SELECT arg_max(m, ods_date) FROM (SELECT ods_date, max(update_time) AS m FROM h
               WHERE ods_date < '2025-12-31' GROUP BY ods_date) WHERE m IS NOT NULL) AS lo),
d1 AS (SELECT src_member.*, '2025-12-31' AS ods_date FROM src_member, w1
       WHERE update_time > coalesce(w1.lo, TIMESTAMP '2025-12-30 00:00:00')
         AND update_time < TIMESTAMP '2025-12-31 02:00:00'),
w2 AS (SELECT coalesce((SELECT max(update_time) FROM d1), (SELECT lo FROM w1)) AS lo),
d2 AS (SELECT src_member.*, '2026-01-01' AS ods_date FROM src_member, w2
       WHERE update_time > coalesce(w2.lo, TIMESTAMP '2025-12-31 00:00:00')
         AND update_time < TIMESTAMP '2026-01-01 02:00:00')
SELECT * FROM h UNION ALL SELECT * FROM d1 UNION ALL SELECT * FROM d2
"""


INGEST_REPAIR_SQL = f"""
SELECT *, '2026-01-01' AS ods_date FROM src_member s
WHERE update_time < TIMESTAMP '{DELTA_RUN}' AND NOT EXISTS (
  SELECT 1 FROM ods_member o WHERE o.ods_date < '2026-01-01'
    AND {" AND ".join(f"o.{c} IS NOT DISTINCT FROM s.{c}" for c in MEMBER_COLUMNS)})
"""

INGEST_DELETES_SQL = f"""
SELECT member_id, update_time, {", ".join(c for c in LANDING_COLUMNS if c not in (MEMBER_KEY, MEMBER_TIME))} FROM ods_member o
WHERE EXISTS (SELECT 1 FROM src_member s WHERE s.member_id = o.member_id)
QUALIFY rank() OVER (PARTITION BY member_id ORDER BY update_time DESC) = 1
"""


def _register_history(spark: SparkSession, data_dir: str, db: str) -> str:
    """Register the given landed member history as a partitioned landing table in ``db``."""
    table = f"`{db}`.`ods_member`"
    landing.land_create(read_table(spark, data_dir, "ods_member"), table)
    return table


def _member_task(table: str, name: str = "ods_member") -> IngestTask:
    return IngestTask(name=name, mode=Mode.UPDATE, landing_table=table, time_column=MEMBER_TIME,
                      keys=(MEMBER_KEY,))


def land_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a landing table from the member source stamped with one date, and read it back."""
    db = scratch_database(spark, "land_create")
    frame = landing.stamp_run_date(read_table(spark, data_dir, "src_member"), CREATE_DAY)
    return landing.land_create(frame, f"`{db}`.`ods_member`")


def land_create_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty landing table with the trade source's schema plus ods_date."""
    db = scratch_database(spark, "land_create_empty")
    schema = read_table(spark, data_dir, "src_trade").schema
    return landing.land_create_empty(spark, schema if schema.fields else SRC_TRADE, f"`{db}`.`ods_trade`")


def land_overwrite_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the landed day holding the most repeated rows by rewriting it with its distinct rows."""
    db = scratch_database(spark, "land_overwrite_day")
    table = _register_history(spark, data_dir, db)
    history = spark.table(table)
    per_version = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_lf_c"))
    worst = (per_version.groupBy("ods_date").agg(F.sum(F.col("_lf_c") - 1).alias("_lf_reps"))
             .orderBy(F.col("_lf_reps").desc(), F.col("ods_date").desc()).first())
    if worst is not None:
        repair_day(spark, table, worst["ods_date"])
    return spark.table(table)


def land_subpartitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one day of trades under a fixed date with area_code sub-partitions; read the day back."""
    db = scratch_database(spark, "land_subpartitions")
    table = f"`{db}`.`ods_trade`"
    trades = read_table(spark, data_dir, "src_trade")
    landing.land_create_empty(spark, trades.schema, table, sub_partitions=("area_code",))
    rows = extract.incremental(trades, "create_time", SUB_WINDOW[0], SUB_WINDOW[1], include_lower=True)
    landing.overwrite_day(rows, table, SUB_DAY)
    return spark.table(table).filter(F.col("ods_date") == SUB_DAY).select(*TRADE_COLUMNS, "ods_date")


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """COMPLETE load of the member source for one run date, run twice; the day holds one copy."""
    db = scratch_database(spark, "ingest_snapshot")
    task = IngestTask(name="ods_member_snapshot", mode=Mode.COMPLETE, landing_table=f"`{db}`.`ods_member`")
    source = read_table(spark, data_dir, "src_member")
    metrics = f"`{db}`.`run_metric`"
    run_ingest(spark, task, source, SNAPSHOT_RUN, metrics)
    run_ingest(spark, task, source, SNAPSHOT_RUN, metrics)
    return spark.table(task.landing_table).filter(F.col("ods_date") == extract.run_day(SNAPSHOT_RUN))


def ingest_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First APPEND load of the trade source: every earlier row under its own event date."""
    db = scratch_database(spark, "ingest_history")
    task = IngestTask(name="ods_trade", mode=Mode.APPEND, landing_table=f"`{db}`.`ods_trade`",
                      time_column="create_time")
    run_ingest(spark, task, read_table(spark, data_dir, "src_trade"), HISTORY_RUN, f"`{db}`.`run_metric`")
    return spark.table(task.landing_table)


def ingest_ignore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the trade source without history: only the last day's window, under the run date."""
    db = scratch_database(spark, "ingest_window")
    task = IngestTask(name="ods_trade", mode=Mode.APPEND, landing_table=f"`{db}`.`ods_trade`",
                      time_column="create_time", ignore_history=True)
    run_ingest(spark, task, read_table(spark, data_dir, "src_trade"), HISTORY_RUN, f"`{db}`.`run_metric`")
    return spark.table(task.landing_table)


def ingest_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily UPDATE delta of the member source after the landed watermark; returns the new day."""
    db = scratch_database(spark, "ingest_delta")
    table = _register_history(spark, data_dir, db)
    run_ingest(spark, _member_task(table), read_table(spark, data_dir, "src_member"), DELTA_RUN,
               f"`{db}`.`run_metric`")
    return spark.table(table).filter(F.col("ods_date") == extract.run_day(DELTA_RUN))


def ingest_rerun_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the newest landed day after a stop; returns the whole landing table afterwards."""
    db = scratch_database(spark, "ingest_rerun")
    table = _register_history(spark, data_dir, db)
    run_ingest(spark, _member_task(table), read_table(spark, data_dir, "src_member"), RERUN,
               f"`{db}`.`run_metric`")
    return spark.table(table)


def ingest_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land three missed days in order; returns the rows this job landed."""
    db = scratch_database(spark, "ingest_catch_up")
    table = _register_history(spark, data_dir, db)
    catch_up(spark, _member_task(table), read_table(spark, data_dir, "src_member"), CATCH_UP_RUNS,
             f"`{db}`.`run_metric`")
    first = extract.run_day(CATCH_UP_RUNS[0])
    return spark.table(table).filter(F.col("ods_date") >= F.lit(first))


def run_metrics_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics row one daily member delta appends to the run ledger."""
    db = scratch_database(spark, "run_metrics")
    table = _register_history(spark, data_dir, db)
    metrics = f"`{db}`.`run_metric`"
    run_ingest(spark, _member_task(table, METRIC_TASK), read_table(spark, data_dir, "src_member"),
               DELTA_RUN, metrics)
    return spark.table(metrics).filter(F.col("name") == METRIC_TASK).drop("id")


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """UPDATE-mode loads of the member source: a first history load by event date, then two daily
    deltas by run date; returns the landing table and logs every run."""
    db = scratch_database(spark, "ingest_incremental")
    task = _member_task(f"`{db}`.`ods_member`")
    source = read_table(spark, data_dir, "src_member")
    for run_at in INCREMENTAL_RUNS:
        run_ingest(spark, task, source, run_at, f"`{db}`.`run_metric`", run_log_table=f"`{db}`.`run_log`",
                   task_id=1)
    return spark.table(task.landing_table)


def ingest_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every member version that skipped runs and late changes left out; returns the day that holds them."""
    db = scratch_database(spark, "ingest_repair")
    table = _register_history(spark, data_dir, db)
    run_ingest(spark, _member_task(table), read_table(spark, data_dir, "src_member"), DELTA_RUN, f"`{db}`.`run_metric`",
               run_log_table=f"`{db}`.`run_log`", repair=True)
    return spark.table(table).filter(F.col("ods_date") == extract.run_day(DELTA_RUN))


def ingest_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the members deleted at the source, and return the current view without them."""
    ledger = f"`{scratch_database(spark, 'ingest_deletes')}`.`deleted_member`"
    history, keys = read_table(spark, data_dir, "ods_member"), [MEMBER_KEY]
    record_deletes(spark, read_table(spark, data_dir, "src_member"), history, keys, ledger, extract.run_day(DELTA_RUN))
    return view_without_deleted(history, spark.table(ledger), keys, MEMBER_TIME)
