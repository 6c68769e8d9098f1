"""Ingest: land a source table into its date-partitioned landing table.

What a load does depends on the mode and on whether the landing table exists:

=================  ==================  ==========================  ================  ==================
landing table      mode                extract                     ods_date          write
=================  ==================  ==========================  ================  ==================
absent             COMPLETE            every row                   run date          create
absent             UPDATE / APPEND     history before the run      row's own date    create
absent (no hist.)  UPDATE / APPEND     clock window, lower incl.   run date          create
present            COMPLETE            every row                   run date          replace the day
present            UPDATE / APPEND     watermark < ts < run time   run date          replace the day
=================  ==================  ==========================  ================  ==================

So one landing table mixes event dates (the history load) and load dates.
A day write replaces exactly that day; rerunning an older day than the newest
landed one is refused unless forced, because the source keeps current rows
only. Every successful run appends one metrics row: rows and bytes moved
(observed on the moved rows only, in the same pass that writes them), bytes
written (sizes of the written files), and wall-clock timings.
"""

from __future__ import annotations

import datetime as dt
import logging
import traceback
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.functions.timeutil import as_datetime, day_text, midnight_before
from landfall.operators import extract, landing
from landfall.operators.views import Mode
from landfall.plans.ledger import append_run_log, append_run_metric, row_bytes
from landfall.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestTask:
    """One source table landed into one landing table."""

    name: str
    mode: Mode
    landing_table: str
    time_column: str | None = None
    keys: tuple[str, ...] = ()
    sub_partitions: tuple[str, ...] = ()
    ignore_history: bool = False
    watermark_policy: extract.WatermarkPolicy = extract.WatermarkPolicy.LATEST


@dataclass
class IngestRun:
    """What one load did."""

    action: str
    run_day: str
    lower_bound: dt.datetime | None = None
    rows: int = 0
    input_bytes: int = 0
    output_bytes: int = 0
    metric: dict = field(default_factory=dict)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"].rstrip("/")


def written_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the Parquet files under ``path`` (file lengths only; contents are not read)."""
    try:
        files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                 .option("recursiveFileLookup", "true").load(path))
        return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])
    except Exception:
        return 0


def _observed(observation: Observation) -> dict | None:
    """The observed metrics, or None when the observed plan ran no task."""
    try:
        return observation.get
    except Exception:
        return None


def _extract(spark: SparkSession, task: IngestTask, source: DataFrame, run_at: dt.datetime,
             exists: bool) -> tuple[str, DataFrame, dt.datetime | None]:
    run_day = day_text(run_at)
    if task.mode is Mode.COMPLETE:
        return "snapshot", landing.stamp_run_date(extract.snapshot(source), run_day), None
    if not task.time_column:
        raise ValueError(f"{task.mode.value} ingest of {task.name} needs a time column")
    ts = task.time_column
    if not exists and not task.ignore_history:
        sentinel = extract.null_time_sentinel(source, ts, run_at)
        rows = extract.history(source, ts, run_at, sentinel)
        return "history", landing.stamp_event_date(rows, ts), None
    if not exists:
        lower = midnight_before(run_at)
        rows = extract.incremental(source, ts, lower, run_at, include_lower=True)
        return "window", landing.stamp_run_date(rows, run_day), lower
    policy = extract.WatermarkPolicy(task.watermark_policy)
    if policy is extract.WatermarkPolicy.LATEST:
        lower = extract.latest_watermark(spark, task.landing_table, ts, run_at)
    else:
        lower = extract.watermark(spark.table(task.landing_table), ts, run_at, policy)
    # A fixed window's lower bound comes from the clock and is the previous
    # window's upper bound, so it is included; a bound taken from landed data
    # was itself landed and stays strict.
    fixed = policy is extract.WatermarkPolicy.FIXED
    rows = extract.incremental(source, ts, lower, run_at, include_lower=fixed)
    return "delta", landing.stamp_run_date(rows, run_day), lower


def _missed(spark: SparkSession, task: IngestTask, source: DataFrame, run_at: dt.datetime,
            exists: bool) -> tuple[str, DataFrame, None]:
    if not exists or not task.time_column:
        raise ValueError(f"repairing {task.name} needs its landing table and a time column")
    run_day = day_text(run_at)
    landed = spark.table(task.landing_table).filter(F.col("ods_date") < F.lit(run_day))
    wanted = landing.align_to_landing(source, landed.columns)
    ensure_checkpoint_dir(spark)
    rows = extract.missed(wanted, landed, task.time_column, run_at).checkpoint()  # kept first, as the landing table is read for it
    return "repair", landing.stamp_run_date(rows, run_day), None


def run_ingest(spark: SparkSession, task: IngestTask, source: DataFrame, run_at: str | dt.datetime,
               metrics_table: str | None = None, force: bool = False, run_log_table: str | None = None,
               task_id: int | None = None, repair: bool = False) -> IngestRun:
    """Land ``source`` for a run at ``run_at`` following the task's mode.

    With ``repair``, every source row that no earlier day holds is landed under the run
    date, however old its change is: what skipped runs and late changes left out.
    Appends a metrics row on success (to ``metrics_table``) and a success or
    failure row to ``run_log_table`` when one is given; a failure is re-raised.
    """
    if run_log_table is None:
        return _run_ingest(spark, task, source, run_at, metrics_table, force, _missed if repair else _extract)
    try:
        result = _run_ingest(spark, task, source, run_at, metrics_table, force, _missed if repair else _extract)
    except Exception as exc:
        append_run_log(spark, run_log_table, task_id or 0, "ingest", "failure",
                       "".join(traceback.format_exception(exc)))
        raise
    append_run_log(spark, run_log_table, task_id or 0, "ingest", "success",
                   f"{result.action} of {result.rows} rows for {result.run_day}")
    return result


def _run_ingest(spark: SparkSession, task: IngestTask, source: DataFrame, run_at: str | dt.datetime,
                metrics_table: str | None, force: bool, pick: Callable) -> IngestRun:
    submitted = dt.datetime.now()
    run_at = as_datetime(run_at)
    run_day = day_text(run_at)
    exists = landing.table_exists(spark, task.landing_table)
    action, batch, lower = pick(spark, task, source, run_at, exists)
    moved = Observation(f"ingest_{run_day}_{uuid.uuid4().hex[:12]}")
    observed = batch.observe(moved, F.count(F.lit(1)).alias("rows"), row_bytes(batch.drop("ods_date")).alias("bytes"))
    if exists:
        landing.overwrite_day(observed.drop("ods_date"), task.landing_table, run_day, force=force)
        written = f"{table_location(spark, task.landing_table)}/ods_date={run_day}"
    else:
        landing.land_create(observed, task.landing_table, task.sub_partitions)
        if action != "history" and not task.sub_partitions:  # an empty load leaves an empty partition
            spark.sql(f"ALTER TABLE {task.landing_table} ADD IF NOT EXISTS PARTITION (ods_date = '{run_day}')")
        written = table_location(spark, task.landing_table)
    stats = _observed(moved)
    if stats is None:
        # No task ran over the moved rows (every input split was pruned), so nothing moved.
        written_rows = spark.table(task.landing_table)
        if exists:
            written_rows = written_rows.filter(F.col("ods_date") == F.lit(run_day))
        stats = {"rows": written_rows.count(), "bytes": 0}
    rows = int(stats.get("rows") or 0)
    in_bytes = int(stats.get("bytes") or 0)
    out_bytes = written_bytes(spark, written) if rows else 0
    result = IngestRun(action, run_day, lower, rows, in_bytes, out_bytes)
    if metrics_table:
        result.metric = append_run_metric(spark, metrics_table, task.name, submitted, dt.datetime.now(),
                                          rows, in_bytes, rows, out_bytes)
    log.info("ingest %s %s for %s: %d rows", task.name, action, run_day, rows)
    return result


def catch_up(spark: SparkSession, task: IngestTask, source: DataFrame, run_ats: list[str | dt.datetime],
             metrics_table: str | None = None) -> list[IngestRun]:
    """Land each missed run date in order; each delta starts where the previous landed day ended."""
    return [run_ingest(spark, task, source, run_at, metrics_table) for run_at in sorted(map(as_datetime, run_ats))]


def repair_day(spark: SparkSession, table: str, day: str) -> None:
    """Replace one landed day with its distinct rows (a day that was landed twice).

    The distinct rows are checkpointed to the shared checkpoint folder first, so
    the overwrite does not read the partition it is replacing.
    """
    ensure_checkpoint_dir(spark)
    rows = (spark.table(table).filter(F.col("ods_date") == F.lit(day)).drop("ods_date")
            .distinct().checkpoint(eager=True))
    landing.overwrite_day(rows, table, day, force=True)
