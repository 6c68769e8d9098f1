"""Run records: the run log, the metrics ledger, and reports over them.

The run log has one row per task run (``success`` or ``failure``); the metrics
ledger one row per ingest run with timings and volumes. Every report is an
aggregate or a bounded top-k, computed without pulling a task's history into
one place: per-task ranking uses a row-number limit that Spark applies partially
before the shuffle, and streaks attach a per-task bound with a salted join.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.timeutil import as_date, ntz
from landfall.operators.joins import attach_by_key

TASK = ["task_kind", "task_id"]
FAILURE = "failure"
SUCCESS = "success"


def since_midnight(metrics: DataFrame, as_of_day: str | dt.date) -> DataFrame:
    """Ledger rows submitted since midnight of ``as_of_day`` (no upper bound)."""
    return metrics.filter(F.col("submission_time") >= ntz(as_date(as_of_day)))


def since_midnight_summary(metrics: DataFrame, as_of_day: str | dt.date) -> DataFrame:
    """Number of runs since midnight and their total seconds (``(0, NULL)`` when none)."""
    return since_midnight(metrics, as_of_day).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("elapsed_seconds").cast("bigint").alias("total_seconds"))


def recent_logs(log: DataFrame, per_task: int = 10) -> DataFrame:
    """The ``per_task`` newest records of every task (by ``ts`` then ``id``, descending)."""
    window = Window.partitionBy(*TASK).orderBy(F.col("ts").desc(), F.col("id").desc())
    return (log.withColumn("_lf_rn", F.row_number().over(window))
            .filter(F.col("_lf_rn") <= per_task).drop("_lf_rn"))


def run_health(log: DataFrame) -> DataFrame:
    """Per task: runs, failures, the newest run's state, and the failures in a row at the head.

    The streak counts failures newer than the task's newest non-failure run.
    That bound is a per-task aggregate; it is attached to the failure rows with
    a salted join, so a task with a huge history is spread over many tasks.
    """
    order_key = F.struct("ts", "id")
    per_task = log.groupBy(*TASK).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("state") == FAILURE, 1)).alias("failures"),
        F.max_by("state", order_key).alias("last_state"),
        F.max(F.when(F.col("state").isNull() | (F.col("state") != FAILURE), order_key)).alias("_lf_bound"))
    bounds = per_task.select(*TASK, "_lf_bound")
    fails = log.filter(F.col("state") == FAILURE).select(*TASK, order_key.alias("_lf_key"))
    streaks = (attach_by_key(fails, bounds, TASK, "inner")
               .filter(F.col("_lf_bound").isNull() | (F.col("_lf_key") > F.col("_lf_bound")))
               .groupBy(*TASK).agg(F.count(F.lit(1)).alias("failing_streak")))
    return (per_task.join(streaks, TASK, "left")
            .select(*TASK, "runs", "failures", "last_state",
                    F.coalesce("failing_streak", F.lit(0)).cast("bigint").alias("failing_streak")))


def freshness(tasks: DataFrame, log: DataFrame, as_of: str | dt.datetime, kind: str = "ingest") -> DataFrame:
    """Per task: the newest successful run and the hours since then, as of ``as_of``."""
    last = (log.filter((F.col("task_kind") == kind) & (F.col("state") == SUCCESS))
            .groupBy("task_id").agg(F.max("ts").alias("last_success")))
    micros = F.timestamp_diff("MICROSECOND", F.col("last_success"), ntz(as_of))
    return (tasks.select(F.col("id").alias("task_id"), "name").join(last, "task_id", "left")
            .select("task_id", "name", "last_success", (micros / F.lit(3.6e9)).alias("hours_since")))


def metrics_by_day(metrics: DataFrame) -> DataFrame:
    """Daily totals of ingest runs by submission date."""
    return (metrics.groupBy(F.to_date("submission_time").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.sum("elapsed_seconds").cast("bigint").alias("total_seconds"),
                 F.sum("input_rows").cast("bigint").alias("input_rows"),
                 F.sum("output_rows").cast("bigint").alias("output_rows")))


def duration_quantiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of run seconds per submission day."""
    q = F.percentile_approx("elapsed_seconds", [0.5, 0.95], accuracy)
    return (metrics.groupBy(F.to_date("submission_time").alias("run_date")).agg(q.alias("_lf_q"))
            .select("run_date", F.col("_lf_q")[0].cast("bigint").alias("p50"),
                    F.col("_lf_q")[1].cast("bigint").alias("p95")))


def fit_linear(df: DataFrame, label: str, features: list[str]) -> list[tuple[str, float]]:
    """Ordinary least squares with intercept, from one pass of stable moment aggregates.

    Means, variances and covariances are computed by Spark's mergeable
    aggregates (numerically stable, unlike raw sums of squares); only the
    small ``(p+1) x (p+1)`` system is solved on the driver.
    """
    cols = [F.col(c).cast("double") for c in [label, *features]]
    data = df.select(*[c.alias(n) for c, n in zip(cols, [label, *features])]).dropna()
    aggs = [F.avg(c).alias(f"m_{c}") for c in [label, *features]]
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    aggs += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs]
    aggs += [F.covar_pop(a, label).alias(f"y_{a}") for a in features]
    row = data.agg(*aggs).first()
    p = len(features)
    sxx = np.zeros((p, p))
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            key = f"c_{a}_{b}" if i <= j else f"c_{b}_{a}"
            sxx[i, j] = row[key] or 0.0
    sxy = np.array([row[f"y_{a}"] or 0.0 for a in features])
    # Features of very different size are solved in units of their own spread.
    spread = np.sqrt(np.where(np.diag(sxx) > 0, np.diag(sxx), 1.0))
    beta = np.linalg.lstsq(sxx / np.outer(spread, spread), sxy / spread, rcond=None)[0] / spread
    intercept = (row[f"m_{label}"] or 0.0) - float(sum(beta[i] * (row[f"m_{a}"] or 0.0)
                                                         for i, a in enumerate(features)))
    return [("intercept", float(intercept))] + [(a, float(beta[i])) for i, a in enumerate(features)]


def fit_linear_frame(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """The fitted coefficients as rows ``(term, estimate)``."""
    return df.sparkSession.createDataFrame(fit_linear(df, label, features), "term string, estimate double")


def export_staleness(log: DataFrame, exports: DataFrame, ingests: DataFrame) -> DataFrame:
    """For every successful export the newest successful load of its source table before it.

    ``stale`` is true if there was none, or none on the export's own day. A load in the
    same second counts as before. Runs of unknown tasks, and exports of tables that no
    ingest loads, are left out.
    """
    def table(db: str, name: str) -> F.Column:
        return F.struct(F.lower(db).alias("db"), F.lower(name).alias("name")).alias("table")

    done = log.filter(F.col("state") == "success")
    loads = ingests.select(F.col("id").alias("task_id"), table("sink_db", "sink_table"))
    sent = (done.filter(F.col("task_kind") == "export")
            .join(exports.select(F.col("id").alias("task_id"), table("source_db", "source_table")), "task_id")
            .join(loads.select("table").distinct(), "table", "left_semi"))
    loaded = done.filter(F.col("task_kind") == "ingest").join(loads, "task_id").select("table", "ts").distinct()
    # One line of events for each table, loads before exports of the same second.
    events = (sent.select("table", "ts", F.col("id").alias("log_id"), "task_id", F.lit(None).cast("timestamp_ntz").alias("load_ts"))
              .unionByName(loaded.select("table", "ts", F.lit(None).cast("bigint").alias("log_id"), F.lit(None).cast("bigint").alias("task_id"),
                                         F.col("ts").alias("load_ts"))))
    so_far = Window.partitionBy("table").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = events.withColumn("loaded_at", F.max("load_ts").over(so_far)).filter(F.col("log_id").isNotNull())
    stale = F.col("loaded_at").isNull() | (F.to_date("loaded_at") < F.to_date("ts"))
    return out.select("log_id", "task_id", F.col("ts").alias("exported_at"), "loaded_at", stale.alias("stale"))
