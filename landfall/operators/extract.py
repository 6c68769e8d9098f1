"""Extraction: which source rows a load reads, and the watermark of the next delta.

* snapshot - every row and column, no cutoff (COMPLETE mode).
* history - first load of a mutable or append-only table: rows before the
  cutoff; rows with a NULL time are kept and given the NULL-time sentinel.
* incremental - rows strictly between two instants (the lower bound may be
  included when it comes from the clock rather than from landed data).
* missed - rows that no load has landed: skipped runs, late changes.
* watermark - lower bound of the next delta, derived from the landing table.

Filters are expressed as plain comparisons against folded TIMESTAMP_NTZ
literals so they push down to Parquet and JDBC scans; NULLs are filled only
after filtering.
"""

from __future__ import annotations

import datetime as dt
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.timeutil import as_date, as_datetime, day_text, midnight_before, ntz
from landfall.operators.landing import landed_days

PARTITION_COLUMN = "ods_date"


def snapshot(df: DataFrame) -> DataFrame:
    """All rows and all columns, in source order."""
    return df.select(*df.columns)


def sentinel_column(ts: Column, fallback: dt.datetime) -> Column:
    """Aggregate column: midnight of the day before min(ts), or ``fallback`` when there is none."""
    day_before = F.date_sub(F.to_date(F.min(ts)), 1).cast("timestamp_ntz")
    return F.coalesce(day_before, ntz(fallback))


def null_time_sentinel(df: DataFrame, ts: str, fallback_day: str | dt.date | dt.datetime) -> dt.datetime:
    """The NULL-time fill value of ``ts`` over the whole table.

    Midnight of the calendar day before the smallest non-NULL value; midnight of
    the day before ``fallback_day`` when every value is NULL. Computed as one
    aggregate row, so only a scalar reaches the driver.
    """
    fallback = midnight_before(fallback_day)
    return df.agg(sentinel_column(F.col(ts), fallback).alias("sentinel")).first()["sentinel"]


def fill_null_time(df: DataFrame, ts: str, sentinel: dt.datetime) -> DataFrame:
    """Replace NULL ``ts`` with the sentinel and move ``ts`` to the last column."""
    rest = [c for c in df.columns if c != ts]
    return df.select(*rest, F.coalesce(F.col(ts), ntz(sentinel)).alias(ts))


def history(df: DataFrame, ts: str, cutoff: str | dt.datetime, sentinel: dt.datetime) -> DataFrame:
    """First-load rows: ``ts`` NULL or strictly before ``cutoff``, NULLs filled, ``ts`` last.

    The filter is ``ts IS NULL OR ts < cutoff`` (pushable); the fill comes after it.
    """
    kept = df.filter(F.col(ts).isNull() | (F.col(ts) < ntz(cutoff)))
    return fill_null_time(kept, ts, sentinel)


def incremental(df: DataFrame, ts: str, lower: str | dt.datetime, upper: str | dt.datetime,
                include_lower: bool = False) -> DataFrame:
    """Rows with ``lower < ts < upper`` (``lower <= ts`` when ``include_lower``); NULL times never qualify."""
    lo = F.col(ts) >= ntz(lower) if include_lower else F.col(ts) > ntz(lower)
    return df.filter(lo & (F.col(ts) < ntz(upper)))


def missed(df: DataFrame, landed: DataFrame, ts: str, upper: str | dt.datetime) -> DataFrame:
    """Rows with ``ts`` before ``upper`` that equal no landed row in every column of ``df`` (NULL equals NULL).

    Only rows before ``upper`` are read from either side, and the join is on all columns,
    so neither a hot value nor a column full of NULLs gathers in one task.
    """
    source, there = df.filter(F.col(ts) < ntz(upper)), landed.filter(F.col(ts) < ntz(upper)).select(*df.columns)
    there = there.toDF(*[f"_lf_{c}" for c in df.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_lf_{c}")) for c in df.columns]
    return source.join(there, same, "left_anti")


class WatermarkPolicy(str, Enum):
    """How the lower bound of a delta is found.

    LATEST: largest time in the newest partition before the run date that has
    one, else midnight of the day before the run date. A skipped run leaves no gap.
    YESTERDAY: largest time in the partition of the day before the run date,
    else midnight of that day.
    FIXED: the run time minus 24 hours.
    """

    LATEST = "latest"
    YESTERDAY = "yesterday"
    FIXED = "fixed"


def watermark_frame(landing: DataFrame, ts: str, run_at: str | dt.datetime,
                    policy: WatermarkPolicy | str) -> DataFrame:
    """One-row frame ``(lower_bound)`` for a run at ``run_at``, derived from landed partitions.

    Partition filters use literal ``ods_date`` strings, so only the partitions
    consulted are read.
    """
    policy = WatermarkPolicy(policy)
    run_at = as_datetime(run_at)
    run_day = day_text(run_at)
    fallback = midnight_before(run_at)
    if policy is WatermarkPolicy.FIXED:
        bound = ntz(run_at - dt.timedelta(days=1))
        return landing.sparkSession.range(1).select(bound.alias("lower_bound"))
    if policy is WatermarkPolicy.YESTERDAY:
        y_day = day_text(fallback)
        return (landing.filter(F.col(PARTITION_COLUMN) == F.lit(y_day))
                .agg(F.coalesce(F.max(ts), ntz(fallback)).alias("lower_bound")))
    per_day = (landing.filter(F.col(PARTITION_COLUMN) < F.lit(run_day))
               .groupBy(PARTITION_COLUMN).agg(F.max(ts).alias("_max"))
               .filter(F.col("_max").isNotNull()))
    return per_day.agg(F.coalesce(F.max_by("_max", PARTITION_COLUMN), ntz(fallback)).alias("lower_bound"))


def watermark(landing: DataFrame | None, ts: str, run_at: str | dt.datetime,
              policy: WatermarkPolicy | str = WatermarkPolicy.LATEST) -> dt.datetime:
    """Lower bound of the next delta as a value (one aggregate row is collected).

    Without a landing table the bound is midnight of the day before the run date
    (or run time minus 24 hours under FIXED).
    """
    policy = WatermarkPolicy(policy)
    if policy is WatermarkPolicy.FIXED:
        return as_datetime(run_at) - dt.timedelta(days=1)
    if landing is None:
        return midnight_before(run_at)
    return watermark_frame(landing, ts, run_at, policy).first()["lower_bound"]


def latest_watermark(spark: SparkSession, table: str, ts: str, run_at: str | dt.datetime) -> dt.datetime:
    """The LATEST-policy bound read from a catalog landing table, newest partition first.

    Partition values come from the catalog; each probe reads one partition's
    time column, and the first partition before the run date that has a time
    settles it. A long history is therefore not scanned to find one value.
    """
    day = day_text(as_datetime(run_at))
    return newest_time(spark.table(table), ts, [d for d in landed_days(spark, table) if d < day], run_at)


def newest_time(history: DataFrame, ts: str, days: list[str], run_at: str | dt.datetime) -> dt.datetime:
    """The largest time in the newest of the days, given in order, that has one; else midnight before the run's day."""
    for candidate in reversed(days):
        found = history.filter(F.col(PARTITION_COLUMN) == F.lit(candidate)).agg(F.max(ts)).first()[0]
        if found is not None:
            return found
    return midnight_before(run_at)


def run_day(run_at: str | dt.datetime | dt.date) -> str:
    return day_text(as_date(run_at))


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)
