"""Extraction jobs: what a load would read from the member and trade sources."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.timeutil import midnight_before
from landfall.jobs.common import MEMBER_COLUMNS, MEMBER_KEY, MEMBER_TIME, TRADE_COLUMNS
from landfall.operators import extract, landing
from landfall.session import ensure_checkpoint_dir
from landfall.sources import jdbc
from landfall.sources.files import read_table

log = logging.getLogger(__name__)

HISTORY_CUTOFF = "2025-12-01 02:00:00"
DELTA_LOWER = "2025-12-30 02:00:00"
DELTA_UPPER = "2025-12-31 02:00:00"
FILL_FALLBACK_DAY = "2026-01-01"
RUN_DAY = "2026-01-01"
WATERMARK_RUNS = ["2025-12-15 02:00:00", "2026-01-01 02:00:00"]

_MEMBER = ", ".join(MEMBER_COLUMNS[:-1])

EXTRACT_SNAPSHOT_SQL = "SELECT * FROM src_member"

EXTRACT_HISTORY_SQL = f"""
WITH s AS (SELECT coalesce(CAST(CAST(min(update_time) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP),
                           TIMESTAMP '2025-11-30 00:00:00') AS sentinel FROM src_member)
SELECT {_MEMBER}, coalesce(update_time, s.sentinel) AS update_time
FROM src_member, s
WHERE update_time IS NULL OR update_time < TIMESTAMP '{HISTORY_CUTOFF}'
"""

EXTRACT_INCREMENTAL_SQL = f"""
SELECT * FROM src_trade
WHERE create_time > TIMESTAMP '{DELTA_LOWER}' AND create_time < TIMESTAMP '{DELTA_UPPER}'
"""

FILL_NULL_TIME_SQL = f"""
WITH s AS (SELECT coalesce(CAST(CAST(min(update_time) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP),
                           TIMESTAMP '2025-12-31 00:00:00') AS sentinel FROM src_member)
SELECT {_MEMBER}, coalesce(update_time, s.sentinel) AS update_time FROM src_member, s
"""

NULL_TIME_SENTINEL_SQL = """
SELECT 'src_member' AS table_name, 'update_time' AS column_name,
       coalesce(CAST(CAST(min(update_time) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP),
                TIMESTAMP '2025-12-31 00:00:00') AS sentinel FROM src_member
UNION ALL
SELECT 'src_trade', 'create_time',
       coalesce(CAST(CAST(min(create_time) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP),
                TIMESTAMP '2025-12-31 00:00:00') FROM src_trade
"""

STAMP_RUN_DATE_SQL = f"SELECT *, '{RUN_DAY}' AS ods_date FROM src_member"

STAMP_EVENT_DATE_SQL = "SELECT *, strftime(create_time, '%Y-%m-%d') AS ods_date FROM src_trade"

ALIGN_TO_LANDING_SQL = f"SELECT {', '.join(MEMBER_COLUMNS)} FROM src_member"

HIGH_WATERMARK_SQL = """
WITH p AS (SELECT ods_date, max(update_time) AS m FROM ods_member GROUP BY ods_date),
r AS (SELECT * FROM (VALUES ('2025-12-15', TIMESTAMP '2025-12-15 02:00:00'),
                            ('2026-01-01', TIMESTAMP '2026-01-01 02:00:00')) t(run_date, run_at))
SELECT run_date, 'latest' AS policy,
       coalesce((SELECT arg_max(m, ods_date) FROM p WHERE p.ods_date < r.run_date AND m IS NOT NULL),
                CAST(CAST(run_at AS DATE) - INTERVAL 1 DAY AS TIMESTAMP)) AS lower_bound
FROM r
UNION ALL
SELECT run_date, 'yesterday',
       coalesce((SELECT max(m) FROM p WHERE p.ods_date = strftime(CAST(run_at AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')),
                CAST(CAST(run_at AS DATE) - INTERVAL 1 DAY AS TIMESTAMP))
FROM r
UNION ALL
SELECT run_date, 'fixed', run_at - INTERVAL 1 DAY FROM r
"""

SOURCE_TRADES_SQL = "SELECT * FROM src_trade"
SOURCE_MEMBERS_SQL = "SELECT * FROM src_member"

TRADES_WITH_BUCKET_SQL = """
SELECT *, CAST((('0x' || substr(md5(trade_no), 1, 15))::UBIGINT % 100) AS INTEGER) AS bucket FROM src_trade
"""


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "src_member")


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "src_trade")


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot extract of the member source: every row and column, no cutoff."""
    return extract.snapshot(_members(spark, data_dir))


def extract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History extract of the member source before the first load's cutoff, NULL times filled."""
    members = _members(spark, data_dir)
    sentinel = extract.null_time_sentinel(members, MEMBER_TIME, HISTORY_CUTOFF)
    return extract.history(members, MEMBER_TIME, HISTORY_CUTOFF, sentinel)


def extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades strictly between two instants (one daily delta window)."""
    return extract.incremental(_trades(spark, data_dir), "create_time", DELTA_LOWER, DELTA_UPPER)


def fill_null_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with NULL update times replaced by the sentinel, time column last."""
    members = _members(spark, data_dir)
    sentinel = extract.null_time_sentinel(members, MEMBER_TIME, FILL_FALLBACK_DAY)
    return extract.fill_null_time(members, MEMBER_TIME, sentinel)


def null_time_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The NULL-time fill value of each source time column."""
    fallback = midnight_before(FILL_FALLBACK_DAY)

    def one(table: str, column: str) -> DataFrame:
        return read_table(spark, data_dir, table).agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            extract.sentinel_column(F.col(column), fallback).alias("sentinel"))

    return one("src_member", MEMBER_TIME).unionByName(one("src_trade", "create_time"))


def stamp_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members stamped with the run date as ods_date."""
    return landing.stamp_run_date(_members(spark, data_dir), RUN_DAY)


def stamp_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades stamped with their own event date as ods_date."""
    return landing.stamp_event_date(_trades(spark, data_dir), "create_time")


def align_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """A member batch aligned to the landing table's columns (order and names of the landing side)."""
    landing_cols = read_table(spark, data_dir, "ods_member").columns
    return landing.align_to_landing(_members(spark, data_dir), landing_cols)


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower bound of the next member delta under each watermark policy, for two run dates."""
    ensure_checkpoint_dir(spark)
    # One row per landing day answers every policy, so the history is read once.
    history = read_table(spark, data_dir, "ods_member").groupBy("ods_date").agg(
        F.max(MEMBER_TIME).alias(MEMBER_TIME)).checkpoint()
    frames = []
    for run_at in WATERMARK_RUNS:
        for policy in extract.WatermarkPolicy:
            frames.append(extract.watermark_frame(history, MEMBER_TIME, run_at, policy)
                          .select(F.lit(extract.run_day(run_at)).alias("run_date"),
                                  F.lit(policy.value).alias("policy"), "lower_bound"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def jdbc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade source read whole with its declared schema, as a database read returns it."""
    return _trades(spark, data_dir).select(*TRADE_COLUMNS)


def split_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade source read in key ranges of trade_id (same rows as one plain read)."""
    trades = _trades(spark, data_dir)
    plan = jdbc.plan_frame_split(trades, ["trade_id"], [], jdbc.PRIMARY_KEY)
    log.info("range split on trade_id: %d parts over [%s, %s)", plan.num_partitions, plan.lower, plan.upper)
    return trades


def split_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade source read in 100 hash buckets of trade_no, each row with its bucket."""
    return jdbc.with_bucket(_trades(spark, data_dir), ["trade_no"])


def split_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade source read with one part per area code plus one for NULL (same rows as a plain read)."""
    trades = _trades(spark, data_dir)
    plan = jdbc.plan_frame_split(trades, [], ["area_code"], jdbc.PARTITION_COLUMN)
    log.info("value split on %s", plan.column)
    return trades


def parallel_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member source read in parallel with the split its key calls for (range on member_id)."""
    members = _members(spark, data_dir)
    plan = jdbc.plan_frame_split(members, [MEMBER_KEY], [])
    log.info("parallel extract of src_member: strategy %s, %d parts", plan.strategy, plan.num_partitions)
    return members
