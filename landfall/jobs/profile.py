"""Profiling jobs over the source tables and export targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs.common import TRADE_COLUMNS
from landfall.operators import profile
from landfall.sources.files import read_table

WINDOW_BEGIN = "2025-12-30 00:00:00"
WINDOW_END = "2025-12-31 00:00:00"
HEAVY_SHARE = 0.01

COLUMN_STATS_SQL = """
SELECT max(create_time) AS max_value, min(create_time) AS min_value, count(*) AS cardinality FROM src_trade
"""

COLUMN_EXTREMA_SQL = "SELECT max(update_time) AS max_value, min(update_time) AS min_value FROM src_member"

ROW_COUNT_SQL = """
SELECT 'tgt_member_pk' AS table_name, count(*) AS row_count,
       CASE WHEN count(*) <= 1000 THEN 'atomic' ELSE 'truncate' END AS replace_path FROM tgt_member_pk
UNION ALL
SELECT 'tgt_member_any', count(*), CASE WHEN count(*) <= 1000 THEN 'atomic' ELSE 'truncate' END FROM tgt_member_any
"""

DISTINCT_PAY_CHANNELS_SQL = "SELECT DISTINCT pay_channel FROM src_trade"

DISTINCT_AREAS_IN_WINDOW_SQL = f"""
SELECT DISTINCT area_code FROM src_trade
WHERE create_time > TIMESTAMP '{WINDOW_BEGIN}' AND create_time < TIMESTAMP '{WINDOW_END}'
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM src_trade" for c in TRADE_COLUMNS)

HEAVY_HITTERS_SQL = f"""
SELECT member_id, count(*) / (SELECT count(*) FROM src_trade) AS share
FROM src_trade WHERE member_id IS NOT NULL GROUP BY member_id
HAVING count(*) >= {HEAVY_SHARE} * (SELECT count(*) FROM src_trade)
"""

SPLIT_BALANCE_SQL = """
WITH s AS (SELECT count(*) AS n, min(trade_id) AS lo, max(trade_id) AS hi FROM src_trade),
k AS (SELECT least(n // 10000 + 1, 100) AS parts, lo, hi FROM s),
r AS (SELECT coalesce(CAST(((t.trade_id - k.lo) * k.parts) // (k.hi - k.lo + 1) AS INTEGER), 0) AS part
      FROM src_trade t, k),
h AS (SELECT coalesce(CAST((('0x' || substr(md5(t.trade_no), 1, 15))::UBIGINT % 100) AS INTEGER), 0) AS part
      FROM src_trade t),
rp AS (SELECT CAST(i AS INTEGER) AS part FROM k, range(k.parts) t(i)),
hp AS (SELECT CAST(i AS INTEGER) AS part FROM range(100) t(i))
SELECT 'range' AS strategy, rp.part, CAST(count(r.part) AS BIGINT) AS row_count
FROM rp LEFT JOIN r ON rp.part = r.part GROUP BY rp.part
UNION ALL
SELECT 'hash', hp.part, CAST(count(h.part) AS BIGINT) FROM hp LEFT JOIN h ON hp.part = h.part GROUP BY hp.part
"""


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "src_trade")


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of trade times and the trade table's row count (its 'cardinality')."""
    return profile.column_stats(_trades(spark, data_dir), "create_time")


def column_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest member update time."""
    return profile.column_extrema(read_table(spark, data_dir, "src_member"), "update_time")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each export target and the replace path (atomic or truncate) that follows."""
    pk = profile.row_count(read_table(spark, data_dir, "tgt_member_pk"), "tgt_member_pk")
    anykey = profile.row_count(read_table(spark, data_dir, "tgt_member_any"), "tgt_member_any")
    return pk.unionByName(anykey)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment channels of the trade table, NULL included."""
    return profile.distinct_values(_trades(spark, data_dir), "pay_channel")


def distinct_values_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct area codes of trades strictly inside one day's window."""
    return profile.distinct_values_window(_trades(spark, data_dir), "area_code", "create_time",
                                          WINDOW_BEGIN, WINDOW_END)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every trade column."""
    return profile.column_profile(_trades(spark, data_dir).select(*TRADE_COLUMNS))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every trade column."""
    return profile.approx_cardinality(_trades(spark, data_dir).select(*TRADE_COLUMNS))


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members holding at least 1% of all trades: the keys that skew joins on member."""
    return profile.heavy_hitters(_trades(spark, data_dir), "member_id", HEAVY_SHARE)


def approx_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 trade-id ranges of roughly equal row count, for a balanced parallel read."""
    return profile.approx_split_bounds(_trades(spark, data_dir), "trade_id")


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per part of a range split on trade id and of a hash split on trade number."""
    return profile.split_balance(_trades(spark, data_dir), "trade_id", ["trade_no"])
