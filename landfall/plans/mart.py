"""A daily trade mart, brought up to date load by load.

Each load of trades is kept under its own number and the days of its trades. The mart
then computes exactly those days again, from all loads, and replaces them: counts of
distinct members can't be added up, and late trades change days that were built before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import landing

DAY, LOAD = "trade_date", "load_id"
#: The day of trades without a time, as partition value.
UNKNOWN = "unknown"
_TRADES = f"area_code string, member_id bigint, amount decimal(12,2), {DAY} string, {LOAD} bigint"
_MART = f"area_code string, trades bigint, members bigint, amount decimal(22,2), {DAY} string"


def daily_totals(trades: DataFrame) -> DataFrame:
    """Trades, distinct known members and the exact sum of amounts for each day and area."""
    # First per member, so that the hot guest account shrinks before the shuffle.
    members = trades.groupBy(DAY, "area_code", "member_id").agg(F.count(F.lit(1)).alias("trades"), F.sum("amount").alias("amount"))
    return members.groupBy(DAY, "area_code").agg(F.sum("trades").alias("trades"), F.count("member_id").alias("members"),
                                                 F.sum("amount").cast("decimal(22,2)").alias("amount"))


def _replace_partitions(rows: DataFrame, table: str) -> None:
    """Replace the partitions that occur in the rows, and no others."""
    conf, key = rows.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(key)
    conf.set(key, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        conf.set(key, before)


def _create(spark: SparkSession, table: str, columns: str, *parts: str) -> None:
    if not landing.table_exists(spark, table):
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(parts)})")


def apply_load(trades: DataFrame, load_id: int, trades_table: str, mart_table: str) -> None:
    """Add one load of trades to the mart. A load that comes again replaces itself.

    ``trades`` has create_time, area_code, member_id and amount. A load applied again must
    hold the same trades. Both tables are created on first use.
    """
    spark = trades.sparkSession
    _create(spark, trades_table, _TRADES, DAY, LOAD)
    _create(spark, mart_table, _MART, DAY)
    day = F.coalesce(F.date_format("create_time", "yyyy-MM-dd"), F.lit(UNKNOWN))
    rows = trades.select("area_code", "member_id", "amount", day.alias(DAY), F.lit(load_id).cast("long").alias(LOAD))
    _replace_partitions(rows.hint("rebalance", DAY), trades_table)
    # Days come from the catalog, so the load isn't read again for them.
    parts = [dict(x.split("=", 1) for x in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {trades_table}").collect()]
    touched = sorted({p[DAY] for p in parts if p[LOAD] == str(load_id)})
    if touched:
        totals = daily_totals(spark.table(trades_table).where(F.col(DAY).isin(touched)))
        _replace_partitions(totals.select("area_code", "trades", "members", "amount", DAY).hint("rebalance", DAY), mart_table)


def read_mart(spark: SparkSession, mart_table: str) -> DataFrame:
    """The mart, with a NULL day for trades without a time."""
    day = F.when(F.col(DAY) != UNKNOWN, F.col(DAY)).cast("date")
    return spark.table(mart_table).select(day.alias(DAY), "area_code", "trades", "members", "amount")
