"""Column and table profiles used to plan loads and to audit sources.

All profiles are aggregates: partial aggregation runs before any shuffle, so a
skewed value or key costs no more than any other. Only bounded results (one
row, one row per column, per part or per heavy key) ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.hashing import md5_bucket
from landfall.functions.timeutil import ntz

REPLACE_THRESHOLD = 1000  # targets up to this many rows are replaced in one transaction
MAX_SPLITS = 100          # most parts a split read uses
ROWS_PER_SPLIT = 10000    # target rows per range part


def column_stats(df: DataFrame, column: str) -> DataFrame:
    """Largest and smallest non-NULL value and the table's row count (not a distinct count)."""
    return df.agg(F.max(column).alias("max_value"), F.min(column).alias("min_value"),
                  F.count(F.lit(1)).alias("cardinality"))


def column_extrema(df: DataFrame, column: str) -> DataFrame:
    """Largest and smallest non-NULL value; NULL when there is none."""
    return df.agg(F.max(column).alias("max_value"), F.min(column).alias("min_value"))


def row_count(df: DataFrame, table_name: str, threshold: int = REPLACE_THRESHOLD) -> DataFrame:
    """Row count of an export target and the replace path it implies."""
    n = F.count(F.lit(1))
    return df.agg(F.lit(table_name).alias("table_name"), n.alias("row_count"),
                  F.when(n <= threshold, F.lit("atomic")).otherwise(F.lit("truncate")).alias("replace_path"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, compared exactly; NULL is one value."""
    return df.select(column).distinct()


def distinct_values_window(df: DataFrame, column: str, ts: str, begin, end) -> DataFrame:
    """Distinct values among rows with ``begin < ts < end``; NULL times never qualify."""
    return (df.filter((F.col(ts) > ntz(begin)) & (F.col(ts) < ntz(end)))
            .select(column).distinct())


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and exact distinct non-NULL values (strings exact, decimals by value).

    Each column is counted by itself: a task reads that column alone and holds only
    its distinct values, not those of all columns at once. Values keep their own types.
    """
    def counted(column: str) -> DataFrame:
        values = df.groupBy(F.col(column).alias("_lf_v")).agg(F.count(F.lit(1)).alias("_lf_n"))
        rows, nulls = F.sum("_lf_n"), F.sum(F.when(F.col("_lf_v").isNull(), F.col("_lf_n")))
        return values.agg(F.coalesce(rows, F.lit(0)).alias("row_count"), F.coalesce(nulls, F.lit(0)).alias("null_count"),
                          F.count("_lf_v").alias("distinct_count")).select(F.lit(column).alias("column_name"), "*")

    return reduce(DataFrame.unionAll, map(counted, df.columns))


def approx_cardinality(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column.

    One HyperLogLog sketch per column (``2**lg_k`` buckets: about 0.8% relative
    standard error at the default), built per task and merged, so the cost is
    one pass and a few kilobytes per column whatever the table size. Values are
    sketched in text form, so strings compare exactly and decimals by value; the
    sign before them makes an empty string count, which sketches skip.
    """
    row = df.agg(*[F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_k).alias(c) for c in df.columns])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.hll_sketch_estimate(F.col(c)), F.lit(0)).cast("double").alias("estimate"))
        for c in df.columns])).alias("_lf_e")).select("_lf_e.*")


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows (NULL counts in the total, never reported).

    Counts per key are exact and partially aggregated per task; the total is a
    single scalar fetched first, so the share filter is a literal comparison.
    """
    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"{key} bigint, share double")
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_lf_n"))
            .filter(F.col(key).isNotNull() & (F.col("_lf_n") >= F.lit(min_share * total)))
            .select(key, (F.col("_lf_n") / F.lit(float(total))).alias("share")))


def approx_split_bounds(df: DataFrame, key: str, parts: int = MAX_SPLITS, accuracy: int = 20000) -> DataFrame:
    """``parts`` key ranges of roughly equal row count: ``lower <= key < upper`` (last part closed).

    Interior bounds are approximate quantiles (rank error about 1/accuracy of the
    rows); the outer bounds are the exact minimum and maximum.
    """
    probs = [k / parts for k in range(1, parts)]
    bounds = df.agg(F.min(key).alias("_lf_min"), F.max(key).alias("_lf_max"),
                    F.percentile_approx(key, probs, accuracy).alias("_lf_q"))
    edges = bounds.select(F.concat(F.array("_lf_min"), "_lf_q", F.array("_lf_max")).alias("_lf_e"))
    return (edges.select(F.posexplode(F.arrays_zip(F.slice("_lf_e", 1, parts),
                                                   F.slice("_lf_e", 2, parts))).alias("part", "_lf_p"))
            .select(F.col("part").cast("int"), F.col("_lf_p.0").alias("lower"), F.col("_lf_p.1").alias("upper")))


def range_split_count(rows: int, rows_per_split: int = ROWS_PER_SPLIT, max_splits: int = MAX_SPLITS) -> int:
    """Number of range parts for a table of ``rows`` rows."""
    return min(rows // rows_per_split + 1, max_splits)


def split_balance(df: DataFrame, range_key: str, hash_keys: list[str], hash_buckets: int = MAX_SPLITS) -> DataFrame:
    """Rows per part of a range split and of a hash split, every part listed, to spot skew before reading."""
    spark = df.sparkSession
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(range_key).alias("lo"),
                   F.max(range_key).alias("hi")).first()
    n_range = range_split_count(stats["n"])
    if stats["lo"] is None:
        range_part = F.lit(0)
    else:
        span = int(stats["hi"]) - int(stats["lo"]) + 1
        range_part = F.expr(f"CAST((({range_key} - {int(stats['lo'])}) * {n_range}) DIV {span} AS INT)")
    # A NULL key is read with the first part of either split, so it is counted there.
    parts = df.select(F.coalesce(range_part, F.lit(0)).alias("r"),
                      F.coalesce(md5_bucket(hash_buckets, *[F.col(k) for k in hash_keys]), F.lit(0)).alias("h"))
    counted = parts.select(F.explode(F.array(
        F.struct(F.lit("range").alias("strategy"), F.col("r").alias("part")),
        F.struct(F.lit("hash").alias("strategy"), F.col("h").alias("part")))).alias("_lf_s")).select("_lf_s.*")
    counts = counted.groupBy("strategy", "part").agg(F.count(F.lit(1)).alias("row_count"))
    all_parts = (spark.range(n_range).select(F.lit("range").alias("strategy"), F.col("id").cast("int").alias("part"))
                 .unionByName(spark.range(hash_buckets).select(F.lit("hash").alias("strategy"),
                                                               F.col("id").cast("int").alias("part"))))
    return (all_parts.join(counts, ["strategy", "part"], "left")
            .select("strategy", "part", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
