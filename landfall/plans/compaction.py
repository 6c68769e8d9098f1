"""Merge the small files of a landing table's days without changing its rows or stopping its readers.

All merged days are written to a new folder first. Each day's partition is then pointed
at its new files with one catalog operation, so readers see it either as before or
merged. The old files stay for the owner's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.landing import PARTITION_COLUMN, LandingError, partition_columns
from landfall.streaming.common import table_location

#: Size of the files to aim at, in bytes.
FILE_BYTES = 128 << 20
MERGED = "__merged-"


def day_files(rows: DataFrame) -> DataFrame:
    """For each day its files, their bytes and rows, and whether one earlier merge has written them all.

    No data column is read.
    """
    merge = F.regexp_extract("path", rf"({MERGED}.*)part-\d+-([0-9a-f-]{{36}})", 2)  # empty for other files
    file = rows.select(PARTITION_COLUMN, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    file = file.groupBy(PARTITION_COLUMN, "path").agg(F.max("size").alias("size"), F.count(F.lit(1)).alias("n"))
    return file.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.sum("n").alias("rows"),
        ((F.min(merge) == F.max(merge)) & (F.min(merge) != "")).alias("merged"))


def compact_landing(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge the files of every day that has more than its bytes need; return those days.

    A day that one merge has written as a whole is never merged again, so a second run
    rewrites nothing. If writing fails, or a day's files changed meanwhile, no partition
    is switched. Days without a date are left alone.
    """
    if partition_columns(spark, table) != [PARTITION_COLUMN]:
        raise LandingError(f"{table} isn't partitioned by {PARTITION_COLUMN} alone")
    landed = spark.table(table)
    need = F.ceil(F.col("bytes") / file_bytes).cast("int")
    # One small row for each day.
    before = {r[PARTITION_COLUMN]: r for r in day_files(landed).where(F.col(PARTITION_COLUMN).isNotNull() & ~F.col("merged"))
              .withColumn("need", need).where("files > need").collect()}
    if not before:
        return []
    days = spark.createDataFrame([(day, r["need"]) for day, r in before.items()], f"{PARTITION_COLUMN} string, _lf_files int")
    # Rows are dealt by their place in their file, so copies of one row spread as well.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    dealt = landed.where(F.col(PARTITION_COLUMN).isin(list(before))).withColumn("_lf_place", place).join(F.broadcast(days), PARTITION_COLUMN)
    dealt = dealt.withColumn("_lf_file", F.pmod("_lf_place", "_lf_files")).repartition(PARTITION_COLUMN, "_lf_file")
    folder = f"{table_location(spark, table)}{MERGED}{uuid.uuid4().hex[:12]}"
    dealt.select(*landed.columns).write.partitionBy(PARTITION_COLUMN).parquet(folder)

    spark.catalog.refreshTable(table)
    now = {r[PARTITION_COLUMN]: r for r in day_files(spark.table(table)).collect()}
    written = {str(r[PARTITION_COLUMN]): r["rows"] for r in day_files(
        spark.read.schema(landed.schema).parquet(folder)).collect()}
    for day, r in before.items():
        if written.get(day) != r["rows"] or (now[day]["files"], now[day]["bytes"]) != (r["files"], r["bytes"]):
            raise LandingError(f"{day} of {table} changed while it was merged")
    for day in before:
        spark.sql(f"ALTER TABLE {table} PARTITION (`{PARTITION_COLUMN}` = '{day}') SET LOCATION '{folder}/{PARTITION_COLUMN}={day}'")
    spark.catalog.refreshTable(table)
    return sorted(before)
