"""Landing: stamping ``ods_date``, aligning batches, and writing date partitions.

A landing table is a Parquet catalog table partitioned by ``ods_date`` (a
``yyyy-MM-dd`` string), optionally sub-partitioned by source columns. Its
schema is frozen by the first load; later batches are aligned to it.

Day writes use a *static* ``INSERT OVERWRITE ... PARTITION (ods_date = 'd')``:
the named day, including every stale sub-partition under it, is replaced and
no other day is touched. (A static overwrite without a date would replace the
whole table, so the date is always named.) Writes carry a ``REBALANCE`` hint on
the partition columns so each day is written by a few right-sized tasks
instead of every task writing a small file into every day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

PARTITION_COLUMN = "ods_date"


class LandingError(RuntimeError):
    """A landing write was refused before anything was written."""


def stamp_run_date(df: DataFrame, run_day: str) -> DataFrame:
    """Add ``ods_date`` = the run date (``yyyy-MM-dd``) to every row."""
    return df.withColumn(PARTITION_COLUMN, F.lit(run_day))


def stamp_event_date(df: DataFrame, ts: str) -> DataFrame:
    """Add ``ods_date`` = the calendar date of each row's own ``ts`` (NULL stays NULL)."""
    return df.withColumn(PARTITION_COLUMN, F.date_format(F.col(ts), "yyyy-MM-dd"))


def align_to_landing(df: DataFrame, landing_columns: list[str]) -> DataFrame:
    """Select the landing table's columns, in its order, without ``ods_date``.

    Names compare exactly. Extra batch columns are dropped; a landing column the
    batch lacks raises before any row is written.
    """
    wanted = [c for c in landing_columns if c != PARTITION_COLUMN]
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise LandingError(f"batch lacks landing columns {missing}")
    return df.select(*wanted)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def data_columns(spark: SparkSession, table: str) -> list[str]:
    """A landing table's columns in order (partition columns included, last)."""
    return spark.table(table).columns


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def land_create(df: DataFrame, table: str, sub_partitions: tuple[str, ...] = ()) -> DataFrame:
    """Create a Parquet landing table partitioned by ``ods_date`` (then ``sub_partitions``) and fill it.

    ``df`` must carry ``ods_date``. Fails if the table exists. Returns the table
    as read back through the catalog.
    """
    spark = df.sparkSession
    if table_exists(spark, table):
        raise LandingError(f"{table} already exists")
    if PARTITION_COLUMN not in df.columns:
        raise LandingError("the frame has no ods_date column")
    parts = [PARTITION_COLUMN, *sub_partitions]
    data = [c for c in df.columns if c not in parts]
    ordered = df.select(*data, F.col(PARTITION_COLUMN).cast("string").alias(PARTITION_COLUMN),
                        *sub_partitions)
    (ordered.hint("rebalance", *parts)
     .write.format("parquet").mode("errorifexists").partitionBy(*parts).saveAsTable(table))
    return spark.table(table)


def land_create_empty(spark: SparkSession, schema: StructType, table: str,
                      sub_partitions: tuple[str, ...] = ()) -> DataFrame:
    """Create an empty landing table with ``schema`` plus ``ods_date`` (and sub-partitions); write no rows."""
    if table_exists(spark, table):
        raise LandingError(f"{table} already exists")
    fields = [f for f in schema.fields if f.name != PARTITION_COLUMN]
    data = StructType([f for f in fields if f.name not in sub_partitions])
    subs = StructType([f for f in fields if f.name in sub_partitions])
    cols = _ddl(data) + f", `{PARTITION_COLUMN}` string" + (", " + _ddl(subs) if sub_partitions else "")
    part_list = ", ".join(f"`{c}`" for c in (PARTITION_COLUMN, *sub_partitions))
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY ({part_list})")
    return spark.table(table)


def landed_days(spark: SparkSession, table: str) -> list[str]:
    """The ``ods_date`` values of a landing table's partitions, from catalog metadata (no data read)."""
    days = set()
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        for part in row[0].split("/"):
            name, _, value = part.partition("=")
            if name == PARTITION_COLUMN:
                days.add(value)
    return sorted(days)


def _bring_home(spark: SparkSession, table: str, day: str) -> None:
    """Point a day's partition back at the table's own folder, if merging its files has moved it.

    An overwrite leaves the catalog with the table's own folder for the day, wherever it wrote.
    """
    partition = f"PARTITION (`{PARTITION_COLUMN}` = '{day}')"
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table} {partition}").filter(F.col("col_name") == "Location").collect()
    here, root = (r["data_type"].rstrip("/") for r in found)  # the partition's, then the table's
    if here != f"{root}/{PARTITION_COLUMN}={day}":
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{root}/{PARTITION_COLUMN}={day}'")


def overwrite_day(df: DataFrame, table: str, day: str, force: bool = False) -> None:
    """Replace the ``day`` partition of ``table`` with ``df``; no other day changes.

    ``df`` is aligned to the table's columns first (a missing column fails before
    writing). Sub-partition values come from the rows; every stale sub-partition
    of the day is cleared. An empty ``df`` leaves the day empty. Rewriting a day
    older than the newest landed day is refused unless ``force``: the source
    holds current rows only, so that day's versions could not be recovered. An
    empty string as a sub-partition value is refused: it would read back as NULL.
    """
    spark = df.sparkSession
    parts = partition_columns(spark, table)
    if not parts or parts[0] != PARTITION_COLUMN:
        raise LandingError(f"{table} is not partitioned by {PARTITION_COLUMN} first")
    subs = parts[1:]
    days = landed_days(spark, table)
    if not force and any(d > day for d in days):
        raise LandingError(f"{table} has partitions after {day}; rerun refused without force")
    table_cols = [c for c in data_columns(spark, table) if c not in parts]
    batch = align_to_landing(df, table_cols + subs)
    for c in subs:
        if isinstance(batch.schema[c].dataType, StringType) and not batch.filter(F.col(c) == "").isEmpty():
            raise LandingError(f"{table} can't keep an empty string in its partition column {c}")
    view = f"lf_batch_{uuid.uuid4().hex[:12]}"
    hinted = batch.hint("rebalance", *subs) if subs else batch.hint("rebalance")
    hinted.createOrReplaceTempView(view)
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key, None)
    # Static mode: the whole named day is cleared, stale sub-partitions included,
    # whatever mode the session otherwise uses.
    spark.conf.set(mode_key, "static")
    try:
        if not subs and day in days:
            _bring_home(spark, table, day)
        spec = f"`{PARTITION_COLUMN}` = '{day}'" + "".join(f", `{c}`" for c in subs)
        select = ", ".join(f"`{c}`" for c in table_cols + subs)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {select} FROM `{view}`")
        if not subs:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (`{PARTITION_COLUMN}` = '{day}')")
    finally:
        if previous is None:
            spark.conf.unset(mode_key)
        else:
            spark.conf.set(mode_key, previous)
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` by column name (insert order follows the table)."""
    spark = df.sparkSession
    cols = data_columns(spark, table)
    df.select(*cols).write.insertInto(table)


def retention_plan(files: DataFrame, tasks: DataFrame, before_day: str) -> DataFrame:
    """Landing partitions older than ``before_day`` and superseded export versions, with their sizes.

    ``removable`` is true for every superseded version. Of the partitions only those can go
    whose table is loaded by COMPLETE tasks alone: other views are rebuilt from old days too.
    """
    table = ["db_name", "table_name"]
    size = [F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")]
    snapshots = tasks.groupBy(F.col("sink_db").alias("db_name"), F.col("sink_table").alias("table_name")).agg(
        F.min(F.coalesce(F.col("mode") == "COMPLETE", F.lit(False))).alias("removable"))
    days = (files.filter(F.col("ods_date") < F.lit(before_day)).groupBy(*table, "ods_date").agg(*size)
            .join(snapshots, table, "left")
            .select(*table, "ods_date", F.lit(None).cast("bigint").alias("version"), "files", "bytes",
                    F.coalesce("removable", F.lit(False)).alias("removable")))
    versions = files.filter(F.col("ods_date").isNull() & F.col("version").isNotNull()).groupBy(*table, "version").agg(*size)
    newest = versions.groupBy(*table).agg(F.max("version").alias("_lf_newest"))
    old = (versions.join(newest, table).filter(F.col("version") < F.col("_lf_newest"))
           .select(*table, F.lit(None).cast("string").alias("ods_date"), "version", "files", "bytes",
                   F.lit(True).alias("removable")))
    return days.unionByName(old)
