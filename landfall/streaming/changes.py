"""A published table as a base plus the changes that micro-batches have appended since.

A micro-batch writes nothing but its own rows, into a partition of its own, so it costs
the same however large the table is, and a replayed one replaces its earlier attempt.
Readers merge the base with the pending changes. Folding writes that merge as the next
version of the base and switches the table to it in one step; the version's name holds
the newest batch in it, so the changes it covers stop counting in the same step.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.streaming.common import publish_version, table_location

BATCH = "_lf_batch"


def changes_table(table: str) -> str:
    """The name of the changes beside a table, which may be quoted and qualified."""
    return f"{table[:-1]}__changes`" if table.endswith("`") else f"{table}__changes"


def create_changes(spark: SparkSession, table: str, schema: StructType, location: str) -> None:
    """Create the table of changes on first use."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {changes_table(table)} ({columns}, `{BATCH}` bigint) "
              f"USING parquet PARTITIONED BY (`{BATCH}`) LOCATION '{location}'")


def folded_batch(spark: SparkSession, table: str) -> int:
    """The newest batch whose changes the base holds already; -1 if there is none."""
    version = re.search(r"__b(\d{12})_[0-9a-f]{8}$", table_location(spark, table))
    return int(version[1]) if version else -1


def write_changes(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay replaces them, or changes nothing once they are folded."""
    spark = rows.sparkSession
    if batch_id <= folded_batch(spark, table):
        return
    target = changes_table(table)
    columns = ", ".join(f"`{c}`" for c in spark.table(target).columns if c != BATCH)
    view = f"lf_changes_{uuid.uuid4().hex[:12]}"
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION (`{BATCH}` = {batch_id}) SELECT {columns} FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def pending_changes(spark: SparkSession, table: str) -> DataFrame:
    """The changes that the base doesn't hold yet."""
    return spark.table(changes_table(table)).filter(F.col(BATCH) > folded_batch(spark, table)).drop(BATCH)


def fold(merged: DataFrame, table: str, newest: int | None) -> None:
    """Publish ``merged``, the base with all changes up to the batch ``newest``, as the next base.

    Partitions that an earlier fold covered leave the catalog; their files stay for the
    owner's retention policy, and readers that opened the last base still find its changes.
    """
    spark = merged.sparkSession
    before = folded_batch(spark, table)
    if newest is None or newest <= before:
        return
    publish_version(merged, table, newest)
    for batch in batches(spark, table):
        if batch <= before:
            spark.sql(f"ALTER TABLE {changes_table(table)} DROP IF EXISTS PARTITION (`{BATCH}` = {batch})")


def batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches in the catalog, in order; no data is read."""
    return sorted(int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {changes_table(table)}").collect())
