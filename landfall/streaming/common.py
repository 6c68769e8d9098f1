"""Shared pieces of the streams: reading a file stream, publishing a batch, running to the end."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_stream(spark: SparkSession, path: str, schema: StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``path`` (oldest first).

    ``files_per_trigger`` bounds a micro-batch (by default a batch takes every
    file that has arrived), which bounds the state touched per batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def publish_version(result: DataFrame, table: str, batch_id: int) -> None:
    """Write ``result`` as the table's version for ``batch_id`` and switch the table to it.

    The switch is one catalog operation and is the batch's commit point. Every
    attempt writes a fresh folder (nothing is overwritten or removed); a
    micro-batch replayed after the switch finds its version already published
    and changes nothing.
    """
    spark = result.sparkSession
    location = table_location(spark, table)
    base = re.sub(r"__b\d{12}_[0-9a-f]{8}$", "", location)
    version = f"{base}__b{batch_id:012d}"
    if location.startswith(version):
        return
    target = f"{version}_{uuid.uuid4().hex[:8]}"
    result.write.mode("errorifexists").parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"].rstrip("/")


def ensure_table(spark: SparkSession, table: str, schema: StructType, location: str) -> None:
    """Create the published table (empty) on first use."""
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], schema).write.format("parquet").option("path", location).saveAsTable(table)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
