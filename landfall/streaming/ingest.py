"""Streaming APPEND ingest: rows land under their own event date as they arrive.

Rows with a time go to the landing folder, partitioned by ``ods_date`` (the
row's own date, however late it arrives); rows without one go to a quarantine
folder. Both are written by Spark's file sink, whose commit log makes each
micro-batch land exactly once, so a restart from the checkpoint neither loses
nor repeats rows. No state is kept: late rows need no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.operators.landing import stamp_event_date
from landfall.streaming.common import read_stream, run_available


def landing_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("ods_date", StringType())])


def stream_land_append(spark: SparkSession, source_path: str, schema: StructType, ts: str,
                       landing_path: str, quarantine_path: str, checkpoint: str,
                       available_now: bool = True, files_per_trigger: int | None = None):
    """Start (and, with ``available_now``, run to the end) the landing and quarantine streams."""
    rows = read_stream(spark, source_path, schema, files_per_trigger)
    landed = (stamp_event_date(rows.filter(F.col(ts).isNotNull()), ts)
              .writeStream.format("parquet").partitionBy("ods_date")
              .option("path", landing_path).option("checkpointLocation", f"{checkpoint}/landing"))
    held = (rows.filter(F.col(ts).isNull())
            .writeStream.format("parquet")
            .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint}/quarantine"))
    if available_now:
        landed, held = landed.trigger(availableNow=True), held.trigger(availableNow=True)
    queries = [landed.start(), held.start()]
    if available_now:
        for q in queries:
            run_available(q)
    return queries


def read_landed(spark: SparkSession, landing_path: str, schema: StructType) -> DataFrame:
    """The landed rows, with ``ods_date`` kept as a string and only committed files read."""
    return spark.read.schema(landing_schema(schema)).parquet(landing_path)


def read_quarantined(spark: SparkSession, quarantine_path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(quarantine_path)
