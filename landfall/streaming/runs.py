"""Run reports kept current while run records arrive as a stream.

* Failure counts per task: a streaming aggregation (state in the checkpoint)
  whose complete result, bounded by the number of tasks, is republished per
  micro-batch.
* Hourly run totals: tumbling one-hour windows of completion time with a
  watermark wider than the records' disorder, so no row is dropped as late;
  each micro-batch's updated windows replace their earlier values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from landfall.functions.timeutil import ntz_as_utc_instant, utc_instant_as_ntz
from landfall.streaming.common import ensure_table, publish_version, read_stream, run_available

FAILURE_COUNTS = StructType([StructField("task_kind", StringType()), StructField("task_id", LongType()),
                             StructField("failures", LongType()), StructField("last_failure", TimestampNTZType())])
HOURLY_TOTALS = StructType([StructField("window_start", TimestampNTZType()), StructField("runs", LongType()),
                            StructField("input_rows", LongType()), StructField("output_rows", LongType())])


def _start(writer, available_now: bool):
    if available_now:
        return run_available(writer.trigger(availableNow=True).start())
    return writer.start()


def stream_failure_counts(spark: SparkSession, source_path: str, schema: StructType, table: str,
                          location: str, checkpoint: str, available_now: bool = True,
                          files_per_trigger: int | None = None):
    """Failures and newest failure time per (task_kind, task_id), republished per micro-batch."""
    ensure_table(spark, table, FAILURE_COUNTS, location)
    counts = (read_stream(spark, source_path, schema, files_per_trigger).filter(F.col("state") == "failure")
              .groupBy("task_kind", "task_id")
              .agg(F.count(F.lit(1)).alias("failures"), F.max("ts").alias("last_failure")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch.select(*FAILURE_COUNTS.fieldNames()), table, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


def stream_hourly_totals(spark: SparkSession, source_path: str, schema: StructType, table: str,
                         location: str, checkpoint: str, lateness: str = "10 minutes",
                         available_now: bool = True, files_per_trigger: int | None = None):
    """Runs, input rows and output rows per hour of completion time, updated as rows arrive."""
    ensure_table(spark, table, HOURLY_TOTALS, location)
    totals = (read_stream(spark, source_path, schema, files_per_trigger)
              .withColumn("_lf_event", ntz_as_utc_instant(F.col("completion_time")))
              .withWatermark("_lf_event", lateness)
              .groupBy(F.window("_lf_event", "1 hour"))
              .agg(F.count(F.lit(1)).alias("runs"), F.sum("input_rows").alias("input_rows"),
                   F.sum("output_rows").alias("output_rows"))
              .select(utc_instant_as_ntz(F.col("window.start")).alias("window_start"), "runs",
                      F.col("input_rows").cast("bigint"), F.col("output_rows").cast("bigint")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = batch.sparkSession.table(table)
        kept = current.join(batch.select("window_start"), "window_start", "left_anti")
        publish_version(kept.unionByName(batch.select(*HOURLY_TOTALS.fieldNames())), table, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now)
