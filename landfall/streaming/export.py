"""An export target kept upserted while landed rows arrive as a stream.

A streamed row replaces what the target held for its key before the stream, however
new that was, but never a streamed row with a later time. So the order in which rows
arrive, the cut into micro-batches, replays and restarts don't change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.export import align_to_target, one_per_key
from landfall.streaming import changes
from landfall.streaming.common import read_stream, run_available

#: Time of the streamed row that a target row's values come from; NULL for rows from before the stream.
STREAMED = "_lf_streamed"


def _with_time(batch: DataFrame, target_columns: list[str], keys: list[str], ts: str) -> DataFrame:
    """The batch's newest row per key, aligned to the target, with its time; NULL keys are dropped."""
    aligned = align_to_target(batch.withColumn(STREAMED, F.col(ts)), [*target_columns, STREAMED])
    return one_per_key(aligned.dropna(subset=keys), keys, STREAMED)


def stream_export_upsert(spark: SparkSession, source_path: str, schema: StructType, target_table: str, keys: list[str], ts: str,
                         changes_location: str, checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None):
    """Start (and, with ``available_now``, run to the end) the stream that upserts into ``target_table``.

    ``keys`` are columns of the target that no two of its rows share, ``ts`` is the
    streamed rows' time. Each micro-batch writes its own rows alone; ``read_target``
    shows the target with them, ``compact_target`` folds them in. The target gets one
    more column, which ``read_target`` leaves out; its files aren't rewritten for that.
    """
    target = spark.table(target_table)
    if STREAMED not in target.columns:
        spark.sql(f"ALTER TABLE {target_table} ADD COLUMNS (`{STREAMED}` {schema[ts].dataType.simpleString()})")
    own = [c for c in target.columns if c != STREAMED]
    changed = _with_time(spark.createDataFrame([], schema), own, keys, ts).schema
    changes.create_changes(spark, target_table, changed, changes_location)

    def append(batch: DataFrame, batch_id: int) -> None:
        changes.write_changes(_with_time(batch, own, keys, ts), target_table, batch_id)

    writer = (read_stream(spark, source_path, schema, files_per_trigger).writeStream.foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    return run_available(query) if available_now else query


def _merged(spark: SparkSession, target_table: str, keys: list[str]) -> DataFrame:
    base, pending = spark.table(target_table), changes.pending_changes(spark, target_table)
    newest = one_per_key(pending, keys, STREAMED)
    payload = [c for c in newest.columns if c not in keys]
    newest = newest.select(*keys, F.struct(*payload).alias("_lf_new"))
    both = base.join(newest, keys, "full_outer")
    new, old = F.col("_lf_new"), F.col(STREAMED)
    wins = new.isNotNull() & (old.isNull() | (new[STREAMED] >= old))
    return both.select(*[F.when(wins, new[c]).otherwise(F.col(c)).alias(c) if c in payload else F.col(c) for c in base.columns])


def read_target(spark: SparkSession, target_table: str, keys: list[str]) -> DataFrame:
    """The target with everything streamed so far."""
    return _merged(spark, target_table, keys).drop(STREAMED)


def compact_target(spark: SparkSession, target_table: str, keys: list[str]) -> None:
    """Fold what was streamed so far into the target's own files; the stream may go on afterwards."""
    changes.fold(_merged(spark, target_table, keys), target_table, max(changes.batches(spark, target_table), default=None))
