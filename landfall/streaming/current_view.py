"""The UPDATE current view kept up to date while landed rows arrive as a stream.

Each micro-batch is reduced to its own latest rows per key and appended to the view's
changes (see ``landfall.streaming.changes``). Reading merges them with the base: the
largest time of a key wins, and rows that tie on it all stay. ``compact_view`` folds
the changes into the base; run it now and then, between the stream's runs.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.views import latest_per_key
from landfall.streaming import changes
from landfall.streaming.common import ensure_table, read_stream, run_available

#: Table property that keeps the view's keys and time column for its readers.
MERGE_BY = "landfall.merge_by"


def create_view(spark: SparkSession, table: str, schema: StructType, keys: list[str], ts: str, location: str) -> None:
    """Create an empty view and its changes on first use: keys first, then the time, then the rest."""
    rest = [f for f in schema.fields if f.name not in keys and f.name != ts]
    ordered = StructType([schema[k] for k in keys] + [schema[ts]] + rest)
    if not spark.catalog.tableExists(table):
        ensure_table(spark, table, ordered, location)
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{MERGE_BY}' = '{json.dumps([keys, ts])}')")
    changes.create_changes(spark, table, ordered, f"{location}__changes")


def apply_batch(batch: DataFrame, batch_id: int, view_table: str, keys: list[str], ts: str) -> None:
    """Append one micro-batch's latest rows to the view's changes (idempotent per batch id)."""
    changes.write_changes(latest_per_key(batch, keys, ts), view_table, batch_id)


def stream_current_view(spark: SparkSession, source_path: str, schema: StructType, keys: list[str], ts: str,
                        view_table: str, view_location: str, checkpoint: str, available_now: bool = True,
                        files_per_trigger: int | None = None):
    """Start (and, with ``available_now``, run to the end) the stream maintaining ``view_table``."""
    create_view(spark, view_table, schema, keys, ts, view_location)

    def append(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, view_table, keys, ts)

    writer = (read_stream(spark, source_path, schema, files_per_trigger).writeStream.foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    return run_available(query) if available_now else query


def read_view(spark: SparkSession, view_table: str) -> DataFrame:
    """The view with all changes so far."""
    found = spark.sql(f"SHOW TBLPROPERTIES {view_table}").filter(F.col("key") == MERGE_BY).first()
    keys, ts = json.loads(found["value"])
    return latest_per_key(spark.table(view_table).unionByName(changes.pending_changes(spark, view_table)), keys, ts)


def compact_view(spark: SparkSession, view_table: str) -> None:
    """Fold the changes so far into the view's base; the stream may go on afterwards."""
    changes.fold(read_view(spark, view_table), view_table, max(changes.batches(spark, view_table), default=None))
