"""An export target that mirrors full snapshots, deletes included.

A run compares the snapshot with the target and writes only the rows that differ, as one
partition of changes beside the target. The partition enters the catalog in one step, so
readers see all of a run's changes or none, and a failed run leaves nothing to see. One
run at a time may write to a target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.export import ACTION, align_to_target, differing_rows
from landfall.session import ensure_checkpoint_dir
from landfall.sinks.catalog import refuse_unfit_snapshot
from landfall.streaming import changes


def read_mirror(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The target with the changes of all runs so far; each key's newest change holds its whole row."""
    base = spark.table(table)
    if not spark.catalog.tableExists(changes.changes_table(table)):
        return base
    pending = spark.table(changes.changes_table(table)).where(F.col(changes.BATCH) > changes.folded_batch(spark, table))
    rest = [c for c in base.columns if c not in keys]
    newest = pending.groupBy(*keys).agg(F.max_by(F.struct(ACTION, *rest), changes.BATCH).alias("_lf_new"))
    new = F.col("_lf_new")
    both = base.join(newest, keys, "full_outer").where(new.isNull() | (new[ACTION] != "delete"))
    return both.select(*[F.when(new.isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in rest else F.col(c) for c in base.columns])


def mirror_snapshot(snapshot: DataFrame, table: str, keys: list[str], changes_location: str) -> dict[str, int]:
    """Make ``table`` hold the snapshot's rows; return how many were inserted, updated and deleted.

    ``keys`` are target columns that identify a row. Target columns that the snapshot lacks
    keep their value, NULL in new rows. An empty snapshot, or one whose keys are NULL or
    repeat, is refused. Without differences nothing is written to the target.
    """
    spark = snapshot.sparkSession
    now = read_mirror(spark, table, keys)
    rows = align_to_target(snapshot, now.columns)
    refuse_unfit_snapshot(rows, keys)
    ensure_checkpoint_dir(spark)
    changed = differing_rows(now, rows, keys).checkpoint()
    done = {r[ACTION]: r["count"] for r in changed.groupBy(ACTION).count().collect()}
    if done:
        changes.create_changes(spark, table, changed.schema, changes_location)
        newest = max([changes.folded_batch(spark, table), *changes.batches(spark, table)])
        changes.write_changes(changed, table, newest + 1)
    return {action: done.get(action, 0) for action in ("insert", "update", "delete")}


def compact_mirror(spark: SparkSession, table: str, keys: list[str]) -> None:
    """Fold the changes so far into the next version of the target's own files."""
    if spark.catalog.tableExists(changes.changes_table(table)):
        changes.fold(read_mirror(spark, table, keys), table, max(changes.batches(spark, table), default=None))
