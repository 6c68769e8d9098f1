"""Deletes at the source: a ledger of deleted keys beside the landing table, which itself keeps every row.

Loads only see rows that are there, so a deleted key would stay in the current view for
good. Each run compares the landed keys with the source's and records what changed since
the last one: keys that are gone, and keys that have come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from landfall.operators import landing
from landfall.operators.views import PARTITION_COLUMN, latest_per_key
from landfall.session import ensure_checkpoint_dir

GONE = "deleted"


def deleted_keys(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose newest ledger entry says that they are deleted."""
    newest = ledger.groupBy(*keys).agg(F.max_by(GONE, PARTITION_COLUMN).alias(GONE))
    return newest.filter(F.col(GONE)).select(*keys)


def record_deletes(spark: SparkSession, source: DataFrame, landed: DataFrame, keys: list[str], ledger_table: str, run_day: str) -> None:
    """Write the keys deleted or returned since the last run into the ledger's partition of ``run_day``.

    Only key columns are read on either side. A rerun replaces its own partition, so it
    changes nothing on the same data. The ledger is created on first use. Rows with a NULL
    key part stand for no key.
    """
    if not landing.table_exists(spark, ledger_table):
        key_fields = [landed.schema[k] for k in keys]
        landing.land_create_empty(spark, StructType([*key_fields, StructField(GONE, BooleanType())]), ledger_table)
    before = deleted_keys(spark.table(ledger_table).filter(F.col(PARTITION_COLUMN) < F.lit(run_day)), keys).withColumn("_lf_before", F.lit(True))
    here = source.select(*keys).distinct().withColumn("_lf_here", F.lit(True))
    known = landed.select(*keys).dropna().distinct()
    gone = F.col("_lf_here").isNull()
    changed = (known.join(here, keys, "left").join(before, keys, "left")
               .filter(gone != F.col("_lf_before").isNotNull()).select(*keys, gone.alias(GONE)))
    ensure_checkpoint_dir(spark)
    landing.overwrite_day(changed.checkpoint(), ledger_table, run_day)  # kept first, as it is made from the ledger


def view_without_deleted(landed: DataFrame, ledger: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """The latest rows of every key that isn't deleted at the source."""
    return latest_per_key(landed, keys, ts).join(deleted_keys(ledger, keys), keys, "left_anti")
