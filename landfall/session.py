"""Session helpers: building a session and finding shared scratch space.

Jobs that write tables (landing, export, ledgers, streaming state) need a folder
every executor can reach. The cluster names one in ``spark.checkpoint.dir``; we
read it from the session and only fall back to the session's warehouse folder
when it is unset. Nothing here uses a machine-local temporary folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: adaptive execution (runtime broadcast
# conversion, partition coalescing and skew-join splitting), NTZ-friendly UTC
# session time, Arrow transfer for pandas interchange, and the static
# partition-overwrite mode that makes a day rerun replace exactly one day.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
    # Listing a partitioned landing table launches one task per partition folder
    # by default; a bounded fan-out keeps listing cheap for daily partitions.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str | None = None, app_name: str = "landfall",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder set on the SparkContext, when the session has a local context."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder, else its warehouse."""
    checkpoint = _context_checkpoint_dir(spark)
    if checkpoint:
        return checkpoint.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: keep the cluster's folder, or set one under the warehouse."""
    current = _context_checkpoint_dir(spark)
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        # A remote session has no local context; the server's checkpoint setting applies.
        return root
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the shared root (not created yet)."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{shared_root(spark)}/landfall-work/{safe}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named catalog database stored under the shared root; return its name."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label).lower()
    name = f"lf_{safe}_{uuid.uuid4().hex[:10]}"
    location = f"{shared_root(spark)}/landfall-work/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
