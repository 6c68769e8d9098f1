"""Schema-drift audit: assess every ingest task at once and merge the findings into the open alerts.

The alert table is rewritten as a new version and switched in with one
catalog operation, so readers never see half-merged alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import drift
from landfall.sinks.catalog import swap_in


def merged_alerts(alerts: DataFrame, column_meta: DataFrame) -> DataFrame:
    """The alert table after merging this run's drift findings."""
    return drift.reconcile_alerts(alerts, drift.drift_severity(column_meta), drift.assessed_tasks(column_meta))


def schema_drift_audit(spark: SparkSession, alert_table: str, column_meta: DataFrame) -> DataFrame:
    """Assess all tasks, write the merged alerts back to ``alert_table``, and return the table."""
    result = merged_alerts(spark.table(alert_table), column_meta)
    swap_in(result, alert_table)
    return spark.table(alert_table)
