"""Catalog audits: column inventory, schema drift, alerts, key constraints, task checks.

The catalog inventory has one row per column of every task's source table
(``side = 'source'``) and landing table (``side = 'landing'``). All tasks are
assessed at once with joins on ``(task_id, lower(column_name))``; a task's
columns are bounded by its table's width, so nothing here is skewed by data
volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import types as T

SOURCE = "source"
LANDING = "landing"
PARTITION_COLUMN = "ods_date"
SCHEMA_NOT_MATCH = "SCHEMA_NOT_MATCH"
DANGER, WARN, TIP = 0, 1, 2
KEY_TYPES = ("PRIMARY KEY", "UNIQUE")


def _dedupe_columns(meta: DataFrame) -> DataFrame:
    """Copies of a column row (same task, side and ordinal) count once."""
    return meta.dropDuplicates(["task_id", "side", "ordinal"])


def column_inventory(meta: DataFrame) -> DataFrame:
    """Databases, tables and columns of both sides, each table listed once however many tasks use it."""
    return meta.select("side", "db_name", "table_name", "ordinal", "column_name", "type_code",
                       "type_name", "comment").distinct()


def time_column_candidates(meta: DataFrame) -> DataFrame:
    """Source columns of type DATE, TIME or TIMESTAMP: the ones that can drive an incremental load."""
    return (meta.filter((F.col("side") == SOURCE) & F.col("type_code").isin(*T.TIME_CANDIDATES))
            .select("task_id", "ordinal", "column_name", "type_name"))


def widen_dates(meta: DataFrame, tasks: DataFrame, widening_datasources: list[int]) -> DataFrame:
    """Source columns with the type code they are read as: DATE becomes TIMESTAMP for the given sources.

    Some vendors' DATE carries a time of day; reading it as TIMESTAMP keeps it.
    """
    src = meta.filter(F.col("side") == SOURCE)
    ds = tasks.select(F.col("id").alias("task_id"), "datasource_id")
    widen = F.col("datasource_id").isin(*widening_datasources) & F.col("type_code").isin(*T.WIDENED_ON_READ)
    return (src.join(ds, "task_id", "left")
            .select("task_id", "ordinal", "column_name", "type_code",
                    F.when(widen, F.lit(T.TIMESTAMP)).otherwise(F.col("type_code")).alias("read_type_code")))


def assessed_tasks(meta: DataFrame) -> DataFrame:
    """Tasks with both source and landing columns in the inventory."""
    cols = _dedupe_columns(meta)
    return (cols.groupBy("task_id")
            .agg(F.max((F.col("side") == SOURCE).cast("int")).alias("_s"),
                 F.max((F.col("side") == LANDING).cast("int")).alias("_l"))
            .filter((F.col("_s") == 1) & (F.col("_l") == 1)).select("task_id"))


def schema_drift(meta: DataFrame) -> DataFrame:
    """Columns of assessed tasks with no partner of the same name (ignoring case) and a compatible type.

    ``ods_date`` on the landing side is ignored. An incompatible retype leaves the
    column unmatched on both sides. Columns are grouped by (task, lower-cased
    name), a group of one or two columns, and matched inside the group, so the
    whole audit is a few small shuffles however many tasks there are.
    """
    task = Window.partitionBy("task_id")
    cols = (_dedupe_columns(meta)
            .withColumn("_lf_s", F.max((F.col("side") == SOURCE).cast("int")).over(task))
            .withColumn("_lf_l", F.max((F.col("side") == LANDING).cast("int")).over(task))
            .filter((F.col("_lf_s") == 1) & (F.col("_lf_l") == 1))
            .filter(~((F.col("side") == LANDING) & (F.lower("column_name") == PARTITION_COLUMN))))
    groups = (cols.groupBy("task_id", F.lower("column_name").alias("_lf_name"))
              .agg(F.collect_list(F.struct("side", "ordinal", "column_name", "type_code", "type_name"))
                   .alias("_lf_cols")))
    each = groups.select("task_id", "_lf_cols", F.explode("_lf_cols").alias("_lf_c"))
    partnered = F.exists("_lf_cols", lambda o: (o["side"] != F.col("_lf_c.side"))
                         & T.compatible(o["type_code"], F.col("_lf_c.type_code")))
    return (each.filter(~partnered)
            .select("task_id", F.col("_lf_c.side").alias("side"), F.col("_lf_c.ordinal").alias("ordinal"),
                    F.col("_lf_c.column_name").alias("column_name"), F.col("_lf_c.type_name").alias("type_name")))


def _ordered_names(side: str) -> F.Column:
    entries = F.filter(F.collect_list(F.when(F.col("side") == side, F.struct(
        "ordinal", F.concat_ws(" ", "column_name", "type_name").alias("text")))), lambda x: x.isNotNull())
    return F.transform(F.array_sort(entries), lambda x: x["text"])


def drift_severity(meta: DataFrame) -> DataFrame:
    """Per drifted task: WARN (1) when only source columns are unmatched, DANGER (0) otherwise.

    Both sides' unmatched columns are listed as ``'name type'`` in ordinal order.
    """
    drift = schema_drift(meta)
    return (drift.groupBy("task_id")
            .agg(F.when(F.max((F.col("side") == LANDING).cast("int")) == 1, F.lit(DANGER))
                 .otherwise(F.lit(WARN)).cast("tinyint").alias("level"),
                 _ordered_names(SOURCE).alias("source_unmatched"),
                 _ordered_names(LANDING).alias("landing_unmatched")))


def drift_message(level: F.Column, source_unmatched: F.Column, landing_unmatched: F.Column) -> F.Column:
    """Alert text naming every unmatched column with its type."""
    label = F.when(level == DANGER, F.lit("DANGER")).otherwise(F.lit("WARN"))
    src = F.when(F.size(source_unmatched) > 0,
                 F.concat(F.lit("source unmatched: "), F.array_join(source_unmatched, ", ")))
    land = F.when(F.size(landing_unmatched) > 0,
                  F.concat(F.lit("landing unmatched: "), F.array_join(landing_unmatched, ", ")))
    return F.concat_ws(" ", label, F.concat_ws("; ", src, land))


def reconcile_alerts(alerts: DataFrame, severity: DataFrame, assessed: DataFrame) -> DataFrame:
    """Merge drift findings into the open alerts.

    * A drifted task without a SCHEMA_NOT_MATCH alert gets a new one.
    * An existing one takes the new level and message only if strictly more
      severe (a smaller level); repeated rows of one task are treated alike.
    * SCHEMA_NOT_MATCH alerts of assessed tasks that are now clean are deleted.
    * Other alert types, unassessed tasks and orphans are left unchanged.
    New ids follow the largest existing id.
    """
    findings = severity.select(F.col("task_id").alias("batch_task_id"), F.col("level").alias("_lf_level"),
                               drift_message(F.col("level"), F.col("source_unmatched"),
                                             F.col("landing_unmatched")).alias("_lf_msg"))
    clean = (assessed.select(F.col("task_id").alias("batch_task_id"))
             .join(findings.select("batch_task_id"), "batch_task_id", "left_anti"))
    is_schema = F.col("type") == SCHEMA_NOT_MATCH
    schema_alerts = alerts.filter(is_schema)
    others = alerts.filter(~is_schema | F.col("type").isNull())
    kept = schema_alerts.join(clean, "batch_task_id", "left_anti")
    merged = kept.join(findings, "batch_task_id", "left")
    raise_it = F.col("_lf_level").isNotNull() & (F.col("_lf_level") < F.col("level"))
    updated = merged.select(
        "id",
        F.when(raise_it, F.col("_lf_level")).otherwise(F.col("level")).cast("tinyint").alias("level"),
        "type", "batch_task_id",
        F.when(raise_it, F.col("_lf_msg")).otherwise(F.col("msg")).alias("msg"))
    fresh = findings.join(schema_alerts.select("batch_task_id").distinct(), "batch_task_id", "left_anti")
    # New ids sit above every existing id, offset by task id, so they are unique
    # without numbering the new rows in one place.
    bounds = alerts.agg(F.max("id").alias("hi")).first()
    low = fresh.agg(F.min("batch_task_id").alias("lo")).first()["lo"] or 0
    base = (bounds["hi"] or 0) + 1 - low
    new_rows = fresh.select(
        (F.lit(base) + F.col("batch_task_id")).cast("bigint").alias("id"),
        F.col("_lf_level").cast("tinyint").alias("level"), F.lit(SCHEMA_NOT_MATCH).alias("type"),
        "batch_task_id", F.col("_lf_msg").alias("msg"))
    return others.select(*alerts.columns).unionByName(updated).unionByName(new_rows)


def alert_report(alerts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every alert with its ingest task's name; alerts of missing tasks keep a NULL name."""
    names = tasks.select(F.col("id").alias("batch_task_id"), F.col("name").alias("task_name"))
    return alerts.join(names, "batch_task_id", "left").select(*alerts.columns, "task_name")


def key_constraints(constraints: DataFrame) -> DataFrame:
    """Each constraint with its columns ordered by position, and whether it is a primary or unique key."""
    rows = constraints.dropDuplicates(["db_name", "table_name", "constraint_name", "position"])
    return (rows.groupBy("db_name", "table_name", "constraint_name")
            .agg(F.first("constraint_type", ignorenulls=True).alias("constraint_type"),
                 F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))),
                             lambda x: x["column_name"]).alias("columns"))
            .withColumn("is_key", F.coalesce(F.col("constraint_type").isin(*KEY_TYPES), F.lit(False))))


def primary_keys(constraints: DataFrame) -> DataFrame:
    """``(db_key, table_key, pk_columns)`` per table with a PRIMARY KEY; keys lower-cased for matching."""
    return (key_constraints(constraints)
            .filter(F.col("constraint_type") == "PRIMARY KEY")
            .groupBy(F.lower("db_name").alias("_lf_db"), F.lower("table_name").alias("_lf_table"))
            .agg(F.first("columns").alias("pk_columns")))


def task_config_check(tasks: DataFrame, meta: DataFrame, constraints: DataFrame) -> DataFrame:
    """Configuration problems of every ingest task, one row per (task, problem)."""
    src = _dedupe_columns(meta).filter(F.col("side") == SOURCE)
    has_src = src.select("task_id").distinct().withColumn("_lf_has_src", F.lit(True))
    t = tasks.select(F.col("id").alias("task_id"), "mode", "time_column",
                     F.lower("source_db").alias("_lf_db"), F.lower("source_table").alias("_lf_table"))
    time_match = (src.select("task_id", F.lower("column_name").alias("_lf_tc"), "type_code")
                  .groupBy("task_id", "_lf_tc")
                  .agg(F.max(F.col("type_code").isin(*T.TIME_CANDIDATES).cast("int")).alias("_lf_is_time")))
    pks = primary_keys(constraints).select("_lf_db", "_lf_table", F.lit(True).alias("_lf_has_pk"))
    j = (t.join(has_src, "task_id", "left")
         .withColumn("_lf_tc", F.lower("time_column"))
         .join(time_match, ["task_id", "_lf_tc"], "left")
         .join(pks, ["_lf_db", "_lf_table"], "left"))
    blank_time = F.col("time_column").isNull() | (F.trim("time_column") == "")
    incremental = F.upper(F.trim("mode")).isin("UPDATE", "APPEND")
    problems = F.array(
        F.when(F.col("_lf_has_src").isNull(), F.lit("no_source_columns")),
        F.when(incremental & blank_time, F.lit("missing_time_column")),
        F.when(~blank_time & F.col("_lf_has_src").isNotNull() & F.col("_lf_is_time").isNull(),
               F.lit("time_column_not_found")),
        F.when(~blank_time & (F.col("_lf_is_time") == 0), F.lit("time_column_not_time")),
        F.when((F.upper(F.trim("mode")) == "UPDATE") & F.col("_lf_has_pk").isNull(), F.lit("no_primary_key")))
    return (j.select("task_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")))


def split_strategy_plan(tasks: DataFrame, meta: DataFrame, constraints: DataFrame) -> DataFrame:
    """Per ingest task, how its source would be read in parallel: ``range``, ``hash`` or ``none``.

    Range needs a one-column numeric primary key; hash needs every key column
    numeric or character; anything else (no key, a key column missing from the
    inventory, another type) reads unsplit.
    """
    src = (_dedupe_columns(meta).filter(F.col("side") == SOURCE)
           .groupBy("task_id", F.lower("column_name").alias("_lf_col"))
           .agg(F.first("type_code").alias("_lf_type")))
    pks = primary_keys(constraints)
    t = (tasks.select(F.col("id").alias("task_id"), F.lower("source_db").alias("_lf_db"),
                      F.lower("source_table").alias("_lf_table"))
         .join(pks, ["_lf_db", "_lf_table"], "left"))
    per_col = (t.select("task_id", F.posexplode_outer("pk_columns").alias("_lf_pos", "_lf_key"))
               .withColumn("_lf_col", F.lower("_lf_key"))
               .join(src, ["task_id", "_lf_col"], "left"))
    numeric = F.col("_lf_type").isin(*T.SPLIT_NUMERIC)
    character = F.col("_lf_type").isin(*T.SPLIT_STRING)
    summary = per_col.groupBy("task_id").agg(
        F.count("_lf_key").alias("_lf_n"),
        F.min(F.when(F.col("_lf_key").isNull(), 1).when(numeric, 1).otherwise(0)).alias("_lf_all_num"),
        F.min(F.when(F.col("_lf_key").isNull(), 1).when(numeric | character, 1).otherwise(0)).alias("_lf_all_ok"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("_lf_key").isNotNull(),
                                                       F.struct("_lf_pos", "_lf_key")))),
                    lambda x: x["_lf_key"]).alias("key_columns"))
    strategy = (F.when(F.col("_lf_n") == 0, F.lit("none"))
                .when((F.col("_lf_n") == 1) & (F.col("_lf_all_num") == 1), F.lit("range"))
                .when(F.col("_lf_all_ok") == 1, F.lit("hash"))
                .otherwise(F.lit("none")))
    return summary.select("task_id", strategy.alias("strategy"), "key_columns")


def export_column_drift(tasks: DataFrame, meta: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Columns without a partner on the other side, for each export task whose two sides are known.

    Side ``warehouse``: the export drops the column, as the target lacks it. Side
    ``target``: no export fills it. Names match ignoring case and keep their spelling.
    """
    t = tasks.select(F.col("id").alias("task_id"), F.lower("source_db").alias("_lf_db"), F.lower("source_table").alias("_lf_table"))
    landed = meta.filter(F.col("side") == LANDING).select(
        F.lower("db_name").alias("_lf_db"), F.lower("table_name").alias("_lf_table"), "column_name").distinct()
    warehouse = t.join(landed, ["_lf_db", "_lf_table"]).select("task_id", F.lit("warehouse").alias("side"), "column_name")
    target = (target_columns.join(t, "task_id", "left_semi")
              .select("task_id", F.lit("target").alias("side"), "column_name"))
    # A task's columns are a small group: the width of two tables.
    names = (warehouse.unionByName(target).groupBy("task_id", F.lower("column_name").alias("_lf_name"))
             .agg(F.collect_set("side").alias("_lf_sides"), F.collect_set("column_name").alias("_lf_spelled")))
    assessed = names.groupBy("task_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("_lf_sides")))).alias("_lf_n")).filter("_lf_n = 2")
    return (names.filter(F.size("_lf_sides") == 1).join(assessed, "task_id", "left_semi")
            .select("task_id", F.col("_lf_sides")[0].alias("side"), F.explode("_lf_spelled").alias("column_name")))
