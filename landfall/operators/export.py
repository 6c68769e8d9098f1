"""Export preparation: filter, align and merge a warehouse batch against a target.

An export reads a warehouse table under a filter (whose ``date('pattern')``
macros are expanded for the run), keeps the columns the target also has
(names compared ignoring case, renamed to the target's spelling, no casts),
and writes by one of three modes:

* APPEND - insert every row; a rerun inserts them again.
* COMPLETE - replace the target's rows with the batch.
* UPDATE - upsert on keys: matching target rows take the batch values of the
  batch's columns (an incoming NULL overwrites; target-only columns keep their
  value), unmatched batch keys are inserted, nothing is deleted.

The merge itself is expressed here as DataFrame logic (``upsert_result``) so
the same semantics serve Parquet targets (written as a new version and
swapped in) and previews; database targets run it as one staged statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import expand_filter, expand_filter_column
from landfall.operators.joins import attach_by_key

MATCHED = "_lf_matched"
ACTION = "_lf_action"
HOT_SHARE = 0.01  # target keys holding at least this share of the rows are spread over salted tasks
JSON_STRING_ARRAY = r'^\s*\[\s*(?:"(?:[^"\\]|\\.)*"\s*(?:,\s*"(?:[^"\\]|\\.)*"\s*)*)?\]\s*$'


def warehouse_scan(df: DataFrame, predicate: str | None) -> DataFrame:
    """Rows of ``df`` for which the SQL predicate is true; a NULL or blank predicate keeps every row."""
    if predicate is None or predicate.strip() == "":
        return df
    return df.filter(F.expr(predicate))


def date_macro_filter(df: DataFrame, predicate: str | None, as_of: dt.date | str,
                      day_offset: int | None) -> DataFrame:
    """Expand the predicate's date macros for ``as_of + day_offset``, then filter (blank: all rows).

    Expansion happens on the driver, so the filter reaching Catalyst is a plain
    predicate with literals: partition pruning and pushdown still apply.
    """
    return warehouse_scan(df, expand_filter(predicate, as_of, day_offset))


def align_to_target(df: DataFrame, target_columns: list[str]) -> DataFrame:
    """Keep the columns whose names match a target column ignoring case, in source order,
    renamed to the target's spelling; values and types unchanged."""
    spelling = {c.lower(): c for c in target_columns}
    return df.select(*[F.col(c).alias(spelling[c.lower()]) for c in df.columns if c.lower() in spelling])


def one_per_key(batch: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """One row per key: the one with the largest ``order_by`` (ties broken by the other values).

    A NULL key is one key. The row-number limit is applied partially before the
    shuffle, so a hot key forwards one row per map task.
    """
    others = [c for c in batch.columns if c not in keys and c != order_by]
    window = Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last(),
                                               *[F.col(c).asc_nulls_first() for c in others])
    return batch.withColumn("_lf_rn", F.row_number().over(window)).filter(F.col("_lf_rn") == 1).drop("_lf_rn")


def upsert_result(target: DataFrame, batch: DataFrame, keys: list[str], unique_target: bool = False) -> DataFrame:
    """The target after an upsert of ``batch`` (already aligned and one row per key).

    Every target row whose key equals a batch key takes the batch values of the
    batch's non-key columns and keeps the rest; target rows with a NULL key part
    match nothing. Batch keys that match no target row are inserted, with
    target-only columns NULL. Nothing is deleted. Repeated target keys are all
    updated; unless the target's keys are known to be unique, keys holding 1%
    or more of the target are spread by a salted join.
    """
    payload = [c for c in batch.columns if c not in keys]
    incoming = batch.select(*keys, *[F.col(c).alias(f"_lf_b_{c}") for c in payload], F.lit(True).alias(MATCHED))
    if unique_target:
        # No key repeats on either side, so one outer join updates, keeps and inserts, reading each side once.
        merged = target.join(incoming, keys, "full_outer")
        return merged.select(*[F.when(F.col(MATCHED), F.col(f"_lf_b_{c}")).otherwise(F.col(c)).alias(c)
                               if c in payload else F.col(c) for c in target.columns])
    updated = attach_by_key(target, incoming, keys, "left", hot_share=HOT_SHARE)
    out_cols = []
    for c in target.columns:
        if c in payload:
            out_cols.append(F.when(F.col(MATCHED), F.col(f"_lf_b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    kept = updated.select(*out_cols)
    target_keys = target.select(*keys).distinct()
    inserts = batch.join(target_keys, keys, "left_anti")
    types = {f.name: f.dataType for f in target.schema.fields}
    inserted = inserts.select(*[F.col(c) if c in batch.columns else F.lit(None).cast(types[c]).alias(c)
                                for c in target.columns])
    return kept.unionByName(inserted)


def differing_rows(target: DataFrame, snapshot: DataFrame, keys: list[str]) -> DataFrame:
    """What makes ``target`` mirror ``snapshot`` (aligned to it): its new, changed and superfluous rows.

    ``keys`` repeat on neither side. Returns whole target rows with an ``ACTION``: insert,
    update or delete. Values are compared as the target's types hold them; NULL equals
    NULL and text compares exactly. Columns that the snapshot lacks keep the target's value.
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    shared = [c for c in target.columns if c in snapshot.columns and c not in keys]
    incoming = snapshot.select(*[F.col(k).cast(types[k]).alias(k) for k in keys],
                               F.struct(F.lit(1).alias("_lf_row"), *[F.col(c).cast(types[c]).alias(c) for c in shared]).alias("_lf_new"))
    own = target.withColumn("_lf_old", F.struct(F.lit(1).alias("_lf_row"), *shared))
    new, old = F.col("_lf_new"), F.col("_lf_old")
    action = F.when(new.isNull(), "delete").when(old.isNull(), "insert").otherwise("update")
    return own.join(incoming, keys, "full_outer").where(~new.eqNullSafe(old)).select(
        *[F.when(new.isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in shared else F.col(c) for c in target.columns],
        action.alias(ACTION))


def conform(batch: DataFrame, target: DataFrame) -> DataFrame:
    """``batch`` with the target's columns in the target's order; missing columns are NULL."""
    types = {f.name: f.dataType for f in target.schema.fields}
    return batch.select(*[F.col(c) if c in batch.columns else F.lit(None).cast(types[c]).alias(c)
                          for c in target.columns])


def _top_rows(batch: DataFrame, key: str, ts: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return batch.withColumn("_lf_rk", F.rank().over(window)).filter(F.col("_lf_rk") == 1).drop("_lf_rk")


def batch_conflicts(batch: DataFrame, key: str, ts: str) -> DataFrame:
    """Keys occurring more than once in a batch, and whether the latest time settles one winner."""
    rows = batch.filter(F.col(key).isNotNull())
    whole = F.struct(*[F.col(c) for c in batch.columns])
    counts = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(whole).alias("n_distinct"))
              .filter(F.col("n_rows") >= 2))
    top = (_top_rows(rows, key, ts).groupBy(key)
           .agg((F.countDistinct(F.struct(*[F.col(c) for c in batch.columns])) >= 2).alias("unresolved")))
    return counts.join(top, key, "left").select(key, "n_rows", "n_distinct",
                                                F.coalesce("unresolved", F.lit(False)).alias("unresolved"))


def upsert_preview(target: DataFrame, batch: DataFrame, key: str, ts: str) -> DataFrame:
    """Classify each non-NULL batch key as insert, update, unchanged or conflict; writes nothing.

    ``conflict``: distinct rows share the key's latest time. Otherwise the latest
    row wins and is compared with the target rows of that key on every other
    batch column (NULL equal to NULL): ``insert`` without a target row,
    ``unchanged`` when all target rows equal it, else ``update``.
    """
    rows = batch.filter(F.col(key).isNotNull())
    compare = [c for c in batch.columns if c != key]
    top = _top_rows(rows, key, ts)
    winners = (top.groupBy(key)
               .agg(F.countDistinct(F.struct(*[F.col(c) for c in batch.columns])).alias("_lf_n"),
                    F.first(F.struct(*[F.col(c) for c in compare])).alias("_lf_w")))
    tgt = target.select(key, F.struct(*[F.col(c) for c in compare]).alias("_lf_t"))
    per_key = (attach_by_key(tgt, winners.select(key, "_lf_w"), [key], "inner", hot_share=HOT_SHARE)
               .groupBy(key).agg(F.max(F.when(F.col("_lf_t").eqNullSafe(F.col("_lf_w")), 0).otherwise(1))
                                 .alias("_lf_diff")))
    action = (F.when(F.col("_lf_n") >= 2, F.lit("conflict"))
              .when(F.col("_lf_diff").isNull(), F.lit("insert"))
              .when(F.col("_lf_diff") == 0, F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return winners.join(per_key, key, "left").select(key, action.alias("action"))


def resolve_keys(tasks: DataFrame, key_sets: DataFrame, primary_keys: DataFrame) -> DataFrame:
    """Decide each export task's upsert keys.

    ``pks`` must be a JSON array of strings (NULL counts as empty). ``config``
    when non-empty (keys as written); else ``primary_key`` when the target has
    one (its columns by position); else ``none``. ``invalid`` leaves keys and
    ``constrained`` NULL. ``constrained`` tells whether the key set equals,
    ignoring case and order, the columns of a primary or unique key of the target.

    ``key_sets``: (``_lf_db``, ``_lf_table``, ``_lf_set``) of primary/unique keys,
    lower-cased and sorted; ``primary_keys``: (``_lf_db``, ``_lf_table``, ``pk_columns``).
    """
    # The pattern alone lets wrong escapes pass, which don't parse.
    valid = F.col("pks").isNull() | (F.col("pks").rlike(JSON_STRING_ARRAY) & F.from_json("pks", "array<string>").isNotNull())
    parsed = F.when(F.col("pks").isNull(), F.array().cast("array<string>")).otherwise(
        F.from_json("pks", "array<string>"))
    t = (tasks.select("id", F.lower("sink_db").alias("_lf_db"), F.lower("sink_table").alias("_lf_table"),
                      F.when(valid, parsed).alias("_lf_cfg"), valid.alias("_lf_valid"))
         .join(primary_keys, ["_lf_db", "_lf_table"], "left"))
    keys = (F.when(~F.col("_lf_valid"), F.lit(None).cast("array<string>"))
            .when(F.size("_lf_cfg") > 0, F.col("_lf_cfg"))
            .when(F.col("pk_columns").isNotNull(), F.col("pk_columns"))
            .otherwise(F.array().cast("array<string>")))
    source = (F.when(~F.col("_lf_valid"), F.lit("invalid"))
              .when(F.size("_lf_cfg") > 0, F.lit("config"))
              .when(F.col("pk_columns").isNotNull(), F.lit("primary_key"))
              .otherwise(F.lit("none")))
    resolved = t.select("id", "_lf_db", "_lf_table", keys.alias("keys"), source.alias("key_source"))
    with_set = resolved.withColumn("_lf_set", F.array_sort(F.array_distinct(F.transform("keys", F.lower))))
    matched = (with_set.join(key_sets.withColumn("_lf_hit", F.lit(True)).dropDuplicates(["_lf_db", "_lf_table", "_lf_set"]),
                             ["_lf_db", "_lf_table", "_lf_set"], "left"))
    constrained = (F.when(F.col("key_source") == "invalid", F.lit(None).cast("boolean"))
                   .when(F.size("keys") == 0, F.lit(False))
                   .otherwise(F.coalesce("_lf_hit", F.lit(False))))
    return matched.select("id", "keys", "key_source", constrained.alias("constrained"))


def expand_task_filters(tasks: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every export task's filter with its date macros expanded, and a status (ok, no_filter, error)."""
    expanded = expand_filter_column(F.col("where_exp"), F.col("day_offset"), as_of)
    return tasks.select("id", expanded.alias("_lf_x")).select("id", "_lf_x.expanded", "_lf_x.status")
