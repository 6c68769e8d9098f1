"""Current views and history analyses over a landing table.

A landing table holds every landed version of a source table, partitioned by
``ods_date``. The current view depends on the load mode:

* APPEND - every landed row.
* COMPLETE - the partition of the as-of date.
* UPDATE - per key, the rows carrying the largest time (ties all kept).

``latest_per_key`` is a rank-1 filter. Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards only its own
newest rows per key: a key holding a third of the table costs no more shuffle
than any other. The history analyses first collapse repeated copies with
partial aggregation, then work on the collapsed rows.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PARTITION_COLUMN = "ods_date"


class Mode(str, Enum):
    COMPLETE = "COMPLETE"
    UPDATE = "UPDATE"
    APPEND = "APPEND"


def latest_per_key(df: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the largest ``ts`` of their key; ties all survive.

    Rows with a NULL key part or NULL time drop out. Columns: keys, ``ts``, then
    the rest in their original order.
    """
    kept = df
    for k in keys + [ts]:
        kept = kept.filter(F.col(k).isNotNull())
    window = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    rest = [c for c in df.columns if c not in keys and c != ts]
    return (kept.withColumn("_lf_rank", F.rank().over(window))
            .filter(F.col("_lf_rank") == 1)
            .select(*keys, ts, *rest))


def snapshot_view(landing: DataFrame, as_of_day: str) -> DataFrame:
    """The partition of ``as_of_day``, all columns; empty when it was never landed."""
    return landing.filter(F.col(PARTITION_COLUMN) == F.lit(as_of_day))


def current_view(landing: DataFrame, mode: Mode | str, keys: list[str] | None = None,
                 ts: str | None = None, as_of_day: str | None = None) -> DataFrame:
    """The current state of a landed table, by load mode."""
    mode = Mode(mode)
    if mode is Mode.APPEND:
        return landing
    if mode is Mode.COMPLETE:
        if as_of_day is None:
            raise ValueError("a COMPLETE view needs an as-of date")
        return snapshot_view(landing, as_of_day)
    if not keys:
        raise ValueError("an UPDATE view needs the source's primary key")
    if not ts:
        raise ValueError("an UPDATE view needs a time column")
    return latest_per_key(landing, keys, ts)


def view_as_of(landing: DataFrame, keys: list[str], ts: str, as_of_day: str) -> DataFrame:
    """The UPDATE view as it stood after ``as_of_day``'s load (partitions up to that day only)."""
    return latest_per_key(landing.filter(F.col(PARTITION_COLUMN) <= F.lit(as_of_day)), keys, ts)


def validity_intervals(landing: DataFrame, key: str, ts: str, columns: list[str]) -> DataFrame:
    """Distinct versions with ``valid_from`` (their time) and ``valid_to`` (the key's next larger time).

    The next time is looked up among a key's distinct times, so versions that share
    a time get the same interval.
    """
    rows = landing.select(*columns).filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    following = Window.partitionBy(key).orderBy(ts)
    nexts = rows.select(key, ts).distinct().withColumn("valid_to", F.lead(ts).over(following))
    others = [c for c in columns if c != ts]
    return (rows.distinct().join(nexts, [key, ts])
            .select(*others, F.col(ts).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def duplicate_versions(landing: DataFrame, columns: list[str]) -> DataFrame:
    """Versions landed in two or more rows: copies and the sorted distinct dates they sit in."""
    return (landing.groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.array_sort(F.collect_set(PARTITION_COLUMN)).alias("ods_dates"))
            .filter(F.col("copies") >= 2))


def partition_profile(landing: DataFrame, key: str, ts: str) -> DataFrame:
    """Per landing partition: rows, distinct non-NULL keys, and the time range."""
    return (landing.groupBy(PARTITION_COLUMN)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct(key).alias("key_count"),
                 F.min(ts).alias("min_time"), F.max(ts).alias("max_time")))


def change_feed(landing: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per landing day, rows that are new keys, changed versions, or repeats.

    A row is a repeat when the same version (all ``columns``, NULL equal to NULL)
    appeared on an earlier day or earlier on the same day; otherwise it is a new
    key when its key appears on no earlier day, else a change. So each version
    counts once, on its first day, and a day's other rows are repeats.
    """
    day = PARTITION_COLUMN
    first_seen = landing.groupBy(*columns).agg(F.min(day).alias(day))
    key_days = first_seen.groupBy(key, day).agg(F.count(F.lit(1)).alias("_lf_n"))
    is_new = F.col(key).isNull() | (F.col(day) == F.min(day).over(Window.partitionBy(key)))
    firsts = key_days.withColumn("_lf_new", is_new).groupBy(day).agg(
        F.sum(F.when(F.col("_lf_new"), F.col("_lf_n")).otherwise(0)).alias("new_key"),
        F.sum(F.when(F.col("_lf_new"), 0).otherwise(F.col("_lf_n"))).alias("changed"))
    per_day = (landing.groupBy(day).agg(F.count(F.lit(1)).alias("_lf_rows")).join(firsts, day, "left")
               .fillna(0, ["new_key", "changed"])
               .withColumn("repeat", F.col("_lf_rows") - F.col("new_key") - F.col("changed")))
    return (per_day.unpivot([day], ["new_key", "changed", "repeat"], "change_kind", "n_rows")
            .filter(F.col("n_rows") > 0))


def replay_daily(landing: DataFrame, key: str, ts: str, columns: list[str]) -> DataFrame:
    """Replay the history day by day: members in the view, and members whose latest rows changed.

    A member's set of latest rows changes on day D exactly when D lands a version
    never seen before whose time is at least the member's largest time over
    earlier days (or the member is new). Repeats never raise that largest time, so
    each version is needed on its first day only.
    """
    day = PARTITION_COLUMN
    rows = landing.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    first_seen = rows.groupBy(*columns).agg(F.min(day).alias(day))
    member_days = first_seen.groupBy(key, day).agg(F.max(ts).alias("_lf_max"))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    is_new = F.col("_lf_before").isNull()
    changes = (member_days.withColumn("_lf_before", F.max("_lf_max").over(before)).groupBy(day)
               .agg(F.count_if(is_new).alias("_lf_new_keys"),
                    F.count_if(is_new | (F.col("_lf_max") >= F.col("_lf_before"))).alias("changed_keys")))
    # One row per landing day (a calendar-bounded count), so a global running sum is cheap.
    cumulative = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return (landing.select(day).distinct().join(changes, day, "left")
            .select(day,
                    F.sum(F.coalesce("_lf_new_keys", F.lit(0))).over(cumulative).cast("bigint").alias("live_keys"),
                    F.coalesce("changed_keys", F.lit(0)).cast("bigint").alias("changed_keys")))


def reconcile(source: DataFrame, view: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys that differ between a source table and a rebuilt view.

    ``missing_in_view``: in the source only. ``missing_in_source``: in the view
    only (a source delete). ``changed``: in both, but no view row equals the
    source row in all ``columns`` (NULL equal to NULL).

    One full outer join on the key, then a per-key aggregate over the joined
    rows, so each side is scanned once. A key's view rows are its tied latest
    versions, a small group.
    """
    src = source.select(*[F.col(c).alias(f"_lf_s_{c}") for c in columns]).filter(F.col(f"_lf_s_{key}").isNotNull())
    dst = view.select(*[F.col(c).alias(f"_lf_v_{c}") for c in columns]).filter(F.col(f"_lf_v_{key}").isNotNull())
    joined = src.join(dst, F.col(f"_lf_s_{key}") == F.col(f"_lf_v_{key}"), "full_outer")
    same = None
    for c in columns:
        term = F.col(f"_lf_s_{c}").eqNullSafe(F.col(f"_lf_v_{c}"))
        same = term if same is None else same & term
    per_key = (joined.groupBy(F.coalesce(F.col(f"_lf_s_{key}"), F.col(f"_lf_v_{key}")).alias(key))
               .agg(F.max(F.col(f"_lf_s_{key}").isNotNull().cast("int")).alias("_lf_in_src"),
                    F.max(F.col(f"_lf_v_{key}").isNotNull().cast("int")).alias("_lf_in_view"),
                    F.max(same.cast("int")).alias("_lf_same")))
    diff = (F.when(F.col("_lf_in_view") == 0, F.lit("missing_in_view"))
            .when(F.col("_lf_in_src") == 0, F.lit("missing_in_source"))
            .when(F.col("_lf_same") == 0, F.lit("changed")))
    return per_key.select(key, diff.alias("diff")).filter(F.col("diff").isNotNull())


def missing_days(landing: DataFrame, since_day: str) -> DataFrame:
    """Calendar days from ``since_day`` to the newest landed day that have no landing partition.

    After the first load every run lands one partition (empty ones included), so
    a missing day is a skipped run to catch up. The calendar is generated from
    the table's own day range, one row per day.
    """
    day = PARTITION_COLUMN
    landed = landing.select(day).filter(F.col(day) >= F.lit(since_day)).distinct()
    span = landed.agg(F.max(day).alias("_lf_hi"))
    calendar = span.select(F.explode(F.sequence(F.to_date(F.lit(since_day)), F.to_date("_lf_hi"),
                                                F.expr("INTERVAL 1 DAY"))).alias("_lf_d"))
    return (calendar.select(F.date_format("_lf_d", "yyyy-MM-dd").alias(day))
            .join(landed, day, "left_anti"))


def late_rows_per_day(landing: DataFrame, ts: str, since_day: str) -> DataFrame:
    """Per landing day after ``since_day``: rows, and rows whose time is not after the day's window start.

    A day's window starts at the largest time of the newest earlier partition
    that has one (the watermark its delta used). Rows at or before it arrived
    late: their change was older than the window they were landed in.
    """
    day = PARTITION_COLUMN
    per_day = landing.groupBy(day).agg(F.max(ts).alias("_lf_max"))
    # One row per landing day: a calendar-bounded window.
    before = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    starts = (per_day.withColumn("window_start", F.max_by(F.col("_lf_max"), F.when(F.col("_lf_max").isNotNull(),
                                                                                   F.col(day))).over(before))
              .filter(F.col(day) > F.lit(since_day)).select(day, "window_start"))
    rows = landing.filter(F.col(day) > F.lit(since_day)).select(day, ts)
    return (rows.join(F.broadcast(starts), day)  # one row per landing day
            .groupBy(day, "window_start")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col(ts) <= F.col("window_start"), 1)).alias("late_rows")))
