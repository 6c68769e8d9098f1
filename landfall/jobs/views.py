"""Current-view and history jobs over the landed member history (and the trade source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.jobs.common import (LANDING_COLUMNS, MEMBER_COLUMNS, MEMBER_KEY, MEMBER_TIME,
                                  TRADE_COLUMNS, TRADE_KEY, TRADE_TIME)
from landfall.operators import views
from landfall.operators.joins import as_of_join
from landfall.plans.entry import open_current_view
from landfall.sources.files import read_table

SNAPSHOT_DAY = "2025-12-31"
FIRST_LOAD_DAY = "2025-12-01"
AS_OF_DAY = "2025-12-20"
VIEW_TASK = "member_daily"
PRIMARY_KEYS = {"src_member": [MEMBER_KEY], "src_trade": [TRADE_KEY]}

_MEMBER_NON_KEY = ", ".join(c for c in LANDING_COLUMNS if c not in (MEMBER_KEY, MEMBER_TIME))
_ALL_MEMBER = ", ".join(MEMBER_COLUMNS)

CURRENT_VIEW_UPDATE_SQL = f"""
SELECT member_id, update_time, {_MEMBER_NON_KEY}
FROM ods_member
WHERE member_id IS NOT NULL AND update_time IS NOT NULL
QUALIFY rank() OVER (PARTITION BY member_id ORDER BY update_time DESC) = 1
"""

CURRENT_VIEW_APPEND_SQL = "SELECT * FROM ods_member"

CURRENT_VIEW_SNAPSHOT_SQL = f"SELECT * FROM ods_member WHERE ods_date = '{SNAPSHOT_DAY}'"

CURRENT_VIEW_AS_OF_SQL = f"""
SELECT member_id, update_time, {_MEMBER_NON_KEY}
FROM ods_member
WHERE member_id IS NOT NULL AND update_time IS NOT NULL AND ods_date <= '{AS_OF_DAY}'
QUALIFY rank() OVER (PARTITION BY member_id ORDER BY update_time DESC) = 1
"""

LATEST_TRADE_PER_MEMBER_SQL = """
SELECT member_id, create_time, trade_id, trade_no, area_code, amount, pay_channel, status, remark
FROM src_trade
WHERE member_id IS NOT NULL AND create_time IS NOT NULL
QUALIFY rank() OVER (PARTITION BY member_id ORDER BY create_time DESC) = 1
"""

VALIDITY_INTERVALS_SQL = f"""
WITH v AS (
  SELECT DISTINCT {_ALL_MEMBER} FROM ods_member
  WHERE member_id IS NOT NULL AND update_time IS NOT NULL),
t AS (SELECT DISTINCT member_id, update_time FROM v),
n AS (SELECT member_id, update_time,
             lead(update_time) OVER (PARTITION BY member_id ORDER BY update_time) AS valid_to FROM t)
SELECT v.member_id, v.member_no, v.nick_name, v.phone, v.area_code, v.member_level, v.balance,
       v.status, v.create_time, v.update_time AS valid_from, n.valid_to, n.valid_to IS NULL AS is_current
FROM v JOIN n ON v.member_id = n.member_id AND v.update_time = n.update_time
"""

DAILY_CHANGE_FEED_SQL = f"""
WITH per AS (
  SELECT {_ALL_MEMBER}, ods_date, count(*) AS n FROM ods_member GROUP BY ALL),
f AS (
  SELECT *, min(ods_date) OVER (PARTITION BY {_ALL_MEMBER}) AS first_day,
         min(ods_date) OVER (PARTITION BY member_id) AS key_first FROM per),
r AS (
  SELECT ods_date,
         CASE WHEN ods_date = first_day THEN
           CASE WHEN member_id IS NULL OR key_first = ods_date THEN 'new_key' ELSE 'changed' END END AS kind,
         CASE WHEN ods_date = first_day THEN n - 1 ELSE n END AS reps
  FROM f)
SELECT ods_date, kind AS change_kind, CAST(count(*) AS BIGINT) AS n_rows
FROM r WHERE kind IS NOT NULL GROUP BY ods_date, kind
UNION ALL
SELECT ods_date, 'repeat' AS change_kind, CAST(sum(reps) AS BIGINT) AS n_rows
FROM r GROUP BY ods_date HAVING sum(reps) > 0
"""

PARTITION_PROFILE_SQL = """
SELECT ods_date, count(*) AS row_count, count(DISTINCT member_id) AS key_count,
       min(update_time) AS min_time, max(update_time) AS max_time
FROM ods_member GROUP BY ods_date
"""

DUPLICATE_VERSIONS_SQL = f"""
SELECT {_ALL_MEMBER}, count(*) AS copies, list_sort(list(DISTINCT ods_date)) AS ods_dates
FROM ods_member GROUP BY ALL HAVING count(*) >= 2
"""

_SAME_ROW = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in MEMBER_COLUMNS)

HISTORY_REPLAY_SQL = f"""
WITH days AS (SELECT DISTINCT ods_date AS d FROM ods_member),
r AS (SELECT * FROM ods_member WHERE member_id IS NOT NULL AND update_time IS NOT NULL),
ranked AS (
  SELECT days.d, {", ".join("r." + c for c in MEMBER_COLUMNS)},
         rank() OVER (PARTITION BY days.d, r.member_id ORDER BY r.update_time DESC) AS rk
  FROM days JOIN r ON r.ods_date <= days.d),
st AS (SELECT DISTINCT d, {_ALL_MEMBER} FROM ranked WHERE rk = 1),
dd AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM days),
diff AS (
  SELECT a.d, a.member_id FROM st a JOIN dd ON a.d = dd.d
  WHERE NOT EXISTS (SELECT 1 FROM st b WHERE b.d = dd.p AND {_SAME_ROW})
  UNION
  SELECT dd.d, a.member_id FROM st a JOIN dd ON a.d = dd.p
  WHERE NOT EXISTS (SELECT 1 FROM st b WHERE b.d = dd.d AND {_SAME_ROW}))
SELECT days.d AS ods_date,
       (SELECT count(DISTINCT member_id) FROM st WHERE st.d = days.d) AS live_keys,
       (SELECT count(DISTINCT member_id) FROM diff WHERE diff.d = days.d) AS changed_keys
FROM days
"""

_SRC_VIEW_SAME = " AND ".join(f"s.{c} IS NOT DISTINCT FROM v.{c}" for c in MEMBER_COLUMNS)

RECONCILE_SOURCE_VIEW_SQL = f"""
WITH v AS ({CURRENT_VIEW_UPDATE_SQL}),
sk AS (SELECT DISTINCT member_id FROM src_member WHERE member_id IS NOT NULL),
vk AS (SELECT DISTINCT member_id FROM v),
m AS (SELECT DISTINCT s.member_id FROM src_member s JOIN v ON {_SRC_VIEW_SAME})
SELECT member_id, 'missing_in_view' AS diff FROM sk WHERE member_id NOT IN (SELECT member_id FROM vk)
UNION ALL
SELECT member_id, 'missing_in_source' AS diff FROM vk WHERE member_id NOT IN (SELECT member_id FROM sk)
UNION ALL
SELECT member_id, 'changed' AS diff FROM sk
WHERE member_id IN (SELECT member_id FROM vk) AND member_id NOT IN (SELECT member_id FROM m)
"""


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ods_member")


def current_view_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's current state rebuilt from the landed UPDATE history (latest version, ties kept)."""
    return views.current_view(_landing(spark, data_dir), views.Mode.UPDATE, [MEMBER_KEY], MEMBER_TIME)


def current_view_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed member history read as an APPEND table: every landed row as it is."""
    return views.current_view(_landing(spark, data_dir), views.Mode.APPEND)


def current_view_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed member table read as a COMPLETE table on its last day: that day's partition only."""
    return views.current_view(_landing(spark, data_dir), views.Mode.COMPLETE, as_of_day=SNAPSHOT_DAY)


def current_view_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members as they stood after a past day's load."""
    return views.view_as_of(_landing(spark, data_dir), [MEMBER_KEY], MEMBER_TIME, AS_OF_DAY)


def latest_trade_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's latest trade by trade time, every tied trade kept."""
    trades = read_table(spark, data_dir, "src_trade").select(*TRADE_COLUMNS)
    return views.latest_per_key(trades, [MEMBER_KEY], TRADE_TIME)


def history_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct member version with the time it became valid and the time it was replaced."""
    return views.validity_intervals(_landing(spark, data_dir), MEMBER_KEY, MEMBER_TIME, MEMBER_COLUMNS)


def daily_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows that were new members, changed versions, or repeats."""
    return views.change_feed(_landing(spark, data_dir), MEMBER_KEY, MEMBER_COLUMNS)


def landing_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing partition: rows, distinct members and the update-time range."""
    return views.partition_profile(_landing(spark, data_dir), MEMBER_KEY, MEMBER_TIME)


def landing_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member versions landed more than once, with their copy count and landing days."""
    return views.duplicate_versions(_landing(spark, data_dir), MEMBER_COLUMNS)


def history_replay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history day by day: members in the view and members that changed."""
    return views.replay_daily(_landing(spark, data_dir), MEMBER_KEY, MEMBER_TIME, MEMBER_COLUMNS)


def reconcile_source_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member keys where the source and the rebuilt current view disagree."""
    source = read_table(spark, data_dir, "src_member")
    view = current_view_update(spark, data_dir)
    return views.reconcile(source, view, MEMBER_KEY, MEMBER_COLUMNS)


MISSING_DAYS_SQL = f"""
WITH landed AS (SELECT DISTINCT ods_date FROM ods_member WHERE ods_date >= '{FIRST_LOAD_DAY}'),
cal AS (SELECT strftime(d, '%Y-%m-%d') AS ods_date
        FROM (SELECT unnest(generate_series(DATE '{FIRST_LOAD_DAY}', CAST(max(ods_date) AS DATE),
                                            INTERVAL 1 DAY)) AS d FROM landed))
SELECT ods_date FROM cal WHERE ods_date NOT IN (SELECT ods_date FROM landed)
"""

LATE_ROWS_SQL = f"""
WITH per_day AS (SELECT ods_date, max(update_time) AS m FROM ods_member GROUP BY ods_date),
starts AS (
  SELECT a.ods_date,
         (SELECT arg_max(b.m, b.ods_date) FROM per_day b WHERE b.ods_date < a.ods_date AND b.m IS NOT NULL)
           AS window_start
  FROM per_day a WHERE a.ods_date > '{FIRST_LOAD_DAY}')
SELECT o.ods_date, s.window_start, count(*) AS rows,
       count(*) FILTER (WHERE o.update_time <= s.window_start) AS late_rows
FROM ods_member o JOIN starts s ON s.ods_date = o.ods_date
GROUP BY o.ods_date, s.window_start
"""


def landing_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the first member load with no landing partition: skipped runs to catch up."""
    return views.missing_days(_landing(spark, data_dir), FIRST_LOAD_DAY)


def landing_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily member load: rows landed, and rows older than the window they were landed in."""
    return views.late_rows_per_day(_landing(spark, data_dir), MEMBER_TIME, FIRST_LOAD_DAY)


TRADE_MEMBER_SQL = """
WITH versions AS (
  SELECT member_id, update_time, list_sort(list(DISTINCT member_level)) AS levels
  FROM ods_member WHERE member_id IS NOT NULL AND update_time IS NOT NULL GROUP BY ALL)
SELECT t.trade_id, t.member_id, t.amount, t.create_time, v.update_time AS version_time,
       coalesce(v.levels, []) AS member_levels
FROM src_trade t ASOF LEFT JOIN versions v ON t.member_id = v.member_id AND t.create_time >= v.update_time
"""


def current_view_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members' current view, opened by the name of their ingest task."""
    return open_current_view(VIEW_TASK, read_table(spark, data_dir, "sync_ingest_task"),
                             lambda _, table: read_table(spark, data_dir, table),
                             lambda _, table: PRIMARY_KEYS.get(table, []), SNAPSHOT_DAY)


def trade_member_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade with its member's level as the landed history shows it at trade time."""
    trades = read_table(spark, data_dir, "src_trade").select(TRADE_KEY, MEMBER_KEY, "amount", TRADE_TIME)
    versions = _landing(spark, data_dir).groupBy(MEMBER_KEY, MEMBER_TIME).agg(
        F.array_sort(F.collect_set("member_level")).alias("levels"))
    joined = as_of_join(trades, TRADE_TIME, versions, MEMBER_TIME, MEMBER_KEY)
    return joined.select(*trades.columns, F.col(f"version.{MEMBER_TIME}").alias("version_time"),
                         F.coalesce("version.levels", F.array().cast("array<int>")).alias("member_levels"))
