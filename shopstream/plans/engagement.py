"""In-app action queries: engagement counts, devices, account rings, coupon-abuse windows.

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame over the whole event topic (and start topic where
named).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import actions as A
from shopstream.operators import graph as G
from shopstream.operators import launches as L
from shopstream.operators import sessions as V
from shopstream.plans.activity import LAUNCHES_CTE, launches
from shopstream.sources.tables import ACTION_TOPIC, LAUNCH_TOPIC, WEB_ACTION_TOPIC, read_table, spread


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action records of the whole event topic, repeated deliveries once."""
    return A.parse_actions(read_table(spark, data_dir, ACTION_TOPIC))


def action_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action records of the whole event topic, repeated deliveries included.

    For answers that repeats can't change: the topic's text stays out of the shuffle.
    """
    return A.accepted_actions(spread(read_table(spark, data_dir, ACTION_TOPIC)))


def parse_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions(spark, data_dir)


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each account on each device, from launches and actions."""
    return V.app_sessions(V.activity(launches(spark, data_dir), actions(spark, data_dir)))


def alert_device_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with coupon alerts in the app or the web shop, ranked as repeat offenders."""
    both = A.accepted_actions(read_table(spark, data_dir, ACTION_TOPIC).select("value")
                              .unionByName(read_table(spark, data_dir, WEB_ACTION_TOPIC).select("value")))
    return A.alert_device_recurrence(A.coupon_alerts(both))


def coupon_takes_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.coupon_takes_by_item(actions(spark, data_dir))


def event_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.event_mix_by_hour(actions(spark, data_dir))


def busiest_devices_by_day(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    return A.busiest_devices_by_day(actions(spark, data_dir), top)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.page_transitions(actions(spark, data_dir))


def heavy_hitter_items(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    return A.heavy_hitter_items(actions(spark, data_dir), top)


def device_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return (A.device_windows(actions(spark, data_dir))
            .select("mid", "window_end", "coupon_uids", "coupon_items", "events", "browsed",
                    "actions"))


def coupon_abuse_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.abuse_windows(action_deliveries(spark, data_dir))


def click_suppressed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.click_suppressed_windows(action_deliveries(spark, data_dir))


def shared_device_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices used by two or more accounts across launches and actions."""
    lau = (L.parse_launches(read_table(spark, data_dir, LAUNCH_TOPIC))
           .select("mid", "uid", "ts", F.lit(True).alias("is_launch")))
    act = actions(spark, data_dir).select("mid", "uid", "ts", F.lit(False).alias("is_launch"))
    both = lau.unionByName(act)
    return (both.groupBy("mid")
            .agg(F.count_distinct("uid").alias("accounts"),
                 F.count_if(F.col("is_launch")).alias("launches"),
                 F.count_if(~F.col("is_launch")).alias("actions"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("accounts") >= 2))


def account_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked through shared devices, directly or through chains.

    Links need only the distinct (uid, mid) pairs, so accepted deliveries are
    used without the repeated-delivery shuffle.
    """
    lau = L.accepted_launches(spread(read_table(spark, data_dir, LAUNCH_TOPIC)))
    act = A.accepted_actions(spread(read_table(spark, data_dir, ACTION_TOPIC)))
    return G.account_clusters(G.account_device_links(lau, act))


def approx_month_reach(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Distinct accounts and devices over launches and actions, from HyperLogLog++
    sketches (``rsd`` relative standard deviation) merged map-side."""
    lau = L.accepted_launches(spread(read_table(spark, data_dir, LAUNCH_TOPIC))).select("uid", "mid")
    act = A.accepted_actions(spread(read_table(spark, data_dir, ACTION_TOPIC))).select("uid", "mid")
    return (lau.unionByName(act)
            .agg(F.approx_count_distinct("uid", rsd).cast("bigint").alias("accounts"),
                 F.approx_count_distinct("mid", rsd).cast("bigint").alias("devices")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the action queries
# above return; tests compare them.

ACTIONS_CTE = """
actions AS (
  SELECT json_extract_string(value, '$.mid') AS mid,
         json_extract_string(value, '$.uid') AS uid,
         json_extract_string(value, '$.appId') AS app_id,
         json_extract_string(value, '$.area') AS area,
         json_extract_string(value, '$.os') AS os,
         json_extract_string(value, '$.logType') AS log_type,
         json_extract_string(value, '$.eventId') AS event_id,
         json_extract_string(value, '$.pageId') AS page_id,
         json_extract_string(value, '$.nextPageId') AS next_page_id,
         json_extract_string(value, '$.itemId') AS item_id,
         CAST(json_extract(value, '$.ts') AS BIGINT) AS ts,
         strftime(make_timestamp(CAST(json_extract(value, '$.ts') AS BIGINT) * 1000), '%Y-%m-%d') AS log_date,
         strftime(make_timestamp(CAST(json_extract(value, '$.ts') AS BIGINT) * 1000), '%H') AS log_hour
  FROM (SELECT CASE WHEN json_valid(value) THEN value END AS value
        FROM (SELECT DISTINCT value FROM action_topic) v) d
  WHERE CASE WHEN value IS NOT NULL THEN
          json_type(value) = 'OBJECT'
          AND coalesce(json_type(value, '$.mid') = 'VARCHAR' AND json_extract_string(value, '$.mid') <> '', false)
          AND coalesce(json_type(value, '$.uid') = 'VARCHAR' AND json_extract_string(value, '$.uid') <> '', false)
          AND coalesce(json_type(value, '$.eventId') = 'VARCHAR' AND json_extract_string(value, '$.eventId') <> '', false)
          AND coalesce(json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT'), false)
        ELSE false END
)"""

WINDOWS_CTE = ACTIONS_CTE + """,
ends AS (
  SELECT a.*, k FROM actions a, range(CAST(floor(ts / 5000) AS BIGINT) + 1, CAST(floor(ts / 5000) AS BIGINT) + 61) t(k)
),
windows AS (
  SELECT mid, make_timestamp(k * 5000 * 1000) AS window_end, k * 5000 AS end_ms,
         list_sort(list_distinct(list(uid) FILTER (WHERE event_id = 'coupon'))) AS coupon_uids,
         list_sort(list_distinct(list(item_id) FILTER (WHERE event_id = 'coupon' AND item_id IS NOT NULL))) AS coupon_items,
         list_sort(list_distinct(list(event_id))) AS events,
         list_sort(list_distinct(list(uid) FILTER (WHERE event_id = 'clickItem'))) AS clickers,
         bool_or(event_id = 'clickItem') AS browsed,
         count(*) AS actions
  FROM ends GROUP BY mid, k
)"""

PARSE_ACTIONS_SQL = f"WITH {ACTIONS_CTE} SELECT * FROM actions"

DEVICE_WINDOW_ACTIVITY_SQL = f"""WITH {WINDOWS_CTE}
SELECT mid, window_end, coalesce(coupon_uids, []) AS coupon_uids,
       coalesce(coupon_items, []) AS coupon_items, events, browsed, actions FROM windows"""

COUPON_ABUSE_WINDOWS_SQL = f"""WITH {WINDOWS_CTE}
SELECT mid, window_end, coupon_uids, coalesce(coupon_items, []) AS coupon_items, events
FROM windows WHERE len(coalesce(coupon_uids, [])) >= 3 AND NOT browsed"""

CLICK_SUPPRESSED_WINDOWS_SQL = f"""WITH {WINDOWS_CTE}
SELECT mid, window_end, coupon_uids, clickers
FROM windows WHERE len(coalesce(coupon_uids, [])) >= 3 AND browsed"""

COUPON_TAKES_BY_ITEM_SQL = f"""WITH {ACTIONS_CTE}
SELECT log_date, item_id, count(*) AS takes, count(DISTINCT uid) AS accounts, count(DISTINCT mid) AS devices
FROM actions WHERE event_id = 'coupon' GROUP BY log_date, item_id"""

EVENT_MIX_BY_HOUR_SQL = f"""WITH {ACTIONS_CTE}
SELECT log_date, log_hour, event_id, count(*) AS actions, count(DISTINCT uid) AS accounts
FROM actions GROUP BY log_date, log_hour, event_id"""

BUSIEST_DEVICES_BY_DAY_SQL = f"""WITH {ACTIONS_CTE},
per_device AS (SELECT log_date, mid, count(*) AS actions, count(DISTINCT uid) AS accounts
               FROM actions GROUP BY log_date, mid)
SELECT log_date, rank, mid, actions, accounts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY log_date ORDER BY actions DESC, mid) AS INTEGER) AS rank
  FROM per_device) r WHERE rank <= 10"""

PAGE_TRANSITIONS_SQL = f"""WITH {ACTIONS_CTE},
moves AS (SELECT page_id, next_page_id, count(*) AS moves, count(DISTINCT uid) AS accounts
          FROM actions WHERE page_id IS NOT NULL AND next_page_id IS NOT NULL
          GROUP BY page_id, next_page_id)
SELECT *, moves / sum(moves) OVER (PARTITION BY page_id) AS share FROM moves"""

SHARED_DEVICE_ACCOUNTS_SQL = f"""WITH {ACTIONS_CTE}, {LAUNCHES_CTE.strip()},
both_kinds AS (SELECT mid, uid, ts, true AS is_launch FROM launches
               UNION ALL SELECT mid, uid, ts, false FROM actions)
SELECT mid, count(DISTINCT uid) AS accounts, count(*) FILTER (WHERE is_launch) AS launches,
       count(*) FILTER (WHERE NOT is_launch) AS actions, min(ts) AS first_ts, max(ts) AS last_ts
FROM both_kinds GROUP BY mid HAVING count(DISTINCT uid) >= 2"""
