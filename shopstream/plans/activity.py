"""App-launch queries: daily active users, new devices and accounts, retention.

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame over the whole start topic: decoded, validated, UTC days.
Repeated deliveries are removed only where rows are counted; a first launch, a distinct
count or a sketch is the same with them, and the topic's text then stays out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import launches as L
from shopstream.sources.tables import LAUNCH_TOPIC, read_table


def launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed launch records of the whole start topic."""
    return L.parse_launches(read_table(spark, data_dir, LAUNCH_TOPIC))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed launches of the whole start topic, repeated deliveries included."""
    return L.accepted_launches(read_table(spark, data_dir, LAUNCH_TOPIC))


def daily_active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DAU rows: first launch per account and UTC day."""
    return L.first_launch(deliveries(spark, data_dir))


def parse_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return launches(spark, data_dir)


def first_launch_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_rows(spark, data_dir)


def dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dau_by_day(daily_active_rows(spark, data_dir))


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dau_by_hour(daily_active_rows(spark, data_dir))


def dau_by_cohort_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dau_by_cohort_week(deliveries(spark, data_dir))


def new_devices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.new_devices_by_day(deliveries(spark, data_dir))


def new_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.new_users_by_day(deliveries(spark, data_dir))


def launch_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.launch_count_by_day(launches(spark, data_dir))


def cumulative_dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.cumulative_dau_by_hour(daily_active_rows(spark, data_dir))


def active_users_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.active_users_by_hour(deliveries(spark, data_dir))


def dau_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dau_by_dimension(daily_active_rows(spark, data_dir))


def next_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.next_day_retention(deliveries(spark, data_dir))


def approx_dau_by_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """DAU per day from a HyperLogLog++ sketch (relative standard deviation ``rsd``).

    The sketch merges map-side, so each task ships a few kilobytes instead of
    its distinct accounts; 1% deviation keeps every day well inside 5%.
    """
    return (deliveries(spark, data_dir).groupBy("log_date")
            .agg(F.approx_count_distinct("uid", rsd).cast("bigint").alias("dau_estimate")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables (registered as views under their
# names) that state what the launch queries above return; tests compare them.

LAUNCHES_CTE = """
launches AS (
  SELECT json_extract_string(value, '$.mid') AS mid,
         json_extract_string(value, '$.uid') AS uid,
         json_extract_string(value, '$.appId') AS app_id,
         json_extract_string(value, '$.area') AS area,
         json_extract_string(value, '$.os') AS os,
         json_extract_string(value, '$.channel') AS channel,
         json_extract_string(value, '$.logType') AS log_type,
         json_extract_string(value, '$.version') AS version,
         CAST(json_extract(value, '$.ts') AS BIGINT) AS ts,
         strftime(make_timestamp(CAST(json_extract(value, '$.ts') AS BIGINT) * 1000), '%Y-%m-%d') AS log_date,
         strftime(make_timestamp(CAST(json_extract(value, '$.ts') AS BIGINT) * 1000), '%H') AS log_hour
  FROM (SELECT CASE WHEN json_valid(value) THEN value END AS value
        FROM (SELECT DISTINCT value FROM launch_topic) v) d
  WHERE CASE WHEN value IS NOT NULL THEN
          json_type(value) = 'OBJECT'
          AND coalesce(json_type(value, '$.mid') = 'VARCHAR' AND json_extract_string(value, '$.mid') <> '', false)
          AND coalesce(json_type(value, '$.uid') = 'VARCHAR' AND json_extract_string(value, '$.uid') <> '', false)
          AND coalesce(json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT'), false)
        ELSE false END
)"""

FIRST_LAUNCH_CTE = LAUNCHES_CTE + """,
dau AS (
  SELECT mid, uid, app_id, area, os, channel, log_type, version, ts, log_date, log_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, uid ORDER BY ts, mid NULLS FIRST,
           os NULLS FIRST, area NULLS FIRST, channel NULLS FIRST, version NULLS FIRST,
           app_id NULLS FIRST, log_type NULLS FIRST) AS rn
    FROM launches) r
  WHERE rn = 1
)"""

PARSE_LAUNCHES_SQL = f"WITH {LAUNCHES_CTE} SELECT * FROM launches"

FIRST_LAUNCH_PER_DAY_SQL = f"WITH {FIRST_LAUNCH_CTE} SELECT * FROM dau"

DAU_BY_DAY_SQL = f"WITH {FIRST_LAUNCH_CTE} SELECT log_date, count(*) AS dau FROM dau GROUP BY log_date"

DAU_BY_HOUR_SQL = f"""WITH {FIRST_LAUNCH_CTE}
SELECT log_date, log_hour, count(*) AS users FROM dau GROUP BY log_date, log_hour"""

NEW_DEVICES_BY_DAY_SQL = f"""WITH {LAUNCHES_CTE},
first_seen AS (SELECT mid, min(log_date) AS first_day FROM launches GROUP BY mid)
SELECT l.log_date,
       count(DISTINCT CASE WHEN f.first_day = l.log_date THEN l.mid END) AS new_devices,
       count(DISTINCT l.mid) AS devices
FROM launches l JOIN first_seen f USING (mid) GROUP BY l.log_date"""

NEW_USERS_BY_DAY_SQL = f"""WITH {LAUNCHES_CTE},
first_seen AS (SELECT uid, min(log_date) AS first_day FROM launches GROUP BY uid)
SELECT l.log_date, count(DISTINCT CASE WHEN f.first_day = l.log_date THEN l.uid END) AS new_users
FROM launches l JOIN first_seen f USING (uid) GROUP BY l.log_date"""

LAUNCH_COUNT_BY_DAY_SQL = f"""WITH {LAUNCHES_CTE}
SELECT log_date, count(*) AS launches FROM launches GROUP BY log_date"""

CUMULATIVE_DAU_BY_HOUR_SQL = f"""WITH {FIRST_LAUNCH_CTE},
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
days AS (SELECT DISTINCT log_date FROM dau)
SELECT d.log_date, h.hour,
       (SELECT count(*) FROM dau x WHERE x.log_date = d.log_date AND x.log_hour <= h.hour) AS users
FROM days d, hours h"""

ACTIVE_USERS_BY_HOUR_SQL = f"""WITH {LAUNCHES_CTE}
SELECT log_date, log_hour, count(DISTINCT uid) AS users FROM launches GROUP BY log_date, log_hour"""

DAU_BY_DIMENSION_SQL = f"""WITH {FIRST_LAUNCH_CTE}
SELECT log_date, 'os' AS dimension, os AS value, count(*) AS users FROM dau GROUP BY log_date, os
UNION ALL SELECT log_date, 'area', area, count(*) FROM dau GROUP BY log_date, area
UNION ALL SELECT log_date, 'channel', channel, count(*) FROM dau GROUP BY log_date, channel
UNION ALL SELECT log_date, 'version', version, count(*) FROM dau GROUP BY log_date, version"""

NEXT_DAY_RETENTION_SQL = f"""WITH {LAUNCHES_CTE},
cohort AS (SELECT uid, min(log_date) AS cohort_day FROM launches GROUP BY uid),
active AS (SELECT DISTINCT uid, log_date FROM launches)
SELECT c.cohort_day, count(*) AS new_users,
       count(a.uid) AS retained, count(a.uid) / count(*) AS rate
FROM cohort c LEFT JOIN active a
  ON a.uid = c.uid AND a.log_date = strftime(CAST(c.cohort_day AS DATE) + 1, '%Y-%m-%d')
GROUP BY c.cohort_day"""
