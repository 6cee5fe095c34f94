"""Dashboard queries: daily totals, hourly series against the previous day, the hourly
JSON answer and day-over-day changes of the daily metrics.

The DAU figures come from the first launch per account and day; order amounts
from the order table (inserted orders, whatever their later status).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import launches as L
from shopstream.operators import metrics as M
from shopstream.operators import orders as O
from shopstream.plans.activity import FIRST_LAUNCH_CTE, daily_active_rows, deliveries, launches
from shopstream.plans.orders import ORDERS_CTE, entries, orders
from shopstream.sources.tables import LAUNCH_TOPIC, read_table

DAY = "2025-06-15"
MOMENT = dt.datetime(2025, 6, 15, 14, 30, tzinfo=dt.timezone.utc)


def realtime_total(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    lau = deliveries(spark, data_dir)
    return M.realtime_total(L.first_launch(lau), lau, orders(spark, data_dir), day)


def dashboard_at(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Today's totals so far next to yesterday's at the same time of day; ``now`` is the current time if not given."""
    deliveries = L.accepted_launches(read_table(spark, data_dir, LAUNCH_TOPIC), keep=["arrived_at"])
    return M.totals_so_far(deliveries, entries(spark, data_dir), now or dt.datetime.now(dt.timezone.utc))


def dashboard_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard as it opened at the moment the other answers here are about."""
    return dashboard_at(spark, data_dir, MOMENT)


def realtime_hour_dau(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    return M.realtime_hour_dau(spark, daily_active_rows(spark, data_dir), day)


def realtime_hour_order_amount(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    return M.realtime_hour_order_amount(spark, orders(spark, data_dir), day)


def realtime_hour_json(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    dau_hourly = L.dau_by_hour(daily_active_rows(spark, data_dir))
    order_hourly = O.order_amount_by_hour(orders(spark, data_dir))
    return M.realtime_hour_json(dau_hourly, order_hourly, day)


def day_over_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """dau, launches, new_devices, new_users and order_amount per day with the change
    from the calendar day before."""
    lau = deliveries(spark, data_dir)
    daily = M.stack_daily_metrics({
        "dau": L.dau_by_day(L.first_launch(lau)),
        "launches": L.launch_count_by_day(launches(spark, data_dir)),
        "new_devices": L.new_devices_by_day(lau).select("log_date", "new_devices"),
        "new_users": L.new_users_by_day(lau),
        "order_amount": O.order_amount_by_day(orders(spark, data_dir)).select("create_date", "amount"),
    })
    return M.day_over_day(daily)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the dashboard answers
# above return for the default day; tests compare them.

_HOURS = "hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))"

REALTIME_TOTAL_SQL = f"""WITH {FIRST_LAUNCH_CTE}, {ORDERS_CTE.strip()}
SELECT id, name, value FROM (
  SELECT 0 AS o, 'dau' AS id, '新增日活' AS name,
         CAST((SELECT count(*) FROM dau WHERE log_date = '{DAY}') AS DOUBLE) AS value
  UNION ALL
  SELECT 1, 'new_mid', '新增设备',
         CAST((SELECT count(*) FROM (SELECT mid, min(log_date) AS first_day FROM launches GROUP BY mid) f
               WHERE first_day = '{DAY}') AS DOUBLE)
  UNION ALL
  SELECT 2, 'order_amount', '新增交易额',
         CAST(coalesce((SELECT sum(total_amount) FROM orders WHERE create_date = '{DAY}'), 0) AS DOUBLE)
) t ORDER BY o"""

REALTIME_HOUR_DAU_SQL = f"""WITH {FIRST_LAUNCH_CTE}, {_HOURS}
SELECT h.hour,
       count(d.uid) FILTER (WHERE d.log_date = '{DAY}') AS today,
       count(d.uid) FILTER (WHERE d.log_date = '{M.day_before(DAY)}') AS yesterday
FROM hours h LEFT JOIN dau d
  ON d.log_hour = h.hour AND d.log_date IN ('{DAY}', '{M.day_before(DAY)}')
GROUP BY h.hour"""

REALTIME_HOUR_ORDER_AMOUNT_SQL = f"""WITH {ORDERS_CTE.strip()}, {_HOURS}
SELECT h.hour,
       CAST(coalesce(sum(o.total_amount) FILTER (WHERE o.create_date = '{DAY}'), 0) AS DECIMAL(26, 2)) AS today,
       CAST(coalesce(sum(o.total_amount) FILTER (WHERE o.create_date = '{M.day_before(DAY)}'), 0)
            AS DECIMAL(26, 2)) AS yesterday
FROM hours h LEFT JOIN orders o
  ON o.create_hour = h.hour AND o.create_date IN ('{DAY}', '{M.day_before(DAY)}')
GROUP BY h.hour"""
