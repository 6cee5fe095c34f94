"""Order queries over the change log: inserts, rejects, the order table and its metrics,
replayed order state, status timing and account levels.

"Orders" below are the rows of the order job: inserted ``order_info`` images,
one per id, unusable images rejected, name and phone masked.  Cancelled and
deleted orders still count, as in the live order feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import orders as O
from shopstream.operators.paging import page_number
from shopstream.sources.tables import read_table

BINLOG = "binlog_entries"


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BINLOG)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masked order table computed from the whole change log."""
    return O.order_rows(entries(spark, data_dir))


def order_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_inserts(entries(spark, data_dir))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_rejects(O.order_inserts(entries(spark, data_dir)))


def order_list_page(spark: SparkSession, data_dir: str, page: int = 3, size: int = 20) -> DataFrame:
    """One page of the order list, newest first, with names and phones masked."""
    columns = ["id", "create_time", "user_id", "province_id", "consignee", "consignee_tel", "order_status", "total_amount"]
    return page_number(orders(spark, data_dir).select(*columns), ["-create_time", "id"], page, size)


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_status_funnel(O.order_changes(entries(spark, data_dir)))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    log = entries(spark, data_dir)
    return O.payment_reconciliation(O.order_current_state(O.order_changes(log)), O.payments(log))


def order_amount_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_amount_by_day(orders(spark, data_dir))


def order_amount_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_amount_by_hour(orders(spark, data_dir))


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.sales_by_province(orders(spark, data_dir))


def province_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.province_share_by_day(O.sales_by_province(orders(spark, data_dir)))


def payment_way_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.payment_way_mix(orders(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.repeat_buyers(orders(spark, data_dir))


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_amount_quantiles(orders(spark, data_dir))


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_current_state(O.order_changes(entries(spark, data_dir)))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_status_history(O.order_changes(entries(spark, data_dir)))


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_status_mix(order_current_state(spark, data_dir))


def time_to_pay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.time_to_pay_by_day(order_status_history(spark, data_dir))


def user_level_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account levels: snapshot plus the change log's account changes."""
    return O.user_level_merge(read_table(spark, data_dir, "user_dim"),
                              O.user_level_changes(entries(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the order queries
# above return; tests compare them.

_ORDER_FIELD_LIST = ", ".join(f"u.r['{c}'] AS {c}" for c in O.ORDER_FIELDS)


def _images_cte(name: str, event_types: str) -> str:
    return f"""
{name} AS (
  SELECT DISTINCT log_file, log_pos, CAST(u.i - 1 AS INTEGER) AS row_index, executed_at, event_type,
         {_ORDER_FIELD_LIST}
  FROM binlog_entries, unnest(rows) WITH ORDINALITY AS u(r, i)
  WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type IN ({event_types})
)"""


ORDERS_CTE = _images_cte("inserts", "'INSERT'") + """,
checked AS (
  SELECT *, CASE
    WHEN id IS NULL OR id = '' THEN 'no_id'
    WHEN create_time IS NULL
         OR NOT regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         OR try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_create_time'
    WHEN total_amount IS NULL OR NOT regexp_full_match(total_amount, '-?[0-9]+([.][0-9]{1,2})?')
         THEN 'bad_amount'
  END AS reason
  FROM inserts
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY executed_at DESC, log_file DESC,
                                 log_pos DESC, row_index DESC) AS rn
    FROM checked WHERE reason IS NULL) x
  WHERE rn = 1
),
orders AS (
  SELECT id, province_id,
         CASE WHEN consignee IS NULL THEN NULL ELSE substr(consignee, 1, 1) || '***' END AS consignee,
         order_comment,
         regexp_replace(consignee_tel, '([0-9]{3})[0-9]{4}([0-9]{4})', '\\1****\\2', 'g') AS consignee_tel,
         order_status, payment_way, user_id, img_url, CAST(total_amount AS DECIMAL(16, 2)) AS total_amount,
         expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id,
         out_trade_no, trade_body, substr(create_time, 1, 10) AS create_date,
         substr(create_time, 12, 2) AS create_hour
  FROM latest
)"""

ORDER_INSERTS_SQL = f"""WITH {_images_cte('inserts', "'INSERT'")}
SELECT log_file, log_pos, row_index, executed_at, {", ".join(O.ORDER_FIELDS)} FROM inserts"""

ORDER_REJECTS_SQL = f"""WITH {ORDERS_CTE}
SELECT log_file, log_pos, row_index, id, reason FROM checked WHERE reason IS NOT NULL"""

ORDER_JOB_SQL = f"WITH {ORDERS_CTE} SELECT * FROM orders"

ORDER_AMOUNT_BY_DAY_SQL = f"""WITH {ORDERS_CTE}
SELECT create_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(26, 2)) AS amount
FROM orders GROUP BY create_date"""

ORDER_AMOUNT_BY_HOUR_SQL = f"""WITH {ORDERS_CTE}
SELECT create_date, create_hour, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(26, 2)) AS amount
FROM orders GROUP BY create_date, create_hour"""

SALES_BY_PROVINCE_SQL = f"""WITH {ORDERS_CTE}
SELECT create_date, province_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(26, 2)) AS amount
FROM orders GROUP BY create_date, province_id"""

PROVINCE_SHARE_BY_DAY_SQL = f"""WITH {ORDERS_CTE},
p AS (SELECT create_date, province_id, CAST(sum(total_amount) AS DECIMAL(26, 2)) AS amount
      FROM orders GROUP BY create_date, province_id)
SELECT create_date, province_id, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY create_date) <> 0
            THEN 100.0 * CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY create_date) AS DOUBLE)
       END AS share
FROM p"""

PAYMENT_WAY_MIX_SQL = f"""WITH {ORDERS_CTE}
SELECT create_date, payment_way, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(26, 2)) AS amount
FROM orders GROUP BY create_date, payment_way"""

REPEAT_BUYERS_SQL = f"""WITH {ORDERS_CTE}
SELECT user_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(26, 2)) AS amount,
       min(create_time) AS first_order, max(create_time) AS last_order
FROM orders WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2"""

CHANGES_CTE = _images_cte("images", "'INSERT', 'UPDATE', 'DELETE'") + """,
changes AS (SELECT * FROM images WHERE id IS NOT NULL AND id <> '')"""

ORDER_CURRENT_STATE_SQL = f"""WITH {CHANGES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY executed_at DESC, log_file DESC,
                               log_pos DESC, row_index DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS changes
  FROM changes)
SELECT id, order_status, user_id, province_id, total_amount, create_time, operate_time,
       executed_at AS updated_at, changes
FROM ranked WHERE rn = 1 AND event_type <> 'DELETE'"""

ORDER_STATUS_HISTORY_SQL = f"""WITH {CHANGES_CTE}
SELECT id, order_status, min(executed_at) AS first_at, count(*) AS images
FROM changes WHERE event_type IN ('INSERT', 'UPDATE') AND order_status IS NOT NULL
GROUP BY id, order_status"""

TIME_TO_PAY_BY_DAY_SQL = f"""WITH {CHANGES_CTE},
hist AS (SELECT id, order_status, min(executed_at) AS first_at FROM changes
         WHERE event_type IN ('INSERT', 'UPDATE') AND order_status IS NOT NULL
         GROUP BY id, order_status),
per_order AS (
  SELECT id, min(first_at) FILTER (WHERE order_status = '1001') AS created,
         min(first_at) FILTER (WHERE order_status = '1002') AS paid
  FROM hist GROUP BY id)
SELECT CAST(timezone('UTC', created) AS DATE) AS day, count(*) AS paid_orders,
       avg((epoch_us(paid) - epoch_us(created)) / 1000000.0) AS avg_wait,
       max((epoch_us(paid) - epoch_us(created)) / 1000000.0) AS max_wait
FROM per_order WHERE created IS NOT NULL AND paid IS NOT NULL GROUP BY 1"""

ORDER_STATUS_MIX_SQL = f"""WITH {CHANGES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY executed_at DESC, log_file DESC,
                               log_pos DESC, row_index DESC) AS rn
  FROM changes),
state AS (SELECT * FROM ranked WHERE rn = 1 AND event_type <> 'DELETE')
SELECT CASE WHEN regexp_matches(create_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND try_strptime(substr(create_time, 1, 10), '%Y-%m-%d') IS NOT NULL
            THEN substr(create_time, 1, 10) END AS create_date,
       order_status, count(*) AS orders,
       coalesce(CAST(sum(CASE WHEN regexp_full_match(total_amount, '-?[0-9]+([.][0-9]{{1,2}})?')
                              THEN CAST(total_amount AS DECIMAL(16, 2)) END) AS DECIMAL(26, 2)),
                CAST(0 AS DECIMAL(26, 2))) AS amount
FROM state GROUP BY ALL"""
