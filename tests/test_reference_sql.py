"""Each query with a reference SQL statement returns exactly the rows of that statement
(run by DuckDB over the same tables), on the regular data and on the odd copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from shopstream.plans import activity, dashboard, engagement, orders, search
from tests.compare import assert_same_rows

CASES = {
    "parse_launches": (activity.parse_launches, activity.PARSE_LAUNCHES_SQL),
    "first_launch_per_day": (activity.first_launch_per_day, activity.FIRST_LAUNCH_PER_DAY_SQL),
    "dau_by_day": (activity.dau_by_day, activity.DAU_BY_DAY_SQL),
    "dau_by_hour": (activity.dau_by_hour, activity.DAU_BY_HOUR_SQL),
    "new_devices_by_day": (activity.new_devices_by_day, activity.NEW_DEVICES_BY_DAY_SQL),
    "new_users_by_day": (activity.new_users_by_day, activity.NEW_USERS_BY_DAY_SQL),
    "launch_count_by_day": (activity.launch_count_by_day, activity.LAUNCH_COUNT_BY_DAY_SQL),
    "cumulative_dau_by_hour": (activity.cumulative_dau_by_hour, activity.CUMULATIVE_DAU_BY_HOUR_SQL),
    "active_users_by_hour": (activity.active_users_by_hour, activity.ACTIVE_USERS_BY_HOUR_SQL),
    "dau_by_dimension": (activity.dau_by_dimension, activity.DAU_BY_DIMENSION_SQL),
    "next_day_retention": (activity.next_day_retention, activity.NEXT_DAY_RETENTION_SQL),
    "parse_actions": (engagement.parse_actions, engagement.PARSE_ACTIONS_SQL),
    "device_window_activity": (engagement.device_window_activity,
                               engagement.DEVICE_WINDOW_ACTIVITY_SQL),
    "coupon_abuse_windows": (engagement.coupon_abuse_windows, engagement.COUPON_ABUSE_WINDOWS_SQL),
    "click_suppressed_windows": (engagement.click_suppressed_windows,
                                 engagement.CLICK_SUPPRESSED_WINDOWS_SQL),
    "coupon_takes_by_item": (engagement.coupon_takes_by_item, engagement.COUPON_TAKES_BY_ITEM_SQL),
    "event_mix_by_hour": (engagement.event_mix_by_hour, engagement.EVENT_MIX_BY_HOUR_SQL),
    "busiest_devices_by_day": (engagement.busiest_devices_by_day,
                               engagement.BUSIEST_DEVICES_BY_DAY_SQL),
    "page_transitions": (engagement.page_transitions, engagement.PAGE_TRANSITIONS_SQL),
    "shared_device_accounts": (engagement.shared_device_accounts,
                               engagement.SHARED_DEVICE_ACCOUNTS_SQL),
    "order_inserts": (orders.order_inserts, orders.ORDER_INSERTS_SQL),
    "order_rejects": (orders.order_rejects, orders.ORDER_REJECTS_SQL),
    "order_amount_by_day": (orders.order_amount_by_day, orders.ORDER_AMOUNT_BY_DAY_SQL),
    "order_amount_by_hour": (orders.order_amount_by_hour, orders.ORDER_AMOUNT_BY_HOUR_SQL),
    "sales_by_province": (orders.sales_by_province, orders.SALES_BY_PROVINCE_SQL),
    "province_share_by_day": (orders.province_share_by_day, orders.PROVINCE_SHARE_BY_DAY_SQL),
    "payment_way_mix": (orders.payment_way_mix, orders.PAYMENT_WAY_MIX_SQL),
    "repeat_buyers": (orders.repeat_buyers, orders.REPEAT_BUYERS_SQL),
    "order_current_state": (orders.order_current_state, orders.ORDER_CURRENT_STATE_SQL),
    "order_status_history": (orders.order_status_history, orders.ORDER_STATUS_HISTORY_SQL),
    "time_to_pay_by_day": (orders.time_to_pay_by_day, orders.TIME_TO_PAY_BY_DAY_SQL),
    "top_skus_by_amount": (search.top_skus_by_amount, search.TOP_SKUS_BY_AMOUNT_SQL),
    "sales_by_age_gender": (search.sales_by_age_gender, search.SALES_BY_AGE_GENDER_SQL),
    "sale_detail_quality": (search.sale_detail_quality, search.SALE_DETAIL_QUALITY_SQL),
    "order_status_mix": (orders.order_status_mix, orders.ORDER_STATUS_MIX_SQL),
    "category_revenue_rollup": (search.category_revenue_rollup, search.CATEGORY_REVENUE_ROLLUP_SQL),
    "realtime_total": (dashboard.realtime_total, dashboard.REALTIME_TOTAL_SQL),
    "realtime_hour_dau": (dashboard.realtime_hour_dau, dashboard.REALTIME_HOUR_DAU_SQL),
    "realtime_hour_order_amount": (dashboard.realtime_hour_order_amount,
                                   dashboard.REALTIME_HOUR_ORDER_AMOUNT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), sql, odd)
