"""Summaries with their answers written out, from small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstream.operators import actions as A
from shopstream.operators import delivery as D
from shopstream.operators import warehouse as W

NOON = dt.datetime(2025, 6, 15, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def shop(spark):
    """Order lines, orders, accounts and products: line 1 is loaded twice, order 13 and product 9 are unknown."""
    lines = [(1, 10, 5, 2), (1, 10, 5, 2), (2, 10, 5, 1), (3, 11, 5, 4), (4, 11, 6, 1), (5, 12, 5, 1), (6, 13, 5, 1), (7, 10, 9, 1), (8, 13, 9, 1)]
    lines = spark.createDataFrame([(d, o, s, "name", Decimal("7.50"), n, NOON) for d, o, s, n in lines],
                                  "detail_id long, order_id long, sku_id long, sku_name string, order_price decimal(16,2), sku_num long, create_time timestamp")
    orders = spark.createDataFrame([("10", "2025-06-15", "1"), ("11", "2025-06-15", "1"), ("12", "2025-06-16", "2"), ("x", "2025-06-16", "2")],
                                   "id string, create_date string, user_id string")
    users = spark.createDataFrame([(1, "F", dt.date(2000, 6, 16), "1"), (2, None, None, "3")],
                                  "user_id long, gender string, birthday date, user_level string")
    skus = spark.createDataFrame([(s, 50 + s, 3, 100, 200, 300, "c3", f"sku {s}", Decimal("9.00")) for s in (5, 6)],
                                 "sku_id long, spu_id long, tm_id long, category1_id long, category2_id long, category3_id long, "
                                 "category3_name string, sku_name string, price decimal(16,2)")
    return lines, orders, users, skus


def test_sale_detail_build(shop):
    built = W.build_sale_detail(*shop).orderBy("dt", "sku_id").select(
        "dt", "user_id", "sku_id", "sku_num", "order_count", "order_amount", "order_price", "user_gender", "user_age", "spu_id").collect()
    assert list(map(tuple, built)) == [
        ("2025-06-15", "1", "5", 7, 2, Decimal("52.50"), Decimal("9.00"), "F", 24, "55"),  # a day before the birthday
        ("2025-06-15", "1", "6", 1, 1, Decimal("7.50"), Decimal("9.00"), "F", 24, "56"),
        ("2025-06-16", "2", "5", 1, 1, Decimal("7.50"), Decimal("9.00"), None, None, "55")]


def test_orphan_lines(shop):
    lines, orders, _, skus = shop
    found = W.orphan_order_lines(lines, orders, skus).collect()
    assert {(r.detail_id, r.reason) for r in found} == {(6, "no_order"), (7, "no_sku"), (8, "no_order")} and len(found) == 3


def test_alert_summary_counts_accounts_once_a_day(spark):
    at = lambda day, hour: int(dt.datetime(2025, 6, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)
    alerts = spark.createDataFrame([("m1", at(1, 0), ["a", "b", "c"]), ("m1", at(1, 23), ["b", "c", "d"]), ("m2", at(1, 5), ["a"]), ("m2", at(2, 0), ["a"])],
                                   "mid string, ts long, uids array<string>")
    got = A.alerts_by_day(alerts).orderBy("day").collect()
    assert list(map(tuple, got)) == [(dt.date(2025, 6, 1), 3, 2, 4), (dt.date(2025, 6, 2), 1, 1, 1)]


def test_repeated_deliveries_are_counted_by_arrival_day(spark):
    late = NOON + dt.timedelta(days=1)
    launches = spark.createDataFrame([(NOON, "x"), (NOON, "x"), (NOON, "y"), (late, "x")], "arrived_at timestamp, value string")
    got = D.duplicate_deliveries(launches, launches.where(F.col("value") == "y")).orderBy("topic", "arrival_day").collect()
    assert [(r.topic, str(r.arrival_day), r.deliveries, r.distinct_values, r.repeated) for r in got] == [
        ("event", "2025-06-15", 1, 1, 0), ("start", "2025-06-15", 3, 2, 1), ("start", "2025-06-16", 1, 1, 0)]


def test_most_used_items_break_ties_by_id(spark):
    actions = spark.createDataFrame([(i,) for i in ["7", "7", "12", "12", "3", None, None, None]], "item_id string")
    assert list(map(tuple, A.heavy_hitter_items(actions, 2).orderBy("rank").collect())) == [(1, "12", 2), (2, "7", 2)]


def test_lag_counts_accepted_deliveries_over_each_limit(spark):
    ts = int(NOON.timestamp() * 1000)
    rows = [("start", "2025-06-15", NOON + dt.timedelta(seconds=s), ts, reason) for s, reason in
            [(0, None), (60, None), (61, None), (3601, None), (9999, "no_ts")]]
    decoded = spark.createDataFrame(rows, "topic string, log_date string, arrived_at timestamp, ts long, reason string")
    assert list(map(tuple, D.arrival_lag_by_day(decoded).collect())) == [("start", "2025-06-15", 4, 2, 1, 3_601_000)]
