"""Change-log handling and dashboard answers on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

from pyspark.sql import functions as F

from shopstream.functions.time import day_of_ms, hour_of_ms
from shopstream.operators import launches as L
from shopstream.operators import metrics as M
from shopstream.operators import orders as O
from shopstream.plans import dashboard, engagement
from shopstream.sources.tables import BINLOG_SCHEMA

T0 = dt.datetime(2024, 1, 15, 9, 0, 0)


def _image(id_, amount="10.00", create="2024-01-15 09:05:00", status="1001", **extra):
    # Made-up order images for the test.
    img = {"id": id_, "total_amount": amount, "create_time": create, "order_status": status,
           "consignee": "张三丰", "consignee_tel": "13812345678", "user_id": "7",
           "province_id": "3"}
    img.update(extra)
    return img


def _entries(spark, rows):
    return spark.createDataFrame(rows, BINLOG_SCHEMA)


def _entry(pos, rows, table="order_info", event="INSERT", entry="ROWDATA", seconds=0):
    return ("bin.1", pos, entry, "shopdb", table, event, T0 + dt.timedelta(seconds=seconds), rows)


def test_changelog_keeps_only_order_inserts(spark):
    entries = _entries(spark, [
        _entry(1, [_image("1"), _image("2")]),
        _entry(2, []),
        _entry(3, [_image("1", status="1002")], event="UPDATE"),
        _entry(4, [_image("2")], event="DELETE"),
        _entry(5, [{"id": "9", "user_level": "3"}], table="user_info"),
        _entry(6, [], entry="TRANSACTIONEND", event=None),
        _entry(1, [_image("1"), _image("2")]),
    ])
    orders = O.order_rows(entries).orderBy("id").collect()
    assert [o.id for o in orders] == ["1", "2"]
    first = orders[0]
    assert (first.consignee, first.consignee_tel, first.total_amount) == \
        ("张***", "138****5678", Decimal("10.00"))
    assert (first.create_date, first.create_hour, first.order_status) == ("2024-01-15", "09", "1001")


def test_rejects_and_latest_image(spark):
    entries = _entries(spark, [
        _entry(1, [_image(""), _image("3", create="2024-01-15T09:00:00"),
                   _image("4", amount="1,000.00"), _image("5", create="2024-02-30 00:00:00"),
                   _image("6", amount=None), _image("7", consignee=None, consignee_tel=None)]),
        _entry(2, [_image("7", amount="12.5", consignee="", consignee_tel="1381234567")],
               seconds=10),
    ])
    reasons = {r.row_index: r.reason for r in O.order_rejects(O.order_inserts(entries)).collect()}
    assert reasons == {0: "no_id", 1: "bad_create_time", 2: "bad_amount", 3: "bad_create_time",
                       4: "bad_amount"}
    (seven,) = O.order_rows(entries).collect()
    assert (seven.total_amount, seven.consignee, seven.consignee_tel) == \
        (Decimal("12.50"), "***", "1381234567")


def test_current_state_applies_updates_and_deletes(spark):
    entries = _entries(spark, [
        _entry(1, [_image("1"), _image("2")]),
        _entry(2, [_image("1", status="1002")], event="UPDATE", seconds=5),
        _entry(3, [_image("2")], event="DELETE", seconds=6),
        _entry(2, [_image("1", status="1002")], event="UPDATE", seconds=5),
    ])
    state = O.order_current_state(O.order_changes(entries)).collect()
    assert [(s.id, s.order_status, s.changes) for s in state] == [("1", "1002", 2)]
    history = {(h.id, h.order_status): h.images
               for h in O.order_status_history(O.order_changes(entries)).collect()}
    assert history == {("1", "1001"): 1, ("1", "1002"): 1, ("2", "1001"): 1}
    pay = O.time_to_pay_by_day(O.order_status_history(O.order_changes(entries))).collect()
    assert [(p.paid_orders, p.avg_wait) for p in pay] == [(1, 5.0)]


def _launches(spark, rows):
    df = spark.createDataFrame(rows, "mid string, uid string, ts long")
    blanks = [F.lit(None).cast("string").alias(c)
              for c in ("app_id", "area", "os", "channel", "log_type", "version")]
    return (df.select("mid", "uid", "ts", *blanks)
            .withColumns({"log_date": day_of_ms("ts"), "log_hour": hour_of_ms("ts")}))


def test_first_launch_rules(spark):
    def ms(text):
        return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    rows = [("m1", "u1", ms("2024-01-15T10:00:00")), ("m1", "u1", ms("2024-01-15T09:00:00")),
            ("m2", "u2", ms("2024-01-15T23:59:59.999")), ("m2", "u2", ms("2024-01-16T00:00:00")),
            ("m3", "u3", ms("2024-01-15T12:00:00")), ("m3", "u4", ms("2024-01-15T12:00:00")),
            ("m4", "u5", ms("2024-01-15T08:00:00")), ("m5", "u5", ms("2024-01-15T08:00:00"))]
    dau = {(r.log_date, r.uid): (r.log_hour, r.mid) for r in L.first_launch(_launches(spark, rows)).collect()}
    assert dau[("2024-01-15", "u1")] == ("09", "m1")
    assert dau[("2024-01-15", "u2")][0] == "23" and dau[("2024-01-16", "u2")][0] == "00"
    assert ("2024-01-15", "u3") in dau and ("2024-01-15", "u4") in dau
    assert dau[("2024-01-15", "u5")] == ("08", "m4")


def test_totals_on_an_empty_day_and_month_boundary(spark):
    empty_dau = spark.createDataFrame([], "log_date string, uid string, mid string")
    empty_orders = spark.createDataFrame([], "create_date string, create_hour string, total_amount decimal(16,2)")
    totals = M.realtime_total(empty_dau, empty_dau, empty_orders, "2024-01-15").collect()
    assert [(t.id, t.value) for t in totals] == [("dau", 0.0), ("new_mid", 0.0), ("order_amount", 0.0)]
    orders = spark.createDataFrame([("2024-02-29", "23", Decimal("5.00")),
                                    ("2024-03-01", "00", Decimal("2.50"))],
                                   "create_date string, create_hour string, total_amount decimal(16,2)")
    hourly = {r.hour: (r.today, r.yesterday)
              for r in M.realtime_hour_order_amount(spark, orders, "2024-03-01").collect()}
    assert len(hourly) == 24 and hourly["00"] == (Decimal("2.50"), Decimal("0.00"))
    assert hourly["23"] == (Decimal("0.00"), Decimal("5.00"))
    by_hour = O.order_amount_by_hour(orders)
    dau_hourly = spark.createDataFrame([("2024-03-01", "07", 3)], "log_date string, log_hour string, users long")
    answers = {r.metric: json.loads(r.json) for r in M.realtime_hour_json(dau_hourly, by_hour, "2024-03-01").collect()}
    assert answers["dau"] == [{"today": {"07": 3}, "yesterday": {}}]
    assert answers["order_amount"] == [{"today": {"00": 2.5}, "yesterday": {"23": 5.0}}]


def test_day_over_day(spark):
    daily = spark.createDataFrame([("dau", "2024-01-01", 10.0), ("dau", "2024-01-02", 15.0),
                                   ("dau", "2024-01-04", 5.0), ("x", "2024-01-02", 0.0),
                                   ("x", "2024-01-03", 3.0)], "metric string, day string, value double")
    got = {(r.metric, r.day): (r.previous, r.change_pct) for r in M.day_over_day(daily).collect()}
    assert got[("dau", "2024-01-02")] == (10.0, 50.0)
    assert got[("dau", "2024-01-04")] == (None, None)
    assert got[("x", "2024-01-03")] == (0.0, None)


def test_answers_that_repeats_cannot_change_keep_topic_text_out_of_shuffles(spark, sf0001):
    for query in (engagement.click_suppressed_windows, dashboard.realtime_total):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(value#", plan), query.__name__
    assert re.search(r"hashpartitioning\(value#", engagement.actions(spark, sf0001)._jdf.queryExecution().executedPlan().toString())
