"""Jobs on the change log: published rows, order versions, and the dashboard as known at a moment.

All entries are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shopstream.operators import launches as L
from shopstream.operators import metrics as M
from shopstream.operators import orders as O
from shopstream.sources.tables import BINLOG_SCHEMA
from shopstream.sources.topics import read_changelog
from shopstream.streaming import active_accounts as AA
from shopstream.streaming import order_history as HJ
from shopstream.streaming import publish as PJ

AVAILABLE_NOW = {"availableNow": True}


def at(hour: int, minute: int = 0, day: int = 2) -> dt.datetime:
    return dt.datetime(2025, 6, day, hour, minute, tzinfo=dt.timezone.utc)


def entry(pos: int, kind: str, rows: list[dict | None], when: dt.datetime | None = None, table: str = "order_info",
          schema: str = "shopdb", entry_type: str = "ROWDATA") -> tuple:
    return ("bin.1", pos, entry_type, schema, table, kind, when or at(9), rows)


def land(spark, folder: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, BINLOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_rows_are_published_once_over_batches_and_restarts(spark, scratch):
    source, topics = f"{scratch}/log", f"{scratch}/topics"
    odd = {"id": "007", "note": 'a "quote"\n两 line', "amount": None}
    first = [entry(1, "INSERT", [odd, None, {"id": "2"}]), entry(2, "INSERT", [{"id": "3"}], table="payment_info"),
             entry(3, "UPDATE", [{"id": "4"}]), entry(4, "INSERT", [{"id": "5"}], schema="SHOPDB"),
             entry(5, "INSERT", []), entry(6, None, [], entry_type="TRANSACTIONEND"), entry(1, "INSERT", [odd, None, {"id": "2"}])]
    for batch in (first, [first[0], entry(7, "INSERT", [{"id": "6"}])], [first[1]]):
        land(spark, source, batch)
        stream = read_changelog(spark, source)
        PJ.change_log_publish_job(spark, stream, topics, f"{scratch}/checkpoint", ["shopdb"], trigger=AVAILABLE_NOW).awaitTermination()
    found = {(r.log_pos, r.row_index, r.topic): json.loads(r.value) for r in PJ.read_messages(spark, topics).collect()}
    assert PJ.read_messages(spark, topics).count() == len(found)
    assert found == {(1, 0, "order_info"): odd, (1, 2, "order_info"): {"id": "2"}, (2, 0, "payment_info"): {"id": "3"},
                     (7, 0, "order_info"): {"id": "6"}}


def test_tables_can_be_chosen(spark, scratch):
    land(spark, f"{scratch}/log", [entry(1, "INSERT", [{"id": "1"}]), entry(2, "INSERT", [{"id": "2"}], table="payment_info")])
    PJ.change_log_publish_job(spark, read_changelog(spark, f"{scratch}/log"), f"{scratch}/topics", f"{scratch}/checkpoint", ["shopdb"],
                              tables=["payment_info"], remember="7 days", trigger=AVAILABLE_NOW).awaitTermination()
    assert [r.topic for r in PJ.read_messages(spark, f"{scratch}/topics").collect()] == ["payment_info"]


def test_order_versions_and_their_spans(spark, scratch):
    order = lambda status: {"id": "1", "order_status": status, "total_amount": "5"}
    log = [entry(1, "INSERT", [order("1001")], at(9)), entry(2, "UPDATE", [order("1002")], at(10)), entry(3, "DELETE", [order("1002")], at(11)),
           entry(4, "INSERT", [order("1001")], at(12)), entry(5, "UPDATE", [order("1001"), order("1003")], at(13))]
    for batch in (log[2:], log[:3], log):  # late, repeated
        land(spark, f"{scratch}/log", batch)
        HJ.order_history_job(spark, read_changelog(spark, f"{scratch}/log"), f"{scratch}/history", f"{scratch}/checkpoint",
                             trigger=AVAILABLE_NOW).awaitTermination()
    history = HJ.read_history(spark, f"{scratch}/history")
    spans = [(r.version, r.order_status, r.start, r.end) for r in history.select(
        "version", "order_status", F.hour("valid_from").alias("start"), F.hour("valid_to").alias("end")).orderBy("version").collect()]
    assert spans == [(1, "1001", 9, 10), (2, "1002", 10, 11), (3, "1001", 12, 13), (4, "1001", 13, 13), (5, "1003", 13, None)]
    valid = {hour: [r.version for r in O.orders_as_of(history, at(hour)).collect()] for hour in (8, 9, 10, 11, 12, 13, 20)}
    assert valid == {8: [], 9: [1], 10: [2], 11: [], 12: [3], 13: [5], 20: [5]}


def test_open_versions_are_the_current_orders(spark, sf0001):
    changes = O.order_changes(spark.read.parquet(f"{sf0001}/binlog_entries.parquet"))
    now = O.order_versions(changes).where("valid_to is null").select("id", "order_status", F.col("valid_from").alias("updated_at"))
    want = O.order_current_state(changes).select("id", "order_status", "updated_at")
    assert sorted(map(str, now.collect())) == sorted(map(str, want.collect()))


def test_late_arrivals_do_not_change_what_was_known(spark):
    deliveries = spark.createDataFrame(
        [("a", "1", "2025-06-02", at(9)), ("a", "2", "2025-06-02", at(15)), ("b", "3", "2025-06-01", at(9, day=1)),
         ("c", "4", "2025-06-01", at(8)), ("a", "5", "2025-06-01", at(16)), ("b", "3", "2025-06-02", at(14))],
        "mid string, uid string, log_date string, arrived_at timestamp")
    order = lambda id_, amount, day: {"id": id_, "total_amount": amount, "create_time": f"2025-06-0{day} 08:00:00"}
    entries = spark.createDataFrame(
        [entry(1, "INSERT", [order("1", "0.10", 2), order("2", "0.20", 2)], at(9)), entry(2, "INSERT", [order("3", "7", 2)], at(15)),
         entry(3, "INSERT", [order("4", "3", 1)], at(9, day=1)), entry(4, "INSERT", [order("5", "9", 1)], at(9))], BINLOG_SCHEMA)
    rows = M.totals_so_far(deliveries, entries, at(14)).collect()
    assert [(r.id, r.today, r.yesterday) for r in rows] == [("dau", 2.0, 1.0), ("new_mid", 1.0, 1.0), ("order_amount", 0.3, 3.0)]


def test_funnel_counts_each_status_on_its_own(spark):
    image = lambda id_, status, time="2025-06-02 10:00:00": {"id": id_, "order_status": status, "create_time": time}
    log = [entry(1, "INSERT", [image("1", "1001"), image("2", "1001"), image("3", "1004", "soon"), image("", "1002")], at(9)),
           entry(2, "UPDATE", [image("1", "1002", "2025-06-05 00:00:00")], at(10)), entry(3, "UPDATE", [image("1", "1003")], at(11)),
           entry(4, "DELETE", [image("2", "1002")], at(12))]
    rows = O.order_status_funnel(O.order_changes(spark.createDataFrame(log + log[:1], BINLOG_SCHEMA))).collect()
    assert sorted(map(tuple, rows), key=str) == [("2025-06-02", 2, 1, 0, 1, 0.5, 0.0, 0.5), (None, 1, 0, 1, 0, 0.0, 1.0, 0.0)]


def test_stored_summaries_count_any_span_within_two_per_cent(spark):
    launches = (spark.range(400_000).select(F.expr("cast(id * 7919 % 150000 as string)").alias("uid"),
                                            F.expr("date_format(date_add(date'2025-05-20', cast(id % 40 as int)), 'yyyy-MM-dd')").alias("log_date")))
    summaries = AA.summarize_days(launches)
    again = summaries.unionByName(AA.summarize_days(launches.where("uid like '1%'"))).groupBy("log_date").agg(F.hll_union_agg("accounts").alias("accounts"))
    found = {r.log_date: r for r in AA.active_accounts(again).collect()}
    assert len(found) == 40
    for day in ("2025-05-20", "2025-06-28"):
        for name, days in AA.SPANS.items():
            first = (dt.date.fromisoformat(day) - dt.timedelta(days=days - 1)).isoformat()
            exact = launches.where(F.col("log_date").between(first, day)).select("uid").distinct().count()
            assert abs(found[day][name] - exact) <= 0.02 * exact, (day, name)


def test_payments_are_matched_with_orders(spark):
    order = lambda id_, amount: {"id": id_, "order_status": "1001", "total_amount": amount}
    pay = lambda id_, order_id, amount: {"id": id_, "order_id": order_id, "total_amount": amount}
    log = [entry(1, "INSERT", [order("1", "0.30"), order("2", "5"), order("3", "1,5"), order("4", "8"), order("5", "9"), order("6", "1")]),
           entry(2, "INSERT", [pay("a", "1", "0.10"), pay("b", "1", "0.20"), pay("c", "2", "4.99"), pay("d", "3", "1"), pay("e", "5", "10"),
                               pay("f", "6", "1"), pay("g", "x", None), pay("h", None, "1")], table="payment_info"),
           entry(3, "DELETE", [order("6", "1")], at(10))]
    entries = spark.createDataFrame(log + log[1:2], BINLOG_SCHEMA)
    rows = O.payment_reconciliation(O.order_current_state(O.order_changes(entries)), O.payments(entries)).collect()
    assert {r.order_id: (r.payments, r.outcome) for r in rows} == {
        "1": (2, "matched"), "2": (1, "underpaid"), "3": (1, "unreadable"), "4": (0, "unpaid"), "5": (1, "overpaid"), "6": (1, "no_order"), "x": (1, "no_order")}


def test_accounts_by_the_week_they_came_in(spark):
    days = {"a": ["2025-06-01", "2025-06-02"], "b": ["2025-06-02", "2025-06-02", "2025-06-08"], "c": ["2025-06-08"]}
    launches = spark.createDataFrame([(uid, day) for uid, own in days.items() for day in own], "uid string, log_date string")
    assert sorted(map(tuple, L.dau_by_cohort_week(launches).collect())) == [
        ("2025-06-01", "2025-05-26", 1, 1, 1.0), ("2025-06-02", "2025-05-26", 1, 1, 1.0), ("2025-06-02", "2025-06-02", 1, 2, 0.5),
        ("2025-06-08", "2025-06-02", 2, 2, 1.0)]
