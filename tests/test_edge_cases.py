"""Odd inputs with answers written out.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json

from shopstream.functions.jsonvalues import with_parsed
from shopstream.operators import orders as O
from shopstream.plans import activity, jobs
from shopstream.session import apply_job_settings
from shopstream.streaming import dau as DJ
from shopstream.streaming import orders as OJ

LAUNCH = {"logType": "startup", "mid": "m1", "uid": "u1", "os": "ios", "appId": "a", "area": "x", "channel": None, "version": "1"}
DAY_MS = 86_400_000
JUNE_1 = 1_748_736_000_000


def test_only_whole_json_objects_are_accepted(spark):
    apply_job_settings(spark)
    accepted = ['{"a":1}', ' {"a":1}\n', '{"a":1,"a":2}', '{"é":"日本 🙂"}']
    refused = ['{"a":1}}', '{"a":1}],[{"a":2}', '{"a":1},{"a":2}', '{"a":1} x', '[{"a":1}]', "null", "", None]
    rows = with_parsed(spark.createDataFrame([(t,) for t in accepted + refused], "t string"), "t").collect()
    assert {r.t for r in rows if r._v is not None} == set(accepted)


def _launches(spark, folder, rows):
    values = [(i, 0, dt.datetime(2025, 6, 1), json.dumps(LAUNCH | r)) for i, r in enumerate(rows)]
    spark.createDataFrame(values, "record_id long, partition_no int, arrived_at timestamp, value string").write.mode(
        "overwrite").parquet(f"{folder}/launch_topic.parquet")


def test_later_launch_of_a_day_is_no_change(spark, scratch):
    apply_job_settings(spark)
    for batch, ts in enumerate([5000, 9000, 1000]):
        _launches(spark, scratch, [{"ts": JUNE_1 + ts}])
        DJ.merge_dau(spark, activity.daily_active_rows(spark, scratch), f"{scratch}/dau", f"{scratch}/stage", f"{scratch}/changes", batch)
    changes = spark.read.parquet(f"{scratch}/changes").select("batch_id", "change", "ts").collect()
    assert sorted(map(tuple, changes)) == [(0, "new", JUNE_1 + 5000), (2, "replaced", JUNE_1 + 1000)]


def test_backfill_empties_a_day_without_launches(spark, scratch):
    apply_job_settings(spark)
    days = lambda: [r.log_date for r in DJ.read_dau(spark, f"{scratch}/dau").orderBy("log_date").collect()]
    _launches(spark, scratch, [{"ts": JUNE_1 + k * DAY_MS} for k in range(3)])
    DJ.backfill_dau(spark, activity.deliveries(spark, scratch), f"{scratch}/dau", "2025-06-01", "2025-06-03")
    assert days() == ["2025-06-01", "2025-06-02", "2025-06-03"]
    _launches(spark, scratch, [{"ts": JUNE_1}])
    DJ.backfill_dau(spark, activity.deliveries(spark, scratch), f"{scratch}/dau", "2025-06-01", "2025-06-02")
    assert days() == ["2025-06-01", "2025-06-03"]


def test_hourly_totals_follow_an_order_to_another_day(spark, scratch):
    apply_job_settings(spark)
    fields = ", ".join(f"{c} string" for c in O.ORDER_FIELDS)
    for batch, day in enumerate(["2025-06-01", "2025-06-02"]):
        image = dict.fromkeys(O.ORDER_FIELDS) | {"id": "7", "total_amount": "2.50", "create_time": f"{day} 10:00:00"}
        row = (*image.values(), dt.datetime(2025, 6, 1), "log", batch, 0, ["2025-06-01", day])
        changed = spark.createDataFrame([row], f"{fields}, executed_at timestamp, log_file string, log_pos long, row_index int, days array<string>")
        OJ.upsert_orders(spark, changed, f"{scratch}/orders", f"{scratch}/stage", batch, f"{scratch}/hourly")
    totals = OJ.read_hourly(spark, f"{scratch}/hourly").collect()
    assert [(r.create_date, r.create_hour, r.orders, float(r.amount)) for r in totals] == [("2025-06-02", "10", 1, 2.5)]


def test_day_columns_stay_text(spark, sf0001):
    assert dict(jobs.sale_detail_export(spark, sf0001).dtypes)["dt"] == "string"
    assert dict(jobs.build_sale_detail(spark, sf0001).dtypes)["dt"] == "string"


def test_topic_text_stays_out_of_the_shuffle(spark, sf0001):
    for query in (activity.dau_by_day, activity.new_users_by_day, activity.approx_dau_by_day):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(value" not in plan
