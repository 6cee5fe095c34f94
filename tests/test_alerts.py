"""Coupon-abuse windows and alerts: hand-written cases and a brute-force check."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from shopstream.operators import actions as A
from shopstream.streaming import alerts as AJ

BASE_MS = 1704103200000  # 2024-01-01 10:00:00 UTC


def _actions(spark, events, mid="dev1"):
    rows = [(mid, uid, kind, item, BASE_MS + sec * 1000) for uid, kind, item, sec in events]
    return spark.createDataFrame(rows, "mid string, uid string, event_id string, item_id string, ts long")


def _coupons(*pairs):
    return [(u, "coupon", "7", s) for u, s in pairs]


def _click(uid, sec):
    return (uid, "clickItem", "8", sec)


def _clock(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%H:%M:%S")


CASES = [
    ("three accounts", _coupons(("u1", 1), ("u2", 11), ("u3", 21)), 56,
     ["10:00:55", "10:01:55", "10:02:55", "10:03:55", "10:04:55", "10:05:00"]),
    ("repeated account", _coupons(("u1", 1), ("u1", 11), ("u2", 21)), 0, []),
    ("another account browses", _coupons(("u1", 1), ("u2", 11), ("u3", 21)) + [_click("u9", 6)],
     0, []),
    ("click comes afterwards", _coupons(("u1", 1), ("u2", 11), ("u3", 21)) + [_click("u1", 41)],
     4, ["10:00:40"]),
    ("exactly five minutes apart", _coupons(("u1", 0), ("u2", 150), ("u3", 300)), 0, []),
    ("click leaves the window first", [_click("u1", 1)] + _coupons(("u1", 61), ("u2", 71), ("u3", 81)),
     12, ["10:05:55", "10:06:00"]),
]


@pytest.mark.parametrize("name,events,windows,alert_times", CASES, ids=[c[0] for c in CASES])
def test_alert_cases(spark, name, events, windows, alert_times):
    acts = _actions(spark, events)
    qualifying = A.coupon_abuse_windows(A.device_windows(acts))
    assert qualifying.count() == windows
    assert A.abuse_windows(acts).count() == windows
    alerts = A.coupon_alerts(acts).orderBy("ts").collect()
    assert [_clock(a.ts) for a in alerts] == alert_times
    for a in alerts:
        assert a.id == f"dev1_2024-01-01 {_clock(a.ts)[:5]}"
        assert a.events == sorted(set(a.events))


def _brute_force(rows, window_ms=A.WINDOW_MS, slide_ms=A.SLIDE_MS):
    out = {}
    for mid in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == mid]
        ends = set()
        for r in mine:
            k = r[4] // slide_ms + 1
            while k * slide_ms <= r[4] + window_ms:
                ends.add(k * slide_ms)
                k += 1
        for end in ends:
            inside = [r for r in mine if end - window_ms <= r[4] < end]
            if not inside:
                continue
            out[(mid, end)] = (
                sorted({r[1] for r in inside if r[2] == "coupon"}),
                sorted({r[3] for r in inside if r[2] == "coupon" and r[3] is not None}),
                sorted({r[2] for r in inside}),
                any(r[2] == "clickItem" for r in inside),
                len(inside))
    return out


def test_windows_equal_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        rows.append((rng.choice(["d1", "d2", "d3"]), rng.choice(["u1", "u2", "u3", "u4", "u5"]),
                     rng.choice(["coupon", "coupon", "coupon", "addCart", "clickItem", "Coupon"]),
                     rng.choice(["1", "2", None]),
                     BASE_MS + rng.randrange(-20_000, 1_500_000)))
    df = spark.createDataFrame(rows, "mid string, uid string, event_id string, item_id string, ts long")
    got = {(r.mid, r.end_ms): (list(r.coupon_uids), list(r.coupon_items), list(r.events), r.browsed,
                               r.actions)
           for r in A.device_windows(df).collect()}
    assert got == _brute_force(rows)


def test_rule_windows_equal_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(600):
        rows.append((rng.choice(["d1", "d2"]), rng.choice(["u1", "u2", "u3", "u4"]),
                     rng.choice(["coupon"] * 6 + ["addCart", "clickItem"]),
                     rng.choice(["1", "2", "3", None]),
                     BASE_MS + rng.randrange(0, 3_000_000)))
    df = spark.createDataFrame(rows, "mid string, uid string, event_id string, item_id string, ts long")
    full = _brute_force(rows)
    abuse = {(r.mid, int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)):
             (list(r.coupon_uids), list(r.coupon_items), list(r.events))
             for r in A.abuse_windows(df).collect()}
    assert abuse == {k: v[:3] for k, v in full.items() if len(v[0]) >= 3 and not v[3]}
    suppressed = {(r.mid, int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
                  for r in A.click_suppressed_windows(df).collect()}
    assert suppressed == {k for k, v in full.items() if len(v[0]) >= 3 and v[3]}
    alerts = {(a.mid, a.ts): (list(a.uids), list(a.item_ids), list(a.events))
              for a in A.coupon_alerts(df).collect()}
    expected = {}
    for (mid, end), v in sorted(full.items()):
        if len(v[0]) >= 3 and not v[3]:
            expected[(mid, end // 60_000)] = (end, v[:3])
    assert alerts == {(mid, end): v for (mid, _), (end, v) in expected.items()}


SHUFFLED_ONCE = [A.device_windows, A.click_suppressed_windows, A.abuse_windows, A.coupon_alerts]


@pytest.mark.parametrize("query", SHUFFLED_ONCE, ids=lambda q: q.__name__)
def test_windows_are_not_shuffled_or_joined(spark, query):
    """Every action lies in 60 windows, so a shuffle or a broadcast of windows outgrows the cluster."""
    plan = query(_actions(spark, _coupons(("u1", 1), ("u2", 11), ("u3", 21))))._jdf.queryExecution().executedPlan().toString()
    assert "stretch#" in plan and not re.search(r"hashpartitioning\(mid#\d+, k#|Join", plan)


@pytest.mark.parametrize("query", [A.click_suppressed_windows, A.abuse_windows], ids=lambda q: q.__name__)
def test_rule_shuffles_actions_once(spark, query):
    plan = query(_actions(spark, _coupons(("u1", 1), ("u2", 11), ("u3", 21))))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_filters_do_not_decode_actions_again(spark):
    topic = spark.createDataFrame([('{"mid":"d","uid":"u","eventId":"coupon","ts":1}',)], "value string")
    plan = A.accepted_actions(topic)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if re.match(r"[ :+-]*Filter", line)]
    assert filters and not any("variant_get" in line for line in filters)


def test_recurrence_joins_no_panes(spark):
    alerts = A.coupon_alerts(_actions(spark, _coupons(("u1", 1), ("u2", 11), ("u3", 21))))
    ranked = A.alert_device_recurrence(alerts)
    assert not re.search(r"Join \[mid#\d+, pane#", ranked._jdf.queryExecution().executedPlan().toString())
    assert [tuple(r) for r in ranked.collect()] == [("dev1", 1, 6, 1)]


def test_alerts_are_written_at_the_trigger_after_the_third_arrival(spark):
    events = _coupons(("u1", 1), ("u2", 11), ("u3", 21), ("u1", 31), ("u3", 400))
    arrivals = {1: 2_000, 11: 70_001, 21: 30_000, 31: 500, 400: 0}
    late = F.create_map(*[F.lit(BASE_MS + x) for sec, ms in arrivals.items() for x in (sec * 1000, ms)])
    acts = _actions(spark, events).withColumn("arrived_ms", late[F.col("ts")])
    found = A.alert_emission_latency(A.coupon_alerts(acts), acts)
    assert not re.search(r"Join \[mid#\d+, pane#", found._jdf.queryExecution().executedPlan().toString())
    rows = found.orderBy("ts").collect()
    assert [_clock(r.ts) for r in rows] == [*CASES[0][3][:-1], "10:05:10"]
    assert {r.trigger_wait_ms for r in rows} == {4_999}
    assert [r.after_window_ms for r in rows] == [BASE_MS + 75_000 - r.ts for r in rows]


def test_devices_are_ranked_by_days_and_runs_of_minutes(spark):
    midnight = BASE_MS + 14 * 3_600_000
    minutes = {"night": [-2, -1, 0, 1, 5], "long": [10, 11, 12, 13, 14], "twin": [20, 21, 22, 23, 24], "once": [7], "apart": [-100, 100]}
    alerts = spark.createDataFrame([(mid, midnight + 60_000 * m + 5_000) for mid, own in minutes.items() for m in own], "mid string, ts long")
    rows = {r.mid: (r.days, r.longest_run, r["rank"]) for r in A.alert_device_recurrence(alerts).collect()}
    assert rows == {"night": (2, 4, 1), "apart": (2, 1, 2), "long": (1, 5, 3), "twin": (1, 5, 3), "once": (1, 1, 5)}


def test_alert_job_copies_no_stored_action(spark):
    store = _actions(spark, _coupons(("u1", 1), ("u2", 11), ("u3", 21)))
    keys = AJ.touched_minutes(store)
    relevant = AJ.relevant_actions(store, keys.where("mid = 'dev1'"))
    assert relevant.count() == 3
    other = spark.createDataFrame([("dev1", BASE_MS // 60_000)], "mid string, minute long")
    plan = AJ.relevant_actions(store, other)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"explode\(sequence\(.*\bts#", plan)
