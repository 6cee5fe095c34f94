"""Scalar functions: time parts, masking, search tokens, JSON decoding, stamping, routing."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shopstream.functions.masking import mask_name, mask_phone
from shopstream.functions.time import day_of_ms, hour_of_ms, minute_of_ms, previous_day
from shopstream.operators.collector import stamp_and_route
from shopstream.operators.launches import decode_launch_values


def test_time_parts(spark):
    row = spark.range(1).select(day_of_ms(F.lit(1570620002595)).alias("d"),
                                hour_of_ms(F.lit(1570620002595)).alias("h"),
                                minute_of_ms(F.lit(1570620002595)).alias("m")).first()
    assert (row.d, row.h, row.m) == ("2019-10-09", "11", "2019-10-09 11:20")


def test_day_boundaries_and_previous_day(spark):
    rows = spark.createDataFrame([(1704067199999,), (1704067200000,)], "ts long").select(
        day_of_ms("ts").alias("d"), hour_of_ms("ts").alias("h")).collect()
    assert [(r.d, r.h) for r in rows] == [("2023-12-31", "23"), ("2024-01-01", "00")]
    days = spark.createDataFrame([("2024-03-01",), ("2025-03-01",), ("2025-01-01",)], "d string")
    assert [r[0] for r in days.select(previous_day("d")).collect()] == \
        ["2024-02-29", "2025-02-28", "2024-12-31"]


def test_mask_name(spark):
    df = spark.createDataFrame([("张三丰",), ("",), (None,), ("Li",)], "n string")
    assert [r[0] for r in df.select(mask_name("n")).collect()] == ["张***", "***", None, "L***"]


def test_mask_phone(spark):
    cases = {
        "13812345678": "138****5678",
        "1381234567": "1381234567",
        "138-1234-5678": "138-1234-5678",
        "138123456789": "138****56789",
        "8613812345678": "861****345678",
        "13812345678,13900001111": "138****5678,139****1111",
        "+8613812345678": "+861****345678",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "p string")
    got = [r[0] for r in df.select(mask_phone("p")).collect()]
    assert got == list(cases.values()) + [None]


def test_decode_reasons(spark):
    values = [
        '{"mid":"m","uid":"u","ts":5}',
        '{"mid":"m","uid":"u","ts":"5"}',
        '{"mid":"m","uid":"","ts":5}',
        '{"mid":"m","ts":5}',
        '{"mid":5,"uid":"u","ts":5}',
        '{"mid":"m","uid":"u","ts":5}}',
        '{"mid":"m","uid":"u","ts":5} trailing',
        '[{"mid":"m","uid":"u","ts":5}]',
        "not json", "", '{"mid":"m","uid":"u","ts":5.0}',
        '  {"mid":"m","uid":"u","ts":5}\n',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "record_id long, value string")
    got = [r.reason for r in decode_launch_values(df).orderBy("record_id").collect()]
    assert got == [None, "bad_ts", "missing_field", "missing_field", "missing_field", "not_json",
                   "not_json", "not_json", "not_json", "not_json", "bad_ts", None]


def test_stamp_and_route(spark):
    # Made-up collector posts for the test.
    bodies = [
        '{"logType":"event","ts":123,"ext":{"n":[1,2],"k":"v"},"itemId":7}',
        '{"logType":"startup","mid":"m"}',
        '{"logType":"Event"}',
        '{"mid":"m"}',
        'broken {',
        'null',
        '[1,2]',
    ]
    df = spark.createDataFrame([(i, 1_700_000_000_123_456, b) for i, b in enumerate(bodies)],
                               "post_id long, us long, body string") \
        .select("post_id", F.timestamp_micros("us").alias("received_at"), "body")
    rows = stamp_and_route(df).orderBy("post_id").collect()
    assert [r.topic for r in rows] == ["event", "start", "start", "start", "rejected", "rejected",
                                       "rejected"]
    first = json.loads(rows[0].stamped)
    assert first["ts"] == 1_700_000_000_123 and first["ext"] == {"n": [1, 2], "k": "v"}
    assert first["itemId"] == 7 and first["logType"] == "event"
    assert json.loads(rows[3].stamped) == {"mid": "m", "ts": 1_700_000_000_123}
    assert rows[0].log_date == "2023-11-14"
