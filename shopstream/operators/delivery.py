"""Delivery quality of the topics: undecodable values, late arrival, repeated delivery.

These work on every delivery, repeats included, and carry the topic name
(``start`` for launches, ``event`` for actions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import day_of_timestamp, epoch_ms
from shopstream.operators.actions import decode_action_values
from shopstream.operators.launches import decode_launch_values

START, EVENT = "start", "event"
LATE_1M_MS = 60_000
LATE_1H_MS = 3_600_000


def decoded_deliveries(launch_topic: DataFrame, action_topic: DataFrame) -> DataFrame:
    """Every delivery of both topics with topic, record_id, arrived_at, value, ts,
    log_date and the reject ``reason`` (null when accepted)."""
    cols = ["topic", "record_id", "arrived_at", "value", "ts", "log_date", "reason"]
    lau = decode_launch_values(launch_topic).withColumn("topic", F.lit(START)).select(*cols)
    act = decode_action_values(action_topic).withColumn("topic", F.lit(EVENT)).select(*cols)
    return lau.unionByName(act)


def topic_parse_rejects(decoded: DataFrame) -> DataFrame:
    """Deliveries that cannot be decoded, with the first reason each fails."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("topic", "record_id", "reason", "value"))


def arrival_lag_by_day(decoded: DataFrame) -> DataFrame:
    """Per topic and event day: accepted deliveries, how many arrived over a minute
    and over an hour after their ts, and the largest lag in ms."""
    lag = epoch_ms("arrived_at") - F.col("ts")
    return (decoded.where(F.col("reason").isNull())
            .withColumn("lag", lag)
            .groupBy("topic", "log_date")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(F.col("lag") > LATE_1M_MS).alias("late_1m"),
                 F.count_if(F.col("lag") > LATE_1H_MS).alias("late_1h"),
                 F.max("lag").alias("max_lag_ms")))


def duplicate_deliveries(launch_topic: DataFrame, action_topic: DataFrame) -> DataFrame:
    """Per topic and UTC arrival day: deliveries, distinct value texts and repeats."""
    both = (launch_topic.select(F.lit(START).alias("topic"), "arrived_at", "value")
            .unionByName(action_topic.select(F.lit(EVENT).alias("topic"), "arrived_at", "value")))
    return (both.groupBy("topic", day_of_timestamp("arrived_at").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("value").alias("distinct_values"))
            .withColumn("repeated", F.col("deliveries") - F.col("distinct_values")))
