"""Data-quality and collector queries: undecodable topic values, arrival lag, repeated
deliveries, and the collector's routing counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import collector as C
from shopstream.operators import delivery as D
from shopstream.sources.tables import ACTION_TOPIC, LAUNCH_TOPIC, read_table, spread

LOG_POSTS = "log_posts"


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decoded_deliveries(spread(read_table(spark, data_dir, LAUNCH_TOPIC)),
                                spread(read_table(spark, data_dir, ACTION_TOPIC)))


def topic_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.topic_parse_rejects(_decoded(spark, data_dir))


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.arrival_lag_by_day(_decoded(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duplicate_deliveries(read_table(spark, data_dir, LAUNCH_TOPIC),
                                  read_table(spark, data_dir, ACTION_TOPIC))


def collector_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.collector_route_counts(C.stamp_and_route(spread(read_table(spark, data_dir, LOG_POSTS))))
