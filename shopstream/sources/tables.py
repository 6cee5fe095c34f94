"""Readers for the landed tables: one Parquet dataset per table under a folder.

Reads are lazy; Catalyst prunes columns and pushes filters into the scan, so
callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

LOG_POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BINLOG_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("log_pos", T.LongType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("executed_at", T.TimestampType()),
    T.StructField("rows", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
])

# Topic tables carry the stream name they were read from.
LAUNCH_TOPIC = "launch_topic"
ACTION_TOPIC = "action_topic"
WEB_ACTION_TOPIC = "web_action_topic"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table by name.

    Days and hours of every answer are UTC, and Spark renders timestamps in the
    session time zone, so reading pins the session to UTC first.
    """
    from shopstream.session import apply_job_settings

    apply_job_settings(spark)
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's cores when its scan has fewer splits than cores.

    Decoding JSON is the heaviest per-row work of the topic jobs.  A large
    landed topic has many splits and is decoded where it lies; a thin input
    (one small file is one split) would otherwise be decoded by a single
    task, so it is first spread with a round-robin exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
