"""Streaming readers and writers for the topics and the change log.

In production the topics are Kafka topics (``format="kafka"``) and values
arrive as bytes; landed topic tables are Parquet folders with the same
``value`` column, read with an explicit schema so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopstream.sources.tables import BINLOG_SCHEMA, LOG_POST_SCHEMA, TOPIC_SCHEMA


def streamable_path(spark: SparkSession, source: str) -> str:
    """``source`` in a form the file stream source accepts.

    A folder is watched as it is.  A single landed file is turned into a
    one-name glob (``dir/{name}``): the file source treats a plain path as the
    base folder of partition discovery, which must be a directory.
    """
    if any(ch in source for ch in "{}[]*?"):
        return source
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(source)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, _, name = source.rstrip("/").rpartition("/")
        return f"{head}/{{{name}}}"
    return source


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """A stream of topic records with at least a ``value STRING`` column.

    ``fmt="kafka"`` subscribes to the topic named by ``source`` (broker settings
    in ``options``); any file format reads ``source`` as a folder or file of
    landed records.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(F.col("offset").alias("record_id"), F.col("partition").alias("partition_no"),
                          F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("value"))
    return (spark.readStream.format(fmt).schema(TOPIC_SCHEMA).options(**opts)
            .load(streamable_path(spark, source)))


def read_log_posts(spark: SparkSession, source: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """A stream of posted log bodies (post_id, received_at, body)."""
    return (spark.readStream.format(fmt).schema(LOG_POST_SCHEMA).options(**(options or {}))
            .load(streamable_path(spark, source)))


def read_changelog(spark: SparkSession, source: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """A stream of change-log entries with their row images."""
    return (spark.readStream.format(fmt).schema(BINLOG_SCHEMA).options(**(options or {}))
            .load(streamable_path(spark, source)))


def write_topic(df: DataFrame, fmt: str = "parquet", path: str | None = None,
                options: dict[str, str] | None = None) -> DataStreamWriter:
    """A stream writer publishing ``value`` to the topic named per row in ``topic``.

    With ``fmt="kafka"`` the ``topic`` column selects the Kafka topic; with a
    file format rows land, with their other columns, under ``topic=<name>`` folders of ``path``.
    """
    if fmt == "kafka":
        return df.select("topic", "value").writeStream.format(fmt).options(**(options or {}))
    return df.writeStream.format(fmt).options(**(options or {})).partitionBy("topic").option("path", path)
