"""Publishes rows inserted into the shop database on the topics of their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import changelog as C
from shopstream.session import apply_job_settings, state_on_disk
from shopstream.sources.topics import write_topic

MESSAGE_SCHEMA = (T.StructType().add("log_file", "string").add("log_pos", "long").add("row_index", "integer")
                  .add("topic", "string").add("value", "string"))


def change_log_publish_job(spark: SparkSession, changelog_stream: DataFrame, topics: str, checkpoint: str,
                           schemas: list[str], tables: list[str] | None = None, remember: str | None = None,
                           fmt: str = "parquet", options: dict[str, str] | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Publish each row inserted into the chosen schemas and tables once.

    The log's reader may deliver an entry again at any time, so the entries seen are kept as
    state, also over a restart from ``checkpoint``.  ``remember``, such as "7 days", bounds the
    state: an entry is forgotten that long after the time of its commit.  With files the
    output holds each message exactly once; Kafka may get the last batch again after a failure.
    """
    apply_job_settings(spark)
    entries = C.inserted_rows(C.subscribed(changelog_stream, schemas, tables))
    if remember is None:
        once = entries.dropDuplicates(C.ENTRY_KEY)
    else:
        once = entries.withWatermark("executed_at", remember).dropDuplicatesWithinWatermark(C.ENTRY_KEY)
    with state_on_disk(spark):
        return (write_topic(C.row_messages(once), fmt, topics, options)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "3 seconds"}))
                .start())


def read_messages(spark: SparkSession, topics: str) -> DataFrame:
    """The messages that the job has published as files."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topics).select(*MESSAGE_SCHEMA.fieldNames())
