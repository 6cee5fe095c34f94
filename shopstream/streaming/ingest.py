"""Log collector job: stamp posted log bodies, archive them by day, publish them to the
start or event topic, and quarantine bodies that are not JSON objects.

One stream of posts is read once per micro-batch and written three ways.  Each
output of batch ``n`` lands under ``batch_id=n`` with a dynamic partition
overwrite, so a batch that is re-run after a failure replaces its own earlier
attempt: no post is lost or repeated across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.collector import stamp_and_route
from shopstream.session import apply_job_settings
from shopstream.sources import sinks
from shopstream.sources.tables import spread


def log_ingest_job(spark: SparkSession, post_stream: DataFrame, archive: str, topics: str,
                   quarantine: str, checkpoint: str, trigger: dict | None = None,
                   kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Start the collector job on a stream of posts (post_id, received_at, body).

    * ``archive``: stamped lines as text files, one folder per receive day;
    * ``topics``: (post_id, topic, stamped, log_date) rows under ``topic=start`` and
      ``topic=event``; with ``kafka_options`` the stamped lines are also sent to
      the Kafka topics named by ``topic``;
    * ``quarantine``: posts whose body is not a JSON object.
    """
    apply_job_settings(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        routed = stamp_and_route(spread(batch)).persist()
        try:
            accepted = routed.where(F.col("accepted"))
            lines = accepted.select(F.col("stamped").alias("value"), "log_date",
                                    F.lit(batch_id).cast("bigint").alias("batch_id"))
            (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("log_date", "batch_id").text(archive))
            sinks.append_batch(accepted.select("post_id", "topic", "stamped", "log_date"),
                               topics, batch_id, ["topic"])
            if kafka_options:
                (accepted.select("topic", F.col("stamped").alias("value"))
                 .write.format("kafka").options(**kafka_options).save())
            sinks.append_batch(routed.where(~F.col("accepted"))
                               .select("post_id", "received_at", "body"), quarantine, batch_id)
        finally:
            routed.unpersist()

    return (post_stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{checkpoint}/source")
            .trigger(**(trigger or {"processingTime": "1 second"}))
            .start())


def read_published(spark: SparkSession, topics: str) -> DataFrame:
    """Stamped posts as published: one row per post."""
    return spark.read.parquet(topics).select("post_id", "topic", "stamped", "log_date")
