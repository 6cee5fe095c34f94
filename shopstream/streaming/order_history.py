"""The order history: every change of every order, kept so that reports can look back.

Each micro-batch appends its change images to the bucket of their order.  Readers take
repeated images once and number the versions, so applying entries again, in any order or
split over batches, changes nothing, and a change that comes late finds its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import orders as O
from shopstream.session import apply_job_settings
from shopstream.sources import sinks

BUCKETS = 16
CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("executed_at", T.TimestampType()), T.StructField("log_file", T.StringType()),
    T.StructField("log_pos", T.LongType()), T.StructField("row_index", T.IntegerType()), T.StructField("event_type", T.StringType()),
    *(T.StructField(c, T.StringType()) for c in O.HISTORY_COLUMNS), T.StructField("bucket", T.IntegerType()),
])


def order_history_job(spark: SparkSession, changelog_stream: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the history table current from a stream of change-log entries."""
    apply_job_settings(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        changes = O.order_changes(batch).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int"))
        sinks.append_rows(changes.select(*CHANGE_SCHEMA.fieldNames()), table, "bucket", sort_by=["id"])

    return (changelog_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "3 seconds"})).start())


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """All versions of all orders with their time spans; see ``orders_as_of`` for one moment."""
    return O.order_versions(sinks.read_if_exists(spark, table, CHANGE_SCHEMA).drop("bucket").distinct())
