"""Streaming daily-active-user job: one launch row per account and UTC day.

Each micro-batch is decoded once; undecodable values go to the quarantine
folder.  The batch's first launches per (log_date, uid) are appended to the
DAU table, partitioned by day.  The table is read through ``read_dau``, which
keeps per (log_date, uid) the launch with the smallest ts (ties on the other
columns): the same associative ``min`` that defines the first launch.  So the
result does not depend on batch sizes or arrival order, a launch that arrives
days late still replaces a later row, and a re-run batch changes nothing.  A
micro-batch writes only its own rows; a day partition that has gathered many
files is compacted to one row per account.  The table is the job's state:
there is no unbounded state store and no watermark that would drop late
launches.

A change feed records, per batch, the DAU rows that were new or replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import launches as L
from shopstream.session import apply_job_settings
from shopstream.sources import sinks
from shopstream.sources.tables import spread

DAU_SCHEMA = T.StructType([
    T.StructField("mid", T.StringType()), T.StructField("uid", T.StringType()),
    T.StructField("app_id", T.StringType()), T.StructField("area", T.StringType()),
    T.StructField("os", T.StringType()), T.StructField("channel", T.StringType()),
    T.StructField("log_type", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("log_hour", T.StringType()),
    T.StructField("log_date", T.StringType()),
])

KEY = ["log_date", "uid"]

# A day partition is compacted once a micro-batch finds more files than this.
MAX_FILES_PER_DAY = 64


def read_dau(spark: SparkSession, table: str) -> DataFrame:
    """The DAU rows of the table: one row per (log_date, uid).  A filter on
    log_date prunes partitions, since the merge is per day."""
    rows = sinks.read_if_exists(spark, table, DAU_SCHEMA).where(F.col("uid").isNotNull())
    return L.first_launch(rows).select(*[f.name for f in DAU_SCHEMA.fields])


def merge_dau(spark: SparkSession, first_launches: DataFrame, table: str, stage: str,
              changes: str | None = None, batch_id: int = 0,
              max_files: int = MAX_FILES_PER_DAY) -> None:
    """Add first-launch rows to the DAU table: record the change feed, append the
    rows to their days, and compact days that have gathered many files."""
    cols = [f.name for f in DAU_SCHEMA.fields]
    rows = first_launches.select(*cols)
    days = [r[0] for r in rows.select("log_date").distinct().collect()]
    if changes is not None:
        current = read_dau(spark, table).where(F.col("log_date").isin(days))
        before = current.join(rows.select(*KEY), KEY, "left_semi")
        after = L.first_launch(before.unionByName(rows)).select(*cols)
        old_keys = before.select(*KEY).withColumn("_had", F.lit(True))
        old_rows = before.select(F.struct(*cols).alias("_old"))
        changed = (after.withColumn("_new", F.struct(*cols))
                   .join(old_rows, F.col("_new").eqNullSafe(F.col("_old")), "left_anti").drop("_new")
                   .join(old_keys, KEY, "left")
                   .withColumn("change", F.when(F.col("_had"), F.lit("replaced")).otherwise(F.lit("new")))
                   .drop("_had"))
        sinks.append_batch(changed, changes, batch_id)
    sinks.append_rows(rows, table, "log_date", sort_by=["uid"])
    crowded = sinks.fragmented_partitions(spark, table, "log_date", days, max_files)
    sinks.compact_partitions(spark, table, DAU_SCHEMA, "log_date", crowded,
                             lambda r: L.first_launch(r).select(*cols), f"{stage}/batch={batch_id}")


def dau_job(spark: SparkSession, launch_stream: DataFrame, table: str, checkpoint: str,
            quarantine: str, changes: str | None = None,
            trigger: dict | None = None, max_files: int = MAX_FILES_PER_DAY) -> StreamingQuery:
    """Start the DAU job on a stream of start-topic records.

    ``trigger`` defaults to a micro-batch every three seconds; pass
    ``{"availableNow": True}`` to process what is available and stop.
    """
    apply_job_settings(spark)
    stage = f"{checkpoint}/staging"

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = L.decode_launch_values(spread(batch)).persist()
        try:
            rejects = decoded.where(F.col("reason").isNotNull()).select(
                "record_id", "reason", "value")
            sinks.append_batch(rejects, quarantine, batch_id, skip_empty=True)
            accepted = decoded.where(F.col("reason").isNull()).select(*L.LAUNCH_COLUMNS)
            merge_dau(spark, L.first_launch(accepted), table, stage, changes, batch_id, max_files)
        finally:
            decoded.unpersist()

    return (launch_stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{checkpoint}/source")
            .trigger(**(trigger or {"processingTime": "3 seconds"}))
            .start())


def backfill_dau(spark: SparkSession, launches: DataFrame, table: str, first_day: str,
                 last_day: str) -> None:
    """Rebuild the DAU rows of ``first_day``..``last_day`` from all launches, replacing
    only those days' partitions; other days keep their rows.

    Spark overwrites only partitions that get rows, so each day also gets one without an
    account, which ``read_dau`` leaves out.  A day without launches thus loses its old rows.
    """
    apply_job_settings(spark)
    rows = (L.first_launch(launches)
            .where(F.col("log_date").between(first_day, last_day))
            .select(*[f.name for f in DAU_SCHEMA.fields]))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"))
    rows = rows.unionByName(days.select(F.col("day").cast("string").alias("log_date")), allowMissingColumns=True)
    sinks.write_partitions(rows, table, "log_date", sort_by=["uid"])
