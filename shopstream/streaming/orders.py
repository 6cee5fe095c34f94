"""Streaming order job: change log to a masked order table keyed by id, partitioned by
creation day, with rejected images in a separate output.

Two streaming queries read the change log:

* the rejects query is stateless and writes unusable INSERT images with their
  reason through Spark's exactly-once file sink (a redelivered entry adds a
  copy; ``read_rejects`` returns distinct rows);
* the orders query keeps, per order id in the state store, the latest usable
  INSERT image with its log position and the set of creation days any of its
  images had.  In update mode each micro-batch emits only the ids it changed.
  The sink appends the new image to its creation day and a tombstone with the
  same log position to every other day the id was written under.  Readers
  (``read_orders``) keep per (day, id) the row with the latest log position
  and drop tombstones, so an id never appears twice, a redelivered entry
  changes nothing, and reading one day touches one partition.  Days that have
  gathered many files are compacted.

Optionally the sink also keeps an hourly totals table current: after each
batch it recomputes the hours of the touched days from the order table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import orders as O
from shopstream.session import apply_job_settings, state_on_disk
from shopstream.sources import sinks

POSITION_FIELDS = [
    T.StructField("executed_at", T.TimestampType()), T.StructField("log_file", T.StringType()),
    T.StructField("log_pos", T.LongType()), T.StructField("row_index", T.IntegerType()),
]

ORDER_SCHEMA = T.StructType(
    [T.StructField(c, T.DecimalType(16, 2) if c == "total_amount" else T.StringType())
     for c in O.ORDER_COLUMNS if c != "create_date"]
    + POSITION_FIELDS + [T.StructField("removed", T.BooleanType()),
                         T.StructField("create_date", T.StringType())])

# A day partition is compacted once a micro-batch finds more files than this.
MAX_FILES_PER_DAY = 64

HOURLY_SCHEMA = T.StructType([
    T.StructField("create_hour", T.StringType()), T.StructField("orders", T.LongType()),
    T.StructField("amount", T.DecimalType(26, 2)), T.StructField("create_date", T.StringType()),
])


def latest_images(inserts: DataFrame) -> DataFrame:
    """Per id: the latest usable INSERT image and every creation day seen for it.

    Works on a stream (as a stateful aggregate) and on a table alike.
    """
    usable = inserts.where(O.reject_reason().isNull())
    latest = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(O.CHANGE_ORDER)],
                            *[F.col(c) for c in O.ORDER_FIELDS if c != "id"]))
    days = F.collect_set(F.substring("create_time", 1, 10))
    return (usable.groupBy("id").agg(latest.alias("_last"), days.alias("days"))
            .select("id", *[F.col(f"_last.{c}").alias(c) for c in O.ORDER_FIELDS if c != "id"],
                    *[F.col(f"_last._o{i}").alias(c) for i, c in enumerate(O.CHANGE_ORDER)],
                    "days"))


def _latest_rows(rows: DataFrame) -> DataFrame:
    """Per (create_date, id): the row with the latest log position, tombstones kept."""
    position = [f.name for f in POSITION_FIELDS]
    rest = [c for c in ORDER_SCHEMA.fieldNames() if c not in ("create_date", "id", *position)]
    latest = F.max(F.struct(*[F.col(c) for c in position], *[F.col(c) for c in rest]))
    merged = rows.groupBy("create_date", "id").agg(latest.alias("_l"))
    return merged.select(*[F.col(c) if c in ("create_date", "id") else F.col(f"_l.{c}").alias(c)
                           for c in ORDER_SCHEMA.fieldNames()])


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    """The order table: one row per id, in the order job's columns.  A filter on
    create_date prunes partitions, since the merge is per day."""
    rows = sinks.read_if_exists(spark, table, ORDER_SCHEMA)
    return _latest_rows(rows).where(~F.col("removed")).select(*O.ORDER_COLUMNS)


def upsert_orders(spark: SparkSession, changed: DataFrame, table: str, stage: str,
                  batch_id: int, hourly: str | None = None,
                  max_files: int = MAX_FILES_PER_DAY) -> None:
    """Append the changed ids' latest images, tombstones for the days they left,
    then compact crowded days and refresh the hourly totals of touched days."""
    cols = ORDER_SCHEMA.fieldNames()
    position = [f.name for f in POSITION_FIELDS]
    images = (O.mask_orders(changed).join(changed.select("id", *position, "days"), "id")
              .withColumn("removed", F.lit(False)))
    left = (changed.select("id", *position, F.explode("days").alias("left_day"),
                           F.substring("create_time", 1, 10).alias("now_day"))
            .where(F.col("left_day") != F.col("now_day")))
    blanks = [F.lit(None).cast(f.dataType).alias(f.name) for f in ORDER_SCHEMA.fields
              if f.name not in ("id", "create_date", "removed", *position)]
    tombstones = left.select("id", *position, *blanks, F.lit(True).alias("removed"),
                             F.col("left_day").alias("create_date"))
    sinks.append_rows(images.select(*cols).unionByName(tombstones.select(*cols)), table,
                      "create_date", sort_by=["id"])
    days = [r[0] for r in changed.select(F.explode("days")).distinct().collect()]
    crowded = sinks.fragmented_partitions(spark, table, "create_date", days, max_files)
    sinks.compact_partitions(spark, table, ORDER_SCHEMA, "create_date", crowded,
                             lambda r: _latest_rows(r).where(~F.col("removed")),
                             f"{stage}/batch={batch_id}")
    if hourly is not None and days:
        fresh = read_orders(spark, table).where(F.col("create_date").isin(days))
        # A row without orders replaces the totals of a day that has lost its last order.
        emptied = spark.createDataFrame([(None, 0, None, day) for day in days], HOURLY_SCHEMA)
        totals = O.order_amount_by_hour(fresh).select(*HOURLY_SCHEMA.fieldNames()).unionByName(emptied)
        sinks.staged_replace(spark, lambda: totals, hourly, "create_date",
                             f"{stage}/hourly-batch={batch_id}", HOURLY_SCHEMA)


def read_hourly(spark: SparkSession, hourly: str) -> DataFrame:
    """The hourly totals: one row per hour with orders."""
    return sinks.read_if_exists(spark, hourly, HOURLY_SCHEMA).where("orders > 0")


def order_job(spark: SparkSession, changelog_stream: DataFrame, table: str, checkpoint: str,
              rejects: str, hourly: str | None = None, trigger: dict | None = None,
              max_files: int = MAX_FILES_PER_DAY) -> list[StreamingQuery]:
    """Start the order job's two queries on a stream of change-log entries.

    ``trigger`` defaults to a micro-batch every three seconds.
    """
    apply_job_settings(spark)
    trig = trigger or {"processingTime": "3 seconds"}
    # Redelivered entries are not removed from the stream: the per-id latest image
    # ignores copies, and readers of the rejects output take distinct rows.
    inserts = O.order_inserts(changelog_stream, dedupe=False)

    reject_rows = O.order_rejects(inserts)
    rejects_query = (reject_rows.writeStream.format("parquet")
                     .option("path", rejects)
                     .option("checkpointLocation", f"{checkpoint}/rejects")
                     .trigger(**trig).start())

    stage = f"{checkpoint}/staging"

    def process(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            upsert_orders(spark, changed, table, stage, batch_id, hourly, max_files)
        finally:
            changed.unpersist()

    with state_on_disk(spark):  # it holds every order ever inserted
        orders_query = (latest_images(inserts).writeStream.outputMode("update")
                        .foreachBatch(process)
                        .option("checkpointLocation", f"{checkpoint}/orders")
                        .trigger(**trig).start())
    return [rejects_query, orders_query]


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """The rejected images written by the order job, one row per image."""
    return spark.read.parquet(rejects).distinct()
