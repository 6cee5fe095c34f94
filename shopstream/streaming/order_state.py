"""The order-state table: inserts, updates and deletes of the change feed merged into the
current state of each order, keyed by id.

The table is partitioned by a hash bucket of the id, so the key determines the
partition.  Each micro-batch appends one row per change image: the change (log
position and image) and its position as the set of applied changes.  Readers
(``read_states``) merge the rows of an id by taking the latest change and the
union of applied positions, so applying the same entries again, in any order or
batch split, changes nothing.  Buckets that have gathered many files are
compacted to one row per id.  Deleted orders stay as rows whose last change is
a DELETE, so an older change that arrives later cannot bring them back;
``current_orders`` shows only live orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import orders as O
from shopstream.session import apply_job_settings
from shopstream.sources import sinks
from shopstream.sources.tables import spread

BUCKETS = 16
# A bucket is compacted once a micro-batch finds more files than this.
MAX_FILES_PER_BUCKET = 64

POSITION = T.StructType([
    T.StructField("executed_at", T.TimestampType()), T.StructField("log_file", T.StringType()),
    T.StructField("log_pos", T.LongType()), T.StructField("row_index", T.IntegerType()),
])
STATE_FIELDS = [c for c in O.STATE_COLUMNS if c != "id"]
LAST = T.StructType(POSITION.fields + [T.StructField("event_type", T.StringType())]
                    + [T.StructField(c, T.StringType()) for c in STATE_FIELDS])
STATE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("last", LAST),
    T.StructField("applied", T.ArrayType(POSITION)), T.StructField("bucket", T.IntegerType()),
])


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def change_rows(changes: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Each change image as a one-change state row."""
    position = F.struct(*[F.col(f.name) for f in POSITION.fields])
    last = F.struct(*[F.col(f.name) for f in POSITION.fields], F.col("event_type"),
                    *[F.col(c) for c in STATE_FIELDS])
    return changes.select("id", last.alias("last"), F.array(position).alias("applied"),
                          _bucket(buckets).alias("bucket"))


def merge_states(rows: DataFrame) -> DataFrame:
    """One state row per id: the latest change and the union of applied positions."""
    return (rows.groupBy("id", "bucket")
            .agg(F.max("last").alias("last"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("applied")))).alias("applied"))
            .select(*STATE_SCHEMA.fieldNames()))


def read_states(spark: SparkSession, table: str) -> DataFrame:
    """One merged state row per id."""
    return merge_states(sinks.read_if_exists(spark, table, STATE_SCHEMA))


def merge_order_changes(spark: SparkSession, changes: DataFrame, table: str, stage: str,
                        buckets: int = BUCKETS, max_files: int = MAX_FILES_PER_BUCKET) -> None:
    """Append order change images to the state table and compact crowded buckets."""
    fresh = change_rows(changes, buckets)
    sinks.append_rows(fresh, table, "bucket", sort_by=["id"])
    touched = [r[0] for r in fresh.select("bucket").distinct().collect()]
    crowded = sinks.fragmented_partitions(spark, table, "bucket", touched, max_files)
    sinks.compact_partitions(spark, table, STATE_SCHEMA, "bucket", crowded, merge_states, stage)


def current_orders(state: DataFrame) -> DataFrame:
    """Live orders of a state table, in the columns of the current-state answer."""
    return (state.where(F.col("last.event_type") != O.DELETE)
            .select("id", *[F.col(f"last.{c}").alias(c) for c in STATE_FIELDS],
                    F.col("last.executed_at").alias("updated_at"),
                    F.size("applied").cast("bigint").alias("changes")))


def order_state_job(spark: SparkSession, changelog_stream: DataFrame, table: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the order-state table current from a stream of change-log entries."""
    apply_job_settings(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        changes = O.order_changes(spread(batch)).persist()
        try:
            merge_order_changes(spark, changes, table, f"{checkpoint}/staging/batch={batch_id}")
        finally:
            changes.unpersist()

    return (changelog_stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{checkpoint}/source")
            .trigger(**(trigger or {"processingTime": "3 seconds"}))
            .start())
