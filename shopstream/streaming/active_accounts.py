"""Active accounts of any span of days from one small summary per day.

A summary is a sketch of the day's distinct accounts.  Sketches merge: a micro-batch appends
those of its own launches, and readers unite all of a day, so late launches are counted on
their day and repeated ones change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import launches as L
from shopstream.session import apply_job_settings
from shopstream.sources import sinks

#: 2^16 registers: counts are within about 0.4% two times out of three, and 2% practically always.
PRECISION = 16
SUMMARY_SCHEMA = T.StructType().add("accounts", "binary").add("log_date", "string")
SPANS = {"day_accounts": 1, "week_accounts": 7, "month_accounts": 30}


def summarize_days(launches: DataFrame) -> DataFrame:
    """A sketch of the distinct accounts of each day."""
    return launches.groupBy("log_date").agg(F.hll_sketch_agg("uid", PRECISION).alias("accounts"))


def active_accounts_job(spark: SparkSession, launch_stream: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily summaries current from a stream of launch deliveries."""
    apply_job_settings(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.append_rows(summarize_days(L.accepted_launches(batch)).select(*SUMMARY_SCHEMA.fieldNames()), table, "log_date")

    return (launch_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """One summary per day."""
    rows = sinks.read_if_exists(spark, table, SUMMARY_SCHEMA)
    return rows.groupBy("log_date").agg(F.hll_union_agg("accounts").alias("accounts"))


def active_accounts(summaries: DataFrame, spans: dict[str, int] = SPANS) -> DataFrame:
    """Per day with launches, the distinct accounts of the spans of days that end with it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans.values()) - 1))).alias("ahead")
    reached = summaries.select("log_date", "accounts", ahead).select(
        F.date_format(F.date_add(F.to_date("log_date"), F.col("ahead")), "yyyy-MM-dd").alias("log_date"), "accounts", "ahead")
    per_day = reached.groupBy("log_date").agg(F.bool_or(F.col("ahead") == 0).alias("active"), *[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < days, F.col("accounts")))).alias(name) for name, days in spans.items()])
    return per_day.where("active").drop("active")
