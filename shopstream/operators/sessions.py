"""Visits: runs of activity of an account on a device without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 30 * 60 * 1000


def activity(launches: DataFrame, actions: DataFrame) -> DataFrame:
    """Launches and actions as one table: who, when, and the page if there is one."""
    return (launches.select("mid", "uid", "ts", F.lit(1).alias("launches"), F.lit(0).alias("actions"), F.lit(None).cast("string").alias("page_id"))
            .unionByName(actions.select("mid", "uid", "ts", F.lit(0).alias("launches"), F.lit(1).alias("actions"), "page_id")))


def app_sessions(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per visit, in which each event comes less than ``gap_ms`` after the one before.

    Events in the same half of a gap always belong together, so they are first
    summed up by it.  However busy an account is, what is then put in order
    to find the pauses grows with the days it was active only.
    """
    key = ["mid", "uid"]
    half = F.floor(F.col("ts") / F.lit(gap_ms // 2)).alias("half")
    parts = events.groupBy(*key, half).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("launches").alias("launches"),
        F.sum("actions").alias("actions"), F.collect_set("page_id").alias("pages"))
    order = Window.partitionBy(*key).orderBy("start_ts")
    pause = F.col("start_ts").cast("double") - F.lag("end_ts").over(order).cast("double")
    numbered = (parts.withColumn("opens", F.coalesce(pause >= gap_ms, F.lit(True)).cast("int"))
                .withColumn("visit", F.sum("opens").over(order)))
    return (numbered.groupBy(*key, "visit")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("launches").alias("launches"),
                 F.sum("actions").alias("actions"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).cast("bigint").alias("pages"))
            .drop("visit"))
