"""The log collector's data work: stamp posted log bodies, route them to a topic.

A post is accepted when its body is one JSON object.  Stamping removes any
top-level ``ts`` the client sent and sets ``ts`` to the receive time in epoch
milliseconds; every other field, nested objects and numbers included, is kept.
Routing sends ``logType == "event"`` (exact case) to the ``event`` topic and
everything else, a missing type included, to ``start``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.jsonvalues import string_field, with_parsed
from shopstream.functions.time import day_of_timestamp, epoch_ms

EVENT_TOPIC = "event"
START_TOPIC = "start"
REJECTED = "rejected"


def _stamped_json(v: Column, received_ms: Column) -> Column:
    fields = F.variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: k != F.lit("ts"))
    stamp = F.create_map(F.lit("ts"), F.parse_json(received_ms.cast("string")))
    return F.to_json(F.map_concat(kept, stamp))


def stamp_and_route(posts: DataFrame, body_col: str = "body",
                    received_col: str = "received_at") -> DataFrame:
    """Adds ``accepted``, ``topic`` (start, event or rejected), ``stamped`` JSON text
    and ``log_date`` (UTC day of the receive time) to each post."""
    df = with_parsed(posts, body_col)
    accepted = F.col("_v").isNotNull()
    is_event = F.coalesce(string_field(F.col("_v"), "logType") == F.lit("event"), F.lit(False))
    topic = (F.when(~accepted, F.lit(REJECTED))
             .when(is_event, F.lit(EVENT_TOPIC)).otherwise(F.lit(START_TOPIC)))
    stamped = F.when(accepted, _stamped_json(F.col("_v"), epoch_ms(F.col(received_col))))
    return (df.withColumn("accepted", accepted)
              .withColumn("topic", topic)
              .withColumn("stamped", stamped)
              .withColumn("log_date", day_of_timestamp(received_col))
              .drop("_v"))


def collector_route_counts(routed: DataFrame) -> DataFrame:
    """Posts per receive day and route (start, event or rejected)."""
    return (routed.groupBy("log_date", F.col("topic").alias("route"))
            .agg(F.count(F.lit(1)).alias("posts")))
