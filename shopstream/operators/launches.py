"""App launches: decoding the start topic and daily-active-user operators.

A launch is accepted when its value is a JSON object whose ``mid`` and ``uid``
are non-empty strings and whose ``ts`` is a JSON integer.  Identical repeated
deliveries collapse to one launch.  The daily-active-user (DAU) row of an
account and UTC day is its first launch that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.jsonvalues import (integer_field, non_empty,
                                             string_field, text_field, with_parsed)
from shopstream.functions.time import day_of_ms, hour_of_ms, hours_of_day

# Wire field name -> column name of a launch record.  ``mid`` and ``uid`` must be
# JSON strings; the other fields are taken as given.
LAUNCH_FIELDS = [
    ("mid", "mid"), ("uid", "uid"), ("appId", "app_id"), ("area", "area"), ("os", "os"),
    ("channel", "channel"), ("logType", "log_type"), ("version", "version"),
]

KEY_FIELDS = ("mid", "uid")

LAUNCH_COLUMNS = ["mid", "uid", "app_id", "area", "os", "channel", "log_type", "version",
                  "ts", "log_date", "log_hour"]

# Order that picks the first launch of a day: earliest ts, then these columns
# ascending with nulls first.
FIRST_LAUNCH_ORDER = ["ts", "mid", "os", "area", "channel", "version", "app_id", "log_type"]

DIMENSIONS = ["os", "area", "channel", "version"]


def decode_launch_values(topic: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds the typed launch columns and ``reason`` (null when the value is accepted).

    Reasons, first that applies: ``not_json``, ``missing_field`` (mid or uid not a
    non-empty string), ``bad_ts`` (ts missing or not a JSON integer).
    """
    df = with_parsed(topic, value_col)
    cols = {name: (string_field if wire in KEY_FIELDS else text_field)(F.col("_v"), wire)
            for wire, name in LAUNCH_FIELDS}
    cols["ts"] = integer_field(F.col("_v"), "ts")
    df = df.withColumns(cols)
    reason = (F.when(F.col("_v").isNull(), F.lit("not_json"))
              .when(~(non_empty(F.col("mid")) & non_empty(F.col("uid"))), F.lit("missing_field"))
              .when(F.col("ts").isNull(), F.lit("bad_ts")))
    return (df.withColumn("reason", reason)
              .withColumn("log_date", day_of_ms("ts"))
              .withColumn("log_hour", hour_of_ms("ts"))
              .drop("_v"))


def accepted_launches(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every accepted delivery (repeats included) with typed columns."""
    extra = keep or []
    return (decode_launch_values(topic).where(F.col("reason").isNull())
            .select(*extra, *LAUNCH_COLUMNS))


def parse_launches(topic: DataFrame) -> DataFrame:
    """One launch record per distinct accepted value text.

    Raw values are de-duplicated first: a hash aggregate on one string column
    with a map-side partial step, so a value delivered many times costs one row
    per map task in the shuffle.  Each distinct value is then parsed once.
    """
    return accepted_launches(topic.select("value").distinct())


def first_launch(launches: DataFrame) -> DataFrame:
    """One row per (log_date, uid): the launch with the smallest ts, ties broken by
    mid, os, area, channel, version, app_id (nulls first).

    A single ``min`` over a struct is associative, so the same operator merges
    micro-batches into a table and runs as a streaming aggregate.
    """
    order = F.struct(*[F.col(c) for c in FIRST_LAUNCH_ORDER], F.col("log_hour"))
    return (launches.groupBy("log_date", "uid")
            .agg(F.min(order).alias("_first"))
            .select(*[F.col(f"_first.{c}").alias(c) if c not in ("log_date", "uid") else F.col(c)
                      for c in LAUNCH_COLUMNS]))


def dau_by_day(dau: DataFrame) -> DataFrame:
    """DAU per day: the number of first-launch rows."""
    return dau.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def dau_by_hour(dau: DataFrame) -> DataFrame:
    """Accounts counted in the hour of their first launch of the day."""
    return dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("users"))


def hour_grid(days: DataFrame, day_col: str = "log_date", hour_col: str = "hour") -> DataFrame:
    """Every (day, hour) pair for the given distinct days, 24 rows per day."""
    hours = F.array(*[F.lit(h) for h in hours_of_day()])
    return days.select(day_col).distinct().select(day_col, F.explode(hours).alias(hour_col))


def cumulative_dau_by_hour(dau: DataFrame) -> DataFrame:
    """Running count of a day's DAU rows by the end of each of its 24 hours."""
    hourly = dau_by_hour(dau)
    grid = hour_grid(hourly)
    filled = (grid.join(hourly.withColumnRenamed("log_hour", "hour"), ["log_date", "hour"], "left")
              .withColumn("users", F.coalesce(F.col("users"), F.lit(0))))
    running = Window.partitionBy("log_date").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return filled.select("log_date", "hour", F.sum("users").over(running).cast("bigint").alias("users"))


def active_users_by_hour(launches: DataFrame) -> DataFrame:
    """Distinct accounts with any launch in each hour."""
    return (launches.select("log_date", "log_hour", "uid").distinct()
            .groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("users")))


def launch_count_by_day(launches: DataFrame) -> DataFrame:
    """All launches per day."""
    return launches.groupBy("log_date").agg(F.count(F.lit(1)).alias("launches"))


def _first_seen_by_day(launches: DataFrame, key: str) -> DataFrame:
    """Per (log_date, key) present: whether that day is the key's earliest day."""
    pairs = launches.select("log_date", key).distinct()
    first = Window.partitionBy(key)
    return pairs.withColumn("_is_new", F.col("log_date") == F.min("log_date").over(first))


def new_devices_by_day(launches: DataFrame) -> DataFrame:
    """Devices whose earliest launch falls on each day, next to all devices of the day."""
    seen = _first_seen_by_day(launches, "mid")
    return seen.groupBy("log_date").agg(
        F.count_if(F.col("_is_new")).alias("new_devices"),
        F.count(F.lit(1)).alias("devices"))


def new_users_by_day(launches: DataFrame) -> DataFrame:
    """Accounts whose earliest launch falls on each day (0 possible)."""
    seen = _first_seen_by_day(launches, "uid")
    return seen.groupBy("log_date").agg(F.count_if(F.col("_is_new")).alias("new_users"))


def dau_by_dimension(dau: DataFrame, dimensions: list[str] = DIMENSIONS) -> DataFrame:
    """DAU split by each dimension of the first launch; null is its own value.

    The dimensions are stacked with one ``explode`` so the day's rows are read
    once and aggregated in one shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dimensions])
    return (dau.select("log_date", F.inline(pairs))
            .groupBy("log_date", "dimension", "value").agg(F.count(F.lit(1)).alias("users")))


def next_day_retention(launches: DataFrame) -> DataFrame:
    """For each day's new accounts, how many launched again on the next calendar day."""
    active = launches.select("log_date", "uid").distinct()
    cohort = (active.groupBy("uid").agg(F.min("log_date").alias("cohort_day")))
    nxt = active.select(F.col("uid"), F.date_format(F.date_sub(F.to_date("log_date"), 1),
                                                    "yyyy-MM-dd").alias("cohort_day"))
    flagged = cohort.join(nxt.withColumn("_back", F.lit(True)), ["uid", "cohort_day"], "left")
    return (flagged.groupBy("cohort_day")
            .agg(F.count(F.lit(1)).alias("new_users"),
                 F.count_if(F.col("_back").isNotNull()).alias("retained"))
            .withColumn("rate", F.col("retained") / F.col("new_users")))


def dau_by_cohort_week(launches: DataFrame) -> DataFrame:
    """Active accounts per day by the week, from Monday, of their first launch, and their share of that week's accounts."""
    active = launches.select("log_date", "uid").distinct()
    monday = F.date_format(F.date_trunc("week", F.to_date(F.min("log_date"))), "yyyy-MM-dd")
    cohorts = active.groupBy("uid").agg(monday.alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    return (active.join(cohorts, "uid").groupBy("log_date", "cohort_week").agg(F.count(F.lit(1)).alias("active"))
            .join(sizes, "cohort_week")
            .select("log_date", "cohort_week", "active", "cohort_accounts", (F.col("active") / F.col("cohort_accounts")).alias("share")))
