"""Streaming coupon-abuse alerts, and their batch backfill.

A device is alerted when, within a sliding five-minute window (ends every five
seconds), three or more accounts took coupons and nobody clicked an item; at
most one alert per device and UTC minute survives, the one of the latest
window end.  Alerts are keyed by ``mid_yyyy-MM-dd HH:mm``.

Every action counts however late it arrives, and a late click can withdraw an
alert.  A watermark would drop late actions, and an update-mode window
aggregate cannot withdraw a row it already emitted, so the job works by
recomputation instead:

1. each micro-batch appends its decoded actions to an action store
   partitioned by UTC day and sorted by hour and device inside each file
   (undecodable values go to quarantine);
2. the (device, minute) keys whose windows the batch's actions fall in are
   the touched keys (at most six minutes per action);
3. the actions in the hours that can reach those windows are read back from
   the store (day partitions pruned, hours skipped through row-group
   statistics), and the touched keys' alerts are recomputed
   with the batch operators;
4. the alert table's touched days are rewritten: alerts of touched keys are
   replaced, and keys that no longer qualify keep a tombstone row
   (``active = false``) so a withdrawn alert cannot linger.

Each step is keyed by the batch id, so a re-run batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import actions as A
from shopstream.session import apply_job_settings
from shopstream.sources import sinks
from shopstream.sources.tables import spread

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

ALERT_COLUMNS = ["id", "mid", "uids", "item_ids", "events", "ts"]

ALERT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("mid", T.StringType()),
    T.StructField("uids", T.ArrayType(T.StringType())),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("events", T.ArrayType(T.StringType())),
    T.StructField("ts", T.LongType()), T.StructField("minute", T.LongType()),
    T.StructField("active", T.BooleanType()), T.StructField("alert_day", T.StringType()),
])

STORE_SCHEMA = T.StructType([
    T.StructField("mid", T.StringType()), T.StructField("uid", T.StringType()),
    T.StructField("event_id", T.StringType()), T.StructField("item_id", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("hour_key", T.LongType()),
    T.StructField("day_key", T.LongType()), T.StructField("batch_id", T.LongType()),
])


def _day_of_minute(minute) -> F.Column:
    return F.date_format(F.timestamp_millis(minute * F.lit(MINUTE_MS)), "yyyy-MM-dd")


def alert_rows(alerts: DataFrame) -> DataFrame:
    """Alert documents with their table columns (minute, active, alert_day)."""
    minute = F.floor(F.col("ts") / F.lit(MINUTE_MS)).cast("bigint")
    return (alerts.withColumn("minute", minute).withColumn("active", F.lit(True))
            .withColumn("alert_day", _day_of_minute(F.col("minute")))
            .select(*[f.name for f in ALERT_SCHEMA.fields]))


def touched_minutes(actions: DataFrame, window_ms: int = A.WINDOW_MS,
                    slide_ms: int = A.SLIDE_MS) -> DataFrame:
    """(mid, minute) of every window end (ts, ts + window] an action lies in."""
    first_end = (F.floor(F.col("ts") / F.lit(slide_ms)) + 1) * F.lit(slide_ms)
    last_end = F.floor((F.col("ts") + F.lit(window_ms)) / F.lit(slide_ms)) * F.lit(slide_ms)
    lo = F.floor(first_end / F.lit(MINUTE_MS)).cast("bigint")
    hi = F.floor(last_end / F.lit(MINUTE_MS)).cast("bigint")
    return actions.select("mid", F.explode(F.sequence(lo, hi)).alias("minute")).distinct()


def relevant_actions(store: DataFrame, keys: DataFrame, window_ms: int = A.WINDOW_MS) -> DataFrame:
    """Stored actions that can lie in a window of a touched (mid, minute) key.

    They are matched by device and period of one window's length, so no action is copied.
    Some lie in no such window; they change no touched key.
    """
    start = F.col("minute") * F.lit(MINUTE_MS)
    periods = F.sequence(F.floor((start - F.lit(window_ms)) / F.lit(window_ms)),
                         F.floor((start + F.lit(MINUTE_MS - 1)) / F.lit(window_ms)))
    touched = keys.select("mid", F.explode(periods).alias("period")).distinct()
    return (store.withColumn("period", F.floor(F.col("ts") / F.lit(window_ms)))
            .join(touched, ["mid", "period"], "left_semi")
            .select("mid", "uid", "event_id", "item_id", "ts"))


def recompute_alerts(relevant: DataFrame, keys: DataFrame, window_ms: int = A.WINDOW_MS,
                     slide_ms: int = A.SLIDE_MS) -> DataFrame:
    """Alerts of the touched (mid, minute) keys from their relevant actions."""
    return A.coupon_alerts(relevant, window_ms=window_ms, slide_ms=slide_ms, minutes=keys)


def read_store(spark: SparkSession, store: str, keys: DataFrame) -> DataFrame:
    """Stored actions of the hours that can reach the windows of the touched keys:
    from five minutes before each touched minute to its end."""
    lo = F.floor((F.col("minute") * F.lit(MINUTE_MS) - F.lit(A.WINDOW_MS)) / F.lit(HOUR_MS))
    hi = F.floor((F.col("minute") * F.lit(MINUTE_MS) + F.lit(MINUTE_MS)) / F.lit(HOUR_MS))
    hours = keys.select(F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint")))
                        .alias("hour_key")).distinct()
    hour_list = [r[0] for r in hours.collect()]
    days = sorted({h * HOUR_MS // DAY_MS for h in hour_list})
    table = sinks.read_if_exists(spark, store, STORE_SCHEMA)
    return table.where(F.col("day_key").isin(days) & F.col("hour_key").isin(hour_list))


def upsert_alerts(spark: SparkSession, fresh: DataFrame, keys: DataFrame, table: str,
                  stage: str) -> None:
    """Replace the alerts of the touched keys; touched keys without an alert keep a
    tombstone when the table had an alert for them."""
    keyed = keys.withColumn("alert_day", _day_of_minute(F.col("minute")))
    touched_days = keyed.select("alert_day").distinct()
    existing = sinks.read_partitions(spark, table, ALERT_SCHEMA, "alert_day", touched_days)
    cols = [f.name for f in ALERT_SCHEMA.fields]
    if fresh.isEmpty() and existing.join(keys, ["mid", "minute"], "left_semi").isEmpty():
        return

    def compute() -> DataFrame:
        new_rows = alert_rows(fresh)
        untouched = existing.join(keys, ["mid", "minute"], "left_anti")
        withdrawn = (existing.join(keys, ["mid", "minute"], "left_semi")
                     .join(new_rows.select("mid", "minute"), ["mid", "minute"], "left_anti")
                     .withColumn("active", F.lit(False)))
        return untouched.select(*cols).unionByName(withdrawn.select(*cols)).unionByName(new_rows)

    sinks.staged_replace(spark, compute, table, "alert_day", stage, ALERT_SCHEMA)


def coupon_alert_job(spark: SparkSession, action_stream: DataFrame, table: str, checkpoint: str,
                     quarantine: str, store: str, trigger: dict | None = None,
                     preview_rows: int = 10) -> StreamingQuery:
    """Start the alert job on a stream of event-topic records.

    ``trigger`` defaults to a micro-batch every five seconds.  The first
    ``preview_rows`` new alerts of each batch are printed.
    """
    apply_job_settings(spark)
    stage = f"{checkpoint}/staging"

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = A.decode_action_values(spread(batch)).persist()
        try:
            rejects = decoded.where(F.col("reason").isNotNull()).select("record_id", "reason", "value")
            sinks.append_batch(rejects, quarantine, batch_id, skip_empty=True)
            hour = F.floor(F.col("ts") / F.lit(HOUR_MS)).cast("bigint")
            accepted = (decoded.where(F.col("reason").isNull())
                        .select("mid", "uid", "event_id", "item_id", "ts", hour.alias("hour_key"),
                                F.floor(F.col("ts") / F.lit(DAY_MS)).cast("bigint").alias("day_key")))
            sinks.append_batch(accepted, store, batch_id, ["day_key"],
                               sort_by=["hour_key", "mid", "ts"])
            keys = touched_minutes(accepted).persist()
            relevant = relevant_actions(read_store(spark, store, keys), keys)
            fresh = recompute_alerts(relevant, keys).persist()
            upsert_alerts(spark, fresh, keys, table, f"{stage}/batch={batch_id}")
            if preview_rows:
                sinks.preview(fresh.select(*ALERT_COLUMNS).orderBy("ts", "id"), preview_rows)
            fresh.unpersist()
            keys.unpersist()
        finally:
            decoded.unpersist()

    return (action_stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{checkpoint}/source")
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start())


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The live alerts of the alert table."""
    return (sinks.read_if_exists(spark, table, ALERT_SCHEMA)
            .where(F.col("active")).select(*ALERT_COLUMNS))


def backfill_alerts(spark: SparkSession, actions: DataFrame, table: str, first_day: str,
                    last_day: str, stage: str) -> DataFrame:
    """Recompute the alerts whose window end falls on ``first_day``..``last_day`` from
    the given actions and replace those days in the alert table; alerts of those
    days that no longer qualify become tombstones.  Other days stay as they are.

    Windows ending just after midnight need the five minutes before it, so the
    actions are taken from five minutes before the first day.  Returns the live
    alerts of the range.
    """
    apply_job_settings(spark)
    start = F.unix_millis(F.to_timestamp(F.lit(first_day)))
    end = F.unix_millis(F.to_timestamp(F.date_add(F.to_date(F.lit(last_day)), 1)))
    in_range = (F.col("ts") >= start) & (F.col("ts") < end)
    needed = actions.where((F.col("ts") >= start - F.lit(A.WINDOW_MS)) & (F.col("ts") < end))
    fresh = alert_rows(A.coupon_alerts(needed).where(in_range))
    days = [d.isoformat() for d in _days(first_day, last_day)]
    existing = sinks.read_if_exists(spark, table, ALERT_SCHEMA).where(F.col("alert_day").isin(days))
    cols = [f.name for f in ALERT_SCHEMA.fields]

    def compute() -> DataFrame:
        withdrawn = (existing.join(fresh.select("id"), "id", "left_anti")
                     .withColumn("active", F.lit(False)).select(*cols))
        return fresh.unionByName(withdrawn)

    sinks.staged_replace(spark, compute, table, "alert_day", stage, ALERT_SCHEMA)
    return read_alerts(spark, table).where(in_range)


def _days(first_day: str, last_day: str):
    import datetime as dt

    day, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    while day <= last:
        yield day
        day += dt.timedelta(days=1)
