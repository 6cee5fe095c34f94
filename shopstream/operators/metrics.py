"""Dashboard metrics: daily totals, hourly series next to the previous day, JSON answers,
and day-over-day changes.

The previous day is always the calendar day before.  Hourly series are sparse
in storage; the 24-hour answers fill empty hours with 0 by joining a fixed
24-row hour table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import hours_of_day
from shopstream.operators.orders import order_rows

# Ids and display names of the three daily totals, in dashboard order.
TOTALS = [("dau", "新增日活"), ("new_mid", "新增设备"), ("order_amount", "新增交易额")]


def day_before(day: str) -> str:
    """Calendar day before a ``yyyy-MM-dd`` day."""
    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


def hours(spark: SparkSession) -> DataFrame:
    """The 24 hour keys '00'-'23' as a one-column table."""
    return spark.createDataFrame([(h,) for h in hours_of_day()], "hour string")


def realtime_total(dau: DataFrame, launches: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Three ordered rows (id, name, value): the day's DAU, devices first seen that
    day and order amount (exact decimal sum, then DOUBLE).  An empty day gives 0s."""
    dau_n = dau.where(F.col("log_date") == F.lit(day)).agg(F.count(F.lit(1)).cast("double").alias("v"))
    first_day = launches.groupBy("mid").agg(F.min("log_date").alias("first_day"))
    new_n = first_day.agg(F.count_if(F.col("first_day") == F.lit(day)).cast("double").alias("v"))
    amount = (orders.where(F.col("create_date") == F.lit(day))
              .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("v")))
    parts = [dau_n, new_n, amount]
    rows = None
    for i, ((id_, name), part) in enumerate(zip(TOTALS, parts)):
        one = part.select(F.lit(i).alias("_o"), F.lit(id_).alias("id"), F.lit(name).alias("name"),
                          F.col("v").alias("value"))
        rows = one if rows is None else rows.unionByName(one)
    return rows.orderBy("_o").drop("_o")


def totals_so_far(deliveries: DataFrame, entries: DataFrame, now: dt.datetime) -> DataFrame:
    """The daily totals of the UTC date of ``now`` as they were known then, and a day earlier as known a day earlier.

    What arrived later does not count, even if it belongs to the day.  ``deliveries`` are
    launches with ``arrived_at``; ``entries`` is the change log.
    """
    moments = {"today": now, "yesterday": now - dt.timedelta(days=1)}
    days = {name: moment.astimezone(dt.timezone.utc).date().isoformat() for name, moment in moments.items()}
    known = {name: F.col("arrived_at") <= F.lit(moment) for name, moment in moments.items()}
    dau = deliveries.agg(*[F.count_distinct(F.when(known[n] & (F.col("log_date") == days[n]), F.col("uid"))).alias(n) for n in moments])
    first_days = deliveries.groupBy("mid").agg(*[F.min(F.when(known[n], F.col("log_date"))).alias(n) for n in moments])
    devices = first_days.agg(*[F.count_if(F.col(n) == days[n]).alias(n) for n in moments])
    amounts = [order_rows(entries.where(F.col("executed_at") <= F.lit(moments[n]))).where(F.col("create_date") == days[n])
               .select(*[F.col("total_amount") if m == n else F.lit(None).alias(m) for m in moments]).toDF(*moments) for n in moments]
    amount = amounts[0].unionByName(amounts[1]).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in moments])
    parts = [part.select(F.lit(i).alias("_o"), F.lit(id_).alias("id"), F.lit(name).alias("name"),
                         *[F.col(n).cast("double").alias(n) for n in moments])
             for i, ((id_, name), part) in enumerate(zip(TOTALS, (dau, devices, amount)))]
    return reduce(DataFrame.unionByName, parts).orderBy("_o").drop("_o")


def hourly_comparison(spark: SparkSession, hourly: DataFrame, day_col: str, hour_col: str,
                      value: Column, day: str, zero: Column) -> DataFrame:
    """24 rows (hour, today, yesterday) of an hourly series for ``day`` and the
    calendar day before; hours without data give ``zero``."""
    prev = day_before(day)
    two_days = hourly.where(F.col(day_col).isin(day, prev))
    per_hour = two_days.groupBy(F.col(hour_col).alias("hour")).agg(
        F.sum(F.when(F.col(day_col) == F.lit(day), value)).alias("today"),
        F.sum(F.when(F.col(day_col) == F.lit(prev), value)).alias("yesterday"))
    return (hours(spark).join(per_hour, "hour", "left")
            .select("hour", F.coalesce("today", zero).alias("today"),
                    F.coalesce("yesterday", zero).alias("yesterday"))
            .orderBy("hour"))


def realtime_hour_dau(spark: SparkSession, dau: DataFrame, day: str) -> DataFrame:
    """Hourly DAU (accounts in the hour of their first launch) for a day and the day before."""
    out = hourly_comparison(spark, dau, "log_date", "log_hour", F.lit(1), day, F.lit(0))
    return out.select("hour", F.col("today").cast("bigint"), F.col("yesterday").cast("bigint"))


def realtime_hour_order_amount(spark: SparkSession, orders: DataFrame, day: str) -> DataFrame:
    """Hourly order amount (exact decimals) for a day and the day before."""
    zero = F.lit(0).cast("decimal(26,2)")
    out = hourly_comparison(spark, orders, "create_date", "create_hour", F.col("total_amount"),
                            day, zero)
    return out.select("hour", F.col("today").cast("decimal(26,2)"),
                      F.col("yesterday").cast("decimal(26,2)"))


def sparse_hour_json(hourly: DataFrame, day_col: str, hour_col: str, value_col: str,
                     day: str) -> DataFrame:
    """One row with ``json``: ``[{"today": {hour: value}, "yesterday": {...}}]`` listing
    only hours with data (an empty day gives ``{}``)."""
    prev = day_before(day)

    def hour_map(which: str) -> Column:
        entries = F.collect_list(F.when(F.col(day_col) == F.lit(which),
                                        F.struct(F.col(hour_col), F.col(value_col))))
        return F.map_from_entries(F.array_sort(entries))

    return (hourly.where(F.col(day_col).isin(day, prev))
            .agg(hour_map(day).alias("today"), hour_map(prev).alias("yesterday"))
            .select(F.to_json(F.array(F.struct("today", "yesterday"))).alias("json")))


def realtime_hour_json(dau_hourly: DataFrame, order_hourly: DataFrame, day: str) -> DataFrame:
    """The hourly dashboard answers for 'dau' and 'order_amount' in the API's JSON form."""
    dau = sparse_hour_json(dau_hourly, "log_date", "log_hour", "users", day)
    amount = sparse_hour_json(order_hourly.withColumn("amount", F.col("amount").cast("decimal(26,2)")),
                              "create_date", "create_hour", "amount", day)
    return (dau.select(F.lit("dau").alias("metric"), "json")
            .unionByName(amount.select(F.lit("order_amount").alias("metric"), "json")))


def day_over_day(daily: DataFrame) -> DataFrame:
    """Adds ``previous`` (same metric on the calendar day before, null if absent) and
    ``change_pct`` (null when previous is null or 0) to (metric, day, value) rows.

    The previous value comes from an equi-join on (metric, day), so no window has
    to collect a metric's whole history in one task.
    """
    prev = daily.select("metric", F.date_format(F.date_add(F.to_date("day"), 1), "yyyy-MM-dd")
                        .alias("day"), F.col("value").alias("previous"))
    change = F.when(F.col("previous") != 0,
                    F.lit(100.0) * (F.col("value") - F.col("previous")) / F.col("previous"))
    return (daily.join(prev, ["metric", "day"], "left")
            .select("metric", "day", "value", "previous", change.alias("change_pct")))


def stack_daily_metrics(metrics: dict[str, DataFrame]) -> DataFrame:
    """(metric, day, value DOUBLE) rows from per-metric (day, value) frames."""
    out = None
    for name, df in metrics.items():
        day_col, value_col = df.columns[:2]
        part = df.select(F.lit(name).alias("metric"), F.col(day_col).alias("day"),
                         F.col(value_col).cast("double").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out
