"""In-app actions: decoding the event topic, engagement counts and coupon-abuse windows.

An action is accepted when its value is a JSON object whose ``mid``, ``uid`` and
``eventId`` are non-empty strings and whose ``ts`` is a JSON integer.  Page and
item ids arrive as JSON numbers or strings and become text.

Coupon abuse is judged over sliding windows ``[end - 5 min, end)`` whose end is
a multiple of 5 seconds.  Every action lies in 60 windows.  Rather than copying
each action 60 times, what the windows of one 5-minute stretch need is
collected in one row, and each window is merged from that row, so only this
row and no window is shuffled.  For the rule these are the distinct facts of
the actions; for full window summaries, actions are first aggregated into
5-second panes per device.  A device that produces a large share of all
actions still spreads over many tasks, as each stretch is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.jsonvalues import (computed_once, integer_field, non_empty,
                                             string_field, text_field, with_parsed)
from shopstream.functions.time import day_of_ms, hour_of_ms, minute_of_ms

# Wire field name -> column name of an action record.  The key fields must be
# non-empty JSON strings; the others are kept as given, numbers as their digits.
ACTION_FIELDS = [
    ("mid", "mid"), ("uid", "uid"), ("appId", "app_id"), ("area", "area"), ("os", "os"),
    ("logType", "log_type"), ("eventId", "event_id"), ("pageId", "page_id"),
    ("nextPageId", "next_page_id"), ("itemId", "item_id"),
]
KEY_FIELDS = ("mid", "uid", "eventId")

ACTION_COLUMNS = ["mid", "uid", "app_id", "area", "os", "log_type", "event_id", "page_id",
                  "next_page_id", "item_id", "ts", "log_date", "log_hour"]

COUPON = "coupon"
CLICK_ITEM = "clickItem"
ADD_CART = "addCart"
ADD_FAVOR = "addFavor"

WINDOW_MS = 5 * 60 * 1000
SLIDE_MS = 5 * 1000
MIN_COUPON_ACCOUNTS = 3


def decode_action_values(topic: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds typed action columns and ``reason`` (null when accepted): ``not_json``,
    ``missing_field`` (mid, uid or eventId not a non-empty string) or ``bad_ts``."""
    v = F.col("_v")
    keys = {name: string_field(v, wire) for wire, name in ACTION_FIELDS if wire in KEY_FIELDS}
    df = computed_once(with_parsed(topic, value_col), keys | {"ts": integer_field(v, "ts")})
    df = df.withColumns({name: text_field(v, wire) for wire, name in ACTION_FIELDS if wire not in KEY_FIELDS})
    keys_ok = non_empty(F.col("mid")) & non_empty(F.col("uid")) & non_empty(F.col("event_id"))
    reason = (F.when(F.col("_v").isNull(), F.lit("not_json"))
              .when(~keys_ok, F.lit("missing_field"))
              .when(F.col("ts").isNull(), F.lit("bad_ts")))
    return (df.withColumn("reason", reason)
              .withColumn("log_date", day_of_ms("ts"))
              .withColumn("log_hour", hour_of_ms("ts"))
              .drop("_v"))


def accepted_actions(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every accepted delivery (repeats included) with typed columns."""
    return (decode_action_values(topic).where(F.col("reason").isNull())
            .select(*(keep or []), *ACTION_COLUMNS))


def parse_actions(topic: DataFrame) -> DataFrame:
    """One action record per distinct accepted value text (raw values de-duplicated
    with a hash aggregate first, then parsed once each)."""
    return accepted_actions(topic.select("value").distinct())


# ---------------------------------------------------------------- engagement


def coupon_takes_by_item(actions: DataFrame) -> DataFrame:
    """Coupon takes per day and item, with distinct accounts and devices."""
    return (actions.where(F.col("event_id") == COUPON)
            .groupBy("log_date", "item_id")
            .agg(F.count(F.lit(1)).alias("takes"),
                 F.count_distinct("uid").alias("accounts"),
                 F.count_distinct("mid").alias("devices")))


def event_mix_by_hour(actions: DataFrame) -> DataFrame:
    """Actions and distinct accounts per day, hour and action type."""
    return (actions.groupBy("log_date", "log_hour", "event_id")
            .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("uid").alias("accounts")))


def busiest_devices_by_day(actions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` devices by action count per day; ties go to the smaller mid.

    The rank filter lets Spark cut each map task to its local top rows before
    the per-day shuffle (a partial window group limit), so one day's devices
    never have to meet in a single task.
    """
    per_device = (actions.groupBy("log_date", "mid")
                  .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("uid").alias("accounts")))
    order = Window.partitionBy("log_date").orderBy(F.col("actions").desc(), F.col("mid").asc())
    return (per_device.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("log_date", "rank", "mid", "actions", "accounts"))


def page_transitions(actions: DataFrame) -> DataFrame:
    """Moves from each page to each next page, with distinct accounts and the
    move's share of all moves from that page."""
    moves = (actions.where(F.col("page_id").isNotNull() & F.col("next_page_id").isNotNull())
             .groupBy("page_id", "next_page_id")
             .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("uid").alias("accounts")))
    from_page = Window.partitionBy("page_id")
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(from_page))


def item_counts(actions: DataFrame) -> DataFrame:
    """Rows per non-null item over the whole period."""
    return (actions.where(F.col("item_id").isNotNull())
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("estimate")))


def heavy_hitter_items(actions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most acted-on items with their counts.

    Counts are exact: a hash aggregate with a map-side partial step ships one
    row per item and task, which is cheaper than a sketch and trivially inside
    any error bound.  Ties go to the smaller item id.
    """
    counts = item_counts(actions)
    order = Window.orderBy(F.col("estimate").desc(), F.col("item_id").asc())
    ranked = counts.orderBy(F.col("estimate").desc(), F.col("item_id").asc()).limit(top)
    return ranked.select(F.row_number().over(order).alias("rank"), "item_id", "estimate")


def item_engagement(actions: DataFrame) -> DataFrame:
    """Per day and item: clicks, cart adds, favourites and coupon takes."""
    ev = F.col("event_id")
    return (actions.where(F.col("item_id").isNotNull())
            .groupBy(F.col("log_date").alias("day"), "item_id")
            .agg(F.count_if(ev == CLICK_ITEM).alias("clicks"),
                 F.count_if(ev == ADD_CART).alias("carts"),
                 F.count_if(ev == ADD_FAVOR).alias("favors"),
                 F.count_if(ev == COUPON).alias("coupons")))


# ---------------------------------------------------------------- windows


def _window_parameters(window_ms: int, slide_ms: int) -> int:
    if window_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    return window_ms // slide_ms


def device_panes(actions: DataFrame, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per device and pane ``[k * slide, (k + 1) * slide)``: the sets and counts that
    window summaries are merged from."""
    ev = F.col("event_id")
    pane = F.floor(F.col("ts") / F.lit(slide_ms)).cast("bigint")
    return (actions.groupBy("mid", pane.alias("pane"))
            .agg(F.collect_set(F.when(ev == COUPON, F.col("uid"))).alias("coupon_uids"),
                 F.collect_set(F.when(ev == COUPON, F.col("item_id"))).alias("coupon_items"),
                 F.collect_set(ev).alias("events"),
                 F.collect_set(F.when(ev == CLICK_ITEM, F.col("uid"))).alias("clickers"),
                 F.count(F.lit(1)).alias("actions")))


def _stretches(n: int) -> Column:
    """The stretches of ``n`` window ends that the windows of a ``pane`` belong to, two at most."""
    return F.sequence(F.floor((F.col("pane") + 1) / F.lit(n)), F.floor(F.col("pane") / F.lit(n)) + 1)


def panes_by_window(panes: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """``mid``, ``k`` and the ``panes`` of every window ``[k * slide - window, k * slide)`` that holds one.

    A pane goes to the stretches of its windows, which are two at most.
    """
    n = _window_parameters(window_ms, slide_ms)
    grouped = (panes.withColumn("stretch", F.explode(_stretches(n))).groupBy("mid", "stretch")
               .agg(F.collect_list(F.struct(*[c for c in panes.columns if c != "mid"])).alias("panes")))
    first = F.col("stretch") * F.lit(n)
    held = F.filter("panes", lambda p: (p["pane"] < F.col("k")) & (p["pane"] >= F.col("k") - F.lit(n)))
    return (grouped.select("mid", "panes", F.explode(F.sequence(first, first + F.lit(n - 1))).alias("k"))
            .select("mid", "k", held.alias("panes")).where(F.size("panes") > 0))


def _merged_set(c: str) -> Column:
    """The sorted distinct entries of the sets ``c`` of all ``panes`` in a row."""
    return F.sort_array(F.array_distinct(F.flatten(F.col("panes")[c])))


def device_windows(actions: DataFrame, window_ms: int = WINDOW_MS,
                   slide_ms: int = SLIDE_MS) -> DataFrame:
    """One row per (mid, window end) whose window ``[end - window, end)`` holds an
    action of the device.

    Columns: ``mid``, ``end_ms`` (epoch ms of the end), ``window_end`` TIMESTAMP,
    sorted distinct ``coupon_uids``, ``coupon_items``, ``events`` and
    ``clickers``, ``browsed`` (any ``clickItem``) and ``actions``.
    """
    return device_windows_of_panes(device_panes(actions, slide_ms), window_ms, slide_ms)


def device_windows_of_panes(panes: DataFrame, window_ms: int = WINDOW_MS,
                            slide_ms: int = SLIDE_MS) -> DataFrame:
    """``device_windows`` from pane summaries that were computed elsewhere."""
    windows = panes_by_window(panes, window_ms, slide_ms).select(
        "mid", "k", *[_merged_set(c).alias(c) for c in ("coupon_uids", "coupon_items", "events", "clickers")],
        F.aggregate(F.col("panes")["actions"], F.lit(0).cast("bigint"), lambda total, n: total + n).alias("actions"))
    end_ms = F.col("k") * F.lit(slide_ms)
    return windows.select(
        "mid", end_ms.alias("end_ms"), F.timestamp_millis(end_ms).alias("window_end"),
        "coupon_uids", "coupon_items", "events", "clickers",
        (F.size("clickers") > 0).alias("browsed"), F.col("actions").cast("bigint").alias("actions"))


def qualifies(min_accounts: int = MIN_COUPON_ACCOUNTS) -> Column:
    """Coupon-abuse rule: enough distinct coupon accounts and nobody clicked an item."""
    return (F.size("coupon_uids") >= min_accounts) & ~F.col("browsed")


def candidate_windows(actions: DataFrame, min_accounts: int = MIN_COUPON_ACCOUNTS,
                      window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Windows with at least ``min_accounts`` coupon accounts: ``mid``, ``end_ms`` and their distinct ``facts``.

    A fact is what the rule needs of an action.  Facts are shuffled once, straight to the
    stretches of their windows; repeats are dropped on the way.  Stretches with too few coupon
    accounts are left out, as are all their windows.
    """
    n = _window_parameters(window_ms, slide_ms)
    ev = F.col("event_id")
    fact = F.struct("pane", "event_id", F.when(ev.isin(COUPON, CLICK_ITEM), F.col("uid")).alias("uid"),
                    F.when(ev == COUPON, F.col("item_id")).alias("item_id"))
    enough = F.size(_fact_set("uid", COUPON)) >= min_accounts
    grouped = (actions.withColumn("pane", F.floor(F.col("ts") / F.lit(slide_ms)).cast("bigint"))
               .select("mid", fact.alias("fact"), F.explode(_stretches(n)).alias("stretch"))
               .groupBy("mid", "stretch").agg(F.collect_set("fact").alias("facts")).where(enough))
    first = F.col("stretch") * F.lit(n)
    windows = F.transform(F.sequence(first, first + F.lit(n - 1)), lambda k: F.struct(
        (k * F.lit(slide_ms)).alias("end_ms"),
        F.filter("facts", lambda f: (f["pane"] < k) & (f["pane"] >= k - F.lit(n))).alias("facts")))
    return grouped.select("mid", F.inline(windows)).where(enough)


def _fact_set(field: str, event: str | None = None) -> Column:
    """The sorted distinct values of a field of the ``facts`` in a row, of one action type or all."""
    facts = F.col("facts") if event is None else F.filter("facts", lambda f: (f["event_id"] == event) & f[field].isNotNull())
    return F.sort_array(F.array_distinct(facts[field]))


def _abuse(actions: DataFrame, min_accounts: int, window_ms: int, slide_ms: int) -> DataFrame:
    """Windows that qualify as coupon abuse: ``mid``, ``end_ms``, ``coupon_uids``, ``coupon_items``, ``events``."""
    clicked = F.exists("facts", lambda f: f["event_id"] == CLICK_ITEM)
    return candidate_windows(actions, min_accounts, window_ms, slide_ms).where(~clicked).select(
        "mid", "end_ms", _fact_set("uid", COUPON).alias("coupon_uids"),
        _fact_set("item_id", COUPON).alias("coupon_items"), _fact_set("event_id").alias("events"))


def coupon_abuse_windows(windows: DataFrame, min_accounts: int = MIN_COUPON_ACCOUNTS) -> DataFrame:
    """Windows where ``min_accounts`` or more accounts took coupons on one device
    and no item was clicked by anyone (from full ``device_windows``)."""
    return (windows.where(qualifies(min_accounts))
            .select("mid", "window_end", "coupon_uids", "coupon_items", "events"))


def abuse_windows(actions: DataFrame, min_accounts: int = MIN_COUPON_ACCOUNTS,
                  window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """``coupon_abuse_windows`` straight from actions, merging only windows that may qualify."""
    return _abuse(actions, min_accounts, window_ms, slide_ms).select(
        "mid", F.timestamp_millis("end_ms").alias("window_end"), "coupon_uids", "coupon_items", "events")


def click_suppressed_windows(actions: DataFrame, min_accounts: int = MIN_COUPON_ACCOUNTS,
                             window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Windows with enough coupon accounts that an item click suppressed, with clickers."""
    decisive = (actions.where(F.col("event_id").isin(COUPON, CLICK_ITEM))
                .select("mid", "uid", "event_id", F.lit(None).cast("string").alias("item_id"), "ts"))
    return (candidate_windows(decisive, min_accounts, window_ms, slide_ms)
            .select("mid", F.timestamp_millis("end_ms").alias("window_end"),
                    _fact_set("uid", COUPON).alias("coupon_uids"), _fact_set("uid", CLICK_ITEM).alias("clickers"))
            .where(F.size("clickers") > 0))


def alert_documents(windows: DataFrame) -> DataFrame:
    """Alert documents from detailed windows: ``id`` (mid + '_' + yyyy-MM-dd HH:mm of
    the end), ``mid``, ``uids``, ``item_ids``, ``events``, ``ts`` (end in epoch ms)."""
    return windows.select(
        F.concat(F.col("mid"), F.lit("_"), minute_of_ms(F.col("end_ms"))).alias("id"),
        "mid", F.col("coupon_uids").alias("uids"), F.col("coupon_items").alias("item_ids"),
        "events", F.col("end_ms").alias("ts"))


def throttle_alerts(qualifying: DataFrame) -> DataFrame:
    """At most one alert per device and UTC minute of the window end: the window
    with the latest end survives (from fully detailed windows)."""
    minute = F.floor(F.col("end_ms") / F.lit(60_000)).cast("bigint")
    latest = F.max_by(F.struct("end_ms", "coupon_uids", "coupon_items", "events"), F.col("end_ms"))
    per_minute = qualifying.groupBy("mid", minute.alias("minute")).agg(latest.alias("w"))
    return alert_documents(per_minute.select(
        "mid", "w.end_ms", "w.coupon_uids", "w.coupon_items", "w.events"))


def coupon_alerts(actions: DataFrame, min_accounts: int = MIN_COUPON_ACCOUNTS,
                  window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                  minutes: DataFrame | None = None) -> DataFrame:
    """Alert documents from actions: windows that qualify, throttled to the latest per minute.

    ``minutes`` (mid, minute) restricts the result to those device-minutes.
    """
    qualifying = _abuse(actions, min_accounts, window_ms, slide_ms)
    if minutes is not None:
        minute = F.floor(F.col("end_ms") / F.lit(60_000)).cast("bigint")
        qualifying = qualifying.withColumn("minute", minute).join(minutes, ["mid", "minute"],
                                                                  "left_semi").drop("minute")
    return throttle_alerts(qualifying)


def alerts_by_day(alerts: DataFrame) -> DataFrame:
    """Alerts, alerted devices and distinct accounts involved per UTC day of the end."""
    day = F.to_date(F.timestamp_millis(F.col("ts")))
    per_alert = alerts.select(day.alias("day"), "mid", "uids")
    counts = per_alert.groupBy("day").agg(F.count(F.lit(1)).alias("alerts"),
                                          F.count_distinct("mid").alias("devices"))
    accounts = (per_alert.select("day", F.explode("uids").alias("uid")).distinct()
                .groupBy("day").agg(F.count(F.lit(1)).alias("accounts")))
    return (counts.join(accounts, "day", "left")
            .select("day", "alerts", "devices",
                    F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts")))


# ---------------------------------------------------------------- emission latency


def first_arrivals(topic: DataFrame) -> DataFrame:
    """Action records with ``arrived_ms``, the first arrival of their value text.

    Repeated deliveries collapse to one action that counts from its earliest
    delivery; the minimum is merged map-side per value.
    """
    earliest = (topic.groupBy("value")
                .agg(F.min(F.unix_millis("arrived_at")).alias("arrived_ms")))
    return accepted_actions(earliest, keep=["arrived_ms"])


def alert_emission_latency(alerts: DataFrame, actions: DataFrame,
                           min_accounts: int = MIN_COUPON_ACCOUNTS,
                           trigger_ms: int = SLIDE_MS, window_ms: int = WINDOW_MS) -> DataFrame:
    """When each alert could first be written, against a ``trigger_ms`` trigger.

    An alert's window qualifies once coupon actions of ``min_accounts`` of its
    accounts have arrived: ``ready_ms`` is the ``min_accounts``-th smallest of
    the accounts' first coupon arrivals in the window.  The alert is written at
    the next trigger boundary, ``emitted_ms``.  ``trigger_wait_ms`` is the time
    spent waiting for that trigger and ``after_window_ms`` the time from the
    window end to emission (negative arrivals before the end shorten it).

    Alerts are matched to actions by device and 5-minute period.  A window reaches
    into two periods at most, so few copies of an alert are made, even where the
    alerts are broadcast.
    """
    period = F.floor(F.col("ts") / F.lit(window_ms)).cast("bigint")
    alert_periods = alerts.select(
        "id", "mid", "uids", F.col("ts").alias("end_ms"),
        F.explode(F.sequence(period - 1, F.floor((F.col("ts") - 1) / F.lit(window_ms)).cast("bigint"))).alias("period"))
    coupons = (actions.where(F.col("event_id") == COUPON)
               .select("mid", "uid", "ts", "arrived_ms", period.alias("period")))
    matched = (alert_periods.join(coupons, ["mid", "period"])
               .where((F.col("ts") >= F.col("end_ms") - F.lit(window_ms)) & (F.col("ts") < F.col("end_ms"))
                      & F.array_contains("uids", F.col("uid"))))
    per_account = (matched.groupBy("id", "mid", "end_ms", "uid")
                   .agg(F.min("arrived_ms").alias("first_ms")))
    ready = (per_account.groupBy("id", "mid", "end_ms")
             .agg(F.sort_array(F.collect_list("first_ms")).alias("_firsts"))
             .withColumn("ready_ms", F.col("_firsts")[min_accounts - 1]))
    emitted = (F.floor((F.col("ready_ms") + F.lit(trigger_ms - 1)) / F.lit(trigger_ms))
               * F.lit(trigger_ms)).cast("bigint")
    return ready.select(
        "id", "mid", F.col("end_ms").alias("ts"),
        F.timestamp_millis("ready_ms").alias("ready_at"),
        F.timestamp_millis(emitted).alias("emitted_at"),
        (emitted - F.col("ready_ms")).alias("trigger_wait_ms"),
        (emitted - F.col("end_ms")).alias("after_window_ms"))


def alert_device_recurrence(alerts: DataFrame) -> DataFrame:
    """Devices by how often they come back: days with alerts, then the longest run of minutes.

    An alert's minute less its number among the device's alerts is the same throughout a run.
    Ranks are counted over the few distinct pairs of figures, not over all devices.
    """
    minute = F.floor(F.col("ts") / F.lit(60_000))
    number = F.row_number().over(Window.partitionBy("mid").orderBy("minute"))
    minutes = alerts.select("mid", minute.alias("minute")).distinct()
    runs = (minutes.withColumn("run", F.col("minute") - number)
            .groupBy("mid", "run").agg(F.count(F.lit(1)).alias("length")))
    days = minutes.groupBy("mid").agg(F.count_distinct(F.floor(F.col("minute") / F.lit(24 * 60))).alias("days"))
    figures = ["days", "longest_run"]
    devices = days.join(runs.groupBy("mid").agg(F.max("length").alias("longest_run")), "mid")
    better = Window.orderBy(F.desc("days"), F.desc("longest_run")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (devices.groupBy(*figures).agg(F.count(F.lit(1)).alias("devices"))
             .select(*figures, (F.coalesce(F.sum("devices").over(better), F.lit(0)) + 1).alias("rank")))
    return devices.join(ranks, figures).select("mid", *figures, "rank")
