"""Orders from the shop database's change log.

Change entries carry an array of row images (``map<string,string>``).  The
order job keeps the INSERT images of ``order_info``: one order per image,
validated, masked and keyed by id.  Other operators replay inserts, updates
and deletes into the current state of each order, or track when each order
first reached each status.

Redelivered entries are exact copies, so after flattening images into string
columns a plain ``distinct()`` (a hash aggregate over all columns) removes
them without any order-dependent logic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.masking import mask_name, mask_phone

ROW_DATA = "ROWDATA"
ORDER_TABLE = "order_info"
USER_TABLE = "user_info"
INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"

ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]

ORDER_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]

POSITION = ["log_file", "log_pos", "row_index"]
CHANGE_ORDER = ["executed_at", "log_file", "log_pos", "row_index"]

# Text formats an order image must have to be accepted.
CREATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
CREATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
AMOUNT_TYPE = "decimal(16,2)"
ORDER_STATUS_NEW = "1001"
ORDER_STATUS_PAID = "1002"
ORDER_STATUS_CANCELLED = "1003"
ORDER_STATUS_SHIPPED = "1004"


def row_images(entries: DataFrame, table: str, event_types: tuple[str, ...],
               fields: list[str], dedupe: bool = True) -> DataFrame:
    """One row per row image of matching ROWDATA entries, redeliveries once.

    Columns: log_file, log_pos, row_index (0-based position), executed_at,
    event_type and one text column per field (null when the key is missing).
    The entry filters are pushed into the Parquet scan.  ``dedupe=False`` keeps
    redelivered copies, for streams whose later steps are idempotent anyway.
    """
    matching = entries.where((F.col("entry_type") == ROW_DATA) & (F.col("table_name") == table)
                             & F.col("event_type").isin(*event_types))
    exploded = matching.select("log_file", "log_pos", "executed_at", "event_type",
                               F.posexplode("rows").alias("row_index", "image"))
    images = exploded.select("log_file", "log_pos", F.col("row_index").cast("int"),
                             "executed_at", "event_type",
                             *[F.col("image").getItem(f).alias(f) for f in fields])
    return images.distinct() if dedupe else images


def order_inserts(entries: DataFrame, dedupe: bool = True) -> DataFrame:
    """Raw order_info INSERT images, before validation or masking."""
    return (row_images(entries, ORDER_TABLE, (INSERT,), ORDER_FIELDS, dedupe)
            .select("log_file", "log_pos", "row_index", "executed_at", *ORDER_FIELDS))


def valid_create_time(c: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` with a real date and time."""
    return F.coalesce(c.rlike(CREATE_TIME_PATTERN)
                      & F.try_to_timestamp(c, F.lit(CREATE_TIME_FORMAT)).isNotNull(), F.lit(False))


def plain_amount(c: Column) -> Column:
    """Optional minus, digits and optionally a point with one or two digits."""
    return F.coalesce(c.rlike(AMOUNT_PATTERN), F.lit(False))


def reject_reason() -> Column:
    """First failing check of an order image, null when it is usable."""
    id_ = F.col("id")
    return (F.when(id_.isNull() | (id_ == ""), F.lit("no_id"))
            .when(~valid_create_time(F.col("create_time")), F.lit("bad_create_time"))
            .when(~plain_amount(F.col("total_amount")) |
                  F.col("total_amount").try_cast(AMOUNT_TYPE).isNull(), F.lit("bad_amount")))


def order_rejects(inserts: DataFrame) -> DataFrame:
    """Inserted images that lack a usable id, creation time or amount."""
    return (inserts.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
            .select("log_file", "log_pos", "row_index", "id", "reason"))


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str],
                   columns: list[str]) -> DataFrame:
    """The row with the largest ``order`` per key, as one associative ``max``.

    ``max`` over a struct is merged map-side, so a key holding a large share of
    the rows still costs one row per map task in the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in columns if c not in keys]
    latest = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            *[F.col(c) for c in rest]))
    return (df.groupBy(*keys).agg(latest.alias("_last"))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest]))


def accepted_orders(inserts: DataFrame) -> DataFrame:
    """One unmasked order per id from the usable inserted images; the latest
    (executed_at, log_file, log_pos, position) image of an id wins."""
    usable = inserts.where(reject_reason().isNull())
    return latest_per_key(usable, "id", CHANGE_ORDER, ORDER_FIELDS + CHANGE_ORDER)


def mask_orders(orders: DataFrame) -> DataFrame:
    """Masked, typed order rows with creation day and hour."""
    create = F.col("create_time")
    return orders.select(
        *[F.col(c) for c in ORDER_FIELDS if c not in ("consignee", "consignee_tel", "total_amount")],
        mask_name("consignee").alias("consignee"),
        mask_phone("consignee_tel").alias("consignee_tel"),
        F.col("total_amount").try_cast(AMOUNT_TYPE).alias("total_amount"),
        F.substring(create, 1, 10).alias("create_date"),
        F.substring(create, 12, 2).alias("create_hour"),
    ).select(*ORDER_COLUMNS)


def order_rows(entries: DataFrame) -> DataFrame:
    """The order table: inserted, usable, masked orders keyed by id."""
    return mask_orders(accepted_orders(order_inserts(entries)))


# ---------------------------------------------------------------- state replay


def order_changes(entries: DataFrame) -> DataFrame:
    """Insert, update and delete images of orders with a non-empty id."""
    return (row_images(entries, ORDER_TABLE, (INSERT, UPDATE, DELETE), ORDER_FIELDS)
            .where(F.col("id").isNotNull() & (F.col("id") != "")))


STATE_COLUMNS = ["id", "order_status", "user_id", "province_id", "total_amount", "create_time",
                 "operate_time"]


def order_current_state(changes: DataFrame) -> DataFrame:
    """Current state per order id after applying changes in log order; ids whose
    last change is a delete are absent.  ``changes`` counts applied images."""
    last = F.max(F.struct(*[F.col(c) for c in CHANGE_ORDER], F.col("event_type"),
                          *[F.col(c).alias(f"s_{c}") for c in STATE_COLUMNS if c != "id"]))
    per_id = changes.groupBy("id").agg(last.alias("_last"), F.count(F.lit(1)).alias("changes"))
    return (per_id.where(F.col("_last.event_type") != DELETE)
            .select("id", *[F.col(f"_last.s_{c}").alias(c) for c in STATE_COLUMNS if c != "id"],
                    F.col("_last.executed_at").alias("updated_at"), "changes"))


def order_status_history(changes: DataFrame) -> DataFrame:
    """When each order first reached each status (inserts and updates only)."""
    return (changes.where(F.col("event_type").isin(INSERT, UPDATE) & F.col("order_status").isNotNull())
            .groupBy("id", "order_status")
            .agg(F.min("executed_at").alias("first_at"), F.count(F.lit(1)).alias("images")))


HISTORY_COLUMNS = ["order_status", "user_id", "province_id", "total_amount", "create_time", "operate_time", "tracking_no"]


def order_versions(changes: DataFrame) -> DataFrame:
    """Every version of each order, numbered from 1, with the time span in which it was valid.

    A delete ends a version and starts none.  ``valid_to`` is null for the version that holds now.
    """
    order = Window.partitionBy("id").orderBy(*CHANGE_ORDER)
    version = F.count_if(F.col("event_type") != DELETE).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = changes.select("id", "event_type", version.alias("version"), *HISTORY_COLUMNS, F.col("executed_at").alias("valid_from"),
                           F.lead("executed_at").over(order).alias("valid_to"))
    return spans.where(F.col("event_type") != DELETE).drop("event_type")


def orders_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The version of each order that was valid at ``moment``."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def order_status_funnel(changes: DataFrame) -> DataFrame:
    """Per creation day, how many orders ever were paid, shipped and cancelled, and their shares.

    The day is that of the order's first image; null if it has no valid date.
    """
    first = F.min(F.struct(*CHANGE_ORDER, "create_time")).alias("first")
    reached = {"paid": ORDER_STATUS_PAID, "shipped": ORDER_STATUS_SHIPPED, "cancelled": ORDER_STATUS_CANCELLED}
    per_order = changes.where(F.col("event_type") != DELETE).groupBy("id").agg(
        first, *[F.coalesce(F.bool_or(F.col("order_status") == status), F.lit(False)).alias(name) for name, status in reached.items()])
    day = F.substring("first.create_time", 1, 10)
    valid = F.coalesce(day.rlike(DATE_PREFIX_PATTERN + r"\z"), F.lit(False)) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return (per_order.groupBy(F.when(valid, day).alias("create_date"))
            .agg(F.count(F.lit(1)).alias("orders"), *[F.count_if(name).alias(name) for name in reached])
            .select("*", *[(F.col(name) / F.col("orders")).alias(f"{name}_share") for name in reached]))


def order_status_mix(state: DataFrame) -> DataFrame:
    """Current orders and plain-decimal amounts per creation day and status."""
    ct = F.col("create_time")
    prefix = F.substring(ct, 1, 10)
    create_date = F.when(F.coalesce(ct.rlike(DATE_PREFIX_PATTERN), F.lit(False))
                         & F.try_to_date(prefix, "yyyy-MM-dd").isNotNull(), prefix)
    amount = F.when(plain_amount(F.col("total_amount")),
                    F.col("total_amount").try_cast(AMOUNT_TYPE))
    return (state.groupBy(create_date.alias("create_date"), "order_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum(amount), F.lit(0).cast("decimal(26,2)")).alias("amount")))


def time_to_pay_by_day(history: DataFrame) -> DataFrame:
    """Seconds from first '1001' (new) to first '1002' (paid) per order, summarised
    per UTC day of the '1001' time."""
    status = F.col("order_status")
    per_order = (history.where(status.isin(ORDER_STATUS_NEW, ORDER_STATUS_PAID))
                 .groupBy("id")
                 .agg(F.min(F.when(status == ORDER_STATUS_NEW, F.col("first_at"))).alias("created"),
                      F.min(F.when(status == ORDER_STATUS_PAID, F.col("first_at"))).alias("paid"))
                 .where(F.col("created").isNotNull() & F.col("paid").isNotNull()))
    wait = (F.unix_micros("paid") - F.unix_micros("created")) / F.lit(1_000_000.0)
    return (per_order.select(F.to_date("created").alias("day"), wait.alias("wait"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("paid_orders"), F.avg("wait").alias("avg_wait"),
                 F.max("wait").alias("max_wait")))


PAYMENT_TABLE = "payment_info"


def payments(entries: DataFrame) -> DataFrame:
    """Payments that name their order, as inserted."""
    return (row_images(entries, PAYMENT_TABLE, (INSERT,), ["id", "order_id", "total_amount"])
            .where(F.coalesce(F.col("order_id") != "", F.lit(False))))


def payment_reconciliation(state: DataFrame, paid: DataFrame) -> DataFrame:
    """Every order next to its payments, with what doesn't fit.

    ``outcome`` is ``no_order`` (payments only), ``unpaid``, ``unreadable`` (an amount that is
    no plain decimal), ``matched``, ``underpaid`` or ``overpaid``.
    """
    amount = F.when(plain_amount(F.col("total_amount")), F.col("total_amount").try_cast(AMOUNT_TYPE))
    orders = state.select(F.col("id").alias("order_id"), "order_status", amount.alias("order_amount"), F.lit(True).alias("known"))
    sums = paid.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.when(F.count(amount) == F.count(F.lit(1)), F.sum(amount)).cast("decimal(26,2)").alias("paid_amount"))
    outcome = (F.when(F.col("known").isNull(), "no_order").when(F.col("payments").isNull(), "unpaid")
               .when(F.col("order_amount").isNull() | F.col("paid_amount").isNull(), "unreadable")
               .when(F.col("order_amount") == F.col("paid_amount"), "matched")
               .when(F.col("paid_amount") < F.col("order_amount"), "underpaid").otherwise("overpaid"))
    return orders.join(sums, "order_id", "full_outer").select(
        "order_id", "order_status", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"), "order_amount", "paid_amount",
        outcome.alias("outcome"))


# ---------------------------------------------------------------- order metrics


def _money_sum(c: str = "total_amount") -> Column:
    return F.sum(c).cast("decimal(26,2)")


def order_amount_by_day(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("amount")))


def order_amount_by_hour(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("create_date", "create_hour")
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("amount")))


def sales_by_province(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("create_date", "province_id")
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("amount")))


def province_share_by_day(by_province: DataFrame) -> DataFrame:
    """Each province's percentage of the day's amount; null when the day sums to 0.

    The per-day total is a second small aggregate joined back, so no window has
    to gather a day's provinces in one task.
    """
    totals = by_province.groupBy("create_date").agg(F.sum("amount").alias("_day_total"))
    share = F.when(F.col("_day_total") != 0,
                   F.lit(100.0) * F.col("amount").cast("double") / F.col("_day_total").cast("double"))
    return (by_province.join(totals, "create_date")
            .select("create_date", "province_id", "amount", share.alias("share")))


def payment_way_mix(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("create_date", "payment_way")
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("amount")))


def repeat_buyers(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    return (orders.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("amount"),
                 F.min("create_time").alias("first_order"), F.max("create_time").alias("last_order"))
            .where(F.col("orders") >= min_orders))


def order_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per creation day.

    ``percentile_approx`` keeps a mergeable quantile summary per task, with rank
    error at most 1/``accuracy`` of the day's count.
    """
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("create_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------- accounts


def user_level_changes(entries: DataFrame) -> DataFrame:
    """user_info insert and update images with a decimal integer id."""
    images = row_images(entries, USER_TABLE, (INSERT, UPDATE), ["id", "user_level"])
    return (images.where(F.coalesce(F.col("id").rlike(r"^-?[0-9]+\z"), F.lit(False)))
            .withColumn("user_id", F.col("id").try_cast("bigint"))
            .where(F.col("user_id").isNotNull()))


def user_level_merge(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Each account's current level: the last change after the snapshot, else the
    snapshot's level."""
    last = latest_per_key(changes, "user_id", CHANGE_ORDER, ["user_id", "user_level"] + CHANGE_ORDER)
    snap = snapshot.select("user_id", F.col("user_level").alias("snap_level"),
                           F.lit(True).alias("in_snapshot"))
    merged = snap.join(last, "user_id", "full_outer")
    return merged.select(
        "user_id",
        F.when(F.col("executed_at").isNotNull(), F.col("user_level"))
         .otherwise(F.col("snap_level")).alias("user_level"),
        F.col("executed_at").alias("updated_at"),
        F.coalesce(F.col("in_snapshot"), F.lit(False)).alias("in_snapshot"))
