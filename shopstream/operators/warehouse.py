"""Warehouse builds from order lines: daily sale detail, category roll-ups, integrity checks.

Order lines are the largest warehouse input.  Each build first collapses lines
to the grain it needs with a map-side partial aggregate, and only then joins
the order, account and catalogue dimensions.  Joins are plain equi-joins;
adaptive execution turns a join into a broadcast only after measuring the
smaller side at run time, and splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.sales import age_number

SALE_DETAIL_BUILD_COLUMNS = [
    "dt", "user_id", "sku_id", "user_gender", "user_age", "user_level", "order_price", "sku_name",
    "sku_tm_id", "sku_category1_id", "sku_category2_id", "sku_category3_id", "sku_category3_name",
    "spu_id", "sku_num", "order_count", "order_amount",
]


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with identical reloads removed."""
    return order_lines.distinct()


def whole_years(birthday: Column, day: Column) -> Column:
    """Completed years from ``birthday`` to ``day`` (both DATE): the year difference,
    less one when the birthday's month and day have not come yet that year."""
    before = ((F.month(day) < F.month(birthday))
              | ((F.month(day) == F.month(birthday)) & (F.dayofmonth(day) < F.dayofmonth(birthday))))
    return (F.year(day) - F.year(birthday) - F.when(before, 1).otherwise(0)).cast("int")


def build_sale_detail(order_lines: DataFrame, orders: DataFrame, users: DataFrame,
                      skus: DataFrame) -> DataFrame:
    """Daily quantity, distinct orders and amount per (dt, user_id, sku_id), with
    account and product attributes; lines without an order, account or product
    are dropped.

    Lines are first summed per (order_id, sku_id), so every later row is one
    order of one product and ``order_count`` is a plain row count.
    """
    per_order_sku = (distinct_lines(order_lines)
                     .groupBy("order_id", "sku_id")
                     .agg(F.sum("sku_num").alias("sku_num"),
                          F.sum(F.col("order_price") * F.col("sku_num")).alias("amount")))
    order_keys = orders.select(F.col("id").try_cast("bigint").alias("order_id"),
                               F.col("create_date").alias("dt"),
                               F.col("user_id").try_cast("bigint").alias("user_id"))
    with_order = per_order_sku.join(order_keys, "order_id")
    daily = (with_order.groupBy("dt", "user_id", "sku_id")
             .agg(F.sum("sku_num").cast("bigint").alias("sku_num"),
                  F.count(F.lit(1)).alias("order_count"),
                  F.sum("amount").cast("decimal(26,2)").alias("order_amount")))
    user_cols = users.select("user_id", F.col("gender").alias("user_gender"), "birthday",
                             "user_level")
    sku_cols = skus.select("sku_id", F.col("price").alias("order_price"), "sku_name",
                           F.col("tm_id").alias("sku_tm_id"),
                           F.col("category1_id").alias("sku_category1_id"),
                           F.col("category2_id").alias("sku_category2_id"),
                           F.col("category3_id").alias("sku_category3_id"),
                           F.col("category3_name").alias("sku_category3_name"), "spu_id")
    joined = daily.join(user_cols, "user_id").join(sku_cols, "sku_id")
    text_ids = ["user_id", "sku_id", "sku_tm_id", "sku_category1_id", "sku_category2_id",
                "sku_category3_id", "spu_id"]
    out = joined.withColumn("user_age", whole_years(F.col("birthday"), F.to_date("dt")))
    return out.select(*[F.col(c).cast("string").alias(c) if c in text_ids else F.col(c)
                        for c in SALE_DETAIL_BUILD_COLUMNS])


def category_revenue_rollup(order_lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per day rolled up over category levels 3, 2, 1
    and the day total (level 0), with the finer ids null on coarser levels.

    Lines are aggregated to (day, category path) first, so the grouping-set
    expansion only copies one row per path and day.
    """
    lines = distinct_lines(order_lines).join(
        skus.select("sku_id", "category1_id", "category2_id", "category3_id"), "sku_id")
    base = (lines.groupBy(F.to_date("create_time").alias("day"),
                          "category1_id", "category2_id", "category3_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sku_num").alias("quantity"),
                 F.sum(F.col("order_price") * F.col("sku_num")).alias("revenue")))
    rolled = base.groupingSets(
        [["day", "category1_id", "category2_id", "category3_id"],
         ["day", "category1_id", "category2_id"], ["day", "category1_id"], ["day"]],
        "day", "category1_id", "category2_id", "category3_id",
    ).agg(F.sum("lines").cast("bigint").alias("lines"),
          F.sum("quantity").cast("bigint").alias("quantity"),
          F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
          F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select("day", level.cast("int").alias("level"), "category1_id", "category2_id",
                         "category3_id", "lines", "quantity", "revenue")


def orphan_order_lines(order_lines: DataFrame, orders: DataFrame, skus: DataFrame) -> DataFrame:
    """Distinct lines whose order (``no_order``) or product (``no_sku``) is unknown."""
    lines = distinct_lines(order_lines).select("detail_id", "order_id", "sku_id")
    order_ids = (orders.select(F.col("id").try_cast("bigint").alias("order_id"))
                 .where(F.col("order_id").isNotNull()).distinct()
                 .withColumn("_has_order", F.lit(True)))
    sku_ids = skus.select("sku_id").distinct().withColumn("_has_sku", F.lit(True))
    flagged = lines.join(order_ids, "order_id", "left").join(sku_ids, "sku_id", "left")
    reason = (F.when(F.col("_has_order").isNull(), F.lit("no_order"))
              .when(F.col("_has_sku").isNull(), F.lit("no_sku")))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("detail_id", "order_id", "sku_id", "reason"))


def sale_detail_quality(sales: DataFrame) -> DataFrame:
    """Per warehouse day: rows, unusable ages, ages over 100, missing names and
    genders, and repeated loads (rows minus distinct rows)."""
    copies = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_copies"))
    age = F.col("user_age")
    bad_age = age_number(age).isNull()
    number = age_number(age)
    whole = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))
    over_100 = F.coalesce(whole > 100, F.lit(False))

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_copies")).otherwise(0)).cast("bigint")

    return (copies.groupBy("dt")
            .agg(F.sum("_copies").cast("bigint").alias("rows"),
                 rows_where(bad_age).alias("bad_age"),
                 rows_where(over_100).alias("age_over_100"),
                 rows_where(F.col("sku_name").isNull()).alias("null_name"),
                 rows_where(F.col("user_gender").isNull()).alias("null_gender"),
                 (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated")))
