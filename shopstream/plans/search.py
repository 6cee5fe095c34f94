"""Sale-detail search queries: tokens, keyword hits, relevance, facets, breakdowns,
search demand over days, and warehouse sales summaries.

Search runs over the sale-detail rows of a day: the warehouse's daily sales
with typed columns and search tokens, exactly as the export job writes them.
The dictionary of custom words comes from the ``dict_words`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.text import contains_all, dictionary_words, keyword_tokens, with_tokens
from shopstream.operators import sales as S
from shopstream.operators import warehouse as W
from shopstream.plans.engagement import actions
from shopstream.sources.tables import read_table

SALES = "sale_daycount"
DICTIONARY = "dict_words"
DAY = "2025-06-15"
KEYWORD = "Zentra 耳机"


def custom_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The custom dictionary of the given tables."""
    return dictionary_words(read_table(spark, data_dir, DICTIONARY))


def day_rows(spark: SparkSession, data_dir: str, day: str, words: DataFrame) -> DataFrame:
    return S.sale_detail_rows(read_table(spark, data_dir, SALES), words, day)


def tokenize_sku_names(spark: SparkSession, data_dir: str) -> DataFrame:
    names = read_table(spark, data_dir, "sku_dim").select("sku_id", "sku_name")
    return with_tokens(names, "sku_name", custom_words(spark, data_dir)).drop("sku_name")


def keyword_match(spark: SparkSession, data_dir: str, day: str = DAY,
                  keyword: str = KEYWORD) -> DataFrame:
    words = custom_words(spark, data_dir)
    wanted = keyword_tokens(spark, keyword, words)
    return S.keyword_hits(day_rows(spark, data_dir, day, words), wanted).select(*S.SALE_DETAIL_COLUMNS)


def rank_by_relevance(spark: SparkSession, data_dir: str, day: str = DAY,
                      keyword: str = KEYWORD) -> DataFrame:
    words = custom_words(spark, data_dir)
    wanted = keyword_tokens(spark, keyword, words)
    return S.rank_by_relevance(spark, day_rows(spark, data_dir, day, words), wanted)


def terms_facet(spark: SparkSession, data_dir: str, day: str = DAY, keyword: str = KEYWORD,
                field: str = "sku_category3_name", size: int = 10) -> DataFrame:
    words = custom_words(spark, data_dir)
    wanted = keyword_tokens(spark, keyword, words)
    return S.terms_facet(S.keyword_hits(day_rows(spark, data_dir, day, words), wanted), field, size)


def hit_breakdown_share(spark: SparkSession, data_dir: str, day: str = DAY,
                        keyword: str = KEYWORD) -> DataFrame:
    words = custom_words(spark, data_dir)
    wanted = keyword_tokens(spark, keyword, words)
    hits = S.keyword_hits(day_rows(spark, data_dir, day, words), wanted)
    return S.breakdown_share(S.breakdown_counts(hits))


def sale_detail_search(spark: SparkSession, data_dir: str, day: str = DAY,
                       keyword: str = KEYWORD, page: int = 1, size: int = 20) -> DataFrame:
    """The full search answer: total, breakdowns and one page of hits."""
    words = custom_words(spark, data_dir)
    wanted = keyword_tokens(spark, keyword, words)
    return S.sale_detail_search(spark, day_rows(spark, data_dir, day, words), wanted, page, size)


def _name_groups(spark: SparkSession, data_dir: str, words: DataFrame) -> DataFrame:
    """Sale rows collapsed to (dt, sku_name): rows and exact amount.  All rows with
    one name share its tokens, so names are tokenized once per day."""
    sales = read_table(spark, data_dir, SALES)
    names = sales.groupBy("dt", "sku_name").agg(F.count(F.lit(1)).alias("rows"), F.sum("order_amount").alias("amount"))
    return with_tokens(names, "sku_name", words)


def keyword_hits_by_day(spark: SparkSession, data_dir: str, keyword: str = KEYWORD) -> DataFrame:
    words = custom_words(spark, data_dir)
    wanted = keyword_tokens(spark, keyword, words)
    hit = contains_all("tokens", wanted)
    return (_name_groups(spark, data_dir, words).groupBy("dt")
            .agg(F.coalesce(F.sum(F.when(hit, F.col("rows"))), F.lit(0)).cast("bigint").alias("hits"),
                 F.coalesce(F.sum(F.when(hit, F.col("amount"))).cast("double"),
                            F.lit(0.0)).alias("amount")))


def dictionary_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary word searched as a keyword, per day, in one join.

    Names and words are both exploded to their distinct tokens and joined on the
    token; a (word, name) pair is a hit when it matched every token of the word.
    """
    words = custom_words(spark, data_dir)
    searched = (with_tokens(read_table(spark, data_dir, DICTIONARY).select("word"), "word", words)
                .withColumn("wt", F.array_distinct("tokens"))
                .where(F.size("wt") > 0)
                .select("word", F.size("wt").alias("n_tokens"), F.explode("wt").alias("token")))
    names = _name_groups(spark, data_dir, words)
    name_tokens = names.select("dt", "sku_name", F.explode(F.array_distinct("tokens")).alias("token"))
    matched = (name_tokens.join(searched, "token")
               .groupBy("word", "n_tokens", "dt", "sku_name").agg(F.count(F.lit(1)).alias("m"))
               .where(F.col("m") == F.col("n_tokens")))
    return (matched.join(names.select("dt", "sku_name", "rows", "amount"), ["dt", "sku_name"])
            .groupBy("word", "dt")
            .agg(F.sum("rows").cast("bigint").alias("hits"),
                 F.sum("amount").cast("double").alias("amount")))


def sale_detail_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.sale_detail_quality(read_table(spark, data_dir, SALES))


def top_skus_by_amount(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` SKUs by exact sales amount per day (partial top-k per task before
    the per-day shuffle)."""
    per_sku = (read_table(spark, data_dir, SALES).groupBy("dt", "sku_id")
               .agg(F.sum("order_amount").cast("decimal(26,2)").alias("amount"),
                    F.sum("sku_num").cast("bigint").alias("quantity"),
                    F.count_distinct("user_id").alias("buyers")))
    order = Window.partitionBy("dt").orderBy(F.col("amount").desc(), F.col("sku_id").asc())
    return (per_sku.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("dt", "rank", "sku_id", "amount", "quantity", "buyers"))


def sales_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = S.typed_sale_rows(read_table(spark, data_dir, SALES))
    age = F.col("user_age")
    band = (F.when(age < 20, "under_20").when((age >= 20) & (age <= 29), "20_29")
            .when((age >= 30) & (age <= 100), "30_100").otherwise("other"))
    return (rows.groupBy("dt", "user_gender", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("sku_num").cast("bigint").alias("quantity"),
                 F.sum(F.col("order_amount").cast("decimal(16,2)")).cast("double").alias("amount")))


def item_engagement_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and item: engagement counts from actions next to quantity sold."""
    from shopstream.operators.actions import item_engagement

    engaged = item_engagement(actions(spark, data_dir))
    sold = (read_table(spark, data_dir, SALES)
            .groupBy(F.col("dt").alias("day"), F.col("sku_id").cast("string").alias("item_id"))
            .agg(F.sum("sku_num").cast("bigint").alias("sold")))
    both = engaged.join(sold, ["day", "item_id"], "full_outer")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
              ["clicks", "carts", "favors", "coupons", "sold"]}
    out = both.select("day", "item_id", *[v.alias(k) for k, v in counts.items()])
    return out.withColumn("cart_to_sale", F.when(F.col("carts") != 0,
                                                 F.col("sold") / F.col("carts")))


def build_sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    from shopstream.plans.orders import orders

    return W.build_sale_detail(read_table(spark, data_dir, "order_lines"), orders(spark, data_dir),
                               read_table(spark, data_dir, "user_dim"),
                               read_table(spark, data_dir, "sku_dim"))


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.category_revenue_rollup(read_table(spark, data_dir, "order_lines"),
                                     read_table(spark, data_dir, "sku_dim"))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from shopstream.plans.orders import orders

    return W.orphan_order_lines(read_table(spark, data_dir, "order_lines"), orders(spark, data_dir),
                                read_table(spark, data_dir, "sku_dim"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the warehouse
# summaries above return; tests compare them.

_DECIMAL_TEXT = "'-?[0-9]+([.][0-9]+)?'"

TOP_SKUS_BY_AMOUNT_SQL = """
WITH per_sku AS (
  SELECT dt, sku_id, CAST(sum(order_amount) AS DECIMAL(26, 2)) AS amount,
         CAST(sum(sku_num) AS BIGINT) AS quantity, count(DISTINCT user_id) AS buyers
  FROM sale_daycount GROUP BY dt, sku_id)
SELECT dt, rank, sku_id, amount, quantity, buyers FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY amount DESC, sku_id) AS INTEGER) AS rank
  FROM per_sku) r
WHERE rank <= 10"""

SALES_BY_AGE_GENDER_SQL = f"""
WITH typed AS (
  SELECT dt, user_gender, sku_num, order_amount,
         CASE WHEN regexp_full_match(user_age, {_DECIMAL_TEXT})
              THEN CAST(trunc(CAST(user_age AS DECIMAL(38, 10))) AS INTEGER) END AS age
  FROM sale_daycount)
SELECT dt, user_gender,
       CASE WHEN age < 20 THEN 'under_20' WHEN age BETWEEN 20 AND 29 THEN '20_29'
            WHEN age BETWEEN 30 AND 100 THEN '30_100' ELSE 'other' END AS band,
       count(*) AS rows, CAST(sum(sku_num) AS BIGINT) AS quantity,
       CAST(sum(order_amount) AS DOUBLE) AS amount
FROM typed GROUP BY ALL"""

SALE_DETAIL_QUALITY_SQL = f"""
WITH copies AS (SELECT *, count(*) AS n FROM sale_daycount GROUP BY ALL)
SELECT dt, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN user_age IS NULL OR NOT regexp_full_match(user_age, {_DECIMAL_TEXT})
                     THEN n ELSE 0 END) AS BIGINT) AS bad_age,
       CAST(sum(CASE WHEN regexp_full_match(user_age, {_DECIMAL_TEXT})
                      AND trunc(CAST(user_age AS DECIMAL(38, 10))) > 100 THEN n ELSE 0 END) AS BIGINT)
         AS age_over_100,
       CAST(sum(CASE WHEN sku_name IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_name,
       CAST(sum(CASE WHEN user_gender IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_gender,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM copies GROUP BY dt"""

CATEGORY_REVENUE_ROLLUP_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
joined AS (
  SELECT CAST(timezone('UTC', l.create_time) AS DATE) AS day, s.category1_id, s.category2_id,
         s.category3_id, l.sku_num, l.order_price
  FROM lines l JOIN sku_dim s USING (sku_id))
SELECT day,
       CAST(CASE grouping(category1_id, category2_id, category3_id)
              WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       category1_id, category2_id, category3_id, count(*) AS lines,
       CAST(sum(sku_num) AS BIGINT) AS quantity,
       CAST(sum(order_price * sku_num) AS DECIMAL(38, 2)) AS revenue
FROM joined
GROUP BY GROUPING SETS ((day, category1_id, category2_id, category3_id),
                        (day, category1_id, category2_id), (day, category1_id), (day))"""
