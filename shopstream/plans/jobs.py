"""Job runs over landed tables: each function replays a topic or the change log through
its streaming job (``availableNow`` trigger, so it processes everything and
stops), or runs a batch export or backfill, then reads the job's table back.

Outputs go to a fresh folder under the session's checkpoint folder
(``spark.checkpoint.dir``), so a run never touches another run's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.operators import actions as A
from shopstream.operators import launches as L
from shopstream.operators import orders as O
from shopstream.operators import sales as S
from shopstream.operators import search_index as I
from shopstream.plans import search
from shopstream.plans.activity import deliveries
from shopstream.plans.engagement import action_deliveries
from shopstream.session import work_dir
from shopstream.sources.tables import ACTION_TOPIC, LAUNCH_TOPIC, read_table, table_path
from shopstream.sources.topics import read_changelog, read_log_posts, read_topic
from shopstream.streaming import active_accounts as AA
from shopstream.streaming import alerts as AJ
from shopstream.streaming import dau as DJ
from shopstream.streaming import ingest as IJ
from shopstream.streaming import order_history as HJ
from shopstream.streaming import orders as OJ
from shopstream.streaming import publish as PJ

AVAILABLE_NOW = {"availableNow": True}
BACKFILL_FIRST_DAY = "2025-06-10"
BACKFILL_LAST_DAY = "2025-06-12"


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def run_dau_job(spark: SparkSession, data_dir: str) -> str:
    """Replay the start topic through the DAU job; returns the run folder."""
    wd = work_dir(spark, "dau_job")
    stream = read_topic(spark, table_path(data_dir, LAUNCH_TOPIC))
    _finish(DJ.dau_job(spark, stream, f"{wd}/dau", f"{wd}/checkpoint", f"{wd}/quarantine",
                       changes=f"{wd}/changes", trigger=AVAILABLE_NOW))
    return wd


def dau_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final DAU table after the whole start topic went through the streaming job."""
    wd = run_dau_job(spark, data_dir)
    return DJ.read_dau(spark, f"{wd}/dau").select(*L.LAUNCH_COLUMNS)


def dau_live_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DAU job's change feed: per batch, the daily rows that were new or replaced."""
    wd = run_dau_job(spark, data_dir)
    return (spark.read.parquet(f"{wd}/changes")
            .select("batch_id", "change", *L.LAUNCH_COLUMNS))


def run_order_job(spark: SparkSession, data_dir: str) -> str:
    wd = work_dir(spark, "order_job")
    stream = read_changelog(spark, table_path(data_dir, "binlog_entries"))
    _finish(*OJ.order_job(spark, stream, f"{wd}/orders", f"{wd}/checkpoint", f"{wd}/rejects",
                          hourly=f"{wd}/hourly", trigger=AVAILABLE_NOW))
    return wd


def order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final masked order table after the whole change log went through the job."""
    wd = run_order_job(spark, data_dir)
    return OJ.read_orders(spark, f"{wd}/orders")


def order_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly order totals kept current by the order job."""
    wd = run_order_job(spark, data_dir)
    return OJ.read_hourly(spark, f"{wd}/hourly").select("create_date", "create_hour", "orders", "amount")


def coupon_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final alert table after the whole event topic went through the alert job."""
    wd = work_dir(spark, "coupon_alert_job")
    stream = read_topic(spark, table_path(data_dir, ACTION_TOPIC))
    _finish(AJ.coupon_alert_job(spark, stream, f"{wd}/alerts", f"{wd}/checkpoint",
                                f"{wd}/quarantine", f"{wd}/actions", trigger=AVAILABLE_NOW))
    return AJ.read_alerts(spark, f"{wd}/alerts")


def log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamped, routed posts after the whole post log went through the collector job."""
    wd = work_dir(spark, "log_ingest_job")
    stream = read_log_posts(spark, table_path(data_dir, "log_posts"))
    _finish(IJ.log_ingest_job(spark, stream, f"{wd}/archive", f"{wd}/topics", f"{wd}/quarantine",
                              f"{wd}/checkpoint", trigger=AVAILABLE_NOW))
    return IJ.read_published(spark, f"{wd}/topics")


def sale_detail_export(spark: SparkSession, data_dir: str, day: str = search.DAY) -> DataFrame:
    """Export one warehouse day to the searchable sale-detail table and read it back."""
    wd = work_dir(spark, "sale_detail_export")
    out = f"{wd}/sale_detail"
    schema = export_sale_detail(spark, read_table(spark, data_dir, search.SALES),
                                read_table(spark, data_dir, search.DICTIONARY), day, out)
    return spark.read.schema(schema).parquet(out).where(F.col("dt") == day).select(*S.SALE_DETAIL_COLUMNS, "tokens")


def export_sale_detail(spark: SparkSession, sales: DataFrame, dict_words: DataFrame, day: str | None,
                       out: str, index: str | None = None) -> StructType:
    """Write the day's typed, tokenized sale detail under ``dt=<day>``, replacing only
    that day; re-running leaves the same rows.  With ``index`` the day's search index is
    written there too.  No day means all days.  Returns the schema to read the table with."""
    from shopstream.functions.text import dictionary_words
    from shopstream.sources.sinks import write_partitions

    rows = S.sale_detail_rows(sales, dictionary_words(dict_words), day)
    write_partitions(rows, out, "dt")
    if index is not None:
        I.write_index(spark.read.schema(rows.schema).parquet(out).where(F.lit(day is None) | (F.col("dt") == day)), index)
    return rows.schema


def search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index of all warehouse days, as the export writes it."""
    wd = work_dir(spark, "search_index_job")
    export_sale_detail(spark, read_table(spark, data_dir, search.SALES), read_table(spark, data_dir, search.DICTIONARY),
                       None, f"{wd}/sale_detail", f"{wd}/index")
    return I.read_index(spark, f"{wd}/index").select("dt", "token", "user_id", "sku_id", "occurrences", "name_tokens", "copies")


def dau_backfill(spark: SparkSession, data_dir: str, first_day: str = BACKFILL_FIRST_DAY,
                 last_day: str = BACKFILL_LAST_DAY) -> DataFrame:
    """Rebuild chosen days of a DAU table in batch and read those days back."""
    wd = work_dir(spark, "dau_backfill")
    table = f"{wd}/dau"
    DJ.backfill_dau(spark, deliveries(spark, data_dir), table, first_day, last_day)
    return (DJ.read_dau(spark, table)
            .where(F.col("log_date").between(first_day, last_day)).select(*L.LAUNCH_COLUMNS))


def coupon_alert_backfill(spark: SparkSession, data_dir: str, first_day: str = BACKFILL_FIRST_DAY,
                          last_day: str = BACKFILL_LAST_DAY) -> DataFrame:
    """Recompute alerts of chosen days in batch, upsert them, and read them back."""
    wd = work_dir(spark, "coupon_alert_backfill")
    return AJ.backfill_alerts(spark, action_deliveries(spark, data_dir), f"{wd}/alerts", first_day,
                              last_day, f"{wd}/staging")


def alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alert summary over the alerts of the whole event topic (batch)."""
    return A.alerts_by_day(A.coupon_alerts(action_deliveries(spark, data_dir)))


def alert_emission_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert: when its qualifying coupon actions had arrived, when the five-second
    trigger would write it, and the delay from the window end."""
    arrived = A.first_arrivals(read_table(spark, data_dir, ACTION_TOPIC))
    return A.alert_emission_latency(A.coupon_alerts(arrived), arrived)


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each order after the change log went through the state job."""
    from shopstream.streaming import order_state as SJ

    wd = work_dir(spark, "order_current_state")
    stream = read_changelog(spark, table_path(data_dir, "binlog_entries"))
    _finish(SJ.order_state_job(spark, stream, f"{wd}/state", f"{wd}/checkpoint",
                               trigger=AVAILABLE_NOW))
    return SJ.current_orders(SJ.read_states(spark, f"{wd}/state"))


def change_log_publish_job(spark: SparkSession, data_dir: str, schemas: tuple[str, ...] = ("shopdb",)) -> DataFrame:
    """Every row inserted into the subscribed databases, as published on the topic of its table."""
    wd = work_dir(spark, "change_log_publish_job")
    stream = read_changelog(spark, table_path(data_dir, "binlog_entries"))
    _finish(PJ.change_log_publish_job(spark, stream, f"{wd}/topics", f"{wd}/checkpoint", list(schemas), trigger=AVAILABLE_NOW))
    return PJ.read_messages(spark, f"{wd}/topics")


def order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all orders after the change log went through the history job."""
    wd = work_dir(spark, "order_history_job")
    stream = read_changelog(spark, table_path(data_dir, "binlog_entries"))
    _finish(HJ.order_history_job(spark, stream, f"{wd}/history", f"{wd}/checkpoint", trigger=AVAILABLE_NOW))
    return HJ.read_history(spark, f"{wd}/history")


def active_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active accounts from the summaries that the job stored."""
    wd = work_dir(spark, "active_accounts_job")
    stream = read_topic(spark, table_path(data_dir, LAUNCH_TOPIC))
    _finish(AA.active_accounts_job(spark, stream, f"{wd}/summaries", f"{wd}/checkpoint", trigger=AVAILABLE_NOW))
    return AA.active_accounts(AA.read_summaries(spark, f"{wd}/summaries"))


def build_sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse build written partitioned by dt (covered days replaced), read back."""
    from shopstream.sources.sinks import write_partitions

    wd = work_dir(spark, "build_sale_detail")
    rows = search.build_sale_detail(spark, data_dir)
    write_partitions(rows, f"{wd}/sale_detail", "dt")
    return spark.read.schema(rows.schema).parquet(f"{wd}/sale_detail").select(*search.W.SALE_DETAIL_BUILD_COLUMNS)


def user_level_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged account levels, published as a new version of the account table."""
    import uuid

    from shopstream.plans import orders as order_plans
    from shopstream.sources.sinks import read_current, replace_atomically

    wd = work_dir(spark, "user_level_merge")
    replace_atomically(spark, order_plans.user_level_merge(spark, data_dir), f"{wd}/accounts",
                       uuid.uuid4().hex)
    return read_current(spark, f"{wd}/accounts")
