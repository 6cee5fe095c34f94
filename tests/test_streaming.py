"""Streaming jobs give the same tables as the batch operators, whatever the batch
sizes, and after a restart from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopstream.operators import actions as A
from shopstream.operators import collector as C
from shopstream.operators import launches as L
from shopstream.operators import orders as O
from shopstream.sources.topics import read_changelog, read_log_posts, read_topic
from shopstream.streaming import alerts as AJ
from shopstream.streaming import dau as DJ
from shopstream.streaming import ingest as IJ
from shopstream.streaming import orders as OJ
from tests.compare import normalized

ONE_FILE = {"maxFilesPerTrigger": "1"}
AVAILABLE_NOW = {"availableNow": True}


def _split(spark, table_path, key, parts, out):
    """Write a landed table as ``parts`` files ordered by ``key``; returns their folders."""
    df = spark.read.parquet(table_path)
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    folders = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(key) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(key) <= edges[i + 1])
        folder = os.path.join(out, f"part{i}")
        df.where(cond).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _land(spark, folders, source):
    """Move split parts into the watched folder (as a producer would land files)."""
    os.makedirs(source, exist_ok=True)
    for folder in folders:
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, name),
                          os.path.join(source, f"{os.path.basename(folder)}-{name}"))


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def test_dau_job_equals_batch_across_batches_and_restart(spark, sf001, scratch):
    parts = _split(spark, f"{sf001}/launch_topic.parquet", "record_id", 4, f"{scratch}/parts")
    source, table, ckpt = f"{scratch}/src", f"{scratch}/dau", f"{scratch}/ckpt"
    for chunk in (parts[:2], parts[2:]):
        _land(spark, chunk, source)
        stream = read_topic(spark, source, options=ONE_FILE)
        DJ.dau_job(spark, stream, table, ckpt, f"{scratch}/quarantine",
                   changes=f"{scratch}/changes", trigger=AVAILABLE_NOW,
                   max_files=2).awaitTermination()
    got = DJ.read_dau(spark, table).select(*L.LAUNCH_COLUMNS)
    expected = L.first_launch(L.parse_launches(spark.read.parquet(f"{sf001}/launch_topic.parquet")))
    _same(got, expected)
    changes = spark.read.parquet(f"{scratch}/changes")
    assert changes.select("batch_id").distinct().count() == 4
    assert changes.where("change = 'new'").count() == got.count()


def test_dau_merge_is_repeatable_and_compacts(spark, sf0001, scratch):
    launches = L.parse_launches(spark.read.parquet(f"{sf0001}/launch_topic.parquet"))
    first = L.first_launch(launches)
    table = f"{scratch}/dau"
    for batch_id in range(4):
        DJ.merge_dau(spark, first, table, f"{scratch}/stage", batch_id=batch_id, max_files=2)
    _same(DJ.read_dau(spark, table).select(*L.LAUNCH_COLUMNS), first)
    assert spark.read.parquet(table).count() <= 2 * first.count()


def test_order_job_equals_batch_across_batches_and_restart(spark, sf001, scratch):
    parts = _split(spark, f"{sf001}/binlog_entries.parquet", "log_pos", 3, f"{scratch}/parts")
    source, table, ckpt = f"{scratch}/src", f"{scratch}/orders", f"{scratch}/ckpt"
    for chunk in (parts[:1], parts[1:]):
        _land(spark, chunk, source)
        stream = read_changelog(spark, source, options=ONE_FILE)
        for q in OJ.order_job(spark, stream, table, ckpt, f"{scratch}/rejects",
                              hourly=f"{scratch}/hourly", trigger=AVAILABLE_NOW, max_files=1):
            q.awaitTermination()
    entries = spark.read.parquet(f"{sf001}/binlog_entries.parquet")
    got = OJ.read_orders(spark, table)
    _same(got, O.order_rows(entries))
    hourly = OJ.read_hourly(spark, f"{scratch}/hourly").select(
        "create_date", "create_hour", "orders", "amount")
    _same(hourly, O.order_amount_by_hour(O.order_rows(entries)))
    _same(OJ.read_rejects(spark, f"{scratch}/rejects"), O.order_rejects(O.order_inserts(entries)))


def test_alert_job_equals_batch_across_batches_and_restart(spark, sf001, scratch):
    parts = _split(spark, f"{sf001}/action_topic.parquet", "record_id", 3, f"{scratch}/parts")
    source, table, ckpt = f"{scratch}/src", f"{scratch}/alerts", f"{scratch}/ckpt"
    for chunk in (parts[:2], parts[2:]):
        _land(spark, chunk, source)
        stream = read_topic(spark, source, options=ONE_FILE)
        AJ.coupon_alert_job(spark, stream, table, ckpt, f"{scratch}/quarantine",
                            f"{scratch}/store", trigger=AVAILABLE_NOW,
                            preview_rows=0).awaitTermination()
    expected = A.coupon_alerts(A.parse_actions(spark.read.parquet(f"{sf001}/action_topic.parquet")))
    _same(AJ.read_alerts(spark, table), expected)


def test_alert_backfill_replaces_only_its_days(spark, sf001, scratch):
    actions = A.parse_actions(spark.read.parquet(f"{sf001}/action_topic.parquet"))
    table = f"{scratch}/alerts"
    everything = A.coupon_alerts(actions)
    AJ.backfill_alerts(spark, actions, table, "2025-06-01", "2025-06-30", f"{scratch}/s1")
    again = AJ.backfill_alerts(spark, actions, table, "2025-06-10", "2025-06-12", f"{scratch}/s2")
    in_range = everything.where(F.to_date(F.timestamp_millis("ts")).between("2025-06-10", "2025-06-12"))
    _same(again, in_range)
    _same(AJ.read_alerts(spark, table), everything)


def test_ingest_job_equals_batch_across_batches_and_restart(spark, sf001, scratch):
    parts = _split(spark, f"{sf001}/log_posts.parquet", "post_id", 2, f"{scratch}/parts")
    source, ckpt = f"{scratch}/src", f"{scratch}/ckpt"
    for chunk in (parts[:1], parts[1:]):
        _land(spark, chunk, source)
        stream = read_log_posts(spark, source, options=ONE_FILE)
        IJ.log_ingest_job(spark, stream, f"{scratch}/archive", f"{scratch}/topics",
                          f"{scratch}/quarantine", ckpt, trigger=AVAILABLE_NOW).awaitTermination()
    posts = spark.read.parquet(f"{sf001}/log_posts.parquet")
    routed = C.stamp_and_route(posts)
    expected = routed.where("accepted").select("post_id", "topic", "stamped", "log_date")
    _same(IJ.read_published(spark, f"{scratch}/topics"), expected)
    archived = spark.read.text(f"{scratch}/archive")
    assert archived.count() == expected.count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == routed.where("not accepted").count()
