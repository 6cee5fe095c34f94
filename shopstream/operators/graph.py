"""Connected components of the account-device graph.

Accounts and devices are linked when some launch or action carries both.  Two
accounts share a cluster when a path of such links joins them; the cluster id is
the smallest account id.

The components come from min-label propagation with pointer jumping, as a
short driver loop of DataFrame joins and aggregates (one iteration per loop):

1. each device takes the smallest label of its accounts (``groupBy(mid).min``);
2. each account takes the smallest label of its devices and its own;
3. each account then jumps to the label of its label (``L(u) := L(L(u))``),
   which halves the remaining distance, so the loop ends after a number of
   iterations logarithmic in the cluster diameter.

Every step is a hash aggregate with a map-side partial ``min`` or an equi-join,
so a device shared by a third of all accounts is merged map-side instead of
landing in one task.  Lineage is cut with ``checkpoint()`` each iteration,
into the session's checkpoint folder, so a lost executor recomputes at most one
iteration.  The loop touches only a change count on the driver, never the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import checkpoint_root


def account_device_links(*frames: DataFrame) -> DataFrame:
    """Distinct (uid, mid) links from any frames with those columns."""
    links = None
    for df in frames:
        part = df.select("uid", "mid")
        links = part if links is None else links.unionByName(part)
    return links.where(F.col("uid").isNotNull() & F.col("mid").isNotNull()).distinct()


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def account_clusters(links: DataFrame) -> DataFrame:
    """One row per uid: ``cluster_id`` (smallest uid of its cluster), ``accounts``
    and ``devices`` of the cluster."""
    links = _checkpointed(links)
    labels = _checkpointed(links.select("uid").distinct().withColumn("label", F.col("uid")))
    changed = 1
    while changed:
        device_label = (links.join(labels, "uid")
                        .groupBy("mid").agg(F.min("label").alias("label")))
        via_devices = (links.join(device_label, "mid")
                       .groupBy("uid").agg(F.min("label").alias("via")))
        stepped = (labels.join(via_devices, "uid", "left")
                   .select("uid", F.col("label").alias("old"),
                           F.least("label", F.coalesce("via", "label")).alias("label")))
        parent = stepped.select(F.col("uid").alias("label"), F.col("label").alias("grand"))
        jumped = _checkpointed(
            stepped.join(parent, "label", "left")
            .select("uid", "old", F.least("label", F.coalesce("grand", "label")).alias("label")))
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("uid", "label")

    accounts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("accounts"))
    devices = (links.join(labels, "uid").select("label", "mid").distinct()
               .groupBy("label").agg(F.count(F.lit(1)).alias("devices")))
    return (labels.join(accounts, "label").join(devices, "label")
            .select("uid", F.col("label").alias("cluster_id"), "accounts", "devices"))
