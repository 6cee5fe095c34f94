"""Sharding by a weighted hash tree of regions, racks and shards.

At each level every child of the chosen node draws an exponential variate from the row's key
and the child's number, at the rate of its weight, and the earliest draw wins.  A node is thus
chosen in proportion to its weight, and a changed weight moves rows only into or out of its
own subtree.  A shard added in a region of its own leaves all other weights as they were, so
rows move only into that shard.

The trees for all shard counts grow from one base in this way.  For fewer shards than the base
has, the rows of the last shard are dealt evenly to those before it, shard by shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.staging import corpus_table, staged

#: Shards of the tree that all larger ones grow from; another number moves rows between shards.
BASE = 40

#: A region is a list of racks, a rack a dictionary from shard number to weight.
Tree = list[list[dict[int, float]]]


def even_tree(shards: int, regions: int = 4, racks: int = 2) -> Tree:
    """``shards`` equal shards dealt in runs over the racks of all regions."""
    places = regions * racks
    cuts = [shards * i // places for i in range(places + 1)]
    each = [{s: 1.0 for s in range(a, b)} for a, b in zip(cuts, cuts[1:])]
    tree = [[rack for rack in each[r * racks:(r + 1) * racks] if rack] for r in range(regions)]
    return [region for region in tree if region]


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return [*tree, [{shard: weight}]]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of each key; it depends on the key and the tree alone.  Null is a key too."""
    racks = [rack for region in tree for rack in region]
    first, levels = 0, [[], [], []]
    for region in tree:
        levels[1].append([(first + i, sum(rack.values())) for i, rack in enumerate(region)])
        levels[0].append((len(levels[0]), sum(w for _, w in levels[1][-1])))
        first += len(region)
    levels[2] = [sorted(rack.items()) for rack in racks]

    def nodes(children: list[tuple[int, float]]) -> Column:
        return F.array(*[F.struct(F.lit(n).alias("node"), F.lit(float(w)).alias("weight")) for n, w in children])

    def earliest(children: Column, level: int) -> Column:
        def draw(child: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["node"]), 11)
            return F.struct((-F.ln((bits + 0.5) / float(1 << 53)) / child["weight"]).alias("draw"), child["node"].alias("node"))
        return F.array_min(F.transform(children, draw))["node"]

    region = earliest(nodes(levels[0]), 0)
    rack = earliest(F.element_at(F.array(*map(nodes, levels[1])), region + 1), 1)
    return earliest(F.element_at(F.array(*map(nodes, levels[2])), rack + 1), 2)


def shard_among(key: Column, shards: int) -> Column:
    """The shard of each key among ``shards`` equal ones; with one more, rows move only into that one."""
    tree = even_tree(BASE)
    for shard in range(BASE, shards):
        tree = grown(tree, shard)

    def without(shard: Column, last: Column) -> Column:
        return F.when(shard == last, F.pmod(F.xxhash64(key, F.lit(3), last), last).cast("int")).otherwise(shard)

    chosen = shard_of(key, tree)
    return chosen if shards >= BASE else F.aggregate(F.sequence(F.lit(BASE - 1), F.lit(shards), F.lit(-1)), chosen, without)


def with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``slot``.

    Rows are numbered within the task that wrote them, after the rows of earlier tasks, so no
    task holds a whole shard.  ``placed`` must not have a column named ``task``.
    """
    stored = staged(placed.withColumn("task", F.spark_partition_id()), "shards")
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("shard", "task").count().select(
        "shard", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "task").orderBy("doc_id"))
    return (stored.withColumn("number", number).join(offsets, ["shard", "task"])
            .withColumn("slot", F.col("before") + F.col("number") - 1).drop("task", "number", "before"))


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard among ``shards``, and its shard when one more is added.

    The document id and the shard count decide, so repeated ids stay together.  A null text has
    no bytes; each row adds 16 bytes to the size.
    """
    docs = corpus_table(spark, sf_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_among(F.col("doc_id"), shards).alias("shard"),
        shard_among(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
