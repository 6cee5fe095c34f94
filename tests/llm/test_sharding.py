from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from shopstream.llm import sharding
from tests.llm.rows import ODD_TEXTS, documents


def test_growth_moves_rows_only_into_the_new_shard(spark):
    tree = sharding.even_tree(40)
    assert sorted(s for region in tree for rack in region for s in rack) == list(range(40))
    rows = spark.range(40_000).select(sharding.shard_of(F.col("id"), tree).alias("a"),
                                      sharding.shard_of(F.col("id"), sharding.grown(tree, 40)).alias("b")).toPandas()
    assert (rows.b[rows.a != rows.b] == 40).all()
    assert 800 < (rows.b == 40).sum() < 1160
    assert rows.a.value_counts().between(820, 1180).all() and rows.a.nunique() == 40


def test_one_shard_more_by_the_parameter_moves_rows_only_into_it(spark, scratch):
    documents(spark, ["text"] * 4000).write.parquet(f"{scratch}/documents.parquet")
    for shards in (1, 7, 39, 40, 41):
        before, after = (sharding.sharded_documents(spark, scratch, n).toPandas().set_index("doc_id").sort_index() for n in (shards, shards + 1))
        assert (before.grown_shard == after.shard).all()
        assert (after.shard[before["shard"] != after["shard"]] == shards).all()
        assert after.shard.value_counts().between(0.5 * 4000 / (shards + 1), 1.5 * 4000 / (shards + 1)).all()
        assert after.shard.nunique() == shards + 1


def test_changed_weight_moves_rows_only_out_of_its_subtree(spark):
    before, after = [[{0: 1, 1: 1}, {2: 1}], [{3: 2}]], [[{0: 1, 1: 1}, {2: 1}], [{3: 1}]]
    rows = spark.range(20_000).select(sharding.shard_of(F.col("id"), before).alias("a"),
                                      sharding.shard_of(F.col("id"), after).alias("b")).toPandas()
    assert (rows.a[rows.a != rows.b] == 3).all()
    assert 7500 < (rows.a == 3).sum() < 8500


def test_slots_have_no_gaps_and_sizes_count_bytes(spark, scratch):
    texts = ODD_TEXTS * 20
    documents(spark, texts, [None, 1, 1, *range(3, len(texts))]).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    rows = sharding.sharded_documents(spark, scratch).toPandas()
    assert len(rows) == len(texts)
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    want = sorted((len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t in texts)
    assert sorted(zip(rows["size"], rows.text_crc32)) == want


def test_no_documents(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert sharding.sharded_documents(spark, scratch).count() == 0
