"""Keyed and versioned tables: repeatable merges and atomic replacement."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstream.operators import orders as O
from shopstream.streaming import order_state as SJ
from tests.compare import normalized


def test_order_state_merge_is_order_free_and_repeatable(spark, sf001, scratch):
    changes = O.order_changes(spark.read.parquet(f"{sf001}/binlog_entries.parquet")).cache()
    late, early = changes.where(F.col("log_pos") % 2 == 0), changes.where(F.col("log_pos") % 2 == 1)
    table = f"{scratch}/state"
    for i, part in enumerate([late, early, late]):
        SJ.merge_order_changes(spark, part, table, f"{scratch}/stage{i}", max_files=1)
    got = SJ.current_orders(SJ.read_states(spark, table))
    assert normalized(got.collect()) == normalized(O.order_current_state(changes).collect())
