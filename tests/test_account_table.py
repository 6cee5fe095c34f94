"""The account table: levels after changes, and versions that replace each other at once."""

from __future__ import annotations

import datetime as dt

from shopstream.operators import orders as O
from shopstream.sources.tables import BINLOG_SCHEMA


def test_last_change_wins_over_the_snapshot(spark):
    when = lambda hour: dt.datetime(2025, 6, 2, hour, tzinfo=dt.timezone.utc)
    entry = lambda pos, kind, hour, *rows: ("bin.1", pos, "ROWDATA", "shopdb", "user_info", kind, when(hour), list(rows))
    log = [entry(1, "UPDATE", 9, {"id": "1", "user_level": "2"}), entry(2, "UPDATE", 10, {"id": "1", "user_level": "3"}),
           entry(3, "INSERT", 11, {"id": "9", "user_level": "1"}, {"id": "x", "user_level": "1"}), entry(4, "DELETE", 12, {"id": "2", "user_level": "7"})]
    snapshot = spark.createDataFrame([(1, "1"), (2, "5")], "user_id long, user_level string")
    rows = O.user_level_merge(snapshot, O.user_level_changes(spark.createDataFrame(log + log[:1], BINLOG_SCHEMA))).collect()
    assert sorted((r.user_id, r.user_level, r.updated_at is None, r.in_snapshot) for r in rows) == [
        (1, "3", False, True), (2, "5", True, True), (9, "1", False, False)]
