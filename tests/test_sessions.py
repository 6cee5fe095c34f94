"""Visits against a search over every single event."""

from __future__ import annotations

import random

from shopstream.operators import sessions as V

MINUTE = 60_000
MIDNIGHT = 1_750_032_000_000  # 2025-06-16 00:00 UTC


def brute_force(events: list[tuple]) -> list[tuple]:
    out, last = [], None
    for mid, uid, ts, launches, actions, page in sorted(events, key=lambda e: e[:3]):
        if last != (mid, uid) or ts - out[-1][3] >= 30 * MINUTE:
            out.append([mid, uid, ts, ts, 0, 0, set()])
        last, visit = (mid, uid), out[-1]
        visit[3] = ts
        visit[4] += launches
        visit[5] += actions
        visit[6] |= {page} - {None}
    return sorted((*v[:6], len(v[6])) for v in out)


def test_equals_brute_force(spark):
    draw = random.Random(2)
    events = [("d", "edge", MIDNIGHT + t, 1, 0, None) for t in (0, 30 * MINUTE - 1, 60 * MINUTE - 2, 90 * MINUTE - 2)]
    events += [("d", "night", MIDNIGHT - MINUTE, 0, 1, "home"), ("d", "night", MIDNIGHT + MINUTE, 0, 1, "cart")]
    events += [("d", "busy", MIDNIGHT + draw.randrange(3000 * MINUTE), 0, 1, draw.choice(["a", "b", None])) for _ in range(4000)]
    for _ in range(1500):
        launch = draw.randint(0, 1)
        events.append((draw.choice("xy"), draw.choice("123456789"), MIDNIGHT + draw.randrange(-4000, 4000) * MINUTE,
                       launch, 1 - launch, None if launch else draw.choice(["a", "b", "c"])))
    draw.shuffle(events)
    rows = spark.createDataFrame(events, "mid string, uid string, ts long, launches int, actions int, page_id string")
    want = brute_force(events)
    assert sorted(map(tuple, V.app_sessions(rows).collect())) == want
    assert [v[3] - v[2] for v in want if v[1] == "night"] == [2 * MINUTE]
    assert len([v for v in want if v[1] == "edge"]) == 2


def test_no_events(spark):
    rows = spark.createDataFrame([], "mid string, uid string, ts long, launches int, actions int, page_id string")
    assert V.app_sessions(rows).count() == 0
