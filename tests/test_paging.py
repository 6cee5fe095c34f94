"""Pages joined give every row once, by number and by continuation."""

from __future__ import annotations

import random

from shopstream.operators.paging import page_after, page_number

ORDER = ["-day", "id"]


def table(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["2025-06-01", "2025-06-02", "2025-06-03", None])) for i in range(47)] + [(None, "2025-06-02")]
    want = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0]))
    want = sorted(want, key=lambda r: r[1] or "", reverse=True)
    return spark.createDataFrame(rows, "id int, day string").repartition(3), want


def test_numbered_pages(spark):
    rows, want = table(spark)
    pages = [[tuple(r) for r in page_number(rows, ORDER, n, 10).collect()] for n in range(1, 7)]
    assert [len(p) for p in pages] == [10, 10, 10, 10, 8, 0]
    assert [r for p in pages for r in p] == [(i, *row) for i, row in enumerate(want, 1)]


def test_continued_pages(spark):
    rows, want = table(spark)
    found, last = [], None
    while page := page_after(rows, ORDER, last, 7).collect():
        found += map(tuple, page)
        last = page[-1].asDict()
    assert found == want
