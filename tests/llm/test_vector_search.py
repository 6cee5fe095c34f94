from __future__ import annotations

import math
import random

import pytest

from shopstream.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute_force(rows, k=5):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in {i: v for i, v in usable if i % 50 == 0}.items():
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_matches_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "SHARD", 300)
    monkeypatch.setattr(vector_search, "BLOCK", 7)
    draw = random.Random(8)
    middles = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, [round((m + draw.gauss(0, spread)) * 64) / 256 for m in draw.choice(middles)]) for i in range(900)]
    rows += [(900, None), (950, []), (901, [None, 1.0]), (902, [float("nan")]), (903, [float("inf")]), (904, [1.0]), (None, [1.0]),
             (905, rows[50][1]), (905, rows[50][1]), (1000, [0.0] * 12)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    got = vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert {tuple(r) for r in got} == brute_force(rows) and len(got) == 5 * 20


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0], 0), (50, [2.0], 0)], SCHEMA)
    assert {tuple(r) for r in vector_search.top_matches(two, two).collect()} == {(0, 1, 50, 131072), (50, 1, 0, 131072)}
    assert vector_search.top_matches(two.limit(0), two).count() == 0
    assert vector_search.top_matches(two, two.limit(0)).count() == 0
