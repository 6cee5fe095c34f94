from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shopstream.llm import shingle_join
from tests.llm.rows import ODD_TEXTS, documents


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label)]


def test_equals_brute_force(spark, scratch):
    draw = random.Random(3)
    words = lambda n: [f"w{draw.randint(0, 3000)}" for _ in range(n)]
    common = words(60)
    texts = [*ODD_TEXTS, "Four words are here", "four WORDS are\there"]
    for _ in range(25):  # near copies by steps that may lead out of reach of the first one
        own = words(draw.choice([5, 8, 30, 120, 400]))
        for _ in range(draw.randint(1, 12)):
            texts.append(" ".join(own))
            own = list(own)
            for _ in range(draw.randint(0, 3)):
                own[draw.randrange(len(own))] = f"n{draw.random()}"
    texts += [" ".join(common + words(draw.randint(5, 30))) for _ in range(60)]
    draw.shuffle(texts)
    documents(spark, texts).repartition(3).write.parquet(f"{scratch}/t.parquet")
    rows = shingle_join.near_duplicate_groups(spark.read.parquet(f"{scratch}/t.parquet")).select(
        "row.doc_id", "row.ids", "n_shingles", "component_id", "kept").collect()
    want = brute_force(texts)
    assert len(rows) == len(texts) and {r.ids for r in rows} == {"clash"}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == dict(enumerate(want))
    assert sorted(r.doc_id for r in rows if r.kept) == sorted({label for _, label in want})


def test_null_and_repeated_ids(spark, scratch):
    text = "one two three four five six"
    documents(spark, [text, text, text, None, "other"], [7, 7, None, None, None]).write.parquet(f"{scratch}/t.parquet")
    rows = shingle_join.near_duplicate_groups(spark.read.parquet(f"{scratch}/t.parquet")).collect()
    assert sorted((r.component_id or 0, r.kept) for r in rows) == [(0, True), (0, True), (7, False), (7, False), (7, True)]


def test_no_documents(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/t.parquet")
    found = shingle_join.near_duplicate_groups(spark.read.parquet(f"{scratch}/t.parquet"))
    assert found.where(F.lit(True)).count() == 0
