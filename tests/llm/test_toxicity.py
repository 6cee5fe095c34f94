"""Texts and labels made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from pathlib import Path

from shopstream.llm import toxicity
from tests.llm.rows import ODD_TEXTS, documents


def test_learns_from_allowed_rows_and_knows_misspellings(spark, scratch):
    draw = random.Random(6)
    plain, rude = ["parcel", "kettle", "garden", "window", "lentil", "ribbon"], ["blockhead", "nitwit"]
    make = lambda toxic: " ".join(draw.choices(plain, k=20) + draw.choices(rude, k=4 * toxic))
    learned = [i for i in range(600) if zlib.crc32(str(i).encode()) % 3 != 1]
    toxic = {i: i % 4 == 0 for i in range(600)}
    extra = ["blokhead parcel garden nitwitt", "kettle window lentil", *ODD_TEXTS]
    documents(spark, [make(toxic[i]) for i in range(600)] + extra).write.parquet(f"{scratch}/documents.parquet")
    # Labels of the held-out third are wrong on purpose: learning from them would show.
    labels = [(i, 0, int(toxic[i] if i in set(learned) else not toxic[i])) for i in range(600)] + [(None, 0, 1), (5, 0, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = {r.doc_id: r for r in toxicity.scored_documents(spark, scratch).collect()}
    assert len(rows) == 600 + len(extra) and all(0 <= r.score <= 1 for r in rows.values())
    assert {i for i in range(600) if not rows[i].held_out} == set(learned)
    assert sum(rows[i].predicted == toxic[i] for i in range(600)) > 590
    assert rows[600].predicted == 1 and rows[601].predicted == 0


def test_without_labels_nothing_is_toxic(spark, scratch):
    documents(spark, ["a", None]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert [r.predicted for r in toxicity.scored_documents(spark, scratch).collect()] == [0, 0]


def resident_mb() -> float:
    return int(re.search(r"VmRSS:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def test_training_leaves_no_memory_behind(spark):
    draw = random.Random(8)
    pool = ["".join(draw.choices("abcdefghijklmnopqrst", k=8)) for _ in range(20_000)]
    docs = spark.createDataFrame([(i, " ".join(draw.choices(pool, k=400))) for i in range(4500)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic")
    toxicity.learned(docs.where("doc_id < 100"), labels)
    before = resident_mb()
    toxicity.learned(docs, labels)
    assert resident_mb() - before < 30
