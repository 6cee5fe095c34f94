from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents


def test_each_stage_decides_and_clean_documents_stay(spark, scratch):
    draw = random.Random(4)
    pool = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(400)]
    words = lambda n: " ".join(draw.choices(pool, k=n))
    clean = [words(60) for _ in range(20)]
    near, shared = words(200), words(60)
    # The words that mark toxic texts are made up for the test.
    toxic = [f"{words(5)} vilesnarl grubmoth {words(5)}" for _ in range(150)]
    texts = [*clean, near, f"{near} end", f"start {near}", f"{words(40)}\n{shared} a", f"{words(40)}\n{shared} b", *toxic, *ODD_TEXTS, *[words(30) for _ in range(150)]]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(25 <= i < 175)) for i in range(len(texts))], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{k}.parquet")
        docs = spark.read.parquet(f"{scratch}/{k}.parquet")
        if name != "packing":
            assert docs.columns == spark.read.parquet(f"{scratch}/documents.parquet").columns
            left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(25)) <= left["toxicity"].keys()
    assert len(set(range(25, 175)) & left["toxicity"].keys()) < 15  # a classifier misses some
    assert set(range(20)) <= left["near copies"].keys() and len({20, 21, 22} & left["near copies"].keys()) == 1
    end = left["shared strings"]
    assert [end[i] for i in range(20)] == clean
    assert (shared in end[23]) + (shared in end[24]) == 1  # the first copy stays
    assert len(end[23]) > 200 and len(end[24]) > 200
    assert {r.doc_id for r in docs.collect()} == end.keys()


def test_no_documents(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
