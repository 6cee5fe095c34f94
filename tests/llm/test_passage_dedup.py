from __future__ import annotations

import hashlib
import random
import re

from shopstream.llm import passage_dedup
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(texts: list[str | None], ids: list[int]) -> list[tuple[int, int, str]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first: dict[tuple[str, ...], int] = {}
    for own, i in zip(words, ids):
        for at in range(len(own) - 49):
            passage = tuple(own[at:at + 50])
            first[passage] = min(i, first.get(passage, i))
    out = []
    for own, i in zip(words, ids):
        gone = [False] * len(own)
        for at in range(len(own) - 49):
            if first[tuple(own[at:at + 50])] < i:
                gone[at:at + 50] = [True] * 50
        out.append((len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g)))
    return out


def test_cover_has_every_distance():
    assert {(a - b) % passage_dedup.PERIOD for a in passage_dedup.COVER for b in passage_dedup.COVER} == set(range(passage_dedup.PERIOD))


def test_equals_brute_force(spark, scratch):
    draw = random.Random(8)
    words = lambda n: [draw.choice("abcdefghij") + str(draw.randint(0, 60)) for _ in range(n)]
    passages = [words(n) for n in (49, 50, 51, 64, 80, 81, 130, 400)]
    texts = [*ODD_TEXTS, "same " * 300, "same " * 49, "same " * 50]
    for _ in range(200):
        parts = [draw.choice([words(draw.randint(0, 60)), draw.choice(passages)]) for _ in range(draw.randint(1, 5))]
        own = [w for p in parts for w in p]
        if own and draw.random() < 0.3:
            own[draw.randrange(len(own))] = "edited"
        texts.append(draw.choice([" ", "\n", " \t"]).join(own))
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    documents(spark, texts, ids).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r[1:] for r in passage_dedup.documents_without_copied_passages(spark, scratch).collect()}
    want = brute_force(texts, ids)
    assert sum(n for _, n, _ in want) > 5000
    assert rows == {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in zip(ids, want)}


def test_repeated_and_null_ids(spark, scratch):
    text = " ".join(map(str, range(60)))
    documents(spark, [text, text, text, text], [3, 3, 5, None]).write.parquet(f"{scratch}/t.parquet")
    rows = passage_dedup.remove_copied_passages(spark.read.parquet(f"{scratch}/t.parquet")).select("row.doc_id", "row.ids", "n_removed").collect()
    assert sorted((r.doc_id or 0, r.ids, r.n_removed) for r in rows) == [(0, "clash", 0), (3, "clash", 60), (3, "clash", 60), (5, "clash", 60)]


def test_no_documents(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/t.parquet")
    assert passage_dedup.remove_copied_passages(spark.read.parquet(f"{scratch}/t.parquet")).count() == 0
