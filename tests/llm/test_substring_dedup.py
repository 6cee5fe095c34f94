from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstream.llm import substring_dedup
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(texts: list[bytes], window: int, keep_first: bool) -> list[tuple[int, int, int, bytes]]:
    counts = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            string = text[i:i + window]
            if string in seen if keep_first else counts[string] > 1:
                gone[i:i + window] = b"\1" * window
            if keep_first:
                seen.add(string)
        out.append((len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(text, gone) if not g)))
    return out


@pytest.mark.parametrize("share", [5_000, 40])
@pytest.mark.parametrize("keep_first", [False, True])
def test_equals_brute_force(spark, scratch, monkeypatch, share, keep_first):
    monkeypatch.setattr(substring_dedup.common_runs, "__defaults__", (share,))
    draw = random.Random(12)
    letters = lambda n: "".join(draw.choices("abcdéf ", k=n))
    passages = [letters(draw.choice([150, 199, 200, 201, 260, 700])) for _ in range(12)]
    texts = [*ODD_TEXTS, "abc" * 100, "xyz" * 67, letters(3000)]
    for _ in range(150):
        texts.append("".join(draw.choice([letters(draw.randint(0, 150)), draw.choice(passages)]) for _ in range(draw.randint(1, 5))))
    texts += [texts[30], texts[30][:250] + "!" + texts[30][250:]]
    documents(spark, texts).coalesce(1).write.parquet(f"{scratch}/t.parquet")
    rows = substring_dedup.remove_repeated_strings(spark.read.parquet(f"{scratch}/t.parquet"), keep_first).select(
        F.col("row.doc_id"), "n_bytes", "n_removed", "n_spans", "kept").collect()
    want = brute_force([(t or "").encode() for t in texts], 200, keep_first)
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == want[row.doc_id], row.doc_id


def test_no_documents(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/t.parquet")
    assert substring_dedup.remove_repeated_strings(spark.read.parquet(f"{scratch}/t.parquet")).count() == 0
