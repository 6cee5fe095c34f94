from __future__ import annotations

import random
import re
from collections import Counter

from shopstream.llm import spelling_variants
from tests.llm.rows import ODD_TEXTS, documents


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(texts: list[str | None]) -> dict[str, tuple]:
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[A-Za-z\u00c0-\u00ff]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    forms, near = {}, {}
    for word, n in counts.items():
        own = [w for w in counts if one_edit(word, w)]
        near[word] = len(own)
        best = min(own, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, n, near[word], counts[forms[word]] if forms[word] else None)
    return out


def made_up_texts() -> list[str | None]:
    draw = random.Random(4)
    texts = [*ODD_TEXTS, "x" * 5000, "Élégance ÉLÉGANCE élégance ÿÿÿÿÿÿÿ " * 3]
    chain = ["abcdefgh", "abcdefg", "abcdefgx", "abcdeffx"]
    texts += [" ".join([word] * n) for word, n in zip(chain, (3000, 300, 30, 3))]
    for _ in range(150):
        word = "".join(draw.choices("abcdéÿZ", k=draw.randint(6, 11)))
        for _ in range(draw.randint(1, 8)):
            texts.append("-".join([word] * draw.choice([1, 2, 5, 40, 90])))
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1:]])
    return texts


def test_equals_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(spelling_variants, "SHARE", 40)  # many shares
    monkeypatch.setattr(spelling_variants, "SAMPLE", 300)
    texts = made_up_texts()
    documents(spark, texts).repartition(3).write.parquet(f"{scratch}/t.parquet")
    rows = spelling_variants.spelling_variants(spark.read.parquet(f"{scratch}/t.parquet")).collect()
    want = brute_force(texts)
    assert len(rows) == len(want) > 300
    assert {r.word: tuple(r)[1:] for r in rows} == want
    assert len({w for w, (form, root, *_) in want.items() if form and form != root}) >= 1


def test_no_words(spark, scratch):
    documents(spark, [None, "", "short"]).write.parquet(f"{scratch}/t.parquet")
    assert spelling_variants.spelling_variants(spark.read.parquet(f"{scratch}/t.parquet")).count() == 0
