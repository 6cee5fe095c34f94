from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from shopstream.llm import phrases
from tests.llm.rows import ODD_TEXTS, SCHEMA


def brute_force(rows: list[tuple[str | None, str | None]], min_count: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p for q, b in often.items() if len(q) == 3 for p in (q[:2], q[1:]) if 100 * b >= 50 * f[p]}
        found = []
        for p, a in often.items():
            if p not in covered:
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def test_equals_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(phrases, "PER_PREFIX", 4000)
    draw = random.Random(9)
    vocabulary = [*"abcdefghijklmnop", "É", "été", "New", "york", "city", "x\x01y"]
    fixed = [["New", "York"], ["new", "york", "City"], ["in", "spite", "of"], ["ad", "hoc"], ["a", "a", "a", "a"]]
    rows = [(None, t) for t in ODD_TEXTS]
    for _ in range(400):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else [draw.choice(vocabulary)] for _ in range(draw.randint(0, 80))]
        text = "".join(w + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r"]) for p in parts for w in p)
        rows.append((draw.choice(["en", "en", "fr", "und", None]), text))
    table = [(i, text, lang, "s", None, "clash", 7) for i, (lang, text) in enumerate(rows)]
    spark.createDataFrame(table, SCHEMA).repartition(3).write.parquet(f"{scratch}/t.parquet")
    found = phrases.fixed_phrases(spark.read.parquet(f"{scratch}/t.parquet"), top=60).collect()
    want = brute_force(rows, 10, 60)
    assert len(want) > 100 and any(row[2].count(" ") == 2 for row in want)
    assert sorted(map(tuple, found)) == want


def test_words_that_name_languages(spark, scratch):
    texts = [("en", "the fr word"), ("fr", "le en mot"), ("en", "the en word"), ("fr", "le fr mot")]
    rows = [pair for n, pair in enumerate(texts, 11) for _ in range(n)]
    table = [(i, text, lang, "s", None, "clash", 7) for i, (lang, text) in enumerate(rows)]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{scratch}/t.parquet")
    found = phrases.fixed_phrases(spark.read.parquet(f"{scratch}/t.parquet")).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10, 2000)


def test_tables_burst_and_leave_as_runs(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 8)
    ids = np.random.default_rng(1).integers(0, 60, (5000, 2), dtype=np.uint64)
    trie = phrases.PhraseTrie(2)
    for some in np.array_split(ids, 7):
        trie.add(some)
    found = Counter()
    while trie.size:
        paths, own, counts = trie.take_largest()
        assert (np.diff(paths.astype(object)) >= 0).all()
        found.update(dict(zip(map(tuple, own.tolist()), counts.tolist())))
    assert found == Counter(map(tuple, ids.tolist()))


def test_no_words(spark, scratch):
    spark.createDataFrame([(1, None, None, "s", None, "clash", 7)], SCHEMA).write.parquet(f"{scratch}/t.parquet")
    assert phrases.fixed_phrases(spark.read.parquet(f"{scratch}/t.parquet")).count() == 0
