from __future__ import annotations

import random

from shopstream.llm import line_dedup
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(texts, min_words):
    """Mark every later copy of each run of lines, of every length."""
    lines = [(t or "").split("\n") for t in texts]
    marked = [set() for _ in texts]
    for length in range(1, max(map(len, lines)) + 1):
        seen = set()
        for i, own in enumerate(lines):
            for at in range(len(own) - length + 1):
                run = tuple(own[at:at + length])
                if run in seen and sum(len(x.split()) for x in run) >= min_words:
                    marked[i].update(range(at, at + length))
                seen.add(run)
    return ["\n".join(x for k, x in enumerate(own) if k not in gone) if gone else t for t, own, gone in zip(texts, lines, marked)]


def test_later_copies_go_and_first_ones_stay(spark, scratch):
    draw = random.Random(9)
    pool = [" ".join(draw.choices("abcdefgh", k=draw.randint(0, 5))) for _ in range(30)]
    texts = [t for t in ODD_TEXTS if not t or t.isascii()]
    for _ in range(120):
        texts.append("\n".join(draw.choice(pool) if draw.random() < 0.5 else f"own {draw.random()}" for _ in range(draw.randint(1, 12))))
    texts += ["\n".join(texts[20:26]), "x\n" + texts[30] + "\nhot line of words here", texts[40], texts[40]] + ["hot line of words here"] * 50
    documents(spark, texts).coalesce(1).write.parquet(f"{scratch}/t.parquet")
    rows = line_dedup.remove_repeated_lines(spark.read.parquet(f"{scratch}/t.parquet"), min_words=5).collect()
    assert len(rows) == len(texts) and rows[0].ids == "clash"
    want = brute_force(texts, 5)
    assert [r.text for r in sorted(rows, key=lambda r: r.doc_id)] == want
    assert sum(r.n_removed for r in rows) > 100


def test_runs_of_every_length_go_whole(spark, scratch):
    def lines(*words):
        return "\n".join(" ".join(f"w{k}x{i}" for i in range(n)) for k, n in enumerate(words))

    runs = [lines(9, 9, 9), lines(*[4] * 7), lines(40, 5, 6), lines(5, 6, 40), lines(10, 0, 0, 0, 0, 10, 1), lines(9, 10)]
    runs = [run.replace("w", name) for run, name in zip(runs, "abcdef")]
    texts = runs + [f"own {i}\n{run}\nend {i}" for i, run in enumerate(runs)]
    documents(spark, texts).coalesce(1).write.parquet(f"{scratch}/t.parquet")
    rows = line_dedup.remove_repeated_lines(spark.read.parquet(f"{scratch}/t.parquet"), min_words=20).collect()
    got = [r.text for r in sorted(rows, key=lambda r: r.doc_id)]
    assert got == runs + [f"own {i}\nend {i}" for i in range(5)] + [texts[-1]]
    assert got == brute_force(texts, 20)


def test_no_documents(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/t.parquet")
    assert line_dedup.remove_repeated_lines(spark.read.parquet(f"{scratch}/t.parquet")).count() == 0
