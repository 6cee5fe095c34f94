"""Search: tokens, keyword hits, BM25 ranking, facets, breakdowns and the export."""

from __future__ import annotations

import math

import regex
from pyspark.sql import functions as F
from shopstream.plans import jobs, search
from shopstream.sources.tables import read_table

HAN = regex.compile(r"\p{Han}")


def scan_tokens(name, words):
    """The scanning rule, step by step: longest dictionary word, else one Han
    character, else a run of a-z0-9, else skip."""
    if name is None:
        return []
    text, out, i = name.lower(), [], 0
    words = sorted(words, key=len, reverse=True)
    while i < len(text):
        hit = next((w for w in words if text.startswith(w, i)), None)
        if hit:
            out.append(hit)
            i += len(hit)
        elif HAN.match(text[i]):
            out.append(text[i])
            i += 1
        elif "a" <= text[i] <= "z" or "0" <= text[i] <= "9":
            j = i
            while j < len(text) and ("a" <= text[j] <= "z" or "0" <= text[j] <= "9"):
                j += 1
            out.append(text[i:j])
            i = j
        else:
            i += 1
    return out


def test_search_answer_and_empty_keyword(spark, sf001):
    answer = search.sale_detail_search(spark, sf001, day="2025-06-13", keyword="Zentra 耳机",
                                       page=1, size=3).first()
    hits = search.keyword_match(spark, sf001, day="2025-06-13", keyword="Zentra 耳机").count()
    assert answer.total == hits and len(answer.details) == min(3, hits)
    ranked = search.rank_by_relevance(spark, sf001, day="2025-06-13", keyword="Zentra 耳机").orderBy("rank").collect()
    second = search.sale_detail_search(spark, sf001, day="2025-06-13", keyword="Zentra 耳机", page=2, size=3).first()
    assert [(d.user_id, d.sku_id) for d in [*answer.details, *second.details]] == [(r.user_id, r.sku_id) for r in ranked[:6]]
    far = search.sale_detail_search(spark, sf001, day="2025-06-13", keyword="Zentra 耳机",
                                    page=1000, size=3).first()
    assert far.total == hits and far.details == []
    none = search.sale_detail_search(spark, sf001, day="2025-06-13", keyword="  ").first()
    assert none.total == 0 and [o.value for s in none.stats for o in s.options] == [0.0] * 5


def test_export_replaces_its_day(spark, sf001, scratch):
    sales = read_table(spark, sf001, "sale_daycount")
    words = read_table(spark, sf001, "dict_words")
    out = f"{scratch}/sale_detail"
    jobs.export_sale_detail(spark, sales, words, "2025-06-15", out)
    jobs.export_sale_detail(spark, sales, words, "2025-06-16", out)
    jobs.export_sale_detail(spark, sales, words, "2025-06-15", out)
    table = spark.read.parquet(out)
    for day in ("2025-06-15", "2025-06-16"):
        assert table.where(F.col("dt") == day).count() == sales.where(F.col("dt") == day).count()


def test_dictionary_word_hits_equal_single_searches(spark, sf001):
    batch = {(r.word, r.dt): (r.hits, r.amount)
             for r in search.dictionary_word_hits(spark, sf001).collect()}
    for word in ["Zentra", "Norvik Pro", "降噪耳机", "c++"]:
        per_day = {r.dt: (r.hits, r.amount)
                   for r in search.keyword_hits_by_day(spark, sf001, keyword=word).collect()
                   if r.hits > 0}
        mine = {dt: v for (w, dt), v in batch.items() if w == word}
        assert mine.keys() == per_day.keys()
        for dt, (hits, amount) in per_day.items():
            assert mine[dt][0] == hits and math.isclose(mine[dt][1], amount, rel_tol=1e-9)
