from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm import line_dedup, shingle_join, textblocks
from shopstream.llm.textblocks import SpanCache
from tests.llm.rows import documents


def alternating(letters: str) -> str:
    """A made-up word in the Thue-Morse order, whose running hash equals that of its opposite."""
    return "".join(letters[i.bit_count() % 2] for i in range(1024))


LIKE, UNLIKE = alternating("ab"), alternating("ba")


def test_long_words_with_one_running_hash_stay_apart(spark, scratch):
    texts = [f"{LIKE} one two three four", f"{UNLIKE} one two three four", f"{LIKE} one two three four"]
    documents(spark, texts).coalesce(1).write.parquet(f"{scratch}/t.parquet")
    found = shingle_join.near_duplicate_groups(spark.read.parquet(f"{scratch}/t.parquet")).select("row.doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) == [(0, 0), (1, 1), (2, 0)]


def test_long_lines_with_one_running_hash_stay_apart(spark, scratch):
    documents(spark, [LIKE, UNLIKE, LIKE]).coalesce(1).write.parquet(f"{scratch}/t.parquet")
    found = line_dedup.remove_repeated_lines(spark.read.parquet(f"{scratch}/t.parquet"), min_words=1)
    assert {r.doc_id: r.n_removed for r in found.where(F.lit(True)).collect()} == {0: 0, 1: 0, 2: 1}


def test_cache_compares_bytes(monkeypatch):
    monkeypatch.setattr("shopstream.llm.textblocks.text_hashes", lambda data, starts, ends: np.full(len(starts), 7, np.uint64))

    def encode(spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(spans), np.uint8).astype(np.int32), np.fromiter(map(len, spans), np.int32, len(spans))

    cache = SpanCache(encode)
    data = np.frombuffer(b"abcabcdxbc", np.uint8)
    starts, ends = np.array([0, 3, 7, 3]), np.array([3, 7, 10, 6])
    for _ in range(2):
        assert bytes(cache.gather(cache.lookup(data, starts, ends)).astype(np.uint8)) == b"abcabcdxbcabc"


def test_tables_of_a_long_text_are_given_back():
    data = np.zeros(1 << 20, np.uint8)
    before = textblocks.span_hashes(textblocks.prefix_hashes(data), np.array([5]), np.array([9]))
    textblocks.give_back_memory()
    assert len(textblocks._powers) + len(textblocks._inverses) <= 4 * textblocks.BLOCK_BYTES
    assert textblocks.span_hashes(textblocks.prefix_hashes(data[:10]), np.array([5]), np.array([9])) == before
