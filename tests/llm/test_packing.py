from __future__ import annotations

import os
import random
import subprocess
import sys
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstream.llm import packing
from tests.llm.rows import ODD_TEXTS, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected_pieces(rows, capacity):
    tokenizer, out = Tokenizer.from_file(TOKENIZER), []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        out += [(doc_id, k, at, len(ids[at:at + capacity]), zlib.crc32(np.array(ids[at:at + capacity], "<u4").tobytes()))
                for k, at in enumerate(range(0, len(ids), capacity))]
    return sorted(out, key=str)


@pytest.mark.parametrize("capacity", [16, 4096])
def test_every_piece_is_placed_once_without_gaps(spark, capacity):
    word = random.Random(3)
    texts = ODD_TEXTS + [" ".join(word.choices(["shop", "order", "Überraschung", "9"], k=word.randint(1, 60))) for _ in range(200)]
    docs = documents(spark, texts, [None, 1, 1, *range(3, len(texts))])
    pieces = packing.staged(packing.token_pieces(docs, TOKENIZER, capacity), "test")
    rows = packing.pack(pieces, capacity, share=20).collect()
    assert sorted([tuple(r[:5]) for r in rows], key=str) == expected_pieces([(r.doc_id, r.text) for r in docs.collect()], capacity)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= 1.12 * -(-total // capacity) + 1


def test_bound_never_exceeds_the_best_packing():
    assert packing.fewest_sequences(np.array([60, 60, 60]), 100) == 3
    assert packing.fewest_sequences(np.array([50, 50, 51]), 100) == 2
    draw = random.Random(5)
    for _ in range(200):
        lengths = np.array([draw.randint(1, 50) for _ in range(draw.randint(1, 40))])
        place, left = packing.best_fit_decreasing(lengths, 50)
        assert np.array_equal(np.bincount(place, lengths, len(left)).astype(int), 50 - left)
        assert packing.fewest_sequences(lengths, 50) <= len(left)


def test_no_documents_give_no_sequences(spark):
    assert packing.pack_documents(documents(spark, []), TOKENIZER).count() == 0


def test_encoding_starts_no_threads():
    code = """if True:
        import os, sys
        from shopstream.llm.packing import WordEncoder
        encoder = WordEncoder(open(sys.argv[1], encoding="utf-8").read())
        before = len(os.listdir("/proc/self/task"))
        encoder([b"word%d" % i for i in range(5000)])
        print(len(os.listdir("/proc/self/task")) - before)"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    assert subprocess.run([sys.executable, "-c", code, TOKENIZER], env=env, capture_output=True, text=True, check=True).stdout == "0\n"
