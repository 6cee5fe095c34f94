from __future__ import annotations

import os
import random

import numpy as np
import sentencepiece

from shopstream.llm import piece_encoding
from tests.llm.rows import ODD_TEXTS, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_text_equal_those_of_the_library(spark):
    draw = random.Random(1)
    parts = ["a", "e", "th", "ing", " ", "  ", "\n", "\t", "é", "▁", ".", "0", "日", "🙂", "\x00", "<s>", "aaa", "=="]
    texts = ODD_TEXTS + ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(500)]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = piece_encoding.encode_and_decode(documents(spark, texts), MODEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_no_documents(spark):
    assert piece_encoding.encode_and_decode(documents(spark, []), MODEL).count() == 0
