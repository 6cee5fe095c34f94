from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from shopstream.llm import exact_dedup, fingerprints
from tests.llm.rows import ODD_TEXTS, documents


def test_rice_codes_round_trip():
    draw = np.random.default_rng(2)
    for bits in (0, 3, 20):
        values = np.sort(draw.integers(0, 1 << 22, 20_001).astype(np.uint64) >> np.uint64(0 if bits else 12))
        assert np.array_equal(fingerprints.rice_decode(fingerprints.rice_encode(values, bits), len(values), bits), values)


def test_groups_equal_brute_force(spark):
    draw = random.Random(4)
    texts = ODD_TEXTS + [draw.choice(["Shop", "shop", "SHOP now", "É", "é", "hot"]) for _ in range(300)] + ["hot"] * 300
    docs = documents(spark, texts, [None, None, *range(2, len(texts) - 1), len(texts) - 2]).repartition(7)
    key = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    groups = defaultdict(list)
    for row in docs.collect():
        groups[key(row.text)].append(row.doc_id)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == len(texts)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want.update((i, keep, len(ids), digest) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({hashlib.sha256(t.encode()).hexdigest(): 1 for t in groups})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_no_documents(spark):
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0
