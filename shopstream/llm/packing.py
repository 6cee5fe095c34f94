"""Best-fit packing of tokenised documents into fixed-length training sequences.

Each task packs its share of the pieces best-fit decreasing.  A lower bound from dual
feasible functions certifies how few sequences the share needs; what stands between a share
and its bound sits in its emptiest sequences, whose pieces are exchanged and packed again
among fewer, equally large shares, until one share of leftovers is left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.staging import corpus_table, staged
from shopstream.llm.textblocks import SpanCache, blocks, in_use, stops_after_letters, text_bounds, word_spans

CAPACITY = 4096
#: Pieces that one task packs at a time.
SHARE = 20_000
#: How many shares send their leftovers to one share of the next round.
FAN_IN = 64

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long, sealed boolean"

_SEPARATOR = "\x01"


class WordEncoder:
    """Ids of space-free words from a tokenizer that splits texts at white space."""

    def __init__(self, definition: str):
        # A task has one core; each thread of the tokenizer's own would hold memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        ids = self.tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        if len(ids) != 1:
            raise ValueError("the tokenizer must give the control character U+0001 one id")
        self.separator = ids[0]

    def __call__(self, words: list[bytes], at_once: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """One call encodes many words, told apart by a separator word between them."""
        texts = [w.decode("utf-8", "replace") for w in words]
        odd = {i for i, w in enumerate(texts) if _SEPARATOR in w}
        plain = ["" if i in odd else w for i, w in enumerate(texts)] if odd else texts
        joined = [f" {_SEPARATOR} ".join(plain[i:i + at_once]) + f" {_SEPARATOR}"
                  for i in range(0, len(plain), at_once)]
        encoded = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        flat = np.concatenate([np.asarray(e.ids, np.int32) for e in encoded])
        ends = np.flatnonzero(flat == self.separator)
        lengths = np.diff(ends, prepend=-1).astype(np.int32) - 1
        flat = flat[flat != self.separator]
        if odd:
            parts = np.split(flat, np.cumsum(lengths)[:-1])
            for i in odd:
                parts[i] = np.asarray(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.int32)
            flat, lengths = np.concatenate(parts), np.fromiter(map(len, parts), np.int32, len(parts))
        return flat, lengths


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut only beyond ``capacity``.

    Null and empty texts give one piece that holds ``end_id`` alone.  Repeated rows and null
    ids are pieces like any other; columns besides ``doc_id`` and ``text`` are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = in_use(("words", definition.value), lambda: SpanCache(WordEncoder(definition.value)))
        for batch in batches:
            for block in blocks(batch.column("text")):
                # The tokenizer parts letters from a stop after them in any case.
                starts, ends = word_spans(block, stops_after_letters(block))
                entries = words.lookup(block.data, starts, ends)
                ids = words.gather(entries).astype("<u4")
                counts = np.r_[0, np.cumsum(words.lengths[entries], dtype=np.int64)]
                bounds = counts[text_bounds(block, starts)].tolist()
                rows = []
                for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    own = np.append(ids[low:high], np.uint32(end_id)).astype("<u4")
                    rows += [(i, k, at, min(capacity, len(own) - at), zlib.crc32(own[at:at + capacity]))
                             for k, at in enumerate(range(0, len(own), capacity))]
                of, piece, start, length, crc = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(of + block.first)).cast(pa.int64()), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length), pa.array(crc)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """For each length the number of its sequence, and the space left in each sequence.

    Longest first; each goes where it leaves the least room.  A bit set of the room sizes at
    hand finds that place without a search.
    """
    place = np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    sizes, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = sizes >> need
        if fitting:
            size = need + (fitting & -fitting).bit_length() - 1
            chosen = room[size].pop()
            if not room[size]:
                sizes ^= 1 << size
        else:
            size, chosen, opened = capacity, opened, opened + 1
        place[i] = chosen
        if not room[size - need]:
            sizes |= 1 << (size - need)
        room[size - need].append(chosen)
    left = np.zeros(opened, np.int64)
    for size, numbers in enumerate(room):
        left[numbers] = size
    return place, left


def fewest_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A proven lower bound on the sequences that hold these lengths.

    For each e up to half the capacity, the dual feasible function counts lengths over
    capacity - e as full, drops those under e and keeps the rest; every such sum, divided by
    the capacity, is a bound.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    total = np.cumsum(count * np.arange(capacity + 1))
    number = np.cumsum(count)
    e = np.arange(1, capacity // 2 + 1)
    sums = total[capacity - e] - total[e - 1] + (number[-1] - number[capacity - e]) * capacity
    return int(-(-max(int(sums.max(initial=0)), int(total[-1])) // capacity))


def pack_share(share: pd.DataFrame, capacity: int, first_id: int, last: bool) -> pd.DataFrame:
    """Pack one share; ``sealed`` is false for pieces that should be exchanged.

    A share whose sequences are as few as the bound and leave less room than one piece of mean
    length is done.  Otherwise the emptiest sequences that together hold nine tenths of the
    room are handed on.
    """
    lengths = share["length"].to_numpy()
    place, left = best_fit_decreasing(lengths, capacity)
    handed_on = np.zeros(len(left), bool)
    if not last and (len(left) > fewest_sequences(lengths, capacity) or left.sum() > lengths.mean()):
        emptiest = np.argsort(-left, kind="stable")
        handed_on[emptiest[:np.searchsorted(np.cumsum(left[emptiest]), 0.9 * left.sum()) + 1]] = True
    order = np.argsort(place, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    opens = np.r_[True, np.diff(place[order]) > 0]
    out = share.iloc[order].copy()
    out["sequence_id"] = first_id + place[order]
    out["offset"] = before - before[opens][np.cumsum(opens) - 1]
    out["sealed"] = ~handed_on[place[order]]
    return out[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "sealed"]]


def _share_packer(capacity: int, first_id: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pack_one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pack_share(rows, capacity, first_id + (int(key[0]) << 24), last)

    return pack_one


def pack(pieces: DataFrame, capacity: int = CAPACITY, share: int = SHARE) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and a gapless ``offset``.

    ``pieces`` has the columns of :func:`token_pieces` and is read more than once, so it should
    be a stored table.  No pieces give no sequences.
    """
    shares = max(1, -(-pieces.count() // share))
    done, level = None, 0
    while True:
        last = shares == 1
        # Rows are dealt by their place in the stored table, so equal rows spread as well.
        packed = (pieces.withColumn("share", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shares)))
                  .groupBy("share").applyInPandas(_share_packer(capacity, level << 58, last), PACKED))
        if last:
            return (done.unionByName(packed) if done else packed).drop("sealed")
        packed = staged(packed, "packing")
        sealed = packed.where("sealed")
        done = done.unionByName(sealed) if done else sealed
        pieces = packed.where("not sealed").drop("sequence_id", "offset", "sealed")
        shares, level = -(-shares // FAN_IN), level + 1


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, a row for each piece.

    ``tokenizer_file`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    return pack_documents(corpus_table(spark, sf_dir, "documents"), tokenizer_file)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``; see :func:`token_pieces` and :func:`pack`."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(staged(token_pieces(docs, tokenizer_file), "token-pieces"))
