"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

The result of merging is the only token sequence in which each token merges to itself and
each two neighbours, merged again from their characters, come apart where they did before.
So the encoder takes the longest match at each position, checks it against the token before,
tries shorter ones when they don't agree, and steps back where none does, remembering failed
positions in a bit field.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.staging import corpus_table
from shopstream.llm.textblocks import Block, SpanCache, blocks, in_use, ranges, text_bounds

MARK = "▁"


class PieceModel:
    """Vocabulary of a BPE model with byte fallback, an encoder and a decoder for it."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        surfaces = [b""] * size
        for i in range(size):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                surfaces[i] = bytes([int(piece[1:-1], 16)])
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                surfaces[i] = piece.replace(MARK, " ").encode()
        # Bytes that may stand side by side within a piece; between any others a token ends.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True  # inside a character
        for piece in self.ids:
            letters = [c.encode() for c in piece.replace(MARK, " ")]
            for a, b in zip(letters, letters[1:]):
                self.joined[a[-1], b[0]] = True
        self.surface_lengths = np.fromiter(map(len, surfaces), np.int64, size)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.characters = {p for p in self.ids if len(p) == 1}
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self.ids:
            self.matches.add_word(piece)
        self.matches.make_automaton()
        self.agree = functools.lru_cache(maxsize=1 << 18)(self._agree)
        self.shorter = functools.lru_cache(maxsize=None)(self._shorter)
        self.stands = functools.lru_cache(maxsize=None)(lambda token: self.merge(token) == [token])

    def merge(self, text: str) -> list[str]:
        """Merge characters pair by pair, best score first, the leftmost of equals."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _agree(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def _shorter(self, token: str) -> str | None:
        """The next shorter piece that starts ``token``."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)

    def tokens(self, text: str) -> list[str]:
        """Tokens of a text whose characters are all in the vocabulary."""
        if not text:
            return []
        if text in self.ids and self.stands(text):
            return [text]
        longest = [1] * len(text)
        for end, length in self.matches.iter(text):
            longest[end + 1 - length] = length  # ends ascend, so the longest of a start comes last
        out: list[str] = []
        failed, at, token = 0, 0, text[:longest[0]]
        while at < len(text):
            while token is not None:
                end = at + len(token)
                if not failed >> end & 1 and self.stands(token) and (not out or self.agree(out[-1], token)):
                    break
                token = self.shorter(token)
            if token is not None:
                out.append(token)
                at = end
                token = text[at:at + longest[at]] if at < len(text) else None
            else:
                failed |= 1 << at
                last = out.pop()
                at -= len(last)
                token = self.shorter(last)
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of a text in which spaces are marks; unknown characters fall back to bytes."""
        if self.characters.issuperset(text):
            return [self.ids[t] for t in self.tokens(text)]
        out, known = [], ""
        for c in [*text, None]:
            if c in self.characters:
                known += c
                continue
            out += [self.ids[t] for t in self.tokens(known)] if known else []
            out += [self.byte_ids[b] for b in c.encode()] if c else []
            known = ""
        return out

    def encode_spans(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self.encode(s.decode().replace(" ", MARK)) for s in spans]
        lengths = np.fromiter(map(len, encoded), np.int32, len(encoded))
        return np.fromiter((i for ids in encoded for i in ids), np.int32, int(lengths.sum())), lengths

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of texts whose ids are ``ids[bounds[i]:bounds[i + 1]]``, and their bounds.

        The space that encoding puts before a text is taken off again.
        """
        lengths = self.surface_lengths[ids]
        data = self.surface_bytes[ranges(self.surface_starts[ids], lengths)]
        ends = np.r_[0, np.cumsum(lengths)][bounds]
        added = ends[:-1][np.diff(ends) > 0]
        added = added[data[added] == ord(" ")]
        kept = np.ones(len(data), bool)
        kept[added] = False
        return data[kept], ends - np.searchsorted(added, ends)


def _model(content: bytes) -> tuple[PieceModel, SpanCache]:
    model = PieceModel(content)
    return model, SpanCache(model.encode_spans)


def _chunks(block: Block, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that no piece reaches over, so that each can be encoded on its own."""
    n = len(block.data)
    opens = np.zeros(n + 1, bool)
    opens[1:n] = ~joined[block.data[:-1], block.data[1:]]
    opens[block.offsets] = True
    opens[n] = False
    starts = np.flatnonzero(opens)
    return starts, np.r_[starts[1:], n] if len(starts) else starts


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every whole text.

    ``ids`` holds little-endian unsigned 32-bit integers, with the begin and end ids, and
    ``decoded`` what they spell.  Null texts count as empty: their ids are begin and end.
    Repeated rows stay; columns besides ``doc_id`` and ``text`` are not read.
    """
    with open(model_file, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, cache = in_use(("pieces", content.value), lambda: _model(content.value))
        for batch in batches:
            texts = batch.column("text").fill_null("")
            texts = pc.replace_substring(texts, MARK, " ")
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
            for block in blocks(texts):
                starts, ends = _chunks(block, model.joined)
                entries = cache.lookup(block.data, starts, ends)
                ids = cache.gather(entries)
                bounds = np.r_[0, np.cumsum(cache.lengths[entries], dtype=np.int64)][text_bounds(block, starts)]
                data, text_ends = model.decode(ids, bounds)
                whole = np.insert(ids, np.repeat(bounds, 2)[1:-1], np.tile([model.begin, model.end], len(block)))
                id_ends = 4 * (bounds + 2 * np.arange(len(bounds)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(id_ends.astype(np.int32)), pa.py_buffer(whole.astype("<u4"))]),
                    pa.Array.from_buffers(pa.string(), len(block), [None, pa.py_buffer(text_ends.astype(np.int32)), pa.py_buffer(data)]),
                ], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document.

    ``model_file`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(corpus_table(spark, sf_dir, "documents"), model_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
