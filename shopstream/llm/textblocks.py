"""Array views of text columns: byte blocks, word spans, span hashes and a span cache.

Tasks read Arrow batches and work on blocks of whole texts of about 256 KB, so
memory follows the longest text rather than the batch.  A text is never cut.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

#: Longest span that the running hash tells apart safely: beyond it there are short patterns,
#: such as the Thue-Morse sequence and its opposite, that always meet.
POLYNOMIAL_BYTES = 256

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: Space and the control characters from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z to a-z; every other byte, so every other character, stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_LETTER, _STOP = np.zeros((2, 256), bool)
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True
_STOP[list(b".,;:!?")] = True


class Block:
    """Whole texts laid end to end: ``data`` bytes, text i at ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of about ``size`` bytes over a string column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield Block(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end
    give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system; a Python worker lives on between tasks.

    Tables that grew with a long input go too.  C libraries other than glibc return memory by themselves.
    """
    global _powers, _inverses
    if len(_powers) > 2 * BLOCK_BYTES:
        _powers, _inverses = np.ones((2, 1), np.uint64)
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    global _powers, _inverses
    if len(_powers) <= len(data):
        n = max(len(data) + 1, 2 * BLOCK_BYTES)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _ODD)], dtype=np.uint64)
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _ODD_INVERSE)], dtype=np.uint64)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[:len(data)], out=out[1:])
    return out


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes hash alike wherever they stand."""
    return mix((running[ends] - running[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, running: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of byte spans of any length; ``running`` are the prefix hashes, if at hand."""
    hashes = span_hashes(prefix_hashes(data) if running is None else running, starts, ends)
    for i in np.flatnonzero(ends - starts > POLYNOMIAL_BYTES):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def word_spans(block: Block, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-space bytes, none reaching over two texts.

    ``cuts`` holds further positions where a run ends and the next begins.
    """
    space = IS_SPACE[block.data]
    before = np.empty(len(space) + 1, bool)
    before[0] = True
    before[1:] = space
    before[block.offsets] = True
    after = np.empty(len(space) + 1, bool)
    after[:-1] = space
    after[-1] = True
    after[block.offsets] = True
    if cuts is not None:
        before[cuts] = after[cuts] = True
    return np.flatnonzero(before[:-1] & ~space), np.flatnonzero(after[1:] & ~space) + 1


def stops_after_letters(block: Block) -> np.ndarray:
    """Positions of stops that follow a letter, as cuts that part "word." into "word" and "."."""
    return np.flatnonzero(_LETTER[block.data[:-1]] & _STOP[block.data[1:]]) + 1


def text_bounds(block: Block, starts: np.ndarray) -> np.ndarray:
    """For spans sorted by start: spans of text i are ``bounds[i]:bounds[i + 1]``."""
    return np.searchsorted(starts, block.offsets)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``starts[i] .. starts[i] + lengths[i] - 1``, in order."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


_in_use: list[tuple[tuple, Any]] = []


def in_use(key: tuple, build: Callable[[], Any]) -> Any:
    """What ``build`` makes, kept until another key is asked for.

    A Python worker serves many tasks of one operator, and then those of the next one; it
    should not hold the caches of both.
    """
    if not _in_use or _in_use[0][0] != key:
        _in_use.clear()
        _in_use.append((key, build()))
        give_back_memory()  # of the last operator, and what building took
    return _in_use[0][1]


class SpanCache:
    """What an encoder returned for each distinct span, found by the span's hash and compared by its bytes.

    An open-addressing table in arrays; ``encode`` sees each distinct span once and returns
    the ids of all spans laid end to end and the number of ids of each.  Beyond ``limit`` spans
    the table starts anew, which bounds memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 1 << 18):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.slots = np.full(1 << (int(self.limit).bit_length() + 1), -1, np.int32)
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.span_starts, self.sizes = np.zeros((3, 0), np.int64)
        self.lengths = np.zeros(0, np.int32)
        self.ids, self.span_bytes = np.zeros(0, np.int32), np.zeros(0, np.uint8)
        self.n = self.n_ids = self.n_bytes = 0

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of each hash or -1, and the slot where the search ended."""
        mask = len(self.slots) - 1
        at = (hashes & np.uint64(mask)).astype(np.int64)
        found = self.slots[at]
        open_ = np.flatnonzero(found >= 0)
        open_ = open_[self.keys[found[open_]] != hashes[open_]]
        while len(open_):
            at[open_] = (at[open_] + 1) & mask
            found[open_] = self.slots[at[open_]]
            open_ = open_[found[open_] >= 0]
            open_ = open_[self.keys[found[open_]] != hashes[open_]]
        return found, at

    def _put(self, name: str, used: int, values: np.ndarray) -> None:
        """Write ``values`` behind the ``used`` first ones, in an array that doubles when it is full."""
        held = getattr(self, name)
        if used + len(values) > len(held):
            held = np.concatenate([held[:used], np.zeros(max(1 << 12, used, len(values)) + len(values), held.dtype)])
            setattr(self, name, held)
        held[used:used + len(values)] = values

    def _store(self, spans: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """New entries for the spans, which no hash leads to yet."""
        flat, lengths = self.encode(spans)
        sizes = np.fromiter(map(len, spans), np.int64, len(spans))
        for name, values in (("keys", hashes), ("lengths", lengths), ("starts", self.n_ids + np.cumsum(lengths) - lengths),
                             ("span_starts", self.n_bytes + np.cumsum(sizes) - sizes), ("sizes", sizes)):
            self._put(name, self.n, values)
        self._put("ids", self.n_ids, flat)
        self._put("span_bytes", self.n_bytes, np.frombuffer(b"".join(spans), np.uint8))
        entries = np.arange(self.n, self.n + len(spans), dtype=np.int32)
        self.n, self.n_ids, self.n_bytes = self.n + len(spans), self.n_ids + len(flat), self.n_bytes + int(sizes.sum())
        return entries

    def _index(self, entries: np.ndarray) -> None:
        while len(entries):  # entries that met in one free slot look for the next one
            _, at = self._find(self.keys[entries])
            self.slots[at] = entries
            entries = entries[self.slots[at] != entries]

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Entry numbers of the spans, valid until the next call."""
        hashes = text_hashes(data, starts, ends)
        found, _ = self._find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            if self.n and self.n + len(new) > self.limit:
                self._clear()
                return self.lookup(data, starts, ends)
            if len(new) > self.limit:
                self.limit = len(new)
                self._clear()
                return self.lookup(data, starts, ends)
            at = missing[first]
            raw = data.tobytes()
            self._index(self._store([raw[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())], new))
            found[missing] = self._find(hashes[missing])[0]
        return self._checked(data, starts, ends, hashes, found)

    def _checked(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """``found`` with an entry of its own for each span whose bytes differ from those of the entry."""
        sizes = np.minimum(ends - starts, self.sizes[found])
        differ = self.sizes[found] != ends - starts
        unlike = np.flatnonzero(data[ranges(starts, sizes)] != self.span_bytes[ranges(self.span_starts[found], sizes)])
        differ[np.searchsorted(np.cumsum(sizes), unlike, "right")] = True
        if differ.any():
            found[differ] = self._store([data[s:e].tobytes() for s, e in zip(starts[differ], ends[differ])], hashes[differ])
        return found

    def gather(self, entries: np.ndarray) -> np.ndarray:
        """The ids of the entries, one after another."""
        return self.ids[ranges(self.starts[entries], self.lengths[entries])]
