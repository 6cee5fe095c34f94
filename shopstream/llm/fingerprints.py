"""Finds fingerprints that occur more than once by an exchange of compressed lists.

Tasks send sorted fingerprints, Golomb-Rice coded, to the owners of the fingerprint ranges.
Owners answer with bitmaps of the repeated values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

#: Fingerprints that a task sends at a time.
MESSAGE = 1 << 20
_ROWS = 1 << 13


def rice_encode(values: np.ndarray, bits: int) -> bytes:
    """Code sorted values by their differences: ``bits`` low bits plain, the rest in unary."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    ends = np.cumsum((steps >> np.uint64(bits)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, bool)
    unary[ends - 1] = True
    places = np.arange(bits, dtype=np.uint64)
    low = [np.packbits((steps[i:i + _ROWS, None] >> places & np.uint64(1)).astype(bool)).tobytes() for i in range(0, len(steps), _ROWS)]
    return b"".join(low) + np.packbits(unary).tobytes()


def rice_decode(coded: bytes, count: int, bits: int) -> np.ndarray:
    """The ``count`` sorted values that :func:`rice_encode` coded."""
    data = np.frombuffer(coded, np.uint8)
    split = -(-count * bits // 8)
    ends = np.flatnonzero(np.unpackbits(data[split:]))[:count]
    steps = (np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)) << np.uint64(bits)
    for i in range(0, count if bits else 0, _ROWS):
        n = min(_ROWS, count - i)
        low = np.unpackbits(data[i * bits // 8:-(-(i + n) * bits // 8)], count=n * bits).reshape(n, bits)
        wide = np.zeros((n, 64), np.uint8)
        wide[:, :bits] = low
        steps[i:i + n] += np.packbits(wide, axis=1, bitorder="little").view("<u8").ravel()
    return np.cumsum(steps, dtype=np.uint64)


def repeat_bitmap(rows: DataFrame, extract: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  width: int, owner_bits: int, bitmap_bits: int) -> np.ndarray:
    """Packed bitmap over the leading ``bitmap_bits`` of 64-bit fingerprints that repeat.

    ``extract`` gives the fingerprints of a batch; their first ``width`` bits are compared.  The
    bitmap's size is fixed.  Where it fills up, or where leading bits meet by chance, it marks
    more than the repeated ones, never less.
    """
    own_bits = width - owner_bits

    def messages(held: list[np.ndarray]) -> pd.DataFrame:
        values, counts = np.unique(np.concatenate(held) >> np.uint64(64 - width), return_counts=True)
        cuts = np.searchsorted(values, np.arange(1 << owner_bits, dtype=np.uint64) << np.uint64(own_bits))
        out = []
        for owner, (low, high) in enumerate(zip(cuts, [*cuts[1:], len(values)])):
            if high > low:
                own = values[low:high] - (np.uint64(owner) << np.uint64(own_bits))
                bits = max(0, int((1 << own_bits) * 0.69 / (high - low)).bit_length() - 1)
                out.append((owner, int(high - low), bits, rice_encode(own, bits), np.packbits(counts[low:high] > 1).tobytes()))
        return pd.DataFrame(out, columns=["owner", "n", "bits", "coded", "repeated"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for found in extract(batch):
                held.append(found)
                n += len(found)
                if n >= MESSAGE:
                    yield pa.RecordBatch.from_pandas(messages(held), schema=schema)
                    held, n = [], 0
        if n:
            yield pa.RecordBatch.from_pandas(messages(held), schema=schema)

    def answer(key: tuple, received: pd.DataFrame) -> pd.DataFrame:
        values, repeated = [], []
        for m in received.itertuples():
            values.append(rice_decode(m.coded, m.n, m.bits))
            repeated.append(values[-1][np.unpackbits(np.frombuffer(m.repeated, np.uint8), count=m.n).astype(bool)])
        every = np.sort(np.concatenate(values))
        marks = np.zeros(1 << (bitmap_bits - owner_bits), bool)
        for found in (every[1:][every[1:] == every[:-1]], *repeated):
            marks[(found >> np.uint64(width - bitmap_bits)).astype(np.int64)] = True
        return pd.DataFrame({"owner": [int(key[0])], "bitmap": [np.packbits(marks).tobytes()]})

    schema = pa.schema([("owner", pa.int32()), ("n", pa.int32()), ("bits", pa.int32()), ("coded", pa.binary()), ("repeated", pa.binary())])
    sent = rows.mapInArrow(send, "owner int, n int, bits int, coded binary, repeated binary")
    bitmap = np.zeros(1 << (bitmap_bits - 3), np.uint8)
    for owner, part in sent.groupBy("owner").applyInPandas(answer, "owner int, bitmap binary").collect():
        bitmap[owner * len(part):(owner + 1) * len(part)] = np.frombuffer(part, np.uint8)
    return bitmap


def marked(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which 64-bit fingerprints the bitmap marks."""
    at = fingerprints >> np.uint64(64 - (8 * len(bitmap) - 1).bit_length())
    return (bitmap[(at >> np.uint64(3)).astype(np.int64)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
