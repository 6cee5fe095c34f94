"""Exact duplicates by an exchange of compressed fingerprints.

Tasks send the sorted fingerprints of their texts, Golomb-Rice coded, to the owners of the
fingerprint ranges.  Owners answer with bitmaps of repeated values.  Only texts that a bitmap
marks are shuffled, and they are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.fingerprints import marked, repeat_bitmap
from shopstream.llm.staging import corpus_table, staged

#: Bits of the repeat bitmap that tasks receive: 8 MB at any corpus size.  When it fills up,
#: more texts are shuffled for comparison; the result stays the same.
BITMAP_BITS = 26
#: Fingerprints are this many bits longer than the row count, so few differing texts meet.
SPARE_BITS = 10


def _normalised(text: pa.Array) -> list[bytes]:
    """UTF-8 bytes with A-Z lower-cased; null counts as empty."""
    return [t.lower() for t in text.cast(pa.large_binary()).fill_null(b"").to_pylist()]


def _leading(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), ">u8").astype(np.uint64)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 digest of the normalised text of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256(t).digest() for t in _normalised(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(digests, pa.binary())],
                                             names=["doc_id", "digest"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, digest binary")


def repeated_digests(digests: DataFrame) -> np.ndarray:
    """Bitmap of the digests that occur more than once, by their leading bits."""
    size = digests.count().bit_length()
    width = min(63, max(BITMAP_BITS, size + SPARE_BITS))
    return repeat_bitmap(digests.select("digest"), lambda batch: iter([_leading(batch.column("digest").to_pylist())]),
                         width, min(16, max(5, size - 17)), BITMAP_BITS)


def repeated_texts(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``digest``, ``group_size`` and largest ``keep_id`` of the texts that the bitmap marks.

    Grouping is by the bytes of the text, combined within each task first, so copies of one
    text never gather in a task.
    """
    repeated = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _normalised(batch.column("text"))
            digests = [hashlib.sha256(t).digest() for t in texts]
            chosen = np.flatnonzero(marked(repeated.value, _leading(digests)))
            for some in np.array_split(chosen, len(chosen) // 1000 + 1):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(some)).cast(pa.int64()), pa.array([digests[i] for i in some], pa.binary()),
                     pa.array([texts[i] for i in some], pa.binary())], names=["doc_id", "digest", "bytes"])

    return (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, digest binary, bytes binary")
            .groupBy("digest", "bytes").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")).drop("bytes"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group equal texts and keep the row with the largest ``doc_id`` of each group.

    Texts are equal when their bytes are, A-Z lower-cased; null equals empty.  Returns a row for
    each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Of rows that repeat both id and text one is kept.  Null ids rank below all others.  Other
    columns are not read.
    """
    digests = staged(text_digests(docs), "digests")
    groups = repeated_texts(docs, repeated_digests(digests))
    number = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("digest"))
    joined = digests.withColumn("number", number).join(groups, "digest", "left")
    single = F.col("group_size").isNull()
    return joined.select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("number") == 1))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates of all documents; see :func:`exact_duplicates`."""
    return exact_duplicates(corpus_table(spark, sf_dir, "documents"))
