"""Removes passages of 50 words that an earlier document has too, found by difference-cover anchors.

Of each text only the places are hashed whose number, modulo a period, is in a difference cover:
every distance is the difference of two of its members.  So two equal passages, wherever they
stand, have an anchor, a run of words at such a place, at the same distance from their starts.

Anchors are extended by the words before and after them that a passage can reach.  Where an
earlier document has an anchor with the same surroundings, all passages over the anchor are
copies.  Passages over anchors whose surroundings differ, as at the ends of a copied part, are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.fingerprints import marked, repeat_bitmap
from shopstream.llm.staging import bucketed, corpus_table, staged
from shopstream.llm.textblocks import Block, blocks, mix, ranges, text_bounds, text_hashes, word_spans

#: Words of a passage.
WINDOW = 50
#: Every distance modulo the period is a difference of two members of the cover.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
#: Words of an anchor; with any start, a passage holds anchors at as many places as the period has.
ANCHOR = WINDOW - PERIOD + 1
#: Size of the bitmap of repeated anchors that tasks receive: 16 MB.
BITMAP_BITS = 27

ANCHORS = "anchor long, around long, doc long, id long, at int, start int, length int"

_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
_IN_COVER = np.isin(np.arange(PERIOD), COVER)


class Words:
    """The words of a block of texts, with hashes of their runs."""

    def __init__(self, block: Block):
        self.starts, self.ends = word_spans(block)
        self.bounds = text_bounds(block, self.starts)
        self.powers = [mix(text_hashes(block.data, self.starts, self.ends))]
        while 2 << len(self.powers) <= 2 * WINDOW + PERIOD and 1 << len(self.powers) <= len(self.starts):
            half, reach = self.powers[-1], 1 << len(self.powers) - 1
            self.powers.append(mix(half[:-reach] * _LEFT + half[reach:] * _RIGHT))

    def runs(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hashes of the runs of words, each from the longest powers of two that begin and end it."""
        out = np.zeros(len(starts), np.uint64)
        size = np.frexp(lengths)[1] - 1
        for k in np.unique(size):
            own = size == k
            at, length = starts[own], lengths[own]
            out[own] = mix(self.powers[k][at] * _RIGHT + self.powers[k][at + length - (1 << k)] * _LEFT + length.astype(np.uint64))
        return out

    def anchors(self) -> tuple[np.ndarray, ...]:
        """Text, word and hash of each anchor, and start and length of what passages over it can reach."""
        counts = np.diff(self.bounds)
        text = np.repeat(np.arange(len(counts)), np.where(counts >= WINDOW, counts - ANCHOR + 1, 0))
        at = ranges(self.bounds[:-1], np.where(counts >= WINDOW, counts - ANCHOR + 1, 0))
        chosen = _IN_COVER[(at - self.bounds[text]) % PERIOD]
        text, at = text[chosen], at[chosen]
        start = np.maximum(at + ANCHOR - WINDOW, self.bounds[text])
        length = np.minimum(at + WINDOW, self.bounds[text + 1]) - start
        return text, at, self.runs(at, np.full(len(at), ANCHOR)), start, length


def repeated_anchors(numbered: DataFrame) -> np.ndarray:
    """Bitmap of the anchors that occur more than once."""
    size = numbered.count().bit_length()
    return repeat_bitmap(numbered.select("text"), lambda batch: (Words(block).anchors()[2] for block in blocks(batch.column("text"))),
                         min(63, max(BITMAP_BITS, size + 26)), min(16, max(5, size - 10)), BITMAP_BITS)


def shared_anchors(numbered: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The anchors that the bitmap marks: hashes of their own words and of those around, and their place."""
    repeated = numbered.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, ids = batch.column("doc").to_numpy(), batch.column("id").to_numpy()
            for block in blocks(batch.column("text")):
                words = Words(block)
                text, at, anchors, start, length = words.anchors()
                chosen = marked(repeated.value, anchors)
                text, at, anchors, start, length = text[chosen], at[chosen], anchors[chosen], start[chosen], length[chosen]
                # The anchor's place among the words around it tells clipped surroundings apart.
                around = mix(words.runs(start, length) + (at - start).astype(np.uint64))
                first = words.bounds[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), pa.array(around.view(np.int64)), pa.array(doc[block.first + text]),
                     pa.array(ids[block.first + text]), *(pa.array(x.astype(np.int32)) for x in (at - first, start - first, length))],
                    names=[c.split()[0] for c in ANCHORS.split(", ")])

    return numbered.select("doc", "id", "text").mapInArrow(run, ANCHORS)


def _single_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the passages over anchors with differing surroundings that no known copy covers."""
    for batch in batches:
        doc, ids, found = (batch.column(c) for c in ("doc", "id", "anchors"))
        for block in blocks(batch.column("text")):
            words = Words(block)
            wanted = np.zeros(len(words.starts) + 1, np.int32)
            copied = np.zeros(len(words.starts) + 1, np.int32)
            for i in range(len(block)):
                own = found[block.first + i].values
                if own is None:
                    continue
                start = own.field("start").to_numpy() + words.bounds[i]
                last = start + own.field("length").to_numpy() - WINDOW + 1
                copy = own.field("copy").to_numpy(zero_copy_only=False)
                for edges, some in ((wanted, ~copy), (copied, copy)):
                    np.add.at(edges, start[some], 1)
                    np.add.at(edges, last[some], -1)
            at = np.flatnonzero((np.cumsum(wanted) > 0) & (np.cumsum(copied) == 0))
            text = np.searchsorted(words.bounds, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.runs(at, np.full(len(at), WINDOW)).view(np.int64)), doc.take(pa.array(block.first + text)),
                 ids.take(pa.array(block.first + text)), pa.array((at - words.bounds[text]).astype(np.int32))],
                names=["passage", "doc", "id", "start"])


def copied_runs(numbered: DataFrame) -> DataFrame:
    """``doc`` and the ``runs`` of its words, by start and length, that passages of earlier documents hold."""
    places = staged(shared_anchors(numbered, repeated_anchors(numbered)), "shared-anchors")
    kinds = places.groupBy("anchor", "around").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    mixed = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("first").alias("low"), F.max("last").alias("high"))
             .where("low < high").select("anchor", (F.col("kinds") > 1).alias("mixed")))
    told = (places.join(kinds.drop("last").join(mixed, "anchor"), ["anchor", "around"])
            .withColumn("copy", F.col("id") > F.col("first")).where("copy or mixed"))
    found = staged(told.groupBy("doc").agg(F.collect_list(F.struct("start", "length", "copy")).alias("anchors")), "anchored")

    single = staged(numbered.select("doc", "id", "text").join(found.where(F.exists("anchors", lambda a: ~a["copy"])), "doc")
                    .mapInArrow(_single_passages, "passage long, doc long, id long, start int"), "passages")
    first = single.groupBy("passage").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = (single.join(first, "passage").where("id > first").groupBy("doc")
             .agg(F.collect_list(F.struct("start", F.lit(WINDOW).alias("length"))).alias("more")))
    copies = found.select("doc", F.transform(F.filter("anchors", lambda a: a["copy"]), lambda a: F.struct(a["start"], a["length"])).alias("runs"))
    none = F.array().cast("array<struct<start:int,length:int>>")
    return copies.join(later, "doc", "left").select("doc", F.concat("runs", F.coalesce("more", none)).alias("runs"))


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each text outside its runs, joined by one space."""
    for batch in batches:
        runs, out = batch.column("runs"), []
        for block in blocks(batch.column("text")):
            starts, ends = word_spans(block)
            bounds, raw = text_bounds(block, starts), block.data.tobytes()
            edges = np.zeros(len(starts) + 1, np.int32)
            for i in range(len(block)):
                if (own := runs[block.first + i].values) is not None:
                    first = own.field("start").to_numpy() + bounds[i]
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + own.field("length").to_numpy(), -1)
            kept = np.cumsum(edges[:-1]) == 0
            for low, high in zip(bounds, bounds[1:]):
                own = np.flatnonzero(kept[low:high]) + low
                out.append((int(high - low), int(high - low - len(own)),
                            b" ".join([raw[s:e] for s, e in zip(starts[own].tolist(), ends[own].tolist())])))
        columns = list(zip(*out)) or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()).cast(pa.string())],
            names=["row", "n_words", "n_removed", "kept"])


def remove_copied_passages(docs: DataFrame) -> DataFrame:
    """Remove each word in a passage of 50 words that a document with a smaller ``doc_id`` has too.

    Words end at white space and count as they are written.  Returns ``row``, a structure of the
    columns of ``docs`` but for the text, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by one space.  Null counts as an empty text.  All rows stay.  Rows with one id are one
    document, which has no copies within itself; null ids are together the first document.
    """
    others = [c for c in docs.columns if c != "text"]
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    numbered = bucketed(docs.select(F.monotonically_increasing_id().alias("doc"), ids.alias("id"), F.struct(*others).alias("row"), "text"),
                        "doc", "numbered")
    schema = T.StructType([numbered.schema["row"], *T.StructType.fromDDL("n_words long, n_removed long, kept string").fields])
    return numbered.join(copied_runs(numbered), "doc", "left").select("row", "text", "runs").mapInArrow(_kept_words, schema)


def documents_without_copied_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_copied_passages(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
