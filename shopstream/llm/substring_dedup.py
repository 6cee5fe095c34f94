"""Removes byte strings that occur more than once, found with suffix arrays.

Every window of a text has an anchor: the short string in it with the smallest hash.  Equal
windows have equal anchors in the same place, so texts are cut into stretches of windows that
share an anchor, and stretches are compared only with those of the same anchor.  Stretches
that occur as a whole elsewhere are repeated throughout.  For the rest a suffix array over
blocks of bytes, laid out from the anchor, finds stretches that share as many blocks as a
window holds, and the windows of those are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.fingerprints import marked, repeat_bitmap
from shopstream.llm.staging import bucketed, corpus_table, staged
from shopstream.llm.suffix_array import suffix_array
from shopstream.llm.textblocks import Block, blocks, give_back_memory, prefix_hashes, ranges, span_hashes, text_hashes

WINDOW = 200
ANCHOR = 16
BLOCK = 16
#: Window starts handled at a time; the low bits of a key hold the place of an anchor.
SEGMENT = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
#: Stretches that a task compares at a time.
SHARE = 5_000
#: Size of the bitmap of repeated anchors that tasks receive: 16 MB.
BITMAP_BITS = 27

STRETCHES = "anchor long, content long, windows int, anchor_at int, doc long, at long"
RUNS = "anchor long, content long, runs array<struct<at:int,windows:int>>"


def stretches(block: Block, running: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """First window start, number of windows, anchor hash and anchor place of each stretch."""
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    span = WINDOW - ANCHOR + 1  # anchors that a window holds
    for low in range(0, len(block.data) - WINDOW + 1, SEGMENT):
        places = np.arange(low, min(len(block.data), low + SEGMENT + WINDOW - 1) - ANCHOR + 1)
        anchors = span_hashes(running, places, places + ANCHOR)
        least, reach = (anchors & ~_PLACE) | (places - low).astype(np.uint64), 1
        while 2 * reach <= span:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if reach < span:
            least = np.minimum(least[:reach - span], least[span - reach:])
        starts = np.flatnonzero(places[:len(least)] + WINDOW <= ends[low:low + len(least)])
        if not len(starts):
            continue
        at = (least[starts] & _PLACE).astype(np.int64)
        opens = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (np.diff(starts) > 1)])
        yield starts[opens] + low, np.diff(opens, append=len(starts)), anchors[at[opens]], at[opens] + low


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """Bitmap of the anchors of more than one stretch."""
    def extract(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch.column("text")):
            for _, _, anchors, _ in stretches(block, prefix_hashes(block.data)):
                yield anchors

    return repeat_bitmap(docs.select("text"), extract, 44, min(16, max(5, docs.count().bit_length() - 12)), BITMAP_BITS)


def shared_stretches(numbered: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Places of the stretches whose anchor the bitmap marks, with a hash of their bytes."""
    repeated = numbered.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            for block in blocks(batch.column("text")):
                running = prefix_hashes(block.data)
                for first, windows, anchors, at in stretches(block, running):
                    chosen = marked(repeated.value, anchors)
                    first, windows, anchors, at = first[chosen], windows[chosen], anchors[chosen], at[chosen]
                    ends = first + windows + WINDOW - 1
                    text = np.searchsorted(block.offsets, first, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors.view(np.int64)), pa.array(text_hashes(block.data, first, ends, running).view(np.int64)),
                         pa.array(windows.astype(np.int32)), pa.array((at - first).astype(np.int32)),
                         pa.array(doc[block.first + text]), pa.array(first - block.offsets[text])],
                        names=[c.split()[0] for c in STRETCHES.split(", ")])

    return numbered.select("doc", "text").mapInArrow(run, STRETCHES)


def _equal_windows(rows: pd.DataFrame, texts: np.ndarray, offsets: np.ndarray, running: np.ndarray, keep_first: bool) -> pd.DataFrame:
    """Runs of windows of the chosen stretches that occur among them more than once."""
    windows = rows["windows"].to_numpy()[texts].astype(np.int64)
    starts = ranges(offsets[texts], windows)
    of = np.repeat(np.arange(len(texts)), windows)
    within = starts - offsets[texts][of]
    _, inverse, counts = np.unique(span_hashes(running, starts, starts + WINDOW), return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    if keep_first:
        order = np.lexsort((rows["start"].to_numpy()[texts][of] + within, rows["doc"].to_numpy()[texts][of], inverse))
        repeated[order[np.cumsum(counts) - counts]] = False
    repeated = np.flatnonzero(repeated)
    of, within = of[repeated], within[repeated]
    opens = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (np.diff(within) > 1)]) if len(of) else of
    runs: dict[int, list[dict[str, int]]] = {}
    for text, at, n in zip(texts[of[opens]].tolist(), within[opens].tolist(), np.diff(opens, append=len(of)).tolist()):
        runs.setdefault(text, []).append({"at": at, "windows": n})
    found = rows.iloc[list(runs)]
    return pd.DataFrame({"anchor": found["anchor"], "content": found["content"], "runs": pd.Series(list(runs.values()), found.index, object)})


def compare_stretches(rows: pd.DataFrame, keep_first: bool = False) -> pd.DataFrame:
    """Runs of windows that the stretches of one share have in common, or that an earlier one has."""
    lengths = rows["bytes"].map(len).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    running = prefix_hashes(np.frombuffer(b"".join(rows["bytes"]), np.uint8))
    first = rows["anchor_at"].to_numpy() % BLOCK
    counts = (lengths - first) // BLOCK
    of = np.repeat(np.arange(len(rows)), counts)
    starts = (offsets + first)[of] + BLOCK * ranges(np.zeros(len(rows), np.int64), counts)
    _, names = np.unique(span_hashes(running, starts, starts + BLOCK), return_inverse=True)
    # A symbol of its own ends each stretch, so no common prefix reaches over its end.
    ends = np.cumsum(counts)
    text = np.insert(names + len(rows), ends, np.arange(len(rows)))
    order = np.array(suffix_array(text), np.int64)
    blocks_held = (WINDOW - BLOCK + 1) // BLOCK
    padded = np.append(text, np.full(blocks_held, -1))
    alike = np.ones(len(order) - 1, bool)
    for i in range(blocks_held):
        alike &= padded[order[:-1] + i] == padded[order[1:] + i]
    owner = np.insert(of, ends, np.arange(len(rows)))
    return _equal_windows(rows, np.unique(owner[np.r_[order[:-1][alike], order[1:][alike]]]), offsets, running, keep_first)


def with_bytes(kinds: DataFrame, numbered: DataFrame) -> DataFrame:
    """``kinds`` with the bytes of each, taken from the text where its first copy stands."""
    wanted = kinds.groupBy("doc").agg(F.collect_list(F.struct(*kinds.columns)).alias("kinds"))
    text = F.col("text").cast("binary")
    cut = F.transform("kinds", lambda k: k.withField("bytes", F.substring(text, (k["start"] + 1).cast("int"), k["windows"] + WINDOW - 1)))
    return numbered.select("doc", "text").join(wanted, "doc").select(F.explode(cut).alias("kind")).select("kind.*")


def common_runs(kinds: DataFrame, numbered: DataFrame, keep_first: bool, share: int = SHARE) -> DataFrame:
    """Windows that different stretches of one anchor have in common.

    An anchor whose stretches all occur twice as a whole has nothing left to find, unless first
    copies are kept.  An anchor with more stretches than a share is dealt over several.  Equal
    windows that were dealt apart are then matched by their hashes, so no task holds all
    stretches of an anchor.
    """
    per_anchor = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1")
    if not keep_first:
        per_anchor = per_anchor.where("fewest = 1")
    rows = staged(with_bytes(kinds.drop("copies").join(per_anchor.drop("fewest"), "anchor"), numbered), "stretches")
    parts = F.ceil(F.col("kinds") / share)
    shares = max(1, -(-rows.count() // share))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        common = compare_stretches(part, keep_first)
        give_back_memory()
        return common

    found = (rows.withColumn("share", F.pmod(F.xxhash64("anchor", F.pmod("content", parts)), F.lit(shares)))
             .groupBy("share").applyInPandas(compare, RUNS))

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1_000):
                part = batch.iloc[low:low + 1_000]
                lengths, windows = part["bytes"].map(len).to_numpy(), part["windows"].to_numpy().astype(np.int64)
                offsets = np.cumsum(lengths) - lengths
                of, starts = np.repeat(np.arange(len(part)), windows), ranges(offsets, windows)
                at = starts - offsets[of]
                running = prefix_hashes(np.frombuffer(b"".join(part["bytes"]), np.uint8))
                anchor, content, doc, start = (part[c].to_numpy()[of] for c in ("anchor", "content", "doc", "start"))
                yield pd.DataFrame({"hash": span_hashes(running, starts, starts + WINDOW).view(np.int64), "anchor": anchor,
                                    "content": content, "at": at, "doc": doc, "place": start + at})

    apart = rows.where(parts > 1).mapInPandas(hashes, "hash long, anchor long, content long, at int, doc long, place long")
    twice = apart.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc", "place")).alias("first")).where("n > 1")
    matched = apart.join(twice, "hash")
    if keep_first:
        matched = matched.where(F.struct("doc", "place") != F.col("first"))
    return found.unionByName(matched.select("anchor", "content", F.array(F.struct("at", F.lit(1).alias("windows"))).alias("runs")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the marked bytes out of each text."""
    for batch in batches:
        texts, out = batch.column("text").cast(pa.large_binary()), []
        for text, runs in zip(texts, batch.column("runs")):
            text = text.as_py() or b""
            if not runs.is_valid:
                out.append((len(text), 0, 0, text))
                continue
            edges = np.zeros(len(text) + 1, np.int32)
            starts = runs.values.field("start").to_numpy()
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + runs.values.field("length").to_numpy(), -1)
            gone = np.cumsum(edges[:-1]) > 0
            out.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                        np.frombuffer(text, np.uint8)[~gone].tobytes()))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
            names=["row", "n_bytes", "n_removed", "n_spans", "kept"])


def whole_characters(kept: Column) -> Column:
    """The text that bytes spell, without the rest of characters that were cut.

    Replacement characters (U+FFFD) go as well.
    """
    return F.regexp_replace(F.make_valid_utf8(kept.cast("string")), "\ufffd", "")


def remove_repeated_strings(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """Remove each byte in a 200-byte string that starts anywhere else too.

    With ``keep_first`` the string that comes first in the table stays, and only later ones go.
    Returns ``row``, a structure of the columns of ``docs`` but for the text, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the bytes left of the text; a
    character may be cut.  Null counts as empty.  All rows stay, and repeated rows are copies of
    each other.
    """
    others = [c for c in docs.columns if c != "text"]
    numbered = bucketed(docs.select(F.monotonically_increasing_id().alias("doc"), F.struct(*others).alias("row"), "text"), "doc", "numbered")
    places = staged(shared_stretches(numbered, repeated_anchors(numbered)), "shared-stretches")
    kinds = staged(places.groupBy("anchor", "content", "windows", "anchor_at").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", F.col("at").alias("start"))).alias("first")).select("*", "first.*").drop("first"), "kinds")
    # A stretch that occurs twice is repeated throughout.
    found = common_runs(kinds, numbered, keep_first).withColumn("but", F.lit(None).cast("struct<doc:long,start:long>")).unionByName(
        kinds.where("copies > 1").select("anchor", "content", F.array(F.struct(F.lit(0).alias("at"), "windows")).alias("runs"),
                                         F.when(F.lit(keep_first), F.struct("doc", "start")).alias("but")))
    runs = (places.select("anchor", "content", "doc", F.col("at").alias("start")).join(found, ["anchor", "content"])
            .where(~F.struct("doc", "start").eqNullSafe(F.col("but")))
            .select("doc", "start", F.explode("runs").alias("run"))
            .groupBy("doc").agg(F.collect_list(F.struct(
                (F.col("start") + F.col("run.at")).alias("start"), (F.col("run.windows") + WINDOW - 1).cast("long").alias("length"))).alias("runs")))
    schema = T.StructType([numbered.schema["row"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])
    return numbered.join(runs, "doc", "left").select("row", "text", "runs").mapInArrow(_cut, schema)


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
