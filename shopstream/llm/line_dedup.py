"""Deletes later copies of runs of lines that documents share.

The lines of all documents, as hashes, form sequences whose suffixes are sorted by prefix
doubling: from the order by the first h lines follows the order by 2h lines, as the place of a
suffix and of the one h lines on.  Suffixes that no other shares h lines with are settled and
leave the table, so it shrinks to the longest copies.  Suffixes in one place after a step are
an interval of the suffix array whose common prefix has at least that many lines: a repeated
run.  Its first occurrence stays and the others are deleted.

A run of any length counts if it holds enough words.  Each of its lines then lies in a window
within the run that has just enough: the shortest from some line on, or the shortest up to some
line.  So only these windows, at most two a line, are looked up, each by the places of the two
stretches of h lines, h a power of two, that cover it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.staging import corpus_table, staged
from shopstream.llm.textblocks import Block, blocks, text_hashes, word_spans

#: Words that a repeated run must hold; shorter ones, like a greeting, are ordinary writing.
MIN_WORDS = 20

LINES = "doc long, line int, place long, ahead int, behind int"


def _line_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, without their line ends, and the text that each is in."""
    cuts = np.flatnonzero(block.data == ord("\n"))
    text = np.r_[np.searchsorted(block.offsets, cuts, "right") - 1, np.arange(len(block))]
    starts = np.r_[cuts + 1, block.offsets[:-1]]
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    last = np.r_[text[1:] != text[:-1], True]
    ends = np.r_[starts[1:] - 1, 0]
    ends[last] = block.offsets[1:]
    return starts, ends, text


def _windows(before: np.ndarray, after: np.ndarray, text: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines in the shortest run with ``min_words`` from each line on, and up to it; 0 if its text has none."""
    at = np.arange(len(text))
    end = np.maximum(np.searchsorted(after, before + min_words), at)
    start = np.minimum(np.searchsorted(before, after - min_words, "right") - 1, at)
    ahead = np.where(np.r_[text, -1][end] == text, end - at + 1, 0)
    behind = np.where((start >= 0) & (text[start] == text), at - start + 1, 0)
    return ahead.astype(np.int32), behind.astype(np.int32)


def line_table(numbered: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """A row for each line: its document, number, hash, and the lines in the windows from it on and up to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            for block in blocks(batch.column("text")):
                starts, ends, text = _line_spans(block)
                words, _ = word_spans(block)
                first = np.searchsorted(text, np.arange(len(block)))
                ahead, behind = _windows(np.searchsorted(words, starts), np.searchsorted(words, ends), text, min_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[block.first + text]), pa.array((np.arange(len(text)) - first[text]).astype(np.int32)),
                     pa.array(text_hashes(block.data, starts, ends).view(np.int64)),
                     pa.array(ahead), pa.array(behind)],
                    names=["doc", "line", "place", "ahead", "behind"])

    return numbered.select("doc", "text").mapInArrow(run, LINES)


def _later_windows(windows: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Windows of ``length`` to under twice as many lines that an earlier one equals."""
    head = shared.select("doc", "line", F.struct("place", "offset").alias("head"))
    tail = shared.select("doc", F.col("line").alias("tail_line"), F.struct("place", "offset").alias("tail"))
    placed = staged(windows.where(F.col("lines").between(length, 2 * length - 1)).join(head, ["doc", "line"])
                    .withColumn("tail_line", F.col("line") + F.col("lines") - length).join(tail, ["doc", "tail_line"])
                    .select("doc", "line", "lines", "head", "tail"), "line-windows")
    same = ["lines", "head", "tail"]
    first = placed.groupBy(*same).agg(F.min(F.struct("doc", "line")).alias("first"), F.max(F.struct("doc", "line")).alias("last"))
    return (placed.join(first.where("first != last"), same).where(F.struct("doc", "line") != F.col("first"))
            .select("doc", "line", "lines"))


def repeated_runs(lines: DataFrame) -> DataFrame:
    """``doc``, ``line`` and ``lines`` of windows that are later copies.

    Together they cover every later copy of a run, of any length, that has the words of a window.
    """
    # A place is the first line's hash and a count of smaller suffixes that begin with that line.
    pairs = lines.withColumn("offset", F.lit(0).cast("long"))
    place, length = ["place", "offset"], 1
    while True:
        groups = pairs.groupBy(*place).agg(F.count("*").alias("n"), F.min(F.struct("doc", "line")).alias("first")).where("n > 1")
        if length > 1:
            smaller = Window.partitionBy("place", "offset").orderBy("place_2", "offset_2").rowsBetween(Window.unboundedPreceding, -1)
            groups = groups.withColumn("smaller", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
        else:
            groups = groups.withColumn("smaller", F.lit(0).cast("long"))
        own = ["ahead", "behind", (F.struct("doc", "line") != F.col("first")).alias("later")] if length == 1 else []
        shared = staged(pairs.join(groups, place).select(
            "doc", "line", "place", (F.col("offset") + F.col("smaller")).alias("offset"), *own), "line-runs")
        if length == 1:
            found = shared.where("later and ahead = 1").select("doc", "line", F.lit(1).alias("lines"))
            # The first and the last line of a repeated window are repeated lines.
            windows = shared.select("doc", "line", F.col("ahead").alias("lines")).unionByName(
                shared.select("doc", (F.col("line") - F.col("behind") + 1).alias("line"), F.col("behind").alias("lines"))).where("lines > 1")
            longest = windows.agg(F.max("lines")).first()[0] or 1
        else:
            found = found.unionByName(_later_windows(windows, shared, length))
        if 2 * length > longest or shared.isEmpty():
            return found
        follower = shared.select("doc", (F.col("line") - length).alias("line"), F.col("place").alias("place_2"),
                                 F.col("offset").alias("offset_2"))
        pairs = shared.select("doc", "line", "place", "offset").join(follower, ["doc", "line"])
        place, length = ["place", "offset", "place_2", "offset_2"], 2 * length


@F.pandas_udf(T.StructType().add("text", "string").add("n_removed", "long").add("n_lines", "long"))
def _without_runs(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
    out = []
    for whole, found in zip(text, runs):
        lines = (whole or "").split("\n")
        if found is None:
            out.append((whole, 0, len(lines)))
            continue
        edges = np.zeros(len(lines) + 1, np.int64)
        for run in found:
            edges[run["line"]] += 1
            edges[run["line"] + run["lines"]] -= 1
        kept = [line for line, covered in zip(lines, np.cumsum(edges)) if not covered]
        out.append(("\n".join(kept), len(lines) - len(kept), len(lines)))
    return pd.DataFrame(out, columns=["text", "n_removed", "n_lines"])


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated line runs, plus ``n_lines`` and ``n_removed``.

    Documents are in the order of the table.  All rows stay; one that was a copy throughout has
    an empty text.  Null and empty texts stay as they are.  Columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    numbered = staged(docs.select(F.monotonically_increasing_id().alias("doc"), F.struct("*").alias("row")), "numbered")
    numbered = numbered.select("doc", "row", F.col("row.text").alias("text"))
    runs = repeated_runs(line_table(numbered, min_words))
    # Of the runs that begin in a line the longest holds the others.
    runs = (runs.groupBy("doc", "line").agg(F.max("lines").alias("lines"))
            .groupBy("doc").agg(F.collect_list(F.struct("line", "lines")).alias("runs")))
    cleaned = numbered.drop("text").join(runs, "doc", "left").withColumn("new", _without_runs("row.text", "runs"))
    return cleaned.select(*[F.col("new.text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns],
                          "new.n_lines", "new.n_removed")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated runs of lines."""
    return remove_repeated_lines(corpus_table(spark, sf_dir, "documents").select("doc_id", "text"))
