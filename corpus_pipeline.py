"""Cleans a text corpus and packs it into training sequences.

Toxic documents go, later copies of line runs are cut, one document of each group of near
copies stays, later copies of strings that documents still share are cut, and what is left is packed.
``run(spark, folder)`` does it all; each stage also works alone.  Null and empty texts stay to
the end, null as empty text; a column named ``n_removed`` or ``n_lines`` is replaced by such a count.

A stage first removes the work tables of the stage before, so write each result, as ``run``
does, before you call the next stage.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import line_dedup, packing, shingle_join, substring_dedup, toxicity
from shopstream.llm.staging import corpus_table, noting, remove_staged, small_batches, staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_work_tables: list[str] = []


def _stage(work: Stage) -> Stage:
    @functools.wraps(work)
    def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        small_batches(spark)
        remove_staged(spark, _work_tables)
        with noting(_work_tables):
            return work(spark, docs, sf_dir)

    return stage


def _with_text(docs: DataFrame, columns: list[str], changed: Column) -> DataFrame:
    """``docs`` with the length of changed texts renewed, without those that lost all their words."""
    docs = docs.where(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        docs = docs.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return docs.select(*columns)


@_stage
def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, learned from the labels in ``sf_dir``."""
    model = toxicity.learned(docs, corpus_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("score") < toxicity.THRESHOLD).select(*docs.columns)


@_stage
def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of runs of lines; those that were copies throughout go."""
    return _with_text(line_dedup.remove_repeated_lines(docs), docs.columns, F.col("n_removed") > 0)


@_stage
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and every document without any."""
    numbered = staged(docs.select(F.struct(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")).alias("own")), "numbered")
    groups = shingle_join.near_duplicate_groups(numbered.select("own.number", "own.row.doc_id", "own.row.text"))
    gone = groups.where("not kept").select(F.col("row.number").alias("gone"))
    return numbered.join(gone, F.col("own.number") == F.col("gone"), "left_anti").select("own.row.*")


@_stage
def without_shared_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of strings; those that had nothing else go."""
    cut = substring_dedup.remove_repeated_strings(docs, keep_first=True)
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "n_removed")]
    texts = cut.select(*others, "n_removed", F.when(F.col("n_removed") > 0, substring_dedup.whole_characters(F.col("kept")))
                       .otherwise(F.col("kept").cast("string")).alias("text"))
    return _with_text(texts, docs.columns, F.col("n_removed") > 0)


@_stage
def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all token pieces of the documents in sequences of at most 4,096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("shared strings", without_shared_strings),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each to the table that the one before wrote."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
