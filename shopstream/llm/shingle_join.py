"""Joins documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Two such sets share a token among the first fifth of each, whatever one order of all tokens
both follow.  Candidates must pass this test in several orders, all with rare tokens first,
before their whole sets are compared.  Three things keep groups of copies small: equal sets
are one set; a set that shares too few tokens with any other leaves at once; and sets that
short chains of proven links already join are never paired again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.fingerprints import marked, repeat_bitmap
from shopstream.llm.staging import corpus_table, staged
from shopstream.llm.textblocks import LOWER, blocks, mix, text_bounds, text_hashes, word_spans

WORDS = 5
#: Global token orders in which two sets must share a token of their prefixes.
ORDERS = 3
#: Size of the bitmap of repeated shingles that tasks receive: 16 MB.
BITMAP_BITS = 27

_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, WORDS, dtype=np.uint64) | np.uint64(1)


def _runs_of_words(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` neighbours in a row of word hashes."""
    count = max(0, len(words) - n + 1)
    return mix(sum((words[i:i + count] * _FACTORS[i] for i in range(n)), np.full(count, n, np.uint64)))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than five words make one shingle."""
    for block in blocks(texts):
        lower = LOWER[block.data]
        starts, ends = word_spans(block)
        words = text_hashes(lower, starts, ends)
        shingles, bounds = _runs_of_words(words, WORDS), text_bounds(block, starts).tolist()
        for low, high in zip(bounds, bounds[1:]):
            n = high - low
            own = np.sort(shingles[low:high - WORDS + 1] if n >= WORDS else _runs_of_words(words[low:high], n)[:n])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def token_sets(numbered: DataFrame) -> DataFrame:
    """``number``, ``row`` and ``n`` of every text; ``key`` and ``tokens`` of those that may have a link.

    At least four fifths of the shingles of a linked text occur in another text.
    """
    size = numbered.count().bit_length()
    bitmap = numbered.sparkSession.sparkContext.broadcast(repeat_bitmap(
        numbered.select("text"), lambda batch: shingle_sets(batch.column("text")), min(63, max(BITMAP_BITS, size + 26)),
        min(16, max(5, size - 10)), BITMAP_BITS))
    schema = T.StructType([*numbered.drop("text").schema.fields, *T.StructType.fromDDL("n long, key binary, tokens array<long>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, tokens = [], [], []
            for own in shingle_sets(batch.column("text")):
                shared = len(own) and 5 * int(marked(bitmap.value, own).sum()) >= 4 * len(own)
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if shared else None)
                tokens.append(own.view(np.int64) if shared else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("number"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(tokens, pa.list_(pa.int64()))], names=schema.names)

    return numbered.select("number", "row", "text").mapInArrow(run, schema)


def prefixes(sets: DataFrame) -> DataFrame:
    """The prefix tokens of each set: ``node``, ``n``, ``order``, ``token`` and ``place`` in that order.

    Tokens of one set alone come first in every order and match nothing, so they only count.
    """
    tokens = sets.select("node", "n", F.explode("tokens").alias("token"))
    repeated = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("node")
    placed = tokens.join(repeated, "token").withColumn("alone", F.col("n") - F.count("*").over(own))
    for k in range(ORDERS):
        placed = placed.withColumn(f"place_{k}", F.col("alone") + F.row_number().over(own.orderBy("sets", F.xxhash64(F.lit(k), "token"), "token")) - 1)
    places = F.explode(F.array(*[F.struct(F.lit(k).alias("order"), F.col(f"place_{k}").alias("place")) for k in range(ORDERS)]))
    return placed.select("node", "n", "token", places.alias("at")).select("node", "n", "token", "at.*").where("place <= floor(n / 5)")


def _alike(shared: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with so many shared tokens have a similarity of 0.8."""
    return 9 * shared >= 4 * (a + b)


def proven_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` whose whole sets are alike."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("tokens").alias(f"tokens_{name}"))

    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_alike(shared, F.size("tokens_a"), F.size("tokens_b"))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that links lead to, as ``label``, for every linked node.

    Labels pass along links and then jump to the label's own label, until none changes.
    """
    edges = staged(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = staged(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        passed = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = staged(passed.join(onward, "label").select("node", "old", F.least("label", "next").alias("label")), "labels")
        labels = moved.drop("old")
        if moved.where("label < old").isEmpty():
            return labels


def joined_sets(sets: DataFrame) -> DataFrame:
    """``node`` and ``label`` of all distinct sets that are linked with another one.

    First each set is compared with the first one that has the same prefix token.  Most groups
    of near copies come together by that.  Then all other pairs that share a prefix token and
    are still apart are compared, if they share one in every order.
    """
    found = staged(prefixes(sets), "prefixes")
    first = found.where("order = 0").select("node", "n", "token", "place")
    heads = first.groupBy("token").agg(F.min(F.struct("node", "n")).alias("head"), F.count("*").alias("sets")).where("sets > 1")
    stars = (first.join(heads, "token").select(F.col("head.node").alias("a"), F.col("node").alias("b"), F.col("head.n").alias("m"), "n")
             .where("a < b and 5 * least(m, n) >= 4 * greatest(m, n)").select("a", "b").distinct())
    links = staged(proven_links(stars, sets), "star-links")
    labels = components(links)

    apart = first.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = apart.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("token")
    apart = staged(apart.join(mixed, "token"), "apart")
    a, b = apart.alias("a"), apart.alias("b")
    most = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))  # shared tokens, if this is the first
    pairs = (a.join(b, "token").where((F.col("a.node") < F.col("b.node")) & (F.col("a.label") != F.col("b.label")))
             .where(_alike(most, F.col("a.n"), F.col("b.n"))).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    others = found.where("order > 0").groupBy("node").pivot("order", list(range(1, ORDERS))).agg(F.collect_list("token"))
    for name in ("a", "b"):
        pairs = pairs.join(others.select(F.col("node").alias(name), *[F.col(str(k)).alias(f"{name}_{k}") for k in range(1, ORDERS)]), name)
    for k in range(1, ORDERS):
        pairs = pairs.where(F.arrays_overlap(f"a_{k}", f"b_{k}"))
    return components(links.unionByName(proven_links(pairs.select("a", "b"), sets)))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents joined by a shingle similarity of at least 0.8.

    Returns for each row of ``docs``: ``row``, a structure of its columns but for the text,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group) and ``kept``, true for
    one row of each group, which has that id.  Null and blank texts have no shingles and stand
    alone, as do texts without a near copy.  Repeated rows are copies of each other.  Null ids
    count only where a group has no other.
    """
    others = [c for c in docs.columns if c != "text"]
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*others).alias("row"), "text")
    rows = staged(token_sets(numbered), "token-sets")
    least = F.min(F.struct(F.col("row.doc_id").isNull().alias("none"), F.col("row.doc_id").alias("id"), "number"))
    kinds = staged(rows.where("key is not null").groupBy("key").agg(F.min("number").alias("node"), least.alias("least")), "kinds")
    sets = staged(rows.join(kinds.select(F.col("node").alias("number")), "number").select(F.col("number").alias("node"), "n", "tokens"), "sets")
    labelled = kinds.join(joined_sets(sets), "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = labelled.groupBy("label").agg(F.min("least").alias("chosen"))
    chosen = labelled.join(groups, "label").select("key", "chosen")
    alone = rows.where("key is null").select("row", F.col("n").alias("n_shingles"), F.col("row.doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return alone.unionByName(rows.where("key is not null").join(chosen, "key").select(
        "row", F.col("n").alias("n_shingles"), F.col("chosen.id").alias("component_id"), (F.col("number") == F.col("chosen.number")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select("row.doc_id", "n_shingles", "component_id", "kept")
