"""Exact top-k inner-product search on an impact-ordered index.

A shard of vectors is held as posting segments: all components of one quantised size, over
all dimensions.  A search adds segments from the largest size down.  What is still missing
from a score is at most the length of the vector's unread part times the query's length; when
this proves that few vectors can still be among the best, the search stops and scores those
exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.staging import corpus_table

#: Vectors of an index shard and queries of a block: what one task holds.
SHARD, BLOCK = 8192, 2048
#: Sizes that components are quantised to, and how many are read between two proofs.
IMPACTS, STRIDE = 16, 4
#: Queries scored at a time.
WIDTH = 256
#: Share of vectors that may be left as possible members when a search stops early.
FEW = 0.005

INDEX = "shard int, impact int, at binary, left binary, ids binary, components binary, dims int"
HITS = "query_id long, vec_id long, score long"


def integer_rows(vectors: pd.Series) -> np.ndarray:
    """floor(256 x) of every component, in rows padded with zeros to the longest vector."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return np.floor(256 * out).astype(np.int64)


def build_shard(shard: int, ids: np.ndarray, components: np.ndarray) -> pd.DataFrame:
    """Posting segments in descending order of impact, then a row with ids and components.

    ``at`` holds the places of a segment's postings in the shard's matrix, negative for
    negative components; ``left`` each vector's length that is unread after the segment.
    """
    step = max(1.0, np.abs(components).max(initial=0) / IMPACTS)
    impacts = np.ceil(np.abs(components) / step).astype(np.int64)
    unread, rows = components.astype(np.float64), []
    for impact in range(IMPACTS, 0, -1):
        at = np.flatnonzero(impacts == impact)
        sign = np.sign(components.ravel()[at])
        unread.ravel()[at] -= sign * (impact - 0.5) * step
        rows.append((shard, impact, ((at + 1) * sign).astype(np.int32).tobytes(),
                     np.sqrt((unread ** 2).sum(1)).tobytes(), None, None, None))
    rows.append((shard, 0, None, None, ids.astype(np.int64).tobytes(), components.tobytes(), components.shape[1]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])


def search_shard(index: pd.DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of a shard for each query, but for vectors of the query's own id."""
    index = index.sort_values("impact", ascending=False)
    store, segments = index.iloc[-1], list(index.iloc[:-1].itertuples())
    ids = np.frombuffer(store.ids, np.int64)
    components = np.frombuffer(store.components, np.int64).reshape(len(ids), int(store.dims))
    dims = max(components.shape[1], queries.shape[1])
    components = np.pad(components, ((0, 0), (0, dims - components.shape[1])))
    queries = np.pad(queries, ((0, 0), (0, dims - queries.shape[1])))
    step = max(1.0, np.abs(components).max(initial=0) / IMPACTS)
    scores = np.zeros((len(queries), len(ids)))
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    own = ids[None, :] == query_ids[:, None]
    best = min(k, len(ids))
    for first in range(0, IMPACTS, STRIDE):
        read = np.zeros((len(ids), int(store.dims)))
        for segment in segments[first:first + STRIDE]:
            at = np.frombuffer(segment.at, np.int32)
            read.ravel()[np.abs(at) - 1] = np.sign(at) * (segment.impact - 0.5) * step
        scores += queries[:, :read.shape[1]].astype(np.float64) @ read.T
        # Half a unit covers the rounding of the sums.
        missing = lengths[:, None] * np.frombuffer(segments[min(first + STRIDE, IMPACTS) - 1].left) + 0.5
        least = np.where(own, -np.inf, scores - missing)
        possible = scores + missing >= np.partition(least, len(ids) - best, axis=1)[:, len(ids) - best, None]
        possible &= ~own
        if possible.mean() <= FEW:
            break
    of, member = np.nonzero(possible)
    exact = np.concatenate([np.einsum("ij,ij->i", queries[a], components[b]) for a, b in
                            zip(np.array_split(of, len(of) // 100_000 + 1), np.array_split(member, len(of) // 100_000 + 1))])
    order = np.lexsort((ids[member], -exact, of))
    of, member, exact = of[order], member[order], exact[order]
    place = np.arange(len(of)) - np.searchsorted(of, of)
    top = place < k
    return pd.DataFrame({"query_id": query_ids[of[top]], "vec_id": ids[member[top]], "score": exact[top]})


def _builder() -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    return lambda key, rows: build_shard(int(key[0]), rows["vec_id"].to_numpy(), integer_rows(rows["embedding"]))


def _searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if index.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        ids, vectors = queries["vec_id"].to_numpy(), integer_rows(queries["embedding"])
        return pd.concat([search_shard(index, ids[i:i + WIDTH], vectors[i:i + WIDTH], k) for i in range(0, len(ids), WIDTH)])

    return search


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; components become floor(256 x).  Vectors that
    are null or hold a null, NaN or infinite component take no part, nor do null ids; shorter
    vectors count as ending in zeros.  Repeated rows each take a place; a repeated query id is
    one query.  Other columns are not read.  Returns ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)

    vectors, queries = usable(vectors), usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, SHARD), (queries, BLOCK)))
    # Equal ids spread over the shards too, by their place in the input.
    index = (vectors.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).cast("int"))
             .groupBy("shard").applyInPandas(_builder(), INDEX)
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    hits = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(_searcher(k), HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id 50 divides."""
    vectors = corpus_table(spark, sf_dir, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))
