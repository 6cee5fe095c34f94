"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the average of the vectors of all character n-grams of its words, where a passage
counts each word once, so that one word said a hundred times doesn't drown the others.  A
linear softmax on that average gives the class.  Vectors and softmax are trained together.  A misspelt word
shares most of its n-grams with the right one, so it scores alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.staging import corpus_table
from shopstream.llm.textblocks import SpanCache, blocks, give_back_memory, in_use, mix, stops_after_letters, text_bounds, word_spans

GRAMS = (3, 4, 5)
BUCKETS = 1 << 13
DIMENSIONS = 8
#: The average of thousands of n-grams moves little, so it is magnified before the softmax.
GAIN = 50.0
#: Words of a passage.
PASSAGE = 256
#: Most labelled texts that training reads: without and with the label.
SAMPLE = (4500, 1500)
THRESHOLD = 0.7
#: Least number of training steps; small samples are read more often.
STEPS = 250

_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, max(GRAMS), dtype=np.uint64) | np.uint64(1)


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each ``<word>``, laid end to end, and their number per word."""
    texts = [f"<{w.decode('utf-8', 'replace').lower()}>" for w in words]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    word = np.repeat(np.arange(len(texts)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))  # letters from here to the word's end
    codes, found, of = np.append(codes, np.zeros(max(GRAMS), np.uint64)), [], []
    for n in GRAMS:
        fits = np.flatnonzero(left >= n)
        sums = sum(codes[fits + i] * _FACTORS[i] for i in range(n)) + np.uint64(n)
        found.append((mix(sums) % np.uint64(BUCKETS)).astype(np.int32))
        of.append(word[fits])
    order = np.argsort(np.concatenate(of), kind="stable")
    return np.concatenate(found)[order], np.bincount(np.concatenate(of), minlength=len(texts)).astype(np.int32)


def passage_words(entries: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each passage of each text, and the texts' bounds among them."""
    counts = np.diff(bounds)
    first = np.r_[0, np.cumsum(-(-counts // PASSAGE))]  # passages before each text
    within = np.arange(len(entries)) - np.repeat(bounds[:-1], counts)
    keys = np.unique((np.repeat(first[:-1], counts) + within // PASSAGE << 32) + entries)
    return keys & 0xFFFFFFFF, np.searchsorted(keys, first << 32)


def train(texts: list[str], toxic: list[int], epochs: int = 12, batch: int = 64, rate: float = 0.02) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax together; return each bucket's share of the logit and the bias.

    Both layers are linear, so one number per n-gram holds all that scoring needs.  Without
    texts of both classes every text scores the share of toxic ones.
    """
    labels = np.asarray(toxic, np.int64)
    if not 0 < labels.sum() < len(labels):
        return np.zeros(BUCKETS, np.float32), 9.0 if labels.sum() else -9.0
    cache, bags = SpanCache(grams), []
    for block in blocks(pa.array(texts, pa.string())):
        starts, ends = word_spans(block, stops_after_letters(block))
        entries, bounds = passage_words(cache.lookup(block.data, starts, ends), text_bounds(block, starts))
        for low, high in zip(bounds, bounds[1:]):
            counts = np.bincount(cache.gather(entries[low:high]), minlength=BUCKETS) if high > low else np.zeros(BUCKETS)
            used = np.flatnonzero(counts)
            bags.append((used.astype(np.uint16), (counts[used] / max(1, counts.sum()) * GAIN).astype(np.float32)))
    del cache
    draw = np.random.default_rng(11)
    weights = [draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
               draw.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(max(epochs, STEPS * batch // len(bags))):
        for some in np.array_split(draw.permutation(len(bags)), -(-len(bags) // batch)):
            x = np.zeros((len(some), BUCKETS), np.float32)
            for row, i in enumerate(some):
                x[row, bags[i][0]] = bags[i][1]
            hidden = x @ weights[0]
            logits = hidden @ weights[1] + weights[2]
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(some)), labels[some]] -= 1
            p /= len(some)
            slopes = [x.T @ (p @ weights[1].T), hidden.T @ p, p.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, means, squares):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    toward = weights[1][:, 1] - weights[1][:, 0]
    return weights[0] @ toward * GAIN, float(weights[2][1] - weights[2][0])


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows whose labels are never learned from: one in three, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: tuple[int, int] = SAMPLE) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``most`` rows of either class, in the order of a hash of the id."""
    usable = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    chosen = [usable.where(F.col("toxic") == k).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(most[k]) for k in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("text", "toxic", "doc_id").toPandas().sort_values(["doc_id", "toxic"]))
    return [t or "" for t in rows.text], rows.toxic.tolist()


def learned(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """The model of a labelled sample.  The driver, which trains it, keeps none of the memory that this took."""
    model = train(*labelled_sample(docs, labels))
    give_back_memory()
    return model


def _cache(shares: bytes) -> SpanCache:
    """For each distinct word the sum of its n-grams' shares, as float bits, and their number."""
    share = np.frombuffer(shares, np.float32)

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found, counts = grams(words)
        sums = np.bincount(np.repeat(np.arange(len(words)), counts), share[found], len(words)).astype(np.float32)
        return np.column_stack([sums.view(np.int32), counts]).ravel(), np.full(len(words), 2, np.int32)

    return SpanCache(encode)


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with ``score``, the probability that each whole text is toxic.

    Null and empty texts get the score of the bias alone.  A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    shares, bias = docs.sparkSession.sparkContext.broadcast(model[0].tobytes()), model[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = in_use(("toxicity", shares.value), lambda: _cache(shares.value))
        for batch in batches:
            for block in blocks(batch.column("text")):
                starts, ends = word_spans(block, stops_after_letters(block))
                entries, bounds = passage_words(words.lookup(block.data, starts, ends), text_bounds(block, starts))
                at = words.starts[entries]
                sums = np.r_[0, np.cumsum(words.ids[at].view(np.float32), dtype=np.float64)][bounds]
                counts = np.r_[0, np.cumsum(words.ids[at + 1], dtype=np.int64)][bounds]
                logit = np.clip(np.diff(sums) / np.maximum(1, np.diff(counts)) + bias, -30, 30)
                part = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-logit)))], names=[*part.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = learned(docs, corpus_table(spark, sf_dir, "labels"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
