"""Finds fixed phrases: two or three words that stand together far more often than apart.

Each task counts phrases in a trie of hash tables.  A phrase is the ids of its words; the bits
of these ids, mixed so that common first words don't crowd one branch, lead through the shallow
trie to a table.  A table that fills up bursts into a branch for each next four bits.  When a task
holds too many phrases, its largest subtree leaves as a sorted run.  All runs of one prefix are
then merged together.

A phrase is never more common than its parts.  So only phrases are counted whose parts, one word
shorter, are common enough by themselves.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.fingerprints import marked
from shopstream.llm.staging import corpus_table, staged
from shopstream.llm.textblocks import LOWER, Block, blocks, mix, text_bounds, text_hashes, word_spans

#: Characters that end a piece of text, besides line ends; no phrase reaches over them.
STOPS = b".,;:!?"
MIN_COUNT = 10
TOP = 2000
#: A phrase goes if a longer one accounts for this share of its occurrences, in per cent.
COVERED = 50

#: Phrases in a table before it bursts, and in a task before it sends a run.
BURST, HELD = 1 << 12, 1 << 20
#: Words of text for each prefix whose runs are merged in one group.
PER_PREFIX = 1 << 21
#: Size of the bitmap of common words or phrases that tasks receive: 16 MB.
BITMAP_BITS = 27

_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, 3, dtype=np.uint64) | np.uint64(1)
_ENDS = np.zeros(256, bool)
_ENDS[[*STOPS, *range(0x0A, 0x0E)]] = True
#: A-Z in lower case, and a space for each stop.
_WORDS = LOWER.copy()
_WORDS[list(STOPS)] = ord(" ")


def phrase_ids(ids: np.ndarray) -> np.ndarray:
    """One id for each row of word ids."""
    return mix((ids * _FACTORS[:ids.shape[1]]).sum(axis=1, dtype=np.uint64))


class PhraseTrie:
    """Counts of phrases of ``width`` words in hash tables under a trie."""

    def __init__(self, width: int):
        self.width, self.root, self.size = width, [Counter() for _ in range(16)], 0

    def add(self, ids: np.ndarray) -> None:
        self._add(self.root, np.ascontiguousarray(ids).view(f"V{8 * self.width}").ravel(), phrase_ids(ids), 60)

    def _add(self, branches: list, phrases: np.ndarray, paths: np.ndarray, shift: int) -> None:
        branch = (paths >> np.uint64(shift) & np.uint64(15)).astype(np.uint8)
        order = np.argsort(branch, kind="stable")
        phrases, paths, cuts = phrases[order], paths[order], np.searchsorted(branch[order], np.arange(17))
        for b, (low, high) in enumerate(zip(cuts, cuts[1:])):
            if low == high:
                continue
            if isinstance(branches[b], list):
                self._add(branches[b], phrases[low:high], paths[low:high], shift - 4)
                continue
            before = len(branches[b])
            branches[b].update(phrases[low:high].tolist())
            self.size += len(branches[b]) - before
            if len(branches[b]) > BURST and shift:
                branches[b] = self._burst(branches[b], shift - 4)

    def _burst(self, table: Counter, shift: int) -> list[Counter]:
        branches = [Counter() for _ in range(16)]
        paths = phrase_ids(np.frombuffer(b"".join(table), np.uint64).reshape(-1, self.width))
        for (phrase, n), b in zip(table.items(), (paths >> np.uint64(shift) & np.uint64(15)).tolist()):
            branches[b][phrase] = n
        return branches

    def take_largest(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Remove the largest subtree: its paths in order, with word ids and counts."""
        def tables(node: list | Counter) -> list[Counter]:
            return [t for branch in node for t in tables(branch)] if isinstance(node, list) else [node]

        held = [tables(branch) for branch in self.root]
        b = max(range(16), key=lambda i: sum(map(len, held[i])))
        self.root[b] = Counter()
        ids = np.frombuffer(b"".join(phrase for t in held[b] for phrase in t), np.uint64).reshape(-1, self.width)
        counts = np.fromiter((n for t in held[b] for n in t.values()), np.int64, len(ids))
        self.size -= len(ids)
        paths = phrase_ids(ids)
        order = np.argsort(paths)
        return paths[order], ids[order], counts[order]


def _languages(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    """The languages of a batch, and the salt that each text's language gives its words."""
    coded = pc.fill_null(batch.column("lang").cast(pa.string()), "und").dictionary_encode()
    names = coded.dictionary.to_pylist()
    return [names[i] for i in coded.indices.to_pylist()], _salts(names)[coded.indices.to_numpy()]


def _word_ids(words: list[str]) -> np.ndarray:
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw], dtype=np.int64)
    return text_hashes(np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends) if raw else np.zeros(0, np.uint64)


def _salts(languages: list[str]) -> np.ndarray:
    """Mixed once more than words are, so that "fr" in English is not "en" in French."""
    return mix(_word_ids(languages))


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n`` of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found, pa.binary()).cast(pa.string()),
                                                  pa.array(found.values(), pa.int64())], names=["lang", "word", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(_languages(batch)[0], batch.column("text").cast(pa.large_binary())):
                counts[lang].update((text.as_py() or b"").translate(_WORDS.tobytes()).split())
            if sum(map(len, counts.values())) > HELD:
                yield from rows()
        yield from rows()

    return docs.select("lang", "text").mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def with_ids(words: DataFrame) -> DataFrame:
    """``words`` with ``w``, the id of a word in its language."""
    @F.pandas_udf("long")
    def ids(lang: pd.Series, word: pd.Series) -> pd.Series:
        return pd.Series(mix(_word_ids(word.tolist()) + _salts(lang.tolist())).view(np.int64))

    return words.withColumn("w", ids("lang", "word"))


def bitmap_of(ids: DataFrame, bits: int = BITMAP_BITS) -> np.ndarray:
    """Packed bitmap over the leading bits of the 64-bit ids in column ``id``.

    Its size is fixed.  Where it fills up, it marks more ids than those given, never less.
    """
    place = F.shiftrightunsigned("id", 64 - bits)
    found = (ids.select(F.shiftrightunsigned(place, 5).alias("at"), F.expr(f"shiftleft(1L, cast(31 - shiftrightunsigned(id, {64 - bits}) % 32 as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("marks")).toArrow())
    out = np.zeros(1 << (bits - 5), ">u4")
    out[found["at"].to_numpy()] = found["marks"].to_numpy()
    return out.view(np.uint8)


def count_phrases(docs: DataFrame, width: int, common: np.ndarray, prefixes: int, min_count: int) -> DataFrame:
    """Word ids ``w1``, ``w2`` ... and ``a``, the occurrences, of phrases that occur often enough.

    ``common`` marks the words, or the phrases one word shorter, that do.
    """
    known = docs.sparkSession.sparkContext.broadcast(common)
    shift = np.uint64(64 - prefixes.bit_length() + 1)

    def phrases(block: Block, languages: np.ndarray) -> np.ndarray:
        starts, ends = word_spans(Block(block.first, _WORDS[block.data], block.offsets))
        bounds = text_bounds(block, starts)
        text = np.repeat(np.arange(len(block)), np.diff(bounds))
        words = mix(text_hashes(LOWER[block.data], starts, ends) + languages[block.first + text])
        piece = np.r_[0, np.cumsum(_ENDS[block.data])][starts] + text  # both only grow, so it tells pieces apart
        n = max(0, len(words) - width + 1)
        ids = np.stack([words[i:i + n] for i in range(width)], axis=1)
        shorter = words if width == 2 else phrase_ids(np.stack([words[:-1], words[1:]], axis=1)) if len(words) else words
        often = marked(known.value, shorter)
        return ids[(piece[:n] == piece[width - 1:width - 1 + n]) & often[:n] & often[1:n + 1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(width)

        def largest() -> pa.RecordBatch:
            paths, ids, counts = trie.take_largest()
            prefix = (paths >> shift).astype(np.int64) if prefixes > 1 else np.zeros(len(paths), np.int64)
            cuts = np.flatnonzero(np.diff(prefix, prepend=-1))
            runs = list(zip(cuts, [*cuts[1:], len(ids)]))
            return pa.RecordBatch.from_arrays(
                [pa.array(prefix[cuts]), pa.array([ids[a:b].T.tobytes() for a, b in runs], pa.binary()),
                 pa.array([counts[a:b].tobytes() for a, b in runs], pa.binary())], names=["prefix", "ids", "counts"])

        for batch in batches:
            _, languages = _languages(batch)
            for block in blocks(batch.column("text")):
                trie.add(phrases(block, languages))
                while trie.size > HELD:
                    yield largest()
        while trie.size:
            yield largest()

    names = [f"w{i + 1}" for i in range(width)]

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        ids = np.concatenate([np.frombuffer(r, np.int64).reshape(width, -1) for r in runs["ids"]], axis=1)
        counts = np.concatenate([np.frombuffer(r, np.int64) for r in runs["counts"]])
        order = np.lexsort(ids)
        ids, counts = ids[:, order], counts[order]
        first = np.flatnonzero(np.r_[True, (ids[:, 1:] != ids[:, :-1]).any(axis=0)])
        total = np.add.reduceat(counts, first)
        often = total >= min_count
        return pd.DataFrame({**dict(zip(names, ids[:, first[often]])), "a": total[often]})

    return (docs.select("lang", "text").mapInArrow(run, "prefix long, ids binary, counts binary").groupBy("prefix")
            .applyInPandas(merge, ", ".join(f"{name} long" for name in [*names, "a"])))


def _score(left: str, right: str) -> Column:
    """Whole millionths of a * a / (l * r), exact for counts of up to 14 digits."""
    a, l, r = (f"cast({c} as decimal(14,0))" for c in ("a", left, right))
    return F.expr(f"cast(({a} * {a} * cast(1000000 as decimal(7,0))) div ({l} * {r}) as long)")


def fixed_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts stand together than apart.

    Words are parted by spaces and tabs, A-Z in lower case; phrases don't reach over stops and
    line ends.  Returns ``lang`` (null as ``und``), ``rank``, ``phrase``, ``a`` (its occurrences),
    ``l`` and ``r`` (those of its parts, cut where the score is lowest), ``n`` (words of the
    language) and ``score``, a * a / (l * r) in whole millionths.  Phrases that mostly occur in a
    longer one are left out.  Null and empty texts have no words; repeated rows count each time.
    """
    every = staged(count_words(docs), "words")
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    words = staged(with_ids(every.where(F.col("n") >= min_count)), "common-words")
    prefixes = 1 << max(0, int((totals.agg(F.sum("n")).first()[0] or 0) // PER_PREFIX)).bit_length()
    pairs = staged(count_phrases(docs, 2, bitmap_of(words.select(F.col("w").alias("id"))), prefixes, min_count), "pairs")

    @F.pandas_udf("long")
    def pair_id(w1: pd.Series, w2: pd.Series) -> pd.Series:
        return pd.Series(phrase_ids(np.stack([w1.to_numpy(), w2.to_numpy()], axis=1).view(np.uint64)).view(np.int64))

    triples = staged(count_phrases(docs, 3, bitmap_of(pairs.select(pair_id("w1", "w2").alias("id"))), prefixes, min_count), "triples")

    def word(i: int) -> DataFrame:
        return words.select(F.col("w").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"), *(["lang"] if i == 1 else [])).hint("merge")

    longer = (triples.select("w1", "w2", "a").unionByName(triples.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
              .groupBy("w1", "w2").agg(F.max("a").alias("longest"))).hint("merge")
    of_two = (pairs.join(longer, ["w1", "w2"], "left").where(f"longest is null or 100 * longest < {COVERED} * a")
              .join(word(1), "w1").join(word(2), "w2")
              .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"), _score("n1", "n2").alias("score")))
    # These tables grow with the vocabulary, so they are merged rather than broadcast.
    head = pairs.withColumnRenamed("a", "n12").hint("merge")
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("n23")).hint("merge")
    cuts = F.least(*[F.struct(_score(left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
                     for k, (left, right) in enumerate([("n1", "n23"), ("n12", "n3")])])
    of_three = (triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"]).join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
                .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", cuts.alias("cut"))
                .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (of_two.unionByName(of_three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def phrases_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fixed phrases of each language in all documents."""
    return fixed_phrases(corpus_table(spark, sf_dir, "documents"))
