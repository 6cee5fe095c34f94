"""Groups spelling variants: words one letter apart, of which one is far more common.

One edit changes the letter counts of a word by at most one letter more and one less.  The
words of each length are put into a k-d tree over their letter counts, and each word looks for
neighbours among the words of its own length, one letter longer and one shorter.  A subtree is
left out if its box of letter counts is further off than an edit.  What remains is compared
letter by letter.

The upper part of the trees deals the words over tasks, which build the lower part; so no task
holds all words of a length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.staging import staged

#: In Latin-1, A-Z to a-z, and a space for all that is neither one of these nor in À-ÿ.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
MIN_LETTERS, MIN_COUNT = 7, 2
#: A word is a variant of a neighbour that is this many times as common.
TIMES = 10

#: Words that decide where the upper trees split; the splits change no result.
SAMPLE = 1 << 17
#: Words that a task builds a lower tree from, and words of its leaves.
SHARE, LEAF = 1 << 15, 24
#: Code points with equal low bits count as one letter.
KINDS = 32


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased runs of letters of a text, in Latin-1, where each letter is a byte."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    n = len(letters)
    places = np.arange(n)[:, None] * KINDS + letters % KINDS
    return np.bincount(places.ravel(), minlength=n * KINDS).reshape(n, KINDS)


class LetterTree:
    """A k-d tree over letter counts; ``leaves`` holds the rows of each leaf."""

    def __init__(self, counts: np.ndarray, size: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), size, np.zeros(KINDS, np.int64), np.full(KINDS, np.iinfo(np.int32).max))

    def _grow(self, counts: np.ndarray, rows: np.ndarray, size: int, low: np.ndarray, high: np.ndarray) -> tuple:
        """A leaf's number, or the letter to split by, the most on the lower side, the box there and both sides."""
        best = None
        if len(rows) > size:
            own = counts[rows]
            for most in range(int(own.max())):
                below = (own <= most).sum(axis=0)
                letter = int(np.abs(2 * below - len(rows)).argmin())
                uneven = abs(2 * int(below[letter]) - len(rows))
                if uneven < len(rows) and (best is None or uneven < best[0]):
                    best = uneven, letter, most
        if best is None:
            self.leaves.append(rows)
            return (len(self.leaves) - 1,)
        _, letter, most = best
        below = counts[rows, letter] <= most
        high_below, low_above = high.copy(), low.copy()
        high_below[letter], low_above[letter] = most, most + 1
        return (letter, most, int(low[letter]), int(high[letter]),
                self._grow(counts, rows[below], size, low, high_below), self._grow(counts, rows[~below], size, low_above, high))

    def search(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``counts`` that ``more`` added and ``fewer`` removed letters may lead there."""
        none = np.zeros(len(counts), np.int64)
        stack = [(self.root, np.arange(len(counts)), none, none)]
        while stack:
            node, rows, added, removed = stack.pop()
            if not len(rows):
                continue
            if len(node) == 1:
                yield node[0], rows
                continue
            letter, most, low, high, below, above = node
            own = counts[rows, letter]
            down = removed + np.maximum(own - most, 0) - np.maximum(own - high, 0)
            up = added + np.maximum(most + 1 - own, 0) - np.maximum(low - own, 0)
            near = down <= fewer
            stack.append((below, rows[near], added[near], down[near]))
            near = up <= more
            stack.append((above, rows[near], up[near], removed[near]))


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced, inserted or deleted letter."""
    if words.shape[1] == others.shape[1]:
        return (words != others).sum(axis=1) == 1
    short, long = (words, others) if words.shape[1] < others.shape[1] else (others, words)
    ahead = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= short.shape[1]


def _packed(letters: np.ndarray) -> np.ndarray:
    """Up to eight letters of each row in one number."""
    out = np.zeros((len(letters), 8), np.uint8)
    out[:, :letters.shape[1]] = letters
    return out.view(np.uint64).ravel()


def _near_pairs(words: np.ndarray, homes: np.ndarray, tree: LetterTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``words`` and of ``homes``, which ``tree`` holds, that are one edit apart."""
    longer = homes.shape[1] - words.shape[1]
    # An edit leaves the first or the last half of the letters as they were.
    half = min(homes.shape[1], words.shape[1]) // 2
    rest = min(homes.shape[1], words.shape[1]) - half
    heads, home_heads = (_packed(x[:, :min(half, 8)]) for x in (words, homes))
    tails, home_tails = (_packed(x[:, x.shape[1] - min(rest, 8):]) for x in (words, homes))
    for leaf, near in tree.search(letter_counts(words), int(longer >= 0), int(longer <= 0)):
        held = tree.leaves[leaf]
        for some in np.array_split(near, len(near) * len(held) // (1 << 20) + 1):
            a, b = np.nonzero((heads[some, None] == home_heads[held]) | (tails[some, None] == home_tails[held]))
            a, b = some[a], held[b]
            found = one_edit_apart(words[a], homes[b])
            yield a[found], b[found]


def _near_in_share(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word that looks into a share: its neighbours there and the most common of them."""
    homes, seekers = rows[rows["home"]], rows[~rows["home"]]
    homes = homes.sort_values("word")  # in order of code points
    pairs = [np.zeros((0, 2), np.int64)]
    if len(homes):
        letters = letters_of(homes["word"].tolist())
        tree = LetterTree(letter_counts(letters), LEAF)
        for _, at in seekers.groupby(seekers["word"].str.len()).indices.items():
            pairs += [np.stack([at[a], b], axis=1) for a, b in _near_pairs(letters_of(seekers["word"].iloc[at].tolist()), letters, tree)]
    seeker, home = np.concatenate(pairs).T
    n = homes["n"].to_numpy()
    order = np.lexsort((home, -n[home], seeker))
    seeker, home = seeker[order], home[order]
    first = np.flatnonzero(np.diff(seeker, prepend=-1))
    return pd.DataFrame({"word": seekers["word"].to_numpy()[seeker[first]], "near": np.diff(first, append=len(seeker)),
                         "form": homes["word"].to_numpy()[home[first]], "form_n": n[home[first]]})


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of every word with enough letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.column("text"):
                counts.update(words_of(text.as_py()))
            long = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= min_letters}
            yield pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most common neighbour, as ``form`` and ``form_n``, of words that have one."""
    n = words.count()
    chosen = words.where(F.pmod(F.xxhash64("word"), F.lit(-(-n // SAMPLE) or 1)) == 0).select("word").toArrow()["word"].to_pandas()
    share = max(1, SHARE * len(chosen) // max(n, 1))
    trees = {int(length): LetterTree(letter_counts(letters_of(some.tolist())), share) for length, some in chosen.groupby(chosen.str.len())}
    for tree in trees.values():
        tree.leaves = []
    alone = LetterTree(np.zeros((0, KINDS), np.int64), 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            sent = [np.zeros((0, 4), np.int64)]
            for length in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == length)
                counts = letter_counts(letters_of([words[i] for i in own]))
                for other, more, fewer, home in ((length, 0, 0, 1), (length, 1, 1, 0), (length + 1, 1, 0, 0), (length - 1, 0, 1, 0)):
                    sent += [np.column_stack([own[rows], np.tile([other, leaf, home], (len(rows), 1))])
                             for leaf, rows in trees.get(other, alone).search(counts, more, fewer)]
            row, other, leaf, home = np.concatenate(sent).T
            for part in np.array_split(np.arange(len(row)), len(row) // 50_000 + 1):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(row[part])) for c in ("word", "n")),
                     pa.array(other[part], pa.int32()), pa.array(leaf[part], pa.int32()), pa.array(home[part] == 1)],
                    names=["word", "n", "length", "leaf", "home"])

    dealt = words.select("word", "n").mapInArrow(deal, "word string, n long, length int, leaf int, home boolean")
    found = dealt.groupBy("length", "leaf").applyInPandas(_near_in_share, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` with the ``root`` that each word's form leads to; every round doubles the steps taken."""
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """The common form of each word of all texts that is a rare variant of another.

    Words are runs of letters up to U+00FF with A-Z in lower case; those that are short or rare
    take no part.  Returns ``word``, ``form`` (its most common neighbour, if ``times`` as common;
    of equals the first in order of code points), ``root`` (where forms of forms lead; the word
    itself if it has none), ``n`` (occurrences), ``n_near`` (neighbours) and ``form_n``.  Null and
    empty texts have no words.  Only the column ``text`` is read; repeated rows count each time.
    """
    words = staged(count_words(docs, min_letters).where(F.col("n") >= min_count), "words")
    common = F.col("form_n") >= times * F.col("n")
    forms = words.join(near_words(words), "word", "left").select(
        "word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n"))
    return _with_roots(staged(forms, "forms")).select("word", "form", "root", "n", "n_near", "form_n")
