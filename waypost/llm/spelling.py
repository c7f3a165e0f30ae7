"""Spelling variants: words of the corpus that differ by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word's form is its most frequent near word, if that is at least
`times` as frequent; its root is the last form reached over forms of forms.

Near words are found by pivotal grams.  All pairs of neighbouring letters
(grams) have one order, rare ones first.  A word's prefix is its three rarest
grams, with all that repeat the last of them.  Two prefix grams that share no
letter are its pivots, chosen by dynamic programming to be as rare as can be.
One edit spares one of them, so of two near words one has a pivot that stands
in the other's prefix.

The edit lies on one side of the spared pivot, and in one half of that side.
All other letters are the same in both words and stand at the same distance
from its beginning or end.  They are the key under which pivots and prefix
grams meet.  The words that met are then compared.

The order of grams is a table of at most 65,536 counts, whatever the corpus.
Words are joined by number, so a very long one isn't copied for each gram.

Null and empty texts have no words, and without words the result is empty.  Rows
that repeat a document count again.  Other columns than text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.decontaminate import lower_ascii
from waypost.llm.words import mix
from waypost.llm.work import saved

WORD = "[A-Za-zÀ-ÿ]+"
GRAM_CODES = 1 << 16
#: Odd factors for hashes of word beginnings and ends.
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SpellingSettings:
    #: Shorter words have no two grams apart in every prefix.
    least_letters: int = 5
    least_count: int = 3
    times: int = 2


def count_words(docs: DataFrame, settings: SpellingSettings) -> DataFrame:
    """The words that are long and frequent enough: word_id, word, n."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    words = runs.select(lower_ascii(F.col("run")).alias("word")).where(F.length("word") >= settings.least_letters)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= settings.least_count)
    return counts.select(F.monotonically_increasing_id().alias("word_id"), "word", "n")


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length: their places in the list, and their letters as a matrix."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        joined = "".join(words[i] for i in at.tolist())
        yield at, np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64).reshape(len(at), length)


def grams(letters: np.ndarray) -> np.ndarray:
    """A number for each two neighbouring letters; Latin letters never share one."""
    return (letters[:, :-1] * np.uint64(256) + letters[:, 1:]).astype(np.int64) % GRAM_CODES


def gram_ranks(words: DataFrame) -> np.ndarray:
    """Each gram's place in the common order, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(GRAM_CODES, np.int64)
        for batch in batches:
            for _, letters in by_length(batch.column(0).to_pylist()):
                totals += np.bincount(grams(letters).ravel(), minlength=GRAM_CODES)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"gram": pa.array(found), "n": pa.array(totals[found])})

    counted = words.select("word").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(GRAM_CODES, np.int64)
    for row in counted:
        totals[row.gram] = row.n
    ranks = np.empty(GRAM_CODES, np.int64)
    ranks[np.argsort(totals, kind="stable")] = np.arange(GRAM_CODES)
    return ranks


def prefix_grams(ranks: np.ndarray) -> np.ndarray:
    """Which grams of each word are among its three rarest, or repeat the last of them."""
    return ranks <= np.partition(ranks, 2, axis=1)[:, 2:3]


def choose_pivots(ranks: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """For each word, two prefix grams at least two letters apart with the smallest sum of ranks.

    Going right, the rarest gram that ends before the current one and the best
    pair so far are kept, for all words at once.
    """
    costs = np.where(prefix, ranks, 4 * GRAM_CODES)
    rarest, pair = costs[:, 0].copy(), np.full(len(ranks), 16 * GRAM_CODES)
    first, pivots = np.zeros(len(ranks), np.int64), np.zeros((len(ranks), 2), np.int64)
    for at in range(2, ranks.shape[1]):
        rarer = costs[:, at - 2] < rarest
        rarest[rarer], first[rarer] = costs[rarer, at - 2], at - 2
        better = rarest + costs[:, at] < pair
        pair[better] = (rarest + costs[:, at])[better]
        pivots[better] = np.stack([first[better], np.full(better.sum(), at)], axis=1)
    return pivots


class SharedEnds:
    """Hashes of the first and last letters of words of one length."""

    def __init__(self, letters: np.ndarray):
        self.length = letters.shape[1]
        powers = np.multiply.accumulate(np.full(self.length, BASE))
        start = np.zeros((len(letters), 1), np.uint64)
        self.firsts = np.hstack([start, np.cumsum(mix(letters + np.uint64(1)) * powers, axis=1, dtype=np.uint64)])
        self.lasts = np.hstack([start, np.cumsum(mix(letters[:, ::-1] + np.uint64(1)) * powers, axis=1, dtype=np.uint64)])

    def keys(self, word: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word, key) of the words that have so many first and last letters."""
        fit = (first >= 0) & (last >= 0) & (first + last <= self.length)
        word, first, last = word[fit], first[fit], last[fit]
        return word, mix(self.firsts[word, first]) + mix(~self.lasts[word, last])


def gram_keys(ends: SharedEnds, word: np.ndarray, at: np.ndarray, edits: bool) -> tuple[np.ndarray, np.ndarray]:
    """(word, key) for the grams that start at `at`.

    A side of n letters is halved at n // 2.  With `edits`, the keys are those
    of words that may have a letter more or less on the edited side.
    """
    found = []
    right, left = ends.length - at - 2, at
    for more in (0, 1) if edits else (0,):
        # the edited side has n - 1, n or n + 1 letters, so its halves have two possible lengths each
        low = lambda n: (n - 1) // 2 + more if edits else n // 2
        high = lambda n: n // 2 + more if edits else n - n // 2
        found.append(ends.keys(word, at + 2 + low(right), np.zeros_like(at)))
        found.append(ends.keys(word, at + 2, high(right)))
        found.append(ends.keys(word, low(left), right + 2))
        found.append(ends.keys(word, np.zeros_like(at), right + 2 + high(left)))
    return np.concatenate([w for w, _ in found]), np.concatenate([k for _, k in found])


def gram_index(words: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Keys of each word's pivots and of its prefix grams: key, pivot, word_id, size and marks.

    Each letter that a word holds an odd number of times has a bit in marks, so
    those of near words differ in two bits at most.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, letters in by_length(batch.column(1).to_pylist()):
                own, ends = ranks[grams(letters)], SharedEnds(letters)
                marks = np.bitwise_xor.reduce(np.uint64(1) << letters % np.uint64(64), axis=1).view(np.int64)
                prefix = prefix_grams(own)
                pivots = choose_pivots(own, prefix)
                for pivot, (word, gram) in ((True, (np.repeat(np.arange(len(at)), 2), pivots.ravel())), (False, np.nonzero(prefix))):
                    word, key = gram_keys(ends, word, gram, edits=pivot)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "key": pa.array(key.view(np.int64)),
                            "pivot": pa.array(np.full(len(key), pivot)),
                            "word_id": pa.array(ids[at][word]),
                            "size": pa.array(np.full(len(key), letters.shape[1], np.int32)),
                            "marks": pa.array(marks[word]),
                        }
                    )

    return words.select("word_id", "word").mapInArrow(index, "key bigint, pivot boolean, word_id bigint, size int, marks bigint")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both orders: word_id, near, near_n."""
    index = saved(gram_index(words, gram_ranks(words)))
    left, right = index.where("pivot").alias("l"), index.where("not pivot").alias("r")
    alike = "l.word_id != r.word_id and abs(l.size - r.size) <= 1 and bit_count(l.marks ^ r.marks) <= 2"
    met = left.join(right, F.expr(f"l.key = r.key and {alike}"))
    pairs = met.select(F.least("l.word_id", "r.word_id").alias("a"), F.greatest("l.word_id", "r.word_id").alias("b")).distinct()
    named = [words.select(F.col("word_id").alias(s), F.col("word").alias(f"{s}_word"), F.col("n").alias(f"{s}_n")) for s in "ab"]
    near = pairs.join(named[0], "a").join(named[1], "b").where(F.levenshtein("a_word", "b_word", 1) == 1)
    sides = F.array(
        F.struct(F.col("a").alias("word_id"), F.col("b_word").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word_id"), F.col("a_word").alias("near"), F.col("a_n").alias("near_n")),
    )
    return near.select(F.inline(sides))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word with a form leads to: word, root.

    Every step doubles the number of forms passed.  A form is more frequent
    than its word, so there are no circles.
    """
    steps = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return steps


def group_variants(docs: DataFrame, settings: SpellingSettings = SpellingSettings()) -> DataFrame:
    """Per word: word, form, root, n, n_near (how many near words it has) and form_n (the form's n)."""
    if settings.least_letters < 4 or settings.times < 2:
        raise ValueError("words need four letters, and forms twice the frequency, at least")
    words = saved(count_words(docs, settings))
    # the greatest n, then the word that sorts first
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word_id").agg(F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    frequent = -F.col("first.less") >= settings.times * F.col("n")
    found = saved(
        words.join(near, "word_id", "left").select(
            "word",
            F.when(frequent, F.col("first.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("first.less")).alias("form_n"),
        )
    )
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
