"""Spelling variants: each rare word is grouped under the frequent word it is one character from.

If two words differ in one character, one half of the first is also in the other, at the same end.
So an index answers two searches: match the first half exactly, then extend to the right over
the rest, allowing one error; and the mirror image, from the last half to the left.  Both work
on intervals of suffix ranks in an FM-index over the vocabulary, with a delimiter after each
word.  The two directions are two indexes, one of the words and one of the reversed words;
with one error no search changes direction.

Words are spread over many small indexes by length and half, so a word is looked up only
where its neighbours must be, and no task holds the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.texts import prepare_workers
from vigil.session import cut_lineage

# A word's form is a near word that occurs so many times as often.
DOMINANCE = 10
# Words, counted once for each half, in one index.
INDEX_WORDS = 20_000
# Words that are looked up together.
QUERIES_AT_ONCE = 8192


class SuffixIndex:
    """FM-index of distinct words: backward search by intervals of suffix ranks."""

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join(word + "\0" for word in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        size = len(text)
        ends = np.flatnonzero(text == 0)
        self.delimiters = len(ends)
        self.letters, codes = np.unique(text, return_inverse=True)
        # Delimiters count as different letters, in the order of their words, so ranks are
        # unique as soon as twice the longest word has been looked at.
        rank = codes + self.delimiters
        rank[ends] = np.arange(self.delimiters)
        step = 1
        while True:
            following = np.zeros(size, np.int64)
            following[:-step] = rank[step:] + 1
            distinct, rank = np.unique(rank * (size + len(self.letters) + 1) + following, return_inverse=True)
            if len(distinct) == size:
                break
            step *= 2
        order = np.argsort(rank)
        self.before = codes[order - 1]
        self.word = np.searchsorted(ends, order)
        # Places of each letter in ``before``: a search among them counts it up to any place.
        places = np.argsort(self.before, kind="stable")
        self.size = size
        self.places = self.before[places] * size + places

    def extend(self, letters: np.ndarray, places: np.ndarray) -> np.ndarray:
        """New ends of intervals after one more letter on the left."""
        return np.searchsorted(self.places, letters * self.size + places)

    @staticmethod
    def rows(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places in the intervals, with the number of their interval."""
        counts = high - low
        owner = np.repeat(np.arange(len(low)), counts)
        return owner, np.arange(len(owner)) + np.repeat(low - np.cumsum(counts) + counts, counts)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters stand before the suffixes of each interval: its number and the letter, each once.

        Words with the same half share an interval, so each interval is looked through once.
        """
        distinct, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        owner, place = self.rows(distinct // (self.size + 1), distinct % (self.size + 1))
        found = np.unique(owner * len(self.letters) + self.before[place])
        found = found[found % len(self.letters) > 0]
        edges = np.searchsorted(found // len(self.letters), np.arange(len(distinct) + 1))
        owner, place = self.rows(edges[which], edges[which + 1])
        return owner, found[place] % len(self.letters)

    def near(self, queries: list[str], exact: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word that differ in one character left of the query's last ``exact`` ones.

        ``longer`` says how many characters longer than its query a word is: -1, 0 or 1.
        """
        parts = [self.near_some(queries[i:i + QUERIES_AT_ONCE], exact[i:i + QUERIES_AT_ONCE], longer[i:i + QUERIES_AT_ONCE], i)
                 for i in range(0, len(queries), QUERIES_AT_ONCE)]
        found = np.concatenate([np.zeros((2, 0), np.int64), *parts], axis=1)
        return found[0], found[1]

    def near_some(self, queries: list[str], exact: np.ndarray, longer: np.ndarray, first: int) -> np.ndarray:
        text = np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32).astype(np.int64)
        codes = np.searchsorted(self.letters, text).clip(max=len(self.letters) - 1)
        codes[self.letters[codes] != text] = -1
        lengths = np.array([len(query) for query in queries], np.int64)
        starts = np.cumsum(lengths) - lengths
        # Searches: query, letters of it left to match, interval, and whether the error is behind.
        query, left, wrong = np.arange(len(queries)), lengths.copy(), np.zeros(len(queries), bool)
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), self.delimiters)
        found = [np.zeros((2, 0), np.int64)]
        while len(query):
            free = ~wrong & (lengths[query] - left >= exact[query])
            shorter = free & (longer[query] < 0) & (left > 0)
            steps = [(query[shorter], left[shorter] - 1, low[shorter], high[shorter])]
            other = free & (longer[query] >= 0) & (left + longer[query] > 0)
            if other.any():
                owner, letter = self.letters_before(low[other], high[other])
                q, l = query[other][owner], left[other][owner]
                same = longer[q] == 0
                # The letter that another one replaces; where one is added, any will do.
                differs = ~same | (letter != codes[starts[q] + l - same])
                q, l, letter, owner, same = (values[differs] for values in (q, l, letter, owner, same))
                steps.append((q, l - same, self.extend(letter, low[other][owner]), self.extend(letter, high[other][owner])))
            done = left == 0
            owner, place = self.rows(low[done & wrong], high[done & wrong])
            whole = self.before[place] == 0
            found.append(np.stack([query[done & wrong][owner[whole]] + first, self.word[place[whole]]]))

            query, left, low, high, wrong = (values[~done] for values in (query, left, low, high, wrong))
            letter, left = codes[starts[query] + left - 1], left - 1
            new = [np.concatenate(parts) for parts in zip(*steps)]
            query, left, low, high = (np.concatenate(pair) for pair in zip(
                (query, left, self.extend(letter, low), self.extend(letter, high)), new))
            wrong = np.concatenate([wrong, np.ones(len(new[0]), bool)])
            alive = low < high
            query, left, low, high, wrong = (values[alive] for values in (query, left, low, high, wrong))
        return np.unique(np.concatenate(found, axis=1), axis=1)


def half_keys(word: Column, length: Column) -> Column:
    """Where a word meets those of ``length`` letters that one half shows to be possible neighbours.

    Two structs: the last half, and the first half as it ends the reversed word.
    """
    half = F.floor(length / 2).cast("int")
    key = lambda text, exact, reversed_: F.struct(
        F.lit(reversed_).alias("reversed"), exact.alias("exact"), text.alias("text"),
        F.xxhash64(F.lit(reversed_), length, F.right(text, exact)).alias("key"))
    return F.array(key(word, length - half, False), key(F.reverse(word), half, True))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that differ in exactly one character.

    ``words`` has each ``word`` once, with its number ``n``.  Pairs may come more than once.
    """
    prepare_workers(words.sparkSession)
    shards = 1 + 2 * words.count() // INDEX_WORDS
    length = F.char_length("word")
    placed = words.where(length > 0).select("word", "n", F.explode(F.sequence(F.greatest(length - 1, F.lit(1)), length + 1)).alias("length"))
    placed = placed.select("n", (F.col("length") - length).alias("longer"), F.explode(half_keys(F.col("word"), F.col("length"))).alias("at"))
    placed = placed.select("n", "longer", "at.*").withColumn("shard", F.pmod("key", F.lit(shards)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        indexed = rows[rows["longer"] == 0]
        index = SuffixIndex(indexed["text"].tolist())
        queries, found = index.near(rows["text"].tolist(), rows["exact"].to_numpy(), rows["longer"].to_numpy())
        return pd.DataFrame({"word": rows["text"].to_numpy()[queries], "near": indexed["text"].to_numpy()[found],
                             "near_n": indexed["n"].to_numpy()[found], "reversed": rows["reversed"].iloc[0]})

    found = placed.drop("key").groupBy("reversed", "shard").applyInPandas(
        search, "word string, near string, near_n long, reversed boolean")
    restored = lambda name: F.when(F.col("reversed"), F.reverse(name)).otherwise(F.col(name)).alias(name)
    return found.select(restored("word"), restored("near"), "near_n")


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last form on the way from each ``word`` to its ``form``, that one's form, and so on.

    Every round doubles the steps behind each word; forms are ever more frequent, so ways end.
    """
    reached = cut_lineage(forms.withColumn("root", F.col("form")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = cut_lineage(reached.join(further, "root", "left").withColumn(
            "root", F.coalesce("further", "root")).drop("further"), "forms")


def group_variants(words: DataFrame, word_col: str = "word", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """Group the spellings of words; ``words`` has one row for each time a word occurs.

    Returns each word of ``min_chars`` characters and ``min_count`` occurrences or more once:
    ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (words that differ in exactly
    one inserted, deleted or replaced character) and ``form_n``.  The form is the most frequent
    near word, of equal ones the smallest, if it occurs at least ten times as often; the root is
    the last form that forms lead to, or the word itself.  Null words are left out, and so are
    those with a NUL character, which delimits the index; other columns play no part.
    """
    word = F.col(word_col)
    counted = words.where((F.char_length(word) >= min_chars) & ~word.contains("\0")).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    counted = cut_lineage(counted.where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count_distinct("near").alias("n_near"), best.alias("best"))
    found = cut_lineage(counted.join(near, "word").select(
        "word", "n_near", F.when(-F.col("best.less") >= DOMINANCE * F.col("n"), F.struct("best.form", (-F.col("best.less")).alias("form_n"))).alias("best")), "near-words")
    forms = with_roots(found.where("best is not null").select("word", "best.*"))
    return counted.join(found.select("word", "n_near"), "word", "left").join(forms, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
