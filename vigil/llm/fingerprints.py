"""Document fingerprints by consistent weighted sampling.

A document is a set of terms, pairs of neighbouring words, weighted by their counts.  Each
sample picks one term with gamma-distributed draws that depend on the term alone, so two
documents pick the same with the probability of their generalised Jaccard similarity: the
sum of the smaller weights over the sum of the larger ones.

A gamma draw of shape 2 is the sum of two exponential ones.  Of those behind a term's draws,
one is the value that decides for weight 1.  As most terms occur once, most need no more than
the smallest of their hashes; only repeated terms need all draws.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.texts import mix, shingle_hashes
from vigil.session import cut_lineage

TERM_WORDS = 2
SAMPLES = 64
# Each sample is written as so many hex digits.
DIGITS = 4
TERMS_AT_ONCE = 1 << 13
_ODD = np.uint64(0x9E3779B97F4A7C15)


def exponential(hashes: np.ndarray) -> np.ndarray:
    """Exponential draws that rise with their 64-bit hashes."""
    return -np.log1p(-((hashes >> np.uint64(11)) + 0.5) / 2.0 ** 53)


class WeightedSampler:
    def __init__(self, samples: int = SAMPLES, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(1, 1 << 62, samples, np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """16 bits for each sample, naming the term picked and its quantised weight."""
        best = np.full(len(self.factors), np.inf)
        picked = np.zeros(len(self.factors), np.uint64)
        several = weights != 1
        for values, names in (*self.single(terms[~several]), *self.repeated(terms[several], weights[several])):
            better = values < best
            best[better], picked[better] = values[better], names[better]
        return (picked >> np.uint64(48)).astype(">u2")

    def single(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The lowest value of each sample among terms of weight 1, and the name of what it picks."""
        for start in range(0, len(terms), TERMS_AT_ONCE):
            names = terms[start:start + TERMS_AT_ONCE]
            hashes = self.factors[:, None] * names
            first = hashes.argmin(axis=1)
            yield np.log(exponential(hashes[np.arange(len(first)), first])), mix(names[first])

    def repeated(self, terms: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same among terms of any weight."""
        for start in range(0, len(terms), TERMS_AT_ONCE):
            names, counts = terms[start:start + TERMS_AT_ONCE], weights[start:start + TERMS_AT_ONCE]
            hashes = self.factors[:, None] * names
            at_one = exponential(hashes)
            c = at_one + exponential(mix(hashes + _ODD))
            offset = exponential(mix(hashes ^ _ODD))
            # Levels of weight lie r apart on a log scale, the one at or below weight 1 ``offset`` below it.
            r = np.log(c / at_one) + offset
            level = np.floor((np.log(counts) + offset) / r)
            value = np.log(c) - r * (level + 1) + offset
            first = value.argmin(axis=1)
            at = np.arange(len(first)), first
            yield value[at], mix(names[first] + level[at].astype(np.int64).astype(np.uint64) * _ODD)

    def fingerprint(self, text: str | None) -> str:
        terms, counts = np.unique(shingle_hashes(text, TERM_WORDS), return_counts=True)
        return self.sample(terms, counts).tobytes().hex()


def fingerprint_column(text: Column) -> Column:
    """Fingerprint of each text, in hex digits.

    Equal texts have equal fingerprints.  Texts without words, null ones too, all have the
    fingerprint of zeros.
    """

    @F.pandas_udf("string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sampler = WeightedSampler()
        for texts in batches:
            yield pd.Series([sampler.fingerprint(text) for text in texts], dtype=object)

    return fingerprint(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples in two fingerprints: an estimate of their texts' similarity."""
    digits = lambda print_, i: F.substr(print_, i * DIGITS + 1, F.lit(DIGITS))
    equal = F.aggregate(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), F.lit(0), lambda total, i: total + F.when(
        digits(one, i) == digits(other, i), 1).otherwise(0))
    return equal / SAMPLES


# Documents are put in order within at most MAX_RANGES ranges of ids that hold about RANGE_ROWS or more.
RANGE_ROWS, MAX_RANGES = 1000, 20_000
SAMPLED_PER_RANGE = 100


def id_ranges(docs: DataFrame, id_col: str) -> Column:
    """The range that an id falls in; null ids have range -1.

    Ranges hold similar numbers of rows, however the ids are spread: their bounds are
    quantiles of a bounded sample of ids.
    """
    rows = docs.count()
    ranges = min(MAX_RANGES, rows // RANGE_ROWS + 1)
    one_in = max(1, rows // (SAMPLED_PER_RANGE * ranges))
    sample = docs.where(F.pmod(F.xxhash64(id_col), F.lit(one_in)) == 0)
    parts = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile_approx(id_col, parts, 10 * ranges)).first()[0] if parts else []
    bounds = np.array(sorted(set(found or [])), np.int64)

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), -1, np.searchsorted(bounds, ids.fillna(0).astype("int64"), "right")))

    return place(F.col(id_col).cast("long"))


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Rows with ``next_<column>``: its value in the next row by descending id, after the last the first.

    Returns the id, ``columns`` and what is added.  Null ids come last.  Rows that share an id
    are ordered by ``columns``.  Rows are ordered within ranges of ids; each range also gets
    the first row of the next.
    """
    docs = docs.select(id_col, *columns)
    ranged = docs.withColumn("_range", id_ranges(docs, id_col))
    order = [F.desc_nulls_last(id_col), *columns]
    heads = ranged.groupBy("_range").agg(F.max(id_col).alias("_head"))
    # There are at most MAX_RANGES heads, so they can be ordered in one task and broadcast.
    by_range = Window.orderBy(F.desc("_range"))
    heads = cut_lineage(heads.select(F.col("_range").alias("_head_of"), "_head", F.coalesce(
        F.lag("_range").over(by_range), F.min("_range").over(Window.partitionBy())).alias("_also_in")), "heads")
    copied = ranged.join(F.broadcast(heads), (F.col("_range") == F.col("_head_of")) & F.col(id_col).eqNullSafe(F.col("_head")), "left")
    places = F.array(F.struct(F.col("_range").alias("place"), F.lit(False).alias("extra")),
                     F.struct(F.col("_also_in").alias("place"), F.lit(True).alias("extra")))
    placed = copied.select(id_col, *columns, F.explode(places).alias("_at")).where("_at.place is not null")
    within = Window.partitionBy("_at.place").orderBy("_at.extra", *order)
    return placed.withColumns({f"next_{c}": F.lead(c).over(within) for c in columns}).where("not _at.extra").drop("_at")
