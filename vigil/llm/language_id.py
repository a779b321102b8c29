"""Language identification as mixture inference over byte n-grams.

Every learned language is a distribution over hashed byte n-grams.  A document is a
mixture of them: expectation-maximisation estimates the proportions, and languages join
the mixture only while they raise the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.texts import byte_ngrams, id_remainder, prepare_workers, read_table, releasing, utf8

NGRAM_BYTES = 3
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# Texts are learned from at most about this many documents of each language.
LEARNED_DOCUMENTS = 2000
# Tasks that count n-grams of the learned documents.
COUNTING_TASKS = 12
UNDETERMINED = "und"

# ASCII bytes that are not letters separate words.
_NOT_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the lower-cased text's n-grams, and how often each counts.

    Short texts list a bucket once per occurrence, long ones once in all, so the result
    never outgrows the number of buckets.
    """
    data = b" ".join(utf8(text.lower()).translate(_NOT_LETTERS).split())
    blocks = byte_ngrams(b" " + data + b" ", NGRAM_BYTES, BUCKET_BITS)
    if len(data) < BUCKETS:
        ids = next(blocks, np.zeros(0, np.uint32))
        return ids, np.ones(len(ids), np.float32)
    counts = sum(np.bincount(ids, minlength=BUCKETS) for ids in blocks)
    ids = np.flatnonzero(counts)
    return ids, counts[ids].astype(np.float32)


class LanguageMixture:
    """Infers language proportions of texts.

    ``likelihoods`` has a row for each bucket and a column for each language, in code
    point order of their names.
    """

    def __init__(self, languages: list[str], likelihoods: np.ndarray, penalty: float = 2.0):
        self.languages, self.likelihoods, self.penalty = languages, likelihoods, penalty

    def proportions(self, text: str | None) -> dict[str, float]:
        """Shares of the languages found, adding up to 1; none for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return {}
        ids, weights = ngram_counts(text)
        p = self.likelihoods[ids]
        total = weights.sum()
        fits = weights @ np.log(p)
        chosen = [int(fits.argmax())]
        shares, fit = np.ones(1, np.float32), fits[chosen[0]]
        # n-grams overlap, so each letter is counted NGRAM_BYTES times in the likelihood.
        price = self.penalty * NGRAM_BYTES * np.log(total + 1)
        while len(chosen) < len(self.languages):
            gains = (weights / (p[:, chosen] @ shares)) @ p / total
            gains[chosen] = 0
            if gains.max() <= 1:
                break
            wider = [*chosen, int(gains.argmax())]
            new_shares, new_fit = self.maximise(p[:, wider], weights, total)
            if new_fit - fit <= price:
                break
            chosen, shares, fit = wider, new_shares, new_fit
        return {self.languages[k]: float(s) for k, s in zip(chosen, shares)}

    @staticmethod
    def maximise(p: np.ndarray, weights: np.ndarray, total: float) -> tuple[np.ndarray, float]:
        """Proportions that expectation-maximisation settles on, and their log-likelihood."""
        shares = np.full(p.shape[1], 1 / p.shape[1], np.float32)
        for _ in range(30):
            new = shares * ((weights / (p @ shares)) @ p) / total
            moved = np.abs(new - shares).max()
            shares = new / new.sum()
            if moved < 1e-3:
                break
        return shares, float(weights @ np.log(p @ shares))

    def infer(self, text: str | None) -> tuple[str, float, dict[str, float]]:
        """The language of the largest share (ties: first by name), that share, and all shares."""
        shares = self.proportions(text)
        if not shares:
            return UNDETERMINED, 0.0, shares
        name = min(shares, key=lambda k: (-shares[k], k))
        return name, min(1.0, shares[name]), shares


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id", per_language: int = LEARNED_DOCUMENTS) -> LanguageMixture:
    """Learn n-gram likelihoods from labelled documents.

    Of every language about ``per_language`` documents are taken, picked by a hash of
    their id; languages with fewer give all.  Rows without text or language teach nothing.
    The driver gets one small table of counts for each language.
    """
    prepare_workers(labelled.sparkSession)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                           F.col(text_col).alias("text")).where("lang is not null and lang <> ''")
    documents = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not documents:
        return LanguageMixture([], np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in documents.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where("text is not null").where(draw < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for rows in batches:
            for lang, text in zip(rows["lang"], rows["text"]):
                ids, weights = ngram_counts(text)
                counts = found.setdefault(lang, np.zeros(BUCKETS, np.float32))
                counts += np.bincount(ids, weights, BUCKETS).astype(np.float32)
        for lang, counts in found.items():
            yield pd.DataFrame({"lang": [lang], "counts": [counts.tobytes()]})

    sums: dict[str, np.ndarray] = {}
    counted = sample.select("lang", "text").repartition(COUNTING_TASKS).mapInPandas(count, "lang string, counts binary")
    for row in counted.toLocalIterator():
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.frombuffer(row["counts"], np.float32).astype(np.float64)
    languages = sorted(sums)
    counts = np.stack([sums[lang] for lang in languages], axis=1) if sums else np.zeros((BUCKETS, 0))
    # Unseen n-grams count as a fraction of one that was seen once.
    smoothed = counts + 0.05
    return LanguageMixture(languages, (smoothed / smoothed.sum(axis=0)).astype(np.float32))


def language_column(text: Column, model: LanguageMixture) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``shares`` (map from language to its share).

    A text that is null or has no letter is ``und`` with score 0 and no shares, as is any
    text if no language was learned.
    """

    @F.pandas_udf("lang_pred string, score double, shares map<string,double>")
    @releasing
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(map(model.infer, texts), columns=["lang_pred", "score", "shares"])

    return infer(text)


def identify_languages(docs: DataFrame, model: LanguageMixture, text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with a ``language`` struct (see ``language_column``).

    A column of that name is replaced; repeated rows get equal results.
    """
    prepare_workers(docs.sparkSession)
    return docs.withColumn("language", language_column(F.col(text_col), model))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and its share for every document.

    A fifth of the documents, picked by a checksum of their id, is held out from learning.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    model = learn_languages(docs.where(id_remainder("doc_id", 5) != 0))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score", "language.shares")
