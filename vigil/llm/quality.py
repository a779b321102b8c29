"""Quality classifier: learned word and character n-gram vectors, averaged per document.

Words and byte n-grams are hashed to vectors; their average goes through a linear layer
and a softmax.  Stochastic gradient descent in numpy trains vectors and layer together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.texts import byte_ngrams, id_remainder, prepare_workers, read_table, releasing, utf8, word_hashes
from vigil.session import cut_lineage

BUCKET_BITS = 16
NGRAM_BYTES = 4
DIMENSIONS = 8
# The classifier is fitted on at most about this many labelled documents of each class, and on
# no more once they have so many different features together.
FITTED_DOCUMENTS = 2000
FITTED_FEATURES = 20_000_000

VECTORS = 2 << BUCKET_BITS


def feature_blocks(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the text's words, then those of its n-grams, in blocks of bounded size."""
    yield word_hashes(text) >> np.uint64(64 - BUCKET_BITS)
    for ids in byte_ngrams(utf8(text), NGRAM_BYTES, BUCKET_BITS):
        yield ids.astype(np.uint64) + np.uint64(1 << BUCKET_BITS)


def feature_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the share of its features in each."""
    counts = np.zeros(VECTORS, np.int64)
    for ids in feature_blocks(text):
        counts += np.bincount(ids.astype(np.int64), minlength=VECTORS)
    ids = np.flatnonzero(counts)
    return ids.astype(np.int32), (counts[ids] / max(1, counts.sum())).astype(np.float32)


def fit(seen: list[tuple[np.ndarray, np.ndarray]], labels: list[int], prior: float, epochs: int = 6,
        rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Train on the features of texts with labels 0 and 1; returns the evidence of each bucket, bias last.

    The softmax of two classes depends only on the difference of their outputs, and the
    outputs are linear in the averaged vectors.  So vectors and layer fold into one
    number for each bucket: its evidence for class 1.  ``prior`` is the share of class 1
    among all labelled documents, which the fitted sample need not keep.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (VECTORS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(seen), 0
    for _ in range(epochs):
        for i in draw.permutation(len(seen)):
            now = rate * (1 - step / steps)
            ids, shares = seen[i]
            average = shares @ vectors[ids]
            outputs = np.exp(average @ layer + bias - (average @ layer + bias).max())
            error = -outputs / outputs.sum()
            error[labels[i]] += 1
            # A bucket moves by its share of the text; scaled up, as a text has hundreds.
            vectors[ids] += np.outer(shares * min(len(ids), 100) * now, layer @ error)
            layer += now * np.outer(average, error)
            bias += 0.1 * now * error
            step += 1
    ones = sum(labels) / len(labels)
    shift = np.log(prior / (1 - prior)) - np.log(ones / (1 - ones))
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0] + shift).astype(np.float32)


def learn_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality",
                  id_col: str = "doc_id", per_class: int = FITTED_DOCUMENTS) -> np.ndarray:
    """Fit the classifier on documents with ``labels`` and return the evidence of each bucket.

    The sample is picked by ids alone, so no other text is moved: about ``per_class`` documents
    of each class, by a hash of their id.  One task fits them; the driver gets only the result.
    Labels that are neither 0 nor 1 or name no document teach nothing; repeated ones count
    once.  With one class only, every text scores that class's share with one document of the
    other added; with no labels, 0.5.
    """
    prepare_workers(docs.sparkSession)
    ids = docs.select(F.col(id_col).alias("id"))
    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    known = cut_lineage(named.distinct().join(ids, "id", "left_semi"), "labelled-ids")
    documents = {0: 0, 1: 0} | {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    prior = (documents[1] + 1) / (documents[0] + documents[1] + 2)
    constant = np.append(np.zeros(VECTORS), np.log(prior / (1 - prior))).astype(np.float32)
    if not documents[0] or not documents[1]:
        return constant
    share = F.when(F.col("label") == 1, per_class / documents[1]).otherwise(per_class / documents[0])
    # The sample has about twice ``per_class`` ids, whatever the number of documents.
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000 < share)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, classes, features = [], [], 0
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                if features < FITTED_FEATURES:
                    seen.append(feature_shares(text))
                    classes.append(int(label))
                    features += len(seen[-1][0])
        if len(set(classes)) == 2:
            yield pd.DataFrame({"evidence": [fit(seen, classes, prior).tobytes()]})

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "label", F.xxhash64("text"))
    fitted = ordered.select("label", "text").mapInPandas(fit_all, "evidence binary").collect()
    return np.frombuffer(fitted[0]["evidence"], np.float32) if fitted else constant


def quality_column(text: Column, evidence: np.ndarray) -> Column:
    """Probability of label 1 for a text column; null and empty texts score the bias alone."""

    @F.pandas_udf("double")
    @releasing
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = []
            for text in texts:
                total = count = 0
                for ids in feature_blocks(text):
                    total += float(evidence[ids].sum(dtype=np.float64))
                    count += len(ids)
                scores.append(1 / (1 + np.exp(-total / max(1, count) - evidence[-1])))
            yield pd.Series(scores, dtype="float64")

    return score(text)


def score_quality(docs: DataFrame, evidence: np.ndarray, text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``quality_score``; a column of that name is replaced."""
    prepare_workers(docs.sparkSession)
    return docs.withColumn("quality_score", quality_column(F.col(text_col), evidence))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and class of every document.

    A third of the documents, picked by a checksum of their id, is held out from learning.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    learned = id_remainder("doc_id", 3) != 1
    labels = read_table(spark, folder, "labels").where(learned)
    evidence = learn_quality(docs.where(learned), labels)
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    return score_quality(docs, evidence).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
