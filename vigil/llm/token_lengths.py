"""Exact histogram of encoded lengths, and what it says about every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.byte_bpe import read_tokenizer, shared_codec
from vigil.llm.texts import prepare_workers, read_table
from vigil.session import cut_lineage

# Lengths are summed in blocks of this many, so that no task needs all lengths in order.
BLOCK_LENGTHS = 4096


def length_column(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens of a text column; null and empty texts have none."""

    @F.pandas_udf("long")
    def length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_codec(tokenizer_json)
        for texts in batches:
            yield pd.Series([len(ids) // 4 for ids in codec.encode_all(texts.tolist())], dtype="int64")

    return length(text)


def length_histogram(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """Documents per encoded length: ``n_tokens``, ``documents``.  Repeated rows all count."""
    prepare_workers(docs.sparkSession)
    return (docs.select(length_column(F.col(text_col), tokenizer_json).alias("n_tokens"))
            .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row for each length that occurs, read as a context limit.

    Columns: ``n_tokens`` (the limit), ``documents`` of just that length,
    ``documents_longer`` than it, ``tokens_longer`` in those, ``total_tokens`` of the
    corpus, ``truncated_tokens`` left when every document is cut at the limit, and
    ``quantile``, the share of documents no longer than the limit.  A limit between two
    rows keeps ``truncated_tokens`` of the lower row plus ``documents_longer`` for every
    token above it, so the table answers any limit.  An empty histogram gives no rows.

    Sums over all longer lengths are taken within blocks of lengths and completed with
    the sums of the later blocks, of which there are few.
    """
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK_LENGTHS)) \
        .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block").select(
        "n_tokens", "documents", "total_tokens", "all_documents",
        (F.col("later_documents") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("documents_longer"),
        (F.col("later_tokens") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))).alias("tokens_longer"))
    return summed.select(
        "n_tokens", "documents", "documents_longer", "tokens_longer", "total_tokens",
        (F.col("total_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("documents_longer"))
        .alias("truncated_tokens"),
        ((F.col("all_documents") - F.col("documents_longer")) / F.col("all_documents")).alias("quantile"))


def token_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, quantiles and truncated totals of ``documents`` for every context limit."""
    docs = read_table(spark, folder, "documents").select("text")
    # The report reads the histogram twice; written once, the texts are encoded once.
    return context_limits(cut_lineage(length_histogram(docs, read_tokenizer()), "lengths"))
