"""From raw documents to a token-encoded training mix.

Each stage takes the documents that the one before kept and writes its result as Parquet.
All stages but the last return the columns of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.byte_bpe import encode_documents, read_tokenizer
from vigil.llm.language_id import UNDETERMINED, language_column, learn_languages
from vigil.llm.mixing import mix_sources, write_out
from vigil.llm.near_duplicates import keep_one_of_each
from vigil.llm.quality import learn_quality, quality_column
from vigil.llm.texts import prepare_workers, read_table, unused_name
from vigil.session import cut_lineage

ACCEPTED_QUALITY = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language is found; missing language names are filled in."""
    prepare_workers(spark)
    language = unused_name(docs, "language")
    found = docs.withColumn(language, language_column(F.col("text"), learn_languages(docs))["lang_pred"])
    kept = found.where(F.col(language) != UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", language)).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels table, finds bad."""
    evidence = learn_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_column(F.col("text"), evidence) >= ACCEPTED_QUALITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, cut and leave out documents so that sources have their target shares of words."""
    mixed = write_out(mix_sources(docs))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, packed, with their number."""
    return encode_documents(docs, read_tokenizer()).select("doc_id", "source", "lang", "n_tokens", "token_ids")


STAGES = [
    ("language identification", keep_identified),
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_distinct),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
