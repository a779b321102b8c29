"""What the text operators share: worker set-up, hashed features, holding rows out."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vigil.session import ship_package

# Above this many bytes, words are taken one by one instead of as one list.
LONG_TEXT = 1 << 23

# Texts run to megabytes, so the Arrow batches that reach Python are bounded by bytes too.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_WORD = re.compile(rb"\S+")


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and keep batches of text small."""
    ship_package(spark)
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)


def releasing(function: Callable) -> Callable:
    """A worker function over batches that gives freed memory back when its task ends.

    Workers stay for the next task, and two of them share an executor's memory with its JVM.
    """
    @wraps(function)
    def run(*batches):
        yield from function(*batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU C library has this call, and only it needs it.
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return run


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(id_col: str, modulus: int) -> Column:
    """``crc32`` of the id written as text, modulo ``modulus``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new among the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of every word; words are separated by ASCII white space."""
    data = utf8(text)
    words = data.split() if len(data) < LONG_TEXT else (m.group() for m in _WORD.finditer(data))
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others (splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in order.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    sums = np.full(count, width, np.uint64)
    for i in range(width):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return mix(sums)


def byte_ngrams(data: bytes, width: int, bits: int) -> Iterator[np.ndarray]:
    """Bucket (``bits`` wide) of every run of ``width`` bytes, in blocks of bounded size."""
    for start in range(0, len(data) - width + 1, LONG_TEXT):
        block = np.frombuffer(data[start:start + LONG_TEXT + width - 1], np.uint8)
        sums = np.zeros(len(block) - width + 1, np.uint32)
        for i in range(width):
            sums *= np.uint32(0x01000193)
            sums += block[i:i + len(sums)]
        sums *= np.uint32(0x9E3779B1)
        yield sums >> np.uint32(32 - bits)
