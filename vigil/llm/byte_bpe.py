"""Byte-level BPE: encode texts to token ids with character offsets, and decode them.

A text is cut into pieces by the split pattern and every piece is encoded on its own, so
each worker keeps the ids of pieces that it has met and hands only new ones to the
``tokenizers`` library.  Ids are stored packed, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.texts import prepare_workers, read_table, releasing

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of pieces and ids that a worker remembers before it starts afresh; each entry takes
# ENTRY_BYTES besides its characters and ids.
REMEMBERED_BYTES = 32 << 20
ENTRY_BYTES = 200
# Characters of text that are cut into pieces at a time.
BLOCK_CHARS = 1 << 20


def read_tokenizer(path: str | None = None) -> str:
    """Text of a byte-level ``tokenizers`` file, read where the job is started.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters from
    code point 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteDecoder:
    """The bytes of every token of one vocabulary."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json

    @cached_property
    def token_bytes(self) -> list[bytes]:
        byte_of = byte_characters()
        vocabulary = json.loads(self.tokenizer_json)["model"]["vocab"]
        found = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            if all(c in byte_of for c in token):
                found[i] = bytes(byte_of[c] for c in token)
        return found

    def decode(self, packed: bytes | None) -> bytes:
        """The bytes that packed ids stand for; characters split between tokens are whole again."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))

    def starts(self, packed: bytes | None) -> np.ndarray:
        """For each token, the index of the character that its first byte belongs to."""
        ids = np.frombuffer(packed or b"", "<u4")
        lengths = np.fromiter((len(self.token_bytes[i]) for i in ids.tolist()), np.int64, len(ids))
        data = np.frombuffer(self.decode(packed), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.cumsum(lengths) - lengths].astype(np.int32)


class ByteLevelCodec(ByteDecoder):
    """Encodes and decodes with one vocabulary."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__(tokenizer_json)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        # Pieces arrive already split.
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.split = regex.compile(SPLIT_PATTERN)
        self.word_end = regex.compile(r"(?<=\S)\s")
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def blocks(self, text: str) -> Iterator[str]:
        """The text in stretches that end before white space, where a piece always ends."""
        start = 0
        while len(text) - start > BLOCK_CHARS and (end := self.word_end.search(text, start + BLOCK_CHARS)):
            yield text[start:end.start()]
            start = end.start()
        yield text[start:]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that are not known yet."""
        if self.remembered > REMEMBERED_BYTES:
            self.known.clear()
            self.remembered = 0
        new = [piece for piece in pieces if piece not in self.known]
        for i in range(0, len(new), 1000):
            part = new[i:i + 1000]
            encoding = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4")
            ends = np.searchsorted(np.array(encoding.word_ids), np.arange(len(part)), "right")
            for piece, start, end in zip(part, [0, *ends], ends):
                self.known[piece] = ids[start:end].tobytes()
                self.remembered += ENTRY_BYTES + len(piece) + 4 * int(end - start)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of one whole text; a null text counts as empty."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; short texts are looked at together."""
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            text = text or ""
            if len(text) > BLOCK_CHARS:
                yield from self.look_up(waiting)
                waiting, chars = [], 0
                yield b"".join(ids for block in self.blocks(text) for ids in self.look_up([self.split.findall(block)]))
                continue
            waiting.append(self.split.findall(text))
            chars += len(text)
            if chars > BLOCK_CHARS:
                yield from self.look_up(waiting)
                waiting, chars = [], 0
        yield from self.look_up(waiting)

    def look_up(self, texts: list[list[str]]) -> Iterator[bytes]:
        self.learn(set().union(*texts))
        for pieces in texts:
            yield b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def shared_codec(tokenizer_json: str) -> ByteLevelCodec:
    """The codec that a worker keeps from task to task."""
    return ByteLevelCodec(tokenizer_json)


@lru_cache(maxsize=1)
def shared_decoder(tokenizer_json: str) -> ByteDecoder:
    """The decoder that a worker keeps from task to task."""
    return ByteDecoder(tokenizer_json)


def encode_column(text: Column, tokenizer_json: str) -> Column:
    """Packed token ids of a text column, without special tokens.

    Strings that look like special tokens are ordinary text.  Null and empty texts give
    no ids (empty binary, not null).
    """

    @F.pandas_udf("binary")
    @releasing
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_codec(tokenizer_json)
        for texts in batches:
            yield pd.Series(list(codec.encode_all(texts.tolist())), dtype=object)

    return encode(text)


def decode_column(packed: Column, tokenizer_json: str) -> Column:
    """The exact bytes that a column of packed ids stands for (null gives no bytes)."""

    @F.pandas_udf("binary")
    @releasing
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_decoder(tokenizer_json)
        for ids in batches:
            yield pd.Series([codec.decode(one) for one in ids], dtype=object)

    return decode(packed)


def offsets_column(packed: Column, tokenizer_json: str) -> Column:
    """For each packed id, the index of the character in which its token starts."""

    @F.pandas_udf("array<int>")
    @releasing
    def offsets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_decoder(tokenizer_json)
        for ids in batches:
            yield pd.Series([codec.starts(one) for one in ids], dtype=object)

    return offsets(packed)


def encode_documents(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``token_ids`` (packed) and ``n_tokens``.

    Columns of these names that ``docs`` already has are replaced.  Repeated rows are
    encoded like any other; an empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    return (docs.withColumn("token_ids", encode_column(F.col(text_col), tokenizer_json))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, digest of its ids, and digest of what they decode to."""
    tokenizer = read_tokenizer()
    encoded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode_column(F.col("token_ids"), tokenizer), 256).alias("decoded_sha256"))
