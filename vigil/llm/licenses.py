"""License scan: every block of text that contains enough of a license template's words.

This is an exact set-similarity join between blocks of words and templates.  Words are put in
one order by the number of documents that hold them, rarest first.  A block can only contain
enough of a template if they share one of the template's first few words (prefix filter), if
the block has enough words (length filter), and if enough words follow their first common one
in both (positional filter).  What passes is compared in full.  Where a template is a phrase,
its words must also stand one after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.texts import LONG_TEXT, prepare_workers, read_table, utf8

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Template(NamedTuple):
    label: str
    text: str
    # Share of the template's distinct words that a block must hold.
    containment: float = 0.8
    is_phrase: bool = False


PHRASES = [
    Template("mit", "under the mit license", 1, True),
    Template("apache-2", "apache license version 2", 1, True),
    Template("cc-by-nc", "cc by nc", 1, True),
]
# Opening or central sentences of license notices.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache-2", "you may not use this file except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl", "licensed under the gnu general public license"),
    Template("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license"),
    Template("cc-by", "licensed under a creative commons attribution license"),
]

MATCHES = "array<struct<label: string, is_phrase: boolean, first_word: long, words: int, share: double>>"


def words_of(text: str | None) -> Iterator[bytes] | list[bytes]:
    """Words of a text: runs of digits, letters and characters beyond ASCII, with A-Z lower-cased."""
    data = utf8(text).lower()
    return _WORD.findall(data) if len(data) < LONG_TEXT else (m.group() for m in _WORD.finditer(data))


class Numbers(dict):
    """Number of each word, -1 for others."""

    def __missing__(self, word: bytes) -> int:
        return -1


class TemplateJoin:
    """Templates, prepared for a join with blocks; ``order`` lists their words, rarest first."""

    def __init__(self, templates: Sequence[Template], order: Sequence[bytes]):
        self.templates = templates
        self.number = Numbers({word: i for i, word in enumerate(order)})
        self.sequences = [np.array([self.number[w] for w in words_of(t.text)], np.int64) for t in templates]
        self.members = np.zeros((len(order), len(templates)), bool)
        for i, sequence in enumerate(self.sequences):
            self.members[sequence, i] = True
        self.sizes = self.members.sum(axis=0)
        self.needed = np.array([ceil(t.containment * n - 1e-9) for t, n in zip(templates, self.sizes)], np.int64)
        # How many of a template's words come before each word, in order.
        self.place = np.cumsum(self.members, axis=0) - self.members
        self.prefix = self.members & (self.place <= self.sizes - self.needed)
        # Blocks are twice as long as the longest template they are joined with.
        self.strides = np.array([1 << (len(s) - 1).bit_length() for s in self.sequences], np.int64)

    def numbers(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.number.__getitem__, words_of(text)), np.int64)

    def blocks(self, words: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block and number of each block's distinct template words in order, and their place in it.

        Block ``i`` has two strides of words from ``i * stride`` on, so a passage of a stride's
        words is whole in the block in whose first half it begins.
        """
        at = np.flatnonzero(words >= 0)
        block = np.concatenate([at // stride, at[at >= stride] // stride - 1])
        found = np.unique(block * len(self.members) + np.concatenate([words[at], words[at[at >= stride]]]))
        block, word = found // len(self.members), found % len(self.members)
        return block, word, np.arange(len(block)) - np.searchsorted(block, block)

    def join(self, words: np.ndarray, stride: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each template of this stride, the blocks that contain enough of it and how much."""
        joined = np.flatnonzero(self.strides == stride)
        if not self.prefix[:, joined].any(axis=1)[words[words >= 0]].any():
            return
        block, word, place = self.blocks(words, stride)
        size = np.searchsorted(block, block, "right") - np.searchsorted(block, block)
        for i in joined:
            shared = np.flatnonzero(self.prefix[word, i] & (size >= self.needed[i]))
            first = shared[np.unique(block[shared], return_index=True)[1]]
            rest = np.minimum(self.sizes[i] - self.place[word[first], i], size[first] - place[first])
            candidates = block[first[rest >= self.needed[i]]]
            if len(candidates):
                common = self.members[word, i] & np.isin(block, candidates)
                found, counts = np.unique(block[common], return_counts=True)
                enough = counts >= self.needed[i]
                yield i, found[enough], counts[enough] / self.sizes[i]

    def matches(self, words: np.ndarray) -> Iterator[tuple[str, bool, int, int, float]]:
        """Label, whether it is a phrase, first word, number of words, and share of every match."""
        for stride in np.unique(self.strides):
            for i, blocks, shares in self.join(words, stride):
                template, sequence = self.templates[i], self.sequences[i]
                if not template.is_phrase:
                    for block, share in zip(blocks.tolist(), shares.tolist()):
                        yield template.label, False, block * int(stride), min(2 * int(stride), len(words) - block * int(stride)), share
                    continue
                starts = (blocks[:, None] * stride + np.arange(stride)).ravel()
                starts = starts[starts + len(sequence) <= len(words)]
                for j, number in enumerate(sequence):
                    starts = starts[words[starts + j] == number]
                for start in starts.tolist():
                    yield template.label, True, start, len(sequence), 1.0


def word_order(docs: DataFrame, templates: Sequence[Template], text_col: str = "text") -> list[bytes]:
    """The words of the templates by the number of documents that hold them, rarest first."""
    known = sorted({word for template in templates for word in words_of(template.text)})
    numbers = {word: i for i, word in enumerate(known)}

    @F.pandas_udf("array<int>")
    def held(texts: pd.Series) -> pd.Series:
        return pd.Series([[numbers[w] for w in numbers.keys() & set(words_of(text))] for text in texts], dtype=object)

    counts = docs.select(F.explode(held(F.col(text_col))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # At most one row for each word of the templates.
    frequency = {row["word"]: row["n"] for row in counts.collect()}
    return sorted(known, key=lambda word: (frequency.get(numbers[word], 0), word))


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = (*PHRASES, *NOTICES), text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``license_scan``: the number ``n_words`` and all ``matches``.

    A match has its template's ``label`` and ``is_phrase``, its ``first_word`` (from 0) and number
    of ``words``, and the ``share`` of the template's words in it.  A phrase matches where its
    words follow each other.  Other templates match blocks, so one notice may match in two
    that overlap.  Null, empty and blank texts have no words and no matches.  A column
    ``license_scan`` that ``docs`` already has is replaced.
    """
    prepare_workers(docs.sparkSession)
    join = TemplateJoin(templates, word_order(docs, templates, text_col))

    @F.pandas_udf(f"n_words long, matches {MATCHES}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("label", "is_phrase", "first_word", "words", "share")
        for texts in batches:
            rows = []
            for text in texts:
                words = join.numbers(text)
                rows.append((len(words), [dict(zip(names, match)) for match in join.matches(words)]))
            yield pd.DataFrame(rows, columns=["n_words", "matches"])

    return docs.withColumn("license_scan", scan(F.col(text_col)))


def joined_labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document: those of exact phrases, and all."""
    found = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    matches = F.col("license_scan.matches")
    phrases = F.filter(matches, lambda m: m["is_phrase"])
    starts = F.transform(phrases, lambda m: m["first_word"])
    shares = F.transform(matches, lambda m: m["share"])
    return found.select(
        "doc_id", "license_scan.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined_labels(phrases).alias("base_labels"), joined_labels(matches).alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"))
