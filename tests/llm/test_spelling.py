"""Spelling variants compared with every pair of words."""

from __future__ import annotations

import numpy as np
import pytest

from vigil.llm import spelling

LETTERS = "abé🙂"


def near(one: str, other: str) -> bool:
    """Whether two words differ in exactly one character."""
    if abs(len(one) - len(other)) > 1 or one == other:
        return False
    start = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
    if len(one) == len(other):
        return one[start + 1:] == other[start + 1:]
    longer, shorter = sorted((one, other), key=len, reverse=True)
    return longer[start + 1:] == shorter[start:]


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    form, neighbours = {}, {}
    for word, n in counts.items():
        neighbours[word] = [other for other in counts if near(word, other)]
        best = min(neighbours[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best is not None and counts[best] >= 10 * n else None

    def root(word):
        return word if form[word] is None else root(form[word])

    return {word: (form[word], root(word), n, len(neighbours[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.mark.parametrize("index_words", [spelling.INDEX_WORDS, 40])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    draw = np.random.default_rng(8)
    words = {"".join(draw.choice(list(LETTERS), draw.integers(1, 8))) for _ in range(250)}
    counts = {word: int(2 * 12 ** draw.integers(0, 3)) for word in sorted(words)}
    chain = {"colours": 2400, "colour": 200, "colur": 20, "colr": 2, "x" * 5000: 2, "x" * 5001: 20}
    counts |= chain
    rows = [(word, "own") for word, n in counts.items() for _ in range(n)] + [(None, "own"), ("once", "own"), ("a\0b", "own"), ("a\0b", "own"), ("", None), ("", None)]
    table = spark.createDataFrame(rows, "word string, form string")
    got = spelling.group_variants(table, min_chars=1).collect()
    assert {r.word: tuple(r)[1:] for r in got} == {word: (f, r, n, m, fn) for word, (f, r, n, m, fn) in expected(counts).items()}
    assert len(got) == len(counts)
    assert {r.word: r.root for r in got}["colr"] == "colours"


def test_short_and_rare_words_are_no_words(spark):
    rows = [("harbour",)] * 20 + [("harbor",)] * 2 + [("harbours",)] * 2 + [("harbourx",)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string")).collect()
    assert {tuple(r) for r in got} == {("harbour", None, "harbour", 20, 1, None), ("harbours", "harbour", "harbour", 2, 1, 20)}
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
