"""Fill-in-the-middle examples compared with plain Python, text by text."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vigil.llm import fill_middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made up for the test: markers, halves of markers, white space of all kinds, several bytes a character.
ODD = ["", None, " ", "a", "  a b\t", "\n\n", "naïve 日本語 🙂 x ", "a <P> b", "<S>", "<M", ">", "<P", "x<", "P> <S x M>", "    a",
       "a\x0bb\x1cc", "word " * 3000]


def expected(doc_id, text, seed=42):
    text = text or ""
    draws = [int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted(d % (n + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if draws[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [fill_middle.BLOCK, 7])
def test_examples_equal_plain_python_and_restore(monkeypatch, block):
    monkeypatch.setattr(fill_middle, "BLOCK", block)
    draw = np.random.default_rng(3)
    texts = ODD * 12 + ["".join(draw.choice(list("a é\n<P>SM"), draw.integers(0, 40))) for _ in range(300)]
    for first in (0, 1, 5):
        batch = pa.array(texts)[first:]
        draws = draw.integers(0, 1 << 32, (2, len(batch)))
        forms = np.array(draw.choice(["spm", "psm", "plain"], len(batch)).tolist(), object)
        made = fill_middle.cut_texts(batch, *draws, forms)
        assert fill_middle.restore_texts(made.field("output"), np.array(made.field("form").to_pylist(), object)).to_pylist() == [
            t or "" for t in texts[first:]]
        for text, a, b, row in zip(texts[first:], *draws.tolist(), made.to_pylist()):
            tokens = TOKEN.findall(text or "")
            a, b = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
            parts = ["".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:])]
            assert row["n"] == len(tokens)
            assert row["output"] == {"plain": "{0}{1}{2}", "psm": "<P>{0}<S>{2}<M>{1}", "spm": "<S>{2}<P>{0}<M>{1}"}[row["form"]].format(*parts)


def test_every_row_is_cut_by_its_id(spark):
    rows = [(i if i % 50 else None, ODD[i % len(ODD)], "own") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, example string")
    made = fill_middle.move_middles(table)
    got = made.select("doc_id", "text", "example.*", fill_middle.restored_column(F.col("example.output"), F.col("example.form")).alias("back"))
    found = got.collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "spm", "psm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text) and r.back == (r.text or "")
    assert fill_middle.move_middles(table.limit(0)).count() == 0
