"""License matches compared with every block and every place of a text."""

from __future__ import annotations

import re
from math import ceil

import numpy as np

from vigil.llm import licenses
from vigil.llm.licenses import Template

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_in(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(text, templates):
    """Matches found by comparing all blocks with all templates."""
    words, found = words_in(text), set()
    for template in templates:
        wanted = words_in(template.text)
        stride = 1 << (len(wanted) - 1).bit_length()
        if template.is_phrase:
            found |= {(template.label, True, i, len(wanted), 1.0) for i in range(len(words)) if words[i:i + len(wanted)] == wanted}
            continue
        for start in range(0, len(words), stride):
            block, kinds = words[start:start + 2 * stride], set(wanted)
            share = len(kinds & set(block)) / len(kinds)
            if len(kinds & set(block)) >= ceil(template.containment * len(kinds) - 1e-9):
                found.add((template.label, False, start, len(block), share))
    return found


def test_matches_equal_those_of_all_blocks():
    draw = np.random.default_rng(4)
    names = [f"w{i}" for i in range(14)]
    some = 0
    for _ in range(300):
        templates = [Template(f"t{i}", " ".join(draw.choice(names, draw.integers(1, 9))), float(draw.choice([0.5, 0.8, 1])), bool(i % 2))
                     for i in range(4)]
        order = sorted({w.encode() for t in templates for w in words_in(t.text)}, key=lambda w: draw.random())
        text = " ".join(draw.choice(names, draw.integers(0, 60)))
        join = licenses.TemplateJoin(templates, order)
        found = list(join.matches(join.numbers(text)))
        assert set(found) == expected(text, templates) and len(found) == len(set(found))
        some += len(found)
    assert some > 1000


def test_rows_of_documents(spark):
    # Notices made up for the test, whole, changed and torn apart.
    texts = ["Released UNDER the MIT License.", "Licensed under CC BY-NC 4.0. cc by nc", "apache license, Version 2", "apache license, Version 2.0 cc-by-nc",
             "Licensed under the GNU Affero General Public License", "a license for the public", None, "", "  ", "é\x7fÉ x", "word " * 70_000 + "cc by nc",
             "Permission is hereby granted, free of charge, to all persons obtaining a copy of this software"]
    table = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, license_scan string")
    got = {r.doc_id: r.license_scan for r in licenses.scan_licenses(table).collect()}
    for i, text in enumerate(texts):
        assert got[i].n_words == len(words_in(text))
        assert {tuple(m) for m in got[i].matches} == expected(text, [*licenses.PHRASES, *licenses.NOTICES])
    assert {i: sorted({m.label for m in r.matches}) for i, r in got.items() if r.matches} == {
        0: ["mit"], 1: ["cc-by-nc"], 2: ["apache-2"], 3: ["apache-2", "cc-by-nc"], 4: ["gpl"], 10: ["cc-by-nc"], 11: ["mit"]}
    assert licenses.scan_licenses(table.limit(0)).count() == 0


def test_labels_of_all_documents(spark, small):
    found = {r.doc_id: r for r in licenses.document_licenses(spark, small).collect()}
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(rows)
    for row in rows:
        want = [m for m in expected(row.text, licenses.PHRASES)]
        r, starts = found[row.doc_id], [m[2] for m in want]
        assert (r.n_base, r.first_word, r.last_word) == (len(want), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({m[0] for m in want})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score == 1 or not want)
