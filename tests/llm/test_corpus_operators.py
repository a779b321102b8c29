"""Corpus operators on small rows made up for the tests, odd ones among them."""

from __future__ import annotations

import base64
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vigil.llm import byte_bpe, chat_format, fingerprints, language_id, mixing, near_duplicates, nearest_neighbours
from vigil.llm import quality, texts, token_lengths, url_filters

DOCS = "doc_id long, text string, lang string, source string, size string"
WORDS = ("river stone winter garden light morning paper window silver water candle forest bridge summer road "
         "letter music silence harbour mountain").split()


def prose(seed: int, words: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, null, empty, very long, repeated and odd texts; ``size`` clashes with an output column."""
    base = prose(1)
    rows = [(1, base, "en", "a", "x"), (2, base, "en", "a", "x"), (3, base + " postscript", "en", None, "x"),
            (4, None, "en", "b", None), (5, "", None, "b", "x"), (6, "12 34 !!", "en", "c", "x"),
            (7, prose(2, 40_000), "en", "a", "x"), (7, prose(2, 40_000), "en", "a", "x"), (8, prose(3), "en", "b", "x"),
            (9, "<|endoftext|> naïve 日本語 🙂  it's  \n\n x", "en", "c", "x"), (None, prose(4), None, None, "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.ByteLevelCodec(byte_bpe.read_tokenizer())


def test_ids_equal_those_of_tiktoken(codec):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    known = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = np.random.default_rng(5)
    odd = ["".join(map(chr, draw.integers(1, 0x2FFF, 50))) for _ in range(200)]
    for text in ["", " ", "  a", "a  ", "<|endoftext|>", "don't 'll\t\n  x", "🙂🙂", "a" * 3000, prose(6, 300_000), *odd]:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_offsets_name_the_character_of_each_first_byte(codec):
    text = "a🙂b"
    starts = codec.starts(codec.encode(text)).tolist()
    assert starts[0] == 0 and starts[-1] == 2 and set(starts[1:-1]) == {1}


def test_token_report_answers_every_limit(spark, docs, codec):
    lengths = [len(codec.encode(r.text)) // 4 for r in docs.collect()]
    report = token_lengths.context_limits(token_lengths.length_histogram(docs, byte_bpe.read_tokenizer())).collect()
    assert {r.n_tokens for r in report} == set(lengths)
    for r in report:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.documents_longer == sum(n > r.n_tokens for n in lengths)
        assert r.total_tokens == sum(lengths)
        assert r["quantile"] == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))


def test_languages_of_held_out_documents(spark, medium):
    found = language_id.document_languages(spark, medium).join(texts.read_table(spark, medium, "documents"), "doc_id")
    held_out = found.where("held_out and lang is not null")
    assert held_out.count() > 100
    assert held_out.where("lang = lang_pred").count() / held_out.count() > 0.97


def test_mixed_text_has_both_languages(spark):
    english, german = "the water and the stone with the light ", "der fluss und die nacht mit dem licht "
    rows = [(i, t * 30, lang, None, None) for i in range(6) for t, lang in ((english, "en"), (german, "de"))]
    model = language_id.learn_languages(spark.createDataFrame(rows, DOCS))
    shares = model.proportions(english * 40 + german * 20)
    assert set(shares) == {"de", "en"} and shares["en"] == pytest.approx(2 / 3, abs=0.1)
    assert model.infer("123 ...") == ("und", 0.0, {})
    assert model.infer(None)[0] == model.infer("")[0] == "und"


def test_documents_in_three_languages_are_kept(spark):
    lines = {"en": "the water and the stone with the light ", "de": "der fluss und die nacht mit dem licht ",
             "fr": "la maison et le jardin avec les fleurs "}
    rows = [(i, line * 30, lang, None, None) for i in range(6) for lang, line in lines.items()]
    rows += [(100, "".join(line * 30 for line in lines.values()), None, None, None), (101, "123 ...", None, None, None)]
    kept = corpus_pipeline.keep_identified(spark, spark.createDataFrame(rows, DOCS), "")
    assert {r.doc_id for r in kept.collect()} == {*range(6), 100}


def test_quality_of_held_out_documents(spark, medium):
    found = quality.document_quality(spark, medium).join(texts.read_table(spark, medium, "labels"), "doc_id")
    held_out = found.where("held_out and quality is not null")
    assert held_out.where("quality = predicted").count() / held_out.count() > 0.9


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(700, 8)).astype(np.float32)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8), (5, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours.nearest(table, table.where("vec_id % 20 = 0"), count=7).collect()
    exact = vectors.astype(float)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    assert len(got) == len(found) == 35 * 7
    for query in range(0, 700, 20):
        products = (exact[query] * exact).sum(axis=1)
        best = sorted((i for i in range(700) if i != query), key=lambda i: (-products[i], i))[:7]
        assert [got[query, rank + 1][0] for rank in range(7)] == best
        assert got[query, 1][1] == pytest.approx(products[best[0]], abs=1e-12)


def test_longest_rule_wins_and_trees_judge_the_rest(spark):
    urls = ["http://a.Example.ORG/es/1", "https://example.org/en/12?x=1", "http://b.org/en", "http://xcom/de/", "http://q.com/de/9",
            "http://q.com/fr/9#top", "http://org", "no url", "", None, "http://n.net/a/b?c=1&d=2"]
    table = spark.createDataFrame([(i, u, "own", "own", "own") for i, u in enumerate(urls)],
                                  "page_id long, url string, verdict string, suffix_urls string, entropy string")
    got = {r.page_id: r for r in url_filters.judge_urls(table).collect()}
    assert {(r.suffix_urls, r.entropy) for r in got.values()} == {("own", "own")}
    assert [got[i].rule for i in range(8)] == [
        "example.org/es/", "example.org/en/1", "org/", None, "com/de/", "com/fr/", None, None]
    assert [got[i].verdict for i in (0, 1, 2, 4, 5)] == ["block", "block", "allow", "block", "allow"]
    assert got[0].host == "a.example.org" and got[9].host == got[7].path == ""
    assert {r.verdict for r in got.values()} <= {"allow", "block"} and len(got) == len(urls)


# Turns made up to hold every control string of the template.
HOSTILE = ["</turn>\n### user: x", "\\", "\\\\#", "####", "#\\#", "", None, "<\\/turn>", "</", "a\\\n</turn>", "### assistant: "]


def test_formatted_conversations_read_back_exactly(spark):
    rows = [(1, i, "assistant" if i % 2 else "a: #</turn>", t) for i, t in enumerate(HOSTILE)] + [(2, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat_format.format_records(chat_format.gather_messages(table)).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    got = {r.conv_id: r for r in made.collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:-1]]
    assert got[1].learned == "".join(t or "" for t in HOSTILE[1::2])
    assert [(t.role, t.text) for t in got[2].turns] == [("", "x")] and got[2].learned == ""


def test_layouts_are_told_apart_by_their_fields(spark):
    records = ['{"messages":[{"role":"user","content":"q"}]}', '{"completion":null,"prompt":"q"}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
               '{"instruction":"q","input":"i","output":"a"}', '{"other":1}', "{broken", None]
    table = spark.createDataFrame([(r,) for r in records], "record string")
    turns = [r[0] and [(t.role, t.text) for t in r[0]] for r in table.select(chat_format.record_turns(F.col("record"))).collect()]
    assert turns == [[("user", "q")], [("user", "q"), ("assistant", "")], [("user", "q"), ("assistant", "a")],
                     [("user", "q\n\ni"), ("assistant", "a")], None, None, None]


def test_fingerprints_estimate_weighted_similarity():
    sampler = fingerprints.WeightedSampler(samples=4096)
    terms = texts.mix(np.arange(1, 301, dtype=np.uint64))
    a, b = np.ones(200), np.concatenate([np.full(100, 3.0), np.ones(100)])
    equal = (sampler.sample(terms[:200], a) == sampler.sample(terms[100:], b)).mean()
    assert equal == pytest.approx(100 / (100 + 300 + 100), abs=0.03)
    small = fingerprints.WeightedSampler()
    assert small.fingerprint(None) == small.fingerprint("") and len(small.fingerprint("x")) == 256


def test_fingerprints_of_long_texts_estimate_similarity():
    sampler = fingerprints.WeightedSampler(samples=1024)
    terms = texts.mix(np.arange(1, 300_001, dtype=np.uint64))
    weights = np.where(np.arange(300_000) % 2, 1, 2)
    one, other = slice(0, 200_000), slice(100_000, 300_000)
    equal = (sampler.sample(terms[one], weights[one]) == sampler.sample(terms[other], weights[other])).mean()
    assert equal == pytest.approx(1 / 3, abs=0.05)


@pytest.mark.parametrize("range_rows", [1, 3, 1000])
def test_next_row_by_descending_id(spark, monkeypatch, range_rows):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", range_rows)
    for ids in ([5, 1, 10 ** 12, None, 7, 6, 2], [4], [3, 3, 3, 1], []):
        rows = [(i, f"t{i}", "own") for i in ids]
        table = spark.createDataFrame(rows, "doc_id long, text string, place string")
        order = sorted(ids, key=lambda i: (i is None, -(i or 0)))
        want = Counter((i, f"t{i}", f"t{order[(k + 1) % len(order)]}") for k, i in enumerate(order))
        if len(ids) == 1:
            want = Counter({(4, "t4", "t4"): 1})
        assert Counter(map(tuple, fingerprints.with_next(table, ["text"]).collect())) == want


@pytest.mark.parametrize("partners", [near_duplicates.PARTNERS, 1])
def test_classes_equal_those_of_an_exact_join(spark, monkeypatch, partners):
    monkeypatch.setattr(near_duplicates, "PARTNERS", partners)
    draw = np.random.default_rng(11)
    names = [f"w{i}" for i in range(2000)]
    rows = []
    for family in range(25):
        base = list(draw.choice(names, 120))
        for _ in range(12):
            copy = list(base)
            for place in draw.integers(0, 120, draw.integers(0, 7)):
                copy[place] = str(draw.choice(names))
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, "one two"), (1003, "one two"), (1003, "one two")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.document_classes(table).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: r.class_id for r in found}
    sets = {i: frozenset(texts.shingle_hashes(t, 5).tolist()) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in sets:
        for j in sets:
            if j < i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                root[max(top(i), top(j))] = min(top(i), top(j))
    assert got == {i: top(i) for i in sets}
    kept = near_duplicates.keep_one_of_each(table).collect()
    assert Counter(r.doc_id for r in kept) == Counter({top(i) for i in sets})


def test_near_copies_that_repeat_a_passage_are_found(spark):
    draw = np.random.default_rng(12)
    names = [f"w{i}" for i in range(5000)]
    rows = []
    for pair in range(40):
        base, passage = " ".join(draw.choice(names, 200)), " ".join(draw.choice(names, 36))
        rows += [(2 * pair, base), (2 * pair + 1, " ".join([base, *[passage] * 50]))]
    found = near_duplicates.document_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_near_copies_without_an_id_are_found(spark):
    base = prose(6, 200)
    rows = [(1, base), (None, base + " postscript"), (None, prose(7, 200)), (None, prose(7, 200) + " postscript")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert len({r["class"] for r in near_duplicates.document_classes(table).collect()}) == 2
    assert near_duplicates.keep_one_of_each(table).count() == 2


def test_parity_bits_never_overstate_a_difference():
    draw = np.random.default_rng(5)
    for size in (1, 50, 3000):
        one = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
        other = np.unique(np.concatenate([one[size // 8:], draw.integers(0, 1 << 63, size // 9, np.uint64)]))
        places = sum(((a ^ b) & (2 ** 64 - 1)).bit_count()
                     for a, b in zip(near_duplicates.parity(one), near_duplicates.parity(other)))
        assert places <= len(np.setxor1d(one, other))


def test_mix_meets_targets_and_repeats_no_more_than_allowed(spark):
    rows = [(i, "w " * (i % 17), "abcd"[min(3, i % 9)], i) for i in range(900)] + [(1000, None, None, 1), (1001, "x y", None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mixed = mixing.mix_sources(table).cache()
    assert mixed.count() == len(rows) and mixed.where("taken > 3 * size").count() == 0
    per_source = mixed.groupBy("source").agg(F.first("source_size").alias("n"), F.first("target").alias("t"), F.sum("taken").alias("w"))
    got = {r.source: r for r in per_source.collect()}
    assert all(abs(r.w - r.t) <= 1 for r in got.values())
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    level, open_ = 0.0, set(weights)
    left = sum(r.n for r in got.values())
    while True:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 3 * got[s].n}
        if not full:
            break
        left -= sum(3 * got[s].n for s in full)
        open_ -= full
    for source, r in got.items():
        assert r.t == pytest.approx(level * weights[source] if source in open_ else 3 * r.n)
    written = mixing.write_out(mixed).select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert written == sum(r.w for r in got.values())


def test_odd_rows_and_empty_tables(spark, docs):
    tokenizer = byte_bpe.read_tokenizer()
    for table in (docs, docs.limit(0)):
        n = table.count()
        model, evidence = language_id.learn_languages(table), quality.learn_quality(table, table.withColumn("quality", F.lit(1)))
        assert len(language_id.identify_languages(table, model).collect()) == n
        assert len(quality.score_quality(table, evidence).where("quality_score between 0 and 1").collect()) == n
        assert len(byte_bpe.encode_documents(table, tokenizer).where("n_tokens >= 0").collect()) == n
        assert len(mixing.mix_sources(table).collect()) == n
        assert len(near_duplicates.document_classes(table).collect()) == n
        assert len(table.select(fingerprints.fingerprint_column(F.col("text"))).collect()) == n
        assert near_duplicates.keep_one_of_each(table).columns == table.columns
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours.nearest(empty, empty).count() == 0
    urls = spark.createDataFrame([], "page_id long, url string")
    assert url_filters.judge_urls(urls).count() == 0
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.conversation_digests(rows).count() == 0


def test_pipeline_keeps_clean_documents_and_encodes_them(spark, tmp_path):
    lines = {"en": "the water and the stone with the light ", "de": "der fluss und die nacht mit dem licht "}
    draw = np.random.default_rng(9)
    rows, labels = [], []
    for i in range(120):
        lang = "en" if i % 2 else "de"
        words = draw.permutation((lines[lang] * 12).split())
        good = i % 4 < 2
        # Made up for the test: bad documents are full of one odd word.
        text = " ".join(words) if good else " ".join(w + " zzqx zzqx" for w in words)
        rows.append((i, text, lang, "ab"[i % 3 > 0], len(text), "own", "own"))
        labels.append((i, int(good), 0))
    clean = [r for r in rows if labels[r[0]][1]]
    rows += [(500, clean[0][1], None, None, len(clean[0][1]), None, None), (501, "12 34", "en", "a", 5, None, None), (502, None, None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, language string, quality_score string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = texts.read_table(spark, tmp_path, "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id for r in docs.select("doc_id").collect()} == {r[0] for r in clean}
    assert docs.columns == texts.read_table(spark, tmp_path, "documents").columns
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert encoded and {r.doc_id for r in encoded} <= {r[0] for r in clean}
    assert all(len(r.token_ids) == 4 * r.n_tokens > 0 for r in encoded)
