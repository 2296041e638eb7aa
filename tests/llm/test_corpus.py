"""Corpus operators against brute force, exact round trips and held-out text, on rows made up here."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from foilwatch.llm import (byte_bpe, decontaminate, interpolated_lm, language_id, licenses, line_dedup, ngram_join,
                           rank_files, sharding, token_lengths, vector_dedup)
from foilwatch.llm.common import word_hashes
from foilwatch.llm.queries import rank_file, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, null and empty values, and a repeated row."""
    base = _text(1)
    rows = [(1, base), (2, base), (3, base + " more"), (4, _text(2)), (5, None), (6, ""), (None, _text(3)), (4, _text(2)), (7, "  \n"), (8, "two words")]
    return spark.createDataFrame([(i, t, "en", None if i == 4 else "s", 1) for i, t in rows], DOCS)


def test_near_duplicates(spark, docs):
    rows = {r.doc_id: r for r in ngram_join.duplicate_groups(docs).collect() if r.doc_id != 4}
    assert [rows[k].group_id for k in (1, 2, 3)] == [1, 1, 1] and rows[2].class_id == 1
    assert rows[3].n_links == rows[1].n_links == 1 and rows[8].n_links == 0
    kept = ngram_join.without_near_duplicates(docs)
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8] and kept.columns == docs.columns
    assert ngram_join.duplicate_groups(docs.limit(0)).count() == 0


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((8, 16))
    vectors = np.vstack([c + 0.12 * draw.standard_normal((6, 16)) for c in centres]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (None, [1.0] * 16)]
    found = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert sum(found[k].n_links for k in range(48)) >= 0.95 * links.sum() > 0
    assert all(found[k].n_links <= links[k] for k in range(48))
    assert found[91].kept and found[92].n_links == 0 and found[90].component_id == 90


def test_shards_are_even_and_gapless(spark, docs):
    many = spark.range(997).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = sharding.shards(many, 24).groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert {r.n for r in rows} == {41, 42} and all(r.n == r.slots == r.last + 1 for r in rows)
    assert sharding.shards(docs, 3).count() == 10 and sharding.shards(docs.limit(0), 3).count() == 0


def test_boilerplate_goes_where_it_is_common(spark):
    rows = [(k, f"menu\npage {k}", "en", "s", 1) for k in range(20)] + [(50, "menu\nother", "en", None, 1), (51, None, "en", "s", 1)]
    found = {r.doc_id: r.text for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[3] == "page 3" and found[50] == "menu\nother" and found[51] is None and len(found) == 22


def test_boilerplate_goes_from_small_sites(spark):
    rows = [(k, f"footer\n{'pair' if k < 2 else 'page'} {k // 2 if k < 2 else k}", "en", "s", 1) for k in range(9)]
    found = {r.doc_id: r.text for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[5] == "page 5" and found[0] == found[1] == "pair 0"


def test_tokens_equal_the_reference_and_decode(spark, docs):
    path = rank_file()
    reference, tokens = rank_files.reference_encoder(path), byte_bpe.tokenizer(path)
    draw = random.Random(5)
    pieces = ["a", "the", " ", "  ", "\n", "\x1c", "\x85", "é", "日本", "😀", "'ll", "12", "!?", "ing", "tion", "ｘ", "\x00"]
    for _ in range(3000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(0, 30)))
        assert np.frombuffer(b"".join(tokens[p] for p in byte_bpe._parts().findall(text)), "<u4").tolist() == reference(text)
    back = byte_bpe.detokenized(byte_bpe.tokenized(docs, path), path).select(F.col("bytes").cast("string")).collect()
    assert sorted(r[0] for r in back) == sorted(r.text or "" for r in docs.collect())


def test_frequent_words_stay_remembered(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 10)
    encoder, encoded = byte_bpe.ByteBpe({bytes([k]): k for k in range(256)}), []
    encode = encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda part: encoded.append(part) or encode(part))
    for k in range(100):
        assert encoder["boat"] == b"b\0\0\0o\0\0\0a\0\0\0t\0\0\0" and len(encoder[f"w{k}"]) == 4 * len(f"w{k}")
    assert encoded.count(b"boat") == 1 and len(encoder) + len(encoder.older) <= 20


def test_context_limits(spark):
    lengths = spark.createDataFrame([(0, 2), (3, 1), (5000, 4)], "tokens long, documents long")
    rows = {r.tokens: r for r in token_lengths.context_limits(lengths).collect()}
    assert (rows[3].tokens_kept, rows[3].documents_cut, rows[5000].tokens_kept, rows[3].tokens_total) == (15, 4, 20003, 20003)


def test_edited_items_are_found(spark, docs):
    items = [(k, word_hashes(_text(100 + k, 30))) for k in range(60)]
    index, draw, texts = decontaminate.ItemIndex(items, 0.2), random.Random(2), []
    for k in range(60):
        words = _text(100 + k, 30).split()
        for _ in range(3):
            words[draw.randrange(30)] = "changed"
        texts.append(_text(900 + k, 41) + " " + " ".join(words) + " " + _text(1900 + k, 40))
    found = index.find(texts)
    assert sum(any(x[0] == k for x in one) for k, one in enumerate(found)) >= 54
    assert all(x[0] == k for k, one in enumerate(found) for x in one)
    benchmark = spark.createDataFrame([(1, _text(2)), (2, None), (3, "too short")], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()} == {1, 2, 3, 5, 6, None, 7, 8}


def test_long_edited_items_are_found():
    items = [(k, word_hashes(_text(3000 + k, 100 + 5 * k))) for k in range(40)]
    index, draw, texts = decontaminate.ItemIndex(items, 0.2), random.Random(3), []
    for k in range(40):
        words = _text(3000 + k, 100 + 5 * k).split()
        for _ in range(int(0.19 * len(words))):
            place = draw.randrange(len(words))
            words[place : place + draw.randint(0, 1)] = draw.choice([[], ["changed"]])
        texts.append(" ".join([_text(4000 + k, k), *words, _text(5000 + k, 30)]))
    found = index.find(texts)
    assert sum(any(x[0] == k for x in one) for k, one in enumerate(found)) >= 38
    assert all(x[0] == k for k, one in enumerate(found) for x in one)


def test_model_beats_word_counts_on_held_out_text(spark):
    draw = random.Random(4)
    follow = {w: draw.sample(range(50), 3) for w in range(50)}
    rows = []
    for k in range(200):
        words, word = [], draw.randrange(50)
        for _ in range(60):
            words.append(f"W{word}")
            word = draw.choice(follow[word])
        rows.append((k, " ".join(words)))
    rows.append((500, None))
    scores = interpolated_lm.scored(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 1)
    held = scores.where("not train").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.6 * held[1] and scores.where("doc_id = 500").first().n_tokens == 1 and scores.count() == 201


def test_weights_are_learnt_on_all_training_texts(spark, monkeypatch):
    learn, seen = interpolated_lm.learn_weights, []
    monkeypatch.setattr(interpolated_lm, "learn_weights", lambda events: seen.append(events["seen"].sum()) or learn(events))
    rows = spark.range(0, 160, 1, 8).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("a b"), F.col("id")).alias("text"))
    assert interpolated_lm.scored(rows, F.lit(True)).count() == 160
    assert seen == [160 * 4]


def test_frequent_words_have_small_numbers():
    tokens = np.array([9, 4, 7, 7, 4, 7, 1], np.uint64)
    different, places = interpolated_lm.numbered(tokens)
    assert different.tolist() == [7, 4, 1, 9] and (different[places] == tokens).all()


def test_buckets_stay_small_in_a_large_corpus(spark, monkeypatch):
    assert all(tokens / interpolated_lm.bucket_count(tokens, 8) <= interpolated_lm.CHUNK for tokens in (0, 10**6, 10**9, 10**12))
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("a b"), F.col("id") % 7).alias("text"))
    few = {r.doc_id: r.score for r in interpolated_lm.scored(rows, F.lit(True)).collect()}
    monkeypatch.setattr(interpolated_lm, "CHUNK", 2)
    many = {r.doc_id: r.score for r in interpolated_lm.scored(rows, F.lit(True)).collect()}
    assert few == pytest.approx(many)


def test_license_notices():
    index = licenses.NoticeIndex(licenses.NOTICES)
    changed = licenses.NOTICES["MIT"].replace("free of charge", "at no charge")
    found = index.find("İ before. " + changed + " after. Licensed under CC BY-NC 4.0.", 0.8)
    assert [x["license"] for x in found] == ["MIT", "CC-BY-NC-4.0"] and found[0]["begin"] == 10
    assert index.find(_text(1), 0.8) == []


def test_short_license_statements():
    index = licenses.NoticeIndex(licenses.NOTICES)
    stated = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Distributed under the terms of the 3-Clause BSD licence.": "BSD-3-Clause",
        "Licensed under the GNU GPL v3 or later.": "GPL-3.0-or-later",
        "Available under the GPLv3.": "GPL-3.0-only",
        "Licensed under the Mozilla Public License 2.0.": "MPL-2.0",
        "Shared under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Released under CC0.": "CC0-1.0",
        "SPDX-License-Identifier: CC-BY-4.0": "CC-BY-4.0",
    }
    for text, name in stated.items():
        found = index.find(f"Some words. {text} More words.", 0.8)
        assert [(x["license"], x["coverage"], x["begin"]) for x in found] == [(name, 1.0, 12)], text
    assert all(not index.find(x, 0.8) for x in ("Released under the BSD License.", "SPDX-License-Identifier: MIT-0", "Released under pressure."))
    assert [x["license"] for x in index.find(licenses.NOTICES["Apache-2.0"], 0.8)] == ["Apache-2.0"]


def test_language_of_documents(spark, data_root):
    known = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    odd = spark.createDataFrame([(-1, None, None, None, 0), (-2, "", "en", "src0", 0)], DOCS)
    kept = language_id.in_known_language(known.unionByName(odd), ["de", "en", "es", "fr"])
    assert kept.count() == known.count() and kept.where("doc_id < 0").count() == 0


def _base_scores(rows: list[tuple], train: set) -> dict:
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*(t or "").encode().translate(lower).split(), None] for i, t in rows}
    counts = Counter(x for i, found in tokens.items() if i in train for x in found)
    total = sum(counts.values())
    return {i: sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in found) for i, found in tokens.items()}


@pytest.mark.parametrize("train", [{1, 2, 3, 5, 6}, set()])
def test_language_model_base_score(spark, train):
    rows = [(1, "A b a"), (2, "a B c"), (3, None), (4, "Éa new b"), (5, ""), (6, "a b " * 70_000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("words", F.lit("extra"))
    found = {r.doc_id: r for r in interpolated_lm.scored(texts, F.col("doc_id").isin(train) if train else F.lit(False)).collect()}
    for doc, score in _base_scores(rows, train).items():
        assert found[doc].base_score == pytest.approx(score) and math.isfinite(found[doc].score)
    assert {r.n_known > 0 for r in found.values()} == {bool(train)}
    assert interpolated_lm.scored(texts.limit(0), F.lit(True)).collect() == []


def test_token_counts_take_very_long_blanks(spark, tmp_path):
    # Texts made up for the test: no text, an empty one, one of two million blanks and a repeated one.
    texts = [(None,), ("",), (" " * 2_000_000,), (" " * 100_000,), ("two words",), ("two words",)]
    spark.createDataFrame(texts, "text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.tokens: r for r in token_counts(spark, str(tmp_path)).collect()}
    assert rows[0].documents == 2 and sum(r.documents for r in rows.values()) == 6
    longest = rows[max(rows)]
    assert longest.documents == 1 and longest.documents_within == 6 and longest.tokens_kept == longest.tokens_total
