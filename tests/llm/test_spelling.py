"""Spelling variants against all pairs of words, on words made up for the test."""

from __future__ import annotations

import random

from foilwatch.llm import spelling

DOCS = "doc_id long, text string, word string, n long"


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: sorted((x for x in counts if _one_apart(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: x[0] if x and counts[x[0]] >= 5 * counts[w] else None for w, x in near.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark, monkeypatch):
    draw = random.Random(3)
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))): 5 ** draw.randint(0, 6) for _ in range(500)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = _expected(counts)
    assert any(x[1] and x[1] != x[2] for x in expected)
    assert set(map(tuple, spelling.spelling_variants(table).collect())) == expected
    monkeypatch.setattr(spelling, "BLOCK", 8)  # groups of many blocks
    assert set(map(tuple, spelling.spelling_variants(table).collect())) == expected
    assert spelling.spelling_variants(table.limit(0)).collect() == []


def test_words_of_odd_texts(spark):
    long_text = "Colour " * 50_000 + "ÉTÉ_x1y"
    rows = [(1, "Don't stop, Été!", "", 1), (None, None, None, None), (3, "", "", 1), (4, long_text, "", 1), (4, long_text, "", 1)]
    found = spark.createDataFrame(rows, DOCS).select("doc_id", spelling.words_in("text").alias("words"))
    words = [r.words for r in found.collect()]
    assert words[:3] == [["don", "t", "stop", "Été"], None, []]
    assert words[3][-3:] == ["ÉtÉ", "x", "y"] and len(words[3]) == 50_003
    occurrences = found.selectExpr("explode(words) as word")
    assert [tuple(r) for r in spelling.common_words(occurrences).collect()] == [("colour", 100_000)]
