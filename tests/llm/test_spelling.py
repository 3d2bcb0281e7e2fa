"""Spelling variants against a comparison of all words, on made-up vocabularies."""

import random

import pytest

from sentryline.llm import spelling


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(words):
    near = {a: [b for b in words if is_near(a, b)] for a in words}
    best = {a: min(bs, key=lambda b: (-words[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if words[b] >= 5 * words[a]}

    def root(a):
        return root(form[a]) if a in form else a

    return {(a, n, len(near[a]), form.get(a), words.get(form.get(a)), root(a)) for a, n in words.items()}


def made_words(n):
    rng = random.Random(4)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 7))): 5 ** rng.randint(1, 9) for _ in range(n)}
    # A chain of forms, and words that differ at either end or in a doubled letter.
    chain = {"long" * 10 + "x" * k: 5 ** k for k in range(1, 9)}
    return {**words, **chain, "river": 50, "rivers": 10, "driver": 9, "rivver": 2, "日本語": 5, "日本": 25, "l" * 3000: 1, "l" * 3001: 7}


@pytest.mark.parametrize("tile_words", [spelling.TILE_WORDS, 60])
def test_variants(spark, monkeypatch, tile_words):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile_words)
    monkeypatch.setattr(spelling, "LOOKED_UP", 100)
    words = made_words(500)
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n int").repartition(3))
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert {tuple(r) for r in found.collect()} == expected(words)


def test_counts_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "DISTINCT", 3)
    texts = [None, "", "Über über ÜBER uber", "one-two_three3four", "日本 naïve×naïve", "word " * 300_000, "Word wörd́"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = {r["word"]: r["n"] for r in spelling.count_words(docs, shortest=4, least=1).collect()}
    assert counts == {"Über": 2, "über": 1, "uber": 1, "three": 1, "four": 1,
                      "naïve×naïve": 1, "word": 300_001, "wörd": 1}


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.group_variants(spelling.count_words(empty)).collect() == []
