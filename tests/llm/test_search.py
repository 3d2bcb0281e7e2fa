"""Ranked search against a full scoring of all documents, on made-up rows."""

import random
import re
from collections import Counter
from math import log

import pytest

from sentryline.llm import search

WORDS = ["the", "of", "River", "river", "stone", "Ärger", "ärger", "x1", "2027", "cloud", "日本", "wind"]
TERM = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(TERM, text or "")]


def expected(docs, queries, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in set(queries):
        scores = []
        for doc_id, c in counts:
            spread = 25 + 75 * c.total() * n // max(length, 1)
            score = sum(int(1000 * log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * spread))
                        for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        found += [(item, rank, None if missing else doc_id, -score)
                  for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


def test_ranks_like_full_scoring(spark):
    rng = random.Random(3)
    texts = [None, "", "!?", "Wind wind", "Wind wind", "wind " * 300_000]
    texts += [rng.choice(", .-").join(rng.choices(WORDS, range(1, 13), k=rng.randint(1, 40))) for _ in range(800)]
    docs = [(None if i == 9 else i // 2 * 2, text) for i, text in enumerate(texts)]
    queries = [("a", "the river, the STONE"), ("a", "the river, the STONE"), ("b", "Wind"), ("b", "Ärger 日本"), (None, "x1 x1"),
               ("none", "nowhere"), ("empty", ""), ("null", None), ("long", " ".join(rng.choices(WORDS, k=200)))]
    for k in (1, 10, 1000):
        found = search.search(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5),
                              spark.createDataFrame(queries, "item_id string, text string"), k)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted((tuple(r) for r in found.collect()), key=repr) == expected(docs, queries, k)


def test_queries_in_parts(spark, monkeypatch):
    monkeypatch.setattr(search, "PART_BYTES", 10)
    docs = spark.createDataFrame([("d1", "a b"), ("d2", "b c"), ("d3", "c")], "doc_id string, text string")
    queries = spark.createDataFrame([(i, t) for i, t in enumerate("a bcd e f g h c b".split())], "item_id int, text string")
    assert sorted((r["item_id"], r["rank"], r["doc_id"]) for r in search.search(docs, queries).collect()) == [
        (0, 1, "d1"), (6, 1, "d3"), (6, 2, "d2"), (7, 1, "d1"), (7, 2, "d2")]


@pytest.mark.parametrize("empty", ["docs", "queries"])
def test_nothing_to_search(spark, empty):
    docs = spark.createDataFrame([] if empty == "docs" else [(1, "a")], "doc_id int, text string")
    queries = spark.createDataFrame([] if empty == "queries" else [(1, "a")], "item_id int, text string")
    assert search.search(docs, queries).collect() == []


def test_reading_ends_early():
    """A document far ahead of all others is settled before the lists have been read to the end."""
    texts = [b"rare common"] + [b"common filler"] * 5000
    block = search.Block(texts, {b"common": 0, b"rare": 1}, search.np.array([1, 9000]), 5001, 10002)
    rows, scores = block.best([(0, 1), (1, 1)], 1, 0)
    assert rows.tolist() == [0] and scores[0] > 9000
    assert not len(block.best([(0, 1)], 1, int(scores[0]))[0])
