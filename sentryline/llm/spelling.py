"""Finding the usual spelling of rare words that differ from a far more frequent one by one letter.

A word that differs in one letter from another agrees with it in its first or in its
second half.  Each half is matched exactly in an FM-index, and the search goes on
across the other half with one letter inserted, left out or replaced.  The index
holds a vocabulary with a delimiter around every word.  What has been matched so
far is an interval of suffix ranks, and each further letter narrows it.  One index
reads words from the front and another from the back, so both searches begin at
a delimiter.

The vocabulary may be too large for one machine.  Words that can be near each other
share half a word, so the words are dealt to buckets by their halves, and each bucket has
an index of its own.  A bucket with very many words is cut into tiles, and every
tile's words are looked up in every tile's index.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentryline.llm.texts import cut_words
from sentryline.operators.lookup import bounded_broadcast
from sentryline.session import settled

BUCKET_WORDS = 2048   # on average
TILE_WORDS = 16384    # of a bucket that one task indexes, and that it looks up
LOOKED_UP = 4096      # words searched for at once
DISTINCT = 200_000   # words that a task counts before it passes the counts on

# Letters are A to Z, a to z and the code points 192 to 255; only A to Z become lower case.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def latin_words(text: str) -> Iterator[list[bytes]]:
    """The runs of letters in ``text``, one byte for each letter."""
    return cut_words(text.encode("latin-1", "replace"), _LETTERS)


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5, text_column: str = "text") -> DataFrame:
    """How often each word occurs in all texts: (word, n), for words of ``shortest`` letters that occur ``least`` times.

    Texts are read whole; NULL and empty ones have no words.  Rows that repeat count each time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= shortest]
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()),
                                               pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in latin_words(text.as_py() or ""):
                    counts.update(words)
                if len(counts) > DISTINCT:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select(F.col(text_column).cast("string")).mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


class SuffixRanks:
    """An FM-index of words, each between two delimiters, that matches them from their first letter on."""

    def __init__(self, words: list[str]):
        # The words stand in the text backwards, as the index puts letters before what it has matched.
        sizes = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(w[::-1] for w in words).encode("utf-32-le"), np.uint32).astype(np.int64) + 1
        ends = np.concatenate([[0], np.cumsum(sizes)])
        self.letters, text = np.unique(np.insert(letters, ends, 0), return_inverse=True)
        self.delimiters = ends + np.arange(len(ends))
        self.size = len(text)
        order = np.argsort(suffix_ranks(text))
        self.word_at = np.searchsorted(self.delimiters, order[:len(ends)])
        self.before = np.sort(text[order - 1] * (self.size + 1) + np.arange(self.size))

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranks after one more letter; an empty interval if it doesn't follow."""
        at = letter * (self.size + 1)
        return np.searchsorted(self.before, at + low), np.searchsorted(self.before, at + high)

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letters of the words as the index numbers them (unknown ones -1), a delimiter after each, and starts and sizes."""
        sizes = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64) + 1
        at = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        known = np.where(self.letters[at] == letters, at, -1)
        return np.insert(known, np.cumsum(sizes), 0), np.cumsum(sizes + 1) - sizes - 1, sizes


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The place of each suffix of ``text`` in sorted order, by comparing twice as many letters each time."""
    ranks, step = text, 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-step] = ranks[step:] + 1
        distinct, ranks = np.unique(ranks * (len(text) + 1) + following, return_inverse=True)
        if len(distinct) == len(text):
            return ranks
        step *= 2


def near_words(index: SuffixRanks, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word and an indexed one that differ by one letter, as places in the two lists.

    The first ``exact`` letters of each word must agree.  Pairs may repeat.
    """
    codes, starts, sizes = index.codes(words)
    letters = np.arange(1, len(index.letters))
    # Matches without a difference so far, and those with one: word, next letter's place, suffix ranks.
    word, low, high = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), len(index.delimiters))
    changed = np.empty((4, 0), np.int64)
    found = []
    step = 0
    while len(word) or changed.shape[1]:
        owner, place, a, b = changed
        a, b = index.extend(codes[starts[owner] + place], a, b)
        whole = (place == sizes[owner]) & (a < b)
        found.append((owner[whole], index.word_at[a[whole]]))
        changed = np.stack([owner, place + 1, a, b])[:, (a < b) & ~whole]

        free = step >= exact[word]
        owner, a, b = word[free], low[free], high[free]
        inner = step < sizes[owner]
        left_out = np.stack([owner, np.full_like(owner, step + 1), a, b])[:, inner & (sizes[owner] > 1)]
        each, letter = np.repeat(np.arange(len(owner)), len(letters)), np.tile(letters, len(owner))
        a, b = index.extend(letter, a[each], b[each])
        there = a < b
        each, letter, a, b = each[there], letter[there], a[there], b[there]
        inserted = np.stack([owner[each], np.full_like(each, step), a, b])
        other = inner[each] & (letter != codes[starts[owner[each]] + step])
        replaced = np.stack([owner[each], np.full_like(each, step + 1), a, b])[:, other]
        changed = np.concatenate([changed, left_out, inserted, replaced], axis=1)

        going = step < sizes[word]
        word, low, high = word[going], low[going], high[going]
        low, high = index.extend(codes[starts[word] + step], low, high)
        word, low, high = word[low < high], low[low < high], high[low < high]
        step += 1
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one letter: (word, near, near_n), each in both orders.

    ``words`` has distinct ``word`` and ``n``.
    """
    buckets = words.count() // BUCKET_WORDS + 1

    # Near words have the same length or one letter more, so each is dealt by the halves of either length.
    def half(from_back: bool, less: int):
        size = F.length("word") - less
        first = F.floor(size / 2).cast("int")
        part = F.right("word", size - first) if from_back else F.left("word", first)
        return F.struct(F.lit(from_back).alias("from_back"),
                        F.pmod(F.xxhash64(size, part), F.lit(buckets)).alias("bucket"))

    halves = F.array_distinct(F.array(*[half(side, less) for side in (False, True) for less in (0, 1)]))
    dealt = words.select("word", "n", F.inline(halves))
    large = (dealt.groupBy("from_back", "bucket").agg(F.ceil(F.count(F.lit(1)) / TILE_WORDS).cast("int").alias("tiles"))
             .where("tiles > 1"))
    tiled = (dealt.join(bounded_broadcast(large), ["from_back", "bucket"], "left")
             .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.pmod(F.hash("word"), F.col("tiles")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))
    roles = F.array_distinct(F.array(F.struct(F.col("tile").alias("searched"), F.col("other").alias("indexed")),
                                     F.struct(F.col("other").alias("searched"), F.col("tile").alias("indexed"))))

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        from_back, _, searched, indexed = key
        stored = group[group["tile"] == indexed]
        asked = group["word"][group["tile"] == searched].to_numpy()
        if stored.empty or not len(asked):
            return pd.DataFrame({"word": [], "near": [], "near_n": []})
        turn = (lambda w: w[::-1]) if from_back else str
        index = SuffixRanks([turn(w) for w in stored["word"]])
        pairs = []
        for k in range(0, len(asked), LOOKED_UP):
            some = [turn(w) for w in asked[k:k + LOOKED_UP]]
            sizes = np.array([len(w) for w in some])
            a, b = near_words(index, some, sizes - sizes // 2 if from_back else sizes // 2)
            pairs.append(np.unique(np.stack([a + k, b]), axis=1))
        a, b = np.concatenate(pairs, axis=1)
        return pd.DataFrame({"word": asked[a], "near": stored["word"].to_numpy()[b], "near_n": stored["n"].to_numpy()[b]})

    return (tiled.select("word", "n", "from_back", "bucket", "tile", F.inline(roles))
            .groupBy("from_back", "bucket", "searched", "indexed")
            .applyInPandas(search, "word string, near string, near_n bigint").distinct())


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual spelling of each word: (word, n, n_near, form, form_n, root).

    ``words`` has distinct ``word`` and ``n``; a NULL or empty word has no near ones.
    ``n_near`` words differ from it by one letter.  The most frequent of them (ties: the
    smallest) is its ``form``, if it is at least ``ratio`` times as frequent; else
    ``form`` is NULL.  ``root`` is the last word on the way from form to form, or the
    word itself.
    """
    words = settled(words.select("word", F.col("n").cast("bigint").alias("n")))
    best = (near_pairs(words.where("word <> ''")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")))
    usual = -F.col("best.col1") >= ratio * F.col("n")
    named = settled(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.col1")).alias("form_n")))
    # Each round doubles the steps taken.  Counts grow with every step, so no way is long or leads back.
    roots = named.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = settled(roots.join(ahead, "root", "left"))
        roots = steps.select("word", F.coalesce("next", "root").alias("root"))
        if steps.where("next IS NOT NULL").isEmpty():
            return named.join(roots, "word", "left").select(
                "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
