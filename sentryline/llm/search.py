"""Ranked search: the documents that score highest for each query, with exact scores.

Documents are indexed in blocks.  A block has a list for each query term, with the
documents that hold it and what it adds to their scores, highest first.  All lists of
a query are read from the top, a little further each time.  What has been read
of a document is its lowest possible score; with the next entry of every list in which
it hasn't turned up yet, it is the highest possible one.  Documents that can no
longer reach the best found so far are out.  Reading ends once the scores of all others
are certain, so that members, ties and scores are exact.

A task keeps the best documents from block to block.  Hence later blocks are
mostly out after the first entries.  Spark then merges the tasks' best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sentryline.llm.texts import cut_words
from sentryline.session import settled

PART_BYTES = 4_000_000  # of query texts that are searched for in one pass over the documents
FIRST_READ = 32         # entries of each list; doubled each time

# Terms are runs of ASCII letters and digits and all characters beyond ASCII; only A to Z become lower case.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))


def count_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a text in UTF-8."""
    counts: Counter[bytes] = Counter()
    for terms in cut_words(text, _TERMS):
        counts.update(terms)
    return counts


class Block:
    """The lists of one block of documents, for the terms of all queries."""

    def __init__(self, texts: list[bytes], terms: dict[bytes, int], weights: np.ndarray, documents: int, length: int):
        rows, numbers, times, lengths = [], [], [], []
        for row, text in enumerate(texts):
            counts = count_terms(text)
            own = terms.keys() & counts.keys()
            lengths.append(counts.total())
            rows += [row] * len(own)
            numbers += [terms[t] for t in own]
            times += [counts[t] for t in own]
        self.size = len(texts)
        row, term, tf = (np.array(x, np.int64) for x in (rows, numbers, times))
        spread = 25 + 75 * np.array(lengths, np.int64) * documents // max(length, 1)
        gains = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * spread[row]))
        order = np.lexsort((row, -gains, term))
        self.rows, self.gains = row[order], gains[order]
        self.starts = np.searchsorted(term[order], np.arange(len(terms) + 1))

    def best(self, query: list[tuple[int, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows that score highest, at least 1 and ``least``, and their scores; equal scores by row.

        ``query`` has the numbers of its terms, each with how often it occurs.
        """
        lists = [(self.rows[a:b], self.gains[a:b] * times) for term, times in query
                 for a, b in [self.starts[term:term + 2]] if a < b]
        low, read, depth = np.zeros(self.size, np.int64), 0, FIRST_READ
        while True:
            # What the lists may still add to a document: the next entry of each, unless it has turned up there.
            ahead = [int(gains[depth]) if depth < len(gains) else 0 for _, gains in lists]
            rest = np.full(self.size, sum(ahead))
            for (rows, gains), following in zip(lists, ahead):
                low[rows[read:depth]] += gains[read:depth]
                if following:
                    rest[rows[:depth]] -= following
            bar = max(least, 1, int(np.partition(low, -k)[-k]) if self.size >= k else 0)
            left = np.flatnonzero(low + rest >= bar)
            if not rest[left].any():
                found = left[np.argsort(-low[left], kind="stable")[:k]]
                return found, low[found]
            read, depth = depth, depth * 2


def _count_corpus(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, the terms in all of them, and the number of documents that hold each query term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts = count_terms(text.as_py() or b"")
                totals.update(terms[t] for t in terms.keys() & counts.keys())
                totals[-1] += bool(counts)
                totals[-2] += counts.total()
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int32()), pa.array(totals.values(), pa.int64())],
                                         names=["term", "n"])

    # One row for each query term.
    sums = {r["term"]: r["n"] for r in docs.select("_text").mapInArrow(run, "term int, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.get(-1, 0), sums.get(-2, 0), np.array([sums.get(t, 0) for t in range(len(terms))], np.int64)


def _search_part(docs: DataFrame, queries: list[tuple[int, bytes]], k: int) -> DataFrame:
    """The best rows of every task: (query, the document's id, score)."""
    asked = [(number, count_terms(text)) for number, text in queries]
    terms = {t: i for i, t in enumerate(sorted(set().union(*(counts for _, counts in asked))))}
    wanted = [(number, [(terms[t], n) for t, n in counts.items()]) for number, counts in asked]
    documents, length, holding = _count_corpus(docs, terms)
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    id_type = to_arrow_type(docs.schema["_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[pa.Array, np.ndarray]] = {}
        for batch in batches:
            # Rows stand in the order of their ids, which decides between equal scores.
            batch = batch.take(pc.sort_indices(batch.column(0)))
            block = Block([t or b"" for t in batch.column(1).to_pylist()], terms, weights, documents, length)
            for number, query in wanted:
                ids, scores = best.get(number, (pa.array([], id_type), np.array([], np.int64)))
                rows, found = block.best(query, k, int(scores[-1]) if len(scores) == k else 0)
                if len(rows):
                    both = pa.table({"id": pa.concat_arrays([ids, batch.column(0).take(pa.array(rows))]),
                                     "score": np.concatenate([scores, found])})
                    both = both.take(pc.sort_indices(both, [("score", "descending"), ("id", "ascending")])[:k])
                    best[number] = both["id"].combine_chunks(), both["score"].to_numpy()
        for number, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids), pa.int64()), ids, pa.array(scores)],
                                             names=["_query", "_id", "score"])

    schema = f"_query bigint, _id {docs.schema['_id'].dataType.simpleString()}, score bigint"
    return docs.mapInArrow(run, schema)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           query_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: its id, ``rank``, the document's id and ``score``.

    A term counts more the fewer documents hold it, and the more often it occurs in a
    document for its length.  Terms that a query repeats count each time.  Equal
    scores are ranked by document id, NULL last.  NULL and empty texts have no terms;
    rows that repeat an id are separate documents.  Equal query rows are one query;
    different texts with the same id are ranked apart.  Queries go to all
    tasks in parts of bounded size, each with its own pass over the documents.
    """
    asked = settled(queries.select(F.col(query_column).alias("_item"), F.col(query_text_column).cast("binary").alias("_asked"))
                    .where(F.length("_asked") > 0).distinct().withColumn("_query", F.monotonically_increasing_id()))
    parts = (asked.agg(F.sum(F.length("_asked"))).first()[0] or 0) // PART_BYTES + 1
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").cast("binary").alias("_text"))
    found = None
    for part in range(parts):
        some = [(r["_query"], bytes(r["_asked"])) for r in
                asked.where(F.pmod(F.xxhash64("_query"), F.lit(parts)) == part).select("_query", "_asked").collect()]
        best = _search_part(rows, some, k)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("_query").orderBy(F.col("score").desc(), F.col("_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("_query", "_item"), "_query").select(
        F.col("_item").alias(query_column), "rank", F.col("_id").alias(id_column), "score")
