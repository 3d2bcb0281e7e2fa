"""Nearest neighbours by largest inner product, with learned partitions.

On a bounded sample, each vector is linked to its nearest neighbours, and the
graph is cut into partitions of equal size with few links between them.  A small
classifier learns in which partitions a vector's neighbours lie.  All vectors are
stored in their most probable partition; a query looks through its several most
probable ones and ranks what it finds by exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentryline.llm.texts import sample_rows

BLOCK_ROWS = 8192  # stored vectors, and queries, that one task compares at a time


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-30)


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """The ``links`` nearest others of every vector."""
    found = []
    for start in range(0, len(vectors), 1024):
        near = vectors[start:start + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found.append(np.argpartition(-near, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def cut_graph(vectors: np.ndarray, graph: np.ndarray, partitions: int, rounds: int = 20) -> np.ndarray:
    """A partition for each vertex, all of about equal size.

    Halving along the main direction gives the first cut.  Then pairs of
    partitions exchange equally many vertices that have more neighbours on the
    other side, best first, so sizes stay as they are.
    """
    part = np.zeros(len(vectors), int)
    for level in range(int(np.log2(partitions))):
        for p in range(2 ** level):
            own = np.nonzero(part == p)[0]
            centred = vectors[own] - vectors[own].mean(axis=0)
            main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(centred @ main, kind="stable")[len(own) // 2:]]] += 2 ** level
    rows = np.arange(len(part))
    for _ in range(rounds):
        links = np.zeros((len(part), partitions))
        np.add.at(links, (np.repeat(rows, graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(links, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        gains = links - links[rows, part][:, None]
        target, moved = gains.argmax(axis=1), 0
        gain = gains[rows, target]
        for a in range(partitions):
            for b in range(a):
                there, back = (np.nonzero((part == x) & (target == y) & (gain > 0))[0] for x, y in ((a, b), (b, a)))
                n = min(len(there), len(back))
                there, back = (side[np.argsort(-gain[side], kind="stable")[:n]] for side in (there, back))
                part[there], part[back], moved = b, a, moved + n
                target[there] = target[back] = -1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A classifier with one hidden layer that ranks partitions for a vector."""
    hidden: np.ndarray
    hidden_base: np.ndarray
    output: np.ndarray
    output_base: np.ndarray

    def values(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.maximum(unit(vectors) @ self.hidden + self.hidden_base, 0)
        return active, active @ self.output + self.output_base

    def rank(self, vectors: np.ndarray, most: int) -> np.ndarray:
        return np.argsort(-self.values(vectors)[1], axis=1, kind="stable")[:, :most].astype(np.int32)


def fit_router(vectors: np.ndarray, shares: np.ndarray, width: int = 128, steps: int = 600, seed: int = 0) -> Router:
    """Gradient descent (Adam) towards ``shares``: how a vector's neighbours are spread over partitions."""
    rng = np.random.default_rng(seed)
    size, partitions = vectors.shape[1], shares.shape[1]
    router = Router(rng.normal(0, (2 / size) ** 0.5 * size ** 0.5, (size, width)), np.zeros(width),
                    rng.normal(0, width ** -0.5, (width, partitions)), np.zeros(partitions))
    weights = list(vars(router).values())
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(vectors), 1024)
        active, values = router.values(vectors[rows])
        chances = np.exp(values - values.max(axis=1, keepdims=True))
        miss = (chances / chances.sum(axis=1, keepdims=True) - shares[rows]) / len(rows)
        below = (miss @ router.output.T) * (active > 0)
        for k, slope in enumerate((unit(vectors[rows]).T @ below, below.sum(axis=0), active.T @ miss, miss.sum(axis=0))):
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.001 * (slope ** 2 - second[k])
            weights[k] -= 0.005 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-9)
    return router


def train(vectors: np.ndarray, partitions: int, recall: float, links: int = 10) -> tuple[Router, int]:
    """Cut the neighbour graph of a sample, fit the classifier to it, and choose how many partitions to search.

    An eighth of the sample is kept out.  Its vectors are looked up among the
    others, and the fewest partitions that hold the share ``recall`` of their true
    neighbours are enough.
    """
    asked, vectors = vectors[::8], np.delete(vectors, np.s_[::8], axis=0)
    graph = neighbour_graph(vectors, min(links, len(vectors) - 1))
    part = cut_graph(vectors, graph, partitions)
    shares = np.zeros((len(vectors), partitions))
    near = np.concatenate([part[:, None], part[graph]], axis=1)
    np.add.at(shares, (np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()), 1 / near.shape[1])
    router = fit_router(vectors, shares)

    nearest = np.argsort(-(asked @ vectors.T), axis=1)[:, :links]
    place = np.argsort(router.rank(asked, partitions), axis=1)
    needed = np.take_along_axis(place, router.rank(vectors, 1)[:, 0][nearest], axis=1)
    found = np.cumsum(np.bincount(needed.ravel(), minlength=partitions)) / needed.size
    return router, int(np.argmax(found >= recall)) + 1


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and without NULL, NaN and infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_matches(queries: np.ndarray, query_ids: np.ndarray, stored: np.ndarray, ids: np.ndarray, k: int
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, rows of its ``k`` best others and their inner products in double precision.

    Matrix products round equal vectors' scores differently, so all rows within
    rounding of the last place are scored again one by one before ties are broken.
    """
    order = np.argsort(ids, kind="stable")
    stored, ids = stored[order].astype(float), ids[order]
    slack = 1e-12 * (1 + np.abs(stored).max(initial=0) * np.abs(queries).max(initial=0) * stored.shape[1])
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256].astype(float)
        rough = part @ stored.T
        rough[ids == query_ids[start:start + 256, None]] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        for query, row, last in zip(part, rough, least):
            near = np.nonzero((row >= last - slack) & (row > -np.inf))[0]
            scores = np.einsum("ij,j->i", stored[near], query)
            top = np.argsort(-scores, kind="stable")[:k]
            yield order[near[top]], scores[top]


def search(vectors: DataFrame, is_query: Column, k: int = 20, partitions: int = 16, recall: float = 0.95,
           sample: int = 8192, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each query: (query_id, rank, id, score).

    Nearest is the largest inner product; ties go to the smaller id.  Rows
    without an id and vectors that are NULL, zero, of another length than most or
    not finite throughout take no part.  ``partitions`` is a power of two; how many
    of them a query looks through follows from ``recall``, the share of true
    neighbours to be found.  Clustered vectors need few; vectors without any
    structure need most.  A query looks through more if fewer could hold less than ``k``
    other rows.  A partition is compared in blocks of bounded size, so it
    may hold any share of the vectors.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks")
                          ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    length = rows.agg(F.mode(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == F.lit(length))
    chosen = sample_rows(rows, "id", sample).orderBy("id").select("vector").toArrow().column(0)
    router, probes = (train(matrix(chosen).astype(float), partitions, recall) if len(chosen) >= 8 * partitions
                      else (None, 1))  # too few vectors to divide

    types = dict(rows.dtypes)

    def routed_to(most: int) -> DataFrame:
        """The rows with their ``most`` probable partitions."""
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ranked = router.rank(matrix(batch.column(1)), most) if router else np.zeros((batch.num_rows, 1), np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(ranked), pa.list_(pa.int32()))],
                                                 names=["id", "vector", "asks", "parts"])

        return rows.mapInArrow(route, f"id {types['id']}, vector {types['vector']}, asks boolean, parts array<int>")

    # One row per partition.
    held = routed_to(1).groupBy(F.get("parts", F.lit(0)).alias("part")).agg(F.count(F.lit(1)).alias("rows")).collect()
    smallest = np.cumsum(sorted([0] * (partitions - len(held)) + [r["rows"] for r in held])) if router else np.zeros(0)
    routed = routed_to(max(probes, min(partitions, int(np.searchsorted(smallest, k + 1)) + 1)))
    sizes = vectors.sparkSession.createDataFrame(
        [(r["part"], -(-r["rows"] // BLOCK_ROWS)) for r in held], "part int, blocks int")
    asked = routed.where("asks").select("id", "vector", F.explode("parts").alias("part"))
    asks = asked.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("groups"))
    plan = F.broadcast(sizes.join(asks, "part"))

    def deal(own: str, other: str) -> list[Column]:
        """A row goes to one of its own side's blocks, and there meets each block of the other side."""
        return [F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own[:-1]),
                F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])]

    stored = routed.select("id", "vector", F.get("parts", F.lit(0)).alias("part")).join(plan, "part").select(
        "part", "id", "vector", *deal("blocks", "groups"))
    asked = asked.join(plan, "part").select(
        "part", F.col("id").alias("query_id"), F.col("vector").alias("query"), *deal("groups", "blocks"))

    def compare(queries: pa.Table, held: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if queries.num_rows and held.num_rows:
            names, ids = queries.column("query_id").to_numpy(), held.column("id").to_numpy()
            for name, (places, scores) in zip(names, best_matches(
                    matrix(queries.column("query")), names, matrix(held.column("vector")), ids, k)):
                found["query_id"].append(np.full(len(places), name))
                found["id"].append(ids[places])
                found["score"].append(scores)
        none = np.zeros(0, np.int64)
        return pa.table({name: pa.array(np.concatenate([none, *parts]), pa.float64() if name == "score" else pa.int64())
                         for name, parts in found.items()})

    keys = ["part", "block", "group"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(
        compare, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
