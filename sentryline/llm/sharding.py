"""Packing documents into shards of a fixed capacity, with equal texts kept together.

Documents with the same text form a group that cannot be divided.  Groups are packed
by size, the largest first, each into the fullest shard that still has room for it.
Shards stand in a balanced tree ordered by the room left, so this shard is found without
looking at the others.

Groups of one size are alike, so packing needs only to know how many groups of each
size there are.  The sizes in this list differ and add up to the corpus size at most.
Hence for ``b`` bytes it has fewer than ``sqrt(2 * b)`` rows, however many documents
there are.  The groups themselves are ranked and given their shards by Spark.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentryline.operators.lookup import bounded_broadcast
from sentryline.operators.ordering import number_rows

COPIES = 1000  # of one text that one task joins, or a ten-thousandth of all documents if that is more

# A tree is None or (priority, (room, shard), left, right): sorted by room, with higher priorities above lower ones.
Tree = tuple | None


def cut(tree: Tree, key: tuple[int, int]) -> tuple[Tree, Tree]:
    """Two trees: the shards below ``key``, and the others."""
    if tree is None:
        return None, None
    priority, own, left, right = tree
    if own < key:
        low, high = cut(right, key)
        return (priority, own, left, low), high
    low, high = cut(left, key)
    return low, (priority, own, high, right)


def merge(low: Tree, high: Tree) -> Tree:
    """One tree of two, of which the first holds only smaller keys."""
    if low is None or high is None:
        return low or high
    if low[0] > high[0]:
        return (*low[:3], merge(low[3], high))
    return (*high[:2], merge(low, high[2]), high[3])


def take_first(tree: Tree) -> tuple[tuple[int, int], Tree]:
    """The smallest key, and the tree without it."""
    priority, own, left, right = tree
    if left is None:
        return own, right
    first, rest = take_first(left)
    return first, (priority, own, rest, right)


def insert(tree: Tree, key: tuple[int, int]) -> Tree:
    low, high = cut(tree, key)
    return merge(merge(low, (crc32(b"%d %d" % key), key, None, None)), high)


def pack(sizes: list[tuple[int, int]], capacity: int, most: int | None = None) -> tuple[list[tuple[int, int, int]], int]:
    """Where groups go: (size, shard, groups) in the order of packing, and the bytes left over.

    ``sizes`` has each size with its number of groups, the largest first; none is above
    ``capacity``.  A shard is opened when a group fits into no other, up to ``most`` shards.
    """
    tree, opened, placed, left_over = None, 0, [], 0
    for size, groups in sizes:
        while groups:
            tree, fitting = cut(tree, (size, -1))
            if fitting is not None:
                (room, shard), fitting = take_first(fitting)
            elif most is None or opened < most:
                room, shard, opened = capacity, opened, opened + 1
            else:
                left_over += size * groups
                break
            # The fullest shard stays the fullest, so it takes groups of this size until the next doesn't fit.
            taken = min(groups, room // size)
            placed.append((size, shard, taken))
            groups -= taken
            tree = insert(merge(tree, fitting), (room - taken * size, shard))
    return placed, left_over


def pack_evenly(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Packs groups into exactly ``shards`` shards of nearly equal size.

    A group above an even share gets a shard of its own.  The others get the smallest capacity found at
    which all fit: an even share at first, and more by what was left over.
    """
    total = sum(size * groups for size, groups in sizes)
    placed, rest = [], list(sizes)
    while rest and shards - len(placed) > 1 and rest[0][0] * (shards - len(placed)) > total:
        size, groups = rest[0]
        placed.append((size, len(placed), 1))
        total -= size
        rest[:1] = [(size, groups - 1)] if groups > 1 else []
    own, free = len(placed), shards - len(placed)
    capacity = -(-total // free)
    while True:
        packed, left_over = pack(rest, capacity, free)
        if not left_over:
            return placed + [(size, shard + own, groups) for size, shard, groups in packed]
        capacity += -(-left_over // free)


def assign_shards(docs: DataFrame, shards: int | None = None, capacity: int | None = None, text_column: str = "text"
                  ) -> DataFrame:
    """All rows and columns of ``docs`` with their ``shard``, from 0.

    Give either a number of ``shards``, which get nearly equal sizes, or a ``capacity``
    in bytes, for as few shards as this packing finds; a group above the capacity
    raises an error.  A document's size is that of its text in UTF-8
    plus 1 for its end.  NULL counts as an empty text.  Repeated rows have equal texts, so they stay
    together.  A column ``shard`` is replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    key = [F.xxhash64(text).alias("_k1"), F.xxhash64(F.lit(1), text).alias("_k2")]
    groups = (docs.select(*key, (F.octet_length(text) + 1).cast("bigint").alias("_size"))
              .groupBy("_k1", "_k2").agg(F.sum("_size").alias("_size"), F.count(F.lit(1)).alias("_copies")))
    ranked, _ = number_rows(groups.select((-F.col("_size")).alias("_size"), "_k1", "_k2", "_copies"),
                            ["_size", "_k1", "_k2"], "_rank")
    counted = ranked.groupBy((-F.col("_size")).alias("size")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    counted = counted.sort_values("size", ascending=False)
    sizes = list(zip(counted["size"].tolist(), counted["n"].tolist()))
    if capacity is None:
        placed = pack_evenly(sizes, shards or 1)
    elif sizes and sizes[0][0] > capacity:
        raise ValueError(f"equal texts of {sizes[0][0]} bytes exceed the capacity of {capacity} bytes")
    else:
        placed, _ = pack(sizes, capacity)

    # Groups were packed in the order of their ranks, so each placement covers the next ranks.
    ends = np.cumsum([0, *(n for _, _, n in placed)])
    runs = docs.sparkSession.createDataFrame(
        pd.DataFrame({"_size": [-size for size, _, _ in placed], "_first": ends[:-1] + 1, "_last": ends[1:],
                      "_shard": [shard for _, shard, _ in placed]}, dtype="int64"),
        "_size bigint, _first bigint, _last bigint, _shard int")
    homes = (ranked.join(bounded_broadcast(runs), "_size").where(F.col("_rank").between(F.col("_first"), F.col("_last")))
             .select("_k1", "_k2", "_copies", "_shard"))
    kept = docs.select(*[c for c in docs.columns if c.lower() != "shard"])
    return (_attach(kept.select(F.struct("*").alias("_row"), *key), homes)
            .select("_row.*", F.col("_shard").alias("shard")))


def _attach(docs: DataFrame, homes: DataFrame) -> DataFrame:
    """Joins the groups' shards to their documents; a text with very many copies is joined in several tasks."""
    most = max(COPIES, (homes.agg(F.sum("_copies")).first()[0] or 0) // 10_000)
    split = homes.withColumn("_parts", F.ceil(F.col("_copies") / most).cast("int"))
    # At most 10,000 texts have more than a ten-thousandth of all documents each.
    often = F.broadcast(split.where("_parts > 1").select("_k1", "_k2", "_parts"))
    hashed = [f"_row.`{f.name}`" for f in docs.schema["_row"].dataType
              if not any(kind in f.dataType.simpleString() for kind in ("map<", "variant"))]
    part = F.pmod(F.xxhash64(*hashed), F.coalesce("_parts", F.lit(1))).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")
    return (docs.join(often, ["_k1", "_k2"], "left").withColumn("_part", part).drop("_parts")
            .join(split.select("_k1", "_k2", "_shard", parts), ["_k1", "_k2", "_part"]))


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Writes documents with a ``shard`` to Parquet, one folder for each shard, and returns them as read from there.

    ``slot`` is a document's place in its shard, from 0 without gaps: the shard's
    files follow each other by name, and documents keep their place in the file.
    A column ``slot`` is replaced.
    """
    kept = assigned.select(*[c for c in assigned.columns if c.lower() != "slot"])
    kept.write.partitionBy("shard").parquet(path)
    written = kept.sparkSession.read.schema(kept.schema).parquet(path)
    rows = written.select(F.struct("*").alias("_row"), F.col("shard").alias("_shard"),
                          F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    earlier = Window.partitionBy("_shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_shard", "_file").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_shard", "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return rows.join(bounded_broadcast(starts), ["_shard", "_file"]).select(
        "_row.*", (F.col("_start") + F.col("_place")).alias("slot"))
