"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is set if it is set in over half of the hashes
of the text's word shingles.  Two fingerprints link if they differ in at most
``radius`` bits.

Fingerprints are compared exactly, tile against tile, with exclusive-or and bit
counts in numpy.  Tiles are sorted by population count, and a pair of tiles
whose counts differ by more than the radius is skipped.  So that the work doesn't
grow with the square of the corpus, the bits are cut into ``radius + 1`` blocks:
linked fingerprints are equal in one block at least, hence only those that agree
in the leading bits of a block meet.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentryline.operators.components import connected_components
from sentryline.llm.texts import map_texts
from sentryline.session import checkpoint_root, scratch_path

SEED = 42
BUCKET_ROWS = 512   # fingerprints that share the leading bits of a block, on average
TILE_ROWS = 1024    # rows of a bucket that one task holds on either side
STEP = 256          # rows on either side of the squares that are compared at once


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the text's word shingles; ASCII letters count as lower case, no words give 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle))))
    if len(words) < shingle:
        shingles = iter([b" ".join(words)])
    ones, n = np.zeros(64, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 32768)]:
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.uint32)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; ``root`` holds each item's smallest group member."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def near(bits: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Groups among ``bits`` that links between ``left`` and ``right`` rows make, as each row's root.

    Rows are sorted by population count, so for a square's rows on the left, all
    rows on the right within the radius are one stretch; the others are skipped.
    """
    ones = np.bitwise_count(bits).astype(np.int64)
    left, right = (side[np.argsort(ones[side], kind="stable")] for side in (left, right))
    root, right_ones = np.arange(len(bits)), ones[right]
    for i in range(0, len(left), STEP):
        rows = left[i:i + STEP]
        start = np.searchsorted(right_ones, ones[rows[0]] - radius, "left")
        end = np.searchsorted(right_ones, ones[rows[-1]] + radius, "right")
        for j in range(start, end, STEP):
            columns = right[j:min(j + STEP, end)]
            a, b = np.nonzero(np.bitwise_count(bits[rows][:, None] ^ bits[columns]) <= radius)
            join_up(root, rows[a], columns[b])
    return root


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) that connect all values of ``bits`` within ``radius`` bits of each other.

    ``prints`` has distinct values.  Each tile pair returns a link per row at
    most, not all its pairs.  A bucket that many fingerprints share is cut into
    tiles, and every pair of its tiles is a group of its own.
    """
    blocks = radius + 1
    share = max(prints.count() / BUCKET_ROWS, 1)
    lead = min(64 // blocks, 16, int(np.ceil(np.log2(share))))
    starts = [64 * k // blocks for k in range(blocks)]
    buckets = [F.shiftrightunsigned("bits", 64 - s - lead).bitwiseAND(2 ** lead - 1) + (k << lead) if lead else F.lit(k)
               for k, s in enumerate(starts)]
    rows = prints.select("bits", F.explode(F.array(*[b.cast("int") for b in buckets])).alias("bucket"))
    # At most 2 ** 16 buckets for each block.
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("bits"), F.col("tiles")).cast("int")
    pairs = (rows.join(F.broadcast(sizes), "bucket").withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("bucket", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                     "tile", "bits"))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bits, tiles = group["bits"].to_numpy(), group["tile"].to_numpy()
        root = near(bits.view(np.uint64), np.nonzero(tiles == key[1])[0], np.nonzero(tiles == key[2])[0], radius)
        linked = np.nonzero(root != np.arange(len(root)))[0]
        return pd.DataFrame({"a": bits[linked], "b": bits[root[linked]]})

    return pairs.groupBy("bucket", "low", "high").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hexadecimal) and ``component_id``.

    The component is the smallest id among all documents that can be reached over
    links, the document itself included.  NULL and wordless texts have
    fingerprint 0.  NULL ids are not counted as smallest, so a component is NULL
    only if none of its documents has an id.
    """
    checkpoint_root(docs.sparkSession)
    prints = map_texts(docs, id_column, text_column, "bits bigint", lambda lists: (
        {"bits": [fingerprint(t, shingle) for t in texts]} for texts in lists)).checkpoint()
    firsts = prints.groupBy("bits").agg(F.min(id_column).alias("first"))
    linked = connected_components(fingerprint_links(prints.select("bits").distinct(), radius))
    rooted = (firsts.join(linked, F.col("bits") == F.col("node"), "left")
              .select("bits", "first", F.coalesce("component", "bits").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        id_column, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Keeps of each group of near-duplicates one row: that with the smallest id, and of several such rows any one.

    Rows are told apart by a key of their own, not by id, so ids may repeat or be
    NULL.  The rows are written once with their keys, since numbering them again
    could give other keys.  A column ``_key`` of the input would clash.
    """
    spark = docs.sparkSession
    key = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"),
                   F.monotonically_increasing_id().alias("row"))
    path = scratch_path(spark, "numbered")
    docs.withColumn("_key", key).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicates(numbered, shingle, radius, "_key", text_column)
    first = groups.where("_key.row = component_id.row").select(F.col("_key.row").alias("_row"))
    return numbered.join(first, F.col("_key.row") == F.col("_row"), "left_semi").select(docs.columns)
