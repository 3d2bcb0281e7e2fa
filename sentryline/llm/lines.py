"""Removing passages of three or more lines that occur earlier in the corpus.

Every run of three consecutive lines is a window.  A window whose text occurs
more than once in the corpus keeps its first occurrence, in the order of
document ids and positions; the lines covered by any later occurrence go.  Each
line that goes has an equal line before it, so no line's text is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _windows(docs: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """One row per window: document, version (hash of its text), position and a 128-bit key of the text."""
    lines = F.col("_lines")

    def window(i):
        run = [F.get(lines, i + k) for k in range(width)]
        return F.struct(i.alias("at"), F.xxhash64(*run).alias("k1"), F.xxhash64(F.lit(width), *run[::-1]).alias("k2"),
                        (F.length(F.trim(F.concat(*run))) > 0).alias("filled"))

    return (docs.select(F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_version"),
                        F.split(text_column, "\n").alias("_lines"))
            .where(F.size("_lines") >= width)
            .select("_id", "_version",
                    F.explode(F.transform(F.sequence(F.lit(0), F.size("_lines") - width), window)).alias("w"))
            .where("w.filled")
            .select("_id", "_version", "w.at", "w.k1", "w.k2"))


def drop_repeated_lines(docs: DataFrame, width: int = WINDOW, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, without repeated passages in the text, and ``lines_removed``.

    Lines end at line feeds.  Texts of fewer than ``width`` lines and windows of
    blank lines stay; a text whose lines are all repeated becomes empty; NULL
    stays NULL.  NULL ids sort first.  Rows equal in id and text are one
    document and get the same result.  A column ``lines_removed`` is replaced.
    """
    windows = _windows(docs, id_column, text_column, width)
    first = (windows.groupBy("k1", "k2")
             .agg(F.min(F.struct("_id", "_version", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("k1", "k2", "first"))
    later = (windows.join(first, ["k1", "k2"])
             .where(~F.struct("_id", "_version", "at").eqNullSafe(F.col("first"))))
    covered = later.groupBy("_id", "_version").agg(F.collect_set("at").alias("_starts"))

    # The lines are split below the join, so that what follows can look them up by position.
    kept = [c for c in docs.columns if c != "lines_removed"]
    split = docs.select(*[c for c in kept if c != text_column], F.split(text_column, "\n").alias("_lines"),
                        F.xxhash64(text_column).alias("_text_hash"))
    joined = split.join(
        covered, F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_version")), "left")
    gone = F.flatten(F.transform("_starts", lambda at: F.sequence(at, at + (width - 1))))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone)
    lines = F.when(F.col("_left").isNull(), F.col("_lines")).otherwise(
        F.transform("_left", lambda i: F.get("_lines", i)))
    return (joined.withColumn("_left", F.when(F.col("_starts").isNotNull(), left))
            .withColumns({text_column: F.array_join(lines, "\n"), "lines_removed": F.when(
                F.col("_left").isNull(), 0).otherwise(F.size("_lines") - F.size("_left")).cast("bigint")})
            .select(*kept, "lines_removed"))
