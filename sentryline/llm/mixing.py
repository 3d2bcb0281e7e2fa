"""Mixing sources to target weights within an exact word budget.

Every source gets a share of the corpus size by its weight, but no more than
``cap`` times its own size; what a capped source cannot use goes to the others
by weight.  A source whose target exceeds its size is repeated in whole epochs;
the rest of the target is cut from its documents in a random but repeatable
order.

The order is by a hash of the document id.  Its leading bits divide each source
into ranges of about equal size, so a source holding most of the corpus is still
sorted by many tasks: range totals give each range its start, and only the rows
within a range are summed in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 10


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order (NULL last) weigh ``weights`` in turn.  With the
    sources ordered by the level at which they reach their cap, the final level
    is the largest of what is left for a source and all after it, divided by
    their weights.  The table has one row per source, so it is sorted in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(cap))
    by_cap = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    used = F.coalesce(F.sum("_limit").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.withColumns({"_weight": weight, "_limit": limit})
            .withColumn("_total", F.sum("source_size").over(everything))
            .withColumn("_level", (F.col("_total") - used) / left)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(F.col("_limit"), F.col("_level") * F.col("_weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3, seed: int = 0,
                id_column: str = "doc_id") -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has an id, ``source`` and ``size`` (its words).  All its columns
    return, with ``source_size``, ``target`` and ``taken``: the words taken from
    the document, repeats counted.  One document per source may be taken in
    part, so that the source's total is its target rounded to a whole word.
    A NULL source is a source of its own, a NULL size counts 0, rows with the
    same id are separate documents, and input columns named like a result
    column are replaced.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_column))
    kept = [c for c in docs.columns if c not in ("source_size", "target", "taken", "size")]
    rows = (docs.withColumn("size", F.coalesce(F.col("size"), F.lit(0)).cast("bigint"))
            .select(*kept, "size", key.alias("_key"),
                    F.shiftrightunsigned(key, 64 - RANGE_BITS).alias("_range")))

    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    in_source = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("_start", F.coalesce(F.sum("_size").over(in_source), F.lit(0)))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, cap)
    plan = starts.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("_source"), F.col("_range").alias("_in"), "_start", "source_size", "target")

    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_in")))
    before = F.coalesce(F.sum("size").over(
        Window.partitionBy("source", "_range").orderBy("_key", id_column, "size")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("_start")
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return (placed.withColumn("taken", taken.cast("bigint"))
            .select(*kept, "size", "source_size", "target", "taken"))


def write_out(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The mix as training rows: each document once per epoch, numbered in ``epoch``.

    A document taken in part is cut to its first words, joined by single
    spaces; one of which nothing is taken is left out.
    """
    from sentryline.llm.texts import WORD

    whole = F.col("epoch") * F.col("size") <= F.col("taken")
    words = F.regexp_extract_all(F.col(text_column), F.lit(WORD), F.lit(0))
    part = F.array_join(F.slice(words, 1, (F.col("taken") % F.col("size")).cast("int")), " ")
    kept = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken", "epoch")]
    return (mixed.where(F.col("taken") > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
            .withColumn(text_column, F.when(whole, F.col(text_column)).otherwise(part))
            .select(*kept, "epoch"))
