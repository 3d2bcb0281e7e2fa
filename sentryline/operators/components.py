"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentryline.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).

    ``links`` has columns ``a`` and ``b``, in any order and with repeats.  Each
    round replaces the links of every node by links to its smallest neighbour,
    first for its larger neighbours, then for the smaller ones.  The graph keeps
    its components and shrinks to stars; the number of rounds grows with the
    logarithm of a component's size.  Every step is a join or a grouping with
    map-side minima, so a node with many links is no single task's work.  Each
    round is written to the checkpoint folder, which cuts the lineage.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct().checkpoint())
