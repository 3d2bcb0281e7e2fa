"""Event-time windows shared by batch and streaming jobs.

Windows come from Spark's ``window`` function, aligned to the UTC epoch and
closed on the left: ``[start, start + length)``.  Streaming jobs add a
watermark on the same time column, and Spark then evicts closed windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling(df: DataFrame, time_col: str, length: str, keys: list[str],
             aggs: dict[str, Column]) -> DataFrame:
    """Aggregate per (window, keys); rows with a NULL time are left out.

    ``aggs`` maps output names to aggregate expressions.
    """
    return _windowed(df, time_col, F.window(F.col(time_col), length), keys, aggs)


def sliding(df: DataFrame, time_col: str, length: str, slide: str,
            keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Aggregate per (sliding window, keys); each row lands in length/slide windows."""
    return _windowed(df, time_col, F.window(F.col(time_col), length, slide), keys, aggs)


def _windowed(df: DataFrame, time_col: str, win: Column, keys: list[str],
              aggs: dict[str, Column]) -> DataFrame:
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(win.alias("w"), *keys)
            .agg(*[expr.alias(name) for name, expr in aggs.items()])
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"),
                    *keys, *aggs.keys()))
