"""Lookups against small dimension tables, broadcast only after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentryline import model

# Largest lookup, in rows, that is shipped to every task.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table is joined
    by shuffle instead, where adaptive execution can still split skewed keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def geocode(df: DataFrame, gazetteer: DataFrame, city_col: str = "city",
            lat_col: str = "lat", lon_col: str = "lon",
            flag_col: str | None = "geocoded") -> DataFrame:
    """Attach the centre of the exactly matching gazetteer city.

    A NULL city or a miss gets the default point; ``flag_col`` tells which.
    Names that share a point keep their own names.  The gazetteer must be
    unique on ``city``.
    """
    g = bounded_broadcast(gazetteer.select(
        F.col("city").alias("_g_city"), F.col("lat").alias("_g_lat"),
        F.col("lon").alias("_g_lon")))
    joined = df.join(g, F.col(city_col) == F.col("_g_city"), "left")
    out = (joined
           .withColumn(lat_col, F.coalesce(F.col("_g_lat"), F.lit(model.DEFAULT_LAT)))
           .withColumn(lon_col, F.coalesce(F.col("_g_lon"), F.lit(model.DEFAULT_LON))))
    if flag_col:
        out = out.withColumn(flag_col, F.col("_g_city").isNotNull())
    return out.drop("_g_city", "_g_lat", "_g_lon")
