"""Map layers: density cells, marker clusters, zoom pyramids, outliers.

Cells are Web-Mercator pixel cells (``functions.mapgrid``).  Each layer is a
groupBy on cell coordinates, so a city that holds a third of all reports
still reduces to one partial row per cell per map task before the shuffle.
"""

from __future__ import annotations

from functools import partial
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentryline import model
from sentryline.functions.mapgrid import cell_x, cell_y, pixel_x, pixel_y
from sentryline.functions.times import utc_hour
from sentryline.operators.lookup import geocode
from sentryline.plans import base
from sentryline.plans.dashboard import clusters_of, heat_of
from sentryline.plans.nearby import placed_reports
from sentryline.session import settled
from sentryline.sources import tables


def _located(spark, base_dir, extra=()):
    r = base.reports(spark, base_dir, ["latitude", "longitude", *extra])
    return r.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def heat_grid(spark: SparkSession, base_dir: str, zoom: int = 5, cell_px: int = 15) -> DataFrame:
    """Reports per pixel cell of the density layer."""
    return heat_of(_located(spark, base_dir), zoom, cell_px)


def marker_clusters(spark: SparkSession, base_dir: str, zoom: int = 5,
                    cell_px: int = 80) -> DataFrame:
    """Reports per pixel cell with their mean position."""
    return clusters_of(_located(spark, base_dir), zoom, cell_px)


def significant_hotspots(spark: SparkSession, base_dir: str, zoom: int = 12, cell_px: int = 15, level: float = 0.05) -> DataFrame:
    """Cells with more reports in and around them than chance explains.

    Reports at the feed's default point, those of cities outside the gazetteer, don't count.
    """
    return hot_cells(heat_of(placed_reports(spark, base_dir, []), zoom, cell_px), level)


def hot_cells(cells: DataFrame, level: float) -> DataFrame:
    """Cells whose surroundings hold significantly many reports: (cell_x, cell_y, reports, surrounding_reports, score).

    The reports of a cell and its eight neighbours are compared with what as many cells hold on average, in
    standard deviations.  As every cell is tested, ``level`` is shared by all of them.
    """
    cells = settled(cells.select("cell_x", "cell_y", "reports"))
    n, mean, deviation = cells.agg(F.count(F.lit(1)), F.avg("reports"), F.stddev_pop("reports")).first()
    threshold = -NormalDist().inv_cdf(level / n) if n > level else float("-inf")
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    around = (cells.select("*", F.explode(steps).alias("step"))
              .groupBy((F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y"))
              .agg(F.count(F.lit(1)).alias("k"), F.sum("reports").alias("surrounding_reports")))
    usual = F.lit(deviation) * F.sqrt(F.col("k") * (n - F.col("k")) / (n - 1.0))
    return (cells.join(around, ["cell_x", "cell_y"]).where((F.lit(deviation) > 0) & (F.col("k") < n))
            .withColumn("score", (F.col("surrounding_reports") - F.col("k") * F.lit(mean)) / usual)
            .where(F.col("score") > threshold).select("cell_x", "cell_y", "reports", "surrounding_reports", "score"))


def heat_grid_by_hour(spark: SparkSession, base_dir: str, zoom: int = 5,
                      cell_px: int = 15) -> DataFrame:
    """Density cells per UTC hour of event time."""
    r = _located(spark, base_dir, ["event_time"]).where(F.col("event_time").isNotNull())
    return (r.groupBy(utc_hour(F.col("event_time")).alias("hour_start"),
                      cell_x(F.col("longitude"), zoom, cell_px).alias("cell_x"),
                      cell_y(F.col("latitude"), zoom, cell_px).alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("reports")))


def marker_clusters_zoom_pyramid(spark: SparkSession, base_dir: str, min_zoom: int = 0,
                                 max_zoom: int = 18, cell_px: int = 80) -> DataFrame:
    """Clusters for every zoom level from one scan.

    Reports are grouped by their cell at ``max_zoom`` first.  A cell's parent at a
    coarser zoom ``z`` is that cell shifted right by ``max_zoom - z`` bits, which
    equals the cell computed at ``z`` directly because pixel coordinates scale by
    exact powers of two.  So only cells, not reports, are repeated per zoom.
    """
    cells = (_located(spark, base_dir)
             .groupBy(cell_x(F.col("longitude"), max_zoom, cell_px).alias("_fx"),
                      cell_y(F.col("latitude"), max_zoom, cell_px).alias("_fy"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("latitude").alias("_lat"), F.sum("longitude").alias("_lon")))
    levels = cells.select("*", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))).alias("zoom"))
    levels = levels.withColumn("_shift", (F.lit(max_zoom) - F.col("zoom")).cast("int"))
    return (levels.groupBy(F.col("zoom").cast("int").alias("zoom"),
                           F.expr("shiftright(_fx, _shift)").alias("cell_x"),
                           F.expr("shiftright(_fy, _shift)").alias("cell_y"))
            .agg(F.sum("_n").alias("reports"),
                 (F.sum("_lat") / F.sum("_n")).alias("center_lat"),
                 (F.sum("_lon") / F.sum("_n")).alias("center_lon")))


def greedy_marker_clusters(spark: SparkSession, base_dir: str, zooms: list[int] | None = None,
                           radius_px: int = 80) -> DataFrame:
    """Distance-based clusters like the map's own marker clustering, per zoom.

    A marker becomes the seed of a cluster if no seed lies within ``radius_px``
    pixels; all others join the nearest seed.  Markers are first reduced to
    distinct pixels, in square cells as wide as the radius.  Seeds are chosen in
    four turns, every other row and column of cells at a time: cells of one turn
    lie too far apart to affect each other, and each sees the seeds that its
    neighbours chose before.  Within a cell, earlier arrivals come first.  A cell
    holds at most ``radius_px ** 2`` pixels, however many reports fall into it.
    """
    r = base.reports(spark, base_dir, ["latitude", "longitude", "arrival_time"])
    r = r.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    per_zoom = r.select("*", F.explode(F.array(*[F.lit(z) for z in zooms or [5]])).alias("zoom"))
    px = F.floor(pixel_x(F.col("longitude"), F.col("zoom"))).cast("bigint")
    py = F.floor(pixel_y(F.col("latitude"), F.col("zoom"))).cast("bigint")
    pixels = settled(
        per_zoom.groupBy("zoom", px.alias("px"), py.alias("py"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*model.ARRIVAL_ORDER)).alias("first"),
             F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon"))
        .select("*", "first.*", F.floor(F.col("px") / radius_px).alias("gx"), F.floor(F.col("py") / radius_px).alias("gy")))
    cell = ["zoom", "gx", "gy"]
    schema = "zoom int, gx bigint, gy bigint, seed_x bigint, seed_y bigint"
    seeds = spark.createDataFrame([], schema)
    for column, row in [(0, 0), (1, 0), (0, 1), (1, 1)]:
        turn = (F.pmod("gx", F.lit(2)) == column) & (F.pmod("gy", F.lit(2)) == row)
        markers = pixels.where(turn).select(*cell, "px", "py", *model.ARRIVAL_ORDER)
        chosen = markers.groupBy(*cell).cogroup(_in_reach(seeds).where(turn).groupBy(*cell)).applyInPandas(
            partial(_choose_seeds, radius=radius_px), schema)
        seeds = settled(seeds.unionByName(chosen))
    distance = F.pow(F.col("px") - F.col("seed_x"), F.lit(2)) + F.pow(F.col("py") - F.col("seed_y"), F.lit(2))
    joined = (pixels.join(_in_reach(seeds), cell)
              .groupBy("zoom", "px", "py", "n", "lat", "lon")
              .agg(F.min(F.struct(distance.alias("distance"), "seed_x", "seed_y")).alias("seed")))
    return joined.groupBy("zoom", "seed.seed_x", "seed.seed_y").agg(
        F.sum("n").alias("reports"), (F.sum("lat") / F.sum("n")).alias("center_lat"),
        (F.sum("lon") / F.sum("n")).alias("center_lon"))


def _in_reach(seeds: DataFrame) -> DataFrame:
    """Each seed once for its own cell and each of the eight around it."""
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    return seeds.select("*", F.explode(steps).alias("step")).select(
        "zoom", (F.col("gx") + F.col("step.x")).alias("gx"), (F.col("gy") + F.col("step.y")).alias("gy"),
        "seed_x", "seed_y")


def _choose_seeds(markers: pd.DataFrame, near: pd.DataFrame, radius: int) -> pd.DataFrame:
    """The markers of one cell, in order of arrival, that no seed covers yet."""
    markers = markers.sort_values(model.ARRIVAL_ORDER)
    places = markers[["px", "py"]].to_numpy()
    free = np.ones(len(places), dtype=bool)
    for seed in near[["seed_x", "seed_y"]].to_numpy():
        free &= ((places - seed) ** 2).sum(axis=1) > radius ** 2
    chosen = []
    while free.any():
        chosen.append(free.argmax())
        free &= ((places - places[chosen[-1]]) ** 2).sum(axis=1) > radius ** 2
    return markers.iloc[chosen].rename(columns={"px": "seed_x", "py": "seed_y"})[["zoom", "gx", "gy", "seed_x", "seed_y"]]


def coordinate_outliers(spark: SparkSession, base_dir: str,
                        tolerance: float = 1e-9) -> DataFrame:
    """Reports with missing coordinates, or farther from their centre than the jitter."""
    r = base.reports(spark, base_dir, ["city", "latitude", "longitude"])
    g = tables.read_gazetteer(spark, base_dir)
    placed = geocode(r, g, lat_col="center_lat", lon_col="center_lon", flag_col=None)
    limit = F.lit(model.JITTER_DEGREES + tolerance)
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    far = ((F.abs(F.col("latitude") - F.col("center_lat")) > limit)
           | (F.abs(F.col("longitude") - F.col("center_lon")) > limit))
    reason: Column = F.when(missing, F.lit("missing")).when(far, F.lit("far"))
    return (placed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "city", "latitude", "longitude",
                    "center_lat", "center_lon", "reason"))

