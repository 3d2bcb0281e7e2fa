"""Reports near each other: confirmed by another kind of source, or crowded together.

Both jobs first settle what lies in one small cell, where everything is near
everything else, by grouping.  Single reports are compared only where this leaves a
question open.  So the work grows with the number of reports, not with that of all pairs in a busy
city.  Only reports whose city is exactly a gazetteer city take part, since the
feed puts all others at a default point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentryline import model
from sentryline.functions.ground import cell, cells_in_reach, distance_km
from sentryline.functions.rules import source_class
from sentryline.operators.components import connected_components
from sentryline.operators.lookup import bounded_broadcast
from sentryline.plans import base
from sentryline.session import settled
from sentryline.sources import tables

# Any two points in a cell of this side are less than one reach apart.
SIDE = 0.7


def placed_reports(spark: SparkSession, base_dir: str, extra: list[str]) -> DataFrame:
    """Decodable reports with both coordinates, in a city that the gazetteer knows by exactly this name."""
    reports = base.reports(spark, base_dir, ["city", "latitude", "longitude", *extra]).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return reports.join(bounded_broadcast(tables.read_gazetteer(spark, base_dir).select("city")), "city", "left_semi")


def _apart(a: str, b: str) -> Column:
    return distance_km(*[F.col(f"{side}.{axis}") for side in (a, b) for axis in ("latitude", "longitude")])


def corroborated_reports(spark: SparkSession, base_dir: str, reach_km: float = 1.0, minutes: int = 10) -> DataFrame:
    """Reports that another class of source confirms within ``reach_km`` and ``minutes``, with those classes."""
    reports = placed_reports(spark, base_dir, ["event_time", "source_id"]).where(F.col("event_time").isNotNull())
    return confirmed(reports.withColumn("source_class", source_class(F.col("source_id"))), reach_km, minutes)


def confirmed(reports: DataFrame, reach_km: float, minutes: int) -> DataFrame:
    """The confirmed ones among located reports with a ``source_class``.

    The classes in a report's own cell and span of time confirm it at once.  It is
    compared with single reports around it only for the classes that are missing there.
    """
    columns = [*model.RECORD_KEY, "event_time", "city", "source_class"]
    micros, span = F.unix_micros("event_time"), minutes * 60_000_000
    slot = F.floor(micros / span)
    rows = settled(reports.select(*columns, "latitude", "longitude", micros.alias("micros"), slot.alias("slot"),
                                  cell(F.col("latitude"), F.col("longitude"), SIDE * reach_km).alias("cell")))
    present = rows.groupBy("cell", "slot").agg(F.collect_set("source_class").alias("present"))
    known = settled(rows.join(present, ["cell", "slot"]))
    at_once = known.select(*columns, F.explode("present").alias("by")).where("by <> source_class")

    classes = [rule[1] for rule in model.SOURCE_RULES] + [model.SOURCE_FALLBACK[0]]
    missing = F.array_except(F.array(*map(F.lit, classes)), "present")
    asking = known.select(*columns, "latitude", "longitude", "micros", "slot", F.explode(missing).alias("by"))
    others = rows.select(F.col("source_class").alias("by"), "latitude", "longitude", "micros", "slot")
    # Of each class, the fewer rows are copied to all cells and spans around: those that miss it or those that have it.
    have = {r[0]: r[1] for r in others.groupBy("by").count().collect()}
    seek = {r[0]: r[1] for r in asking.groupBy("by").count().collect()}
    rare = [c for c in classes if have.get(c, 0) < seek.get(c, 0)]
    at = cell(F.col("latitude"), F.col("longitude"), reach_km)

    # Spark does not expect a report's copies around it and would broadcast them, hence the merge joins here and below.
    def around(some: DataFrame) -> DataFrame:
        return (some.withColumn("at", F.explode(cells_in_reach(F.col("latitude"), F.col("longitude"), reach_km, reach_km)))
                .withColumn("slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))))

    def meet(askers: DataFrame, answers: DataFrame) -> DataFrame:
        return (askers.alias("r").join(answers.alias("o").hint("merge"), ["by", "at", "slot"])
                .where((F.abs(F.col("r.micros") - F.col("o.micros")) <= span) & (_apart("r", "o") <= reach_km))
                .select(*[f"r.{c}" for c in columns], "by"))

    is_rare = F.col("by").isin(rare)
    compared = (meet(asking.where(is_rare).withColumn("at", at), around(others.where(is_rare)))
                .union(meet(around(asking.where(~is_rare)), others.where(~is_rare).withColumn("at", at))))
    return at_once.union(compared).groupBy(*columns).agg(F.sort_array(F.collect_set("by")).alias("confirmed_by"))


def crowded_areas(spark: SparkSession, base_dir: str, reach_km: float = 0.5, least: int = 10) -> DataFrame:
    """Areas of any shape in which each report has ``least`` reports within ``reach_km``, itself included."""
    return dense_areas(placed_reports(spark, base_dir, []), reach_km, least)


def dense_areas(reports: DataFrame, reach_km: float, least: int) -> DataFrame:
    """One row per area, named by its smallest core report.

    A cell with ``least`` reports has only core reports.  Reports in other cells are
    counted one by one.  The core reports of a cell are in one area, so areas are
    made of cells: first of those that a few of their core reports connect, then of
    what remains apart although single core reports are near enough.
    """
    here = cell(F.col("latitude"), F.col("longitude"), SIDE * reach_km)
    near = F.explode(cells_in_reach(F.col("latitude"), F.col("longitude"), reach_km, SIDE * reach_km)).alias("near")
    rows = settled(reports.select(*model.RECORD_KEY, "latitude", "longitude", here.alias("cell")))
    full = rows.groupBy("cell").agg((F.count(F.lit(1)) >= least).alias("full"))
    known = rows.join(full, "cell")
    scattered = settled(known.where("NOT full").drop("full"))

    def in_reach(some: DataFrame, others: DataFrame) -> DataFrame:
        """Pairs ``r`` of ``some`` and ``o`` of ``others`` that are near each other."""
        return (some.select("*", near).alias("r").join(others.alias("o").hint("merge"), F.col("r.near") == F.col("o.cell"))
                .where(_apart("r", "o") <= reach_km))

    key = [f"r.{c}" for c in model.RECORD_KEY]
    counted = in_reach(scattered, rows).groupBy(*key).agg(F.count(F.lit(1)).alias("around")).where(F.col("around") >= least)
    cores = settled(known.where("full").drop("full").unionByName(
        scattered.join(counted, model.RECORD_KEY, "left_semi")))

    # One core report for each part of a cell: a bounded number, by which most neighbouring cells connect.
    part = cell(F.col("latitude"), F.col("longitude"), SIDE * reach_km / 3)
    some = (cores.groupBy("cell", part.alias("part")).agg(F.min(F.struct("latitude", "longitude")).alias("point"))
            .select("cell", "point.*"))
    cells = cores.select("cell").distinct()
    joined = connected_components(in_reach(some, some).select(F.col("r.cell").alias("a"), F.col("o.cell").alias("b")))
    areas = settled(cells.join(joined, F.col("cell") == F.col("node"), "left")
                    .select("cell", F.coalesce("component", "cell").alias("area")))
    placed = settled(cores.join(areas, "cell"))
    beyond = (placed.select("*", near).join(areas.select(F.col("cell").alias("near"), F.col("area").alias("other")), "near")
              .where("area < other"))
    last = connected_components(
        beyond.alias("r").join(placed.alias("o").hint("merge"), F.col("r.near") == F.col("o.cell")).where(_apart("r", "o") <= reach_km)
        .select(F.col("r.area").alias("a"), F.col("o.area").alias("b")))
    members = settled(placed.join(last, F.col("area") == F.col("node"), "left")
                      .withColumn("area", F.coalesce("component", "area")).drop("node", "component"))

    edge = scattered.join(counted, model.RECORD_KEY, "left_anti")
    beside = (in_reach(edge, members).select(F.col("o.area").alias("area"), *key).distinct()
              .groupBy("area").agg(F.count(F.lit(1)).alias("beside")))
    found = members.groupBy("area").agg(
        F.min(F.struct(*model.RECORD_KEY)).alias("first"), F.count(F.lit(1)).alias("core_reports"),
        *[f(axis).alias(f"{f.__name__}_{axis[:3]}") for axis in ("latitude", "longitude") for f in (F.min, F.max)])
    return found.join(beside, "area", "left").select(
        "first.*", "core_reports", (F.col("core_reports") + F.coalesce("beside", F.lit(0))).alias("reports"),
        "min_lat", "max_lat", "min_lon", "max_lon")
