"""Surges in more detail: who tipped them, where they really were, which ones are unusual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentryline import model
from sentryline.functions.times import seconds_between
from sentryline.operators.lookup import bounded_broadcast
from sentryline.plans import base
from sentryline.plans.alerts import threat_alerts
from sentryline.plans.history import canonical_city
from sentryline.session import settled
from sentryline.sources import tables

# Parts into which the reports of each city-minute are split before the final ranking.
PARTS = 16


def surge_alert_log(spark: SparkSession, base_dir: str, critical_above: int = model.CRITICAL_ABOVE) -> DataFrame:
    """For each critical city-minute, the report that lifted its count above the threshold.

    Only the first reports of each part of a city-minute can be that report, so
    a minute with very many reports is ranked in several tasks.
    """
    reports = base.reports(spark, base_dir, ["arrival_time", "event_time", "city", "source_id"], timed=True)
    group = ["window_start", "city"]
    parts = reports.select(F.window("event_time", "1 minute").start.alias("window_start"), "city", "source_id",
                           *model.ARRIVAL_ORDER, F.pmod("offset", F.lit(PARTS)).alias("part"))
    part = Window.partitionBy(*group, "part")
    first = (parts.select("*", F.row_number().over(part.orderBy(*model.ARRIVAL_ORDER)).alias("rank"),
                          F.count(F.lit(1)).over(part).alias("reports"))
             .where(F.col("rank") <= critical_above + 1))
    whole = Window.partitionBy(*group)
    ranked = first.select("*", F.row_number().over(whole.orderBy(*model.ARRIVAL_ORDER)).alias("position"),
                          F.sum(F.when(F.col("rank") == 1, F.col("reports"))).over(whole).alias("crime_count"))
    return ranked.where(F.col("position") == critical_above + 1).select(
        *group, "crime_count", F.col("arrival_time").alias("alerted_at"),
        seconds_between(F.col("arrival_time"), F.col("window_start")).alias("delay_seconds"),
        *model.RECORD_KEY, "source_id")


def _places(gazetteer: DataFrame) -> DataFrame:
    """The place of each canonical city name: the first name at the point of the first city so called."""
    named = (gazetteer.groupBy(canonical_city(F.col("city")).alias("canonical"))
             .agg(F.min_by(F.struct("lat", "lon"), "city").alias("point")))
    points = gazetteer.groupBy(F.struct("lat", "lon").alias("point")).agg(F.min("city").alias("known_place"))
    return named.join(points, "point").select("canonical", "known_place")


def place_surges(spark: SparkSession, base_dir: str, critical_above: int = model.CRITICAL_ABOVE) -> DataFrame:
    """Critical minutes of real places, with all spellings and aliases of a city counted together.

    ``hidden`` marks those that no single spelling reaches on its own.
    """
    cities = settled(threat_alerts(spark, base_dir).where(F.col("city").isNotNull()))
    spellings = cities.select("city").distinct().withColumn("canonical", canonical_city(F.col("city")))
    named = cities.join(bounded_broadcast(settled(spellings)), "city")
    places = bounded_broadcast(_places(tables.read_gazetteer(spark, base_dir)))
    return (named.join(places, "canonical", "left")
            .groupBy("window_start", F.coalesce("known_place", "canonical").alias("place"))
            .agg(F.sum("crime_count").alias("crime_count"), F.count(F.lit(1)).alias("spellings"),
                 (F.max("crime_count") <= critical_above).alias("hidden"))
            .where(F.col("crime_count") > critical_above))


def unusual_city_minutes(spark: SparkSession, base_dir: str, z: float = 3.0) -> DataFrame:
    """Critical city-minutes more than ``z`` standard deviations above the city's mean.

    Mean and deviation cover every minute of the period, also those without reports.
    """
    alerts = settled(threat_alerts(spark, base_dir))
    period = alerts.agg(((F.unix_seconds(F.max("window_start")) - F.unix_seconds(F.min("window_start"))) / 60 + 1)
                        .alias("minutes"))
    count = F.col("crime_count").cast("double")
    usual = (alerts.groupBy(F.col("city").alias("usual_city")).agg(F.sum(count).alias("total"),
                                                                  F.sum(count * count).alias("squares"))
             .crossJoin(F.broadcast(period))
             .select("usual_city", (F.col("total") / F.col("minutes")).alias("minute_mean"),
                     (F.sqrt(F.col("minutes") * F.col("squares") - F.col("total") * F.col("total"))
                      / F.col("minutes")).alias("minute_stddev")))
    critical = alerts.where(F.col("threat_level") == model.CRITICAL)
    joined = critical.join(bounded_broadcast(usual), F.col("city").eqNullSafe(F.col("usual_city")))
    return (joined.where(F.col("crime_count") > F.col("minute_mean") + F.lit(float(z)) * F.col("minute_stddev"))
            .select("window_start", "city", "crime_count", "minute_mean", "minute_stddev",
                    ((F.col("crime_count") - F.col("minute_mean")) / F.col("minute_stddev")).alias("score")))


def _critical(spark: SparkSession, base_dir: str) -> DataFrame:
    return threat_alerts(spark, base_dir).where(F.col("threat_level") == model.CRITICAL).select("window_start", "city")


def source_state_at_surge(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each critical city-minute and registered source, the source's last report before that minute."""
    reports = base.reports(spark, base_dir, ["arrival_time", "event_time", "city", "source_id", "latitude", "longitude"],
                           timed=True)
    return last_reports_before(_critical(spark, base_dir), reports, tables.read_feed_sources(spark, base_dir))


def last_reports_before(surges: DataFrame, reports: DataFrame, sources: DataFrame) -> DataFrame:
    """Every row of ``surges`` with every source and what that source reported last before ``window_start``.

    Reports are first reduced to the last one of each source and minute.  Only
    these, and the minutes of surges, are put in order for each source.
    """
    surges = settled(surges)
    sources = bounded_broadcast(sources.select("source_id"))
    state = ["last_time", "last_city", "last_latitude", "last_longitude"]
    report = F.struct(F.col("event_time").alias("last_time"), *[c for c in model.ARRIVAL_ORDER],
                      *[F.col(c).alias(f"last_{c}") for c in ("city", "latitude", "longitude")])
    # A report counts from the first full minute after it.
    minute = F.timestamp_seconds((F.floor(F.unix_seconds("event_time") / 60) + 1) * 60)
    reported = (reports.join(sources, "source_id", "left_semi")
                .groupBy("source_id", minute.alias("window_start")).agg(F.max(report).alias("report")))
    asked = surges.select("window_start").distinct().crossJoin(sources).withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("source_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    known = (asked.join(reported, ["source_id", "window_start"], "full")
             .withColumn("report", F.last("report", ignorenulls=True).over(so_far)).where("asked")
             .select("window_start", "source_id", *[F.col(f"report.{c}").alias(c) for c in state]))
    return surges.join(known, "window_start").select(
        "window_start", "city", "source_id", *state,
        (F.unix_seconds("window_start") - F.unix_seconds("last_time")).alias("silent_seconds"))


def linked_city_surges(spark: SparkSession, base_dir: str, within: int = 10, z: float = 3.0, least: int = 3) -> DataFrame:
    """Pairs of cities of which one is often critical within some minutes after the other."""
    return linked_surges(threat_alerts(spark, base_dir), within, z, least)


def linked_surges(alerts: DataFrame, within: int, z: float, least: int) -> DataFrame:
    """Ordered pairs in which ``next_city`` follows ``city`` at least ``least`` times and more often than chance explains.

    Chance is how often ``next_city`` becomes critical within as many minutes after any minute of the period.
    """
    minute = F.floor(F.unix_seconds("window_start") / 60)
    alerts = settled(alerts.select(minute.alias("minute"), "city", "threat_level"))
    first, last = alerts.agg(F.min("minute"), F.max("minute")).first()
    surges = alerts.where((F.col("threat_level") == model.CRITICAL) & F.col("city").isNotNull()).select("minute", "city")
    # Each minute before which a surge lies ahead, once for each city.
    ahead = settled(surges.select(F.col("city").alias("next_city"), F.explode(
        F.sequence(F.col("minute") - within, F.col("minute") - 1)).alias("minute")).distinct())
    minutes = (last or 0) - (first or 0) + 1
    chances = (ahead.where(F.col("minute") >= (first or 0)).groupBy("next_city")
               .agg((F.count(F.lit(1)) / F.lit(float(minutes))).alias("chance")))
    followed = (surges.join(ahead, "minute").where("city <> next_city").groupBy("city", "next_city")
                .agg(F.count(F.lit(1)).alias("followed")).where(F.col("followed") >= least))
    expected = F.col("surges") * F.col("chance")
    return (followed.join(surges.groupBy("city").agg(F.count(F.lit(1)).alias("surges")), "city").join(chances, "next_city")
            .withColumn("expected", expected)
            .where(F.col("followed") - F.col("expected") > z * F.sqrt(F.col("expected") * (1 - F.col("chance"))))
            .select("city", "next_city", "surges", "followed", "expected", (F.col("followed") / F.col("expected")).alias("lift")))
