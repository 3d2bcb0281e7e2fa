"""Event-time threat alerts and the reports built on them.

The core is a count of reports per city in one-minute windows, graded by
threat level.  The groupBy runs a partial aggregation in every map task, so a
city that dominates the topic still ships at most one row per window per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentryline import model
from sentryline.functions.rules import is_critical_weapon, source_class, threat_level
from sentryline.functions.times import utc_day, utc_hour
from sentryline.operators.lookup import geocode
from sentryline.operators.windows import sliding, tumbling
from sentryline.plans import base
from sentryline.sources import tables

ALERT_COLUMNS = ["window_start", "window_end", "city", "crime_count", "threat_level"]


def count_windows(reports: DataFrame, length: str = "1 minute",
                  time_col: str = "event_time",
                  critical_above: int = model.CRITICAL_ABOVE) -> DataFrame:
    """Reports per (window, city), graded; NULL city is its own group."""
    counted = tumbling(reports, time_col, length, ["city"],
                       {"crime_count": F.count(F.lit(1))})
    return counted.withColumn("threat_level",
                              threat_level(F.col("crime_count"), critical_above))


def _timed(spark, base_dir, extra=()):
    return base.reports(spark, base_dir, ["event_time", "city", *extra], timed=True)


def threat_alerts(spark: SparkSession, base_dir: str, length: str = "1 minute",
                  critical_above: int = model.CRITICAL_ABOVE) -> DataFrame:
    """Reports per city and one-minute event-time window, with threat level."""
    return count_windows(_timed(spark, base_dir), length,
                         critical_above=critical_above).select(*ALERT_COLUMNS)


def surge_minutes_from(alerts: DataFrame) -> DataFrame:
    crit = F.col("threat_level") == model.CRITICAL
    return (alerts.groupBy("city")
            .agg(F.count_if(crit).alias("critical_minutes"),
                 F.count_if(F.col("threat_level") == model.MODERATE).alias("moderate_minutes"),
                 F.max("crime_count").alias("max_count"),
                 F.min(F.when(crit, F.col("window_start"))).alias("first_critical"),
                 F.max(F.when(crit, F.col("window_start"))).alias("last_critical")))


def surge_minutes_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: windows at each level, busiest minute, first and last surge."""
    return surge_minutes_from(threat_alerts(spark, base_dir))


def surge_episodes_from(alerts: DataFrame) -> DataFrame:
    """Merge consecutive critical minutes of a city into episodes.

    Gaps-and-islands: minute number minus the run position is constant
    within a run.  The window is partitioned by city, but holds only the
    city's critical windows (at most one per minute), not its reports.
    """
    crit = alerts.where(F.col("threat_level") == model.CRITICAL)
    minute = F.floor(F.unix_seconds("window_start") / 60)
    w = Window.partitionBy("city").orderBy("window_start")
    runs = crit.withColumn("_island", minute - F.row_number().over(w))
    return (runs.groupBy("city", "_island")
            .agg(F.min("window_start").alias("episode_start"),
                 F.max("window_end").alias("episode_end"),
                 F.count(F.lit(1)).alias("minutes"),
                 F.sum("crime_count").alias("reports"),
                 F.max("crime_count").alias("peak_count"))
            .select("city", "episode_start", "episode_end", "minutes",
                    F.col("reports").cast("bigint").alias("reports"), "peak_count"))


def surge_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive critical minutes per city."""
    return surge_episodes_from(threat_alerts(spark, base_dir))


def hourly_city_counts(spark: SparkSession, base_dir: str, length: str = "1 hour") -> DataFrame:
    """Reports and critical-weapon reports per city and epoch-aligned window."""
    r = _timed(spark, base_dir, ["weapon"])
    return tumbling(r, "event_time", length, ["city"], {
        "crime_count": F.count(F.lit(1)),
        "critical_weapon_reports": F.count_if(is_critical_weapon(F.col("weapon"))),
    })


def daily_city_threat_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and city: reports, critical weapons, critical minutes, sources."""
    r = _timed(spark, base_dir, ["weapon", "source_id"])
    minute = F.window("event_time", "1 minute").alias("minute")
    per_source = r.groupBy(minute, "city", "source_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(is_critical_weapon(F.col("weapon"))).alias("critical_weapon_reports"))
    # A city-minute has one row per source; its level is noted on the first.
    together = Window.partitionBy("minute", "city")
    critical = ((threat_level(F.sum("reports").over(together)) == model.CRITICAL)
                & (F.row_number().over(together.orderBy("source_id")) == 1))
    return (per_source.withColumn("critical", critical)
            .groupBy(utc_day(F.col("minute.start")).alias("day"), "city")
            .agg(F.sum("reports").alias("reports"),
                 F.sum("critical_weapon_reports").alias("critical_weapon_reports"),
                 F.count_if("critical").alias("critical_minutes"),
                 F.count_distinct("source_id").alias("unique_sources")))


def threat_level_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour: city-minute windows and their reports at each level."""
    a = threat_alerts(spark, base_dir)
    return (a.groupBy(utc_hour(F.col("window_start")).alias("hour_start"), "threat_level")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.sum("crime_count").cast("bigint").alias("reports")))


def concurrent_city_surges(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Minutes in which at least ``k`` cities were critical at once."""
    a = (threat_alerts(spark, base_dir)
         .where((F.col("threat_level") == model.CRITICAL) & F.col("city").isNotNull()))
    return (a.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("critical_cities"),
                 F.array_sort(F.collect_list("city")).alias("cities"),
                 F.sum("crime_count").cast("bigint").alias("total_reports"))
            .where(F.col("critical_cities") >= k))


def busiest_city_minutes(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest city-minute windows, ties broken by time then city."""
    a = threat_alerts(spark, base_dir)
    order = [F.col("crime_count").desc(), F.col("window_start").asc(),
             F.col("city").asc_nulls_last()]
    top = a.withColumn("rank", F.row_number().over(Window.orderBy(*order))).where(F.col("rank") <= k)
    return top.select(F.col("rank").cast("int").alias("rank"), "window_start", "city",
                      "crime_count", "threat_level")


def threat_alert_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city-minute window with weapons, sources and source-class mix."""
    r = _timed(spark, base_dir, ["weapon", "source_id"])
    cls = source_class(F.col("source_id"))
    counted = tumbling(r, "event_time", "1 minute", ["city"], {
        "crime_count": F.count(F.lit(1)),
        "critical_weapon_reports": F.count_if(is_critical_weapon(F.col("weapon"))),
        "unique_sources": F.count_distinct("source_id").cast("bigint"),
        "cctv_reports": F.count_if(cls == "cctv"),
        "police_reports": F.count_if(cls == "police"),
        "drone_reports": F.count_if(cls == "drone"),
        "sos_reports": F.count_if(cls == "sos"),
        "other_reports": F.count_if(cls == "other"),
    })
    return counted.select("window_start", "city", "crime_count",
                          threat_level(F.col("crime_count")).alias("threat_level"),
                          "critical_weapon_reports", "unique_sources", "cctv_reports",
                          "police_reports", "drone_reports", "sos_reports", "other_reports")


def alert_map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Critical city-minutes placed at their city's gazetteer centre."""
    a = threat_alerts(spark, base_dir).where(F.col("threat_level") == model.CRITICAL)
    g = tables.read_gazetteer(spark, base_dir)
    return geocode(a, g).select("window_start", "city", "crime_count", "lat", "lon", "geocoded")


def rolling_average_city_counts(spark: SparkSession, base_dir: str,
                                minutes: int = 5) -> DataFrame:
    """Reports per city in trailing windows of ``minutes``, sliding by one minute."""
    per_minute = tumbling(_timed(spark, base_dir), "event_time", "1 minute", ["city"],
                          {"reports": F.count(F.lit(1))})
    counted = sliding(per_minute, "window_start", f"{minutes} minutes", "1 minute", ["city"],
                      {"reports": F.sum("reports")})
    return counted.withColumn("avg_per_minute", F.col("reports") / F.lit(float(minutes)))


def threat_alerts_backfill_history(spark: SparkSession, base_dir: str,
                                   length: str = "1 minute") -> DataFrame:
    """Threat alerts from the history export, by reported time."""
    h = base.typed_history(base.distinct_history(spark, base_dir)).select("reported_at", "city")
    return count_windows(h, length, time_col="reported_at").select(*ALERT_COLUMNS)


def approx_city_minute_count_percentiles(spark: SparkSession, base_dir: str,
                                         accuracy: int = 10000) -> DataFrame:
    """Per city: windows, approximate p50/p90/p99 of minute counts, max count."""
    a = threat_alerts(spark, base_dir)
    q = F.percentile_approx("crime_count", [0.5, 0.9, 0.99], accuracy)
    g = a.groupBy("city").agg(F.count(F.lit(1)).alias("windows"), q.alias("q"),
                              F.max("crime_count").alias("max_count"))
    return g.select("city", "windows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max_count")


def approx_unique_sources_by_city_hour(spark: SparkSession, base_dir: str,
                                       rsd: float = 0.02) -> DataFrame:
    """Per city and hour, a HyperLogLog++ estimate of distinct sources."""
    r = _timed(spark, base_dir, ["source_id"])
    return tumbling(r, "event_time", "1 hour", ["city"], {
        "approx_unique_sources": F.approx_count_distinct("source_id", rsd),
    }).select("window_start", "city", "approx_unique_sources")
