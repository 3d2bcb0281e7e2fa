"""Dashboard figures: headline numbers, city statistics, markers and labels.

Whole-topic figures are global or per-key aggregates.  Figures over the 100
newest reports select those reports first with ``operators.topk.newest``,
which moves only about 100 rows per map task, and then compute everything on
that small set.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentryline import model
from sentryline.functions import rules
from sentryline.functions.codec import decode_reports
from sentryline.functions.mapgrid import cell_x, cell_y
from sentryline.functions.rules import is_critical_weapon
from sentryline.functions.times import format_text, utc_day, utc_hour
from sentryline.operators.lookup import bounded_broadcast
from sentryline.operators.topk import newest
from sentryline.plans import base
from sentryline.session import scratch_path, use_utc
from sentryline.sources import tables

LATEST_COLUMNS = ["rank", "topic", "partition", "offset", "arrival_time", "event_time",
                  "source_id", "city", "latitude", "longitude", "description", "weapon"]
REPORT_FIELDS = ["arrival_time", "event_time", "source_id", "city", "latitude",
                 "longitude", "description", "weapon"]


def kpis_of(reports: DataFrame) -> DataFrame:
    """Total, critical-weapon and distinct-source counts in one aggregate."""
    return reports.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if(rules.is_critical_weapon(F.col("weapon"))).alias("critical_incidents"),
        F.count_distinct("source_id").cast("bigint").alias("unique_sources"))


def city_counts_of(reports: DataFrame) -> DataFrame:
    return (reports.where(F.col("city").isNotNull())
            .groupBy("city").agg(F.count(F.lit(1)).alias("reports")))


def with_city_count(reports: DataFrame) -> DataFrame:
    """Attach each report's city total within the same input (NULL city: 0).

    The per-city totals are aggregated first (partial aggregation keeps a hot
    city cheap) and joined back.  They are broadcast after a check of their number,
    so the reports of a hot city stay where they are.
    """
    counts = bounded_broadcast(city_counts_of(reports).withColumnRenamed("reports", "city_count"))
    joined = reports.join(counts, "city", "left")
    return joined.withColumn("city_count", F.coalesce(F.col("city_count"), F.lit(0)))


def heat_of(reports: DataFrame, zoom: int = 5, cell_px: int = 15) -> DataFrame:
    located = reports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (located.groupBy(cell_x(F.col("longitude"), zoom, cell_px).alias("cell_x"),
                            cell_y(F.col("latitude"), zoom, cell_px).alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("reports")))


def clusters_of(reports: DataFrame, zoom: int = 5, cell_px: int = 80) -> DataFrame:
    located = reports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (located.groupBy(cell_x(F.col("longitude"), zoom, cell_px).alias("cell_x"),
                            cell_y(F.col("latitude"), zoom, cell_px).alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.avg("latitude").alias("center_lat"),
                 F.avg("longitude").alias("center_lon")))


def markers_of(latest: DataFrame) -> DataFrame:
    sid = F.col("source_id")
    return with_city_count(latest).select(
        "topic", "partition", "offset", "rank", "latitude", "longitude",
        rules.source_class(sid).alias("source_class"),
        rules.marker_color(sid).alias("color"),
        rules.marker_icon(sid).alias("icon"),
        "city_count",
        rules.is_critical_weapon(F.col("weapon")).alias("critical"),
        rules.tooltip(F.col("city"), F.col("description")).alias("tooltip"))


def _decodable(spark, base_dir, columns=REPORT_FIELDS):
    return base.reports(spark, base_dir, list(columns))


def latest_of(reports: DataFrame, n: int = 100) -> DataFrame:
    return newest(reports, n)


def _latest_decodable(spark, base_dir, n=100):
    """The ``n`` newest decodable reports, decoding only recent records where these suffice.

    The arrival time of a record shortly before the n-th newest one bounds the
    scan of the payloads.  If too many records since then are broken, the bound
    moves back, and at last the whole topic is decoded.
    """
    use_utc(spark)
    raw = tables.read_topic(spark, base_dir)
    for records in (2 * n, 64 * n):
        oldest = (raw.select(F.unix_micros("timestamp").alias("t")).orderBy(F.col("t").desc_nulls_last())
                  .limit(records).agg(F.min("t"), F.count("t")).first())
        if oldest[1] < records:
            break
        recent = raw.where(F.col("timestamp") >= F.timestamp_micros(F.lit(oldest[0])))
        latest = _newest_decodable(decode_reports(recent), n)
        if latest.count() == n:
            return latest
    return _newest_decodable(base.topic_records(spark, base_dir), n)


def _newest_decodable(decoded, n):
    return newest(decoded.where(F.col("decodable")).select(*model.RECORD_KEY, *REPORT_FIELDS), n)


def incident_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total reports, critical-weapon reports and distinct sources, whole topic."""
    return kpis_of(_decodable(spark, base_dir, ["weapon", "source_id"]))


def city_incident_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports per non-NULL city, exact text."""
    return city_counts_of(_decodable(spark, base_dir, ["city"]))


def critical_weapon_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports whose weapon names a firearm, knife or explosive."""
    r = _decodable(spark, base_dir, ["arrival_time", "event_time", "city", "source_id", "weapon"])
    return r.where(rules.is_critical_weapon(F.col("weapon"))).select(
        "topic", "partition", "offset", "arrival_time", "event_time", "city",
        "source_id", "weapon")


def source_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct source id with its marker class, colour, icon and reports."""
    r = _decodable(spark, base_dir, ["source_id"])
    g = r.groupBy("source_id").agg(F.count(F.lit(1)).alias("reports"))
    sid = F.col("source_id")
    return g.select("source_id", rules.source_class(sid).alias("source_class"),
                    rules.marker_color(sid).alias("color"),
                    rules.marker_icon(sid).alias("icon"), "reports")


def incident_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tooltip, console line and detail time of every report."""
    r = _decodable(spark, base_dir, ["source_id", "city", "description", "event_time"])
    return r.select("topic", "partition", "offset",
                    rules.tooltip(F.col("city"), F.col("description")).alias("tooltip"),
                    rules.log_line(F.col("source_id"), F.col("city"),
                                   F.col("description")).alias("log_line"),
                    rules.shown(format_text(F.col("event_time"))).alias("detail_time"))


def reports_with_city_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report with the number of reports in its city."""
    r = _decodable(spark, base_dir, ["city"])
    return with_city_count(r).select("topic", "partition", "offset", "city", "city_count")


def latest_reports(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` newest reports by arrival, rank 1 the newest."""
    return _latest_decodable(spark, base_dir, n).select(*LATEST_COLUMNS)


def latest_reports_per_city(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` newest reports of each non-NULL city."""
    d = (base.topic_records(spark, base_dir)
         .where(F.col("decodable") & F.col("city").isNotNull())
         .select(*model.RECORD_KEY, *REPORT_FIELDS))
    top = newest(d, n, partition_by=["city"])
    return top.select("city", "rank", "topic", "partition", "offset", "arrival_time",
                      "event_time", "source_id", "description", "weapon")


def dashboard_kpis(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Headline figures over the newest ``n`` reports; no row when there are none."""
    k = kpis_of(_latest_decodable(spark, base_dir, n))
    return k.where(F.col("total_incidents") > 0)


def dashboard_city_counts(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    return city_counts_of(_latest_decodable(spark, base_dir, n))


def dashboard_markers(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    return markers_of(_latest_decodable(spark, base_dir, n))


def dashboard_heat(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    return heat_of(_latest_decodable(spark, base_dir, n), 5, 15)


def dashboard_clusters(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    return clusters_of(_latest_decodable(spark, base_dir, n), 5, 80)


def critical_weapons_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: firearm, knife and explosive reports and the critical share."""
    r = _decodable(spark, base_dir, ["city", "weapon"]).where(F.col("city").isNotNull())
    w = F.col("weapon")
    g = r.groupBy("city").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(rules.weapon_mentions(w, "firearm")).alias("firearm_reports"),
        F.count_if(rules.weapon_mentions(w, "knife")).alias("knife_reports"),
        F.count_if(rules.weapon_mentions(w, "explosive")).alias("explosive_reports"),
        F.count_if(rules.is_critical_weapon(w)).alias("critical_reports"))
    return g.withColumn("critical_share", F.col("critical_reports") / F.col("reports"))


def source_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source id: reports, cities, first and last arrival, registration."""
    r = _decodable(spark, base_dir, ["source_id", "city", "arrival_time"])
    seen = r.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("city").alias("cities"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"))
    reg = tables.read_feed_sources(spark, base_dir).select(
        F.col("source_id").alias("_reg_id"))
    j = seen.join(reg, seen.source_id == reg._reg_id, "full_outer")
    return j.select(
        F.coalesce(F.col("source_id"), F.col("_reg_id")).alias("source_id"),
        F.col("_reg_id").isNotNull().alias("registered"),
        F.coalesce(F.col("reports"), F.lit(0)).alias("reports"),
        F.coalesce(F.col("cities"), F.lit(0)).cast("bigint").alias("cities"),
        "first_arrival", "last_arrival")


def source_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports and distinct sources per marker class."""
    r = _decodable(spark, base_dir, ["source_id"])
    return (r.groupBy(rules.source_class(F.col("source_id")).alias("source_class"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_distinct("source_id").cast("bigint").alias("unique_sources")))


def city_crime_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports per (city, description), exact text, NULLs as their own groups."""
    r = _decodable(spark, base_dir, ["city", "description"])
    return r.groupBy("city", "description").agg(F.count(F.lit(1)).alias("reports"))


def hourly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures per UTC hour of arrival."""
    r = _decodable(spark, base_dir, ["arrival_time", "weapon", "source_id"])
    return (r.groupBy(utc_hour(F.col("arrival_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("total_incidents"),
                 F.count_if(rules.is_critical_weapon(F.col("weapon"))).alias("critical_incidents"),
                 F.count_distinct("source_id").cast("bigint").alias("unique_sources")))



def save_hourly_summary(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the headline figures of each UTC hour of arrival and city as a table, with a sketch of the sources seen.

    Sketches of several hours add up to that of all their sources, each counted once.
    """
    r = _decodable(spark, base_dir, ["arrival_time", "city", "weapon", "source_id"])
    (r.groupBy(utc_hour(F.col("arrival_time")).alias("hour"), "city")
     .agg(F.count(F.lit(1)).alias("total_incidents"), F.count_if(is_critical_weapon(F.col("weapon"))).alias("critical_incidents"),
          F.hll_sketch_agg("source_id").alias("sources"))
     .write.parquet(path))


def kpis_for_periods(summary: DataFrame, periods: list[tuple[datetime, datetime]] | None = None) -> DataFrame:
    """Headline figures per city for periods of full UTC hours, from an hourly summary alone.

    Periods may overlap; their ends are excluded.  By default, there is one for each day from the
    first to the last report, and one for all these days.  ``unique_sources`` is an estimate.
    """
    if periods is None:
        first, last = summary.agg(*[F.unix_date(utc_day(f("hour"))) for f in (F.min, F.max)]).first()
        days = range(first, last + 1) if first is not None else []
        epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
        spans = dict.fromkeys([*((d, d + 1) for d in days), *([(first, last + 1)] if days else [])])
        periods = [tuple(epoch + timedelta(days=d) for d in span) for span in spans]
    asked = summary.sparkSession.createDataFrame(periods, "period_start timestamp, period_end timestamp").distinct()
    hours = asked.where("period_start < period_end").withColumn(
        "hour", F.explode(F.sequence("period_start", F.col("period_end") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))))
    return (summary.join(hours, "hour").groupBy("period_start", "period_end", "city")
            .agg(F.sum("total_incidents").alias("total_incidents"), F.sum("critical_incidents").alias("critical_incidents"),
                 F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("unique_sources")))


def kpis_for_any_period(spark: SparkSession, base_dir: str, periods: list[tuple[datetime, datetime]] | None = None) -> DataFrame:
    """Headline figures per city and period, by default for each day and for all days together."""
    path = scratch_path(spark, "hourly-summary")
    save_hourly_summary(spark, base_dir, path)
    return kpis_for_periods(spark.read.parquet(path), periods)
