"""Jobs over the history export: geocoding, replay feed, samples, checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentryline import model
from sentryline.functions import seeded
from sentryline.functions.times import format_text, parse_utc
from sentryline.operators.lookup import bounded_broadcast, geocode
from sentryline.operators.ordering import number_rows
from sentryline.plans import base
from sentryline.session import scratch_path, use_utc
from sentryline.sources import tables

DEFAULT_SEED = 42
DEFAULT_START = "2025-06-01 00:00:00"
DEFAULT_SPACING_SECONDS = 2


def geocode_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each history report with its city's gazetteer centre and a hit flag."""
    h = base.distinct_history(spark, base_dir).select("report_id", "city")
    return geocode(h, tables.read_gazetteer(spark, base_dir)).select(
        "report_id", "city", "lat", "lon", "geocoded")


def history_city_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct history reports per non-NULL city."""
    h = base.distinct_history(spark, base_dir).select("report_id", "city")
    return (h.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("reports")))


def history_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: rows, repeats, unparsable dates, missing weapons, junk ages."""
    use_utc(spark)
    raw = tables.read_history(spark, base_dir)
    # Repeats are identical rows: group whole rows to count them once each.
    per_report = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_rows"))
    weapon = F.col("weapon_used")
    typed = per_report.select(
        "city", "_rows", "victim_age",
        parse_utc(F.col("date_reported"), model.HISTORY_DATE_FORMATS).alias("reported_at"),
        parse_utc(F.col("date_of_occurrence"), model.HISTORY_DATE_FORMATS).alias("occurred_at"),
        (weapon.isNull() | weapon.isin(*model.WEAPON_NULL_TOKENS)).alias("_no_weapon"))
    age = F.col("victim_age")
    return (typed.groupBy("city").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_reports"),
        F.count_if(F.col("reported_at").isNull()).alias("bad_reported_dates"),
        F.count_if(F.col("occurred_at").isNull()).alias("bad_occurrence_dates"),
        F.count_if(F.col("_no_weapon")).alias("missing_weapons"),
        F.count_if(age.isNull() | (age < 1) | (age > 120)).alias("bad_ages"),
        F.count_if(F.col("reported_at") < F.col("occurred_at")).alias("reported_before_occurred"))
        .select("city", "rows", "distinct_reports",
                (F.col("rows") - F.col("distinct_reports")).alias("repeated_rows"),
                "bad_reported_dates", "bad_occurrence_dates", "missing_weapons", "bad_ages",
                "reported_before_occurred"))


def _draws(spark: SparkSession, base_dir: str, n: int | None, seed: int):
    """Uniform draws with replacement over the distinct history reports.

    Reports get dense numbers 0..N-1 in report-id order (computed in
    parallel), so a draw ``u`` picks report ``floor(u * N)`` whatever the
    file order or partitioning.
    """
    hist = base.distinct_history(spark, base_dir)
    numbered, total = number_rows(hist, ["report_id"], name="_ix")
    draws_n = total if n is None else n
    if total == 0 or draws_n == 0:
        return None, hist.limit(0), 0
    pick = F.floor(seeded.uniform(seed, "pick", F.col("draw_id")) * F.lit(total)).cast("bigint")
    draws = spark.range(draws_n).withColumnRenamed("id", "draw_id").withColumn("_ix", pick + 1)
    return draws.join(numbered, "_ix").drop("_ix"), hist, total


def bootstrap_history_sample(spark: SparkSession, base_dir: str, n: int | None = None,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` reproducible draws with replacement (default: as many as reports)."""
    drawn, hist, _ = _draws(spark, base_dir, n, seed)
    cols = ["draw_id", "report_id", "date_reported", "city", "crime_description", "weapon_used"]
    if drawn is None:
        return hist.select(F.lit(0).cast("bigint").alias("draw_id"), *cols[1:]).limit(0)
    return drawn.select(*cols)


def wire_message(df: DataFrame) -> DataFrame:
    """Add ``value``: the producer's JSON message for a drawn history row."""
    fields = [F.col(col).alias(export) for export, col in model.HISTORY_FIELDS]
    record = F.struct(*fields,
                      F.col("source_id").alias("source_id"),
                      F.col("date_reported").alias("original_date"),
                      F.col("event_time").alias("timestamp"),
                      F.col("latitude").alias("latitude"),
                      F.col("longitude").alias("longitude"))
    return df.withColumn("value", F.to_json(record, {"ignoreNullFields": "false"}).cast("binary"))


def replay_history_feed(spark: SparkSession, base_dir: str, n: int | None = None,
                        seed: int = DEFAULT_SEED, start: str = DEFAULT_START,
                        spacing_seconds: int = DEFAULT_SPACING_SECONDS) -> DataFrame:
    """The producer's replay feed: draw, tag, stamp, place, encode, write to a message folder and read it back."""
    use_utc(spark)
    drawn, hist, _ = _draws(spark, base_dir, n, seed)
    out_cols = ["draw_id", "report_id", "source_id", "event_time", "latitude", "longitude", "value"]
    if drawn is None:
        empty = hist.select(F.lit(0).cast("bigint").alias("draw_id"), "report_id",
                            F.lit("").alias("source_id"), F.lit("").alias("event_time"),
                            F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"),
                            F.lit(b"").alias("value"))
        return empty.limit(0)
    t0 = F.unix_seconds(F.to_timestamp(F.lit(start)))
    event_time = format_text(F.timestamp_seconds(t0 + F.col("draw_id") * F.lit(spacing_seconds)))
    folder = scratch_path(spark, "replay")
    publish_messages(_messages(spark, base_dir, drawn, "draw_id", event_time, seed), folder, "draw_id")
    return spark.read.parquet(folder).select(*out_cols)


def _messages(spark: SparkSession, base_dir: str, reports: DataFrame, number: str, event_time: Column,
              seed: int) -> DataFrame:
    """History rows with a source, a time, a place near their city and the message that says so."""
    key = F.col(number)
    placed = geocode(reports, tables.read_gazetteer(spark, base_dir), lat_col="_clat",
                     lon_col="_clon", flag_col=None)
    return wire_message(placed.select(
        "*",
        seeded.choose(model.SOURCE_LABELS, seeded.uniform(seed, "source", key)).alias("source_id"),
        event_time.alias("event_time"), F.col("date_reported").alias("original_date"),
        seeded.jitter(F.col("_clat"), seeded.uniform(seed, "lat", key),
                      model.JITTER_DEGREES).alias("latitude"),
        seeded.jitter(F.col("_clon"), seeded.uniform(seed, "lon", key),
                      model.JITTER_DEGREES).alias("longitude")))


def publish_messages(messages: DataFrame, folder: str, number: str) -> None:
    """Write messages as a landed topic: one record per row, which ``number`` tells from all others.

    The number is the record's offset.  A rerun into the same folder replaces the
    messages.  Other columns are written along; the topic's readers ignore them.
    """
    (messages.withColumns({
        "key": F.lit(None).cast("binary"), "topic": F.lit(model.TOPIC), "partition": F.lit(0),
        "offset": F.col(number).cast("bigint"), "timestamp": F.current_timestamp(), "timestamp_type": F.lit(0)})
     .write.mode("overwrite").parquet(folder))


def publish_history_reports(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                            stamp: str | None = None) -> DataFrame:
    """Publish every history report once as a message, then read the topic back as typed reports.

    ``stamp`` is the time that the messages carry as text, by default the current one.
    """
    use_utc(spark)
    reports = base.distinct_history(spark, base_dir)
    folder = scratch_path(spark, "published")
    publish_messages(_messages(spark, base_dir, reports, "report_id",
                               format_text(F.current_timestamp()) if stamp is None else F.lit(stamp), seed),
                     tables.table_path(folder, "report_messages"), "report_id")
    read = base.topic_records(spark, folder)
    history = tables.read_table(spark, folder, "report_messages").select("offset", "original_date")
    return read.join(history, "offset").select(
        "topic", "partition", "offset", "report_number", "event_time", "source_id", "original_date", "city",
        "description", "weapon", "latitude", "longitude", "is_corrupt")


def enrich_history_reports(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                           stamp: str | None = DEFAULT_START) -> DataFrame:
    """Every history report once, with source, original date, stamp and position.

    ``stamp`` is the ingest time as text; ``None`` stamps the current time
    (one value per query, at second precision).
    """
    use_utc(spark)
    h = base.distinct_history(spark, base_dir).select("report_id", "city", "date_reported")
    placed = geocode(h, tables.read_gazetteer(spark, base_dir),
                     lat_col="center_lat", lon_col="center_lon")
    key = F.col("report_id")
    return placed.select(
        "report_id", "city", F.col("date_reported").alias("original_date"),
        format_text(F.current_timestamp() if stamp is None
                    else F.to_timestamp(F.lit(stamp))).alias("ingest_time"),
        seeded.choose(model.SOURCE_LABELS, seeded.uniform(seed, "source", key)).alias("source_id"),
        "center_lat", "center_lon", "geocoded",
        seeded.jitter(F.col("center_lat"), seeded.uniform(seed, "lat", key),
                      model.JITTER_DEGREES).alias("latitude"),
        seeded.jitter(F.col("center_lon"), seeded.uniform(seed, "lon", key),
                      model.JITTER_DEGREES).alias("longitude"))


def feed_history_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports whose report number is missing, unknown, or disagrees with history."""
    r = base.reports(spark, base_dir, ["report_number", "city", "description", "weapon"])
    h = base.distinct_history(spark, base_dir).select(
        F.col("report_id").alias("_hid"), F.col("city").alias("_hcity"),
        F.col("crime_description").alias("_hdesc"), F.col("weapon_used").alias("_hweapon"))
    j = r.join(h, r.report_number == h._hid, "left")
    differs = ~(F.col("city").eqNullSafe(F.col("_hcity"))
                & F.col("description").eqNullSafe(F.col("_hdesc"))
                & F.col("weapon").eqNullSafe(F.col("_hweapon")))
    problem = (F.when(F.col("report_number").isNull(), F.lit("no_number"))
               .when(F.col("_hid").isNull(), F.lit("unknown_report"))
               .when(differs, F.lit("field_mismatch")))
    return (j.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("topic", "partition", "offset", "report_number", "problem"))


def replay_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each history report was replayed, by how many sources, first when."""
    r = base.reports(spark, base_dir, ["report_number", "source_id", "arrival_time"])
    per = (r.where(F.col("report_number").isNotNull()).groupBy("report_number")
           .agg(F.count(F.lit(1)).alias("replays"),
                F.count_distinct("source_id").alias("distinct_sources"),
                F.min("arrival_time").alias("first_arrival")))
    ids = base.distinct_history(spark, base_dir).select("report_id")
    j = ids.join(per, ids.report_id == per.report_number, "left")
    return j.select("report_id", F.coalesce(F.col("replays"), F.lit(0)).alias("replays"),
                    F.coalesce(F.col("distinct_sources"), F.lit(0)).cast("bigint")
                    .alias("distinct_sources"), "first_arrival")


def _city_counts_both(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city value (NULL included): reports in the topic and in the history."""
    t = (base.reports(spark, base_dir, ["city"]).groupBy("city")
         .agg(F.count(F.lit(1)).alias("topic_reports")))
    h = (base.distinct_history(spark, base_dir).groupBy("city")
         .agg(F.count(F.lit(1)).alias("history_reports")))
    j = t.join(h, t.city.eqNullSafe(h.city), "full_outer")
    return j.select(F.coalesce(t.city, h.city).alias("city"),
                    F.coalesce(F.col("topic_reports"), F.lit(0)).alias("topic_reports"),
                    F.coalesce(F.col("history_reports"), F.lit(0)).alias("history_reports"))


def ungeocoded_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """City values of the topic or the history that miss the gazetteer."""
    both = _city_counts_both(spark, base_dir)
    g = bounded_broadcast(tables.read_gazetteer(spark, base_dir).select(
        F.col("city").alias("_gcity")))
    return both.join(g, both.city == g._gcity, "left_anti")


def shared_gazetteer_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gazetteer points named by two or more cities."""
    g = tables.read_gazetteer(spark, base_dir)
    return (g.groupBy("lat", "lon")
            .agg(F.count(F.lit(1)).alias("names"),
                 F.array_sort(F.collect_set("city")).alias("cities"))
            .where(F.col("names") >= 2))


@F.pandas_udf(T.StringType())
def canonical_city(city: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, Unicode default lower case."""
    return city.map(lambda s: None if s is None
                    else unicodedata.normalize("NFC", s).strip().lower())


def city_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spellings whose canonical form is shared with another spelling.

    The canonical form is computed once per distinct spelling (the counts are
    aggregated first), so the Python step sees only the spelling list.
    """
    both = _city_counts_both(spark, base_dir).where(F.col("city").isNotNull())
    canon = both.withColumn("canonical", canonical_city(F.col("city")))
    w = Window.partitionBy("canonical")
    return (canon.withColumn("_spellings", F.count(F.lit(1)).over(w))
            .where(F.col("_spellings") >= 2)
            .select(F.col("city").alias("spelling"), "canonical", "topic_reports",
                    "history_reports"))
