"""Typed inputs shared by the jobs: distinct topic reports and the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentryline import model
from sentryline.functions.codec import decode_reports
from sentryline.functions.times import parse_utc
from sentryline.operators.dedup import distinct_records, spread_records
from sentryline.session import use_utc
from sentryline.sources import tables


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded topic records, one row per record read (copies included)."""
    use_utc(spark)
    return decode_reports(spread_records(tables.read_topic(spark, base_dir)))


def reports(spark: SparkSession, base_dir: str, columns: list[str],
            decodable_only: bool = True, timed: bool = False) -> DataFrame:
    """Distinct topic records with the record key and ``columns``.

    ``decodable_only`` keeps records whose value is one complete JSON object;
    ``timed`` keeps those with an event time.  Filters and the projection
    run before the dedup, which is safe because copies are identical, and
    keeps the dedup shuffle narrow.
    """
    d = topic_records(spark, base_dir)
    if decodable_only:
        d = d.where(F.col("decodable"))
    if timed:
        d = d.where(F.col("event_time").isNotNull())
    wanted = [c for c in columns if c not in model.RECORD_KEY]
    return distinct_records(d.select(*model.RECORD_KEY, *wanted))


def distinct_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows, one per report id (repeats are identical rows)."""
    use_utc(spark)
    return tables.read_history(spark, base_dir).dropDuplicates(["report_id"])


def typed_history(history: DataFrame) -> DataFrame:
    """Parse dates and missing-weapon tokens of distinct history rows."""
    weapon = F.col("weapon_used")
    missing = weapon.isNull() | weapon.isin(*model.WEAPON_NULL_TOKENS)
    return history.select(
        "report_id",
        parse_utc(F.col("date_reported"), model.HISTORY_DATE_FORMATS).alias("reported_at"),
        parse_utc(F.col("date_of_occurrence"), model.HISTORY_DATE_FORMATS).alias("occurred_at"),
        "city",
        F.col("crime_description").alias("description"),
        F.when(missing, F.lit(None).cast("string")).otherwise(weapon).alias("weapon"),
        "victim_age", "victim_gender", "crime_domain", "police_deployed", "case_closed",
    ).withColumn("date_ok", F.col("reported_at").isNotNull() & F.col("occurred_at").isNotNull())
