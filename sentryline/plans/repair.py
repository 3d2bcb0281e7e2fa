"""Mending garbled reports that still say what happened.

Only reports that lack a city, a time or a coordinate after decoding can need a
mend.  They are few, so their payloads are parsed a second time for what a
strict reading leaves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentryline.functions.codec import REPORT_COLUMNS, json_text
from sentryline.functions.times import parse_utc
from sentryline.operators.dedup import distinct_records
from sentryline.operators.lookup import geocode
from sentryline.plans import base
from sentryline.session import scratch_path
from sentryline.sources import tables

MENDABLE = ["city", "event_time", "latitude", "longitude"]
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
DAY_FIRST = r"^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d\z"
RESULT = [*[c for c in REPORT_COLUMNS if c not in ("arrival_time", "is_corrupt")], "repairs"]


def repair_bad_reports(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Reports that could be mended, with the list of mends made.

    They are written to ``path`` (by default a new folder) with the columns of the typed reports
    table, so that jobs can read both together, and ``repairs``.
    """
    decoded = base.topic_records(spark, base_dir).where("decodable")
    mended = mend(decoded, tables.read_gazetteer(spark, base_dir))
    path = path or scratch_path(spark, "mended-reports")
    mended.write.parquet(path)
    return spark.read.schema(mended.schema).parquet(path).select(*RESULT)


def mend(decoded: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Mends decodable reports and returns those with at least one mend, one row per record.

    In this order: the city from a key in another case (``city_key``), coordinates written as text
    (``coordinate_type``), times written day first (``time_format``), else the arrival time in whole seconds
    (``time_from_arrival``), and coordinates of the city, or of the default point
    (``coordinate_from_city``).
    """
    lacking = F.lit(False)
    for name in MENDABLE:
        lacking = lacking | F.col(name).isNull()
    few = distinct_records(decoded.where(lacking).select(*REPORT_COLUMNS, "value"))
    text = json_text(F.col("value"))
    parsed = few.withColumns({
        "keys": F.from_json(text, "map<string,variant>", STRICT),
        "texts": F.from_json(text, "latitude variant, longitude variant, timestamp variant", STRICT)})

    def written(field):
        return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))

    # A repeated key has its last value.
    like_city = F.filter(F.map_entries("keys"), lambda pair: F.lower(pair["key"]) == "city")
    names = F.array_distinct(F.transform(like_city, lambda pair: pair["key"]))
    other_key = (F.size(names) == 1) & (F.get(names, F.lit(0)) != "City")
    number = {name: F.when((t := written(F.col("texts")[name])).rlike(JSON_NUMBER), t.cast("double"))
              for name in ("latitude", "longitude")}
    time = written(F.col("texts")["timestamp"])
    found = parsed.select(
        *few.columns, F.when(other_key, written(F.element_at(like_city, -1)["value"])).alias("other_city"),
        *[F.when(F.col(name).isNull(), value).alias(f"{name}_number") for name, value in number.items()],
        F.when(F.col("event_time").isNull() & time.rlike(DAY_FIRST), parse_utc(time, ["dd/MM/yyyy HH:mm:ss"])).alias("day_first"))
    placed = geocode(found.withColumns({
        "city": F.coalesce("city", "other_city"), "latitude": F.coalesce("latitude", "latitude_number"),
        "longitude": F.coalesce("longitude", "longitude_number")}), gazetteer, flag_col=None)
    made = {"city_key": F.col("other_city").isNotNull(),
            "coordinate_type": F.col("latitude_number").isNotNull() | F.col("longitude_number").isNotNull(),
            "time_format": F.col("day_first").isNotNull(),
            "time_from_arrival": F.col("event_time").isNull() & F.col("day_first").isNull(),
            "coordinate_from_city": F.col("latitude").isNull() | F.col("longitude").isNull()}
    return (placed.withColumn("repairs", F.array_compact(F.array(*[F.when(was, F.lit(name)) for name, was in made.items()])))
            .where(F.size("repairs") > 0)
            .withColumns({"event_time": F.coalesce("event_time", "day_first", F.date_trunc("second", "arrival_time")),
                          "latitude": F.coalesce("latitude", "lat"), "longitude": F.coalesce("longitude", "lon"),
                          "is_corrupt": F.lit(False)})
            .select(*REPORT_COLUMNS, "repairs"))
