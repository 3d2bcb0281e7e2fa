"""JSON payloads to typed reports and back.

A payload is decodable if it is one complete JSON object, with the bare token NaN
allowed for a missing value.  It is parsed once.  Spark's parser ignores what
follows the object, so text with more than one pair of braces is parsed
again inside a list and inside an object: only a single value fits into both.
Fields are read as variants, which keep their JSON type.  A field of the wrong type (a
quoted latitude) is NULL and marks the record as corrupt; what lies deeper inside other keys doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentryline import model
from sentryline.functions.times import TEXT_LAYOUT, format_text, parse_utc_text

CORRUPT_FIELD = "_corrupt_record"

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(wire, T.VariantType()) for wire, _, _ in model.PAYLOAD_FIELDS]
    + [T.StructField(CORRUPT_FIELD, T.StringType())]
)

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Whatever stands before a bare NaN: strings are skipped as a whole.
_BEFORE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+"|N(?!aN))*+)NaN'
_ONE_PAIR_OF_BRACES = r"^[^{}]*\{[^{}]*\}\s*\z"

# How variants name the types that a field may have, without a decimal's digits.  JSON null is VOID.
_RIGHT_TYPES = {"string": ["STRING", "VOID"], "bigint": ["BIGINT", "VOID"],
                "double": ["DECIMAL", "BIGINT", "DOUBLE", "FLOAT", "VOID"]}


def json_text(value: Column) -> Column:
    """The payload as text, with ``null`` for each bare NaN."""
    text = value.cast("string")
    return F.when(text.contains("NaN"), F.regexp_replace(text, _BEFORE_NAN, "$1null")).otherwise(text)


def is_object(text: Column, parsed: Column) -> Column:
    """Whether ``text`` is one complete JSON object; ``parsed`` tells whether it begins with one."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    named = F.from_json(F.concat(F.lit('{"a":'), text, F.lit("}")), "map<string,string>", _STRICT)
    alone = (F.size(listed) == 1) & named.isNotNull() & text.rlike(r"^\s*\{")
    return F.when(parsed & text.rlike(_ONE_PAIR_OF_BRACES), True).otherwise(F.coalesce(alone, F.lit(False)))


def _has_type(field: Column, dtype: T.DataType) -> Column:
    """Whether a field has its type or is missing."""
    found = F.schema_of_variant(field)
    if isinstance(dtype, T.DoubleType):
        found = F.substring_index(found, "(", 1)
    return F.coalesce(found.isin(_RIGHT_TYPES[dtype.simpleString()]), F.lit(True))


def parse_event_time(text: Column) -> Column:
    return parse_utc_text(text)


def decode_reports(raw: DataFrame) -> DataFrame:
    """Decode topic records into typed reports, one row per record read.

    Output: topic, partition, offset, arrival_time, report_number, source_id,
    event_time, city, latitude, longitude, description, weapon, is_corrupt,
    reason (NULL for good records) and decodable (the value is one complete
    JSON object).  Records landed twice stay twice; see
    ``operators.dedup.distinct_records``.
    """
    # A one-element inline is a barrier: filters on decoded fields stay above it,
    # so the optimizer cannot copy the parse into every predicate.
    texts = raw.select("topic", "partition", "offset", F.col("timestamp").alias("arrival_time"), "value",
                       json_text(F.col("value")).alias("text"))
    payload = F.from_json("text", PAYLOAD_SCHEMA, {**_STRICT, "columnNameOfCorruptRecord": CORRUPT_FIELD})
    parsed = texts.select("*", F.inline(F.array(F.struct(payload.alias("j")))))
    j = F.col("j")
    whole = j[CORRUPT_FIELD].isNull()
    decodable = is_object(F.col("text"), j.isNotNull() & whole)
    checks = {f"{column}_ok": _has_type(j[wire], dtype) for wire, column, dtype in model.PAYLOAD_FIELDS}
    right, fields = whole, []
    for wire, column, dtype in model.PAYLOAD_FIELDS:
        typed = F.col(f"{column}_ok")
        right = right & typed
        value = F.try_variant_get(j[wire], "$", dtype.simpleString())
        fields.append(F.when(F.col("decodable") & typed, value).alias(column))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.octet_length("value") == 0, F.lit("empty_value"))
              .when(~F.col("decodable"), F.lit("malformed_json"))
              .when(~right, F.lit("bad_field_type")))
    # Spark takes a variant for 2 KB.  Dropped by a plain select, the variants would make it expect reports of a
    # hundredth of their size, and broadcast a whole topic in joins.  An inline keeps the size of its input.
    return (parsed.withColumns({"decodable": decodable, **checks})
            .select("topic", "partition", "offset", "arrival_time", "value", "decodable",
                    F.inline(F.array(F.struct(*fields, reason.alias("reason")))))
            .select(
                "topic", "partition", "offset", "arrival_time", "value",
                "report_number", "source_id",
                parse_event_time(F.col("event_text")).alias("event_time"),
                "city", "latitude", "longitude", "description", "weapon",
                F.col("reason").isNotNull().alias("is_corrupt"),
                "reason", "decodable"))


REPORT_COLUMNS = ["topic", "partition", "offset", "arrival_time", "report_number",
                  "source_id", "event_time", "city", "latitude", "longitude",
                  "description", "weapon", "is_corrupt"]


def decode_dynamic(raw: DataFrame) -> DataFrame:
    """Every top-level key of each decodable payload with its value as text.

    Strings come unquoted, numbers and booleans as written by the parser,
    nested values as JSON text; JSON null and the NaN token give NULL.  When a
    key repeats, the last value wins.
    """
    texts = raw.select("topic", "partition", "offset", json_text(F.col("value")).alias("text"))
    m = F.from_json("text", "map<string,string>", _STRICT)
    return (texts.select("*", F.inline(F.array(F.struct(m.alias("m")))))
            .where(F.col("m").isNotNull() & is_object(F.col("text"), F.lit(True)))
            .select("topic", "partition", "offset", F.map_entries("m").alias("m"))
            .select("topic", "partition", "offset", F.inline(F.filter("m", lambda pair, i: ~F.array_contains(
                F.slice(F.col("m.key"), i + 2, F.size("m")), pair["key"]))).alias("json_key", "json_value")))


def encode_report(reports: DataFrame) -> DataFrame:
    """Serialise typed reports to wire JSON under the wire field names.

    NULL values are written as JSON null; no NaN token is ever written.
    """
    record = F.struct(
        F.col("source_id").alias("source_id"),
        format_text(F.col("event_time")).alias("timestamp"),
        F.col("city").alias("City"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
        F.col("description").alias("Crime Description"),
        F.col("weapon").alias("Weapon Used"),
    )
    return reports.select(
        "topic", "partition", "offset",
        F.to_json(record, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


__all__ = ["decode_reports", "decode_dynamic", "encode_report", "parse_event_time",
           "REPORT_COLUMNS", "TEXT_LAYOUT"]
