"""Decoding and encoding of wire messages, on small made-up payloads."""

import json

from pyspark.sql import functions as F

from sentryline.functions.codec import decode_dynamic, decode_reports, encode_report

# Made-up report payloads for the test, not real incidents.
GOOD = {"Report Number": 5, "source_id": "CCTV_CAM_01", "timestamp": "2024-01-01 00:00:05",
        "City": "Delhi", "latitude": 28.71, "longitude": 77.09, "Crime Description": "ROBBERY",
        "Weapon Used": "Firearm", "original_date": "2023-12-30 09:00:00"}


def _good(**changes):
    d = dict(GOOD)
    d.update(changes)
    return json.dumps(d)


CASES = [
    ("good", _good()),
    ("nan_weapon", _good().replace('"Weapon Used": "Firearm"', '"Weapon Used": NaN')),
    ("nan_lat", _good().replace('"latitude": 28.71', '"latitude": NaN')),
    ("int_lat", _good(latitude=28)),
    ("quoted_lat", _good(latitude="28.71")),
    ("lower_city", _good().replace('"City"', '"city"')),
    ("bad_time", _good(timestamp="nope")),
    ("t_time", _good(timestamp="2024-01-01T00:00:05")),
    ("other_layout", _good(timestamp="01/01/2024 00:00:05")),
    ("truncated", _good()[:40]),
    ("empty", ""),
    ("null", None),
    ("nan_text", _good(City="NaN")),
    ("unicode", _good(City="Rāvelund ")),
]


def _raw(spark):
    rows = [(name, None if v is None else v.encode("utf-8"), "t", 0, i)
            for i, (name, v) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "name string, value binary, topic string, partition int, offset bigint")
    return df.withColumn("timestamp", F.lit("2024-01-01 00:01:00").cast("timestamp"))


def _decoded(spark):
    raw = _raw(spark)
    d = decode_reports(raw.drop("name"))
    names = {i: n for i, (n, _) in enumerate(CASES)}
    return {names[r["offset"]]: r for r in d.collect()}


def test_decode_cases(spark):
    d = _decoded(spark)
    assert d["good"]["city"] == "Delhi" and d["good"]["report_number"] == 5
    assert not d["good"]["is_corrupt"] and d["good"]["reason"] is None
    assert str(d["good"]["event_time"]) == "2024-01-01 00:00:05"
    assert d["nan_weapon"]["weapon"] is None and not d["nan_weapon"]["is_corrupt"]
    assert d["nan_lat"]["latitude"] is None and not d["nan_lat"]["is_corrupt"]
    assert d["int_lat"]["latitude"] == 28.0
    assert d["quoted_lat"]["latitude"] is None and d["quoted_lat"]["city"] == "Delhi"
    assert d["quoted_lat"]["reason"] == "bad_field_type" and d["quoted_lat"]["decodable"]
    assert d["lower_city"]["city"] is None and not d["lower_city"]["is_corrupt"]
    assert d["bad_time"]["event_time"] is None and not d["bad_time"]["is_corrupt"]
    assert str(d["t_time"]["event_time"]) == "2024-01-01 00:00:05"
    assert d["other_layout"]["event_time"] is None
    assert d["truncated"]["reason"] == "malformed_json" and d["truncated"]["city"] is None
    assert d["empty"]["reason"] == "empty_value" and not d["empty"]["decodable"]
    assert d["null"]["reason"] == "null_value"
    assert d["nan_text"]["city"] == "NaN"
    assert d["unicode"]["city"] == "Rāvelund "


def test_dynamic_keeps_every_key(spark):
    raw = _raw(spark).where(F.col("name").isin("good", "nan_weapon", "truncated", "empty"))
    rows = decode_dynamic(raw.drop("name")).collect()
    by_offset = {}
    for r in rows:
        by_offset.setdefault(r["offset"], {})[r["json_key"]] = r["json_value"]
    assert set(by_offset) == {0, 1}
    assert by_offset[0]["original_date"] == "2023-12-30 09:00:00"
    assert by_offset[0]["Report Number"] == "5"
    assert float(by_offset[0]["latitude"]) == 28.71
    assert by_offset[1]["Weapon Used"] is None


def test_encode_round_trip(spark):
    d = decode_reports(_raw(spark).drop("name")).where(~F.col("is_corrupt"))
    enc = encode_report(d)
    back = decode_reports(enc.withColumn("timestamp", F.lit(None).cast("timestamp")))
    cols = ["source_id", "event_time", "city", "latitude", "longitude", "description", "weapon"]
    before = sorted(tuple(r) for r in d.select("offset", *cols).collect())
    after = sorted(tuple(r) for r in back.select("offset", *cols).collect())
    assert before == after
    assert back.where(F.col("is_corrupt")).count() == 0
    text = [bytes(r["value"]).decode() for r in enc.collect()]
    assert all("NaN" not in t or '"NaN"' in t for t in text)
    assert all(set(json.loads(t)) == {"source_id", "timestamp", "City", "latitude", "longitude",
                                      "Crime Description", "Weapon Used"} for t in text)
