"""Mending of garbled reports, on payloads made up for the test."""

import datetime as dt

from sentryline import model
from sentryline.functions.codec import REPORT_COLUMNS, decode_reports
from sentryline.plans import repair

ARRIVED = dt.datetime(2025, 6, 1, 10, 0, 7, 250000)
CUT = ARRIVED.replace(microsecond=0)
TIME, WHEN = '"timestamp":"2025-06-01 09:00:00"', dt.datetime(2025, 6, 1, 9)
POINT = '"latitude":1.5,"longitude":2'
CITY = '"City":"A"'

# Payload, then city, event time, latitude, longitude and mends; None if nothing is mended.
CASES = [
    (f"{{{CITY},{TIME},{POINT}}}", None),
    (f'{{"City":null,{TIME},{POINT}}}', None),
    (f'{{"City":NaN,"city":"A",{TIME},{POINT}}}', None),
    (f'{{"city":"A",{TIME},{POINT}}}', ("A", WHEN, 1.5, 2.0, ["city_key"])),
    (f'{{"city":"B","city":"A",{TIME},{POINT}}}', ("A", WHEN, 1.5, 2.0, ["city_key"])),
    (f'{{"city":"A","CITY":"B",{TIME},{POINT}}}', None),
    (f'{{"city":5,{TIME},{POINT}}}', None),
    (f'{{{CITY},{TIME},"latitude":"-1.5e1","longitude":"2"}}', ("A", WHEN, -15.0, 2.0, ["coordinate_type"])),
    (f'{{{CITY},{TIME},"latitude":" 1.5","longitude":2}}', ("A", WHEN, 10.0, 2.0, ["coordinate_from_city"])),
    (f'{{{CITY},{TIME},"latitude":"01","longitude":"3"}}', ("A", WHEN, 10.0, 3.0, ["coordinate_type", "coordinate_from_city"])),
    (f'{{{CITY},{TIME},"latitude":NaN}}', ("A", WHEN, 10.0, 20.0, ["coordinate_from_city"])),
    (f'{{{CITY},"timestamp":"02/06/2025 09:00:00",{POINT}}}', ("A", dt.datetime(2025, 6, 2, 9), 1.5, 2.0, ["time_format"])),
    (f'{{{CITY},"timestamp":"31/02/2025 09:00:00",{POINT}}}', ("A", CUT, 1.5, 2.0, ["time_from_arrival"])),
    (f"{{{CITY},{POINT}}}", ("A", CUT, 1.5, 2.0, ["time_from_arrival"])),
    ('{"CITY":"A","timestamp":"02/06/2025 09:00:00","latitude":"3"}',
     ("A", dt.datetime(2025, 6, 2, 9), 3.0, 20.0, ["city_key", "coordinate_type", "time_format", "coordinate_from_city"])),
    ("{}", (None, CUT, model.DEFAULT_LAT, model.DEFAULT_LON, ["time_from_arrival", "coordinate_from_city"])),
    (f'{{"city":"A",{TIME}', None), ("", None), (None, None),
]


def test_reports_are_mended(spark):
    rows = [(None, None if text is None else bytearray(text.encode()), "t", 0, k, ARRIVED, 0) for k, (text, _) in enumerate(CASES)]
    decoded = decode_reports(spark.createDataFrame(rows + rows[3:5], model.TOPIC_SCHEMA)).where("decodable")
    gazetteer = spark.createDataFrame([("A", 10.0, 20.0), ("a", 0.0, 0.0)], model.GAZETTEER_SCHEMA)
    mended = repair.mend(decoded, gazetteer)
    assert mended.columns == [*REPORT_COLUMNS, "repairs"]
    found = mended.collect()
    assert {r["offset"]: (r["city"], r["event_time"], r["latitude"], r["longitude"], r["repairs"]) for r in found} == {
        k: expected for k, (_, expected) in enumerate(CASES) if expected}
    assert len(found) == len({r["offset"] for r in found}) and not any(r["is_corrupt"] for r in found)


def test_mended_reports_are_written(spark, sf001, scratch):
    found = repair.repair_bad_reports(spark, sf001, f"{scratch}/mended")
    written = spark.read.parquet(f"{scratch}/mended")
    assert found.columns == repair.RESULT and found.count() == written.count() > 0
    assert written.where("event_time is null or latitude is null or longitude is null").count() == 0
