"""Readers: the CSV history export and the geocoding lookup on it."""

import os

from pyspark.sql import functions as F

from sentryline.operators.lookup import geocode
from sentryline.plans.base import typed_history
from sentryline.sources.tables import kafka_options, read_history_csv

# A small made-up history export in its CSV form.
EXPORT = '''report_id,Date Reported,Date of Occurrence,City,Crime Description,Weapon Used
0,2024-01-02 09:00:00,2024-01-01 22:15:00,Delhi,ROBBERY,Firearm
1,2024-01-02 10:30:00,2024-01-02 08:00:00,Bangalore,"THEFT, VEHICLE",
2,2024-01-03 11:00:00,2024-01-03 01:00:00,Bengaluru,FRAUD,None
3,not a date,2024-01-04 02:00:00,delhi,ASSAULT,Knife
4,2024-01-05 12:00:00,05-01-2024 03:00,,ARSON,Explosives
'''


def test_csv_export(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as fh:
        fh.write(EXPORT)
    h = typed_history(read_history_csv(spark, path))
    rows = {r["report_id"]: r for r in h.collect()}
    assert rows[1]["description"] == "THEFT, VEHICLE"
    assert rows[1]["weapon"] is None and rows[2]["weapon"] is None
    assert rows[3]["reported_at"] is None and not rows[3]["date_ok"]
    assert str(rows[4]["occurred_at"]) == "2024-01-05 03:00:00"
    assert rows[4]["city"] is None
    gaz = spark.createDataFrame([("Delhi", 28.7041, 77.1025), ("Bangalore", 12.9716, 77.5946),
                                 ("Bengaluru", 12.9716, 77.5946)], "city string, lat double, lon double")
    g = {r["report_id"]: r for r in geocode(h, gaz).collect()}
    assert (g[1]["lat"], g[1]["lon"]) == (g[2]["lat"], g[2]["lon"]) == (12.9716, 77.5946)
    assert (g[3]["lat"], g[3]["lon"], g[3]["geocoded"]) == (20.5937, 78.9629, False)
    assert (g[4]["lat"], g[4]["lon"], g[4]["geocoded"]) == (20.5937, 78.9629, False)
    assert g[0]["geocoded"] and g[1]["city"] == "Bangalore" and g[2]["city"] == "Bengaluru"
    assert h.where(F.col("report_id").isNull()).count() == 0


def test_kafka_options():
    opts = kafka_options("broker:9092", "incident_reports", "earliest", 5000)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "incident_reports",
                    "startingOffsets": "earliest", "failOnDataLoss": "true",
                    "maxOffsetsPerTrigger": "5000"}
