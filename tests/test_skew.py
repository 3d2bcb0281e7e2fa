"""A city holding a third of all reports: results stay exact, plans pre-aggregate."""

import io
import json
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from compare import diff
from sentryline.functions.codec import decode_reports
from sentryline.operators.dedup import distinct_records
from sentryline.operators.topk import newest
from sentryline.plans import alerts, dashboard


def _skewed_topic(spark, rows=6000):
    # Made-up reports: every third one is in the same city, and some records land twice.
    def payload(i):
        city = "Hotcity" if i % 3 == 0 else f"City{i % 17}"
        return json.dumps({"source_id": f"SRC_{i % 5}", "timestamp": f"2024-01-01 00:{i % 60:02d}:00",
                           "City": city, "latitude": 20.0, "longitude": 78.0,
                           "Crime Description": "THEFT", "Weapon Used": "Knife" if i % 4 else None})
    recs = [(payload(i).encode(), "incident_reports", i % 4, i) for i in range(rows)]
    recs += recs[:300]
    df = spark.createDataFrame(recs, "value binary, topic string, partition int, offset long")
    return df.withColumn("timestamp", (F.lit(1704067200) + F.col("offset")).cast("timestamp"))


def test_hot_city_counts_are_exact(spark):
    topic = _skewed_topic(spark)
    reports = distinct_records(decode_reports(topic).where("decodable")
                               .select("topic", "partition", "offset", "arrival_time",
                                       "event_time", "city", "source_id", "weapon"))
    got = dashboard.city_counts_of(reports).collect()
    brute = {}
    for r in reports.collect():
        if r["city"] is not None:
            brute[r["city"]] = brute.get(r["city"], 0) + 1
    assert dict((r["city"], r["reports"]) for r in got) == brute
    assert brute["Hotcity"] == 2000
    per_city = newest(reports.where(F.col("city").isNotNull()), 5, partition_by=["city"])
    hot = [r["offset"] for r in per_city.where("city = 'Hotcity'").orderBy("rank").collect()]
    assert hot == [5997, 5994, 5991, 5988, 5985]
    windows = alerts.count_windows(reports)
    assert windows.agg(F.sum("crime_count")).first()[0] == 6000


def test_city_counts_aggregate_before_the_shuffle(spark):
    topic = _skewed_topic(spark)
    reports = distinct_records(decode_reports(topic).where("decodable").select(
        "topic", "partition", "offset", "city"))
    buf = io.StringIO()
    with redirect_stdout(buf):
        dashboard.city_counts_of(reports).explain()
    plan = buf.getvalue()
    exchange_on_city = [line for line in plan.splitlines()
                        if "Exchange hashpartitioning(city" in line]
    assert exchange_on_city
    assert "partial_count" in plan.split(exchange_on_city[0])[1]


def test_copies_do_not_change_counts(spark):
    topic = _skewed_topic(spark)
    once = topic.dropDuplicates(["topic", "partition", "offset"])
    a = dashboard.kpis_of(distinct_records(decode_reports(topic).where("decodable").select(
        "topic", "partition", "offset", "weapon", "source_id")))
    b = dashboard.kpis_of(decode_reports(once).where("decodable"))
    assert diff(a.collect(), b.collect()) is None
