"""Bootstrap draws, the replay feed and enrichment: exact sizes and laws."""

import json

from pyspark.sql import functions as F

from compare import diff
from sentryline.functions.codec import decode_reports
from sentryline.plans import history
from sentryline.sources import tables


def test_bootstrap_size_ids_and_reproducibility(spark, sf001):
    s = history.bootstrap_history_sample(spark, sf001, n=3000, seed=7)
    assert s.count() == 3000
    assert s.select("draw_id").distinct().count() == 3000
    hist = tables.read_history(spark, sf001).dropDuplicates(["report_id"])
    assert s.join(hist, "report_id", "left_anti").count() == 0
    again = history.bootstrap_history_sample(spark, sf001, n=3000, seed=7)
    assert diff(s.collect(), again.collect()) is None
    other = history.bootstrap_history_sample(spark, sf001, n=3000, seed=8)
    assert diff(s.collect(), other.collect()) is not None


def test_bootstrap_is_uniform(spark, sf001):
    hist = tables.read_history(spark, sf001).dropDuplicates(["report_id"])
    n_reports = hist.count()
    draws = 50 * n_reports
    s = history.bootstrap_history_sample(spark, sf001, n=draws, seed=3)
    counts = [r["c"] for r in s.groupBy("report_id").agg(F.count(F.lit(1)).alias("c")).collect()]
    counts += [0] * (n_reports - len(counts))
    expected = draws / n_reports
    chi2 = sum((c - expected) ** 2 / expected for c in counts)
    dof = n_reports - 1
    # Upper 1% point of chi-square via the Wilson-Hilferty approximation.
    z = 2.326
    limit = dof * (1 - 2 / (9 * dof) + z * (2 / (9 * dof)) ** 0.5) ** 3
    assert chi2 < limit


def test_empty_sample(spark, sf001):
    assert history.bootstrap_history_sample(spark, sf001, n=0).count() == 0


def test_replay_feed_decodes_back(spark, sf001):
    feed = history.replay_history_feed(spark, sf001, n=500, seed=11)
    assert feed.count() == 500
    msgs = feed.select(F.col("value"), F.lit("incident_reports").alias("topic"),
                       F.lit(0).alias("partition"), F.col("draw_id").alias("offset"),
                       F.lit(None).cast("timestamp").alias("timestamp"))
    dec = decode_reports(msgs).alias("d").join(feed.alias("f"), F.col("d.offset") == F.col("f.draw_id"))
    hist = tables.read_history(spark, sf001).dropDuplicates(["report_id"]).alias("h")
    rows = dec.join(hist, F.col("d.report_number") == F.col("h.report_id")).collect()
    assert len(rows) == 500
    for r in rows[:200]:
        payload = json.loads(bytes(r["value"]).decode())
        assert payload["City"] == r["city"] if "city" in r else True
        assert abs(r["latitude"] - payload["latitude"]) < 1e-12
        assert payload["original_date"] == payload["Date Reported"]
    bad = feed.where(F.abs(F.col("latitude")) > 91).count()
    assert bad == 0


def test_enrich_jitter_within_radius(spark, sf001):
    e = history.enrich_history_reports(spark, sf001, seed=5)
    far = e.where((F.abs(F.col("latitude") - F.col("center_lat")) > 0.05)
                  | (F.abs(F.col("longitude") - F.col("center_lon")) > 0.05)).count()
    assert far == 0
    again = history.enrich_history_reports(spark, sf001, seed=5).repartition(3)
    assert diff(e.collect(), again.collect()) is None
