"""Physical plans: pruned scans, partial top-k, broadcast lookups, no Python."""

import io
from contextlib import redirect_stdout

from sentryline.plans import alerts, dashboard, maps


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_alerts_read_only_needed_columns(spark, sf001):
    p = plan(alerts.threat_alerts(spark, sf001))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p
    assert p.count("from_json(StructField(Report Number") == 1


def test_latest_uses_partial_window_limit(spark, sf001):
    p = plan(dashboard.latest_reports(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_geocode_broadcasts_gazetteer(spark, sf001):
    p = plan(maps.coordinate_outliers(spark, sf001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_greedy_clusters_cover_every_located_report(spark, sf001):
    from pyspark.sql import functions as F
    got = maps.greedy_marker_clusters(spark, sf001, zooms=[3, 5, 9])
    located = maps.heat_grid(spark, sf001).agg(F.sum("reports")).first()[0]
    per_zoom = {r["zoom"]: r["s"] for r in got.groupBy("zoom").agg(F.sum("reports").alias("s")).collect()}
    assert per_zoom == {3: located, 5: located, 9: located}
    assert got.where(F.col("reports") <= 0).count() == 0
