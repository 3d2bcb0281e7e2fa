"""Estimated figures against exact ones over the same reports."""

import numpy as np

from sentryline.plans import alerts, arrival, base


def rank_error(values, quantile, found) -> float:
    """How far the share of smaller values lies from the quantile."""
    values = np.asarray(values)
    return max(np.mean(values < found) - quantile, quantile - np.mean(values <= found), 0)


def test_minute_count_percentiles(spark, sf001):
    exact = alerts.threat_alerts(spark, sf001).toPandas().groupby("city", dropna=False)["crime_count"].apply(list)
    rows = alerts.approx_city_minute_count_percentiles(spark, sf001).where("city IS NOT NULL").collect()
    assert rows
    for r in rows:
        counts = exact[r["city"]]
        assert (r["windows"], r["max_count"]) == (len(counts), max(counts))
        assert all(rank_error(counts, q, r[c]) <= 0.001 for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")))


def test_unique_sources(spark, sf001):
    reports = base.reports(spark, sf001, ["event_time", "city", "source_id"], timed=True).where("city IS NOT NULL").toPandas()
    exact = reports.groupby(["city", reports.event_time.dt.floor("h")])["source_id"].nunique()
    rows = alerts.approx_unique_sources_by_city_hour(spark, sf001).where("city IS NOT NULL").toPandas()
    assert len(rows) == len(exact)
    for r in rows.itertuples():
        assert abs(r.approx_unique_sources - exact[r.city, r.window_start]) <= max(1, 0.06 * exact[r.city, r.window_start])


def test_arrival_lags(spark, sf001):
    reports = base.reports(spark, sf001, ["arrival_time", "event_time"], timed=True).toPandas()
    lags = (reports.arrival_time - reports.event_time).dt.total_seconds()
    exact = lags.groupby([reports.partition, reports.arrival_time.dt.floor("h")]).apply(list)
    rows = arrival.arrival_lag_percentiles(spark, sf001).toPandas()
    assert len(rows) == len(exact)
    for r in rows.itertuples():
        own = exact[r.partition, r.hour_start]
        assert r.reports == len(own) and abs(r.max_delay - max(own)) < 1
        near = np.sort(own)[min(len(own) - 1, int(np.ceil(0.5 * len(own))) - 1)]
        assert abs(r.p50 - near) < 1
