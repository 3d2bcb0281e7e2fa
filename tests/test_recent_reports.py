"""Newest reports, also among broken records and in sparse hours, on made-up messages."""

import datetime as dt

import pyarrow as pa
import pytest

from landing import ARROW_SCHEMA, land, messages
from sentryline.plans import arrival, dashboard

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def topic(folder: str, minutes: list[int], broken: set[int] = frozenset()) -> None:
    """Lands one report per arrival minute, in cities named by position; those at ``broken`` are cut off."""
    table = messages([(f"City{i}", "2024-01-01 00:00:00") for i in range(len(minutes))]).to_pydict()
    table["timestamp"] = [START + dt.timedelta(minutes=m) for m in minutes]
    table["value"] = [v[:20] if i in broken else v for i, v in enumerate(table["value"])]
    land(f"{folder}/report_messages.parquet", [pa.table(table, schema=ARROW_SCHEMA)])


@pytest.mark.parametrize("good", [0, 1, 2, 50, 190, 300])
def test_latest_reports_among_broken_records(spark, scratch, good):
    topic(scratch, list(range(300)), broken=set(range(good, 300)))
    latest = dashboard.latest_reports(spark, scratch, n=2).orderBy("rank").collect()
    assert [(r["rank"], r["offset"]) for r in latest] == [(i + 1, good - 1 - i) for i in range(min(good, 2))]


def test_figures_as_of_sparse_times(spark, scratch):
    minutes = [5, 60, 61, 62, 63, 64, 65, 301, 302]
    topic(scratch, minutes)
    hourly = arrival.dashboard_kpis_as_of(spark, scratch, n=4).collect()
    assert {r["as_of"].hour: r["total_incidents"] for r in hourly} == {1: 2, 2: 4, 3: 4, 4: 4, 5: 4, 6: 4}
    times = [START + dt.timedelta(minutes=m) for m in (61, 0, 61, 5, 1000)]
    listed = arrival.dashboard_kpis_as_of(spark, scratch, times=times, n=4).orderBy("as_of").collect()
    assert [r["total_incidents"] for r in listed] == [1, 3, 4]
