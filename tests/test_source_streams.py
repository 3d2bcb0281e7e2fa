"""Source sessions and unanswered SOS calls as streams, across micro-batches and a restart, on made-up messages."""

import datetime as dt
import random

from pyspark.sql import functions as F

from landing import messages
from sentryline.plans import dashboard

ONCE = {"availableNow": True}
START = dt.datetime(2024, 1, 1)


def at(seconds):
    return (START + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def test_figures_for_periods(spark, scratch):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    summary = (spark.createDataFrame([(day + dt.timedelta(hours=h), city, f"s{k % 7}" if k else None)
                                      for h in (0, 1, 23, 30) for city in ("A", None) for k in range(h + 1)],
                                     "hour timestamp, city string, source_id string")
               .groupBy("hour", "city").agg(F.count("*").alias("total_incidents"), F.count_if(F.col("source_id") == "s1")
                                            .alias("critical_incidents"), F.hll_sketch_agg("source_id").alias("sources")))
    rows = {((r["period_start"] - dt.datetime(2024, 1, 1)).days, (r["period_end"] - dt.datetime(2024, 1, 1)).days, r["city"]): tuple(r)[3:]
            for r in dashboard.kpis_for_periods(summary).collect()}
    assert rows == {key: figures for city in ("A", None) for key, figures in {
        (0, 1, city): (27, 5, 7), (1, 2, city): (31, 5, 7), (0, 2, city): (58, 10, 7)}.items()}
    some = dashboard.kpis_for_periods(summary, [(day, day + dt.timedelta(hours=1)), (day, day)]).collect()
    assert sorted(tuple(r)[2:] for r in some if r["city"]) == [("A", 1, 0, 0)]
    assert dashboard.kpis_for_periods(summary.limit(0)).collect() == []
