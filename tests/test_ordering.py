"""Parallel row numbering and trailing frames agree with brute force."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff
from sentryline.operators.ordering import number_rows, trailing_blocks
from sentryline.operators.topk import newest
from sentryline.plans import arrival


def test_number_rows_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id").alias("v"))
    numbered, total = number_rows(df, ["k"], partitions=7)
    assert total == 5000
    brute = df.withColumn("seq", F.row_number().over(Window.orderBy("k")))
    assert diff(numbered.select("k", "v", "seq").collect(), brute.select("k", "v", "seq").collect()) is None


def test_trailing_blocks_match_global_frame(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("seq"), (F.col("id") % 13).alias("x"))
    framed = trailing_blocks(df, "seq", 10, 37)
    w = Window.partitionBy("_block").orderBy("seq").rowsBetween(-9, 0)
    got = framed.select("seq", "_own", F.sum("x").over(w).alias("s")).where("_own").drop("_own")
    brute = df.select("seq", F.sum("x").over(Window.orderBy("seq").rowsBetween(-9, 0)).alias("s"))
    assert diff(got.collect(), brute.collect()) is None


def test_rolling_kpis_with_small_blocks(spark, sf001):
    small = arrival.rolling_last100_kpis(spark, sf001, block_rows=257)
    large = arrival.rolling_last100_kpis(spark, sf001, block_rows=1_000_000)
    assert diff(small.collect(), large.collect()) is None


def test_drop_candidates_with_small_blocks(spark, sf001):
    small = arrival.late_drop_candidates(spark, sf001, block_rows=211)
    large = arrival.late_drop_candidates(spark, sf001, block_rows=1_000_000)
    assert diff(small.collect(), large.collect()) is None


def test_newest_removes_copies(spark):
    rows = [("t", 0, i, i // 3) for i in range(30)]
    rows += [("t", 0, 29, 9), ("t", 0, 28, 9), ("t", 0, 29, 9)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, arrival_time long")
    top = newest(df, 5).orderBy("rank").collect()
    assert [r["offset"] for r in top] == [29, 28, 27, 26, 25]
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]


def test_kpis_as_of_last_time_equals_dashboard(spark, sf001):
    from sentryline.plans import base, dashboard
    last = (base.reports(spark, sf001, ["arrival_time"]).agg(F.max("arrival_time")).first()[0])
    early = last.replace(hour=0, minute=0, second=0, microsecond=0)
    got = arrival.dashboard_kpis_as_of(spark, sf001, times=[last, early]).collect()
    by_time = {r["as_of"]: r for r in got}
    want = dashboard.dashboard_kpis(spark, sf001).first()
    assert tuple(by_time[last])[1:] == tuple(want)
    assert by_time[early]["total_incidents"] <= 100
