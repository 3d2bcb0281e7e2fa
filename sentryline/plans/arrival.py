"""Jobs over arrival order: delivery delay, watermark drops, rolling figures.

Rolling figures need each report's position in the global arrival order.
``operators.ordering.number_rows`` computes it in parallel; frames of a fixed
number of rows are then evaluated per block of rows, and running maxima
combine a per-block prefix (one row per block) with a within-block running
value, so no step puts the whole topic into one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentryline import model
from sentryline.functions import rules
from sentryline.functions.times import seconds_between
from sentryline.operators.ordering import number_rows, trailing_blocks
from sentryline.operators.topk import newest
from sentryline.plans import base
from sentryline.session import settled
from sentryline.sources import tables

BLOCK_ROWS = 1_000_000
# Largest number of per-block rows sent to every task.
SMALL_TABLE_ROWS = 200_000


def _delays(spark, base_dir, extra=()):
    r = base.reports(spark, base_dir, ["arrival_time", "event_time", *extra], timed=True)
    return r.withColumn("delay", seconds_between(F.col("arrival_time"), F.col("event_time")))


def late_report_summary(spark: SparkSession, base_dir: str, allowed_seconds: int = 60) -> DataFrame:
    """Per city: reports, late beyond the allowed minute, early, worst delay."""
    d = _delays(spark, base_dir, ["city"])
    return d.groupBy("city").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("delay") > allowed_seconds).alias("late_reports"),
        F.count_if(F.col("delay") < 0).alias("early_reports"),
        F.max("delay").alias("max_delay_seconds"))


def arrival_lag_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per topic partition and arrival hour: approximate delay percentiles."""
    d = _delays(spark, base_dir)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("arrival_time") / 3600) * 3600)
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    g = d.groupBy("topic", "partition", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("reports"), q.alias("q"), F.max("delay").alias("max_delay"))
    return g.select("topic", "partition", "hour_start", "reports",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"), "max_delay")


def longest_source_silences(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every registered source, the longest time without a report from it.

    Time before its first and after its last report counts, within the period of
    all reports.  Of equally long silences the first is returned.  Gaps are found
    within each hour first, so a busy source is spread over many tasks.
    """
    micros = F.unix_micros("arrival_time")
    arrivals = base.reports(spark, base_dir, ["arrival_time", "source_id"]).select(
        "source_id", micros.alias("at"), F.floor(micros / 3_600_000_000).alias("hour"))
    before = F.lag("at").over(Window.partitionBy("source_id", "hour").orderBy("at"))
    hours = settled(arrivals.withColumn("before", before).groupBy("source_id", "hour").agg(
        F.min("at").alias("first"), F.max("at").alias("last"),
        F.max(_silence(F.col("before"), F.col("at"))).alias("inner")))
    sources = tables.read_feed_sources(spark, base_dir).select("source_id", "display_name", "home_city")
    # The ends of the period count as arrivals of every source.
    edges = hours.agg(F.array(F.min("first"), F.max("last")).alias("edges")).select(F.explode("edges").alias("first"))
    marks = (sources.select("source_id").crossJoin(F.broadcast(edges.where(F.col("first").isNotNull())))
             .select("source_id", "first", F.col("first").alias("last"), F.lit(None).cast(hours.schema["inner"].dataType)
                     .alias("inner")))
    spans = hours.select(marks.columns).unionByName(marks)
    before = F.lag("last").over(Window.partitionBy("source_id").orderBy("first", "last"))
    longest = (spans.withColumn("outer", _silence(before, F.col("first")))
               .groupBy("source_id").agg(F.greatest(F.max("inner"), F.max("outer")).alias("longest")))
    start, length = -F.col("longest.earliness"), F.col("longest.length")
    return sources.join(longest, "source_id", "left").select(
        "source_id", "display_name", "home_city", F.timestamp_micros(start).alias("silence_start"),
        F.timestamp_micros(start + length).alias("silence_end"), (length / F.lit(1e6)).alias("silence_seconds"))


def _silence(start: Column, end: Column) -> Column:
    """A silence that compares as greater the longer it is, then the earlier it starts."""
    return F.when(start.isNotNull(), F.struct((end - start).alias("length"), (-start).alias("earliness")))


def block_size(spark: SparkSession, total: int, width: int,
               block_rows: int | None) -> int:
    """Rows per block: given, or about two blocks per core, capped at BLOCK_ROWS.

    Any size of at least ``width`` rows gives the same result; the cap bounds
    the work of one task however large the topic grows.
    """
    if block_rows:
        return block_rows
    cores = spark.sparkContext.defaultParallelism
    return max(10 * width, min(BLOCK_ROWS, total // (2 * cores) + 1))


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= SMALL_TABLE_ROWS else df


def late_drop_candidates(spark: SparkSession, base_dir: str, lateness: str = "1 minute",
                         window: str = "1 minute", block_rows: int | None = None) -> DataFrame:
    """Reports a watermark would drop if records were read one at a time by arrival.

    The watermark of a row is the largest event time among strictly earlier
    rows minus the lateness; the row is dropped when its window has ended by
    then.
    """
    r = base.reports(spark, base_dir, ["arrival_time", "event_time", "city"], timed=True)
    numbered, total = number_rows(r, model.ARRIVAL_ORDER)
    block_rows = block_size(spark, total, 1, block_rows)
    blocks = numbered.withColumn("_block", F.floor((F.col("seq") - 1) / block_rows).cast("bigint"))
    before_in_block = F.max("event_time").over(
        Window.partitionBy("_block").orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1))
    per_block = blocks.groupBy("_block").agg(F.max("event_time").alias("_bmax"))
    earlier_blocks = per_block.select(
        "_block", F.max("_bmax").over(Window.orderBy("_block")
                                     .rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    n_blocks = total // block_rows + 1
    with_prior = blocks.join(_small(earlier_blocks, n_blocks), "_block", "left")
    win = F.window("event_time", window)
    marked = with_prior.select(
        "topic", "partition", "offset", "city", "event_time",
        win.start.alias("window_start"), win.end.alias("_window_end"),
        (F.greatest(before_in_block, F.col("_prior"))
         - F.expr(f"INTERVAL {lateness}")).alias("watermark"))
    return (marked.where(F.col("_window_end") <= F.col("watermark"))
            .select("topic", "partition", "offset", "city", "event_time", "window_start",
                    "watermark"))


def _numbered_decodable(spark, base_dir):
    r = base.reports(spark, base_dir, ["arrival_time", "weapon", "source_id"])
    return number_rows(r, model.ARRIVAL_ORDER)


def rolling_last100_kpis(spark: SparkSession, base_dir: str, n: int = 100,
                         block_rows: int | None = None) -> DataFrame:
    """Headline figures over the ``n`` newest reports after every arrival."""
    numbered, total = _numbered_decodable(spark, base_dir)
    framed = trailing_blocks(numbered, "seq", n, block_size(spark, total, n, block_rows))
    frame = (Window.partitionBy("_block").orderBy("seq").rowsBetween(-(n - 1), 0))
    crit = rules.is_critical_weapon(F.col("weapon")).cast("int")
    return (framed.select(
        "topic", "partition", "offset", "seq", "_own",
        F.count(F.lit(1)).over(frame).alias("total_incidents"),
        F.sum(crit).over(frame).cast("bigint").alias("critical_incidents"),
        F.size(F.collect_set("source_id").over(frame)).cast("bigint").alias("unique_sources"))
        .where(F.col("_own")).drop("_own"))


def dashboard_kpis_as_of(spark: SparkSession, base_dir: str,
                         times: list[datetime] | None = None, n: int = 100) -> DataFrame:
    """Headline figures over the ``n`` newest reports that had arrived by each time.

    ``times`` defaults to every UTC hour boundary across the arrivals.  Each
    report is due at the first listed time at or after its arrival.  No time
    shows more than the ``n`` newest of those due at once, so only these are
    kept and numbered in order of arrival; a time then shows the last ``n``
    numbers up to its own.
    """
    reports = base.topic_records(spark, base_dir).where(F.col("decodable"))
    if times is None:
        due = F.timestamp_seconds(F.ceil(F.unix_micros("arrival_time") / F.lit(3_600_000_000)) * 3600)
    else:
        listed = F.array(*[F.lit(t).cast("timestamp") for t in sorted(set(times))]).cast("array<timestamp>")
        due = F.array_min(F.filter(listed, lambda t: t >= F.col("arrival_time")))
    reports = reports.select(*model.RECORD_KEY, "arrival_time", "weapon", "source_id", due.alias("due"))
    kept = settled(newest(reports.where(F.col("due").isNotNull()), n, partition_by=["due"])
                   .select("due", "rank", "weapon", "source_id"))
    if times is None:
        grid = kept.agg(F.sequence(F.min("due"), F.max("due"), F.expr("INTERVAL 1 HOUR")).alias("t")).select(
            F.explode("t").alias("as_of"))
    else:
        grid = spark.createDataFrame([(t,) for t in sorted(set(times))], "as_of timestamp")
    per_time = kept.groupBy("due").agg(F.count(F.lit(1)).alias("rows"))
    # One row per listed time.
    last = (grid.join(per_time, grid.as_of == per_time.due, "left")
            .select("as_of", F.sum("rows").over(
                Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)).alias("last"))
            .where(F.col("last").isNotNull()))
    numbered = kept.join(last, kept.due == last.as_of).select(
        (F.col("last") - F.col("rank") + 1).alias("number"), "weapon", "source_id")
    shown = last.select("as_of", F.explode(F.sequence(
        F.greatest(F.col("last") - (n - 1), F.lit(1)), F.col("last"))).alias("number"))
    return shown.join(numbered, "number").groupBy("as_of").agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if(rules.is_critical_weapon(F.col("weapon"))).alias("critical_incidents"),
        F.count_distinct("source_id").cast("bigint").alias("unique_sources"))
