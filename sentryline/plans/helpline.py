"""Calls to the cities' helplines: where callers are, and how many call when.

For figures over time, calls are counted by city and hour first.  What follows
works on these counts, whose number grows with the period and not with the calls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentryline.functions.times import utc_hour
from sentryline.operators.lookup import bounded_broadcast
from sentryline.operators.similar import near_texts
from sentryline.plans.history import canonical_city
from sentryline.session import settled, use_utc
from sentryline.sources import tables

NO_VARIANCE = 1e-12  # rounding leaves this much where there is none


def hourly_calls(calls: DataFrame) -> DataFrame:
    """Calls per city and UTC hour, for every hour from the first to the last call of any city; 0 if there were none."""
    counts = settled(calls.where(F.col("city").isNotNull())
                     .groupBy("city", utc_hour(F.col("called_at")).alias("hour")).agg(F.count(F.lit(1)).alias("calls")))
    period = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    hours = (counts.select("city").distinct().crossJoin(F.broadcast(period))
             .select("city", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour")))
    return hours.join(counts, ["city", "hour"], "left").withColumn("calls", F.coalesce("calls", F.lit(0)))


def helpline_rate_shifts(spark: SparkSession, base_dir: str, least_hours: int = 168, threshold: float = 5.0) -> DataFrame:
    """For each city, the hour from which it lastingly gets more or fewer calls, if there is one."""
    use_utc(spark)
    return rate_shifts(tables.read_table(spark, base_dir, "helpline_calls"), least_hours, threshold)


def rate_shifts(calls: DataFrame, least_hours: int, threshold: float) -> DataFrame:
    """The clearest change of each city's call rate: (city, shift_hour, rate_before, rate_after, score).

    Calls are compared with the city's mean at that hour of the day.  Every hour with ``least_hours`` on
    either side divides the period, and its score is the difference of both means in standard errors.
    """
    city = Window.partitionBy("city")
    before = city.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    usual = F.avg("calls").over(Window.partitionBy("city", F.hour("hour")))
    rows = hourly_calls(calls).withColumn("x", F.col("calls") - usual)

    def both_sides(name: str, value) -> dict:
        return {f"{name}1": F.coalesce(F.sum(value).over(before), F.lit(0)), f"{name}_all": F.sum(value).over(city)}

    sums = rows.withColumns({**both_sides("n", F.lit(1)), **both_sides("calls", F.col("calls")),
                             **both_sides("x", F.col("x")), **both_sides("squares", F.col("x") * F.col("x"))})
    sums = sums.withColumns({f"{c}2": F.col(f"{c}_all") - F.col(f"{c}1") for c in ("n", "calls", "x")})
    # Squared deviations from either side's own mean.
    spread = F.col("squares_all") - F.col("x1") * F.col("x1") / F.col("n1") - F.col("x2") * F.col("x2") / F.col("n2")
    scored = (sums.where((F.col("n1") >= least_hours) & (F.col("n2") >= least_hours))
              .withColumn("variance", spread / (F.col("n1") + F.col("n2") - 2)).where(F.col("variance") > NO_VARIANCE)
              .withColumn("score", F.abs(F.col("x2") / F.col("n2") - F.col("x1") / F.col("n1"))
                          / F.sqrt(F.col("variance") * (1 / F.col("n1") + 1 / F.col("n2")))))
    first = F.row_number().over(city.orderBy(F.round("score", 8).desc(), "hour"))
    return scored.withColumn("place", first).where((F.col("place") == 1) & (F.col("score") > threshold)).select(
        "city", F.col("hour").alias("shift_hour"), (F.col("calls1") / F.col("n1")).alias("rate_before"),
        (F.col("calls2") / F.col("n2")).alias("rate_after"), "score")


def locate_helpline_calls(spark: SparkSession, base_dir: str, most_edits: int = 2) -> DataFrame:
    """The locality that each caller most likely named, despite typing errors, with its point on the map."""
    use_utc(spark)
    return locate_calls(tables.read_table(spark, base_dir, "helpline_calls"),
                        tables.read_table(spark, base_dir, "localities"), most_edits)


def locate_calls(calls: DataFrame, localities: DataFrame, most_edits: int) -> DataFrame:
    """One row per call: (call_id, locality_id, name, lat, lon, distance, candidates).

    Candidates are the localities whose names take the fewest edits, at most ``most_edits``, to become the
    typed place; case, outer white space and Unicode form don't count.  Those in the call's own city go
    first, then the smallest id.  Places are looked up once for each way they are typed, not for each call.
    """
    typed = settled(calls.groupBy("place_text", "city").agg(F.count(F.lit(1)).alias("calls")))
    places = settled(typed.select("place_text").distinct().where("place_text is not null")
                     .withColumn("text", canonical_city("place_text")).where("text != ''"))
    known = settled(localities.withColumn("plain", canonical_city("name")))
    names = settled(known.select(F.col("plain").alias("name")).distinct())
    waiting, steps = settled(places.select("text").distinct()), []
    for edits in range(most_edits + 1):  # only texts without a nearer name go on to the next distance
        steps.append(settled(near_texts(waiting, names, edits)))
        waiting = settled(waiting.join(steps[-1], "text", "left_anti"))
    nearest = reduce(DataFrame.union, steps).select("text", F.col("name").alias("plain"), "distance")
    found = F.min(F.struct("locality_id", "name", "lat", "lon"))
    by_city = settled(nearest.join(known, "plain").groupBy("text", F.col("city").alias("in_city"))
                      .agg(found.alias("own"), F.min("distance").alias("distance"), F.count(F.lit(1)).alias("candidates")))
    overall = by_city.groupBy("text").agg(F.min("own").alias("any"), F.min("distance").alias("distance"),
                                          F.sum("candidates").alias("candidates"))
    located = (typed.join(places, "place_text").join(overall, "text")
               .join(by_city.select("text", F.col("in_city").alias("city"), "own"), ["text", "city"], "left")
               .select(F.col("place_text").alias("_place"), F.col("city").alias("_city"),
                       F.coalesce("own", "any").alias("locality"), "distance", "candidates"))
    return (calls.join(bounded_broadcast(settled(located)), (F.col("place_text") == F.col("_place"))
                       & F.col("city").eqNullSafe(F.col("_city")), "left")
            .select("call_id", "locality.*", "distance", F.coalesce("candidates", F.lit(0)).alias("candidates")))


def helpline_call_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls to expect per city and hour of the coming week, and what was expected of the last week beside its calls."""
    use_utc(spark)
    return forecast_calls(tables.read_table(spark, base_dir, "helpline_calls"))


def forecast_calls(calls: DataFrame, days: int = 7) -> DataFrame:
    """One row per city and hour (city, hour_start, forecast, calls), from ``days`` before the end of the last call's hour to ``days`` after.

    What lies before that end is forecast from still earlier calls only, which shows how far forecasts can
    be trusted.  After it, ``calls`` is NULL.
    """
    hourly = settled(hourly_calls(calls))
    end = (hourly.agg(F.max(F.unix_seconds("hour"))).first()[0] or 0) + 3600
    rows = expected_calls(hourly, end - days * 86400, days).unionByName(expected_calls(hourly, end, days))
    return (rows.join(hourly, ["city", "hour"], "left")
            .select("city", F.col("hour").alias("hour_start"), "forecast",
                    F.when(F.unix_seconds("hour") < end, F.coalesce("calls", F.lit(0))).alias("calls")))


def expected_calls(hourly: DataFrame, start: int, days: int, half_life_days: float = 7, pseudo_calls: float = 20) -> DataFrame:
    """Calls expected per city and hour in the ``days`` from ``start`` (Unix seconds), learned from the hours before it.

    A city's level is its mean rate, in which an hour counts half as much as one ``half_life_days`` later.  It is
    multiplied by how busy the hour of the day and the weekday are in all cities, and by how far the city
    departs from that at this hour of the day; ``pseudo_calls`` as expected are added to its own, so cities with few calls
    follow the others.  A city without earlier calls gets 0.
    """
    age = F.lit(start) - F.unix_seconds("hour")
    seen = hourly.where(age > 0).withColumns(
        {"weight": F.pow(F.lit(2.0), -age / (half_life_days * 86400)), "of_day": F.hour("hour"), "weekday": F.dayofweek("hour")})
    mean = seen.agg(F.avg("calls").alias("mean"))

    def busyness(of: str) -> DataFrame:
        return seen.groupBy(of).agg(F.avg("calls").alias("rate")).crossJoin(F.broadcast(mean)).select(
            of, (F.col("rate") / F.col("mean")).alias(f"{of}_factor"))

    levels = seen.groupBy("city").agg((F.sum(F.col("weight") * F.col("calls")) / F.sum("weight")).alias("level"),
                                      F.avg("calls").alias("rate"))
    own = seen.groupBy("city", "of_day").agg(F.sum("calls").alias("own"), F.count(F.lit(1)).alias("hours"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1)))
    rows = (hourly.select("city").distinct().select("city", ahead.alias("k"))
            .select("city", F.timestamp_seconds(F.lit(start) + F.col("k") * 3600).alias("hour"))
            .withColumns({"of_day": F.hour("hour"), "weekday": F.dayofweek("hour")})
            .join(levels, "city", "left").join(own, ["city", "of_day"], "left")
            .join(busyness("of_day"), "of_day", "left").join(busyness("weekday"), "weekday", "left"))
    usual = F.coalesce("of_day_factor", F.lit(1.0))
    departs = (F.col("own") + pseudo_calls) / (F.col("rate") * usual * F.col("hours") + pseudo_calls)
    forecast = F.col("level") * usual * F.coalesce("weekday_factor", F.lit(1.0)) * F.coalesce(departs, F.lit(1.0))
    return rows.select("city", "hour", F.coalesce(forecast, F.lit(0.0)).alias("forecast"))
