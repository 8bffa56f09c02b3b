"""Temperature forecasts from each city's recent level and its usual course over the day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.timeutil import to_instant, ts_lit, utc_day

#: Readings that the course of all cities counts for in the course of one.
SHARED_WEIGHT = 20.0
#: Temperatures beyond this are taken as this (deg C).
EXTREME_C = 100.0


def forecast_temperature(readings: DataFrame, as_of: str | datetime, hours: int = 24) -> DataFrame:
    """``(city, hour, temperature_c)``: a forecast for each of the ``hours`` from ``as_of`` on.

    Learned from readings before ``as_of`` with a city and a finite temperature.  A city's course over
    the day is its mean deviation per hour of the day, drawn towards that of all cities while it has
    few readings.  Its level is the mean of what the course leaves, in which a day counts less the
    older it is.  All of it starts from sums per city, day and hour, however many readings there are.
    """
    start = to_instant(as_of)
    degrees = F.greatest(F.lit(-EXTREME_C), F.least(F.lit(EXTREME_C), "temperature_c"))
    known = readings.where((F.col("timestamp") < ts_lit(start)) & F.col("city").isNotNull() & (F.abs("temperature_c") < float("inf")))
    age = F.date_diff(F.lit(start.date()), utc_day(F.col("timestamp")))
    of_day = F.pmod(F.floor(F.unix_micros("timestamp") / 3_600_000_000), F.lit(24)).cast("int")
    sums = known.groupBy("city", age.alias("age"), of_day.alias("of_day")).agg(
        F.count("*").alias("n"), F.sum(degrees.cast("decimal(20,6)")).cast("double").alias("total"))

    means = sums.groupBy("city").agg((F.sum("total") / F.sum("n")).alias("mean"))
    by_hour = (sums.groupBy("city", "of_day").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).join(means, "city")
               .select("city", "of_day", "n", (F.col("total") - F.col("n") * F.col("mean")).alias("above")))
    shared = by_hour.groupBy("of_day").agg((F.sum("above") / F.sum("n")).alias("usual"))
    # Every city gets all hours of the day, also those that nobody has measured yet.
    each_hour = means.select("city", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"))
    course = (each_hour.join(F.broadcast(shared), "of_day", "left").join(by_hour, ["city", "of_day"], "left")
              .select("city", "of_day", ((F.coalesce("above", F.lit(0.0)) + SHARED_WEIGHT * F.coalesce("usual", F.lit(0.0)))
                                         / (F.coalesce("n", F.lit(0)) + SHARED_WEIGHT)).alias("course")))
    weight = 1 / F.pow(F.col("age") + 1.0, F.lit(2.0))
    level = (sums.join(course, ["city", "of_day"]).groupBy("city")
             .agg((F.sum(weight * (F.col("total") - F.col("n") * F.col("course"))) / F.sum(weight * F.col("n"))).alias("level")))
    first = int(start.timestamp())
    ahead = level.withColumn("second", F.explode(F.sequence(F.lit(first), F.lit(first + 3600 * (hours - 1)), F.lit(3600))))
    return (ahead.withColumn("of_day", F.pmod(F.floor(F.col("second") / 3600), F.lit(24)).cast("int")).join(course, ["city", "of_day"])
            .select("city", F.timestamp_seconds("second").alias("hour"), F.round(F.col("level") + F.col("course"), 3).alias("temperature_c")))
