"""Forecast deaths per location and month for the year after the last known month, with a range.

A month's deaths are a location's level times the month's season. The level is a
straight line through the location's past months, freed from their season; a month
counts half as much ``HALF_LIFE`` years later. The range comes from how far
the last years lay from their lines, in units that grow with the square root
of the expected number, as the spread of counts does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.register import month_number
from tessera.plans import deaths

HALF_LIFE = 8
RANGE = (0.05, 0.95)
RANGE_YEARS = 15
LEAST_MONTHS = 36


def monthly_deaths(records: DataFrame) -> DataFrame:
    """Deaths per location and month; ``at`` counts months since year 0."""
    known = records.select("location", "year", month_number(F.col("month_label")).alias("month"), "total").dropna()
    return known.groupBy("location", (F.col("year") * 12 + F.col("month") - 1).cast("int").alias("at")).agg(F.sum("total").cast("double").alias("deaths"))


def forecast(monthly: DataFrame, months: int = 12) -> DataFrame:
    """``predicted`` deaths with ``low`` and ``high`` for every location and each of the ``months`` after the last one known.

    A location with under ``LEAST_MONTHS`` months keeps its level. No history gives no rows.
    """
    last = monthly.agg(F.max("at")).scalar()
    year, month = F.floor(F.col("at") / 12), F.col("at") % 12
    # How a month compares with the mean of its location's year, over all locations and years: twelve numbers.
    mean = F.avg("deaths").over(Window.partitionBy("location", year))
    season = monthly.select(month.alias("month"), "deaths", mean.alias("mean")).groupBy("month").agg((F.sum("deaths") / F.nullif(F.sum("mean"), F.lit(0.0))).alias("season")).where("season > 0")
    in_season = lambda rows: rows.withColumn("month", month).join(season, "month", "left").fillna(1.0, ["season"])
    past = in_season(monthly.withColumn("last", last))
    past = past.select("location", "last", "season", "deaths", (F.col("at") - F.col("last")).cast("double").alias("x"), (F.col("deaths") / F.col("season")).alias("y"))
    weight = F.pow(F.lit(0.5), -F.col("x") / (12 * HALF_LIFE))
    sums = past.groupBy("location", "last").agg(F.count("*").alias("n"), F.sum(weight).alias("w"), *[
        (F.sum(weight * value) / F.sum(weight)).alias(name)
        for name, value in (("x1", F.col("x")), ("y1", F.col("y")), ("xx", F.col("x") * F.col("x")), ("xy", F.col("x") * F.col("y")))])
    spread = F.col("xx") - F.col("x1") * F.col("x1")
    slope = F.when((F.col("n") >= LEAST_MONTHS) & (spread > 0), (F.col("xy") - F.col("x1") * F.col("y1")) / spread).otherwise(0.0)
    lines = sums.select("location", "last", slope.alias("slope"), (F.col("y1") - slope * F.col("x1")).alias("level"))
    expected = F.greatest(F.lit(0.0), (F.col("level") + F.col("slope") * F.col("x")) * F.col("season"))

    recent = past.where(F.col("x") > -12 * RANGE_YEARS).drop("last").join(lines, "location").withColumn("expected", expected)
    off = (F.col("deaths") - F.col("expected")) / F.sqrt(F.greatest("expected", F.lit(1.0)))
    bounds = recent.agg(F.percentile_approx(off, list(RANGE), 10000)).scalar()
    ahead = lines.withColumn("x", F.explode(F.sequence(F.lit(1), F.lit(months)))).withColumn("at", F.col("last") + F.col("x"))
    ahead = in_season(ahead).withColumns({"predicted": expected, "off": bounds})
    edge = lambda i: F.col("predicted") + F.col("off")[i] * F.sqrt(F.greatest("predicted", F.lit(1.0)))
    return ahead.select("location", year.cast("int").alias("year"), (F.col("month") + 1).cast("int").alias("month"), "predicted",
                        F.greatest(F.lit(0.0), F.least("predicted", edge(0))).alias("low"), F.greatest("predicted", edge(1)).alias("high"))


def run_location_forecast(spark, data_dir):
    return forecast(monthly_deaths(deaths.records(spark, data_dir)))
