"""Daily demand forecast for the best-selling bakery articles.

Model: for each article and weekday, the mean demand of that weekday over
the whole history, recent weeks weighing most. Bakery demand is strongly
weekly (few sales on Wednesdays, busy weekends) and drifts slowly.
Everything runs as grouped Spark aggregates over gap-filled series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import iso_weekday
from tessera.functions.text import normalized
from tessera.sources.tables import read_table

HORIZON = 14
TOP = 20
HALF_LIFE_WEEKS = 4


def daily_demand(sales: DataFrame) -> DataFrame:
    """Units per normalised article and sale date, repeats and returns included."""
    return (sales.where(F.col("article").isNotNull() & F.col("sale_date").isNotNull())
                 .groupBy(normalized("article").alias("article"), "sale_date")
                 .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity")))


def top_articles(daily: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` articles by total units, ties by name ascending."""
    totals = daily.groupBy("article").agg(F.sum("quantity").alias("total"))
    w = Window.orderBy(F.col("total").desc(), F.col("article"))
    return totals.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= top).select("article")


def demand_series(daily: DataFrame, articles: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Dense daily series of the given articles from ``first`` to ``last``, 0 on idle dates."""
    spine = articles.select("article", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sale_date"))
    return (spine.join(daily, ["article", "sale_date"], "left")
                 .select("article", "sale_date", F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity")))


def weekday_profile(history: DataFrame, half_life: int = HALF_LIFE_WEEKS) -> DataFrame:
    """Mean units per article and weekday over the whole history; a week counts half as much ``half_life`` weeks later."""
    weight = F.pow(F.lit(2.0), F.datediff("sale_date", F.lit(dt.date(2020, 1, 1))) / (7.0 * half_life))
    return history.groupBy("article", iso_weekday("sale_date").alias("weekday")).agg((F.sum(weight * F.col("quantity")) / F.sum(weight)).alias("level"))


def predict(history: DataFrame, articles: DataFrame, start: dt.date, horizon: int, half_life: int = HALF_LIFE_WEEKS) -> DataFrame:
    """Forecast ``horizon`` dates from ``start`` for each article; never below zero."""
    days = articles.select("article", F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=horizon - 1))))
                           .alias("forecast_date"))
    days = days.withColumn("weekday", iso_weekday("forecast_date"))
    profile = weekday_profile(history, half_life)
    return (days.join(profile, ["article", "weekday"], "left")
                .select("article", "forecast_date",
                        F.greatest(F.coalesce("level", F.lit(0.0)), F.lit(0.0)).alias("predicted_quantity")))


def _bounds(sales: DataFrame) -> tuple[dt.date, dt.date] | None:
    row = sales.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).first()
    return None if row is None or row["lo"] is None else (row["lo"], row["hi"])


def demand_forecast(sales: DataFrame, horizon: int = HORIZON, top: int = TOP, half_life: int = HALF_LIFE_WEEKS) -> DataFrame:
    """One row per top article and each of the ``horizon`` dates after the last sale date."""
    daily = daily_demand(sales)
    bounds = _bounds(sales)
    articles = top_articles(daily, top)
    if bounds is None:
        return predict(daily.select("article", "sale_date", "quantity"), articles, dt.date(1970, 1, 1), 0, half_life)
    first, last = bounds
    series = demand_series(daily, articles, first, last)
    return predict(series, articles, last + dt.timedelta(days=1), horizon, half_life)


def holdout_errors(sales: DataFrame, holdout: int = 28, top: int = TOP, half_life: int = HALF_LIFE_WEEKS) -> tuple[float, float]:
    """(model MAE, seasonal-naive MAE) when the last ``holdout`` dates are held out.

    The naive forecast repeats each article's actual demand from seven days earlier.
    """
    daily = daily_demand(sales)
    first, last = _bounds(sales)
    articles = top_articles(daily, top)
    series = demand_series(daily, articles, first, last)
    cut = last - dt.timedelta(days=holdout - 1)
    history = series.where(F.col("sale_date") < F.lit(cut))
    forecast = predict(history, articles, cut, holdout, half_life)
    actual = series.where(F.col("sale_date") >= F.lit(cut)).withColumnRenamed("sale_date", "forecast_date")
    week_before = series.select("article", F.date_add("sale_date", 7).alias("forecast_date"),
                                F.col("quantity").alias("naive"))
    scored = actual.join(forecast, ["article", "forecast_date"]).join(week_before, ["article", "forecast_date"])
    row = scored.agg(F.avg(F.abs(F.col("predicted_quantity") - F.col("quantity"))).alias("model"),
                     F.avg(F.abs(F.col("naive") - F.col("quantity"))).alias("naive")).first()
    return float(row["model"]), float(row["naive"])


def run_demand_forecast(spark, data_dir):
    return demand_forecast(read_table(spark, data_dir, "bakery_receipts"))
