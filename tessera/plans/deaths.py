"""Death registrations from an open-data register API.

Input: ``death_register_pages``, one row per page request with its raw
reply (``status``, ``body``). Good pages are parsed against a declared
schema on the executors, their records are exploded into typed rows, and
repeats across pages collapse to one row per record id. All yearly
measures are computed after aggregation, so the ordered windows only see
one row per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.register import (LOCATION_FIELD, MONTH_FIELD, PAGE, RECORD_ID, TOTAL_FIELD, YEAR_FIELD,
                                        lenient_integer, month_number, strict_integer)
from tessera.operators.latest import latest_per_key
from tessera.session import new_run_dir
from tessera.sources.sinks import read_latest, write_version
from tessera.sources.tables import read_table

RECORD_COLUMNS = ["record_id", "year", "month_label", "month_name", "location", "total"]


def parsed_pages(pages: DataFrame, *more: str) -> DataFrame:
    """Pages with their parsed body, and ``more`` of their own columns."""
    parsed = F.from_json("body", PAGE)
    return pages.select("page_id", "fetched_at", "status", "body", *more, parsed.alias("page"))


def page_reason() -> F.Column:
    """Why a page cannot be used, or NULL for a good page."""
    return (F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_status"))
             .when(F.col("body").isNull(), F.lit("no_body"))
             .when(F.json_object_keys("body").isNull(), F.lit("bad_json"))
             .when(~F.coalesce(F.col("page.success"), F.lit(False)), F.lit("not_success"))
             .when(F.col("page.result.records").isNull(), F.lit("no_records")))


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages set aside, with page_id and reason."""
    p = parsed_pages(pages).withColumn("reason", page_reason())
    return p.where(F.col("reason").isNotNull()).select("page_id", "status", "reason")


def flatten_records(pages: DataFrame) -> DataFrame:
    """One typed row per register record; a repeated record keeps the copy of the latest page.

    The year must be a whole number: any other text fails the job.
    """
    p = parsed_pages(pages).where(page_reason().isNull())
    rec = p.select("page_id", "fetched_at", F.explode("page.result.records").alias("r"))
    month_text = F.col(f"r.`{MONTH_FIELD}`")
    typed = rec.select(
        F.col(f"r.`{RECORD_ID}`").alias("record_id"),
        strict_integer(F.col(f"r.`{YEAR_FIELD}`"), "year").cast("int").alias("year"),
        F.substring_index(month_text, "/", 1).alias("month_label"),
        month_text.alias("month_name"),
        F.col(f"r.`{LOCATION_FIELD}`").alias("location"),
        lenient_integer(F.col(f"r.`{TOTAL_FIELD}`")).alias("total"),
        "fetched_at", "page_id")
    return latest_per_key(typed, ["record_id"], ["fetched_at", "page_id"]).select(*RECORD_COLUMNS)


def write_records(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """Replace the records table (a new version per run) and set bad pages aside."""
    write_version(page_rejects(pages), f"{out_dir}/death_register_rejects")
    version = write_version(flatten_records(pages), f"{out_dir}/death_records")
    return read_latest(spark, f"{out_dir}/death_records", version)


def _total0() -> F.Column:
    return F.coalesce(F.col("total"), F.lit(0))


def yearly_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("year").agg(F.sum(_total0()).cast("long").alias("total"))


def yearly_summary(records: DataFrame, window: int = 5, rolling_after: int = 1944) -> DataFrame:
    """Per year: total, trailing mean of present years after ``rolling_after``, running total, peak month.

    The mean covers rows (present years), not calendar years, and is
    rounded half-to-even. The peak month is the month label with the
    largest sum; ties go to the smallest label in binary order.
    """
    yearly = yearly_totals(records)
    by_month = records.groupBy("year", "month_label").agg(F.sum(_total0()).cast("long").alias("m_total"))
    peak = by_month.groupBy("year").agg(
        F.min_by(F.struct("month_label", "m_total"), F.struct((-F.col("m_total")).alias("neg"), "month_label"))
        .alias("peak"))
    out = yearly.join(peak, "year", "left")
    # One row per year: the unpartitioned windows below run on a tiny table.
    by_year = Window.orderBy("year")
    out = out.withColumn("total_deaths_since_1940", F.sum("total").over(
        by_year.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"))
    eligible = F.col("year") > F.lit(rolling_after)
    w = Window.partitionBy(eligible).orderBy("year").rowsBetween(-(window - 1), Window.currentRow)
    mean = F.when(eligible & (F.count(F.lit(1)).over(w) >= window), F.avg(F.col("total").cast("double")).over(w))
    return out.select(
        "year", "total",
        F.bround(mean, 2).cast("decimal(10,2)").alias("five_year_rolling_average"),
        "total_deaths_since_1940",
        F.col("peak.month_label").alias("month_with_most_deaths"),
        F.col("peak.m_total").cast("long").alias("number_of_deaths_in_month"))


def monthly_totals(records: DataFrame) -> DataFrame:
    """Deaths, records and distinct locations per year and calendar month."""
    return records.groupBy("year", month_number(F.col("month_label")).alias("month")).agg(
        F.sum(_total0()).cast("long").alias("total"), F.count(F.lit(1)).alias("records"),
        F.count_distinct("location").alias("locations"))


def location_yearly_share(records: DataFrame) -> DataFrame:
    """Deaths per location and year with the year's total and the location's share."""
    per = records.groupBy("location", "year").agg(F.sum(_total0()).cast("long").alias("total"))
    per = per.withColumn("year_total", F.sum("total").over(Window.partitionBy("year")).cast("long"))
    return per.withColumn("share", F.when(F.col("year_total") != 0, F.col("total") / F.col("year_total")))


def missing_periods(records: DataFrame, first_year: int = 1940, last_year: int = 2025) -> DataFrame:
    """Year-months in range for which a reporting location has no record.

    Each location expands to its own year-month grid with generators (no
    join of locations with a calendar), and the months present are removed
    with an anti join.
    """
    locations = records.select("location").distinct()
    grid = (locations.withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
                     .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    present = (records.select("location", F.col("year"), month_number(F.col("month_label")).alias("month"))
                      .where(F.col("month").isNotNull()).distinct())
    return grid.join(present, [grid["location"].eqNullSafe(present["location"]),
                               grid["year"] == present["year"], grid["month"] == present["month"]], "left_anti") \
               .select("location", F.col("year").cast("int"), F.col("month").cast("int"))


def month_seasonality(records: DataFrame) -> DataFrame:
    """Mean deaths per calendar month across years, months ranked from the deadliest."""
    per = (records.withColumn("month", month_number(F.col("month_label"))).where(F.col("month").isNotNull())
                  .groupBy("year", "month").agg(F.sum(_total0()).alias("t")))
    months = per.groupBy("month").agg(F.count(F.lit(1)).alias("years"), F.avg(F.col("t").cast("double")).alias("mean_total"))
    # At most twelve rows reach this global rank.
    return months.withColumn("month_rank", F.rank().over(Window.orderBy(F.col("mean_total").desc())).cast("int"))


def year_over_year(records: DataFrame) -> DataFrame:
    """Each present year's total against the nearest earlier present year."""
    yearly = yearly_totals(records)
    w = Window.orderBy("year")
    out = yearly.select("year", "total", F.lag("year").over(w).alias("previous_year"),
                        F.lag("total").over(w).alias("previous_total"))
    change = F.col("total") - F.col("previous_total")
    return out.select("year", "total", F.col("previous_year").cast("int"), F.col("previous_total").cast("long"),
                      change.cast("long").alias("change"),
                      F.when(F.col("previous_total") != 0, F.lit(100.0) * change / F.col("previous_total"))
                      .alias("change_pct"))


# ---------------------------------------------------------------- jobs on a data folder

def pages(spark, data_dir):
    return read_table(spark, data_dir, "death_register_pages")


def records(spark, data_dir):
    return flatten_records(pages(spark, data_dir))


def run_records_flatten(spark, data_dir, out_dir: str | None = None):
    out_dir = out_dir or new_run_dir(spark, "death_records_flatten")
    return write_records(spark, pages(spark, data_dir), out_dir)


def run_yearly_summary(spark, data_dir, out_dir: str | None = None):
    """Replace the yearly summary table (a new version per run) and return it."""
    out_dir = out_dir or new_run_dir(spark, "death_yearly_summary")
    version = write_version(yearly_summary(records(spark, data_dir)), f"{out_dir}/death_yearly_summary")
    return read_latest(spark, f"{out_dir}/death_yearly_summary", version)


def run_monthly_totals(spark, data_dir):
    return monthly_totals(records(spark, data_dir))


def run_location_yearly_share(spark, data_dir):
    return location_yearly_share(records(spark, data_dir))


def run_missing_periods(spark, data_dir):
    return missing_periods(records(spark, data_dir))


def run_month_seasonality(spark, data_dir):
    return month_seasonality(records(spark, data_dir))


def run_year_over_year(spark, data_dir):
    return year_over_year(records(spark, data_dir))
