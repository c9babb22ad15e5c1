"""Bakery till receipts: sales rankings, baskets, series and data-quality audits.

Input: ``bakery_receipts``, one row per till line with ``sale_date``,
``sale_time`` (``HH:mm:ss`` text), ``ticket_number``, ``article``,
``quantity``, ``unit_price`` (decimal euros) and ``sale_datetime``.
The table is read as it is: repeats, returns and NULLs count unless a job
says otherwise. Revenue is ``quantity * unit_price`` in exact decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import hour_of_time_text, iso_weekday, month_start
from tessera.functions.text import PLACEHOLDER_ARTICLE, basket_article, case_blind_rtrim, normalized, text_equals_collated
from tessera.operators import audit, baskets
from tessera.operators.gapfill import date_spine, fill_dates
from tessera.operators.ranking import top_k_with_ties, with_rank
from tessera.operators.windows import running_sum, trailing_mean
from tessera.session import new_run_dir
from tessera.sources.sinks import write_version
from tessera.sources.tables import read_table

COLUMNS = ["sale_date", "sale_time", "ticket_number", "article", "quantity", "unit_price", "sale_datetime"]
MONEY = "decimal(38,2)"


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bakery_receipts")


def line_revenue() -> F.Column:
    """Revenue of a line; NULL when quantity or price is missing."""
    return F.col("quantity") * F.col("unit_price")


def _sum0(c, dtype: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


# ---------------------------------------------------------------- rankings

def monthly_top_articles(sales: DataFrame, k: int = 3) -> DataFrame:
    """Per year and month, the ``k`` articles with the most units, ties kept.

    Articles compare exactly. The window only sees the monthly aggregate,
    one row per month and article, partitioned by month.
    """
    monthly = (sales.groupBy(F.year("sale_date").cast("int").alias("year"),
                             F.month("sale_date").cast("int").alias("month"), "article")
                    .agg(F.sum("quantity").cast("long").alias("quantity"),
                         F.sum(line_revenue()).cast(MONEY).alias("revenue")))
    ranked = top_k_with_ties(monthly, ["year", "month"], [F.col("quantity").desc_nulls_last()], k,
                             "highest_quantity")
    return ranked.orderBy("year", "month", "highest_quantity")


def large_baskets(sales: DataFrame, year: int = 2021, month: int = 12, min_articles: int = 5) -> DataFrame:
    """Tickets of one month holding at least ``min_articles`` distinct articles (compared exactly).

    The month is a half-open date range, which the Parquet scan can push down.
    """
    start = dt.date(year, month, 1)
    end = dt.date(year + month // 12, month % 12 + 1, 1)
    in_month = sales.where((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end)))
    return (in_month.groupBy("ticket_number")
                    .agg(F.count_distinct("article").alias("number_of_articles"))
                    .where(F.col("number_of_articles") >= F.lit(min_articles)))


def peak_hour(sales: DataFrame, article: str = "Traditional Baguette", month: int = 7) -> DataFrame:
    """The hour(s) of day in which ``article`` sells the most units in ``month``, over all years.

    The article matches case-blind and trailing-blank-blind. At most 25
    hourly groups reach the global rank.
    """
    hits = sales.where(text_equals_collated("article", article) & (F.month("sale_date") == F.lit(month)))
    hourly = hits.groupBy(hour_of_time_text("sale_time").alias("hour_of_day")).agg(F.sum("quantity").alias("q"))
    ranked = with_rank(hourly, [], [F.col("q").desc_nulls_last()], "_rank")
    return ranked.where(F.col("_rank") == 1).select("hour_of_day")


def receipts_by_quantity(sales: DataFrame) -> DataFrame:
    """Every line, largest quantity first, NULL quantities last (a range-partitioned global sort).

    Most lines share a handful of quantities (1, 2, ...), so sorting on the
    quantity alone would send each such value to a single range partition.
    The order among equal quantities is free, so the other columns follow
    as tie-breakers: the range partitioner can then split a common quantity
    across many tasks.
    """
    ties = [F.col(c).asc_nulls_last() for c in ["sale_date", "ticket_number", "sale_time", "article", "unit_price"]]
    return sales.select(*COLUMNS).orderBy(F.col("quantity").desc_nulls_last(), *ties)


# ---------------------------------------------------------------- audits

def null_rows(sales: DataFrame) -> DataFrame:
    return audit.null_rows(sales.select(*COLUMNS))


def duplicate_groups(sales: DataFrame) -> DataFrame:
    return audit.duplicate_groups(sales.select(*COLUMNS), COLUMNS, "row_count")


def numeric_profile(sales: DataFrame) -> DataFrame:
    """Mean, max and min of quantity and unit price in one scan; the mean is never truncated."""
    return sales.agg(
        F.avg(F.col("quantity").cast("double")).alias("average_quantity"),
        F.max("quantity").alias("max_quantity"), F.min("quantity").alias("min_quantity"),
        F.avg(F.col("unit_price").cast("double")).alias("average_unit_price"),
        F.max("unit_price").alias("max_unit_price"), F.min("unit_price").alias("min_unit_price"))


def nonpositive_quantity(sales: DataFrame) -> DataFrame:
    return sales.select(*COLUMNS).where(F.col("quantity") <= 0)


def zero_price(sales: DataFrame) -> DataFrame:
    return sales.select(*COLUMNS).where(F.col("unit_price") == 0)


QUALITY_CHECKS = ["null_rows", "duplicate_groups", "duplicate_extra_rows", "nonpositive_quantity",
                  "zero_price", "null_price"]


def quality_report(sales: DataFrame) -> DataFrame:
    """All six audit counts from one shuffle.

    Rows are grouped by all seven columns (map-side combined). Every check
    is a function of the row's values, so each group contributes its count
    to the checks it fails; one final aggregate then yields all six numbers.
    """
    groups = sales.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    totals = groups.agg(
        F.sum(F.when(audit.any_null(COLUMNS), n).otherwise(0)).alias("null_rows"),
        F.count_if(n > 1).alias("duplicate_groups"),
        F.sum(F.when(n > 1, n - 1).otherwise(0)).alias("duplicate_extra_rows"),
        F.sum(F.when(F.col("quantity") <= 0, n).otherwise(0)).alias("nonpositive_quantity"),
        F.sum(F.when(F.col("unit_price") == 0, n).otherwise(0)).alias("zero_price"),
        F.sum(F.when(F.col("unit_price").isNull(), n).otherwise(0)).alias("null_price"))
    pairs = F.array(*[F.struct(F.lit(c).alias("check_name"),
                               F.coalesce(F.col(c), F.lit(0)).cast("long").alias("row_count"))
                      for c in QUALITY_CHECKS])
    return totals.select(F.inline(pairs))


def checked_receipts(sales: DataFrame) -> DataFrame:
    """Distinct receipt rows with ``reason`` (NULL when clean) and ``outcome``.

    Exact repeats collapse first. A distinct row is quarantined for the
    first failing check: a NULL in any column, quantity <= 0,
    unit_price <= 0, or the placeholder article. Clean rows get their
    article trimmed and upper-cased; quarantined rows keep it as found.
    """
    distinct = sales.select(*COLUMNS).distinct()
    reason = (F.when(audit.any_null(COLUMNS), F.lit("null_value"))
               .when(F.col("quantity") <= 0, F.lit("nonpositive_quantity"))
               .when(F.col("unit_price") <= 0, F.lit("nonpositive_price"))
               .when(F.trim("article") == F.lit(PLACEHOLDER_ARTICLE), F.lit("placeholder_article")))
    tagged = distinct.withColumn("reason", reason)
    is_clean = F.col("reason").isNull()
    return tagged.select(
        *[F.when(is_clean, normalized("article")).otherwise(F.col("article")).alias("article") if c == "article"
          else F.col(c) for c in COLUMNS],
        "reason", F.when(is_clean, F.lit("clean")).otherwise(F.lit("quarantined")).alias("outcome"))


def clean_receipts(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``); see ``checked_receipts``."""
    checked = checked_receipts(sales)
    clean = checked.where(F.col("outcome") == "clean").select(*COLUMNS)
    quarantine = checked.where(F.col("outcome") == "quarantined").select(*COLUMNS, "reason")
    return clean, quarantine


def write_clean_receipts(spark: SparkSession, sales: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean rows and the quarantined rows (with reasons) in one pass; return the clean table.

    Both outcomes come from one shuffle (the de-duplication) and one write,
    partitioned by ``outcome``: ``outcome=clean`` is the clean table and
    ``outcome=quarantined`` the quarantine, each a new version per run.
    """
    table = f"{out_dir}/bakery_receipts_checked"
    checked = checked_receipts(sales)
    version = write_version(checked, table, partition_by=["outcome"])
    stored = spark.read.schema(checked.schema).parquet(f"{table}/version={version}")
    return stored.where(F.col("outcome") == "clean").select(*COLUMNS)


# ---------------------------------------------------------------- tickets and baskets

def ticket_summary(sales: DataFrame) -> DataFrame:
    """One row per ticket: first time, lines, distinct articles, units and revenue."""
    return sales.groupBy("ticket_number").agg(
        F.min("sale_datetime").alias("sale_datetime"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("article").alias("articles"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(line_revenue()).cast(MONEY).alias("revenue"))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """How many tickets hold 0, 1, 2, ... distinct normalised articles, and their share."""
    per_ticket = (sales.where(F.col("ticket_number").isNotNull())
                       .groupBy("ticket_number")
                       .agg(F.count_distinct(normalized("article")).cast("int").alias("size")))
    sizes = per_ticket.groupBy("size").agg(F.count(F.lit(1)).alias("tickets"))
    # One row per basket size: the total over this small table is one partition.
    total = F.sum("tickets").over(Window.partitionBy())
    return sizes.select("size", "tickets", (F.col("tickets") / total).alias("share"))


def _basket_rows(sales: DataFrame) -> DataFrame:
    """Baskets of real tickets: a line without a ticket number belongs to no basket."""
    lines = sales.where(F.col("ticket_number").isNotNull()).withColumn("_item", basket_article("article"))
    return baskets.baskets(lines, "ticket_number", "_item")


def article_pairs(sales: DataFrame) -> DataFrame:
    """Support, confidence and lift for every pair of articles bought on one ticket."""
    return baskets.pair_statistics(_basket_rows(sales))


def frequent_itemsets(sales: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every article set bought together on at least ``min_support`` of the tickets."""
    return baskets.frequent_itemsets(_basket_rows(sales), min_support)


# ---------------------------------------------------------------- series

def daily_revenue(sales: DataFrame) -> DataFrame:
    """Tickets, lines, units and revenue for every date between the first and last sale."""
    dated = sales.where(F.col("sale_date").isNotNull())
    daily = dated.groupBy("sale_date").agg(
        F.count_distinct("ticket_number").alias("tickets"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum(line_revenue()).cast(MONEY).alias("revenue"))
    return fill_dates(daily, date_spine(dated, "sale_date"), "sale_date",
                      {"tickets": 0, "lines": 0, "quantity": 0, "revenue": 0})


def weekday_hour_profile(sales: DataFrame) -> DataFrame:
    """Tickets, units and revenue by ISO weekday (1 = Monday) and hour of day."""
    timed = sales.withColumn("hour", hour_of_time_text("sale_time")).where(
        F.col("sale_date").isNotNull() & F.col("hour").isNotNull())
    return timed.groupBy(iso_weekday("sale_date").alias("weekday"), "hour").agg(
        F.count_distinct("ticket_number").alias("tickets"),
        _sum0("quantity", "long").alias("quantity"),
        _sum0(line_revenue(), MONEY).alias("revenue"))


def ticket_value_by_weekday_hour(sales: DataFrame) -> DataFrame:
    """Mean ticket value, basket size and units by ISO weekday and hour of the ticket, for staffing.

    Each ticket (non-NULL number) is reduced to one row first: its earliest
    ``sale_datetime``, net value (returns subtract), distinct normalised
    articles and units. Tickets with no known time are left out. Means are
    exact totals divided by the ticket count, so they do not depend on the
    order in which partitions are combined.
    """
    tickets = (sales.where(F.col("ticket_number").isNotNull())
                    .groupBy("ticket_number")
                    .agg(F.min("sale_datetime").alias("_at"),
                         _sum0(line_revenue(), MONEY).alias("_value"),
                         F.count_distinct(normalized("article")).alias("_size"),
                         _sum0("quantity", "long").alias("_units"))
                    .where(F.col("_at").isNotNull()))
    per = tickets.groupBy(iso_weekday(F.to_date("_at")).alias("weekday"), F.hour("_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("_value").cast(MONEY).alias("total_value"),
        F.sum("_size").alias("_sizes"),
        F.sum("_units").alias("_units"))
    n = F.col("tickets").cast("double")
    return per.select("weekday", "hour", "tickets", "total_value",
                      (F.col("total_value").cast("double") / n).alias("mean_ticket_value"),
                      (F.col("_sizes").cast("double") / n).alias("mean_basket_size"),
                      (F.col("_units").cast("double") / n).alias("mean_units"))


def article_running_revenue(sales: DataFrame) -> DataFrame:
    """Monthly units and revenue per normalised article, with cumulative revenue to date."""
    monthly = (sales.where(F.col("sale_date").isNotNull())
                    .groupBy(normalized("article").alias("article"), month_start("sale_date").alias("month"))
                    .agg(_sum0("quantity", "long").alias("quantity"), _sum0(line_revenue(), MONEY).alias("revenue")))
    out = running_sum(monthly, "revenue", ["article"], [F.col("month")], "cumulative_revenue")
    return out.withColumn("cumulative_revenue", F.col("cumulative_revenue").cast(MONEY))


def article_rolling_quantity(sales: DataFrame, days: int = 7) -> DataFrame:
    """Daily units per normalised article with a trailing mean over its last ``days`` sale days."""
    daily = (sales.where(F.col("sale_date").isNotNull() & F.col("article").isNotNull())
                  .groupBy(normalized("article").alias("article"), "sale_date")
                  .agg(_sum0("quantity", "long").alias("quantity")))
    out = trailing_mean(daily, F.col("quantity").cast("double"), ["article"], [F.col("sale_date")], days,
                        f"rolling_mean_{days}")
    return out.select("article", "sale_date", "quantity", f"rolling_mean_{days}")


def price_history(sales: DataFrame) -> DataFrame:
    """Each price a normalised article sold at, first and last day seen, and its order of appearance."""
    priced = (sales.where(F.col("article").isNotNull() & F.col("unit_price").isNotNull()
                          & F.col("sale_date").isNotNull())
                   .groupBy(normalized("article").alias("article"), "unit_price")
                   .agg(F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
                        F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("article").orderBy("first_date", "unit_price")
    return priced.withColumn("price_rank", F.row_number().over(w).cast("int"))


def article_spelling_variants(sales: DataFrame) -> DataFrame:
    """Stored spellings of articles that the case-blind, trailing-blank-blind comparison merges."""
    spellings = (sales.where(F.col("article").isNotNull())
                      .groupBy(F.col("article").alias("spelling")).agg(F.count(F.lit(1)).alias("lines"))
                      .withColumn("canonical", case_blind_rtrim("spelling")))
    # One row per stored spelling: the per-canonical count runs on this small aggregate.
    n = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return spellings.withColumn("_n", n).where(F.col("_n") >= 2).select("canonical", "spelling", "lines")


# ---------------------------------------------------------------- sketches

def distinct_tickets_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and a HyperLogLog++ estimate of distinct tickets per month (mergeable, map-side)."""
    return (sales.where(F.col("sale_date").isNotNull())
                 .groupBy(month_start("sale_date").alias("month"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.approx_count_distinct("ticket_number", rsd).alias("tickets")))


def ticket_value_quantiles_approx(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact ticket count and approximate median and 90th percentile ticket value per month.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per
    month, so no month's values are gathered in one place; its rank error
    is at most ``1 / accuracy`` of the month's tickets.
    """
    values = (sales.groupBy("ticket_number")
                   .agg(F.sum(line_revenue()).alias("value"), F.min("sale_date").alias("first_day"))
                   .where(F.col("value").isNotNull() & F.col("first_day").isNotNull()))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (values.groupBy(month_start("first_day").alias("month"))
                  .agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q"))
                  .select("month", "tickets", F.col("_q")[0].cast(MONEY).alias("p50"),
                          F.col("_q")[1].cast(MONEY).alias("p90")))


def heavy_hitter_articles(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Articles (compared exactly) making up more than ``share`` of all lines.

    The per-article counts are exact: a grouped count combines map-side, so
    each mapper ships one row per article it saw, which is as small as a
    frequency sketch and needs no error allowance.
    """
    counts = sales.groupBy("article").agg(F.count(F.lit(1)).alias("lines"))
    total = sales.count()
    return counts.where(F.col("lines") > F.lit(share * total)).select("article", "lines")


# ---------------------------------------------------------------- jobs on a data folder

def run_receipts_by_quantity(spark, data_dir):
    return receipts_by_quantity(receipts(spark, data_dir))


def run_monthly_top_articles(spark, data_dir):
    return monthly_top_articles(receipts(spark, data_dir))


def run_large_baskets(spark, data_dir):
    return large_baskets(receipts(spark, data_dir))


def run_peak_hour(spark, data_dir):
    return peak_hour(receipts(spark, data_dir))


def run_null_rows(spark, data_dir):
    return null_rows(receipts(spark, data_dir))


def run_duplicate_groups(spark, data_dir):
    return duplicate_groups(receipts(spark, data_dir))


def run_numeric_profile(spark, data_dir):
    return numeric_profile(receipts(spark, data_dir))


def run_nonpositive_quantity(spark, data_dir):
    return nonpositive_quantity(receipts(spark, data_dir))


def run_zero_price(spark, data_dir):
    return zero_price(receipts(spark, data_dir))


def run_quality_report(spark, data_dir):
    return quality_report(receipts(spark, data_dir))


def run_clean_receipts(spark, data_dir, out_dir: str | None = None):
    out_dir = out_dir or new_run_dir(spark, "bakery_clean_receipts")
    return write_clean_receipts(spark, receipts(spark, data_dir), out_dir)


def run_ticket_summary(spark, data_dir):
    return ticket_summary(receipts(spark, data_dir))


def run_basket_size_distribution(spark, data_dir):
    return basket_size_distribution(receipts(spark, data_dir))


def run_article_pairs(spark, data_dir):
    return article_pairs(receipts(spark, data_dir))


def run_frequent_itemsets(spark, data_dir):
    return frequent_itemsets(receipts(spark, data_dir))


def run_daily_revenue(spark, data_dir):
    return daily_revenue(receipts(spark, data_dir))


def run_weekday_hour_profile(spark, data_dir):
    return weekday_hour_profile(receipts(spark, data_dir))


def run_ticket_value_by_weekday_hour(spark, data_dir):
    return ticket_value_by_weekday_hour(receipts(spark, data_dir))


def run_article_running_revenue(spark, data_dir):
    return article_running_revenue(receipts(spark, data_dir))


def run_article_rolling_quantity(spark, data_dir):
    return article_rolling_quantity(receipts(spark, data_dir))


def run_price_history(spark, data_dir):
    return price_history(receipts(spark, data_dir))


def run_article_spelling_variants(spark, data_dir):
    return article_spelling_variants(receipts(spark, data_dir))


def run_distinct_tickets_approx(spark, data_dir):
    return distinct_tickets_approx(receipts(spark, data_dir))


def run_ticket_value_quantiles_approx(spark, data_dir):
    return ticket_value_quantiles_approx(receipts(spark, data_dir))


def run_heavy_hitter_articles(spark, data_dir):
    return heavy_hitter_articles(receipts(spark, data_dir))


def returns_by_article(sales: DataFrame) -> DataFrame:
    """Returned lines, units and value per normalised article and month, against units sold."""
    lines = sales.where(F.col("sale_date").isNotNull() & F.col("article").isNotNull())
    returned = F.col("quantity") < 0
    out = lines.groupBy(normalized("article").alias("article"), month_start("sale_date").alias("month")).agg(
        F.count_if(returned).alias("return_lines"),
        _sum0(F.when(returned, -F.col("quantity")), "long").alias("returned_units"),
        _sum0(F.when(returned, -line_revenue()), MONEY).alias("return_value"),
        _sum0(F.when(F.col("quantity") > 0, F.col("quantity")), "long").alias("sold_units"))
    rate = F.when(F.col("sold_units") > 0, F.col("returned_units") / F.col("sold_units"))
    return out.withColumn("return_rate", rate)


def run_returns_by_article(spark, data_dir):
    return returns_by_article(receipts(spark, data_dir))


def price_change_effect(sales: DataFrame, days: int = 28) -> DataFrame:
    """Units of an article in the ``days`` before and from each change of its price.

    A date's price is the one most of its lines carry, the lower one on a tie.
    Lines are reduced to one row per article and date before the windows.
    """
    lines = sales.where("sale_date is not null and article is not null").withColumn("article", normalized("article"))
    prices = lines.groupBy("article", "sale_date", "unit_price").agg(F.count("*").alias("n"), F.sum("quantity").alias("units"))
    price = F.max(F.when(F.col("unit_price") != 0, F.struct("n", (-F.col("unit_price")).alias("minus"))))
    daily = prices.groupBy("article", "sale_date").agg((-price["minus"]).cast("decimal(10,2)").alias("new_price"), F.sum("units").alias("units"))
    by_date = Window.partitionBy("article").orderBy("sale_date")
    by_day = Window.partitionBy("article").orderBy(F.unix_date("sale_date"))
    found = daily.withColumns({
        "old_price": F.last("new_price", ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1)),
        "units_before": F.coalesce(F.sum("units").over(by_day.rangeBetween(-days, -1)), F.lit(0)).cast("long"),
        "units_after": F.coalesce(F.sum("units").over(by_day.rangeBetween(0, days - 1)), F.lit(0)).cast("long")})
    return found.where("new_price != old_price").select("article", F.col("sale_date").alias("change_date"), "old_price", "new_price", "units_before", "units_after")


def run_price_change_effect(spark, data_dir):
    return price_change_effect(receipts(spark, data_dir))
