"""Keep the weekly customer ledger current, quarter by quarter, and show which reported weeks changed.

A close takes in what arrived in its quarter: order loads and conversions. It works
out the ledger anew only for customers whom these concern, and adds their rows to
those of earlier closes, which stay as they are. In one folder:

- ``orders`` has every order in its latest load;
- ``ledger`` has the conversions that each close worked out, by ``version``: one row each, with
  the totals wherever they change;
- ``customers`` says which customers a version ``covered``: a customer's rows are those
  of the newest version that did. It is written after the rows, so what a stopped
  close left behind is never read;
- ``changes`` has the report of each close.

The published view joins ``ledger`` and ``customers`` when it is read, and gives one row per
conversion and week. Most of these rows lie in weeks without orders and repeat the totals
before them, up to the end of the calendar, so closes do not store them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.latest import latest_per_key
from tessera.plans.customer360 import END_WEEK, MONEY, ORDER_COLUMNS, ledger_periods, upsert_orders, weekly_rows
from tessera.session import checkpoint_root, new_run_dir, use_utc
from tessera.sources.sinks import VERSION_COLUMN, latest_version, read_latest, read_parts, write_version
from tessera.sources.tables import Tables, table_path

CHANGES = "quarter date, order_week string, paid_before decimal(38,2), paid_after decimal(38,2)"


def next_quarter(quarter: dt.date) -> dt.date:
    return dt.date(quarter.year + quarter.month // 10, (quarter.month + 2) % 12 + 1, 1)


def quarters(orders: DataFrame, conversions: DataFrame) -> list[dt.date]:
    """First days of the UTC calendar quarters in which orders were loaded or customers converted."""
    days = orders.select(F.col("loaded_at").alias("day")).unionByName(conversions.select(F.col("conversion_date").cast("timestamp").alias("day")))
    found = days.where("day is not null").select(F.trunc(F.to_date("day"), "quarter").alias("quarter")).distinct()
    return sorted(row.quarter for row in found.collect())


def _current(folder: str) -> str:
    """SQL for the stored conversions of every customer, each from the newest version that covered them."""
    return f"""
        SELECT l.* FROM parquet.`{folder}/ledger` l
        JOIN (SELECT customer_id, max(covered) AS covered FROM parquet.`{folder}/customers` GROUP BY customer_id) c
        ON l.customer_id = c.customer_id AND l.{VERSION_COLUMN} = c.covered"""


def publish_ledger(spark: SparkSession, folder: str, dates: str) -> None:
    """Publish the current rows of every customer, one per conversion and week, as view ``customer360.customer360``.

    ``dates`` is the path of the calendar, which names the weeks.
    """
    spark.sql("CREATE SCHEMA IF NOT EXISTS customer360")
    spark.sql(f"CREATE OR REPLACE VIEW customer360.customer360 AS {weekly_rows(f'({_current(folder)})', f'parquet.`{dates}`')}")


def _concerned(new_orders: DataFrame, old_orders: DataFrame, conversions: DataFrame, quarter: dt.date, customers: DataFrame) -> DataFrame:
    """``customer_id`` of everyone who converted since ``quarter`` began, or whose order or converting order was loaded.

    An order that moved from one customer to another concerns both.
    """
    loaded = new_orders.select("order_number")
    converted = conversions.join(loaded, "order_number", "left_semi").unionByName(conversions.where(F.col("conversion_date") >= F.lit(quarter)))
    keys = reduce(DataFrame.union, [found.select("fk_customer") for found in (new_orders, old_orders.join(loaded, "order_number", "left_semi"), converted)])
    return customers.join(keys, F.col("sk_customer") == F.col("fk_customer"), "left_semi").select("customer_id").distinct()


def close_quarter(tables: Tables, folder: str, quarter: dt.date, end_week: str = END_WEEK) -> None:
    """Bring the ledger in ``folder`` up to the end of ``quarter``, report what changed and publish it.

    Quarters are closed once each, in order of time; one that was stopped can be closed again.
    """
    spark, end = tables.spark, next_quarter(quarter)
    use_utc(spark)
    checkpoint_root(spark)
    instant = lambda day: F.lit(day).cast("timestamp")
    new_orders = tables.shop_orders.select(*ORDER_COLUMNS).where((F.col("loaded_at") >= instant(quarter)) & (F.col("loaded_at") < instant(end)))
    conversions = tables.conversions.where(F.col("conversion_date") < F.lit(end))
    old_orders = read_parts(spark, f"{folder}/orders", new_orders.schema)
    whom = _concerned(new_orders, old_orders, conversions, quarter, tables.customer_dimension).checkpoint(eager=True)

    customers = tables.customer_dimension.join(whom, "customer_id", "left_semi")
    theirs = conversions.join(customers.select(F.col("sk_customer").alias("fk_customer")), "fk_customer", "left_semi").checkpoint(eager=True)
    # Stored orders of those who converted, and those that their conversions name, whoever placed them. Any of them may have been loaded again.
    needed = [old_orders.join(theirs, key, "left_semi") for key in ("fk_customer", "order_number")]
    rows = ledger_periods(theirs, customers, reduce(DataFrame.unionByName, needed, new_orders), tables.date_dimension, tables.product_dimension, end_week)
    version = write_version(rows, f"{folder}/ledger")

    # Only weeks with orders have a paid total other than 0.
    paid = lambda found, sign: found.select(F.inline("totals")).where("ordered is not null").select(
        "ordered.order_week", (F.col("ordered.total_paid_in_week") * sign).cast(MONEY).alias("change"))
    change = paid(read_latest(spark, f"{folder}/ledger", version), 1)
    earlier = spark.createDataFrame([], CHANGES)
    if latest_version(spark, f"{folder}/customers"):
        change = change.unionByName(paid(spark.sql(_current(folder)).join(whom, "customer_id", "left_semi"), -1))
        earlier = changes(spark, folder).where(F.col("quarter") < F.lit(quarter))
    before = earlier.groupBy("order_week").agg(F.max_by("paid_after", "quarter").alias("before"))
    changed = change.groupBy("order_week").agg(F.sum("change").alias("change")).where("change != 0")
    paid_before = F.coalesce("before", F.lit(0))
    report = changed.join(before, "order_week", "left").select(
        F.lit(quarter).alias("quarter"), "order_week", paid_before.cast(MONEY).alias("paid_before"), (paid_before + F.col("change")).cast(MONEY).alias("paid_after"))
    write_version(report, f"{folder}/changes")
    write_version(whom.withColumn("covered", F.lit(version)), f"{folder}/customers")
    upsert_orders(new_orders, f"{folder}/orders")
    publish_ledger(spark, folder, table_path(tables.data_dir, "date_dimension"))


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per close and week whose paid total changed: the total before and after. Of repeated reports the newest counts."""
    reports = spark.read.parquet(f"{folder}/changes")
    return latest_per_key(reports, ["quarter", "order_week"], [VERSION_COLUMN]).drop(VERSION_COLUMN)


def run_quarterly_close(spark, data_dir, out_dir: str | None = None):
    """Close every quarter of the tables, one after the other; return the changes to each week's paid total."""
    use_utc(spark)
    tables, folder = Tables(spark, data_dir), out_dir or new_run_dir(spark, "ledger_close")
    found = quarters(tables.shop_orders, tables.conversions)
    for quarter in found:
        close_quarter(tables, folder, quarter)
    return changes(spark, folder) if found else spark.createDataFrame([], CHANGES)
