"""The ledger kept from close to close against one worked out from everything known at each close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import customer360, ledger_close
from tessera.sources.tables import Tables


def rows(df):
    return sorted(map(tuple, df.select(*customer360.LEDGER_COLUMNS).collect()), key=str)


def test_quarters_follow_each_other():
    assert [ledger_close.next_quarter(dt.date(2022, m, 1)) for m in (1, 7, 10)] == [dt.date(2022, 4, 1), dt.date(2022, 10, 1), dt.date(2023, 1, 1)]


def test_equals_a_ledger_from_scratch_at_every_close(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    found = ledger_close.run_quarterly_close(spark, sf0001, scratch)
    assert rows(spark.table("customer360.customer360")) == rows(customer360.build_ledger(spark, sf0001))

    expected, before = set(), {}
    for quarter in ledger_close.quarters(tables.shop_orders, tables.conversions):
        end = ledger_close.next_quarter(quarter)
        known = customer360.ledger(tables.conversions.where(F.col("conversion_date") < F.lit(end)), tables.customer_dimension,
                                   tables.shop_orders.where(F.col("loaded_at") < F.lit(end).cast("timestamp")), tables.date_dimension, tables.product_dimension)
        after = {r[0]: r[1] for r in known.groupBy("order_week").agg(F.sum("total_paid_in_week")).collect()}
        expected |= {(quarter, week, before.get(week, 0), after.get(week, 0)) for week in before | after if before.get(week, 0) != after.get(week, 0)}
        before = after
    assert len(expected) > 100 and {tuple(r) for r in found.collect()} == expected


def test_rows_of_customers_without_news_stay_and_a_close_can_be_repeated(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    first, second = ledger_close.quarters(tables.shop_orders, tables.conversions)[:2]
    ledger_close.close_quarter(tables, scratch, first)
    files = set(spark.read.parquet(f"{scratch}/ledger").inputFiles())
    ledger_close.close_quarter(tables, scratch, second)
    assert files < set(spark.read.parquet(f"{scratch}/ledger").inputFiles())
    assert spark.read.parquet(f"{scratch}/customers").groupBy("covered").count().count() == 2
    published, told = rows(spark.table("customer360.customer360")), {tuple(r) for r in ledger_close.changes(spark, scratch).collect()}
    ledger_close.close_quarter(tables, scratch, second)
    assert rows(spark.table("customer360.customer360")) == published and {tuple(r) for r in ledger_close.changes(spark, scratch).collect()} == told


def test_closes_store_conversions_and_not_their_weeks(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    ledger_close.close_quarter(tables, scratch, ledger_close.quarters(tables.shop_orders, tables.conversions)[0])
    stored, published = spark.read.parquet(f"{scratch}/ledger"), spark.table("customer360.customer360")
    assert 0 < stored.count() == stored.select("conversion_id").distinct().count() < published.count() / 100
