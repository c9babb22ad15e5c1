"""Reorder predictions on a held-out period, and on small made-up histories."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import customer_reorder as reorder
from tessera.sources.tables import read_table


def test_beats_the_constant_share_on_the_last_period(spark, tables):
    days = reorder.order_days(read_table(spark, tables, "shop_orders"), read_table(spark, tables, "customer_dimension")).checkpoint()
    as_of = days.agg(F.max("order_date")).first()[0] - dt.timedelta(days=reorder.DAYS)
    came = days.where(F.col("order_date") > F.lit(as_of)).select("customer_id", F.lit(1.0).alias("came")).distinct()
    both = reorder.predict_reorders(days, as_of).join(came, "customer_id", "left").fillna(0.0, ["came"]).toPandas()
    assert len(both) == days.where(F.col("order_date") <= F.lit(as_of)).select("customer_id").distinct().count()
    error, constant = ((both.reorder_probability - both.came) ** 2).mean(), ((both.came.mean() - both.came) ** 2).mean()
    assert error <= 0.8 * constant
    assert both.reorder_probability.mean() == pytest.approx(both.came.mean(), abs=0.05)


def test_every_customer_has_a_probability(spark, sf001):
    found = reorder.run_reorder_prediction(spark, sf001)
    orders, customers = read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "customer_dimension")
    expected = orders.join(customers, orders["fk_customer"] == customers["sk_customer"]).select("customer_id").distinct().count()
    assert found.columns == ["customer_id", "reorder_probability"] and found.count() == expected == found.select("customer_id").distinct().count()
    assert found.where(F.col("reorder_probability").between(0, 1)).count() == expected


def test_what_a_snapshot_knows(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    days = spark.createDataFrame([(1, day(0), 2), (1, day(50), 1), (1, day(101), 1), (2, day(150), 1), (3, day(100), 3), (3, day(190), 1)], "customer_id long, order_date date, orders long")
    found = {r.customer_id: tuple(r)[2:] for r in reorder.snapshots(days, [day(100)]).collect()}
    assert found == {1: (50, 3, 100, 0, 1, 3, 1.0), 3: (0, 3, 0, 3, 3, 3, 0.0)}


def test_short_and_empty_histories(spark):
    days = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1), (2, dt.date(2024, 1, 9), 1)], "customer_id long, order_date date, orders long")
    assert sorted(map(tuple, reorder.predict_reorders(days).collect())) == [(1, 0.5), (2, 0.5)]
    assert reorder.predict_reorders(days.limit(0)).count() == 0


def test_tasks_stay_small_however_long_the_history(spark, monkeypatch):
    start, made, plain = dt.date(2022, 1, 1), [], reorder.snapshots
    days = spark.createDataFrame([(c, start + dt.timedelta(days=40 * k + c % 30), 1) for c in range(200) for k in range(20)], "customer_id long, order_date date, orders long")
    monkeypatch.setattr(reorder, "ROWS_PER_TASK", 4000, raising=False)
    monkeypatch.setattr(reorder, "snapshots", lambda *a: made.append(plain(*a)) or made[-1])
    assert reorder.predict_reorders(days.coalesce(1)).count() == 200
    per_task = [r["count"] for r in made[-1].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) > 1600 and max(per_task) < 600
