"""Predict which customers will order again soon, so that they can be addressed before they lapse.

The order history is its own teacher: at every past cut date, spaced by the
length of the period to predict, each customer is described by the orders up to then and
labelled by whether the following period brought another one. A forest of
regression trees learns the share that did; its leaves hold means of observed
outcomes, so predictions are probabilities as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.customer360 import latest_orders
from tessera.sources.tables import read_table

#: Days after which another order counts as a reactivation.
DAYS = 84
#: Orders are counted over these many days before a cut date.
SPANS = (28, 84, 365)
#: Order days times cut dates that one task works on.
ROWS_PER_TASK = 1_000_000
FEATURES = ["recency", "orders", "known_days", *[f"orders_{span}" for span in SPANS]]


def order_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_id``, ``order_date`` and ``orders``: how many orders a customer made on a day.

    Orders count in their latest load; those of unknown customer keys are left out.
    Days are counted per key before the join, so a guest account is a few rows there.
    """
    days = latest_orders(orders, ["fk_customer", "order_date"]).groupBy("fk_customer", "order_date").agg(F.count("*").alias("orders"))
    known = days.join(customers.select(F.col("sk_customer").alias("fk_customer"), "customer_id"), "fk_customer")
    return known.groupBy("customer_id", "order_date").agg(F.sum("orders").alias("orders"))


def snapshots(days: DataFrame, cuts: list[dt.date], horizon: int = DAYS) -> DataFrame:
    """One row per cut date and customer with an order by then: what was known, and ``again``, 1 if an order followed within ``horizon`` days."""
    ago = F.date_diff("cut", "order_date")
    rows = days.withColumn("cut", F.explode(F.array(*[F.lit(c) for c in cuts]))).withColumn("ago", ago).where(F.col("ago") >= -horizon)
    past = F.when(F.col("ago") >= 0, F.col("ago"))
    counted = [F.coalesce(F.sum(F.when(F.col("ago").between(0, span - 1), F.col("orders"))), F.lit(0)).alias(f"orders_{span}") for span in SPANS]
    return rows.groupBy("customer_id", "cut").agg(
        F.min(past).alias("recency"), F.sum(F.when(F.col("ago") >= 0, F.col("orders"))).alias("orders"), F.max(past).alias("known_days"),
        *counted, F.max((F.col("ago") < 0).cast("double")).alias("again")).where("recency is not null")


def predict_reorders(days: DataFrame, as_of: dt.date | None = None, horizon: int = DAYS, trees: int = 20, depth: int = 7, seed: int = 1) -> DataFrame:
    """``customer_id`` and ``reorder_probability``: the chance of an order in the ``horizon`` days after ``as_of`` (by default the last order's date).

    One row per customer with an order by then; later orders are not looked at. If the
    history is shorter than one period there is nothing to learn from, and all get 0.5.
    """
    days = days if as_of is None else days.where(F.col("order_date") <= F.lit(as_of))
    days = days.checkpoint(eager=True)
    first, last, n = days.agg(F.min("order_date"), F.max("order_date"), F.count("*")).first()
    if first is None:
        return days.select("customer_id", F.lit(None).cast("double").alias("reorder_probability"))
    last = as_of or last
    cuts = [last - dt.timedelta(days=horizon * k) for k in range(1, (last - first).days // horizon + 1)]
    # Spark sizes tasks by the order days, which the cut dates multiply.
    tasks = -(-n * (len(cuts) + 1) // ROWS_PER_TASK)
    if tasks > 1:
        days = days.repartition(tasks, "customer_id")
    now = snapshots(days, [last], horizon)
    if not cuts:
        return now.select("customer_id", F.lit(0.5).alias("reorder_probability"))
    forest = RandomForestRegressor(featuresCol="features", labelCol="again", numTrees=trees, maxDepth=depth, minInstancesPerNode=20, featureSubsetStrategy="all", seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(snapshots(days, cuts, horizon))
    return model.transform(now).select("customer_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("reorder_probability"))


def run_reorder_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_reorders(order_days(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "customer_dimension")))
