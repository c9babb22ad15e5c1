"""Market-basket analysis over tickets.

A basket is the set of distinct items on one ticket. Identical baskets are
counted once with a weight, so the pair and itemset steps work on distinct
baskets rather than on tickets: far fewer rows, and a basket's size is
bounded by the item vocabulary, not by how many lines a ticket has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame, ticket: str, item: str) -> DataFrame:
    """One row per ticket with a non-empty basket: ``items``, sorted distinct items.

    ``(ticket, item)`` pairs are de-duplicated by a shuffle first, so a ticket
    with many repeated lines contributes each item once.
    """
    pairs = lines.select(F.col(ticket).alias("ticket"), F.col(item).alias("item")).where(
        F.col("item").isNotNull()).distinct()
    return pairs.groupBy("ticket").agg(F.array_sort(F.collect_list("item")).alias("items"))


def weighted_baskets(basket_rows: DataFrame) -> DataFrame:
    """Distinct baskets with ``weight``, the number of tickets holding exactly that basket."""
    return basket_rows.groupBy("items").agg(F.count(F.lit(1)).alias("weight"))


def pair_statistics(basket_rows: DataFrame) -> DataFrame:
    """Support, confidence and lift for every pair of items seen together.

    Pairs are emitted per *distinct* basket and summed with its weight.
    """
    weighted = weighted_baskets(basket_rows)
    # The basket count is one scalar; it travels to the executors as a literal.
    n = F.lit(basket_rows.count()).cast("long")
    singles = (weighted.select(F.explode("items").alias("item"), "weight")
                       .groupBy("item").agg(F.sum("weight").alias("holding")))
    pairs = (weighted.select(F.posexplode("items").alias("i", "a"), "items", "weight")
                     .select("a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("b"), "weight")
                     .groupBy("a", "b").agg(F.sum("weight").alias("together")))
    # One row per item; adaptive execution broadcasts it once its measured size is small.
    na = singles.withColumnRenamed("item", "a").withColumnRenamed("holding", "n_a")
    nb = singles.withColumnRenamed("item", "b").withColumnRenamed("holding", "n_b")
    together = F.col("together").cast("double")
    return (pairs.join(na, "a").join(nb, "b")
                 .select(F.col("a").alias("article_a"), F.col("b").alias("article_b"),
                         F.col("together").cast("long").alias("together"),
                         (together / n).alias("support"),
                         (together / F.col("n_a")).alias("confidence_ab"),
                         (together / F.col("n_b")).alias("confidence_ba"),
                         (together * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def frequent_itemsets(basket_rows: DataFrame, min_support: float) -> DataFrame:
    """All item sets contained in at least ``min_support`` of the baskets.

    Uses Spark MLlib's parallel FP-growth, which never enumerates
    infrequent candidates; every subset of a frequent set is frequent, so
    the output is closed under subsets.
    """
    from pyspark.ml.fpm import FPGrowth

    n = basket_rows.count()
    if n == 0:
        return basket_rows.sparkSession.createDataFrame(
            [], "items array<string>, size int, baskets bigint, support double")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(basket_rows)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("baskets"), (F.col("freq") / F.lit(n)).alias("support"))
