"""Connected components of a table of links, by alternating large-star and small-star steps.

Each step points the neighbours of a node at the smallest of them, found by a
grouped minimum (combined before the shuffle, so a node with very many links is
no burden) and joined back. The number of steps grows with the logarithm of the
largest component; links never leave the executors, so no join may broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def _low(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (two long columns): root is the smallest node it can reach.

    Links to oneself and links with a null end are left out, and repeated links
    count once. A node without links is not in the result.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.hint("merge").join(_low(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        low = _low(large)
        stars = stored(large.hint("merge").join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .unionByName(low.withColumnRenamed("low", "v")).distinct(), "links")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen or now[0] == 0:
            break
        seen = now
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
