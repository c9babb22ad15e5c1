"""Results do not depend on how the input is partitioned or how many shuffle partitions run."""

from __future__ import annotations

import pytest

from tessera.plans import bakery, customer360, weather
from tessera.sources.tables import Tables

JOBS = [
    ("monthly_top", lambda t: bakery.monthly_top_articles(t.bakery_receipts)),
    ("pairs", lambda t: bakery.article_pairs(t.bakery_receipts)),
    ("rolling", lambda t: bakery.article_rolling_quantity(t.bakery_receipts)),
    ("ledger", lambda t: customer360.ledger(t.conversions, t.customer_dimension, t.shop_orders, t.date_dimension,
                                            t.product_dimension)),
    ("merged", lambda t: weather.merged_history(t.weather_responses)),
]


class Repartitioned(Tables):
    def __init__(self, spark, data_dir, n):
        super().__init__(spark, data_dir)
        self.n = n

    def __getattr__(self, name):
        return super().__getattr__(name).repartition(self.n)


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_same_rows_for_any_partitioning(spark, sf0001, name, job):
    results = []
    for n, shuffle in ((1, "1"), (7, "13")):
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        try:
            rows = job(Repartitioned(spark, sf0001, n)).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
        results.append(sorted(map(repr, rows)))
    assert results[0] == results[1]
