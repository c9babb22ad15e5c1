"""Customer scores, price changes and clean locations against plain Python on the same rows.

All rows below are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from tessera.plans import bakery, customer360, locations

DAY = dt.date(2021, 3, 1)


def test_scores_count_the_customers_that_are_worse(spark):
    rng = random.Random(3)
    orders = [(i, rng.randint(1, 40), 1, 20210301, DAY + dt.timedelta(rng.randint(0, 30)), Decimal(5), None,
               rng.choice([None, Decimal(rng.randint(-9, 900))]), dt.datetime(2021, 5, 1)) for i in range(150)]
    schema = ("order_number long, fk_customer long, fk_product long, fk_order_date int, order_date date, unit_price decimal(12,2), "
              "discount_value decimal(12,2), price_paid decimal(12,2), loaded_at timestamp")
    keys = {k: k // 2 for k in range(2, 38)}  # two keys a customer; keys 1 and 38 to 40 are unknown
    customers = spark.createDataFrame(list(keys.items()), "sk_customer long, customer_id long")
    found = customer360.rfm_segments(spark.createDataFrame(orders + orders[:9], schema), customers).collect()

    each = {}
    for o in orders:
        if o[1] in keys:
            last, n, paid = each.get(keys[o[1]], (DAY, 0, 0))
            each[keys[o[1]]] = (max(last, o[4]), n + 1, paid + (o[7] or 0))
    end = max(e[0] for e in each.values())
    score = lambda i, own: 1 + 5 * sum(e[i] < own[i] for e in each.values()) // len(each)
    assert {tuple(r) for r in found} == {(c, (end - e[0]).days, e[1], e[2], score(0, e), score(1, e), score(2, e)) for c, e in each.items()}
    assert len(found) == len(each)


def test_units_around_price_changes(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, *(DAY + dt.timedelta(rng.randint(0, 90)) for _ in range(9))]), rng.choice(["bun", " BUN", "Rye", None]),
             rng.choice([None, -1, 0, 2, 5]), rng.choice([None, Decimal(0), Decimal(1), Decimal(2)])) for _ in range(400)]
    found = bakery.price_change_effect(spark.createDataFrame(rows, "sale_date date, article string, quantity int, unit_price decimal(10,2)"))

    expected = set()
    for article in ("BUN", "RYE"):
        own = [r for r in rows if r[0] and r[1] and r[1].strip().upper() == article]
        old = None
        for day in sorted({r[0] for r in own}):
            prices = Counter(r[3] for r in own if r[0] == day and r[3])
            if not prices:
                continue
            new = min(prices, key=lambda p: (-prices[p], p))
            units = lambda low, high: sum(r[2] or 0 for r in own if low <= (r[0] - day).days < high)
            if old and new != old:
                expected.add((article, day, old, new, units(-28, 0), units(0, 28)))
            old = new
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 10


def test_one_clean_location_per_code(spark):
    rows = [("a1a 1a1", None, "ON", 1, 1), ("A1A1A1", "Oak", "ON", 2, 2), ("A1A1A1\n", "Ash", "ON", 3, 3), ("B2B2B2", "x" * 31, "QC", 4, 4),
            ("B2B2B", "Elm", "QC", 5, 5), ("É1A1A1", "Elm", "QC", 5, 5), ("", None, "QC", 5, 5), (None, None, "QC", 5, 5)]
    table = spark.createDataFrame(rows, "postal_code string, city string, province string, latitude int, longitude int")
    once = locations.clean(table)
    assert {tuple(r) for r in once.collect()} == {("A1A1A1", "Ash", "ON", 3, 3), rows[3]}
    assert {tuple(r) for r in locations.clean(once).collect()} == {tuple(r) for r in once.collect()}
    assert locations.with_clean_code(table).where("not valid").count() == 4
