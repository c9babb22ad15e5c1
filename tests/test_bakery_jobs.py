"""Bakery jobs on small hand-built receipts, plus sketch and model checks on the sf0.01 tables.

All receipt rows below are made up for the tests.
"""

import datetime as dt
import itertools
import math
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import bakery, bakery_forecast

SCHEMA = ("sale_date date, sale_time string, ticket_number bigint, article string, quantity int, "
          "unit_price decimal(10,2), sale_datetime timestamp_ntz")


def _row(day, time, ticket, article, qty, price):
    d = dt.date.fromisoformat(day) if day else None
    ts = dt.datetime.combine(d, dt.time.fromisoformat(time)) if d and time else None
    return (d, time, ticket, article, qty, None if price is None else Decimal(price), ts)


ROWS = [
    _row("2021-07-03", "11:05:00", 1, "TRADITIONAL BAGUETTE", 4, "1.20"),
    _row("2021-07-03", "09:10:00", 2, "TRADITIONAL BAGUETTE", 5, "1.20"),
    _row("2022-07-02", "11:30:00", 3, "TRADITIONAL BAGUETTE", 1, "1.30"),
    _row("2021-12-04", "08:00:00", 4, "A", 5, "1.00"),
    _row("2021-12-04", "08:00:00", 4, "B", 4, "2.00"),
    _row("2021-12-04", "08:00:00", 4, "C", 1, "1.00"),
    _row("2021-12-04", "08:00:00", 4, "C", 1, "1.00"),
    _row("2021-12-04", "08:00:00", 4, "C", 1, "1.00"),
    _row("2021-12-04", "08:00:00", 4, "D", 3, "0.00"),
    _row("2021-12-04", "08:00:00", 4, "E", 1, None),
    _row("2021-12-05", "10:00:00", 5, "E", -1, "1.50"),
]


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_monthly_top_articles_keeps_ties_and_orders_rows(sales):
    rows = bakery.monthly_top_articles(sales).collect()
    assert len(rows) == 6
    keys = [(r.year, r.month, r.highest_quantity) for r in rows]
    assert keys == sorted(keys)
    got = {(r.year, r.month, r.article): (r.quantity, r.revenue, r.highest_quantity) for r in rows}
    assert got == {
        (2021, 7, "TRADITIONAL BAGUETTE"): (9, Decimal("10.80"), 1),
        (2021, 12, "A"): (5, Decimal("5.00"), 1),
        (2021, 12, "B"): (4, Decimal("8.00"), 2),
        (2021, 12, "C"): (3, Decimal("3.00"), 3),
        (2021, 12, "D"): (3, Decimal("0.00"), 3),
        (2022, 7, "TRADITIONAL BAGUETTE"): (1, Decimal("1.30"), 1),
    }


def test_large_baskets_counts_distinct_exact_articles(sales):
    assert [tuple(r) for r in bakery.large_baskets(sales).collect()] == [(4, 5)]


def test_peak_hour_ties_and_collation(spark, sales):
    assert sorted(r.hour_of_day for r in bakery.peak_hour(sales).collect()) == [9, 11]
    # Case and trailing blanks are ignored, a leading blank is not.
    extra = spark.createDataFrame([_row("2023-07-01", "09:00:00", 9, "traditional baguette  ", 3, "1.00"),
                                   _row("2023-07-01", "11:00:00", 9, " Traditional Baguette", 9, "1.00")], SCHEMA)
    assert [r.hour_of_day for r in bakery.peak_hour(sales.unionByName(extra)).collect()] == [9]


def test_peak_hour_unreadable_time_is_its_own_group(spark):
    rows = [_row("2021-07-01", None, 1, "Traditional Baguette", 5, "1.00"),
            (dt.date(2021, 7, 1), "late", 2, "Traditional Baguette", 4, Decimal("1.00"), None),
            _row("2021-07-01", "10:00:00", 3, "Traditional Baguette", 8, "1.00")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r.hour_of_day for r in bakery.peak_hour(df).collect()] == [None]


def test_audits(sales):
    assert bakery.null_rows(sales).count() == 1
    assert bakery.nonpositive_quantity(sales).count() == 1
    assert bakery.zero_price(sales).count() == 1
    dup = bakery.duplicate_groups(sales).collect()
    assert [(r.article, r.row_count) for r in dup] == [("C", 3)]
    p = bakery.numeric_profile(sales).first()
    assert math.isclose(p.average_quantity, 25 / 11)
    assert (p.max_quantity, p.min_quantity) == (5, -1)
    assert math.isclose(p.average_unit_price, 1.12)
    assert (p.max_unit_price, p.min_unit_price) == (Decimal("2.00"), Decimal("0.00"))
    report = {r.check_name: r.row_count for r in bakery.quality_report(sales).collect()}
    assert report == {"null_rows": 1, "duplicate_groups": 1, "duplicate_extra_rows": 2,
                      "nonpositive_quantity": 1, "zero_price": 1, "null_price": 1}


def test_quality_report_lists_every_check_on_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    report = {r.check_name: r.row_count for r in bakery.quality_report(empty).collect()}
    assert report == {c: 0 for c in bakery.QUALITY_CHECKS}


def test_clean_receipts_splits_every_distinct_row(spark, sales, scratch):
    clean, quarantine = bakery.clean_receipts(sales)
    distinct = sales.distinct().count()
    assert clean.count() + quarantine.count() == distinct
    assert {r.reason for r in quarantine.collect()} == {"null_value", "nonpositive_quantity", "nonpositive_price"}
    stored = bakery.write_clean_receipts(spark, sales, scratch)
    assert stored.count() == clean.count()


def test_receipts_by_quantity_orders_nulls_last(spark, sales):
    extra = spark.createDataFrame([_row("2021-01-01", "08:00:00", 7, "X", None, "1.00")], SCHEMA)
    q = [r.quantity for r in bakery.receipts_by_quantity(sales.unionByName(extra)).collect()]
    assert q[-1] is None and q[:-1] == sorted(q[:-1], reverse=True)


def test_ticket_summary_and_basket_sizes(spark, sales):
    t = {r.ticket_number: r for r in bakery.ticket_summary(sales).collect()}
    assert (t[4].lines, t[4].articles, t[4].total_quantity, t[4].revenue) == (7, 5, 16, Decimal("16.00"))
    sizes = {r.size: r.tickets for r in bakery.basket_size_distribution(sales).collect()}
    assert sizes == {1: 4, 5: 1}


def test_article_pairs_statistics(spark):
    rows = [_row("2021-01-01", "08:00:00", 1, "bread", 1, "1.00"), _row("2021-01-01", "08:00:00", 1, "JAM ", 1, "1.00"),
            _row("2021-01-01", "08:00:00", 2, "Bread", 1, "1.00"), _row("2021-01-01", "08:00:00", 2, ".", 1, None),
            _row("2021-01-01", "08:00:00", 3, "JAM", 1, "1.00"), _row("2021-01-01", "08:00:00", 3, "JAM", 1, "1.00"),
            _row("2021-01-01", "08:00:00", None, "BREAD", 1, "1.00")]
    pairs = bakery.article_pairs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(pairs) == 1
    p = pairs[0]
    assert (p.article_a, p.article_b, p.together) == ("BREAD", "JAM", 1)
    assert math.isclose(p.support, 1 / 3) and math.isclose(p.confidence_ab, 1 / 2)
    assert math.isclose(p.confidence_ba, 1 / 2) and math.isclose(p.lift, 1 * 3 / (2 * 2))


def _brute_force_itemsets(baskets, min_support):
    n = len(baskets)
    counts = Counter()
    for b in baskets:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {c: v for c, v in counts.items() if v >= min_support * n}


def test_frequent_itemsets_match_brute_force(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/bakery_receipts.parquet")
    got = {tuple(r.items): (r.size, r.baskets) for r in bakery.frequent_itemsets(sales, 0.01).collect()}
    lines = (sales.where(F.col("ticket_number").isNotNull() & F.col("article").isNotNull())
                  .select("ticket_number", F.upper(F.trim("article")).alias("a")).where(F.col("a") != ".")
                  .distinct().collect())
    baskets = {}
    for r in lines:
        baskets.setdefault(r.ticket_number, set()).add(r.a)
    expected = _brute_force_itemsets(list(baskets.values()), 0.01)
    assert set(got) == set(expected)
    assert all(got[k] == (len(k), v) for k, v in expected.items())
    for items in got:
        for k in range(1, len(items)):
            assert all(sub in got for sub in itertools.combinations(items, k))


def test_sketches_stay_within_their_promises(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/bakery_receipts.parquet")
    exact = {r.m: r.n for r in sales.where("sale_date is not null").groupBy(F.trunc("sale_date", "month").alias("m"))
             .agg(F.count_distinct("ticket_number").alias("n")).collect()}
    for r in bakery.distinct_tickets_approx(sales).collect():
        assert abs(r.tickets - exact[r.month]) <= 0.05 * exact[r.month]
    total = sales.count()
    counts = {r.article: r.c for r in sales.groupBy("article").agg(F.count(F.lit(1)).alias("c")).collect()}
    hitters = {r.article: r.lines for r in bakery.heavy_hitter_articles(sales).collect()}
    assert {a for a, c in counts.items() if c > 0.01 * total} <= set(hitters)
    assert all(counts[a] > 0.009 * total and abs(hitters[a] - counts[a]) <= 0.001 * total for a in hitters)


def test_ticket_value_quantiles_are_ticket_values_near_the_exact_rank(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/bakery_receipts.parquet")
    values = (sales.groupBy("ticket_number")
                   .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("v"), F.min("sale_date").alias("d"))
                   .where("v is not null and d is not null")
                   .select(F.trunc("d", "month").alias("m"), "v").collect())
    by_month = {}
    for r in values:
        by_month.setdefault(r.m, []).append(r.v)
    for r in bakery.ticket_value_quantiles_approx(sales).collect():
        vs = sorted(by_month[r.month])
        assert r.tickets == len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vs) + 1


def test_forecast_beats_seasonal_naive_on_held_out_weeks(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/bakery_receipts.parquet")
    model, naive = bakery_forecast.holdout_errors(sales)
    assert model < naive
    out = bakery_forecast.demand_forecast(sales).collect()
    assert len(out) == 20 * 14
    assert all(r.predicted_quantity >= 0 for r in out)
    last = sales.agg(F.max("sale_date")).first()[0]
    assert {r.forecast_date for r in out} == {last + dt.timedelta(days=i) for i in range(1, 15)}


def test_hourly_stream_counts_late_lines_across_restarts(spark, scratch):
    import os

    from tessera.streaming import bakery_stream

    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    first = ROWS[:6]
    late = [_row("2021-07-03", "11:45:00", 8, "LATE BUN", 2, "0.50"), _row(None, None, 9, "X", 1, "1.00")]
    spark.createDataFrame(first, SCHEMA).write.parquet(os.path.join(landing, "part=1"))
    bakery_stream.start_hourly_revenue(spark, landing + "/*", out, spark.createDataFrame([], SCHEMA).schema)
    spark.createDataFrame(ROWS[6:] + late, SCHEMA).write.parquet(os.path.join(landing, "part=2"))
    bakery_stream.start_hourly_revenue(spark, landing + "/*", out, spark.createDataFrame([], SCHEMA).schema)
    bakery_stream.start_hourly_revenue(spark, landing + "/*", out, spark.createDataFrame([], SCHEMA).schema)
    streamed = sorted(map(tuple, bakery_stream.hourly_revenue_result(spark, out).collect()))
    batch = sorted(map(tuple, bakery_stream.hourly_totals(spark.createDataFrame(ROWS + late, SCHEMA)).collect()))
    assert streamed == batch
    eleven = [r for r in streamed if r[0] == dt.datetime(2021, 7, 3, 11)]
    assert eleven == [(dt.datetime(2021, 7, 3, 11), 2, 6, Decimal("5.80"))]


def test_ticket_value_by_weekday_hour_counts_each_ticket_once(spark):
    rows = ROWS + [
        _row("2021-07-03", "11:40:00", 6, " traditional baguette", 2, "1.20"),
        _row("2021-07-03", "11:40:00", 6, "TRADITIONAL BAGUETTE ", -1, "1.20"),
        _row(None, None, 7, "A", 1, "1.00"),
        _row("2021-07-03", "11:00:00", None, "A", 1, "1.00"),
    ]
    got = {(r.weekday, r.hour): r for r in
           bakery.ticket_value_by_weekday_hour(spark.createDataFrame(rows, SCHEMA)).collect()}
    # 2021-07-03 is a Saturday (6), 2021-12-04 a Saturday, 2021-12-05 a Sunday (7), 2022-07-02 a Saturday.
    assert set(got) == {(6, 11), (6, 9), (6, 8), (7, 10)}
    sat11 = got[(6, 11)]
    # Tickets 1 (4.80), 3 (1.30) and 6 (one article after normalising, 2 - 1 units, 1.20).
    assert sat11.tickets == 3 and sat11.total_value == Decimal("7.30")
    assert sat11.mean_ticket_value == pytest.approx(7.30 / 3)
    assert sat11.mean_basket_size == pytest.approx(1.0)
    assert sat11.mean_units == pytest.approx((4 + 1 + 1) / 3)
    sat8 = got[(6, 8)]
    assert (sat8.tickets, sat8.total_value, sat8.mean_basket_size) == (1, Decimal("16.00"), 5.0)
    assert got[(7, 10)].total_value == Decimal("-1.50")


def test_clean_receipts_with_no_clean_rows(spark, scratch):
    from tessera.plans import bakery

    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "bakery_receipts.parquet")).schema
    assert bakery.write_clean_receipts(spark, spark.createDataFrame([tuple([None] * len(schema))], schema), scratch).count() == 0
