"""Customer 360 jobs on a small hand-built star schema (all rows made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import customer360 as c360
from tessera.sources.sinks import read_parts, upsert_parts


def day(n: int) -> dt.date:
    return dt.date(2023, 1, n)


def key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


@pytest.fixture()
def star(spark):
    # 1-28 January 2023; weeks start on Sunday 1 January.
    dates = spark.createDataFrame(
        [(key(day(n)), day(n), f"2023-W{(n - 1) // 7 + 1:02d}", 2023, 1, day(n).strftime("%A")) for n in range(1, 29)],
        "sk_date int, full_date date, year_week string, calendar_year int, calendar_month int, day_name string")
    customers = spark.createDataFrame(
        [(k, 100 + k, f"First{k}", f"Last{k}", None, "ON", dt.date(2020, 1, 1), None) for k in (1, 2, 3)],
        "sk_customer bigint, customer_id bigint, first_name string, last_name string, email string, "
        "province string, valid_from date, valid_to date")
    products = spark.createDataFrame([(7, "Scarf", "Clothes", Decimal("9.99"))],
                                     "sk_product bigint, product_name string, category string, list_price decimal(12,2)")
    order_rows = [(1, 3, 7), (1, 9, 10), (1, 11, 5), (1, 23, 20), (2, 16, 3), (2, 18, 4), (3, 24, 1), (3, 24, 2)]
    loaded = dt.datetime(2023, 2, 1)
    orders = spark.createDataFrame(
        [(1000 + i, c, 7, key(day(d)), day(d), Decimal(p), Decimal(0), Decimal(p), loaded)
         for i, (c, d, p) in enumerate(order_rows)],
        "order_number bigint, fk_customer bigint, fk_product bigint, fk_order_date int, order_date date, "
        "unit_price decimal(12,2), discount_value decimal(12,2), price_paid decimal(12,2), loaded_at timestamp")
    conv_rows = [(10, 1, 9, 1001), (11, 1, 23, 1003), (20, 2, 16, 1004), (21, 2, 18, 1005), (30, 3, 24, 1006),
                 (31, 3, 24, 1007), (40, 9, 10, None)]
    conversions = spark.createDataFrame(
        [(i, c, 7, key(day(d)), day(d), "acquisition", "email", o) for i, c, d, o in conv_rows],
        "conversion_id bigint, fk_customer bigint, fk_product bigint, fk_conversion_date int, conversion_date date, "
        "conversion_type string, conversion_channel string, order_number bigint")
    return conversions, customers, orders, dates, products


def test_ledger_periods_counters_and_cumulative_revenue(star):
    rows = c360.ledger(*star, end_week="2023-W05").collect()
    got = sorted((r.conversion_id, r.conversion_number, r.order_week, r.week_counter, r.orders_placed,
                  int(r.total_paid_in_week), int(r.conversion_cumulative_revenue), int(r.lifetime_cumulative_revenue))
                 for r in rows)
    assert got == [
        (10, 1, "2023-W02", 1, 1, 15, 15, 15),
        (10, 1, "2023-W03", 2, 0, 0, 15, 15),
        (11, 2, "2023-W04", 1, 1, 20, 20, 35),
        (21, 2, "2023-W03", 1, 1, 7, 7, 7),
        (21, 2, "2023-W04", 2, 0, 0, 7, 7),
        (30, 1, "2023-W04", 1, 1, 3, 3, 3),
        (31, 2, "2023-W04", 1, 1, 3, 3, 6),
    ]
    assert rows and list(rows[0].asDict()) == c360.LEDGER_COLUMNS


def test_conversions_next_week_and_first_order(star):
    rows = {r.conversion_id: r for r in c360.conversions_enriched(*star).collect()}
    assert rows[10].next_conversion_week == "2023-W04"
    assert rows[20].next_conversion_week == "2023-W03"
    assert rows[30].next_conversion_week is None and rows[31].next_conversion_week is None
    assert rows[40].customer_id is None and rows[40].first_order_number is None
    assert rows[10].first_order_total_paid == Decimal("10.00") and rows[10].first_order_week == "2023-W02"
    assert rows[10].first_order_product == "Scarf"


def test_weekly_history_is_the_full_grid(star):
    _, customers, orders, dates, _ = star
    rows = c360.weekly_history(customers, orders, dates).collect()
    assert len(rows) == 3 * 4
    flags = {(r.sk_customer, r.order_week): (r.orders_placed, int(r.total_paid_in_week)) for r in rows}
    assert flags[(1, "2023-W02")] == (1, 15) and flags[(1, "2023-W03")] == (0, 0)
    assert flags[(3, "2023-W04")] == (1, 3)


def test_latest_load_wins_and_upsert_is_idempotent(spark, star, scratch):
    _, _, orders, _, _ = star
    later = orders.limit(1).selectExpr("order_number", "fk_customer", "fk_product", "fk_order_date", "order_date",
                                       "unit_price", "discount_value", "CAST(1.00 AS DECIMAL(12,2)) AS price_paid",
                                       "loaded_at + INTERVAL 1 DAY AS loaded_at")
    older = orders.limit(1).selectExpr(*[c if c != "loaded_at" else "loaded_at - INTERVAL 1 DAY AS loaded_at"
                                         for c in orders.columns])
    table = f"{scratch}/orders_latest"
    stored = lambda: read_parts(spark, table, orders.schema).collect()
    assert c360.upsert_orders(orders, table) == ["0"]
    first = sorted(map(tuple, stored()))
    assert c360.upsert_orders(orders.unionByName(older), table) == []
    assert sorted(map(tuple, stored())) == first
    assert c360.upsert_orders(later, table) == ["0"]
    now = {r.order_number: r.price_paid for r in stored()}
    assert len(now) == len(first) and now[later.first().order_number] == Decimal("1.00")


def test_a_merge_leaves_the_files_of_other_parts(spark, scratch):
    frame = lambda *rows: spark.createDataFrame(rows, "id long, at int, value string")
    merge = lambda *rows: upsert_parts(frame(*rows), scratch, ["id"], ["at"], F.floor(F.col("id") / 10))
    rows = lambda: sorted(map(tuple, read_parts(spark, scratch, frame((1, 1, "")).schema).collect()), key=str)
    files = lambda part: {f for f in read_parts(spark, scratch, frame((1, 1, "")).schema).inputFiles() if f"part={part}/" in f}
    assert upsert_parts(frame((1, 1, "a")).limit(0), scratch, ["id"], ["at"], F.col("id")) == [] and rows() == []
    assert merge((1, 1, "a"), (11, 1, "b"), (12, 1, "c"), (None, 1, "d")) == ["0", "1", "none"]
    before = files(0)
    assert merge((11, 2, "e"), (11, 2, "e"), (25, 1, None), (1, 1, "a"), (None, 0, "old")) == ["1", "2"]
    assert before and files(0) == before
    assert rows() == sorted([(1, 1, "a"), (11, 2, "e"), (12, 1, "c"), (25, 1, None), (None, 1, "d")], key=str)


def test_order_gaps_and_consistency(star):
    conversions, customers, orders, _, _ = star
    gaps = {r.order_number: (r.previous_order_date, r.days_since_previous)
            for r in c360.order_gaps(orders, customers).collect()}
    assert gaps[1000] == (None, None) and gaps[1001] == (day(3), 6) and gaps[1007] == (day(24), 0)
    problems = {(r.conversion_id, r.problem) for r in c360.order_consistency(conversions, orders).collect()}
    assert (40, "no_order") in problems
    assert all(p != "customer_differs" for _, p in problems)


def test_current_customer_prefers_the_open_version(spark):
    df = spark.createDataFrame(
        [(1, 7, "a", "x", None, "ON", dt.date(2020, 1, 1), dt.date(2021, 1, 1)),
         (2, 7, "b", "x", None, "ON", dt.date(2021, 1, 2), None),
         (3, 8, "c", "y", None, "QC", dt.date(2020, 1, 1), dt.date(2020, 6, 1)),
         (4, 8, "d", "y", None, "QC", dt.date(2020, 6, 2), dt.date(2020, 7, 1))],
        "sk_customer bigint, customer_id bigint, first_name string, last_name string, email string, "
        "province string, valid_from date, valid_to date")
    got = {r.customer_id: r.sk_customer for r in c360.current_customers(df).collect()}
    assert got == {7: 2, 8: 4}


def test_reactivation_funnel_gap_and_horizon(spark, star):
    _, _, orders, _, _ = star
    # Customer 1 orders on days 3, 9, 11 and 23 of January; a horizon of 14 days from
    # day 9 covers days 9-22, so day 23 falls just outside it.
    conversions = spark.createDataFrame(
        [(50, 1, day(9), "Reactivation", " Email"), (51, 1, day(9), " reactivation", None),
         (52, 1, day(3), "REACTIVATION", "web"), (53, 2, day(20), "reactivation", "web"),
         (54, None, day(20), "reactivation", "web"), (55, 1, day(11), "acquisition", "web")],
        "conversion_id bigint, fk_customer bigint, conversion_date date, conversion_type string, "
        "conversion_channel string")
    got = {r.conversion_id: r for r in c360.reactivation_funnel(conversions, orders, horizon_days=14).collect()}
    assert set(got) == {50, 51, 52, 53, 54}
    r = got[50]
    assert (r.channel, r.previous_order_date, r.days_since_previous_order, r.weeks_since_previous_order) == \
        ("email", day(3), 6, 0)
    assert (r.orders_next_12_weeks, r.revenue_next_12_weeks) == (2, Decimal("15.00"))
    assert got[51].channel == "unknown" and got[51].revenue_next_12_weeks == Decimal("15.00")
    first = got[52]
    assert first.previous_order_date is None and first.days_since_previous_order is None
    assert (first.orders_next_12_weeks, first.revenue_next_12_weeks) == (3, Decimal("22.00"))
    later = got[53]
    assert (later.previous_order_date, later.days_since_previous_order, later.orders_next_12_weeks) == (day(18), 2, 0)
    assert later.revenue_next_12_weeks == Decimal("0.00")
    assert got[54].orders_next_12_weeks is None and got[54].previous_order_date is None
