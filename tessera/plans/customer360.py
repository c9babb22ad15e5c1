"""Customer 360 over the online shop's star schema.

Facts: ``shop_orders`` (one row per order *load*; an order can be loaded
again with a correction) and ``conversions`` (a customer's first order, or
an order after a long gap). Dimensions: ``customer_dimension`` (versioned by
``valid_from``/``valid_to``), ``date_dimension`` (a fixed calendar with
``year_week`` labels that sort as text) and ``product_dimension``.

Orders always count once, in their latest load. No join carries a hint:
Spark broadcasts a side, such as the calendar or the product list, only if it
measures it as small, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.latest import latest_per_key
from tessera.operators.windows import bucketed_rank, next_strictly_later
from tessera.session import new_run_dir
from tessera.sources.sinks import publish_view, read_latest, read_parts, upsert_parts, write_version
from tessera.sources.tables import Tables

MONEY = "decimal(38,2)"
END_WEEK = "2024-W01"
ORDERS_PER_PART = 5_000_000

ORDER_COLUMNS = ["order_number", "fk_customer", "fk_product", "fk_order_date", "order_date", "unit_price",
                 "discount_value", "price_paid", "loaded_at"]

CONVERSION_COLUMNS = ["customer_id", "first_name", "last_name", "conversion_id", "conversion_number",
                      "conversion_type", "conversion_date", "conversion_week", "conversion_channel",
                      "next_conversion_week", "first_order_number", "first_order_date", "first_order_week",
                      "first_order_product", "first_order_unit_price", "first_order_discount",
                      "first_order_total_paid"]

LEDGER_COLUMNS = CONVERSION_COLUMNS + ["week_counter", "order_week", "orders_placed", "total_before_discounts",
                                       "total_discounts", "total_paid_in_week", "conversion_cumulative_revenue",
                                       "lifetime_cumulative_revenue"]


# ---------------------------------------------------------------- building blocks

def latest_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order_number: its load with the greatest ``loaded_at``.

    ``columns`` names the order columns a job needs (``order_number`` and
    ``loaded_at`` always come along). The latest row travels through the
    aggregate as one struct, which column pruning cannot see into, so asking
    only for the columns used keeps the scan and the shuffle narrow.
    """
    cols = ORDER_COLUMNS if columns is None else list(dict.fromkeys(["order_number", *columns, "loaded_at"]))
    return latest_per_key(orders.select(*cols), ["order_number"], ["loaded_at"])


def calendar_weeks(dates: DataFrame) -> DataFrame:
    """``sk_date -> year_week`` for joins."""
    return dates.select("sk_date", "year_week")


def week_of(df: DataFrame, dates: DataFrame, key: str, name: str) -> DataFrame:
    """Add the ``year_week`` of a date key; NULL when the key is NULL or unmatched."""
    cal = calendar_weeks(dates).withColumnRenamed("sk_date", "_wk_key").withColumnRenamed("year_week", name)
    return df.join(cal, F.col(key) == F.col("_wk_key"), "left").drop("_wk_key")


def distinct_weeks(dates: DataFrame) -> DataFrame:
    return dates.select("year_week").distinct()


def current_customers(customers: DataFrame) -> DataFrame:
    """The current version of each customer_id.

    Prefer an open row (NULL ``valid_to``), then the latest ``valid_from``,
    then the greatest ``sk_customer``.
    """
    cols = ["sk_customer", "customer_id", "first_name", "last_name", "email", "province", "valid_from", "valid_to"]
    return latest_per_key(customers.select(*cols), ["customer_id"],
                          [F.col("valid_to").isNull(), "valid_from", "sk_customer"])


# Of distinct weeks: their labels in text order, about 52 a year.
CALENDAR = "sort_array(collect_list(struct(year_week))).year_week"

WEEKLY_MEASURES = ["total_before_discounts", "total_discounts", "total_paid_in_week"]
WEEKLY_ORDER_COLUMNS = ["fk_customer", "fk_order_date", "unit_price", "discount_value", "price_paid"]


def weekly_customer_orders(orders_latest: DataFrame, dates: DataFrame) -> DataFrame:
    """Order totals per (customer key, week) for pairs that have orders.

    Orders without a week (NULL or unknown date key) are dropped by the
    inner join with the calendar.
    """
    cal = calendar_weeks(dates)
    dated = orders_latest.join(cal, orders_latest["fk_order_date"] == cal["sk_date"], "inner")
    return dated.groupBy(F.col("fk_customer").alias("sk_customer"), F.col("year_week").alias("order_week")).agg(
        F.coalesce(F.sum("unit_price"), F.lit(0)).cast(MONEY).alias("total_before_discounts"),
        F.coalesce(F.sum("discount_value"), F.lit(0)).cast(MONEY).alias("total_discounts"),
        F.coalesce(F.sum("price_paid"), F.lit(0)).cast(MONEY).alias("total_paid_in_week"))


# ---------------------------------------------------------------- jobs as DataFrame functions

def conversions_enriched(conversions: DataFrame, customers: DataFrame, orders: DataFrame, dates: DataFrame,
                         products: DataFrame, keep_customer_key: bool = False,
                         orders_latest: DataFrame | None = None) -> DataFrame:
    """Each conversion with its customer, number, weeks, next conversion week and first order.

    The next conversion is the smallest date key among the same customer
    key's conversions on a strictly later date, found with a growing
    descending window instead of a self-join over all pairs.
    """
    conv = conversions.select("conversion_id", "fk_customer", "fk_product", "fk_conversion_date",
                              "conversion_date", "conversion_type", "conversion_channel", "order_number")
    conv = next_strictly_later(conv, ["fk_customer"], "conversion_date", "fk_conversion_date", "_next_date_key")
    cust = customers.select("sk_customer", "customer_id", "first_name", "last_name")
    conv = conv.join(cust, conv["fk_customer"] == cust["sk_customer"], "left")
    # Unknown customers form one NULL group, which can be large: rank in id buckets.
    conv = bucketed_rank(conv, ["customer_id"], "conversion_id", "conversion_number")
    conv = week_of(conv, dates, "fk_conversion_date", "conversion_week")
    conv = week_of(conv, dates, "_next_date_key", "next_conversion_week")
    latest = orders_latest if orders_latest is not None else latest_orders(orders)
    first = latest.select(
        F.col("order_number").alias("_order"), F.col("order_number").alias("first_order_number"),
        F.col("order_date").alias("first_order_date"), F.col("fk_order_date").alias("_order_date_key"),
        F.col("unit_price").alias("first_order_unit_price"), F.col("discount_value").alias("first_order_discount"),
        F.col("price_paid").alias("first_order_total_paid"))
    conv = conv.join(first, conv["order_number"] == first["_order"], "left")
    conv = week_of(conv, dates, "_order_date_key", "first_order_week")
    prod = (products.select(F.col("sk_product").alias("_product"),
                                              F.col("product_name").alias("first_order_product")))
    conv = conv.join(prod, conv["fk_product"] == prod["_product"], "left")
    extra = ["sk_customer"] if keep_customer_key else []
    return conv.select(*CONVERSION_COLUMNS, *extra)


def numbered_weeks(dates: DataFrame) -> DataFrame:
    """Distinct calendar weeks numbered 0..W-1 in label order.

    A calendar has about 52 weeks a year, so the global numbering window
    sees a few thousand rows at most.
    """
    weeks = distinct_weeks(dates)
    return (weeks.withColumn("_idx", (F.row_number().over(Window.orderBy("year_week")) - 1)
                                               .cast("int")))


def weekly_history(customers: DataFrame, orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Every customer key and calendar week, zero-filled, with an ordered-that-week flag.

    The output is by definition the full customer-by-week grid. Each
    customer key's weeks with orders travel as one small map (at most one
    entry per calendar week), joined to the distinct customer keys; only
    then does each key expand to the calendar's week numbers with a
    generator and look its totals up, so the grid itself is never shuffled.
    """
    n_weeks = distinct_weeks(dates).count()
    measures = ["total_before_discounts", "total_discounts", "total_paid_in_week"]
    weekly = weekly_customer_orders(latest_orders(orders, WEEKLY_ORDER_COLUMNS), dates)
    maps = weekly.groupBy("sk_customer").agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("order_week").alias("k"), F.struct(*measures).alias("v")))).alias("_weeks"))
    keys = customers.select("sk_customer").distinct().join(maps, "sk_customer", "left")
    grid = (keys.withColumn("_idx", F.explode(F.sequence(F.lit(0), F.lit(n_weeks - 1))))
                .join(numbered_weeks(dates).withColumnRenamed("year_week", "order_week"), "_idx"))
    week = F.element_at(F.col("_weeks"), F.col("order_week"))
    return grid.select(
        "sk_customer", "order_week",
        F.when(week.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("orders_placed"),
        *[F.coalesce(week[c], F.lit(0)).cast(MONEY).alias(c) for c in measures])


def ledger_periods(conversions: DataFrame, customers: DataFrame, orders: DataFrame, dates: DataFrame,
                   products: DataFrame, end_week: str = END_WEEK) -> DataFrame:
    """The ledger with one row per conversion, whose ``totals`` hold the revenue of its period.

    A conversion's period runs from its week up to (not including) the next
    conversion's week, or ``end_week``. Revenue only changes in weeks with
    orders, so ``totals`` has an entry for each of these and for the first
    week. It holds for the weeks ``since`` to ``until``, counted from 1 in the
    conversion's week; ``ordered`` has the week ``since`` and what was ordered
    in it, and is NULL if nothing was.
    ``weekly_rows`` turns this into one row per week.
    """
    # One latest-load merge feeds both the first-order lookup and the weekly totals.
    latest = latest_orders(orders)
    conv = conversions_enriched(conversions, customers, orders, dates, products, keep_customer_key=True,
                                orders_latest=latest)
    conv = conv.where(F.col("sk_customer").isNotNull())

    # A week's number is its place in the calendar, from 0.
    weeks = distinct_weeks(dates)
    calendar = weeks.agg(F.expr(CALENDAR)).scalar()
    end = weeks.where(F.col("year_week") < F.lit(end_week)).agg(F.count("*").cast("int")).scalar()
    number = lambda week: (F.array_position(calendar, F.col(week)) - 1).cast("int")
    conv = conv.withColumn("_lo", number("conversion_week"))
    conv = conv.withColumn("_end", F.when(F.col("next_conversion_week").isNull(), end).otherwise(number("next_conversion_week")))
    conv = conv.where(F.col("_lo") < F.col("_end"))

    # A customer's weeks with orders travel as one array: at most one entry per calendar
    # week and customer version. It joins the conversions by customer_id. Each conversion
    # keeps the weeks of its own period, and sees those of the customer's other
    # conversions; both running sums are then sums over these short arrays.
    weekly = weekly_customer_orders(latest, dates).where("order_week is not null").withColumn("_idx", number("order_week"))
    cust = customers.select("sk_customer", "customer_id")
    ordered = (weekly.join(cust, "sk_customer").groupBy("customer_id")
                     .agg(F.collect_list(F.struct("sk_customer", "_idx", F.struct("order_week", *WEEKLY_MEASURES).alias("ordered"))).alias("_ordered")))
    conv = conv.join(ordered, "customer_id", "left")
    inside = lambda w: (w["sk_customer"] == F.col("sk_customer")) & (w["_idx"] >= F.col("_lo")) & (w["_idx"] < F.col("_end"))
    conv = conv.withColumn("_own", F.filter(F.coalesce("_ordered", F.array()), inside)).drop("_ordered")
    paid = F.transform("_own", lambda w: F.struct(w["_idx"].alias("week"), F.col("conversion_id").alias("conversion"), w["ordered"]["total_paid_in_week"].alias("paid")))
    conv = conv.withColumn("_all", F.flatten(F.collect_list(paid).over(Window.partitionBy("customer_id"))))
    # Within a week, what later conversions bring in counts from the next week on.
    counts_from = lambda w: w["week"] + (w["conversion"] > F.col("conversion_id")).cast("int")
    conv = conv.withColumn("_all", F.transform("_all", lambda w: F.struct(counts_from(w).alias("week"), w["paid"])))

    def total(weeks, week, value, last):
        return F.aggregate(weeks, F.lit(0).cast(MONEY), lambda sum_, w: F.when(w[week] <= last, (sum_ + value(w)).cast(MONEY)).otherwise(sum_))

    turns = F.filter(F.transform("_all", lambda w: w["week"]), lambda i: (i > F.col("_lo")) & (i < F.col("_end")))
    conv = conv.withColumn("_turns", F.array_sort(F.array_distinct(F.concat(F.array("_lo"), turns))))
    totals = F.transform("_turns", lambda i, k: F.struct(
        (i - F.col("_lo") + 1).alias("since"), (F.coalesce(F.get("_turns", k + 1), F.col("_end")) - F.col("_lo")).alias("until"),
        F.get(F.filter("_own", lambda w: w["_idx"] == i), F.lit(0))["ordered"].alias("ordered"),
        total("_own", "_idx", lambda w: w["ordered"]["total_paid_in_week"], i).alias("conversion_cumulative_revenue"),
        total("_all", "week", lambda w: w["paid"], i).alias("lifetime_cumulative_revenue")))
    return conv.select(*CONVERSION_COLUMNS, totals.alias("totals"))


def weekly_rows(periods: str, dates: str) -> str:
    """SQL for the ledger's rows, one per conversion and week, from relations like ``ledger_periods`` and the calendar."""
    calendar = f"(SELECT {CALENDAR} FROM (SELECT DISTINCT year_week FROM {dates}))"
    measures = [f"CAST(IF(week_counter = since, coalesce(ordered.{m}, 0), 0) AS {MONEY}) AS {m}" for m in WEEKLY_MEASURES]
    return f"""
        SELECT {", ".join(CONVERSION_COLUMNS)}, week_counter, {calendar}[first_week + week_counter - 2] AS order_week,
               CAST(week_counter = since AND ordered IS NOT NULL AS int) AS orders_placed, {", ".join(measures)},
               conversion_cumulative_revenue, lifetime_cumulative_revenue
        FROM (SELECT *, explode(sequence(since, until)) AS week_counter
              FROM (SELECT *, CAST(array_position({calendar}, conversion_week) AS int) AS first_week, inline(totals) FROM {periods}))"""


def ledger(conversions: DataFrame, customers: DataFrame, orders: DataFrame, dates: DataFrame,
           products: DataFrame, end_week: str = END_WEEK) -> DataFrame:
    """One row per conversion and calendar week of its period, with weekly and cumulative revenue.

    Rows grow with conversions times period length, never with customers
    times the whole calendar. Weeks without orders are filled in last: the
    expanded rows are neither shuffled nor sorted.
    """
    periods = ledger_periods(conversions, customers, orders, dates, products, end_week)
    return conversions.sparkSession.sql(weekly_rows("{periods}", "{dates}"), periods=periods, dates=dates)


def cohort_retention(ledger_rows: DataFrame) -> DataFrame:
    """Share of each conversion-week cohort still ordering in each week of its period."""
    return ledger_rows.groupBy("conversion_week", "week_counter").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.count_if(F.col("orders_placed") == 1).alias("active"),
        (F.count_if(F.col("orders_placed") == 1) / F.count(F.lit(1))).alias("active_share"),
        F.sum("total_paid_in_week").cast(MONEY).alias("paid"))


def lifetime_summary(orders: DataFrame, customers: DataFrame, conversions: DataFrame, dates: DataFrame) -> DataFrame:
    """Per customer_id: orders, first and last order, money, active weeks and conversions."""
    cust = customers.select("sk_customer", "customer_id")
    o = latest_orders(orders, ["fk_customer", "fk_order_date", "order_date", "discount_value", "price_paid"])
    o = o.join(cust, o["fk_customer"] == cust["sk_customer"], "inner")
    o = week_of(o, dates, "fk_order_date", "_week")
    per_customer = o.groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("orders"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.coalesce(F.sum("price_paid"), F.lit(0)).cast(MONEY).alias("total_paid"),
        F.coalesce(F.sum("discount_value"), F.lit(0)).cast(MONEY).alias("total_discounts"),
        F.count_distinct("_week").alias("active_weeks"))
    conv = (conversions.select("fk_customer").join(cust, F.col("fk_customer") == F.col("sk_customer"), "inner")
                       .groupBy("customer_id").agg(F.count(F.lit(1)).alias("conversions")))
    return (per_customer.join(conv, "customer_id", "left")
                        .withColumn("conversions", F.coalesce("conversions", F.lit(0)).cast("long")))


def order_gaps(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with the same customer's previous order date and the days between.

    Orders are ordered by date, then order number. Rather than sorting each
    customer's orders in one window partition (one task for a guest account
    holding a large share of all orders), the job works per customer and
    day: the day's first order number comes from a grouped minimum
    (combined map-side), the previous order day from a window over the
    customer's *distinct order days*, which is bounded by the calendar.
    An order that is not its day's first has a same-day predecessor.
    """
    cust = customers.select("sk_customer", "customer_id")
    o = latest_orders(orders, ["fk_customer", "order_date"]).select("order_number", "fk_customer", "order_date")
    o = o.join(cust, o["fk_customer"] == cust["sk_customer"], "inner").select("order_number", "customer_id",
                                                                               "order_date")
    days = o.groupBy("customer_id", "order_date").agg(F.min("order_number").alias("_first"))
    days = days.withColumn("_prev_day", F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")))
    joined = o.join(days, ["customer_id", "order_date"], "inner")
    prev = F.when(F.col("order_number") == F.col("_first"), F.col("_prev_day")).otherwise(F.col("order_date"))
    return joined.select("order_number", "customer_id", "order_date", prev.alias("previous_order_date")).withColumn(
        "days_since_previous", F.datediff("order_date", "previous_order_date").cast("int"))


def _channel() -> F.Column:
    return F.coalesce(F.lower(F.trim("conversion_channel")), F.lit("unknown"))


def channel_weekly(conversions: DataFrame, orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Conversions, distinct customers and first-order revenue per conversion week and channel."""
    paid = latest_orders(orders, ["price_paid"]).select(F.col("order_number").alias("_order"),
                                                        F.col("price_paid").alias("_paid"))
    c = conversions.join(paid, conversions["order_number"] == paid["_order"], "left")
    c = week_of(c, dates, "fk_conversion_date", "conversion_week")
    return c.groupBy("conversion_week", _channel().alias("channel")).agg(
        F.count(F.lit(1)).alias("conversions"),
        F.count_distinct("fk_customer").alias("customers"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(MONEY).alias("first_order_paid"))


REACTIVATION_HORIZON_DAYS = 84  # twelve weeks, the gap that defines a reactivation


def reactivation_funnel(conversions: DataFrame, orders: DataFrame,
                        horizon_days: int = REACTIVATION_HORIZON_DAYS) -> DataFrame:
    """Per reactivation: days and weeks since the customer's previous order, and orders and
    revenue (latest loads) from the reactivation day through the next ``horizon_days`` days.

    The previous order is the latest order on a strictly earlier day. Instead of
    joining each reactivation to all of its customer's orders, orders are
    reduced to one row per customer key and day (combined map-side), the
    reactivation days are added as zero rows, and two range windows over the
    day number answer both questions. A window partition holds one customer
    key's distinct active days, which the calendar bounds however many orders
    a key (the guest account) has. Rows without a customer key or date get
    NULL measures.
    """
    react = conversions.where(F.lower(F.trim("conversion_type")) == F.lit("reactivation")).select(
        "conversion_id", "fk_customer", "conversion_date", _channel().alias("channel"))
    day_no = F.unix_date("_day")
    paid = (latest_orders(orders, ["fk_customer", "order_date", "price_paid"])
            .where(F.col("fk_customer").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("fk_customer", F.col("order_date").alias("_day"))
            .agg(F.count(F.lit(1)).alias("_orders"), F.coalesce(F.sum("price_paid"), F.lit(0)).cast(MONEY).alias("_paid"))
            .withColumn("_start", F.lit(False)))
    starts = (react.where(F.col("fk_customer").isNotNull() & F.col("conversion_date").isNotNull())
                   .select("fk_customer", F.col("conversion_date").alias("_day")).distinct()
                   .select("fk_customer", "_day", F.lit(0).cast("long").alias("_orders"),
                           F.lit(0).cast(MONEY).alias("_paid"), F.lit(True).alias("_start")))
    by_day = Window.partitionBy("fk_customer").orderBy(day_no)
    before = by_day.rangeBetween(Window.unboundedPreceding, -1)
    ahead = by_day.rangeBetween(0, horizon_days - 1)
    days = (paid.unionByName(starts)
                .select("fk_customer", "_day", "_start",
                        F.max(F.when(F.col("_orders") > 0, F.col("_day"))).over(before).alias("previous_order_date"),
                        F.sum("_orders").over(ahead).cast("long").alias("orders_next_12_weeks"),
                        F.sum("_paid").over(ahead).cast(MONEY).alias("revenue_next_12_weeks"))
                .where(F.col("_start"))
                .select(F.col("fk_customer").alias("_cust"), F.col("_day").alias("_conv_day"), "previous_order_date",
                        "orders_next_12_weeks", "revenue_next_12_weeks"))
    joined = react.join(days, (react["fk_customer"] == days["_cust"]) & (react["conversion_date"] == days["_conv_day"]),
                        "left")
    gap = F.datediff("conversion_date", "previous_order_date")
    return joined.select("conversion_id", "fk_customer", "conversion_date", "channel", "previous_order_date",
                         gap.cast("int").alias("days_since_previous_order"),
                         F.floor(gap / F.lit(7)).cast("int").alias("weeks_since_previous_order"),
                         "orders_next_12_weeks", "revenue_next_12_weeks")


def weekly_active_customers(orders: DataFrame, customers: DataFrame, conversions: DataFrame,
                            dates: DataFrame) -> DataFrame:
    """Per calendar week: customers who ordered, orders, revenue and conversions; idle weeks kept."""
    cust = customers.select("sk_customer", "customer_id")
    o = latest_orders(orders, ["fk_customer", "fk_order_date", "price_paid"])
    o = o.join(cust, o["fk_customer"] == cust["sk_customer"], "inner")
    o = o.join(calendar_weeks(dates), o["fk_order_date"] == F.col("sk_date"), "inner")
    ordered = o.groupBy("year_week").agg(
        F.count_distinct("customer_id").alias("active_customers"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("price_paid"), F.lit(0)).cast(MONEY).alias("paid"))
    conv = (conversions.join(calendar_weeks(dates), conversions["fk_conversion_date"] == F.col("sk_date"), "inner")
                       .groupBy("year_week").agg(F.count(F.lit(1)).alias("conversions")))
    weeks = distinct_weeks(dates)
    out = weeks.join(ordered, "year_week", "left").join(conv, "year_week", "left")
    return out.select("year_week",
                      F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
                      F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      F.coalesce("paid", F.lit(0).cast(MONEY)).alias("paid"),
                      F.coalesce("conversions", F.lit(0)).cast("long").alias("conversions"))


def product_weekly_revenue(orders: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders and money per product and week, ranked by paid revenue within the week."""
    o = latest_orders(orders, ["fk_product", "fk_order_date", "unit_price", "discount_value", "price_paid"]).join(
        calendar_weeks(dates), F.col("fk_order_date") == F.col("sk_date"), "inner")
    per = o.groupBy("fk_product", "year_week").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("unit_price"), F.lit(0)).cast(MONEY).alias("gross"),
        F.coalesce(F.sum("discount_value"), F.lit(0)).cast(MONEY).alias("discounts"),
        F.coalesce(F.sum("price_paid"), F.lit(0)).cast(MONEY).alias("paid"))
    prod = products.select(F.col("sk_product").alias("_p"), "product_name")
    per = per.join(prod, per["fk_product"] == prod["_p"], "left")
    per = per.withColumn("paid_rank", F.rank().over(Window.partitionBy("year_week").orderBy(F.col("paid").desc()))
                         .cast("int"))
    return per.select("fk_product", "year_week", "product_name", "orders", "gross", "discounts", "paid", "paid_rank")


def order_consistency(conversions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per conversion and disagreement with its order (or a missing order)."""
    o = latest_orders(orders, ["fk_customer", "order_date", "fk_product"]).select(
        F.col("order_number").alias("_order"), F.col("fk_customer").alias("_cust"),
        F.col("order_date").alias("_date"), F.col("fk_product").alias("_prod"))
    c = conversions.join(o, conversions["order_number"] == o["_order"], "left")
    missing = F.col("_order").isNull()
    problems = F.array(
        F.when(missing, F.lit("no_order")),
        F.when(~missing & ~F.col("fk_customer").eqNullSafe(F.col("_cust")), F.lit("customer_differs")),
        F.when(~missing & ~F.col("conversion_date").eqNullSafe(F.col("_date")), F.lit("date_differs")),
        F.when(~missing & ~F.col("fk_product").eqNullSafe(F.col("_prod")), F.lit("product_differs")))
    return (c.select("conversion_id", F.explode(F.array_compact(problems)).alias("problem"), "order_number",
                     "fk_customer", "conversion_date"))


def _integrity(fact: DataFrame, table: str, checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    joined = fact
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (col, target, name) in enumerate(checks):
        joined = joined.join(target, joined[col] == target[name], "left")
        aggs += [F.count_if(F.col(col).isNull()).alias(f"n{i}"),
                 F.count_if(F.col(col).isNotNull() & F.col(f"{name}_hit").isNull()).alias(f"d{i}")]
    stats = joined.agg(*aggs)
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(f"{table}.{col}").alias("foreign_key"), F.col("rows").cast("long").alias("rows_checked"),
                 F.col(f"n{i}").cast("long").alias("null_keys"), F.col(f"d{i}").cast("long").alias("dangling"))
        for i, (col, _, _) in enumerate(checks)])))


def schema_integrity(orders: DataFrame, conversions: DataFrame, customers: DataFrame, products: DataFrame,
                     dates: DataFrame) -> DataFrame:
    """NULL and dangling counts for every foreign key of the order star schema.

    Each fact table is scanned once: its keys are left-joined to the
    distinct keys of each target (one row per key, so no fan-out), and a
    single aggregate counts every check.
    """
    def keyset(df, col, name):
        return df.select(F.col(col).alias(name)).distinct().withColumn(f"{name}_hit", F.lit(True))

    cust = keyset(customers, "sk_customer", "_c")
    prod = keyset(products, "sk_product", "_p")
    day = keyset(dates, "sk_date", "_d")
    order_keys = keyset(orders, "order_number", "_o")
    o = orders.select("fk_customer", "fk_product", "fk_order_date")
    c = conversions.select("fk_customer", "fk_product", "fk_conversion_date", "order_number")
    return _integrity(o, "shop_orders", [("fk_customer", cust, "_c"), ("fk_product", prod, "_p"),
                                         ("fk_order_date", day, "_d")]).unionByName(
        _integrity(c, "conversions", [("fk_customer", cust, "_c"), ("fk_product", prod, "_p"),
                                      ("fk_conversion_date", day, "_d"), ("order_number", order_keys, "_o")]))


# ---------------------------------------------------------------- jobs on a data folder

def _t(spark, data_dir) -> Tables:
    return Tables(spark, data_dir)


def run_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversions_enriched(t.conversions, t.customer_dimension, t.shop_orders, t.date_dimension,
                                t.product_dimension)


def run_weekly_history(spark, data_dir):
    t = _t(spark, data_dir)
    return weekly_history(t.customer_dimension, t.shop_orders, t.date_dimension)


def build_ledger(spark, data_dir, end_week: str = END_WEEK) -> DataFrame:
    t = _t(spark, data_dir)
    return ledger(t.conversions, t.customer_dimension, t.shop_orders, t.date_dimension, t.product_dimension,
                  end_week)


def run_ledger(spark, data_dir, out_dir: str | None = None, end_week: str = END_WEEK):
    """Store the ledger, then publish it as view ``customer360.customer360`` (replacing an older one)."""
    out_dir = out_dir or new_run_dir(spark, "customer360_ledger")
    table = f"{out_dir}/customer360"
    version = write_version(build_ledger(spark, data_dir, end_week), table)
    publish_view(spark, "customer360", "customer360", table, version)
    return spark.table("customer360.customer360")


def run_cohort_retention(spark, data_dir):
    return cohort_retention(build_ledger(spark, data_dir))


def run_current_customers(spark, data_dir):
    return current_customers(_t(spark, data_dir).customer_dimension)


def upsert_orders(orders: DataFrame, table: str) -> list[str]:
    """Merge order loads into a table keyed by order_number, in parts of ``ORDERS_PER_PART`` numbers; returns the parts written.

    Order numbers rise with time, so a day's loads touch the newest parts and those of corrected orders.
    """
    return upsert_parts(orders, table, ["order_number"], ["loaded_at"], F.floor(F.col("order_number") / ORDERS_PER_PART))


def run_latest_orders(spark, data_dir, out_dir: str | None = None):
    """Upsert the order loads into a table keyed by order_number; return the stored table."""
    out_dir = out_dir or new_run_dir(spark, "shop_orders_latest")
    table = f"{out_dir}/shop_orders_latest"
    orders = _t(spark, data_dir).shop_orders.select(*ORDER_COLUMNS)
    upsert_orders(orders, table)
    return read_parts(spark, table, orders.schema)


def run_lifetime_summary(spark, data_dir):
    t = _t(spark, data_dir)
    return lifetime_summary(t.shop_orders, t.customer_dimension, t.conversions, t.date_dimension)


def run_order_gaps(spark, data_dir):
    t = _t(spark, data_dir)
    return order_gaps(t.shop_orders, t.customer_dimension)


def run_reactivation_funnel(spark, data_dir):
    t = _t(spark, data_dir)
    return reactivation_funnel(t.conversions, t.shop_orders)


def run_channel_weekly(spark, data_dir):
    t = _t(spark, data_dir)
    return channel_weekly(t.conversions, t.shop_orders, t.date_dimension)


def run_weekly_active_customers(spark, data_dir):
    t = _t(spark, data_dir)
    return weekly_active_customers(t.shop_orders, t.customer_dimension, t.conversions, t.date_dimension)


def run_product_weekly_revenue(spark, data_dir):
    t = _t(spark, data_dir)
    return product_weekly_revenue(t.shop_orders, t.product_dimension, t.date_dimension)


def run_order_consistency(spark, data_dir):
    t = _t(spark, data_dir)
    return order_consistency(t.conversions, t.shop_orders)


def run_schema_integrity(spark, data_dir):
    t = _t(spark, data_dir)
    return schema_integrity(t.shop_orders, t.conversions, t.customer_dimension, t.product_dimension,
                            t.date_dimension)


def order_corrections(orders: DataFrame) -> DataFrame:
    """Orders loaded more than once at different times: first and latest paid amounts and the change.

    Copies of one load (same ``loaded_at``) count once. Every measure is a
    grouped aggregate per order, combined map-side.
    """
    return (orders.groupBy("order_number").agg(
                F.count_distinct("loaded_at").alias("loads"),
                F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("latest_loaded_at"),
                F.min_by("price_paid", "loaded_at").alias("first_price_paid"),
                F.max_by("price_paid", "loaded_at").alias("latest_price_paid"))
            .where(F.col("loads") > 1)
            .withColumn("paid_change", (F.col("latest_price_paid") - F.col("first_price_paid")).cast("decimal(13,2)")))


def run_order_corrections(spark, data_dir):
    return order_corrections(_t(spark, data_dir).shop_orders)


def _with_score(customers: DataFrame, measure: F.Column, bucket: F.Column, name: str) -> DataFrame:
    """``customers`` with a score ``name`` from 1 to 5: 1 + floor(5 * share of customers with a lower ``measure``).

    Customers are counted per value. Values are summed up within their bucket,
    and only the buckets' totals meet in one task.
    """
    rows = customers.withColumn("_value", measure)
    values = rows.groupBy("_value").agg(F.count("*").alias("_n")).withColumn("_bucket", bucket)
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = values.groupBy("_bucket").agg(F.sum("_n").alias("_total")).select(
        "_bucket", F.coalesce(F.sum("_total").over(before(Window.orderBy("_bucket"))), F.lit(0)).alias("_lower"),
        F.sum("_total").over(Window.partitionBy()).alias("_all"))
    inside = F.coalesce(F.sum("_n").over(before(Window.partitionBy("_bucket").orderBy("_value"))), F.lit(0))
    scores = values.withColumn("_inside", inside).join(totals, "_bucket").select(
        "_value", (F.expr("5 * (_lower + _inside) div _all") + 1).cast("int").alias(name))
    return rows.join(scores, "_value").drop("_value")


def rfm_segments(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's last order, number of orders and money paid, scored from 1 to 5 against all customers.

    Orders count in their latest load; those of unknown customer keys are left out.
    """
    o = latest_orders(orders, ["fk_customer", "order_date", "price_paid"])
    keyed = o.groupBy("fk_customer").agg(F.max("order_date").alias("last"), F.count("*").alias("orders"), F.sum("price_paid").alias("paid"))
    known = keyed.join(customers.select(F.col("sk_customer").alias("fk_customer"), "customer_id"), "fk_customer")
    each = known.groupBy("customer_id").agg(F.max("last").alias("last"), F.sum("orders").alias("orders"),
                                            F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("paid"))
    end = each.agg(F.max("last")).scalar()
    found = each.select("customer_id", F.date_diff(end, "last").alias("recency_days"), "orders", "paid")
    found = _with_score(found, -F.col("recency_days"), F.col("_value"), "recency_score")
    found = _with_score(found, F.col("orders"), F.col("_value"), "frequency_score")
    return _with_score(found, F.col("paid"), F.floor(F.col("_value") / 100), "monetary_score").select(
        "customer_id", "recency_days", "orders", "paid", "recency_score", "frequency_score", "monetary_score")


def run_rfm_segments(spark, data_dir):
    t = _t(spark, data_dir)
    return rfm_segments(t.shop_orders, t.customer_dimension)


def due_conversions(orders: DataFrame, customers: DataFrame, gap_days: int = REACTIVATION_HORIZON_DAYS) -> DataFrame:
    """The conversions that the orders call for: a customer's first order day, and each after more than ``gap_days`` without one.

    Orders are reduced to order days before the join and the window, so a hot
    account counts for no more days than the calendar has.
    """
    days = latest_orders(orders, ["fk_customer", "order_date"]).select("fk_customer", "order_date").distinct()
    days = days.join(customers.select(F.col("sk_customer").alias("fk_customer"), "customer_id"), "fk_customer").select("customer_id", "order_date").distinct()
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    kind = F.when(before.isNull(), "acquisition").when(F.datediff("order_date", before) > gap_days, "reactivation")
    return days.select("customer_id", F.col("order_date").alias("conversion_date"), kind.alias("due_type")).where("due_type is not null")


def compare_conversions(due: DataFrame, conversions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer and day with a due or recorded conversion: the due type, how many are recorded, and what is wrong."""
    known = conversions.join(customers.select(F.col("sk_customer").alias("fk_customer"), "customer_id"), "fk_customer")
    recorded = known.groupBy("customer_id", "conversion_date").agg(F.count("*").alias("_n"), F.max(F.lower(F.trim("conversion_type"))).alias("_type"))
    n = F.coalesce("_n", F.lit(0))
    finding = (F.when(F.col("due_type").isNull(), "unfounded").when(n == 0, "missing").when(n > 1, "repeated")
                .when(~F.col("_type").eqNullSafe(F.col("due_type")), "type_differs").otherwise("agrees"))
    return due.join(recorded, ["customer_id", "conversion_date"], "full").select("customer_id", "conversion_date", "due_type", n.cast("long").alias("recorded"), finding.alias("finding"))


def run_conversion_rebuild(spark, data_dir, out_dir: str | None = None):
    """Write the due conversions to ``conversions_due`` under ``out_dir``; return how the recorded ones compare with them."""
    t, table = _t(spark, data_dir), f"{out_dir or new_run_dir(spark, 'conversion_rebuild')}/conversions_due"
    version = write_version(due_conversions(t.shop_orders, t.customer_dimension), table)
    return compare_conversions(read_latest(spark, table, version), t.conversions, t.customer_dimension)
