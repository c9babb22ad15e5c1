"""Reference SQL for the Customer 360 jobs, in DuckDB's dialect."""

LATEST_ORDERS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_number ORDER BY loaded_at DESC) AS rn FROM shop_orders) t
WHERE rn = 1
"""

_LATEST = "WITH latest AS (" + LATEST_ORDERS + ")"

CURRENT_CUSTOMERS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
         ORDER BY (valid_to IS NULL) DESC, valid_from DESC, sk_customer DESC) AS rn
  FROM customer_dimension) t WHERE rn = 1
"""

LIFETIME_SUMMARY = _LATEST + """,
o AS (SELECT latest.*, cd.customer_id, d.year_week FROM latest
      JOIN customer_dimension cd ON latest.fk_customer = cd.sk_customer
      LEFT JOIN date_dimension d ON latest.fk_order_date = d.sk_date),
c AS (SELECT cd.customer_id, COUNT(*) AS n FROM conversions JOIN customer_dimension cd
      ON conversions.fk_customer = cd.sk_customer GROUP BY 1)
SELECT o.customer_id, COUNT(DISTINCT order_number) AS orders, MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date, CAST(COALESCE(SUM(price_paid), 0) AS DECIMAL(38,2)) AS total_paid,
       CAST(COALESCE(SUM(discount_value), 0) AS DECIMAL(38,2)) AS total_discounts,
       COUNT(DISTINCT year_week) AS active_weeks, COALESCE(ANY_VALUE(c.n), 0) AS conversions
FROM o LEFT JOIN c ON o.customer_id = c.customer_id GROUP BY o.customer_id
"""

ORDER_GAPS = _LATEST + """
SELECT order_number, customer_id, order_date, previous_order_date,
       CAST(order_date - previous_order_date AS INT) AS days_since_previous
FROM (SELECT o.order_number, cd.customer_id, o.order_date,
             LAG(o.order_date) OVER (PARTITION BY cd.customer_id ORDER BY o.order_date, o.order_number)
               AS previous_order_date
      FROM latest o JOIN customer_dimension cd ON o.fk_customer = cd.sk_customer) t
"""

CHANNEL_WEEKLY = _LATEST + """
SELECT d.year_week AS conversion_week, COALESCE(lower(trim(c.conversion_channel)), 'unknown') AS channel,
       COUNT(*) AS conversions, COUNT(DISTINCT c.fk_customer) AS customers,
       CAST(COALESCE(SUM(o.price_paid), 0) AS DECIMAL(38,2)) AS first_order_paid
FROM conversions c LEFT JOIN latest o ON c.order_number = o.order_number
LEFT JOIN date_dimension d ON c.fk_conversion_date = d.sk_date
GROUP BY ALL
"""

WEEKLY_ACTIVE_CUSTOMERS = _LATEST + """,
o AS (SELECT d.year_week, COUNT(DISTINCT cd.customer_id) AS active_customers, COUNT(*) AS orders,
             SUM(price_paid) AS paid
      FROM latest JOIN customer_dimension cd ON latest.fk_customer = cd.sk_customer
      JOIN date_dimension d ON latest.fk_order_date = d.sk_date GROUP BY 1),
c AS (SELECT d.year_week, COUNT(*) AS conversions FROM conversions
      JOIN date_dimension d ON conversions.fk_conversion_date = d.sk_date GROUP BY 1)
SELECT w.year_week, COALESCE(active_customers, 0) AS active_customers, COALESCE(orders, 0) AS orders,
       CAST(COALESCE(paid, 0) AS DECIMAL(38,2)) AS paid, COALESCE(conversions, 0) AS conversions
FROM (SELECT DISTINCT year_week FROM date_dimension) w LEFT JOIN o USING (year_week) LEFT JOIN c USING (year_week)
"""

PRODUCT_WEEKLY_REVENUE = _LATEST + """,
per AS (SELECT fk_product, d.year_week, COUNT(*) AS orders,
               CAST(COALESCE(SUM(unit_price), 0) AS DECIMAL(38,2)) AS gross,
               CAST(COALESCE(SUM(discount_value), 0) AS DECIMAL(38,2)) AS discounts,
               CAST(COALESCE(SUM(price_paid), 0) AS DECIMAL(38,2)) AS paid
        FROM latest JOIN date_dimension d ON latest.fk_order_date = d.sk_date GROUP BY ALL)
SELECT per.fk_product, per.year_week, p.product_name, orders, gross, discounts, paid,
       CAST(RANK() OVER (PARTITION BY per.year_week ORDER BY paid DESC) AS INT) AS paid_rank
FROM per LEFT JOIN product_dimension p ON per.fk_product = p.sk_product
"""

ORDER_CONSISTENCY = _LATEST + """,
j AS (SELECT c.*, o.order_number AS o_num, o.fk_customer AS o_cust, o.order_date AS o_date, o.fk_product AS o_prod
      FROM conversions c LEFT JOIN latest o ON c.order_number = o.order_number)
SELECT conversion_id, 'no_order' AS problem, order_number, fk_customer, conversion_date FROM j WHERE o_num IS NULL
UNION ALL SELECT conversion_id, 'customer_differs', order_number, fk_customer, conversion_date FROM j
  WHERE o_num IS NOT NULL AND fk_customer IS DISTINCT FROM o_cust
UNION ALL SELECT conversion_id, 'date_differs', order_number, fk_customer, conversion_date FROM j
  WHERE o_num IS NOT NULL AND conversion_date IS DISTINCT FROM o_date
UNION ALL SELECT conversion_id, 'product_differs', order_number, fk_customer, conversion_date FROM j
  WHERE o_num IS NOT NULL AND fk_product IS DISTINCT FROM o_prod
"""


def _fk(table: str, col: str, target: str, key: str) -> str:
    return f"""SELECT '{table}.{col}' AS foreign_key, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (WHERE {col} IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL))
         AS dangling
FROM {table}"""


SCHEMA_INTEGRITY = "\nUNION ALL\n".join([
    _fk("shop_orders", "fk_customer", "customer_dimension", "sk_customer"),
    _fk("shop_orders", "fk_product", "product_dimension", "sk_product"),
    _fk("shop_orders", "fk_order_date", "date_dimension", "sk_date"),
    _fk("conversions", "fk_customer", "customer_dimension", "sk_customer"),
    _fk("conversions", "fk_product", "product_dimension", "sk_product"),
    _fk("conversions", "fk_conversion_date", "date_dimension", "sk_date"),
    _fk("conversions", "order_number", "shop_orders", "order_number"),
])

ORDER_CORRECTIONS = """
SELECT order_number, COUNT(DISTINCT loaded_at) AS loads, MIN(loaded_at) AS first_loaded_at,
       MAX(loaded_at) AS latest_loaded_at, arg_min_null(price_paid, loaded_at) AS first_price_paid,
       arg_max_null(price_paid, loaded_at) AS latest_price_paid,
       CAST(arg_max_null(price_paid, loaded_at) - arg_min_null(price_paid, loaded_at) AS DECIMAL(13,2)) AS paid_change
FROM shop_orders GROUP BY order_number HAVING COUNT(DISTINCT loaded_at) > 1
"""


REACTIVATION_FUNNEL = _LATEST + """,
paid AS (SELECT fk_customer, order_date, price_paid FROM latest
         WHERE fk_customer IS NOT NULL AND order_date IS NOT NULL),
r AS (SELECT conversion_id, fk_customer, conversion_date,
             COALESCE(lower(trim(conversion_channel)), 'unknown') AS channel
      FROM conversions WHERE lower(trim(conversion_type)) = 'reactivation'),
k AS (SELECT DISTINCT fk_customer, conversion_date FROM r
      WHERE fk_customer IS NOT NULL AND conversion_date IS NOT NULL),
prev AS (SELECT k.fk_customer, k.conversion_date, MAX(p.order_date) AS previous_order_date
         FROM k LEFT JOIN paid p ON p.fk_customer = k.fk_customer AND p.order_date < k.conversion_date
         GROUP BY ALL),
nxt AS (SELECT k.fk_customer, k.conversion_date, COUNT(p.order_date) AS n,
               COALESCE(SUM(p.price_paid), 0) AS s
        FROM k LEFT JOIN paid p ON p.fk_customer = k.fk_customer AND p.order_date >= k.conversion_date
                                AND p.order_date < k.conversion_date + INTERVAL 84 DAY
        GROUP BY ALL)
SELECT r.conversion_id, r.fk_customer, r.conversion_date, r.channel, prev.previous_order_date,
       CAST(r.conversion_date - prev.previous_order_date AS INT) AS days_since_previous_order,
       CAST(floor((r.conversion_date - prev.previous_order_date) / 7) AS INT) AS weeks_since_previous_order,
       CAST(nxt.n AS BIGINT) AS orders_next_12_weeks, CAST(nxt.s AS DECIMAL(38,2)) AS revenue_next_12_weeks
FROM r
LEFT JOIN prev ON prev.fk_customer = r.fk_customer AND prev.conversion_date = r.conversion_date
LEFT JOIN nxt ON nxt.fk_customer = r.fk_customer AND nxt.conversion_date = r.conversion_date
"""

CONVERSION_REBUILD = """
WITH days AS (
    SELECT DISTINCT customer_id, order_date
    FROM (SELECT order_number, arg_max(fk_customer, loaded_at) AS fk_customer, arg_max(order_date, loaded_at) AS order_date
          FROM shop_orders GROUP BY order_number)
    JOIN customer_dimension ON sk_customer = fk_customer),
due AS (
    SELECT customer_id, order_date AS conversion_date,
           CASE WHEN NOT EXISTS (SELECT 1 FROM days e WHERE e.customer_id = d.customer_id AND e.order_date < d.order_date) THEN 'acquisition'
                ELSE 'reactivation' END AS due_type
    FROM days d
    WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.customer_id = d.customer_id
                      AND e.order_date < d.order_date AND e.order_date >= d.order_date - 84)),
recorded AS (
    SELECT customer_id, conversion_date, count(*) AS n, min(lower(trim(conversion_type))) AS kind
    FROM conversions JOIN customer_dimension ON sk_customer = fk_customer GROUP BY ALL)
SELECT customer_id, conversion_date, due_type, coalesce(n, 0) AS recorded,
       CASE WHEN due_type IS NULL THEN 'unfounded' WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'repeated'
            WHEN kind IS DISTINCT FROM due_type THEN 'type_differs' ELSE 'agrees' END AS finding
FROM due FULL JOIN recorded USING (customer_id, conversion_date)
"""
