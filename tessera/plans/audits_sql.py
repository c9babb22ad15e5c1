"""Reference SQL for the whole-table audits, in DuckDB's dialect.

The statements are generated per table from the tables' documented
layouts: the first column of each table and its numeric columns.
"""

TABLES = ["bakery_receipts", "date_dimension", "product_dimension", "customer_dimension", "shop_orders",
          "conversions", "death_register_pages", "postal_locations", "weather_responses"]

# The first column of each table, as stored.
FIRST_COLUMN = {
    "bakery_receipts": "sale_date", "date_dimension": "sk_date", "product_dimension": "sk_product",
    "customer_dimension": "sk_customer", "shop_orders": "order_number", "conversions": "conversion_id",
    "death_register_pages": "page_id", "postal_locations": "postal_code", "weather_responses": "response_id",
}

# Integer, decimal and floating columns of each table, in stored order.
NUMERIC_COLUMNS = {
    "bakery_receipts": ["ticket_number", "quantity", "unit_price"],
    "date_dimension": ["sk_date", "calendar_year", "calendar_month"],
    "product_dimension": ["sk_product", "list_price"],
    "customer_dimension": ["sk_customer", "customer_id"],
    "shop_orders": ["order_number", "fk_customer", "fk_product", "fk_order_date", "unit_price", "discount_value",
                    "price_paid"],
    "conversions": ["conversion_id", "fk_customer", "fk_product", "fk_conversion_date", "order_number"],
    "death_register_pages": ["page_id", "page_offset", "page_limit", "status"],
    "postal_locations": ["latitude", "longitude"],
    "weather_responses": ["response_id", "latitude", "longitude", "status"],
}


def _null_counts(t: str) -> str:
    return f"""SELECT '{t}' AS table_name, column_name, (SELECT COUNT(*) FROM {t}) AS row_count, null_count
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""


def _duplicates(t: str) -> str:
    k = FIRST_COLUMN[t]
    return f"""SELECT '{t}' AS table_name, CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(SUM(n) - COUNT(*) AS BIGINT) AS extra_rows,
       (SELECT COUNT(*) FROM (SELECT "{k}" FROM {t} WHERE "{k}" IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
         AS key_repeats
FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL)"""


def _numeric(t: str) -> str:
    parts = [f"""SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT("{c}") AS value_count,
       AVG(CAST("{c}" AS DOUBLE)) AS mean, MIN(CAST("{c}" AS DOUBLE)) AS min_value,
       MAX(CAST("{c}" AS DOUBLE)) AS max_value FROM {t}""" for c in NUMERIC_COLUMNS[t]]
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS = "\nUNION ALL\n".join(_null_counts(t) for t in TABLES)
DUPLICATE_SUMMARY = "\nUNION ALL\n".join(_duplicates(t) for t in TABLES)
NUMERIC_PROFILE = "\nUNION ALL\n".join(_numeric(t) for t in TABLES)
