"""Customer 360 jobs against their reference SQL on the sf0.01 tables and the odd-rows copy."""

import pytest

from oracle import assert_same_rows
from tessera.plans import customer360 as c360
from tessera.plans import customer360_sql as sql

CASES = [
    (c360.run_latest_orders, sql.LATEST_ORDERS),
    (c360.run_current_customers, sql.CURRENT_CUSTOMERS),
    (c360.run_lifetime_summary, sql.LIFETIME_SUMMARY),
    (c360.run_order_gaps, sql.ORDER_GAPS),
    (c360.run_channel_weekly, sql.CHANNEL_WEEKLY),
    (c360.run_weekly_active_customers, sql.WEEKLY_ACTIVE_CUSTOMERS),
    (c360.run_product_weekly_revenue, sql.PRODUCT_WEEKLY_REVENUE),
    (c360.run_order_consistency, sql.ORDER_CONSISTENCY),
    (c360.run_schema_integrity, sql.SCHEMA_INTEGRITY),
    (c360.run_order_corrections, sql.ORDER_CORRECTIONS),
    (c360.run_reactivation_funnel, sql.REACTIVATION_FUNNEL),
    (c360.run_conversion_rebuild, sql.CONVERSION_REBUILD),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, statement):
    assert_same_rows(job(spark, tables), tables, statement)
