"""Death-register jobs against their reference SQL on the sf0.01 tables and the odd-rows copy."""

import pytest

from oracle import assert_same_rows
from tessera.plans import deaths
from tessera.plans import deaths_sql as sql

CASES = [
    (deaths.run_records_flatten, sql.RECORDS_FLATTEN),
    (deaths.run_yearly_summary, sql.YEARLY_SUMMARY),
    (deaths.run_monthly_totals, sql.MONTHLY_TOTALS),
    (deaths.run_location_yearly_share, sql.LOCATION_YEARLY_SHARE),
    (deaths.run_missing_periods, sql.MISSING_PERIODS),
    (deaths.run_month_seasonality, sql.MONTH_SEASONALITY),
    (deaths.run_year_over_year, sql.YEAR_OVER_YEAR),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, statement):
    assert_same_rows(job(spark, tables), tables, statement)
