"""Whole-table audits against their reference SQL on the sf0.01 tables and the odd-rows copy."""

import pytest

from oracle import assert_same_rows
from tessera.plans import audits
from tessera.plans import audits_sql as sql

CASES = [
    (audits.run_null_counts, sql.NULL_COUNTS),
    (audits.run_duplicate_summary, sql.DUPLICATE_SUMMARY),
    (audits.run_numeric_profile, sql.NUMERIC_PROFILE),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, statement):
    assert_same_rows(job(spark, tables), tables, statement)
