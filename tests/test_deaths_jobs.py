"""Death-register jobs on hand-built API pages (all pages and records made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tessera.plans import deaths

SCHEMA = ("page_id bigint, resource_id string, page_offset bigint, page_limit int, fetched_at timestamp, "
          "status int, body string, error string")


def record(i, year, month, total, location="District A"):
    return {"_id": i, "Year/Année": str(year), "Month/Mois": month, "Location/Lieu": location, "Totals / Totaux": total}


def page(page_id, records, status=200, success=True, minute=0):
    body = json.dumps({"success": success, "result": {"records": records, "offset": 0, "limit": 1000,
                                                       "total": len(records)}})
    return (page_id, "res", 0, 1000, dt.datetime(2025, 1, 1, 0, minute), status, body, None)


@pytest.fixture()
def pages(spark):
    recs = [record(1, 1940, "January/janvier", 5), record(2, 1940, "April/avril", 5)]
    totals = {1941: 20, 1944: 30, 1945: 40, 1946: 50, 1947: 60, 1948: 70, 1949: 81, 1950: 90}
    recs += [record(10 + i, y, "May/mai", t) for i, (y, t) in enumerate(totals.items())]
    rows = [page(1, recs[:5]), page(2, recs[5:]),
            (3, "res", 1000, 1000, dt.datetime(2025, 1, 1, 0, 1), 503, None, "upstream unavailable"),
            page(4, [record(99, 1999, "May/mai", 1)], success=False)]
    return spark.createDataFrame(rows, SCHEMA)


def test_yearly_summary(pages):
    rows = {r.year: r for r in deaths.yearly_summary(deaths.flatten_records(pages)).collect()}
    assert [rows[y].total for y in sorted(rows)] == [10, 20, 30, 40, 50, 60, 70, 81, 90]
    assert [rows[y].total_deaths_since_1940 for y in sorted(rows)] == [10, 30, 60, 100, 150, 210, 280, 361, 451]
    assert [rows[y].five_year_rolling_average for y in sorted(rows)] == [None] * 7 + [Decimal("60.20"),
                                                                                     Decimal("70.20")]
    assert (rows[1940].month_with_most_deaths, rows[1940].number_of_deaths_in_month) == ("April", 5)


def test_bad_pages_are_set_aside(pages):
    reasons = {r.page_id: r.reason for r in deaths.page_rejects(pages).collect()}
    assert reasons == {3: "http_status", 4: "not_success"}
    assert deaths.flatten_records(pages).count() == 10


def test_repeated_record_keeps_the_latest_page(spark, pages):
    newer = spark.createDataFrame([page(5, [record(1, 1940, "January/janvier", 7)], minute=30)], SCHEMA)
    recs = {r.record_id: r.total for r in deaths.flatten_records(pages.unionByName(newer)).collect()}
    assert recs[1] == 7 and len(recs) == 10


def test_month_labels_stay_untrimmed_but_months_match_loosely(spark):
    df = spark.createDataFrame([page(1, [record(1, 1950, "May / mai", 3), record(2, 1950, "May/mai", 4),
                                         record(3, 1950, "Thermidor/x", 1)])], SCHEMA)
    recs = deaths.flatten_records(df)
    assert {r.month_label for r in recs.collect()} == {"May ", "May", "Thermidor"}
    months = {r.month: r.total for r in deaths.monthly_totals(recs).collect()}
    assert months == {5: 7, None: 1}


def test_year_that_is_not_a_whole_number_fails_the_job(spark):
    df = spark.createDataFrame([page(1, [record(1, "19x0", "May/mai", 3)])], SCHEMA)
    with pytest.raises(PySparkException):
        deaths.flatten_records(df).collect()


def test_missing_periods_and_year_over_year(pages):
    recs = deaths.flatten_records(pages)
    missing = deaths.missing_periods(recs, 1940, 1941)
    assert missing.count() == 24 - 3
    yoy = {r.year: r for r in deaths.year_over_year(recs).collect()}
    assert yoy[1944].previous_year == 1941 and yoy[1944].change == 10
    assert abs(yoy[1944].change_pct - 50.0) < 1e-9 and yoy[1940].previous_year is None


def test_records_table_is_replaced_per_run(spark, pages, scratch):
    first = deaths.write_records(spark, pages, scratch).count()
    second = deaths.write_records(spark, pages, scratch).count()
    assert first == second == 10
