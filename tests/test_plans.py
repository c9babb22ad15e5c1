"""Plan checks: filters and column pruning reach the scan, and no Python runs in the analytic jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.plans import audits, bakery, bakery_forecast, customer360, deaths, locations, weather

WRITING_JOBS = {"run_clean_receipts", "run_ledger", "run_latest_orders", "run_records_flatten", "run_yearly_summary",
                "run_current_load", "run_forecast_load", "run_history_load", "run_response_rejects",
                "run_history_merge", "run_climate_clusters", "run_frequent_itemsets"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def analytic_jobs():
    for module in (bakery, bakery_forecast, customer360, deaths, locations, weather, audits):
        for name in sorted(dir(module)):
            if name.startswith("run_") and name not in WRITING_JOBS:
                yield pytest.param(getattr(module, name), id=f"{module.__name__.split('.')[-1]}.{name}")


@pytest.mark.parametrize("job", list(analytic_jobs()))
def test_no_python_or_cross_joins_in_analytic_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text


def test_month_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(bakery.run_large_baskets(spark, sf001))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2021-12-01)" in text


def test_profile_reads_only_its_columns(spark, sf001):
    text = plan_text(bakery.run_numeric_profile(spark, sf001))
    assert "ReadSchema: struct<quantity:int,unit_price:decimal(10,2)>" in text


def test_calendar_is_broadcast_in_the_ledger(spark, sf001):
    text = plan_text(customer360.build_ledger(spark, sf001))
    assert "BroadcastExchange" in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", [getattr(weather, name) for name in sorted(dir(weather)) if name.startswith("run_") and name not in WRITING_JOBS])
def test_weather_replies_are_parsed_once_and_never_shuffled(spark, sf001, job):
    df = job(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= plan.count("Relation [")
    for block in plan_text(df).split("\n\n"):
        if ") Exchange" in block:
            assert "body#" not in block and "payload#" not in block
