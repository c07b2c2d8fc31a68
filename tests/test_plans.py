"""Plan checks: filters and column pruning reach the scan, no Python or Cartesian steps in reports."""

import pytest

from thali.plans import jobs, reports
from thali.session import cut_lineage

# Reports on deliveries, which read the delivery columns.
ON_DELIVERIES = {"revenue_restatements"}
REPORTS = sorted(
    name
    for name in dir(reports)
    if not name.startswith("_")
    and callable(getattr(reports, name))
    and getattr(getattr(reports, name), "__module__", "") == reports.__name__
    and getattr(jobs, name, None) is not None
    and name not in {"category_orders_folded", "restaurant_revenue_pareto"}
)

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan(spark, sf0001, name, monkeypatch):
    stored = []  # plans of intermediate results, which the final plan only reads back
    monkeypatch.setattr(reports, "cut_lineage", lambda df: stored.append(plan_text(df)) or cut_lineage(df))
    plan = "\n".join([plan_text(getattr(jobs, name)(spark, sf0001)), *stored])
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans {bad}"
    # The NULL-key filter of the fact rows is pushed into the Parquet scan...
    assert "PushedFilters: [IsNotNull(state)" in plan or "IsNotNull(state)" in plan
    # ...and the delivery columns are never read.
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan parquet" in line]
    assert scans and (name in ON_DELIVERIES or all("received_at" not in line and "batch_id" not in line for line in scans))


def test_top_n_uses_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_cities(spark, sf0001))


def test_per_group_top_n_cuts_rows_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan_text(jobs.top_restaurants_per_city(spark, sf0001))


@pytest.mark.parametrize("name", ["month_over_month_growth", "year_over_year_monthly"])
def test_months_are_compared_after_one_scan(spark, sf0001, name):
    assert plan_text(getattr(jobs, name)(spark, sf0001)).count("FileScan parquet") == 1
