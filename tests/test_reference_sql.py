"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from helpers import duck, rows_of, same_multiset
from thali.plans import jobs
from thali.plans.report_sql import REPORT_SQL

# Queries whose output order is part of the answer.
ORDERED = {
    "monthly_orders",
    "quarterly_orders",
    "yearly_orders",
    "weekday_orders",
    "weekly_orders",
    "daily_orders",
    "running_revenue",
    "top_cities",
    "top_restaurants",
    "top_dishes",
    "restaurant_revenue_pareto",
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_matches_reference_sql(spark, name, data):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    got = rows_of(getattr(jobs, name)(spark, folder).collect())
    want = rows_of(duck(folder).execute(REPORT_SQL[name]).fetchall())
    ok, diff = same_multiset(got, want)
    assert ok, f"{name}: {diff}"
    if name in ORDERED:
        assert [r[:-1] if name == "restaurant_revenue_pareto" else r for r in got] == [
            r[:-1] if name == "restaurant_revenue_pareto" else r for r in want
        ], f"{name}: order differs"
