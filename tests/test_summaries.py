"""Stored rollups, star versions and demand shifts."""

import datetime
import math
from itertools import combinations

import numpy as np

from helpers import duck, rows_of
from thali.operators.shifts import best_periods, city_demand_shifts
from thali.plans import jobs
from thali.plans.publish import publish_star_versions, read_star
from thali.plans.report_sql import _FACT
from thali.sources.feed import read_order_feed


def test_rollups_equal_exact_totals(spark, sf001):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.order_rollups(spark, sf001).collect()}
    want = duck(sf001).execute(
        _FACT + """SELECT year(m)::INT, month(m)::INT, state, category, count(*), sum(price_inr), count(DISTINCT restaurant_name)
        FROM (SELECT *, date_trunc('month', order_date) AS m FROM fact) GROUP BY CUBE (m, state, category)"""
    ).fetchall()
    assert len(got) == len(want)
    for *key, orders, revenue, restaurants in want:
        found = got[tuple(key)]
        assert found[:2] == (orders, revenue) and abs(found[2] - restaurants) <= max(2, 0.05 * restaurants)


def test_two_versions_stay_readable(spark, sf0001, tmp_path):
    feed = read_order_feed(spark, sf0001)
    rows = publish_star_versions(feed, "versions_test", str(tmp_path / "star")).collect()
    years = sorted({r.as_of_year for r in rows})
    assert len(years) == 2 and len(rows) == 12 and {r.as_of_year for r in rows if r.is_current} == {years[-1]}
    counts = {(r.as_of_year, r.table_name): r.row_count for r in rows}
    assert all(counts[years[0], t] <= counts[years[1], t] for _, t in counts)
    assert counts[years[1], "fact_orders"] == read_star(spark, "versions_test").fact_orders.count() == spark.table("versions_test.fact_orders").count()
    assert len(list((tmp_path / "star" / "fact_orders").glob("part=*"))) == 2


def test_periods_equal_all_ways_to_cut():
    rng = np.random.default_rng(1)
    for _ in range(60):
        orders, days = rng.poisson(rng.choice([0, 3, 30], 8)), np.array([3, 7, 7, 7, 7, 7, 7, 2])
        penalty = 2 * math.log(days.sum())

        def total(cuts):
            bounds = [0, *cuts, 8]
            parts = [(orders[a:b].sum(), days[a:b].sum()) for a, b in zip(bounds, bounds[1:])]
            return sum(-2 * s * math.log(s / n) if s else 0 for s, n in parts) + penalty * len(cuts)

        ways = [c for k in range(8) for c in combinations(range(1, 8), k)]
        least = min(map(total, ways))
        assert best_periods(orders, days, penalty) == [0, *next(c for c in ways if total(c) <= least + 1e-9)]


def test_planted_shift_is_found(spark):
    start, change = datetime.date(2024, 1, 7), 84  # both Sundays
    days = [(start + datetime.timedelta(days=d), 2 if d < change else 9) for d in range(196)]
    orders = spark.createDataFrame([("Pune", d) for d, n in days for _ in range(n)] + [("Agra", start)], "city string, order_date date")
    got = [tuple(r) for r in city_demand_shifts(orders).orderBy("city", "period_start").collect() if r.city == "Pune"]
    assert got == [("Pune", start, days[change - 1][0], 168, 2.0), ("Pune", days[change][0], days[-1][0], 1008, 9.0)]
    assert city_demand_shifts(orders.limit(0)).collect() == []
