"""Sketches, sample, similarity and models: checked against exact or brute-force answers."""

import math
import unicodedata
from collections import defaultdict

from helpers import duck
from thali.operators import approx
from thali.plans import jobs
from thali.plans.report_sql import _FACT

FACT = _FACT + " "


def _close_enough(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 2)


def test_approx_distinct_per_state(spark, sf001):
    got = {r.state: r for r in jobs.approx_distinct_per_state(spark, sf001).collect()}
    want = duck(sf001).execute(
        FACT + "SELECT state, count(DISTINCT restaurant_name), count(DISTINCT dish_name), "
        "count(DISTINCT (city, location)) FROM fact GROUP BY 1"
    ).fetchall()
    assert set(got) == {w[0] for w in want}
    for state, r, d, loc in want:
        g = got[state]
        assert _close_enough(g.restaurants, r) and _close_enough(g.dishes, d) and _close_enough(g.locations, loc)


def test_approx_daily_distinct_dishes(spark, sf001):
    got = {(r.order_date, r.city): r.dishes for r in jobs.approx_daily_distinct_dishes(spark, sf001).collect()}
    want = duck(sf001).execute(FACT + "SELECT order_date, city, count(DISTINCT dish_name) FROM fact GROUP BY 1, 2").fetchall()
    assert set(got) == {(d, c) for d, c, _ in want}
    assert all(_close_enough(got[(d, c)], n) for d, c, n in want)


def test_sketches_of_small_menus_are_exact(spark):
    orders = spark.range(20_000).selectExpr("DATE'2024-01-01' AS order_date", "concat('city ', id % 200) AS city", "if(id < 200, '', concat('dish ', id)) AS dish_name")
    assert {r.dishes for r in approx.approx_daily_distinct_dishes(orders).collect()} == {100}


def test_approx_price_quantiles_rank_error(spark, sf001):
    got = {r.category: r for r in jobs.approx_price_quantiles(spark, sf001).collect()}
    rows = duck(sf001).execute(FACT + "SELECT category, list(price_inr) FROM fact WHERE price_inr IS NOT NULL GROUP BY 1").fetchall()
    assert set(got) == {c for c, _ in rows}
    for cat, prices in rows:
        n = len(prices)
        for q, v in [(0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)]:
            assert v in prices
            below = sum(p < v for p in prices)
            upto = sum(p <= v for p in prices)
            assert below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n


def test_approx_top_dishes_bounds(spark, sf001):
    got = {r.dish_name: r.est_orders for r in jobs.approx_top_dishes(spark, sf001).collect()}
    counts = dict(duck(sf001).execute(FACT + "SELECT dish_name, count(*) FROM fact GROUP BY 1").fetchall())
    n = sum(counts.values())
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.005 * n:
            assert d not in got
    assert all(abs(got[d] - counts[d]) <= 0.001 * n for d in got)


def test_stratified_sample(spark, sf001):
    sample = [tuple(r) for r in jobs.stratified_order_sample(spark, sf001).collect()]
    assert len(sample) == len(set(sample))
    fact = duck(sf001).execute(FACT + "SELECT * FROM fact").fetchall()
    fact_set = set(fact)
    assert all(r in fact_set for r in sample)
    per_state = defaultdict(int)
    for r in fact:
        per_state[r[0]] += 1
    kept = defaultdict(int)
    for r in sample:
        kept[r[0]] += 1
    for s, n in per_state.items():
        assert abs(kept[s] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_name_clusters_match_brute_force(spark, sf0001):
    got = {r.restaurant_name: (r.cluster_name, r.cluster_size) for r in jobs.restaurant_name_clusters(spark, sf0001).collect()}
    names = [r[0] for r in duck(sf0001).execute("SELECT DISTINCT restaurant_name FROM order_feed WHERE restaurant_name IS NOT NULL").fetchall()]
    form = {n: "".join(ch for ch in unicodedata.normalize("NFC", n).lower() if ch.isalnum()) for n in names}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            fa, fb = form[a], form[b]
            linked = fa == fb or (
                len(fa) >= 8 and len(fb) >= 8 and abs(len(fa) - len(fb)) <= 1 and _lev(fa, fb) == 1
            )
            if linked:
                parent[find(a)] = find(b)
    members = defaultdict(list)
    for n in names:
        members[find(n)].append(n)
    want = {}
    for group in members.values():
        for n in group:
            want[n] = (min(group), len(group))
    assert got == want


def test_similar_restaurants_match_brute_force(spark, sf0001):
    got = {(r.restaurant_name, r["rank"]): (r.similar_name, r.similarity) for r in jobs.similar_restaurants(spark, sf0001).collect()}
    rows = duck(sf0001).execute(FACT + "SELECT DISTINCT restaurant_name, dish_name FROM fact").fetchall()
    menus = defaultdict(set)
    for r, d in rows:
        menus[r].add(d)
    want = {}
    for a in menus:
        scored = []
        for b in menus:
            if a != b:
                inter = len(menus[a] & menus[b])
                if inter:
                    scored.append((-inter / len(menus[a] | menus[b]), b))
        for rank, (neg, b) in enumerate(sorted(scored)[:5], 1):
            want[(a, rank)] = (b, -neg)
    assert set(got) == set(want)
    for key, (b, sim) in want.items():
        assert got[key][0] == b and math.isclose(got[key][1], sim, rel_tol=1e-12)


def test_restaurant_segments_cover_every_name(spark, sf001):
    segs = jobs.restaurant_segments(spark, sf001).collect()
    names = {r[0] for r in duck(sf001).execute(FACT + "SELECT DISTINCT restaurant_name FROM fact").fetchall()}
    assert {r.restaurant_name for r in segs} == names and len(segs) == len(names)
    assert {r.segment for r in segs} <= set(range(4))
    # Segments explain most of the spread of what they are made of.
    for measure in (lambda r: math.log1p(r.total_orders), lambda r: math.log1p(max(0, r.avg_price or 0))):
        groups = [[measure(r) for r in segs if r.segment == k] for k in range(4)]
        spread = lambda v: sum((x - sum(v) / len(v)) ** 2 for x in v) if v else 0
        assert sum(map(spread, groups)) < 0.8 * spread([x for g in groups for x in g])


def test_price_anomalies_flag_impossible_prices(spark, sf001):
    scored = jobs.price_anomaly_model(spark, sf001).collect()
    fact_n = duck(sf001).execute(FACT + "SELECT count(*) FROM fact").fetchall()[0][0]
    assert len(scored) == fact_n
    bad = [r for r in scored if r.price_inr is not None and r.price_inr <= 0]
    assert bad and all(r.is_anomaly for r in bad)
    assert all((r.anomaly_score is None) == (r.price_inr is None) for r in scored)
    flagged = sum(1 for r in scored if r.is_anomaly)
    assert flagged < 0.1 * len(scored)


def test_models_return_no_rows_on_an_empty_feed(spark, tmp_path):
    from thali.plans import jobs
    from thali.schemas import ORDER_FEED

    spark.createDataFrame([], ORDER_FEED).write.parquet(str(tmp_path / "order_feed.parquet"))
    assert jobs.restaurant_segments(spark, str(tmp_path)).collect() == []
    assert jobs.rating_model(spark, str(tmp_path)).collect() == []
