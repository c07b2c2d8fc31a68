"""Menu partners, name clusters, ratings and key repairs on small made-up orders, cut as large tables are."""

import datetime
import random
from decimal import Decimal

import pytest

from thali.operators import graph, similarity
from thali.schemas import ORDER_FEED
from thali.session import cut_lineage

DAY = datetime.date(2024, 5, 1)


def order(**values):
    """A feed row, alike in all columns that are not given."""
    row = {"state": "S", "city": "C", "order_date": DAY, "restaurant_name": "R", "location": "L", "category": "K", "dish_name": "D", "batch_id": 1, "received_at": datetime.datetime(2024, 5, 2)}
    return tuple((row | values).get(f.name) for f in ORDER_FEED.fields)


def test_partners_do_not_depend_on_blocks(spark):
    rng = random.Random(3)
    menus = {f"name {i}": {"Dal", *rng.sample(["Naan", "Raita", "Chai", "Lassi", "Vada"], rng.randint(0, 4))} for i in range(30)} | {"alone": {"Only here"}}
    orders = spark.createDataFrame([(n, d) for n, menu in menus.items() for d in menu], "restaurant_name string, dish_name string")
    want = set()
    for a, menu in menus.items():
        scored = sorted((-len(menu & m) / len(menu | m), b) for b, m in menus.items() if b != a and menu & m)
        want |= {(a, b, -s, rank) for rank, (s, b) in enumerate(scored[:5], 1)}
    for block in (2, 100):
        assert {tuple(r) for r in similarity.similar_restaurants(orders, block=block).collect()} == want


def test_long_chains_of_names_take_few_rounds(spark, monkeypatch):
    stored = []
    for module in (similarity, graph):
        monkeypatch.setattr(module, "cut_lineage", lambda df: stored.append(df) or cut_lineage(df))
    names = ["ab" * 4 + "c" * n for n in range(40)]  # each is one letter longer than the one before
    found = similarity.restaurant_name_clusters(spark.createDataFrame([order(restaurant_name=n) for n in names], ORDER_FEED)).collect()
    assert {tuple(r) for r in found} == {(n, names[0], 40) for n in names}
    assert len(stored) < 40
