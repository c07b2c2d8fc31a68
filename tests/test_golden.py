"""Fourteen hand-written order rows with known answers for every core report."""

import datetime
from decimal import Decimal

import pytest

from thali.operators import quality
from thali.operators.star import build_star
from thali.plans import reports
from thali.schemas import ORDER_FEED

D = datetime.date
# Made up for the test: two states, repeats, a blank category, a blank dish,
# NULL keys and NULL measures.
ROWS = [
    ("Karnataka", "Bengaluru", D(2024, 12, 31), "Dosa Hut", "Indiranagar", "South Indian", "Masala Dosa", "99.99", "4.50", 120),
    ("Karnataka", "Bengaluru", D(2024, 12, 31), "Dosa Hut", "Indiranagar", "South Indian", "Masala Dosa", "99.99", "4.50", 120),
    ("Karnataka", "Bengaluru", D(2024, 12, 31), "Dosa Hut", "Indiranagar", "South Indian", "Masala Dosa", "99.99", "4.50", 120),
    ("Karnataka", "Bengaluru", D(2025, 1, 1), "Dosa Hut", "Indiranagar", "South Indian", "Idli", "100.00", "4.00", 80),
    ("Karnataka", "Bengaluru", D(2025, 1, 4), "Rice Pot", "Koramangala", "Biryani", "Veg Biryani", "199.00", "4.50", 40),
    ("Karnataka", "Mysuru", D(2025, 1, 5), "Rice Pot", "Central", "Biryani", "Veg Biryani", "199.50", None, None),
    ("Karnataka", "Mysuru", D(2025, 1, 5), "Rice Pot", "Central", "Biryani", "Veg Biryani", "199.50", None, None),
    ("Maharashtra", "Mumbai", D(2025, 1, 6), "Rice Pot", "Central", "Biryani", "Egg Biryani", "200.00", "3.50", 10),
    ("Maharashtra", "Mumbai", D(2025, 4, 1), "Slice Co", "Bandra", "Pizza", "Margherita", "399.00", "5.00", 5),
    ("Maharashtra", "Mumbai", D(2025, 4, 1), "Slice Co", "Bandra", "Pizza", "Farmhouse", "450.00", "4.00", 0),
    ("Maharashtra", "Mumbai", D(2025, 4, 1), "Slice Co", "Bandra", "", "Party Box", "1250.00", "4.50", 7),
    ("Maharashtra", "Pune", D(2025, 4, 1), "Tea Stop", "Baner", "Drinks", "  ", None, "3.00", 2),
    ("Maharashtra", None, D(2025, 1, 6), "Tea Stop", "Baner", "Drinks", "Chai", "20.00", "4.00", 9),
    ("Maharashtra", "Pune", None, "Ghost Cafe", "Baner", "Drinks", "Chai", "25.00", "4.00", 9),
]


@pytest.fixture(scope="module")
def feed(spark):
    received = datetime.datetime(2025, 5, 1, 8, 0)
    data = [
        r[:7] + (Decimal(r[7]) if r[7] else None, Decimal(r[8]) if r[8] else None, r[9], 1, received) for r in ROWS
    ]
    return spark.createDataFrame(data, ORDER_FEED)


@pytest.fixture(scope="module")
def orders(feed):
    return quality.fact_rows(quality.clean_orders(feed))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_checks(feed):
    assert rows(quality.null_profile(feed)) == [(0, 1, 1, 0, 0, 0, 0, 1, 2, 2)]
    assert sorted(r.dish_name for r in quality.blank_rows(feed).collect()) == ["  ", "Party Box"]
    dups = {(r.dish_name, r.duplicate_count) for r in quality.duplicate_groups(feed.select(*quality.ORDER_COLUMNS)).collect()}
    assert dups == {("Masala Dosa", 3), ("Veg Biryani", 2)}
    assert quality.clean_orders(feed).count() == 11


def test_star(feed):
    star = build_star(feed)
    weeks = [r.week for r in star.dim_date.orderBy("full_date").collect()]
    assert weeks == [53, 1, 1, 2, 2, 14]
    assert star.dim_location.count() == 7
    assert star.dim_location.where("city IS NULL").count() == 1
    assert (star.dim_restaurant.count(), star.dim_category.count(), star.dim_dish.count()) == (5, 5, 9)
    assert star.fact_orders.count() == 9


def test_kpis(orders):
    assert rows(reports.kpi_total_orders(orders)) == [(9,)]
    assert rows(reports.kpi_total_revenue(orders)) == [("0.00 INR Million",)]
    assert rows(reports.kpi_avg_dish_price(orders)) == [("362.19 INR",)]
    assert rows(reports.kpi_avg_rating(orders)) == [(Decimal("4.125000"),)]


def test_grouped_reports(orders):
    assert rows(reports.monthly_orders(orders)) == [(2024, 12, "December", 1), (2025, 1, "January", 4), (2025, 4, "April", 4)]
    assert rows(reports.quarterly_orders(orders)) == [(2024, 4, 1), (2025, 1, 4), (2025, 2, 4)]
    assert rows(reports.yearly_orders(orders)) == [(2024, 1), (2025, 8)]
    assert rows(reports.weekday_orders(orders)) == [("Sunday", 1), ("Monday", 1), ("Tuesday", 5), ("Wednesday", 1), ("Saturday", 1)]
    assert [r[0] for r in rows(reports.weekday_orders(orders, week_start="monday"))] == [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Saturday",
        "Sunday",
    ]
    assert rows(reports.top_cities(orders)) == [("Mumbai", 4), ("Bengaluru", 3), ("Mysuru", 1), ("Pune", 1)]
    assert rows(reports.revenue_by_state(orders)) == [("Maharashtra", Decimal("2299.00")), ("Karnataka", Decimal("598.49"))]
    assert rows(reports.top_restaurants(orders)) == [("Rice Pot", 3), ("Slice Co", 3), ("Dosa Hut", 2), ("Tea Stop", 1)]
    assert rows(reports.category_orders(orders)) == [("Biryani", 3), ("Pizza", 2), ("South Indian", 2), ("", 1), ("Drinks", 1)]
    assert rows(reports.cuisine_performance(orders)) == [
        ("Biryani", 3, Decimal("4.000000")),
        ("Pizza", 2, Decimal("4.500000")),
        ("South Indian", 2, Decimal("4.250000")),
        ("", 1, Decimal("4.500000")),
        ("Drinks", 1, Decimal("3.000000")),
    ]
    top = rows(reports.top_dishes(orders))
    assert top[0] == ("Veg Biryani", 2) and top[1] == ("  ", 1) and len(top) == 8
    assert rows(reports.price_range_orders(orders)) == [
        ("500+", 4),
        ("100 - 199", 2),
        ("200 - 299", 1),
        ("300 - 399", 1),
        ("Under 100", 1),
    ]
    assert rows(reports.rating_distribution(orders)) == [
        (Decimal("4.50"), 3),
        (Decimal("4.00"), 2),
        (None, 1),
        (Decimal("3.00"), 1),
        (Decimal("3.50"), 1),
        (Decimal("5.00"), 1),
    ]


def test_window_reports(orders):
    assert rows(reports.top_restaurants_per_city(orders)) == [
        ("Bengaluru", "Dosa Hut", 2, 1),
        ("Bengaluru", "Rice Pot", 1, 2),
        ("Mumbai", "Slice Co", 3, 1),
        ("Mumbai", "Rice Pot", 1, 2),
        ("Mysuru", "Rice Pot", 1, 1),
        ("Pune", "Tea Stop", 1, 1),
    ]
    w2 = rows(reports.top_dishes_per_category(orders))
    assert len(w2) == 8
    assert {(r[1], r[3]) for r in w2 if r[3] != 1} == {("Egg Biryani", 2)}
    w3 = rows(reports.running_revenue(orders))
    assert [r[3] for r in w3] == [Decimal("99.99"), Decimal("698.50"), Decimal("2099.00")]
    assert [r[4] for r in w3] == [Decimal("99.99"), Decimal("798.49"), Decimal("2897.49")]


def test_edge_cases(spark):
    from pyspark.sql import functions as F

    from thali.functions.dates import week_of_year
    from thali.functions.numbers import display_2dp, truncated_mean

    days = spark.createDataFrame([(D(2000, 12, 31),), (D(2021, 1, 1),), (D(2024, 12, 30),)], "d date")
    assert [r[0] for r in days.select(week_of_year("d")).collect()] == [54, 1, 53]
    ratings = spark.createDataFrame([(Decimal("4.00"),), (Decimal("5.00"),), (Decimal("5.00"),), (None,)], "r decimal(4,2)")
    assert ratings.agg(truncated_mean("r")).first()[0] == Decimal("4.666666")
    nums = spark.createDataFrame([(Decimal("0.125"),), (Decimal("1234567.891"),)], "x decimal(12,3)")
    assert [r[0] for r in nums.select(display_2dp(F.col("x"), "")).collect()] == ["0.13", "1,234,567.89"]
    empty = spark.createDataFrame([], ORDER_FEED)
    assert rows(quality.null_profile(empty)) == [(None,) * 10]
    e_orders = quality.fact_rows(quality.clean_orders(empty))
    assert rows(reports.kpi_total_orders(e_orders)) == [(0,)]
    assert rows(reports.kpi_total_revenue(e_orders)) == [(None,)]
    assert rows(reports.kpi_avg_rating(e_orders)) == [(None,)]
    assert reports.monthly_orders(e_orders).count() == 0


def test_conform_types(spark):
    from pyspark.sql import functions as F

    # Made-up values: a price with three decimals and an over-long dish name.
    df = spark.createDataFrame([("Dish" * 60, Decimal("199.995"))], "dish_name string, price_inr decimal(12,3)")
    out = quality.conform_types(df.select("dish_name", "price_inr"), quality.ORDERS).first()
    assert out.price_inr == Decimal("200.00")
    with pytest.raises(Exception):
        quality.conform_types(df, quality.ORDERS, enforce_lengths=True).collect()
    big = spark.createDataFrame([(Decimal("100.00"),)], "rating decimal(6,2)")
    with pytest.raises(Exception):
        big.select(F.col("rating").cast("decimal(4,2)")).collect()


def test_ties_at_the_cut(spark):
    # Made-up counts: eleven cities with equal orders; counts 9, 9, 8, 7, 6, 5, 4 in one city.
    cities = [(f"City{i:02d}",) for i in range(11)]
    orders = spark.createDataFrame(cities, "city string")
    assert [r.city for r in reports.top_cities(orders).collect()] == [f"City{i:02d}" for i in range(10)]
    data = []
    for name, n in zip("ABCDEFG", [9, 9, 8, 7, 6, 5, 4]):
        data += [("X", name, "Cat", name)] * n
    df = spark.createDataFrame(data, "city string, restaurant_name string, category string, dish_name string")
    assert reports.top_restaurants_per_city(df).count() == 3
    assert reports.top_dishes_per_category(df).count() == 6
