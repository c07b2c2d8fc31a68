"""Readers and the CSV round trip keep every value, NULL, '' and all-space text apart."""

import datetime
from decimal import Decimal

import pytest

from thali.schemas import ORDERS
from thali.session import scratch_path
from thali.sources.csv_export import export_orders_csv
from thali.sources.feed import load_orders, read_order_feed


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up rows: NULL, empty and all-space text, commas, quotes, outer spaces,
    # decomposed and Devanagari text, and decimals whose scale must survive.
    rows = [
        (None, "", "  ", ' "Quoted", name ', "a,b", "Café", "मसाला चाय", Decimal("10.50"), Decimal("4.00"), 0),
        ("S", "C", None, "R", "L", "Café", "x", None, None, None),
    ]
    data = [r[:2] + (datetime.date(2024, 2, 29) if r[2] is None else None,) + r[3:] for r in rows]
    df = spark.createDataFrame(data, ORDERS)
    back = export_orders_csv(df, scratch_path(spark, "csv-test"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_load_orders_formats(spark, sf0001):
    feed = read_order_feed(spark, sf0001).select(*ORDERS.fieldNames())
    path = scratch_path(spark, "load-test")
    feed.write.parquet(path + "/p")
    assert load_orders(spark, path + "/p", "parquet").count() == feed.count()
    export_orders_csv(feed, path + "/c")
    assert load_orders(spark, path + "/c", "csv").schema == ORDERS
    assert load_orders(spark, path + "/c", "csv").count() == feed.count()
    with pytest.raises(ValueError):
        load_orders(spark, path, "xml")


def test_lateness_is_the_same_in_every_time_zone(spark, sf001):
    from thali.plans import jobs

    found = []
    for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append([sorted(map(str, job(spark, sf001).collect())) for job in (jobs.batch_arrival_lateness, jobs.late_share_by_source)])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] == found[2]


def test_band_tables_of_any_length(spark):
    from thali.plans.reports import custom_price_bands

    bands = spark.createDataFrame([(f"b{i}", i, i + 1, i) for i in range(3000)], "band_label string, lower_inr int, upper_inr int, sort_order int")
    orders = spark.createDataFrame([("0.00",), ("2999.99",), ("3000.00",), ("7.50",), ("7.00",), (None,)], "price_inr string").selectExpr("cast(price_inr as decimal(10,2)) price_inr")
    got = {r.band_label: r.total_orders for r in custom_price_bands(orders, bands).collect()}
    assert len(got) == 3001 and {k: n for k, n in got.items() if n} == {"b0": 1, "b2999": 1, "b7": 2, None: 2}
