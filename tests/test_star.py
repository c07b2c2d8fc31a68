"""Star build: dense repeatable keys, key audits, fact law, publishing and refresh."""

import pytest
from pyspark.sql import functions as F

from helpers import duck, rows_of, same_multiset
from thali.functions.text import EXACT, FOLD
from thali.operators import star as star_module
from thali.operators.audit import foreign_key_check, primary_key_check
from thali.operators.keys import assign_surrogate_keys
from thali.operators.star import Star, build_star, star_orders
from thali.plans import star_store
from thali.plans.publish import publish_star, read_star, refresh_reports
from thali.plans.report_sql import INGEST_FEED_INCREMENTAL_SQL
from thali.plans.reports import CORE_REPORTS
from thali.schemas import ORDER_COLUMNS
from thali.session import stored_rows
from thali.sources.feed import read_order_feed
from thali.operators import quality


def _ids_dense(df, col):
    vals = sorted(r[0] for r in df.select(col).collect())
    return vals == list(range(1, len(vals) + 1))


def test_keys_are_dense_unique_and_repeatable(spark, sf0001):
    feed = read_order_feed(spark, sf0001)
    star = build_star(feed)
    for name, df in star.tables().items():
        col = df.columns[0]
        assert _ids_dense(df, col), name
    again = build_star(feed)
    for name in ["dim_location", "dim_dish", "fact_orders"]:
        a = sorted(tuple(r) for r in getattr(star, name).collect())
        b = sorted(tuple(r) for r in getattr(again, name).collect())
        assert a == b, name
    assert all(r.null_keys == 0 and r.duplicate_keys == 0 for r in primary_key_check(star).collect())
    assert all(r.orphan_rows == 0 for r in foreign_key_check(star).collect())


def test_fact_joined_back_equals_fact_rows(spark, sf0001):
    feed = read_order_feed(spark, sf0001)
    star = build_star(feed)
    got = rows_of(star_orders(star).collect())
    want = rows_of(quality.fact_rows(quality.clean_orders(feed)).collect())
    assert same_multiset(got, want)[0]


def test_audits_catch_a_damaged_star(spark, sf0001):
    star = build_star(read_order_feed(spark, sf0001))
    from pyspark.sql import functions as F

    damaged = Star(
        **{
            **star.tables(),
            # A repeated id and a NULL id in one dimension, and one dimension row removed.
            "dim_dish": star.dim_dish.unionByName(star.dim_dish.limit(1)).unionByName(
                star.dim_dish.limit(1).withColumn("dish_id", F.lit(None).cast("bigint"))
            ),
            "dim_category": star.dim_category.where(F.col("category_id") != 1),
        }
    )
    pk = {r.table_name: r for r in primary_key_check(damaged).collect()}
    assert pk["dim_dish"].null_keys == 1 and pk["dim_dish"].duplicate_keys == 2
    fk = {r.constraint_name: r.orphan_rows for r in foreign_key_check(damaged).collect()}
    used = star.fact_orders.where("category_id = 1").count()
    assert fk["fact_orders.category_id"] == used
    assert fk["fact_orders.dish_id"] == 0


def test_publish_counts_rerun_and_refresh(spark, sf0001):
    feed = read_order_feed(spark, sf0001)
    counts = dict((r.table_name, r.row_count) for r in publish_star(feed, "star_test").collect())
    con = duck(sf0001)
    fact_sql = INGEST_FEED_INCREMENTAL_SQL.replace("SELECT * FROM fact", "SELECT count(*) FROM fact")
    assert counts["fact_orders"] == con.execute(fact_sql).fetchall()[0][0]
    assert counts["dim_date"] == con.execute(
        "SELECT count(DISTINCT order_date) FROM order_feed"
    ).fetchall()[0][0]
    assert counts["dim_location"] == con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT state, city, location FROM order_feed)"
    ).fetchall()[0][0]
    first = sorted(tuple(r) for r in read_star(spark, "star_test").fact_orders.collect())
    publish_star(feed, "star_test")
    assert sorted(tuple(r) for r in read_star(spark, "star_test").fact_orders.collect()) == first
    # Checks written next to the star.
    assert spark.table("star_test.check_null_profile").count() == 1

    reports = dict((r.report_name, r.row_count) for r in refresh_reports(spark, "star_test", "reports_test").collect())
    assert set(reports) == set(CORE_REPORTS)
    orders = quality.fact_rows(quality.clean_orders(feed))
    for name, fn in CORE_REPORTS.items():
        assert reports[name] == fn(orders).count(), name
        assert spark.table(f"reports_test.{name}").count() == reports[name]
    refresh_reports(spark, "star_test", "reports_test")
    assert spark.table("reports_test.monthly_orders").count() == reports["monthly_orders"]


@pytest.mark.parametrize("text_match", [EXACT, FOLD])
def test_orders_are_grouped_and_numbered_in_one_shuffle(spark, sf0001, monkeypatch, text_match):
    plans = []
    monkeypatch.setattr(star_module, "stored_rows", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored_rows(df))
    feed = read_order_feed(spark, sf0001)
    rows = star_module.numbered_orders(feed, text_match, count_deliveries=True).where("is_first AND order_id IS NOT NULL").select("order_id", *ORDER_COLUMNS)
    assert plans[0].count("Exchange") == 1
    clean = quality.fact_rows(quality.clean_orders(feed, text_match))
    assert sorted(map(str, (quality.fold_text(rows) if text_match == FOLD else rows).collect())) == sorted(map(str, assign_surrogate_keys(clean, ORDER_COLUMNS, "order_id").collect()))


def test_stopped_publish_leaves_the_old_star(spark, sf0001, monkeypatch):
    feed = read_order_feed(spark, sf0001)
    publish_star(feed, "star_stopped_test")
    rows = lambda: {name: sorted(map(str, table.collect())) for name, table in read_star(spark, "star_stopped_test").tables().items()}
    before = rows()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(star_store, "switch_version", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            publish_star(feed.where("city < 'M'"), "star_stopped_test")
    assert rows() == before
    publish_star(feed.where("city < 'M'"), "star_stopped_test")
    assert len(rows()["fact_orders"]) < len(before["fact_orders"])


def test_publish_can_refuse_long_names(spark, sf0001):
    long_name = read_order_feed(spark, sf0001).limit(3).withColumn("dish_name", F.lit("x" * 300))
    with pytest.raises(Exception, match="longer than"):
        publish_star(long_name, "star_lengths_test", enforce_lengths=True)


def test_folded_star_loses_no_fact_row(spark, sf0001):
    feed = read_order_feed(spark, sf0001)
    counts = dict((r.table_name, r.row_count) for r in publish_star(feed, "star_folded_test", text_match=FOLD).collect())
    fold = "lower(rtrim({c}, ' '))"
    cols = ", ".join(
        (fold.format(c=c) + f" AS {c}") if c in ("state", "city", "restaurant_name", "location", "category", "dish_name") else c
        for c in ["state", "city", "order_date", "restaurant_name", "location", "category", "dish_name", "price_inr", "rating", "rating_count"]
    )
    want = duck(sf0001).execute(
        f"""SELECT count(*) FROM (SELECT DISTINCT {cols} FROM order_feed) t
            WHERE t.state IS NOT NULL AND t.city IS NOT NULL AND t.location IS NOT NULL AND t.order_date IS NOT NULL
              AND t.restaurant_name IS NOT NULL AND t.category IS NOT NULL AND t.dish_name IS NOT NULL"""
    ).fetchall()[0][0]
    assert counts["fact_orders"] == want
    dish = duck(sf0001).execute(f"SELECT count(DISTINCT {fold.format(c='dish_name')}) + 1 FROM order_feed").fetchall()[0][0]
    assert counts["dim_dish"] == dish
    shown = spark.table("star_folded_test.dim_dish").where("dish_name IS NOT NULL")
    assert shown.count() == dish - 1


def test_salted_joins_give_the_same_star(spark, sf0001):
    """With broadcasting ruled out, every lookup takes the salted shuffle join."""
    feed = read_order_feed(spark, sf0001)
    normal = build_star(feed)
    salted = build_star(feed, broadcast_limit=-1)
    a = sorted(tuple(r) for r in star_orders(normal).collect())
    b = sorted(tuple(r) for r in star_orders(salted, broadcast_limit=-1).collect())
    assert a == b
    assert salted.fact_orders.count() == normal.fact_orders.count()


def test_preview_is_a_sub_multiset_of_the_feed(spark, sf0001):
    from collections import Counter

    from thali.plans import jobs

    preview = Counter(tuple(r) for r in jobs.preview_rows(spark, sf0001).collect())
    feed = Counter(tuple(r) for r in read_order_feed(spark, sf0001).collect())
    assert sum(preview.values()) == 100
    assert all(feed[r] >= n for r, n in preview.items())


def test_price_outliers_with_salted_join(spark, sf0001):
    from thali.plans import reports

    orders = quality.fact_rows(quality.clean_orders(read_order_feed(spark, sf0001)))
    base = sorted(tuple(r) for r in reports.price_outliers(orders).collect())
    salted = sorted(tuple(r) for r in reports.price_outliers(orders, broadcast_limit=-1).collect())
    assert base == salted


def test_keys_do_not_depend_on_the_number_of_partitions(spark, sf0001):
    from thali.operators.star import build_star
    from thali.sources.feed import read_order_feed

    def tables(buckets):
        star = build_star(read_order_feed(spark, sf0001), buckets=buckets)
        return {name: sorted(map(str, t.collect())) for name, t in star.tables().items()}

    assert tables(1) == tables(8) == tables(13)
