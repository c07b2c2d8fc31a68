"""Corrections of a published star equal a star built anew, whenever they stop."""

import pytest

from helpers import rows_of
from thali.operators.star import Star, star_orders
from thali.plans import corrections, star_store
from thali.plans.publish import publish_star, read_star
from thali.operators.quality import clean_orders
from thali.operators.star import build_star
from thali.schemas import ORDERS
from thali.sources.csv_lines import parse_lines
from thali.sources.feed import read_feed_batches, read_feed_lines, read_order_feed


def contents(star: Star) -> dict[str, list]:
    """Every table's rows without their keys; orders with their natural values."""
    found = {n: sorted(map(repr, rows_of(t.drop(t.columns[0]).collect()))) for n, t in star.tables().items() if n != "fact_orders"}
    return found | {"fact_orders": sorted(map(repr, rows_of(star_orders(star).collect())))}


def keys(star: Star) -> dict[str, set]:
    return {n: {tuple(r) for r in t.collect()} for n, t in star.tables().items()}


def stop(*_):
    raise RuntimeError("stopped")


def test_withdrawn_star_equals_one_without_the_faulty_files(spark, sf0001, monkeypatch):
    feed, batches = read_order_feed(spark, sf0001), read_feed_batches(spark, sf0001)
    # One delivery claims a wrong number of rows here, and one that only sends a file again.
    counts = feed.groupBy("batch_id").count()
    claims = batches.drop("declared_rows").join(counts, "batch_id").selectExpr("batch_id", "count + if(batch_id % 5 IN (2, 4), 1, 0) AS declared_rows")
    faulty = corrections.faulty_deliveries(feed, claims)
    publish_star(feed, "withdraw_test", count_deliveries=True)
    before = keys(read_star(spark, "withdraw_test"))
    with monkeypatch.context() as patch:
        patch.setattr(star_store, "switch_version", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            corrections.withdraw_deliveries(feed, faulty, "withdraw_test")
    assert keys(read_star(spark, "withdraw_test")) == before

    report = {r.table_name: r for r in corrections.withdraw_deliveries(feed, faulty, "withdraw_test").collect()}
    star = read_star(spark, "withdraw_test")
    after = keys(star)
    assert all(after[n] <= before[n] for n in before)
    assert contents(star) == contents(build_star(feed.join(faulty, "batch_id", "left_anti")))
    assert {n: (r.rows_before, r.rows_after) for n, r in report.items()} == {n: (len(before[n]), len(after[n])) for n in before}
    assert report["fact_orders"].rows_removed > 0
    assert spark.table("withdraw_test.fact_orders").count() == len(after["fact_orders"])
    again = corrections.withdraw_deliveries(feed, faulty, "withdraw_test").collect()
    assert all(r.rows_removed == 0 for r in again)


def test_backfilled_star_equals_one_built_from_feed_and_lines(spark, sf0001, monkeypatch):
    feed, lines = read_order_feed(spark, sf0001), read_feed_lines(spark, sf0001)
    publish_star(feed, "backfill_test", count_deliveries=True)
    before = keys(read_star(spark, "backfill_test"))
    with monkeypatch.context() as patch:
        patch.setattr(star_store, "switch_version", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            corrections.backfill_csv_exports(lines, "backfill_test")
    assert keys(read_star(spark, "backfill_test")) == before

    report = corrections.backfill_csv_exports(lines, "backfill_test").collect()
    star = read_star(spark, "backfill_test")
    after = keys(star)
    assert all(before[n] <= after[n] for n in before)
    fits = parse_lines(lines).where("reason is null").where(~corrections._too_long())
    whole = clean_orders(feed.select(*ORDERS.fieldNames()).union(fits.select(*ORDERS.fieldNames())))
    assert contents(star) == contents(build_star(whole))
    assert sum(r.added for r in report) == len(after["fact_orders"]) - len(before["fact_orders"]) > 0
    assert all(r.lines == r.rejected + r.too_long + r.null_key + r.repeated + r.added for r in report)
    assert len(report) == lines.select("file_name").distinct().count()
    assert spark.table("backfill_test.backfill_quarantine").count() == sum(r.rejected + r.too_long for r in report)

    again = corrections.backfill_csv_exports(lines, "backfill_test").collect()
    assert sum(r.added for r in again) == 0 and keys(read_star(spark, "backfill_test")) == after

    # Withdrawing all deliveries leaves what the exports hold.
    corrections.withdraw_deliveries(feed, feed.select("batch_id").distinct(), "backfill_test")
    assert contents(read_star(spark, "backfill_test")) == contents(build_star(fits))
