"""Batch jobs: publish the star, refresh the reports.

``publish_star`` is the whole preparation run:

1. read the feed with its declared schema;
2. write the NULL profile, blank rows and duplicate groups as check tables;
3. de-duplicate without touching the input;
4. build five dimensions and the fact with dense, repeatable keys;
5. audit primary and foreign keys, and refuse to publish a broken star;
6. write the six tables and, once all are complete, publish them together
   (:mod:`thali.plans.star_store`). A run that stops earlier leaves the old
   star whole. Older versions stay readable until they are removed.

The ten-column grouping behind the duplicate report, the de-duplication and
the order ids is computed once and stored, so the feed is shuffled a
single time. ``refresh_reports`` reads the published star, never the feed,
and writes each report to its own table, replacing earlier results.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.functions.dates import written_date
from thali.functions.text import EXACT, FOLD
from thali.operators.audit import assert_keys_sound
from thali.operators.quality import blank_rows, conform_types, fold_text, null_profile
from thali.operators.star import Star, build_star, dimension_members, member_ids, numbered_orders, star_orders
from thali.plans import star_store
from thali.plans.reports import CORE_REPORTS
from thali.schemas import ORDER_COLUMNS
from thali.session import stored_rows


def database_location(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Folder of ``database``: ``location`` if given, else under the session's warehouse."""
    if location:
        return location
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"{database}.db")


def write_table(df: DataFrame, database: str, table: str, location: str) -> DataFrame:
    """Replace ``database.table`` (stored at ``location/table``) and return it read back."""
    spark = df.sparkSession
    path = os.path.join(location, table)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"`{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")


def _create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def read_star(spark: SparkSession, database: str) -> Star:
    """The six published tables of ``database``, all of one version."""
    location = spark.catalog.getDatabase(database).locationUri
    return star_store.star_of(spark, location, star_store.current_parts(spark, location))


def delivery_support(orders: DataFrame, feed: DataFrame, star: Star) -> DataFrame:
    """Rows of the ``support`` table: orders and members that more than one delivery brought.

    ``orders`` holds the distinct order rows with ``order_id`` and ``extra``. A member's deliveries travel
    as a set of numbers, not as a row with its text for each of them.
    """
    repeated = orders.where("extra > 0 AND order_id IS NOT NULL").select(F.lit("fact_orders").alias("table_name"), F.col("order_id").alias("id"), "extra")
    brought = dimension_members(feed, ["batch_id"], distinct=False).groupBy("dim", "k1", "k2", "k3").agg((F.size(F.collect_set("batch_id")) - 1).cast("long").alias("extra"))
    members = member_ids(star, brought.where("extra > 0")).select(F.col("dim").alias("table_name"), "id", "extra")
    return repeated.union(members).withColumn("source", F.lit("deliveries"))


def publish_star(
    feed: DataFrame,
    database: str,
    location: str | None = None,
    text_match: str = EXACT,
    enforce_lengths: bool = False,
    count_deliveries: bool = False,
    label: str = "",
) -> DataFrame:
    """Validate, clean, model and publish the star; returns (table_name, row_count).

    With ``enforce_lengths`` a text longer than its declared length stops the run.
    With ``count_deliveries`` the star also knows how many deliveries brought
    each row, so that deliveries can be withdrawn later
    (:func:`thali.plans.corrections.withdraw_deliveries`); text must match exactly then.
    """
    spark = feed.sparkSession
    location = database_location(spark, database, location)
    _create_database(spark, database, location)

    # Checks on the raw feed, written next to the star. The ten-column groups
    # carry their multiplicity, so the NULL profile and the duplicate report
    # both come from them; only the blank-row listing rescans the feed.
    write_table(blank_rows(feed), database, "check_blank_rows", location)
    groups = numbered_orders(feed, text_match, count_deliveries)
    write_table(null_profile(groups, weight="duplicate_count"), database, "check_null_profile", location)
    write_table(groups.where(F.col("duplicate_count") > 1).select(*ORDER_COLUMNS, "duplicate_count"), database, "check_duplicate_groups", location)
    clean = groups.where("is_first AND order_id IS NOT NULL").select("order_id", *ORDER_COLUMNS)
    if text_match == FOLD:
        clean = fold_text(clean)
    # Types are conformed after de-duplication, as an insert into the star would.
    clean = conform_types(clean, enforce_lengths=enforce_lengths)

    # Dimensions read the stored groups: the same values as the feed, once each.
    star = build_star(groups.select(*ORDER_COLUMNS), text_match=text_match, clean=clean)
    star = Star(**{**star.tables(), "fact_orders": stored_rows(star.fact_orders)})
    assert_keys_sound(star)

    side = {"support": delivery_support(groups, feed, star)} if count_deliveries else {}
    part = star_store.write_part(spark, location, star.tables() | side)
    star_store.switch_version(spark, location, [part], label)
    star_store.create_views(spark, database, location, star)
    return table_counts(star_store.star_of(spark, location, [part]))


def publish_star_versions(feed: DataFrame, database: str, location: str | None = None, keep: int = 2) -> DataFrame:
    """Publish the star once for every year in which orders arrived, from all that had arrived by its end.

    The newest ``keep`` versions stay readable. What this run stored for older ones is deleted once a newer one
    is published, so a stop never harms a version in use; versions of earlier runs are left to
    their owner. Returns (as_of_year, table_name, row_count, is_current) of the versions kept.
    """
    spark = feed.sparkSession
    location = database_location(spark, database, location)
    arrived = F.year(written_date("received_at"))
    kept: list[tuple[int, list[int]]] = []
    for year in sorted(r[0] for r in feed.select(arrived).distinct().collect()):
        publish_star(feed.where(arrived <= year), database, location, label=str(year))
        kept.append((year, star_store.current_parts(spark, location)))
        for _, parts in kept[:-keep]:
            for part in parts:
                star_store.drop_part(spark, location, part)
        kept = kept[-keep:]
    counts = [table_counts(star_store.star_of(spark, location, parts)).select(F.lit(y).alias("as_of_year"), "table_name", "row_count", F.lit(y == kept[-1][0]).alias("is_current")) for y, parts in kept]
    return reduce(DataFrame.union, counts) if counts else spark.createDataFrame([], "as_of_year int, table_name string, row_count bigint, is_current boolean")


def table_counts(star: Star) -> DataFrame:
    """(table_name, row_count) of the six tables."""
    counts = [table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, table in star.tables().items()]
    return reduce(DataFrame.union, counts)


# Columns each core report reads; only the dimensions behind them are joined
# back to the fact (the key audit guarantees no fact key is missing, so a
# skipped dimension cannot drop rows).
REPORT_COLUMNS = {
    "kpi_total_orders": [],
    "kpi_total_revenue": [],
    "kpi_avg_dish_price": [],
    "kpi_avg_rating": [],
    "monthly_orders": ["order_date"],
    "quarterly_orders": ["order_date"],
    "yearly_orders": ["order_date"],
    "weekday_orders": ["order_date"],
    "top_cities": ["city"],
    "revenue_by_state": ["state"],
    "top_restaurants": ["restaurant_name"],
    "category_orders": ["category"],
    "top_dishes": ["dish_name"],
    "cuisine_performance": ["category"],
    "price_range_orders": [],
    "rating_distribution": [],
    "top_restaurants_per_city": ["city", "restaurant_name"],
    "top_dishes_per_category": ["category", "dish_name"],
    "running_revenue": ["order_date"],
}


def refresh_reports(
    spark: SparkSession,
    star_database: str,
    report_database: str,
    location: str | None = None,
) -> DataFrame:
    """Compute the 19 core reports from the published star, one table each.

    Returns (report_name, row_count). Reruns overwrite earlier outputs.
    """
    location = database_location(spark, report_database, location)
    _create_database(spark, report_database, location)
    star = read_star(spark, star_database)
    counts = []
    for name, report in CORE_REPORTS.items():
        orders = star_orders(star, columns=REPORT_COLUMNS[name])
        stored = write_table(report(orders), report_database, name, location)
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")

