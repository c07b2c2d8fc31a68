"""Runnable jobs over a folder of landed tables.

Each function takes a Spark session and the folder that holds the landed
tables (``order_feed.parquet``, ``feed_batches.parquet``, ``feed_lines.parquet``,
``price_bands.parquet``) and returns a DataFrame. They read the whole tables;
nothing is sampled or capped unless sampling is the feature.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.functions.text import FOLD
from thali.operators import quality
from thali.operators.audit import foreign_key_check as _fk_check
from thali.operators.audit import primary_key_check as _pk_check
from thali.operators import star as star_ops
from thali.operators.star import build_star
from thali.plans import corrections, incremental, reports, rollups
from thali.plans.publish import publish_star as _publish_star
from thali.plans.publish import publish_star_versions as _publish_star_versions
from thali.plans.publish import refresh_reports as _refresh_reports
from thali.operators import approx, deliveries, dependencies, models, repairs, shifts, similarity, spelling
from thali.plans.publish import database_location, write_table
from thali.session import cut_lineage, scratch_path, stored_rows
from thali.sources import csv_export, csv_lines
from thali.sources.feed import read_feed_batches, read_feed_lines, read_order_feed, read_price_bands

STAR_DATABASE = "thali_star"
FOLDED_STAR_DATABASE = "thali_star_folded"
CORRECTED_STAR_DATABASE = "thali_star_corrected"
BACKFILLED_STAR_DATABASE = "thali_star_backfilled"
VERSIONED_STAR_DATABASE = "thali_star_versions"
SUMMARY_DATABASE = "thali_summaries"
REPORT_DATABASE = "thali_reports"
INGEST_DATABASE = "thali_ingest"


def order_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with natural values, straight from the cleaned feed."""
    return quality.fact_rows(quality.clean_orders(read_order_feed(spark, data_dir)))


def repeated_order_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows with their repeats, for answers that repeats cannot change: no shuffle."""
    return quality.fact_rows(read_order_feed(spark, data_dir).select(*quality.ORDER_COLUMNS))


def stored_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as a table of the summary database, replacing an earlier one, and read back."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{SUMMARY_DATABASE}`")
    return write_table(df, SUMMARY_DATABASE, name, database_location(spark, SUMMARY_DATABASE))


# ---------------------------------------------------------------- checks and cleaning


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_rows(read_order_feed(spark, data_dir), 100)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(read_order_feed(spark, data_dir))


def blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.blank_rows(read_order_feed(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_groups(read_order_feed(spark, data_dir).select(*quality.ORDER_COLUMNS))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_orders(read_order_feed(spark, data_dir))


def raw_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_to_fact_reconciliation(read_order_feed(spark, data_dir))


def dropped_null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dropped_null_key_rows(quality.clean_orders(read_order_feed(spark, data_dir)))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.type_violations(quality.clean_orders(read_order_feed(spark, data_dir)))


def value_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_range_check(quality.clean_orders(read_order_feed(spark, data_dir)))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.spelling_variants(quality.clean_orders(read_order_feed(spark, data_dir)))


# ---------------------------------------------------------------- star


def _star(spark: SparkSession, data_dir: str):
    return build_star(read_order_feed(spark, data_dir))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_feed(spark, data_dir).select(*quality.ORDER_COLUMNS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.dim_date(_orders(spark, data_dir))


def _dimension(name: str):
    cols, id_col = star_ops.DIMENSIONS[name]

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return star_ops.dimension(_orders(spark, data_dir), cols, id_col)

    run.__name__ = name
    run.__doc__ = f"The {name} dimension built from the feed's distinct values."
    return run


dim_location = _dimension("dim_location")
dim_restaurant = _dimension("dim_restaurant")
dim_category = _dimension("dim_category")
dim_dish = _dimension("dim_dish")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).fact_orders


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pk_check(_star(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _star(spark, data_dir)
    return _fk_check(replace(star, fact_orders=stored_rows(star.fact_orders)))  # read once for each link


def publish_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_star(read_order_feed(spark, data_dir), STAR_DATABASE)


def publish_star_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_star(read_order_feed(spark, data_dir), FOLDED_STAR_DATABASE, text_match=FOLD)


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star from the feed, then withdraw the deliveries that contradict the manifest."""
    feed = read_order_feed(spark, data_dir)
    _publish_star(feed, CORRECTED_STAR_DATABASE, count_deliveries=True)
    faulty = corrections.faulty_deliveries(feed, read_feed_batches(spark, data_dir))
    return corrections.withdraw_deliveries(feed, faulty, CORRECTED_STAR_DATABASE)


def backfill_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star from the feed, then add the orders that only the CSV exports hold."""
    _publish_star(read_order_feed(spark, data_dir), BACKFILLED_STAR_DATABASE)
    return corrections.backfill_csv_exports(read_feed_lines(spark, data_dir), BACKFILLED_STAR_DATABASE)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star from the feed, then refresh every core report from it."""
    _publish_star(read_order_feed(spark, data_dir), STAR_DATABASE)
    return _refresh_reports(spark, STAR_DATABASE, REPORT_DATABASE)


# ---------------------------------------------------------------- reports on the fact rows


def _report(fn, view=order_view):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(view(spark, data_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


kpi_total_orders = _report(reports.kpi_total_orders)
kpi_total_revenue = _report(reports.kpi_total_revenue)
kpi_avg_dish_price = _report(reports.kpi_avg_dish_price)
kpi_avg_rating = _report(reports.kpi_avg_rating)
monthly_orders = _report(reports.monthly_orders)
quarterly_orders = _report(reports.quarterly_orders)
yearly_orders = _report(reports.yearly_orders)
weekday_orders = _report(reports.weekday_orders)
weekly_orders = _report(reports.weekly_orders)
daily_orders = _report(reports.daily_orders)
running_revenue = _report(reports.running_revenue)
month_over_month_growth = _report(reports.month_over_month_growth)
year_over_year_monthly = _report(reports.year_over_year_monthly)
new_restaurants_by_month = _report(reports.new_restaurants_by_month, repeated_order_view)
top_cities = _report(reports.top_cities)
revenue_by_state = _report(reports.revenue_by_state)
revenue_share_by_state = _report(reports.revenue_share_by_state)
monthly_revenue_by_state = _report(reports.monthly_revenue_by_state)
location_orders = _report(reports.location_orders)
city_weekday_orders = _report(reports.city_weekday_orders)
top_restaurants = _report(reports.top_restaurants)
category_orders = _report(reports.category_orders)
top_dishes = _report(reports.top_dishes)
cuisine_performance = _report(reports.cuisine_performance)
restaurant_footprint = _report(reports.restaurant_footprint)
restaurant_revenue_pareto = _report(reports.restaurant_revenue_pareto)
price_range_orders = _report(reports.price_range_orders)
rating_distribution = _report(reports.rating_distribution)
dish_price_spread = _report(reports.dish_price_spread)
category_price_stats = _report(reports.category_price_stats)
price_outliers = _report(reports.price_outliers)
dish_price_changes = _report(reports.dish_price_changes, repeated_order_view)
top_restaurants_per_city = _report(reports.top_restaurants_per_city)
top_restaurants_per_state = _report(reports.top_restaurants_per_state)
top_dishes_per_category = _report(reports.top_dishes_per_category)
top_categories_per_city = _report(reports.top_categories_per_city)


def custom_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.custom_price_bands(order_view(spark, data_dir), read_price_bands(spark, data_dir))


def category_orders_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per category with text matched ignoring case and trailing spaces."""
    feed = read_order_feed(spark, data_dir)
    folded = quality.fact_rows(quality.clean_orders(feed, FOLD))
    return reports.category_orders_folded(folded, feed)


# ---------------------------------------------------------------- deliveries and files


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.batch_reconciliation(read_order_feed(spark, data_dir), read_feed_batches(spark, data_dir))


def batch_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.batch_arrival_lateness(read_order_feed(spark, data_dir), read_feed_batches(spark, data_dir))


def batch_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.batch_quality_profile(read_order_feed(spark, data_dir))


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows from the CSV export lines; rejected lines go to a quarantine table."""
    lines = read_feed_lines(spark, data_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{INGEST_DATABASE}`")
    location = database_location(spark, INGEST_DATABASE)
    parsed = cut_lineage(csv_lines.parse_lines(lines))  # both outputs come from one parse
    write_table(csv_lines.rejected_lines(parsed), INGEST_DATABASE, "csv_quarantine", location)
    return csv_lines.accepted_orders(parsed)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.csv_quarantine(read_feed_lines(spark, data_dir))


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows written to a fresh CSV folder in the shared scratch area, read back."""
    clean = quality.clean_orders(read_order_feed(spark, data_dir))
    return csv_export.export_orders_csv(clean, scratch_path(spark, "orders-csv"))


def ingest_feed_incremental(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load pending deliveries one at a time into the star at ``location``, then read the fact back.

    Run it again with the same ``location`` to resume or to add later
    deliveries; by default the star starts empty in the shared scratch area.
    """
    location = location or scratch_path(spark, "incremental-star")
    incremental.ingest_feed_incremental(read_order_feed(spark, data_dir), read_feed_batches(spark, data_dir), location)
    return incremental.incremental_star_orders(spark, location)


# ---------------------------------------------------------------- sketches, samples, similarity, models


def approx_distinct_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_per_state(repeated_order_view(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_price_quantiles(order_view(spark, data_dir))


def approx_top_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_dishes(order_view(spark, data_dir))


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.stratified_sample(order_view(spark, data_dir))


def approx_daily_distinct_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_dishes(repeated_order_view(spark, data_dir))


def restaurant_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.restaurant_name_clusters(read_order_feed(spark, data_dir))


def similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_restaurants(order_view(spark, data_dir))


def rating_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the rating model, save it and score every fact row.

    The model goes to the new folder ``model_path``, by default one in the
    shared scratch area; ``models.load_rating_model`` reads it back.
    """
    orders = cut_lineage(order_view(spark, data_dir))
    if not orders.where("rating BETWEEN 1 AND 5").take(1):  # nothing to learn from: the middle of the scale
        return orders.select(*quality.ORDER_COLUMNS, F.lit(3.0).alias("predicted_rating"))
    model = models.train_rating_model(orders)
    model.save(model_path or scratch_path(spark, "rating-model"))
    return models.score_ratings(model, orders)


def restaurant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.restaurant_segments(order_view(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.demand_forecast(order_view(spark, data_dir))


def price_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.price_anomaly_model(order_view(spark, data_dir))


state_category_revenue = _report(reports.state_category_revenue)
weighted_category_rating = _report(reports.weighted_category_rating)


def late_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.late_share_by_source(read_order_feed(spark, data_dir), read_feed_batches(spark, data_dir))


restaurant_rating_trend = _report(reports.restaurant_rating_trend)
restaurant_cohort_retention = _report(reports.restaurant_cohort_retention, repeated_order_view)


def category_price_bands_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_price_bands_matrix(order_view(spark, data_dir), read_price_bands(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_restatements(read_order_feed(spark, data_dir))


def resent_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.resent_file_overlap(read_order_feed(spark, data_dir), read_feed_batches(spark, data_dir))


def publish_star_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_star_versions(read_order_feed(spark, data_dir), VERSIONED_STAR_DATABASE)


def null_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.null_key_repairs(read_order_feed(spark, data_dir))


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without a price and the price in force; the price history goes to the table ``price_periods``."""
    # A day's lowest price is the same with repeats, so only the orders without a price are de-duplicated.
    periods = stored_table(spark, repairs.price_periods(repeated_order_view(spark, data_dir)), "price_periods")
    if overlapping := repairs.overlapping_periods(periods).take(1):
        raise ValueError(f"price periods overlap: {overlapping[0]}")
    return repairs.fill_missing_prices(order_view(spark, data_dir), periods)


def order_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals of all levels, from the table ``order_totals`` that this stores."""
    return rollups.rollups(stored_table(spark, rollups.partial_totals(order_view(spark, data_dir)), "order_totals"))


restaurant_current_rating = _report(reports.restaurant_current_rating)
like_for_like_revenue = _report(reports.like_for_like_revenue)
city_demand_shifts = _report(shifts.city_demand_shifts)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return dependencies.column_dependencies(_orders(spark, data_dir))


def standardise_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with one spelling for each value; what was replaced goes to the table ``replaced_spellings``."""
    clean = stored_rows(quality.clean_orders(read_order_feed(spark, data_dir)))
    return spelling.standardise_orders(clean, stored_table(spark, spelling.replaced_spellings(clean), "replaced_spellings"))
