"""Order reports: headline KPIs, grouped reports and window reports.

Every report is a function of an *orders* DataFrame holding one row per fact
row with its natural values (``state, city, order_date, restaurant_name,
location, category, dish_name, price_inr, rating, rating_count``). That view
comes either straight from the cleaned feed
(:func:`thali.operators.quality.fact_rows`) or from a published star joined
back to its dimensions (:func:`thali.operators.star.star_orders`); both give
the same rows.

Plans are aggregate-first: each report groups the orders once (partial
aggregation map-side, so a hot city or restaurant costs one row per task),
and calendar names, ranks and running totals are computed on the small
aggregated result, never per order row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.bands import band_case, bands_array, legacy_price_band
from thali.functions.dates import day_name, month_name, week_of_year, weekday_number, written_date
from thali.functions.numbers import display_2dp, pct_change, truncated_mean
from thali.operators.quality import fact_rows
from thali.operators.ranking import ordered_running_total, running_total, top_n, top_n_per_group
from thali.operators.sized_join import sized_join
from thali.operators.repairs import ITEM_COLUMNS
from thali.schemas import ORDER_COLUMNS
from thali.session import BROADCAST_LIMIT_BYTES, cut_lineage

def _orders() -> F.Column:
    return F.count(F.lit(1)).alias("total_orders")


def _revenue() -> F.Column:
    return F.sum("price_inr").alias("total_revenue")


# A Sunday; weekday n (Sunday = 1) is this date plus n - 1 days.
_SUNDAY = "2023-01-01"


def _weekday_name(n: str) -> F.Column:
    return day_name(F.date_add(F.lit(_SUNDAY).cast("date"), F.col(n) - 1))


def _month_name(year: str, month: str) -> F.Column:
    return month_name(F.make_date(F.col(year), F.col(month), F.lit(1)))


def _by_month(orders: DataFrame, *aggs) -> DataFrame:
    return orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(*aggs)


# ---------------------------------------------------------------- KPIs


def kpi_total_orders(orders: DataFrame) -> DataFrame:
    """Number of orders (fact rows); 0 on empty input."""
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def kpi_total_revenue(orders: DataFrame) -> DataFrame:
    """Exact revenue in millions as display text, e.g. '20.84 INR Million'."""
    return orders.agg(display_2dp(F.sum("price_inr") / F.lit(1000000), " INR Million").alias("total_revenue"))


def kpi_avg_dish_price(orders: DataFrame) -> DataFrame:
    """Mean price per priced order as display text, e.g. '353.79 INR'."""
    return orders.agg(display_2dp(F.sum("price_inr") / F.count("price_inr"), " INR").alias("avg_dish_price"))


def kpi_avg_rating(orders: DataFrame) -> DataFrame:
    """Mean of non-NULL ratings, unweighted, truncated to 6 decimals."""
    return orders.agg(truncated_mean("rating").alias("avg_rating"))


# ---------------------------------------------------------------- calendar trends


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Orders per calendar month, oldest first; empty months absent."""
    return (
        _by_month(orders, _orders())
        .select("year", "month", _month_name("year", "month").alias("month_name"), "total_orders")
        .orderBy("year", "month")
    )


def quarterly_orders(orders: DataFrame) -> DataFrame:
    """Orders per calendar quarter, oldest first."""
    return (
        orders.groupBy(F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"))
        .agg(_orders())
        .orderBy("year", "quarter")
    )


def yearly_orders(orders: DataFrame) -> DataFrame:
    """Orders per calendar year, oldest first."""
    return orders.groupBy(F.year("order_date").alias("year")).agg(_orders()).orderBy("year")


def weekday_orders(orders: DataFrame, week_start: str = "sunday") -> DataFrame:
    """Orders per weekday, Sunday first (or Monday first); the sort number is not output."""
    return (
        orders.groupBy(F.dayofweek("order_date").alias("_wd"))
        .agg(_orders())
        .withColumn("_sort", weekday_number(F.date_add(F.lit(_SUNDAY).cast("date"), F.col("_wd") - 1), week_start))
        .orderBy("_sort")
        .select(_weekday_name("_wd").alias("day_name"), "total_orders")
    )


def weekly_orders(orders: DataFrame) -> DataFrame:
    """Orders per Sunday-start week of the year (1 January in week 1), oldest first."""
    return (
        orders.groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(F.year("order_date").alias("year"), week_of_year("order_date").alias("week"))
        .agg(F.sum("_n").cast("bigint").alias("total_orders"))
        .orderBy("year", "week")
    )


def daily_orders(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar day, oldest first."""
    return orders.groupBy("order_date").agg(_orders(), _revenue()).orderBy("order_date")


def running_revenue(orders: DataFrame) -> DataFrame:
    """Monthly revenue and its running total across all months (no yearly reset)."""
    monthly = _by_month(orders, _revenue()).select(
        "year", "month", _month_name("year", "month").alias("month_name"), "total_revenue"
    )
    return running_total(monthly, ["year", "month"], "total_revenue", "running_total_revenue").orderBy(
        "year", "month"
    )


def _monthly_revenue(orders: DataFrame) -> DataFrame:
    return _by_month(orders, _revenue()).withColumn("_m", F.col("year") * 12 + F.col("month") - 1)


def _months_before(n: int) -> F.Column:
    """``total_revenue`` of the calendar month n months earlier, NULL without one. One row per month reaches the window."""
    return F.first("total_revenue").over(Window.orderBy("_m").rangeBetween(-n, -n))


def month_over_month_growth(orders: DataFrame) -> DataFrame:
    """Monthly revenue, the previous calendar month's revenue and the % change."""
    return (
        _monthly_revenue(orders)
        .withColumn("prev_revenue", _months_before(1))
        .select(
            "year",
            "month",
            "total_revenue",
            "prev_revenue",
            pct_change(F.col("total_revenue"), F.col("prev_revenue")).alias("change_pct"),
        )
        .orderBy("year", "month")
    )


def year_over_year_monthly(orders: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year earlier, with the % change."""
    return (
        _monthly_revenue(orders)
        .withColumn("last_year_revenue", _months_before(12))
        .select(
            "year",
            "month",
            "total_revenue",
            "last_year_revenue",
            pct_change(F.col("total_revenue"), F.col("last_year_revenue")).alias("yoy_pct"),
        )
        .orderBy("year", "month")
    )


def new_restaurants_by_month(orders: DataFrame) -> DataFrame:
    """How many restaurant names place their first order in each month."""
    first = orders.groupBy("restaurant_name").agg(F.min("order_date").alias("_first"))
    return (
        first.groupBy(F.year("_first").alias("year"), F.month("_first").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_restaurants"))
        .orderBy("year", "month")
    )


# ---------------------------------------------------------------- places


def top_cities(orders: DataFrame, n: int = 10) -> DataFrame:
    """The n cities with most orders (same name in two states counts together)."""
    counts = orders.groupBy("city").agg(_orders())
    return top_n(counts, n, [F.col("total_orders").desc(), F.col("city").asc_nulls_first()])


def revenue_by_state(orders: DataFrame) -> DataFrame:
    """Revenue per state, highest first."""
    return orders.groupBy("state").agg(_revenue()).orderBy(F.col("total_revenue").desc(), F.col("state"))


def revenue_share_by_state(orders: DataFrame) -> DataFrame:
    """Each state's revenue and its % share of all revenue (one row per state)."""
    per_state = orders.groupBy("state").agg(_revenue())
    # One row per state reaches this window, so its single partition stays small.
    total = F.sum("total_revenue").over(Window.partitionBy())
    return per_state.select(
        "state",
        "total_revenue",
        F.when(total != 0, F.col("total_revenue").cast("double") * 100.0 / total.cast("double")).alias("share_pct"),
    ).orderBy(F.col("total_revenue").desc(), F.col("state"))


def monthly_revenue_by_state(orders: DataFrame) -> DataFrame:
    """Orders and revenue per state and calendar month."""
    return (
        orders.groupBy("state", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(_orders(), _revenue())
        .orderBy("state", "year", "month")
    )


def location_orders(orders: DataFrame) -> DataFrame:
    """Orders and revenue per (state, city, locality)."""
    return (
        orders.groupBy("state", "city", "location")
        .agg(_orders(), _revenue())
        .orderBy(F.col("total_orders").desc(), "state", "city", "location")
    )


def city_weekday_orders(orders: DataFrame) -> DataFrame:
    """Orders per city and weekday (Sunday first within a city)."""
    return (
        orders.groupBy("city", F.dayofweek("order_date").alias("_wd"))
        .agg(_orders())
        .orderBy("city", "_wd")
        .select("city", _weekday_name("_wd").alias("day_name"), "total_orders")
    )


# ---------------------------------------------------------------- restaurants, menus


def top_restaurants(orders: DataFrame, n: int = 10) -> DataFrame:
    """The n restaurant names with most orders, all outlets of a name together."""
    counts = orders.groupBy("restaurant_name").agg(_orders())
    return top_n(counts, n, [F.col("total_orders").desc(), F.col("restaurant_name").asc_nulls_first()])


def category_orders(orders: DataFrame) -> DataFrame:
    """Orders for every category, highest first (no limit)."""
    return orders.groupBy("category").agg(_orders()).orderBy(F.col("total_orders").desc(), F.col("category"))


def top_dishes(orders: DataFrame, n: int = 10) -> DataFrame:
    """The n most ordered dish names across all restaurants and categories."""
    counts = orders.groupBy("dish_name").agg(_orders())
    return top_n(counts, n, [F.col("total_orders").desc(), F.col("dish_name").asc_nulls_first()])


def cuisine_performance(orders: DataFrame) -> DataFrame:
    """Orders and truncated mean rating per category, most orders first."""
    return (
        orders.groupBy("category")
        .agg(_orders(), truncated_mean("rating").alias("avg_rating"))
        .orderBy(F.col("total_orders").desc(), F.col("category"))
    )


def restaurant_footprint(orders: DataFrame) -> DataFrame:
    """Per restaurant name: distinct cities, localities and dishes, orders and revenue.

    Orders are first reduced to one row per (name, locality, dish) with its
    counts, so the distinct counts run over that small set instead of
    expanding every order row once per distinct aggregate.
    """
    reach = orders.groupBy("restaurant_name", "state", "city", "location", "dish_name").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price_inr").alias("_rev")
    )
    return (
        reach.groupBy("restaurant_name")
        .agg(
            F.countDistinct("city").alias("cities"),
            F.countDistinct("state", "city", "location").alias("locations"),
            F.countDistinct("dish_name").alias("dishes"),
            F.sum("_n").cast("bigint").alias("total_orders"),
            F.sum("_rev").cast("decimal(20,2)").alias("total_revenue"),
        )
        .orderBy(F.col("total_orders").desc(), "restaurant_name")
    )


def restaurant_revenue_pareto(orders: DataFrame) -> DataFrame:
    """Restaurant names by revenue with rank and cumulative share of all revenue."""
    # Materialised once: the bucket boundaries and the ranking both read it.
    per_name = cut_lineage(orders.where(F.col("price_inr").isNotNull()).groupBy("restaurant_name").agg(_revenue()))
    ranked = ordered_running_total(
        per_name, "total_revenue", "restaurant_name", "revenue_rank", "_running", total_col="_total"
    )
    return ranked.select(
        "restaurant_name",
        "total_revenue",
        "revenue_rank",
        F.when(F.col("_total") != 0, F.col("_running").cast("double") / F.col("_total").cast("double")).alias(
            "cumulative_share"
        ),
    ).orderBy("revenue_rank")


# ---------------------------------------------------------------- prices, ratings


def price_range_orders(orders: DataFrame) -> DataFrame:
    """Orders per price band with the legacy labels and gaps ('500+' takes the rest)."""
    return (
        orders.groupBy(legacy_price_band("price_inr").alias("price_range"))
        .agg(_orders())
        .orderBy(F.col("total_orders").desc(), "price_range")
    )


def custom_price_bands(orders: DataFrame, bands: DataFrame) -> DataFrame:
    """Orders per band of a contiguous band table; empty bands show 0, NULL prices one extra row."""
    label, order = band_case(bands, "price_inr")
    # One row per distinct price, stored: the orders are read once for both halves of the result.
    per_price = cut_lineage(orders.groupBy("price_inr").agg(_orders()))
    counts = per_price.groupBy(label.alias("band_label"), order.alias("sort_order")).agg(F.sum("total_orders").alias("total_orders"))
    listed = bands.select("band_label", "sort_order").join(
        counts.where(F.col("band_label").isNotNull()), ["band_label", "sort_order"], "left"
    )
    listed = listed.select("band_label", "sort_order", F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"))
    unpriced = counts.where(F.col("band_label").isNull())
    return listed.unionByName(unpriced).orderBy(F.col("sort_order").asc_nulls_last())


def rating_distribution(orders: DataFrame) -> DataFrame:
    """Orders per exact rating value (NULL its own group), most frequent first."""
    return (
        orders.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("rating_count"))
        .orderBy(F.col("rating_count").desc(), F.col("rating").asc_nulls_first())
    )


def dish_price_spread(orders: DataFrame) -> DataFrame:
    """Per dish name: restaurants serving it, orders, min / max / mean price.

    Pre-aggregated per (dish, restaurant) first, so the distinct restaurant
    count and the price statistics combine small partial rows.
    """
    per_outlet = orders.groupBy("dish_name", "restaurant_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("price_inr").alias("_min"),
        F.max("price_inr").alias("_max"),
        F.sum("price_inr").alias("_sum"),
        F.count("price_inr").alias("_priced"),
    )
    return (
        per_outlet.groupBy("dish_name")
        .agg(
            F.count(F.lit(1)).alias("restaurants"),
            F.sum("_n").cast("bigint").alias("total_orders"),
            F.min("_min").alias("min_price"),
            F.max("_max").alias("max_price"),
            F.when(F.sum("_priced") > 0, F.sum("_sum").cast("double") / F.sum("_priced")).alias("avg_price"),
        )
        .orderBy(F.col("total_orders").desc(), "dish_name")
    )


def category_price_stats(orders: DataFrame) -> DataFrame:
    """Exact count, min, max, mean and median of non-NULL prices per category.

    The median is Spark's exact ``percentile`` aggregate, which keeps a
    value -> count map per group and merges it map-side, so its memory grows
    with distinct prices, not with orders.
    """
    return (
        orders.groupBy("category")
        .agg(
            F.count("price_inr").alias("priced_orders"),
            F.min("price_inr").alias("min_price"),
            F.max("price_inr").alias("max_price"),
            F.avg(F.col("price_inr").cast("double")).alias("avg_price"),
            F.percentile(F.col("price_inr").cast("double"), F.lit(0.5)).alias("median_price"),
        )
        .orderBy("category")
    )


def price_outliers(orders: DataFrame, factor: float = 10.0, broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Priced rows at or below 0, or more than ``factor`` times off their dish's median price."""
    medians = orders.groupBy("dish_name").agg(
        F.percentile(F.col("price_inr").cast("double"), F.lit(0.5)).alias("dish_median_price")
    )
    priced = orders.where(F.col("price_inr").isNotNull())
    joined = sized_join(priced, medians, ["dish_name"], "inner", broadcast_limit)
    p = F.col("price_inr").cast("double")
    m = F.col("dish_median_price")
    flagged = (p <= 0) | (p > m * factor) | (p < m / factor)
    return joined.where(flagged).select(*ORDER_COLUMNS, "dish_median_price")


def dish_price_changes(orders: DataFrame) -> DataFrame:
    """One row per price change of a dish at an outlet, in date order."""
    item = ["state", "city", "location", "restaurant_name", "dish_name"]
    pairs = orders.where(F.col("price_inr").isNotNull()).select(*item, "order_date", "price_inr").distinct()
    w = Window.partitionBy(*item).orderBy("order_date", "price_inr")
    return (
        pairs.withColumn("old_price", F.lag("price_inr").over(w))
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price_inr")))
        .select(*item, "order_date", "old_price", F.col("price_inr").alias("new_price"))
    )


# ---------------------------------------------------------------- leaders per group


def top_restaurants_per_city(orders: DataFrame, n: int = 3) -> DataFrame:
    """Top n restaurant names per city by orders; ties at the cut broken by name."""
    counts = orders.groupBy("city", "restaurant_name").agg(_orders())
    ranked = top_n_per_group(
        counts, ["city"], [F.col("total_orders").desc(), F.col("restaurant_name").asc_nulls_first()], n, "rn"
    )
    return ranked.orderBy("city", F.col("total_orders").desc(), "rn")


def top_restaurants_per_state(orders: DataFrame, n: int = 3) -> DataFrame:
    """Top n restaurant names per state by orders; ties at the cut broken by name."""
    counts = orders.groupBy("state", "restaurant_name").agg(_orders())
    ranked = top_n_per_group(
        counts, ["state"], [F.col("total_orders").desc(), F.col("restaurant_name").asc_nulls_first()], n, "rn"
    )
    return ranked.orderBy("state", "rn")


def top_dishes_per_category(orders: DataFrame, n: int = 5) -> DataFrame:
    """Per category, every dish whose count is among the n highest distinct counts."""
    counts = orders.groupBy("category", "dish_name").agg(_orders())
    ranked = top_n_per_group(counts, ["category"], [F.col("total_orders").desc()], n, "rnk", dense=True)
    return ranked.orderBy("category", F.col("total_orders").desc(), "dish_name")


def top_categories_per_city(orders: DataFrame, n: int = 3) -> DataFrame:
    """Per city, every category whose count is among the n highest distinct counts."""
    counts = orders.groupBy("city", "category").agg(_orders())
    ranked = top_n_per_group(counts, ["city"], [F.col("total_orders").desc()], n, "rnk", dense=True)
    return ranked.orderBy("city", F.col("total_orders").desc(), "category")


# The core reports, in their customary order. Each takes the
# orders view only.
CORE_REPORTS = {
    "kpi_total_orders": kpi_total_orders,
    "kpi_total_revenue": kpi_total_revenue,
    "kpi_avg_dish_price": kpi_avg_dish_price,
    "kpi_avg_rating": kpi_avg_rating,
    "monthly_orders": monthly_orders,
    "quarterly_orders": quarterly_orders,
    "yearly_orders": yearly_orders,
    "weekday_orders": weekday_orders,
    "top_cities": top_cities,
    "revenue_by_state": revenue_by_state,
    "top_restaurants": top_restaurants,
    "category_orders": category_orders,
    "top_dishes": top_dishes,
    "cuisine_performance": cuisine_performance,
    "price_range_orders": price_range_orders,
    "rating_distribution": rating_distribution,
    "top_restaurants_per_city": top_restaurants_per_city,
    "top_dishes_per_category": top_dishes_per_category,
    "running_revenue": running_revenue,
}


def category_orders_folded(folded_orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Orders per category on folded fact rows, shown with the smallest original spelling.

    ``folded_orders`` are fact rows whose text columns hold folded keys. The
    spelling map (one row per folded category) is size-checked before it is
    joined to the counts.
    """
    from thali.operators.star import display_spellings

    counts = folded_orders.groupBy("category").agg(_orders())
    shown = display_spellings(feed, "category").withColumnRenamed("_key", "category")
    return (
        sized_join(counts, shown, ["category"], "left")
        .select(F.col("_shown").alias("category"), "total_orders")
        .orderBy(F.col("total_orders").desc(), "category")
    )


def state_category_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per state and menu category, for regional menu analysis."""
    return (
        orders.groupBy("state", "category")
        .agg(_orders(), _revenue())
        .orderBy("state", F.col("total_orders").desc(), "category")
    )


def weighted_category_rating(orders: DataFrame) -> DataFrame:
    """Per category: the plain mean rating and the mean weighted by each row's rating count.

    Rows with a NULL rating or rating count are left out of the weighted
    mean; it is NULL when no weight is positive.
    """
    rated = F.col("rating").isNotNull() & F.col("rating_count").isNotNull() & (F.col("rating_count") > 0)
    weight = F.when(rated, F.col("rating_count").cast("long"))
    weighted_sum = F.sum(F.when(rated, F.col("rating") * F.col("rating_count")))
    return (
        orders.groupBy("category")
        .agg(
            _orders(),
            truncated_mean("rating").alias("avg_rating"),
            F.when(F.sum(weight) > 0, weighted_sum.cast("double") / F.sum(weight).cast("double")).alias(
                "weighted_avg_rating"
            ),
            F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("total_rating_count"),
        )
        .orderBy(F.col("total_orders").desc(), "category")
    )


def restaurant_rating_trend(orders: DataFrame) -> DataFrame:
    """Monthly mean rating per restaurant name and its change against the name's previous rated month.

    Ratings are aggregated per (name, month) first, so the per-name window
    holds one row per month however many orders a chain has.
    """
    monthly = (
        orders.where(F.col("rating").isNotNull())
        .groupBy("restaurant_name", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("rated_orders"), truncated_mean("rating").alias("avg_rating"))
    )
    w = Window.partitionBy("restaurant_name").orderBy("year", "month")
    return monthly.withColumn("prev_avg_rating", F.lag("avg_rating").over(w)).withColumn(
        "change", F.col("avg_rating") - F.col("prev_avg_rating")
    ).orderBy("restaurant_name", "year", "month")


# ---------------------------------------------------------------- menus by price, restaurants by age


def category_price_bands_matrix(orders: DataFrame, bands: DataFrame) -> DataFrame:
    """Orders of every menu category in every price band, 0 if none.

    Orders without a price form one more row per category that has them, with
    NULL band columns. A price in overlapping bands counts in each.
    """
    per_price = cut_lineage(orders.groupBy("category", "price_inr").agg(_orders()))
    cells = per_price.select("category").distinct().select("category", F.inline(bands_array(bands)), F.lit(0).cast("bigint").alias("total_orders"))
    priced = per_price.select("category", F.inline(bands_array(bands, "price_inr")), "total_orders")
    unpriced = per_price.where(F.col("price_inr").isNull()).select(
        "category", F.lit(None).cast("string").alias("band_label"), F.lit(None).cast("int").alias("sort_order"), "total_orders"
    )
    return (
        cells.union(priced).union(unpriced).groupBy("category", "band_label", "sort_order")
        .agg(F.sum("total_orders").alias("total_orders"))
        .orderBy("category", F.col("sort_order").asc_nulls_last())
    )


def restaurant_cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the restaurant names that first sold in a month, how many sell ``months_later`` months after it."""
    months = orders.select("restaurant_name", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("_m")).distinct()
    # One bitmap-like array of months per name: its length is bounded by the calendar.
    per_name = months.groupBy("restaurant_name").agg(F.min("_m").alias("_first"), F.collect_set("_m").alias("_active"))
    counted = (
        per_name.select("_first", F.explode("_active").alias("_m"))
        .groupBy("_first", (F.col("_m") - F.col("_first")).cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active_restaurants"))
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_restaurants"))).over(Window.partitionBy("_first"))
    return counted.select(
        F.floor(F.col("_first") / 12).cast("int").alias("first_year"), (F.col("_first") % 12 + 1).cast("int").alias("first_month"),
        "months_later", size.alias("cohort_size"), "active_restaurants",
    ).orderBy("first_year", "first_month", "months_later")


def revenue_restatements(feed: DataFrame) -> DataFrame:
    """Orders and revenue of every order month by the month in which they arrived.

    ``feed`` is the raw feed: an order arrives when it is first delivered, so
    resent files change nothing. ``revenue_to_date`` is what a report of the
    order month showed after that arrival month.
    """
    first = fact_rows(feed.groupBy(*ORDER_COLUMNS).agg(F.min("received_at").alias("_arrived")))
    day = written_date("_arrived")
    monthly = first.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), F.year(day).alias("arrival_year"), F.month(day).alias("arrival_month")
    ).agg(F.count(F.lit(1)).alias("new_orders"), F.sum("price_inr").cast("decimal(20,2)").alias("new_revenue"))
    so_far = Window.partitionBy("year", "month").orderBy("arrival_year", "arrival_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("revenue_to_date", F.sum("new_revenue").over(so_far).cast("decimal(20,2)")).orderBy(
        "year", "month", "arrival_year", "arrival_month"
    )


def restaurant_current_rating(orders: DataFrame) -> DataFrame:
    """How each restaurant name is rated now: the latest rating of every dish at every outlet, weighted by its number of ratings.

    Ratings are running figures, so older rows of a dish would count the same customers again.
    """
    rated = orders.where(F.col("rating").isNotNull() & F.col("rating_count").isNotNull())
    latest = rated.groupBy(*ITEM_COLUMNS).agg(F.max(F.struct("order_date", "rating_count", "rating")).alias("last"))
    ratings = F.sum(F.col("last.rating_count").cast("long"))
    total = F.sum(F.col("last.rating") * F.col("last.rating_count"))
    return latest.groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("rated_items"), ratings.alias("ratings"), F.when(ratings != 0, total.cast("double") / ratings).alias("current_rating")
    )


def like_for_like_revenue(orders: DataFrame) -> DataFrame:
    """Yearly revenue change of each state by dishes dropped, added and sold in both years, with a price index of the last.

    A dish counts by outlet. Each year's sales also stand beside the next
    year's, so that one grouping compares them. The index divides what the kept dishes earned by
    what they would have earned at last year's mean prices.
    """
    sales = orders.where(F.col("price_inr").isNotNull()).groupBy(*ITEM_COLUMNS, F.year("order_date").alias("year")).agg(
        F.sum("price_inr").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("sold")
    )
    none = F.lit(None)
    sides = sales.select(*ITEM_COLUMNS, "year", "revenue", "sold", none.cast("decimal(20,2)").alias("revenue_before"), none.cast("long").alias("sold_before")).union(
        sales.select(*ITEM_COLUMNS, F.col("year") + 1, none, none, "revenue", "sold")
    )
    now, before = F.col("revenue"), F.col("revenue_before")
    items = sides.groupBy(*ITEM_COLUMNS, "year").agg(*[F.max(c).alias(c) for c in ("revenue", "sold", "revenue_before", "sold_before")])
    total = lambda amount, where: F.coalesce(F.sum(F.when(where, amount)), F.lit(0)).cast("decimal(20,2)")
    kept = now.isNotNull() & before.isNotNull()
    expected = F.sum(F.when(kept, F.col("sold") * before.cast("double") / F.col("sold_before")))
    return (
        items.groupBy("year", "state")
        .agg(
            total(before, now.isNull()).alias("dropped_revenue"), total(now, before.isNull()).alias("new_revenue"),
            total(before, kept).alias("kept_before"), total(now, kept).alias("kept_after"), expected.alias("_expected"), F.count(now).alias("_now"), F.count(before).alias("_before"),
        )
        .where("_now > 0 AND _before > 0")
        .withColumn("price_index", F.when(F.col("_expected") != 0, F.col("kept_after").cast("double") / F.col("_expected")))
        .drop("_expected", "_now", "_before")
    )
