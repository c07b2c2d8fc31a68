"""Reference SQL (DuckDB dialect) stating what each report returns.

The tests run these over the same landed tables (registered as views named
``order_feed``, ``feed_batches``, ``feed_lines`` and ``price_bands``) and
compare the answers with the Spark jobs. Each constant is named for the query
it specifies. Types are cast to the Spark result types so rows compare
directly.
"""

from __future__ import annotations

# Cleaned rows: distinct ten-column combinations (DISTINCT treats NULLs as equal).
_CLEAN = """clean AS (
  SELECT DISTINCT state, city, order_date, restaurant_name, location, category, dish_name,
         price_inr, rating, rating_count
  FROM order_feed)"""

# Fact rows: cleaned rows with all seven key columns present.
_FACT = (
    "WITH "
    + _CLEAN
    + """,
fact AS (
  SELECT * FROM clean
  WHERE state IS NOT NULL AND city IS NOT NULL AND location IS NOT NULL AND order_date IS NOT NULL
    AND restaurant_name IS NOT NULL AND category IS NOT NULL AND dish_name IS NOT NULL)
"""
)

_COLS = "state, city, order_date, restaurant_name, location, category, dish_name, price_inr, rating, rating_count"

# Mean truncated toward zero to 6 decimals, in integer arithmetic (ratings have 2 decimals).
_TRUNC_AVG = (
    "CAST(CAST(sign(sum({c})) * ((abs(CAST(sum({c}) * 100 AS HUGEINT)) * 10000) // count({c})) AS DECIMAL(38,0))"
    " / 1000000 AS DECIMAL(8,6))"
)

_BLANK = "(rtrim({c}, ' ') = '')"

NULL_PROFILE_SQL = """
SELECT CAST(sum(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_state,
       CAST(sum(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_city,
       CAST(sum(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_order_date,
       CAST(sum(CASE WHEN restaurant_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_restaurant,
       CAST(sum(CASE WHEN location IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_location,
       CAST(sum(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_category,
       CAST(sum(CASE WHEN dish_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_dish,
       CAST(sum(CASE WHEN price_inr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_price,
       CAST(sum(CASE WHEN rating IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rating,
       CAST(sum(CASE WHEN rating_count IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rating_count
FROM order_feed
"""

BLANK_ROWS_SQL = (
    "SELECT * FROM order_feed WHERE "
    + " OR ".join(_BLANK.format(c=c) for c in ["state", "city", "restaurant_name", "location", "category", "dish_name"])
)

DUPLICATE_GROUPS_SQL = f"""
SELECT {_COLS}, count(*) AS duplicate_count
FROM order_feed GROUP BY ALL HAVING count(*) > 1
"""

DEDUPLICATE_SQL = "WITH " + _CLEAN + " SELECT * FROM clean"

RAW_TO_FACT_RECONCILIATION_SQL = (
    _FACT
    + """
SELECT (SELECT count(*) FROM order_feed) AS raw_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM order_feed) - (SELECT count(*) FROM clean) AS removed_repeats,
       (SELECT count(*) FROM clean) - (SELECT count(*) FROM fact) AS null_key_rows,
       (SELECT count(*) FROM fact) AS fact_rows
"""
)

DROPPED_NULL_KEY_ROWS_SQL = (
    "WITH "
    + _CLEAN
    + """
SELECT * FROM clean
WHERE state IS NULL OR city IS NULL OR location IS NULL OR order_date IS NULL
   OR restaurant_name IS NULL OR category IS NULL OR dish_name IS NULL
"""
)

TYPE_VIOLATIONS_SQL = (
    "WITH "
    + _CLEAN
    + ", stacked AS ("
    + " UNION ALL ".join(
        f"SELECT {_COLS}, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS value_length, {n} AS lim FROM clean"
        for c, n in [("state", 100), ("city", 100), ("restaurant_name", 200), ("location", 200), ("category", 200), ("dish_name", 200)]
    )
    + f") SELECT {_COLS}, column_name, value_length FROM stacked WHERE value_length > lim"
)

VALUE_RANGE_CHECK_SQL = (
    "WITH "
    + _CLEAN
    + f"""
SELECT {_COLS}, 'price_not_positive' AS rule FROM clean WHERE price_inr <= 0
UNION ALL SELECT {_COLS}, 'rating_out_of_range' FROM clean WHERE rating < 1 OR rating > 5
UNION ALL SELECT {_COLS}, 'negative_rating_count' FROM clean WHERE rating_count < 0
"""
)

SPELLING_VARIANTS_SQL = (
    "WITH "
    + _CLEAN
    + ", stacked AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS spelling FROM clean WHERE {c} IS NOT NULL"
        for c in ["state", "city", "restaurant_name", "location", "category", "dish_name"]
    )
    + """),
per AS (SELECT column_name, spelling, lower(rtrim(spelling, ' ')) AS folded_value, count(*) AS rows
        FROM stacked GROUP BY ALL),
multi AS (SELECT column_name, folded_value FROM per GROUP BY ALL HAVING count(*) > 1)
SELECT column_name, folded_value, spelling, rows FROM per JOIN multi USING (column_name, folded_value)
"""
)

KPI_TOTAL_ORDERS_SQL = _FACT + "SELECT count(*) AS total_orders FROM fact"

KPI_TOTAL_REVENUE_SQL = (
    _FACT
    + "SELECT format('{:,.2f}', round(sum(price_inr) / 1000000, 2)) || ' INR Million' AS total_revenue FROM fact"
)

KPI_AVG_DISH_PRICE_SQL = (
    _FACT
    + "SELECT format('{:,.2f}', round(CAST(sum(price_inr) AS DECIMAL(38,10)) / count(price_inr), 2)) || ' INR' AS avg_dish_price FROM fact"
)

KPI_AVG_RATING_SQL = _FACT + "SELECT " + _TRUNC_AVG.format(c="rating") + " AS avg_rating FROM fact"

MONTHLY_ORDERS_SQL = (
    _FACT
    + """SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       monthname(order_date) AS month_name, count(*) AS total_orders
FROM fact GROUP BY 1, 2, 3 ORDER BY 1, 2"""
)

QUARTERLY_ORDERS_SQL = (
    _FACT
    + """SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       count(*) AS total_orders FROM fact GROUP BY 1, 2 ORDER BY 1, 2"""
)

YEARLY_ORDERS_SQL = (
    _FACT + "SELECT CAST(year(order_date) AS INTEGER) AS year, count(*) AS total_orders FROM fact GROUP BY 1 ORDER BY 1"
)

WEEKDAY_ORDERS_SQL = (
    _FACT
    + """SELECT dayname(order_date) AS day_name, count(*) AS total_orders
FROM fact GROUP BY dayname(order_date), dayofweek(order_date) ORDER BY dayofweek(order_date)"""
)

# DuckDB's dayofweek counts from Sunday = 0, so the week formula subtracts 1, not 2.
WEEKLY_ORDERS_SQL = (
    _FACT
    + """SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(floor((dayofyear(order_date) + dayofweek(date_trunc('year', order_date)) - 1) / 7) + 1 AS INTEGER) AS week,
       count(*) AS total_orders FROM fact GROUP BY 1, 2 ORDER BY 1, 2"""
)

DAILY_ORDERS_SQL = (
    _FACT
    + """SELECT order_date, count(*) AS total_orders, CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
FROM fact GROUP BY 1 ORDER BY 1"""
)

_MONTHLY_REVENUE = """monthly AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
  FROM fact GROUP BY 1, 2)
"""

RUNNING_REVENUE_SQL = (
    _FACT
    + ", "
    + _MONTHLY_REVENUE
    + """SELECT year, month, monthname(make_date(year, month, 1)) AS month_name, total_revenue,
       CAST(sum(total_revenue) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2))
         AS running_total_revenue
FROM monthly ORDER BY year, month"""
)

MONTH_OVER_MONTH_GROWTH_SQL = (
    _FACT
    + ", "
    + _MONTHLY_REVENUE
    + """SELECT m.year, m.month, m.total_revenue, p.total_revenue AS prev_revenue,
       CASE WHEN p.total_revenue <> 0
            THEN (CAST(m.total_revenue AS DOUBLE) - CAST(p.total_revenue AS DOUBLE)) * 100.0 / CAST(p.total_revenue AS DOUBLE)
       END AS change_pct
FROM monthly m LEFT JOIN monthly p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
ORDER BY 1, 2"""
)

YEAR_OVER_YEAR_MONTHLY_SQL = (
    _FACT
    + ", "
    + _MONTHLY_REVENUE
    + """SELECT m.year, m.month, m.total_revenue, p.total_revenue AS last_year_revenue,
       CASE WHEN p.total_revenue <> 0
            THEN (CAST(m.total_revenue AS DOUBLE) - CAST(p.total_revenue AS DOUBLE)) * 100.0 / CAST(p.total_revenue AS DOUBLE)
       END AS yoy_pct
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
ORDER BY 1, 2"""
)

NEW_RESTAURANTS_BY_MONTH_SQL = (
    _FACT
    + """, firsts AS (SELECT restaurant_name, min(order_date) AS d FROM fact GROUP BY 1)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS new_restaurants
FROM firsts GROUP BY 1, 2 ORDER BY 1, 2"""
)

TOP_CITIES_SQL = (
    _FACT
    + "SELECT city, count(*) AS total_orders FROM fact GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 10"
)

REVENUE_BY_STATE_SQL = (
    _FACT
    + "SELECT state, CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue FROM fact GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1"
)

REVENUE_SHARE_BY_STATE_SQL = (
    _FACT
    + """, s AS (SELECT state, CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue FROM fact GROUP BY 1)
SELECT state, total_revenue,
       CASE WHEN sum(total_revenue) OVER () <> 0
            THEN CAST(total_revenue AS DOUBLE) * 100.0 / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS share_pct
FROM s ORDER BY 2 DESC NULLS LAST, 1"""
)

MONTHLY_REVENUE_BY_STATE_SQL = (
    _FACT
    + """SELECT state, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS total_orders, CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
FROM fact GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""
)

LOCATION_ORDERS_SQL = (
    _FACT
    + """SELECT state, city, location, count(*) AS total_orders, CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
FROM fact GROUP BY 1, 2, 3 ORDER BY 4 DESC, 1, 2, 3"""
)

CITY_WEEKDAY_ORDERS_SQL = (
    _FACT
    + """SELECT city, dayname(order_date) AS day_name, count(*) AS total_orders
FROM fact GROUP BY city, dayname(order_date), dayofweek(order_date) ORDER BY city, dayofweek(order_date)"""
)

TOP_RESTAURANTS_SQL = (
    _FACT
    + "SELECT restaurant_name, count(*) AS total_orders FROM fact GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 10"
)

CATEGORY_ORDERS_SQL = _FACT + "SELECT category, count(*) AS total_orders FROM fact GROUP BY 1 ORDER BY 2 DESC, 1"

CATEGORY_ORDERS_FOLDED_SQL = """
WITH folded AS (
  SELECT DISTINCT lower(rtrim(state, ' ')) AS state, lower(rtrim(city, ' ')) AS city, order_date,
         lower(rtrim(restaurant_name, ' ')) AS restaurant_name, lower(rtrim(location, ' ')) AS location,
         lower(rtrim(category, ' ')) AS category, lower(rtrim(dish_name, ' ')) AS dish_name,
         price_inr, rating, rating_count
  FROM order_feed),
fact AS (
  SELECT * FROM folded
  WHERE state IS NOT NULL AND city IS NOT NULL AND location IS NOT NULL AND order_date IS NOT NULL
    AND restaurant_name IS NOT NULL AND category IS NOT NULL AND dish_name IS NOT NULL),
shown AS (SELECT lower(rtrim(category, ' ')) AS k, min(category) AS category FROM order_feed
          WHERE category IS NOT NULL GROUP BY 1)
SELECT shown.category, count(*) AS total_orders
FROM fact JOIN shown ON shown.k = fact.category GROUP BY 1 ORDER BY 2 DESC, 1
"""

TOP_DISHES_SQL = (
    _FACT
    + "SELECT dish_name, count(*) AS total_orders FROM fact GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 10"
)

CUISINE_PERFORMANCE_SQL = (
    _FACT
    + "SELECT category, count(*) AS total_orders, "
    + _TRUNC_AVG.format(c="rating")
    + " AS avg_rating FROM fact GROUP BY 1 ORDER BY 2 DESC, 1"
)

RESTAURANT_FOOTPRINT_SQL = (
    _FACT
    + """SELECT restaurant_name, count(DISTINCT city) AS cities,
       count(DISTINCT (state, city, location)) AS locations, count(DISTINCT dish_name) AS dishes,
       count(*) AS total_orders, CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
FROM fact GROUP BY 1 ORDER BY 5 DESC, 1"""
)

RESTAURANT_REVENUE_PARETO_SQL = (
    _FACT
    + """, r AS (SELECT restaurant_name, CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
           FROM fact WHERE price_inr IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC, restaurant_name) AS revenue_rank FROM r)
SELECT restaurant_name, total_revenue, CAST(revenue_rank AS BIGINT) AS revenue_rank,
       CASE WHEN sum(total_revenue) OVER () <> 0 THEN
         CAST(sum(total_revenue) OVER (ORDER BY revenue_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS cumulative_share
FROM ranked ORDER BY revenue_rank"""
)

PRICE_RANGE_ORDERS_SQL = (
    _FACT
    + """SELECT CASE WHEN price_inr < 100 THEN 'Under 100'
            WHEN price_inr BETWEEN 100 AND 199 THEN '100 - 199'
            WHEN price_inr BETWEEN 200 AND 299 THEN '200 - 299'
            WHEN price_inr BETWEEN 300 AND 399 THEN '300 - 399'
            ELSE '500+' END AS price_range,
       count(*) AS total_orders
FROM fact GROUP BY 1 ORDER BY 2 DESC, 1"""
)

CUSTOM_PRICE_BANDS_SQL = (
    _FACT
    + """, banded AS (
  SELECT b.band_label, b.sort_order FROM fact f LEFT JOIN price_bands b
    ON f.price_inr IS NOT NULL AND (b.lower_inr IS NULL OR f.price_inr >= b.lower_inr)
                               AND (b.upper_inr IS NULL OR f.price_inr < b.upper_inr))
SELECT b.band_label, b.sort_order, CAST(count(x.band_label) AS BIGINT) AS total_orders
FROM price_bands b LEFT JOIN banded x ON x.band_label = b.band_label GROUP BY 1, 2
UNION ALL
SELECT NULL, NULL, count(*) FROM banded WHERE band_label IS NULL HAVING count(*) > 0
ORDER BY 2 NULLS LAST"""
)

RATING_DISTRIBUTION_SQL = (
    _FACT + "SELECT rating, count(*) AS rating_count FROM fact GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST"
)

DISH_PRICE_SPREAD_SQL = (
    _FACT
    + """SELECT dish_name, count(DISTINCT restaurant_name) AS restaurants, count(*) AS total_orders,
       min(price_inr) AS min_price, max(price_inr) AS max_price, avg(CAST(price_inr AS DOUBLE)) AS avg_price
FROM fact GROUP BY 1 ORDER BY 3 DESC, 1"""
)

CATEGORY_PRICE_STATS_SQL = (
    _FACT
    + """SELECT category, count(price_inr) AS priced_orders, min(price_inr) AS min_price, max(price_inr) AS max_price,
       avg(CAST(price_inr AS DOUBLE)) AS avg_price, quantile_cont(CAST(price_inr AS DOUBLE), 0.5) AS median_price
FROM fact GROUP BY 1 ORDER BY 1"""
)

PRICE_OUTLIERS_SQL = (
    _FACT
    + f""", med AS (SELECT dish_name, quantile_cont(CAST(price_inr AS DOUBLE), 0.5) AS dish_median_price
              FROM fact GROUP BY 1)
SELECT {_COLS}, dish_median_price FROM fact JOIN med USING (dish_name)
WHERE price_inr IS NOT NULL AND (price_inr <= 0 OR CAST(price_inr AS DOUBLE) > 10 * dish_median_price
                                 OR CAST(price_inr AS DOUBLE) < dish_median_price / 10)"""
)

DISH_PRICE_CHANGES_SQL = (
    _FACT
    + """, pairs AS (SELECT DISTINCT state, city, location, restaurant_name, dish_name, order_date, price_inr
               FROM fact WHERE price_inr IS NOT NULL),
lagged AS (SELECT *, lag(price_inr) OVER (PARTITION BY state, city, location, restaurant_name, dish_name
                                           ORDER BY order_date, price_inr) AS old_price FROM pairs)
SELECT state, city, location, restaurant_name, dish_name, order_date, old_price, price_inr AS new_price
FROM lagged WHERE old_price IS NOT NULL AND old_price <> price_inr"""
)

TOP_RESTAURANTS_PER_CITY_SQL = (
    _FACT
    + """, c AS (SELECT city, restaurant_name, count(*) AS total_orders FROM fact GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY total_orders DESC, restaurant_name) AS INTEGER) AS rn FROM c)
SELECT * FROM r WHERE rn <= 3 ORDER BY city, total_orders DESC, rn"""
)

TOP_RESTAURANTS_PER_STATE_SQL = (
    _FACT
    + """, c AS (SELECT state, restaurant_name, count(*) AS total_orders FROM fact GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY total_orders DESC, restaurant_name) AS INTEGER) AS rn FROM c)
SELECT * FROM r WHERE rn <= 3 ORDER BY state, rn"""
)

TOP_DISHES_PER_CATEGORY_SQL = (
    _FACT
    + """, c AS (SELECT category, dish_name, count(*) AS total_orders FROM fact GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY total_orders DESC) AS INTEGER) AS rnk FROM c)
SELECT * FROM r WHERE rnk <= 5 ORDER BY category, total_orders DESC, dish_name"""
)

TOP_CATEGORIES_PER_CITY_SQL = (
    _FACT
    + """, c AS (SELECT city, category, count(*) AS total_orders FROM fact GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY city ORDER BY total_orders DESC) AS INTEGER) AS rnk FROM c)
SELECT * FROM r WHERE rnk <= 3 ORDER BY city, total_orders DESC, category"""
)

BATCH_RECONCILIATION_SQL = """
WITH received AS (SELECT batch_id, count(*) AS received_rows FROM order_feed GROUP BY 1),
manifest AS (SELECT batch_id, file_name, declared_rows,
                    row_number() OVER (PARTITION BY file_name ORDER BY received_at, batch_id) > 1 AS resent
             FROM feed_batches)
SELECT coalesce(m.batch_id, r.batch_id) AS batch_id, m.file_name, m.declared_rows,
       CAST(coalesce(r.received_rows, 0) AS BIGINT) AS received_rows,
       CASE WHEN m.batch_id IS NULL THEN 'no_manifest'
            WHEN m.resent THEN 'resent'
            WHEN m.declared_rows IS NULL THEN 'undeclared'
            WHEN m.declared_rows <> coalesce(r.received_rows, 0) THEN 'mismatch'
            ELSE 'ok' END AS status
FROM manifest m FULL OUTER JOIN received r ON m.batch_id = r.batch_id
"""

BATCH_ARRIVAL_LATENESS_SQL = """
SELECT f.batch_id, count(*) AS rows,
       CAST(count(*) FILTER (WHERE f.order_date IS NULL) AS BIGINT) AS null_date_rows,
       CAST(count(*) FILTER (WHERE f.order_date < CAST(b.window_start AS DATE)) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE f.order_date > CAST(b.received_at AS DATE)) AS BIGINT) AS future_rows,
       CAST(max(CASE WHEN f.order_date < CAST(b.window_start AS DATE)
                     THEN CAST(b.window_start AS DATE) - f.order_date END) AS INTEGER) AS max_days_late
FROM order_feed f JOIN feed_batches b USING (batch_id) GROUP BY 1
"""

BATCH_QUALITY_PROFILE_SQL = f"""
WITH g AS (
  SELECT batch_id, {_COLS}, count(*) AS n FROM order_feed GROUP BY ALL)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE state IS NULL OR city IS NULL OR order_date IS NULL OR restaurant_name IS NULL
            OR location IS NULL OR category IS NULL OR dish_name IS NULL OR price_inr IS NULL OR rating IS NULL
            OR rating_count IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(coalesce(sum(n) FILTER (WHERE {" OR ".join(_BLANK.format(c=c) for c in ["state", "city", "restaurant_name", "location", "category", "dish_name"])}), 0) AS BIGINT) AS blank_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM g GROUP BY 1
"""


STATE_CATEGORY_REVENUE_SQL = (
    _FACT
    + """SELECT state, category, count(*) AS total_orders, CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
FROM fact GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2"""
)

WEIGHTED_CATEGORY_RATING_SQL = (
    _FACT
    + "SELECT category, count(*) AS total_orders, "
    + _TRUNC_AVG.format(c="rating")
    + """ AS avg_rating,
       CASE WHEN sum(rating_count) FILTER (WHERE rating IS NOT NULL AND rating_count > 0) > 0
            THEN CAST(sum(rating * rating_count) FILTER (WHERE rating IS NOT NULL AND rating_count > 0) AS DOUBLE)
                 / CAST(sum(rating_count) FILTER (WHERE rating IS NOT NULL AND rating_count > 0) AS DOUBLE) END
         AS weighted_avg_rating,
       CAST(coalesce(sum(rating_count) FILTER (WHERE rating IS NOT NULL AND rating_count > 0), 0) AS BIGINT)
         AS total_rating_count
FROM fact GROUP BY 1 ORDER BY 2 DESC, 1"""
)

LATE_SHARE_BY_SOURCE_SQL = """
SELECT b.source, CAST(date_trunc('month', CAST(b.received_at AS DATE)) AS DATE) AS arrival_month,
       count(*) AS rows,
       CAST(count(*) FILTER (WHERE f.order_date < CAST(b.window_start AS DATE)) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE f.order_date < CAST(b.window_start AS DATE)) AS DOUBLE) / count(*) AS late_share
FROM order_feed f JOIN feed_batches b USING (batch_id)
GROUP BY 1, 2 ORDER BY 1, 2
"""

RESTAURANT_RATING_TREND_SQL = (
    _FACT
    + """, m AS (
  SELECT restaurant_name, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         count(*) AS rated_orders, """
    + _TRUNC_AVG.format(c="rating")
    + """ AS avg_rating
  FROM fact WHERE rating IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, lag(avg_rating) OVER (PARTITION BY restaurant_name ORDER BY year, month) AS prev_avg_rating,
       avg_rating - lag(avg_rating) OVER (PARTITION BY restaurant_name ORDER BY year, month) AS change
FROM m ORDER BY 1, 2, 3"""
)

INGEST_FEED_INCREMENTAL_SQL = _FACT + "SELECT * FROM fact"

# Query name -> reference SQL.
REPORT_SQL = {
    "null_profile": NULL_PROFILE_SQL,
    "blank_rows": BLANK_ROWS_SQL,
    "duplicate_groups": DUPLICATE_GROUPS_SQL,
    "deduplicate": DEDUPLICATE_SQL,
    "raw_to_fact_reconciliation": RAW_TO_FACT_RECONCILIATION_SQL,
    "dropped_null_key_rows": DROPPED_NULL_KEY_ROWS_SQL,
    "type_violations": TYPE_VIOLATIONS_SQL,
    "value_range_check": VALUE_RANGE_CHECK_SQL,
    "spelling_variants": SPELLING_VARIANTS_SQL,
    "kpi_total_orders": KPI_TOTAL_ORDERS_SQL,
    "kpi_total_revenue": KPI_TOTAL_REVENUE_SQL,
    "kpi_avg_dish_price": KPI_AVG_DISH_PRICE_SQL,
    "kpi_avg_rating": KPI_AVG_RATING_SQL,
    "monthly_orders": MONTHLY_ORDERS_SQL,
    "quarterly_orders": QUARTERLY_ORDERS_SQL,
    "yearly_orders": YEARLY_ORDERS_SQL,
    "weekday_orders": WEEKDAY_ORDERS_SQL,
    "weekly_orders": WEEKLY_ORDERS_SQL,
    "daily_orders": DAILY_ORDERS_SQL,
    "running_revenue": RUNNING_REVENUE_SQL,
    "month_over_month_growth": MONTH_OVER_MONTH_GROWTH_SQL,
    "year_over_year_monthly": YEAR_OVER_YEAR_MONTHLY_SQL,
    "new_restaurants_by_month": NEW_RESTAURANTS_BY_MONTH_SQL,
    "top_cities": TOP_CITIES_SQL,
    "revenue_by_state": REVENUE_BY_STATE_SQL,
    "revenue_share_by_state": REVENUE_SHARE_BY_STATE_SQL,
    "monthly_revenue_by_state": MONTHLY_REVENUE_BY_STATE_SQL,
    "location_orders": LOCATION_ORDERS_SQL,
    "city_weekday_orders": CITY_WEEKDAY_ORDERS_SQL,
    "top_restaurants": TOP_RESTAURANTS_SQL,
    "category_orders": CATEGORY_ORDERS_SQL,
    "category_orders_folded": CATEGORY_ORDERS_FOLDED_SQL,
    "top_dishes": TOP_DISHES_SQL,
    "cuisine_performance": CUISINE_PERFORMANCE_SQL,
    "restaurant_footprint": RESTAURANT_FOOTPRINT_SQL,
    "restaurant_revenue_pareto": RESTAURANT_REVENUE_PARETO_SQL,
    "price_range_orders": PRICE_RANGE_ORDERS_SQL,
    "custom_price_bands": CUSTOM_PRICE_BANDS_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "dish_price_spread": DISH_PRICE_SPREAD_SQL,
    "category_price_stats": CATEGORY_PRICE_STATS_SQL,
    "price_outliers": PRICE_OUTLIERS_SQL,
    "dish_price_changes": DISH_PRICE_CHANGES_SQL,
    "top_restaurants_per_city": TOP_RESTAURANTS_PER_CITY_SQL,
    "top_restaurants_per_state": TOP_RESTAURANTS_PER_STATE_SQL,
    "top_dishes_per_category": TOP_DISHES_PER_CATEGORY_SQL,
    "top_categories_per_city": TOP_CATEGORIES_PER_CITY_SQL,
    "batch_reconciliation": BATCH_RECONCILIATION_SQL,
    "batch_arrival_lateness": BATCH_ARRIVAL_LATENESS_SQL,
    "batch_quality_profile": BATCH_QUALITY_PROFILE_SQL,
    "ingest_feed_incremental": INGEST_FEED_INCREMENTAL_SQL,
    "export_orders_csv": DEDUPLICATE_SQL,
    "state_category_revenue": STATE_CATEGORY_REVENUE_SQL,
    "weighted_category_rating": WEIGHTED_CATEGORY_RATING_SQL,
    "late_share_by_source": LATE_SHARE_BY_SOURCE_SQL,
    "restaurant_rating_trend": RESTAURANT_RATING_TREND_SQL,
}

REPORT_SQL["category_price_bands_matrix"] = _FACT + """,
cells AS (SELECT category, band_label, sort_order, lower_inr, upper_inr FROM (SELECT DISTINCT category FROM fact), price_bands)
SELECT c.category, c.band_label, c.sort_order, count(f.category) AS total_orders
FROM cells c LEFT JOIN fact f ON f.category = c.category AND f.price_inr IS NOT NULL
  AND (c.lower_inr IS NULL OR f.price_inr >= c.lower_inr) AND (c.upper_inr IS NULL OR f.price_inr < c.upper_inr)
GROUP BY ALL
UNION ALL SELECT category, NULL, NULL, count(*) FROM fact WHERE price_inr IS NULL GROUP BY category
"""

REPORT_SQL["restaurant_cohort_retention"] = _FACT + """,
active AS (SELECT DISTINCT restaurant_name, date_trunc('month', order_date) AS m FROM fact),
cohort AS (SELECT *, min(m) OVER (PARTITION BY restaurant_name) AS f FROM active)
SELECT year(f)::INT AS first_year, month(f)::INT AS first_month, date_diff('month', f, m)::INT AS months_later,
  (SELECT count(DISTINCT restaurant_name) FROM cohort c WHERE c.f = cohort.f) AS cohort_size, count(*) AS active_restaurants
FROM cohort GROUP BY f, m
"""

REPORT_SQL["revenue_restatements"] = """
WITH fact AS (
  SELECT state, city, order_date, restaurant_name, location, category, dish_name, price_inr, rating, rating_count, min(received_at) AS arrived
  FROM order_feed WHERE state IS NOT NULL AND city IS NOT NULL AND order_date IS NOT NULL AND restaurant_name IS NOT NULL
    AND location IS NOT NULL AND category IS NOT NULL AND dish_name IS NOT NULL GROUP BY ALL),
monthly AS (SELECT year(order_date)::INT AS y, month(order_date)::INT AS m, year(arrived)::INT AS ay, month(arrived)::INT AS am,
  count(*) AS n, sum(price_inr) AS r FROM fact GROUP BY 1, 2, 3, 4)
SELECT y AS year, m AS month, ay AS arrival_year, am AS arrival_month, n AS new_orders, r::DECIMAL(20,2) AS new_revenue,
  (sum(r) OVER (PARTITION BY y, m ORDER BY ay, am))::DECIMAL(20,2) AS revenue_to_date FROM monthly
"""

REPORT_SQL["resent_file_overlap"] = """
WITH b AS (SELECT batch_id, file_name, first_value(batch_id) OVER (PARTITION BY file_name ORDER BY received_at, batch_id) AS first_batch_id FROM feed_batches),
r AS (SELECT batch_id, (state, city, order_date, restaurant_name, location, category, dish_name, price_inr, rating, rating_count)::VARCHAR AS v FROM order_feed)
SELECT b.batch_id, file_name, first_batch_id, (SELECT count(*) FROM r WHERE r.batch_id = b.batch_id) AS rows,
  (SELECT count(*) FROM r WHERE r.batch_id = b.batch_id AND v IN (SELECT v FROM r f WHERE f.batch_id = b.first_batch_id)) AS already_loaded_rows
FROM b WHERE batch_id <> first_batch_id
"""

_TEXT = ["state", "city", "restaurant_name", "location", "category", "dish_name"]
_MASKED = " UNION ALL ".join(
    f"SELECT c.*, '{c}' AS column_name, min(f.{c}) AS proposed_value FROM clean c JOIN fact f ON "
    + " AND ".join(f"c.{k} = f.{k}" for k in _TEXT if k != c)
    + f" WHERE c.order_date IS NOT NULL AND c.{c} IS NULL GROUP BY ALL HAVING count(DISTINCT f.{c}) = 1"
    for c in _TEXT
)
REPORT_SQL["null_key_repairs"] = _FACT + _MASKED

REPORT_SQL["fill_missing_prices"] = _FACT + """,
missing AS (SELECT * FROM fact WHERE price_inr IS NULL),
priced AS (SELECT m.*, p.order_date AS priced_on, min(p.price_inr) AS list_price
  FROM missing m LEFT JOIN fact p ON p.price_inr IS NOT NULL AND p.order_date <= m.order_date AND (p.state, p.city, p.location, p.restaurant_name, p.dish_name)
    = (m.state, m.city, m.location, m.restaurant_name, m.dish_name) GROUP BY ALL)
SELECT state, city, order_date, restaurant_name, location, category, dish_name, rating, rating_count,
  arg_max(list_price, priced_on) AS list_price, max(priced_on) AS priced_on FROM priced GROUP BY ALL
"""

REPORT_SQL["restaurant_current_rating"] = _FACT + """,
latest AS (SELECT * FROM fact WHERE rating IS NOT NULL AND rating_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY state, city, location, restaurant_name, dish_name ORDER BY order_date DESC, rating_count DESC, rating DESC) = 1)
SELECT restaurant_name, count(*) AS rated_items, sum(rating_count)::BIGINT AS ratings,
  CASE WHEN sum(rating_count) <> 0 THEN sum(rating * rating_count)::DOUBLE / sum(rating_count) END AS current_rating
FROM latest GROUP BY restaurant_name
"""

REPORT_SQL["like_for_like_revenue"] = _FACT + """,
s AS (SELECT (state, city, location, restaurant_name, dish_name) AS item, state, year(order_date)::INT AS year, sum(price_inr) AS r, count(*) AS n
  FROM fact WHERE price_inr IS NOT NULL GROUP BY ALL),
pairs AS (SELECT coalesce(a.year, b.year + 1) AS year, coalesce(a.state, b.state) AS state, a.r, a.n, b.r AS rb, b.n AS nb
  FROM s a FULL JOIN s b ON a.item = b.item AND a.year = b.year + 1)
SELECT year, state, coalesce(sum(rb) FILTER (r IS NULL), 0)::DECIMAL(20,2) AS dropped_revenue, coalesce(sum(r) FILTER (rb IS NULL), 0)::DECIMAL(20,2) AS new_revenue,
  coalesce(sum(rb) FILTER (r IS NOT NULL), 0)::DECIMAL(20,2) AS kept_before, coalesce(sum(r) FILTER (rb IS NOT NULL), 0)::DECIMAL(20,2) AS kept_after,
  coalesce(sum(r) FILTER (rb IS NOT NULL), 0)::DOUBLE / nullif(sum(n * rb::DOUBLE / nb) FILTER (r IS NOT NULL), 0) AS price_index
FROM pairs GROUP BY year, state HAVING count(r) > 0 AND count(rb) > 0
"""

_FORM = "trim(regexp_replace(lower(nfc_normalize(v)), ' +', ' ', 'g'), ' ')"
REPORT_SQL["standardise_orders"] = (
    "WITH "
    + _CLEAN
    + ", v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS c, {c} AS v, count(*) AS n FROM clean WHERE {c} IS NOT NULL GROUP BY {c}" for c in _TEXT)
    + f"), s AS (SELECT c, v, first_value(v) OVER (PARTITION BY c, {_FORM} ORDER BY n DESC, v) AS s FROM v) SELECT DISTINCT "
    + ", ".join(f"s_{c}.s AS {c}" if c in _TEXT else c for c in _COLS.split(", "))
    + " FROM clean"
    + "".join(f" LEFT JOIN s s_{c} ON s_{c}.c = '{c}' AND s_{c}.v = clean.{c}" for c in _TEXT)
)
