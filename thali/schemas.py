"""Declared schemas for every table the library reads or writes.

Nothing is ever inferred: the raw feed, the delivery manifest, the CSV export
lines and the band table are read with these types, and the star tables are
written with them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten order columns, in feed order. Distinctness, de-duplication and the
# fact load are all defined over exactly these columns.
ORDER_COLUMNS = [
    "state",
    "city",
    "order_date",
    "restaurant_name",
    "location",
    "category",
    "dish_name",
    "price_inr",
    "rating",
    "rating_count",
]

# The six free-text order columns.
TEXT_COLUMNS = ["state", "city", "restaurant_name", "location", "category", "dish_name"]

# The seven columns that become dimension keys of the fact; a NULL in any of
# them keeps a clean row out of the fact.
KEY_COLUMNS = ["state", "city", "location", "order_date", "restaurant_name", "category", "dish_name"]

# Declared column lengths of the star's text columns, in characters.
TEXT_LIMITS = {
    "state": 100,
    "city": 100,
    "restaurant_name": 200,
    "location": 200,
    "category": 200,
    "dish_name": 200,
}

PRICE_TYPE = T.DecimalType(10, 2)
RATING_TYPE = T.DecimalType(4, 2)

ORDER_FIELDS = [
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("dish_name", T.StringType()),
    T.StructField("price_inr", PRICE_TYPE),
    T.StructField("rating", RATING_TYPE),
    T.StructField("rating_count", T.IntegerType()),
]

ORDERS = T.StructType(ORDER_FIELDS)

ORDER_FEED = T.StructType(
    ORDER_FIELDS
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FEED_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PRICE_BANDS = T.StructType(
    [
        T.StructField("band_label", T.StringType()),
        T.StructField("lower_inr", PRICE_TYPE),
        T.StructField("upper_inr", PRICE_TYPE),
        T.StructField("sort_order", T.IntegerType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.LongType(), False),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

FACT_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("date_id", T.LongType()),
        T.StructField("price_inr", PRICE_TYPE),
        T.StructField("rating", RATING_TYPE),
        T.StructField("rating_count", T.IntegerType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("dish_id", T.LongType()),
    ]
)
