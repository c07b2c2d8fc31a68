"""Star-schema build: five dimensions and one fact from the cleaned orders.

Plan shape, per table:

* Dimensions are the distinct values of a few columns. De-duplicating the
  feed does not change those value sets, so each dimension is a pruned scan
  with map-side distinct and a small shuffle, then dense keys
  (:mod:`thali.operators.keys`).
* The fact is the cleaned rows with all seven keys present, with natural
  keys swapped for surrogate keys. Each lookup broadcasts the dimension only
  after measuring it; a dimension too large to broadcast is joined with a
  salted shuffle join so a hot name (one restaurant can carry a tenth of
  all rows) is spread over many tasks instead of one.

Text matching is one mode for the whole build (``exact`` or ``fold``); under
``fold`` every step compares folded keys, so no fact row is lost in a lookup,
and each dimension member shows its smallest original spelling.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.dates import calendar_columns
from thali.functions.text import EXACT, FOLD, fold, match_key
from thali.operators.keys import assign_surrogate_keys
from thali.operators.quality import clean_orders, fact_rows, fold_text, has_null_key
from thali.operators.sized_join import sized_join
from thali.schemas import KEY_COLUMNS, ORDER_COLUMNS, TEXT_COLUMNS

MEASURES = ["price_inr", "rating", "rating_count"]
from thali.session import BROADCAST_LIMIT_BYTES, cut_lineage, default_buckets, size_of, stored_rows

#: Buckets in which order rows are numbered, for each shuffle partition: many, so that tasks get alike numbers of rows.
BUCKETS_PER_TASK = 32

# Dimension name -> (natural key columns, surrogate key column).
DIMENSIONS = {
    "dim_date": (["full_date"], "date_id"),
    "dim_location": (["state", "city", "location"], "location_id"),
    "dim_restaurant": (["restaurant_name"], "restaurant_id"),
    "dim_category": (["category"], "category_id"),
    "dim_dish": (["dish_name"], "dish_id"),
}

# Fact column -> (dimension, natural columns in the order rows, dimension key columns).
FACT_LINKS = {
    "date_id": ("dim_date", ["order_date"], ["full_date"]),
    "location_id": ("dim_location", ["state", "city", "location"], ["state", "city", "location"]),
    "restaurant_id": ("dim_restaurant", ["restaurant_name"], ["restaurant_name"]),
    "category_id": ("dim_category", ["category"], ["category"]),
    "dish_id": ("dim_dish", ["dish_name"], ["dish_name"]),
}

FACT_COLUMNS = [
    "order_id",
    "date_id",
    "price_inr",
    "rating",
    "rating_count",
    "location_id",
    "restaurant_id",
    "category_id",
    "dish_id",
]

@dataclass
class Star:
    dim_date: DataFrame
    dim_location: DataFrame
    dim_restaurant: DataFrame
    dim_category: DataFrame
    dim_dish: DataFrame
    fact_orders: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The six tables, dimensions first (the order they are published in)."""
        return {f.name: getattr(self, f.name) for f in fields(self)}


def dim_date(orders: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row per distinct non-NULL order date with its calendar attributes."""
    days = orders.where(F.col("order_date").isNotNull()).select(F.col("order_date").alias("full_date")).distinct()
    keyed = assign_surrogate_keys(days, ["full_date"], "date_id", buckets)
    return keyed.select("date_id", "full_date", *calendar_columns("full_date"))


def dimension(orders: DataFrame, columns: list[str], id_col: str, buckets: int | None = None) -> DataFrame:
    """Distinct combinations of ``columns`` (NULL members included) with keys 1..N."""
    members = orders.select(*columns).distinct()
    return assign_surrogate_keys(members, columns, id_col, buckets)


def dimension_members(orders: DataFrame, per: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """Distinct dimension members of order rows as (dim, k1, k2, k3) text rows, once for each value of the columns ``per``.

    Without ``distinct`` they come once for each order row.

    Each order row is unpivoted into one member per dimension (the date as
    ISO text; unused key slots NULL) and the members of all five dimensions
    are de-duplicated together in one aggregate. NULL dates are not members.
    """

    def member(name: str, cols: list[Column]) -> Column:
        padded = cols + [F.lit(None).cast("string")] * (3 - len(cols))
        return F.struct(F.lit(name).alias("dim"), *[c.alias(f"k{i}") for i, c in enumerate(padded, 1)])

    members = (
        orders.select(
            F.explode(
                F.array(
                    member("dim_date", [F.col("order_date").cast("string")]),
                    member("dim_location", [F.col("state"), F.col("city"), F.col("location")]),
                    member("dim_restaurant", [F.col("restaurant_name")]),
                    member("dim_category", [F.col("category")]),
                    member("dim_dish", [F.col("dish_name")]),
                )
            ).alias("m"),
            *(per or []),
        )
        .select("m.*", *(per or []))
        .where((F.col("dim") != "dim_date") | F.col("k1").isNotNull())
    )
    return members.distinct() if distinct else members


def member_ids(star: Star, members: DataFrame, how: str = "inner") -> DataFrame:
    """``members`` (dim, k1, k2, k3, ...) with the key ``id`` they have in ``star``; NULLs are equal."""
    known = []
    for name, (cols, id_col) in DIMENSIONS.items():
        keys = [F.col(c).cast("string").alias(f"k{i}") for i, c in enumerate(cols, 1)]
        keys += [F.lit(None).cast("string").alias(f"k{i}") for i in range(len(cols) + 1, 4)]
        known.append(getattr(star, name).select(F.lit(name).alias("dim"), *keys, F.col(id_col).alias("id")))
    known = reduce(DataFrame.union, known)
    known = known.toDF("_dim", "_k1", "_k2", "_k3", "id")
    return members.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("dim", "k1", "k2", "k3")], how).select(*members.columns, "id")


def order_ids(star: Star, orders: DataFrame) -> DataFrame:
    """Those of the distinct ``orders`` (natural values, any other columns) that ``star`` holds, with their ``order_id``.

    Order rows become keys by way of the dimensions, then meet the fact on all
    of its columns. Few orders are broadcast, so that the fact is only scanned.
    """
    rows = orders
    for id_col, (dim_name, row_cols, dim_cols) in FACT_LINKS.items():
        rows = lookup(rows, getattr(star, dim_name), row_cols, dim_cols, id_col)
    rows = stored_rows(rows)
    shared = [*FACT_LINKS, *MEASURES]
    fact = star.fact_orders.select("order_id", *[F.col(c).alias(f"_{c}") for c in shared])
    few = size_of(rows).first()["bytes"] <= BROADCAST_LIMIT_BYTES
    return fact.join(F.broadcast(rows) if few else rows, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in shared]).select("order_id", *orders.columns)


def split_dimensions(members: DataFrame, id_col: str = "_id") -> dict[str, DataFrame]:
    """The five dimension tables from keyed (dim, k1, k2, k3, id) members."""
    dims = {}
    for name, (cols, dim_id) in DIMENSIONS.items():
        part = members.where(F.col("dim") == name)
        if name == "dim_date":
            day = F.col("k1").cast("date").alias("full_date")
            dims[name] = part.select(F.col(id_col).alias(dim_id), day).select(
                dim_id, "full_date", *calendar_columns("full_date")
            )
        else:
            dims[name] = part.select(
                F.col(id_col).alias(dim_id), *[F.col(f"k{i}").alias(c) for i, c in enumerate(cols, 1)]
            )
    return dims


def build_dimensions(orders: DataFrame, buckets: int | None = None) -> dict[str, DataFrame]:
    """All five dimensions from one scan, one distinct and one key assignment.

    Members are numbered 1..N within each dimension and materialised once in
    the shared checkpoint folder; the dimensions are then filters of them.
    """
    members = dimension_members(orders)
    keyed = cut_lineage(assign_surrogate_keys(members, ["k1", "k2", "k3"], "_id", buckets, within=["dim"]))
    return split_dimensions(keyed)


def lookup(
    rows: DataFrame,
    dim: DataFrame,
    row_cols: list[str],
    dim_cols: list[str],
    id_col: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    fits: bool | None = None,
) -> DataFrame:
    """Inner-join ``rows`` to ``dim`` on natural keys and add the dimension's ``id_col``.

    Plain equality: a NULL key finds no member. The dimension is broadcast
    only when its measured size is below ``broadcast_limit``; otherwise the
    join is salted so a hot key is split over many tasks.
    """
    renamed = dim.select(F.col(id_col), *[F.col(d).alias(r) for d, r in zip(dim_cols, row_cols)])
    return sized_join(rows, renamed, row_cols, "inner", broadcast_limit, small_fits=fits)


def fact_orders(
    clean: DataFrame,
    dims: dict[str, DataFrame],
    buckets: int | None = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """The order fact: clean rows with all keys present, natural keys swapped for ids.

    Rows without an ``order_id`` are numbered before the joins: the numbering then needs
    no second run of them, and order ids do not depend on the dimensions' ids.
    """
    if "order_id" in clean.columns:
        rows = fact_rows(clean).select("order_id", *ORDER_COLUMNS)
    else:
        rows = assign_surrogate_keys(fact_rows(clean).select(*ORDER_COLUMNS), ORDER_COLUMNS, "order_id", buckets)
    sizes = reduce(DataFrame.union, [size_of(dims[d]).select(F.lit(d).alias("dim"), "bytes") for d, _, _ in FACT_LINKS.values()])
    small = {r["dim"]: r["bytes"] <= broadcast_limit for r in sizes.collect()}  # all five measured by one job
    for id_col, (dim_name, row_cols, dim_cols) in FACT_LINKS.items():
        rows = lookup(rows, dims[dim_name], row_cols, dim_cols, id_col, broadcast_limit, small[dim_name])
    return rows.select(*FACT_COLUMNS)


def numbered_orders(feed: DataFrame, text_match: str = EXACT, count_deliveries: bool = False) -> DataFrame:
    """Distinct order rows with their ``duplicate_count`` and the ``order_id`` they get in the fact, stored.

    Rows are dealt once, by the bucket in which they are numbered
    (:mod:`thali.operators.keys`): grouping and numbering then find all they need in
    place. Rows without all keys have no ``order_id``. Rows that differ but match under
    ``text_match`` share one; ``is_first`` is true for one of them. With
    ``count_deliveries``, ``extra`` is the number of deliveries beyond the first that
    brought a row.
    """
    bits = (BUCKETS_PER_TASK * default_buckets(feed.sparkSession) - 1).bit_length()
    same = [match_key(c, text_match if c in TEXT_COLUMNS else EXACT) for c in ORDER_COLUMNS]
    bucket = F.shiftright(F.xxhash64(*same), 64 - bits)
    rows = feed.select(*ORDER_COLUMNS, *(["batch_id"] if count_deliveries else [])).repartition(2 * default_buckets(feed.sparkSession), bucket)
    counts = [F.count(F.lit(1)).alias("duplicate_count")]
    if count_deliveries:
        counts.append((F.count_distinct("batch_id") - 1).alias("extra"))
    groups = rows.groupBy(bucket.alias("_bucket"), *ORDER_COLUMNS).agg(*counts).withColumn("_hash", F.xxhash64(*same)).withColumn("_whole", ~has_null_key())
    in_bucket = Window.partitionBy("_bucket", "_whole").orderBy("_hash", *[c.asc_nulls_first() for c in same])
    numbered = groups.withColumn("_nth", F.when(F.col("_whole"), F.dense_rank().over(in_bucket)))
    first = F.lit(True) if text_match == EXACT else ~F.lag("_nth", 1, 0).over(in_bucket).eqNullSafe(F.col("_nth"))
    stored = stored_rows(numbered.withColumn("is_first", first).drop("_hash", "_whole"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    offsets = stored.groupBy("_bucket").agg(F.max("_nth").alias("_n")).select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = stored.join(F.broadcast(offsets), "_bucket").withColumn("order_id", F.col("_offset") + F.col("_nth"))
    return keyed.drop("_bucket", "_nth", "_offset")


def display_spellings(feed: DataFrame, column: str) -> DataFrame:
    """Folded key -> smallest original spelling (code-point order) of a text column."""
    return (
        feed.where(F.col(column).isNotNull())
        .groupBy(fold(column).alias("_key"))
        .agg(F.min(column).alias("_shown"))
    )


def _show_spellings(dim: DataFrame, feed: DataFrame, columns: list[str]) -> DataFrame:
    """Replace folded keys in a dimension with their smallest original spelling."""
    out = dim
    for c in columns:
        shown = display_spellings(feed, c).withColumnRenamed("_key", c)
        out = out.join(shown, c, "left").withColumn(c, F.col("_shown")).drop("_shown")
    return out


def build_star(
    feed: DataFrame,
    text_match: str = EXACT,
    buckets: int | None = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    clean: DataFrame | None = None,
) -> Star:
    """All six tables from the raw feed (or from ``clean`` if given) under one text mode.

    Dimensions read the feed's distinct values directly; the fact reads the
    de-duplicated rows. Callers that reuse the star should cut its lineage
    (:func:`thali.session.cut_lineage`) or publish it first.
    """
    orders = feed.select(*ORDER_COLUMNS)
    if text_match == FOLD:
        orders = fold_text(orders)
    if clean is None:
        clean = clean_orders(feed, text_match)
    # Dimensions are small and read three times (size check, fact lookups,
    # publishing): they are built together and materialised once.
    dims = build_dimensions(orders, buckets)
    fact = fact_orders(clean, dims, buckets, broadcast_limit)
    if text_match == FOLD:
        for name, (cols, id_col) in DIMENSIONS.items():
            text_cols = [c for c in cols if c in TEXT_COLUMNS]
            if text_cols:
                dims[name] = _show_spellings(dims[name], feed, text_cols).select(id_col, *cols)
    return Star(fact_orders=fact, **dims)


def star_orders(
    star: Star,
    columns: list[str] | None = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """The fact joined back to its dimensions: one row per fact row with natural values.

    ``columns`` limits the natural columns wanted (default: all seven keys);
    only the dimensions behind them are joined. The measures are always
    kept. Dimensions are broadcast after a size check, else joined with a
    salted shuffle.
    """
    wanted = set(KEY_COLUMNS if columns is None else columns)
    out = star.fact_orders.select("date_id", "location_id", "restaurant_id", "category_id", "dish_id", *MEASURES)
    for id_col, (dim_name, row_cols, dim_cols) in FACT_LINKS.items():
        if wanted & set(row_cols):
            out = lookup_by_id(out, getattr(star, dim_name), id_col, row_cols, dim_cols, broadcast_limit)
    return out.select(*[c for c in ORDER_COLUMNS if c in wanted or c in MEASURES])


def lookup_by_id(
    fact: DataFrame,
    dim: DataFrame,
    id_col: str,
    row_cols: list[str],
    dim_cols: list[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Attach a dimension's natural columns to the fact through its surrogate key."""
    d = dim.select(F.col(id_col), *[F.col(c).alias(r) for c, r in zip(dim_cols, row_cols)])
    return sized_join(fact, d, [id_col], "inner", broadcast_limit)
