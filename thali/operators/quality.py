"""Validation and cleaning of the raw order feed.

The checks only report; nothing is repaired. All of them are single-pass
aggregates or filters over the feed, so on a large cluster each is one scan,
map-side partial aggregation and (where grouping) one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.functions.text import EXACT, FOLD, fold, is_blank
from thali.schemas import KEY_COLUMNS, ORDER_COLUMNS, ORDERS, TEXT_COLUMNS, TEXT_LIMITS

# Output names of the NULL profile, in order-column order.
NULL_PROFILE_NAMES = {
    "state": "null_state",
    "city": "null_city",
    "order_date": "null_order_date",
    "restaurant_name": "null_restaurant",
    "location": "null_location",
    "category": "null_category",
    "dish_name": "null_dish",
    "price_inr": "null_price",
    "rating": "null_rating",
    "rating_count": "null_rating_count",
}


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def preview_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows, all columns. A limit, not a sort: the first tasks answer."""
    return df.limit(n)


def null_profile(df: DataFrame, columns: dict[str, str] | None = None, weight: str | None = None) -> DataFrame:
    """One row: per column, how many rows are NULL, all in one aggregate.

    ``SUM(CASE ...)`` semantics: an empty input gives NULL, not 0. With
    ``weight``, each row stands for that many rows (grouped input).
    """
    columns = columns or NULL_PROFILE_NAMES
    one = F.col(weight) if weight else F.lit(1)
    return df.agg(
        *[F.sum(F.when(F.col(c).isNull(), one).otherwise(0)).cast("bigint").alias(name) for c, name in columns.items()]
    )


def blank_predicate(columns: list[str] = TEXT_COLUMNS) -> Column:
    """True when any of ``columns`` is blank ('' after removing trailing spaces)."""
    return _any([is_blank(c) for c in columns])


def blank_rows(df: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Every row in which a text column is empty or only spaces (NULL is not blank)."""
    return df.where(blank_predicate(columns))


def duplicate_groups(df: DataFrame, keys: list[str] = ORDER_COLUMNS) -> DataFrame:
    """Each key combination that occurs more than once, with its group size.

    NULLs group together. Partial counts are combined map-side before the
    shuffle, so a hot combination costs one row per task, not one per copy.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def deduplicate(df: DataFrame, keys: list[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``keys`` (NULLs equal), those columns only.

    Genuine repeat orders of the same dish on the same day merge on purpose:
    without an order id they cannot be told apart. The input is never modified; this returns a new plan
    (a hash aggregate on all key columns, with map-side de-duplication).
    """
    return df.select(*keys).distinct()


def fold_text(df: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Replace each text column by its folded match key (see :mod:`thali.functions.text`)."""
    return df.select(*[fold(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def clean_orders(feed: DataFrame, text_match: str = EXACT) -> DataFrame:
    """The cleaned order table under a text-matching mode.

    ``exact``: distinct ten-column rows. ``fold``: distinct after folding the
    six text columns; values are the folded keys (see :func:`spellings` to
    display them).
    """
    orders = feed.select(*ORDER_COLUMNS)
    if text_match == FOLD:
        orders = fold_text(orders)
    return deduplicate(orders)


def has_null_key() -> Column:
    return _any([F.col(c).isNull() for c in KEY_COLUMNS])


def fact_rows(clean: DataFrame) -> DataFrame:
    """Clean rows with all seven key columns present: the rows the fact holds.

    The filter is a plain IS NOT NULL on each key, which Catalyst pushes to
    the Parquet scan (it can also skip row groups whose key column is all NULL).
    """
    return clean.where(~has_null_key())


def dropped_null_key_rows(clean: DataFrame) -> DataFrame:
    """Clean rows that the fact load drops because a key column is NULL."""
    return clean.where(has_null_key())


def raw_to_fact_reconciliation(feed: DataFrame) -> DataFrame:
    """raw -> clean -> fact row counts in one row, exposing repeats and NULL-key losses.

    Counts are computed together: the raw count rides along the de-duplicating
    aggregate (each distinct row carries its multiplicity), so the feed is
    scanned and shuffled once.
    """
    groups = feed.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("clean_rows"),
        F.sum(F.when(has_null_key(), 1).otherwise(0)).cast("bigint").alias("_null_keys"),
    ).select(
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("removed_repeats"),
        F.coalesce(F.col("_null_keys"), F.lit(0)).cast("bigint").alias("null_key_rows"),
        (F.col("clean_rows") - F.coalesce(F.col("_null_keys"), F.lit(0))).cast("bigint").alias("fact_rows"),
    )


def type_violations(clean: DataFrame, limits: dict[str, int] = TEXT_LIMITS) -> DataFrame:
    """One row per clean row and text column whose value is longer than its declared limit.

    Lengths are counted in code points. The check is a stack (unpivot) of the
    six columns followed by a filter: no shuffle.
    """
    pairs = ", ".join(f"'{c}', {c}" for c in limits)
    stacked = clean.select(*ORDER_COLUMNS, F.expr(f"stack({len(limits)}, {pairs}) as (column_name, _value)"))
    lim = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(n))])
    return (
        stacked.withColumn("value_length", F.char_length("_value").cast("int"))
        .where(F.col("value_length") > lim[F.col("column_name")])
        .select(*ORDER_COLUMNS, "column_name", "value_length")
    )


# Plausible ranges of the measures; a row failing a rule is reported once per rule.
def range_rules() -> list[tuple[str, Column]]:
    return [
        ("price_not_positive", F.col("price_inr") <= 0),
        ("rating_out_of_range", (F.col("rating") < 1) | (F.col("rating") > 5)),
        ("negative_rating_count", F.col("rating_count") < 0),
    ]


def value_range_check(clean: DataFrame) -> DataFrame:
    """Clean rows whose price, rating or rating count is implausible, one row per failed rule."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in range_rules()])
    return (
        clean.select(*ORDER_COLUMNS, F.explode(F.array_compact(flags)).alias("rule"))
    )


def spelling_variants(clean: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Exact spellings whose folded form has at least two spellings in the same column.

    Unpivots the six text columns, counts rows per (column, spelling), then
    keeps folded groups with more than one spelling. The per-spelling counts
    are pre-aggregated before the folded-group window, so a hot value costs
    one row, not one per order.
    """
    pairs = ", ".join(f"'{c}', {c}" for c in columns)
    stacked = clean.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, spelling)")).where(
        F.col("spelling").isNotNull()
    )
    per_spelling = stacked.groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    with_fold = per_spelling.withColumn("folded_value", fold("spelling"))
    variants = (
        with_fold.groupBy("column_name", "folded_value")
        .agg(F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") > 1)
        .drop("_spellings")
    )
    return with_fold.join(variants, ["column_name", "folded_value"], "left_semi").select(
        "column_name", "folded_value", "spelling", "rows"
    )


def conform_types(
    df: DataFrame,
    schema: T.StructType = ORDERS,
    limits: dict[str, int] = TEXT_LIMITS,
    enforce_lengths: bool = False,
) -> DataFrame:
    """Convert columns to the declared types, as an insert into the star would.

    Decimals are cast to their declared precision and scale (rounding half
    up, e.g. 199.995 becomes 200.00); with ANSI mode on, a value that does
    not fit fails the job instead of becoming NULL. With ``enforce_lengths``
    text longer than its declared limit (in code points) also fails the job;
    by default such rows are left in place and reported by
    :func:`type_violations`, because one over-long name should not stop a
    whole load.
    """
    cols = []
    for f in [f for f in schema.fields if f.name in df.columns]:
        c = F.col(f.name).cast(f.dataType)
        if enforce_lengths and f.name in limits:
            limit = limits[f.name]
            c = F.when(
                F.char_length(c) > limit,
                F.raise_error(F.lit(f"value of {f.name} is longer than {limit} characters")).cast("string"),
            ).otherwise(c)
        cols.append(c.alias(f.name))
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *extra)
