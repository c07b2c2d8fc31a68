"""Key audits of a star: primary keys and fact-to-dimension links.

A relational database would enforce these as constraints on insert. Parquet
tables have no constraints, so the build runs them as audits before anything
is published. Each audit is one aggregate per table; the foreign-key audit
is an anti-join whose dimension side is size-checked before broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.operators.sized_join import sized_join
from thali.operators.star import DIMENSIONS, FACT_LINKS, Star

PRIMARY_KEYS = {name: id_col for name, (_, id_col) in DIMENSIONS.items()} | {"fact_orders": "order_id"}


def primary_key_check(star: Star) -> DataFrame:
    """Per table: rows with a NULL key and rows whose key occurs in another row."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        df = getattr(star, table)
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
                F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
                .cast("bigint")
                .alias("duplicate_keys"),
            ).select(F.lit(table).alias("table_name"), "null_keys", "duplicate_keys")
        )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_check(star: Star) -> DataFrame:
    """Per fact link: fact rows whose non-NULL key is missing from the dimension."""
    parts = []
    for id_col, (dim_name, _, _) in FACT_LINKS.items():
        keys = getattr(star, dim_name).select(id_col).distinct().withColumn("_hit", F.lit(True))
        fact = star.fact_orders.select(id_col).where(F.col(id_col).isNotNull())
        # Pre-aggregate the fact keys so each key is looked up once, however hot.
        per_key = fact.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
        joined = sized_join(per_key, keys, [id_col], "left")
        parts.append(
            joined.agg(F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"))
            .select(F.lit(f"fact_orders.{id_col}").alias("constraint_name"), "orphan_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def assert_keys_sound(star: Star) -> None:
    """Raise if any primary or foreign key audit finds a problem."""
    bad_pk = [r.asDict() for r in primary_key_check(star).where("null_keys > 0 OR duplicate_keys > 0").collect()]
    bad_fk = [r.asDict() for r in foreign_key_check(star).where("orphan_rows > 0").collect()]
    if bad_pk or bad_fk:
        raise ValueError(f"star failed key audits: primary={bad_pk} foreign={bad_fk}")
