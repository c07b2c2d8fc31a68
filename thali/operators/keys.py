"""Dense, repeatable surrogate keys 1..N without a single-partition sort.

A global ``row_number()`` would pull every row through one task and
``monotonically_increasing_id`` is neither dense nor stable across
re-partitioning. Instead:

1. each row goes to a bucket by the leading bits of a hash of its (unique)
   order columns;
2. rows are numbered inside their bucket, ordered by the hash, then by those
   columns;
3. per-bucket counts (one row per bucket, a proven size bound) are turned
   into running offsets and broadcast back.

Buckets are ranges of the hash, so the numbering is the order of the hash
whatever the number of buckets. Every step is a pure function of the rows: a rerun, or a recomputation
after a lost executor, gives the same key to the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.session import default_buckets


def assign_surrogate_keys(
    df: DataFrame,
    order_cols: list[str],
    id_col: str,
    buckets: int | None = None,
    within: list[str] | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows of ``df`` 1..N.

    ``order_cols`` must be unique across ``df`` (a natural key). With
    ``within``, numbering restarts at 1 for each combination of those columns
    (several tables keyed in one pass). The id is the first column of the
    result.
    """
    bits = max(1, ((buckets or default_buckets(df.sparkSession)) - 1).bit_length())
    groups = list(within or [])
    bucketed = df.withColumn("_hash", F.xxhash64(*order_cols)).withColumn("_bucket", F.shiftright("_hash", 64 - bits))
    within_bucket = Window.partitionBy(*groups, "_bucket").orderBy("_hash", *[F.col(c).asc_nulls_first() for c in order_cols])
    numbered = bucketed.withColumn("_rn", F.row_number().over(within_bucket))
    # One row per bucket (and group): the offsets table is bounded by the bucket count.
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(*groups, "_bucket")
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
        .select(*groups, "_bucket", "_offset")
    )
    keyed = numbered.join(F.broadcast(offsets), [*groups, "_bucket"])
    return keyed.select((F.col("_offset") + F.col("_rn")).cast("bigint").alias(id_col), *df.columns)
