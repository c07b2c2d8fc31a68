"""Ranking, top-n and running totals.

* :func:`top_n` is ORDER BY ... LIMIT n, which Spark runs as a per-task
  top-n plus a final merge (``TakeOrderedAndProject``): no full sort.
* :func:`top_n_per_group` ranks inside each group after the counts are
  aggregated, so each group holds one row per member, never one per order.
  Spark plans it with ``WindowGroupLimit`` so most rows are cut before the
  shuffle.
* :func:`ordered_running_total` gives a global rank and cumulative sum
  without pulling all rows into one task: rows are cut into ordered buckets
  at sampled boundaries, ranked inside each bucket, and shifted by the
  bucket offsets (one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (ties must be broken inside ``order``)."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    rank_col: str,
    dense: bool = False,
) -> DataFrame:
    """Rows ranked within ``group``; keep rank <= n.

    ``dense=False`` numbers rows (ties cut at the boundary, so ``order`` should
    end with a name); ``dense=True`` keeps every row whose value is among the
    ``n`` highest distinct values, so ties are all kept.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    rank = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank_col, rank.over(w).cast("int")).where(F.col(rank_col) <= n)


def running_total(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` in ``order`` over a small table (one row per period)."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def ordered_running_total(
    df: DataFrame,
    sort_value: str,
    tie_break: str,
    rank_col: str,
    cum_col: str,
    buckets: int = 64,
    total_col: str | None = None,
) -> DataFrame:
    """Global rank by ``sort_value`` descending (ties by ``tie_break`` ascending)
    and the cumulative sum of ``sort_value`` down to each row; with
    ``total_col``, also the grand total (taken from the per-bucket sums).

    The boundaries are approximate quantiles of ``sort_value`` (``buckets - 1``
    numbers, read once on the driver), so the bucket of a row is a monotone
    function of its value and ordering within buckets gives the global order.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(v for v in df.approxQuantile(sort_value, probs, 0.001) if v is not None))
    v = F.col(sort_value).cast("double")
    bucket = F.lit(0)
    for cut in cuts:
        # Higher values go to lower buckets (descending order).
        bucket = bucket + F.when(v < F.lit(cut), 1).otherwise(0)
    b = df.withColumn("_bucket", bucket.cast("int"))
    w = Window.partitionBy("_bucket").orderBy(F.col(sort_value).desc(), _asc(tie_break))
    local = b.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_cum", F.sum(sort_value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_bucket = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"), F.sum(sort_value).alias("_s"))
    prior = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(prior), F.lit(0)).alias("_s_before"),
        F.sum("_s").over(every).alias("_s_total"),
    )
    out = local.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(rank_col, (F.col("_n_before") + F.col("_rn")).cast("bigint")).withColumn(
        cum_col, F.col("_s_before") + F.col("_cum")
    )
    if total_col:
        out = out.withColumn(total_col, F.col("_s_total"))
    return out.drop("_bucket", "_rn", "_cum", "_n_before", "_s_before", "_s_total")
