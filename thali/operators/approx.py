"""Approximate and sampled aggregates for very large feeds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a few KB of
  state per group, merged map-side, never a shuffle of raw values.
* Where groups are many and most are small, distinct counts use DataSketches'
  HLL sketches (``hll_sketch_agg``), which take as much space as their few
  values need; HyperLogLog++ takes 13 KB for each group.
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
  which returns values that occur in the data.
* Heavy dishes are found from per-dish counts with map-side partial
  aggregation: each task sends one row per dish it saw, so the exact counts
  cost about as much as a sketch and need no error budget.
* The stratified sample keeps each row with probability ``fraction`` using a
  hash of the row as its random number, so a retried task keeps the same
  rows and every stratum is sampled at the same rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.schemas import ORDER_COLUMNS
from thali.session import cut_lineage

# Relative standard deviation of the HyperLogLog++ estimates (1%).
DISTINCT_RSD = 0.01
# Sketches of up to 2^14 registers: the standard deviation is below 1%.
SKETCH_BITS = 14
# Accuracy of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_per_state(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct restaurant names, dishes and (city, locality) pairs per state."""
    return orders.groupBy("state").agg(
        F.approx_count_distinct("restaurant_name", rsd).alias("restaurants"),
        F.approx_count_distinct("dish_name", rsd).alias("dishes"),
        F.approx_count_distinct(F.struct("city", "location"), rsd).alias("locations"),
    )


def approx_price_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category (priced rows only)."""
    q = F.percentile_approx("price_inr", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.where(F.col("price_inr").isNotNull())
        .groupBy("category")
        .agg(q.alias("_q"))
        .select("category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_dishes(orders: DataFrame, share: float = 0.0075) -> DataFrame:
    """Dish names holding at least ``share`` of all orders, with their order counts.

    The default sits between the 1% of orders a heavy dish must reach and the
    0.5% below which a dish must not be reported.
    """
    counts = cut_lineage(orders.groupBy("dish_name").agg(F.count(F.lit(1)).alias("est_orders")))
    # The total is one number; read it once instead of gathering every dish into one task.
    total = counts.agg(F.sum("est_orders")).first()[0] or 0
    return counts.where(F.col("est_orders") >= F.lit(total * share)).select("dish_name", "est_orders")


def stratified_sample(orders: DataFrame, strata: str = "state", fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction`` within its stratum.

    The uniform draw is a hash of the row (and the seed), so the sample is
    repeatable and survives task retries; ``strata`` is hashed in as well so
    strata draw independently.
    """
    h = F.xxhash64(F.lit(seed), F.col(strata), *[F.col(c) for c in ORDER_COLUMNS])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return orders.where(u < F.lit(fraction))


def approx_daily_distinct_dishes(orders: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct dish names per order date and city."""
    named = F.concat(F.lit("="), F.col("dish_name"))  # sketches leave out empty text, which is a name here
    dishes = F.hll_sketch_estimate(F.hll_sketch_agg(named, bits))
    return orders.groupBy("order_date", "city").agg(dishes.alias("dishes"))
