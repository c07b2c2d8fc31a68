"""Stored order totals by month, state and category, from which coarser totals are made.

The number of restaurants cannot be added up, so each stored row keeps a sketch
of its restaurant names; merged sketches estimate the number of distinct names of any total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 ** SKETCH_BITS registers: a standard error of about 0.8%.
SKETCH_BITS = 14


def partial_totals(orders: DataFrame) -> DataFrame:
    """One row per month, state and category with orders: the table to store."""
    month = F.struct(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
    return orders.groupBy(month.alias("period"), "state", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price_inr").cast("decimal(20,2)").alias("revenue"), F.hll_sketch_agg("restaurant_name", SKETCH_BITS).alias("names")
    )


def rollups(partial: DataFrame) -> DataFrame:
    """Totals for every choice of month, state and category, from the stored ``partial`` rows alone; NULL stands for all."""
    totals = partial.cube("period", "state", "category").agg(
        F.sum("orders").alias("total_orders"), F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"), F.hll_sketch_estimate(F.hll_union_agg("names")).alias("restaurants")
    )
    return totals.select("period.year", "period.month", "state", "category", "total_orders", "total_revenue", "restaurants")
