"""The first rows of each group, however large it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Partitions whose leaders one task compares.
PARTITIONS_TOGETHER = 256


def first_rows(rows: DataFrame, group: str, order: list[Column], count: int, rank: str = "rank") -> DataFrame:
    """The first ``count`` rows of each ``group`` by ``order``, numbered from 1 in ``rank``.

    Each partition hands on its own first rows only, and these are compared in
    two steps, so that no task reads the leaders of all partitions.
    """
    near = rows.withColumn("_near", F.floor(F.spark_partition_id() / PARTITIONS_TOGETHER))
    for keys in ([group, "_near"], [group]):
        near = near.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col(rank) <= count)
    return near.drop("_near")
