"""Readers for the landed order data.

Every table is read with its declared schema (see :mod:`thali.schemas`) so a
drifting file fails loudly instead of silently changing types. Parquet scans
keep column pruning and filter pushdown: callers select what they need and
Catalyst pushes it into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thali import schemas
from thali.session import read_in_small_splits

TABLE_SCHEMAS = {
    "order_feed": schemas.ORDER_FEED,
    "feed_batches": schemas.FEED_BATCHES,
    "feed_lines": schemas.FEED_LINES,
    "price_bands": schemas.PRICE_BANDS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows, one per delivered line, with batch_id and received_at."""
    read_in_small_splits(spark)
    return read_table(spark, data_dir, "order_feed")


def read_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery manifest: one row per delivered file."""
    return read_table(spark, data_dir, "feed_batches")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of the CSV exports, one row per line."""
    return read_table(spark, data_dir, "feed_lines")


def read_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous price bands used by the custom band report."""
    return read_table(spark, data_dir, "price_bands")


def load_orders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Import a flat order file with the raw order schema.

    ``fmt`` is ``"parquet"`` or ``"csv"``. CSV files carry a header row and use
    ``\\N`` for NULL so that empty and all-space text survive as values.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.ORDERS).parquet(path)
    if fmt == "csv":
        from thali.sources.csv_export import read_orders_csv

        return read_orders_csv(spark, path)
    raise ValueError(f"unsupported format {fmt!r}")
