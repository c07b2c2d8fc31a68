"""CSV export and import of order rows that keeps NULL, '' and '  ' apart.

Spark's CSV writer trims outer spaces unless told not to. It writes NULL as
an unquoted empty field and the empty string as a quoted ``""``. On reading,
both would come back as NULL while the NULL marker is the empty string, so
the reader is given a marker that never occurs in the data: an unquoted
empty field still reads as NULL, and a quoted ``""`` stays ''. With the
declared schema every value survives the round trip (commas, quotes, outer
spaces, non-ASCII text, decimal scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thali import schemas

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
}

_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    # Only unquoted empty fields map to this marker, so they alone read as NULL.
    "nullValue": "\u0000",
    # Quoted values may hold line breaks; each written file is read by one
    # task, and the writer produces one file per task, so reads stay parallel.
    "multiLine": "true",
}


def write_orders_csv(df: DataFrame, path: str) -> None:
    """Write order rows as a CSV folder with a header row (replacing ``path``)."""
    df.select(*schemas.ORDER_COLUMNS).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_orders_csv` with the declared schema."""
    return spark.read.schema(schemas.ORDERS).options(**_READ_OPTIONS).csv(path)


def export_orders_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the rows read back."""
    write_orders_csv(df, path)
    return read_orders_csv(df.sparkSession, path)
