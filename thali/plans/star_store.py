"""Storage of a published star: six tables that change together.

Each change writes one *part*, a folder per table that only adds rows:

* new dimension members and fact rows, under the tables' own names;
* ``removed``: keys of rows that no longer count;
* ``support``: how many deliveries beyond the first brought a row, as sums to add up;
* ``withdrawn``: deliveries taken out of the star.

A version is a list of parts. It becomes the published one when its single row
is appended to ``star_log``, so readers see all six tables of the old version or all
of the new one, and a job that stops earlier changes nothing. Corrections write what
changed, not the star again. The tables of the database are views that look up the
newest version when they are read; :func:`read_star` takes one version for all six.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from thali.operators.audit import PRIMARY_KEYS
from thali.operators.star import Star
from thali.session import remove_folder
from thali.streaming.feed_stream import path_exists

STAR_TABLES = ["dim_date", "dim_location", "dim_restaurant", "dim_category", "dim_dish", "fact_orders"]
SIDE_TABLES = {
    "removed": "table_name string, id bigint",
    "support": "table_name string, id bigint, extra bigint, source string",
    "withdrawn": "batch_id bigint",
}
LOG, LOG_SCHEMA = "star_log", "version bigint, parts array<bigint>, label string"


def versions(spark: SparkSession, location: str) -> list[Row]:
    """(version, parts, label) of everything published at ``location``, newest first."""
    log = os.path.join(location, LOG)
    if not path_exists(spark, log):
        return []
    return spark.read.schema(LOG_SCHEMA).parquet(log).orderBy(F.desc("version")).collect()  # one row for each publishing


def current_parts(spark: SparkSession, location: str) -> list[int]:
    """Parts of the published version."""
    found = versions(spark, location)
    if not found:
        raise ValueError(f"no star is published at {location}")
    return list(found[0]["parts"])


def write_part(spark: SparkSession, location: str, tables: dict[str, DataFrame]) -> int:
    """Write a new part and return its number; side tables that are not given stay empty."""
    part = time.time_ns()
    empty = {name: spark.createDataFrame([], schema) for name, schema in SIDE_TABLES.items()}
    for name, table in (empty | tables).items():
        table.write.option("compression", "zstd").parquet(os.path.join(location, name, f"part={part}"))
    return part


def read_parts(spark: SparkSession, location: str, name: str, parts: Iterable[int]) -> DataFrame:
    """All rows of a table's ``parts``, removed ones included."""
    return spark.read.parquet(*[os.path.join(location, name, f"part={p}") for p in parts])


def star_of(spark: SparkSession, location: str, parts: list[int]) -> Star:
    """The six tables of a version. Only versions with corrections are joined to what was removed."""
    tables = {name: read_parts(spark, location, name, parts) for name in STAR_TABLES}
    if len(parts) > 1:
        removed = read_parts(spark, location, "removed", parts[1:])
        for name, table in tables.items():
            gone = removed.where(F.col("table_name") == name).select(F.col("id").alias(PRIMARY_KEYS[name]))
            tables[name] = table.join(gone, PRIMARY_KEYS[name], "left_anti")
    return Star(**tables)


def switch_version(spark: SparkSession, location: str, parts: list[int], label: str = "") -> int:
    """Publish ``parts``: one row in one file, there or not."""
    version = time.time_ns()
    spark.createDataFrame([(version, parts, label)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(location, LOG))
    return version


def create_views(spark: SparkSession, database: str, location: str, star: Star) -> None:
    """The six tables of ``database``, as views of whatever version is the newest."""
    live = f"array_contains((SELECT max_by(parts, version) FROM parquet.`{os.path.join(location, LOG)}`), part)"
    for name, table in star.tables().items():
        columns = ", ".join(f"t.{c}" for c in table.columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{os.path.join(location, name)}` t "
            f"LEFT ANTI JOIN (SELECT id FROM parquet.`{os.path.join(location, 'removed')}` WHERE table_name = '{name}' AND {live}) r "
            f"ON t.{PRIMARY_KEYS[name]} = r.id WHERE {live}"
        )


def drop_part(spark: SparkSession, location: str, part: int) -> None:
    """Delete the stored rows of a part that this run wrote and no kept version needs."""
    for name in [*STAR_TABLES, *SIDE_TABLES]:
        remove_folder(spark, os.path.join(location, name, f"part={part}"))
