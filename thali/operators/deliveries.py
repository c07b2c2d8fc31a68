"""Audits of delivered files: manifest reconciliation, lateness, per-file quality.

The feed is large; the manifest has one row per delivered file. Every audit
aggregates the feed first (per batch, or per batch and day) so that only
small results meet the manifest, and the manifest side of any join is
size-checked before it is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.dates import written_date
from thali.functions.text import is_blank
from thali.operators.sized_join import sized_join
from thali.session import cut_lineage
from thali.schemas import ORDER_COLUMNS, TEXT_COLUMNS


def batch_reconciliation(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per batch_id in the manifest or the feed, with a reconciliation status.

    status, first that applies: 'no_manifest', 'resent' (an earlier delivery
    of the same file_name exists), 'undeclared' (no declared count),
    'mismatch' (declared != received), else 'ok'.
    """
    received = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("received_rows"))
    first = Window.partitionBy("file_name").orderBy("received_at", "batch_id")
    manifest = batches.select(
        "batch_id",
        "file_name",
        "declared_rows",
        (F.row_number().over(first) > 1).alias("_resent"),
        F.lit(True).alias("_listed"),
    )
    joined = manifest.join(received, "batch_id", "full_outer")
    rows = F.coalesce(F.col("received_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), "no_manifest")
        .when(F.col("_resent"), "resent")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") != rows, "mismatch")
        .otherwise("ok")
    )
    return joined.select("batch_id", "file_name", "declared_rows", rows.alias("received_rows"), status.alias("status"))


def batch_arrival_lateness(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per delivered file: rows dated before its window or after its arrival.

    Dates come from the timestamps as written, in any session time zone.
    """
    per_day = feed.groupBy("batch_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    manifest = batches.select(
        "batch_id",
        written_date("window_start").alias("_window_day"),
        written_date("received_at").alias("_arrival_day"),
    )
    j = sized_join(per_day, manifest, ["batch_id"], "inner")
    late = F.col("order_date") < F.col("_window_day")
    return j.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("order_date").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_date_rows"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("order_date") > F.col("_arrival_day"), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("future_rows"),
        F.max(F.when(late, F.datediff("_window_day", "order_date"))).cast("int").alias("max_days_late"),
    )


def batch_quality_profile(feed: DataFrame) -> DataFrame:
    """Per batch: rows, rows with a NULL, rows with a blank, and in-file repeats.

    One shuffle on (batch_id, ten order columns) with map-side counting, then
    a small per-batch aggregate.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ORDER_COLUMNS])
    any_blank = reduce(lambda a, b: a | b, [is_blank(c) for c in TEXT_COLUMNS])
    groups = feed.groupBy("batch_id", *ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(any_blank, F.col("_n"))), F.lit(0)).cast("bigint").alias("blank_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def late_share_by_source(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per sending channel and arrival month: rows, late rows and their share.

    A row is late when its order date is before the calendar date of its
    file's window start. Rows of deliveries without a manifest entry have no
    channel and are left out. The feed is reduced per (batch, order date)
    before it meets the manifest.
    """
    per_day = feed.groupBy("batch_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    manifest = batches.select(
        "batch_id",
        "source",
        written_date("window_start").alias("_window_day"),
        F.trunc(written_date("received_at"), "month").alias("arrival_month"),
    )
    j = sized_join(per_day, manifest, ["batch_id"], "inner")
    late = F.col("order_date") < F.col("_window_day")
    out = j.groupBy("source", "arrival_month").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("bigint").alias("late_rows"),
    )
    return out.withColumn("late_share", F.col("late_rows").cast("double") / F.col("rows").cast("double")).orderBy(
        "source", "arrival_month"
    )


def resent_file_overlap(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per resent delivery: its rows, and how many of them the file's first delivery had brought.

    The first delivery of a file is the earliest received one, the smallest
    ``batch_id`` among equals. Repeated rows count each.
    """
    names = batches.groupBy("file_name").agg(F.min(F.struct("received_at", "batch_id")).alias("_f"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    resent = cut_lineage(
        batches.join(names, "file_name").select("batch_id", "file_name", F.col("_f.batch_id").alias("first_batch_id")).where("batch_id != first_batch_id")
    )
    compared = resent.select("batch_id").union(resent.select("first_batch_id")).distinct()
    rows = sized_join(feed, compared, ["batch_id"]).groupBy("batch_id", *ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    # A first delivery's row goes to each of the file's resends, where it meets the equal row if there is one.
    brought = sized_join(rows, resent.select(F.col("first_batch_id").alias("batch_id"), F.col("batch_id").alias("_resent")), ["batch_id"])
    again = sized_join(rows, resent.select("batch_id", F.col("batch_id").alias("_resent")), ["batch_id"])
    met = (
        brought.select("_resent", *ORDER_COLUMNS, F.lit(0).alias("_n"), F.lit(1).alias("_first"))
        .union(again.select("_resent", *ORDER_COLUMNS, "_n", F.lit(0)))
        .groupBy("_resent", *ORDER_COLUMNS).agg(F.sum("_n").alias("_n"), F.max("_first").alias("_first"))
    )
    counts = met.groupBy(F.col("_resent").alias("batch_id")).agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") * F.col("_first")).alias("already_loaded_rows"))
    return resent.join(counts, "batch_id", "left").select(
        "batch_id", "file_name", "first_batch_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "already_loaded_rows")]
    )
