"""Corrections of a published star: withdraw faulty deliveries, backfill CSV exports.

Both change the star by what differs (:mod:`thali.plans.star_store`): they read
the rows concerned, look them up in the star, write one new part and publish it
in a single step after the keys of the corrected star were checked. Keys of rows
that stay never change. A job that stops earlier leaves the old star as it was and
can simply be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.operators.audit import PRIMARY_KEYS, assert_keys_sound
from thali.operators.keys import assign_surrogate_keys
from thali.operators.quality import fact_rows, has_null_key
from thali.operators.sized_join import sized_join
from thali.operators.star import FACT_COLUMNS, FACT_LINKS, Star, dimension_members, lookup, member_ids, order_ids, split_dimensions
from thali.plans import star_store
from thali.plans.publish import table_counts, write_table
from thali.schemas import ORDER_COLUMNS, TEXT_LIMITS
from thali.session import cut_lineage, stored_rows
from thali.sources.csv_lines import parse_lines


def _publish_part(spark: SparkSession, location: str, parts: list[int], tables: dict[str, DataFrame], label: str) -> Star:
    """Write ``tables`` as a new part, check the star that it makes, and publish that."""
    empty = {name: table.limit(0) for name, table in star_store.star_of(spark, location, parts[:1]).tables().items()}
    parts = [*parts, star_store.write_part(spark, location, empty | tables)]
    star = star_store.star_of(spark, location, parts)
    assert_keys_sound(star)
    star_store.switch_version(spark, location, parts, label)
    return star


def faulty_deliveries(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """``batch_id`` of the deliveries whose declared number of rows is not what arrived."""
    arrived = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    return batches.join(arrived, "batch_id", "left").where(F.col("declared_rows") != F.coalesce("_rows", F.lit(0))).select("batch_id")


def withdraw_deliveries(feed: DataFrame, faulty: DataFrame, database: str) -> DataFrame:
    """Take the deliveries ``faulty`` (``batch_id``) out of the star in ``database``.

    The star must have been published from ``feed`` with ``count_deliveries``. An order
    or dimension member goes when no other delivery, and no backfilled export,
    brought it; only rows of the faulty deliveries are read to tell. Withdrawn
    deliveries are recorded with the star, so a second run removes nothing.
    Returns (table_name, rows_before, rows_removed, rows_after).
    """
    spark = feed.sparkSession
    location = spark.catalog.getDatabase(database).locationUri
    parts = star_store.current_parts(spark, location)
    star = star_store.star_of(spark, location, parts)
    before = cut_lineage(table_counts(star))
    done = star_store.read_parts(spark, location, "withdrawn", parts)
    faulty = cut_lineage(faulty.join(done, "batch_id", "left_anti").distinct())
    brought = stored_rows(sized_join(feed.select(*ORDER_COLUMNS, "batch_id"), faulty, ["batch_id"]).distinct())
    orders = stored_rows(fact_rows(brought).groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("lost")))
    members = dimension_members(brought, ["batch_id"]).groupBy("dim", "k1", "k2", "k3").agg(F.count(F.lit(1)).alias("lost"))
    lost = order_ids(star, orders).select(F.lit("fact_orders").alias("table_name"), F.col("order_id").alias("id"), "lost").union(
        member_ids(star, members).select("dim", "id", "lost")
    )
    support = star_store.read_parts(spark, location, "support", parts).groupBy("table_name", "id").agg(F.sum("extra").alias("extra"))
    judged = cut_lineage(lost.join(support, ["table_name", "id"], "left").withColumn("left", 1 + F.coalesce("extra", F.lit(0)) - F.col("lost")))
    removed = judged.where("left <= 0").select("table_name", "id")
    changed = judged.where("left > 0").select("table_name", "id", (-F.col("lost")).alias("extra"), F.lit("deliveries").alias("source"))
    if faulty.take(1):
        _publish_part(spark, location, parts, {"removed": removed, "support": changed, "withdrawn": faulty}, "withdrawal")
    gone = removed.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_removed"))
    return before.join(gone, "table_name", "left").select(
        "table_name", F.col("row_count").alias("rows_before"), F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"),
        (F.col("row_count") - F.coalesce("rows_removed", F.lit(0))).alias("rows_after"),
    )


def _too_long() -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in TEXT_LIMITS.items()])


def _after_largest(rows: DataFrame, stored: DataFrame, id_col: str) -> DataFrame:
    """``rows`` numbered from 1 in ``id_col``, moved behind all keys ever given."""
    top = stored.agg(F.max(id_col)).first()[0] or 0
    return rows.withColumn(id_col, F.col(id_col) + F.lit(top))


def backfill_csv_exports(lines: DataFrame, database: str) -> DataFrame:
    """Add the orders of CSV export ``lines`` that the star in ``database`` lacks.

    Lines that cannot be parsed or hold text too long for the star go to the table
    ``backfill_quarantine`` with the reason. Lines with a NULL key give dimension members
    but no order. What the exports brought stays when deliveries are withdrawn
    later. Returns for each file the number of its lines by class: rejected,
    too_long, null_key, repeated (in the star, or on a line with a smaller
    ``line_id``) and added. A second run adds nothing.
    """
    spark = lines.sparkSession
    location = spark.catalog.getDatabase(database).locationUri
    parts = star_store.current_parts(spark, location)
    star = star_store.star_of(spark, location, parts)
    fault = F.when(F.col("reason").isNotNull(), "rejected").when(_too_long(), "too_long").when(has_null_key(), "null_key")
    parsed = stored_rows(parse_lines(lines, ["line_id", "file_name", "line_no", "line"]).withColumn("class", fault))
    reason = F.coalesce("reason", F.lit("text is longer than the star allows"))
    write_table(parsed.where("class in ('rejected', 'too_long')").select("line_id", "file_name", "line_no", "line", reason.alias("reason")), database, "backfill_quarantine", location)

    first = stored_rows(parsed.where("class is null").groupBy(*ORDER_COLUMNS).agg(F.min("line_id").alias("line_id")))
    known = cut_lineage(order_ids(star, first).select("order_id", "line_id"))
    new = stored_rows(first.join(known, "line_id", "left_anti"))
    members = cut_lineage(member_ids(star, dimension_members(parsed.where("class is null or class = 'null_key'")), "left"))
    keyed = cut_lineage(assign_surrogate_keys(members.where("id is null").drop("id"), ["k1", "k2", "k3"], "_id", within=["dim"]))

    added, whole = {}, {}
    for name, table in split_dimensions(keyed).items():
        added[name] = cut_lineage(_after_largest(table, star_store.read_parts(spark, location, name, parts), PRIMARY_KEYS[name]))
        whole[name] = getattr(star, name).unionByName(added[name])
    facts = assign_surrogate_keys(new.select(*ORDER_COLUMNS), ORDER_COLUMNS, "order_id")
    for id_col, (dim, row_cols, dim_cols) in FACT_LINKS.items():
        facts = lookup(facts, whole[dim], row_cols, dim_cols, id_col)
    added["fact_orders"] = stored_rows(_after_largest(facts, star_store.read_parts(spark, location, "fact_orders", parts), "order_id").select(*FACT_COLUMNS))

    # The exports count as one more delivery of all they hold, once. A row that only they brought has no other.
    held = [known.select(F.lit("fact_orders").alias("table_name"), F.col("order_id").alias("id"), F.lit(1).cast("long").alias("extra"))]
    held += [members.where("id is not null").select("dim", "id", F.lit(1).cast("long"))]
    held += [table.select(F.lit(name), PRIMARY_KEYS[name], F.lit(0).cast("long")) for name, table in added.items()]
    counted = star_store.read_parts(spark, location, "support", parts).where("source = 'exports'").select("table_name", "id")
    support = cut_lineage(reduce(DataFrame.union, held).join(counted, ["table_name", "id"], "left_anti").withColumn("source", F.lit("exports")))
    if support.take(1):
        _publish_part(spark, location, parts, added | {"support": support}, "backfill")

    classes = ["rejected", "too_long", "null_key", "repeated", "added"]
    judged = parsed.select("file_name", "line_id", "class").join(new.select("line_id", F.lit(True).alias("_new")), "line_id", "left")
    judged = judged.withColumn("class", F.coalesce("class", F.when(F.col("_new"), "added"), F.lit("repeated")))
    counts = judged.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("class") == c).alias(c) for c in classes])
    return lines.select("file_name").distinct().join(counts, "file_name", "left").na.fill(0, ["lines", *classes])
