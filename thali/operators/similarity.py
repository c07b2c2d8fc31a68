"""Spelling-variant clusters of restaurant names and menu similarity.

Name clusters
-------------
Names are linked when their normal forms (NFC, lower case, letters and
digits only) are equal, or both are at least 8 characters long and one edit
apart. Candidate links come from blocking keys instead of comparing all
pairs:

* one substitution: strings of the same length that differ at position i
  become equal when position i is deleted, so forms are grouped by what is left
  and each is linked with the smallest of its group;
* one insertion / deletion: a form t with one character deleted equals
  another form s: an equi-join of deletion variants with the forms, giving
  exactly the true links.

Connected components of these links take a number of rounds that grows with the
logarithm of the longest chain of near matches, not with its length.

Menu similarity
---------------
Jaccard similarity of dish-name sets, top five partners per restaurant, over all
pairs of names. Popular dishes make most names partners of each other, so pairs are
never listed: names are dealt into blocks, each task counts the shared dishes of
two blocks in memory and hands on only the best partners of each name in it.
"""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.operators.graph import connected_components
from thali.operators.keys import assign_surrogate_keys
from thali.session import cut_lineage

MIN_EDIT_LENGTH = 8


def normal_form(col: str):
    """Arrow-batched normal form of a name column: NFC, lower case, letters and digits only.

    The per-batch function is defined inside so it ships to executors by
    value; it runs once per distinct name, not per order row.
    """

    def forms(names: pd.Series) -> pd.Series:
        def one(s):
            if s is None:
                return None
            return "".join(ch for ch in unicodedata.normalize("NFC", s).lower() if ch.isalnum())

        return names.map(one)

    return F.pandas_udf(forms, "string")(F.col(col))


def restaurant_name_clusters(feed: DataFrame) -> DataFrame:
    """One row per distinct non-NULL restaurant name: its cluster's smallest name and size."""
    names = feed.where(F.col("restaurant_name").isNotNull()).select("restaurant_name").distinct()
    names = cut_lineage(names.withColumn("form", normal_form("restaurant_name")))
    long_forms = names.select("form").distinct().where(F.length("form") >= MIN_EDIT_LENGTH)
    shortened = long_forms.select("form", F.explode(F.sequence(F.lit(1), F.length("form"))).alias("i")).select(
        "form", "i", F.length("form").alias("n"), F.concat(F.expr("substring(form, 1, i - 1)"), F.expr("substring(form, i + 1)")).alias("rest")
    )
    # One substitution apart: same length, same rest once position i is removed. All of them hang on the smallest.
    alike = shortened.groupBy("i", "n", "rest").agg(F.min("form").alias("a"), F.collect_set("form").alias("forms")).where(F.size("forms") > 1)
    substituted = alike.select("a", F.explode("forms").alias("b"))
    # One insertion / deletion apart: what is left of one form is the other.
    inserted = shortened.join(long_forms.select(F.col("form").alias("a")), F.col("rest") == F.col("a")).select("a", F.col("form").alias("b"))
    clusters = connected_components(substituted.union(inserted), "a", "b").toDF("form", "_cluster")
    placed = cut_lineage(names.join(clusters, "form", "left").select("restaurant_name", F.coalesce("_cluster", "form").alias("_cluster")))
    labels = placed.groupBy("_cluster").agg(F.min("restaurant_name").alias("cluster_name"), F.count(F.lit(1)).alias("cluster_size"))
    return placed.join(labels, "_cluster").select("restaurant_name", "cluster_name", "cluster_size")


def _best_partners(k: int):
    """For two blocks of menus (``restaurant_name``, its numbered ``dishes``): the ``k`` best partners that each name of the first has in the second."""

    def best(these: pd.DataFrame, those: pd.DataFrame) -> pd.DataFrame:
        found = {"restaurant_name": [], "similar_name": [], "similarity": []}
        if len(these) and len(those):
            those = those.sort_values("restaurant_name", ignore_index=True)  # the first of equals is the one wanted
            names, menus = those["restaurant_name"].to_numpy(), those["dishes"].to_numpy()
            sizes = np.array([len(m) for m in menus])
            dishes = np.concatenate(menus)
            order = np.argsort(dishes, kind="stable")
            served_by = np.repeat(np.arange(len(menus)), sizes)[order]
            known, starts = np.unique(dishes[order], return_index=True)
            sellers = dict(zip(known.tolist(), np.split(served_by, starts[1:])))
            at = {name: i for i, name in enumerate(names)}
            for name, menu in zip(these["restaurant_name"], these["dishes"]):
                shared = [sellers[d] for d in menu.tolist() if d in sellers]
                if not shared:
                    continue
                common = np.bincount(np.concatenate(shared), minlength=len(names))
                similarity = common / (len(menu) + sizes - common)
                if name in at:
                    similarity[at[name]] = 0
                for _ in range(k):
                    i = similarity.argmax()
                    if not similarity[i]:
                        break
                    for column, value in zip(found.values(), (name, names[i], similarity[i])):
                        column.append(value)
                    similarity[i] = 0
        return pd.DataFrame(found, dtype=object)

    return best


def similar_restaurants(orders: DataFrame, k: int = 5, block: int = 4096) -> DataFrame:
    """For each restaurant name, the ``k`` names with the most similar menus (Jaccard).

    A task compares about ``block`` names with four times as many.
    """
    served = cut_lineage(orders.select("restaurant_name", "dish_name").distinct())
    numbers = assign_surrogate_keys(served.select("dish_name").distinct(), ["dish_name"], "dish")
    menus = cut_lineage(served.join(numbers, "dish_name").groupBy("restaurant_name").agg(F.collect_list(F.col("dish").cast("int")).alias("dishes")))
    count = menus.count()
    here, there = (F.lit(max(1, math.ceil(count / n))) for n in (block, 4 * block))
    deal = lambda blocks: F.pmod(F.xxhash64("restaurant_name"), blocks)
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1))
    these = menus.select("*", deal(here).alias("i"), each(there).alias("j")).groupBy("i", "j")
    those = menus.select("*", each(here).alias("i"), deal(there).alias("j")).groupBy("i", "j")
    partners = these.cogroup(those).applyInPandas(_best_partners(k), "restaurant_name string, similar_name string, similarity double")
    best_first = Window.partitionBy("restaurant_name").orderBy(F.col("similarity").desc(), "similar_name")
    return partners.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
