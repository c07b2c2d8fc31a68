"""Connected components of a large link table, and of the links one task has found."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.session import cut_lineage


def spread_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lower ``labels`` in place until both ends of every link (a[i], b[i]) carry the same one.

    ``labels[i]`` is a node whose own label is itself; start with ``arange``.
    """
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return labels
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (nxt := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = nxt


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node that has a link.

    Alternates two star operations until nothing changes: each node hands its
    larger neighbours, then its smaller ones, to the smallest it knows. The
    number of rounds grows with the logarithm of the longest chain. Minima are
    pre-aggregated, and both sides of every join are stored tables, so that
    adaptive execution can split the rows of a node with very many links.
    """
    edges = cut_lineage(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        least = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        large = cut_lineage(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = cut_lineage(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.union(least).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
