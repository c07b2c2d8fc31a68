"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a key, the signs of its projections on random
directions one after another, and sorts by it: vectors at a small angle share a
long first part of the key and so stand close together. Every vector is compared
with the next ones in that order, and the pairs verified by cosine in any pass
join their vectors to groups. How many passes that takes depends on how crowded
the vectors are, which is measured on a sample. Inside the groups all pairs are
then compared, in blocks, so that link counts do not depend on the width of the
window. Only where vectors are so crowded that sorting would take more than
``MOST_PASSES`` passes are all pairs compared from the start, whatever the size
of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.operators.graph import connected_components, spread_labels
from thali.session import cut_lineage

#: Neighbours compared, rows of a group compared at once.
WINDOW, BLOCK_ROWS = 64, 4096
#: Vectors around which crowding is measured, and steps of the angle in which it is counted.
SAMPLE, ANGLES = 256, 90
#: Passes beyond which sorting separates the vectors too badly to be of use.
MOST_PASSES = 512


def unit_rows(vectors: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By dimension: positions in the list, and the vectors scaled to length 1 in double precision."""
    sizes = np.array([len(v) for v in vectors])
    found = {}
    for d in np.unique(sizes):
        at = np.flatnonzero(sizes == d)
        x = np.array([vectors[i] for i in at], dtype=np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very small or large components stay finite
        found[int(d)] = at, x / np.linalg.norm(x, axis=1, keepdims=True)
    return found


def passes_needed(crowds: np.ndarray, spreads: np.ndarray, similarity: float, window: int = WINDOW, missed: float = 0.005) -> tuple[float, int]:
    """Passes after which a pair at exactly ``similarity`` has been neighbours but for a share ``missed``, and the bits of a key.

    ``crowds[i, k]`` counts the vectors not similar to the i-th of a sample whose
    angle to it is in the k-th of equal steps, ``spreads`` has the sample's
    squared distances from the centre. A sign differs with probability angle /
    pi, and the keys of a pair must agree until about ``window`` others are left
    that agree as well.
    """
    agree = 1 - (np.arange(crowds.shape[1]) + 0.5) / crowds.shape[1]
    depth = np.ones(len(crowds))
    while (more := (crowds * agree ** depth[:, None]).sum(axis=1) > window).any() and depth.max() < 1024:
        depth += more
    same = 1 - np.arccos(np.clip(1 - (1 - similarity) / np.maximum(spreads, 1e-9), -1, 1)) / math.pi
    near = np.clip(same**depth, 1e-12, 1 - 1e-12)
    passes = 4.0
    while np.mean((1 - near) ** passes) > missed and passes < 1e9:
        passes = math.ceil(passes * 1.1)
    return passes, 8 * math.ceil((depth.max() + 16) / 8)


def crowding(vectors: DataFrame, similarity: float) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """Centres of a sample by dimension, and ``crowds`` and ``spreads`` for ``passes_needed``."""
    sample = [r["v"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()]
    known = {d: (at, x, x.mean(axis=0) if len(at) > 1 else np.zeros(d)) for d, (at, x) in unit_rows(sample).items()} if sample else {}
    spreads = np.ones(len(sample))
    for at, x, centre in known.values():
        spreads[at] = ((x - centre) ** 2).sum(axis=1)

    def angles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(sample) * ANGLES, np.int64)
        for batch in batches:
            for d, (_, x) in unit_rows(batch["v"].tolist()).items():
                if d in known:
                    at, y, centre = known[d]
                    lengths = np.linalg.norm(x - centre, axis=1) * np.linalg.norm(y - centre, axis=1)[:, None]
                    angle = np.arccos(np.clip((y - centre) @ (x - centre).T / np.maximum(lengths, 1e-12), -1, 1))
                    cell = at[:, None] * ANGLES + np.minimum(angle / math.pi * ANGLES, ANGLES - 1).astype(int)
                    total += np.bincount(cell[y @ x.T < similarity], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"cell": seen, "n": total[seen]})

    crowds = np.zeros(len(sample) * ANGLES)
    for row in vectors.select("v").mapInPandas(angles, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():  # SAMPLE * ANGLES at most
        crowds[row["cell"]] = row["n"]
    return {d: centre for d, (_, _, centre) in known.items()}, crowds.reshape(len(sample), ANGLES), spreads


def window_links(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links that connect what is similar among the next WINDOW rows of the same pass."""
    ids, pass_ = rows["id"].to_numpy(), rows["pass"].to_numpy()
    labels = np.arange(len(ids))
    for at, x in unit_rows(rows["v"].tolist()).values():
        for step in range(1, min(WINDOW, len(at) - 1) + 1):
            near = np.einsum("ij,ij->i", x[:-step], x[step:]) >= similarity
            near &= pass_[at[:-step]] == pass_[at[step:]]
            i = np.flatnonzero(near)
            spread_labels(labels, at[i], at[i + step])
    linked = np.flatnonzero(ids[labels] != ids)
    return pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})


def neighbour_links(vectors: DataFrame, similarity: float, rows: int, seed: int = 7) -> DataFrame:
    """Links (``a``, ``b``) that connect the rows (``id``, ``v``) found similar in any pass, or all similar rows."""
    centres, crowds, spreads = crowding(vectors, similarity)
    if not len(spreads):
        return vectors.select(F.col("id").alias("a"), F.col("id").alias("b"))
    passes, bits = passes_needed(crowds, spreads, similarity)
    if passes > MOST_PASSES:
        return all_links(vectors, similarity, rows)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for d, (at, x) in unit_rows(batch["v"].tolist()).items():
                rows_, centred = batch.iloc[at], x - centres.get(d, 0)
                for p in range(passes):
                    planes = np.random.default_rng((seed, d, p)).standard_normal((d, bits))
                    key = np.packbits(centred @ planes > 0, axis=1)
                    yield pd.DataFrame({"pass": p, "key": [k.tobytes() for k in key], "id": rows_["id"].to_numpy(), "v": rows_["v"].to_numpy()})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, head = None, 0
        for batch in batches:
            if head < WINDOW:  # the first and last rows meet those of the partitions beside this one
                yield batch.head(WINDOW - head)
                head += len(batch)
            rows_ = batch if last is None else pd.concat([last, batch], ignore_index=True)
            last = rows_.tail(WINDOW)
            yield window_links(rows_, similarity)
        if last is not None:
            yield last

    def compare_edges(rows_: pd.DataFrame) -> pd.DataFrame:
        return window_links(rows_.drop_duplicates("id").sort_values(["key", "id"], ignore_index=True), similarity)

    columns = ["pass", "key", "id", "v", "a", "b"]
    whole = lambda parts: (x.assign(**{c: None for c in columns if c not in x})[columns].astype({c: "Int64" for c in ("pass", "id", "a", "b")}) for x in parts)
    keyed = vectors.mapInPandas(keys, "pass long, key binary, id long, v array<double>")
    ordered = keyed.repartitionByRange("pass", "key", "id").sortWithinPartitions("pass", "key", "id")
    found = cut_lineage(ordered.mapInPandas(lambda batches: whole(compare(batches)), "pass long, key binary, id long, v array<double>, a long, b long"))
    edges = found.where("a is null").select("pass", "key", "id", "v").groupBy("pass").applyInPandas(compare_edges, "a long, b long")
    return found.where("a is not null").select("a", "b").union(edges)


def all_links(vectors: DataFrame, similarity: float, rows: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar rows (``id``, ``v``), from every pair of blocks."""
    blocks = math.ceil(rows / BLOCK_ROWS)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    paired = vectors.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "id", "v", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, first = group["id"].to_numpy(), (group["block"] == group["i"]).to_numpy()
        labels = np.arange(len(ids))
        for at, x in unit_rows(group["v"].tolist()).values():
            one = np.flatnonzero(first[at])
            two = one if first.all() else np.flatnonzero(~first[at])
            for k in range(0, len(one), 512):
                i, j = np.nonzero(x[one[k : k + 512]] @ x[two].T >= similarity)
                spread_labels(labels, at[one[k + i]], at[two[j]])
        linked = np.flatnonzero(ids[labels] != ids)
        return pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})

    return paired.groupBy("i", "j").applyInPandas(compare, "a long, b long")


def count_links(members: DataFrame, similarity: float) -> DataFrame:
    """``n_links`` of rows (``id``, ``n``, ``v``, ``component``): the sum of ``n`` over the others
    of the component that are similar. Large components are compared block by block."""
    sizes = members.groupBy("component").count().select("component", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "n", "v", "component", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        # Small components share a task, each pair of blocks of a large one has its own.
        F.when(F.col("blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(1024))).alias("task"),
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby("component", sort=False):
            ids, n, block = group["id"].to_numpy(), group["n"].to_numpy(), group["block"].to_numpy()
            found = np.zeros(len(ids), np.int64)
            for at, x in unit_rows(group["v"].tolist()).values():
                one, two = at[block[at] == group["i"].iloc[0]], at[block[at] == group["j"].iloc[0]]
                where = np.zeros(len(ids), np.int64)
                where[at] = np.arange(len(at))
                similar = x[where[one]] @ x[where[two]].T >= similarity
                if group["i"].iloc[0] == group["j"].iloc[0]:
                    np.fill_diagonal(similar, False)
                    found[one] += similar @ n[two]
                else:
                    found[one] += similar @ n[two]
                    found[two] += n[one] @ similar
            out.append(pd.DataFrame({"id": ids, "n_links": found}))
        return pd.concat(out)

    return paired.groupBy("task", "i", "j").applyInPandas(compare, "id long, n_links long").groupBy("id").agg(F.sum("n_links").alias("n_links"))


def near_duplicates(vectors: DataFrame, similarity: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``similarity``, ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the one vector of each component that has it. Vectors that
    are NULL, empty, zero or hold NULL or non-finite components link with
    nothing, nor do vectors of different dimension. Equal vectors are compared
    once and counted as often as they occur.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = v.isNotNull() & F.exists(v, lambda x: x != 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(F.coalesce(usable, F.lit(False)), F.transform(v, lambda x: x + F.lit(0.0))).alias("v"))
    distinct = cut_lineage(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")))
    links = neighbour_links(distinct.select("id", "v"), similarity, distinct.count())
    found = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    members = cut_lineage(distinct.join(found, "id"))
    counted = cut_lineage(distinct.join(members.select("id", "component"), "id", "left").join(count_links(members, similarity), "id", "left").select(
        "v", F.coalesce("component", "id").alias("component_id"), (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links")
    ))
    return rows.join(counted, "v", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col(id_col) == F.col("component_id"))
