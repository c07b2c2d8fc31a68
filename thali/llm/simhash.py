"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

Fingerprints are 64 bits. Two that differ in at most ``radius`` bits also
differ by at most ``radius`` in the number of bits set, in total and summed over
their four quarters. Distinct fingerprints are therefore ordered by population
count and cut into blocks; only pairs of blocks, and inside them pairs of tiles,
whose population counts come within the radius are compared bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thali.operators.graph import connected_components, spread_labels
from thali.session import cut_lineage

#: Lower-cases A-Z and makes each ASCII white-space character a space.
FOLD = bytes(32 if b in b" \t\n\r\x0b\x0c" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Fingerprints in a tile, and at most (and at least how many blocks) in a block.
TILE, BLOCK_ROWS, MIN_BLOCKS = 512, 500_000, 16


def fingerprint(text: str, words: int = 4, seed: int = 42) -> int:
    """SimHash of ``text``: bit i is set where over half of its shingles' XXH64 hashes have it set.

    Shingles are ``words`` consecutive lower-cased words, repeats included; a
    shorter text is one shingle, a text without words has fingerprint 0.
    """
    folded = re.sub(b"  +", b" ", text.encode("utf-8", "replace").translate(FOLD)).strip()
    if not folded:
        return 0
    spaces = np.flatnonzero(np.frombuffer(folded, np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(folded)]))[words - 1 :]
    if not len(ends):
        ends = np.array([len(folded)])
    counts, n, digest = np.zeros(64, np.int64), len(ends), xxhash.xxh64_intdigest
    for at in range(0, n, 65_280):
        part = zip(starts[at : min(at + 65_280, n)].tolist(), ends[at : at + 65_280].tolist())
        hashes = np.array([digest(folded[a:b], seed) for a, b in part], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for k in range(0, len(bits), 255):  # 255 rows still fit a byte
            counts += np.add.reduce(bits[k : k + 255], axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = 4, seed: int = 42) -> Column:
    """``fingerprint`` of a column, its 64 bits as a signed long; NULL counts as empty."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words, seed) for t in texts], np.uint64).view(np.int64))

    return hashed(F.coalesce(text, F.lit("")))


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices (i, j), tile by tile, of all a[i] and b[j] that differ in at most ``radius`` bits."""

    def tiled(x: np.ndarray):
        quarters = np.bitwise_count(x.view(np.uint16).reshape(-1, 4)).astype(np.int16)
        order = np.lexsort(quarters.T)
        cuts = np.arange(0, len(x), TILE)
        return order, cuts, np.minimum.reduceat(quarters[order], cuts), np.maximum.reduceat(quarters[order], cuts)

    if not len(a) or not len(b):
        return
    (oa, ca, la, ha), (ob, cb, lb, hb) = tiled(a), tiled(b)
    for s, low, high in zip(ca, la, ha):
        gap = np.maximum(0, np.maximum(lb - high, low - hb)).sum(axis=1)
        rows = oa[s : s + TILE]
        for t in cb[gap <= radius]:
            cols = ob[t : t + TILE]
            i, j = np.nonzero(np.bitwise_count(a[rows][:, None] ^ b[cols]) <= radius)
            if len(i):
                yield rows[i], cols[j]


def link_fingerprints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (``a``, ``b``) between rows (``id``, ``fp``) with distinct fingerprints.

    Any two fingerprints within ``radius`` bits are connected by the links;
    pairs that other links already connect within a task are left out, so a
    large group of near copies gives links in proportion to its size. Each task
    compares two blocks of at most about ``BLOCK_ROWS`` fingerprints.
    """
    counted = prints.withColumn("_pop", F.bit_count("fp"))
    sizes = np.zeros(65, np.int64)
    for row in counted.groupBy("_pop").count().collect():  # 65 rows at most
        sizes[row["_pop"]] = row["count"]
    total = int(sizes.sum())
    blocks = max(MIN_BLOCKS, -(-total // BLOCK_ROWS))
    before = np.cumsum(sizes) - sizes
    # Block k holds the fingerprints at the ranks from k/blocks to (k+1)/blocks by population count.
    edges = np.arange(blocks + 1) * total / blocks
    lowest = np.searchsorted(before + sizes, edges[:-1], side="right")
    highest = np.searchsorted(before, edges[1:], side="left") - 1
    near = [[k for k in range(blocks) if max(lowest[k] - highest[b], lowest[b] - highest[k]) <= radius] for b in range(blocks)]
    share = (F.pmod(F.xxhash64("fp"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    start, size = (F.array(*[F.lit(int(x)) for x in v])[F.col("_pop")] for v in (before, sizes))
    block = F.least(F.floor((start + share * size) * blocks / max(total, 1)), F.lit(blocks - 1)).cast("int")
    partners = F.array(*[F.array(*[F.lit(k) for k in v]) for v in near])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, fps, at = rows["id"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), rows["_block"].to_numpy()
        one = np.flatnonzero(at == at.min())
        two = np.flatnonzero(at == at.max())
        if rows["_i"].iloc[0] != rows["_j"].iloc[0] and at.min() == at.max():
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")  # the other block is empty
        labels = np.arange(len(ids))
        for i, j in close_pairs(fps[one], fps[two], radius):
            spread_labels(labels, one[i], two[j])
        linked = np.flatnonzero(labels != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})

    return (
        counted.withColumn("_block", block)
        .withColumn("_other", F.explode(partners[F.col("_block")]))
        .select("id", "fp", "_block", F.least("_block", "_other").alias("_i"), F.greatest("_block", "_other").alias("_j"))
        .groupBy("_i", "_j")
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest id reachable over links, the own one
    included. Equal fingerprints, those of empty texts too, are one node of the
    graph. Repeated rows are kept; an empty table gives no rows.
    """
    hashed = cut_lineage(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), words, seed).alias("fp")))
    first = cut_lineage(hashed.groupBy("fp").agg(F.min("id").alias("id")))
    found = connected_components(link_fingerprints(first, radius), "a", "b")
    groups = cut_lineage(
        first.join(found, first["id"] == found["node"], "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    )
    return hashed.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
