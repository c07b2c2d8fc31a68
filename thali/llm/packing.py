"""Best-fit packing of tokenised documents into sequences of fixed length.

The number of pieces per length is all that planning needs, and it has at most
``capacity`` entries however many documents there are. Over this histogram a
configuration linear program (which combinations of lengths to use, and how
often) is solved by multiplicative weights: every length has a price, a
knapsack dynamic program finds the combinations of highest price, and lengths
that they serve become cheaper. Only combinations that fill a sequence but for a
stated gap are used, so the program's part is within that gap of the fewest
sequences possible. The solution is rounded down, and what is left is packed
best-fit, longest first. Executors then place every piece by its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from thali.llm.subwords import default_tokenizer, encoder, slices
from thali.session import cut_lineage

#: Groups into which the pieces of one length are dealt to be numbered.
SALTS = 128
#: Share of a sequence that a combination of the linear program may leave empty.
GAP = 0.001

PIECES = T.ArrayType(
    T.StructType([
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ])
)


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens: all full but the first, which may be shorter."""
    first = n - (max(1, -(-n // capacity)) - 1) * capacity
    return [(0, first)] + [(s, capacity) for s in range(first, n, capacity)]


def tokenised_pieces(docs: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids and then ``end_id``; a NULL text is empty and
    gives one piece that holds ``end_id`` alone.
    """
    path = tokenizer or default_tokenizer()
    last = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf(PIECES)
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = encoder(path)
        for texts in batches:
            out = []
            for group in slices(texts.tolist()):
                for ids in enc.encode_all(group):
                    ids += last
                    out.append([
                        {"piece": k, "start": s, "length": n, "ids_crc32": zlib.crc32(ids[4 * s : 4 * (s + n)])}
                        for k, (s, n) in enumerate(cut(len(ids) // 4, capacity))
                    ])
            yield pd.Series(out, dtype=object)

    return docs.select(F.col(id_col), F.inline(split(F.coalesce(F.col(text_col), F.lit("")))))


# --- planning on the histogram ----------------------------------------------------------------

Pattern = tuple[tuple[int, int], ...]  # (length, pieces of it) of one sequence, longest first


def knapsack(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``capacity`` the highest total price of ``lengths`` (ascending) that fit,
    and the place of one of them, or -1 where the last token stays empty."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        best[c] = best[c - 1]
        if k := fitting[c]:
            total = prices[:k] + best[c - lengths[:k]]
            j = int(total.argmax())
            if total[j] > best[c]:
                best[c], taken[c] = total[j], j
    return best, taken


def combinations(prices: np.ndarray, lengths: np.ndarray, capacity: int, tolerance: float = 0.01) -> Iterator[dict[int, int]]:
    """For each length the combination of highest price that holds it, as places in ``lengths`` and
    numbers of pieces. The dearest come first, and none is cheaper than they by more than ``tolerance``."""
    best, taken = knapsack(prices, lengths, capacity)
    value = prices + best[capacity - lengths]
    for first in np.argsort(-value, kind="stable").tolist():
        if value[first] < (1 - tolerance) * value.max():
            return
        found: dict[int, int] = defaultdict(int)
        found[first], c = 1, capacity - int(lengths[first])
        while c > 0:
            if taken[c] < 0:
                c -= 1
            else:
                found[int(taken[c])] += 1
                c -= int(lengths[taken[c]])
        yield found


def solve_configurations(counts: dict[int, int], capacity: int, gap: float = GAP, step: float = 0.5, rate: float = 0.02) -> list[tuple[Pattern, float]]:
    """A fractional solution of the configuration linear program, for as many pieces as fill sequences but for ``gap``.

    Prices start near the share of a sequence that a length fills, the optimum
    where sequences can be filled to the brim; long pieces cost slightly more,
    so that short ones are kept to fill the last gaps. A combination is used for
    the fraction ``step`` of what its scarcest length still allows, or for all of
    it once that is little, and each length it serves is made cheaper by a factor
    exponential in the share served. The program ends when no combination is
    left that fills a sequence.
    """
    lengths = np.array(sorted(counts), dtype=np.int64)
    wanted = np.array([counts[int(x)] for x in lengths], dtype=float)
    left, prices = wanted.copy(), (lengths / capacity) ** 1.01
    found: dict[Pattern, float] = defaultdict(float)
    used = True
    while used:
        used = False
        live = np.flatnonzero(left >= 1)
        for config in combinations(prices[live], lengths[live], capacity) if len(live) else ():
            at, n = live[list(config)], np.array(list(config.values()))
            most = (left[at] / n).min()
            if most < 1 or capacity - lengths[at] @ n > gap * capacity:
                continue
            times = np.floor(most) if most < 2 * capacity else step * most
            left[at] -= n * times
            prices[at] *= np.exp(-rate * n * times / wanted[at])
            found[tuple(sorted(zip(lengths[at].tolist(), n.tolist()), reverse=True))] += times
            used = True
    return list(found.items())


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing on a histogram: sequences with equal contents are handled as one group."""
    open_: dict[int, dict[Pattern, int]] = defaultdict(dict)  # by room left

    def put(room: int, pattern: Pattern, n: int) -> None:
        open_[room][pattern] = open_[room].get(pattern, 0) + n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, groups in open_.items() if r >= length and groups), default=None)
            if room is None:
                each = capacity // length
                full, odd = divmod(left, each)
                if full:
                    put(capacity - each * length, ((length, each),), full)
                if odd:
                    put(capacity - odd * length, ((length, odd),), 1)
                break
            pattern, n = open_[room].popitem()
            each = min(room // length, left)
            use = min(n, left // each)
            if use < n:
                put(room, pattern, n - use)
            put(room - each * length, (*pattern, (length, each)), use)
            left -= use * each
    return [(p, n) for groups in open_.values() for p, n in groups.items()]


def plan(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences follow each; together they hold exactly ``counts``."""
    left, chosen = dict(counts), []
    for pattern, times in solve_configurations(counts, capacity):
        whole = min(int(times + 1e-6), *(left[x] // n for x, n in pattern))
        if whole:
            chosen.append((pattern, whole))
            for x, n in pattern:
                left[x] -= n * whole
    return chosen + best_fit({x: n for x, n in left.items() if n}, capacity)


@dataclass(frozen=True)
class Slots:
    """Where the pieces of each length go, by rank: one entry per run of equal sequences.

    Its size follows the number of patterns, which the capacity bounds.
    """

    key: np.ndarray  # length and first rank of the run, ascending
    first_rank: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray

    @staticmethod
    def of(patterns: list[tuple[Pattern, int]]) -> Slots:
        rank: dict[int, int] = defaultdict(int)
        rows, sequence = [], 0
        for pattern, times in patterns:
            offset = 0
            for length, n in pattern:
                rows.append((length, rank[length], sequence, n, offset))
                rank[length] += n * times
                offset += n * length
            sequence += times
        rows.sort()
        length, first, seq, per, off = np.array(rows, dtype=np.int64).reshape(-1, 5).T
        return Slots(length * 2**48 + first, first, seq, per, off)

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        i = np.searchsorted(self.key, length * 2**48 + rank, side="right") - 1
        nth = rank - self.first_rank[i]
        return self.first_sequence[i] + nth // self.per_sequence[i], self.offset[i] + nth % self.per_sequence[i] * length


def pack(pieces: DataFrame, capacity: int = 2048, order_cols: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every piece is placed once, sequences have no gaps, and repeated rows are
    placed each. The pieces are stored once, as ranks must not change between
    planning and placing. Pieces of one length are numbered in ``SALTS`` groups,
    so no task gets all rows of a common length. An empty table stays empty.
    """
    order = [F.col(c) for c in order_cols]
    salted = cut_lineage(pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(SALTS)).cast("int")))
    totals = np.zeros((capacity + 1, SALTS), dtype=np.int64)
    for row in salted.groupBy("length", "_salt").count().collect():  # at most capacity x SALTS rows
        totals[row["length"], row["_salt"]] = row["count"]
    before = np.cumsum(totals, axis=1) - totals
    counts = {int(x): int(n) for x, n in enumerate(totals.sum(axis=1)) if n}
    slots = Slots.of(plan(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, salt: pd.Series, nth: pd.Series) -> pd.DataFrame:
        n = length.to_numpy()
        sequence, offset = slots.place(n, before[n, salt.to_numpy()] + nth.to_numpy() - 1)
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    group = Window.partitionBy("length", "_salt").orderBy(*order)
    return (
        salted.withColumn("_place", place("length", "_salt", F.row_number().over(group)))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and pack them: one row per piece with its place.

    Columns: id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``.
    """
    return pack(tokenised_pieces(docs, capacity, end_id, tokenizer, id_col, text_col), capacity, (id_col, "piece"))
