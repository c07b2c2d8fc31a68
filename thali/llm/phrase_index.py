"""Benchmark passages in documents, found with a distributed positional inverted index.

The index has one row per block of documents: the distinct terms of the block
and, for each, the ascending list of positions at which it occurs. It is a table
that can be kept and asked again. A test phrase is looked up in every block by
starting from the positions of its rarest term and keeping those at which the
other terms, rarest first, stand at their own offset. Terms are 64-bit hashes of
whole words, so a false match needs a collision in every word of a phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.session import BROADCAST_LIMIT_BYTES, cut_lineage, scratch_path

#: Words in a block of the index, and phrases that are looked up in it at once.
BLOCK_WORDS, PHRASES_AT_ONCE = 1_000_000, 50_000
#: Bytes of test text whose phrases one task makes.
ITEM_BYTES = 250_000
#: Stands for the id of an item that has none.
NO_ID = -(2**63)
#: Bytes of text whose words are hashed at once.
SEGMENT_BYTES = 4_000_000

PHRASES = "grams binary, lengths binary, items binary"
INDEX = "block long, ids array<long>, words array<long>, terms binary, firsts binary, positions binary"


class WordHasher:
    """64-bit hashes of the words of a text: runs of the given UTF-8 bytes, A-Z lower-cased.

    All bytes of a text are hashed together: a word's hash is the sum of random
    numbers for its bytes times random odd numbers for their places, mixed.
    """

    LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

    def __init__(self, in_word: Iterable[int], seed: int = 20240607):
        numbers = np.random.default_rng(seed)
        self.in_word = np.zeros(256, bool)
        self.in_word[list(in_word)] = True
        self.byte = numbers.integers(1, 2**64, 256, dtype=np.uint64) * self.in_word
        self.place = numbers.integers(0, 2**63, 65_536, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def hashes(self, text: str) -> np.ndarray:
        data = text.encode("utf-8", "replace").translate(self.LOWER)
        found, at = [], 0
        while at < len(data):
            end = min(at + SEGMENT_BYTES, len(data))
            while end < len(data) and self.in_word[data[end]]:
                end += 1
            part = np.frombuffer(data, np.uint8, end - at, at)
            edge = np.diff(self.in_word[part].astype(np.int8), prepend=0, append=0)
            starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            if len(starts):
                place = np.arange(starts[0], len(part)) - np.repeat(starts, np.diff(starts, append=len(part)))
                h = np.add.reduceat(self.byte[part[starts[0] :]] * self.place[place & 0xFFFF], starts - starts[0])
                h += (ends - starts).astype(np.uint64)
                h ^= h >> np.uint64(32)
                found.append(h * np.uint64(0x9E3779B97F4A7C15))
            at = end
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


#: Words are runs of 0-9, a-z and non-ASCII characters.
term_hashes = WordHasher(b for b in range(256) if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128).hashes


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of all documents to the table at ``path`` (new) and return that table.

    NULL and empty texts are documents without words; repeated rows are separate
    documents. No shuffle: every task indexes the documents it reads.
    """

    def rows(ids: list, hashes: list[np.ndarray], block: int) -> pd.DataFrame:
        all_ = np.concatenate(hashes)
        order = np.argsort(all_, kind="stable")
        terms, firsts = np.unique(all_[order], return_index=True)
        return pd.DataFrame([{
            "block": block, "ids": ids, "words": [len(h) for h in hashes], "terms": terms.tobytes(),
            "firsts": firsts.astype("<u4").tobytes(), "positions": order.astype("<u4").tobytes(),
        }])

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, ids, hashes, size = TaskContext.get().partitionId() << 24, [], [], 0
        for batch in batches:
            for id_, text in zip(batch["id"].tolist(), batch["text"].tolist()):
                ids.append(id_)
                hashes.append(term_hashes(text))
                size += len(hashes[-1])
                if size >= BLOCK_WORDS or len(ids) >= BLOCK_WORDS:
                    yield rows(ids, hashes, block)
                    block, ids, hashes, size = block + 1, [], [], 0
        if ids:
            yield rows(ids, hashes, block)

    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    read.mapInPandas(index, INDEX).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(INDEX).parquet(path)


def phrases_of(items: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """All windows of the test items, made by the executors, in rows of at most ``PHRASES_AT_ONCE``.

    A window is ``words`` consecutive words; a shorter item is one window, one
    without words has none. ``grams`` has ``words`` terms for each window,
    ``lengths`` how many of them count, and ``items`` the id of its item.
    """
    read = items.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = read.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = F.lit(1 + size // ITEM_BYTES)

    def windows(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        """Item ids and some of their different windows."""
        for id_, text in zip(rows["id"].tolist(), rows["text"].tolist()):
            h = term_hashes(text)
            if len(h):
                every = np.lib.stride_tricks.sliding_window_view(h, min(words, len(h)))
                for at in range(0, len(every), PHRASES_AT_ONCE):
                    yield id_, np.unique(every[at : at + PHRASES_AT_ONCE], axis=0)

    def pack(found: list[tuple[int, np.ndarray]]) -> dict[str, bytes]:
        grams = np.concatenate([np.pad(w, ((0, 0), (0, words - w.shape[1]))) for _, w in found])
        repeated = lambda values: np.repeat(np.array(values, "<i8"), [len(w) for _, w in found]).tobytes()
        return {"grams": grams.astype("<u8").tobytes(), "lengths": repeated([w.shape[1] for _, w in found]), "items": repeated([i for i, _ in found])}

    def make(rows: pd.DataFrame) -> pd.DataFrame:
        packed, group, n = [], [], 0
        for id_, some in windows(rows):
            if n + len(some) > PHRASES_AT_ONCE:
                packed.append(pack(group))
                group, n = [], 0
            group.append((id_, some))
            n += len(some)
        if group:
            packed.append(pack(group))
        return pd.DataFrame(packed, columns=["grams", "lengths", "items"])

    return cut_lineage(read.groupBy(F.pmod(F.xxhash64("id", "text"), groups)).applyInPandas(make, PHRASES))


def occurrences(terms: np.ndarray, firsts: np.ndarray, positions: np.ndarray, grams: np.ndarray, lengths: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, position) of every occurrence in one block.

    With ``slack`` above 0 each term may stand up to that many words away from
    its own offset, counted from the phrase's rarest term.
    """
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(grams):
        return nothing
    sizes = np.diff(firsts, append=len(positions))
    used = np.arange(grams.shape[1]) < lengths[:, None]
    term = np.minimum(np.searchsorted(terms, grams), len(terms) - 1)
    phrase = np.flatnonzero(((terms[term] == grams) | ~used).all(axis=1))  # all terms occur in the block
    if not len(phrase):
        return nothing
    term, used = term[phrase], used[phrase]
    rarity = np.argsort(np.where(used, sizes[term], np.iinfo(np.int64).max), axis=1, kind="stable")
    key = (np.repeat(np.arange(len(terms)), sizes) << 32) + positions  # ascending: by term, then position
    rarest = rarity[:, 0]
    anchor = term[np.arange(len(phrase)), rarest]
    n = sizes[anchor]
    row = np.repeat(np.arange(len(phrase)), n)
    at = positions[np.repeat(firsts[anchor] - (np.cumsum(n) - n), n) + np.arange(n.sum())] - rarest[row]
    for k in range(1, grams.shape[1]):
        more = used[row, rarity[row, k]]
        offset = rarity[row, k]
        place = at + offset
        wanted = (term[row, offset] << 32) + np.maximum(place - slack, 0)
        i = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
        there = (key[i] >= wanted) & (key[i] <= (term[row, offset] << 32) + place + slack) & (place + slack >= 0)
        keep = there | ~more
        row, at = row[keep], at[keep]
    return phrase[row], at


def spans_in(block: tuple, phrases: tuple[np.ndarray, np.ndarray, np.ndarray], slack: int) -> pd.DataFrame | None:
    """``nth``, ``item_id`` and ``spans`` of the documents of one block that hold any of the phrases."""
    grams, lengths, ids = phrases
    positions = np.frombuffer(block.positions, "<u4").astype(np.int64)
    phrase, at = occurrences(np.frombuffer(block.terms, "<u8"), np.frombuffer(block.firsts, "<u4").astype(np.int64), positions, grams, lengths, slack)
    sizes = np.asarray(block.words, dtype=np.int64)
    ends = np.cumsum(sizes)
    doc, last = np.searchsorted(ends, at, side="right"), at + lengths[phrase] - 1
    inside = (at >= 0) & (last < ends[np.minimum(doc, len(ends) - 1)])
    start = at - (ends - sizes)[np.minimum(doc, len(ends) - 1)]
    hits = pd.DataFrame({"nth": doc, "item_id": ids[phrase], "first": start, "last": start + lengths[phrase] - 1})[inside]
    if not len(hits):
        return None
    hits = hits.sort_values(["nth", "item_id", "first"])
    # Windows that overlap or touch become one span.
    reach = hits.groupby(["nth", "item_id"])["last"].cummax()
    new = (hits["first"] > reach.groupby([hits["nth"], hits["item_id"]]).shift(fill_value=-2) + 1).cumsum()
    spans = hits.groupby(["nth", "item_id", new.rename("span")], sort=True).agg({"first": "min", "last": "max"}).reset_index()
    spans["spans"] = [{"first": f, "last": e} for f, e in zip(spans["first"].tolist(), spans["last"].tolist())]
    return spans.groupby(["nth", "item_id"])["spans"].agg(list).reset_index()


def find_passages(index: DataFrame, items: DataFrame, words: int = 10, slack: int = 0, item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents and the test items of which they hold a passage of ``words`` words.

    One row per document and item: ``block``, ``nth`` (the document's place in
    its block), ``item_id`` and ``spans``, the first and last word of each
    passage found. Items without id share a row whose ``item_id`` is NULL. The
    test set meets every block of the index in rows of many phrases; these are
    broadcast if they were measured to be small.
    """
    phrases = phrases_of(items, words, item_id, item_text)
    size = phrases.agg(F.coalesce(F.sum(F.octet_length("grams") + F.octet_length("lengths") + F.octet_length("items")), F.lit(0))).first()[0]

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                found = spans_in(b, (np.frombuffer(b.grams, "<u8").reshape(-1, words), np.frombuffer(b.lengths, "<i8"), np.frombuffer(b.items, "<i8")), slack)
                if found is not None:
                    found.insert(0, "block", b.block)
                    yield found

    met = index.drop("ids").crossJoin(F.broadcast(phrases) if size <= BROADCAST_LIMIT_BYTES else phrases)
    found = met.mapInPandas(match, "block long, nth long, item_id long, spans array<struct<first:long,last:long>>")
    return found.withColumn("item_id", F.nullif("item_id", F.lit(NO_ID)))


def contamination(docs: DataFrame, benchmark: DataFrame, words: int = 10, index_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit`` (words inside a passage that
    a test item also has), ``item_ids`` (those items, as sorted text) and ``contaminated``.

    A document without words, and every document if the benchmark is empty, is
    clean. Passages of an item without id count, but name no item.
    """
    index = build_index(docs, index_path or scratch_path(docs.sparkSession, "phrase-index"), id_col, text_col)
    hits = find_passages(index, benchmark, words)
    union = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("to")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(s["to"], x["first"] - 1))).alias("n"), F.greatest(s["to"], x["last"]).alias("to")
        ),
        lambda s: s["n"],
    )
    by_doc = hits.groupBy("block", "nth").agg(union.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    all_docs = index.select("block", F.posexplode(F.arrays_zip("ids", "words")).alias("nth", "d")).select(
        "block", F.col("nth").cast("long").alias("nth"), F.col("d.ids").alias(id_col), F.col("d.words").alias("n_words")
    )
    return all_docs.join(by_doc, ["block", "nth"], "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
