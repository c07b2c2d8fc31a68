"""Phrases whose words occur together more often than apart.

Words that are frequent enough get dense ids, and every text becomes runs of
them. Sequences of ids are counted in counting quotient filters: each task fills
filters for ranges of the permuted numbers, and the filters of a range are merged
across tasks. Pairs are counted first. Longer sequences count only if all their
pairs can be frequent, which a bitmap of fixed size tells; pairs that it takes for
frequent by mistake cost time, never a phrase.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thali.llm import quotient_filter
from thali.llm.leaders import first_rows
from thali.llm.quotient_filter import Packing
from thali.operators.keys import assign_surrogate_keys
from thali.operators.sized_join import sized_join
from thali.session import cut_lineage, estimated_bytes

_BREAK = rb".,;:!?\n-\r"
_WORDS = re.compile(rb"[^ \t" + _BREAK + rb"]+")
_TOKENS = re.compile(rb"[^ \t" + _BREAK + rb"]+|[" + _BREAK + rb"]+")
#: Large texts are cut after a word.
_BLOCKS = re.compile(rb"(?s).{1,1000000}[^ \t" + _BREAK + rb"]*+")

#: Distinct words held by a task, sequences held by a task, sequences in a range of filters.
WORDS_HELD, SEQUENCES_HELD, RANGE_ENTRIES = 500_000, 1 << 22, 1 << 20
#: Largest vocabulary that every task gets whole, in bytes; tokens that are grouped again beyond it.
VOCABULARY_BYTES, PART_TOKENS = 16 << 20, 1 << 13
#: Bits that tell frequent pairs: 16 MB.
PAIR_BITS = 27


def count_words(texts: DataFrame) -> DataFrame:
    """``n`` of every ``word`` by ``lang``, and with word NULL of all words, of rows (``lang``, ``text`` binary)."""

    def rows(counts: dict[str, Counter]) -> pd.DataFrame:
        totals = [(lang, None, sum(c.values())) for lang, c in counts.items()]
        return pd.DataFrame([(lang, w, n) for lang, c in counts.items() for w, n in c.items()] + totals, columns=["lang", "word", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for block in _BLOCKS.findall(text):
                    counts.setdefault(lang, Counter()).update(_WORDS.findall(block.lower()))
                if sum(map(len, counts.values())) > WORDS_HELD:
                    yield rows(counts)
                    counts = {}
        yield rows(counts)

    return texts.mapInPandas(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def runs(ids: np.ndarray) -> bytes:
    """Ids in runs of two or more, each followed by one 0."""
    there = ids != 0
    beside = np.zeros(len(ids), bool)
    beside[1:] |= there[:-1]
    beside[:-1] |= there[1:]
    there &= beside
    after = np.append(False, there)
    return np.append(np.where(there, ids, 0), 0)[np.append(there, False) | after].astype("<i4").tobytes()


def coded_texts(texts: DataFrame, words: DataFrame, vocabulary_bytes: int = VOCABULARY_BYTES) -> DataFrame:
    """``ids``: the runs of known words of the texts, as ``runs`` writes them.

    A vocabulary of up to ``vocabulary_bytes`` goes to all tasks. With a larger
    one the tokens are joined to it and grouped again, by parts of texts that end
    at a break.
    """
    words = words.select("lang", "word", "id")
    if estimated_bytes(words.select("lang", F.col("word").cast("string"))) <= vocabulary_bytes:
        known: dict[str, dict[bytes, int]] = {}
        for r in words.toLocalIterator():
            known.setdefault(r["lang"], {})[bytes(r["word"])] = r["id"]
        shared = texts.sparkSession.sparkContext.broadcast(known)

        def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for lang, text in zip(batch["lang"], batch["text"]):
                    look = shared.value.get(lang, {}).get
                    blocks = [_TOKENS.findall(b.lower()) for b in _BLOCKS.findall(text)] if len(text) > 1_000_000 else [_TOKENS.findall(text.lower())]
                    out.append(runs(np.concatenate([np.fromiter(map(look, b, repeat(0)), np.int64, len(b)) for b in blocks])))
                yield pd.DataFrame({"ids": out})

        return texts.mapInPandas(code, "ids binary").where(F.length("ids") > 0)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, lang, text in zip(batch["doc"], batch["lang"], batch["text"]):
                part, begun, at = 0, 0, 0
                for block in _BLOCKS.findall(text):
                    tokens, parts = _TOKENS.findall(block.lower()), []
                    for t in tokens:
                        if t[0] in b".,;:!?\n\x0b\x0c\r" and at - begun > PART_TOKENS:
                            part, begun = part + 1, at
                        parts.append(part)
                        at += 1
                    yield pd.DataFrame({"doc": doc, "part": parts, "at": range(at - len(tokens), at), "lang": lang, "word": tokens})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for at, ids in zip(batch["at"], batch["ids"]):
                spread = np.zeros(at[-1] - at[0] + 1, np.int64)
                spread[at - at[0]] = ids
                out.append(runs(spread))
            yield pd.DataFrame({"ids": out})

    tokens = texts.withColumn("doc", F.monotonically_increasing_id()).mapInPandas(split, "doc long, part long, at long, lang string, word binary")
    found = sized_join(tokens, words, ["lang", "word"]).groupBy("doc", "part").agg(F.sort_array(F.collect_list(F.struct("at", "id"))).alias("t"))
    return found.select(F.col("t.at").alias("at"), F.col("t.id").alias("ids")).mapInPandas(join, "ids binary").where(F.length("ids") > 0)


def pair_place(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The bit that stands for a pair of ids."""
    x = (a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ x >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def count_sequences(coded: DataFrame, lengths: list[int], bits: int, total: int, min_count: int, pairs: np.ndarray | None = None) -> DataFrame:
    """(``ids`` array, ``n``) of the sequences of ``lengths`` ids that occur ``min_count`` times or more.

    ``total`` words make so many ranges that the filters of one fit a task.
    ``pairs`` are packed bits, set for pairs that can be frequent.
    """
    packed, slice_ = max(lengths), SEQUENCES_HELD // 4
    packing = Packing(packed, bits)
    widths = packing.limb_widths
    prefix_bits = min((total * len(lengths) // RANGE_ENTRIES).bit_length(), widths[0] - 1)
    shared = coded.sparkSession.sparkContext.broadcast(pairs)

    def sequences(ids: np.ndarray, starts: int) -> list[np.ndarray]:
        """Permuted numbers of the sequences that begin in the first ``starts`` places."""
        ids = np.append(ids, np.zeros(packed, ids.dtype))
        linked = (ids[:-1] != 0) & (ids[1:] != 0)
        if shared.value is not None:
            at = np.flatnonzero(linked)
            place = pair_place(ids[at], ids[at + 1])
            linked[at] = shared.value[place >> 3] >> (place & 7) & 1 == 1
        found = []
        for n in lengths:
            whole = linked[:starts].copy()
            for k in range(1, n - 1):
                whole &= linked[k : starts + k]
            at = np.flatnonzero(whole)
            found.append([ids[at + k] if k < n else np.zeros(len(at), ids.dtype) for k in range(packed)])
        return packing.permute([np.concatenate(x) for x in zip(*found)])

    def filters(limbs: list[np.ndarray], counts: np.ndarray) -> pd.DataFrame:
        prefix = (limbs[0] >> np.uint64(widths[0] - prefix_bits)).astype(np.int64) if prefix_bits else np.zeros(len(counts), np.int64)
        starts = np.append(np.flatnonzero(np.diff(prefix, prepend=-1)), len(prefix))
        return pd.DataFrame([{"range": prefix[a]} | quotient_filter.build([x[a:b] for x in limbs], counts[a:b], widths, prefix_bits) for a, b in zip(starts[:-1], starts[1:])])

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[list[np.ndarray], np.ndarray]] = []
        for batch in batches:
            ids = np.frombuffer(b"".join(batch["ids"]), "<i4")
            for k in range(0, len(ids), slice_):
                held.append(quotient_filter.summed(sequences(ids[k : k + slice_ + packed], min(slice_, len(ids) - k))))
            if sum(len(c) for _, c in held) > SEQUENCES_HELD:
                held = [quotient_filter.merge(held)]
                if len(held[0][1]) > SEQUENCES_HELD // 2:
                    yield filters(*held.pop())
        if held and len((last := quotient_filter.merge(held))[1]):
            yield filters(*last)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        prefix = int(rows["range"].iloc[0])
        limbs, counts = quotient_filter.merge([quotient_filter.entries(r, widths, prefix, prefix_bits) for r in rows.to_dict("records")])
        often = counts >= min_count
        ids = np.stack(packing.restore([x[often] for x in limbs]), axis=1).astype(np.int64)
        return pd.DataFrame({"ids": [x[x > 0] for x in ids], "n": counts[often]})

    return coded.mapInPandas(fill, "range long, " + quotient_filter.COLUMNS).groupBy("range").applyInPandas(merge, "ids array<long>, n long")


def frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """Packed bits that are set for all ``pairs``, whatever their number."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = np.array(batch["ids"].tolist(), np.int64).reshape(-1, 2)
            place = pair_place(ids[:, 0], ids[:, 1])
            yield pd.DataFrame({"byte": place >> 3, "bit": 1 << (place & 7)})

    bits = np.zeros(1 << (PAIR_BITS - 3), np.uint8)
    for r in pairs.select("ids").mapInPandas(places, "byte int, bit int").groupBy("byte").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        bits[r["byte"]] = r["bits"]
    return bits


def best_scores(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` (``ids``, ``a``) with the lowest score of all their cuts, its ``l`` and ``r``, and ``lang`` and ``n``."""
    known = cut_lineage(phrases.union(words.select(F.array("id"), "n")))
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")).select(
        "ids", "a", "k", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")).alias("right"), F.get("ids", F.lit(0)).alias("id")
    )
    cuts = sized_join(cuts, known.select(F.col("ids").alias("left"), F.col("a").alias("l")), ["left"])
    cuts = sized_join(cuts, known.select(F.col("ids").alias("right"), F.col("a").alias("r")), ["right"])
    cuts = sized_join(sized_join(cuts, words.select("id", "lang"), ["id"]), totals, ["lang"])
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    return cuts.withColumn("score", score).groupBy("ids", "a", "lang", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("ids", "a", "lang", "n", "cut.score", "cut.l", "cut.r")


def absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """``ids`` of the ``phrases`` (``ids``, ``a``) that stand inside a longer one with at least ``percent`` of their count."""
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.size("ids") - n + 1), lambda at: F.slice("ids", at, n))))
    inside = phrases.where(F.size("ids") > 2).select("a", F.explode(spans).alias("ids")).groupBy("ids").agg(F.max("a").alias("longer"))
    return phrases.join(inside, "ids").where(F.col("longer") * 100 >= F.col("a") * percent).select("ids")


def mine(texts: DataFrame, text: str | Column = "text", lang: str | Column = "lang", min_count: int = 100, longest: int = 5, top: int = 2000,
         absorb_percent: int = 100, vocabulary_bytes: int = VOCABULARY_BYTES) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Words are what stands between spaces and tabs, with A-Z in lower case; phrases of 2 to
    ``longest`` words don't reach over ``.,;:!?`` or line breaks. ``a`` is how often a
    phrase occurs, at least ``min_count`` times, ``n`` the number of words of
    its language. Of all ways to cut the phrase in two, whose parts occur ``l``
    and ``r`` times, ``score`` is the lowest 1000 * a * n / (l * r), rounded
    down. A phrase is left out if a longer one that contains it occurs at least
    ``absorb_percent`` as often. Equal scores are ordered by ``a``, then by phrase.

    A NULL text has no words, a NULL language is ``und``. Repeated rows count as
    often as they occur. An empty table gives no rows.
    """
    column = lambda c: F.col(c) if isinstance(c, str) else c
    texts = texts.select(F.coalesce(column(lang), F.lit("und")).alias("lang"), column(text).cast("binary").alias("text")).where(F.length("text") > 0)
    counted = cut_lineage(count_words(texts).where(F.col("word").isNull() | (F.col("n") >= min_count)))
    totals = counted.where(F.col("word").isNull()).select("lang", "n")
    words = cut_lineage(assign_surrogate_keys(counted.where(F.col("word").isNotNull()), ["lang", "word"], "id"))
    known, total = (r[0] or 0 for r in (words.agg(F.max("id")).first(), totals.agg(F.sum("n")).first()))
    coded = cut_lineage(coded_texts(texts, words, vocabulary_bytes))
    count = lambda lengths, pairs=None: cut_lineage(count_sequences(coded, lengths, max(1, known.bit_length()), total, min_count, pairs))
    phrases = count([2])
    if longest > 2:
        phrases = phrases.union(count(list(range(3, longest + 1)), frequent_pairs(phrases)))
    phrases = phrases.withColumnRenamed("n", "a")
    scored = cut_lineage(best_scores(phrases, words, totals).join(absorbed(phrases, absorb_percent), "ids", "left_anti"))
    spelled = sized_join(scored.select("ids", F.posexplode("ids").alias("at", "id")), words.select("id", F.col("word").cast("string").alias("word")), ["id"])
    spelled = spelled.groupBy("ids").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    ranked = first_rows(scored.join(spelled, "ids"), "lang", [F.desc("score"), F.desc("a"), F.col("phrase")], top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
