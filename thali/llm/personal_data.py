"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written by the book. A character model, trained on
the spans that the patterns find and on other ways to write them, adds what they miss. Texts are
read whole, in overlapping windows; spans of the same kind that meet in two windows become one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thali.llm import tagger
from thali.llm.leaders import first_rows

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: A number that fails from its first digit on fails from all others too, so they are not tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT, _DOT = re.compile(r"@|[(\[{ ]at[)\]} ]"), re.compile(r"[^.]\.[^.]|[(\[{ ]dot[)\]} ]")

#: Other ways to write a span, learnt beside the usual one: replacements by kind.
SPELLINGS = {
    "email": [{"@": " (at) "}, {"@": "[at]", ".": "[dot]"}, {"@": " @ "}],
    "phone": [{"+": ""}, {"+": "00"}, {"+": "", "(": "", ")": ""}],
    "card": [{" ": ".", "-": "."}],
    "ip": [],
}
#: Characters of a training row, of a window and shared by two windows; windows tagged at once.
TRAINED, WINDOW, SHARED, TOGETHER = 96, 256, 32, 512


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether the digits of a span fit its kind, or the signs of an address are there."""
    if kind == "email":
        return bool(_AT.search(text) and _DOT.search(text))
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    parts = re.findall("[0-9]+", text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """What ``[A-Za-z0-9._%+-]+@`` and a domain match, without searching long words again and again."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def pattern_spans(text: str, failed: list | None = None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all matches that pass their check, in order; ``failed`` gets the others."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        for m in pattern.finditer(text):
            if plausible(KINDS[kind], m.group()):
                found.append((m.start(), kind, m.end()))
            elif failed is not None and m.end() - m.start() > 6:
                failed.append((m.start(), kind, m.end()))
    return sorted(found)


def training_rows(texts: DataFrame, text: Column, rows_each: int) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Pieces of texts with their spans: ``rows_each`` around spans of each kind, around numbers that are none and anywhere."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for t in batch["text"]:
                failed: list = []
                found = pattern_spans(t, failed)
                spots = [(k, a, b) for a, k, b in found] + [(4, a, b) for a, _, b in failed] + [(5, len(t) // 2, len(t) // 2)]
                for kind, a, b in spots:
                    start = max(0, a - (a * 7919 + len(t)) % max(1, TRAINED - 16 - min(b - a, TRAINED // 2)))
                    out.append((kind, t[start : start + TRAINED - 16]))
            yield pd.DataFrame(out, columns=["kind", "piece"])

    cut = texts.select(text.alias("text")).where(F.length("text") > 0).mapInPandas(pieces, "kind int, piece string")
    picked = first_rows(cut, "kind", [F.xxhash64("piece"), F.col("piece")], rows_each, "at")
    return [(r["piece"], pattern_spans(r["piece"])) for r in picked.orderBy("kind", "at").collect()]


def respelled(piece: str, spans: list[tuple[int, int, int]], choice: int) -> tuple[str, list[tuple[int, int, int]]]:
    """The piece with its spans written in another way."""
    out, moved, end = "", [], 0
    for a, kind, b in spans:
        if a < end:
            continue
        ways, written = SPELLINGS[KINDS[kind]], piece[a:b]
        for old, new in (ways[choice % len(ways)] if ways else {}).items():
            written = written.replace(old, new)
        out += piece[end:a]
        moved.append((len(out), kind, len(out) + len(written)))
        out, end = out + written, b
    return out + piece[end:], moved


def train(pieces: list[tuple[str, list[tuple[int, int, int]]]], passes: int = 8) -> dict[str, np.ndarray] | None:
    """A tagger for labelled pieces and their other spellings; None if they hold no span."""
    if not any(spans for _, spans in pieces):
        return None
    pieces = pieces + [respelled(p, spans, i) for i, (p, spans) in enumerate(pieces) if spans]
    rows, tags = np.zeros((len(pieces), TRAINED), np.int16), np.zeros((len(pieces), TRAINED), np.int8)
    for i, (piece, spans) in enumerate(pieces):
        known = tagger.symbols(piece)[:TRAINED]
        rows[i, : len(known)] = known
        for a, kind, b in reversed(spans):
            tags[i, a:b] = kind + 1
    return tagger.train(rows, tags, len(KINDS) + 1, passes)


def window_spans(weights: dict[str, np.ndarray], texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of what the tagger marks in the windows of every text."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    rows, where = np.zeros((TOGETHER, WINDOW), np.int16), []

    def tag() -> None:
        scores = tagger.emissions(weights, rows[: len(where)])
        marked = np.flatnonzero(tagger.may_hold_tags(scores, weights["moves"]))
        if len(marked):
            tags = np.pad(tagger.best_tags(scores[:, :, marked], weights["moves"]).T, ((0, 0), (1, 1)))
            row, edge = np.nonzero(np.diff(tags, axis=1))
            for r, a, b in zip(row[:-1], edge[:-1], edge[1:]):
                if kind := tags[r, a + 1]:
                    i, start = where[marked[r]]
                    found[i].append((start + int(a), int(kind) - 1, start + int(b)))
        where.clear()

    for i, text in enumerate(texts):
        known = tagger.symbols(text)
        for start in range(0, max(1, len(known) - SHARED), WINDOW - SHARED):
            part = known[start : start + WINDOW]
            rows[len(where), : len(part)], rows[len(where), len(part) :] = part, 0
            where.append((i, start))
            if len(where) == TOGETHER:
                tag()
    if where:
        tag()
    return found


def reconciled(text: str, base: list[tuple[int, int, int]], marked: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``base`` and those spans of all windows that fit their kind and touch no other, in order."""
    joined: list[list[int]] = []
    for a, kind, b in sorted(marked):
        if joined and joined[-1][1] == kind and a <= joined[-1][2]:
            joined[-1][2] = max(b, joined[-1][2])
        else:
            joined.append([a, kind, b])
    taken, added = sorted(base), []
    for a, kind, b in sorted(joined, key=lambda s: (s[0] - s[2], s)):
        b = a + len(text[a:b].rstrip())
        a = b - len(text[a:b].lstrip())
        if b - a > 6 and plausible(KINDS[kind], text[a:b]) and all(b <= x or y <= a for x, _, y in taken + added):
            added.append((a, kind, b))
    return sorted(taken + added)


def find(texts: DataFrame, text_col: str = "text", rows_each: int = 400) -> DataFrame:
    """``texts`` with ``personal``: an array of (kind, start, end, by_pattern) in the order of the text.

    Places count code points, ``end`` is the first one behind the span. All spans that
    the patterns find are there; spans of different kinds may overlap. The model is fitted to at most
    ``rows_each`` pieces of text around spans of each kind, as many around other numbers
    and as many without any; without spans to learn from, the patterns decide alone.
    A NULL or empty text has no spans. Repeated rows and other columns stay as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    weights = train(training_rows(texts, text, rows_each))

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")
    def spans(batch: pd.Series) -> pd.Series:
        whole = batch.tolist()
        marked = window_spans(weights, whole) if weights else [[] for _ in whole]
        out = []
        for t, found in zip(whole, marked):
            base = pattern_spans(t)
            out.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": (a, k, b) in base} for a, k, b in reconciled(t, base, found)])
        return pd.Series(out)

    return texts.withColumn("personal", spans(text))
