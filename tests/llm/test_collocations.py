"""Phrases against a plain count of all of them, and filters against a counter."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from thali.llm import collocations, quotient_filter


def plain_phrases(rows, min_count, top, percent=100):
    """Every phrase counted in one dictionary."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        inner = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inner[p[i : i + n]] = max(inner[p[i : i + n]], a)
        scored = []
        for p, a in often.items():
            if 100 * inner[p] >= percent * a:
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def made_up_texts():
    rng = np.random.default_rng(5)
    vocabulary = ["the", "New", "york", "of", "États", "x-1", "été", "日本", "a", "B"] + [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(400):
        words = [vocabulary[min(int(k), 309)] for k in rng.zipf(1.4, rng.integers(0, 60)) - 1]
        rows.append((rng.choice(["en", "de"]), "".join(w + str(rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "])) for w in words)))
    return rows + [(None, "New York New York. new york!"), ("en", None), ("en", ""), ("fr", " ,.; "), ("de", "the the the the the the the " * 30)] + rows[:20]


@pytest.mark.parametrize("vocabulary_bytes", [1 << 20, 0])
def test_phrases_equal_a_plain_count(spark, vocabulary_bytes, monkeypatch):
    monkeypatch.setattr(collocations, "PART_TOKENS", 20)
    rows = made_up_texts()
    texts = spark.createDataFrame([(t, l, 1, 2) for l, t in rows], "text string, lang string, n long, id long")
    got = collocations.mine(texts, min_count=3, top=50, vocabulary_bytes=vocabulary_bytes).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, 3, 50)


def test_no_texts_have_no_phrases(spark):
    texts = spark.createDataFrame([], "text string, lang string")
    assert collocations.mine(texts).collect() == []
    assert collocations.mine(spark.createDataFrame([(None, None), ("one two", "en")], "text string, lang string")).collect() == []


@pytest.mark.parametrize("length,bits", [(2, 1), (2, 27), (5, 3), (5, 21), (5, 27), (5, 32)])
def test_filters_give_back_every_sequence_and_count(length, bits):
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, 1 << bits, (300, length))[rng.zipf(1.3, 5000) % 300]
    packing = quotient_filter.Packing(length, bits)
    widths, filters = packing.limb_widths, []
    for part in np.array_split(ids, 3):
        limbs, counts = quotient_filter.summed(packing.permute(list(part.T)))
        filters.append(quotient_filter.entries(quotient_filter.build(limbs, counts, widths, 0), widths, 0, 0))
    limbs, counts = quotient_filter.merge(filters)
    got = dict(zip(map(tuple, np.stack(packing.restore(limbs), 1).tolist()), counts.tolist()))
    assert got == Counter(map(tuple, ids.tolist()))
