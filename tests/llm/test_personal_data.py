"""Patterns against plain regular expressions, the tagger against held-out rows. All addresses and numbers are made up."""

import re

import numpy as np

from thali.llm import personal_data, tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN.values()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c.isascii() and c.isdigit()]
            luhn = sum(d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(reversed(digits)))
            fits = [True, kind == 1 and all(int(p) <= 255 for p in m.group().split(".")), 14 <= len(digits) <= 19 and luhn % 10 == 0, 10 <= len(digits) <= 15]
            if fits[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_patterns_equal_plain_expressions():
    rng = np.random.default_rng(2)
    for alphabet in ("ab@.-_", "012.+", "1234 -+().", "a1@. é", "0123456789 -"):
        for _ in range(3000):
            text = "".join(rng.choice(list(alphabet), rng.integers(0, 40)))
            assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_long_words_take_no_long_time():
    for text in ("a" * 300_000, "1" * 300_000, "@" * 100_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000, "+1 " + " " * 300_000):
        personal_data.pattern_spans(text)


def made_up_text(rng):
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    words = lambda: " ".join("".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(rng.integers(3, 12)))
    forms = [lambda: f"{words().split()[0]}.{digits(2)}@mail{digits(1)}.example.com", lambda: ".".join(map(str, rng.integers(0, 256, 4))), lambda: f"+1 ({digits(3)}) 555-{digits(4)}", lambda: digits(9), words]
    return " ".join(f"{words()} {forms[rng.integers(5)]()}" for _ in range(rng.integers(1, 6))) + "."


def test_tagger_finds_held_out_spans_and_other_spellings(spark):
    rng = np.random.default_rng(4)
    texts = [made_up_text(rng) for _ in range(900)]
    learnt = spark.createDataFrame([(t,) for t in texts[:600]], "text string")
    weights = personal_data.train(personal_data.training_rows(learnt, learnt["text"], 200), passes=10)
    held_out = texts[600:]
    right = known = given = 0
    for text, marked in zip(held_out, personal_data.window_spans(weights, held_out)):
        base, found = personal_data.pattern_spans(text), personal_data.reconciled(text, [], marked)
        right, known, given = right + len(set(base) & set(found)), known + len(base), given + len(found)
    assert right / known > 0.9 and right / given > 0.9
    text = "eteo nishe call 1 (843) 555-4223 rather, or tell anne.12[at]mail3[dot]example[dot]com aldo"
    assert {k for _, k, _ in personal_data.reconciled(text, [], personal_data.window_spans(weights, [text])[0])} == {0, 3}


def test_rows_stay_and_odd_texts_have_no_spans(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "mail a.b@example.com", "x"), (3, "mail a.b@example.com", "x"), (4, "é 日本 10.0.0.1 " + "no data here " * 300 + "10.0.0.2", None)]
    got = personal_data.find(spark.createDataFrame(rows, "doc_id long, text string, kind string")).collect()
    assert [(r.doc_id, r.kind) for r in got] == [(i, k) for i, _, k in rows]
    spans = [[(s.kind, s.start, s.end) for s in r.personal if s.by_pattern] for r in got]
    assert spans == [[], [], [("email", 5, 20)], [("email", 5, 20)], [("ip", 5, 13), ("ip", 3914, 3922)]]
    assert personal_data.find(spark.createDataFrame([], "text string")).collect() == []


def test_best_tags_equal_all_ways():
    from itertools import product

    rng = np.random.default_rng(0)
    scores, moves = rng.standard_normal((5, 3, 4)), rng.standard_normal((3, 3))
    for row in range(4):
        value = lambda y: sum(scores[t, k, row] for t, k in enumerate(y)) + sum(moves[a, b] for a, b in zip(y, y[1:]))
        assert tuple(tagger.best_tags(scores, moves)[:, row]) == max(product(range(3), repeat=5), key=value)
