"""Token counts, packing, fingerprints, languages, passages and scores on small odd tables.

All texts here are made up for the tests.
"""

import collections
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from thali.llm import language_id, lm_score, packing, phrase_index, simhash, token_counts
from thali.llm.subwords import Encoder, default_tokenizer

WORDS = "the river runs past an old mill where people sold bread and wool until late in autumn".split()
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, length long, id string, block int, n_tokens string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(n))


TEXTS = [
    None, "", " ", "\t\n", "A", "Hello  World", "hello\tworld", "x" * 3000, "日本語 の テキスト", "foo <|endoftext|> bar", "12 34 !!", "!!! ???",
    "naïve café", "\x1codd\x85space　wide", prose(1, 40), prose(1, 40), prose(1, 40).upper(), prose(2, 12_000), prose(3, 9), prose(3, 3), "don't we'll I've",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows and columns named like the operators' own."""
    rows = [(i, t, "en", 7, "x", 3, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[14]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def library():
    return Encoder(default_tokenizer()).library


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_library(library):
    enc, pick = Encoder(default_tokenizer(), remembered=50), random.Random(4)
    parts = ["a", "b ", " ", "\n", "é", "1", "'s", ".", "　", "<|endoftext|>", "\x1c", "中", "the "]
    texts = [t or "" for t in TEXTS] + ["".join(pick.choice(parts) for _ in range(pick.randint(0, 50))) for _ in range(500)]
    want = [np.array(ids_of(library, t), "<u4").tobytes() for t in texts]
    assert enc.encode(texts) == want
    for chunk, overlap in ((40, 4), (64, 16)):  # overlaps without a common boundary are widened
        assert [b"".join(enc.pieces(t, chunk, overlap)) for t in texts] == want


def test_token_counts(spark, docs, library):
    got = sorted(tuple(r) for r in token_counts.count_tokens(docs, limit=1000).collect())
    want = [(i, len((t or "").encode()), len(ids_of(library, t))) for i, t in enumerate(TEXTS)]
    want = sorted((*w, w[2] > 1000) for w in want + [want[14]])
    assert got == want
    assert token_counts.count_tokens(docs.limit(0)).collect() == []


def test_packing_is_gapless_and_complete(docs, library):
    rows = packing.pack_documents(docs, capacity=256).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array([*ids_of(library, text), 0], "<u4")
        assert sum(r.length for r in by_doc[i]) == len(ids) * (1 + (i == 14))
        for r in by_doc[i]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
            assert r.length == 256 or r.piece == 0
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(docs.limit(0)).collect() == []


def test_plan_uses_few_sequences():
    pick = random.Random(8)
    for counts in ({700: 300, 674: 300, 337: 600}, dict(collections.Counter(pick.randint(1, 2048) for _ in range(5000))), {2048: 3}, {1: 5}):
        used = collections.Counter()
        patterns = packing.plan(counts, 2048)
        for pattern, n in patterns:
            assert sum(x * k for x, k in pattern) <= 2048
            for x, k in pattern:
                used[x] += k * n
        assert used == collections.Counter(counts)
        least = -(-sum(x * n for x, n in counts.items()) // 2048)
        assert sum(n for _, n in patterns) <= max(least + 1, 1.02 * least)


def test_program_places_most_pieces_of_a_large_corpus():
    """With many pieces of every length the program alone comes within its gap of the fewest sequences."""
    pick = random.Random(9)
    counts = collections.Counter(min(2048, int(pick.expovariate(1 / 700)) + 1) for _ in range(60_000))
    solved = packing.solve_configurations(counts, 2048)
    assert all(sum(x * k for x, k in pattern) >= (1 - packing.GAP) * 2048 for pattern, _ in solved)
    assert sum(int(times) * k for pattern, times in solved for _, k in pattern) > 0.75 * sum(counts.values())
    assert sum(n for _, n in packing.plan(counts, 2048)) <= 1.0005 * sum(x * n for x, n in counts.items()) / 2048 + 1


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_simhash_groups_equal_brute_force(spark, docs):
    prints = [plain_fingerprint(t) for t in TEXTS]
    links = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = {(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, groups_of(len(prints), links)))}
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 1 and {tuple(r) for r in rows} == want
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_chains_of_fingerprints_join_across_blocks(spark):
    pick = random.Random(3)
    prints = [pick.getrandbits(64) for _ in range(300)]
    for _ in range(300):  # chains whose ends are far apart
        p = prints[-1] if pick.random() < 0.7 else pick.getrandbits(64)
        for b in pick.sample(range(64), 4):
            p ^= 1 << b
        prints.append(p)
    prints = list(dict.fromkeys(prints))
    links = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    table = spark.createDataFrame([(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)], "id long, fp long")
    found = {r.node: r.component for r in simhash.connected_components(simhash.link_fingerprints(table, 4), "a", "b").collect()}
    assert [found.get(i, i) for i in range(len(prints))] == groups_of(len(prints), links)


def test_passages_equal_brute_force(spark, docs):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    items = {10: prose(1, 40)[30:150], 9: prose(2, 500), 100: "hello WORLD", 7: None, 8: "?!", 11: prose(3, 9), 12: prose(77, 30)}
    benchmark = spark.createDataFrame([*items.items(), (10, items[10]), (None, "hello")], "item_id long, text string")
    want = []
    for i, t in enumerate(TEXTS):
        words, hit, found = split(t), set(), set()
        for item, text in items.items():
            w = split(text)
            n = min(10, len(w))
            windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(str(item))
        want.append((i, len(words), len(hit), sorted(found), bool(hit)))
    got = phrase_index.contamination(docs, benchmark).collect()
    assert sorted(tuple(r) for r in got) == sorted(want + [want[14]])
    assert not any(r.contaminated for r in phrase_index.contamination(docs, benchmark.limit(0)).collect())
    assert phrase_index.contamination(docs.limit(0), benchmark).collect() == []


def test_large_test_sets_meet_the_index_in_parts(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(i, prose(i % 5, 60)) for i in range(12)] + [(None, prose(1, 60))], "item_id long, text string")
    whole = sorted(map(tuple, phrase_index.contamination(docs, benchmark).collect()))
    monkeypatch.setattr(phrase_index, "ITEM_BYTES", 500)
    monkeypatch.setattr(phrase_index, "BROADCAST_LIMIT_BYTES", 0)
    assert sorted(map(tuple, phrase_index.contamination(docs, benchmark).collect())) == whole
    assert any(r[4] for r in whole)


def test_items_without_id_count_but_are_not_named(spark):
    docs = spark.createDataFrame([(1, "a made up passage")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "made up")], "item_id long, text string")
    assert [tuple(r) for r in phrase_index.contamination(docs, items).collect()] == [(1, 4, 2, [], True)]


def test_proximity_matches_allow_shifted_words(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two big three four"), (2, "four three two one")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "one two three four")], "item_id long, text string")
    index = phrase_index.build_index(docs, str(tmp_path / "index"))
    assert phrase_index.find_passages(index, items, words=4).count() == 0
    assert [r.item_id for r in phrase_index.find_passages(index, items, words=4, slack=1).collect()] == [5]


SPEECH = {
    "en": "the and of to in is that it was for with as his on be at by had not are but from or have an they which one were".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se le ce il sont avec mais été".split(),
}


def test_languages_of_held_out_texts(spark):
    pick = random.Random(6)
    rows = [(i, " ".join(pick.choices(SPEECH[k], k=pick.randint(4, 60))), k) for i, k in enumerate(list(SPEECH) * 120)]
    rows += [(1000, None, "en"), (1001, "", "en"), (1002, "123 !?", "de"), (1003, "the and that was for his", None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify(docs, F.col("doc_id") % 4 == 2).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    found = {r.doc_id: r.lang_pred for r in got}
    assert [found[i] for i in range(1000, 1004)] == ["und", "und", "und", "en"]
    held = [r for r in got if r.held_out and r.doc_id < 1000]
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in held]) > 0.95
    unknown = language_id.identify(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(False))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}
    assert language_id.identify(docs.limit(0), F.lit(False)).collect() == []


def test_unigram_scores_equal_a_plain_count(docs):
    held = lambda i: i % 5 == 1
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None]
    counts = collections.Counter(w for i, t in enumerate([*TEXTS, ""]) for w in split(TEXTS[14] if i == len(TEXTS) else t) if i == len(TEXTS) or not held(i))
    n, v = sum(counts.values()), len(counts)
    got = lm_score.score_documents(docs, F.col("doc_id") % 5 == 1).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        tokens = split(TEXTS[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens))
        assert r.score < 0 and math.isfinite(r.score)


def test_attention_gradients_and_probabilities():
    pick = np.random.default_rng(1)
    counts = pick.integers(0, 50, 400)
    vocabulary = lm_score.Vocabulary(counts)
    weights = lm_score.initial_weights(vocabulary, pick.integers(0, 5, (lm_score.CLASSES,) * 2).astype(float))
    rows = pick.integers(0, lm_score.CLASSES, (3, lm_score.SPAN + 1))
    loss = lambda w: -np.log(lm_score.probabilities(w, rows[:, :-1])[np.arange(3 * lm_score.STRIDE), rows[:, lm_score.CONTEXT :].ravel()]).mean()
    wide = {k: x.astype(np.float64) for k, x in weights.items()}
    for name, g in lm_score.gradients(wide, rows[:, :-1], rows[:, lm_score.CONTEXT :]).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        up, down = ({k: x.copy() for k, x in wide.items()} for _ in range(2))
        up[name][at] += 1e-4
        down[name][at] -= 1e-4
        assert (loss(up) - loss(down)) / 2e-4 == pytest.approx(g[at], rel=1e-2), name
    shares = np.bincount(vocabulary.class_of, 10.0 ** vocabulary.share.astype(float))
    assert shares[shares > 0] == pytest.approx(1)


def test_attention_model_learns_all_of_a_long_text(spark, tmp_path):
    words = [a + b for a in "bcdfghklmnprst" for b in ("at", "in", "on", "ed", "us", "ing", "er")]
    random.Random(4).shuffle(words)
    text = " ".join(words * 60)  # each word has one successor
    rows = spark.createDataFrame([(1, False, text)], "id long, held_out boolean, text string")
    enc = Encoder(default_tokenizer())
    weights, vocabulary = lm_score.fit(lm_score.text_blocks(rows, str(tmp_path / "blocks"), default_tokenizer()), len(enc.n_bytes))
    ids = np.frombuffer(enc.encode_all([" ".join(words)])[0], "<u4")
    logs = next(lm_score.subword_logs(weights, vocabulary, [ids]))
    assert logs[:-1].mean() > -0.5


def test_unseen_words_are_scored_by_what_they_hold(spark):
    pick = random.Random(6)
    unseen = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (20, 200, 2000)]  # made-up words
    rows = [(i, prose(i, 50)) for i in range(20)] + [(20 + i, t) for i, t in enumerate(unseen)]
    got = {r.doc_id: r for r in lm_score.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 20).collect()}
    assert got[20].base_score == got[21].base_score == got[22].base_score
    assert got[22].score < 5 * got[21].score < 25 * got[20].score


def test_empty_table_has_no_scores(docs):
    assert lm_score.score_documents(docs.limit(0), F.lit(False)).collect() == []


