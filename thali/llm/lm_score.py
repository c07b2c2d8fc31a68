"""Scores of texts under a small causal self-attention language model.

Texts become subword ids once. The ids fall into classes: every frequent subword
is one of its own, rarer ones share a class and have a fixed share of it. One
attention layer predicts the next class from a window of classes. It starts from
the factorised statistics of neighbouring classes and is trained in numpy by
replicas, one for each part of the stored corpus, that are averaged after each
round. Texts are learnt from and scored in overlapping windows: each gives
``CONTEXT`` subwords to look back on and predicts the ``STRIDE`` after them, so
every subword of every training text is learnt from once and every subword of a
text is scored once.

A word unigram model of the same training texts stands beside it for comparison.
Its counts are taken and looked up by blocks of documents, so only the distinct
words of a block travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thali.llm.phrase_index import WordHasher
from thali.llm.simhash import FOLD
from thali.llm.subwords import default_tokenizer, encoder, slices
from thali.session import cut_lineage, scratch_path

CONTEXT, STRIDE = 16, 32
SPAN = CONTEXT + STRIDE - 1  # subwords that a window reads to predict STRIDE
CLASSES, SHARED, WIDTH = 192, 32, 24
#: Rounds after which the replicas are averaged, batches in a round at least, and windows in a batch.
ROUNDS, LEAST_STEPS, BATCH = 3, 100, 32
#: Tasks that add up the replicas' weights.
ADDERS = 16
#: Words in a block of documents.
BLOCK_WORDS = 1_000_000

WORDS = WordHasher(b for b in range(256) if b not in b" \t\n\r\x0b\x0c")


# --- the model ---------------------------------------------------------------------------------


class Vocabulary:
    """Classes of subwords and each subword's log10 share of its class. The last id is the end of a text."""

    def __init__(self, counts: np.ndarray, classes: int = CLASSES, shared: int = SHARED):
        order = np.argsort(-counts, kind="stable")
        self.class_of = np.zeros(len(counts), np.uint8)
        own = min(len(counts), classes - shared)
        self.class_of[order[:own]] = np.arange(own)
        rest = order[own:]
        mass = np.cumsum(counts[rest] + 0.5)
        if len(rest):
            self.class_of[rest] = own + np.minimum(shared - 1, (mass / mass[-1] * shared).astype(int))
        weight = counts + 0.5
        total = np.bincount(self.class_of, weight, classes)
        self.share = np.log10(weight / total[self.class_of]).astype(np.float32)
        self.frequency = np.maximum(total, 0.5) / np.maximum(total, 0.5).sum()
        self.end = len(counts) - 1


def initial_weights(vocabulary: Vocabulary, pairs: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Weights under which the model already predicts from the previous class alone.

    ``pairs[a, b]`` counts class b after class a; their log ratios to
    independence are factorised into input and output vectors.
    """
    p = vocabulary.frequency
    expected = pairs.sum(axis=1, keepdims=True) * p
    u, s, v = np.linalg.svd(np.log((pairs + 5 * p) / (expected + 5 * p)), full_matrices=False)
    root = np.sqrt(s[:WIDTH])
    noise = np.random.default_rng(seed)
    small = lambda *shape: noise.normal(0, 0.1, shape)
    w = {
        "embed": u[:, :WIDTH] * root, "place": 0.1 * small(SPAN, WIDTH), "query": small(WIDTH, WIDTH), "key": small(WIDTH, WIDTH),
        "value": small(WIDTH, WIDTH), "out": small(WIDTH, WIDTH), "next": root[:, None] * v[:WIDTH], "bias": np.log(p),
    }
    return {k: x.astype(np.float32) for k, x in w.items()}


#: Highest attention score: each of the last STRIDE places sees itself and what is left of it.
CEILING = np.where(np.arange(SPAN) <= np.arange(CONTEXT - 1, SPAN)[:, None], 30, -1e9).astype(np.float32)


def forward(w: dict[str, np.ndarray], classes: np.ndarray) -> tuple:
    """Scores of all next classes after each of the last STRIDE places of each window, and what led there."""
    x = w["embed"].take(classes, axis=0)
    x += w["place"]
    recent = np.ascontiguousarray(x[:, CONTEXT - 1 :])
    times = lambda t, m: (t.reshape(-1, WIDTH) @ m).reshape(t.shape)  # one large product instead of one a window
    q, k, v = times(recent, w["query"] / np.float32(np.sqrt(WIDTH))), times(x, w["key"]), times(x, w["value"])
    a = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    np.exp(np.minimum(a, CEILING, out=a), out=a)
    a /= (a.reshape(-1, SPAN) @ np.ones(SPAN, np.float32)).reshape(*a.shape[:2], 1)
    mixed = a @ v
    h = recent + times(mixed, w["out"])
    with_one = np.ones((h.shape[0] * STRIDE, WIDTH + 1), h.dtype)  # the bias is the weight of the one
    with_one[:, :WIDTH] = h.reshape(-1, WIDTH)
    logits = with_one @ np.vstack([w["next"], w["bias"]])
    return logits, h, mixed, a, q, k, v, x, recent


def probabilities(w: dict[str, np.ndarray], classes: np.ndarray) -> np.ndarray:
    """Of all next classes, one row for each of the last STRIDE places of each window."""
    logits = forward(w, classes)[0]
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def gradients(w: dict[str, np.ndarray], classes: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy of ``targets``."""
    p, h, mixed, a, q, k, v, x, recent = forward(w, classes)
    p -= p.max(axis=1, keepdims=True)
    np.exp(p, out=p)
    p /= (p @ np.ones(p.shape[1], p.dtype))[:, None]
    p[np.arange(len(p)), targets.ravel()] -= 1
    p *= p.dtype.type(1 / len(p))
    flat = lambda t: t.reshape(-1, t.shape[-1])
    times = lambda t, m: (flat(t) @ m.T).reshape(*t.shape[:-1], len(m))  # large products, as in forward
    turned = lambda t: np.ascontiguousarray(t.transpose(0, 2, 1))
    dh = (p @ w["next"].T).reshape(h.shape)
    dmixed = times(dh, w["out"])
    ds = dmixed @ turned(v)
    ds -= (dmixed * mixed).sum(axis=2, keepdims=True)
    ds *= a
    scale = np.float32(1 / np.sqrt(WIDTH))
    dq, dk, dv = ds @ k, turned(ds) @ q, turned(a) @ dmixed
    dx = times(dk, w["key"]) + times(dv, w["value"])
    dx[:, CONTEXT - 1 :] += dh + times(dq, w["query"]) * scale
    picked = np.zeros((classes.size, len(w["embed"])), dx.dtype)
    picked[np.arange(classes.size), classes.ravel()] = 1
    embed = picked.T @ flat(dx)
    return {
        "embed": embed, "place": dx.sum(axis=0), "query": flat(recent).T @ flat(dq) * scale, "key": flat(x).T @ flat(dk), "value": flat(x).T @ flat(dv),
        "out": flat(mixed).T @ flat(dh), "next": flat(h).T @ p, "bias": p.sum(axis=0),
    }


def train(w: dict[str, np.ndarray], parts: Iterable[np.ndarray], rate: float) -> tuple[dict[str, np.ndarray], int]:
    """Adam over rows of SPAN + 1 classes: each once, or as often as LEAST_STEPS batches take. Also returns their number."""
    w = {k: x.copy() for k, x in w.items()}
    m, v = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
    n = t = 0

    def learn(windows: np.ndarray) -> None:
        nonlocal t
        for at in range(0, len(windows), BATCH):
            rows, t = windows[at : at + BATCH], t + 1
            for k, g in gradients(w, rows[:, :-1], rows[:, CONTEXT:]).items():
                m[k] += 0.1 * (g - m[k])
                v[k] += 0.01 * (g * g - v[k])
                w[k] -= np.float32(rate) * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.99**t)) + 1e-8)

    few = []
    for windows in parts:
        n += len(windows)
        if t < LEAST_STEPS:
            few.append(windows)
        learn(windows)
    while n and t < LEAST_STEPS:
        learn(np.concatenate(few))
    return w, n


def windows_of(ids: np.ndarray, end: int) -> np.ndarray:
    """Rows of SPAN + 1 ids that cover a text and its end; the text is preceded by ends."""
    n = -(-(len(ids) + 1) // STRIDE)
    padded = np.full(CONTEXT + n * STRIDE, end, np.int64)
    padded[CONTEXT : CONTEXT + len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, SPAN + 1)[::STRIDE]


def subword_logs(w: dict[str, np.ndarray], vocabulary: Vocabulary, texts: list[np.ndarray], at_once: int = 32) -> Iterator[np.ndarray]:
    """For each text of subword ids the log10 probability of every subword and of the end.

    The scores of ``at_once`` windows fit a core's cache.
    """
    rows = np.concatenate([windows_of(t, vocabulary.end) for t in texts])
    logs = np.empty((len(rows), STRIDE), np.float32)
    for s in range(0, len(rows), at_once):
        part = rows[s : s + at_once]
        classes = vocabulary.class_of[part]
        logits = forward(w, classes[:, :-1])[0]
        picked = np.take_along_axis(logits, classes[:, CONTEXT:].reshape(-1, 1).astype(np.int64), 1)[:, 0]
        np.exp(logits, out=logits)
        picked -= np.log(logits @ np.ones(logits.shape[1], np.float32))
        logs[s : s + at_once] = picked.reshape(-1, STRIDE) / np.float32(np.log(10)) + vocabulary.share[part[:, CONTEXT:]]
    at = 0
    for t in texts:
        n = -(-(len(t) + 1) // STRIDE)
        yield logs[at : at + n].ravel()[: len(t) + 1]
        at += n


# --- the corpus --------------------------------------------------------------------------------

BLOCKS = "block long, ids array<long>, held_out array<boolean>, lengths binary, nth binary, distinct int, hashes binary, counts binary, sizes binary, subwords binary"


def squeezed(x: np.ndarray) -> bytes:
    """Compressed, as blocks are stored, shuffled and checkpointed.

    Wide numbers go byte by byte, first all lowest bytes: the upper ones are mostly zero.
    """
    if x.itemsize > 2:
        x = x.view(np.uint8).reshape(-1, x.itemsize).T
    return zstandard.compress(x.tobytes(), 3)


def restored(x: bytes, kind: str) -> np.ndarray:
    plain, size = zstandard.decompress(x), np.dtype(kind).itemsize
    if size > 2:
        plain = np.frombuffer(plain, np.uint8).reshape(size, -1).T.tobytes()
    return np.frombuffer(plain, kind)


def squeezed_hashes(ascending: np.ndarray) -> bytes:
    """As differences, whose leading bytes are mostly zero."""
    return squeezed(np.diff(ascending, prepend=np.uint64(0)))


def restored_hashes(x: bytes) -> np.ndarray:
    return np.cumsum(restored(x, "<u8"), dtype=np.uint64)


def text_blocks(docs: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """Write rows (``id``, ``held_out``, ``text``) in blocks to a new table and return it.

    A block has each document's number of tokens (``lengths``), the tokens as
    places (``nth``) in its sorted distinct ``hashes``, how often its training
    texts have each (``counts``), and the subword ids of the lower-cased,
    single-spaced texts with their numbers (``sizes``). No shuffle.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(tokenizer)
        block, rows, size = TaskContext.get().partitionId() << 24, [], 0

        def row() -> pd.DataFrame:
            ids, held, words, subwords = zip(*rows)
            hashes, nth = np.unique(np.concatenate(words), return_inverse=True)
            lengths, sizes = (np.array([len(x) for x in v]) for v in (words, subwords))
            trains = np.repeat(~np.array(held), lengths)
            return pd.DataFrame([{
                "block": block, "ids": list(ids), "held_out": list(held), "lengths": lengths.astype("<u4").tobytes(), "nth": squeezed(nth.astype("<u4")),
                "distinct": len(hashes), "hashes": squeezed_hashes(hashes), "counts": squeezed(np.bincount(nth[trains], minlength=len(hashes)).astype("<i8")),
                "sizes": (sizes // 4).astype("<u4").tobytes(), "subwords": squeezed(np.frombuffer(b"".join(subwords), "<u4").astype(id_type(len(enc.n_bytes)))),
            }])

        for batch in batches:
            at = 0
            for group in slices(batch["text"].tolist()):
                plain = [b" ".join(t.encode("utf-8", "replace").translate(FOLD).split()).decode() for t in group]
                for text, subwords in zip(plain, enc.encode_all(plain)):
                    words = np.append(WORDS.hashes(text), np.uint64(0))  # 0 is the end
                    rows.append((int(batch["id"].iat[at]), bool(batch["held_out"].iat[at]), words, subwords))
                    at += 1
                    size += len(words)
                    if size >= BLOCK_WORDS:
                        yield row()
                        block, rows, size = block + 1, [], 0
        if rows:
            yield row()

    docs.select("id", "held_out", "text").mapInPandas(blocks, BLOCKS).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(BLOCKS).parquet(path)


def id_type(n_ids: int) -> str:
    return "<u2" if n_ids < 65_536 else "<u4"


def texts_of(sizes: bytes, subwords: bytes, n_ids: int) -> list[np.ndarray]:
    return np.split(restored(subwords, id_type(n_ids)), np.cumsum(np.frombuffer(sizes, "<u4"), dtype=np.int64)[:-1])


def fit(blocks: DataFrame, n_ids: int) -> tuple[dict[str, np.ndarray], Vocabulary]:
    """Train on the texts of all blocks that are not held out; without any the model is untrained."""
    stored = blocks.select("block", "held_out", "sizes", "subwords")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_ids + 1, np.int64)
        for batch in batches:
            for b in batch.itertuples():
                trains = ~np.asarray(b.held_out, dtype=bool)
                mine = np.repeat(trains, np.frombuffer(b.sizes, "<u4"))
                total[:-1] += np.bincount(restored(b.subwords, id_type(n_ids))[mine], minlength=n_ids)
                total[-1] += trains.sum()
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"token": seen, "n": total[seen]})

    counts = np.zeros(n_ids + 1, np.int64)
    for row in stored.mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():  # one row per subword at most
        counts[row["token"]] = row["n"]
    vocabulary = Vocabulary(counts)

    def training_classes(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Number of each block and the classes of its training texts."""
        for batch in batches:
            for b in batch.itertuples():
                yield b.block, [vocabulary.class_of[t] for t, held in zip(texts_of(b.sizes, b.subwords, n_ids), b.held_out) if not held]

    end = vocabulary.class_of[vocabulary.end]

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for _, texts in training_classes(batches):
            row = np.concatenate([[end], *(x for t in texts for x in (t, [end]))]).astype(np.int64)
            total += np.bincount(row[:-1] * CLASSES + row[1:], minlength=CLASSES**2)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"pair": seen, "n": total[seen]})

    after = np.zeros(CLASSES * CLASSES)
    for row in stored.mapInPandas(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():  # CLASSES squared at most
        after[row["pair"]] = row["n"]
    weights = initial_weights(vocabulary, after.reshape(CLASSES, CLASSES))
    shapes = {k: x.shape for k, x in weights.items()}

    def replica_from(start: dict[str, np.ndarray], round_: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def windows(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
            for block, texts in training_classes(batches):
                if texts:
                    rows = np.concatenate([windows_of(t, end) for t in texts], dtype=np.uint8, casting="unsafe")
                    yield rows[np.random.default_rng(block).permutation(len(rows))[round_::ROUNDS]]  # each window in one round

        def replica(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            trained, n = train(start, windows(batches), 0.004 / (1 + round_))
            if n:
                total = n * np.concatenate([trained[k].ravel() for k in shapes]).astype(np.float64)
                yield pd.DataFrame({"adder": [TaskContext.get().partitionId() % ADDERS], "n": [n], "weights": [total.tobytes()]})

        return replica

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x) for x in rows["weights"])
        return pd.DataFrame({"n": [rows["n"].sum()], "weights": [total.tobytes()]})

    for round_ in range(ROUNDS):
        trained = stored.mapInPandas(replica_from(weights, round_), "adder int, n long, weights binary")
        added = trained.groupBy("adder").applyInPandas(add, "n long, weights binary").collect()  # ADDERS rows at most
        if added:
            mean = (sum(np.frombuffer(r["weights"]) for r in added) / sum(r["n"] for r in added)).astype(np.float32)
            ends = np.cumsum([int(np.prod(s)) for s in shapes.values()])[:-1]
            weights = {k: x.reshape(shapes[k]) for k, x in zip(shapes, np.split(mean, ends))}
    return weights, vocabulary


def word_totals(blocks: DataFrame) -> DataFrame:
    """How often the training texts of all blocks have the words of each block.

    Rows: ``block``, places ``at`` in its ``hashes`` and their ``totals``. Words
    are dealt to as many parts as there are blocks; ``tokens`` and ``distinct``
    add up to the numbers of all and of distinct training tokens.
    """
    parts = max(8, blocks.count())

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                hashes, counts = restored_hashes(b.hashes), restored(b.counts, "<i8")
                part = (hashes >> np.uint64(11)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                yield pd.DataFrame([
                    {"part": p, "block": b.block, "at": squeezed(order[i:j].astype("<u4")), "hashes": squeezed_hashes(hashes[order[i:j]]), "counts": squeezed(counts[order[i:j]])}
                    for p, (i, j) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if i < j
                ])

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        each = [restored_hashes(x) for x in rows["hashes"]]
        hashes, counts = np.concatenate(each), np.concatenate([restored(x, "<i8") for x in rows["counts"]])
        _, nth = np.unique(hashes, return_inverse=True)
        totals = np.bincount(nth, counts).astype(np.int64)
        cuts = np.cumsum([len(x) for x in each])[:-1]
        known = totals[totals > 0]
        first = np.arange(len(rows)) == 0
        return pd.DataFrame({
            "block": rows["block"], "at": rows["at"], "totals": [squeezed(x) for x in np.split(totals[nth], cuts)],
            "tokens": np.where(first, known.sum(), 0), "distinct": np.where(first, len(known), 0),
        })

    dealt = blocks.select("block", "hashes", "counts").mapInPandas(deal, "part int, block long, at binary, hashes binary, counts binary")
    return cut_lineage(dealt.groupBy("part").applyInPandas(total, "block long, at binary, totals binary, tokens long, distinct long"))


def score_documents(docs: DataFrame, held_out: Column, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, the log10 probabilities of the whole text under
    the word unigram and under the attention model.

    Tokens are lower-cased words and one end per text. The unigram gives a token
    seen c times among N, of V distinct ones, (c + 0.5) / (N + 0.5 (V + 1)). Only
    documents that are not ``held_out`` are learnt from. NULL counts as an empty
    text, which has one token, its end.
    """
    path, spark = tokenizer or default_tokenizer(), docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = text_blocks(rows, scratch_path(spark, "text-blocks"), path)
    totals = word_totals(blocks)
    n, v = (int(x) for x in totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first())
    n_ids = len(encoder(path).n_bytes)
    weights, vocabulary = fit(blocks, n_ids)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                total = np.zeros(b.distinct, np.int64)
                for x in b.found:
                    total[restored(x["at"], "<u4")] = restored(x["totals"], "<i8")
                c = total[restored(b.nth, "<u4")]
                lengths = np.frombuffer(b.lengths, "<u4").astype(np.int64)
                firsts = np.cumsum(lengths) - lengths
                unigram = np.log10((c + 0.5) / (n + 0.5 * (v + 1)))
                texts = texts_of(b.sizes, b.subwords, n_ids)
                scores = [logs.sum(dtype=float) for at in range(0, len(texts), 64) for logs in subword_logs(weights, vocabulary, texts[at : at + 64])]
                yield pd.DataFrame({
                    id_col: b.ids, "held_out": b.held_out, "n_tokens": lengths, "n_known": np.add.reduceat((c > 0).astype(np.int64), firsts), "train_tokens": n,
                    "base_score": np.add.reduceat(unigram, firsts), "score": scores,
                })

    found = totals.groupBy("block").agg(F.collect_list(F.struct("at", "totals")).alias("found"))
    return blocks.drop("counts", "hashes").join(found, "block").mapInPandas(
        score, f"`{id_col}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
