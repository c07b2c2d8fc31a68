"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams weighted by TF-IDF. Document frequencies
cover all training rows; the weights are fitted with follow-the-regularised-
leader and an elastic-net penalty on a bounded sample of them, and a temperature
found on held-back rows of the sample calibrates the probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: n-grams of up to three characters fall into 2^16 buckets.
BUCKETS = 1 << 16
#: Rows that the weights are fitted on, over all languages together (an expected number).
SAMPLE_ROWS = 6000

#: Letters, and some signs such as fractions and Roman numerals.
LETTER_LIKE = re.compile(r"[^\W\d_]")
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_ascii_letter = np.array([chr(i).isalpha() for i in range(128)])


def has_letter(text: str) -> bool:
    """Whether any character is a letter in Unicode's sense."""
    return any(m.group().isalpha() for m in LETTER_LIKE.finditer(text))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's character 1- to 3-grams (ascending), and 1 + ln of how often each occurs.

    Letters are lower-cased; runs of ASCII characters that are not letters count as one space.
    """
    counts = np.zeros(BUCKETS, np.int64)
    lower = text.lower()
    for at in range(0, len(lower), 1_000_000):  # two more characters close the n-grams at the seam
        c = np.frombuffer(lower[at : at + 1_000_002].encode("utf-32-le", "replace"), "<u4")
        space = (c < 128) & ~_ascii_letter[np.minimum(c, 127)]
        c = np.where(space, 32, c)[~(space & np.append(False, space[:-1]))]
        h = np.zeros(len(c), np.uint32)
        for n in range(3):
            if len(c) <= n:
                break
            h = h[: len(c) - n] + c[n:] * FACTORS[n]
            counts += np.bincount((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n) >> np.uint32(16), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, (1 + np.log(counts[at])).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Weights by bucket and language, ready to predict."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, at: np.ndarray, tf: np.ndarray) -> np.ndarray:
        x = tf * self.idf[at]
        return (x / max(np.linalg.norm(x), 1e-12)) @ self.weights[at] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or not has_letter(text):
            return "und", 0.0
        z = self.logits(*features(text)) / self.temperature
        p = np.exp(z - z.max())
        return self.languages[int(z.argmax())], float(p.max() / p.sum())


def _softmax(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], idf: np.ndarray, epochs: int = 3, rate: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02, seed: int = 5) -> LanguageModel:
    """Fit rows of (buckets, frequencies, language number); every tenth row sets the temperature."""
    k = len(languages)
    z, n = np.zeros((BUCKETS + 1, k)), np.zeros((BUCKETS + 1, k))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(seed).permutation(len(rows))
    kept_back, used = order[::10] if len(order) >= 50 else order[:0], order if len(order) < 50 else np.delete(order, np.s_[::10])
    for _ in range(epochs):
        for i in used:
            at, tf, y = rows[i]
            x = tf * idf[at]
            x = np.append(x / max(np.linalg.norm(x), 1e-12), 1.0)
            at = np.append(at, BUCKETS)  # the bias
            w = weights(z[at], n[at])
            error = _softmax(x @ w)
            error[y] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    w = weights(z, n)
    model = LanguageModel(languages, idf, w[:-1].astype(np.float32), w[-1].astype(np.float32))
    if not len(kept_back):
        return model
    logits = np.array([model.logits(*rows[i][:2]) for i in kept_back])
    truth = np.array([rows[i][2] for i in kept_back])
    loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean()
    return LanguageModel(languages, idf, model.weights, model.bias, float(min(np.geomspace(0.05, 5, 60), key=loss)))


def train_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a language and a letter in their text.

    Without such rows the model knows no language and predicts ``und``. The
    sample holds about equally many rows of each language, chosen by a hash of
    the id; each row gives its whole text and one short passage of it, so that
    short texts are known too.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col(lang_col).isNotNull() & F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    )

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, sizes = np.zeros(BUCKETS, np.int64), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                total[features(text)[0]] += 1
                sizes[lang] = sizes.get(lang, 0) + 1
        if not sizes:
            return
        at = np.flatnonzero(total)
        yield pd.DataFrame({"lang": [""] * len(at), "bucket": at, "n": total[at]})
        yield pd.DataFrame({"lang": list(sizes), "bucket": [-1] * len(sizes), "n": list(sizes.values())})

    counted = rows.select("text", "lang").mapInPandas(frequencies, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    df, sizes = np.zeros(BUCKETS), {}
    for r in counted.collect():  # one row per bucket and language
        if r["bucket"] >= 0:
            df[r["bucket"]] = r["n"]
        else:
            sizes[r["lang"]] = r["n"]
    languages = sorted(sizes)
    idf = (np.log((1 + sum(sizes.values())) / (1 + df)) + 1).astype(np.float32)
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_rows / len(languages) / sizes[k]))])

    @F.pandas_udf("array<struct<at:binary,tf:binary>>")
    def examples(ids: pd.Series, texts: pd.Series) -> pd.Series:
        out = []
        for i, text in zip(ids, texts):
            start, size = int(i) * 7919 % max(1, len(text) - 20), 20 + int(i) * 104_729 % 180
            both = [text] + [p for p in [text[start : start + size]] if has_letter(p)]
            out.append([{"at": at.astype("<u4").tobytes(), "tf": tf.tobytes()} for at, tf in map(features, both)])
        return pd.Series(out, dtype=object)

    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(chance < share[F.col("lang")]).select("lang", "id", F.inline(examples(F.abs(F.xxhash64("id")) % (1 << 20), "text")))
    found = sorted(sample.collect(), key=lambda r: (r["id"], len(r["at"]), r["at"]))
    number = {k: i for i, k in enumerate(languages)}
    return fit_ftrl([(np.frombuffer(r["at"], "<u4"), np.frombuffer(r["tf"], "<f4"), number[r["lang"]]) for r in found], languages, idf)


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` for whole texts; ``und`` for NULL and texts without letters."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify(docs: DataFrame, held_out: Column, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predict every row with a model learnt from those not ``held_out``: id, ``held_out``, ``lang_pred``, ``score``."""
    marked = docs.select(F.col(id_col), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train_language_model(marked.where("not held_out"), sample_rows, id_col, "_text", "_lang")
    return marked.select(id_col, "held_out", predict_language(model, F.col("_text")).alias("p")).select(id_col, "held_out", "p.*")
