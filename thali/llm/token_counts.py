"""Token counts of whole texts, long ones encoded in overlapping chunks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thali.llm.subwords import CHUNK_CHARS, OVERLAP_CHARS, default_tokenizer, encoder, slices


def token_count(text: Column, tokenizer: str | None = None, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Column:
    """Number of tokens of ``text``; NULL counts as empty, an empty text has none.

    Texts of up to ``chunk`` characters are encoded at once. Longer ones are
    encoded in chunks that overlap by ``overlap`` characters and are spliced at
    a token boundary common to both sides, so that the count equals that of the
    whole text and memory stays bounded by the chunk.
    """
    path = tokenizer or default_tokenizer()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = encoder(path)
        for texts in batches:
            found = []
            for group in slices(texts.tolist()):
                short = iter(enc.encode([t for t in group if len(t) <= chunk]))
                found += [len(next(short)) // 4 if len(t) <= chunk else sum(len(p) // 4 for p in enc.pieces(t, chunk, overlap)) for t in group]
            yield pd.Series(found, dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, limit: int = 1024, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    No shuffle; repeated rows are counted each, an empty table gives no rows,
    and other columns are left out.
    """
    text = F.col(text_col)
    counted = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text, tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
