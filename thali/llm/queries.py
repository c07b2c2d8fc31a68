"""The operators over a folder of landed tables, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm import collocations, html_text, language_id, lm_score, packing, personal_data, phrase_index, simhash, token_counts, url_filter, vector_dedup, warc, whitening
from thali.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive all pages, read the archive back and describe every record.

    The archive is written to the new folder ``archive``, by default one under
    the shared checkpoint folder.
    """
    written = warc.write_archive(table(spark, folder, "pages"), archive or scratch_path(spark, "warc"))
    return warc.read_archive(written, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "target_uri"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_pages(table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a 10-word passage of a benchmark item."""
    found = phrase_index.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vector_dedup.near_duplicates(table(spark, folder, "embeddings"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document under a language model trained on four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return lm_score.score_documents(table(spark, folder, "documents"), held_out)


#: Longest match wins; a rule fits its host, all subdomains and the paths that start like it.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL, allowed or blocked by rule or by its path template."""
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language_id.identify(table(spark, folder, "documents"), held_out)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in the 32 directions in which they vary most, uncorrelated and of variance 1."""
    return whitening.whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of every language."""
    return collocations.mine(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: what patterns find by kind, and all spans as ``kind:start:end``."""
    found = personal_data.find(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("personal", lambda s: s["by_pattern"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"))
