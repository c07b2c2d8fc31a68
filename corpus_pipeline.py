"""From raw documents to packed training sequences, in four stages.

Every stage takes (spark, docs, folder) and returns a DataFrame: the first three
the documents they keep, with all their columns, the last one the places of all
remaining documents in the training sequences. ``run`` stores each stage's
result before the next one reads it, so that a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm import language_id, packing, phrase_index, simhash
from thali.session import scratch_path


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language is found: those without text or without a letter.

    Without any labelled document no language can be learnt; what has a letter stays.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    marked = docs.select(F.struct("*").alias("doc"), language_id.predict_language(model, F.col("text"))["lang_pred"].alias("found"))
    return marked.where("found != 'und'").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id."""
    copies = simhash.near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a 10-word passage of the benchmark in ``folder``."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = phrase_index.contamination(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``folder``.

    Results go to new folders below ``output``, by default under the shared
    checkpoint folder; the last one is returned.
    """
    output = output or scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{output}/stage-{n}")
        docs = spark.read.parquet(f"{output}/stage-{n}")
    return docs
