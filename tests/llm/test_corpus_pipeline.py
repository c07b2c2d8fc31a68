"""The document pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(500)]
    prose = [" ".join(pick.choices(words, k=80)) for _ in range(30)]
    passage = " ".join(pick.choices(words, k=20))
    texts = [*prose, prose[3], prose[4].upper(), None, "12 !?", f"{prose[0][:200]} {passage} {prose[1][:200]}", prose[29] + " x"]
    rows = [(i, t, "en", "src", len(t or ""), "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, sequence_id string")
    docs.write.parquet(str(tmp_path / "in" / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "in" / "benchmark.parquet"))
    placed = corpus_pipeline.run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    kept = [{r.doc_id for r in spark.read.parquet(str(tmp_path / "out" / f"stage-{n}")).collect()} for n in (1, 2, 3)]
    assert kept[0] == set(range(36)) - {32, 33}
    assert not kept[1] & {30, 31} and kept[1] >= set(range(30)) | {34}
    assert kept[1] - kept[2] == {34}
    assert spark.read.parquet(str(tmp_path / "out" / "stage-3")).columns == docs.columns
    assert {r.doc_id for r in placed.collect()} == kept[2]


def test_unlabelled_documents_stay(spark):
    texts = ["The mill stood by the river.", "水車小屋", None, "", "12 !?"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1}
