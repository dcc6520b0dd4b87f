"""The stages in a row, on made-up documents with one case for each stage."""

import pytest

import corpus_pipeline

PASSAGE = "seven patient engineers carried forty bright lanterns across the frozen river before anyone noticed them leaving"


@pytest.fixture
def folder(spark, tmp_path):
    long = " ".join(f"word{i % 97} and then{i % 31}" for i in range(600))
    rows = [(i, f"document number {i} speaks of topic{i * 7} and of item{i * 13} at length{i}", "en")
            for i in range(20, 60)]
    rows += [(1, "12 34 -- 56", "en"), (2, None, None), (3, "Equal text here", "en"), (4, "equal text HERE", None),
             (5, long, "en"), (6, long + " changed", "en"), (7, PASSAGE, "en")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", PASSAGE)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_its_case_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {r.doc_id for r in docs.collect()}
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, [{1, 2}, {3}, {6}, {7}, set()]):
        docs = stage(spark, docs, folder)
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left - ids == dropped, name
        assert docs.columns == columns or name == "subwords"
        left = ids
    tokens = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in tokens.where("lossless").collect()} == left


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
