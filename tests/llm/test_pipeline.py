"""The stages of the corpus pipeline one after the other, on a small table."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)


def test_stages_keep_the_columns_and_run_returns_the_last_result(spark, sf_small):
    docs = first = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, sf_small)
        assert docs.columns == first.columns
        assert docs.join(before, "doc_id", "left_anti").isEmpty()
    done = corpus_pipeline.run(spark, sf_small)
    assert {r.doc_id for r in done.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < done.count() < first.count()


def test_rows_that_share_an_id_or_have_none_are_judged_by_their_own_text(spark, sf_small, tmp_path):
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").filter("length(text) > 100").first().text
    good = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").join(
        spark.read.parquet(f"{sf_small}/labels.parquet").filter("quality = 1"), "doc_id").orderBy("doc_id").limit(3).collect()]
    # Made up for the test: ids that repeat or are missing, copies, and a benchmark item without an id.
    rows = [(1, good[0]), (1, good[0]), (1, good[1]), (None, good[1]), (None, good[2]), (None, item), (2, item)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{sf_small}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert done.columns == ["doc_id", "pieces", "n_pieces"]
    assert done.count() == len(set(good))
