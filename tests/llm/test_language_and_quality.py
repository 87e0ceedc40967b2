"""Language and quality: held-out accuracy, the automaton against plain search, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import language, quality
from tillroll.llm.queries import document_languages, document_quality, held_out


def phrases(sample, text):
    """Longest matches from left to right; a character the sample lacks also ends a phrase."""
    count, at = 1, ""
    for letter in text:
        if at + letter in sample:
            at += letter
        else:
            count, at = count + 1, letter if letter in sample else ""
    return count


def test_phrase_counts_equal_plain_search():
    rng = random.Random(1)
    for _ in range(30):
        samples = {name: "".join(rng.choice(abc) for _ in range(200)) for name, abc in (("a", "abc "), ("b", "bcd "))}
        text = "".join(rng.choice("abcdx ") for _ in range(rng.randrange(1, language.SEGMENT)))
        model = language.LanguageModel(samples)
        data = np.frombuffer(text.encode(), np.uint8)
        got = model.costs(data, np.array([0, len(data)]))[0] / model.bits
        assert got.round().tolist() == [phrases(s, text) for s in samples.values()]


def test_held_out_languages(spark, sf_mid):
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf_mid).join(truth, "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_held_out_quality(spark, sf_mid):
    truth = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, sf_mid).join(truth, "doc_id").filter("held_out").collect()
    assert len(rows) > 50
    assert sum(r.quality == r.predicted for r in rows) / len(rows) > 0.95


def test_samples_come_from_the_whole_text(spark):
    same = "12 34 56 78 " * 30  # the language shows only after it
    rows = [(1, same + "the cat and the hat on the mat " * 20, "en"), (2, same + "der Hund und die Katze mit dem Hut " * 20, "de"),
            (3, "the hat and the cat", None), (4, "die Katze und der Hund", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.predict_language(docs).collect()}
    assert got == {1: "en", 2: "de", 3: "en", 4: "de"}


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the hat", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", None), (5, "12 !", "de"), (6, "é" * 3000, None), (None, "the hat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.predict_language(docs).collect()}
    assert (got[1], got[2], got[None]) == ("en", "de", "en")
    assert got[3] == got[4] == got[5] == "und"
    assert got[6] in ("en", "de")
    nothing = language.predict_language(docs, train=F.lit(False)).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}
    assert language.predict_language(docs.limit(0)).count() == 0


def test_trees_learn_a_rule_and_score_one_half_without_labels(documents):
    rng = np.random.default_rng(2)
    x = rng.random((2000, len(quality.STATISTICS)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    trees = quality.grow_trees(x[:1500], y[:1500])
    assert ((trees.scores(x[1500:]) > 0.5) == y[1500:]).mean() > 0.97
    docs = documents([(1, "a text"), (2, None), (None, ""), (3, "x" * 50_000)])
    labels = docs.sparkSession.createDataFrame([], "doc_id long, quality int")
    none = quality.learn_quality(docs, labels)
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.good_documents(docs, none).columns == docs.columns


def test_good_documents_are_chosen_row_by_row_without_a_shuffle(spark):
    rows = [(1, "fine words here", "a"), (1, "!!!! ???? !!!!", "b"), (None, "!!!!!!!!!", "c"), (None, "more fine words", "d"), (2, None, "e"), (2, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, low_id string")
    loud = quality.STATISTICS.index("loud")
    trees = quality.Trees(np.array([[loud]]), np.array([[0.5]]), np.array([[1.0, -1.0]]), 0.0)  # mostly ! and ?: low
    good = quality.good_documents(docs, trees)
    assert sorted(r.low_id for r in good.collect()) == ["a", "d", "e", "f"]
    assert "Exchange" not in good._jdf.queryExecution().executedPlan().toString()
    assert quality.good_documents(docs.limit(0), trees).count() == 0


def test_held_out_is_a_quarter(spark):
    share = spark.range(10_000).toDF("doc_id").filter(held_out()).count() / 10_000
    assert 0.2 < share < 0.3
