"""SentencePiece ids and token counts against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import mergeautomaton, pieces, tokencounts

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

ODD = ["", " ", "a", "  two  spaces ", "\n\nline\n breaks\t", "é 漢字 🙂\0\1x", " " * 70 + "far", "aa" * 2000, "x" + " " * 17 + "the"]


@pytest.fixture(scope="module")
def words():
    return pieces.read_vocabulary()


def test_ids_equal_the_library_and_decode_to_the_text(words, documents):
    rng = random.Random(4)
    parts = [" ", "  ", "the", "ing", "a", "é", "\n", "|", "12", "tion", "Th"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(400)]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    encoded = pieces.encode(documents(list(enumerate(texts))), words, verify=True)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [rows[k].pieces for k in range(len(texts))] == [model.encode(t) for t in texts]
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in rows.values())
    decoded = {r.doc_id: r.text for r in pieces.decode(encoded, words).collect()}
    assert [decoded[k] for k in range(len(texts))] == texts


def test_words_are_the_same_after_the_known_ones_are_forgotten(words, monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN_PIECES", 3)
    encoder = pieces.Encoder(words)
    first, again = (encoder.encode(["the cat sat on the mat"])[0].tolist() for _ in range(2))
    assert first == again


def test_null_texts_and_empty_tables(words, documents):
    rows = pieces.encode(documents([(1, None), (None, "a")]), words).collect()
    assert {(r.doc_id, r.n_pieces) for r in rows} == {(1, 0), (None, 1)}
    assert pieces.encode(documents([]), words).count() == 0


@pytest.mark.parametrize("rule", tokencounts.RULES)
def test_counts_add_up_to_the_tokens_of_the_whole_text(documents, rule):
    texts = ODD + ["one line\nand more\n\nof them", "a\nb"]
    counted = tokencounts.token_counts(documents(list(enumerate(texts))), tokencounts.lines(), rule=rule)
    whole = tokencounts.token_counts(documents(list(enumerate(texts))), F.array("text"))
    sums = {r.doc_id: (r.n, r.end) for r in counted.groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.max("end_char").alias("end")).collect()}
    assert sums == {r.doc_id: (r.n_tokens, r.end_char) for r in whole.collect()}
    assert [sums[k][1] for k in range(len(texts))] == list(map(len, texts))


def test_a_million_spaces_and_counts_of_plain_encodings(documents):
    texts = [*ODD, "one <|endoftext|> line\nand more", " " * 1_000_000 + "x"]
    library = Tokenizer.from_str(mergeautomaton.read_description())
    library.encode_special_tokens = True
    counted = tokencounts.token_counts(documents(list(enumerate(texts))), F.array("text")).collect()
    expected = {k: len(library.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in counted} == expected


def test_crossing_tokens_follow_the_rule(spark):
    docs = spark.createDataFrame([(1, "hel", "lo world")], "doc_id long, a string, b string")
    got = {}
    for rule in tokencounts.RULES:
        rows = tokencounts.token_counts(docs, tokencounts.fields("a", "b", between=""), rule=rule).orderBy("section").collect()
        got[rule] = [r.n_tokens for r in rows]
    assert got == {"first": [1, 1], "last": [0, 2], "most": [1, 1]}  # "hello" and " world"


def test_null_fields(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "x", "")], "doc_id long, a string, b string")
    rows = tokencounts.token_counts(docs, tokencounts.fields("a", "b")).collect()
    assert len(rows) == 4
    with pytest.raises(ValueError):
        tokencounts.token_counts(docs, tokencounts.fields("a"), rule="none")
