"""Near duplicates against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np

import corpus_pipeline
from tillroll.llm.neardup import _linked, near_duplicates, one_per_group

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = {k: shingles(t) for k, t in texts}
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {k: (len(sets[k]), label[k]) for k in sets}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up_texts():
    rng = random.Random(3)
    texts = []
    for size in (8, 60, 150, 400):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        texts += [edited(base, edits, rng) for edits in (0, 0, 1, 1, 2, 2, 3, 4, 6)]
    texts += ["", "one", "One", "one two", "a b c d e", "A  b\tc\nd e", "é a b c d e", "same " * 300]
    return list(enumerate(texts))


def test_components_equal_brute_force(documents):
    texts = made_up_texts()
    rows = near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_group_of_near_copies_is_linked_in_blocks(documents, monkeypatch):
    monkeypatch.setattr("tillroll.llm.neardup.BLOCK_DOCS", 7)
    rng = random.Random(5)
    base = [f"w{k}" for k in range(150)]
    texts = list(enumerate(edited(base, k % 4, rng) for k in range(60)))
    rows = near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts)


def test_documents_apart_from_the_smallest_meet_across_blocks(documents, monkeypatch):
    monkeypatch.setattr("tillroll.llm.neardup.BLOCK_DOCS", 5)
    words = [f"w{k}" for k in range(200)]
    # Each text starts a few words later than the one before, so only close ones are linked.
    texts = [(k, " ".join(words[3 * k : 3 * k + 100])) for k in range(0, 30)]
    texts += [(100 + k, " ".join([*words[:100], *(f"end{k}.{n}" for n in range(16))])) for k in range(30)]
    rows = near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts)


def test_nulls_repeats_and_empty_tables(documents):
    rows = near_duplicates(documents([(None, "a b c d e f"), (1, None), (2, "a b c d e f"), (2, "a b c d e f")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (1, 1, True), (2, 2, True), (2, 2, True)]
    assert near_duplicates(documents([])).count() == 0


def test_one_document_of_each_group_stays_with_its_columns(documents):
    docs = documents([(3, "a b c d e f"), (1, "A b c d e f"), (2, "other"), (4, None)])
    left = one_per_group(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 4]


def test_corpus_keeps_one_of_two_documents_from_a_similarity_of_80_percent(spark, documents):
    texts = []
    for pair, new in enumerate((17, 20, 22, 23, 40)):  # of 200 shingles: 0.84, 0.82, 0.80, 0.79 and 0.67
        words = [f"p{pair}.{k}" for k in range(204)]
        texts += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words[:-new], *(f"new{k}" for k in range(new))]))]
    left = corpus_pipeline.keep_one_of_each(spark, documents(texts), "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 4, 6, 7, 8, 9]


def test_links_need_enough_shared_coordinates_and_alike_sets():
    one, other = np.arange(100, dtype=np.int64), np.arange(60, 160, dtype=np.int64)
    signatures = np.zeros((4, 32), np.int64)
    signatures[1, 15:] = 1  # 15 coordinates as in the first signature
    signatures[2, 14:] = 2  # 14
    linked = _linked([one, one, one, other], signatures, matches=15, percent=85)
    assert linked.tolist() == [[True, True, False, False], [True, True, False, False], [False, False, True, False], [False, False, False, True]]


def test_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert near_duplicates(docs).count() == docs.count()
