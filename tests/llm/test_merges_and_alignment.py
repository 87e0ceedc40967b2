"""Merge-automaton encoding against the tokenizer's own library, and alignments against a plain search."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import alignment, mergeautomaton

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

ODD = ["", " ", "a", "  two  spaces ", "\n\nline\n breaks\t", "é 漢字 🙂\0\1x", "՘a1 ՘!", "it's <|endoftext|> we'll",
       "<|endoftext|><|endoftext|>", "aa" * 3000, " " * 5000, "ab" * 2000, "under▁line"]
PARTS = [" ", "  ", "the", "ing", "a", "ab", "é", "\n", "<|endoftext|>", "12", "tion", "Th", "=", "'s", "漢"]


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(11)
    return ODD + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def description():
    return mergeautomaton.read_description()


def test_ids_equal_the_library_and_decode_to_the_text(description, documents):
    texts = made_up_texts(500)
    library = Tokenizer.from_str(description)
    encoded = mergeautomaton.encode(documents(list(enumerate(texts))), description, decoded=True)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [rows[k].tokens for k in range(len(texts))] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [rows[k].decoded for k in range(len(texts))] == texts
    decoded = {r.doc_id: r.text for r in mergeautomaton.decode(encoded, description).collect()}
    assert [decoded[k] for k in range(len(texts))] == texts


def test_strings_of_special_tokens_can_be_ordinary_text(description):
    library = Tokenizer.from_str(description)
    library.encode_special_tokens = True
    own = mergeautomaton.encoder(description, special=False)
    for text in made_up_texts(200):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def merged_one_by_one(word: str, merges: list[str]) -> list[str]:
    tokens = list(word)
    for merge in merges:  # every merge goes over the word once, from the left
        k = 0
        while k < len(tokens) - 1:
            if tokens[k] + " " + tokens[k + 1] == merge:
                tokens[k : k + 2] = [tokens[k] + tokens[k + 1]]
            k += 1
    return tokens


def test_any_list_of_merges_compiles_to_its_tokenization():
    rng = random.Random(5)
    for _ in range(200):
        names, merges = list("abc"), []
        while len(merges) < 12:
            u, v = rng.choice(names), rng.choice(names)
            if u + v not in names:
                names.append(u + v)
                merges.append(f"{u} {v}")
        number = {name: k for k, name in enumerate(names)}
        labels = {k: name.encode() for name, k in number.items()}
        automaton = mergeautomaton.Automaton(labels, [(*(number[p] for p in m.split()), number[m.replace(" ", "")]) for m in merges])
        for _ in range(30):
            word = "".join(rng.choice("abc") for _ in range(rng.randrange(14)))
            assert [names[t] for t in automaton.path(word.encode())] == merged_one_by_one(word, merges), (word, merges)


def test_merges_of_unmade_tokens_are_refused():
    with pytest.raises(ValueError):
        mergeautomaton.Automaton({0: b"a", 1: b"aa", 2: b"aaaa"}, [(1, 1, 2), (0, 0, 1)])


def test_null_texts_ids_and_empty_tables(description, documents):
    rows = mergeautomaton.encode(documents([(1, None), (None, "a"), (1, None)]), description, decoded=True).collect()
    assert sorted((r.doc_id or 0, r.tokens, r.decoded) for r in rows) == [(0, [64], "a"), (1, [], ""), (1, [], "")]
    assert mergeautomaton.encode(documents([]), description).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 5, 128])
def test_common_ends_of_any_two_rising_lists(piece):
    rng = random.Random(piece)
    for _ in range(300):
        a, b = (np.array(sorted(rng.sample(range(60), rng.randrange(40))), np.int64) for _ in range(2))
        _, places_a, places_b = np.intersect1d(a, b, return_indices=True)
        assert [x.tolist() for x in alignment.common_ends(a, b, piece)] == [places_a.tolist(), places_b.tolist()]


def plainly_aligned(texts: list[str], description: str) -> list[tuple]:
    """Groups and links of each text, found byte by byte."""
    library = Tokenizer.from_str(description)
    library.encode_special_tokens = True
    labels = mergeautomaton.encoder(description, special=False).labels
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.MODEL_FILE))
    found = []
    for text in texts:
        groups, links, a, b, ends = [], [], [], [], [0, 0]
        ids_b = model.encode(text)
        sizes_b = [1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
        ids_a = library.encode(" " + text, add_special_tokens=False).ids
        if not text or "▁" in text:
            found.append((0, 0, "", []))
            continue
        left = list(zip(ids_b, sizes_b, strict=True))
        for token in ids_a:
            a.append(token)
            ends[0] += len(labels[token])
            while left and ends[1] + left[0][1] <= ends[0]:
                token_b, size = left.pop(0)
                b.append(token_b)
                ends[1] += size
            if ends[0] == ends[1]:
                groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
                links.append((a[-1], b[-1]))
                a, b = [], []
        found.append((len(ids_a), len(ids_b), ";".join(groups), links))
    return found


def test_alignments_and_counts_equal_a_plain_search(description, documents):
    texts = made_up_texts(300)
    expected = plainly_aligned(texts, description)
    counts = Counter(link for *_, links in expected for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    aligned = alignment.align(documents(list(enumerate(texts))), description, alignment.read_model())
    rows = {r.doc_id: r for r in alignment.link_statistics(aligned).collect()}
    for k, (n_a, n_b, groups, links) in enumerate(expected):
        row = rows[k]
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups)
        assert row.n_groups == row.n_links == len(links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)


def test_links_joined_by_a_shuffle_give_the_same(description, documents, monkeypatch):
    docs = documents([(1, "the cat's the"), (1, "the cat's the"), (None, "the dog"), (2, None)])
    aligned = alignment.align(docs, description, alignment.read_model())
    broadcast = sorted(map(str, alignment.link_statistics(aligned).collect()))
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(str, alignment.link_statistics(aligned).collect())) == broadcast
    assert len(broadcast) == 4
    assert alignment.link_statistics(alignment.align(docs.where(F.lit(False)), description, alignment.read_model())).count() == 0
