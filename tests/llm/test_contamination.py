"""Benchmark matches against every window of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

from tillroll.llm import contamination
from tillroll.llm.contamination import benchmark_matches, uncontaminated


def bag(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))]


def brute_force(texts, items):
    found = set()
    for doc, text in texts:
        for item, wanted in items:
            own, want = bag(text), Counter(bag(wanted))
            n = sum(want.values())
            for k in range(max(1, len(own) - n + 1)) if n else ():
                window = Counter(own[k : k + n])
                if sum((window & want).values()) >= 0.8 * sum((window | want).values()) > 0:
                    found.add((doc, item))
    return found


def test_matches_equal_brute_force(spark, documents):
    rng = random.Random(6)
    items = [(k, " ".join(f"w{rng.randrange(60)}" for _ in range(20 + 15 * k))) for k in range(6)]
    items += [(6, "again " * 20), (7, "too short"), (8, None), (9, items[0][1])]
    texts = []
    for k in range(60):
        words = items[k % 6][1].split()
        for _ in range(k // 12):
            words[rng.randrange(len(words))] = "other"
        around = [" ".join(f"v{rng.randrange(999)}" for _ in range(rng.randrange(30))) for _ in range(2)]
        texts.append((k, f"{around[0]} {' '.join(words).upper()}, {around[1]}"))
    texts += [(60, "again " * 40), (61, ""), (62, None), (None, items[0][1]), (63, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_matches(documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == brute_force([t for t in texts if t[0] is not None], items)
    left = uncontaminated(documents(texts), benchmark)
    assert {r.doc_id for r in left.collect()} == {t[0] for t in texts} - {r.doc_id for r in rows}
    assert "score" in left.columns


def test_items_of_few_words_match_texts_that_consist_of_them(spark, documents):
    benchmark = spark.createDataFrame([(1, "Why is that?"), (2, "?!"), (3, "one two three four five")], "item_id long, text string")
    texts = [(1, "why, is that"), (2, "and why is that so"), (3, "why is"), (4, "!"), (5, "One two three four five.")]
    rows = benchmark_matches(documents(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.words) for r in rows) == [(1, 1, 0, 3), (5, 3, 0, 5)]


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(documents([(1, "a b c d e f")]), benchmark).count() == 0
    assert benchmark_matches(documents([]), benchmark).count() == 0


def test_windows_meet_only_items_that_they_overlap(spark, documents, monkeypatch):
    rng = random.Random(8)
    items = [(k, " ".join(f"w{rng.randrange(9999)}" for _ in range(30))) for k in range(300)]
    texts = [(k, f"before it {text} after it") for k, text in items]
    met = []
    real = contamination._meetings
    monkeypatch.setattr(contamination, "_meetings", lambda *given: met.append(real(*given)) or met[-1])
    found = benchmark_matches(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(300)}
    assert met[0].select("item_id", "window").distinct().count() <= 310  # of 90,000 pairs
    short = [(1, " ".join(items[0][1].split()[:29]))]  # a document that ends before the item does
    assert len(benchmark_matches(documents(short), spark.createDataFrame(items[:1], "item_id long, text string")).collect()) == 1
