"""The trie of conversations against one that plain Python builds; the chat turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from tillroll.llm.prefixtrie import decompose, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, more=()):
    talks = {c: [] for c in [*more, *(t[0] for t in turns)] if c is not None}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in talks.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        ends = ",".join(map(str, sorted(c for c in convs if paths[c] == path)))
        found.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found)


def made_up_turns(n: int, seed: int):
    rng = random.Random(seed)
    turns = []
    for conv in range(n):
        for turn in range(rng.choice([0, 1, 2, 3, 5, 9])):
            turns.append((conv, rng.choice([turn, turn, None]), rng.choice(["user", "assistant", None]), rng.choice(["a", "é b", "", None])))
    return turns + [(3, 0, "user", "a")] * 2 + [(None, 0, "user", "a")]


def built(spark, turns, more=(), **options):
    table = spark.createDataFrame([(*t, "x") for t in turns], TURNS)
    ids = spark.createDataFrame([(c,) for c in more], "conv_id long") if more else None
    return sorted(map(tuple, prefix_trie(table, ids, **options).collect()))


@pytest.mark.parametrize("nodes", [3, 10_000])
def test_nodes_equal_a_plain_trie(spark, nodes):
    turns = made_up_turns(60, seed=nodes)
    assert built(spark, turns, more=[500, 3], component_nodes=nodes) == plain_trie(turns, more=[500, 3])


def test_a_long_dialogue_and_many_equal_ones(spark):
    chain = [(7, k, "user", str(k)) for k in range(150)] + [(8, k, "user", str(k)) for k in range(90)]
    copies = [(c, k, "user", "same") for c in range(20, 60) for k in range(2)]
    assert built(spark, chain + copies, component_nodes=20) == plain_trie(chain + copies)


def test_empty_tables_and_silent_conversations(spark):
    assert built(spark, []) == []
    assert built(spark, [], more=[4, 2]) == plain_trie([], more=[4, 2])


def test_sums_over_subtrees_of_any_forest():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randrange(1, 40)
        parents = [rng.choice([-1, *range(max(0, k - rng.choice([1, 3, 40])), k)]) if k else -1 for k in range(n)]
        values = [(rng.randrange(9), 1) for _ in range(n)]
        plain = [list(v) for v in values]
        for k in reversed(range(n)):
            if parents[k] >= 0:
                plain[parents[k]] = [a + b for a, b in zip(plain[parents[k]], plain[k], strict=True)]
        assert decompose(parents, values) == plain
