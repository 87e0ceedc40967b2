"""Chat perspectives on made-up turns, and neighbours against all distances."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.chat import rotate_perspectives
from tillroll.llm.vptree import VantageTree, nearest

TURNS = "conv_id long, turn long, role string, text string, part int"


def test_every_participant_is_the_assistant_once(spark):
    # A dialogue made up for this test.
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "Ann", "Hi", 0), (1, 2, "Bo", "Hello", 0), (1, 2, "Bo", "Hello", 0), (1, 3, "Cy", None, 0)]
    seen = {r.assistant: r for r in rotate_perspectives(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(seen) == {"Ann", "Bo", "Cy"}
    assert seen["Bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ann\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=Cy\n<|im_end|>\n"
    )
    for row in seen.values():
        assert "".join(s.text for s in row.segments) == row.text
    assert [s.text for s in seen["Ann"].segments if s.train] == ["Hi<|im_end|>\n"]


def test_long_dialogues_come_in_parts_and_odd_rows_have_a_place(spark):
    rows = [(1, k, "ab"[k % 2], f"t{k}", 0) for k in range(150)] + [(2, None, None, "x", 0), (None, 1, "a", "y", 0), (3, 0, "system", "z", 0)]
    out = rotate_perspectives(spark.createDataFrame(rows, TURNS))
    assert {(r.conv_id, r.assistant, r.part) for r in out.collect()} == {(1, a, p) for a in "ab" for p in range(3)} | {(2, "unknown", None)}
    assert out.filter("conv_id = 1").select(F.sum(F.size("segments"))).head()[0] == 2 * 2 * 150
    assert rotate_perspectives(spark.createDataFrame([], TURNS)).count() == 0


def test_later_parts_keep_the_instructions(spark):
    # Turns made up for this test.
    rows = [(1, 0, "system", "Be kind.", 0), *((1, k, "ab"[k % 2], f"t{k}", 0) for k in range(1, 100)), (1, 70, "system", "Be brief.", 0)]
    rows += [(1, k, "a", "more", 0) for k in range(130, 140)]
    out = rotate_perspectives(spark.createDataFrame(rows, TURNS)).filter("assistant = 'a'").collect()
    opening = {r.part: r.text.split("<|im_end|>")[0] for r in out}
    assert opening == {0: "<|im_start|>system\nBe kind.", 1: "<|im_start|>system\nBe kind.", 2: "<|im_start|>system\nBe brief."}


def test_vectors_that_are_all_equally_far_apart():
    vectors = np.eye(1400)
    tree = VantageTree(np.arange(1400), vectors, leaf=8)
    found, away = tree.search(np.array([3, 700]), vectors[[3, 700]], 2, factor=1.0)
    assert found.tolist() == [[0, 1], [0, 1]]
    assert np.allclose(away, 2**0.5)


def brute_force(vectors, k=10):
    ids = np.array(list(vectors))
    x = np.array(list(vectors.values()), float)
    out = {}
    for query in ids[ids % 10 == 0]:
        away = np.sqrt(((x - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, away)) if ids[i] != query][:k]
        out.update({(int(query), rank): (int(ids[i]), float(away[i])) for rank, i in enumerate(order, 1)})
    return out


def test_factor_one_is_exact_and_smaller_ones_find_most(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(20, 16))
    vectors = {k: (centres[k % 20] + 0.3 * rng.normal(size=16)) for k in range(1500)}
    vectors |= {k: vectors[3] for k in range(1500, 1900)}  # many copies of one vector
    rows = [(k, [float(x) for x in v]) for k, v in vectors.items()]
    rows += [(-10, None), (-20, [0.0] * 16), (-30, [float("nan")] * 16), (-40, [None] * 16), (-50, [1.0]), (None, rows[0][1]), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = brute_force(vectors)
    for factor, least in ((1.0, 1.0), (0.9, 0.95)):
        found = nearest(table, F.col("vec_id") % 10 == 0, factor=factor, shard=700).collect()
        got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
        assert set(got) == set(want)
        assert sum(abs(got[k][1] - want[k][1]) < 1e-9 for k in want) >= least * len(want)
        if factor == 1:
            assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in nearest(table, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert nearest(table.limit(0), F.lit(True)).count() == 0
