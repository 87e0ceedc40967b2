"""Which tokens of one tokenizer cover the same text as which tokens of another.

Tokenizer A (byte-level merges) and tokenizer B (SentencePiece) encode the same bytes, a space
and the text.  Where a token of A and one of B end at the same byte, the text can be cut, and
the tokens between two such places form a group.

The places come from merging the sorted ends of both.  The merge path splits that work evenly,
however the tokens are spread: a binary search along each diagonal finds how many ends of A and
of B come before the n-th merged one, so pieces of equal length merge on their own, all at the
same time.  A piece whose first end of B meets the last end of A before it closes that group
across the border.

The two tokens that close a group are a link.  :func:`link_statistics` counts over all documents
how often two ids are linked, and says of each document how usual its links are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import mergeautomaton
from tillroll.llm.textarrays import blocks

MODEL_FILE = "piece_bpe_32k.model"
#: Merged ends in a piece of the merge path.
PIECE = 128
#: Up to so many linked pairs of ids, some 100 MB, their counts go to every executor; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

_models: dict[str, Pieces] = {}


class Pieces(NamedTuple):
    """A SentencePiece model and the bytes of each of its pieces."""

    model: sentencepiece.SentencePieceProcessor
    labels: list[bytes]


def read_model(path: str | None = None) -> bytes:
    """A model file; by default ``MODEL_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _pieces(proto: bytes) -> Pieces:
    """The loaded model, once a process."""
    key = sha256(proto).hexdigest()
    if key not in _models:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        names = map(model.id_to_piece, range(model.get_piece_size()))
        labels = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        _models[key] = Pieces(model, labels)
    return _models[key]


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both have; both are strictly rising."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    diagonals = np.minimum(np.arange(0, total + piece, piece), total)
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():  # how many of the first n merged ends are of A; of equal ends A's comes first
        middle = (low + high) // 2
        more = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low = np.where(more, middle + 1, low)
        high = np.where(open_ & ~more, middle, high)
    at_a, at_b = low[:-1].copy(), (diagonals - low)[:-1]
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    partner = np.full(len(b), -1)
    for _ in range(piece):  # one merged end of every piece; the last piece may run on into the guards
        of_b = b[at_b] < a[at_a]
        mine = at_b[of_b]
        before = at_a[of_b] - 1
        met = (before >= 0) & (a[before] == b[mine])
        partner[mine[met]] = before[met]
        at_b = at_b + of_b
        at_a = np.minimum(at_a + ~of_b, len(a) - 1)
    found = np.flatnonzero(partner[:-1] >= 0)
    return partner[found], found


def _written(ids: tuple[np.ndarray, np.ndarray], closing: tuple[np.ndarray, np.ndarray], names: list[str]) -> list[str]:
    """The ids of both sides as text, in the order of groups: A's, then B's.  ``closing``: places of the last ids of groups."""
    sizes = [np.diff(c, prepend=-1) for c in closing]
    group = [np.repeat(np.arange(len(s)), s) for s in sizes]
    place_a = np.arange(len(ids[0])) + (np.cumsum(sizes[1]) - sizes[1])[group[0]]
    place_b = np.arange(len(ids[1])) + np.cumsum(sizes[0])[group[1]]
    codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    codes[place_a], codes[place_b] = ids[0] * 3, ids[1] * 3
    codes[place_a[closing[0]]] += 1
    codes[place_b[closing[1]]] += 2
    return list(map(names.__getitem__, codes.tolist()))


def align(docs: DataFrame, description: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, pairs, times): one row for each row of ``docs``.

    ``groups`` has the ids of each group as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` has the different
    links as id of A * 2^32 + id of B, and ``times`` how often the document has each.
    Null and empty texts have no tokens, nor have texts that B does not render exactly, such as
    those with U+2581: all counts are 0 and ``groups`` is empty.  Strings of special tokens are
    ordinary text.  Ids may be null or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast((description, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_one, second = mergeautomaton.encoder(shared.value[0], special=False), _pieces(shared.value[1])
        size_a, size_b = (np.array(list(map(len, x.labels))) for x in (first_one, second))
        names = [f"{k}{end}" for k in range(max(len(size_a), len(size_b))) for end in ",|;"]
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                data, rows = data.tobytes(), len(offsets) - 1
                texts = [data[x:y] for x, y in zip(offsets[:-1], offsets[1:], strict=True)]
                ids_a, ids_b = [], []
                for text, tokens in zip(texts, second.model.encode([t.decode() for t in texts], num_threads=1), strict=True):
                    whole = b" " + text
                    same = text and b"".join(map(second.labels.__getitem__, tokens)) == whole
                    ids_a.append(first_one.encode(whole.decode()) if same else np.zeros(0, np.int32))
                    ids_b.append(np.array(tokens if same else [], np.int32))
                n_a, n_b = np.array(list(map(len, ids_a))), np.array(list(map(len, ids_b)))
                all_a, all_b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
                closing = common_ends(np.cumsum(size_a[all_a]), np.cumsum(size_b[all_b]))
                row = np.repeat(np.arange(rows), n_a)[closing[0]]
                n_groups = np.bincount(row, minlength=rows)
                written = _written((all_a, all_b), closing, names)
                cuts = np.concatenate(([0], np.cumsum(n_a + n_b)))
                groups = ["".join(written[x:y])[:-1] for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
                links, times = np.unique((row * len(size_a) + all_a[closing[0]]) * len(size_b) + all_b[closing[1]], return_counts=True)
                links, of_b = np.divmod(links, len(size_b))
                row, of_a = np.divmod(links, len(size_a))
                bounds = pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, rows),
                        *map(pa.array, (n_a, n_b, n_groups)),
                        pa.array(groups, pa.string()),
                        pa.ListArray.from_arrays(bounds, pa.array(of_a << 32 | of_b)),
                        pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32())),
                    ],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"
    )


def link_statistics(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of its links.

    A pair's count is the number of links in all documents that have it.  ``n_best`` counts the
    document's links whose pair has the highest count of all pairs with that id of B, ties
    included; ``count_sum`` adds up the counts over its links.
    """
    aligned = aligned.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    counts = links.groupBy("pair").agg(F.sum("times").alias("count")).checkpoint()
    of_b = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("of_b")
    highest = counts.groupBy(of_b).agg(F.max("count").alias("highest"))
    judged = counts.select("pair", "count", of_b).join(highest, "of_b").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")
    )
    if counts.count() <= BROADCAST_PAIRS:
        judged = F.broadcast(judged)
    sums = links.join(judged, "pair").groupBy("_row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return aligned.drop("pairs", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
