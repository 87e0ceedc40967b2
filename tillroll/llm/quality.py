"""Document quality: histogram gradient-boosted trees over statistics of the whole text.

Spark computes the statistics where the documents lie.  The trees are grown from the
statistics of a bounded sample of labelled documents and then flattened into arrays, so
that a batch of documents walks down all trees with a few numpy lookups a level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textarrays import blocks, words

#: Kinds of bytes whose share of the text is a statistic.
_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "line": b"\n\r",
    "stop": b".,;:",
    "loud": b"!?",
    "mark": b"\"'()-",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
}
STATISTICS = [*_KINDS, "wide", "words", "word_length", "repeats", "distinct", "word_spread", "lines"]


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` a document; all zero for a text without bytes."""
    n, lengths = len(offsets) - 1, np.diff(offsets)
    filled = lengths > 0
    out = np.zeros((n, len(STATISTICS)))
    size = np.maximum(lengths, 1)
    kind = np.full(256, len(_KINDS), np.uint8)
    for k, members in enumerate(_KINDS.values()):
        kind[list(members)] = k
    kinds = kind[data]
    row_of = np.repeat(np.arange(n), lengths)
    counts = np.bincount(row_of * (len(_KINDS) + 1) + kinds, minlength=n * (len(_KINDS) + 1)).reshape(n, -1)
    out[:, : len(_KINDS) + 1] = counts / size[:, None]

    found = words(data, offsets)
    number = np.bincount(found.row, minlength=n)
    many = np.maximum(number, 1)
    lengths_of_words = (found.end - found.start).astype(float)
    mean = np.bincount(found.row, lengths_of_words, n) / many
    same = (found.hash[1:] == found.hash[:-1]) & (found.row[1:] == found.row[:-1])
    keys = np.sort((found.row.astype(np.uint64) << np.uint64(40)) | (found.hash >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n)
    squares = np.bincount(found.row, lengths_of_words**2, n) / many
    at = len(_KINDS) + 1
    out[:, at] = np.log1p(number)
    out[:, at + 1] = mean
    out[:, at + 2] = np.bincount(found.row[1:][same], minlength=n) / many
    # The share of distinct words falls with a text's length; its exponent does not.
    out[:, at + 3] = np.where(number > 1, np.log(np.maximum(distinct, 1)) / np.log(np.maximum(many, 2)), filled)
    out[:, at + 4] = np.sqrt(np.maximum(squares - mean**2, 0))
    out[:, at + 5] = counts[:, list(_KINDS).index("line")] / many
    return out


class Trees(NamedTuple):
    """Complete binary trees as arrays: inner nodes by level, then the leaves' values."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(x), len(self.feature)), np.int64)
        rows = np.arange(len(x))[:, None]
        inner = self.feature.shape[1]
        while inner and node[0, 0] < inner:
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.start + self.leaf[trees, node - inner].sum(axis=1))))


def grow_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, bins: int = 64, rate: float = 0.15, smooth: float = 4.0
) -> Trees:
    """Boost ``trees`` trees on the log loss; splits are sought between histogram bins only."""
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    if len(y) == 0:
        return out
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)])
    width = bins + 1
    flat = binned + np.arange(x.shape[1]) * width
    margin = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first = 2**level - 1
            for k in range(first, 2 * first + 1):
                own = np.flatnonzero(node == k)
                if len(own) < 2:
                    continue
                cells = flat[own].ravel()
                sums = [
                    np.bincount(cells, np.repeat(v[own], x.shape[1]), x.shape[1] * width).reshape(-1, width).cumsum(axis=1)
                    for v in (slope, bend)
                ]
                (g, h), (all_g, all_h) = sums, (s[:, -1:] for s in sums)
                gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
                feature, cut = np.unravel_index(gain.argmax(), gain.shape)
                if gain[feature, cut] > 1e-9 and cut < len(cuts[feature]):
                    out.feature[t, k], out.threshold[t, k] = feature, cuts[feature][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        out.leaf[t] = rate * g / (h + smooth)
        margin += out.leaf[t, leaf]
    return out


def _measured(docs: DataFrame, extra: str = "") -> DataFrame:
    """(id, statistics, and the third column if ``extra`` names it) for rows of (id, text, ...)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                values = statistics(data, offsets)
                ends = pa.array(np.arange(0, values.size + 1, values.shape[1]), pa.int32())
                columns = [batch.column(0).slice(first, len(values)), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))]
                columns += [batch.column(2).slice(first, len(values))] if extra else []
                yield pa.RecordBatch.from_arrays(columns, ["id", "statistics", extra][: len(columns)])

    return docs.mapInArrow(measure, "id long, statistics array<double>" + (f", {extra} int" if extra else ""))


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    train: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 8000,
) -> Trees:
    """Trees learnt from up to ``sample`` labelled documents, chosen by a hash of their id.

    ``train`` restricts the rows of ``labels``.  Labels other than 0 and 1 are not used.
    Only the sample's statistics reach the driver.  Without labelled documents every score
    is one half.
    """
    usable = F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()
    chosen = (
        labels.filter(usable if train is None else usable & train)
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample)
    )
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = _measured(texts.join(F.broadcast(chosen), "id").select("id", "text", "label"), "label").collect()
    rows.sort(key=lambda row: (row["id"], row["label"]))
    x = np.array([row["statistics"] for row in rows]).reshape(-1, len(STATISTICS))
    return grow_trees(x, np.array([row["label"] for row in rows], float))


def score_quality(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every document, from its whole text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                scores = shared.value.scores(statistics(data, offsets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(scores)), pa.array(scores)], ["doc_id", "score"]
                )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).toDF("doc_id", "text").mapInArrow(
        score, "doc_id long, score double"
    )


def good_documents(docs: DataFrame, trees: Trees, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score under ``least``; columns and values stay as they are.

    Each row is judged by its own text where it lies, so nothing is shuffled, and rows that
    repeat an id or have none are judged like all others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(statistics(data, offsets)) for _, data, offsets in blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.filter(score(F.col(text_col)) >= least)
