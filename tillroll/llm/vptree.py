"""Nearest neighbours by vantage-point trees, one a shard.

Vectors are dealt into shards of bounded size.  A shard's tree halves its vectors again and
again by their distance to a vantage point.  By the triangle inequality a half can be left
out if it lies further from the query than the nearest vectors found so far; ``factor``
shrinks that bound.  A factor of 1 gives exact results, a smaller one leaves out more.
Every shard answers every query, in blocks of queries, and the answers are merged.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

SHARD = 16_384
QUERIES = 4_096
LEAF = 256
FACTOR = 0.9


class VantageTree:
    """A tree over the rows of ``vectors``; its nodes are tuples, its leaves arrays of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self.ids, self.vectors, self.leaf = ids, vectors, leaf
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        centre = self.vectors[rows[0]]
        # Of a few far points the furthest serves best, as distances to it spread most.
        far = rows[np.linalg.norm(self.vectors[rows] - centre, axis=1).argmax()]
        away = np.linalg.norm(self.vectors[rows] - self.vectors[far], axis=1)
        order, half = np.argsort(away, kind="stable"), len(rows) // 2
        # Halves of equal size, whatever the distances: those at the radius itself may lie on either side.
        return far, away[order[half]], self._split(rows[order[:half]]), self._split(rows[order[half:]])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of each query's ``k`` nearest other vectors; missing ones have an infinite distance."""
        best = np.full((len(queries), k), np.iinfo(np.int64).max)
        reach = np.full((len(queries), k), np.inf)

        def look(rows: np.ndarray, who: np.ndarray) -> None:
            for first in range(0, len(rows), self.leaf):
                part = rows[first : first + self.leaf]
                for own in np.array_split(who, max(1, len(who) // 256)):
                    gaps = self.vectors[part][None] - queries[own][:, None]
                    away = np.sqrt(np.einsum("qrd,qrd->qr", gaps, gaps))
                    away[self.ids[part][None] == ids[own][:, None]] = np.inf
                    both = np.concatenate((reach[own], away), axis=1)
                    names = np.concatenate((best[own], np.broadcast_to(self.ids[part], away.shape)), axis=1)
                    order = np.lexsort((names, both))[:, :k]
                    reach[own] = np.take_along_axis(both, order, 1)
                    best[own] = np.take_along_axis(names, order, 1)

        def descend(node, who: np.ndarray) -> None:
            """First the half that holds the query, then the other one if it can hold anything nearer."""
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                look(node, who)
                return
            far, radius, inside, outside = node
            away = np.linalg.norm(queries[who] - self.vectors[far], axis=1)
            within = away <= radius
            for near, other, own in ((inside, outside, within), (outside, inside, ~within)):
                descend(near, who[own])
                descend(other, who[own][np.abs(away[own] - radius) <= factor * reach[who[own], -1]])

        descend(self.root, np.arange(len(queries)))
        return best, reach


def nearest(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    factor: float = FACTOR,
    shard: int = SHARD,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors of each row that ``is_query`` names.

    score is the Euclidean distance in double precision; equals go by the smaller id.
    Vectors that are null, empty, zero, or hold a null or a number that is not finite take no
    part, nor do rows without an id or of another length than most.  Rows that repeat an id
    count once.
    """
    checkpoint_root(vectors.sparkSession)
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.filter(F.col(id_col).isNotNull() & whole & F.exists(vector_col, lambda x: x != 0))
        .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
        .dropDuplicates(["id"])
        .checkpoint()
    )
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    usable = usable.filter(F.size("vector") == (sizes[0]["size"] if sizes else 0))
    shards = max(1, -(-(sizes[0]["count"] if sizes else 0) // shard))
    blocks = max(1, -(-usable.filter("asks").count() // QUERIES))

    spread = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    stored = usable.select("id", "vector", spread, every_block)
    asked = usable.filter("asks").select("id", "vector", block, every_shard)

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if own.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = own.sort_values("id")
        tree = VantageTree(own["id"].to_numpy(), np.stack(own["vector"].to_numpy()))
        ids = queries["id"].to_numpy()
        found, away = tree.search(ids, np.stack(queries["vector"].to_numpy()), k, factor)
        rows = pd.DataFrame({"query_id": np.repeat(ids, k), "vec_id": found.ravel(), "score": away.ravel()})
        return rows[np.isfinite(rows["score"])]

    answers = (
        stored.groupBy("shard", "block")
        .cogroup(asked.groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        answers.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
