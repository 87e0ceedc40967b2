"""Connected components of a table of links, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); component is the smallest id reachable.

    Each turn takes the smallest label among the neighbours and then the label of that
    label, so the turns needed grow with the logarithm of a chain's length.  Every turn is
    checkpointed: a lost executor costs no more than the turn at hand.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = labels.checkpoint()
    while True:
        near = (
            both.join(labels, both["b"] == labels["id"])
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        turn = (
            lower.join(jump, "component", "left")
            .select("id", "old", F.least("component", "further").alias("component"))
            .checkpoint()
        )
        labels = turn.select("id", "component")
        if turn.filter("component < old").isEmpty():
            return labels
