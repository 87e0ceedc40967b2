"""Keeping one record per message id.

The first arrival of an id is the row with the smallest ``(kafka_ts,
kafka_partition, kafka_offset)``.  It is found with a ``min`` over a struct, a
declarative aggregate that Spark combines map-side, so an id repeated across a
third of the feed is reduced where it is read and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]


def dedupe_messages(msgs: DataFrame, id_col: str = "msg_id", order: list[str] | None = None) -> DataFrame:
    """Keep the first arrival of each non-null message id; rows without an id all pass.

    ``order`` (default broker time, then partition, then offset) decides which
    arrival is first; ties beyond it are broken by the remaining columns, so the
    result does not depend on the order rows are read in.  Output columns are the
    input columns.
    """
    order = order or ARRIVAL_ORDER
    columns = msgs.columns
    rest = [c for c in columns if c not in order and c != id_col]
    first = (
        msgs.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first"))
        .select(id_col, *[F.col(f"_first.{c}").alias(c) for c in order + rest])
    )
    anonymous = msgs.where(F.col(id_col).isNull())
    return first.select(*columns).unionByName(anonymous.select(*columns))
