"""Running (cumulative) totals per key, one output row per input row.

A plain ``sum().over(partitionBy(key).orderBy(...))`` sends every row of a key to one
task, so a product that holds a third of the feed would be summed by one core.
Instead the rows are range-partitioned on ``(key, order)``: Spark samples the data
and cuts a hot key into several slices of similar size.  Each slice computes local
running sums, a small table of slice totals gives each slice the sum of the slices
before it, and the two are added.  The result equals the single-window form.

The slice of each row is its range partition, which depends on Spark's sampling of
the data.  Both uses of the slices (local sums and slice totals) must see the same
assignment, so the sliced rows are written once with ``checkpoint()`` to the
session's checkpoint folder; that also cuts the lineage, so a lost executor
re-reads the slices instead of re-sampling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str = "amount",
    out: str = "running_amount",
    slices: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` that come no later in ``order``.

    Identical rows take consecutive values.  ``slices`` fixes the number of range
    slices; by default adaptive execution sizes them from the data (adjacent
    ranges are merged, so slice order still follows the sort order).
    """
    columns = df.columns
    sort_cols = [F.col(c) for c in keys + order]
    ranged = df.repartitionByRange(slices, *sort_cols) if slices else df.repartitionByRange(*sort_cols)
    tagged = ranged.withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)

    local_frame = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.withColumn("_local", F.sum(value).over(local_frame))

    before_frame = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        tagged.groupBy(*keys, "_slice")
        .agg(F.sum(value).alias("_slice_total"))
        .select(*keys, "_slice",
                F.coalesce(F.sum("_slice_total").over(before_frame), F.lit(0)).alias("_before"))
    )
    return (
        local.join(offsets, on=[*keys, "_slice"], how="inner")
        .select(*columns, (F.col("_local") + F.col("_before")).alias(out))
    )
