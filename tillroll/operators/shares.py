"""Shares and rankings over already-aggregated totals.

Windows here always run on totals (one row per day and category or product), never
on raw sales: the per-day partitions hold at most one row per product, however
large the feed grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _share(total: str, whole) -> F.Column:
    """total / whole as an unrounded double, null when the whole is 0."""
    return F.try_divide(F.col(total).cast("double"), whole.cast("double"))


def category_share(category_totals: DataFrame) -> DataFrame:
    """Each category's share of its day's category revenue (null on a zero day)."""
    day = Window.partitionBy("sale_date")
    return category_totals.select(
        "sale_date",
        "category",
        "total_amount",
        _share("total_amount", F.sum("total_amount").over(day)).alias("share"),
    )


def share_change(shares: DataFrame, item: str = "category") -> DataFrame:
    """Day-over-day change of each item's share: ``share - prev_share``.

    ``prev_share`` is the same item's share on the previous calendar day, null when
    that day has no row for it.
    """
    by_item = Window.partitionBy(item).orderBy("sale_date")
    prev_date = F.lag("sale_date").over(by_item)
    prev = F.when(prev_date == F.date_sub("sale_date", 1), F.lag("share").over(by_item))
    return (
        shares.select("sale_date", item, "share", prev.alias("prev_share"))
        .withColumn("share_change", F.col("share") - F.col("prev_share"))
    )


def top_n_with_rest(
    totals: DataFrame,
    group: list[str],
    item: str = "product_code",
    n: int = 10,
    other: str = "ETC",
) -> DataFrame:
    """Per group, the n largest items by ``total_amount`` and one ``other`` row for the rest.

    Ranks run 1, 2, 3 ... by total descending, ties by item ascending as text.  The
    rest, when there is any, becomes one row with rank ``n + 1``.  ``share`` is each
    row's fraction of the group total (null when that is 0), so a group's rows add
    up to its whole total.  Output: group columns, ``item``, ``rank``,
    ``total_amount``, ``share``.
    """
    ranking = Window.partitionBy(*group).orderBy(F.col("total_amount").desc(), F.col(item).asc())
    # Filtering on the rank lets every task drop all but its own top n before the shuffle.
    top = (
        totals.select(*group, F.col(item).alias("item"), "total_amount", F.row_number().over(ranking).alias("rank"))
        .where(F.col("rank") <= n)
        .groupBy(*group)
        .agg(F.collect_list(F.struct("item", "rank", "total_amount")).alias("top"))
    )
    whole = totals.groupBy(*group).agg(F.sum("total_amount").alias("whole"), F.count(F.lit(1)).alias("items"))
    in_top = F.aggregate("top", F.lit(0).cast("bigint"), lambda total, row: total + row["total_amount"])
    rest = F.struct(
        F.lit(other).alias("item"), F.lit(n + 1).alias("rank"), (F.col("whole") - in_top).alias("total_amount")
    )
    rows = F.when(F.col("items") > n, F.concat("top", F.array(rest))).otherwise(F.col("top"))
    return whole.join(top, group).select(*group, "whole", F.explode(rows).alias("row")).select(
        *group, "row.item", "row.rank", "row.total_amount", _share("row.total_amount", F.col("whole")).alias("share")
    )


def top_product_share(product_totals: DataFrame, n: int = 10, other: str = "ETC") -> DataFrame:
    """Per day, the top n products with an ``other`` row for the rest, and their shares."""
    return top_n_with_rest(product_totals, ["sale_date"], "product_code", n, other)


def trending_products(product_totals: DataFrame, days: int = 7) -> DataFrame:
    """Each product's day revenue against its average over the ``days`` calendar days before.

    Missing days count as 0.  ``ratio`` is null when the trailing average is 0.
    """
    trailing = (
        Window.partitionBy("product_code")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-days, -1)
    )
    avg = F.coalesce(F.sum("total_amount").over(trailing), F.lit(0)).cast("double") / days
    return (
        product_totals.select("sale_date", "product_code", "total_amount", avg.alias("trailing_avg"))
        .withColumn("ratio", _share("total_amount", F.col("trailing_avg")))
    )
