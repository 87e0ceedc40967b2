"""Estimates with bounded memory: distinct counts, quantiles, heavy products, samples.

These use Spark's mergeable aggregate sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), which combine map-side like any other
aggregate, so their memory per group is fixed whatever the volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation for distinct product counts.
DISTINCT_RSD = 0.02
# Quantile summary accuracy: rank error is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products_daily(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day, an estimate of distinct product codes sold, and the exact number of sales."""
    return sales.groupBy("sale_date").agg(
        F.approx_count_distinct("product_code", rsd).alias("approx_products"),
        F.count(F.lit(1)).alias("exact_sales"),
    )


def approx_amount_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: number of sales and approximate median, 90th and 99th percentile amount.

    Each estimate is an amount that occurs in the category, with rank error about
    ``1 / accuracy`` of the category's sales.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        enriched.groupBy("category")
        .agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
        .select(
            "category",
            "sales",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product codes holding at least ``min_share`` of all sales, with count and share.

    One pass over the sales: per-code counts are combined map-side, so the shuffle
    carries one row per code and task.  The counts (one row per distinct code) are
    kept once, and the grand total is summed from them as a single number, so no
    step gathers rows into one task.  The counts are exact, so the threshold is
    applied without error.
    """
    counts = (
        sales.groupBy("product_code").agg(F.count(F.lit(1)).alias("approx_count")).checkpoint(eager=True)
    )
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    if total == 0:
        return counts.select(
            "product_code", "approx_count", F.lit(None).cast("double").alias("share")
        ).where(F.lit(False))
    return counts.select(
        "product_code", "approx_count", (F.col("approx_count") / F.lit(float(total))).alias("share")
    ).where(F.col("approx_count") >= F.lit(min_share * total))


def sampled_daily_revenue(sales: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Daily revenue estimated from a Bernoulli sample: each sale kept with probability ``fraction``.

    ``est_total`` = sampled sum / fraction, an unbiased estimate of the day's revenue.
    """
    sample = sales.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.sum("amount").cast("double") / fraction).alias("est_total"),
    )
