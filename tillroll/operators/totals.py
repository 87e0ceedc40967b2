"""Revenue totals: per day and category or product, per time bucket, per product.

All of these are hash aggregations with a partial (map-side) step, so a product that
holds a large share of the feed is summed where it is read and only one row per key
and task crosses the shuffle.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.timecols import floor_to, parse_duration, utc_hour


def daily_category_totals(enriched: DataFrame) -> DataFrame:
    """Revenue per (sale_date, category) over enriched sales; amount is never multiplied by quantity."""
    return enriched.groupBy("sale_date", "category").agg(F.sum("amount").alias("total_amount"))


def category_totals_from_products(product_totals: DataFrame, catalog: DataFrame,
                                  group: list[str] | None = None, broadcast: bool | None = None) -> DataFrame:
    """Category totals from per-product totals: join the catalog after aggregating.

    Summing sales joined to the catalog equals joining per-product sums to it and
    summing again (a code listed n times contributes n times either way).  The join
    then sees one row per day and product instead of one per sale, so neither its
    size nor a hot product's skew grows with the feed.  ``group`` lists the columns
    kept beside ``category`` (default ``sale_date``); ``product_totals`` holds them,
    ``product_code`` and ``total_amount``.
    """
    from tillroll.operators.enrich import enrich_category

    group = ["sale_date"] if group is None else group
    columns = group + (["product_code"] if "product_code" not in group else []) + ["total_amount"]
    joined = enrich_category(product_totals.select(*columns), catalog, broadcast)
    return joined.groupBy(*group, "category").agg(F.sum("total_amount").alias("total_amount"))


def daily_product_totals(sales: DataFrame) -> DataFrame:
    """Revenue per (sale_date, product_code), without the menu join."""
    return sales.groupBy("sale_date", "product_code").agg(F.sum("amount").alias("total_amount"))


def daily_revenue_totals(sales: DataFrame) -> DataFrame:
    """Per day: number of sales, revenue, and number of distinct product codes."""
    return sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("amount").alias("total_amount"),
        F.countDistinct("product_code").alias("product_count"),
    )


def filter_business_day(sales: DataFrame, as_of) -> DataFrame:
    """Sales of one business day ``as_of`` (a date or 'yyyy-MM-dd'); never the system clock.

    On a table partitioned by ``sale_date`` this prunes to one partition.
    """
    return sales.where(F.col("sale_date") == F.lit(as_of).cast("date"))


def sales_by_time(sales: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Revenue per transaction-time bucket aligned to 1970-01-01 00:00 UTC.

    Sales with a null ``sale_ts`` are left out and empty buckets are omitted.  Follow
    :func:`filter_business_day` with it for one day's hourly revenue.
    """
    seconds = parse_duration(bucket)
    return (
        sales.where(F.col("sale_ts").isNotNull())
        .groupBy(floor_to(F.col("sale_ts"), seconds).alias("bucket_start"))
        .agg(F.sum("amount").alias("total_amount"))
    )


def minute_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and number of sales per minute of transaction time."""
    return (
        sales.where(F.col("sale_ts").isNotNull())
        .groupBy(floor_to(F.col("sale_ts"), 60).alias("bucket_start"))
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("sale_count"))
    )


def hourly_category_revenue(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue per (sale_date, hour of sale_ts, category); sales without a time are left out.

    Sales are summed per day, hour and product before the catalog join.
    """
    per_product = (
        sales.where(F.col("sale_ts").isNotNull())
        .groupBy("sale_date", utc_hour(F.col("sale_ts")).alias("hour"), "product_code")
        .agg(F.sum("amount").alias("total_amount"))
    )
    return category_totals_from_products(per_product, catalog, ["sale_date", "hour"]).select(
        "sale_date", "hour", "category", "total_amount"
    )


def weekday_hour_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, sales and distinct days per (ISO weekday of sale_date, hour of sale_ts)."""
    return (
        sales.where(F.col("sale_ts").isNotNull())
        .groupBy(
            # dayofweek is 1 = Sunday ... 7 = Saturday; shift to ISO 1 = Monday ... 7 = Sunday.
            (F.pmod(F.dayofweek("sale_date") + 5, F.lit(7)) + 1).alias("weekday"),
            utc_hour(F.col("sale_ts")).alias("hour"),
        )
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count(F.lit(1)).alias("sale_count"),
            F.countDistinct("sale_date").alias("days"),
        )
    )


def rolling_revenue(sales: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Revenue in sliding windows ``[start, start + length)``, starts on multiples of ``slide``.

    Each sale is counted in every window containing its ``sale_ts``.  Windows with no
    sale are omitted.
    """
    # Sums of the longest spans that windows never cut are spread over the windows, not the sales.
    span = gcd(parse_duration(length), parse_duration(slide))
    spans = (
        sales.where(F.col("sale_ts").isNotNull())
        .groupBy(floor_to(F.col("sale_ts"), span).alias("span"))
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        spans.groupBy(F.window("span", length, slide).alias("w"))
        .agg(F.sum("amount").alias("total_amount"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "total_amount",
        )
    )


def product_first_last_sale(sales: DataFrame) -> DataFrame:
    """Per product code: first and last sale day and time, days sold and revenue."""
    return sales.groupBy("product_code").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.min("sale_ts").alias("first_ts"),
        F.max("sale_ts").alias("last_ts"),
        F.countDistinct("sale_date").alias("days_sold"),
        F.sum("amount").alias("total_amount"),
    )


def unknown_product_revenue(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales and revenue per (sale_date, product_code) of codes no catalog row lists.

    Sales are summed per day and code first; the anti-join then meets one row per
    day and code, against the catalog's distinct codes.
    """
    codes = catalog.select("product_code").distinct()
    per_product = sales.groupBy("sale_date", "product_code").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("amount").alias("total_amount")
    )
    return per_product.join(codes, on="product_code", how="left_anti").select(
        "sale_date", "product_code", "sale_count", "total_amount"
    )


def category_product_gap(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile product-level and category-level revenue per day.

    ``category_total = product_total - unlisted_amount + multi_listed_extra``: a code
    missing from the catalog drops out of category totals, and a code listed n times
    counts n times.  The catalog is first reduced to one row per code with its number
    of listings, and sales are summed per day and code before meeting it, so the join
    sees one row per day and code and never multiplies rows.
    """
    listings = catalog.groupBy("product_code").agg(F.count(F.lit(1)).alias("listings"))
    per_product = sales.groupBy("sale_date", "product_code").agg(F.sum("amount").alias("amount"))
    joined = per_product.join(listings, on="product_code", how="left")
    n = F.coalesce(F.col("listings"), F.lit(0))
    return joined.groupBy("sale_date").agg(
        F.sum("amount").alias("product_total"),
        F.coalesce(F.sum(F.col("amount") * n), F.lit(0)).cast("bigint").alias("category_total"),
        F.coalesce(F.sum(F.when(n == 0, F.col("amount"))), F.lit(0)).cast("bigint").alias("unlisted_amount"),
        F.coalesce(F.sum(F.when(n >= 2, F.col("amount") * (n - 1))), F.lit(0)).cast("bigint")
        .alias("multi_listed_extra"),
    )


def seeded_product_totals(sales: DataFrame, opening: DataFrame) -> DataFrame:
    """Opening totals carried forward: per (sale_date, product_code) in either input,
    ``opening + added = total_amount``."""
    added = daily_product_totals(sales).withColumnRenamed("total_amount", "added")
    seed = opening.groupBy("sale_date", "product_code").agg(F.sum("total_amount").alias("opening"))
    return (
        seed.join(added, on=["sale_date", "product_code"], how="full_outer")
        .select(
            "sale_date",
            "product_code",
            F.coalesce("opening", F.lit(0)).cast("bigint").alias("opening"),
            F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        )
        .withColumn("total_amount", F.col("opening") + F.col("added"))
    )
