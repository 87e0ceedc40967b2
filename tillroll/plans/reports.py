"""Batch reports over a tables folder: parsed sales, catalog, totals, shares, rankings.

Each function takes ``(spark, tables_dir)`` and optional parameters and returns a
DataFrame.  They read the whole landed feed; replays and retries count unless a
report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.timecols import floor_to, utc_hour
from tillroll.operators import forecast, running, shares, shops, totals
from tillroll.operators.parsing import parse_sales as _parse_sales
from tillroll.operators.parsing import rejected_lines as _rejected_lines
from tillroll.operators.parsing import unwrap_envelope as _unwrap_envelope
from tillroll.plans import jobs
from tillroll.plans import tables as T
from tillroll.session import checkpoint_root, new_work_dir

SALE_OUTPUT = ["kafka_partition", "kafka_offset", "sale_date", "seq", "sale_ts",
               "product_code", "quantity", "amount"]


def parse_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales of every countable feed line, with its topic position."""
    return T.sales(spark, tables_dir).select(*SALE_OUTPUT)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that cannot be counted, with the first reason that applies."""
    return _rejected_lines(T.feed(spark, tables_dir))


def unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record split into message id and sales record."""
    return _unwrap_envelope(T.feed(spark, tables_dir))


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The menu as (product_code, category) rows."""
    return T.catalog(spark, tables_dir)


def enrich_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with their menu category; unknown products drop out."""
    return T.enriched(spark, tables_dir)


def filter_business_day(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sales of one business day (default: the latest day with a sale).

    Which day is the latest shows only once all lines are parsed.  So without ``as_of`` they are
    parsed into typed sales by day, of which one day is read.
    """
    if as_of:
        return totals.filter_business_day(T.sales(spark, tables_dir), as_of).select(*SALE_OUTPUT)
    sales_dir = new_work_dir(spark, "filter_business_day")
    jobs.sales_log_backfill(spark, tables_dir, sales_dir)
    return jobs.business_day_sales(spark, sales_dir)


def daily_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per business day and menu category (products summed before the menu join)."""
    return totals.category_totals_from_products(daily_product_totals(spark, tables_dir),
                                                T.catalog(spark, tables_dir))


def daily_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per business day and product code, menu or not."""
    return totals.daily_product_totals(T.sales(spark, tables_dir))


def daily_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, revenue and distinct products per business day."""
    return totals.daily_revenue_totals(T.sales(spark, tables_dir))


def sales_by_time(spark: SparkSession, tables_dir: str, bucket: str = "1 hour") -> DataFrame:
    """Revenue per transaction-time bucket across the whole feed."""
    return totals.sales_by_time(T.sales(spark, tables_dir), bucket)


def minute_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and sales per minute of transaction time."""
    return totals.minute_revenue(T.sales(spark, tables_dir))


def hourly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day, hour of transaction time and category."""
    return totals.hourly_category_revenue(T.sales(spark, tables_dir), T.catalog(spark, tables_dir))


def weekday_hour_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by ISO weekday and hour of day: when the shops sell."""
    return totals.weekday_hour_revenue(T.sales(spark, tables_dir))


def rolling_hour_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue in one-hour windows sliding every 15 minutes."""
    return totals.rolling_revenue(T.sales(spark, tables_dir), "1 hour", "15 minutes")


def product_first_last_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sale, days sold and revenue per product code."""
    return totals.product_first_last_sale(T.sales(spark, tables_dir))


def unknown_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day of product codes the menu does not list."""
    return totals.unknown_product_revenue(T.sales(spark, tables_dir), T.catalog(spark, tables_dir))


def category_product_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, product-level against category-level revenue and what explains the gap."""
    return totals.category_product_gap(T.sales(spark, tables_dir), T.catalog(spark, tables_dir))


def seeded_product_totals_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening totals carried forward by the feed's sales, per day and product."""
    return totals.seeded_product_totals(T.sales(spark, tables_dir), T.opening(spark, tables_dir))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of its day's category revenue."""
    return shares.category_share(daily_category_totals(spark, tables_dir))


def category_share_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each category's share."""
    return shares.share_change(category_share(spark, tables_dir), "category")


def top_product_share(spark: SparkSession, tables_dir: str, n: int = 10, other: str = "ETC") -> DataFrame:
    """Per day, the top products by revenue with the rest folded into one row."""
    return shares.top_product_share(daily_product_totals(spark, tables_dir), n, other)


def top_product_share_by_category(spark: SparkSession, tables_dir: str, n: int = 10,
                                  other: str = "ETC") -> DataFrame:
    """Per day and category, the top products with the rest folded, as category shares."""
    per_product = totals.category_totals_from_products(
        daily_product_totals(spark, tables_dir), T.catalog(spark, tables_dir), ["sale_date", "product_code"]
    )
    return shares.top_n_with_rest(per_product, ["sale_date", "category"], "product_code", n, other).select(
        "sale_date", "category", "item", "rank", "total_amount", "share"
    )


def trending_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's day revenue against its trailing seven-day average."""
    return shares.trending_products(daily_product_totals(spark, tables_dir), 7)


def _day_totals(per_day: DataFrame, as_of) -> DataFrame:
    """Rows of ``as_of``, or of the latest day when it is None, from a small per-day table.

    Without ``as_of`` the table is checkpointed first, so finding the latest day
    and the report itself share one pass over the feed.
    """
    if as_of is None:
        per_day = per_day.checkpoint(eager=True)
        as_of = per_day.agg(F.max("sale_date")).first()[0]
    return totals.filter_business_day(per_day, as_of)


def today_category_share(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Category shares of one business day (default: the latest day with a sale)."""
    sales = T.sales(spark, tables_dir)
    if as_of is not None:
        sales = totals.filter_business_day(sales, as_of)
    products = _day_totals(totals.daily_product_totals(sales), as_of)
    return shares.category_share(totals.category_totals_from_products(products, T.catalog(spark, tables_dir)))


def today_top_product_share(spark: SparkSession, tables_dir: str, as_of=None, n: int = 10,
                            other: str = "ETC") -> DataFrame:
    """One business day's top products with the rest as one row, and their shares."""
    sales = T.sales(spark, tables_dir)
    if as_of is not None:
        sales = totals.filter_business_day(sales, as_of)
    return shares.top_product_share(_day_totals(totals.daily_product_totals(sales), as_of), n, other)


def today_hourly_revenue(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One business day's revenue by hour of transaction time."""
    sales = T.sales(spark, tables_dir)
    if as_of is not None:
        sales = totals.filter_business_day(sales, as_of)
    per_day_hour = (
        sales.where(F.col("sale_ts").isNotNull())
        .groupBy("sale_date", floor_to(F.col("sale_ts"), 3600).alias("bucket_start"))
        .agg(F.sum("amount").alias("total_amount"))
    )
    return _day_totals(per_day_hour, as_of).select("bucket_start", "total_amount")


def running_product_totals(spark: SparkSession, tables_dir: str, order_by: str = "seq") -> DataFrame:
    """Every sale with the running revenue of its day and product up to and including it."""
    return running.running_totals(
        T.sales(spark, tables_dir).select(*SALE_OUTPUT),
        keys=["sale_date", "product_code"],
        order=[order_by, "kafka_partition", "kafka_offset"],
    )


def running_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched sale with the running revenue of its day and category."""
    return running.running_totals(
        T.enriched(spark, tables_dir),
        keys=["sale_date", "category"],
        order=["seq", "kafka_partition", "kafka_offset"],
    )


def daily_revenue_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Next week's daily revenue per category, forecast from the daily category totals."""
    checkpoint_root(spark)
    products = daily_product_totals(spark, tables_dir).checkpoint()
    first, last = products.agg(F.min("sale_date"), F.max("sale_date")).first()
    categories = totals.category_totals_from_products(products, T.catalog(spark, tables_dir))
    return forecast.forecast_category_revenue(categories, first, last, horizon)


def hourly_revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose revenue departs from the normal level of their weekday and hour."""
    hourly = (
        T.sales(spark, tables_dir)
        .where(F.col("sale_ts").isNotNull())
        .groupBy("sale_date", utc_hour(F.col("sale_ts")).alias("hour"))
        .agg(F.sum("amount").alias("total_amount"))
    )
    return forecast.hourly_revenue_anomalies(hourly)


def _sales_with_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse_sales(T.feed(spark, tables_dir), keep=["msg_key"])


def store_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and revenue per business day and shop."""
    return shops.store_daily_revenue(_sales_with_keys(spark, tables_dir))


def till_silence_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sale and longest silence per business day and till."""
    return shops.till_silence(_sales_with_keys(spark, tables_dir))


def till_refund_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales followed within five minutes by an equal one at the same till: possible double bookings."""
    return shops.till_refund_pairs(_sales_with_keys(spark, tables_dir))


def product_quantity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per business day and product."""
    return shops.product_quantities(T.sales(spark, tables_dir))


def mispriced_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose amount does not fit the product's usual price."""
    columns = ["kafka_partition", "kafka_offset", "sale_date", "product_code", "quantity", "amount", "usual_price"]
    return shops.mispriced_sales(T.sales(spark, tables_dir)).select(*columns)
