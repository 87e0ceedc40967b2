"""Serving-store reports and batch publication.

The serving table holds daily totals under keys such as
``saleslog_totalamount_of:category_of:2025-03-05:Tea``.  Category totals are
published as per-batch increments with a 24-hour lifetime from creation; product
totals are overwritten with a 24-hour lifetime renewed on every write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.timecols import floor_to
from tillroll.session import checkpoint_root, new_work_dir
from tillroll.streaming import sinks
from tillroll.functions.keys import product_key
from tillroll.operators import serving, totals
from tillroll.operators.parsing import parse_sales
from tillroll.plans import tables as T

WITH_ARRIVAL = ["kafka_partition", "kafka_offset", "kafka_ts"]


def feed_start(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """Broker time of the feed's first record: the default 'now' for reading the store."""
    return T.feed(spark, tables_dir).agg(F.min("kafka_ts")).first()[0]


def serving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily category and product totals named with the serving key layout."""
    # Small (days x products) and used twice: computed once and kept.
    products = totals.daily_product_totals(T.sales(spark, tables_dir)).checkpoint(eager=True)
    cats = totals.category_totals_from_products(products, T.catalog(spark, tables_dir))
    return serving.serving_rows(cats, products)


def read_serving(spark: SparkSession, tables_dir: str, as_of=None, keys=None) -> DataFrame:
    """Totals still live in the store at ``as_of`` (default: when the feed starts)."""
    as_of = as_of or feed_start(spark, tables_dir)
    return serving.read_serving(T.store(spark, tables_dir), as_of, keys)


def serving_expiry_sweep(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Keys expired by ``as_of`` (default: when the feed starts) that a sweep would remove."""
    as_of = as_of or feed_start(spark, tables_dir)
    return serving.serving_expiry_sweep(T.store(spark, tables_dir), as_of)


def serving_vs_recomputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored product totals against totals recomputed from the feed."""
    checkpoint_root(spark)
    products = totals.daily_product_totals(T.sales(spark, tables_dir)).checkpoint()
    first, last = products.agg(F.min("sale_date"), F.max("sale_date")).first()
    return serving.serving_vs_recomputed(T.store(spark, tables_dir), products, first, last)


def increment_sink(spark: SparkSession, tables_dir: str, batch_seconds: int = 3600) -> DataFrame:
    """The store after adding hourly batches of per-day category revenue, in batch order.

    A batch is an hour of broker time, counted from 1970, and its "now" is the hour's end.
    Every hour's changes are written under its batch id, so an hour that is applied again
    changes nothing.
    """
    store_dir = new_work_dir(spark, "increment_sink")
    deltas = hourly_category_deltas(spark, tables_dir, batch_seconds).persist()
    last = deltas.agg(F.max("batch_id")).first()[0]
    if last is None:
        return T.store(spark, tables_dir)
    sinks.increment_sink(deltas, store_dir, last, initial=T.store(spark, tables_dir))
    deltas.unpersist()
    return sinks.read_store(spark, store_dir)


def hourly_category_deltas(spark: SparkSession, tables_dir: str, batch_seconds: int = 3600) -> DataFrame:
    """(batch_id, batch_end, key, delta): revenue that each hour of broker time adds to a day's category."""
    sales = parse_sales(T.feed(spark, tables_dir), keep=WITH_ARRIVAL)
    deltas = serving.category_batch_deltas(sales, T.catalog(spark, tables_dir), batch_seconds)
    return deltas.withColumn("batch_id", (F.unix_seconds("batch_end") / batch_seconds).cast("long") - 1)


def hourly_product_totals(spark: SparkSession, tables_dir: str, batch_seconds: int = 3600) -> DataFrame:
    """(batch_id, key, value, expires_at): a product's revenue per day as of the end of each hour that adds to it."""
    sales = parse_sales(T.feed(spark, tables_dir), keep=WITH_ARRIVAL)
    batch = serving.hourly_batches(F.col("kafka_ts"), batch_seconds)
    keys = ["sale_date", "product_code"]
    hours = sales.groupBy(*keys, batch["batch_id"].alias("batch_id"), batch["batch_end"].alias("batch_end")).agg(
        F.sum("amount").alias("amount")
    )
    so_far = Window.partitionBy(*keys).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return hours.select(
        "batch_id",
        product_key(F.col("sale_date"), F.col("product_code")).alias("key"),
        F.sum("amount").over(so_far).alias("value"),
        (F.col("batch_end") + F.expr(f"INTERVAL {serving.TTL_SECONDS} SECONDS")).alias("expires_at"),
    )


def upsert_sink(spark: SparkSession, tables_dir: str, batch_seconds: int = 3600) -> DataFrame:
    """The store after overwriting per-day product totals batch by batch.

    After each hourly batch every product key it touched holds the sum of all sales so far and
    expires 24 hours after the batch end.  Each hour's totals are written under its batch id.
    """
    store_dir = new_work_dir(spark, "upsert_sink")
    totals = hourly_product_totals(spark, tables_dir, batch_seconds).persist()
    last = totals.agg(F.max("batch_id")).first()[0]
    if last is None:
        return T.store(spark, tables_dir)
    sinks.upsert_sink(totals, store_dir, last, initial=T.store(spark, tables_dir))
    totals.unpersist()
    return sinks.read_store(spark, store_dir)


def daily_store_snapshots(spark: SparkSession, tables_dir: str, batch_seconds: int = 3600) -> DataFrame:
    """The live store at the end of each business day while hourly category increments apply."""
    sales = parse_sales(T.feed(spark, tables_dir), keep=WITH_ARRIVAL)
    checkpoint_root(spark)
    # Sums per batch hour, day and product give both the days and the deltas.
    sales = (
        sales.groupBy(floor_to(F.col("kafka_ts"), batch_seconds).alias("kafka_ts"), "sale_date", "product_code")
        .agg(F.sum("amount").alias("amount"))
        .checkpoint()
    )
    first, last = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    deltas = serving.category_batch_deltas(sales, T.catalog(spark, tables_dir), batch_seconds)
    return serving.store_history(T.store(spark, tables_dir), deltas, first, last)
