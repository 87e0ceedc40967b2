"""Running totals kept current as the feed streams in.

Totals are Spark streaming aggregations (state in the checkpoint).  In ``update``
mode each trigger emits only the keys that changed, and the sink appends them to a
keyed table; shares and rankings need every key's current total, so they
read ``complete``-mode output and recompute the whole table each trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.timecols import day_start, floor_to, utc_date
from tillroll.keyed import KeyedTable
from tillroll.operators import shares
from tillroll.operators.enrich import enrich_category
from tillroll.operators.parsing import parse_sales
from tillroll.streaming import runner
from tillroll import storage

# How often the category totals of the live job are refreshed.
REFRESH = {"processingTime": "5 seconds"}


def changed_keys_sink(root: str, keys: list[str]):
    """foreachBatch function appending the rows of changed keys to a keyed table, once per batch id.

    Read the table with ``KeyedTable(root, keys).read(spark)``.
    """
    table = KeyedTable(root, keys)

    def write(changed: DataFrame, batch_id: int) -> None:
        table.write(changed, batch_id)

    return write


def full_snapshot_sink(root: str, transform=None):
    """foreachBatch function writing the whole (optionally transformed) result each batch."""

    def write(result: DataFrame, batch_id: int) -> None:
        if transform is None:
            storage.write_batch(result, root, batch_id)
            return
        result = result.persist()  # read more than once
        storage.write_batch(transform(result), root, batch_id)
        result.unpersist()

    return write


def daily_sums(sales: DataFrame, keys: list[str], lateness: str | None = None) -> DataFrame:
    """Streaming sum of amount per (sale_date, *keys).

    With ``lateness`` the event time (``sale_ts``, or midnight of ``sale_date``) is
    watermarked and grouped by a one-day window, so a day's state is dropped once the
    watermark passes its end, and later sales for it are dropped too.  Without it
    nothing is dropped and state keeps one row per day and key.
    """
    if lateness is None:
        return sales.groupBy("sale_date", *keys).agg(F.sum("amount").alias("total_amount"))
    timed = sales.withColumn("_event", F.coalesce("sale_ts", day_start(F.col("sale_date"))))
    return (
        timed.withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 day").alias("_day"), *keys)
        .agg(F.sum("amount").alias("total_amount"))
        .select(utc_date(F.col("_day.start")).alias("sale_date"), *keys, "total_amount")
    )


def stream_category_totals(feed_stream: DataFrame, catalog: DataFrame, out_dir: str, checkpoint_dir: str,
                           trigger: dict | None = None, state_partitions: int | None = None,
                           lateness: str | None = None) -> StreamingQuery:
    """Cumulative revenue per (sale_date, category), refreshed every trigger (default 5 s).

    Sales join the static catalog (broadcast when its measured size allows).  Late
    sales add to their own day unless ``lateness`` is set.
    """
    enriched = enrich_category(parse_sales(feed_stream), catalog.persist())
    sums = daily_sums(enriched, ["category"], lateness)
    writer = sums.writeStream.outputMode("update").foreachBatch(
        changed_keys_sink(out_dir, ["sale_date", "category"])
    )
    return runner.start(writer, checkpoint_dir, trigger or REFRESH,
                        feed_stream.sparkSession, state_partitions)


def stream_product_totals(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None, state_partitions: int | None = None,
                           lateness: str | None = None) -> StreamingQuery:
    """Cumulative revenue per (sale_date, product_code), no menu join; emits changed keys."""
    sums = daily_sums(parse_sales(feed_stream), ["product_code"], lateness)
    writer = sums.writeStream.outputMode("update").foreachBatch(
        changed_keys_sink(out_dir, ["sale_date", "product_code"])
    )
    return runner.start(writer, checkpoint_dir, trigger,
                        feed_stream.sparkSession, state_partitions)


def stream_hourly_revenue(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Revenue per one-hour tumbling window of transaction time (wall-clock read as UTC)."""
    sums = (
        parse_sales(feed_stream)
        .where(F.col("sale_ts").isNotNull())
        .groupBy(floor_to(F.col("sale_ts"), 3600).alias("bucket_start"))
        .agg(F.sum("amount").alias("total_amount"))
    )
    writer = sums.writeStream.outputMode("update").foreachBatch(
        changed_keys_sink(out_dir, ["bucket_start"])
    )
    return runner.start(writer, checkpoint_dir, trigger,
                        feed_stream.sparkSession, state_partitions)


def stream_category_share(feed_stream: DataFrame, catalog: DataFrame, out_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Category shares of each day's revenue, recomputed over all keys every trigger."""
    enriched = enrich_category(parse_sales(feed_stream), catalog.persist())
    sums = daily_sums(enriched, ["category"])
    writer = sums.writeStream.outputMode("complete").foreachBatch(
        full_snapshot_sink(out_dir, shares.category_share)
    )
    return runner.start(writer, checkpoint_dir, trigger,
                        feed_stream.sparkSession, state_partitions)


def stream_top_product_share(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                             trigger: dict | None = None, state_partitions: int | None = None,
                             n: int = 10, other: str = "ETC") -> StreamingQuery:
    """Each day's top products with the rest as one row, re-ranked over all keys every trigger."""
    sums = daily_sums(parse_sales(feed_stream), ["product_code"])
    writer = sums.writeStream.outputMode("complete").foreachBatch(
        full_snapshot_sink(out_dir, lambda totals: shares.top_product_share(totals, n, other))
    )
    return runner.start(writer, checkpoint_dir, trigger,
                        feed_stream.sparkSession, state_partitions)


def stream_seeded_totals(feed_stream: DataFrame, opening: DataFrame, out_dir: str, checkpoint_dir: str,
                         trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Per-day product revenue that starts from saved opening totals.

    The opening totals enter the stream's state as its first rows.  At the first start they are
    saved beside the output, and the stream reads that copy as a second source; its checkpoint
    remembers that they were read.  A restart goes on from the state, whatever ``opening`` is by then.
    """
    spark = feed_stream.sparkSession
    saved = f"{out_dir.rstrip('/')}/opening"
    seed = opening.groupBy("sale_date", "product_code").agg(F.sum("total_amount").alias("amount"))
    storage.write_batch(seed, saved, 0)
    seeds = spark.readStream.schema(seed.schema).parquet(storage.latest_batch(spark, saved)[1])
    keys = ["sale_date", "product_code"]
    rows = parse_sales(feed_stream).select(*keys, "amount").unionByName(seeds.select(*keys, "amount"))
    writer = daily_sums(rows, ["product_code"]).writeStream.outputMode("update").foreachBatch(changed_keys_sink(out_dir, keys))
    return runner.start(writer, checkpoint_dir, trigger, spark, state_partitions)
