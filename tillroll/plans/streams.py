"""Stream jobs run over a landed feed: each streams ``tr_events`` to the end and returns what it published.

The feed file is read as a file-source stream with the fixed feed schema; every
job writes its outputs and checkpoint under a fresh folder below the session's
checkpoint root, runs with an ``availableNow`` trigger, and returns the published
table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.keyed import KeyedTable
from tillroll.operators import totals
from tillroll.operators.enrich import enrich_category
from tillroll.plans import menus
from tillroll.plans import tables as T
from tillroll.session import new_work_dir, table_path
from tillroll.sources.feed import FEED_SCHEMA, read_sales_stream
from tillroll.streaming import feed as feed_streams
from tillroll.streaming import datedmenu, hours, jobs, runner, sinks, state
from tillroll import storage
from tillroll.streaming import totals as total_streams


#: A micro-batch takes files up to this size in all, or one larger file.
BYTES_PER_TRIGGER = str(32 * 2**30)


def _cores(spark: SparkSession) -> int:
    """State partitions for a stream: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed as a stream; micro-batches stay bounded whatever the number and size of its files."""
    options = {"maxBytesPerTrigger": BYTES_PER_TRIGGER}
    return T.dealt(read_sales_stream(spark, table_path(tables_dir, T.FEED_TABLE), options=options))


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


FEED_DDL = "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, value string"

TOTAL_SCHEMAS = {
    "category": "sale_date date, category string, total_amount long",
    "product": "sale_date date, product_code string, total_amount long",
}


def read_sales_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record delivered by the stream, with its position, unchanged."""
    work = new_work_dir(spark, "read_sales_stream")
    runner.finish(feed_streams.deliver_feed(_feed_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
        state_partitions=_cores(spark)))
    return _or_empty(spark, storage.read_appended(spark, f"{work}/out", FEED_SCHEMA), FEED_DDL)


def raw_feed_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed landed as raw records partitioned by arrival day."""
    work = new_work_dir(spark, "raw_feed_landing")
    runner.finish(feed_streams.land_raw_feed(_feed_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
        state_partitions=_cores(spark)))
    # The fixed schema also serves a feed without records, whose files name no columns.
    landed = f"{FEED_DDL}, arrival_date date"
    return _or_empty(spark, storage.read_appended(spark, f"{work}/out", landed), landed)


def stream_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparseable lines routed from the stream to the quarantine, with reason and broker time."""
    work = new_work_dir(spark, "stream_rejected_lines")
    runner.finish(feed_streams.quarantine_rejected(_feed_stream(spark, tables_dir), f"{work}/out",
                                                   f"{work}/checkpoint",
        state_partitions=_cores(spark)))
    return _or_empty(spark, storage.read_appended(spark, f"{work}/out"),
                     "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string, reason string")


def stream_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final cumulative revenue per day and category after the whole stream."""
    work = new_work_dir(spark, "stream_category_totals")
    runner.finish(total_streams.stream_category_totals(
        _feed_stream(spark, tables_dir), T.catalog(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
        state_partitions=_cores(spark),
        trigger={"availableNow": True}))
    return _or_empty(spark, KeyedTable(f"{work}/out", ["sale_date", "category"]).read(spark), TOTAL_SCHEMAS["category"])


def stream_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final cumulative revenue per day and product after the whole stream."""
    work = new_work_dir(spark, "stream_product_totals")
    runner.finish(total_streams.stream_product_totals(
        _feed_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
        state_partitions=_cores(spark)))
    return _or_empty(spark, KeyedTable(f"{work}/out", ["sale_date", "product_code"]).read(spark), TOTAL_SCHEMAS["product"])


def stream_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final revenue per hour of transaction time after the whole stream."""
    work = new_work_dir(spark, "stream_hourly_revenue")
    runner.finish(total_streams.stream_hourly_revenue(
        _feed_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
        state_partitions=_cores(spark)))
    return _or_empty(spark, KeyedTable(f"{work}/out", ["bucket_start"]).read(spark), "bucket_start timestamp, total_amount long")


def stream_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category shares as published by the last trigger."""
    work = new_work_dir(spark, "stream_category_share")
    runner.finish(total_streams.stream_category_share(
        _feed_stream(spark, tables_dir), T.catalog(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
        state_partitions=_cores(spark)))
    return _or_empty(spark, storage.read_latest(spark, f"{work}/out"),
                     "sale_date date, category string, total_amount long, share double")


def stream_top_product_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten product shares with ETC as published by the last trigger."""
    work = new_work_dir(spark, "stream_top_product_share")
    runner.finish(total_streams.stream_top_product_share(
        _feed_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
        state_partitions=_cores(spark)))
    return _or_empty(spark, storage.read_latest(spark, f"{work}/out"),
                     "sale_date date, item string, rank int, total_amount long, share double")


def stream_seeded_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day product revenue from opening totals plus the streamed sales."""
    work = new_work_dir(spark, "stream_seeded_totals")
    runner.finish(total_streams.stream_seeded_totals(
        _feed_stream(spark, tables_dir), T.opening(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
        state_partitions=_cores(spark)))
    return _or_empty(spark, KeyedTable(f"{work}/out", ["sale_date", "product_code"]).read(spark), TOTAL_SCHEMAS["product"])


def stream_expiring_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product revenue segments cut by 24 idle hours, with whether a later segment followed."""
    work = new_work_dir(spark, "stream_expiring_totals")
    runner.finish(state.stream_expiring_totals(_feed_stream(spark, tables_dir), f"{work}/out",
                                               f"{work}/checkpoint",
                                               state_partitions=_cores(spark)))
    return _or_empty(spark, state.read_expiring_totals(spark, f"{work}/out"),
                     "sale_date date, product_code string, segment_start timestamp, total_amount long, "
                     "expired boolean")


def stream_dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages kept after dropping ids repeated within an hour of their last kept arrival."""
    work = new_work_dir(spark, "stream_dedupe_messages")
    runner.finish(state.stream_dedupe_messages(_feed_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
                                               state_partitions=_cores(spark)))
    return _or_empty(spark, state.read_deduped_messages(spark, f"{work}/out"), state.ENVELOPE_SCHEMA)


def stream_late_bounded_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day product revenue from a stream whose days close a day after the latest event time."""
    work = new_work_dir(spark, "stream_late_bounded_totals")
    runner.finish(jobs.stream_late_bounded_totals(
        _feed_stream(spark, tables_dir), f"{work}/out", f"{work}/state", f"{work}/checkpoint",
        state_partitions=_cores(spark)))
    return _or_empty(spark, storage.read_latest(spark, f"{work}/out"), TOTAL_SCHEMAS["product"])


def stream_late_bounded_totals_native(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day product revenue whose state Spark's own watermark bounds: days close one day after their end."""
    work = new_work_dir(spark, "stream_late_bounded_native")
    runner.finish(total_streams.stream_product_totals(
        _feed_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
        state_partitions=_cores(spark), lateness="1 day"))
    return _or_empty(spark, KeyedTable(f"{work}/out", ["sale_date", "product_code"]).read(spark), TOTAL_SCHEMAS["product"])


def _store(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """The store that a job published; a feed without records leaves it as it was."""
    written = sinks.store_table(store_dir).newest(spark) >= 0
    return sinks.read_store(spark, store_dir) if written else T.store(spark, tables_dir)


def category_revenue_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving store after streaming the whole feed into per-day category increments."""
    work = new_work_dir(spark, "category_revenue_stream_job")
    runner.finish(jobs.category_revenue_stream_job(
        _feed_stream(spark, tables_dir), T.catalog(spark, tables_dir), T.store(spark, tables_dir),
        f"{work}/store", f"{work}/state", f"{work}/quarantine", f"{work}/checkpoint",
        state_partitions=_cores(spark), trigger={"availableNow": True}))
    return _store(spark, tables_dir, f"{work}/store")


def product_revenue_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving store after streaming the whole feed into idle-expiring product totals."""
    work = new_work_dir(spark, "product_revenue_stream_job")
    runner.finish(jobs.product_revenue_stream_job(
        _feed_stream(spark, tables_dir), T.store(spark, tables_dir), f"{work}/store", f"{work}/state",
        f"{work}/quarantine", f"{work}/checkpoint",
        state_partitions=_cores(spark), trigger={"availableNow": True}))
    return _store(spark, tables_dir, f"{work}/store")


ONCE_SCHEMA = (
    "kafka_partition int, kafka_offset long, sale_date date, seq long, sale_ts timestamp, "
    "product_code string, quantity long, amount long, msg_id string"
)


def sales_once_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales written once each by the exactly-once job, with the broker time of each."""
    work = new_work_dir(spark, "exactly_once_sales")
    runner.finish(jobs.exactly_once_sales_stream_job(
        _feed_stream(spark, tables_dir), f"{work}/sales", f"{work}/quarantine", f"{work}/seen",
        f"{work}/checkpoint",
        state_partitions=_cores(spark)))
    return _or_empty(spark, jobs.read_exactly_once_sales(spark, f"{work}/sales", f"{work}/seen", more=("kafka_ts",)),
                     f"{ONCE_SCHEMA}, kafka_ts timestamp")


def exactly_once_sales_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales written once each: replays and repeated message ids removed."""
    return sales_once_with_arrival(spark, tables_dir).drop("kafka_ts")


def exact_once_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily category revenue over the sales written once each by the exactly-once job."""
    sales = exactly_once_sales_stream_job(spark, tables_dir)
    return totals.daily_category_totals(enrich_category(sales, T.catalog(spark, tables_dir)))


def exact_once_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily product revenue and sales count over the sales written once each."""
    sales = exactly_once_sales_stream_job(spark, tables_dir)
    return sales.groupBy("sale_date", "product_code").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("sale_count")
    )


def dated_menu_revenue_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day and category, each sale under the category its product had on that day."""
    work = new_work_dir(spark, "dated_menu_revenue")
    menus.menu_history_job(spark, tables_dir, f"{work}/menu")
    runner.finish(datedmenu.dated_category_revenue(
        _feed_stream(spark, tables_dir), f"{work}/menu", f"{work}/out", f"{work}/checkpoint",
        trigger={"availableNow": True}, state_partitions=_cores(spark)))
    return _or_empty(spark, datedmenu.read_dated_revenue(spark, f"{work}/out"), TOTAL_SCHEMAS["category"])


def closed_hour_revenue_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each complete hour, written once; hours that may still get sales are left out."""
    work = new_work_dir(spark, "closed_hour_revenue")
    runner.finish(hours.closed_hour_revenue(
        _feed_stream(spark, tables_dir), f"{work}/out", f"{work}/late", f"{work}/checkpoint",
        state_partitions=_cores(spark)))
    return _or_empty(spark, storage.read_appended(spark, f"{work}/out"), "bucket_start timestamp, total_amount long")
