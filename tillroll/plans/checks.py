"""Data-quality reports over the landed feed and the menu, and estimate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import catalog as catalog_ops
from tillroll.operators import dedupe, feedcheck, sketches
from tillroll.operators.parsing import parse_sales, rejected_lines, unwrap_envelope
from tillroll.plans import tables as T

WITH_ARRIVAL = ["kafka_partition", "kafka_offset", "kafka_ts"]


def _timed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sales carrying their broker time."""
    return parse_sales(T.feed(spark, tables_dir), keep=WITH_ARRIVAL)


def replay_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records landed more than once."""
    return feedcheck.replay_duplicate_records(T.feed(spark, tables_dir))


def resent_line_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical message texts that arrived at several positions."""
    return feedcheck.resent_line_copies(T.feed(spark, tables_dir))


def partition_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, missing offsets and extra copies."""
    return feedcheck.partition_offset_gaps(T.feed(spark, tables_dir))


def envelope_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids that arrived more than once, and whether their records differ."""
    return feedcheck.envelope_id_conflicts(unwrap_envelope(T.feed(spark, tables_dir)))


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per message id, the first to arrive; records without an id all pass."""
    return dedupe.dedupe_messages(unwrap_envelope(T.feed(spark, tables_dir)))


def late_arrivals(spark: SparkSession, tables_dir: str, grace_seconds: int = 3600) -> DataFrame:
    """Sales that reached the broker more than an hour after they happened."""
    return feedcheck.late_arrivals(_timed_sales(spark, tables_dir), grace_seconds)


def arrival_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business day: late sales, sales landed after the day ended, largest lag."""
    return feedcheck.arrival_lag_by_day(_timed_sales(spark, tables_dir))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per arrival day and reason."""
    rejected = rejected_lines(T.feed(spark, tables_dir), keep=WITH_ARRIVAL)
    return feedcheck.reject_reason_summary(rejected)


def catalog_duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes the menu lists more than once, or under several categories."""
    return catalog_ops.catalog_duplicate_codes(T.catalog(spark, tables_dir))


def catalog_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu lines that cannot load or load with a suspicious code."""
    return catalog_ops.catalog_bad_lines(T.menu_lines(spark, tables_dir))


def approx_distinct_products_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, an estimate of how many distinct products sold."""
    return sketches.approx_distinct_products_daily(T.sales(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, approximate median, 90th and 99th percentile sale amount."""
    return sketches.approx_amount_quantiles(T.enriched(spark, tables_dir))


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that make up at least 1% of all sales."""
    return sketches.heavy_products(T.sales(spark, tables_dir), 0.01)


def sampled_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue estimated from a 1% random sample of sales."""
    return sketches.sampled_daily_revenue(T.sales(spark, tables_dir), 0.01)
