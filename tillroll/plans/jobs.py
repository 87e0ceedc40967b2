"""Batch jobs that write tables: backfill, catalog load, the day report, serving backfill.

Each job takes its inputs and an output folder and returns what it wrote, read
back from storage.  Every run writes a new complete version of its table inside
the output folder (see :func:`tillroll.storage.write_run`); readers take the newest
version, so running a job again replaces its earlier output for readers without
deleting anything.  The ``*_job``/``sales_log_backfill`` functions of
``(spark, tables_dir)`` run the job over a tables folder, writing to a fresh folder
under the session's checkpoint root.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import storage
from tillroll.functions.timecols import utc_date, utc_hour
from tillroll.operators import catalog as catalog_ops
from tillroll.operators import feedcheck, serving, shares, totals
from tillroll.operators.parsing import classify_lines, split_leading_envelope
from tillroll.plans import tables as T
from tillroll.session import new_work_dir
from tillroll.sources.menu import read_catalog

log = logging.getLogger(__name__)

SALE_OUTPUT = ["kafka_partition", "kafka_offset", "sale_date", "seq", "sale_ts",
               "product_code", "quantity", "amount"]
QUARANTINE_OUTPUT = ["kafka_partition", "kafka_offset", "kafka_ts", "value", "reason"]

BACKFILL_SCHEMA = (
    "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string, reason string, seq long, "
    "sale_ts timestamp, product_code string, quantity long, amount long, outcome string, sale_date date"
)
REPORT_SCHEMA = "item string, rank int, total_amount long, share double, report string"


@dataclass
class BackfillResult:
    sales: DataFrame
    quarantine: DataFrame
    input_rows: int
    accepted: int
    rejected: int


def run_sales_backfill(spark: SparkSession, feed: DataFrame, out_dir: str) -> BackfillResult:
    """Parse a landed feed into typed sales by business day, with a quarantine.

    One pass over the feed writes both outcomes into one table version partitioned
    by ``outcome`` and ``sale_date``: ``outcome=accepted`` holds the typed sales
    partitioned by ``sale_date`` and ``outcome=rejected`` the rejected lines with
    their reason.  A re-run writes a new version that replaces this one for readers
    (:func:`latest_backfill`).  The job fails if accepted plus rejected rows differ
    from the input.
    """
    classified = classify_lines(feed, keep=["kafka_partition", "kafka_offset", "kafka_ts", "value"])
    accepted = F.col("reason").isNull()
    staged = classified.select(
        "kafka_partition",
        "kafka_offset",
        F.when(~accepted, F.col("kafka_ts")).alias("kafka_ts"),
        F.when(~accepted, F.col("value")).alias("value"),
        "reason",
        *[F.when(accepted, F.col(c)).alias(c) for c in SALE_OUTPUT[3:]],
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(accepted, F.col("sale_date")).alias("sale_date"),
    )
    # Rebalance on the partition columns: adaptive execution then writes files of
    # similar size per day (splitting a busy day, merging quiet ones) instead of one
    # small file per input task and day.
    version = storage.write_run(staged.hint("rebalance", "outcome", "sale_date"), out_dir,
                                ["outcome", "sale_date"])
    written = spark.read.schema(BACKFILL_SCHEMA).parquet(version)
    counts = {r["outcome"]: r["n"] for r in written.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    input_rows = feed.count()
    n_ok, n_bad = counts.get("accepted", 0), counts.get("rejected", 0)
    if n_ok + n_bad != input_rows:
        raise RuntimeError(
            f"backfill lost rows: {n_ok} accepted + {n_bad} rejected != {input_rows} input rows"
        )
    return BackfillResult(*_backfill_tables(spark, version), input_rows, n_ok, n_bad)


def _backfill_tables(spark: SparkSession, version: str) -> tuple[DataFrame, DataFrame]:
    """Both outcomes; either may have no row, and then no folder of its own."""
    written = spark.read.schema(BACKFILL_SCHEMA).parquet(version)
    sales = written.where("outcome = 'accepted'").select(*SALE_OUTPUT)
    return sales, written.where("outcome = 'rejected'").select(*QUARANTINE_OUTPUT)


def latest_backfill(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame] | None:
    """(sales, quarantine) of the newest complete backfill in ``out_dir``, or None."""
    found = storage.latest_batch(spark, out_dir)
    return None if found is None else _backfill_tables(spark, found[1])


def sales_log_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill the typed sales table from the landed feed; returns the written sales."""
    out_dir = out_dir or new_work_dir(spark, "sales_log_backfill")
    return run_sales_backfill(spark, T.feed(spark, tables_dir), out_dir).sales


def business_day_sales(spark: SparkSession, sales_dir: str, as_of=None) -> DataFrame:
    """Sales of one business day from the newest backfill in ``sales_dir``; only that day's files are read.

    The default is the latest day; its date comes from the names of the table's partitions.
    """
    found = storage.latest_batch(spark, sales_dir)
    if found is None:
        return spark.createDataFrame([], BACKFILL_SCHEMA).select(*SALE_OUTPUT)
    days = storage.part_names(spark, f"{found[1]}/outcome=accepted")
    as_of = as_of or max((name.partition("=")[2] for name in days), default=None)
    return _backfill_tables(spark, found[1])[0].where(F.col("sale_date") == F.lit(as_of).cast("date"))


def feed_audit_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write what became of every landed row, by arrival day; returns the written rows.

    The table is only published if its groups add up to the rows of the feed.
    """
    out_dir = out_dir or new_work_dir(spark, "feed_audit_job")
    rows = split_leading_envelope(T.feed(spark, tables_dir))
    audit = feedcheck.feed_audit(classify_lines(rows, value_col="record", keep=[*QUARANTINE_OUTPUT[:3], "msg_id"]))

    def check(written: DataFrame) -> None:
        groups = F.col("copies") + F.col("repeats") + F.col("rejected") + F.col("sales")
        landed, accounted = written.agg(F.sum("landed"), F.sum(groups)).first()
        wanted = T.feed(spark, tables_dir).count()
        if (landed or 0, accounted or 0) != (wanted, wanted):
            raise RuntimeError(f"the audit accounts for {accounted} of {wanted} landed rows")

    return spark.read.schema(audit.schema).parquet(storage.write_checked_run(audit, out_dir, check))


def run_catalog_load(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Write the menu as a typed (category, product_code) table; return it and the skipped-line count.

    The counts of lines also go to ``counts`` inside ``out_dir``.
    """
    version = storage.write_run(read_catalog(lines).select("category", "product_code"), out_dir)
    counts = storage.write_run(catalog_ops.catalog_load_counts(lines), f"{out_dir}/counts")
    return spark.read.parquet(version), int(spark.read.parquet(counts).first()["skipped"])


def catalog_load_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw menu into a typed product-to-category table; returns the written rows.

    The number of skipped lines is logged, and kept in the table that ``run_catalog_load`` writes beside.
    """
    out_dir = out_dir or new_work_dir(spark, "catalog_load_job")
    table, skipped = run_catalog_load(spark, T.menu_lines(spark, tables_dir), out_dir)
    log.info("menu loaded to %s; %d lines without a code skipped", out_dir, skipped)
    return table


def product_hour_totals(sales: DataFrame) -> DataFrame:
    """Revenue per (sale_date, product_code, hour of sale_ts); hour is null for sales without a time.

    Bounded by days x products x 24 rows whatever the feed's size.
    """
    hour = F.when(F.col("sale_ts").isNotNull(), utc_hour(F.col("sale_ts")))
    return sales.groupBy("sale_date", "product_code", hour.alias("_hour")).agg(
        F.sum("amount").alias("total_amount")
    )


def day_report_from_totals(base: DataFrame, catalog: DataFrame, n: int = 10, other: str = "ETC") -> DataFrame:
    """The three day reports from one day's :func:`product_hour_totals`.

    ``category``: each category's share of the day's category revenue.  ``product``:
    the top ``n`` products with an ``other`` row, as shares of the day's revenue.
    ``hour``: revenue per hour of transaction time (item ``HH:mm``), as a share of
    the day's revenue over all sales.  Output rows: ``report``, ``item``, ``rank``,
    ``total_amount``, ``share``.
    """
    products = base.groupBy("sale_date", "product_code").agg(F.sum("total_amount").alias("total_amount"))
    cats = shares.category_share(totals.category_totals_from_products(products, catalog))
    prods = shares.top_product_share(products, n, other)
    day_total = base.groupBy("sale_date").agg(F.sum("total_amount").alias("_day_total"))
    hours = (
        base.where(F.col("_hour").isNotNull())
        .groupBy("sale_date", "_hour")
        .agg(F.sum("total_amount").alias("total_amount"))
        .join(day_total, on="sale_date")
    )
    return (
        cats.select(
            F.lit("category").alias("report"),
            F.col("category").alias("item"),
            F.lit(None).cast("int").alias("rank"),
            "total_amount",
            "share",
        )
        .unionByName(
            prods.select(F.lit("product").alias("report"), "item", "rank", "total_amount", "share")
        )
        .unionByName(
            hours.select(
                F.lit("hour").alias("report"),
                F.concat(F.lpad(F.col("_hour").cast("string"), 2, "0"), F.lit(":00")).alias("item"),
                F.lit(None).cast("int").alias("rank"),
                "total_amount",
                F.try_divide(F.col("total_amount").cast("double"), F.col("_day_total").cast("double"))
                .alias("share"),
            )
        )
    )


def day_report(sales: DataFrame, catalog: DataFrame, as_of=None, n: int = 10, other: str = "ETC") -> DataFrame:
    """One business day's category shares, top products with ETC, and hourly revenue.

    The sales are summed once per (day, product, hour) and that small table is
    checkpointed, so the three reports - and, when ``as_of`` is not given, finding
    the latest day with a sale - read it instead of parsing the feed again.  A day
    with no sales gives no rows.
    """
    if as_of is not None:
        sales = totals.filter_business_day(sales, as_of)
    base = product_hour_totals(sales).checkpoint(eager=True)
    if as_of is None:
        as_of = base.agg(F.max("sale_date")).first()[0]
    return day_report_from_totals(totals.filter_business_day(base, as_of), catalog, n, other)


def daily_sales_report_job(spark: SparkSession, tables_dir: str, as_of=None,
                           out_dir: str | None = None) -> DataFrame:
    """Write the day report for ``as_of`` (default: the latest day with a sale), partitioned by report."""
    out_dir = out_dir or new_work_dir(spark, "daily_sales_report_job")
    report = day_report(T.sales(spark, tables_dir), T.catalog(spark, tables_dir), as_of)
    version = storage.write_run(report, out_dir, ["report"])
    written = spark.read.schema(REPORT_SCHEMA).parquet(version)
    return written.select("report", "item", "rank", "total_amount", "share")


def serving_backfill(store: DataFrame, sales: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """The store with every recomputed daily category and product total upserted at ``as_of``.

    Recomputed keys get value = total and expiry = as_of + 24 h; all other keys stay
    exactly as given.  The same inputs and ``as_of`` always give the same rows.
    """
    # Product totals feed both the product keys and, joined to the menu, the category
    # keys; they are small (days x products), so they are computed once and kept.
    products = totals.daily_product_totals(sales).checkpoint(eager=True)
    cats = totals.category_totals_from_products(products, catalog)
    rows = serving.serving_rows(cats, products)
    return serving.upsert_totals(store, rows.select("key", "value"), as_of)


def serving_backfill_job(spark: SparkSession, tables_dir: str, as_of=None,
                         out_dir: str | None = None) -> DataFrame:
    """Recompute totals from the whole feed and write the merged store (default as_of: feed end)."""
    if as_of is None:
        as_of = T.feed(spark, tables_dir).agg(F.max("kafka_ts")).first()[0]
    out_dir = out_dir or new_work_dir(spark, "serving_backfill_job")
    merged = serving_backfill(T.store(spark, tables_dir), T.sales(spark, tables_dir),
                              T.catalog(spark, tables_dir), as_of)
    return spark.read.parquet(storage.write_run(merged, out_dir))


def clean_catalog_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a menu with one category per product code; returns the written rows.

    Beside it go ``unusable`` (lines set aside) and ``conflicts`` (codes under several categories).
    """
    out_dir = out_dir or new_work_dir(spark, "clean_catalog_job")
    lines = T.menu_lines(spark, tables_dir)
    menu = spark.read.parquet(storage.write_run(catalog_ops.clean_catalog(lines), out_dir))
    storage.write_run(catalog_ops.unusable_lines(lines), f"{out_dir}/unusable")
    storage.write_run(menu.where("categories > 1"), f"{out_dir}/conflicts")
    return menu.select("product_code", "category", "categories")


def landed_feed_compaction_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the landed feed by arrival day with each broker record once; returns the written rows.

    Adaptive execution merges each day's rows into few files.  The table is published only
    if it holds every topic position exactly once.
    """
    out_dir = out_dir or new_work_dir(spark, "landed_feed_compaction_job")
    feed, position = T.feed(spark, tables_dir), ["kafka_partition", "kafka_offset"]
    once = feed.dropDuplicates(position).withColumn("arrival_date", utc_date(F.col("kafka_ts")))

    def check(written: DataFrame) -> None:
        wanted = feed.select(*position).distinct().count()
        found = written.select(*position).agg(F.count(F.lit(1)), F.countDistinct(*position)).first()
        if tuple(found) != (wanted, wanted):
            raise RuntimeError(f"compaction wrote {found[0]} records at {found[1]} positions instead of {wanted}")

    version = storage.write_checked_run(once.hint("rebalance", "arrival_date"), out_dir, check, ["arrival_date"])
    return spark.read.schema(once.schema).parquet(version)
