"""A ledger of how late sales change the revenue of business days already reported.

The ledger is filled one arrival date at a time, as sales land.  Each date has a table of its
own with what it added to every business day; taking a date in again writes a new version
of that table only, which readers take instead.  Running totals follow from what was added,
so they stay right whichever date is taken in anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import storage
from tillroll.functions.timecols import utc_date
from tillroll.plans.streams import sales_once_with_arrival
from tillroll.session import new_work_dir

ARRIVED_SCHEMA = "sale_date date, amount long, arrival_date date"
ADDED_SCHEMA = "sale_date date, arrival_date date, added_sales long, added_amount long"


def take_in_arrivals(sales: DataFrame, ledger_dir: str, arrival_date: dt.date | None) -> None:
    """Record what the sales of one ``arrival_date`` add to each business day, in place of an earlier record.

    ``sales`` needs sale_date, arrival_date and amount; rows of other arrival dates are not
    read.  The date None stands for sales without a broker time.
    """
    day = F.lit(arrival_date).cast("date")
    added = (
        sales.where(F.col("arrival_date").eqNullSafe(day))
        .groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("added_sales"), F.sum("amount").alias("added_amount"))
        .select("sale_date", day.alias("arrival_date"), "added_sales", "added_amount")
    )
    storage.write_run(added, f"{ledger_dir}/{arrival_date}")


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """(sale_date, arrival_date, added_sales, added_amount, total_amount), one row for each pair of dates with sales.

    total_amount is the business day's revenue as known at the end of the arrival date.
    """
    so_far = Window.partitionBy("sale_date").orderBy("arrival_date")
    added = storage.read_parts(spark, ledger_dir, ADDED_SCHEMA)
    return added.withColumn("total_amount", F.sum("added_amount").over(so_far))


def revenue_restatement_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the feed's sales, each counted once, by arrival date; returns the published ledger."""
    out_dir = out_dir or new_work_dir(spark, "revenue_restatement_job")
    # The ledger needs three values of a sale, so only these are dealt out by arrival date.
    arrived = sales_once_with_arrival(spark, tables_dir).select("sale_date", "amount", utc_date(F.col("kafka_ts")).alias("arrival_date"))
    version = storage.write_run(arrived.hint("rebalance", "arrival_date"), f"{out_dir}/sales", ["arrival_date"])
    sales = spark.read.schema(ARRIVED_SCHEMA).parquet(version)
    for row in sales.select("arrival_date").distinct().orderBy("arrival_date").collect():
        take_in_arrivals(sales, f"{out_dir}/added", row["arrival_date"])
    ledger = read_ledger(spark, f"{out_dir}/added")
    return spark.read.schema(ledger.schema).parquet(storage.write_run(ledger, f"{out_dir}/ledger"))
