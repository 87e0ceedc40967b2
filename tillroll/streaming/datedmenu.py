"""Revenue per day and category while the menu changes: each sale counts under its day's category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import storage
from tillroll.keyed import KeyedTable
from tillroll.operators.menuhistory import HISTORY_SCHEMA, with_dated_category
from tillroll.operators.parsing import parse_sales
from tillroll.streaming import runner
from tillroll.streaming.totals import REFRESH, daily_sums

CATEGORY_DAY = ["sale_date", "category"]


def dated_category_revenue(feed_stream: DataFrame, history_dir: str, out_dir: str, checkpoint_dir: str,
                           trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep revenue per (sale_date, category) current; read it with :func:`read_dated_revenue`.

    The state has totals per day and product, which no menu can change.  Each batch looks up the
    newest menu history in ``history_dir`` and publishes the days that it touched.  The first
    batch after a new menu publishes all days.  So a menu file needs no restart, and one that
    comes late corrects the days since its date.
    """
    products = KeyedTable(f"{out_dir.rstrip('/')}/products", ["sale_date", "product_code"])
    published = KeyedTable(out_dir, CATEGORY_DAY)
    applied = None

    def write(changed: DataFrame, batch_id: int) -> None:
        nonlocal applied
        spark = changed.sparkSession
        changed = changed.persist()
        products.write(changed, batch_id)
        version = storage.latest_batch(spark, history_dir)
        totals, before = products.read(spark), published.read(spark)
        if version == applied:
            days = F.col("sale_date").isin([row[0] for row in changed.select("sale_date").distinct().collect()])
            totals, before = totals.where(days), before.where(days) if before is not None else None
        history = spark.read.schema(HISTORY_SCHEMA).parquet(version[1]) if version else spark.createDataFrame([], HISTORY_SCHEMA)
        now = with_dated_category(totals, history).groupBy(*CATEGORY_DAY).agg(F.sum("total_amount").alias("total_amount"))
        if before is not None:  # a category that lost all its sales of a day
            gone = before.join(now, CATEGORY_DAY, "left_anti").select(*CATEGORY_DAY, F.lit(None).cast("long").alias("total_amount"))
            now = now.unionByName(gone)
        published.write(now, batch_id)
        applied = version
        changed.unpersist()

    sums = daily_sums(parse_sales(feed_stream), ["product_code"])
    writer = sums.writeStream.outputMode("update").foreachBatch(write)
    return runner.start(writer, checkpoint_dir, trigger or REFRESH, feed_stream.sparkSession, state_partitions)


def read_dated_revenue(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """(sale_date, category, total_amount) as published last, or None before the first batch."""
    rows = KeyedTable(out_dir, CATEGORY_DAY).read(spark)
    return rows.where(F.col("total_amount").isNotNull()) if rows is not None else None
