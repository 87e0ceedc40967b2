"""Which category a product had on any day, from successive menu files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_SCHEMA = "product_code string, category string, valid_from date, valid_to date"


def menu_history(menus: DataFrame, file_dates: list[dt.date]) -> DataFrame:
    """(product_code, category, valid_from, valid_to) from clean menus with their ``file_date``.

    ``menus`` has one category at most for each code and file; ``file_dates`` names all files,
    also those without a usable line.  A row covers successive files that agree; it holds from
    valid_from up to, but not including, valid_to, which is null for the newest menu.
    """
    dates = sorted(file_dates)
    numbered = [(day, k, after) for k, (day, after) in enumerate(zip(dates, [*dates[1:], None], strict=True))]
    # One row a menu file, so it goes to every task.
    files = F.broadcast(menus.sparkSession.createDataFrame(numbered, "file_date date, number int, next_date date"))
    in_order = Window.partitionBy("product_code", "category").orderBy("number")
    return (
        menus.join(files, "file_date")
        .withColumn("run", F.col("number") - F.row_number().over(in_order))
        .groupBy("product_code", "category", "run")
        .agg(F.min("file_date").alias("valid_from"), F.max(F.struct("number", "next_date")).alias("last"))
        .select("product_code", "category", "valid_from", F.col("last.next_date").alias("valid_to"))
    )


def with_dated_category(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` with the category that their product_code had on their sale_date; others drop out."""
    holds = (F.col("valid_from") <= F.col("sale_date")) & (F.col("valid_to").isNull() | (F.col("sale_date") < F.col("valid_to")))
    return rows.join(history, "product_code").where(holds).drop("valid_from", "valid_to")
