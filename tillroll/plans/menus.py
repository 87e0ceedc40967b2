"""The menu's history: menu files taken in one at a time, and the table that follows from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import storage
from tillroll.operators.catalog import clean_catalog, unusable_lines
from tillroll.operators.menuhistory import HISTORY_SCHEMA, menu_history
from tillroll.session import new_work_dir, table_path

ARCHIVE_TABLE = "menu_files"


def take_in_menu(lines: DataFrame, history_dir: str, file_date: dt.date) -> None:
    """Take in the menu file of one date, in place of an earlier version of it, and publish the history anew.

    The file's menu goes to ``menus``, its unusable lines to ``unusable``, each with the date.
    """
    spark = lines.sparkSession
    day = F.lit(file_date).cast("date").alias("file_date")
    storage.write_run(clean_catalog(lines).select("product_code", "category", day), f"{history_dir}/menus/{file_date}")
    storage.write_run(unusable_lines(lines).select("line", day), f"{history_dir}/unusable/{file_date}")
    menus = storage.read_parts(spark, f"{history_dir}/menus", "product_code string, category string, file_date date")
    dates = [dt.date.fromisoformat(name) for name in storage.part_names(spark, f"{history_dir}/menus")]
    storage.write_run(menu_history(menus, dates), history_dir)


def read_menu_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The history as published last; empty before the first menu file."""
    history = storage.read_latest(spark, history_dir, schema=HISTORY_SCHEMA)
    return history if history is not None else spark.createDataFrame([], HISTORY_SCHEMA)


def menu_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in every file of the menu archive in order of date; returns the published history."""
    out_dir = out_dir or new_work_dir(spark, "menu_history_job")
    archive = spark.read.parquet(table_path(tables_dir, ARCHIVE_TABLE))
    for row in archive.select("file_date").distinct().orderBy("file_date").collect():
        take_in_menu(archive.where(F.col("file_date") == row["file_date"]).select("line"), out_dir, row["file_date"])
    return read_menu_history(spark, out_dir)
