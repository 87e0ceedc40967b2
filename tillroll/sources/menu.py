"""The menu file: one ``CATEGORY,PRODUCT_CODE[,more]`` line per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_menu_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the menu as raw lines (``line STRING``).

    A Parquet table with a ``line`` column is read as is; any other path is read as
    a text file, one line per row.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select(F.col("line").cast("string"))
    return spark.read.text(path).select(F.col("value").alias("line"))


def catalog_fields(line):
    """(category, product_code) of a menu line: first and second ','-separated field."""
    fields = F.split(line, ",")
    return F.get(fields, 0), F.get(fields, 1)


def read_catalog(lines, path: str | None = None) -> DataFrame:
    """Menu lines as ``(product_code, category)`` rows.

    Pass the menu lines as a DataFrame (``line STRING``), or a session and the menu
    file's path.

    Category is the first field and the code the second, both exactly as written: no
    trimming, case and Unicode kept, further fields ignored.  Lines with no second
    field or an empty one are skipped; a header line is not special.  Repeated lines
    stay repeated, and a code listed under two categories gives two rows.
    """
    if path is not None:
        lines = read_menu_lines(lines, path)
    category, code = catalog_fields(F.col("line"))
    return (
        lines.select(code.alias("product_code"), category.alias("category"))
        .where(F.col("product_code").isNotNull() & (F.col("product_code") != ""))
    )
