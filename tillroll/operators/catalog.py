"""Checks of the menu file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.menu import catalog_fields


def catalog_duplicate_codes(catalog: DataFrame) -> DataFrame:
    """Codes listed more than once, with the number of listings and distinct categories."""
    return (
        catalog.groupBy("product_code")
        .agg(F.count(F.lit(1)).alias("listings"), F.countDistinct("category").alias("categories"))
        .where(F.col("listings") >= 2)
        .withColumn("conflicting", F.col("categories") > 1)
    )


def catalog_bad_lines(lines: DataFrame) -> DataFrame:
    """Menu lines that cannot load or load with a suspicious code, with the first reason.

    Reasons: ``blank`` (empty or white space only), ``no_code`` (no ',' or an empty
    second field), ``header`` (the code field reads ``product_code``),
    ``code_not_digits`` (the code holds anything but ASCII digits, e.g. a space),
    ``empty_category``.  Fields split on ',' as the catalog reader does.
    """
    category, code = catalog_fields(F.col("line"))
    reason = (
        F.when(F.col("line").rlike(r"^\s*$"), F.lit("blank"))
        .when(code.isNull() | (code == ""), F.lit("no_code"))
        .when(code == "product_code", F.lit("header"))
        .when(~code.rlike(r"^[0-9]+\z"), F.lit("code_not_digits"))
        .when(category == "", F.lit("empty_category"))
    )
    return lines.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())


def catalog_load_counts(lines: DataFrame) -> DataFrame:
    """One row: menu lines read, listings loaded and lines skipped (no code)."""
    _, code = catalog_fields(F.col("line"))
    loaded = code.isNotNull() & (code != "")
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(loaded, 1)).alias("loaded"),
        F.count(F.when(~loaded, 1)).alias("skipped"),
    )


def _trimmed_fields(lines: DataFrame) -> DataFrame:
    """(line, category, product_code, valid): fields without surrounding white space."""
    category, code = (F.btrim(field, F.lit(" \t\r\n")) for field in catalog_fields(F.col("line")))
    # The code is compared with its own digits, as $ would also match before a line break.
    digits = F.regexp_extract(code, "^[0-9]+", 0)
    valid = F.coalesce((code != "") & (code == digits) & (category != ""), F.lit(False))
    return lines.select("line", category.alias("category"), code.alias("product_code"), valid.alias("valid"))


def _most_listed(n: str, text: str):
    """The text with most lines, of equals the smallest."""
    return F.min(F.struct((-F.col(n)).alias("few"), F.col(text).alias("text")))["text"]


def clean_catalog(lines: DataFrame) -> DataFrame:
    """(product_code, category, categories): one category per code, the one on most of its valid lines.

    Names that differ only in the case of ASCII letters are one category, spelled as on
    most lines.  ``categories`` counts the different ones under which the code is listed.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    listed = (
        _trimmed_fields(lines)
        .where("valid")
        .groupBy("product_code", "category")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("folded", F.translate("category", upper, lower))
    )
    spelled = listed.groupBy("folded", "category").agg(F.sum("n").alias("n"))
    names = spelled.groupBy("folded").agg(_most_listed("n", "category").alias("name"))
    by_name = listed.groupBy("product_code", "folded").agg(F.sum("n").alias("n")).join(names, "folded")
    return by_name.groupBy("product_code").agg(
        _most_listed("n", "name").alias("category"), F.count(F.lit(1)).alias("categories")
    )


def unusable_lines(lines: DataFrame) -> DataFrame:
    """Menu lines that :func:`clean_catalog` sets aside."""
    return _trimmed_fields(lines).where("NOT valid").select("line")
