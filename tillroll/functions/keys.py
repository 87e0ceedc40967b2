"""Names of the totals in the serving store.

A key says what it totals, the business day and whose total it is, joined by colons:
``saleslog_totalamount_of:category_of:2025-03-05:Tea`` or
``saleslog_totalamount_of:product_of:2025-03-05:118``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAYOUT = "saleslog_totalamount_of:{kind}_of:"


def _key(kind: str, sale_date: Column, name: Column) -> Column:
    """``concat`` keeps empty names and spaces exactly, and a null name gives a null key."""
    return F.concat(F.lit(LAYOUT.format(kind=kind)), F.date_format(sale_date, "yyyy-MM-dd"), F.lit(":"), name)


def category_key(sale_date: Column, category: Column) -> Column:
    """Serving key of one day's category total."""
    return _key("category", sale_date, category)


def product_key(sale_date: Column, product_code: Column) -> Column:
    """Serving key of one day's product total."""
    return _key("product", sale_date, product_code)


def product_key_date(key: Column) -> Column:
    """The business day named by a product key; null if the key is not one or the date is invalid."""
    day = F.regexp_extract(key, f"^{LAYOUT.format(kind='product')}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}):", 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))
