"""Reports by shop and till, units sold, and sales at unusual prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A record key that names a terminal, e.g. ``store-0042/pos-3``.
TILL = r"^store-[0-9]+/pos-[0-9]+\z"
UNKNOWN_STORE = "unknown"


def _names_till(key: Column) -> Column:
    return F.coalesce(key.rlike(TILL), F.lit(False))


def store_daily_revenue(sales: DataFrame) -> DataFrame:
    """Sales and revenue per (sale_date, store); sales whose ``msg_key`` names no till are ``unknown``'s."""
    store = F.when(_names_till(F.col("msg_key")), F.substring_index("msg_key", "/", 1)).otherwise(UNKNOWN_STORE)
    return sales.groupBy("sale_date", store.alias("store")).agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("amount").alias("total_amount")
    )


def till_silence(sales: DataFrame) -> DataFrame:
    """Per (sale_date, till) the first and last sale and the longest time between two.

    Equal times are one, so a till's day has a row a second at most.
    """
    timed = sales.where(_names_till(F.col("msg_key")) & F.col("sale_ts").isNotNull())
    times = timed.select("sale_date", F.col("msg_key").alias("till"), "sale_ts").distinct()
    before = F.lag("sale_ts").over(Window.partitionBy("sale_date", "till").orderBy("sale_ts"))
    silence = F.coalesce(F.unix_seconds("sale_ts") - F.unix_seconds(before), F.lit(0))
    return times.withColumn("silence", silence).groupBy("sale_date", "till").agg(
        F.min("sale_ts").alias("first_ts"),
        F.max("sale_ts").alias("last_ts"),
        F.max("silence").alias("longest_silence_seconds"),
    )


def till_refund_pairs(sales: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Sales followed within ``within_seconds`` by an equal one at the same till, and that next sale.

    Equal sales agree in till, product, quantity and amount.  Rows that agree in time and ``seq``
    as well are one sale sent again.  A missing quantity or seq is a value of its own.
    """
    equal = ["till", "product_code", "quantity", "amount"]
    timed = sales.where(_names_till(F.col("msg_key")) & F.col("sale_ts").isNotNull()).withColumnRenamed("msg_key", "till")
    in_order = Window.partitionBy(*equal).orderBy("sale_ts", F.col("seq").asc_nulls_first())
    once = timed.select(*equal, "sale_ts", "seq").distinct()
    followed = once.withColumns({"next_ts": F.lead("sale_ts").over(in_order), "next_seq": F.lead("seq").over(in_order)})
    return followed.where(F.unix_micros("next_ts") - F.unix_micros("sale_ts") <= within_seconds * 1_000_000)


def product_quantities(sales: DataFrame) -> DataFrame:
    """Units sold per (sale_date, product_code); null if no sale of the day has a valid quantity."""
    return sales.groupBy("sale_date", "product_code").agg(F.sum("quantity").alias("total_quantity"))


def mispriced_sales(sales: DataFrame) -> DataFrame:
    """Sales whose amount is not their quantity times the product's usual price.

    The usual price is the most frequent amount of single units, of equals the smallest.
    Products never sold singly have none and are left out.
    """
    prices = sales.where("quantity = 1").groupBy("product_code", "amount").agg(F.count(F.lit(1)).alias("n"))
    usual = prices.groupBy("product_code").agg(F.max(F.struct("n", (-F.col("amount")).alias("low"))).alias("best"))
    usual = usual.select("product_code", (-F.col("best.low")).alias("usual_price"))
    exact = F.col("quantity").cast("decimal(19,0)") * F.col("usual_price").cast("decimal(19,0)")
    return sales.join(usual, "product_code").where(F.col("quantity").isNotNull() & (F.col("amount") != exact))
