"""The serving store and saved opening totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STORE_SCHEMA = StructType(
    [
        StructField("key", StringType(), True),
        StructField("value", LongType(), True),
        StructField("expires_at", TimestampType(), True),
    ]
)

OPENING_SCHEMA = StructType(
    [
        StructField("sale_date", DateType(), True),
        StructField("product_code", StringType(), True),
        StructField("total_amount", LongType(), True),
    ]
)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a serving-store snapshot: ``key``, ``value`` (null if not a number), ``expires_at``."""
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def read_opening_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read saved per-day product totals used to seed running totals."""
    return spark.read.schema(OPENING_SCHEMA).parquet(path)
