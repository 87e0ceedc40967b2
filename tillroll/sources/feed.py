"""The sales feed: records of the sales topic, landed or live.

Each record carries its topic position (``kafka_partition``, ``kafka_offset``), the
broker append time ``kafka_ts``, an optional key and the log message ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillroll.fs import is_file

FEED_SCHEMA = StructType(
    [
        StructField("kafka_partition", IntegerType(), True),
        StructField("kafka_offset", LongType(), True),
        StructField("kafka_ts", TimestampType(), True),
        StructField("msg_key", StringType(), True),
        StructField("value", StringType(), True),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Name of the sales topic the point-of-sale writers publish to.
SALES_TOPIC = "tr-events"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed feed table (Parquet) with its fixed five-column schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows over ``partitions`` tasks before they are parsed, if the caller asks for it.

    That pays for a feed landed as one big row group, which one task would parse alone.
    """
    return df.repartition(partitions) if partitions else df


def _file_stream(spark: SparkSession, path: str, fmt: str, options: dict) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA).format(fmt).options(**options)
    if is_file(spark, path):
        # The file source watches folders; a single landed file is read through a
        # filter on its parent folder.
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_sales_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to the sales feed as a stream with the fixed feed schema.

    With ``fmt='kafka'`` the records come from the broker (``options`` must name
    ``kafka.bootstrap.servers``; the topic defaults to the sales topic) and the value
    is decoded as text.  With a file format the stream watches a folder of landed
    feed files, taking the oldest first; ``maxBytesPerTrigger`` or ``maxFilesPerTrigger``
    in ``options`` bounds each micro-batch.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("subscribe", SALES_TOPIC)
        options.setdefault("startingOffsets", "earliest")
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            F.col("partition").cast("int").alias("kafka_partition"),
            F.col("offset").cast("bigint").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_ts"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
        )
    if path is None:
        raise ValueError("a file-backed sales stream needs a path")
    return _file_stream(spark, path, fmt, options)
