"""Serving-store sinks: batches of totals or increments, each applied to the store once.

A store is a :class:`tillroll.keyed.KeyedTable`.  A batch appends the keys that it changes under
its batch id, and readers take the newest row of each key.  A batch that is delivered again
finds its id in the store and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.keyed import BATCH, KeyedTable
from tillroll.operators import serving
from tillroll.sources.store import STORE_SCHEMA


def store_table(store_dir: str) -> KeyedTable:
    return KeyedTable(store_dir, ["key"])


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The whole store as of its newest batch, expired keys included; empty if there is none."""
    store = store_table(store_dir).read(spark)
    return store.select("key", "value", "expires_at") if store is not None else spark.createDataFrame([], STORE_SCHEMA)


def increment_sink(deltas: DataFrame, store_dir: str, batch_id: int, now=None,
                   initial: DataFrame | None = None, ttl_seconds: int = serving.TTL_SECONDS) -> bool:
    """Add keyed deltas into the store as batch ``batch_id``; True if this call wrote it.

    ``deltas`` has ``key`` and ``delta``.  A live key adds the delta and keeps its expiry; a
    missing or expired key starts at the delta and expires ``ttl_seconds`` after ``now``.
    ``initial`` is the store before the first batch.

    To catch up on several batches with one job, give each row its own ``batch_id`` and
    ``batch_end`` (the batch's "now"); ``batch_id`` is then the last of them.  They are applied
    in order, each under its own id, and those that the store has already are left out.
    """
    spark = deltas.sparkSession
    table = store_table(store_dir)
    newest = table.newest(spark)
    if newest >= batch_id:
        return False
    if "batch_end" not in deltas.columns:
        if now is None:
            raise ValueError("deltas without batch_end need a 'now' for the batch")
        deltas = deltas.withColumn("batch_end", F.lit(now).cast("timestamp"))
    if "batch_id" not in deltas.columns:
        deltas = deltas.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if initial is not None:
        table.start(initial.select("key", "value", "expires_at"))
    deltas = deltas.where(F.col("batch_id") > newest).persist()
    steps = serving.increment_steps(read_store(spark, store_dir), deltas, ttl_seconds)
    ids = deltas.select("batch_end", F.col("batch_id").alias(BATCH)).distinct()
    written = table.write(steps.join(ids, "batch_end").drop("batch_end"), batch_id)
    deltas.unpersist()
    return written


def upsert_sink(totals: DataFrame, store_dir: str, batch_id: int, now=None,
                initial: DataFrame | None = None) -> bool:
    """Overwrite keys with new totals as batch ``batch_id``; True if this call wrote it.

    ``totals`` has ``key`` and ``value``, and either ``expires_at`` per row or a
    single ``now`` (expiry = now + 24 h).  Last write wins; other keys stay.  With a column
    ``batch_id`` the rows belong to several batches, as in :func:`increment_sink`.
    """
    spark = totals.sparkSession
    table = store_table(store_dir)
    newest = table.newest(spark)
    if newest >= batch_id:
        return False
    if "expires_at" not in totals.columns:
        if now is None:
            raise ValueError("totals without expires_at need a 'now' for the batch")
        expiry = F.lit(now).cast("timestamp") + F.expr(f"INTERVAL {serving.TTL_SECONDS} SECONDS")
        totals = totals.withColumn("expires_at", expiry)
    if initial is not None:
        table.start(initial.select("key", "value", "expires_at"))
    columns = ["key", F.col("value").cast("long").alias("value"), "expires_at"]
    if "batch_id" in totals.columns:
        totals = totals.where(F.col("batch_id") > newest)
        columns.append(F.col("batch_id").alias(BATCH))
    return table.write(totals.select(*columns), batch_id)


def read_serving_table(spark: SparkSession, store_dir: str, as_of, keys=None) -> DataFrame:
    """Keys of the store that are live at ``as_of`` (optionally only ``keys``)."""
    return serving.read_serving(read_store(spark, store_dir), as_of, keys)
