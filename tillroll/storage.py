"""Versioned table folders: idempotent writes and newest-complete reads.

A table is a folder of ``batch=<id>-<attempt>`` sub-folders, each a complete Parquet
write marked by ``_SUCCESS``.  Writing batch ``id`` again finds a complete attempt
and does nothing; a partial attempt left by a failed task is ignored by readers and
a new attempt is written beside it, so nothing is ever deleted or overwritten.
Listing uses the Hadoop file system of the session, so the same code serves local
folders, HDFS and object stores.  Streams number versions by micro-batch id; batch
jobs by run (:func:`write_run`), so a re-run publishes a new version that readers
take instead of the old one, and nothing is deleted.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tillroll.fs import exists, hadoop_fs

#: Batches of changes after which a state table gets a new base.
COMPACT_EVERY = 32
_BATCH_DIR = re.compile(r"^batch=(\d+)-([0-9a-f]+)$")


def complete_batches(spark: SparkSession, root: str, above: int = -1, below: int | None = None) -> dict[int, str]:
    """Batch id -> folder of its complete attempt, for complete batches with above < id < below."""
    return dict(_newest_first(spark, root, above, below))


def _newest_first(spark: SparkSession, root: str, above: int = -1, below: int | None = None) -> Iterator[tuple[int, str]]:
    """Complete batches from the newest down; a batch's marker is only looked up when its turn comes."""
    fs, hpath = hadoop_fs(spark, root)
    if not fs.exists(hpath):
        return
    names = [_BATCH_DIR.match(status.getPath().getName()) for status in fs.listStatus(hpath)]
    found = sorted(((int(m[1]), m[0]) for m in names if m), reverse=True)
    last = None
    for batch_id, name in found:
        if batch_id == last or batch_id <= above or (below is not None and batch_id >= below):
            continue
        folder = f"{root.rstrip('/')}/{name}"
        if exists(spark, f"{folder}/_SUCCESS"):
            last = batch_id
            yield batch_id, folder


def is_complete(spark: SparkSession, root: str, batch_id: int) -> bool:
    return bool(complete_batches(spark, root, batch_id - 1, batch_id + 1))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of the table at ``root`` unless it is already complete.

    Returns True when this call wrote the batch.
    """
    spark = df.sparkSession
    if is_complete(spark, root, batch_id):
        return False
    folder = f"{root.rstrip('/')}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return True


def latest_batch(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, str] | None:
    """The newest complete batch (optionally with id < ``below``) as (id, folder)."""
    return next(_newest_first(spark, root, below=below), None)


def read_latest(spark: SparkSession, root: str, schema=None, below: int | None = None) -> DataFrame | None:
    """The newest complete snapshot of a snapshot table, or None when there is none."""
    found = latest_batch(spark, root, below)
    if found is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(found[1])


def read_appended(spark: SparkSession, root: str, schema=None, below: int | None = None) -> DataFrame | None:
    """All complete batches of an append table (optionally only ids < ``below``) as one DataFrame."""
    folders = sorted(complete_batches(spark, root, below=below).values())
    if not folders:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*folders)


def part_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables that lie directly in ``root``."""
    fs, folder = hadoop_fs(spark, root)
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def read_parts(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete version of each table that lies directly in ``root``, as one DataFrame."""
    newest = [latest_batch(spark, f"{root.rstrip('/')}/{name}") for name in part_names(spark, root)]
    folders = [found[1] for found in newest if found]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def clustered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` sorted by ``keys`` over all files, so that reading a few keys skips the rest by file statistics."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def merge_state(added: DataFrame, root: str, batch_id: int, keys: list[str], merge: dict) -> DataFrame:
    """Add a batch's rows to a state table and return the whole state, one row a key.

    ``merge`` names the aggregate function that joins two values of a column; as these do
    not depend on order, neither does the state.  A batch writes its own rows only.  Every
    ``COMPACT_EVERY`` batches the state so far becomes a new base, so a batch reads one base
    and a bounded number of changes.  The base is sorted by ``keys``: filter the result by the
    first of them to read only that part of it.
    """
    spark = added.sparkSession
    changes, bases = f"{root.rstrip('/')}/changes", f"{root.rstrip('/')}/bases"
    write_batch(added, changes, batch_id)
    base = latest_batch(spark, bases, below=batch_id)
    folders = [*complete_batches(spark, changes, base[0] if base else -1, batch_id + 1).values()]
    rows = spark.read.schema(added.schema).parquet(*folders, *([base[1]] if base else []))
    state = rows.groupBy(*keys).agg(*(function(c).alias(c) for c, function in merge.items())).select(*added.columns)
    if batch_id % COMPACT_EVERY < COMPACT_EVERY - 1:
        return state
    write_batch(clustered(state, keys), bases, batch_id)
    return read_latest(spark, bases, schema=added.schema, below=batch_id + 1)


def write_run(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return that version's folder.

    Versions are numbered by the run's start time in milliseconds, so the newest
    run is the one :func:`read_latest` returns.
    """
    run_id = time.time_ns() // 1_000_000
    while is_complete(df.sparkSession, root, run_id):
        run_id += 1
    write_batch(df, root, run_id, partition_by)
    return complete_batches(df.sparkSession, root, run_id - 1)[run_id]


def write_checked_run(df: DataFrame, root: str, check: Callable[[DataFrame], None],
                      partition_by: list[str] | None = None) -> str:
    """Like :func:`write_run`, but readers only see the version once ``check`` has passed it.

    ``check`` gets the written rows and raises if they are wrong.  The version is written
    under a name that readers skip and then renamed.
    """
    spark = df.sparkSession
    staged = f"{root.rstrip('/')}/staged-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(staged)
    check(spark.read.schema(df.schema).parquet(staged))
    run_id = time.time_ns() // 1_000_000
    while is_complete(spark, root, run_id):
        run_id += 1
    published = f"{root.rstrip('/')}/batch={run_id}-{uuid.uuid4().hex[:8]}"
    fs, source = hadoop_fs(spark, staged)
    if not fs.rename(source, hadoop_fs(spark, published)[1]):
        raise RuntimeError(f"could not publish {staged} as {published}")
    return published
