"""Session helpers: where jobs keep their working tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stream checkpoints, sink snapshots and intermediate tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  Where that is unset,
    it becomes ``_checkpoints`` in the session's warehouse, which executors reach as well.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tillroll/{label}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
