"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
#: A task of a micro-batch's shuffles gets about so many rows.
ROWS_PER_TASK = 500_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(writer: DataStreamWriter, checkpoint_dir: str, trigger: dict | None = None,
          session: SparkSession | None = None, state_partitions: int | None = None,
          rocksdb: bool = False) -> StreamingQuery:
    """Start a query with its checkpoint folder and trigger (default: all available data, then stop).

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "5 seconds"}`` for a long-running job.

    ``state_partitions`` sets the number of partitions of the query's shuffles and
    state store.  A streaming query copies the session's settings when it starts
    and its checkpoint keeps the state partitioning for good, so the value is set
    only while the query starts; the caller's session is left as it was.  ``rocksdb``
    chooses that state store, which operators with their own state and timers need.
    """
    trigger = trigger or {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
    wanted = {SHUFFLE_PARTITIONS: state_partitions} | ({STATE_STORE: ROCKSDB, CHANGELOG: "true"} if rocksdb else {})
    wanted = {name: str(value) for name, value in wanted.items() if value is not None and session is not None}
    previous = {name: session.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            session.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in previous.items():
            session.conf.unset(name) if value is None else session.conf.set(name, value)


def finish(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, however long that takes; fail on its error.

    A caller that wants a limit sets ``timeout_seconds``.
    """
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in time")
    if query.exception() is not None:
        raise query.exception()
    return query


def deal_by_size(rows: DataFrame) -> None:
    """Give the shuffles of a micro-batch as many tasks as its ``rows`` need, at least one per core.

    Call it in ``foreachBatch`` with the batch's cached rows, which it counts.  It is for queries
    without state of their own: a state store keeps the partitions that it began with.
    """
    spark = rows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
    spark.conf.set(SHUFFLE_PARTITIONS, str(tasks))
