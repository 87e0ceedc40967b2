"""Streams of the raw feed: delivery, landing by arrival day, and the reject quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.timecols import utc_date
from tillroll.operators.parsing import rejected_lines
from tillroll.sources.feed import FEED_COLUMNS
from tillroll.streaming import runner
from tillroll import storage


def _append_sink(root: str, partition_by: list[str] | None = None):
    """foreachBatch function appending each micro-batch once, as batch ``batch_id`` of ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if partition_by:
            # Similar-sized files per partition value rather than one per task and value.
            batch = batch.hint("rebalance", *partition_by)
        storage.write_batch(batch, root, batch_id, partition_by)

    return write


def deliver_feed(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                 trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Deliver every feed record unchanged (all five columns) to an append table.

    Offsets are committed in the checkpoint, so a restart resumes after the last
    committed batch; a replayed batch finds its output complete and adds nothing.
    """
    writer = feed_stream.select(*FEED_COLUMNS).writeStream.foreachBatch(_append_sink(out_dir))
    return runner.start(writer, checkpoint_dir, trigger,
                        feed_stream.sparkSession, state_partitions)


def land_raw_feed(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                  trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Land the feed unchanged in a table partitioned by ``arrival_date`` (UTC date of ``kafka_ts``).

    Nothing is parsed, trimmed or filtered; null and empty values are kept.  The
    table is the replay source for backfills.
    """
    landed = feed_stream.select(*FEED_COLUMNS, utc_date(F.col("kafka_ts")).alias("arrival_date"))
    writer = landed.writeStream.foreachBatch(_append_sink(out_dir, ["arrival_date"]))
    return runner.start(writer, checkpoint_dir, trigger,
                        feed_stream.sparkSession, state_partitions)


def quarantine_rejected(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append unparseable lines with the first reason that applies to a quarantine table."""
    rejected = rejected_lines(
        feed_stream, keep=["kafka_partition", "kafka_offset", "kafka_ts"]
    ).select("kafka_partition", "kafka_offset", "kafka_ts", "value", "reason")
    writer = rejected.writeStream.foreachBatch(_append_sink(out_dir))
    return runner.start(writer, checkpoint_dir, trigger,
                        feed_stream.sparkSession, state_partitions)
