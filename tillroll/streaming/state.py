"""Stream operators that depend on the order of sales or messages, whatever order they arrive in.

A feed can be delivered partition by partition, with one partition hours behind another.
So what a micro-batch publishes can still be joined with, or cut by, what comes later.

* :func:`stream_expiring_totals` cuts each product's revenue wherever sales pause.
* :func:`stream_dedupe_messages` keeps the first arrival of a message id within a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import storage
from tillroll.keyed import KeyedTable
from tillroll.operators.parsing import parse_sales, unwrap_envelope
from tillroll.streaming import runner, segments
from tillroll.streaming.totals import changed_keys_sink

def stream_expiring_totals(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                           idle: int = 24 * 3600, trigger: dict | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Running product revenue per day in segments cut by ``idle`` seconds without a sale.

    Each trigger appends the segments it changed; idle ones leave the state.  Read the result
    with :func:`read_expiring_totals`.
    """
    changed = segments.changed_segments(parse_sales(feed_stream, keep=["kafka_ts"]), idle)
    writer = changed.writeStream.outputMode("update").foreachBatch(changed_keys_sink(out_dir, segments.SEGMENT_KEYS))
    return runner.start(writer, checkpoint_dir, trigger, feed_stream.sparkSession, state_partitions, rocksdb=True)


def read_expiring_totals(spark, out_dir: str, idle: int = 24 * 3600) -> DataFrame | None:
    """Published segments with ``expired`` = a later segment of the same key exists."""
    rows = KeyedTable(out_dir, segments.SEGMENT_KEYS).read(spark)
    if rows is None:
        return None
    last = F.max("segment").over(Window.partitionBy(*segments.PRODUCT_DAY))
    return segments.whole_segments(rows, idle).select(
        *segments.PRODUCT_DAY, F.timestamp_micros("first_us").alias("segment_start"), F.col("amount").alias("total_amount"),
        (F.col("segment") < last).alias("expired"),
    )


ENVELOPE_SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_id string, record string"
ENVELOPE_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "msg_id", "record"]


def _first_at_each_time(messages: DataFrame) -> DataFrame:
    """Of messages with the same id and broker time the one at the smallest position."""
    first = F.min(F.struct("kafka_partition", "kafka_offset", "record")).alias("first")
    return messages.groupBy("msg_id", "kafka_ts").agg(first).select("first.*", "msg_id", "kafka_ts").select(*ENVELOPE_COLUMNS)


def stream_dedupe_messages(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                           trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Write the feed's messages, unwrapped, without repeats of an id at the same broker time.

    Which of the others repeat an earlier one is only certain once earlier ones have
    arrived, so :func:`read_deduped_messages` decides that.  Rows without an id all pass.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        messages = unwrap_envelope(batch).select(*ENVELOPE_COLUMNS).persist()
        runner.deal_by_size(messages)
        named = _first_at_each_time(messages.where(F.col("msg_id").isNotNull()))
        storage.write_batch(named.unionByName(messages.where(F.col("msg_id").isNull())), out_dir, batch_id)
        messages.unpersist()

    writer = feed_stream.writeStream.foreachBatch(process)
    return runner.start(writer, checkpoint_dir, trigger, feed_stream.sparkSession, state_partitions)


def _next_free(times: DataFrame, within_us: int) -> DataFrame:
    """(msg_id, time, next): of each time the id's first time more than ``within_us`` later, if there may be one.

    It lies in the span after the time's own or opens a later one.  So an id's times are dealt by
    span, and only the first times of spans meet in one place.  Times in an id's last span have no
    next one and are left out, which is all times of an id that is not repeated for long.
    """
    span = F.floor(F.col("time") / within_us)
    dealt = times.select("msg_id", "time", span.alias("span"))
    by_span = Window.partitionBy("msg_id").orderBy("span")
    firsts = dealt.groupBy("msg_id", "span").agg(F.min("time").alias("first")).select(
        "msg_id", "span", F.lag("span").over(by_span).alias("before"),
        *(F.lead(F.struct("span", "first"), n).over(by_span).alias(f"after{n}") for n in (1, 2)),
    )
    known = dealt.join(firsts.where("before IS NOT NULL OR after1 IS NOT NULL"), ["msg_id", "span"])
    later = F.when(F.col("after1.span") > F.col("span") + 1, F.col("after1.first")).otherwise(F.col("after2.first"))
    asked = known.where("after1 IS NOT NULL").select(
        "msg_id", (F.col("span") + 1).alias("span"), (F.col("time") + within_us).alias("at"), F.col("time").alias("asks"), later.alias("later"))
    nothing = F.lit(None).cast("long")
    there = known.where("before = span - 1").select("msg_id", "span", F.col("time").alias("at"), nothing.alias("asks"), nothing.alias("later"))
    latest_first = Window.partitionBy("msg_id", "span").orderBy(F.desc("at"), F.col("asks").desc_nulls_last())
    found = F.last(F.when(F.col("asks").isNull(), F.col("at")), ignorenulls=True).over(latest_first)
    near = asked.unionByName(there).withColumn("near", found).where(F.col("asks").isNotNull())
    return near.select("msg_id", F.col("asks").alias("time"), F.coalesce("near", "later").alias("next"))


def kept_times(times: DataFrame, within_us: int) -> DataFrame:
    """The times (msg_id, time) at which an id is kept: its first, then always the next one free.

    Links are followed by doubling: with the first 2^n kept times and links over 2^n of them, one
    join finds as many again.  No id's times are ever gathered.
    """
    kept = times.groupBy("msg_id").agg(F.min("time").alias("time")).checkpoint()
    links = _next_free(times, within_us).where("next IS NOT NULL").checkpoint()
    while True:
        more = kept.join(links, ["msg_id", "time"]).select("msg_id", F.col("next").alias("time")).checkpoint()
        if more.isEmpty():
            return kept
        kept = kept.unionByName(more)
        onward = links.select("msg_id", F.col("time").alias("next"), F.col("next").alias("further"))
        links = links.join(onward, ["msg_id", "next"]).select("msg_id", "time", F.col("further").alias("next")).checkpoint()


def read_deduped_messages(spark, out_dir: str, within: int = 3600) -> DataFrame | None:
    """Messages whose id was not kept in the ``within`` seconds of broker time before them."""
    messages = storage.read_appended(spark, out_dir)
    if messages is None:
        return None
    named = _first_at_each_time(messages.where(F.col("msg_id").isNotNull()))
    times = named.select("msg_id", F.unix_micros("kafka_ts").alias("time"))
    kept = kept_times(times, within * 1_000_000).select("msg_id", F.timestamp_micros("time").alias("kafka_ts"))
    return named.join(kept, ["msg_id", "kafka_ts"], "left_semi").select(*ENVELOPE_COLUMNS).unionByName(
        messages.where(F.col("msg_id").isNull()).select(*ENVELOPE_COLUMNS)
    )
