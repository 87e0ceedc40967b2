"""Long-running stream jobs that publish to the serving store or write typed sales.

Each micro-batch is processed with ``foreachBatch`` as ordinary DataFrame work and writes
its outputs under its ``batch_id``; a replayed or retried batch finds them complete and
writes nothing.  Sales can arrive in any order, so a batch adds its sums per key and time
to a state table and derives the touched keys' results from their whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import storage
from tillroll.functions.keys import product_key
from tillroll.functions.timecols import day_start, floor_to
from tillroll.keyed import KeyedTable
from tillroll.operators import serving
from tillroll.operators.enrich import fits_broadcast
from tillroll.operators.parsing import accepted_rows, classify_lines, rejected_rows, split_leading_envelope
from tillroll.streaming import runner, sinks
from tillroll.streaming.segments import PRODUCT_DAY, SEGMENT_KEYS, changed_segments, whole_segments

ARRIVAL = ["kafka_partition", "kafka_offset", "kafka_ts"]
SALE_COLUMNS = ["sale_date", "seq", "sale_ts", "product_code", "quantity", "amount"]
REFRESH = {"processingTime": "5 seconds"}


def _quarantined_and_sales(batch: DataFrame, quarantine_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Write the batch's rejected lines; return the parsed rows, which are cached, and the sales among them."""
    parsed = classify_lines(batch, keep=ARRIVAL + ["value"])
    parsed = parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
    storage.write_batch(rejected_rows(parsed).select(*ARRIVAL, "value", "reason"), quarantine_dir, batch_id)
    return parsed, accepted_rows(parsed.drop("value"))


def category_revenue_stream_job(feed_stream: DataFrame, catalog: DataFrame, initial_store: DataFrame,
                                store_dir: str, state_dir: str, quarantine_dir: str, checkpoint_dir: str,
                                batch_seconds: int = 5, trigger: dict | None = None,
                                state_partitions: int | None = None) -> StreamingQuery:
    """Add revenue per (sale_date, category) into the serving store.

    Sales join the static catalog (a code listed n times counts n times).  Deltas
    are summed per ``batch_seconds`` of broker time, whose end is their "now", and applied
    in order with the increment rule of :func:`tillroll.operators.serving.apply_increments`
    (24-hour lifetime from creation), starting from ``initial_store``.
    """
    catalog = catalog.persist()
    broadcast = fits_broadcast(catalog)

    def process(batch: DataFrame, batch_id: int) -> None:
        if storage.is_complete(batch.sparkSession, store_dir, batch_id):
            return
        parsed, sales = _quarantined_and_sales(batch, quarantine_dir, batch_id)
        deltas = serving.category_batch_deltas(sales, catalog, batch_seconds, broadcast).persist()
        state = storage.merge_state(deltas, state_dir, batch_id, ["key", "batch_end"], {"delta": F.sum})
        # Keys start with their day: a batch reads the days that it touches, not the whole history.
        low, high = deltas.agg(F.min("key"), F.max("key")).first()
        state = state.where(F.col("key").between(low, high))
        keys = deltas.select("key").distinct()
        before = initial_store.join(keys, "key", "left_semi")
        sinks.upsert_sink(serving.apply_increments(before, state.join(keys, "key", "left_semi")), store_dir, batch_id,
                          initial=initial_store)
        deltas.unpersist()
        parsed.unpersist()

    writer = feed_stream.writeStream.foreachBatch(process)
    return runner.start(writer, checkpoint_dir, trigger or {"processingTime": f"{batch_seconds} seconds"},
                        feed_stream.sparkSession, state_partitions)


def product_revenue_stream_job(feed_stream: DataFrame, initial_store: DataFrame, store_dir: str,
                               state_dir: str, quarantine_dir: str, checkpoint_dir: str,
                               idle_seconds: int = 24 * 3600, trigger: dict | None = None,
                               state_partitions: int | None = None) -> StreamingQuery:
    """Running revenue per (sale_date, product_code) with an idle timeout, overwritten into the store.

    Per key, sales in broker-time order add to a running total that restarts at 0 when the
    previous sale came more than ``idle_seconds`` earlier.  The store holds the total after
    the latest sale, and the key expires 24 hours after that sale.  Running totals live in
    the state store until they are idle; ``state_dir`` has the segments published so far.
    The job refreshes every 5 seconds unless ``trigger`` says otherwise.
    """
    published = KeyedTable(state_dir, SEGMENT_KEYS)
    parsed = classify_lines(feed_stream, keep=ARRIVAL + ["value"])
    rejected = rejected_rows(parsed).select(*ARRIVAL, "value", "reason")
    changed = changed_segments(accepted_rows(parsed.drop("value")), idle_seconds)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        if batch.isEmpty():  # only timers ran
            batch.unpersist()
            return
        storage.write_batch(batch.where(F.col("reason").isNotNull()).select(*rejected.columns), quarantine_dir, batch_id)
        rows = batch.where(F.col("reason").isNull()).select(*changed.columns)
        published.write(rows, batch_id)
        # A segment can continue one that has left the state, so totals come from the table, of the days concerned.
        days = [row[0] for row in rows.select("sale_date").distinct().collect()]
        history = published.read(spark).where(F.col("sale_date").isin(days)).join(rows.select(*PRODUCT_DAY).distinct(), PRODUCT_DAY, "left_semi")
        latest = whole_segments(history, idle_seconds).groupBy(*PRODUCT_DAY).agg(F.max_by(F.struct("last_us", "amount"), "segment").alias("now"))
        updates = latest.select(
            product_key(F.col("sale_date"), F.col("product_code")).alias("key"),
            F.col("now.amount").alias("value"),
            F.timestamp_micros(F.col("now.last_us") + serving.TTL_SECONDS * 1_000_000).alias("expires_at"),
        )
        sinks.upsert_sink(updates, store_dir, batch_id, initial=initial_store)
        batch.unpersist()

    writer = changed.unionByName(rejected, allowMissingColumns=True).writeStream.outputMode("update").foreachBatch(process)
    return runner.start(writer, checkpoint_dir, trigger or REFRESH, feed_stream.sparkSession, state_partitions, rocksdb=True)


EXACT_OUTPUT = ["kafka_partition", "kafka_offset", *SALE_COLUMNS, "msg_id"]


def exactly_once_sales_stream_job(feed_stream: DataFrame, sales_dir: str, quarantine_dir: str,
                                  seen_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                                  state_partitions: int | None = None) -> StreamingQuery:
    """Write typed sales from which each sale can be read once: see :func:`read_exactly_once_sales`.

    Values of the form ``SOURCE MSG_ID record`` carry a message id.  Per batch, landing
    replays (same partition and offset) are dropped and each id's earliest row is kept.  An
    earlier row can still arrive in a later batch, so the kept rows' times go to ``seen_dir``,
    where readers find the earliest of all; no batch reads what others wrote.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if storage.is_complete(batch.sparkSession, sales_dir, batch_id):
            return
        rows = split_leading_envelope(batch).select(*ARRIVAL, "msg_id", "record").persist()
        runner.deal_by_size(rows)
        first = (
            rows.where(F.col("msg_id").isNotNull())
            .groupBy("msg_id")
            .agg(F.min(F.struct(*ARRIVAL[2:], *ARRIVAL[:2], "record")).alias("first"))
            .select("msg_id", "first.*")
            .persist()
        )
        storage.write_batch(first.select("msg_id", *ARRIVAL), seen_dir, batch_id)
        alone = rows.where(F.col("msg_id").isNull()).dropDuplicates(ARRIVAL[:2])
        kept = first.unionByName(alone.select(*first.columns))
        classified = classify_lines(kept, value_col="record", keep=ARRIVAL + ["msg_id", "record"]).persist()
        rejected = rejected_rows(classified).select(*ARRIVAL, F.col("record").alias("value"), "reason")
        storage.write_batch(rejected, quarantine_dir, batch_id)
        storage.write_batch(accepted_rows(classified.drop("record")).select(*EXACT_OUTPUT, "kafka_ts"), sales_dir, batch_id)
        for cached in (classified, first, rows):
            cached.unpersist()

    writer = feed_stream.writeStream.foreachBatch(process)
    return runner.start(writer, checkpoint_dir, trigger, feed_stream.sparkSession, state_partitions)


def read_exactly_once_sales(spark, sales_dir: str, seen_dir: str, more: tuple[str, ...] = ()) -> DataFrame | None:
    """Each sale once: one row a position, and of each message id the earliest arrival only.

    An id whose earliest arrival was no valid sale has none.  ``more`` can name ``kafka_ts``.
    """
    sales = storage.read_appended(spark, sales_dir)
    if sales is None:
        return None
    columns = [*EXACT_OUTPUT, *more]
    if len(storage.complete_batches(spark, seen_dir)) == 1:  # within a batch nothing is repeated
        return sales.select(*columns)
    earliest = (
        storage.read_appended(spark, seen_dir)
        .groupBy("msg_id")
        .agg(F.min(F.struct(*ARRIVAL[2:], *ARRIVAL[:2])).alias("first"))
        .select("msg_id", "first.kafka_partition", "first.kafka_offset")
    )
    named = sales.where(F.col("msg_id").isNotNull()).join(earliest, ["msg_id", *ARRIVAL[:2]], "left_semi")
    alone = sales.where(F.col("msg_id").isNull())
    return named.select(*columns).dropDuplicates(ARRIVAL[:2]).unionByName(alone.select(*columns).dropDuplicates(ARRIVAL[:2]))


def stream_late_bounded_totals(feed_stream: DataFrame, out_dir: str, state_dir: str, checkpoint_dir: str,
                               lateness_seconds: int = 24 * 3600, batch_seconds: int = 3600,
                               trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Per-day product revenue in which closed days accept no more sales.

    Sales belong to intervals of ``batch_seconds`` of broker time.  The watermark of an
    interval is the latest event time (``sale_ts``, or the day's midnight) in all earlier
    intervals, less ``lateness_seconds``; a sale is dropped when its day ended at or before
    that watermark.  Broker time decides, not the order of arrival: the state has a sum per
    interval, day and product, and each trigger publishes the totals that follow from it.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if storage.is_complete(batch.sparkSession, out_dir, batch_id):
            return
        event = F.unix_micros(F.coalesce("sale_ts", day_start(F.col("sale_date"))))
        added = (
            accepted_rows(classify_lines(batch, keep=ARRIVAL))
            .groupBy(*PRODUCT_DAY, floor_to(F.col("kafka_ts"), batch_seconds).alias("interval"))
            .agg(F.sum("amount").alias("total_amount"), F.max(event).alias("latest_us"))
        )
        merge = {"total_amount": F.sum, "latest_us": F.max}
        state = storage.merge_state(added, state_dir, batch_id, [*PRODUCT_DAY, "interval"], merge)
        earlier = Window.orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
        marks = (  # one row an interval
            state.groupBy("interval")
            .agg(F.max("latest_us").alias("latest_us"))
            .select("interval", (F.max("latest_us").over(earlier) - lateness_seconds * 1_000_000).alias("watermark"))
        )
        day_end = F.unix_micros(day_start(F.date_add("sale_date", 1)))
        kept = state.join(marks, "interval").where(F.col("watermark").isNull() | (day_end > F.col("watermark")))
        storage.write_batch(kept.groupBy(*PRODUCT_DAY).agg(F.sum("total_amount").alias("total_amount")), out_dir, batch_id)

    writer = feed_stream.writeStream.foreachBatch(process)
    return runner.start(writer, checkpoint_dir, trigger, feed_stream.sparkSession, state_partitions)
