"""Revenue of each hour, published once, when the hour is complete.

An hour is complete when a sale has come that happened at least ``lateness`` after its end.  Its
sum then leaves Spark's state store for the published table.  Sales that come later are set
aside, so readers never see a figure change.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tillroll import storage
from tillroll.functions.timecols import floor_to
from tillroll.operators.parsing import parse_sales
from tillroll.streaming import runner

HOUR_US = 3_600_000_000
#: The sales of an hour are dealt over so many sums, so that a busy hour is not one task's work.
SUMS_PER_HOUR = 4
_SALE = ["kafka_partition", "kafka_offset", "sale_us", "amount"]
_ROW = "hour_us long, kafka_partition int, kafka_offset long, sale_us long, amount long"


class OpenHours(StatefulProcessor):
    """One sum of an hour until the hour closes; emits the sum then, and late sales as they come."""

    def init(self, handle) -> None:
        self.handle = handle
        self.total = handle.getValueState("total", "amount long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        sales = pd.concat(list(rows))
        end_ms, clock_ms = (key[0] + HOUR_US) // 1000, timerValues.getCurrentWatermarkInMs()
        known = self.total.get() if self.total.exists() else None
        if known is None and 0 < clock_ms and end_ms <= clock_ms:
            yield sales[_SALE].assign(hour_us=key[0])[["hour_us", *_SALE]]
            return
        if known is None:
            self.handle.registerTimer(max(end_ms - 1, 1))
        self.total.update((int(sales["amount"].sum()) + (known[0] if known else 0),))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        total = self.total.get()[0]
        self.total.clear()
        done = pd.DataFrame({"hour_us": [key[0]], "amount": [total]})
        yield done.reindex(columns=["hour_us", *_SALE]).astype({c: "Int64" for c in _SALE})

    def close(self) -> None:
        pass


def closed_hour_revenue(feed_stream: DataFrame, out_dir: str, late_dir: str, checkpoint_dir: str, lateness: str = "1 hour",
                        trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append (bucket_start, total_amount) of each hour to ``out_dir`` once it is complete.

    ``late_dir`` gets the sales that came after their hour was complete.  Sales without a time
    of day belong to no hour.
    """
    sales = parse_sales(feed_stream).where(F.col("sale_ts").isNotNull()).withWatermark("sale_ts", lateness)
    part = F.pmod(F.hash("kafka_partition", "kafka_offset"), F.lit(SUMS_PER_HOUR)).alias("part")
    hour = F.unix_micros(floor_to(F.col("sale_ts"), 3600)).alias("hour_us")
    rows = sales.select(hour, part, "kafka_partition", "kafka_offset", F.unix_micros("sale_ts").alias("sale_us"), "amount")
    changes = rows.groupBy("hour_us", "part").transformWithStateInPandas(
        statefulProcessor=OpenHours(), outputStructType=_ROW, outputMode="Append", timeMode="EventTime"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        start = F.timestamp_micros("hour_us").alias("bucket_start")
        late = batch.where(F.col("sale_us").isNotNull())
        storage.write_batch(late.select("kafka_partition", "kafka_offset", F.timestamp_micros("sale_us").alias("sale_ts"), "amount"), late_dir, batch_id)
        # All sums of an hour end in the same batch.
        hours = batch.where(F.col("sale_us").isNull()).groupBy(start).agg(F.sum("amount").alias("total_amount"))
        storage.write_batch(hours, out_dir, batch_id)
        batch.unpersist()

    writer = changes.writeStream.outputMode("append").foreachBatch(write)
    return runner.start(writer, checkpoint_dir, trigger, feed_stream.sparkSession, state_partitions, rocksdb=True)
