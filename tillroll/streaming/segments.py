"""Product revenue in segments that end when no sale comes for a time, kept in Spark's state store.

A segment is a run of sales of one day and product without a long pause: its first and last time
and its sum.  That is enough, because a later sale can only extend a segment, join two or start
one of its own.

The state holds the segments that a sale in time could still extend.  A timer removes a segment
once the stream's clock, the latest broker time so far, is past its end by the pause allowed.
Sales of any age still count.  One that comes after its segment has left the state starts a new
row, and :func:`whole_segments` joins the rows that belong together when the table is read.  So
the result does not depend on the order of arrival, and the state does not grow with the history.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

PRODUCT_DAY = ["sale_date", "product_code"]
#: What tells published rows apart; ``born`` names a segment from its first batch on.
SEGMENT_KEYS = [*PRODUCT_DAY, "born"]
#: Products of a day are dealt over so many groups, each with its own state and timer.
GROUPS_PER_DAY = 4

_PIECE = "product_code string, first_us long, last_us long, amount long"
_OPEN = "product_code array<string>, born array<string>, first_us array<long>, last_us array<long>, amount array<long>"
_COLUMNS = ["product_code", "born", "first_us", "last_us", "amount"]


def joined(pieces: pd.DataFrame, keys: list[str], idle_us: int) -> pd.DataFrame:
    """Pieces with a column ``segment``: a number that those without a long pause between them share."""
    pieces = pieces.sort_values([*keys, "first_us"], kind="stable", ignore_index=True)
    by_key = pieces.groupby(keys, sort=False)
    pause = pieces["first_us"] - by_key["last_us"].cummax().groupby([pieces[k] for k in keys], sort=False).shift()
    return pieces.assign(segment=(~(pause <= idle_us)).cumsum())


def reduced(frames: Iterator[pd.DataFrame], idle_us: int) -> Iterator[pd.DataFrame]:
    """Sales reduced to a few pieces a product before they are dealt out, so a hot product costs no more than others."""
    for sales in frames:
        if len(sales):
            same = joined(sales, PRODUCT_DAY, idle_us).groupby("segment", sort=False)
            yield same.agg({c: "first" for c in PRODUCT_DAY} | {"first_us": "min", "last_us": "max", "amount": "sum"})


class OpenSegments(StatefulProcessor):
    """Open segments of a group of products of one day; emits every row that changed.

    A row without an amount takes back a segment that became part of another.
    """

    def __init__(self, idle_us: int):
        self.idle_us = idle_us

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", _OPEN)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        fresh = pd.concat(list(rows))[["product_code", "first_us", "last_us", "amount"]].assign(born=None)
        before = self._read()
        pieces = joined(pd.concat([before, fresh]) if len(before) else fresh, ["product_code"], self.idle_us)
        pieces["fresh"] = pieces["born"].isna()
        # The batch's own time stays the same when the batch is repeated after a failure.
        born = f"{timerValues.getCurrentProcessingTimeInMs()}-"
        pieces["born"] = pieces["born"].fillna(born + pieces["first_us"].astype(str))
        pieces = pieces.sort_values(["segment", "fresh", "first_us"], kind="stable")
        same = pieces.groupby("segment", sort=False)
        now = same.agg({"product_code": "first", "born": "first", "first_us": "min", "last_us": "max", "amount": "sum", "fresh": "any"})
        gone = pieces[~pieces["fresh"] & (pieces["born"] != same["born"].transform("first"))]
        self._keep(now[_COLUMNS], timerValues.getCurrentWatermarkInMs())
        changed = pd.concat([now.loc[now["fresh"], _COLUMNS], gone[_COLUMNS].assign(amount=None)])
        yield changed.assign(sale_date=key[0], amount=changed["amount"].astype("Int64"))[[*SEGMENT_KEYS, "first_us", "last_us", "amount"]]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._keep(self._read(), timerValues.getCurrentWatermarkInMs())
        return iter(())

    def close(self) -> None:
        pass

    def _read(self) -> pd.DataFrame:
        stored = self.open.get() if self.open.exists() else [[]] * len(_COLUMNS)
        return pd.DataFrame(dict(zip(_COLUMNS, stored, strict=True)))

    def _keep(self, segments: pd.DataFrame, clock_ms: int) -> None:
        """Store the segments that are not idle yet, with a timer for the first that will be."""
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        segments = segments[segments["last_us"] + self.idle_us >= clock_ms * 1000]
        if len(segments):
            self.open.update(tuple(segments[c].tolist() for c in _COLUMNS))
            self.handle.registerTimer((int(segments["last_us"].min()) + self.idle_us) // 1000 + 1)
        else:
            self.open.clear()


def changed_segments(sales_stream: DataFrame, idle_seconds: int, groups_per_day: int = GROUPS_PER_DAY) -> DataFrame:
    """Stream of the segment rows that each batch changes, from sales with ``kafka_ts``.

    Columns: SEGMENT_KEYS, first_us, last_us, amount (null: taken back).  The query needs the
    RocksDB state store, see :func:`tillroll.streaming.runner.start`.
    """
    idle_us = idle_seconds * 1_000_000
    at = F.unix_micros("kafka_ts")
    timed = sales_stream.withWatermark("kafka_ts", "0 seconds").select(*PRODUCT_DAY, at.alias("first_us"), at.alias("last_us"), "amount")
    pieces = timed.mapInPandas(lambda frames: reduced(frames, idle_us), f"sale_date date, {_PIECE}")
    group = F.pmod(F.hash("product_code"), F.lit(groups_per_day)).alias("product_group")
    return pieces.select("*", group).groupBy("sale_date", "product_group").transformWithStateInPandas(
        statefulProcessor=OpenSegments(idle_us),
        outputStructType="sale_date date, product_code string, born string, first_us long, last_us long, amount long",
        outputMode="Update",
        timeMode="EventTime",
    )


def whole_segments(rows: DataFrame, idle_seconds: int) -> DataFrame:
    """(sale_date, product_code, segment, first_us, last_us, amount): published rows joined to whole segments."""
    order = Window.partitionBy(*PRODUCT_DAY).orderBy("first_us", "last_us", "born")
    reached = F.max("last_us").over(order.rowsBetween(Window.unboundedPreceding, -1))
    cut = F.coalesce(F.col("first_us") - reached > idle_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = rows.where(F.col("amount").isNotNull()).withColumn("cut", cut)
    return (
        numbered.withColumn("segment", F.sum("cut").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*PRODUCT_DAY, "segment")
        .agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("amount").alias("amount"))
    )
