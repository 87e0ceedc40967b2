"""Checks of the landed feed: replays, producer retries, offset gaps, lateness, rejects.

All are aggregations keyed by topic position, message text or day, with partial
aggregation before the shuffle; none gathers a whole partition or text group in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.timecols import day_start, seconds_between, utc_date

POSITION = ["kafka_partition", "kafka_offset"]


def dedupe_positions(feed: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset): drop landing replays.

    Copies of one broker record are identical, so which copy survives does not matter.
    """
    return feed.dropDuplicates(POSITION)


def replay_duplicate_records(feed: DataFrame) -> DataFrame:
    """Broker positions landed more than once, with the number of copies."""
    return (
        feed.groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def resent_line_copies(feed: DataFrame) -> DataFrame:
    """Identical non-empty message texts found at two or more positions (producer retries)."""
    return (
        dedupe_positions(feed.select(*POSITION, "kafka_ts", "value"))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.min("kafka_ts").alias("first_ts"),
            F.max("kafka_ts").alias("last_ts"),
        )
        .where(F.col("positions") >= 2)
    )


def partition_offset_gaps(feed: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, missing offsets, extra copies, time span."""
    return (
        feed.groupBy("kafka_partition")
        .agg(
            F.min("kafka_offset").alias("min_offset"),
            F.max("kafka_offset").alias("max_offset"),
            F.countDistinct("kafka_offset").alias("records"),
            F.count(F.lit(1)).alias("_rows"),
            F.min("kafka_ts").alias("first_ts"),
            F.max("kafka_ts").alias("last_ts"),
        )
        .select(
            "kafka_partition",
            "min_offset",
            "max_offset",
            "records",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
            (F.col("_rows") - F.col("records")).alias("duplicated"),
            "first_ts",
            "last_ts",
        )
    )


#: Offsets looked at together when gaps are measured; a topic partition has many such ranges.
OFFSET_RANGE = 1_000_000


def skipped_before(positions: DataFrame) -> DataFrame:
    """(kafka_partition, kafka_offset, missing): how many offsets are missing right before each one that is there.

    ``positions`` has each position once.  Nothing is missing before a partition's first offset.
    """
    spans = positions.select(*POSITION, F.floor(F.col("kafka_offset") / OFFSET_RANGE).alias("span"))
    topic = Window.partitionBy("kafka_partition").orderBy("span")
    last = spans.groupBy("kafka_partition", "span").agg(F.max("kafka_offset").alias("last"))  # one row a range
    earlier = last.select("kafka_partition", "span", F.lag("last").over(topic).alias("earlier"))
    inside = F.lag("kafka_offset").over(Window.partitionBy("kafka_partition", "span").orderBy("kafka_offset"))
    return (
        spans.withColumn("before", inside)
        .join(earlier, ["kafka_partition", "span"])
        .select(*POSITION, F.coalesce(F.col("kafka_offset") - F.coalesce("before", "earlier") - 1, F.lit(0)).alias("missing"))
    )


def feed_audit(classified: DataFrame) -> DataFrame:
    """Per arrival day, what became of the landed rows: copies, repeats, rejected lines or sales.

    ``classified`` has a row for each landed one: position, kafka_ts, the ``msg_id`` of its
    envelope, and ``reason`` and ``amount`` of its record.  Of rows at one position all but one
    are copies.  Of a message id all but the earliest arrival are repeats.
    """
    records = classified.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("landed"), *(F.any_value(c).alias(c) for c in ("kafka_ts", "msg_id", "reason", "amount"))
    ).checkpoint()  # read three times
    arrival = F.min(F.struct("kafka_ts", *POSITION)).alias("first")
    first = records.where(F.col("msg_id").isNotNull()).groupBy("msg_id").agg(arrival).select(
        "first.kafka_partition", "first.kafka_offset", F.lit(True).alias("is_first")
    )
    repeat = F.col("msg_id").isNotNull() & F.col("is_first").isNull()
    sale = ~repeat & F.col("reason").isNull()
    judged = records.join(first, POSITION, "left").join(skipped_before(records.select(*POSITION)), POSITION)
    return judged.groupBy(utc_date(F.col("kafka_ts")).alias("arrival_date")).agg(
        F.sum("landed").alias("landed"),
        F.sum(F.col("landed") - 1).alias("copies"),
        F.count_if(repeat).alias("repeats"),
        F.count_if(~repeat & F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(sale).alias("sales"),
        F.coalesce(F.sum(F.when(sale, F.col("amount"))), F.lit(0)).alias("total_amount"),
        F.sum("missing").alias("missing"),
    )


def envelope_id_conflicts(unwrapped: DataFrame) -> DataFrame:
    """Message ids seen at two or more positions, and whether their records differ.

    ``unwrapped`` holds envelope rows (see :func:`tillroll.operators.parsing.unwrap_envelope`)
    with topic position and broker time.
    """
    return (
        dedupe_positions(unwrapped)
        .where(F.col("msg_id").isNotNull())
        .groupBy("msg_id")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.countDistinct("record").alias("records"),
            F.min("kafka_ts").alias("first_ts"),
        )
        .where(F.col("arrivals") >= 2)
        .select("msg_id", "arrivals", "records", (F.col("records") > 1).alias("conflicting"), "first_ts")
    )


def event_time(sales: DataFrame):
    """When a sale happened: ``sale_ts``, or midnight of ``sale_date`` when the time is unknown."""
    return F.coalesce(F.col("sale_ts"), day_start(F.col("sale_date")))


def late_arrivals(sales: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Sales whose broker time is later than their event time plus ``grace_seconds``.

    ``sales`` must carry ``kafka_ts``.  ``lag_seconds`` is whole seconds, rounded down.
    """
    ev = event_time(sales)
    late = F.unix_micros("kafka_ts") > F.unix_micros(ev) + F.lit(grace_seconds * 1_000_000)
    return sales.where(late).select(
        "kafka_partition",
        "kafka_offset",
        "sale_date",
        "product_code",
        "amount",
        seconds_between(ev, F.col("kafka_ts")).alias("lag_seconds"),
    )


def arrival_lag_by_day(sales: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Per business day: sales, late sales, sales landed after the day ended, largest lag."""
    ev = event_time(sales)
    late = F.unix_micros("kafka_ts") > F.unix_micros(ev) + F.lit(grace_seconds * 1_000_000)
    after_day = F.col("kafka_ts") >= day_start(F.date_add("sale_date", 1))
    return sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(late, 1)).alias("late_sales"),
        F.count(F.when(after_day, 1)).alias("after_day_end"),
        F.max(seconds_between(ev, F.col("kafka_ts"))).alias("max_lag_seconds"),
    )


def reject_reason_summary(rejected: DataFrame) -> DataFrame:
    """Rejected lines per UTC arrival day and reason.  ``rejected`` must carry ``kafka_ts``."""
    return (
        rejected.groupBy(utc_date(F.col("kafka_ts")).alias("arrival_date"), "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
