"""The serving store as a table: naming totals, reading live keys, upserts and increments.

The store is a table ``key STRING, value BIGINT, expires_at TIMESTAMP`` (null
``expires_at`` never expires).  Two write disciplines exist:

* **upsert** - a total overwrites the key's value and renews its expiry (last write
  wins); product totals are published this way.
* **increment** - a per-batch delta is added to a live key, keeping its expiry, or
  creates the key (value = delta, expiry = batch end + TTL) when it is missing or
  expired; category totals are published this way.

Both are set-based merges of a store snapshot with a batch of keyed rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.keys import category_key, product_key, product_key_date
from tillroll.functions.timecols import floor_to

# Lifetime of a published total, in seconds (24 hours).
TTL_SECONDS = 24 * 3600

STORE_COLUMNS = ["key", "value", "expires_at"]


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value)


def serving_rows(category_totals: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Daily category and product totals named with the serving key layout.

    Output ``key``, ``value`` (the total) and ``kind`` ('category' or 'product').
    """
    cats = category_totals.select(
        category_key(F.col("sale_date"), F.col("category")).alias("key"),
        F.col("total_amount").alias("value"),
        F.lit("category").alias("kind"),
    )
    prods = product_totals.select(
        product_key(F.col("sale_date"), F.col("product_code")).alias("key"),
        F.col("total_amount").alias("value"),
        F.lit("product").alias("kind"),
    )
    return cats.unionByName(prods)


def live(store: DataFrame, as_of) -> Column:
    """Condition: the key has not expired at ``as_of`` (null expiry never expires)."""
    return F.col("expires_at").isNull() | (F.col("expires_at") > _ts(as_of))


def read_serving(store: DataFrame, as_of, keys: DataFrame | list[str] | None = None) -> DataFrame:
    """Keys still live at ``as_of`` with their stored value; a key expiring exactly then is gone.

    ``keys`` (a list or a one-column DataFrame of key text) limits the result to
    those keys, compared exactly.
    """
    out = store.where(live(store, as_of)).select("key", "value")
    if keys is None:
        return out
    if isinstance(keys, list):  # as a filter it reaches the scan, which skips files without these keys
        return out.where(F.col("key").isin(keys))
    wanted = keys.select(F.col(keys.columns[0]).alias("key")).distinct()
    return out.join(wanted, on="key", how="left_semi")


def serving_expiry_sweep(store: DataFrame, as_of) -> DataFrame:
    """Keys whose expiry is at or before ``as_of``: what an expiry sweep would remove."""
    return store.where(F.col("expires_at").isNotNull() & (F.col("expires_at") <= _ts(as_of))).select(
        *STORE_COLUMNS
    )


def upsert(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace or add each updated key; every other key stays exactly as it was.

    ``updates`` has one row per key with ``key``, ``value``, ``expires_at``.  One
    full outer join on ``key`` reads each side once (the updates are often the end
    of a long computation); neither side is broadcast, whatever their sizes.
    """
    new = updates.select(
        "key", F.col("value").alias("_new_value"), F.col("expires_at").alias("_new_exp"),
        F.lit(True).alias("_updated"),
    )
    merged = store.select(*STORE_COLUMNS).join(new, on="key", how="full_outer")
    updated = F.coalesce(F.col("_updated"), F.lit(False))
    return merged.select(
        "key",
        F.when(updated, F.col("_new_value")).otherwise(F.col("value")).alias("value"),
        F.when(updated, F.col("_new_exp")).otherwise(F.col("expires_at")).alias("expires_at"),
    )


def upsert_totals(store: DataFrame, totals: DataFrame, now) -> DataFrame:
    """Publish ``key``/``value`` totals at time ``now``: each key's expiry becomes now + TTL."""
    updates = totals.select(
        "key",
        F.col("value").cast("bigint").alias("value"),
        (_ts(now) + F.expr(f"INTERVAL {TTL_SECONDS} SECONDS")).alias("expires_at"),
    )
    return upsert(store, updates)


def hourly_batches(ts: Column, seconds: int = 3600) -> dict[str, Column]:
    """Batch id and batch end of the interval of ``seconds`` holding ``ts`` (epoch aligned)."""
    start = floor_to(ts, seconds)
    return {
        "batch_id": (F.unix_seconds(start) / seconds).cast("bigint"),
        "batch_end": start + F.expr(f"INTERVAL {seconds} SECONDS"),
    }


def category_batch_deltas(sales: DataFrame, catalog: DataFrame, batch_seconds: int,
                          broadcast: bool | None = None) -> DataFrame:
    """Per batch of broker time (``batch_end``) and category key: the batch's revenue (``delta``).

    Sales are summed per batch, day and product before the catalog join, so the
    join sees one row per batch, day and product rather than one per sale.
    """
    from tillroll.operators.totals import category_totals_from_products

    batch = hourly_batches(F.col("kafka_ts"), batch_seconds)
    per_product = sales.groupBy(
        batch["batch_end"].alias("batch_end"), "sale_date", "product_code"
    ).agg(F.sum("amount").alias("total_amount"))
    per_category = category_totals_from_products(per_product, catalog, ["batch_end", "sale_date"], broadcast)
    return per_category.select(
        "batch_end",
        category_key(F.col("sale_date"), F.col("category")).alias("key"),
        F.col("total_amount").alias("delta"),
    )


def _fold_inputs(store: DataFrame, deltas: DataFrame, how: str) -> DataFrame:
    """Per key: the sorted (batch_end, delta) pairs and the key's starting state in the store."""
    per_batch = deltas.groupBy("key", "batch_end").agg(F.sum("delta").alias("delta"))
    touched = per_batch.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("batch_end", "delta"))).alias("_batches")
    )
    start = store.select(
        "key",
        F.col("value").alias("_value0"),
        F.col("expires_at").alias("_exp0"),
        F.lit(True).alias("_present"),
    )
    return touched.join(start, on="key", how=how).withColumn(
        "_present", F.coalesce("_present", F.lit(False))
    )


# One increment step: a live key adds the delta and keeps its expiry; a missing or
# expired key starts again at the delta with a fresh expiry.
_STEP = """CASE
    WHEN acc.seen AND (acc.exp IS NULL OR acc.exp > b.batch_end)
      THEN named_struct('value', coalesce(acc.value, 0L) + b.delta, 'exp', acc.exp, 'seen', true)
    ELSE named_struct('value', b.delta, 'exp', b.batch_end + make_dt_interval(0, 0, 0, {ttl}), 'seen', true)
  END"""


def apply_increments(store: DataFrame, deltas: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Apply keyed deltas batch by batch to the store and return the final store.

    ``deltas`` has ``key``, ``batch_end`` (the batch's "now") and ``delta``; several
    rows of one key and batch are summed first.  For each key, in batch order: if
    the key exists with no expiry or an expiry after now, ``value += delta`` (a null
    value counts as 0) and the expiry is kept; otherwise ``value = delta`` and
    ``expires_at = now + ttl``.  Keys no batch touches stay as given.

    Per key the batches are folded in order with ``aggregate`` over the key's sorted
    (batch_end, delta) pairs: one element per batch that touched the key, however
    many sales it had, because deltas are summed per key and batch first.  Store
    and deltas meet in one full outer join, so each is read once.
    """
    joined = _fold_inputs(store, deltas, "full_outer")
    fold = F.expr(
        "aggregate(_batches, named_struct('value', _value0, 'exp', _exp0, 'seen', _present), "
        f"(acc, b) -> {_STEP.format(ttl=ttl_seconds)})"
    )
    touched = F.col("_batches").isNotNull()
    return joined.select("key", F.when(touched, fold).alias("_s"), "_value0", "_exp0", "_batches").select(
        "key",
        F.when(F.col("_batches").isNotNull(), F.col("_s.value")).otherwise(F.col("_value0")).alias("value"),
        F.when(F.col("_batches").isNotNull(), F.col("_s.exp")).otherwise(F.col("_exp0")).alias("expires_at"),
    )


def _with_lives(store: DataFrame, deltas: DataFrame, ttl_seconds: int, how: str) -> DataFrame:
    """Per key its sorted batches and ``_starts``, the batches that found it missing or expired.

    A key's history is a sequence of lives: the stored key (if any), then a new life each time
    a batch finds it missing or expired.  The fold records only where lives start.
    """
    joined = _fold_inputs(store, deltas, how).withColumn(
        "_batches",
        F.coalesce("_batches", F.array().cast("array<struct<batch_end:timestamp,delta:bigint>>")),
    )
    ttl = f"make_dt_interval(0, 0, 0, {ttl_seconds})"
    lives = F.expr(
        f"""
        aggregate(
          _batches,
          named_struct('exp', _exp0, 'seen', _present, 'starts', CAST(array() AS array<timestamp>)),
          (acc, b) -> CASE
            WHEN acc.seen AND (acc.exp IS NULL OR acc.exp > b.batch_end) THEN acc
            ELSE named_struct('exp', b.batch_end + {ttl}, 'seen', true,
                              'starts', concat(acc.starts, array(b.batch_end)))
          END,
          acc -> acc.starts)
        """
    )
    return joined.select("key", "_value0", "_exp0", "_present", "_batches", lives.alias("_starts"))


def _steps(keyed: DataFrame, ttl_seconds: int) -> DataFrame:
    """(key, at, value, exp): each key after each of its batches, from the output of :func:`_with_lives`."""
    batches = keyed.select(
        "key", "_value0", "_exp0", "_starts", F.explode("_batches").alias("b")
    ).select(
        "key", "_value0", "_exp0",
        F.col("b.batch_end").alias("at"),
        F.col("b.delta").alias("delta"),
        F.array_max(F.filter("_starts", lambda s: s <= F.col("b.batch_end"))).alias("_life"),
    )
    in_life = Window.partitionBy("key", "_life").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    base = F.when(F.col("_life").isNull(), F.coalesce("_value0", F.lit(0))).otherwise(F.lit(0))
    return batches.select(
        "key",
        "at",
        (base + F.sum("delta").over(in_life)).alias("value"),
        F.when(F.col("_life").isNull(), F.col("_exp0"))
        .otherwise(F.col("_life") + F.expr(f"INTERVAL {ttl_seconds} SECONDS")).alias("exp"),
    )


def increment_steps(store: DataFrame, deltas: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """(key, batch_end, value, expires_at): what each batch makes of the keys that it touches.

    The rule is that of :func:`apply_increments`, whose result is the last row of each key.
    """
    steps = _steps(_with_lives(store, deltas, ttl_seconds, "left"), ttl_seconds)
    return steps.toDF("key", "batch_end", "value", "expires_at")


def store_history(store: DataFrame, deltas: DataFrame, first_day: dt.date, last_day: dt.date,
                  ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Live keys of the store at the end of each day while increments are applied.

    For each day D from ``first_day`` to ``last_day``, the store after all batches
    with ``batch_end <= D + 1 day 00:00`` is taken, and its keys with no expiry or
    an expiry after that time are returned as ``snapshot_date``, ``key``, ``value``.

    Each state of a key holds until its next batch and is expanded into the day-end
    snapshots it spans (an ``explode`` of a date range, no join).  Work per key is
    linear in the number of batches that touched it.
    """
    keyed = _with_lives(store, deltas, ttl_seconds, "full_outer")
    initial = keyed.select(
        "key",
        F.lit(None).cast("timestamp").alias("at"),
        F.col("_value0").alias("value"),
        F.col("_exp0").alias("exp"),
        F.col("_present").alias("exists"),
    )
    steps = initial.unionByName(_steps(keyed, ttl_seconds).withColumn("exists", F.lit(True)))
    order = Window.partitionBy("key").orderBy(F.col("at").asc_nulls_first())
    spans = steps.withColumn("until", F.lead("at").over(order))
    # Snapshot D is taken at D + 1 day 00:00 UTC.  A state covers the snapshots with
    # at <= D + 1 day < until: D from (the first midnight at or after ``at``) - 1 day
    # to (the last midnight before ``until``) - 1 day.
    day_us = 86_400_000_000
    first_midnight = F.expr(f"date_from_unix_date(CAST(ceil(unix_micros(at) / {day_us}D) AS INT))")
    last_midnight = F.expr(f"date_from_unix_date(CAST(floor((unix_micros(until) - 1) / {day_us}D) AS INT))")
    lo = F.when(F.col("at").isNull(), F.lit(first_day)).otherwise(
        F.greatest(F.date_sub(first_midnight, 1), F.lit(first_day))
    )
    hi = F.when(F.col("until").isNull(), F.lit(last_day)).otherwise(
        F.least(F.date_sub(last_midnight, 1), F.lit(last_day))
    )
    covered = spans.where(F.col("exists") & (lo <= hi)).select(
        "key", "value", "exp", F.explode(F.sequence(lo, hi)).alias("snapshot_date")
    )
    snapshot_at = F.timestamp_seconds(F.unix_date("snapshot_date").cast("bigint") * 86400 + 86400)
    return covered.where(F.col("exp").isNull() | (F.col("exp") > snapshot_at)).select(
        "snapshot_date", "key", "value"
    )


def serving_vs_recomputed(store: DataFrame, product_totals: DataFrame, first_day, last_day) -> DataFrame:
    """Stored product totals against totals recomputed from the feed, key by key.

    Stored keys must have the product layout with a valid date.  Keys of either
    side are kept when their date lies within ``first_day`` .. ``last_day`` (the
    feed's sale days).  ``diff`` = recomputed - stored.  Expiry is ignored.
    """
    stored = (
        store.select("key", F.col("value").alias("stored"), product_key_date(F.col("key")).alias("_d"))
        .where(F.col("_d").between(F.lit(first_day), F.lit(last_day)))
    )
    recomputed = product_totals.where(
        F.col("sale_date").between(F.lit(first_day), F.lit(last_day))
    ).select(
        product_key(F.col("sale_date"), F.col("product_code")).alias("key"),
        F.col("total_amount").alias("recomputed"),
    )
    both = stored.drop("_d").join(recomputed, on="key", how="full_outer")
    return both.select("key", "stored", "recomputed", (F.col("recomputed") - F.col("stored")).alias("diff"))
