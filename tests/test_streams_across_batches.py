"""Streams fed the landed feed in several micro-batches publish what one batch statement says.

The sf0.001 feed is cut into one file per micro-batch in three ways: by broker time in
order, by broker time with the latest first, and by topic partition, as a landed feed is.
State crosses the micro-batches, sales arrive late, and the final tables must still equal
the SQL over the whole feed.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, duck, rows_of, spark_rows
from tillroll import storage
from tillroll.keyed import KeyedTable
from tillroll.plans import sales_sql, streams_sql
from tillroll.plans import tables as T
from tillroll.sources.feed import read_sales_stream
from tillroll.streaming import hours, jobs, runner, sinks, state
from tillroll.streaming import totals as total_streams

PIECES = 4

#: Sales that no other sale, arrived by then, had made too late by a day.
IN_TIME_SQL = sales_sql.SALES_CTE + """
, timed AS (
  SELECT *, max(coalesce(sale_ts, sale_date)) OVER (ORDER BY arrival RANGE UNBOUNDED PRECEDING) AS latest FROM sales
)
SELECT sale_date, product_code, sum(amount)::BIGINT AS total_amount FROM timed
WHERE latest < sale_date + INTERVAL 2 DAY GROUP BY ALL
"""


def _by_key(frame):
    dates = frame["sale_date"].astype("datetime64[s]").astype(str)
    return zip(zip(dates, frame["product_code"], strict=True), frame["total_amount"], strict=True)


@pytest.fixture(scope="module", params=["in order", "latest first", "by partition"])
def split_feed(request, data_root, tmp_path_factory):
    tables = os.path.join(data_root, "sf0.001")
    feed = pq.read_table(os.path.join(tables, "tr_events.parquet"))
    if request.param == "by partition":
        piece = feed["kafka_partition"].to_numpy()
    else:
        time = pc.cast(feed["kafka_ts"], "int64").to_numpy()
        piece = time.argsort().argsort() * PIECES // len(time)
        piece = piece if request.param == "in order" else PIECES - 1 - piece
    folder = tmp_path_factory.mktemp("feed")
    for k in sorted(set(piece.tolist())):
        path = folder / f"part-{k:04d}.parquet"
        pq.write_table(feed.filter(piece == k), str(path))
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))  # the file source takes the oldest first
    return tables, str(folder)


def stream_of(spark, folder):
    return read_sales_stream(spark, folder, options={"maxFilesPerTrigger": "1"})


def same(spark, tables, published, sql):
    columns = published.columns
    expected = duck(tables).execute(sql).df()
    assert_same_rows(spark_rows(published, columns), rows_of(expected, columns))


def test_product_totals(spark, split_feed, tmp_path):
    tables, folder = split_feed
    out = str(tmp_path / "out")
    runner.finish(total_streams.stream_product_totals(stream_of(spark, folder), out, str(tmp_path / "ckpt"),
                                                      state_partitions=4))
    assert len(storage.complete_batches(spark, out)) == len(os.listdir(folder))
    same(spark, tables, KeyedTable(out, ["sale_date", "product_code"]).read(spark), sales_sql.DAILY_PRODUCT_TOTALS_SQL)


def test_category_increments(spark, split_feed, tmp_path):
    tables, folder = split_feed
    store = str(tmp_path / "store")
    runner.finish(jobs.category_revenue_stream_job(
        stream_of(spark, folder), T.catalog(spark, tables), T.store(spark, tables), store, str(tmp_path / "state"),
        str(tmp_path / "q"), str(tmp_path / "ckpt"), trigger={"availableNow": True}, state_partitions=4))
    same(spark, tables, sinks.read_store(spark, store), streams_sql.CATEGORY_STREAM_STORE_SQL)


def test_product_store_with_idle_restart(spark, split_feed, tmp_path):
    tables, folder = split_feed
    store = str(tmp_path / "store")
    runner.finish(jobs.product_revenue_stream_job(
        stream_of(spark, folder), T.store(spark, tables), store, str(tmp_path / "state"),
        str(tmp_path / "q"), str(tmp_path / "ckpt"), trigger={"availableNow": True}, state_partitions=4))
    same(spark, tables, sinks.read_store(spark, store), streams_sql.PRODUCT_STREAM_STORE_SQL)


def test_idle_segments(spark, split_feed, tmp_path):
    tables, folder = split_feed
    out = str(tmp_path / "out")
    runner.finish(state.stream_expiring_totals(stream_of(spark, folder), out, str(tmp_path / "ckpt"),
                                               state_partitions=4))
    same(spark, tables, state.read_expiring_totals(spark, out), streams_sql.IDLE_SEGMENT_TOTALS_SQL)


def test_late_bounded_totals(spark, split_feed, tmp_path):
    tables, folder = split_feed
    out = str(tmp_path / "out")
    runner.finish(jobs.stream_late_bounded_totals(
        stream_of(spark, folder), out, str(tmp_path / "state"), str(tmp_path / "ckpt"), state_partitions=4))
    same(spark, tables, storage.read_latest(spark, out), streams_sql.LATE_BOUNDED_TOTALS_SQL)


def test_sums_bounded_by_the_watermark_lose_only_late_sales(spark, split_feed, tmp_path, request):
    tables, folder = split_feed
    if "in order" not in request.node.callspec.id:
        pytest.skip("late is what comes after a newer sale; only this order follows arrival")
    out = str(tmp_path / "out")
    runner.finish(total_streams.stream_product_totals(
        stream_of(spark, folder), out, str(tmp_path / "ckpt"), state_partitions=4, lateness="1 day"))
    published = dict(_by_key(KeyedTable(out, ["sale_date", "product_code"]).read(spark).toPandas()))
    in_time, all_sales = (dict(_by_key(duck(tables).execute(sql).df())) for sql in (IN_TIME_SQL, sales_sql.DAILY_PRODUCT_TOTALS_SQL))
    assert in_time.keys() <= published.keys() <= all_sales.keys()
    assert all(in_time.get(k, 0) <= total <= all_sales[k] for k, total in published.items())


def test_closed_hours_are_written_once(spark, split_feed, tmp_path, request):
    tables, folder = split_feed
    if "in order" not in request.node.callspec.id:
        pytest.skip("late is what comes after a newer sale; only this order follows arrival")
    out, late = str(tmp_path / "out"), str(tmp_path / "late")
    runner.finish(hours.closed_hour_revenue(stream_of(spark, folder), out, late, str(tmp_path / "ckpt"), state_partitions=4))
    written = storage.read_appended(spark, out).toPandas()
    assert written["bucket_start"].is_unique
    whole = duck(tables).execute(streams_sql.CLOSED_HOURS_SQL).df().set_index("bucket_start")["total_amount"]
    set_aside = storage.read_appended(spark, late).toPandas()
    assert len(set_aside)
    missing = set_aside.groupby(set_aside["sale_ts"].dt.floor("h"))["amount"].sum()
    counted = written.set_index("bucket_start")["total_amount"]
    assert counted.add(missing, fill_value=0).astype(int).to_dict() == whole.astype(int).to_dict()


def test_exactly_once_sales(spark, split_feed, tmp_path):
    tables, folder = split_feed
    runner.finish(jobs.exactly_once_sales_stream_job(
        stream_of(spark, folder), str(tmp_path / "sales"), str(tmp_path / "q"), str(tmp_path / "seen"),
        str(tmp_path / "ckpt"), state_partitions=4))
    sales = jobs.read_exactly_once_sales(spark, str(tmp_path / "sales"), str(tmp_path / "seen"))
    same(spark, tables, sales, streams_sql.EXACTLY_ONCE_SALES_SQL)


def test_dedupe_within_an_hour(spark, split_feed, tmp_path):
    from test_streams_match_sql import _kept_within_an_hour
    from tillroll.plans.checks_sql import UNWRAP_ENVELOPE_SQL

    tables, folder = split_feed
    out = str(tmp_path / "out")
    runner.finish(state.stream_dedupe_messages(stream_of(spark, folder), out, str(tmp_path / "ckpt"),
                                               state_partitions=4))
    published = state.read_deduped_messages(spark, out)
    columns = published.columns
    expected = _kept_within_an_hour(duck(tables).execute(UNWRAP_ENVELOPE_SQL).df())
    assert_same_rows(spark_rows(published, columns), rows_of(expected, columns))
