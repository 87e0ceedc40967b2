"""Each stream job, run over the whole landed feed, publishes what its batch statement says.

The streams read ``tr_events`` as a file-source stream and write through their
idempotent sinks; the published tables are compared with DuckDB SQL over the same
tables, or with a brute-force pass in plain Python where the rule is sequential.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest

from helpers import assert_same_rows, duck, rows_of, spark_rows
from tillroll.plans import sales_sql, streams, streams_sql
from tillroll.plans.checks_sql import UNWRAP_ENVELOPE_SQL

CASES = [
    (streams.read_sales_stream_job, streams_sql.DELIVERED_FEED_SQL),
    (streams.raw_feed_landing_stream, streams_sql.LANDED_FEED_SQL),
    (streams.stream_rejected_lines, streams_sql.QUARANTINED_LINES_SQL),
    (streams.stream_category_totals, sales_sql.DAILY_CATEGORY_TOTALS_SQL),
    (streams.stream_product_totals, sales_sql.DAILY_PRODUCT_TOTALS_SQL),
    (streams.stream_hourly_revenue, sales_sql.HOURLY_REVENUE_SQL),
    (streams.stream_category_share, sales_sql.CATEGORY_SHARE_SQL),
    (streams.stream_top_product_share, sales_sql.TOP_PRODUCT_SHARE_SQL),
    (streams.stream_seeded_totals, streams_sql.SEEDED_TOTALS_SQL),
    (streams.stream_expiring_totals, streams_sql.IDLE_SEGMENT_TOTALS_SQL),
    (streams.stream_late_bounded_totals, streams_sql.LATE_BOUNDED_TOTALS_SQL),
    (streams.category_revenue_stream_job, streams_sql.CATEGORY_STREAM_STORE_SQL),
    (streams.product_revenue_stream_job, streams_sql.PRODUCT_STREAM_STORE_SQL),
    (streams.exactly_once_sales_stream_job, streams_sql.EXACTLY_ONCE_SALES_SQL),
    (streams.dated_menu_revenue_stream_job, streams_sql.DATED_CATEGORY_TOTALS_SQL),
    (streams.closed_hour_revenue_stream_job, streams_sql.CLOSED_HOURS_SQL),
    (streams.exact_once_category_totals, streams_sql.EXACTLY_ONCE_CATEGORY_TOTALS_SQL),
    (streams.exact_once_product_totals, streams_sql.EXACTLY_ONCE_PRODUCT_TOTALS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_stream_matches_sql(spark, data_root, tables, job, sql):
    tables_dir = os.path.join(data_root, tables)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {tables} tables")
    published = job(spark, tables_dir)
    columns = published.columns
    expected = duck(tables_dir).execute(sql).df()
    assert list(expected.columns) == columns
    assert_same_rows(spark_rows(published, columns), rows_of(expected, columns))


def _kept_within_an_hour(envelopes: pd.DataFrame) -> pd.DataFrame:
    """Brute force: per id, in (kafka_ts, partition, offset) order, keep a row unless a
    kept row of the same id lies at most one hour before it."""
    envelopes = envelopes.sort_values(["kafka_ts", "kafka_partition", "kafka_offset"], kind="mergesort")
    last_kept: dict[str, pd.Timestamp] = {}
    keep = []
    for row in envelopes.itertuples(index=False):
        if row.msg_id is None or pd.isna(row.msg_id):
            keep.append(True)
            continue
        prev = last_kept.get(row.msg_id)
        if prev is None or row.kafka_ts - prev > pd.Timedelta(hours=1):
            last_kept[row.msg_id] = row.kafka_ts
            keep.append(True)
        else:
            keep.append(False)
    return envelopes[keep]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stream_dedupe_matches_brute_force(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    published = streams.stream_dedupe_messages(spark, tables_dir)
    columns = published.columns
    envelopes = duck(tables_dir).execute(UNWRAP_ENVELOPE_SQL).df()
    expected = _kept_within_an_hour(envelopes)
    assert_same_rows(spark_rows(published, columns), rows_of(expected, columns))
