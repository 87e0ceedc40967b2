"""Each report equals its SQL statement, run with DuckDB over the same tables.

The SQL re-derives sales from the raw lines field by field, so the Spark parser,
joins and aggregations are all checked against an independent statement of the
rules.  Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck, rows_of, spark_rows
from tillroll.plans import checks, checks_sql, jobs, menus, reports, sales_sql, serving, serving_sql, streams_sql

CASES = [
    (reports.parse_sales, sales_sql.PARSE_SALES_SQL),
    (reports.rejected_lines, sales_sql.REJECTED_LINES_SQL),
    (reports.read_catalog, sales_sql.READ_CATALOG_SQL),
    (reports.enrich_category, sales_sql.ENRICH_CATEGORY_SQL),
    (reports.filter_business_day, sales_sql.BUSINESS_DAY_SALES_SQL),
    (reports.daily_category_totals, sales_sql.DAILY_CATEGORY_TOTALS_SQL),
    (reports.daily_product_totals, sales_sql.DAILY_PRODUCT_TOTALS_SQL),
    (reports.daily_revenue_totals, sales_sql.DAILY_REVENUE_TOTALS_SQL),
    (reports.sales_by_time, sales_sql.HOURLY_REVENUE_SQL),
    (reports.minute_revenue, sales_sql.MINUTE_REVENUE_SQL),
    (reports.hourly_category_revenue, sales_sql.HOURLY_CATEGORY_REVENUE_SQL),
    (reports.weekday_hour_revenue, sales_sql.WEEKDAY_HOUR_REVENUE_SQL),
    (reports.rolling_hour_revenue, sales_sql.ROLLING_HOUR_REVENUE_SQL),
    (reports.product_first_last_sale, sales_sql.PRODUCT_FIRST_LAST_SALE_SQL),
    (reports.unknown_product_revenue, sales_sql.UNKNOWN_PRODUCT_REVENUE_SQL),
    (reports.category_product_gap, sales_sql.CATEGORY_PRODUCT_GAP_SQL),
    (reports.seeded_product_totals_batch, sales_sql.SEEDED_PRODUCT_TOTALS_SQL),
    (reports.category_share, sales_sql.CATEGORY_SHARE_SQL),
    (reports.category_share_change, sales_sql.CATEGORY_SHARE_CHANGE_SQL),
    (reports.top_product_share, sales_sql.TOP_PRODUCT_SHARE_SQL),
    (reports.top_product_share_by_category, sales_sql.TOP_PRODUCT_SHARE_BY_CATEGORY_SQL),
    (reports.trending_products, sales_sql.TRENDING_PRODUCTS_SQL),
    (reports.today_category_share, sales_sql.TODAY_CATEGORY_SHARE_SQL),
    (reports.today_top_product_share, sales_sql.TODAY_TOP_PRODUCT_SHARE_SQL),
    (reports.today_hourly_revenue, sales_sql.TODAY_HOURLY_REVENUE_SQL),
    (reports.running_product_totals, sales_sql.RUNNING_PRODUCT_TOTALS_SQL),
    (reports.running_category_totals, sales_sql.RUNNING_CATEGORY_TOTALS_SQL),
    (jobs.clean_catalog_job, checks_sql.CLEAN_CATALOG_SQL),
    (jobs.landed_feed_compaction_job, checks_sql.COMPACT_FEED_SQL),
    (reports.store_daily_revenue, sales_sql.STORE_DAILY_REVENUE_SQL),
    (reports.till_silence_by_day, sales_sql.TILL_SILENCE_SQL),
    (reports.product_quantity_totals, sales_sql.PRODUCT_QUANTITY_SQL),
    (reports.mispriced_sales, sales_sql.MISPRICED_SALES_SQL),
    (reports.till_refund_pairs, sales_sql.TILL_REFUND_PAIRS_SQL),
    (menus.menu_history_job, checks_sql.MENU_HISTORY_SQL),
    (jobs.feed_audit_job, streams_sql.FEED_AUDIT_SQL),
    (reports.unwrap_envelope, checks_sql.UNWRAP_ENVELOPE_SQL),
    (checks.dedupe_messages, checks_sql.FIRST_ARRIVAL_PER_MESSAGE_SQL),
    (checks.envelope_id_conflicts, checks_sql.ENVELOPE_ID_CONFLICTS_SQL),
    (checks.replay_duplicate_records, checks_sql.REPLAY_DUPLICATE_RECORDS_SQL),
    (checks.resent_line_copies, checks_sql.RESENT_LINE_COPIES_SQL),
    (checks.partition_offset_gaps, checks_sql.PARTITION_OFFSET_GAPS_SQL),
    (checks.late_arrivals, checks_sql.LATE_ARRIVALS_SQL),
    (checks.arrival_lag_by_day, checks_sql.ARRIVAL_LAG_BY_DAY_SQL),
    (checks.reject_reason_summary, checks_sql.REJECT_REASON_SUMMARY_SQL),
    (checks.catalog_duplicate_codes, checks_sql.CATALOG_DUPLICATE_CODES_SQL),
    (checks.catalog_bad_lines, checks_sql.CATALOG_BAD_LINES_SQL),
    (serving.serving_rows, serving_sql.SERVING_ROWS_SQL),
    (serving.read_serving, serving_sql.LIVE_KEYS_AT_FEED_START_SQL),
    (serving.serving_expiry_sweep, serving_sql.EXPIRED_KEYS_AT_FEED_START_SQL),
    (serving.serving_vs_recomputed, serving_sql.STORED_VS_RECOMPUTED_SQL),
    (serving.upsert_sink, serving_sql.UPSERTED_PRODUCT_TOTALS_SQL),
    (serving.increment_sink, serving_sql.INCREMENTED_CATEGORY_STORE_SQL),
    (serving.daily_store_snapshots, serving_sql.DAILY_STORE_SNAPSHOTS_SQL),
    (jobs.sales_log_backfill, sales_sql.PARSE_SALES_SQL),
    (jobs.catalog_load_job, sales_sql.CATALOG_TABLE_SQL),
    (jobs.daily_sales_report_job, sales_sql.DAILY_SALES_REPORT_SQL),
    (jobs.serving_backfill_job, serving_sql.BACKFILLED_STORE_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql(spark, data_root, tables, report, sql):
    tables_dir = os.path.join(data_root, tables)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {tables} tables")
    actual_df = report(spark, tables_dir)
    columns = actual_df.columns
    expected = duck(tables_dir).execute(sql).df()
    assert list(expected.columns) == columns
    assert_same_rows(spark_rows(actual_df, columns), rows_of(expected, columns))
