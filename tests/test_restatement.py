"""The ledger of restated revenue: worked-out cases, repeated intake, and the SQL over whole feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import assert_same_rows, duck, rows_of, spark_rows
from tillroll import storage
from tillroll.plans.restatement import read_ledger, revenue_restatement_job, take_in_arrivals
from tillroll.plans.streams_sql import REVENUE_RESTATEMENTS_SQL

MON, TUE, WED = (dt.date(2025, 3, day) for day in (3, 4, 5))


def sales(spark, rows):
    return spark.createDataFrame(rows, "sale_date date, arrival_date date, amount long")


def test_late_sales_restate_a_day(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    assert read_ledger(spark, ledger).count() == 0
    arrived = sales(spark, [(MON, MON, 500), (MON, MON, 250), (TUE, MON, 90), (MON, WED, 40), (TUE, TUE, 10)])
    expected = [(MON, MON, 2, 750, 750), (MON, WED, 1, 40, 790), (TUE, MON, 1, 90, 90), (TUE, TUE, 1, 10, 100)]
    for day in (MON, TUE, WED, TUE):  # a date taken in again changes nothing
        take_in_arrivals(arrived, ledger, day)
    assert sorted(map(tuple, read_ledger(spark, ledger).collect())) == expected


def test_a_date_taken_in_again_replaces_its_rows(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    for arrived in ([(MON, MON, 500), (MON, TUE, 7)], [(TUE, MON, 3), (MON, TUE, 7)]):
        for day in (TUE, MON):
            take_in_arrivals(sales(spark, arrived), ledger, day)
    assert sorted(map(tuple, read_ledger(spark, ledger).collect())) == [(MON, TUE, 1, 7, 7), (TUE, MON, 1, 3, 3)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {tables} tables")
    published = revenue_restatement_job(spark, tables_dir)
    expected = duck(tables_dir).execute(REVENUE_RESTATEMENTS_SQL).df()
    assert list(expected.columns) == published.columns
    assert_same_rows(spark_rows(published), rows_of(expected, published.columns))


def test_only_what_the_ledger_needs_is_dealt_out_by_arrival_date(spark, data_root, tmp_path):
    revenue_restatement_job(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    kept = spark.read.parquet(*storage.complete_batches(spark, str(tmp_path / "sales")).values())
    assert sorted(kept.columns) == ["amount", "arrival_date", "sale_date"]
