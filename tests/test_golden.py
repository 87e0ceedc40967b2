"""Golden cases on small inputs built here, with expectations worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import serving, shares, totals
from tillroll.operators.dedupe import dedupe_messages
from tillroll.operators.enrich import enrich_category
from tillroll.operators.parsing import parse_sales, rejected_lines, unwrap_envelope
from tillroll.operators.running import running_totals
from tillroll.sources.menu import read_catalog

FEED_DDL = "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, value string"
T0 = dt.datetime(2025, 3, 4, 11, 0, 0)

# Sales chosen so that each total, share and minute below has a cause of its own: two
# products on the first day, one of them in two minutes, and one product on the second.
SAMPLE = [
    "2025-03-04-11,09:58:07,1,2,6000",
    "2025-03-04-12,09:58:40,28,1,2500",
    "2025-03-04-13,09:59:15,1,1,3000",
    "2025-03-04-14,10:05:00,28,3,4500",
    "2025-03-04-15,10:05:59,1,1,1000",
    "2025-03-05-21,08:00:00,1,1,700",
    "2025-03-05-22,23:59:59,1,4,2800",
]
DAY, NEXT = dt.date(2025, 3, 4), dt.date(2025, 3, 5)
MENU = ["Coffee,1,ignored", "Coffee,4", "Tea,28"]


def feed(spark, values, start=T0, step=dt.timedelta(seconds=1)):
    rows = [(0, i, start + i * step, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_DDL)


def menu(spark, lines):
    return read_catalog(spark.createDataFrame([(x,) for x in lines], "line string"))


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sample_category_and_product_totals(spark):
    sales = parse_sales(feed(spark, SAMPLE))
    cats = totals.daily_category_totals(enrich_category(sales, menu(spark, MENU)))
    assert collect(cats, "sale_date", "category", "total_amount") == [
        (DAY, "Coffee", 10000),
        (DAY, "Tea", 7000),
        (NEXT, "Coffee", 3500),
    ]
    via_products = totals.category_totals_from_products(totals.daily_product_totals(sales), menu(spark, MENU))
    assert collect(via_products, "sale_date", "category", "total_amount") == collect(
        cats, "sale_date", "category", "total_amount")
    share = {(r.sale_date, r.category): r.share for r in shares.category_share(cats).collect()}
    assert share[(DAY, "Coffee")] == pytest.approx(10 / 17)
    assert share[(NEXT, "Coffee")] == 1.0


def test_sample_running_totals_and_minutes(spark):
    sales = parse_sales(feed(spark, SAMPLE))
    run = running_totals(sales, ["sale_date", "product_code"], ["seq", "kafka_partition", "kafka_offset"], slices=3)
    got = collect(run, "sale_date", "product_code", "seq", "running_amount")
    assert [g[3] for g in got if g[0] == DAY and g[1] == "1"] == [6000, 9000, 10000]
    assert [g[3] for g in got if g[1] == "28"] == [2500, 7000]
    assert [g[3] for g in got if g[0] == NEXT] == [700, 3500]
    day = totals.filter_business_day(sales, "2025-03-04")
    by_minute = collect(totals.sales_by_time(day, "1 minute"), "bucket_start", "total_amount")
    assert by_minute == [
        (dt.datetime(2025, 3, 4, 9, 58), 8500),
        (dt.datetime(2025, 3, 4, 9, 59), 3000),
        (dt.datetime(2025, 3, 4, 10, 5), 5500),
    ]


@pytest.mark.parametrize(
    "lines,tea",
    [
        (["Coffee,1,ignored", "Coffee,4"], None),  # unlisted code drops out of category totals
        (["Coffee,1,ignored", "Coffee,4", "Tea, 28"], None),  # ' 28' is not '28'
        (["Coffee,1,ignored", "Coffee,4", "Tea,28", "Tea,28"], 14000),  # listed twice counts twice
        (["Coffee,1,ignored", "Tea,28", "", "Cake", "Cake,"], 7000),  # lines without a code skipped
    ],
)
def test_catalog_variations(spark, lines, tea):
    sales = parse_sales(feed(spark, SAMPLE))
    cats = totals.daily_category_totals(enrich_category(sales, menu(spark, lines)))
    found = {(r.sale_date, r.category): r.total_amount for r in cats.collect()}
    assert found.get((DAY, "Tea")) == tea
    products = {(r.sale_date, r.product_code): r.total_amount
                for r in totals.daily_product_totals(sales).collect()}
    assert products[(DAY, "28")] == 7000


def test_irregular_lines(spark):
    lines = [
        "INFO x2024-03-01-01,09:00:00,4,1,3500 tail",
        "2024-03-01-02,09:00:00,4,1,35.50",
        "2024-03-01-03,09:00:00,4,1,3,500",
        "2024-03-01-04,09:00:00,4,1,-3500",
        "2024-3-1-05,09:00:00,04,2,700",
        "2024-13-45-06,09:00:00,4,1,100",
        "72024-03-01-01,09:00:00,4,1,3500",
        "2024-03-01-07,25:00:00,4,1,100",
        "2024-03-01-08,09:00:00,4,1,99999999999999999999",
        "hello",
        "",
        None,
        "2024-02-30-09,09:00:00,4,1,100",
    ]
    raw = feed(spark, lines)
    ok = {r.kafka_offset: r for r in parse_sales(raw).collect()}
    bad = {r.kafka_offset: r.reason for r in rejected_lines(raw).collect()}
    assert sorted(ok) == [0, 1, 4, 7]
    assert (ok[0].product_code, ok[0].amount) == ("4", 3500)
    assert ok[1].amount == 35
    assert (ok[4].sale_date, ok[4].product_code, ok[4].quantity, ok[4].amount) == (
        dt.date(2024, 3, 1), "04", 2, 700)
    assert ok[7].sale_ts is None and ok[7].sale_date == dt.date(2024, 3, 1)
    assert ok[0].sale_ts == dt.datetime(2024, 3, 1, 9, 0, 0)
    assert bad == {2: "extra_fields", 3: "no_match", 5: "bad_date", 6: "bad_date", 8: "bad_amount",
                   9: "no_match", 10: "no_match", 11: "no_match", 12: "bad_date"}


def test_top_ten_with_ties(spark):
    amounts = [1000, 900, 800, 700, 600, 500, 400, 300, 100, 100, 100, 100]
    rows = [(dt.date(2024, 1, 1), str(i + 1), a) for i, a in enumerate(amounts)]
    product_totals = spark.createDataFrame(rows, "sale_date date, product_code string, total_amount long")
    top = {r.item: (r.rank, r.total_amount, r.share) for r in shares.top_product_share(product_totals).collect()}
    assert top["10"][0] == 9 and top["11"][0] == 10
    assert top["ETC"] == (11, 200, pytest.approx(1 / 28))
    assert "9" not in top and "12" not in top
    assert sum(v[1] for v in top.values()) == 5600
    whole = shares.top_product_share(product_totals, n=12).collect()
    assert all(r.item != "ETC" for r in whole)
    zeros = spark.createDataFrame([(dt.date(2024, 1, 1), "1", 0), (dt.date(2024, 1, 1), "2", 0)],
                                  "sale_date date, product_code string, total_amount long")
    assert all(r.share is None for r in shares.top_product_share(zeros).collect())


def test_envelopes_and_first_arrival(spark):
    # Envelope lines made up for the test: source, message id, record.
    lines = [
        "hdr ab-01 2024-03-01-01,09:00:00,4,1,100",
        "hdr ab-01 2024-03-01-01,09:00:00,4,1,999",
        "hdr ab-02 x2024-03-01-02,09:00:00,4,1,200;",
        "2024-03-01-03,09:00:00,4,1,300",
        "2024-03-01-04,09:00:00,4,1,400",
        "x;",
        "2025-03-10 20:29:33,743 INFO  PosLogWriter - 2025-03-10-9,20:29:33,47,2,18800",
    ]
    unwrapped = unwrap_envelope(feed(spark, lines))
    got = {r.kafka_offset: (r.msg_id, r.record) for r in unwrapped.collect()}
    assert got[0] == ("ab-01", "2024-03-01-01,09:00:00,4,1,100")
    assert got[2] == ("ab-02", "2024-03-01-02,09:00:00,4,1,200")
    assert got[3] == (None, "2024-03-01-03,09:00:00,4,1,300")
    assert got[5] == (None, "x;")
    assert got[6] == ("-", "2025-03-10-9,20:29:33,47,2,18800")
    kept = dedupe_messages(unwrapped.where(F.col("kafka_offset") < 5))
    sales = parse_sales(kept, value_col="record")
    assert sorted(r.amount for r in sales.collect()) == [100, 200, 300, 400]


def _store(spark, rows):
    return spark.createDataFrame(rows, "key string, value long, expires_at timestamp")


def h(n: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def test_increment_and_upsert_expiry(spark):
    deltas = spark.createDataFrame([("k", h(0), 100), ("k", h(20), 50), ("k", h(30), 7)],
                                   "key string, batch_end timestamp, delta long")
    empty = _store(spark, [])
    final = serving.apply_increments(empty, deltas).collect()
    assert [(r.key, r.value, r.expires_at) for r in final] == [("k", 7, h(54))]
    before = serving.apply_increments(empty, deltas.where(F.col("batch_end") < h(25)))
    assert serving.read_serving(before, h(25)).count() == 0  # created at 0 h, gone at 24 h
    upserted = serving.upsert_totals(empty, spark.createDataFrame([("k", 150)], "key string, value long"), h(20))
    assert [(r.value, r.expires_at) for r in upserted.collect()] == [(150, h(44))]
    assert [r.value for r in serving.read_serving(upserted, h(25)).collect()] == [150]
    assert serving.read_serving(upserted, h(44)).count() == 0  # expiring exactly then is gone
    live_key = _store(spark, [("k", None, None), ("other", 3, h(1))])
    kept = {r.key: (r.value, r.expires_at) for r in serving.apply_increments(live_key, deltas).collect()}
    assert kept == {"k": (157, None), "other": (3, h(1))}


def test_backfill_rerun_replaces_and_keeps_counts(spark, tmp_path):
    from tillroll.plans.jobs import latest_backfill, run_sales_backfill

    raw = feed(spark, SAMPLE + ["junk", None])
    out = str(tmp_path / "backfill")
    first = run_sales_backfill(spark, raw, out)
    assert (first.input_rows, first.accepted, first.rejected) == (9, 7, 2)
    again = run_sales_backfill(spark, raw, out)
    sales, quarantine = latest_backfill(spark, out)
    assert sales.count() == 7 and quarantine.count() == 2  # replaced, not appended
    assert sorted(r.reason for r in quarantine.collect()) == ["no_match", "no_match"]
    assert again.sales.count() == 7


def test_catalog_from_a_text_file(spark, tmp_path):
    path = tmp_path / "menu.csv"
    path.write_text("category,product_code\nCoffee,1,ignored\n\nCake\nTea, 28\nCafé Crème,07\n", encoding="utf-8")
    rows = sorted((r.product_code, r.category) for r in read_catalog(spark, str(path)).collect())
    assert rows == [(" 28", "Tea"), ("07", "Café Crème"), ("1", "Coffee"), ("product_code", "category")]


def test_read_serving_with_a_key_list(spark):
    store = _store(spark, [("a", 1, h(10)), ("b", 2, None), ("c", None, h(30)), ("A", 4, None)])
    got = {r.key: r.value for r in serving.read_serving(store, h(10), ["a", "b", "c", "zz"]).collect()}
    assert got == {"b": 2, "c": None}  # 'a' expires exactly at 10 h; 'A' is not 'a'
    everything = {r.key for r in serving.read_serving(store, h(9)).collect()}
    swept = {r.key for r in serving.serving_expiry_sweep(store, h(9)).collect()}
    assert everything == {"a", "b", "c", "A"} and swept == set()
    assert {r.key for r in serving.serving_expiry_sweep(store, h(30)).collect()} == {"a", "c"}


def test_catalog_load_reports_skipped_lines(spark, tmp_path):
    from tillroll.plans.jobs import run_catalog_load

    lines = spark.createDataFrame([(x,) for x in MENU + ["", "   ", "Cake", "Cake,"]], "line string")
    table, skipped = run_catalog_load(spark, lines, str(tmp_path / "catalog"))
    assert skipped == 4
    assert sorted((r.category, r.product_code) for r in table.collect()) == [
        ("Coffee", "1"), ("Coffee", "4"), ("Tea", "28")]


def test_day_report_of_a_day_without_sales_is_empty(spark):
    from tillroll.plans.jobs import day_report

    sales = parse_sales(feed(spark, SAMPLE))
    assert day_report(sales, menu(spark, MENU), dt.date(2025, 3, 6)).count() == 0
    report = {(r.report, r.item): (r.rank, r.total_amount, r.share)
              for r in day_report(sales, menu(spark, MENU), DAY).collect()}
    assert report[("category", "Coffee")] == (None, 10000, pytest.approx(10 / 17))
    assert report[("product", "1")] == (1, 10000, pytest.approx(10 / 17))
    assert report[("hour", "09:00")] == (None, 11500, pytest.approx(11.5 / 17))


def test_registered_jobs_return_empty_tables_without_input_rows(spark, tmp_path):
    from tillroll.plans import jobs, streams

    def tables(name, values):
        folder = tmp_path / name
        feed(spark, values).coalesce(1).write.parquet(str(folder / "tr_events.parquet"))
        spark.createDataFrame([(x,) for x in MENU], "line string").write.parquet(str(folder / "menu_info.parquet"))
        return str(folder)

    nothing, rejects, valid = tables("nothing", []), tables("rejects", ["junk", None]), tables("valid", SAMPLE)
    for name in (nothing, rejects):
        assert jobs.sales_log_backfill(spark, name).collect() == []
        assert jobs.daily_sales_report_job(spark, name).collect() == []
    assert jobs.sales_log_backfill(spark, valid).count() == len(SAMPLE)
    assert jobs.daily_sales_report_job(spark, valid, dt.date(2025, 3, 6)).columns == [
        "report", "item", "rank", "total_amount", "share"]
    assert streams.raw_feed_landing_stream(spark, nothing).columns[-1] == "arrival_date"


def test_days_of_bounded_totals_do_not_depend_on_the_time_zone(spark, tmp_path):
    from tillroll.plans import streams

    folder = tmp_path / "tables"
    feed(spark, SAMPLE).coalesce(1).write.parquet(str(folder / "tr_events.parquet"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = streams.stream_late_bounded_totals_native(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted((r.sale_date, r.product_code, r.total_amount) for r in rows) == [
        (DAY, "1", 10000), (DAY, "28", 7000), (NEXT, "1", 3500)]


def test_shops_tills_and_prices(spark):
    from tillroll.operators import shops

    keys = ["store-1/pos-1", "store-1/pos-2", "store-1/pos-1", None, "x store-1/pos-1", "store-2/pos-1\n", "store-1/pos-1"]
    rows = [(0, i, T0, k, v) for i, (k, v) in enumerate(zip(keys, SAMPLE, strict=True))]
    sales = parse_sales(spark.createDataFrame(rows, FEED_DDL), keep=["msg_key"])
    assert collect(shops.store_daily_revenue(sales), "sale_date", "store", "sale_count", "total_amount") == [
        (DAY, "store-1", 3, 11500), (DAY, "unknown", 2, 5500), (NEXT, "store-1", 1, 2800), (NEXT, "unknown", 1, 700)]
    assert collect(shops.till_silence(sales), "sale_date", "till", "longest_silence_seconds") == [
        (DAY, "store-1/pos-1", 68), (DAY, "store-1/pos-2", 0), (NEXT, "store-1/pos-1", 0)]
    assert collect(shops.product_quantities(sales), "sale_date", "product_code", "total_quantity") == [
        (DAY, "1", 4), (DAY, "28", 4), (NEXT, "1", 5)]
    # Single units of product 1 cost 3000, 1000 and 700 once each, so 700 is usual; of product 28, 2500.
    assert collect(shops.mispriced_sales(sales), "product_code", "quantity", "amount") == [
        ("1", 1, 1000), ("1", 1, 3000), ("1", 2, 6000), ("28", 3, 4500)]


def test_clean_catalog_keeps_one_category_per_code(spark):
    from tillroll.operators.catalog import clean_catalog, unusable_lines

    lines = ["Tea,7", "TEA,7", "tea , 7", "Tea,8", "Cake,7", "Cake,07\t", "Bun,9", "Ale,9", ",5", "Cake", "code,product_code", "Cake,4 2"]
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    assert collect(clean_catalog(frame), "product_code", "category", "categories") == [
        ("07", "Cake", 1), ("7", "Tea", 2), ("8", "Tea", 1), ("9", "Ale", 2)]
    assert {r.line for r in unusable_lines(frame).collect()} == {",5", "Cake", "code,product_code", "Cake,4 2"}


def test_a_version_that_fails_its_check_is_not_published(spark, tmp_path):
    from tillroll import storage

    def refuse(written):
        raise ValueError("wrong rows")

    root, rows = str(tmp_path / "table"), spark.createDataFrame([(1,)], "n int")
    storage.write_checked_run(rows, root, lambda written: None)
    with pytest.raises(ValueError):
        storage.write_checked_run(rows.union(rows), root, refuse)
    assert storage.read_latest(spark, root).count() == 1
