"""Properties of the parser and the reports.

The parser is checked against a plain-Python statement of the line grammar on
generated lines (Python's backtracking ``re`` finds the same leftmost match as the
JVM's), and the reports against laws that must hold on any input.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators import shares, totals
from tillroll.operators.enrich import enrich_category
from tillroll.operators.parsing import parse_sales, rejected_lines
from tillroll.operators.running import running_totals
from tillroll.plans import tables as T

RECORD = re.compile(r"([a-zA-Z]*)([0-9]+)-([0-9]+)-([0-9]+)-([0-9]+),([0-9,:-]+),([0-9]+),([0-9]+),([0-9]+)")
TIME = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")
MAX_LONG = 2**63 - 1


def as_long(text):
    """The integer of a digit string, or None beyond BIGINT."""
    return int(text) if int(text) <= MAX_LONG else None


def expected(value):
    """(reason, fields) for one line, straight from the grammar's definition."""
    if value is None:
        return "no_match", None
    m = RECORD.search(value)
    if not m:
        return "no_match", None
    _, y, mo, d, seq, time, prod, qty, amt = m.groups()
    if "," in time:
        return "extra_fields", None
    try:
        day = dt.date(int(y), int(mo), int(d)) if len(y) == 4 and len(mo) <= 2 and len(d) <= 2 else None
    except ValueError:
        day = None
    if day is None:
        return "bad_date", None
    if int(amt) > MAX_LONG:
        return "bad_amount", None
    ts = None
    if TIME.fullmatch(time):
        h, mi, se = (int(x) for x in time.split(":"))
        ts = dt.datetime(day.year, day.month, day.day, h, mi, se)
    return None, (day, as_long(seq), ts, prod, as_long(qty), int(amt))


pieces = st.sampled_from(
    ["2025", "2024", "3", "03", "13", "31", "29", "02", "-", ",", ":", "12:04:31", "25:00:00", "9:5",
     "118", "07", "1", "2", "7400", "35.50", "99999999999999999999", "x", "INFO ", " tail", ";", " ", "ab"]
)
lines = st.one_of(
    st.none(),
    st.lists(pieces, min_size=0, max_size=14).map("".join),
    st.builds(lambda y, m, d, t, p, a: f"{y}-{m}-{d}-7,{t},{p},1,{a}",
              st.sampled_from(["2025", "2024", "12025", "25"]), st.sampled_from(["2", "02", "13", "004"]),
              st.sampled_from(["28", "29", "30", "1"]), st.sampled_from(["10:00:00", "24:00:00", "1:2:3"]),
              st.sampled_from(["1", "07"]), st.sampled_from(["100", "9223372036854775808"])),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=40))
def test_parser_matches_grammar(spark, values):
    rows = [(0, i, dt.datetime(2025, 3, 3), None, v) for i, v in enumerate(values)]
    raw = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                                      "msg_key string, value string")
    ok = {r.kafka_offset: (r.sale_date, r.seq, r.sale_ts, r.product_code, r.quantity, r.amount)
          for r in parse_sales(raw).collect()}
    bad = {r.kafka_offset: r.reason for r in rejected_lines(raw).collect()}
    assert len(ok) + len(bad) == len(values)
    for i, v in enumerate(values):
        reason, fields = expected(v)
        if reason is None:
            assert ok.get(i) == fields, v
        else:
            assert bad.get(i) == reason, v


def test_laws_on_the_odd_tables(spark, data_root):
    tables = os.path.join(data_root, "odd")
    feed = T.feed(spark, tables)
    sales = T.sales(spark, tables)
    assert sales.count() + rejected_lines(feed).count() == feed.count()

    products = totals.daily_product_totals(sales)
    day_totals = {r.sale_date: r.t for r in products.groupBy("sale_date").agg(F.sum("total_amount").alias("t"))
                  .collect()}
    top = shares.top_product_share(products)
    for r in top.groupBy("sale_date").agg(F.sum("total_amount").alias("t"), F.sum("share").alias("s")).collect():
        assert r.t == day_totals[r.sale_date]
        assert abs(r.s - 1.0) < 1e-9 or day_totals[r.sale_date] == 0

    cats = totals.daily_category_totals(enrich_category(sales, T.catalog(spark, tables)))
    for r in shares.category_share(cats).groupBy("sale_date").agg(F.sum("share").alias("s")).collect():
        assert r.s is None or abs(r.s - 1.0) < 1e-9

    run = running_totals(sales, ["sale_date", "product_code"], ["seq", "kafka_partition", "kafka_offset"])
    last = run.groupBy("sale_date", "product_code").agg(F.max("running_amount").alias("total_amount"))
    assert sorted(last.collect()) == sorted(products.collect())


def test_results_do_not_depend_on_partitioning(spark, data_root):
    tables = os.path.join(data_root, "odd")
    feed = T.feed(spark, tables)
    a = totals.daily_product_totals(parse_sales(feed.repartition(3))).collect()
    b = totals.daily_product_totals(parse_sales(feed.repartition(11, "value"))).collect()
    assert sorted(a) == sorted(b)
