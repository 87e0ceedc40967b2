"""Estimates against exact answers computed with DuckDB, within their stated error bounds."""

from __future__ import annotations

import math
import os

from helpers import duck
from tillroll.plans import checks
from tillroll.plans.sales_sql import SALES_CTE


def test_heavy_products_threshold_and_counts(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = duck(tables).execute(SALES_CTE + """
        SELECT product_code, count(*) AS n, sum(count(*)) OVER () AS total FROM sales GROUP BY 1
    """).df()
    total = int(exact["total"].iloc[0])
    got = {r.product_code: r for r in checks.approx_heavy_products(spark, tables).collect()}
    for row in exact.itertuples():
        if row.n >= 0.01 * total:
            assert row.product_code in got
        if row.n < 0.009 * total:
            assert row.product_code not in got
        if row.product_code in got:
            assert abs(got[row.product_code].approx_count - row.n) <= 0.001 * total
            assert abs(got[row.product_code].share - got[row.product_code].approx_count / total) < 1e-12


def test_distinct_products_per_day(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = {r[0]: (r[1], r[2]) for r in duck(tables).execute(SALES_CTE + """
        SELECT sale_date, count(DISTINCT product_code), count(*) FROM sales GROUP BY 1
    """).fetchall()}
    rows = checks.approx_distinct_products_daily(spark, tables).collect()
    assert len(rows) == len(exact)
    errors = []
    for r in rows:
        distinct, sales = exact[r.sale_date]
        assert r.exact_sales == sales
        err = (r.approx_products - distinct) / distinct
        assert abs(err) <= 0.20
        errors.append(err * err)
    assert math.sqrt(sum(errors) / len(errors)) <= 0.05


def test_amount_quantiles_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    con = duck(tables)
    amounts = {}
    for category, amount in con.execute(SALES_CTE + "SELECT category, amount FROM enriched").fetchall():
        amounts.setdefault(category, []).append(amount)
    for r in checks.approx_amount_quantiles(spark, tables).collect():
        values = sorted(amounts[r.category])
        n = len(values)
        assert r.sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            # Some position of v in the sorted amounts lies within q +- 1% of n.
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_sampled_revenue_is_a_one_percent_sample(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(tables):
        tables = os.path.join(data_root, "sf0.01")
    exact = {r[0]: (r[1], r[2]) for r in duck(tables).execute(SALES_CTE + """
        SELECT sale_date, count(*), sum(amount) FROM sales GROUP BY 1
    """).fetchall()}
    rows = checks.sampled_daily_revenue(spark, tables).collect()
    sampled = sum(r.sampled for r in rows)
    population = sum(v[0] for v in exact.values())
    # Binomial(population, 0.01): the sample size lies within 5 standard deviations.
    sd = math.sqrt(population * 0.01 * 0.99)
    assert abs(sampled - 0.01 * population) <= 5 * sd
    estimate = sum(r.est_total for r in rows)
    revenue = sum(v[1] for v in exact.values())
    assert abs(estimate - revenue) / revenue < 0.1
