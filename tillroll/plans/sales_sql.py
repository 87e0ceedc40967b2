"""SQL statements (DuckDB dialect) of the parsed-sales family of reports.

Each constant states, over views named after the input tables, what a report
returns.  The tests run them with DuckDB and compare with the Spark results.  The
``WITH`` prefix :data:`SALES_CTE` defines ``sales`` and ``rejected`` the same way
the Spark parser does, field by field, so the parser is checked independently.
"""

def sales_cte(source: str = "tr_events", carry: str = "", lead: str = "WITH") -> str:
    """The ``WITH`` list defining ``sales``, ``rejected``, ``catalog``, ``enriched`` and shared totals.

    ``source`` names the relation of feed rows (with ``kafka_partition``,
    ``kafka_offset``, ``kafka_ts`` and ``value``); ``carry`` lists extra source
    columns, each preceded by a comma, that are carried into ``sales``; ``lead``
    is ``WITH`` or ``,`` when the list continues an earlier one.
    """
    return SALES_CTE_TEMPLATE.format(source=source, carry=carry, lead=lead)


SALES_CTE_TEMPLATE = r"""
{lead} matched AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, timezone('UTC', kafka_ts) AS arrival, value{carry},
         regexp_extract(value,
           '([a-zA-Z]*)([0-9]+)-([0-9]+)-([0-9]+)-([0-9]+),([0-9,:-]+),([0-9]+),([0-9]+),([0-9]+)',
           ['p', 'y', 'm', 'd', 'seq', 't', 'prod', 'qty', 'amt']) AS g,
         value IS NOT NULL AND regexp_matches(value,
           '([a-zA-Z]*)([0-9]+)-([0-9]+)-([0-9]+)-([0-9]+),([0-9,:-]+),([0-9]+),([0-9]+),([0-9]+)') AS ok
  FROM {source}
), typed AS (
  SELECT *,
         CASE WHEN ok AND length(g.y) = 4 AND length(g.m) <= 2 AND length(g.d) <= 2
              THEN try_cast(g.y || '-' || lpad(g.m, 2, '0') || '-' || lpad(g.d, 2, '0') AS DATE) END AS sale_date,
         try_cast(g.amt AS BIGINT) AS amt_long
  FROM matched
), classified AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, arrival, value{carry},
         CASE WHEN NOT coalesce(ok, false) THEN 'no_match'
              WHEN contains(g.t, ',') THEN 'extra_fields'
              WHEN sale_date IS NULL THEN 'bad_date'
              WHEN amt_long IS NULL THEN 'bad_amount' END AS reason,
         sale_date,
         try_cast(g.seq AS BIGINT) AS seq,
         CASE WHEN regexp_full_match(g.t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN sale_date + try_cast(g.t AS TIME) END AS sale_ts,
         g.prod AS product_code,
         try_cast(g.qty AS BIGINT) AS quantity,
         amt_long AS amount
  FROM typed
), sales AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, arrival, sale_date, seq, sale_ts, product_code, quantity, amount{carry}
  FROM classified WHERE reason IS NULL
), rejected AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, arrival, value, reason FROM classified WHERE reason IS NOT NULL
), catalog AS (
  SELECT split_part(line, ',', 2) AS product_code, split_part(line, ',', 1) AS category
  FROM menu_info
  WHERE contains(line, ',') AND split_part(line, ',', 2) <> ''
), enriched AS (
  SELECT s.*, c.category FROM sales s JOIN catalog c USING (product_code)
), category_totals AS (
  SELECT sale_date, category, sum(amount)::BIGINT AS total_amount FROM enriched GROUP BY 1, 2
), product_totals AS (
  SELECT sale_date, product_code, sum(amount)::BIGINT AS total_amount FROM sales GROUP BY 1, 2
), today AS (
  SELECT max(sale_date) AS as_of FROM sales
), category_shares AS (
  SELECT sale_date, category, total_amount,
         total_amount::DOUBLE / nullif(sum(total_amount) OVER (PARTITION BY sale_date), 0) AS share
  FROM category_totals
), product_ranks AS (
  SELECT sale_date, product_code, total_amount,
         row_number() OVER (PARTITION BY sale_date ORDER BY total_amount DESC, product_code) AS rnk,
         sum(total_amount) OVER (PARTITION BY sale_date) AS day_total
  FROM product_totals
), top_products AS (
  SELECT sale_date, CASE WHEN rnk <= 10 THEN product_code ELSE 'ETC' END AS item,
         least(rnk, 11)::INTEGER AS rank, sum(total_amount)::BIGINT AS total_amount,
         sum(total_amount)::DOUBLE / nullif(any_value(day_total), 0) AS share
  FROM product_ranks GROUP BY 1, 2, 3
)
"""

SALES_CTE = sales_cte()

PARSE_SALES_SQL = SALES_CTE + """
SELECT kafka_partition, kafka_offset, sale_date, seq, sale_ts, product_code, quantity, amount FROM sales
"""

REJECTED_LINES_SQL = SALES_CTE + """
SELECT kafka_partition, kafka_offset, value, reason FROM rejected
"""

READ_CATALOG_SQL = SALES_CTE + """
SELECT product_code, category FROM catalog
"""

ENRICH_CATEGORY_SQL = SALES_CTE + """
SELECT kafka_partition, kafka_offset, sale_date, seq, sale_ts, product_code, quantity, amount, category
FROM enriched
"""

DAILY_CATEGORY_TOTALS_SQL = SALES_CTE + """
SELECT sale_date, category, sum(amount)::BIGINT AS total_amount FROM enriched GROUP BY 1, 2
"""

DAILY_PRODUCT_TOTALS_SQL = SALES_CTE + """
SELECT sale_date, product_code, sum(amount)::BIGINT AS total_amount FROM sales GROUP BY 1, 2
"""

DAILY_REVENUE_TOTALS_SQL = SALES_CTE + """
SELECT sale_date, count(*) AS sale_count, sum(amount)::BIGINT AS total_amount,
       count(DISTINCT product_code) AS product_count
FROM sales GROUP BY 1
"""

BUSINESS_DAY_SALES_SQL = SALES_CTE + """
SELECT kafka_partition, kafka_offset, sale_date, seq, sale_ts, product_code, quantity, amount
FROM sales WHERE sale_date = (SELECT as_of FROM today)
"""

HOURLY_REVENUE_SQL = SALES_CTE + """
SELECT date_trunc('hour', sale_ts) AS bucket_start, sum(amount)::BIGINT AS total_amount
FROM sales WHERE sale_ts IS NOT NULL GROUP BY 1
"""

MINUTE_REVENUE_SQL = SALES_CTE + """
SELECT date_trunc('minute', sale_ts) AS bucket_start, sum(amount)::BIGINT AS total_amount,
       count(*) AS sale_count
FROM sales WHERE sale_ts IS NOT NULL GROUP BY 1
"""

HOURLY_CATEGORY_REVENUE_SQL = SALES_CTE + """
SELECT sale_date, hour(sale_ts)::INTEGER AS hour, category, sum(amount)::BIGINT AS total_amount
FROM enriched WHERE sale_ts IS NOT NULL GROUP BY 1, 2, 3
"""

WEEKDAY_HOUR_REVENUE_SQL = SALES_CTE + """
SELECT isodow(sale_date)::INTEGER AS weekday, hour(sale_ts)::INTEGER AS hour,
       sum(amount)::BIGINT AS total_amount, count(*) AS sale_count, count(DISTINCT sale_date) AS days
FROM sales WHERE sale_ts IS NOT NULL GROUP BY 1, 2
"""

ROLLING_HOUR_REVENUE_SQL = SALES_CTE + """
, shifted AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, sale_ts) - k * INTERVAL 15 MINUTE AS window_start, amount
  FROM sales, (SELECT unnest([0, 1, 2, 3]) AS k) AS steps
  WHERE sale_ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, sum(amount)::BIGINT AS total_amount
FROM shifted GROUP BY 1
"""

PRODUCT_FIRST_LAST_SALE_SQL = SALES_CTE + """
SELECT product_code, min(sale_date) AS first_date, max(sale_date) AS last_date,
       min(sale_ts) AS first_ts, max(sale_ts) AS last_ts, count(DISTINCT sale_date) AS days_sold,
       sum(amount)::BIGINT AS total_amount
FROM sales GROUP BY 1
"""

UNKNOWN_PRODUCT_REVENUE_SQL = SALES_CTE + """
SELECT sale_date, product_code, count(*) AS sale_count, sum(amount)::BIGINT AS total_amount
FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_code = s.product_code)
GROUP BY 1, 2
"""

CATEGORY_PRODUCT_GAP_SQL = SALES_CTE + """
, listings AS (SELECT product_code, count(*) AS n FROM catalog GROUP BY 1)
SELECT sale_date, sum(amount)::BIGINT AS product_total,
       coalesce(sum(amount * coalesce(n, 0)), 0)::BIGINT AS category_total,
       coalesce(sum(amount) FILTER (WHERE n IS NULL), 0)::BIGINT AS unlisted_amount,
       coalesce(sum(amount * (n - 1)) FILTER (WHERE n >= 2), 0)::BIGINT AS multi_listed_extra
FROM sales LEFT JOIN listings USING (product_code)
GROUP BY 1
"""

SEEDED_PRODUCT_TOTALS_SQL = SALES_CTE + """
, seed AS (SELECT sale_date, product_code, sum(total_amount) AS opening FROM opening_totals GROUP BY 1, 2)
SELECT coalesce(o.sale_date, p.sale_date) AS sale_date, coalesce(o.product_code, p.product_code) AS product_code,
       coalesce(o.opening, 0)::BIGINT AS opening, coalesce(p.total_amount, 0)::BIGINT AS added,
       (coalesce(o.opening, 0) + coalesce(p.total_amount, 0))::BIGINT AS total_amount
FROM seed o FULL OUTER JOIN product_totals p
  ON o.sale_date = p.sale_date AND o.product_code = p.product_code
"""

CATEGORY_SHARE_SQL = SALES_CTE + """
SELECT sale_date, category, total_amount, share FROM category_shares
"""

CATEGORY_SHARE_CHANGE_SQL = SALES_CTE + """
SELECT c.sale_date, c.category, c.share, p.share AS prev_share, c.share - p.share AS share_change
FROM category_shares c
LEFT JOIN category_shares p ON p.category = c.category AND p.sale_date = c.sale_date - 1
"""

TOP_PRODUCT_SHARE_SQL = SALES_CTE + """
SELECT sale_date, item, rank, total_amount, share FROM top_products
"""

TOP_PRODUCT_SHARE_BY_CATEGORY_SQL = SALES_CTE + """
, per_product AS (
  SELECT sale_date, category, product_code, sum(amount) AS total_amount FROM enriched GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_date, category ORDER BY total_amount DESC, product_code) AS rnk,
         sum(total_amount) OVER (PARTITION BY sale_date, category) AS group_total
  FROM per_product
)
SELECT sale_date, category, CASE WHEN rnk <= 10 THEN product_code ELSE 'ETC' END AS item,
       least(rnk, 11)::INTEGER AS rank, sum(total_amount)::BIGINT AS total_amount,
       sum(total_amount)::DOUBLE / nullif(any_value(group_total), 0) AS share
FROM ranked GROUP BY 1, 2, 3, 4
"""

TRENDING_PRODUCTS_SQL = SALES_CTE + """
, trailing_window AS (
  SELECT p.sale_date, p.product_code, p.total_amount,
         coalesce((SELECT sum(q.total_amount) FROM product_totals q
                   WHERE q.product_code = p.product_code
                     AND q.sale_date BETWEEN p.sale_date - 7 AND p.sale_date - 1), 0)::DOUBLE / 7 AS trailing_avg
  FROM product_totals p
)
SELECT sale_date, product_code, total_amount, trailing_avg,
       total_amount::DOUBLE / nullif(trailing_avg, 0) AS ratio
FROM trailing_window
"""

TODAY_CATEGORY_SHARE_SQL = SALES_CTE + """
SELECT sale_date, category, total_amount, share FROM category_shares
WHERE sale_date = (SELECT as_of FROM today)
"""

TODAY_TOP_PRODUCT_SHARE_SQL = SALES_CTE + """
SELECT sale_date, item, rank, total_amount, share FROM top_products
WHERE sale_date = (SELECT as_of FROM today)
"""

TODAY_HOURLY_REVENUE_SQL = SALES_CTE + """
SELECT date_trunc('hour', sale_ts) AS bucket_start, sum(amount)::BIGINT AS total_amount
FROM sales WHERE sale_ts IS NOT NULL AND sale_date = (SELECT as_of FROM today) GROUP BY 1
"""

RUNNING_PRODUCT_TOTALS_SQL = SALES_CTE + """
SELECT kafka_partition, kafka_offset, sale_date, seq, sale_ts, product_code, quantity, amount,
       sum(amount) OVER (PARTITION BY sale_date, product_code ORDER BY seq, kafka_partition, kafka_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_amount
FROM sales
"""

RUNNING_CATEGORY_TOTALS_SQL = SALES_CTE + """
SELECT kafka_partition, kafka_offset, sale_date, seq, sale_ts, product_code, quantity, amount, category,
       sum(amount) OVER (PARTITION BY sale_date, category ORDER BY seq, kafka_partition, kafka_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_amount
FROM enriched
"""

DAILY_SALES_REPORT_SQL = SALES_CTE + """
, day_sales AS (SELECT * FROM sales WHERE sale_date = (SELECT as_of FROM today)),
day_total AS (SELECT sum(amount) AS t FROM day_sales)
SELECT 'category' AS report, category AS item, NULL::INTEGER AS rank, total_amount, share
FROM category_shares WHERE sale_date = (SELECT as_of FROM today)
UNION ALL
SELECT 'product', item, rank, total_amount, share
FROM top_products WHERE sale_date = (SELECT as_of FROM today)
UNION ALL
SELECT 'hour', lpad(hour(sale_ts)::VARCHAR, 2, '0') || ':00', NULL::INTEGER, sum(amount)::BIGINT,
       sum(amount)::DOUBLE / nullif(any_value((SELECT t FROM day_total)), 0)
FROM day_sales WHERE sale_ts IS NOT NULL GROUP BY hour(sale_ts)
"""

CATALOG_TABLE_SQL = SALES_CTE + """
SELECT category, product_code FROM catalog
"""


STORE_DAILY_REVENUE_SQL = sales_cte(carry=", msg_key") + r"""
SELECT sale_date,
       CASE WHEN regexp_full_match(msg_key, 'store-[0-9]+/pos-[0-9]+') THEN split_part(msg_key, '/', 1)
            ELSE 'unknown' END AS store,
       count(*) AS sale_count, CAST(sum(amount) AS BIGINT) AS total_amount
FROM sales GROUP BY ALL
"""

TILL_SILENCE_SQL = sales_cte(carry=", msg_key") + r"""
, times AS (
  SELECT DISTINCT sale_date, msg_key AS till, sale_ts FROM sales
  WHERE regexp_full_match(msg_key, 'store-[0-9]+/pos-[0-9]+') AND sale_ts IS NOT NULL
), gaps AS (
  SELECT *, epoch(sale_ts) - epoch(lag(sale_ts) OVER (PARTITION BY sale_date, till ORDER BY sale_ts)) AS gap FROM times
)
SELECT sale_date, till, min(sale_ts) AS first_ts, max(sale_ts) AS last_ts,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_silence_seconds
FROM gaps GROUP BY ALL
"""

PRODUCT_QUANTITY_SQL = sales_cte() + """
SELECT sale_date, product_code, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM sales GROUP BY ALL
"""

MISPRICED_SALES_SQL = sales_cte() + """
, prices AS (
  SELECT product_code, amount, count(*) AS n FROM sales WHERE quantity = 1 GROUP BY ALL
), usual AS (
  SELECT product_code, amount AS usual_price FROM prices
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY n DESC, amount) = 1
)
SELECT kafka_partition, kafka_offset, sale_date, product_code, quantity, amount, usual_price
FROM sales JOIN usual USING (product_code)
WHERE amount::HUGEINT <> quantity::HUGEINT * usual_price::HUGEINT
"""

TILL_REFUND_PAIRS_SQL = sales_cte(carry=", msg_key") + r"""
, once AS (
  SELECT DISTINCT msg_key AS till, product_code, quantity, amount, sale_ts, seq FROM sales
  WHERE regexp_full_match(msg_key, 'store-[0-9]+/pos-[0-9]+') AND sale_ts IS NOT NULL
)
SELECT *, lead(sale_ts) OVER equal AS next_ts, lead(seq) OVER equal AS next_seq
FROM once WINDOW equal AS (PARTITION BY till, product_code, quantity, amount ORDER BY sale_ts, seq NULLS FIRST)
QUALIFY next_ts - sale_ts <= INTERVAL 5 MINUTE
"""
