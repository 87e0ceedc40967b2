"""SQL statements (DuckDB dialect) of the serving-store reports.

Times are compared as UTC wall-clock values; the store's ``expires_at`` and the
feed's ``kafka_ts`` are UTC instants.
"""

from tillroll.plans.sales_sql import SALES_CTE

KEYED_TOTALS_CTE = SALES_CTE + """
, serving_rows AS (
  SELECT 'saleslog_totalamount_of:category_of:' || strftime(sale_date, '%Y-%m-%d') || ':' || category AS key,
         total_amount AS value, 'category' AS kind
  FROM category_totals
  UNION ALL
  SELECT 'saleslog_totalamount_of:product_of:' || strftime(sale_date, '%Y-%m-%d') || ':' || product_code,
         total_amount, 'product'
  FROM product_totals
), store AS (
  SELECT key, value, timezone('UTC', expires_at) AS expires_at FROM total_store
), feed_span AS (
  SELECT min(timezone('UTC', kafka_ts)) AS first_ts, max(timezone('UTC', kafka_ts)) AS last_ts FROM tr_events
)
"""

SERVING_ROWS_SQL = KEYED_TOTALS_CTE + """
SELECT key, value, kind FROM serving_rows
"""

LIVE_KEYS_AT_FEED_START_SQL = KEYED_TOTALS_CTE + """
SELECT key, value FROM store
WHERE expires_at IS NULL OR expires_at > (SELECT first_ts FROM feed_span)
"""

EXPIRED_KEYS_AT_FEED_START_SQL = KEYED_TOTALS_CTE + """
SELECT key, value, expires_at FROM store
WHERE expires_at IS NOT NULL AND expires_at <= (SELECT first_ts FROM feed_span)
"""

STORED_VS_RECOMPUTED_SQL = KEYED_TOTALS_CTE + """
, bounds AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sales),
stored AS (
  SELECT key, value AS stored,
         try_cast(regexp_extract(key, '^saleslog_totalamount_of:product_of:([0-9]{4}-[0-9]{2}-[0-9]{2}):', 1) AS DATE) AS d
  FROM store
), recomputed AS (
  SELECT key, value AS recomputed FROM serving_rows WHERE kind = 'product'
)
SELECT coalesce(s.key, r.key) AS key, s.stored, r.recomputed, r.recomputed - s.stored AS diff
FROM (SELECT * FROM stored WHERE d BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds)) s
FULL OUTER JOIN (
  SELECT r.* FROM recomputed r JOIN product_totals p
    ON r.key = 'saleslog_totalamount_of:product_of:' || strftime(p.sale_date, '%Y-%m-%d') || ':' || p.product_code
  WHERE p.sale_date BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds)
) r ON s.key = r.key
"""

UPSERTED_PRODUCT_TOTALS_SQL = KEYED_TOTALS_CTE + """
, latest AS (
  SELECT 'saleslog_totalamount_of:product_of:' || strftime(sale_date, '%Y-%m-%d') || ':' || product_code AS key,
         sum(amount)::BIGINT AS value,
         max(date_trunc('hour', arrival)) + INTERVAL 1 HOUR + INTERVAL 24 HOUR AS expires_at
  FROM sales GROUP BY 1
)
SELECT key, value, expires_at FROM latest
UNION ALL
SELECT key, value, expires_at FROM store WHERE key NOT IN (SELECT key FROM latest)
"""

INCREMENT_CTE = KEYED_TOTALS_CTE + """
, deltas AS (
  SELECT 'saleslog_totalamount_of:category_of:' || strftime(sale_date, '%Y-%m-%d') || ':' || category AS key,
         date_trunc('hour', arrival) + INTERVAL 1 HOUR AS batch_end, sum(amount)::BIGINT AS delta
  FROM enriched GROUP BY 1, 2
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY batch_end) AS i FROM deltas
), fold AS (
  SELECT n.key, n.i, n.batch_end,
         CASE WHEN s.key IS NOT NULL AND (s.expires_at IS NULL OR s.expires_at > n.batch_end)
              THEN coalesce(s.value, 0) + n.delta ELSE n.delta END AS value,
         CASE WHEN s.key IS NOT NULL AND (s.expires_at IS NULL OR s.expires_at > n.batch_end)
              THEN s.expires_at ELSE n.batch_end + INTERVAL 24 HOUR END AS exp
  FROM numbered n LEFT JOIN store s USING (key) WHERE n.i = 1
  UNION ALL
  SELECT f.key, n.i, n.batch_end,
         CASE WHEN f.exp IS NULL OR f.exp > n.batch_end THEN f.value + n.delta ELSE n.delta END,
         CASE WHEN f.exp IS NULL OR f.exp > n.batch_end THEN f.exp ELSE n.batch_end + INTERVAL 24 HOUR END
  FROM fold f JOIN numbered n ON n.key = f.key AND n.i = f.i + 1
)
"""

INCREMENTED_CATEGORY_STORE_SQL = "WITH RECURSIVE" + INCREMENT_CTE.replace("WITH", "", 1) + """
SELECT key, value, exp AS expires_at
FROM fold WHERE (key, i) IN (SELECT key, max(i) FROM numbered GROUP BY key)
UNION ALL
SELECT key, value, expires_at FROM store WHERE key NOT IN (SELECT key FROM numbered)
"""

DAILY_STORE_SNAPSHOTS_SQL = "WITH RECURSIVE" + INCREMENT_CTE.replace("WITH", "", 1) + """
, days AS (
  SELECT unnest(generate_series((SELECT min(sale_date) FROM sales), (SELECT max(sale_date) FROM sales),
                                INTERVAL 1 DAY))::DATE AS snapshot_date
), states AS (
  SELECT key, NULL::TIMESTAMP AS at, value, expires_at AS exp FROM store
  UNION ALL
  SELECT key, batch_end, value, exp FROM fold
), picked AS (
  SELECT d.snapshot_date, s.key, s.value, s.exp,
         row_number() OVER (PARTITION BY d.snapshot_date, s.key ORDER BY s.at DESC NULLS LAST) AS rn
  FROM days d JOIN states s ON s.at IS NULL OR s.at <= (d.snapshot_date + 1)::TIMESTAMP
)
SELECT snapshot_date, key, value FROM picked
WHERE rn = 1 AND (exp IS NULL OR exp > (snapshot_date + 1)::TIMESTAMP)
"""

BACKFILLED_STORE_SQL = KEYED_TOTALS_CTE + """
SELECT key, value, (SELECT last_ts FROM feed_span) + INTERVAL 24 HOUR AS expires_at FROM serving_rows
UNION ALL
SELECT key, value, expires_at FROM store WHERE key NOT IN (SELECT key FROM serving_rows)
"""
