"""SQL statements (DuckDB dialect) of what each stream job has published once the whole feed is through.

A stream's final table must equal a batch statement over the same landed feed.
"""

from tillroll.plans.checks_sql import MENU_HISTORY_CTE
from tillroll.plans.sales_sql import SALES_CTE, sales_cte
from tillroll.plans.serving_sql import KEYED_TOTALS_CTE

DELIVERED_FEED_SQL = """
SELECT kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts, msg_key, value FROM tr_events
"""

LANDED_FEED_SQL = """
SELECT kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts, msg_key, value,
       CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_date
FROM tr_events
"""

QUARANTINED_LINES_SQL = SALES_CTE + """
SELECT kafka_partition, kafka_offset, arrival AS kafka_ts, value, reason FROM rejected
"""

SEEDED_TOTALS_SQL = SALES_CTE + """
, seed AS (SELECT sale_date, product_code, sum(total_amount) AS opening FROM opening_totals GROUP BY 1, 2)
SELECT coalesce(o.sale_date, p.sale_date) AS sale_date, coalesce(o.product_code, p.product_code) AS product_code,
       (coalesce(o.opening, 0) + coalesce(p.total_amount, 0))::BIGINT AS total_amount
FROM seed o FULL OUTER JOIN product_totals p
  ON o.sale_date = p.sale_date AND o.product_code = p.product_code
"""

IDLE_SEGMENTS_CTE = SALES_CTE + """
, ordered AS (
  SELECT sale_date, product_code, arrival, amount, kafka_partition, kafka_offset,
         lag(arrival) OVER (PARTITION BY sale_date, product_code
                            ORDER BY arrival, kafka_partition, kafka_offset) AS prev_arrival
  FROM sales
), marked AS (
  SELECT *, CASE WHEN prev_arrival IS NULL OR arrival - prev_arrival > INTERVAL 24 HOUR THEN 1 ELSE 0 END AS cut
  FROM ordered
), numbered AS (
  SELECT *, sum(cut) OVER (PARTITION BY sale_date, product_code
                           ORDER BY arrival, kafka_partition, kafka_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM marked
), segments AS (
  SELECT sale_date, product_code, segment, min(arrival) AS segment_start, max(arrival) AS last_arrival,
         sum(amount)::BIGINT AS total_amount,
         segment < max(segment) OVER (PARTITION BY sale_date, product_code) AS expired
  FROM numbered GROUP BY sale_date, product_code, segment
)
"""

IDLE_SEGMENT_TOTALS_SQL = IDLE_SEGMENTS_CTE + """
SELECT sale_date, product_code, segment_start, total_amount, expired FROM segments
"""

PRODUCT_STREAM_STORE_SQL = IDLE_SEGMENTS_CTE + """
, latest AS (
  SELECT 'saleslog_totalamount_of:product_of:' || strftime(sale_date, '%Y-%m-%d') || ':' || product_code AS key,
         total_amount AS value, last_arrival + INTERVAL 24 HOUR AS expires_at
  FROM segments WHERE NOT expired
), store AS (SELECT key, value, timezone('UTC', expires_at) AS expires_at FROM total_store)
SELECT key, value, expires_at FROM latest
UNION ALL
SELECT key, value, expires_at FROM store WHERE key NOT IN (SELECT key FROM latest)
"""

CATEGORY_STREAM_STORE_SQL = "WITH RECURSIVE" + KEYED_TOTALS_CTE.replace("WITH", "", 1) + """
, deltas AS (
  SELECT 'saleslog_totalamount_of:category_of:' || strftime(sale_date, '%Y-%m-%d') || ':' || category AS key,
         time_bucket(INTERVAL 5 SECOND, arrival, TIMESTAMP '1970-01-01') + INTERVAL 5 SECOND AS batch_end,
         sum(amount)::BIGINT AS delta
  FROM enriched GROUP BY 1, 2
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY batch_end) AS i FROM deltas
), fold AS (
  SELECT n.key, n.i,
         CASE WHEN s.key IS NOT NULL AND (s.expires_at IS NULL OR s.expires_at > n.batch_end)
              THEN coalesce(s.value, 0) + n.delta ELSE n.delta END AS value,
         CASE WHEN s.key IS NOT NULL AND (s.expires_at IS NULL OR s.expires_at > n.batch_end)
              THEN s.expires_at ELSE n.batch_end + INTERVAL 24 HOUR END AS exp
  FROM numbered n LEFT JOIN store s USING (key) WHERE n.i = 1
  UNION ALL
  SELECT f.key, n.i,
         CASE WHEN f.exp IS NULL OR f.exp > n.batch_end THEN f.value + n.delta ELSE n.delta END,
         CASE WHEN f.exp IS NULL OR f.exp > n.batch_end THEN f.exp ELSE n.batch_end + INTERVAL 24 HOUR END
  FROM fold f JOIN numbered n ON n.key = f.key AND n.i = f.i + 1
)
SELECT key, value, exp AS expires_at
FROM fold WHERE (key, i) IN (SELECT key, max(i) FROM numbered GROUP BY key)
UNION ALL
SELECT key, value, expires_at FROM store WHERE key NOT IN (SELECT key FROM numbered)
"""

LATE_BOUNDED_TOTALS_SQL = SALES_CTE + """
, timed AS (
  SELECT sale_date, product_code, amount, coalesce(sale_ts, sale_date::TIMESTAMP) AS event_time,
         date_trunc('hour', arrival) AS interval_start
  FROM sales
), intervals AS (
  SELECT interval_start, max(event_time) AS latest FROM timed GROUP BY 1
), marks AS (
  SELECT interval_start,
         max(latest) OVER (ORDER BY interval_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 DAY AS watermark
  FROM intervals
)
SELECT sale_date, product_code, sum(amount)::BIGINT AS total_amount
FROM timed JOIN marks USING (interval_start)
WHERE watermark IS NULL OR (sale_date + 1)::TIMESTAMP > watermark
GROUP BY 1, 2
"""

EXACTLY_ONCE_CTE = r"""
WITH positions AS (
  SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM tr_events
), enveloped AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN regexp_matches(value, '^[0-9A-Za-z-]+ [0-9A-Za-z-]*[0-9][0-9A-Za-z-]* ')
              THEN regexp_extract(value, '^[0-9A-Za-z-]+ ([0-9A-Za-z-]*[0-9][0-9A-Za-z-]*) ', 1) END AS msg_id,
         CASE WHEN regexp_matches(value, '^[0-9A-Za-z-]+ [0-9A-Za-z-]*[0-9][0-9A-Za-z-]* ')
              THEN substr(value, length(regexp_extract(value, '^[0-9A-Za-z-]+ [0-9A-Za-z-]*[0-9][0-9A-Za-z-]* ', 0)) + 1)
              ELSE value END AS record
  FROM positions
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
    FROM enveloped WHERE msg_id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT *, 1 FROM enveloped WHERE msg_id IS NULL
), tr_events_once AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, msg_id, record AS value FROM kept
)
"""

# The parser re-applied to the kept records, carrying their message id.
_ONCE_SALES = sales_cte(source="tr_events_once", carry=", msg_id", lead=",")

EXACTLY_ONCE_SALES_SQL = EXACTLY_ONCE_CTE + _ONCE_SALES + """
SELECT kafka_partition, kafka_offset, sale_date, seq, sale_ts, product_code, quantity, amount, msg_id FROM sales
"""

EXACTLY_ONCE_CATEGORY_TOTALS_SQL = EXACTLY_ONCE_CTE + _ONCE_SALES + """
SELECT sale_date, category, sum(amount)::BIGINT AS total_amount FROM enriched GROUP BY 1, 2
"""

EXACTLY_ONCE_PRODUCT_TOTALS_SQL = EXACTLY_ONCE_CTE + _ONCE_SALES + """
SELECT sale_date, product_code, sum(amount)::BIGINT AS total_amount, count(*) AS sale_count FROM sales GROUP BY 1, 2
"""

REVENUE_RESTATEMENTS_SQL = EXACTLY_ONCE_CTE + sales_cte(source="tr_events_once", carry=", kafka_ts", lead=",") + """
SELECT *, (sum(added_amount) OVER (PARTITION BY sale_date ORDER BY arrival_date))::BIGINT AS total_amount
FROM (
  SELECT sale_date, CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_date,
         count(*) AS added_sales, sum(amount)::BIGINT AS added_amount
  FROM sales GROUP BY 1, 2
)
"""

DATED_CATEGORY_TOTALS_SQL = SALES_CTE + MENU_HISTORY_CTE.replace("WITH files", ", files", 1) + """
SELECT sale_date, category, sum(amount)::BIGINT AS total_amount
FROM sales JOIN history USING (product_code)
WHERE valid_from <= sale_date AND sale_date < ends
GROUP BY ALL
"""

CLOSED_HOURS_SQL = SALES_CTE + """
SELECT date_trunc('hour', sale_ts) AS bucket_start, sum(amount)::BIGINT AS total_amount
FROM sales WHERE sale_ts IS NOT NULL GROUP BY 1
HAVING date_trunc('hour', sale_ts) + INTERVAL 2 HOUR <= (SELECT max(sale_ts) FROM sales)
"""

FEED_AUDIT_SQL = EXACTLY_ONCE_CTE + sales_cte(source="tr_events_once", carry=", kafka_ts", lead=",") + """
, landed AS (
  SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_date, count(*) AS landed,
         count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS copies
  FROM tr_events GROUP BY 1
), once AS (
  SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_date, count(*) AS once FROM tr_events_once GROUP BY 1
), sold AS (
  SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_date, count(*) AS sales, sum(amount)::BIGINT AS total_amount
  FROM sales GROUP BY 1
), gaps AS (
  SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_date,
         coalesce(kafka_offset - lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) - 1, 0) AS gap
  FROM positions
), missing AS (
  SELECT arrival_date, sum(gap)::BIGINT AS missing FROM gaps GROUP BY 1
)
SELECT arrival_date, landed, copies, landed - copies - coalesce(once, 0) AS repeats,
       coalesce(once, 0) - coalesce(sales, 0) AS rejected, coalesce(sales, 0) AS sales,
       coalesce(total_amount, 0) AS total_amount, missing
FROM landed LEFT JOIN once USING (arrival_date) LEFT JOIN sold USING (arrival_date) LEFT JOIN missing USING (arrival_date)
"""
