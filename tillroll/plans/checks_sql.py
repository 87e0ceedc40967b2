"""SQL statements (DuckDB dialect) of the feed and catalog checks.

Views are named after the input tables; see :mod:`tillroll.plans.sales_sql` for the
shared ``sales``/``rejected``/``catalog`` definitions.
"""

from tillroll.plans.sales_sql import SALES_CTE

ENVELOPE_CTE = r"""
WITH tokenised AS (
  SELECT kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts, value,
         regexp_extract_all(value, '[0-9a-zA-Z:,-]+') AS tokens
  FROM tr_events
), envelopes AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN len(tokens) >= 2 THEN tokens[len(tokens) - 1] END AS msg_id,
         CASE WHEN len(tokens) >= 2 THEN regexp_extract(tokens[len(tokens)], '[0-9,:-]+') ELSE value END AS record
  FROM tokenised
)
"""

UNWRAP_ENVELOPE_SQL = ENVELOPE_CTE + """
SELECT kafka_partition, kafka_offset, kafka_ts, msg_id, record FROM envelopes
"""

FIRST_ARRIVAL_PER_MESSAGE_SQL = ENVELOPE_CTE + """
SELECT kafka_partition, kafka_offset, kafka_ts, msg_id, record
FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY kafka_ts, kafka_partition, kafka_offset, record) AS rn
  FROM envelopes WHERE msg_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT kafka_partition, kafka_offset, kafka_ts, msg_id, record FROM envelopes WHERE msg_id IS NULL
"""

ENVELOPE_ID_CONFLICTS_SQL = ENVELOPE_CTE + """
, positions AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, msg_id, record FROM envelopes)
SELECT msg_id, count(*) AS arrivals, count(DISTINCT record) AS records,
       count(DISTINCT record) > 1 AS conflicting, min(kafka_ts) AS first_ts
FROM positions WHERE msg_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

REPLAY_DUPLICATE_RECORDS_SQL = """
SELECT kafka_partition, kafka_offset, count(*) AS copies
FROM tr_events GROUP BY 1, 2 HAVING count(*) >= 2
"""

RESENT_LINE_COPIES_SQL = """
WITH positions AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM tr_events)
SELECT value, count(*) AS positions, timezone('UTC', min(kafka_ts)) AS first_ts,
       timezone('UTC', max(kafka_ts)) AS last_ts
FROM positions WHERE value IS NOT NULL AND value <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

PARTITION_OFFSET_GAPS_SQL = """
SELECT kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(DISTINCT kafka_offset) AS records,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       count(*) - count(DISTINCT kafka_offset) AS duplicated,
       timezone('UTC', min(kafka_ts)) AS first_ts, timezone('UTC', max(kafka_ts)) AS last_ts
FROM tr_events GROUP BY 1
"""

LATE_ARRIVALS_SQL = SALES_CTE + """
, timed AS (SELECT *, coalesce(sale_ts, sale_date::TIMESTAMP) AS event_time FROM sales)
SELECT kafka_partition, kafka_offset, sale_date, product_code, amount,
       floor((epoch_us(arrival) - epoch_us(event_time)) / 1000000.0)::BIGINT AS lag_seconds
FROM timed WHERE arrival > event_time + INTERVAL 1 HOUR
"""

ARRIVAL_LAG_BY_DAY_SQL = SALES_CTE + """
, timed AS (SELECT *, coalesce(sale_ts, sale_date::TIMESTAMP) AS event_time FROM sales)
SELECT sale_date, count(*) AS sales,
       count(*) FILTER (WHERE arrival > event_time + INTERVAL 1 HOUR) AS late_sales,
       count(*) FILTER (WHERE arrival >= (sale_date + 1)::TIMESTAMP) AS after_day_end,
       max(floor((epoch_us(arrival) - epoch_us(event_time)) / 1000000.0))::BIGINT AS max_lag_seconds
FROM timed GROUP BY 1
"""

REJECT_REASON_SUMMARY_SQL = SALES_CTE + """
SELECT CAST(arrival AS DATE) AS arrival_date, reason, count(*) AS rejected FROM rejected GROUP BY 1, 2
"""

CATALOG_DUPLICATE_CODES_SQL = SALES_CTE + """
SELECT product_code, count(*) AS listings, count(DISTINCT category) AS categories,
       count(DISTINCT category) > 1 AS conflicting
FROM catalog GROUP BY 1 HAVING count(*) >= 2
"""

CATALOG_BAD_LINES_SQL = r"""
WITH fields AS (
  SELECT line, split_part(line, ',', 1) AS category,
         CASE WHEN contains(line, ',') THEN split_part(line, ',', 2) END AS code
  FROM menu_info
), judged AS (
  SELECT line,
         CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
              WHEN code IS NULL OR code = '' THEN 'no_code'
              WHEN code = 'product_code' THEN 'header'
              WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'code_not_digits'
              WHEN category = '' THEN 'empty_category' END AS reason
  FROM fields
)
SELECT line, reason FROM judged WHERE reason IS NOT NULL
"""


CLEAN_CATALOG_SQL = r"""
WITH fields AS (
  SELECT trim(split_part(line, ',', 1), E' \t\r\n') AS category, trim(split_part(line, ',', 2), E' \t\r\n') AS product_code
  FROM menu_info WHERE contains(line, ',')
), listed AS (
  SELECT *, translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM fields WHERE category <> '' AND regexp_full_match(product_code, '[0-9]+')
), names AS (
  SELECT folded, category AS name FROM listed GROUP BY folded, category
  QUALIFY row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, category) = 1
), counted AS (
  SELECT product_code, name, count(*) AS n FROM listed JOIN names USING (folded) GROUP BY ALL
)
SELECT product_code, name AS category, count(*) OVER (PARTITION BY product_code) AS categories
FROM counted QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY n DESC, name) = 1
"""

COMPACT_FEED_SQL = """
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset,
       timezone('UTC', kafka_ts) AS kafka_ts, msg_key, value, CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_date
FROM tr_events
"""

MENU_HISTORY_CTE = r"""
WITH files AS (
  SELECT file_date, row_number() OVER (ORDER BY file_date) AS number, lead(file_date) OVER (ORDER BY file_date) AS next_date
  FROM (SELECT DISTINCT file_date FROM menu_files)
), menu_fields AS (
  SELECT file_date, trim(split_part(line, ',', 1), E' \t\r\n') AS category, trim(split_part(line, ',', 2), E' \t\r\n') AS product_code
  FROM menu_files WHERE contains(line, ',')
), menu_listed AS (
  SELECT *, translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM menu_fields WHERE category <> '' AND regexp_full_match(product_code, '[0-9]+')
), menu_names AS (
  SELECT file_date, folded, category AS name FROM menu_listed GROUP BY file_date, folded, category
  QUALIFY row_number() OVER (PARTITION BY file_date, folded ORDER BY count(*) DESC, category) = 1
), menus AS (
  SELECT file_date, product_code, name AS category FROM menu_listed JOIN menu_names USING (file_date, folded)
  GROUP BY file_date, product_code, name
  QUALIFY row_number() OVER (PARTITION BY file_date, product_code ORDER BY count(*) DESC, name) = 1
), menu_runs AS (
  SELECT *, number - row_number() OVER (PARTITION BY product_code, category ORDER BY number) AS run
  FROM menus JOIN files USING (file_date)
), history AS (
  SELECT product_code, category, min(file_date) AS valid_from, arg_max(coalesce(next_date, DATE '9999-12-31'), number) AS ends
  FROM menu_runs GROUP BY product_code, category, run
)
"""

MENU_HISTORY_SQL = MENU_HISTORY_CTE + """
SELECT product_code, category, valid_from, nullif(ends, DATE '9999-12-31') AS valid_to FROM history
"""
