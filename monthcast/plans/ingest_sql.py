"""Reference SQL (DuckDB dialect) for the load jobs, over views named after the
landed tables. Used by the test suite to check each Spark job independently.
"""

from __future__ import annotations


def trimmed_sql(col: str) -> str:
    """SQL text: ``col`` without surrounding white space."""
    return f"trim({col}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def order_date_sql(col: str) -> str:
    """SQL text: the order-date rule (M/d/yyyy or yyyy-MM-dd, real dates)."""
    s = trimmed_sql(col)
    us = f"regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
    iso = f"regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    y = (
        f"(CASE WHEN {us} THEN CAST(split_part({s}, '/', 3) AS INTEGER) "
        f"WHEN {iso} THEN CAST(split_part({s}, '-', 1) AS INTEGER) END)"
    )
    m = (
        f"(CASE WHEN {us} THEN CAST(split_part({s}, '/', 1) AS INTEGER) "
        f"WHEN {iso} THEN CAST(split_part({s}, '-', 2) AS INTEGER) END)"
    )
    d = (
        f"(CASE WHEN {us} THEN CAST(split_part({s}, '/', 2) AS INTEGER) "
        f"WHEN {iso} THEN CAST(split_part({s}, '-', 3) AS INTEGER) END)"
    )
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    dim = (
        f"(CASE WHEN {m} = 2 THEN (CASE WHEN {leap} THEN 29 ELSE 28 END) "
        f"WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END)"
    )
    valid = f"({y} >= 1 AND {m} BETWEEN 1 AND 12 AND {d} >= 1 AND {d} <= {dim})"
    return f"(CASE WHEN {valid} THEN CAST(make_date({y}, {m}, {d}) AS TIMESTAMP) END)"


def amount_sql(col: str) -> str:
    """SQL text: the amount rule (plain signed decimal or exponent form)."""
    s = trimmed_sql(col)
    pattern = "[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({s}, '{pattern}') THEN CAST({s} AS DOUBLE) END)"


FILE_CHECK_SQL = """
SELECT file_name,
       list_contains(string_split(header, ','), 'Order Date') AS has_order_date,
       list_contains(string_split(header, ','), 'Sales') AS has_sales,
       list_contains(string_split(header, ','), 'Order Date')
         AND list_contains(string_split(header, ','), 'Sales') AS accepted
FROM landed_files
"""

VALIDATE_LANDED_FILES_SQL = f"""
SELECT file_name, has_order_date, has_sales, accepted,
       list_filter(['Order Date', 'Sales'],
                   lambda x: NOT list_contains(string_split(header, ','), x)) AS missing
FROM landed_files JOIN ({FILE_CHECK_SQL}) USING (file_name)
"""

NORMALIZE_HEADER_NAMES_SQL = """
WITH names AS (
  SELECT file_name, CAST(generate_subscripts(string_split(header, ','), 1) AS INTEGER) AS position,
         unnest(string_split(header, ',')) AS raw_name
  FROM landed_files
)
SELECT file_name, position, raw_name,
       translate(lower(raw_name), ' -.', '__') AS column_name,
       count(*) OVER (PARTITION BY file_name, translate(lower(raw_name), ' -.', '__')) > 1
         AS collision
FROM names
"""

PARSE_ORDER_DATES_SQL = f"""
SELECT row_id, source_file, order_date AS order_date_raw,
       {order_date_sql('order_date')} AS order_ts,
       {order_date_sql('order_date')} IS NOT NULL AS usable
FROM order_lines
"""

PARSE_SALES_AMOUNTS_SQL = f"""
SELECT row_id, source_file, sales AS sales_raw,
       {amount_sql('sales')} AS parsed,
       coalesce({amount_sql('sales')}, 0.0) AS sales
FROM order_lines
"""

ACCEPTED_RECORDS_SQL = f"""
SELECT l.*, {order_date_sql('l.order_date')} AS order_ts, {amount_sql('l.sales')} AS parsed_sales
FROM order_lines l
WHERE l.source_file IN (SELECT file_name FROM ({FILE_CHECK_SQL}) WHERE accepted)
"""

CLEAN_SELECT = """
SELECT row_id, order_id, order_ts AS order_date, ship_date, ship_mode, customer_id, segment,
       city, state, postal_code, market, product_id, category, sub_category, product_name,
       coalesce(parsed_sales, 0.0) AS sales, quantity, discount, profit, source_file, loaded_at
"""

INGEST_ORDERS_SQL = f"""
{CLEAN_SELECT}
FROM ({ACCEPTED_RECORDS_SQL}) WHERE order_ts IS NOT NULL
"""

# The date test applies after choosing each row_id's current version, so a
# current version with an unusable date removes the row_id.
CURRENT_FACTS_SQL = f"""
SELECT * FROM (
  {CLEAN_SELECT}
  FROM (
    SELECT * FROM ({ACCEPTED_RECORDS_SQL})
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC, source_file DESC) = 1
  ) WHERE order_ts IS NOT NULL
)
"""

UPSERT_ORDER_FACTS_SQL = CURRENT_FACTS_SQL

QUARANTINE_REJECTED_LINES_SQL = f"""
SELECT l.*,
       CASE WHEN NOT coalesce(f.accepted, false) THEN 'bad_header'
            WHEN {order_date_sql('l.order_date')} IS NULL THEN 'bad_date' END AS reason
FROM order_lines l LEFT JOIN ({FILE_CHECK_SQL}) f ON l.source_file = f.file_name
WHERE NOT coalesce(f.accepted, false) OR {order_date_sql('l.order_date')} IS NULL
"""

CLEANING_REPORT_BY_FILE_SQL = f"""
SELECT source_file AS file_name, count(*) AS rows,
       count(*) FILTER (WHERE order_ts IS NULL) AS bad_dates,
       count(*) FILTER (WHERE order_ts IS NOT NULL AND parsed_sales IS NULL) AS bad_amounts,
       count(*) - count(*) FILTER (WHERE order_ts IS NULL) AS kept
FROM ({ACCEPTED_RECORDS_SQL})
GROUP BY source_file
"""

CLEANING_REPORT_SQL = f"""
SELECT (SELECT count(*) FILTER (WHERE accepted) FROM ({FILE_CHECK_SQL})) AS files_accepted,
       (SELECT count(*) FILTER (WHERE NOT accepted) FROM ({FILE_CHECK_SQL})) AS files_rejected,
       count(*) AS rows,
       count(*) FILTER (WHERE order_ts IS NULL) AS bad_dates,
       count(*) FILTER (WHERE order_ts IS NOT NULL AND parsed_sales IS NULL) AS bad_amounts,
       count(*) - count(*) FILTER (WHERE order_ts IS NULL) AS kept
FROM ({ACCEPTED_RECORDS_SQL})
"""

VERIFY_LOAD_COUNTS_SQL = f"""
WITH per_file AS (
  SELECT source_file, count(*) AS landed,
         count(*) FILTER (WHERE {order_date_sql('order_date')} IS NOT NULL) AS dated
  FROM order_lines GROUP BY source_file
)
SELECT f.file_name, lf.declared_rows AS declared, coalesce(p.landed, 0) AS landed, f.accepted,
       CASE WHEN f.accepted THEN coalesce(p.dated, 0) ELSE 0 END AS loaded,
       CASE WHEN lf.declared_rows IS NULL THEN NULL
            ELSE lf.declared_rows = coalesce(p.landed, 0) END AS ok
FROM ({FILE_CHECK_SQL}) f JOIN landed_files lf USING (file_name)
LEFT JOIN per_file p ON p.source_file = f.file_name
"""

FIND_REPEATED_RECORDS_SQL = """
SELECT row_id, count(*) AS records, count(DISTINCT source_file) AS files,
       count(*) - count(DISTINCT source_file) AS copies,
       count(DISTINCT source_file) - 1 AS resent,
       count(DISTINCT sales) + max(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS sales_versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM order_lines GROUP BY row_id HAVING count(*) > 1
"""

PROFILE_ORDER_FACTS_SQL = f"""
WITH facts AS ({INGEST_ORDERS_SQL}),
     total AS (SELECT count(*) AS n FROM facts)
SELECT column_name, data_type, non_null, (SELECT n FROM total) AS total_rows FROM (
  SELECT 'row_id' AS column_name, 'bigint' AS data_type, count(row_id) AS non_null FROM facts
  UNION ALL SELECT 'order_id', 'string', count(order_id) FROM facts
  UNION ALL SELECT 'order_date', 'timestamp_ntz', count(order_date) FROM facts
  UNION ALL SELECT 'ship_date', 'string', count(ship_date) FROM facts
  UNION ALL SELECT 'ship_mode', 'string', count(ship_mode) FROM facts
  UNION ALL SELECT 'customer_id', 'string', count(customer_id) FROM facts
  UNION ALL SELECT 'segment', 'string', count(segment) FROM facts
  UNION ALL SELECT 'city', 'string', count(city) FROM facts
  UNION ALL SELECT 'state', 'string', count(state) FROM facts
  UNION ALL SELECT 'postal_code', 'string', count(postal_code) FROM facts
  UNION ALL SELECT 'market', 'string', count(market) FROM facts
  UNION ALL SELECT 'product_id', 'string', count(product_id) FROM facts
  UNION ALL SELECT 'category', 'string', count(category) FROM facts
  UNION ALL SELECT 'sub_category', 'string', count(sub_category) FROM facts
  UNION ALL SELECT 'product_name', 'string', count(product_name) FROM facts
  UNION ALL SELECT 'sales', 'double', count(sales) FROM facts
  UNION ALL SELECT 'quantity', 'int', count(quantity) FROM facts
  UNION ALL SELECT 'discount', 'double', count(discount) FROM facts
  UNION ALL SELECT 'profit', 'double', count(profit) FROM facts
  UNION ALL SELECT 'source_file', 'string', count(source_file) FROM facts
  UNION ALL SELECT 'loaded_at', 'timestamp_ntz', count(loaded_at) FROM facts
)
"""
