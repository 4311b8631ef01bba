"""Reference SQL (DuckDB dialect) for the monthly series jobs."""

from __future__ import annotations

from monthcast.plans.ingest_sql import CURRENT_FACTS_SQL, trimmed_sql


def key_sql(col: str) -> str:
    """SQL text: a series key trimmed and lower-cased."""
    return f"lower({trimmed_sql(col)})"


def monthly_series_sql(keys: dict[str, str]) -> str:
    """SQL text: gap-free monthly series of the current facts by ``keys``.

    ``keys`` maps an output name to the SQL expression deriving it.
    """
    names = list(keys)
    select_keys = "".join(f"{expr} AS {name}, " for name, expr in keys.items())
    group = "".join(f"{n}, " for n in names)
    join_on = " AND ".join([f"m.{n} IS NOT DISTINCT FROM x.{n}" for n in names] + ["m.ds = x.ds"])
    m_keys = "".join(f"m.{n}, " for n in names)
    return f"""
WITH facts AS ({CURRENT_FACTS_SQL}),
monthly AS (
  SELECT {select_keys}CAST(date_trunc('month', order_date) AS DATE) AS ds,
         sum(sales) AS y, count(*) AS n_lines
  FROM facts GROUP BY ALL
),
bounds AS (SELECT {group}min(ds) AS lo, max(ds) AS hi FROM monthly GROUP BY ALL),
months AS (
  SELECT {group}CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS ds
  FROM bounds
)
SELECT {m_keys}m.ds, coalesce(x.y, 0.0) AS y, coalesce(x.n_lines, 0) AS n_lines
FROM months m LEFT JOIN monthly x ON {join_on}
"""


MONTHLY_SALES_TOTAL_SQL = monthly_series_sql({})
MONTHLY_SALES_BY_SEGMENT_SQL = monthly_series_sql({"segment": key_sql("segment")})
MONTHLY_SALES_BY_SUB_CATEGORY_SQL = monthly_series_sql({"sub_category": key_sql("sub_category")})
MONTHLY_SALES_BY_SEGMENT_AND_SUB_CATEGORY_SQL = monthly_series_sql(
    {"segment": key_sql("segment"), "sub_category": key_sql("sub_category")}
)
MONTHLY_SALES_BY_CUSTOMER_SQL = monthly_series_sql({"customer_id": "customer_id"})

CUSTOMER_MONTH_GAPS_SQL = f"""
SELECT customer_id, ds FROM ({MONTHLY_SALES_BY_CUSTOMER_SQL}) WHERE n_lines = 0
"""

SERIES_SPAN_BY_CUSTOMER_SQL = f"""
SELECT customer_id, min(ds) AS first_month, max(ds) AS last_month,
       CAST(count(*) AS INTEGER) AS n_months,
       CAST(count(*) FILTER (WHERE n_lines > 0) AS INTEGER) AS n_active,
       sum(y) AS total_sales
FROM ({MONTHLY_SALES_BY_CUSTOMER_SQL}) GROUP BY customer_id
"""

FIRST_AND_LAST_MONTHS_SQL = f"""
SELECT sub_category, ds, y, head, tail FROM (
  SELECT sub_category, ds, y,
         row_number() OVER (PARTITION BY sub_category ORDER BY ds) <= 5 AS head,
         row_number() OVER (PARTITION BY sub_category ORDER BY ds DESC) <= 5 AS tail
  FROM ({MONTHLY_SALES_BY_SUB_CATEGORY_SQL})
) WHERE head OR tail
ORDER BY sub_category NULLS FIRST, ds
"""

MONTHLY_SALES_VS_PRIOR_YEAR_SQL = f"""
SELECT ds, y, y_prior_year, y - y_prior_year AS yoy_change,
       CASE WHEN y_prior_year <> 0 THEN y / y_prior_year - 1 END AS yoy_ratio,
       mean_3
FROM (
  SELECT ds, y, lag(y, 12) OVER (ORDER BY ds) AS y_prior_year,
         CASE WHEN row_number() OVER (ORDER BY ds) >= 3
              THEN avg(y) OVER (ORDER BY ds ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS mean_3
  FROM ({MONTHLY_SALES_TOTAL_SQL})
)
"""

LAG_FEATURES_BY_SUB_CATEGORY_SQL = f"""
SELECT sub_category, ds, y,
       lag(y, 1) OVER w AS lag_1, lag(y, 3) OVER w AS lag_3,
       lag(y, 6) OVER w AS lag_6, lag(y, 12) OVER w AS lag_12
FROM ({MONTHLY_SALES_BY_SUB_CATEGORY_SQL})
WINDOW w AS (PARTITION BY sub_category ORDER BY ds)
"""


def _rolling(n: int, fn: str, w: str = "w") -> str:
    inner = w[1:-1] if w.startswith("(") else w
    return (
        f"CASE WHEN row_number() OVER {w} >= {n} THEN {fn}(y) OVER "
        f"({inner} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) END"
    )


ROLLING_STATS_BY_SUB_CATEGORY_SQL = f"""
SELECT sub_category, ds, y,
       {_rolling(3, 'avg')} AS rolling_mean_3, {_rolling(3, 'stddev_samp')} AS rolling_std_3,
       {_rolling(6, 'avg')} AS rolling_mean_6, {_rolling(6, 'stddev_samp')} AS rolling_std_6
FROM ({MONTHLY_SALES_BY_SUB_CATEGORY_SQL})
WINDOW w AS (PARTITION BY sub_category ORDER BY ds)
"""

CALENDAR_FEATURES_SQL = f"""
SELECT ds, y, CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month,
       CAST(quarter(ds) AS INTEGER) AS quarter, strftime(ds, '%B') AS month_name,
       CAST(day(ds) AS INTEGER) AS day_of_month, strftime(ds, '%Y-%m-%d') AS ds_text
FROM ({MONTHLY_SALES_TOTAL_SQL})
"""

FOURIER_FEATURES_SQL = f"""
SELECT ds, CAST(ds - DATE '1970-01-01' AS INTEGER) AS d,
       flatten(list_transform(range(1, 11), lambda i: [
         sin(2 * pi() * i * (ds - DATE '1970-01-01') / 365.25),
         cos(2 * pi() * i * (ds - DATE '1970-01-01') / 365.25)])) AS fourier
FROM ({MONTHLY_SALES_TOTAL_SQL})
"""

CHRONOLOGICAL_SPLIT_BY_CUSTOMER_SQL = f"""
SELECT customer_id, ds, y,
       CASE WHEN n_back <= 12 THEN 'test' ELSE 'train' END AS split, n_back
FROM (
  SELECT customer_id, ds, y,
         row_number() OVER (PARTITION BY customer_id ORDER BY ds) AS n_fwd,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY ds DESC) AS INTEGER) AS n_back
  FROM ({MONTHLY_SALES_BY_CUSTOMER_SQL})
) WHERE n_fwd > 12
"""


def build_features_sql(series_sql: str, keys: list[str]) -> str:
    """SQL text: the monthly feature table with split, over a series query."""
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    key_cols = "".join(f"{k}, " for k in keys)
    w = f"({part}ORDER BY ds)"
    return f"""
WITH f AS (
  SELECT {key_cols}ds, y,
         lag(y, 1) OVER {w} AS lag_1_month_sales, lag(y, 3) OVER {w} AS lag_3_month_sales,
         lag(y, 6) OVER {w} AS lag_6_month_sales, lag(y, 12) OVER {w} AS lag_12_month_sales,
         {_rolling(3, 'avg', w)} AS rolling_mean_3_month,
         {_rolling(3, 'stddev_samp', w)} AS rolling_std_3_month,
         {_rolling(6, 'avg', w)} AS rolling_mean_6_month,
         {_rolling(6, 'stddev_samp', w)} AS rolling_std_6_month
  FROM ({series_sql})
),
kept AS (
  SELECT * FROM f WHERE lag_12_month_sales IS NOT NULL AND rolling_std_6_month IS NOT NULL
)
SELECT {key_cols}ds AS order_date, y AS total_monthly_sales,
       CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month,
       CAST(quarter(ds) AS INTEGER) AS quarter, strftime(ds, '%B') AS month_name,
       CAST(day(ds) AS INTEGER) AS day_of_month,
       lag_1_month_sales, lag_3_month_sales, lag_6_month_sales, lag_12_month_sales,
       rolling_mean_3_month, rolling_std_3_month, rolling_mean_6_month, rolling_std_6_month,
       CASE WHEN row_number() OVER ({part}ORDER BY ds DESC) <= 12 THEN 'test' ELSE 'train' END
         AS split
FROM kept
"""


BUILD_MONTHLY_FEATURES_SQL = build_features_sql(MONTHLY_SALES_TOTAL_SQL, [])
BUILD_FEATURES_BY_SUB_CATEGORY_SQL = build_features_sql(
    MONTHLY_SALES_BY_SUB_CATEGORY_SQL, ["sub_category"]
)
BUILD_FEATURES_BY_CUSTOMER_SQL = build_features_sql(MONTHLY_SALES_BY_CUSTOMER_SQL, ["customer_id"])


def _cutoff_facts(cutoff: str | None) -> str:
    if cutoff is None:
        return CURRENT_FACTS_SQL
    return CURRENT_FACTS_SQL.replace(
        "FROM order_lines l", f"FROM (SELECT * FROM order_lines WHERE loaded_at < TIMESTAMP '{cutoff}') l"
    )


LATE_LINE_RESTATEMENT_SQL = f"""
WITH b AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS ds, sum(sales) AS total, count(*) AS lines
  FROM ({_cutoff_facts('2019-01-01 00:00:00')}) GROUP BY 1
),
a AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS ds, sum(sales) AS total, count(*) AS lines
  FROM ({_cutoff_facts(None)}) GROUP BY 1
)
SELECT ds, coalesce(b.total, 0.0) AS total_before, coalesce(a.total, 0.0) AS total_after,
       coalesce(a.total, 0.0) - coalesce(b.total, 0.0) AS change,
       coalesce(b.lines, 0) AS lines_before, coalesce(a.lines, 0) AS lines_after
FROM a FULL OUTER JOIN b USING (ds)
WHERE abs(coalesce(a.total, 0.0) - coalesce(b.total, 0.0)) > 1e-6
   OR coalesce(a.lines, 0) <> coalesce(b.lines, 0)
"""

MONTHLY_SALES_BY_MARKET_SQL = monthly_series_sql({"market": key_sql("market")})

YOY_CHANGE_DRIVERS_SQL = f"""
WITH total AS ({MONTHLY_SALES_TOTAL_SQL}),
totals AS (
  SELECT t.ds, t.y - p.y AS total_change
  FROM total t JOIN total p ON p.ds = t.ds - INTERVAL 12 MONTH
),
monthly AS (
  SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS ds, sum(sales) AS y
  FROM ({CURRENT_FACTS_SQL}) GROUP BY ALL
),
sides AS (
  SELECT product_id, ds, y, 0.0 AS prior FROM monthly
  UNION ALL
  SELECT product_id, CAST(ds + INTERVAL 12 MONTH AS DATE), 0.0, y FROM monthly
),
changes AS (
  SELECT ds, product_id, sum(y) AS y, sum(prior) AS y_prior_year, sum(y) - sum(prior) AS change
  FROM sides GROUP BY ds, product_id
)
SELECT ds,
       CAST(row_number() OVER (PARTITION BY ds ORDER BY abs(round(change, 6)) DESC,
                               product_id ASC NULLS FIRST) AS INTEGER) AS rank,
       product_id, y, y_prior_year, change, total_change,
       CASE WHEN round(total_change, 6) <> 0 THEN change / total_change END AS share
FROM changes JOIN totals USING (ds)
WHERE round(change, 6) <> 0
QUALIFY rank <= 10
"""
