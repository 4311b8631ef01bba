"""Reference SQL (DuckDB dialect) for the report-history jobs."""

from __future__ import annotations

CURRENT_REPORT_SQL = """
SELECT series_level, series_value, run_id, published_at, Date, Forecasted_Sales,
       Forecast_Lower_Bound, Forecast_Upper_Bound, Forecast_Trend, Forecast_Yearly_Seasonality,
       Actual_Sales, CASE WHEN Actual_Sales IS NULL THEN 'Forecast' ELSE 'Actual' END AS Type
FROM (
  SELECT DISTINCT ON (series_level, series_value, Date) *
  FROM forecast_reports
  QUALIFY dense_rank() OVER (PARTITION BY series_level, series_value
                             ORDER BY published_at DESC, run_id DESC) = 1
)
"""

CURRENT_PUBLISHED_REPORT_SQL = CURRENT_REPORT_SQL

RELABEL_REPORT_TYPE_SQL = """
SELECT run_id, series_level, series_value, Date, Type AS stored_type,
       CASE WHEN Actual_Sales IS NULL THEN 'Forecast' ELSE 'Actual' END AS type_fixed,
       Type IS NULL OR Type <> (CASE WHEN Actual_Sales IS NULL THEN 'Forecast' ELSE 'Actual' END)
         AS mismatch
FROM forecast_reports
"""

RUN_OVER_RUN_FORECAST_CHANGE_SQL = """
WITH rows AS (
  SELECT DISTINCT series_level, series_value, Date, run_id, Forecasted_Sales
  FROM forecast_reports WHERE Forecasted_Sales IS NOT NULL
),
runs AS (
  SELECT series_level, series_value, run_id,
         lag(run_id) OVER (PARTITION BY series_level, series_value
                           ORDER BY published_at, run_id) AS prev_run_id
  FROM (SELECT DISTINCT series_level, series_value, run_id, published_at FROM forecast_reports)
)
SELECT c.series_level, c.series_value, c.Date, c.run_id, r.prev_run_id,
       c.Forecasted_Sales AS forecast, p.Forecasted_Sales AS prev_forecast,
       c.Forecasted_Sales - p.Forecasted_Sales AS change,
       CASE WHEN p.Forecasted_Sales <> 0
            THEN (c.Forecasted_Sales - p.Forecasted_Sales) / p.Forecasted_Sales END AS rel_change
FROM rows c
JOIN runs r ON c.series_level IS NOT DISTINCT FROM r.series_level
           AND c.series_value IS NOT DISTINCT FROM r.series_value AND c.run_id = r.run_id
JOIN rows p ON p.series_level IS NOT DISTINCT FROM c.series_level
           AND p.series_value IS NOT DISTINCT FROM c.series_value
           AND p.Date = c.Date AND p.run_id = r.prev_run_id
"""

_CUR = f"({CURRENT_REPORT_SQL})"
_LAST = f"""(SELECT *, max(CASE WHEN Actual_Sales IS NOT NULL THEN Date END)
              OVER (PARTITION BY series_level, series_value) AS L FROM {_CUR})"""

TOTAL_ACTUAL_SQL = f"""
SELECT series_level, series_value, sum(Actual_Sales) AS total_actual FROM {_CUR} GROUP BY ALL
"""

TOTAL_FORECAST_SQL = f"""
SELECT series_level, series_value, sum(Forecasted_Sales) AS total_forecast FROM {_CUR} GROUP BY ALL
"""

AVG_MONTHLY_FORECAST_SQL = f"""
SELECT series_level, series_value, avg(Forecasted_Sales) AS avg_forecast,
       CAST(count(*) AS INTEGER) AS n_months
FROM {_CUR} WHERE Forecasted_Sales IS NOT NULL GROUP BY ALL
"""

NEXT_MONTH_FORECAST_SQL = f"""
SELECT series_level, series_value, max(L) AS last_actual,
       CAST(max(L) + INTERVAL 1 MONTH AS DATE) AS next_month,
       max(CASE WHEN Date = CAST(L + INTERVAL 1 MONTH AS DATE) THEN Forecasted_Sales END)
         AS next_forecast
FROM {_LAST} WHERE L IS NOT NULL GROUP BY ALL
"""

YOY_GROWTH_FORECAST_SQL = f"""
SELECT *, CASE WHEN next_12 IS NOT NULL AND last_12 IS NOT NULL AND last_12 <> 0
               THEN next_12 / last_12 - 1 END AS growth
FROM (
  SELECT series_level, series_value, max(L) AS last_actual,
         sum(CASE WHEN Date > L AND Date <= L + INTERVAL 12 MONTH THEN Forecasted_Sales END)
           AS next_12,
         sum(CASE WHEN Date >= L - INTERVAL 11 MONTH AND Date <= L THEN Actual_Sales END)
           AS last_12
  FROM {_LAST} WHERE L IS NOT NULL GROUP BY ALL
)
"""

MONTHLY_PERFORMANCE_SQL = f"""
SELECT series_level, Date, Type, sum(Actual_Sales) AS actual_sales,
       sum(Forecasted_Sales) AS forecasted_sales, count(*) AS n_series
FROM {_CUR} GROUP BY ALL
"""

TREND_SEASONALITY_VIEW_SQL = f"""
SELECT series_level, series_value, Date, Forecast_Trend, Forecast_Yearly_Seasonality,
       seasonal_swing
FROM (
  SELECT *, max(Forecast_Yearly_Seasonality) OVER s - min(Forecast_Yearly_Seasonality) OVER s
           AS seasonal_swing
  FROM {_CUR} WINDOW s AS (PARTITION BY series_level, series_value)
) WHERE Forecast_Trend IS NOT NULL
"""

CONFIDENCE_BAND_VIEW_SQL = f"""
SELECT series_level, series_value, Date, Forecasted_Sales, Forecast_Lower_Bound,
       Forecast_Upper_Bound, Forecast_Upper_Bound - Forecast_Lower_Bound AS band_width,
       Actual_Sales IS NULL AS is_future
FROM {_CUR} WHERE Forecasted_Sales IS NOT NULL
"""

MONTHLY_SALES_BY_YEAR_SQL = f"""
SELECT series_level, series_value, CAST(month(Date) AS INTEGER) AS month,
""" + ",\n".join(
    f"       sum(CASE WHEN year(Date) = {y} THEN Forecasted_Sales END) AS y{y}"
    for y in range(2014, 2021)
) + f"""
FROM {_CUR} GROUP BY ALL
"""

MONTH_OF_YEAR_SHARE_SQL = f"""
SELECT series_level, series_value, month, coalesce(s, 0.0) AS month_actual,
       CASE WHEN sum(s) OVER (PARTITION BY series_level, series_value) <> 0
            THEN coalesce(s, 0.0) / sum(s) OVER (PARTITION BY series_level, series_value) END
         AS share
FROM (
  SELECT series_level, series_value, CAST(month(Date) AS INTEGER) AS month, sum(Actual_Sales) AS s
  FROM {_CUR} GROUP BY ALL
)
"""

SALES_TO_FORECAST_VARIANCE_SQL = f"""
SELECT series_level, series_value,
       coalesce(sum(Actual_Sales), 0.0) - coalesce(sum(Forecasted_Sales), 0.0) AS variance,
       sum(CASE WHEN Actual_Sales IS NOT NULL AND Forecasted_Sales IS NOT NULL
                THEN Actual_Sales - Forecasted_Sales END) AS aligned_variance,
       CAST(count(*) FILTER (WHERE Actual_Sales IS NOT NULL AND Forecasted_Sales IS NOT NULL)
            AS INTEGER) AS n_aligned
FROM {_CUR} GROUP BY ALL
"""

MONTHLY_VARIANCE_SQL = f"""
SELECT series_level, series_value, Date, Actual_Sales AS actual, Forecasted_Sales AS forecast,
       Actual_Sales - Forecasted_Sales AS variance,
       CAST(row_number() OVER (PARTITION BY series_level, series_value
                               ORDER BY abs(Actual_Sales - Forecasted_Sales) DESC, Date) AS INTEGER)
         AS rank
FROM {_CUR} WHERE Actual_Sales IS NOT NULL AND Forecasted_Sales IS NOT NULL
"""

HOLDOUT_METRICS_FROM_REPORTS_SQL = f"""
SELECT series_level, series_value, last_actual, n, mae, mse, sqrt(mse) AS rmse FROM (
  SELECT series_level, series_value, max(L) AS last_actual,
         CAST(count(e) AS INTEGER) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse
  FROM (
    SELECT *, CASE WHEN Date >= L - INTERVAL 11 MONTH AND Date <= L
                        AND Actual_Sales IS NOT NULL AND Forecasted_Sales IS NOT NULL
                   THEN Actual_Sales - Forecasted_Sales END AS e
    FROM {_LAST} WHERE L IS NOT NULL
  ) GROUP BY ALL
)
"""

FORECAST_ACCURACY_RANKING_SQL = f"""
SELECT series_level, series_value, rmse,
       CAST(row_number() OVER (PARTITION BY series_level
                               ORDER BY rmse, series_value NULLS FIRST) AS INTEGER) AS rank,
       CASE WHEN sum(rmse) OVER (PARTITION BY series_level) <> 0
            THEN rmse / sum(rmse) OVER (PARTITION BY series_level) END AS share_of_level
FROM ({HOLDOUT_METRICS_FROM_REPORTS_SQL}) WHERE rmse IS NOT NULL
"""

FORECAST_ACCURACY_BY_LEAD_SQL = f"""
WITH rows AS (
  SELECT DISTINCT ON (series_level, series_value, run_id, Date) * FROM forecast_reports
),
known AS (
  SELECT series_level, series_value, run_id, max(Date) AS known_to
  FROM rows WHERE Actual_Sales IS NOT NULL GROUP BY ALL
),
outcomes AS (
  SELECT r.series_level, r.series_value, c.Actual_Sales AS a, r.Forecasted_Sales AS f,
         r.Forecast_Lower_Bound AS low, r.Forecast_Upper_Bound AS high,
         CAST(date_diff('month', k.known_to, r.Date) AS INTEGER) AS lead
  FROM rows r
  JOIN known k ON r.series_level = k.series_level AND r.run_id = k.run_id
    AND r.series_value IS NOT DISTINCT FROM k.series_value AND r.Date > k.known_to
  JOIN ({CURRENT_REPORT_SQL}) c ON r.series_level = c.series_level AND r.Date = c.Date
    AND r.series_value IS NOT DISTINCT FROM c.series_value
  WHERE r.Forecasted_Sales IS NOT NULL AND c.Actual_Sales IS NOT NULL
)
SELECT series_level, series_value, lead, count(*) AS n, avg(abs(a - f)) AS mae, avg(a - f) AS bias,
       count(low + high) AS n_bounds, count(*) FILTER (WHERE a BETWEEN low AND high) AS n_inside,
       n_inside / nullif(n_bounds, 0) AS coverage
FROM outcomes GROUP BY series_level, series_value, lead
"""
