"""Reference SQL (DuckDB dialect) for the jobs over stored models.

Scoring is checked against the stored coefficients in ``forecast_models``,
so nothing here depends on a fit.
"""

from __future__ import annotations

from monthcast.plans.series_sql import (
    BUILD_FEATURES_BY_SUB_CATEGORY_SQL,
    MONTHLY_SALES_BY_SEGMENT_SQL,
    MONTHLY_SALES_BY_SUB_CATEGORY_SQL,
    MONTHLY_SALES_TOTAL_SQL,
)

LOAD_CURRENT_MODELS_SQL = """
SELECT * FROM forecast_models
QUALIFY row_number() OVER (PARTITION BY series_level, series_value
                           ORDER BY fitted_at DESC, model_id DESC) = 1
"""

VALIDATE_STORED_MODELS_SQL = """
WITH checks AS (
  SELECT model_id, [
    CASE WHEN coalesce(status IN ('ok', 'too_short'), false) THEN NULL ELSE 'status' END,
    CASE WHEN coalesce(train_start <= train_end AND n_train =
           (year(train_end) - year(train_start)) * 12 + month(train_end) - month(train_start) + 1,
           false) THEN NULL ELSE 'train_window' END,
    CASE WHEN coalesce(status <> 'ok' OR (y_scale IS NOT NULL AND m IS NOT NULL AND k IS NOT NULL
           AND sigma IS NOT NULL AND sigma > 0), false) THEN NULL ELSE 'coefficients' END,
    CASE WHEN coalesce(status <> 'ok' OR (len(delta) = len(changepoints)
           AND list_bool_and(list_transform(changepoints, lambda x: x >= 0 AND x <= 1))
           AND changepoints = list_sort(changepoints)), false)
         THEN NULL ELSE 'changepoints' END,
    CASE WHEN coalesce(status <> 'ok' OR (period > 0 AND len(beta_season) = 2 * fourier_order), false)
         THEN NULL ELSE 'season_length' END,
    CASE WHEN coalesce(status <> 'ok' OR (len(regressors) = len(reg_mean)
           AND len(regressors) = len(reg_std) AND len(regressors) = len(beta_reg)), false)
         THEN NULL ELSE 'regressor_lengths' END
  ] AS flags
  FROM forecast_models
)
SELECT model_id, len(list_filter(flags, lambda x: x IS NOT NULL)) = 0 AS valid,
       list_filter(flags, lambda x: x IS NOT NULL) AS problems
FROM checks
"""


def calendar_sql(periods: int) -> str:
    """SQL text: each current 'ok' model exploded over its scoring calendar."""
    return f"""
SELECT *, CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month,
       CAST(quarter(ds) AS INTEGER) AS quarter, ds > train_end AS is_future
FROM (
  SELECT *, CAST(unnest(generate_series(train_start, train_end + INTERVAL {periods} MONTH,
                                        INTERVAL 1 MONTH)) AS DATE) AS ds
  FROM ({LOAD_CURRENT_MODELS_SQL}) WHERE status = 'ok'
)
"""


FUTURE_FRAME_SQL = f"""
SELECT series_level, series_value, ds, year, month, quarter, is_future FROM ({calendar_sql(24)})
"""


def scored_sql(periods: int) -> str:
    """SQL text: the model terms and point forecast of every calendar row."""
    return f"""
WITH cal AS (
  SELECT *, CAST(ds - DATE '1970-01-01' AS DOUBLE) AS d,
         CAST(ds - train_start AS DOUBLE) / CAST(train_end - train_start AS DOUBLE) AS t
  FROM ({calendar_sql(periods)})
),
terms AS (
  SELECT *,
    y_scale * (m + k * t + coalesce(list_sum(list_transform(range(1, len(delta) + 1),
        lambda j: delta[j] * greatest(t - changepoints[j], 0))), 0)) AS trend,
    coalesce(list_sum(list_transform(range(1, fourier_order + 1),
        lambda i: beta_season[2 * i - 1] * sin(2 * pi() * i * d / period)
                + beta_season[2 * i] * cos(2 * pi() * i * d / period))), 0) AS yearly,
    coalesce(list_sum(list_transform(range(1, len(regressors) + 1),
        lambda j: CASE WHEN reg_std[j] IS NULL OR reg_std[j] = 0 THEN 0
                       ELSE beta_reg[j] * ((CASE regressors[j] WHEN 'year' THEN year
                                            WHEN 'month' THEN month WHEN 'quarter' THEN quarter END)
                                           - reg_mean[j]) / reg_std[j] END)), 0) AS reg_effect
  FROM cal
)
SELECT *, trend * (1 + yearly + reg_effect) AS yhat FROM terms
"""


SCORE_STORED_MODELS_SQL = f"""
SELECT series_level, series_value, model_id, ds, t, trend, yearly, reg_effect, yhat
FROM ({scored_sql(24)})
"""

LEVEL_ACTUALS_SQL = f"""
SELECT 'total' AS series_level, CAST(NULL AS VARCHAR) AS key, ds, y FROM ({MONTHLY_SALES_TOTAL_SQL})
UNION ALL
SELECT 'segment', segment, ds, y FROM ({MONTHLY_SALES_BY_SEGMENT_SQL})
UNION ALL
SELECT 'sub_category', sub_category, ds, y FROM ({MONTHLY_SALES_BY_SUB_CATEGORY_SQL})
"""

HOLDOUT_METRICS_STORED_MODELS_SQL = f"""
WITH models AS ({LOAD_CURRENT_MODELS_SQL}),
acts AS ({LEVEL_ACTUALS_SQL}),
hold AS (
  SELECT mo.series_level, mo.series_value, a.ds, a.y
  FROM models mo JOIN acts a
    ON a.series_level = mo.series_level
   AND a.key IS NOT DISTINCT FROM (CASE WHEN mo.series_level IN ('segment', 'sub_category')
                                        THEN lower(regexp_replace(mo.series_value, '^\\s+|\\s+$', '', 'g'))
                                        ELSE mo.series_value END)
  WHERE a.ds > mo.train_end AND a.ds <= mo.train_end + INTERVAL 12 MONTH
),
rows AS (
  SELECT h.*, s.yhat FROM hold h LEFT JOIN ({scored_sql(12)}) s
    ON s.series_level = h.series_level AND s.series_value IS NOT DISTINCT FROM h.series_value
   AND s.ds = h.ds
),
per AS (
  SELECT series_level, series_value, CAST(count(*) AS INTEGER) AS n,
         CAST(count(*) FILTER (WHERE yhat IS NULL) AS INTEGER) AS n_missing,
         avg(abs(y - yhat)) AS mae, avg((y - yhat) * (y - yhat)) AS mse
  FROM rows GROUP BY ALL
)
SELECT mo.series_level, mo.series_value, mo.model_id, mo.status,
       coalesce(p.n, 0) AS n, coalesce(p.n_missing, 0) AS n_missing, p.mae, p.mse,
       sqrt(p.mse) AS rmse
FROM models mo LEFT JOIN per p
  ON p.series_level = mo.series_level AND p.series_value IS NOT DISTINCT FROM mo.series_value
"""

FORECAST_OVERLAY_SQL = f"""
WITH model AS (SELECT * FROM ({LOAD_CURRENT_MODELS_SQL}) WHERE series_level = 'total'),
scored AS (SELECT ds, yhat, trend, yearly FROM ({scored_sql(12)}) WHERE series_level = 'total'),
acts AS (SELECT ds, y FROM ({MONTHLY_SALES_TOTAL_SQL})),
both_ AS (
  SELECT coalesce(s.ds, a.ds) AS ds, a.y, s.yhat, s.trend, s.yearly
  FROM scored s FULL OUTER JOIN acts a ON s.ds = a.ds
)
SELECT b.ds, b.y, b.yhat, b.trend, b.yearly,
       CASE WHEN b.ds >= m.train_start AND b.ds <= m.train_end THEN 'train'
            WHEN b.ds > m.train_end AND b.ds <= m.train_end + INTERVAL 12 MONTH THEN 'test'
            ELSE 'other' END AS role
FROM both_ b LEFT JOIN model m ON true
"""

_SUB_CATEGORY_FEATURES = f"({BUILD_FEATURES_BY_SUB_CATEGORY_SQL})"

TREND_CHANGEPOINTS_SQL = f"""
WITH per AS (
  SELECT sub_category, list(order_date ORDER BY order_date) AS dates
  FROM {_SUB_CATEGORY_FEATURES} WHERE split = 'train' GROUP BY ALL
),
calc AS (
  SELECT sub_category, dates, len(dates) AS n,
         CAST(floor(0.8 * len(dates)) AS INTEGER) AS h,
         least(25, CAST(floor(0.8 * len(dates)) AS INTEGER) - 1) AS s
  FROM per
)
SELECT sub_category, CAST(n AS INTEGER) AS n_train,
       CASE WHEN s >= 1 THEN list_transform(range(1, s + 1), lambda j:
              CAST(dates[CAST(round_even(j * (h - 1) / s, 0) AS INTEGER) + 1] - dates[1] AS DOUBLE)
              / CAST(dates[n] - dates[1] AS DOUBLE))
            ELSE CAST([] AS DOUBLE[]) END AS changepoints
FROM calc
"""

STANDARDIZE_REGRESSORS_SQL = f"""
WITH f AS (SELECT * FROM {_SUB_CATEGORY_FEATURES}),
st AS (
  SELECT sub_category,
         [avg(year), avg(month), avg(quarter)] AS reg_mean,
         [stddev_samp(year), stddev_samp(month), stddev_samp(quarter)] AS reg_std
  FROM f WHERE split = 'train' GROUP BY ALL
)
SELECT f.sub_category, f.order_date, st.reg_mean, st.reg_std,
       CASE WHEN st.reg_std[1] IS NULL OR st.reg_std[1] = 0 THEN 0.0
            ELSE (f.year - st.reg_mean[1]) / st.reg_std[1] END AS z_year,
       CASE WHEN st.reg_std[2] IS NULL OR st.reg_std[2] = 0 THEN 0.0
            ELSE (f.month - st.reg_mean[2]) / st.reg_std[2] END AS z_month,
       CASE WHEN st.reg_std[3] IS NULL OR st.reg_std[3] = 0 THEN 0.0
            ELSE (f.quarter - st.reg_mean[3]) / st.reg_std[3] END AS z_quarter
FROM f LEFT JOIN st ON f.sub_category IS NOT DISTINCT FROM st.sub_category
"""
