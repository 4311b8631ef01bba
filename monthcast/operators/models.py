"""The model table: current models, checks, scoring calendar, scores, intervals.

A fitted model is one row of coefficients per series (see
:data:`MODEL_SCHEMA`). Scoring never joins models to data: each model row
explodes into its own monthly calendar and evaluates the model terms as column
expressions (:mod:`monthcast.functions.terms`), so the work is spread over
models and stays in the JVM.

Prediction intervals past the training end are the exact quantiles of the
simulated trend-change law, computed per model by numerical inversion of its
characteristic function; nothing is multiplied by a number of draws.
"""

from __future__ import annotations

import sys
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from monthcast.functions.calendar import calendar_parts, epoch_days, month_seq, months_between_starts
from monthcast.functions.parsing import series_key
from monthcast.operators.parallel import spread_by_series
from monthcast.functions.terms import (
    piecewise_trend,
    regressor_effect,
    scaled_time,
    yearly_effect,
)

# Python workers receive this module's functions by value, so the per-series
# work runs even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES = ("series_level", "series_value")

MODEL_SCHEMA = (
    "model_id bigint, series_level string, series_value string, fitted_at timestamp_ntz, "
    "status string, n_train int, train_start date, train_end date, y_scale double, "
    "m double, k double, sigma double, changepoints array<double>, delta array<double>, "
    "period double, fourier_order int, beta_season array<double>, regressors array<string>, "
    "reg_mean array<double>, reg_std array<double>, beta_reg array<double>, "
    "changepoint_prior double, interval_width double"
)

MODEL_COLUMNS = tuple(part.strip().split(" ")[0] for part in MODEL_SCHEMA.split(", "))


def current_models(models: DataFrame, keys=SERIES) -> DataFrame:
    """Each series' current fit: latest ``fitted_at``, ties to greater model_id."""
    newest = Window.partitionBy(*keys).orderBy(F.col("fitted_at").desc(), F.col("model_id").desc())
    return models.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r")


def _ascending_unit(arr: Column) -> Column:
    inside = F.forall(arr, lambda x: (x >= 0) & (x <= 1))
    ordered = F.forall(
        F.sequence(F.lit(2), F.greatest(F.size(arr), F.lit(2))),
        lambda i: (F.size(arr) < i) | (F.element_at(arr, i - 1) <= F.element_at(arr, i)),
    )
    return inside & ordered


def validate_models(models: DataFrame) -> DataFrame:
    """Named consistency problems of every stored model row."""
    ok = F.col("status") == "ok"
    months = months_between_starts(F.col("train_start"), F.col("train_end")) + 1
    checks = [
        ("status", F.col("status").isin("ok", "too_short")),
        ("train_window", (F.col("train_start") <= F.col("train_end")) & (F.col("n_train") == months)),
        ("coefficients", ~ok | (
            F.col("y_scale").isNotNull() & F.col("m").isNotNull() & F.col("k").isNotNull()
            & F.col("sigma").isNotNull() & (F.col("sigma") > 0)
        )),
        ("changepoints", ~ok | (
            (F.size("delta") == F.size("changepoints")) & _ascending_unit(F.col("changepoints"))
        )),
        ("season_length", ~ok | (
            F.col("period").isNotNull() & (F.col("period") > 0)
            & (F.size("beta_season") == 2 * F.col("fourier_order"))
        )),
        ("regressor_lengths", ~ok | (
            (F.size("regressors") == F.size("reg_mean"))
            & (F.size("regressors") == F.size("reg_std"))
            & (F.size("regressors") == F.size("beta_reg"))
        )),
    ]
    flagged = F.array(
        *[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    )
    problems = F.filter(flagged, lambda p: p.isNotNull())
    return models.select("model_id", (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


def future_frame(models: DataFrame, periods: int = 24, keys=SERIES) -> DataFrame:
    """Monthly scoring calendar of each 'ok' model, with calendar regressors.

    Training months plus ``periods`` months past the training end; every model
    column rides along so scoring needs no join.
    """
    ok = models.where(F.col("status") == "ok")
    cal = ok.withColumn(
        "ds", F.explode(month_seq(F.col("train_start"), F.add_months(F.col("train_end"), periods)))
    )
    return cal.withColumns(calendar_parts("ds")).withColumn(
        "is_future", F.col("ds") > F.col("train_end")
    )


def score(frame: DataFrame) -> DataFrame:
    """Add ``t``, ``trend``, ``yearly``, ``reg_effect`` and ``yhat`` to calendar rows."""
    d = epoch_days("ds")
    t = scaled_time(d, "train_start", "train_end")
    regs = {name: F.col(name) for name in ("year", "month", "quarter")}
    scored = frame.withColumn("t", t).withColumns(
        {
            "trend": F.col("y_scale") * piecewise_trend(F.col("t")),
            "yearly": yearly_effect(d),
            "reg_effect": regressor_effect(regs),
        }
    )
    return scored.withColumn(
        "yhat", F.col("trend") * (1 + F.col("yearly") + F.col("reg_effect"))
    )


@pandas_udf(DoubleType())
def normal_quantile(p: pd.Series) -> pd.Series:
    """Standard normal quantile, exact to double precision (one call per model)."""
    dist = NormalDist()
    return p.map(lambda v: dist.inv_cdf(v) if v is not None and 0 < v < 1 else None)


def symmetric_quantile(weights: np.ndarray, probs: np.ndarray, scale: float, sigma: float,
                       level: float) -> float:
    """Half-width q with P(|X| <= q) = level, for X = sum_i w_i c_i + sigma Z.

    Each c_i is 0 with probability 1 - p_i and Laplace(0, scale) otherwise;
    Z is standard normal; all are independent, so X is symmetric and its
    characteristic function is the product
    exp(-sigma^2 s^2 / 2) prod_i (1 - p_i + p_i / (1 + scale^2 w_i^2 s^2)).
    With probability prod_i (1 - p_i) nothing changes and X is exactly normal.
    That part is kept out of the integral, so the grid follows the size of
    the changes however small sigma is. The distribution function comes from the Gil-Pelaez inversion integral
    (Simpson's rule on a grid fine enough for the oscillation at q), and
    Newton steps inside a bisection bracket solve F(q) = (1 + level) / 2.
    """
    z = NormalDist().inv_cdf((1.0 + level) / 2.0)
    keep = (probs > 0) & (np.abs(weights) > 0)
    w, p = np.abs(weights[keep]), probs[keep]
    if scale <= 0 or len(w) == 0:
        return z * sigma
    var = sigma**2 + float(np.sum(p * 2.0 * scale**2 * w**2))
    sd = math.sqrt(var)
    still = float(np.prod(1.0 - p))
    # what smooths the part with changes: noise far below their size is not resolved
    sig = max(sigma, 0.005 * sd)
    q_max = 12.0 * sd
    s_max = 9.0 / sig
    step = 2.0 * math.pi / (32.0 * q_max)
    n = max(math.ceil(s_max / step), 2000)
    n += n % 2
    s = np.linspace(0.0, s_max, n + 1)
    phi = np.ones(n + 1)
    for wi, pi in zip(w, p):
        phi *= 1.0 - pi + pi / (1.0 + (scale * wi * s) ** 2)
    phi = (phi - still) * np.exp(-0.5 * (sig * s) ** 2)
    coef = np.ones(n + 1)
    coef[1:-1:2], coef[2:-1:2] = 4.0, 2.0
    kernel = phi * coef * (s_max / n) / 3.0 / math.pi
    target = (1.0 + level) / 2.0
    noise = NormalDist(0.0, max(sigma, 1e-12 * sd))

    def cdf(q):
        return still * noise.cdf(q) + 0.5 * (1.0 - still) + float(np.sum(kernel * q * np.sinc(s * q / math.pi)))

    def pdf(q):
        return still * noise.pdf(q) + float(np.sum(kernel * np.cos(s * q)))

    lo, hi = 0.0, q_max
    q = min(max(z * sd, 1e-12), q_max)
    for _ in range(100):
        fq = cdf(q) - target
        if abs(fq) < 1e-12:
            break
        if fq > 0:
            hi = q
        else:
            lo = q
        dens = pdf(q)
        nxt = q - fq / dens if dens > 0 else (lo + hi) / 2.0
        if not (lo < nxt < hi):
            nxt = (lo + hi) / 2.0
        if abs(nxt - q) <= 1e-12 * max(1.0, q):
            q = nxt
            break
        q = nxt
    return q


HALF_WIDTH_SCHEMA = "ds date, half_width double"


def _future_half_widths(pdf: pd.DataFrame) -> pd.DataFrame:
    """Exact interval half-widths of one model's months after its training end.

    A model whose settings cannot give a width (a missing or non-finite
    sigma, scale, width or term) gets null widths instead of failing the job.
    """
    pdf = pdf.sort_values("ds")
    try:
        return _half_widths(pdf)
    except (TypeError, ValueError, ZeroDivisionError, OverflowError):
        return pd.DataFrame({"ds": pdf["ds"].to_numpy(), "half_width": [None] * len(pdf)})


def _half_widths(pdf: pd.DataFrame) -> pd.DataFrame:
    first = pdf.iloc[0]
    needed = [first["y_scale"], first["sigma"], first["interval_width"], first["_jump_scale"]]
    values = [float(v) for v in needed] + pdf["t"].astype(float).tolist() + pdf["_factor"].astype(float).tolist()
    if not all(math.isfinite(v) for v in values) or not 0 < float(first["interval_width"]) < 1:
        raise ValueError("model settings cannot give an interval")
    t = pdf["t"].to_numpy(float)
    t_prev = np.concatenate([[1.0], t[:-1]])
    probs = np.minimum(1.0, float(first["_n_cp"]) * (t - t_prev))
    out = []
    for j in range(len(t)):
        weights = float(first["y_scale"]) * float(pdf["_factor"].iloc[j]) * (t[j] - t[: j + 1])
        out.append(
            symmetric_quantile(
                weights, probs[: j + 1], float(first["_jump_scale"]),
                float(first["y_scale"]) * float(first["sigma"]), float(first["interval_width"]),
            )
        )
    return pd.DataFrame({"ds": pdf["ds"].to_numpy(), "half_width": out})


def _change_law() -> list[Column]:
    """How much a trend change counts in a month, how often changes come, and their mean size."""
    mean_abs_delta = F.when(
        F.coalesce(F.size("delta"), F.lit(0)) > 0,
        F.aggregate("delta", F.lit(0.0), lambda acc, x: acc + F.coalesce(F.abs(x), F.lit(0.0)))
        / F.size("delta"),
    ).otherwise(F.lit(0.0))
    return [
        (1 + F.col("yearly") + F.col("reg_effect")).alias("_factor"),
        F.coalesce(F.size("changepoints"), F.lit(0)).cast("double").alias("_n_cp"),
        mean_abs_delta.alias("_jump_scale"),
    ]


def prediction_intervals(
    models: DataFrame,
    periods: int = 24,
    keys=SERIES,
) -> DataFrame:
    """Scores with ``yhat_lower`` and ``yhat_upper`` at each model's width.

    Up to the training end the predictive law is Normal(yhat, (sigma
    y_scale)^2), so the bounds are ``yhat -/+ z sigma y_scale``. After it,
    each future month adds a slope change with probability ``min(1, S dt)``
    (S changepoints, dt the month's step in t) of size Laplace(0, mean
    |delta|); the changes accumulate into the trend, which is multiplied by
    (1 + yearly + reg_effect), and the observation noise is added. The bounds
    are the exact quantiles of that law (see :func:`symmetric_quantile`),
    computed per model in one grouped pass over its future months; no paths
    are materialized, so the cost does not grow with a number of draws.
    """
    ok = models.where(F.col("status") == "ok")
    ok = ok.withColumn("_z", normal_quantile((1 + F.col("interval_width")) / 2))
    scored = score(future_frame(ok, periods, keys))
    noise = F.col("_z") * F.col("sigma") * F.col("y_scale")
    past = scored.withColumns(
        {
            "yhat_lower": F.when(~F.col("is_future"), F.col("yhat") - noise),
            "yhat_upper": F.when(~F.col("is_future"), F.col("yhat") + noise),
        }
    )
    future = scored.where("is_future").select(
        *keys, "ds", "t", "y_scale", "sigma", "interval_width",
        *_change_law(),
    )
    key_types = {f.name: f.dataType.simpleString() for f in future.schema.fields if f.name in keys}
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + [HALF_WIDTH_SCHEMA])

    def per_model(pdf: pd.DataFrame) -> pd.DataFrame:
        out = _future_half_widths(pdf)
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[*keys, "ds", "half_width"]]

    widths = spread_by_series(future, keys).groupBy(*keys).applyInPandas(per_model, schema).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("ds").alias("_ds"), "half_width"
    )
    cond = [past[k].eqNullSafe(widths[f"_k_{k}"]) for k in keys] + [past["ds"] == widths["_ds"]]
    joined = past.join(widths, cond, "left")
    return joined.withColumns(
        {
            "yhat_lower": F.coalesce(F.col("yhat_lower"), F.col("yhat") - F.col("half_width")),
            "yhat_upper": F.coalesce(F.col("yhat_upper"), F.col("yhat") + F.col("half_width")),
        }
    ).drop(*[f"_k_{k}" for k in keys], "_ds", "half_width", "_z")


def _summed_half_width(month: pd.DataFrame, width: float) -> float:
    """Half-width of the interval of a sum of independent series in one month.

    The characteristic function of a sum is the product of those of its
    parts, so all series' possible changes go into one law, each weighed by
    its own size, and the noise adds up in squares.
    """
    weights, probs = [np.zeros(0)], [np.zeros(0)]
    for row in month[month["is_future"]].itertuples(index=False):
        t = np.asarray(row.times, float)
        weights.append(row.y_scale * row.factor * row.jump_scale * (t[-1] - t))
        probs.append(np.minimum(1.0, row.n_cp * np.diff(t, prepend=1.0)))
    sigma = math.sqrt(((month["sigma"] * month["y_scale"]) ** 2).sum())
    return symmetric_quantile(np.concatenate(weights), np.concatenate(probs), 1.0, sigma, width)


def summed_intervals(models: DataFrame, by: str = "series_level", periods: int = 24, width: float = 0.95,
                     keys=SERIES) -> DataFrame:
    """Bounds for the sum of all series' sales, for each ``by`` and month.

    Series vary independently, each by its own law (see
    :func:`prediction_intervals`); adding their single bounds would overstate
    the spread of the sum. Months of a series without a forecast or noise
    scale are left out. A task holds one month: one row for each series.
    Columns: ``by, ds, n_series, yhat, yhat_lower, yhat_upper``.
    """
    scored = score(future_frame(models, periods, keys)).where("yhat is not null and sigma is not null")
    so_far = Window.partitionBy(*keys, "is_future").orderBy("ds")
    factor, n_cp, jump_scale = _change_law()
    rows = scored.select(
        by, "ds", "yhat", "sigma", "y_scale", "is_future", factor.alias("factor"), n_cp.alias("n_cp"),
        jump_scale.alias("jump_scale"), F.collect_list("t").over(so_far).alias("times"),
    )

    def sum_up(month: pd.DataFrame) -> pd.DataFrame:
        total = float(month["yhat"].sum())
        half = _summed_half_width(month, width)
        row = [month[by].iloc[0], month["ds"].iloc[0], len(month), total, total - half, total + half]
        return pd.DataFrame([row], columns=[by, "ds", "n_series", "yhat", "yhat_lower", "yhat_upper"])

    schema = f"{by} {rows.schema[by].dataType.simpleString()}, ds date, n_series int, yhat double, yhat_lower double, yhat_upper double"
    return spread_by_series(rows, [by, "ds"]).groupBy(by, "ds").applyInPandas(sum_up, schema)


def actual_key(level: Column, value: Column) -> Column:
    """How a model's series value names its actual series at each level.

    Segment and sub-category series are keyed trimmed and lower-cased; other
    levels use the value as it is (null for the total).
    """
    return F.when(level.isin("segment", "sub_category"), series_key(value)).otherwise(value)


def level_actuals(facts: DataFrame, levels: dict[str, Column | None]) -> DataFrame:
    """Gap-free monthly actuals of several series levels from one pass.

    ``levels`` maps a level name to the key expression of its series (None for
    a single total). Each fact is expanded into one row per level before the
    map-side aggregation, so the facts are read and shuffled once for all
    levels together. Columns: ``series_level, key, ds, y, n_lines``.
    """
    from monthcast.operators.series import monthly_series

    tagged = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("series_level"),
                    (expr if expr is not None else F.lit(None).cast("string")).alias("key"),
                )
                for name, expr in levels.items()
            ]
        )
    )
    per_level = facts.select(tagged.alias("_lv"), "order_date", "sales").select(
        "_lv.series_level", "_lv.key", "order_date", "sales"
    )
    return monthly_series(per_level, "order_date", "sales", ["series_level", "key"])


def model_actuals(models: DataFrame, actuals: DataFrame, keys=SERIES) -> DataFrame:
    """Each model's actual monthly rows, labelled with the model's series."""
    m = models.select(*keys, actual_key(F.col("series_level"), F.col("series_value")).alias("_key"))
    cond = [m["series_level"] == actuals["series_level"], m["_key"].eqNullSafe(actuals["key"])]
    return m.join(actuals, cond).select(
        m["series_level"], m["series_value"], actuals["ds"], actuals["y"]
    )


def restrict_to_period(forecast: DataFrame, period: DataFrame, keys=SERIES) -> DataFrame:
    """Forecast rows whose series and month occur in ``period`` (a semi join)."""
    cond = [forecast[k].eqNullSafe(period[k]) for k in keys] + [forecast["ds"] == period["ds"]]
    return forecast.join(period, cond, "left_semi")


def holdout_metrics(
    models: DataFrame, scored: DataFrame, actuals: DataFrame, horizon: int = 12, keys=SERIES
) -> DataFrame:
    """MAE, MSE and RMSE of each model over the ``horizon`` months after training."""
    acts = model_actuals(models, actuals, keys)
    bounds = models.select(*keys, "model_id", "status", "train_end")
    cond = [acts[k].eqNullSafe(bounds[k]) for k in keys]
    hold = acts.join(bounds, cond).where(
        (acts["ds"] > F.col("train_end")) & (acts["ds"] <= F.add_months(F.col("train_end"), horizon))
    ).select(*[acts[k] for k in keys], "ds", "y")
    preds = scored.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col("ds").alias("_pds"), "yhat")
    pcond = [hold[k].eqNullSafe(preds[f"_p_{k}"]) for k in keys] + [hold["ds"] == preds["_pds"]]
    rows = hold.join(preds, pcond, "left")
    err = F.col("y") - F.col("yhat")
    per = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.count_if(F.col("yhat").isNull()).cast("int").alias("n_missing"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )
    out = bounds.join(per, [bounds[k].eqNullSafe(per[k]) for k in keys], "left")
    return out.select(
        *[bounds[k] for k in keys], "model_id", "status",
        F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_missing", F.lit(0)).alias("n_missing"),
        "mae", "mse", F.sqrt("mse").alias("rmse"),
    )


REPORT_COLUMNS = (
    "Date", "Forecasted_Sales", "Forecast_Lower_Bound", "Forecast_Upper_Bound", "Forecast_Trend",
    "Forecast_Yearly_Seasonality", "Actual_Sales", "Type",
)


def publish(forecast: DataFrame, actuals: DataFrame, keys=SERIES) -> DataFrame:
    """Full outer join of forecast rows and actual rows per series and month.

    ``forecast`` carries ``keys, ds, yhat, yhat_lower, yhat_upper, trend,
    yearly``; ``actuals`` carries ``keys, ds, y``. Warm-up months have no
    forecast and future months no actual; ``Type`` follows the actual.
    """
    f = forecast.select(
        *[F.col(k).alias(f"_f_{k}") for k in keys], F.col("ds").alias("_fds"),
        "yhat", "yhat_lower", "yhat_upper", "trend", "yearly",
    )
    a = actuals.select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col("ds").alias("_ads"), "y")
    cond = [f[f"_f_{k}"].eqNullSafe(a[f"_a_{k}"]) for k in keys] + [f["_fds"] == a["_ads"]]
    both = f.join(a, cond, "full_outer")
    key_cols = [
        F.when(F.col("_fds").isNotNull(), F.col(f"_f_{k}")).otherwise(F.col(f"_a_{k}")).alias(k)
        for k in keys
    ]
    return both.select(
        *key_cols,
        F.coalesce("_fds", "_ads").alias("Date"),
        F.col("yhat").alias("Forecasted_Sales"),
        F.col("yhat_lower").alias("Forecast_Lower_Bound"),
        F.col("yhat_upper").alias("Forecast_Upper_Bound"),
        F.col("trend").alias("Forecast_Trend"),
        F.col("yearly").alias("Forecast_Yearly_Seasonality"),
        F.col("y").alias("Actual_Sales"),
        F.when(F.col("y").isNull(), F.lit("Forecast")).otherwise(F.lit("Actual")).alias("Type"),
    )
