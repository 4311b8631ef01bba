"""Column expressions for the terms of the trend-and-seasonality model.

The model, per series (all arrays and settings come from its model row)::

    t        = (d - d0) / (d1 - d0)          d: days since 1970-01-01
    g(t)     = m + k t + sum_j delta_j max(t - s_j, 0)
    yearly   = sum_i a_i sin(2 pi i d / period) + b_i cos(2 pi i d / period)
    reg      = sum_r c_r (x_r - mean_r) / std_r  (0 where std is 0 or null)
    trend    = y_scale g(t)
    yhat     = trend (1 + yearly + reg)

Everything is built from Spark's higher-order array functions, so scoring
stays in the JVM and needs no join beyond the model row itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fourier_terms(d: Column, period: float | Column, order: int | Column) -> Column:
    """``[sin(2 pi 1 d/p), cos(2 pi 1 d/p), ..., sin(2 pi n d/p), cos(...)]``."""
    p = period if isinstance(period, Column) else F.lit(float(period))
    n = order if isinstance(order, Column) else F.lit(int(order))
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.array(F.sin(TWO_PI * i * d / p), F.cos(TWO_PI * i * d / p)),
        )
    )


def scaled_time(d: Column, start: Column | str, end: Column | str) -> Column:
    """Position of day ``d`` on the training time scale (0 at start, 1 at end)."""
    d0 = F.unix_date(_col(start))
    d1 = F.unix_date(_col(end))
    return F.try_divide((d - d0).cast("double"), (d1 - d0).cast("double"))


def piecewise_trend(t: Column, m="m", k="k", delta="delta", changepoints="changepoints") -> Column:
    """``g(t)``: linear trend with slope changes at the changepoints."""
    bends = F.aggregate(
        F.zip_with(
            _col(delta), _col(changepoints),
            lambda dl, s: F.coalesce(dl * F.greatest(t - s, F.lit(0.0)), F.lit(0.0)),
        ),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return _col(m) + _col(k) * t + F.coalesce(bends, F.lit(0.0))


def yearly_effect(d: Column, beta="beta_season", period="period", order="fourier_order") -> Column:
    """Fourier seasonality as a fraction of trend.

    A term that cannot be evaluated (missing coefficient or period) counts
    0, as a SQL sum skips nulls.
    """
    beta_c, p, n = _col(beta), _col(period), _col(order)

    def term(acc, i):
        angle = TWO_PI * i * d / p
        return (
            acc
            + F.coalesce(F.try_element_at(beta_c, 2 * i - 1) * F.sin(angle), F.lit(0.0))
            + F.coalesce(F.try_element_at(beta_c, 2 * i) * F.cos(angle), F.lit(0.0))
        )

    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0.0), term)
    return F.when(n > 0, total).otherwise(F.lit(0.0))


def regressor_effect(
    values: dict[str, Column], names="regressors", beta="beta_reg", mean="reg_mean", std="reg_std"
) -> Column:
    """Standardized calendar regressors times their coefficients.

    ``values`` maps a regressor name to its column; a term whose deviation is
    0 or null contributes 0.
    """
    names_c = _col(names)

    def value_of(name: Column) -> Column:
        expr = None
        for key, col in values.items():
            expr = (F.when(name == key, col.cast("double")) if expr is None
                    else expr.when(name == key, col.cast("double")))
        return expr

    def term(acc, j):
        sd = F.try_element_at(_col(std), j)
        piece = (
            F.try_element_at(_col(beta), j)
            * (value_of(F.try_element_at(names_c, j)) - F.try_element_at(_col(mean), j))
            / sd
        )
        return acc + F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise(F.coalesce(piece, F.lit(0.0)))

    size = F.coalesce(F.size(names_c), F.lit(0))
    total = F.aggregate(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), F.lit(0.0), term)
    return F.when(size > 0, total).otherwise(F.lit(0.0))
