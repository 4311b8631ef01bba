"""Laws of the per-series fit and of scoring fitted models."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from monthcast.operators import reports

SEASON = [0.5, 0.4, 1.1, 0.8, 0.8, 0.8, 0.8, 0.8, 1.6, 1.0, 1.7, 1.7]


def month_starts(first: dt.date, n: int) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def calendar_frame(ds, y):
    return pd.DataFrame({
        "ds": ds, "y": y,
        "year": [d.year for d in ds], "month": [d.month for d in ds],
        "quarter": [(d.month - 1) // 3 + 1 for d in ds],
    })


def model_shaped_series(n=36):
    """A noiseless series of the model's own form (made up for the test)."""
    ds = month_starts(dt.date(2015, 1, 1), n)
    d = np.array([(x - dt.date(1970, 1, 1)).days for x in ds], dtype=float)
    t = (d - d[0]) / (d[-1] - d[0])
    g = 0.6 + 0.3 * t + 0.1 * np.maximum(t - 0.5, 0)
    yearly = 0.15 * np.sin(2 * np.pi * d / 365.25) + 0.05 * np.cos(4 * np.pi * d / 365.25)
    return ds, 1000.0 * g * (1 + yearly)


def test_holdout_metric_example(spark):
    rep = spark.createDataFrame(
        [("total", None, dt.date(2020, m, 1), a, f) for m, a, f in ((1, 100.0, 110.0), (2, 200.0, 180.0), (3, 300.0, 330.0))],
        "series_level string, series_value string, Date date, Actual_Sales double, Forecasted_Sales double",
    )
    r = reports.holdout_metrics(rep).collect()[0]
    assert r["n"] == 3
    assert math.isclose(r["mae"], 20.0) and math.isclose(r["mse"], 466.6666666666667)
    assert math.isclose(r["rmse"], 21.602468994692867)
