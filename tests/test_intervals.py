"""Prediction intervals: exact past bounds and simulated future bounds."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest

from monthcast.operators import models as mops
from monthcast.plans import model_jobs


@pytest.fixture(scope="module")
def bounds(spark, sf_small):
    models = mops.current_models(model_jobs.read_models(spark, sf_small))
    out = mops.prediction_intervals(models, 24).collect()
    return [r.asDict() for r in out]


def test_bounds_bracket_the_forecast(bounds):
    assert bounds
    for r in bounds:
        assert r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"]


def test_past_bounds_are_exact(bounds):
    z = NormalDist().inv_cdf(0.975)
    for r in (b for b in bounds if not b["is_future"]):
        half = z * r["sigma"] * r["y_scale"]
        assert abs(r["yhat_upper"] - r["yhat"] - half) <= 1e-9 * max(1.0, half)
        assert abs(r["yhat"] - r["yhat_lower"] - half) <= 1e-9 * max(1.0, half)


def _simulated_quantiles(rows, width, n_draws=400_000, seed=11):
    """Quantiles of the same law with many NumPy draws."""
    rows = sorted(rows, key=lambda r: r["ds"])
    rng = np.random.default_rng(seed)
    t = np.array([r["t"] for r in rows])
    t_prev = np.concatenate([[1.0], t[:-1]])
    m0 = rows[0]
    s = len(m0["changepoints"])
    scale = float(np.mean(np.abs(m0["delta"]))) if m0["delta"] else 0.0
    p = np.minimum(1.0, s * (t - t_prev))
    jumps = (rng.random((n_draws, len(t))) < p) * rng.laplace(0.0, scale, (n_draws, len(t)))
    offset = t * np.cumsum(jumps, axis=1) - np.cumsum(jumps * t, axis=1)
    g = np.array([r["trend"] / r["y_scale"] for r in rows])
    factor = np.array([1 + r["yearly"] + r["reg_effect"] for r in rows])
    noise = rng.standard_normal((n_draws, len(t)))
    y = m0["y_scale"] * ((g + offset) * factor + m0["sigma"] * noise)
    lo = np.quantile(y, (1 - width) / 2, axis=0)
    hi = np.quantile(y, (1 + width) / 2, axis=0)
    return rows, lo, hi


def test_future_bounds_within_tolerance(bounds):
    z = NormalDist().inv_cdf(0.975)
    by_model = {}
    for r in bounds:
        if r["is_future"]:
            by_model.setdefault(r["model_id"], []).append(r)
    assert by_model
    for rows in by_model.values():
        rows, lo, hi = _simulated_quantiles(rows, rows[0]["interval_width"])
        allowed = 0.15 * z * rows[0]["sigma"] * rows[0]["y_scale"]
        for r, a, b in zip(rows, lo, hi):
            assert abs(r["yhat_lower"] - a) <= allowed, (r["ds"], r["yhat_lower"], a, allowed)
            assert abs(r["yhat_upper"] - b) <= allowed, (r["ds"], r["yhat_upper"], b, allowed)


def test_bounds_do_not_depend_on_partitioning(spark, sf_small):
    models = mops.current_models(model_jobs.read_models(spark, sf_small))
    a = mops.prediction_intervals(models, 24)
    b = mops.prediction_intervals(models.repartition(5), 24)
    key = lambda r: (r["series_level"], r["series_value"] or "", r["ds"])
    ra = sorted(a.select("series_level", "series_value", "ds", "yhat_lower").collect(), key=key)
    rb = sorted(b.select("series_level", "series_value", "ds", "yhat_lower").collect(), key=key)
    assert [r["yhat_lower"] for r in ra] == [r["yhat_lower"] for r in rb]


def test_a_broken_model_does_not_fail_the_job(spark, sf_small):
    from pyspark.sql import functions as F

    models = mops.current_models(model_jobs.read_models(spark, sf_small))
    # a made-up broken copy of one model: status 'ok' but no sigma
    broken = models.where(F.col("status") == "ok").limit(1).withColumns(
        {"series_value": F.lit("broken copy"), "sigma": F.lit(None).cast("double")}
    )
    out = mops.prediction_intervals(models.unionByName(broken), 24)
    bad = out.where(F.col("series_value") == "broken copy").collect()
    assert bad and all(r["yhat_lower"] is None and r["yhat_upper"] is None for r in bad)
    good = out.where(F.col("series_value") != "broken copy").where("is_future")
    assert good.where(F.col("yhat_lower").isNull()).count() == 0


@pytest.mark.parametrize("sigma", [1e-1, 1e-3, 1e-5])
@pytest.mark.parametrize("n_changepoints,months", [(24, 12), (1, 3)])
def test_half_width_follows_the_law_however_small_the_noise(n_changepoints, months, sigma):
    weights = np.arange(months, 0, -1) / 60.0
    probs = np.full(months, n_changepoints / 60.0)
    rng = np.random.default_rng(3)
    jumps = (rng.random((400_000, months)) < probs) * rng.laplace(0.0, 1.0, (400_000, months))
    draws = np.abs(jumps @ weights + sigma * rng.normal(size=400_000))
    half = mops.symmetric_quantile(weights, probs, 1.0, sigma, 0.95)
    # the share inside, as a quantile of draws is itself unsteady where few of them lie
    assert np.mean(draws <= half) == pytest.approx(0.95, abs=0.0015)
