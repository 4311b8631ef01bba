"""Planning jobs against plain versions, on the given tables and on rows made here."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from monthcast.operators import models as mops
from monthcast.plans import model_jobs
from monthcast.sources.models import load_models


def months_between(a, b):
    return (b.year - a.year) * 12 + b.month - a.month


def month(start, n):
    years, rest = divmod(start.month - 1 + n, 12)
    return dt.date(start.year + years, rest + 1, 1)


def monthly(spark, sales, start=dt.date(2014, 1, 1)):
    """Rows for each series' months; None means no row."""
    rows = [(k, month(start, i), float(y)) for k, ys in sales.items() for i, y in enumerate(ys) if y is not None]
    return spark.createDataFrame(rows, "name string, ds date, y double")


def dense_solution(rows, levels, value):
    """Nearest values that add up, by a whole summing matrix."""
    bottom = [r for r in rows if r["series_level"] == "pair"]
    matrix = np.array(
        [[all(r[k] == b[k] for k in levels[r["series_level"]]) for b in bottom] for r in rows], float
    )
    values = np.array([r[value] for r in rows])
    return matrix @ np.linalg.lstsq(matrix, values, rcond=None)[0]


def test_sum_of_one_series_has_its_own_bounds(spark, sf_small):
    model = mops.current_models(load_models(spark, f"{sf_small}/forecast_models.parquet")).where("series_level = 'total'")
    single = {r["ds"]: r for r in mops.prediction_intervals(model).collect()}
    for r in mops.summed_intervals(model).collect():
        assert r["yhat_lower"] == pytest.approx(single[r["ds"]]["yhat_lower"], rel=1e-6)
        assert r["yhat_upper"] == pytest.approx(single[r["ds"]]["yhat_upper"], rel=1e-6)


def plain_intermittent(sales, alpha=0.1):
    """One series' months from 2014-01 to 2019-12, one month after the other."""
    start, demands = dt.date(2019, 1, 1), []
    for ds in sorted(sales):
        if ds < start and ds >= dt.date(2014, 1, 1) and round(sales[ds], 6) > 0:
            demands.append(ds)
    if not demands:
        return None
    size, gap = sales[demands[0]], None
    for before, ds in zip(demands, demands[1:]):
        size += alpha * (sales[ds] - size)
        apart = months_between(before, ds)
        gap = apart if gap is None else gap + alpha * (apart - gap)
    gap = months_between(demands[0], start) if gap is None else gap
    test = [sales.get(month(start, i), 0.0) for i in range(12)]
    forecast = size / gap
    return len(demands), size, gap, forecast, sum(test) / 12, sum(abs(y - forecast) for y in test) / 12


def all_cuts(n, least):
    """Every way to cut n months into runs of at least ``least``."""
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            starts = [0, *cuts]
            if all(b - a >= least for a, b in zip(starts, [*cuts, n])):
                yield starts


def test_a_model_needs_a_season_length(spark, sf_small):
    models = load_models(spark, f"{sf_small}/forecast_models.parquet")
    good = model_jobs.validate_stored_models(spark, sf_small).where("valid").select("model_id")
    model = models.where("status = 'ok'").join(good, "model_id").limit(1)
    for period, problems in ((365.25, []), (None, ["season_length"]), (0.0, ["season_length"]), (-7.0, ["season_length"])):
        changed = model.withColumn("period", F.lit(period).cast("double"))
        assert [r["problems"] for r in mops.validate_models(changed).collect()] == [problems]
