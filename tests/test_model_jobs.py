"""Laws of the fitting, evaluation and publishing jobs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from monthcast.operators import models as mops
from monthcast.plans import model_jobs, series_jobs
from monthcast.sources.models import load_fitted_models
from monthcast.sources.tables import table_path


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_evaluation_laws_and_partition_independence(spark, sf_small):
    first = _rows(model_jobs.train_and_evaluate_by_sub_category(spark, sf_small), "sub_category")
    series = series_jobs.monthly_sales_by_sub_category(spark, sf_small).select("sub_category").distinct()
    assert set(first) == {r["sub_category"] for r in series.collect()}
    for r in first.values():
        if r["status"] == "ok":
            assert math.isclose(r["rmse"], math.sqrt(r["mse"]), rel_tol=1e-12)
            assert r["mae"] <= r["rmse"] + 1e-9
            assert r["n_test"] == 12 and r["n_missing"] == 0
        else:
            assert r["status"] == "too_short" and r["mae"] is None and r["n_train"] < 2
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = _rows(model_jobs.train_and_evaluate_by_sub_category(spark, sf_small), "sub_category")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for key, r in first.items():
        s = second[key]
        assert r["status"] == s["status"]
        if r["mae"] is not None:
            assert math.isclose(r["mae"], s["mae"], rel_tol=1e-9)


def test_total_evaluation_has_one_row(spark, sf_small):
    rows = model_jobs.train_and_evaluate(spark, sf_small).collect()
    assert len(rows) == 1 and rows[0]["status"] == "ok"


def test_refit_and_publish_laws(spark, sf_small):
    report = model_jobs.refit_and_publish_by_sub_category(spark, sf_small)
    actual = series_jobs.monthly_sales_by_sub_category(spark, sf_small)
    # every actual month is published, with its actual and label
    joined = actual.join(
        report, (actual["sub_category"].eqNullSafe(report["sub_category"])) & (actual["ds"] == report["Date"]), "left"
    )
    assert joined.where(F.col("Date").isNull()).count() == 0
    assert joined.where(F.abs(F.col("y") - F.col("Actual_Sales")) > 1e-9).count() == 0
    assert report.where((F.col("Type") == "Actual") != F.col("Actual_Sales").isNotNull()).count() == 0
    f = report.where(F.col("Forecasted_Sales").isNotNull())
    assert f.where(
        (F.col("Forecast_Lower_Bound") > F.col("Forecasted_Sales"))
        | (F.col("Forecasted_Sales") > F.col("Forecast_Upper_Bound"))
    ).count() == 0
    # forecasts of fitted series reach 12 months past their last actual
    last = report.groupBy("sub_category").agg(
        F.max(F.when(F.col("Actual_Sales").isNotNull(), F.col("Date"))).alias("last_actual"),
        F.max(F.when(F.col("Forecasted_Sales").isNotNull(), F.col("Date"))).alias("last_forecast"),
    ).where(F.col("last_forecast").isNotNull())
    assert last.count() > 0
    assert last.where(F.col("last_forecast") != F.add_months("last_actual", 12)).count() == 0


def test_forecast_cycle_publishes_every_series_from_its_one_model(spark, sf_small):
    for _ in range(2):
        report = model_jobs.run_forecast_cycle(spark, sf_small)
    models = load_fitted_models(spark, table_path(spark, sf_small, "models"))
    assert models.groupBy("series_level", "series_value").count().where("count > 1").count() == 0
    for level, job, key in (
        ("total", series_jobs.monthly_sales_total, None),
        ("segment", series_jobs.monthly_sales_by_segment, "segment"),
        ("sub_category", series_jobs.monthly_sales_by_sub_category, "sub_category"),
    ):
        rows = report.where((F.col("series_level") == level) & F.col("Actual_Sales").isNotNull())
        got = {(r["series_value"], r["Date"]): r["Actual_Sales"] for r in rows.collect()}
        want = {(r[key] if key else None, r["ds"]): r["y"] for r in job(spark, sf_small).collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-6) for k in want)
    assert report.where((F.col("Type") == "Actual") != F.col("Actual_Sales").isNotNull()).count() == 0
    # the report's forecasts are those of the stored models
    scored = mops.score(mops.future_frame(models.where("series_level = 'total'"), 24)).select("ds", "yhat")
    total = report.where("series_level = 'total' and Forecasted_Sales is not null")
    assert total.join(scored, total["Date"] == scored["ds"]).where(
        F.abs(F.col("yhat") - F.col("Forecasted_Sales")) < 1e-6
    ).count() == total.count() == scored.count()


def test_backtest_is_blind_to_later_sales(spark, sf_small):
    series = {}
    for r in series_jobs.monthly_sales_by_sub_category(spark, sf_small).collect():
        series.setdefault(r["sub_category"], {})[r["ds"]] = r["y"]
    full = {(r["sub_category"], r["cutoff"]): r for r in model_jobs.backtest_by_sub_category(spark, sf_small).collect()}
    one = model_jobs.backtest_by_sub_category(spark, sf_small, cutoffs=["2017-12-01"]).collect()
    assert one and full
    for r in one:
        same = full[r["sub_category"], r["cutoff"]]
        assert r["mae"] == same["mae"] or math.isclose(r["mae"], same["mae"], rel_tol=1e-9)
    for (name, cutoff), r in full.items():
        months = series[name]
        test = [d for d in months if cutoff < d <= cutoff.replace(year=cutoff.year + 1)]
        train = [d for d in months if dt.date(2015, 1, 1) <= d <= cutoff]
        assert (r["n_train"], r["n_test"]) == (len(train), len(test))
        naive = [abs(months[d] - months.get(d.replace(year=d.year - 1), 0.0)) for d in test]
        assert math.isclose(r["naive_mae"], sum(naive) / len(naive), rel_tol=1e-9, abs_tol=1e-9)
        assert r["status"] == ("ok" if len(train) > 1 else "too_short")
        assert r["mae"] is None or r["mae"] <= r["rmse"] + 1e-9
