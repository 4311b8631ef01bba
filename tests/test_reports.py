"""Report-history jobs and dashboard measures checked against DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from monthcast.operators.reports import current_report
from monthcast.plans import report_jobs, report_sql
from monthcast.sources.landed import read_forecast_reports
from tests.oracle import assert_matches, duck

SERIES = ["series_level", "series_value"]
CASES = [
    (report_jobs.forecast_accuracy_by_lead, report_sql.FORECAST_ACCURACY_BY_LEAD_SQL, SERIES + ["lead"]),
    (report_jobs.current_published_report, report_sql.CURRENT_PUBLISHED_REPORT_SQL, SERIES + ["Date"]),
    (report_jobs.relabel_report_type, report_sql.RELABEL_REPORT_TYPE_SQL, ["run_id"] + SERIES + ["Date"]),
    (report_jobs.run_over_run_forecast_change, report_sql.RUN_OVER_RUN_FORECAST_CHANGE_SQL, SERIES + ["Date", "run_id"]),
    (report_jobs.total_actual, report_sql.TOTAL_ACTUAL_SQL, SERIES),
    (report_jobs.total_forecast, report_sql.TOTAL_FORECAST_SQL, SERIES),
    (report_jobs.avg_monthly_forecast, report_sql.AVG_MONTHLY_FORECAST_SQL, SERIES),
    (report_jobs.next_month_forecast, report_sql.NEXT_MONTH_FORECAST_SQL, SERIES),
    (report_jobs.yoy_growth_forecast, report_sql.YOY_GROWTH_FORECAST_SQL, SERIES),
    (report_jobs.monthly_performance, report_sql.MONTHLY_PERFORMANCE_SQL, ["series_level", "Date", "Type"]),
    (report_jobs.trend_seasonality_view, report_sql.TREND_SEASONALITY_VIEW_SQL, SERIES + ["Date"]),
    (report_jobs.confidence_band_view, report_sql.CONFIDENCE_BAND_VIEW_SQL, SERIES + ["Date"]),
    (report_jobs.monthly_sales_by_year, report_sql.MONTHLY_SALES_BY_YEAR_SQL, SERIES + ["month"]),
    (report_jobs.month_of_year_share, report_sql.MONTH_OF_YEAR_SHARE_SQL, SERIES + ["month"]),
    (report_jobs.sales_to_forecast_variance, report_sql.SALES_TO_FORECAST_VARIANCE_SQL, SERIES),
    (report_jobs.monthly_variance, report_sql.MONTHLY_VARIANCE_SQL, SERIES + ["Date"]),
    (report_jobs.holdout_metrics_from_reports, report_sql.HOLDOUT_METRICS_FROM_REPORTS_SQL, SERIES),
    (report_jobs.forecast_accuracy_ranking, report_sql.FORECAST_ACCURACY_RANKING_SQL, SERIES),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql, key):
    path = request.getfixturevalue(folder)
    assert_matches(job(spark, path), duck(path, sql), key=key)


def test_merging_a_newer_run_replaces_only_that_series(spark, sf_small):
    history = read_forecast_reports(spark, sf_small)
    current = current_report(history)
    target = current.where(F.col("series_level") == "total").limit(1).collect()[0]
    # a made-up newer run of the total series publishing a single month
    newer = (
        current.where((F.col("series_level") == "total") & (F.col("Date") == target["Date"]))
        .drop("Type")
        .withColumn("run_id", F.lit(10**9).cast("bigint"))
        .withColumn("published_at", F.col("published_at") + F.expr("INTERVAL 1 DAY"))
        .withColumn("Type", F.lit(None).cast("string"))
        .select(*history.columns)
    )
    merged = current_report(current.drop("Type").withColumn("Type", F.lit("x")).select(*history.columns).unionByName(newer))
    totals = merged.where(F.col("series_level") == "total").collect()
    assert len(totals) == 1 and totals[0]["run_id"] == 10**9 and totals[0]["Type"] in ("Actual", "Forecast")
    others_before = current.where(F.col("series_level") != "total").count()
    assert merged.where(F.col("series_level") != "total").count() == others_before
