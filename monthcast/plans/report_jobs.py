"""Jobs over the published report history (``forecast_reports``).

Dashboard measures read the *current* report: each series' latest run. They
recompute it from the history, which costs one shuffle on the series keys; the
measures that follow group or window on the same keys and reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.operators import reports as ops
from monthcast.sources.landed import read_forecast_reports
from monthcast.sources.tables import read_current, publish_version, table_path


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return ops.current_report(read_forecast_reports(spark, folder))


def current_published_report(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the report history into the current report table and return it.

    The stored current report and the history are merged by series: each
    series keeps the rows of its latest run only, so a newer run replaces
    that series' rows (months it no longer publishes disappear) and other
    series stay as they are. The stored table keeps its versions, so the merge
    reads one and writes the other.
    """
    history = read_forecast_reports(spark, folder)
    target = table_path(spark, folder, "current_report")
    stored = read_current(spark, target, history.schema)
    if stored is None:
        stored = spark.createDataFrame([], history.schema)
    result = publish_version(ops.current_report(stored.unionByName(history)), target)
    if not result.ok:
        raise RuntimeError(f"current report wrote {result.actual} of {result.expected} rows")
    return read_current(spark, target)


def relabel_report_type(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed Actual/Forecast label of every stored report row."""
    return ops.relabel(read_forecast_reports(spark, folder))


def run_over_run_forecast_change(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast movement of each series and month between consecutive runs."""
    return ops.run_over_run_change(read_forecast_reports(spark, folder))


def total_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Total actual sales of each published series."""
    return ops.total_actual(_current(spark, folder))


def total_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Total forecast sales of each published series, fitted history included."""
    return ops.total_forecast(_current(spark, folder))


def avg_monthly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Mean forecast over the months that have one."""
    return ops.avg_monthly_forecast(_current(spark, folder))


def next_month_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast for the month right after each series' last actual."""
    return ops.next_month_forecast(_current(spark, folder))


def yoy_growth_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next twelve months' forecast against the last twelve months' actuals."""
    return ops.yoy_growth_forecast(_current(spark, folder))


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly actual and forecast by label, summed over each level."""
    return ops.monthly_performance(_current(spark, folder))


def trend_seasonality_view(spark: SparkSession, folder: str) -> DataFrame:
    """Trend and yearly effect by month with each series' seasonal swing."""
    return ops.trend_seasonality_view(_current(spark, folder))


def confidence_band_view(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast with lower and upper bounds per series and month."""
    return ops.confidence_band_view(_current(spark, folder))


def monthly_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast by calendar month with one column per year 2014-2020."""
    return ops.monthly_sales_by_year(_current(spark, folder))


def month_of_year_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each calendar month's share of a series' total actual sales."""
    return ops.month_of_year_share(_current(spark, folder))


def sales_to_forecast_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Total actual minus total forecast, plainly and over aligned months."""
    return ops.sales_to_forecast_variance(_current(spark, folder))


def monthly_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly actual, forecast and miss, ranked by the size of the miss."""
    return ops.monthly_variance(_current(spark, folder))


def holdout_metrics_from_reports(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, MSE and RMSE over each series' last twelve actual months."""
    return ops.holdout_metrics(_current(spark, folder))


def forecast_accuracy_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Series ranked within their level by holdout RMSE."""
    return ops.accuracy_ranking(ops.holdout_metrics(_current(spark, folder)))


def forecast_accuracy_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """How published forecasts fared once their months were known, by months ahead."""
    return ops.accuracy_by_lead(read_forecast_reports(spark, folder))
