"""Schemas and readers of the landed raw tables.

Readers take explicit schemas, so a scan never infers types and Catalyst can
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES_SCHEMA = (
    "row_id bigint, source_file string, loaded_at timestamp_ntz, order_id string, "
    "order_date string, ship_date string, ship_mode string, customer_id string, "
    "segment string, city string, state string, postal_code string, market string, "
    "product_id string, category string, sub_category string, product_name string, "
    "sales string, quantity int, discount double, profit double"
)

LANDED_FILES_SCHEMA = (
    "file_name string, feed_id bigint, landed_at timestamp_ntz, encoding string, "
    "header string, declared_rows bigint, byte_size bigint"
)

ORDER_EXPORTS_SCHEMA = "file_id bigint, file_name string, landed_at timestamp_ntz, content string"

FORECAST_REPORTS_SCHEMA = (
    "run_id bigint, published_at timestamp_ntz, series_level string, series_value string, "
    "Date date, Forecasted_Sales double, Forecast_Lower_Bound double, "
    "Forecast_Upper_Bound double, Forecast_Trend double, "
    "Forecast_Yearly_Seasonality double, Actual_Sales double, Type string"
)


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order-line records, one row per CSV record as landed."""
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(_path(folder, "order_lines"))


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of landed files with their raw header lines."""
    return spark.read.schema(LANDED_FILES_SCHEMA).parquet(_path(folder, "landed_files"))


def read_forecast_reports(spark: SparkSession, folder: str) -> DataFrame:
    """History of published actual-versus-forecast report rows."""
    return spark.read.schema(FORECAST_REPORTS_SCHEMA).parquet(_path(folder, "forecast_reports"))


def read_order_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV order exports, one whole file per row."""
    return spark.read.schema(ORDER_EXPORTS_SCHEMA).parquet(_path(folder, "order_exports"))
