"""Load and monthly-series jobs checked against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from monthcast.plans import ingest_jobs, ingest_sql, series_jobs, series_sql
from tests.oracle import assert_matches, duck

CASES = [
    (ingest_jobs.validate_landed_files, ingest_sql.VALIDATE_LANDED_FILES_SQL, ["file_name"]),
    (ingest_jobs.normalize_header_names, ingest_sql.NORMALIZE_HEADER_NAMES_SQL, ["file_name", "position"]),
    (ingest_jobs.parse_order_dates, ingest_sql.PARSE_ORDER_DATES_SQL, ["row_id", "source_file", "order_date_raw"]),
    (ingest_jobs.parse_sales_amounts, ingest_sql.PARSE_SALES_AMOUNTS_SQL, ["row_id", "source_file", "sales_raw"]),
    (ingest_jobs.ingest_orders, ingest_sql.INGEST_ORDERS_SQL, ["row_id", "source_file", "sales"]),
    (ingest_jobs.quarantine_rejected_lines, ingest_sql.QUARANTINE_REJECTED_LINES_SQL, ["row_id", "source_file", "order_date", "sales"]),
    (ingest_jobs.cleaning_report, ingest_sql.CLEANING_REPORT_SQL, None),
    (ingest_jobs.cleaning_report_by_file, ingest_sql.CLEANING_REPORT_BY_FILE_SQL, ["file_name"]),
    (ingest_jobs.verify_load_counts, ingest_sql.VERIFY_LOAD_COUNTS_SQL, ["file_name"]),
    (ingest_jobs.find_repeated_records, ingest_sql.FIND_REPEATED_RECORDS_SQL, ["row_id"]),
    (ingest_jobs.upsert_order_facts, ingest_sql.UPSERT_ORDER_FACTS_SQL, ["row_id"]),
    (ingest_jobs.profile_order_facts, ingest_sql.PROFILE_ORDER_FACTS_SQL, ["column_name"]),
    (series_jobs.monthly_sales_total, series_sql.MONTHLY_SALES_TOTAL_SQL, ["ds"]),
    (series_jobs.monthly_sales_by_segment, series_sql.MONTHLY_SALES_BY_SEGMENT_SQL, ["segment", "ds"]),
    (series_jobs.monthly_sales_by_sub_category, series_sql.MONTHLY_SALES_BY_SUB_CATEGORY_SQL, ["sub_category", "ds"]),
    (series_jobs.monthly_sales_by_segment_and_sub_category, series_sql.MONTHLY_SALES_BY_SEGMENT_AND_SUB_CATEGORY_SQL, ["segment", "sub_category", "ds"]),
    (series_jobs.monthly_sales_by_customer, series_sql.MONTHLY_SALES_BY_CUSTOMER_SQL, ["customer_id", "ds"]),
    (series_jobs.monthly_sales_by_market, series_sql.MONTHLY_SALES_BY_MARKET_SQL, ["market", "ds"]),
    (series_jobs.customer_month_gaps, series_sql.CUSTOMER_MONTH_GAPS_SQL, ["customer_id", "ds"]),
    (series_jobs.series_span_by_customer, series_sql.SERIES_SPAN_BY_CUSTOMER_SQL, ["customer_id"]),
    (series_jobs.monthly_sales_vs_prior_year, series_sql.MONTHLY_SALES_VS_PRIOR_YEAR_SQL, ["ds"]),
    (series_jobs.lag_features_by_sub_category, series_sql.LAG_FEATURES_BY_SUB_CATEGORY_SQL, ["sub_category", "ds"]),
    (series_jobs.rolling_stats_by_sub_category, series_sql.ROLLING_STATS_BY_SUB_CATEGORY_SQL, ["sub_category", "ds"]),
    (series_jobs.calendar_features, series_sql.CALENDAR_FEATURES_SQL, ["ds"]),
    (series_jobs.fourier_features, series_sql.FOURIER_FEATURES_SQL, ["ds"]),
    (series_jobs.chronological_split_by_customer, series_sql.CHRONOLOGICAL_SPLIT_BY_CUSTOMER_SQL, ["customer_id", "ds"]),
    (series_jobs.build_monthly_features, series_sql.BUILD_MONTHLY_FEATURES_SQL, ["order_date"]),
    (series_jobs.build_features_by_sub_category, series_sql.BUILD_FEATURES_BY_SUB_CATEGORY_SQL, ["sub_category", "order_date"]),
    (series_jobs.build_features_by_customer, series_sql.BUILD_FEATURES_BY_CUSTOMER_SQL, ["customer_id", "order_date"]),
    (series_jobs.late_line_restatement, series_sql.LATE_LINE_RESTATEMENT_SQL, ["ds"]),
    (series_jobs.yoy_change_drivers, series_sql.YOY_CHANGE_DRIVERS_SQL, ["ds", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql, key):
    path = request.getfixturevalue(folder)
    assert_matches(job(spark, path), duck(path, sql), key=key)


def test_first_and_last_months_ordered(spark, sf_small):
    got = series_jobs.first_and_last_months(spark, sf_small)
    assert_matches(got, duck(sf_small, series_sql.FIRST_AND_LAST_MONTHS_SQL), ordered=True)


def test_merging_files_in_any_order_gives_current_facts(spark, sf_small):
    from pyspark.sql import functions as F

    from monthcast.operators import ingest as ops
    from monthcast.sources.landed import read_landed_files, read_order_lines

    lines, files = read_order_lines(spark, sf_small), read_landed_files(spark, sf_small)
    cut = F.col("loaded_at") < F.lit("2018-06-01").cast("timestamp_ntz")
    late, early = ops.landed_versions(lines.where(~cut), files), ops.landed_versions(lines.where(cut), files)
    empty = spark.createDataFrame([], early.schema)
    # late files first, then the early ones, then the early ones again
    merged = ops.merge_versions(ops.merge_versions(ops.merge_versions(empty, late), early), early)
    got = ops.facts_of(merged)
    want = ops.current_facts(lines, files)
    assert got.count() == want.count() == got.select("row_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
