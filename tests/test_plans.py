"""Shape of the physical plans: pruning, pushdown, partial aggregation, no
Python outside the fit, and no single-partition window for keyed series."""

from __future__ import annotations

from monthcast.plans import report_jobs, series_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_series_plan(spark, sf_small):
    plan = plan_text(series_jobs.monthly_sales_by_customer(spark, sf_small))
    # only the needed columns are read from the landed records
    assert "product_name" not in plan and "ship_mode" not in plan
    # partial aggregation before the shuffle on (customer, month)
    assert plan.count("HashAggregate") >= 2
    # the keyed window is partitioned by the key, never a single partition
    assert "SinglePartition" not in plan
    # no Python in the series pipeline
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan


def test_report_measures_reuse_the_series_partitioning(spark, sf_small):
    plan = plan_text(report_jobs.total_forecast(spark, sf_small))
    # one exchange for the current report; the per-series aggregate reuses it
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark, sf_small):
    df = series_jobs.monthly_sales_by_sub_category(spark, sf_small)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line and "order_lines" in line]
    assert scans
    for line in scans:
        assert "product_name" not in line and "profit" not in line


def test_upsert_keeps_one_record_per_key_before_the_shuffle(spark, sf_small):
    from monthcast.operators.ingest import current_facts
    from monthcast.sources.landed import read_landed_files, read_order_lines

    plan = plan_text(current_facts(read_order_lines(spark, sf_small), read_landed_files(spark, sf_small)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_merge_sorts_whole_rows_only_after_dealing_them_out(spark, sf_small):
    from monthcast.operators.ingest import landed_versions, merge_versions
    from monthcast.sources.landed import read_landed_files, read_order_lines

    landed = landed_versions(read_order_lines(spark, sf_small), read_landed_files(spark, sf_small))
    plan = plan_text(merge_versions(landed.where("false"), landed, 12))
    above, below = plan.split("Exchange hashpartitioning(row_id")
    assert "Sort [row_id" in above and "Sort [row_id" not in below
