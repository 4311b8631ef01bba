"""Stored tables: counted replacement, versions and the model table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from monthcast.operators.series import monthly_sum
from monthcast.plans.model_jobs import train_and_evaluate_by_sub_category
from monthcast.sources.models import load_fitted_models
from monthcast.sources.tables import publish_version, read_current, replace_table, table_path, workspace


def test_replace_table_counts_what_landed(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-tables-"), "t")
    result = replace_table(spark.range(123), path)
    assert result.ok and result.expected == result.actual == 123


def test_versioned_table_merges_with_itself(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-versions-"), "t")
    assert read_current(spark, path) is None
    publish_version(spark.range(5), path)
    for _ in range(3):
        current = read_current(spark, path)
        grown = current.unionByName(current.select((F.col("id") + 100).alias("id"))).distinct()
        assert publish_version(grown, path).ok
    # ids 0-4, then 100-104, 200-204 and 300-304 added one round at a time
    assert read_current(spark, path).count() == 20
    # one folder of data and one marker for each of the versions
    assert sum(name.startswith("data-") for name in os.listdir(path)) == sum(
        name.startswith("current-") for name in os.listdir(path)
    )


def test_failed_write_keeps_previous_contents(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-versions-"), "t")
    publish_version(spark.range(7), path)
    # a made-up failing job: the division by zero raises while the new version is written
    failing = spark.range(3).select((F.col("id") / F.lit(0)).cast("long").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        publish_version(failing, path)
    assert read_current(spark, path).count() == 7


def test_results_of_earlier_versions_stay_readable(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-versions-"), "t")
    publish_version(spark.range(1), path)
    first = read_current(spark, path)
    for n in (2, 3, 4):
        publish_version(spark.range(n), path)
    assert first.count() == 1 and read_current(spark, path).count() == 4


def test_unfinished_version_is_not_current(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-versions-"), "t")
    publish_version(spark.range(3), path)
    # a made-up crash between the data and its marker
    spark.range(9).write.parquet(f"{path}/data-000000001-crashed")
    assert read_current(spark, path).count() == 3
    publish_version(spark.range(5), path)
    assert read_current(spark, path).count() == 5


def test_workspace_of_a_uri_ignores_the_working_folder(spark, monkeypatch, tmp_path):
    here = workspace(spark, "hdfs://nn/data")
    monkeypatch.chdir(tmp_path)
    assert workspace(spark, "hdfs://nn/data") == here


def test_sums_take_amounts_of_any_size(spark):
    # made-up amounts
    rows = [("a", "2020-01-03", 0.1), ("a", "2020-01-04", 0.2), ("b", "2020-01-03", 1e30), ("b", "2020-01-03", 2.0), ("c", "2020-01-03", float("inf"))]
    facts = spark.createDataFrame(rows, "k string, d string, sales double").withColumn("d", F.to_timestamp("d"))
    found = {r.k: r.y for r in monthly_sum(facts, "d", "sales", ["k"]).collect()}
    assert found == {"a": 0.3, "b": 1e30, "c": float("inf")}


def test_a_new_fit_replaces_the_series_model(spark, sf_small):
    for _ in range(2):
        train_and_evaluate_by_sub_category(spark, sf_small)
    stored = load_fitted_models(spark, table_path(spark, sf_small, "models"))
    fits = stored.where("series_level = 'sub_category'")
    assert fits.count() == fits.select("series_value").distinct().count() > 0
