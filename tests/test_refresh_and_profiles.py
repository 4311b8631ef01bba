"""Refreshing changed models, and profiles that merge, against plain versions."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np

from monthcast.operators import profiles
from monthcast.plans import ingest_jobs
from monthcast.sources.models import load_fitted_models
from monthcast.sources.tables import table_path

COEFFICIENTS = ("status", "n_train", "train_start", "train_end", "y_scale", "m", "k", "sigma", "delta", "beta_season")


def months(spark, sales):
    """Gap-free series from 2015 on; the amounts are made up for the test."""
    rows = [
        (name, dt.date(2015 + i // 12, i % 12 + 1, 1), float(y)) for name, ys in sales.items() for i, y in enumerate(ys)
    ]
    return spark.createDataFrame(rows, "series_value string, ds date, y double")


def stored_models(spark, folder, level):
    models = load_fitted_models(spark, table_path(spark, folder, f"refreshed_{level}/models"))
    return {r["series_value"]: r for r in models.collect()}


def test_profiles_merge_in_any_order(spark):
    rows = [(dt.datetime(2020, 1 + i % 4, 1 + i % 28), i % 900, None if i % 3 else float(i % 700), "") for i in range(6000)]
    rows.append((dt.datetime(2020, 5, 1), None, None, None))
    table = spark.createDataFrame(rows, "at timestamp_ntz, code int, amount double, note string")
    halves = [profiles.landing_profiles(table.where(c), "at", ["amount"]) for c in ("month(at) > 2", "month(at) <= 2")]
    for parts in (halves, halves[::-1]):
        found = {(r["landing_month"].month, r["column_name"]): r for r in profiles.profiles_to_date(parts[0].union(parts[1])).collect()}
        assert len(found) == 5 * 4
        for (month, name), r in found.items():
            seen = [row[table.columns.index(name)] for row in rows if row[0].month <= month]
            values = [v for v in seen if v is not None]
            assert (r["n_rows"], r["non_null"]) == (len(seen), len(values))
            assert abs(r["n_distinct"] - len(set(values))) <= max(1, 0.05 * len(set(values)))
            if name == "amount":
                assert sum(v < r["median"] for v in values) <= 0.51 * len(values)
                assert sum(v > r["median"] for v in values) <= 0.51 * len(values)
            else:
                assert r["median"] is None


def test_stored_landing_profiles_match_the_fact_table(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        first = ingest_jobs.profile_landings_to_date(spark, folder).orderBy("landing_month", "column_name").collect()
        # the second run reads the last month only
        again = ingest_jobs.profile_landings_to_date(spark, folder).orderBy("landing_month", "column_name").collect()
        assert [r[:5] for r in first] == [r[:5] for r in again]
        last = {r["column_name"]: r for r in first if r["landing_month"] == first[-1]["landing_month"]}
        whole = {r["column_name"]: r for r in ingest_jobs.profile_order_facts(spark, folder).collect()}
        assert last.keys() == whole.keys()
        facts = ingest_jobs.ingest_orders(spark, folder).toPandas()
        exact = duckdb.sql("select " + ", ".join(f'count(distinct "{c}") as "{c}"' for c in facts.columns) + " from facts").df()
        for name, r in last.items():
            assert (r["n_rows"], r["non_null"]) == (whole[name]["total_rows"], whole[name]["non_null"])
            assert abs(r["n_distinct"] - int(exact[name][0])) <= max(1, 0.05 * int(exact[name][0])), name
