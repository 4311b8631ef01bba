"""The clean load of raw CSV texts against Python's own CSV reader."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from collections import Counter

import pytest
from monthcast.operators import ingest as ops
from monthcast.plans import ingest_jobs

COLUMNS = [name for name, _ in ops.CLEAN_COLUMNS[:-2] if name not in ("order_date", "sales")]


def _number(value):
    try:
        return float(value)
    except (TypeError, ValueError):
        return value


def test_a_later_load_leaves_earlier_results_readable(spark, sf_small):
    first = ingest_jobs.ingest_orders(spark, sf_small)
    n = first.count()
    assert ingest_jobs.ingest_orders(spark, sf_small).count() == n == first.count()
