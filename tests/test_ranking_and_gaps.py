"""Distributed ranking and gap filling against simple single-machine versions."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from monthcast.operators import series as sops
from monthcast.operators.ranking import global_row_number


def test_global_row_number_equals_a_window(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        level = rng.choice(["a", "b", "c", None])
        score = rng.choice([0.0, 1.0, 2.5, rng.random()])  # many ties in score
        rows.append((level, f"s{i:05d}", score))
    # one null name per level; (score, name) stays a total order
    rows += [(level, None, 1.0) for level in ("a", "b", "c", None)]
    df = spark.createDataFrame(rows, "level string, name string, score double")
    order = [F.col("score").asc(), F.col("name").asc_nulls_first()]
    got = global_row_number(df, ["level"], order, partitions=13)
    want = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("level").orderBy(*order))
    )
    key = lambda r: (r["level"] or "", r["name"] or "", r["score"])
    g = sorted((r.asDict() for r in got.collect()), key=key)
    w = sorted((r.asDict() for r in want.collect()), key=key)
    assert g == w


def test_gap_filling_matches_pandas(spark):
    rng = random.Random(9)
    rows = []
    for key in ["x", "y", None, "z"]:
        months = sorted(rng.sample(range(0, 60), rng.randint(1, 15)))
        for m in months:
            for _ in range(rng.randint(1, 3)):
                rows.append((key, dt.datetime(2015 + m // 12, m % 12 + 1, rng.randint(1, 28)),
                             float(rng.randint(-5, 50))))
    facts = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")
    got = sops.monthly_series(facts, "ts", "v", ["k"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "ts", "v"]).fillna({"k": "<null>"})
    expect = []
    for key, g in pdf.groupby("k"):
        s = g.set_index("ts")["v"].resample("MS").agg(["sum", "count"])
        for ts, r in s.iterrows():
            expect.append((None if key == "<null>" else key, ts.date(), float(r["sum"]), int(r["count"])))
    got_rows = sorted(
        ((r.k, r.ds, float(r.y), int(r.n_lines)) for r in got.itertuples()),
        key=lambda t: (t[0] or "", t[1]),
    )
    assert got_rows == sorted(expect, key=lambda t: (t[0] or "", t[1]))
