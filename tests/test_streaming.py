"""Streaming jobs: restart without loss or duplicates, equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from monthcast.operators import ingest as ops
from monthcast.operators import series as sops
from monthcast.sources.landed import read_landed_files, read_order_lines
from monthcast.streaming import ingest as stream
from tests.oracle import assert_matches


def _land(sf_small: str, parts: int):
    """Split order_lines into files by landing time, as a feed would deliver them."""
    table = pq.read_table(os.path.join(sf_small, "order_lines.parquet")).sort_by("loaded_at")
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


@pytest.fixture()
def landing(sf_small):
    folder = tempfile.mkdtemp(prefix="run-landing-")
    return folder, _land(sf_small, 4)


def _drop(folder, pieces, idx):
    for i in idx:
        pq.write_table(pieces[i], os.path.join(folder, f"order_lines_{i:03d}.parquet"))


def test_ingest_stream_resumes_without_loss_or_repeats(spark, sf_small, landing):
    folder, pieces = landing
    work = tempfile.mkdtemp(prefix="run-stream-")
    files = read_landed_files(spark, sf_small)
    paths = [os.path.join(work, p) for p in ("clean", "quarantine", "cp")]
    _drop(folder, pieces, [0, 1])
    stream.start_ingest(stream.landed_stream(spark, folder, files_per_batch=1), files, *paths).awaitTermination()
    first = stream.read_batches(spark, paths[0]).count()
    # a restart with nothing new changes nothing
    stream.start_ingest(stream.landed_stream(spark, folder, files_per_batch=1), files, *paths).awaitTermination()
    assert stream.read_batches(spark, paths[0]).count() == first
    _drop(folder, pieces, [2, 3])
    stream.start_ingest(stream.landed_stream(spark, folder, files_per_batch=1), files, *paths).awaitTermination()
    lines = read_order_lines(spark, sf_small)
    expected = ops.clean_orders(lines, files)
    got = stream.read_batches(spark, paths[0])
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    quarantined = stream.read_batches(spark, paths[1])
    assert quarantined.exceptAll(ops.quarantined(lines, files)).count() == 0
    assert got.count() + quarantined.count() == lines.count()


def test_monthly_totals_stream_matches_current_facts(spark, sf_small, landing):
    folder, pieces = landing
    work = tempfile.mkdtemp(prefix="run-totals-")
    files = read_landed_files(spark, sf_small)
    ledger, totals, cp = (os.path.join(work, p) for p in ("ledger", "totals", "cp"))
    # land the later files first: corrections may arrive before what they correct
    _drop(folder, pieces, [3, 1])
    stream.start_monthly_totals(stream.landed_stream(spark, folder, files_per_batch=1), files, ledger, totals, cp).awaitTermination()
    _drop(folder, pieces, [0, 2])
    stream.start_monthly_totals(stream.landed_stream(spark, folder, files_per_batch=1), files, ledger, totals, cp).awaitTermination()
    got = stream.latest_totals(spark, totals)
    facts = ops.current_facts(read_order_lines(spark, sf_small), files)
    expected = sops.monthly_series(facts, "order_date", "sales").where("n_lines > 0").toPandas()
    assert_matches(got, expected, key=["ds"])


def test_an_empty_newest_snapshot_is_the_latest(spark, tmp_path):
    rows = spark.sql("select date'2020-01-01' ds, 1.0d y, 1L n_lines")
    rows.write.parquet(str(tmp_path / "batch_id=9"))
    rows.where("false").write.parquet(str(tmp_path / "batch_id=10"))
    assert stream.latest_totals(spark, str(tmp_path)).count() == 0
