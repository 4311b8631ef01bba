"""Streaming jobs over a folder of landed tables.

The folder's ``order_lines`` files are the stream's source and
``landed_files`` is a static table. Each job runs until every available
record is processed (``availableNow``) and returns the table it maintains.
Calling a job again resumes from its checkpoint, so it only processes
records that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.sources.landed import read_landed_files
from monthcast.sources.tables import table_path
from monthcast.streaming import ingest as stream


def ingest_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed records to the clean fact table as a stream."""
    clean = table_path(spark, folder, "stream/clean_orders")
    quarantine = table_path(spark, folder, "stream/quarantine")
    checkpoint = table_path(spark, folder, "stream/_checkpoints/ingest")
    query = stream.start_ingest(
        stream.landed_stream(spark, folder), read_landed_files(spark, folder),
        clean, quarantine, checkpoint,
    )
    query.awaitTermination()
    return stream.read_batches(spark, clean)


def streaming_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Keep monthly totals of the current facts up to date from the stream."""
    ledger = table_path(spark, folder, "stream/monthly_ledger")
    totals = table_path(spark, folder, "stream/monthly_totals")
    checkpoint = table_path(spark, folder, "stream/_checkpoints/monthly_totals")
    query = stream.start_monthly_totals(
        stream.landed_stream(spark, folder), read_landed_files(spark, folder),
        ledger, totals, checkpoint,
    )
    query.awaitTermination()
    return stream.latest_totals(spark, totals)
