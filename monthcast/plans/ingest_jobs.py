"""Load jobs over a folder of landed tables (``order_lines``, ``landed_files``).

Each job takes the Spark session and the folder holding the landed tables and
returns a DataFrame. Jobs that persist a table write it into the workspace of
that folder (see :mod:`monthcast.sources.tables`).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import ingest as ops
from monthcast.operators import profiles
from monthcast.sources.csv import csv_text_records, with_csv_header
from monthcast.sources.landed import read_landed_files, read_order_exports, read_order_lines
from monthcast.sources.tables import read_current, publish_version, replace_table, table_path

log = logging.getLogger(__name__)

#: Tasks that sort whole rows, for each one that reads them: rows take about ten
#: times the room in memory that they take in a stored table.
SORTS_PER_SCAN = 4


class LoadCountMismatch(RuntimeError):
    """The written table does not hold the rows the job produced."""


def _inputs(spark: SparkSession, folder: str):
    return read_order_lines(spark, folder), read_landed_files(spark, folder)


def validate_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Header check of every landed file."""
    return ops.validate_landed_files(read_landed_files(spark, folder))


def normalize_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw header names of every landed file mapped to SQL-style names."""
    return ops.header_columns(read_landed_files(spark, folder))


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order dates of every landed record."""
    return ops.parsed_dates(read_order_lines(spark, folder))


def parse_sales_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales amounts of every landed record."""
    return ops.parsed_amounts(read_order_lines(spark, folder))


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean load: replace the clean fact table and verify what landed.

    Column names are normalized, files without the required header names are
    excluded, dates are typed (undated records dropped) and bad amounts set
    to 0. The bad-date and bad-amount counts are observed while the table is
    written (one pass over the input), logged and stored beside the table as
    ``clean_orders_report``; the written table's row count must equal the
    rows produced.
    """
    lines, files = _inputs(spark, folder)
    staged = ops.accepted_typed(ops.normalize_columns(lines), files)
    return _load_clean(spark, folder, staged, "clean_orders")


def ingest_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Clean load straight from raw CSV exports, under the same rules.

    Files that lack an exact required name, or whose names collide when
    normalized, are left out as a whole.
    """
    exports = ops.accepted_exports(with_csv_header(read_order_exports(spark, folder)))
    return _load_clean(spark, folder, ops.export_lines(csv_text_records(exports)), "clean_exports")


def _load_clean(spark: SparkSession, folder: str, staged: DataFrame, name: str) -> DataFrame:
    """Write typed records as the next version of a clean fact table.

    The version before stays current until the new one is complete and
    counted. The load's counts are logged and stored as ``<name>_report``.
    """
    obs = Observation(f"clean_load_{uuid.uuid4().hex}")
    watched = staged.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_ts").isNull()).alias("bad_dates"),
        F.count_if(F.col("order_ts").isNotNull() & F.col("parsed_sales").isNull()).alias(
            "bad_amounts"
        ),
    )
    clean = ops.to_clean_columns(watched.where(F.col("order_ts").isNotNull()))
    target = table_path(spark, folder, name)
    result = publish_version(clean, target)
    counts = obs.get
    log.info(
        "clean load: %s records, %s bad dates, %s bad amounts, %s written",
        counts["rows"], counts["bad_dates"], counts["bad_amounts"], result.actual,
    )
    if not result.ok:
        raise LoadCountMismatch(f"produced {result.expected} rows but the table holds {result.actual}")
    report = spark.createDataFrame(
        [(int(counts["rows"]), int(counts["bad_dates"]), int(counts["bad_amounts"]), result.actual)],
        "rows bigint, bad_dates bigint, bad_amounts bigint, kept bigint",
    )
    publish_version(report, f"{target}_report")
    return read_current(spark, target)


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write excluded records, with their reason, to the quarantine table."""
    lines, files = _inputs(spark, folder)
    target = table_path(spark, folder, "quarantine")
    result = replace_table(ops.quarantined(lines, files), target)
    if not result.ok:
        raise LoadCountMismatch(f"quarantine wrote {result.actual} of {result.expected} rows")
    return spark.read.parquet(target)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of a clean load."""
    return ops.cleaning_report(*_inputs(spark, folder))


def cleaning_report_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-load counts of each accepted file."""
    return ops.cleaning_report_by_file(*_inputs(spark, folder))


def verify_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Declared versus landed versus loaded records per landed file."""
    return ops.verify_load_counts(*_inputs(spark, folder))


def find_repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """row_ids landed more than once, split into copies and re-sends."""
    return ops.repeated_records(read_order_lines(spark, folder))


def upsert_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed records into the current fact table, one row per row_id.

    The workspace keeps every row_id's current version (including versions
    whose date is unusable, which hide the row_id). Each run merges the
    landed records into it; a later landing replaces its row, never adds a
    second one, and re-running with the same records changes nothing. The
    stored table keeps its versions, so the merge reads one and writes the next.
    """
    lines, files = _inputs(spark, folder)
    landed = ops.landed_versions(lines, files)
    target = table_path(spark, folder, "current_versions")
    current = read_current(spark, target, landed.schema)
    if current is None:
        current = spark.createDataFrame([], landed.schema)
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        SORTS_PER_SCAN * (lines.rdd.getNumPartitions() + current.rdd.getNumPartitions()),
    )
    result = publish_version(ops.merge_versions(current, landed, n_tasks), target)
    if not result.ok:
        raise LoadCountMismatch(f"current versions wrote {result.actual} of {result.expected} rows")
    return ops.facts_of(read_current(spark, target))


def profile_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the clean fact table."""
    return ops.profile_table(ops.clean_orders(*_inputs(spark, folder)))


def profile_landings_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the clean fact table as it stood after each month of landings.

    Every month's own profile is stored. A run reads only the records landed
    since the start of the last stored month, which may have been unfinished
    when it was stored, and merges the stored profiles into running ones.
    """
    lines, files = _inputs(spark, folder)
    target = table_path(spark, folder, "landing_profiles")
    stored = read_current(spark, target, profiles.PROFILE_SCHEMA)
    last = None if stored is None else stored.agg(F.max("landing_month")).first()[0]
    if last is not None:
        lines = lines.where(F.col("loaded_at") >= F.lit(last).cast("timestamp_ntz"))
    fresh = profiles.landing_profiles(
        ops.clean_orders(lines, files), "loaded_at", ("sales", "quantity", "discount", "profit")
    )
    if last is not None:
        fresh = stored.where(F.col("landing_month") < F.lit(last)).unionByName(fresh)
    result = publish_version(fresh, target)
    if not result.ok:
        raise LoadCountMismatch(f"landing profiles wrote {result.actual} of {result.expected} rows")
    return profiles.profiles_to_date(read_current(spark, target, profiles.PROFILE_SCHEMA))
