"""Streaming clean load and streaming monthly totals of landed order lines.

Both jobs read landed records as a Structured Streaming source and are
exactly-once across stops and restarts:

* Progress (source offsets, operator state) lives in the query's checkpoint
  folder, so a restart resumes after the last committed micro-batch.
* Each micro-batch writes its output into a folder named after its batch id,
  replacing that folder. A batch replayed after a crash therefore overwrites
  its own earlier partial output instead of adding to it.

Records are never dropped for lateness: the clean load is stateless, and the
monthly totals keep one state entry per ``row_id`` with no watermark. Both
run entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.calendar import month_start
from monthcast.functions.parsing import amount_or_zero, parse_order_date
from monthcast.operators import ingest as ops
from monthcast.operators.series import exact_and_rest
from monthcast.sources.landed import ORDER_LINES_SCHEMA
from monthcast.sources.tables import folder_names

BATCH_COLUMN = "batch_id"


def landed_stream(spark: SparkSession, folder: str, table: str = "order_lines",
                  files_per_batch: int = 1000) -> DataFrame:
    """Landed order-line records of ``folder`` as a streaming DataFrame.

    Whatever is named ``<table>*.parquet``, a file or a folder of part files,
    is picked up once, in arrival order, ``files_per_batch`` files per
    micro-batch.
    """
    return (
        spark.readStream.schema(ORDER_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{table}*.parquet")
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written batch by batch, without its batch column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def start_ingest(records: DataFrame, files: DataFrame, clean_path: str, quarantine_path: str,
                 checkpoint: str, available_now: bool = True):
    """Start the streaming clean load; returns the running query.

    Every record goes either to the clean fact table (accepted file, usable
    date; amounts typed, bad amounts 0) or to quarantine with its reason,
    under the same rules as the batch load.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write_batch(ops.clean_orders(batch, files), clean_path, batch_id)
            _write_batch(ops.quarantined(batch, files), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------------ monthly totals


def version_sets(records: DataFrame, files: DataFrame) -> DataFrame:
    """Streaming aggregation: every version landed so far of each row_id.

    A version is (loaded_at, source_file, month, amount, usable) plus the
    time of the micro-batch that brought it (``current_timestamp()`` is fixed
    per micro-batch and kept on replay). The sets live in Spark's state store
    with no watermark, so a record may land any time later; a row_id has only
    a handful of versions (copies and corrections).
    """
    accepted = ops.accepted_files(files)
    kept = records.join(accepted, records["source_file"] == accepted["file_name"], "left_semi")
    ts = parse_order_date("order_date")
    version = F.struct(
        F.col("loaded_at").alias("loaded_at"),
        F.col("source_file").alias("source_file"),
        month_start(ts).alias("ds"),
        amount_or_zero("sales").alias("sales"),
        ts.isNotNull().alias("usable"),
        F.current_timestamp().alias("arrived"),
    )
    tagged = kept.select("row_id", version.alias("version"))
    return tagged.groupBy("row_id").agg(F.collect_set("version").alias("versions"))


def monthly_changes(changed: DataFrame) -> DataFrame:
    """Changes to monthly totals from the row_ids updated in one micro-batch.

    The batch's versions are those with the latest arrival time; the current
    version before the batch is the newest (by loaded_at, then source_file)
    among older arrivals, the current version after it the newest of all.
    When they differ, the old amount leaves its month and the new one enters.
    """
    now = F.array_max(F.transform("versions", lambda v: v["arrived"]))
    rank = lambda v: F.struct(v["loaded_at"], v["source_file"], v["ds"], v["sales"], v["usable"])
    ranked = F.transform("versions", rank)
    earlier = F.transform(F.filter("versions", lambda v: v["arrived"] < now), rank)
    step = changed.select(F.array_max(ranked).alias("new"), F.array_max(earlier).alias("old"))
    moved = (
        F.col("old").isNull()
        | (F.col("old.loaded_at") != F.col("new.loaded_at"))
        | (F.col("old.source_file") != F.col("new.source_file"))
    )
    step = step.where(moved)
    leave = step.where(F.col("old.usable")).select(
        F.col("old.ds").alias("ds"), (-F.col("old.sales")).alias("dy"), F.lit(-1).alias("dn")
    )
    enter = step.where(F.col("new.usable")).select(
        F.col("new.ds").alias("ds"), F.col("new.sales").alias("dy"), F.lit(1).alias("dn")
    )
    return leave.unionByName(enter)


def start_monthly_totals(records: DataFrame, files: DataFrame, ledger_path: str,
                         totals_path: str, checkpoint: str, available_now: bool = True):
    """Start the streaming monthly totals; returns the running query.

    Each micro-batch's changes are summed per month into a ledger folder named
    by its batch id; the totals snapshot written after it is the sum of the
    whole ledger, so a replayed batch neither loses nor double-counts.
    """
    spark = records.sparkSession

    exact, rest = exact_and_rest(F.col("dy"))

    def fold(changed: DataFrame, batch_id: int) -> None:
        per_month = monthly_changes(changed).groupBy("ds").agg(
            F.sum(exact).alias("dy"), F.sum(rest).alias("dy_rest"), F.sum("dn").alias("dn")
        )
        _write_batch(per_month, ledger_path, batch_id)
        ledger = spark.read.parquet(ledger_path).where(F.col(BATCH_COLUMN) <= batch_id)
        totals = ledger.groupBy("ds").agg(
            (F.coalesce(F.sum("dy").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("dy_rest"), F.lit(0.0))).alias("y"),
            F.sum("dn").cast("bigint").alias("n_lines")
        ).where(F.col("n_lines") > 0)
        _write_batch(totals, totals_path, batch_id)

    sets = version_sets(records, files)
    writer = (
        sets.writeStream.outputMode("update")
        .foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The newest monthly totals snapshot."""
    # by folder, as the newest snapshot may have no rows
    batches = folder_names(spark, totals_path, f"{BATCH_COLUMN}=*")
    newest = max(batches, key=lambda name: int(name.split("=")[1]))
    return spark.read.parquet(f"{totals_path}/{newest}").select("ds", "y", "n_lines")
