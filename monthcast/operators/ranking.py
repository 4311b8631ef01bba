"""Consecutive ranks within large groups without sending a group to one task.

``row_number()`` over ``Window.partitionBy(level)`` moves every row of a level
into a single task, which fails once a level holds millions of series. Here
the rows are range-partitioned and sorted on the full ordering instead, each
row gets its position inside its partition, and the rank is that position
plus the number of rows of the same group in earlier partitions. The offsets
come from a table with one row per (group, partition), whose size is bounded
by the partition count plus the group count, not by the rows; adaptive
execution broadcasts it when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.sources.tables import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` by ``order`` (no ties).

    ``order`` must make rows distinct within a group, so the numbering is
    deterministic. The sorted, numbered rows are checkpointed once, so the
    range boundaries sampled by the sort cannot differ between the pass that
    counts rows and the pass that numbers them.
    """
    spark = df.sparkSession
    shared_dir(spark)  # checkpoints go to the cluster's shared folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"),
    ).drop("_mid")
    tagged = tagged.checkpoint(eager=True)
    renamed = {g: f"_g{i}" for i, g in enumerate(group)}
    per_part = tagged.groupBy(*[F.col(g).alias(a) for g, a in renamed.items()], "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*renamed.values()).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.select(
        *renamed.values(),
        F.col("_part").alias("_opart"),
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [F.col(g).eqNullSafe(F.col(a)) for g, a in renamed.items()]
    joined = tagged.join(offsets, cond + [F.col("_part") == F.col("_opart")], "inner")
    rank = F.col("_offset") + F.col("_local") - F.col("_first") + 1
    return joined.select(*df.columns, rank.cast("int").alias(name))
