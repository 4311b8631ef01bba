"""Table profiles that add up: counts and sketches instead of finished figures.

A profile of some rows keeps, for every column, its counts, a sketch of its
distinct values and a sketch of its distribution. Profiles of separate rows
merge into the profile of all of them, in any order, so a growing table is
profiled by reading only what is new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2^15 registers: distinct counts have a standard error of 0.6 %.
DISTINCT_BITS = 15
#: Ranks of the median are off by about 0.2 % of the values.
QUANTILE_SIZE = 2000

PROFILE_SCHEMA = (
    "landing_month date, column_name string, n_rows bigint, non_null bigint, distinct_sketch binary, "
    "quantile_sketch binary"
)


def landing_profiles(rows: DataFrame, landed_at: str, medians: Sequence[str] = ()) -> DataFrame:
    """One profile for each column and month of ``landed_at``, in one pass.

    ``medians`` names the numeric columns whose distribution is kept. Rows
    are summed up before the shuffle, so a month that holds most of them
    costs no more than another.
    """
    columns = []
    for name in rows.columns:
        column = F.col(f"`{name}`")
        # hashed, because the sketch itself would pass over empty strings
        value = F.when(column.isNotNull(), F.xxhash64(column))
        quantiles = F.kll_sketch_agg_double(column.cast("double"), F.lit(QUANTILE_SIZE)) if name in medians else F.lit(None)
        columns.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count(column).alias("non_null"),
                F.hll_sketch_agg(value, F.lit(DISTINCT_BITS)).alias("distinct_sketch"),
                quantiles.cast("binary").alias("quantile_sketch"),
            )
        )
    month = F.trunc(landed_at, "month").alias("landing_month")
    return rows.groupBy(month).agg(F.array(*columns).alias("profiles")).select("landing_month", F.inline("profiles"))


def profiles_to_date(profiles: DataFrame) -> DataFrame:
    """Merge each month's profiles with those of all months before it.

    Returns ``landing_month, column_name, n_rows, non_null, n_distinct,
    median``; the last two are estimates, and the median is null for columns
    without a kept distribution or without values.
    """
    so_far = Window.partitionBy("column_name").orderBy("landing_month")
    merged = profiles.select(
        "landing_month",
        "column_name",
        F.sum("n_rows").over(so_far).alias("n_rows"),
        F.sum("non_null").over(so_far).alias("non_null"),
        F.hll_union_agg("distinct_sketch").over(so_far).alias("distinct_sketch"),
        F.kll_merge_agg_double("quantile_sketch", F.lit(QUANTILE_SIZE)).over(so_far).alias("quantile_sketch"),
    )
    filled = F.kll_sketch_get_n_double("quantile_sketch") > 0
    return merged.select(
        "landing_month",
        "column_name",
        "n_rows",
        "non_null",
        F.hll_sketch_estimate("distinct_sketch").alias("n_distinct"),
        F.when(filled, F.kll_sketch_get_quantile_double("quantile_sketch", F.lit(0.5))).alias("median"),
    )
