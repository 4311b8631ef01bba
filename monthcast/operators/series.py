"""Monthly series: sums, gap filling, lags, rolling statistics and splits.

Every operator takes ``keys``, the columns that identify a series, so one job
handles a single total series or millions of customer series alike. A series
key may be null; Spark's grouping and window partitioning treat null as one
value, so a null key forms its own series.

Plan shape: facts are reduced with a partial (map-side) aggregation to one row
per series and month before the first shuffle, so a hot series (one customer
holding a tenth of all lines) costs one row per month after the combine. All
later window work runs on those monthly rows, partitioned by the series keys.
With ``keys=()`` the window has a single partition, which is safe only because
it then holds one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.calendar import (
    calendar_labels,
    calendar_parts,
    month_seq,
    month_start,
    months_between_starts,
)

# Sums of money accumulate exactly in this decimal type, so a monthly total
# does not depend on the order in which partitions are combined.
SUM_TYPE = "decimal(38,12)"
# Larger amounts would overflow that type; they are added as doubles.
LARGEST_EXACT = 1e15


def exact_and_rest(value: Column) -> tuple[Column, Column]:
    """An amount in two parts: what decimals add up exactly, and the rest."""
    exact = F.abs(value) < LARGEST_EXACT
    return F.when(exact, value).cast(SUM_TYPE), F.when(~exact, value).cast("double")


def money_sum(value: Column) -> Column:
    """Sum of any amounts as a double; null if there are none."""
    exact, rest = (F.sum(part) for part in exact_and_rest(value))
    return F.coalesce(exact.cast("double") + rest, exact.cast("double"), rest)


def _series_window(keys: Sequence[str], order: str = "ds") -> Window:
    return Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)


def select_observations(df: DataFrame, ts: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Keys, time and value of the rows where both time and value are present."""
    return df.select(*keys, ts, value).where(F.col(ts).isNotNull() & F.col(value).isNotNull())


def order_by_time(df: DataFrame, ts: str = "ds", keys: Sequence[str] = ()) -> DataFrame:
    """Rows in ascending time within each series, for output only."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], ts)


def monthly_sum(facts: DataFrame, ts: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``value`` per series and calendar month (labelled by its first day).

    Only months with at least one fact appear; ``n_lines`` counts the facts.
    """
    return facts.groupBy(*keys, month_start(ts).alias("ds")).agg(
        money_sum(F.col(value)).alias("y"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def fill_month_gaps(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Insert a ``y = 0`` row for each empty month inside each series.

    Each observed month looks ahead to the series' next observed month and
    expands into itself plus the empty months in between, so the gap-free
    series comes from one window pass and an ``explode``, with no join.
    """
    w = _series_window(keys)
    nxt = F.lead("ds").over(w)
    last = F.coalesce(F.add_months(nxt, -1), F.col("ds"))
    spread = monthly.withColumn("_months", month_seq(F.col("ds"), last))
    exploded = spread.select(
        *keys, "y", "n_lines", F.posexplode("_months").alias("_pos", "_ds")
    )
    observed = F.col("_pos") == 0
    return exploded.select(
        *keys,
        F.col("_ds").alias("ds"),
        F.when(observed, F.col("y")).otherwise(F.lit(0.0)).alias("y"),
        F.when(observed, F.col("n_lines")).otherwise(F.lit(0)).cast("bigint").alias("n_lines"),
    )


def monthly_series(facts: DataFrame, ts: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Gap-free monthly series from facts: ``(keys..., ds, y, n_lines)``."""
    return fill_month_gaps(monthly_sum(facts, ts, value, keys), keys)


def series_span(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """First and last month, length and active months of each series.

    Takes monthly sums with or without their empty months.
    """
    length = months_between_starts(F.min("ds"), F.max("ds")) + 1
    return series.groupBy(*keys).agg(
        F.min("ds").alias("first_month"),
        F.max("ds").alias("last_month"),
        length.cast("int").alias("n_months"),
        F.count_if(F.col("n_lines") > 0).cast("int").alias("n_active"),
        money_sum(F.col("y")).alias("total_sales"),
    )


def head_tail(series: DataFrame, keys: Sequence[str] = (), n: int = 5) -> DataFrame:
    """First ``n`` and last ``n`` months of each series, flagged as such."""
    w = _series_window(keys)
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pos = F.row_number().over(w)
    total = F.count(F.lit(1)).over(everything)
    flagged = series.withColumns({"_pos": pos, "_total": total}).select(
        *keys,
        "ds",
        "y",
        (F.col("_pos") <= n).alias("head"),
        (F.col("_total") - F.col("_pos") < n).alias("tail"),
    )
    return flagged.where(F.col("head") | F.col("tail"))


def lag_features(
    series: DataFrame, keys: Sequence[str] = (), lags=(1, 3, 6, 12), value: str = "y",
    name: str = "lag_{n}",
) -> DataFrame:
    """Value ``n`` rows back within the series (null before its start).

    Run on gap-filled series, so a row lag is a calendar lag.
    """
    w = _series_window(keys)
    return series.withColumns({name.format(n=n): F.lag(value, n).over(w) for n in lags})


def _full_frame(col: Column, n: int, w: Window, agg) -> Column:
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(frame) == n, agg(col).over(frame))


def rolling_stats(
    series: DataFrame, keys: Sequence[str] = (), windows=(3, 6), value: str = "y",
    mean_name: str = "rolling_mean_{n}", std_name: str = "rolling_std_{n}",
) -> DataFrame:
    """Trailing mean and sample deviation over this month and the n-1 before.

    Null until the window is full; the frame includes the current month.
    """
    w = _series_window(keys)
    y = F.col(value)
    cols = {}
    for n in windows:
        cols[mean_name.format(n=n)] = _full_frame(y, n, w, F.avg)
        cols[std_name.format(n=n)] = _full_frame(y, n, w, F.stddev_samp)
    return series.withColumns(cols)


def change_drivers(monthly: DataFrame, total: DataFrame, item: str, k: int = 10) -> DataFrame:
    """The ``k`` items that moved each month most against the year before.

    ``monthly`` holds ``item, ds, y`` (months without facts may be absent),
    ``total`` the gap-free series of all items. Changes are ranked by size at
    six decimals, ties by item (null first); items without a change are left
    out. Each item's month counts in its own month and in the one a year
    later, so no join of items is needed, and only the leaders of each
    partition are shuffled for the ranking.
    """
    sides = F.array(
        F.struct(F.col("ds").alias("ds"), F.col("y").alias("y"), F.lit(0.0).alias("prior")),
        F.struct(F.add_months("ds", 12).alias("ds"), F.lit(0.0).alias("y"), F.col("y").alias("prior")),
    )
    both = monthly.select(item, F.explode(sides).alias("_s")).groupBy("_s.ds", item).agg(
        F.sum("_s.y").alias("y"), F.sum("_s.prior").alias("y_prior_year")
    )
    changes = both.withColumn("change", F.col("y") - F.col("y_prior_year"))
    size = F.abs(F.round("change", 6))
    largest = Window.partitionBy("ds").orderBy(size.desc(), F.col(item).asc_nulls_first())
    ranked = changes.where(size != 0).withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= k)
    totals = lag_features(total, lags=(12,), name="_prior").where(F.col("_prior").isNotNull()).select(
        "ds", (F.col("y") - F.col("_prior")).alias("total_change")
    )
    share = F.when(F.round("total_change", 6) != 0, F.col("change") / F.col("total_change"))
    return ranked.join(totals, "ds").select(
        "ds", "rank", item, "y", "y_prior_year", "change", "total_change", share.alias("share")
    )


def with_calendar(series: DataFrame, ds: str = "ds", labels: bool = False) -> DataFrame:
    """Add year, month and quarter (and optionally the text labels)."""
    cols = calendar_parts(ds)
    if labels:
        cols.update(calendar_labels(ds))
    return series.withColumns(cols)


def positions(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``n_fwd`` (1 for the first month) and ``n_back`` (1 for the last)."""
    w = _series_window(keys)
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fwd = F.row_number().over(w)
    return series.withColumn("n_fwd", fwd).withColumn(
        "n_back", (F.count(F.lit(1)).over(everything) - F.col("n_fwd") + 1).cast("int")
    )


def split_label(n_back: Column, horizon: int) -> Column:
    """``test`` for the last ``horizon`` rows of a series, else ``train``."""
    return F.when(n_back <= horizon, F.lit("test")).otherwise(F.lit("train"))


def chronological_split(
    series: DataFrame, keys: Sequence[str] = (), warmup: int = 12, horizon: int = 12
) -> DataFrame:
    """Drop each series' first ``warmup`` months; last ``horizon`` are test.

    When ``horizon`` or fewer months remain, all of them are test.
    """
    pos = positions(series, keys)
    return pos.where(F.col("n_fwd") > warmup).withColumn(
        "split", split_label(F.col("n_back"), horizon)
    )


FEATURE_COLUMNS = (
    "year", "month", "quarter",
    "lag_1_month_sales", "lag_3_month_sales", "lag_6_month_sales", "lag_12_month_sales",
    "rolling_mean_3_month", "rolling_std_3_month", "rolling_mean_6_month", "rolling_std_6_month",
)


def build_features(series: DataFrame, keys: Sequence[str] = (), horizon: int = 12) -> DataFrame:
    """Monthly feature table with a chronological split.

    Columns: keys, ``order_date``, ``total_monthly_sales``, calendar parts and
    labels, lags 1/3/6/12, rolling means and deviations over 3 and 6 months,
    and ``split``. Rows with any null feature (each series' first 12 months)
    are dropped; the last ``horizon`` remaining rows are ``test``.
    """
    feats = rolling_stats(
        lag_features(series, keys, name="lag_{n}_month_sales"),
        keys,
        mean_name="rolling_mean_{n}_month",
        std_name="rolling_std_{n}_month",
    )
    feats = with_calendar(feats, labels=True).drop("ds_text")
    complete = feats.dropna(how="any", subset=list(FEATURE_COLUMNS))
    w = _series_window(keys)
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n_back = F.count(F.lit(1)).over(everything) - F.row_number().over(w) + 1
    labelled = complete.withColumn("split", split_label(n_back, horizon))
    return labelled.select(
        *keys,
        F.col("ds").alias("order_date"),
        F.col("y").alias("total_monthly_sales"),
        "year", "month", "quarter", "month_name", "day_of_month",
        "lag_1_month_sales", "lag_3_month_sales", "lag_6_month_sales", "lag_12_month_sales",
        "rolling_mean_3_month", "rolling_std_3_month", "rolling_mean_6_month",
        "rolling_std_6_month",
        "split",
    )
