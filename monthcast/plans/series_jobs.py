"""Monthly series jobs over the current order facts of a landed-table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.calendar import epoch_days, month_start
from monthcast.functions.parsing import series_key
from monthcast.operators import series as ops
from monthcast.operators.ingest import current_facts, versions_before_and_after
from monthcast.sources.landed import read_landed_files, read_order_lines



def facts(spark: SparkSession, folder: str) -> DataFrame:
    """Current order facts (one row per row_id) of the landed tables."""
    return current_facts(read_order_lines(spark, folder), read_landed_files(spark, folder))


def keyed_series(spark: SparkSession, folder: str, **keys) -> DataFrame:
    """Gap-free monthly series keyed by the given key expressions."""
    f = facts(spark, folder).select(
        *[expr.alias(name) for name, expr in keys.items()], "order_date", "sales"
    )
    return ops.monthly_series(f, "order_date", "sales", list(keys))


def monthly_sales_total(spark: SparkSession, folder: str) -> DataFrame:
    """One gap-free monthly series over all current facts."""
    return keyed_series(spark, folder)


def monthly_sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """One gap-free monthly series per segment (trimmed, lower-cased)."""
    return keyed_series(spark, folder, segment=series_key("segment"))


def monthly_sales_by_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """One gap-free monthly series per sub-category (trimmed, lower-cased)."""
    return keyed_series(spark, folder, sub_category=series_key("sub_category"))


def monthly_sales_by_segment_and_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """One gap-free monthly series per (segment, sub-category) pair."""
    return keyed_series(
        spark, folder, segment=series_key("segment"), sub_category=series_key("sub_category")
    )


def monthly_sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """One gap-free monthly series per customer id, taken as it is."""
    return keyed_series(spark, folder, customer_id=F.col("customer_id"))


def customer_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Empty months that gap filling adds inside each customer's series."""
    return (
        monthly_sales_by_customer(spark, folder)
        .where(F.col("n_lines") == 0)
        .select("customer_id", "ds")
    )


def series_span_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """First and last month, length, active months and sales per customer."""
    sold = facts(spark, folder).select("customer_id", "order_date", "sales")
    return ops.series_span(ops.monthly_sum(sold, "order_date", "sales", ["customer_id"]), ["customer_id"])


def first_and_last_months(spark: SparkSession, folder: str) -> DataFrame:
    """First five and last five months of each sub-category series."""
    out = ops.head_tail(monthly_sales_by_sub_category(spark, folder), ["sub_category"], n=5)
    return out.orderBy(F.col("sub_category").asc_nulls_first(), "ds")


def monthly_sales_vs_prior_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals beside the same month a year earlier and a 3-month mean."""
    s = ops.lag_features(monthly_sales_total(spark, folder), lags=(12,), name="y_prior_year")
    s = ops.rolling_stats(s, windows=(3,), mean_name="mean_3", std_name="_std_{n}")
    prior = F.col("y_prior_year")
    return s.select(
        "ds",
        "y",
        "y_prior_year",
        (F.col("y") - prior).alias("yoy_change"),
        F.when(prior != 0, F.col("y") / prior - 1).alias("yoy_ratio"),
        "mean_3",
    )


def lag_features_by_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """1, 3, 6 and 12-month lags of each sub-category series."""
    s = monthly_sales_by_sub_category(spark, folder).drop("n_lines")
    return ops.lag_features(s, ["sub_category"])


def rolling_stats_by_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 3- and 6-month means and deviations of each sub-category."""
    s = monthly_sales_by_sub_category(spark, folder).drop("n_lines")
    out = ops.rolling_stats(s, ["sub_category"])
    return out.select(
        "sub_category", "ds", "y", "rolling_mean_3", "rolling_std_3", "rolling_mean_6",
        "rolling_std_6",
    )


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts and labels of every month of the total series."""
    return ops.with_calendar(monthly_sales_total(spark, folder).drop("n_lines"), labels=True)


def fourier_features(spark: SparkSession, folder: str, period: float = 365.25, order: int = 10):
    """The yearly sine and cosine terms of every month of the total series."""
    from monthcast.functions.terms import fourier_terms

    s = monthly_sales_total(spark, folder)
    return s.select(
        "ds", epoch_days("ds").alias("d"), fourier_terms(epoch_days("ds"), period, order).alias(
            "fourier"
        )
    )


def chronological_split_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's months after a 12-month warm-up, split train/test."""
    s = ops.chronological_split(monthly_sales_by_customer(spark, folder), ["customer_id"])
    return s.select("customer_id", "ds", "y", "split", "n_back")


def build_monthly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table with a chronological split for the total series."""
    return ops.build_features(monthly_sales_total(spark, folder).drop("n_lines"))


def build_features_by_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table with a split for every sub-category series."""
    s = monthly_sales_by_sub_category(spark, folder).drop("n_lines")
    return ops.build_features(s, ["sub_category"])


def build_features_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table with a split for every customer series."""
    s = monthly_sales_by_customer(spark, folder).drop("n_lines")
    return ops.build_features(s, ["customer_id"])


def late_line_restatement(
    spark: SparkSession, folder: str, as_of: str = "2019-01-01 00:00:00"
) -> DataFrame:
    """Monthly totals that changed because records landed after ``as_of``.

    ``before`` merges only records landed before the cutoff, ``after`` all of
    them. Both current versions of a row_id come from one shuffle on
    ``row_id``; each contributes to its month, and months are summed once.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    pairs = versions_before_and_after(
        read_order_lines(spark, folder), read_landed_files(spark, folder), cutoff
    )
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("before").alias("v")),
                F.struct(F.lit(1).alias("side"), F.col("after").alias("v")),
            )
        ).alias("s")
    ).where(F.col("s.v").isNotNull())
    money = F.col("s.v.sales")
    is_after = F.col("s.side") == 1
    out = sides.groupBy(month_start(F.col("s.v.order_date")).alias("ds")).agg(
        F.coalesce(ops.money_sum(F.when(~is_after, money)), F.lit(0.0)).alias("total_before"),
        F.coalesce(ops.money_sum(F.when(is_after, money)), F.lit(0.0)).alias("total_after"),
        F.count_if(~is_after).cast("bigint").alias("lines_before"),
        F.count_if(is_after).cast("bigint").alias("lines_after"),
    )
    changed = (F.col("total_before") != F.col("total_after")) | (
        F.col("lines_before") != F.col("lines_after")
    )
    return out.where(changed).select(
        "ds", "total_before", "total_after",
        (F.col("total_after") - F.col("total_before")).alias("change"),
        "lines_before", "lines_after",
    )


def monthly_sales_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """One gap-free monthly series per ship-to market (trimmed, lower-cased)."""
    return keyed_series(spark, folder, market=series_key("market"))


def yoy_change_drivers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten products that moved each month's sales most against a year before."""
    sold = facts(spark, folder).select("product_id", "order_date", "sales")
    monthly = ops.monthly_sum(sold, "order_date", "sales", ["product_id"])
    return ops.change_drivers(monthly, monthly_sales_total(spark, folder), "product_id", k)
