"""Published report history, the current report and dashboard measures.

A series is ``(series_level, series_value)``; a null ``series_value`` is one
series (the total). Window partitioning and grouping treat null as a value,
and every join on the series uses null-safe equality.

Every measure works per series, so the current report's one shuffle on the
series keys is reused: grouping or windowing by the same keys afterwards
needs no new exchange. The one measure that ranks across all series of a
level uses :func:`monthcast.operators.ranking.global_row_number`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.calendar import months_between_starts
from monthcast.operators.ranking import global_row_number

SERIES = ("series_level", "series_value")


def _a() -> Column:
    return F.col("Actual_Sales")


def _f() -> Column:
    return F.col("Forecasted_Sales")

REPORT_VALUES = (
    "Forecasted_Sales", "Forecast_Lower_Bound", "Forecast_Upper_Bound", "Forecast_Trend",
    "Forecast_Yearly_Seasonality", "Actual_Sales",
)


def type_label(actual: Column | None = None) -> Column:
    """``Forecast`` where the actual is missing, else ``Actual``."""
    actual = _a() if actual is None else actual
    return F.when(actual.isNull(), F.lit("Forecast")).otherwise(F.lit("Actual"))


def _series_window() -> Window:
    return Window.partitionBy(*SERIES)


def current_report(history: DataFrame) -> DataFrame:
    """The rows of each series' latest run, one per Date, labels repaired.

    The latest run has the greatest ``published_at`` (ties: greater run_id).
    Because the answer depends only on the set of rows, merging a new run is
    ``current_report(current.unionByName(new_run))``: the series it covers
    are replaced whole, months it no longer publishes disappear, and other
    series are untouched.
    """
    latest = _series_window().orderBy(F.col("published_at").desc(), F.col("run_id").desc())
    ranked = history.withColumn("_run_rank", F.dense_rank().over(latest)).where("_run_rank = 1")
    once = ranked.dropDuplicates([*SERIES, "Date"])
    return once.select(
        *SERIES, "run_id", "published_at", "Date", *REPORT_VALUES, type_label().alias("Type")
    )


def relabel(history: DataFrame) -> DataFrame:
    """Every stored row's label beside the recomputed one."""
    fixed = type_label()
    return history.select(
        "run_id", *SERIES, "Date",
        F.col("Type").alias("stored_type"),
        fixed.alias("type_fixed"),
        (F.col("Type").isNull() | (F.col("Type") != fixed)).alias("mismatch"),
    )


def run_over_run_change(history: DataFrame) -> DataFrame:
    """How each series' forecast for a Date moved from one run to the next."""
    rows = history.dropDuplicates([*SERIES, "Date", "run_id"]).where(_f().isNotNull())
    runs = history.select(*SERIES, "run_id", "published_at").distinct()
    order = _series_window().orderBy("published_at", "run_id")
    chain = runs.withColumn("prev_run_id", F.lag("run_id").over(order)).where(
        F.col("prev_run_id").isNotNull()
    )
    cur = rows.select(*SERIES, "Date", "run_id", _f().alias("forecast")).join(
        chain.select(*SERIES, "run_id", "prev_run_id"),
        [rows[s].eqNullSafe(chain[s]) for s in SERIES] + [rows["run_id"] == chain["run_id"]],
    ).select(rows["series_level"], rows["series_value"], "Date", rows["run_id"], "prev_run_id", "forecast")
    prev = rows.select(
        F.col("series_level").alias("_l"), F.col("series_value").alias("_v"),
        F.col("Date").alias("_d"), F.col("run_id").alias("_r"), _f().alias("prev_forecast"),
    )
    both = cur.join(
        prev,
        [cur["series_level"].eqNullSafe(prev["_l"]), cur["series_value"].eqNullSafe(prev["_v"]),
         cur["Date"] == prev["_d"], cur["prev_run_id"] == prev["_r"]],
    )
    change = F.col("forecast") - F.col("prev_forecast")
    return both.select(
        *SERIES, "Date", "run_id", "prev_run_id", "forecast", "prev_forecast",
        change.alias("change"),
        F.when(F.col("prev_forecast") != 0, change / F.col("prev_forecast")).alias("rel_change"),
    )


def total_actual(report: DataFrame) -> DataFrame:
    return report.groupBy(*SERIES).agg(F.sum(_a()).alias("total_actual"))


def total_forecast(report: DataFrame) -> DataFrame:
    return report.groupBy(*SERIES).agg(F.sum(_f()).alias("total_forecast"))


def avg_monthly_forecast(report: DataFrame) -> DataFrame:
    return (
        report.where(_f().isNotNull())
        .groupBy(*SERIES)
        .agg(F.avg(_f()).alias("avg_forecast"), F.count(F.lit(1)).cast("int").alias("n_months"))
    )


def _with_last_actual(report: DataFrame) -> DataFrame:
    """Add ``_L``, the series' last Date with an actual (null when none)."""
    return report.withColumn("_L", F.max(F.when(_a().isNotNull(), F.col("Date"))).over(_series_window()))


def next_month_forecast(report: DataFrame) -> DataFrame:
    """Forecast of the month right after each series' last actual month."""
    r = _with_last_actual(report).where(F.col("_L").isNotNull())
    nxt = F.add_months(F.col("_L"), 1)
    return r.groupBy(*SERIES).agg(
        F.max("_L").alias("last_actual"),
        F.max(nxt).alias("next_month"),
        F.max(F.when(F.col("Date") == nxt, _f())).alias("next_forecast"),
    )


def yoy_growth_forecast(report: DataFrame, base: str = "actual") -> DataFrame:
    """Forecast of the 12 months after L against the 12 months up to L.

    ``base`` chooses what the last twelve months are measured by: the actual
    sales (default) or the forecast of those months.
    """
    r = _with_last_actual(report).where(F.col("_L").isNotNull())
    L, d = F.col("_L"), F.col("Date")
    ahead = (d > L) & (d <= F.add_months(L, 12))
    behind = (d >= F.add_months(L, -11)) & (d <= L)
    out = r.groupBy(*SERIES).agg(
        F.max(L).alias("last_actual"),
        F.sum(F.when(ahead, _f())).alias("next_12"),
        F.sum(F.when(behind, _a() if base == "actual" else _f())).alias("last_12"),
    )
    growth = F.when(
        F.col("next_12").isNotNull() & F.col("last_12").isNotNull() & (F.col("last_12") != 0),
        F.col("next_12") / F.col("last_12") - 1,
    )
    return out.withColumn("growth", growth)


def monthly_performance(report: DataFrame) -> DataFrame:
    """Actual and forecast summed over the series of each level, by Date and Type."""
    return report.groupBy("series_level", "Date", "Type").agg(
        F.sum(_a()).alias("actual_sales"),
        F.sum(_f()).alias("forecasted_sales"),
        F.count(F.lit(1)).alias("n_series"),
    )


def trend_seasonality_view(report: DataFrame) -> DataFrame:
    """Trend and yearly effect by month, with each series' seasonal swing."""
    season = F.col("Forecast_Yearly_Seasonality")
    w = _series_window()
    swing = F.max(season).over(w) - F.min(season).over(w)
    return (
        report.withColumn("seasonal_swing", swing)
        .where(F.col("Forecast_Trend").isNotNull())
        .select(*SERIES, "Date", "Forecast_Trend", "Forecast_Yearly_Seasonality", "seasonal_swing")
    )


def confidence_band_view(report: DataFrame) -> DataFrame:
    """Forecast with its bounds per series; bounds are never summed."""
    return report.where(_f().isNotNull()).select(
        *SERIES, "Date", "Forecasted_Sales", "Forecast_Lower_Bound", "Forecast_Upper_Bound",
        (F.col("Forecast_Upper_Bound") - F.col("Forecast_Lower_Bound")).alias("band_width"),
        _a().isNull().alias("is_future"),
    )


def monthly_sales_by_year(report: DataFrame, years=range(2014, 2021)) -> DataFrame:
    """Forecast by calendar month, one column per year."""
    years = list(years)
    pivoted = (
        report.withColumn("_year", F.year("Date"))
        .groupBy(*SERIES, F.month("Date").alias("month"))
        .pivot("_year", years)
        .agg(F.sum(_f()))
    )
    return pivoted.select(
        *SERIES, "month", *[F.col(str(y)).alias(f"y{y}") for y in years]
    )


def month_of_year_share(report: DataFrame, measure: str = "Actual_Sales") -> DataFrame:
    """Each calendar month's share of the series' total of ``measure``."""
    per_month = report.groupBy(*SERIES, F.month("Date").alias("month")).agg(
        F.sum(measure).alias("_sum")
    )
    total = F.sum("_sum").over(_series_window())
    return per_month.select(
        *SERIES,
        "month",
        F.coalesce("_sum", F.lit(0.0)).alias("month_actual"),
        F.when(total != 0, F.coalesce("_sum", F.lit(0.0)) / total).alias("share"),
    )


def sales_to_forecast_variance(report: DataFrame) -> DataFrame:
    """Total actual minus total forecast per series (future and warm-up months
    weigh in, as published), and the same over months that have both."""
    both = _a().isNotNull() & _f().isNotNull()
    return report.groupBy(*SERIES).agg(
        (F.coalesce(F.sum(_a()), F.lit(0.0)) - F.coalesce(F.sum(_f()), F.lit(0.0))).alias("variance"),
        F.sum(F.when(both, _a() - _f())).alias("aligned_variance"),
        F.count_if(both).cast("int").alias("n_aligned"),
    )


def monthly_variance(report: DataFrame, top: int | None = None) -> DataFrame:
    """Actual, forecast and their difference per month, ranked by the miss.

    With ``top``, only each series' ``top`` largest misses are kept.
    """
    rows = report.where(_a().isNotNull() & _f().isNotNull()).withColumn("variance", _a() - _f())
    order = _series_window().orderBy(F.abs("variance").desc(), F.col("Date").asc())
    ranked = rows.select(
        *SERIES, "Date", _a().alias("actual"), _f().alias("forecast"), "variance",
        F.row_number().over(order).alias("rank"),
    )
    return ranked if top is None else ranked.where(F.col("rank") <= top)


def holdout_metrics(report: DataFrame, horizon: int = 12) -> DataFrame:
    """MAE, MSE and RMSE of actual minus forecast over the last ``horizon``
    actual months of each series (months with both values)."""
    r = _with_last_actual(report).where(F.col("_L").isNotNull())
    L, d = F.col("_L"), F.col("Date")
    inside = (d >= F.add_months(L, 1 - horizon)) & (d <= L) & _a().isNotNull() & _f().isNotNull()
    err = F.when(inside, _a() - _f())
    out = r.groupBy(*SERIES).agg(
        F.max(L).alias("last_actual"),
        F.count(err).cast("int").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )
    return out.withColumn("rmse", F.sqrt("mse"))


def accuracy_ranking(metrics: DataFrame) -> DataFrame:
    """Rank series within each level by RMSE (ties by series_value, nulls first)."""
    scored = metrics.where(F.col("rmse").isNotNull()).select(*SERIES, "rmse")
    level_total = scored.groupBy(F.col("series_level").alias("_lvl")).agg(
        F.sum("rmse").alias("_level_rmse")
    )
    ranked = global_row_number(
        scored,
        ["series_level"],
        [F.col("rmse").asc(), F.col("series_value").asc_nulls_first()],
    )
    joined = ranked.join(level_total, ranked["series_level"] == level_total["_lvl"])
    return joined.select(
        *SERIES, "rmse", "rank",
        F.when(F.col("_level_rmse") != 0, F.col("rmse") / F.col("_level_rmse")).alias(
            "share_of_level"
        ),
    )


def accuracy_by_lead(history: DataFrame) -> DataFrame:
    """Error, bias and share inside the bounds of forecasts, by months ahead.

    Counts the months that a run forecast before their sales were known and
    that the series' latest run knows. All windows share the shuffle on the
    series.
    """
    rows = history.dropDuplicates([*SERIES, "run_id", "Date"])
    run = Window.partitionBy(*SERIES, "run_id")
    rows = rows.withColumns(
        {
            "_known_to": F.max(F.when(_a().isNotNull(), F.col("Date"))).over(run),
            "_latest": F.max(F.struct("published_at", "run_id")).over(_series_window())["run_id"],
        }
    )
    known = F.max(F.when(F.col("run_id") == F.col("_latest"), _a()))
    rows = rows.withColumn("_actual", known.over(Window.partitionBy(*SERIES, "Date")))
    outcomes = rows.where((F.col("Date") > F.col("_known_to")) & _f().isNotNull() & F.col("_actual").isNotNull())
    miss = F.col("_actual") - _f()
    low, high = F.col("Forecast_Lower_Bound"), F.col("Forecast_Upper_Bound")
    per_lead = outcomes.groupBy(
        *SERIES, months_between_starts(F.col("_known_to"), F.col("Date")).cast("int").alias("lead")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(miss)).alias("mae"),
        F.avg(miss).alias("bias"),
        F.count_if(low.isNotNull() & high.isNotNull()).alias("n_bounds"),
        F.count_if((low <= F.col("_actual")) & (F.col("_actual") <= high)).alias("n_inside"),
    )
    return per_lead.withColumn("coverage", F.when(F.col("n_bounds") > 0, F.col("n_inside") / F.col("n_bounds")))
