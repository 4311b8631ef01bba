"""Jobs over the model table, and jobs that fit, score and publish models.

Stored models live in ``forecast_models`` of the input folder; models fitted
by these jobs go to the workspace's model table, one row per series: a new fit
replaces the series' earlier one. Published reports become the current version of the
workspace's report table and are counted after writing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.functions.parsing import series_key
from monthcast.operators import fitting
from monthcast.operators import models as mops
from monthcast.operators import series as sops
from monthcast.plans import series_jobs
from monthcast.plans.ingest_jobs import upsert_order_facts
from monthcast.sources.models import load_models, save_models
from monthcast.sources.tables import publish_version, read_current, table_path

SERIES = ["series_level", "series_value"]
HORIZON = 12
PUBLISH_PERIODS = 24


class PublishCountMismatch(RuntimeError):
    """The written report table does not hold the rows the job produced."""


def read_models(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model table of a folder; a missing table is an error."""
    return load_models(spark, f"{folder.rstrip('/')}/forecast_models.parquet")


def current_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """The current fit of each series in a folder's model table."""
    return mops.current_models(read_models(spark, folder))


def _stored_levels() -> dict[str, Column | None]:
    return {
        "total": None,
        "segment": series_key("segment"),
        "sub_category": series_key("sub_category"),
    }


def _level_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return mops.level_actuals(series_jobs.facts(spark, folder), _stored_levels())


def load_current_models(spark: SparkSession, folder: str) -> DataFrame:
    """The current fit of each stored series, all columns unchanged."""
    return current_stored_models(spark, folder).select(*mops.MODEL_COLUMNS)


def validate_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Consistency problems of every stored model row."""
    return mops.validate_models(read_models(spark, folder))


def future_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring calendar of each current 'ok' model, 24 months past training."""
    cal = mops.future_frame(current_stored_models(spark, folder), PUBLISH_PERIODS)
    return cal.select(*SERIES, "ds", "year", "month", "quarter", "is_future")


def score_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Point forecast and components of each current model over its calendar."""
    scored = mops.score(mops.future_frame(current_stored_models(spark, folder), PUBLISH_PERIODS))
    return scored.select(*SERIES, "model_id", "ds", "t", "trend", "yearly", "reg_effect", "yhat")


def prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Lower and upper bounds of each current model for every scored month."""
    out = mops.prediction_intervals(current_stored_models(spark, folder), PUBLISH_PERIODS)
    return out.select(*SERIES, "ds", "yhat", "yhat_lower", "yhat_upper")


def holdout_metrics_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, MSE and RMSE of each current model on the 12 months after training."""
    models = current_stored_models(spark, folder)
    scored = mops.score(mops.future_frame(models, HORIZON))
    return mops.holdout_metrics(models, scored, _level_actuals(spark, folder), HORIZON)


def forecast_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """The total model's fit beside actual monthly sales, by role."""
    model = current_stored_models(spark, folder).where(F.col("series_level") == "total")
    scored = mops.score(mops.future_frame(model, HORIZON)).select("ds", "yhat", "trend", "yearly")
    actuals = series_jobs.monthly_sales_total(spark, folder).select(F.col("ds").alias("_ads"), "y")
    window = model.select("train_start", "train_end")
    both = scored.join(actuals, scored["ds"] == actuals["_ads"], "full_outer")
    both = both.select(F.coalesce("ds", "_ads").alias("ds"), "y", "yhat", "trend", "yearly")
    # the window side is the single current total model (or nothing)
    tagged = both.join(window, F.lit(True), "left")
    role = (
        F.when((F.col("ds") >= F.col("train_start")) & (F.col("ds") <= F.col("train_end")), "train")
        .when((F.col("ds") > F.col("train_end")) & (F.col("ds") <= F.add_months("train_end", HORIZON)), "test")
        .otherwise("other")
    )
    return tagged.select("ds", "y", "yhat", "trend", "yearly", role.alias("role"))


def write_report(spark: SparkSession, folder: str, report: DataFrame, name: str) -> DataFrame:
    """Replace the named report table and return its stored rows."""
    target = table_path(spark, folder, name)
    result = publish_version(report, target)
    if not result.ok:
        raise PublishCountMismatch(f"{name} wrote {result.actual} of {result.expected} rows")
    return read_current(spark, target)


def publish_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the total series' report table from its current stored model."""
    model = current_stored_models(spark, folder).where(F.col("series_level") == "total")
    forecast = mops.prediction_intervals(model, PUBLISH_PERIODS)
    actuals = series_jobs.monthly_sales_total(spark, folder).select(
        F.lit("total").alias("series_level"), F.lit(None).cast("string").alias("series_value"), "ds", "y"
    )
    report = mops.publish(forecast, actuals).drop(*SERIES)
    return write_report(spark, folder, report, "published_report_total")


def publish_forecast_all_series(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one report group per current stored model, all in one job."""
    models = current_stored_models(spark, folder)
    forecast = mops.prediction_intervals(models, PUBLISH_PERIODS)
    actuals = mops.model_actuals(models, _level_actuals(spark, folder))
    report = mops.publish(forecast, actuals)
    return write_report(spark, folder, report, "published_report")


# ------------------------------------------------------------- fitting jobs


def _sub_category_features(spark: SparkSession, folder: str) -> DataFrame:
    return series_jobs.build_features_by_sub_category(spark, folder)


def trend_changepoints(spark: SparkSession, folder: str) -> DataFrame:
    """Changepoint candidates of each sub-category series' training months."""
    train = _sub_category_features(spark, folder).where(F.col("split") == "train")
    return fitting.trend_changepoints(train, ["sub_category"])


def standardize_regressors(spark: SparkSession, folder: str) -> DataFrame:
    """Training statistics and scaled regressors of each sub-category month."""
    return fitting.standardize_regressors(_sub_category_features(spark, folder), ["sub_category"])


def identified(fits: DataFrame, keys: Sequence[str], level: str) -> DataFrame:
    """Give fitted rows the series columns of the model table."""
    value = F.col(keys[0]).cast("string") if keys else F.lit(None).cast("string")
    return fits.select(
        F.lit(level).alias("series_level"), value.alias("series_value"), *[c for c in fits.columns if c not in keys]
    )


def stamped(fits: DataFrame) -> DataFrame:
    """Give fitted rows a fit time and a model id."""
    fitted_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    dated = fits.withColumn("fitted_at", F.lit(fitted_at).cast("timestamp_ntz"))
    model_id = F.abs(F.xxhash64("series_level", "series_value", "fitted_at"))
    return dated.withColumn("model_id", model_id)


def _save_models(spark: SparkSession, folder: str, fits: DataFrame, keys: Sequence[str],
                 level: str) -> DataFrame:
    """Store fitted models in place of the series' earlier ones.

    Returns the stored rows, so the fit runs once and later steps score the
    stored coefficients.
    """
    return save_models(stamped(identified(fits, keys, level)), table_path(spark, folder, "models"))


def labelled_months(spark: SparkSession, folder: str, series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Months of every series as warm-up, train or test, with calendar parts.

    Stored as a table: fit, scoring and report all read it, so the facts are
    merged and summed a single time, and the lineage is cut there.
    """
    pos = sops.positions(series.select(*keys, "ds", "y"), keys)
    label = F.when(F.col("n_fwd") <= 12, F.lit("warmup")).otherwise(sops.split_label(F.col("n_back"), HORIZON))
    labelled = sops.with_calendar(pos).select(*keys, "ds", "y", "year", "month", "quarter", label.alias("split"))
    return staged(spark, folder, labelled, "labelled")


def staged(spark: SparkSession, folder: str, rows: DataFrame, name: str) -> DataFrame:
    """Write rows that a job reads several times to a folder of their own."""
    stage = table_path(spark, folder, f"stages/{name}-{uuid.uuid4().hex}")
    rows.write.parquet(stage)
    return spark.read.schema(rows.schema).parquet(stage)


FIT_COLUMNS = [part.strip().split(" ")[0] for part in fitting.FIT_FIELDS.split(", ")]


def fit_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store one model per sub-category from its training rows."""
    feats = _sub_category_features(spark, folder).select(
        "sub_category", F.col("order_date").alias("ds"), F.col("total_monthly_sales").alias("y"),
        "year", "month", "quarter", "split",
    )
    fits = fitting.fit_models(feats, ["sub_category"])
    stored = _save_models(spark, folder, fits, ["sub_category"], "sub_category")
    return stored.select(F.col("series_value").alias("sub_category"), *FIT_COLUMNS)


def evaluate(series: DataFrame, keys: Sequence[str], level: str, spark: SparkSession,
             folder: str, cfg: fitting.FitConfig = fitting.FitConfig()) -> DataFrame:
    """Warm-up, chronological split, fit, holdout scoring and metrics per series.

    ``series`` holds ``keys, ds, y`` with at most one key column (none for
    the total). Every series gets a row; series too short to fit keep a
    ``too_short`` status with null metrics and every holdout month missing.
    """
    keys = list(keys)
    if len(keys) > 1:
        raise ValueError("evaluate takes at most one series key column")
    sid = "series_value"
    ident = F.col(keys[0]).cast("string") if keys else F.lit(None).cast("string")
    labelled = labelled_months(spark, folder, series.select(ident.alias(sid), "ds", "y"), [sid])
    split = labelled.where(F.col("split") != "warmup")
    is_train = F.col("split") == "train"
    spans = split.groupBy(sid).agg(
        F.count_if(is_train).cast("int").alias("n_train"),
        F.min(F.when(is_train, F.col("ds"))).alias("train_start"),
        F.max(F.when(is_train, F.col("ds"))).alias("train_end"),
        F.min(F.when(~is_train, F.col("ds"))).alias("test_start"),
        F.max(F.when(~is_train, F.col("ds"))).alias("test_end"),
        F.count_if(~is_train).cast("int").alias("n_test"),
    )
    stored = _save_models(spark, folder, fitting.fit_models(split, [sid], cfg), [sid], level)
    scored = mops.score(mops.future_frame(stored, HORIZON)).where("is_future").select(
        F.col(sid).alias("_p"), F.col("ds").alias("_pds"), "yhat"
    )
    test = split.where(~is_train)
    joined = test.join(
        scored, [test[sid].eqNullSafe(scored["_p"]), test["ds"] == scored["_pds"]], "left"
    )
    err = F.col("y") - F.col("yhat")
    metrics = joined.groupBy(sid).agg(
        F.count_if(F.col("yhat").isNull()).cast("int").alias("n_missing"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )
    out = labelled.select(sid).distinct()
    for part in (spans, stored.select(sid, "status"), metrics):
        renamed = part.withColumnRenamed(sid, "_k")
        out = out.join(renamed, out[sid].eqNullSafe(renamed["_k"]), "left").drop("_k")
    fitted = F.col("status") == "ok"
    n_test = F.coalesce("n_test", F.lit(0))
    return out.select(
        *([F.col(sid).alias(keys[0])] if keys else []),
        F.coalesce(F.col("status"), F.lit("too_short")).alias("status"),
        F.coalesce("n_train", F.lit(0)).alias("n_train"),
        "train_start", "train_end", "test_start", "test_end",
        n_test.alias("n_test"),
        F.when(fitted, F.col("n_missing")).otherwise(n_test).alias("n_missing"),
        F.when(fitted, F.col("mae")).alias("mae"),
        F.when(fitted, F.col("mse")).alias("mse"),
        F.when(fitted, F.sqrt("mse")).alias("rmse"),
    )


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the total series' model and score it on its last twelve months."""
    series = series_jobs.monthly_sales_total(spark, folder).drop("n_lines")
    return evaluate(series, [], "total", spark, folder)


def train_and_evaluate_by_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and score one model per sub-category series in one job."""
    series = series_jobs.monthly_sales_by_sub_category(spark, folder).drop("n_lines")
    return evaluate(series, ["sub_category"], "sub_category", spark, folder)


def train_and_evaluate_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and score one model per customer series in one job."""
    series = series_jobs.monthly_sales_by_customer(spark, folder).drop("n_lines")
    return evaluate(series, ["customer_id"], "customer", spark, folder)


def refit_and_publish_by_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Fit fresh sub-category models and publish each series' report."""
    months = series_jobs.monthly_sales_by_sub_category(spark, folder).drop("n_lines")
    labelled = labelled_months(spark, folder, months, ["sub_category"])
    fits = fitting.fit_models(labelled.where(F.col("split") != "warmup"), ["sub_category"])
    stored = _save_models(spark, folder, fits, ["sub_category"], "sub_category")
    forecast = mops.prediction_intervals(stored, PUBLISH_PERIODS)
    actuals = identified(labelled.select("sub_category", "ds", "y"), ["sub_category"], "sub_category")
    report = mops.publish(forecast, actuals).drop("series_level").withColumnRenamed(
        "series_value", "sub_category"
    )
    return write_report(spark, folder, report, "published_report_sub_category")


def run_forecast_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """From landed records to the published report of every series, in one job.

    Merges the landed records into the current facts, builds the total,
    segment and sub-category series from them, fits and stores one model per
    series, scores the last twelve months (table ``forecast_cycle_metrics``)
    and publishes from the stored models. A series that is too short to fit
    keeps its actual months without a forecast.
    """
    actuals = mops.level_actuals(upsert_order_facts(spark, folder), _stored_levels())
    labelled = labelled_months(spark, folder, actuals.withColumnRenamed("key", "series_value"), SERIES)
    stored = save_models(stamped(fitting.fit_models(labelled, SERIES)), table_path(spark, folder, "models"))
    scored = mops.score(mops.future_frame(stored, HORIZON))
    known = labelled.select("series_level", F.col("series_value").alias("key"), "ds", "y")
    metrics = mops.holdout_metrics(stored, scored, known, HORIZON)
    write_report(spark, folder, metrics, "forecast_cycle_metrics")
    report = mops.publish(mops.prediction_intervals(stored, PUBLISH_PERIODS), labelled.select(*SERIES, "ds", "y"))
    return write_report(spark, folder, report, "published_report_cycle")


BACKTEST_START = "2015-01-01"
BACKTEST_CUTOFFS = ("2016-12-01", "2017-12-01", "2018-12-01")


def backtest_by_sub_category(
    spark: SparkSession, folder: str, start: str = BACKTEST_START, cutoffs: Sequence[str] = BACKTEST_CUTOFFS
) -> DataFrame:
    """How the model would have forecast the year after each cutoff.

    For every sub-category and cutoff the model sees the months from
    ``start`` to the cutoff and forecasts the twelve after it. ``naive_*``
    are the errors of repeating last year's month, ``skill`` the share of
    that error which the model saves.
    """
    keys = ["sub_category", "cutoff"]
    months = series_jobs.monthly_sales_by_sub_category(spark, folder).drop("n_lines")
    months = sops.lag_features(months, ["sub_category"], lags=(12,), name="naive").fillna(0.0, ["naive"])
    runs = months.withColumn("cutoff", F.explode(F.array(*[F.lit(c).cast("date") for c in cutoffs])))
    ds, cutoff = F.col("ds"), F.col("cutoff")
    split = F.when((ds > cutoff) & (ds <= F.add_months(cutoff, HORIZON)), "test").when(
        (ds >= F.lit(start).cast("date")) & (ds <= cutoff), "train"
    )
    runs = sops.with_calendar(runs.withColumn("split", split).where(F.col("split").isNotNull()))
    run = Window.partitionBy(*keys)
    counted = runs.withColumns(
        {f"n_{part}": F.count_if(F.col("split") == part).over(run).cast("int") for part in ("train", "test")}
    )
    counted = staged(spark, folder, counted.where(F.col("n_test") > 0), "backtest")
    fits = fitting.fit_models(counted.select(*keys, "ds", "y", *fitting.REGRESSORS, "split"), keys)
    scored = mops.score(mops.future_frame(fits, HORIZON, keys)).where("is_future").select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("ds").alias("_ds"), "yhat"
    )
    test = counted.where(F.col("split") == "test")
    same = [test[k].eqNullSafe(scored[f"_{k}"]) for k in keys] + [test["ds"] == scored["_ds"]]
    miss, naive = F.col("y") - F.col("yhat"), F.col("y") - F.col("naive")
    errors = test.join(scored, same, "left").groupBy(*keys, "n_train", "n_test").agg(
        F.avg(F.abs(miss)).alias("mae"),
        F.sqrt(F.avg(miss * miss)).alias("rmse"),
        F.avg(F.abs(naive)).alias("naive_mae"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
    )
    return errors.select(
        *keys,
        F.when(F.col("n_train") < 2, "too_short").otherwise("ok").alias("status"),
        "n_train", "n_test", "mae", "rmse", "naive_mae", "naive_rmse",
        F.when(F.col("naive_mae") != 0, 1 - F.col("mae") / F.col("naive_mae")).alias("skill"),
    )
