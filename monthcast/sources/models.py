"""The model table on storage: one row of coefficients per fitted series."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators.models import MODEL_COLUMNS, MODEL_SCHEMA
from monthcast.sources.tables import publish_version, read_current


def save_models(models: DataFrame, path: str, ended: DataFrame | None = None) -> DataFrame:
    """Put fitted models in the model table at ``path``, one row per series.

    A series' earlier model is replaced; other series keep theirs, but those
    in ``ended`` (``series_level, series_value``) lose it. Returns
    the stored rows of the series in ``models``, which stay readable when
    later runs replace them. The fit runs once, for the write.
    """
    spark = models.sparkSession
    fresh = f"{path}/fits-{uuid.uuid4().hex}"
    models.select(*MODEL_COLUMNS).write.parquet(fresh)
    fitted = spark.read.schema(MODEL_SCHEMA).parquet(fresh)
    earlier = read_current(spark, path, MODEL_SCHEMA)
    table = fitted
    if earlier is not None:
        series = ("series_level", "series_value")
        left_out = fitted.select(*series)
        if ended is not None:
            left_out = left_out.union(ended.select(*series))
        left_out = left_out.toDF("_level", "_value")
        same = F.col("series_level").eqNullSafe(F.col("_level")) & F.col("series_value").eqNullSafe(F.col("_value"))
        table = earlier.join(left_out, same, "left_anti").unionByName(fitted)
    publish_version(table, path)
    return fitted


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivered model table at ``path``; a missing table is an error."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def load_fitted_models(spark: SparkSession, path: str) -> DataFrame:
    """Read the model table that ``save_models`` keeps at ``path``."""
    models = read_current(spark, path, MODEL_SCHEMA)
    if models is None:
        raise FileNotFoundError(f"no model table at {path}")
    return models
