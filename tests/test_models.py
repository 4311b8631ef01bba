"""Stored-model jobs checked against DuckDB SQL over the stored coefficients."""

from __future__ import annotations

import pytest

from monthcast.plans import model_jobs, model_sql
from tests.oracle import assert_matches, duck

SERIES = ["series_level", "series_value"]
CASES = [
    (model_jobs.load_current_models, model_sql.LOAD_CURRENT_MODELS_SQL, SERIES),
    (model_jobs.validate_stored_models, model_sql.VALIDATE_STORED_MODELS_SQL, ["model_id"]),
    (model_jobs.future_frame, model_sql.FUTURE_FRAME_SQL, SERIES + ["ds"]),
    (model_jobs.score_stored_models, model_sql.SCORE_STORED_MODELS_SQL, SERIES + ["ds"]),
    (model_jobs.holdout_metrics_stored_models, model_sql.HOLDOUT_METRICS_STORED_MODELS_SQL, SERIES),
    (model_jobs.forecast_overlay, model_sql.FORECAST_OVERLAY_SQL, ["ds"]),
    (model_jobs.trend_changepoints, model_sql.TREND_CHANGEPOINTS_SQL, ["sub_category"]),
    (model_jobs.standardize_regressors, model_sql.STANDARDIZE_REGRESSORS_SQL, ["sub_category", "order_date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql, key):
    path = request.getfixturevalue(folder)
    assert_matches(job(spark, path), duck(path, sql), key=key, rel=1e-9, abs_=1e-6)
