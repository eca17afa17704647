"""Regression: split sizes, the moment-based fit against least squares
(including collinear features), held-out metrics and the seasonal models."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.regression import CANDIDATES, RegressionStudy, holdout_size


def test_split_sizes():
    assert [holdout_size(n) for n in (4, 8, 10, 12, 33, 100)] == [2, 2, 3, 4, 10, 30]


def _study(spark, n=400, seed=3, collinear=False):
    rnd = random.Random(seed)
    seasons = ["Autumn", "Summer", "Winter", "Spring", None]
    rows = []
    for i in range(n):
        x = {c: rnd.gauss(0, 1) for c in CANDIDATES}
        x["rat_present"] = float(rnd.randint(0, 1))
        x["risk_bin"] = float(rnd.randint(0, 1))
        x["reward_bin"] = float(rnd.randint(0, 1))
        if collinear:
            x["ctx_intensity"] = 2.0 * x["ctx_food"]
        if i % 17 == 0:
            x["ctx_food"] = None
            if collinear:
                x["ctx_intensity"] = None
        delay = float(np.exp(1 + 0.5 * x["rat_present"] + 0.3 * x["hours_after_sunset"] + rnd.gauss(0, 0.2)) - 1)
        rows.append((i, delay, 0.1, 5.0, seasons[i % 5], *[x[c] for c in CANDIDATES]))
    schema = "row_id long, bat_landing_to_food double, efficiency double, seconds_after_rat_arrival double, season_label string, " + ", ".join(f"{c} double" for c in CANDIDATES)
    return spark.createDataFrame(rows, schema)


def _check_against_lstsq(model, seg="overall"):
    m = model.models[seg]
    train = model.design.where(~F.col("is_test") & (F.col("_seg") == seg)).toPandas()
    z = np.column_stack([(train[c] - m.means[c]) / m.sds[c] for c in m.kept])
    a = np.column_stack([np.ones(len(train)), z])
    sol, *_ = np.linalg.lstsq(a, train["label"].to_numpy(), rcond=None)
    assert m.intercept == pytest.approx(sol[0], abs=1e-8)
    for c, b in zip(m.kept, sol[1:]):
        assert m.coefficients[c] == pytest.approx(b, abs=1e-6)
    resid = train["label"].to_numpy() - a @ np.array([m.intercept] + [m.coefficients[c] for c in m.kept])
    assert abs(resid.sum()) < 1e-6
    assert np.abs(z.T @ resid).max() < 1e-6


def test_fit_matches_lstsq(spark):
    model = RegressionStudy(_study(spark), None).fit()
    m = model.models["overall"]
    assert m.target == "bat_landing_to_food" and m.log_target
    assert m.kept == CANDIDATES + ["season_Spring", "season_Summer", "season_Winter"]
    assert m.n_test == holdout_size(400) and m.n_train == 400 - m.n_test
    _check_against_lstsq(model)


def test_collinear_fit_is_minimum_norm(spark):
    model = RegressionStudy(_study(spark, collinear=True), None).fit()
    m = model.models["overall"]
    assert m.coefficients["ctx_food"] == pytest.approx(m.coefficients["ctx_intensity"], rel=1e-6)


def test_metrics_agree_with_predictions(spark):
    model = RegressionStudy(_study(spark), None).fit()
    pred = model.predictions().toPandas()
    met = model.metrics().collect()[0]
    e = pred["residual"].to_numpy()
    y = pred["label"].to_numpy()
    assert met.n_test == len(pred)
    assert met.mae == pytest.approx(np.abs(e).mean())
    assert met.rmse == pytest.approx(np.sqrt((e**2).mean()))
    assert met.r2 == pytest.approx(1 - (e**2).sum() / ((y - y.mean()) ** 2).sum())


def test_segments_are_independent(spark):
    model = RegressionStudy(_study(spark), "season_label").fit()
    assert sorted(model.models) == ["Autumn", "Spring", "Summer", "Winter"]
    for seg in model.models:
        assert not any(c.startswith("season_") for c in model.models[seg].kept)
        _check_against_lstsq(model, seg)


def test_fallback_target_and_dropped_features(spark):
    base = _study(spark, n=12)
    few = base.withColumn(
        "bat_landing_to_food", F.when(F.col("row_id") < 7, F.col("bat_landing_to_food"))
    ).withColumn("time_since_rat_left", F.lit(None).cast("double")).withColumn("risk_bin", F.lit(1.0))
    model = RegressionStudy(few, None)
    m = model.models["overall"]
    assert m.target == "efficiency" and not m.log_target
    assert "time_since_rat_left" not in m.kept and "risk_bin" not in m.kept


def test_a_fit_writes_its_rows_once(spark, monkeypatch):
    from cohortlab.operators import regression

    written = []
    store = regression.reuse
    monkeypatch.setattr(regression, "reuse", lambda df: written.append(df.columns) or store(df))
    RegressionStudy(_study(spark), "season_label").fit()
    assert len(written) == 1
