"""Laws of the model jobs: complete reports, one estimate per prospect, mixes between their parts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tailcast.operators.models import TweedieRegression, expert_estimators, prep_pipeline
from tailcast.operators.scores import gate_quality


def test_gate_quality_of_known_decisions(spark):
    pairs = [("low", "low"), ("low", "low"), ("low", "middle"), ("middle", "middle"), ("middle", "low")]
    scored = spark.createDataFrame([("oof", a, p) for a, p in pairs], "evaluation string, actual string, pred_class string")
    got = {(r.evaluation, r.actual): r for r in gate_quality(scored, ["oof", "holdout"], ["low", "middle", "high"]).collect()}
    assert len(got) == 6
    low, high = got["oof", "low"], got["oof", "high"]
    assert (low.n, low.pred_low, low.pred_middle, low.pred_high) == (3, 2, 1, 0)
    assert (low.precision, low.recall, low.f1, low.accuracy) == pytest.approx((2 / 3, 2 / 3, 2 / 3, 3 / 5))
    assert (high.n, high.precision, high.recall, high.f1) == (0, 0, 0, 0)
    assert low.macro_f1 == pytest.approx((2 / 3 + 1 / 2 + 0) / 3)
    assert got["holdout", "low"].n == 0 and got["holdout", "low"].accuracy == 0


def test_tweedie_regression_reaches_the_optimum_despite_huge_targets(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) * [1, 1, 0]
    y = np.exp(3 + x[:, 0]) * (rng.random(400) > 0.2)
    y[:3] = 40_000
    rows = [(Vectors.dense(a), float(b)) for a, b in zip(x, y)]
    model = TweedieRegression(1.4).fit(spark.createDataFrame(rows, ["lin_features", "_t_pois"]))

    def loss(coefficients, intercept):
        eta = x @ coefficients + intercept
        return (np.exp(0.6 * eta) / 0.6 + y * np.exp(-0.4 * eta) / 0.4).mean() + (coefficients**2).sum() / 2

    found = np.append(model.coefficients.toArray(), model.intercept)
    least = loss(found[:3], found[3])
    for i in range(4):
        for move in (-0.01, 0.01):
            other = found + move * (np.arange(4) == i)
            assert loss(other[:3], other[3]) > least


def test_linear_experts_see_the_fine_cuisine(spark):
    # made up for the test: sales depend on nothing but the fine cuisine
    rows = [("noodles", f"fine{i % 4}", 10.0, float(20 * 3 ** (i % 4))) for i in range(400)]
    df = spark.createDataFrame(rows, "coarse string, fine string, seats double, amount double")
    df = df.selectExpr("*", "ln(1 + amount) AS _t_log", "amount AS _t_pois")
    experts = expert_estimators(n_rows=400)
    for names in ([], ["fine"]):
        prepared = prep_pipeline(["seats"], ["coarse", "fine"], [], names).fit(df).transform(df)
        for expert in ("ridge", "tweedie"):
            found = experts[expert][0].fit(prepared).transform(prepared).groupBy("fine").agg({"prediction": "avg"}).collect()
            means = [r[1] for r in sorted(found)]
            assert (means == sorted(means) and means[3] - means[0] > 0.3) if names else np.ptp(means) < 1e-6
