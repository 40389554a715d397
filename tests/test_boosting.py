"""Boosted trees on small made-up rows, held against MLlib's."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tailcast.operators.boosting import BoostedTrees, fit_boosted_trees, split_points


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows; two features have few distinct values, one has more than bins."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, 20, (600, 3)).astype(float)
    x[:, 2] = rng.gamma(2, size=600)
    y = x[:, 2] + np.where(x[:, 0] > 8, 3.0, -1.0) + 0.2 * x[:, 1] + rng.normal(0, 0.3, 600)
    held = rng.random(600) < 0.2
    rows = [(i, Vectors.dense(a), float(b), float(b > 2), float(1 + i % 3), bool(h)) for i, (a, b, h) in enumerate(zip(x, y, held))]
    return spark.createDataFrame(rows, ["id", "x", "y", "side", "w", "held"]).repartition(3, "id").cache()


def test_regression_gives_mllib_predictions(rows):
    ours = fit_boosted_trees(rows, [F.col("y")], "x", rounds=12, depth=3)[0]
    theirs = GBTRegressor(featuresCol="x", labelCol="y", maxIter=12, maxDepth=3, stepSize=0.1).fit(rows)
    found = theirs.transform(ours.transform(rows, "ours")).select("ours", "prediction").collect()
    assert len(found) == 600 and max(abs(r.ours - r.prediction) for r in found) < 1e-6
    assert ours.importances() == pytest.approx(theirs.featureImportances.toArray(), abs=1e-6)


def test_weighted_classes_fitted_together_give_mllib_scores(rows):
    sides = [2 * F.col("side") - 1, 1 - 2 * F.col("side")]
    ours = fit_boosted_trees(rows, sides, "x", "log", "w", rounds=8, depth=3, held="held")
    theirs = GBTClassifier(featuresCol="x", labelCol="side", weightCol="w", maxIter=8, maxDepth=3, stepSize=0.1,
                           validationIndicatorCol="held", validationTol=0.01).fit(rows)
    assert len(ours[0].trees) == len(ours[1].trees) == theirs.getNumTrees
    found = theirs.transform(ours[1].transform(ours[0].transform(rows, "a"), "b")).select("a", "b", "rawPrediction").collect()
    assert all(abs(r.a + r.b) < 1e-6 and abs(r.a - r.rawPrediction[1]) < 1e-6 for r in found)


def test_all_targets_share_the_passes_over_the_rows(spark, rows):
    """A class more must not cost further Spark jobs."""
    jobs = []
    for targets in (1, 4):
        spark.sparkContext.setJobGroup(f"targets-{targets}", "count jobs")
        fit_boosted_trees(rows, [F.col("y") + i for i in range(targets)], "x", rounds=3, depth=2)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"targets-{targets}")))
    spark.sparkContext.setJobGroup("", "")
    assert 0 < jobs[1] <= jobs[0]


def test_a_saved_model_gives_the_same_predictions(rows, tmp_path):
    model = fit_boosted_trees(rows, [F.col("y")], "x", "absolute", rounds=4, subsample=0.8, feature_share=0.8)[0]
    model.save(str(tmp_path / "model"))
    found = BoostedTrees.load(str(tmp_path / "model")).transform(model.transform(rows, "a"), "b").select("a", "b").collect()
    assert len({r.a for r in found}) > 5 and all(r.a == r.b for r in found)


@pytest.mark.parametrize("n,off", [(3200, 0), (32_000, 40)])
def test_bins_hold_equal_shares_of_the_rows(spark, n, off):
    rows = spark.range(0, n, 1, 1).selectExpr("array(sqrt(id), id % 3) AS x", "1.0D AS weight")
    (many, few), size = split_points(rows)
    assert size == n and few.tolist() == [0.5, 1.5] and len(many) == 31
    held = np.histogram(np.sqrt(np.arange(n)), [-1, *many, n])[0]
    assert abs(held - n / 32).max() <= off
