"""Kernel SVMs and grid searches on small made-up rows."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from tailcast.operators import models as M


@pytest.fixture(scope="module")
def rings(spark):
    """Made-up points: class ``in`` lies inside the ring of class ``out``, so no straight line parts them."""
    rng = np.random.default_rng(1)
    angle, inner = rng.uniform(0, 2 * np.pi, 400), np.arange(400) % 2 == 0
    radius = np.where(inner, 0.5, 2.0) + rng.normal(0, 0.1, 400)
    rows = [(f"R{i}", "in" if n else "out", [float(r * np.cos(a)), float(r * np.sin(a))])
            for i, (a, r, n) in enumerate(zip(angle, radius, inner))]
    df = spark.createDataFrame(rows, "KEY string, label string, x array<double>")
    return df.select("KEY", "label", array_to_vector("x").alias("lin_features"), array_to_vector("x").alias("tree_features")).cache()


def test_kernel_svm_parts_rings_with_calibrated_probabilities(rings):
    svm = M.fit_kernel_svm(rings, "label", ["in", "out"], 2, c=1.0, gamma=0.5)
    rows = M.decide(svm.transform(rings), ["in", "out"]).collect()
    assert np.mean([r.label == r.pred_class for r in rows]) > 0.99
    assert all(abs(r.p_in + r.p_out - 1) < 1e-9 for r in rows)
