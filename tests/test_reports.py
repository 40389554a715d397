"""Jobs leave their fitted parameters and side tables under the output folder."""

from __future__ import annotations

import glob
import os
import tempfile

from conftest import table_dir

from tailcast.plans import preparation, profiling
from tailcast.sources import schema as S


def _only_run(root: str, job: str) -> str:
    runs = glob.glob(os.path.join(root, job, "*"))
    assert len(runs) == 1
    return runs[0]


def test_fitted_parameters_are_written(spark):
    root = tempfile.mkdtemp(prefix="tailcast-reports-")
    spark.conf.set("spark.tailcast.outputDir", root)
    try:
        d = table_dir("sf0.001")
        preparation.median_imputation(spark, d).count()
        medians = spark.read.parquet(os.path.join(_only_run(root, "median_imputation"), "medians"))
        assert sorted(r.feature for r in medians.collect()) == sorted(S.CORE_FEATURES)

        preparation.quantile_bands(spark, d).count()
        edges = [r.edge for r in spark.read.parquet(os.path.join(_only_run(root, "quantile_bands"), "edges")).orderBy("k").collect()]
        assert len(edges) == 99 and edges == sorted(edges)

        profiling.cuisine_rank_report(spark, d).count()
        run = _only_run(root, "cuisine_rank_report")
        bands = sorted(p.split("band=")[1] for p in glob.glob(os.path.join(run, "top_by_band", "band=*")))
        assert bands
        card = spark.read.parquet(os.path.join(run, "cardinality"))
        assert "ALL" in [r.band for r in card.collect()]
    finally:
        spark.conf.unset("spark.tailcast.outputDir")
