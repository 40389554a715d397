"""Small hand-made inputs for boundaries, missing values, quantiles and thresholds."""

from __future__ import annotations

import math

import numpy as np
from conftest import table_dir
from pyspark.sql import functions as F

from tailcast.functions.bands import RANK4, band_label
from tailcast.functions.exprs import safe_corr
from tailcast.operators import prepare as PR
from tailcast.operators import scores as SC
from tailcast.operators.correlate import target_correlation
from tailcast.operators.joins import complete_groups_filter, min_support_filter
from tailcast.plans.common import stores_in_range


def test_rank4_edges_and_strict_range(spark):
    df = spark.createDataFrame([(19.99,), (20.0,), (75.0,), (999.9,), (1000.0,), (None,)], "x double")
    got = [r[0] for r in df.select(band_label(F.col("x"), RANK4)).collect()]
    assert got == [None, "20~75", "75~150", "300~", None, None]
    kept = sorted(r.x for r in PR.range_filter(df, "x", 20, 1000).collect())
    assert kept == [75.0, 999.9]


def test_pairwise_correlation_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 5.0), (None, 3.0), (4.0, None), (7.0, 6.0)], "x double, y double")
    r = df.agg(safe_corr("y", "x").alias("r")).first().r
    assert math.isclose(r, 0.764265, rel_tol=1e-5)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(safe_corr("y", "x").alias("r")).first().r is None
    z = PR.Scaler.fit(const, ["x"]).column("x")
    assert [v[0] for v in const.select(z).collect()] == [0.0, 0.0, 0.0]


def test_group_thresholds(spark):
    rows = []
    for size in (10, 11, 29, 30, 49, 50):
        rows += [(f"g{size}", float(i), float(i * i % 7)) for i in range(size)]
    df = spark.createDataFrame(rows, "grp string, x double, y double")
    corr = {r.grp: r.correlation for r in target_correlation(df, "y", ["x"], ["grp"], min_rows=11).collect()}
    assert corr["g10"] is None and corr["g11"] is not None
    kept30 = {r.grp for r in min_support_filter(df, "grp", 30).select("grp").distinct().collect()}
    assert kept30 == {"g30", "g49", "g50"}
    with_gap = df.withColumn("x", F.when((F.col("grp") == "g50") & (F.col("y") == 0), F.lit(None)).otherwise(F.col("x")))
    kept = {r.grp for r in complete_groups_filter(with_gap, "grp", ["x"], 10).select("grp").distinct().collect()}
    assert "g50" not in kept and "g10" in kept


def test_unseen_level_becomes_null(spark):
    train = spark.createDataFrame([("a",), ("b",)], "cat string")
    test = spark.createDataFrame([("k1", "b"), ("k2", "c")], "KEY string, cat string")
    got = {r.KEY: (r.cat, r.n_unseen) for r in PR.align_categories(test, train, ["cat"]).collect()}
    assert got == {"k1": ("b", 0), "k2": (None, 1)}


def test_losses(spark):
    df = spark.createDataFrame([(100.0, 80.0), (100.0, 120.0), (0.0, 10.0)], "y double, pred_amount double")
    r = SC.error_metrics(df.withColumn("model", F.lit("m")), ["model"]).first()
    assert math.isclose(r.pinball_085, 7.1667, rel_tol=1e-4)
    assert math.isclose(r.mape, 20.0)


def test_stratified_split_quotas(spark):
    rows = [(f"k{i}", ["a", "b", "c"][i % 3] if i < 90 else "a") for i in range(103)]
    df = spark.createDataFrame(rows, "KEY string, label string")
    out = PR.stratified_split(df, "KEY", "label", 0.2, 42)
    test = out.filter("is_test").groupBy("label").count().collect()
    total = sum(r["count"] for r in test)
    assert total == math.ceil(0.2 * 103)
    sizes = dict(df.groupBy("label").count().collect())
    for r in test:
        assert abs(r["count"] - 0.2 * sizes[r.label]) <= 1
    again = PR.stratified_split(df.repartition(7), "KEY", "label", 0.2, 42)
    assert sorted(out.filter("is_test").select("KEY").collect()) == sorted(again.filter("is_test").select("KEY").collect())


def test_folds_balanced_within_class(spark):
    df = spark.createDataFrame([(f"k{i}", "a" if i % 4 else "b") for i in range(97)], "KEY string, c string")
    out = PR.stratified_folds(df, "KEY", "c", 5, 42)
    for cls in ("a", "b"):
        sizes = [r["count"] for r in out.filter(F.col("c") == cls).groupBy("fold").count().collect()]
        assert max(sizes) - min(sizes) <= 1


def test_ks_distance_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    y = np.round(rng.exponential(50, 400), 1)
    p = np.round(rng.exponential(60, 400), 1)
    df = spark.createDataFrame([("m", float(a), float(b)) for a, b in zip(y, p)], "model string, y double, p double")
    got = SC.ks_distance(df, "model", "y", "p", buckets=16).first().ks
    grid = np.unique(np.concatenate([y, p]))
    want = max(abs((y <= t).mean() - (p <= t).mean()) for t in grid)
    assert math.isclose(got, want, abs_tol=1e-12)


def test_blend_search_is_near_optimal(spark):
    rng = np.random.default_rng(5)
    n = 500
    y = rng.exponential(100, n)
    a, b, c = y * 0.8 + rng.normal(0, 10, n), y * 1.3 + rng.normal(0, 30, n), rng.exponential(100, n)
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(y, a, b, c)], "y double, a double, b double, c double")
    w, loss = SC.convex_blend_search(df, "y", ["a", "b", "c"], 0.85)
    assert all(x >= 0 for x in w) and math.isclose(sum(w), 1.0)

    def pin(ws):
        e = y - (ws[0] * a + ws[1] * b + ws[2] * c)
        return np.mean(np.maximum(0.85 * e, -0.15 * e))

    assert math.isclose(loss, pin(w), rel_tol=1e-9)
    best = min(pin((i / 50, j / 50, 1 - i / 50 - j / 50)) for i in range(51) for j in range(51 - i))
    assert loss <= best * 1.005
    assert loss <= min(pin((1, 0, 0)), pin((0, 1, 0)), pin((0, 0, 1)))


def test_wide_correlation_matrix_matches_sql_form(spark):
    from tailcast.operators.correlate import correlation_matrix, wide_correlation_matrix

    # made-up rows: gaps in different columns, a constant column and a group of one row
    rows = [("a", 1.0, 2.0, 5.0, None), ("a", 2.0, None, 5.0, 1.0), ("a", 3.0, 7.0, 5.0, 2.0),
            ("a", 4.0, 8.5, 5.0, 2.5), ("a", None, 1.0, 5.0, 0.0), ("b", 1.0, 1.0, 1.0, 1.0),
            (None, 2.0, 3.0, 4.0, 5.0), (None, 3.0, 1.0, 0.0, 9.0), (None, 4.0, 4.0, 2.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double, c double, z double").repartition(3)
    cols = ["x", "y", "c", "z"]
    want = {(r.g, r.var_a, r.var_b): (r.n, r.correlation) for r in correlation_matrix(df, cols, ["g"]).collect()}
    got = {(r.g, r.var_a, r.var_b): (r.n, r.correlation) for r in wide_correlation_matrix(df, cols, ["g"]).collect()}
    assert set(got) == set(want)
    for k, (n, r) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None) == (r is None), k
        if r is not None:
            assert abs(got[k][1] - r) < 1e-9


def test_stratified_split_quota_is_exact_for_multiples_of_five(spark):
    # 35 * 0.2 is 7.000000000000001 in floating point; the quota must still be exactly 7 per class
    rows = [(f"k{i:03d}", "a" if i < 35 else "b") for i in range(70)]
    df = spark.createDataFrame(rows, "KEY string, label string").repartition(5)
    out = PR.stratified_split(df, "KEY", "label", 0.2, 42)
    per = {r.label: r.n for r in out.filter("is_test").groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per == {"a": 7, "b": 7}
    again = {r.KEY for r in PR.stratified_split(df.repartition(3), "KEY", "label", 0.2, 42).filter("is_test").collect()}
    assert again == {r.KEY for r in out.filter("is_test").collect()}


def test_the_amount_range_reaches_the_files(spark):
    found = stores_in_range(spark, table_dir("sf0.001"), 20, 600, "KEY", "target_amount_tableau")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(target_amount_tableau,20.0), LessThan(target" in plan
