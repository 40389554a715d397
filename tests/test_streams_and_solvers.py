"""Streams over several files in any order, the quantile solver, and small operator laws."""

import itertools
import os
import shutil

import numpy as np
import pytest
from conftest import table_dir
from pyspark.sql import functions as F

from tailcast.operators.correlate import wide_correlation_matrix
from tailcast.operators.models import prep_pipeline, quantile_regression_oof
from tailcast.plans import streams
from tailcast.sources.files import read_csv, write_csv
from tailcast.sources.tables import read_score_log


@pytest.fixture
def split_log(spark, tmp_path):
    """The score log as a folder of four part files, the latest rows in the first, and one file held back."""
    log = spark.read.parquet(os.path.join(table_dir("sf0.001"), "score_log.parquet"))
    cuts = [r[0] for r in log.select(F.percentile("score_id", F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)]))).collect()][0]
    part = sum((F.col("score_id") > c).cast("int") for c in cuts)
    folder, held = tmp_path / "in" / "score_log.parquet", tmp_path / "late"
    folder.mkdir(parents=True)
    held.mkdir()
    for i in range(4):
        log.where(part == i).coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        name = next((tmp_path / f"p{i}").glob("part-*.parquet"))
        shutil.copy(name, (held if i == 0 else folder) / f"{3 - i}.parquet")
    shutil.copy(folder / "0.parquet", folder / "again.parquet")  # one file delivered twice
    return str(tmp_path / "in"), folder, held


def test_monitor_counts_late_files_and_goes_on_after_a_stop(spark, split_log):
    source, folder, held = split_log
    before = streams.gate_drift_stream(spark, source).agg(F.sum("n")).first()[0]
    shutil.copy(held / "3.parquet", folder / "3.parquet")
    after = {r.run_at: r for r in streams.gate_drift_stream(spark, source).collect()}
    gate = read_score_log(spark, table_dir("sf0.001")).where("model = 'gate'")
    wanted = gate.groupBy("run_at").agg(F.count("*").alias("n"), F.avg("p_high").alias("p")).collect()
    assert {r.run_at: r.n for r in wanted} == {k: r.n for k, r in after.items()}
    assert all(abs(after[r.run_at].mean_p_high - r.p) < 1e-9 for r in wanted)
    assert 0 < before < gate.count()


def test_rewritten_folder_is_read_afresh(spark, split_log):
    source, folder, held = split_log

    def current():
        return {(r.KEY, r.model, r.score_id) for r in streams.score_log_current(spark, source).collect()}

    def latest():
        rows = spark.read.parquet(str(folder)).groupBy("KEY", "model").agg(F.max_by("score_id", F.struct("run_at", "logged_at", "score_id")))
        return {tuple(r) for r in rows.collect()}

    before = current()
    assert before == latest()
    (folder / "2.parquet").unlink()  # a file that was read is gone
    shutil.copy(held / "3.parquet", folder / "1.parquet")  # and one holds other rows
    assert current() == latest() != before
    assert current() == latest()  # a restart adds nothing


def test_replaced_single_file_is_read_whole(spark, tmp_path):
    log = spark.read.parquet(os.path.join(table_dir("sf0.001"), "score_log.parquet"))
    middle = log.agg(F.percentile("score_id", 0.5)).first()[0]
    counted = []
    for i, rows in enumerate((log.where(F.col("score_id") <= middle), log)):
        rows.coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        (tmp_path / "in").mkdir(exist_ok=True)
        shutil.copy(next((tmp_path / f"p{i}").glob("part-*.parquet")), tmp_path / "in" / "score_log.parquet")
        counted.append(streams.gate_drift_stream(spark, str(tmp_path / "in")).agg(F.sum("n")).first()[0])
    whole = read_score_log(spark, table_dir("sf0.001")).where("model = 'gate'").count()
    assert counted[0] < counted[1] == whole


@pytest.mark.parametrize("l1", [0.0, 0.01])
def test_quantile_solver_reaches_the_optimum(spark, l1):
    rng = np.random.default_rng(2)
    x = rng.normal(50_000, 20_000, 60)
    y = 3 + x / 10_000 + rng.exponential(2, 60)
    table = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    _, model = quantile_regression_oof(table, "y", ["x"], None, q=0.85, l1=l1)

    def loss(a, b):
        e = y - a - b * x
        return np.maximum(0.85 * e, -0.15 * e).mean() + l1 * abs(b)

    # an optimal line passes through two of the points
    lines = [((y[i] * x[j] - y[j] * x[i]) / (x[j] - x[i]), (y[j] - y[i]) / (x[j] - x[i])) for i, j in itertools.combinations(range(60), 2)]
    got = table.withColumn("p", model.column()).toPandas()
    slope = (got.p[1] - got.p[0]) / (got.x[1] - got.x[0])
    assert loss(got.p[0] - slope * got.x[0], slope) <= 1.005 * min(loss(*c) for c in lines)


def test_null_and_unseen_levels_have_one_code(spark):
    train = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, None), (None, "b")], "n double, c string")
    fitted = prep_pipeline(["n"], ["c"]).fit(train)
    new = spark.createDataFrame([(1.0, None), (1.0, "never seen"), (1.0, "a")], "n double, c string")
    null, unseen, known = [r.tree_features for r in fitted.transform(new).collect()]
    assert null == unseen != known


def test_constant_column_has_no_correlation(spark):
    rows = [("g", 0.1, float(i)) for i in range(50)] + [("h", float(i % 7), float(i)) for i in range(50)]
    found = wide_correlation_matrix(spark.createDataFrame(rows, "g string, a double, b double"), ["a", "b"], ["g"]).collect()
    assert {(r.var_a, r.var_b): r.correlation for r in found if r.g == "g"} == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}


def test_quoted_csv_text_comes_back(spark, tmp_path):
    table = spark.createDataFrame([('say "hi", ok',), ("two\nlines",), ('"',)], "t string")
    write_csv(table, str(tmp_path / "csv"))
    assert sorted(r.t for r in read_csv(spark, str(tmp_path / "csv"), table.schema)[0].collect()) == sorted(r.t for r in table.collect())
