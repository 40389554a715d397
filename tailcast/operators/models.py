"""Model fitting on Spark: feature preparation, gates, experts, stackers, out-of-fold loops.

Every fit is an MLlib estimator or a distributed aggregate: forests and linear
models come from ``pyspark.ml``, boosted trees from ``operators.boosting``; the quantile stacker solves its weighted
least-squares steps from normal-equation sums that one aggregate computes
for all folds at once, so only a (p x p) system per fold reaches the driver.
Independent fits (folds, one-vs-rest classes, grid settings) are submitted
from driver threads so that Spark schedules their jobs concurrently.
"""

from __future__ import annotations

import json
import os
import warnings
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import SparkContext, StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailcast.functions.exprs import first_argmax, pinball
from tailcast.operators.boosting import BoostedRegression, BoostedTrees, fit_boosted_trees, scores


def parallel(fns: Sequence[Callable[[], object]], workers: int = 8) -> list:
    """Run independent fits from driver threads; Spark runs their jobs side by side."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(fns)))) as pool:
        futures = [pool.submit(f) for f in fns]
        return [f.result() for f in futures]


# ------------------------------------------------------------------ preparation


def prep_pipeline(
    numeric: Sequence[str], categories: Sequence[str], onehot: Sequence[str] = (), linear_categories: Sequence[str] = ()
) -> Pipeline:
    """Median filling, category indexing and two feature vectors.

    ``tree_features``: filled numeric columns and category codes in sorted
    level order (trees need no scaling). ``lin_features``: filled numeric and one-hot columns, and a
    column for each level of ``linear_categories`` (some of ``categories``), centred and scaled (linear models). Category levels are learned on the
    fitting rows; NULL and unseen levels share one extra index.
    """
    numeric = list(numeric)
    cats = list(categories)
    sel = (
        ["*"]
        + [f"CAST(`{c}` AS DOUBLE) AS `{c}__num`" for c in numeric]
        + [f"CAST(`{c}` AS STRING) AS `{c}__lvl`" for c in cats]
        + [f"CAST(`{c}` AS DOUBLE) AS `{c}__oh`" for c in onehot]
    )
    stages = [SQLTransformer(statement="SELECT " + ", ".join(sel) + " FROM __THIS__")]
    stages += [
        StringIndexer(inputCol=f"{c}__lvl", outputCol=f"{c}__idx", stringOrderType="alphabetAsc", handleInvalid="keep")
        for c in cats
    ]
    if cats:
        # a plain cast drops the nominal metadata, so trees split on the sorted
        # codes as ordered values and any number of levels is accepted
        stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(
            f"CAST(`{c}__idx` AS DOUBLE) AS `{c}__code`" for c in cats) + " FROM __THIS__"))
    filled = [f"{c}__f" for c in numeric]
    stages.append(Imputer(inputCols=[f"{c}__num" for c in numeric], outputCols=filled, strategy="median"))
    stages.append(VectorAssembler(inputCols=filled + [f"{c}__code" for c in cats], outputCol="tree_features"))
    levels = [f"{c}__levels" for c in linear_categories]
    if levels:
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in linear_categories], outputCols=levels, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=filled + [f"{c}__oh" for c in onehot] + levels, outputCol="_lin_raw"))
    stages.append(StandardScaler(inputCol="_lin_raw", outputCol="lin_features", withMean=True, withStd=True))
    return Pipeline(stages=stages)


# ------------------------------------------------------------------ classifiers


@dataclass
class OvrGBT:
    """One-vs-rest boosted trees with probabilities normalised to sum to 1.

    One model per class scores its class, and the scores are divided by their row sum.
    """

    labels: list[str]
    models: list[BoostedTrees]
    features: str = "tree_features"

    def transform(self, df: DataFrame, prefix: str = "p_") -> DataFrame:
        out = df.withColumn("_own", scores(self.models, self.features, shares=True))
        return out.withColumns({f"{prefix}{lb}": F.col("_own")[i] for i, lb in enumerate(self.labels)}).drop("_own")

    def save(self, path: str) -> None:
        for label, m in zip(self.labels, self.models):
            m.save(os.path.join(path, f"class={label}"))

    @staticmethod
    def load(path: str, labels: list[str], features: str = "tree_features") -> "OvrGBT":
        return OvrGBT(labels, [BoostedTrees.load(os.path.join(path, f"class={lb}")) for lb in labels], features)


def fit_ovr_gbt(
    train: DataFrame, label: str, labels: Sequence[str], features: str = "tree_features", weight: str | None = None,
    max_iter: int = 20, depth: int = 5, step: float = 0.1, subsample: float = 1.0, seed: int = 42,
    validation: str | None = None,
) -> OvrGBT:
    """Fit one binary boosted model per class, all in the same passes; optional early stopping on ``validation`` rows."""
    sides = [F.when(F.col(label) == lb, 1.0).otherwise(-1.0) for lb in labels]
    models = fit_boosted_trees(train, sides, features, "log", weight, max_iter, depth, step, subsample, seed=seed, held=validation)
    return OvrGBT(list(labels), models, features)


def forest_probs(model: RandomForestClassificationModel, df: DataFrame, labels: Sequence[str], prefix: str = "p_") -> DataFrame:
    """Class probabilities of a forest trained on label indices 0..K-1, one column per label."""
    out = model.transform(df).withColumn("_pv", vector_to_array("probability"))
    for i, lb in enumerate(labels):
        out = out.withColumn(f"{prefix}{lb}", F.col("_pv")[i])
    return out.drop("_pv", "probability", "rawPrediction", "prediction")


def first_trees(model: RandomForestClassificationModel, n: int) -> RandomForestClassificationModel:
    """The forest that the first ``n`` trees of ``model`` make up."""
    java, sc = model._java_obj, SparkContext._active_spark_context
    kind = sc._jvm.org.apache.spark.ml.classification
    trees, every = sc._gateway.new_array(kind.DecisionTreeClassificationModel, n), java.trees()
    for i in range(n):
        trees[i] = every[i]
    return RandomForestClassificationModel(
        kind.RandomForestClassificationModel(java.uid(), trees, java.numFeatures(), java.numClasses()))


def label_index(label: str, labels: Sequence[str]) -> Column:
    expr = None
    for i, lb in enumerate(labels):
        expr = F.when(F.col(label) == lb, F.lit(float(i))) if expr is None else expr.when(F.col(label) == lb, F.lit(float(i)))
    return expr


def decide(df: DataFrame, labels: Sequence[str], prefix: str = "p_") -> DataFrame:
    """Adds ``pred_class`` (first label of highest probability) and ``pred_confidence``."""
    lab, conf = first_argmax([f"{prefix}{lb}" for lb in labels], labels)
    return df.withColumn("pred_class", lab).withColumn("pred_confidence", conf)


def with_class_weights(df: DataFrame, label: str, out: str = "w") -> DataFrame:
    """Balanced weight ``n / (K * n_class)`` per row (a small grouped join)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    tot = df.count()
    k = counts.count()
    counts = counts.withColumn(out, F.lit(float(tot)) / (F.lit(float(k)) * F.col("_nc"))).drop("_nc")
    return df.join(F.broadcast(counts), [label], "left")


# ------------------------------------------------------------------ RBF-kernel SVM


def fourier_features(x, w, b):
    """Random Fourier features of the rows of ``x``, with a last column of ones."""
    x = np.array(list(x), dtype=float).reshape(-1, w.shape[1])
    return np.hstack([np.sqrt(2.0 / len(w)) * np.cos(x @ w.T + b), np.ones((len(x), 1))])


@dataclass
class KernelSVM:
    """RBF-kernel SVM approximated with random Fourier features (Rahimi and Recht, 2007).

    One linear SVM per class scores its class; a multinomial logistic
    regression on the margins (``calib``) turns them into probabilities. Without
    it, the margins' softmax stands in, which keeps their order.
    """

    labels: list[str]
    w: np.ndarray
    b: np.ndarray
    coef: np.ndarray  # (Fourier features and intercept) x classes
    calib: object = None
    features: str = "lin_features"

    def margins(self, df: DataFrame) -> DataFrame:
        """Adds ``_mg``, the margins of all classes in order."""
        w, b, coef = self.w, self.b, self.coef

        @F.pandas_udf("array<double>")
        def score(x: pd.Series) -> pd.Series:
            return pd.Series(list(fourier_features(x, w, b) @ coef))

        return df.withColumn("_mg", score(vector_to_array(F.col(self.features))))

    def transform(self, df: DataFrame, prefix: str = "p_") -> DataFrame:
        out = self.margins(df)
        if self.calib is None:
            e = F.transform("_mg", lambda m: F.exp(m - F.array_max("_mg")))
            out = out.withColumn("_pv", e).withColumn("_sum", F.aggregate("_pv", F.lit(0.0), lambda t, v: t + v))
        else:
            cal = self.calib.copy()
            cal.setFeaturesCol("_mgv").setPredictionCol("_cp").setProbabilityCol("_cprob").setRawPredictionCol("_crp")
            out = cal.transform(out.withColumn("_mgv", array_to_vector("_mg")))
            out = out.withColumn("_pv", vector_to_array("_cprob")).withColumn("_sum", F.lit(1.0))
        for i, lb in enumerate(self.labels):
            out = out.withColumn(f"{prefix}{lb}", F.col("_pv")[i] / F.col("_sum"))
        return out.drop("_mg", "_mgv", "_cp", "_cprob", "_crp", "_pv", "_sum")


def fit_kernel_svms(train: DataFrame, label: str, labels: Sequence[str], dim: int, cs: Sequence[float], gamma: float,
                    fold: str | None = None, folds: int = 0, n_features: int = 128, seed: int = 42,
                    features: str = "lin_features", rounds: int = 40) -> dict[tuple[float, int], KernelSVM]:
    """Fit the SVMs of every penalty in ``cs`` and every left-out fold together.

    The squared hinge loss is minimised by Newton steps (Keerthi and DeCoste,
    2005): a step needs only the sums of products over the rows inside the
    margin, so each round is one pass over the table for all models, and a
    system of the size of the features per model reaches the driver. The search
    ends when no model improves; after ``rounds`` passes without that, it warns.
    Keys are (penalty, fold left out), with -1 if there are no folds.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(n_features, dim))
    b = rng.uniform(0.0, 2 * np.pi, size=n_features)
    left_out, size = (list(range(folds)) if fold else [-1]), n_features + 1
    models = [(float(c), f, k) for c in cs for f in left_out for k in range(len(labels))]
    rows = train.select(vector_to_array(F.col(features)).alias("x"), label_index(label, labels).cast("int").alias("y"),
                        (F.col(fold) if fold else F.lit(-2)).cast("int").alias("f"))
    coef = np.zeros((len(models), size))

    def pass_over(now):
        def sums(batches):
            total = np.zeros((len(models), size * size + size + 1))
            for part in batches:
                z, y, f = fourier_features(part["x"], w, b), part["y"].to_numpy(), part["f"].to_numpy()
                for i, (_, out, k) in enumerate(models):
                    side = np.where(y == k, 1.0, -1.0)
                    gap = 1 - side * (z @ now[i])
                    inside = (gap > 0) & (f != out)
                    zi = z[inside]
                    total[i] += np.concatenate([(zi.T @ zi).ravel(), zi.T @ side[inside], [(gap[inside] ** 2).sum()]])
            yield pd.DataFrame({"model": range(len(models)), "sums": list(total)})

        def merge(part: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"model": part["model"].iloc[:1], "sums": [np.sum(list(part["sums"]), axis=0)]})

        schema = "model int, sums array<double>"
        return rows.mapInPandas(sums, schema).groupBy("model").applyInPandas(merge, schema).collect()

    best = [(np.inf, row) for row in coef]
    penalty = np.diag([1.0] * n_features + [1e-6])
    stale = 0
    for _ in range(rounds):
        better, following = False, coef.copy()
        for r in pass_over(coef):
            i, v = r["model"], np.array(r["sums"])
            c, now = models[i][0], coef[i]
            loss = 0.5 * now @ penalty @ now + c * v[-1]
            if loss < best[i][0]:
                better = better or loss < best[i][0] * (1 - 1e-4)
                best[i] = (loss, now)
                gram = v[: size * size].reshape(size, size)
                following[i] = np.linalg.solve(penalty + 2 * c * gram, 2 * c * v[size * size : -1])
            else:  # the step went too far
                following[i] = (now + best[i][1]) / 2
        coef, stale = following, 0 if better else stale + 1
        if stale >= 2:
            break
    else:
        warnings.warn(f"SVM has not converged after {rounds} rounds", stacklevel=2)
    found = {}
    for c in cs:
        for f in left_out:
            of_classes = [best[models.index((float(c), f, k))][1] for k in range(len(labels))]
            found[c, f] = KernelSVM(list(labels), w, b, np.stack(of_classes, axis=1), None, features)
    return found


def fit_kernel_svm(train: DataFrame, label: str, labels: Sequence[str], dim: int, c: float = 1.0, gamma: float = 0.1,
                   seed: int = 42, features: str = "lin_features") -> KernelSVM:
    """One SVM per class on all rows, with calibrated probabilities."""
    svm = fit_kernel_svms(train, label, labels, dim, [c], gamma, seed=seed, features=features)[c, -1]
    scored = svm.margins(train).select(array_to_vector("_mg").alias("_mgv"), label_index(label, labels).alias("_yi"))
    svm.calib = LogisticRegression(featuresCol="_mgv", labelCol="_yi", family="multinomial", maxIter=50,
                                   regParam=1e-3).fit(scored.cache())
    scored.unpersist()
    return svm


# ------------------------------------------------------------------ regressors


@dataclass
class TweedieRegression:
    """Tweedie regression (power between 1 and 2, log link) with an L2 penalty on the mean half deviance.

    The loss is convex in the coefficients, and each Newton step is shortened until the loss
    falls, so a few very large targets cannot make the fit diverge. A pass over the
    rows sends one sum per coefficient pair to the driver.
    """

    power: float = 1.5
    alpha: float = 1.0
    features: str = "lin_features"
    label: str = "_t_pois"
    max_iter: int = 50
    tol: float = 1e-8

    def fit(self, df: DataFrame) -> LinearRegressionModel:
        """A linear model of the logarithm of the mean."""
        rows = df.select(vector_to_array(self.features).alias("x"), F.col(self.label).cast("double").alias("y"))
        n, mean = rows.agg(F.count("y"), F.avg("y")).first()
        a, b = 1 - self.power, 2 - self.power

        def pass_over(betas, slopes: bool):
            """Total loss of each row of ``betas``; for the first one gradient and Hessian too, if ``slopes``."""

            def sums(batches):
                total = 0.0
                for part in batches:
                    if len(part):
                        x = np.column_stack([np.stack(part["x"]), np.ones(len(part))])
                        y = part["y"].to_numpy()[:, None]
                        with np.errstate(over="ignore", invalid="ignore"):
                            low, high = y * np.exp(a * (x @ betas.T)), np.exp(b * (x @ betas.T))
                            found = [(high / b - low / a).sum(axis=0)]
                        if slopes:
                            found += [x.T @ (high - low)[:, 0], ((x * (b * high - a * low)[:, :1]).T @ x).ravel()]
                        total = total + np.concatenate(found)
                if np.ndim(total):
                    yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

            merged = rows.mapInPandas(sums, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
            return np.array([v for _, v in sorted(merged)]) / n

        width = len(rows.first()["x"])
        beta = np.append(np.zeros(width), np.log(max(mean, 1e-8)))
        ridge = np.append(np.full(width, self.alpha), 0.0)
        for _ in range(self.max_iter):
            now = pass_over(beta[None, :], True)
            gradient, hessian = now[1 : width + 2] + ridge * beta, now[width + 2 :].reshape(width + 1, -1) + np.diag(ridge)
            steps = beta - np.linalg.solve(hessian, gradient) * 0.5 ** np.arange(16)[:, None]
            losses = np.nan_to_num(pass_over(steps, False), nan=np.inf) + (ridge * steps**2).sum(axis=1) / 2
            before, best = now[0] + (ridge * beta**2).sum() / 2, int(np.argmin(losses))
            if losses[best] < before:
                beta = steps[best]
            if before - losses[best] <= self.tol * abs(before):
                break
        return self._model(df, beta)

    @staticmethod
    def _model(df: DataFrame, beta) -> LinearRegressionModel:
        """MLlib's linear model with these coefficients: the exact fit of their values at unit vectors."""
        width = len(beta) - 1
        points = [(Vectors.sparse(width, {i: s}), float(beta[-1] + s * beta[i])) for i in range(width) for s in (-1.0, 1.0)]
        known = df.sparkSession.createDataFrame(points, ["lin_features", "label"])
        return LinearRegression(featuresCol="lin_features", solver="normal", regParam=0.0).fit(known)


def expert_estimators(seed: int = 42, n_rows: int = 1, y_sd: float = 1.0, tree_iter: int = 20,
                      tweedie_power: float = 1.5) -> dict[str, tuple]:
    """The four experts: (estimator, target kind).

    Targets (see :func:`add_targets`): ``_t_log`` = ln(1 + max(y, 0)) for the
    trees and ridge, ``_t_pois`` = max(y, 0) for the Tweedie regression.
    """
    ridge_reg = 1.0 * y_sd / max(1, n_rows)
    return {
        "tree_a": (BoostedRegression("_t_log", {"rounds": tree_iter, "seed": seed}), "log"),
        "tree_b": (BoostedRegression("_t_log", {"loss": "absolute", "rounds": tree_iter, "depth": 6, "subsample": 0.8,
                                                "feature_share": 0.8, "seed": seed + 1}), "log"),
        "ridge": (LinearRegression(featuresCol="lin_features", labelCol="_t_log", regParam=ridge_reg, elasticNetParam=0.0,
                                   standardization=False, solver="normal"), "log"),
        "tweedie": (TweedieRegression(tweedie_power), "log_mean"),
    }


def add_targets(df: DataFrame, y: str) -> DataFrame:
    yc = F.col(y)
    floor0 = F.when(yc < 0, F.lit(0.0)).otherwise(yc)
    return df.withColumns(
        {"_t_log": F.log1p(floor0), "_t_pois": floor0}
    )


def predict_expert(model, kind: str, df: DataFrame, out: str) -> DataFrame:
    if isinstance(model, BoostedTrees):
        scored = model.transform(df, "_p")
    else:
        scored = model.copy().setPredictionCol("_p").transform(df)
    val = {"log": F.expm1("_p"), "log_mean": F.exp("_p"), "raw": F.col("_p")}[kind]
    return scored.withColumn(out, val).drop("_p")


# ------------------------------------------------------------------ quantile regression


@dataclass
class LinearQuantile:
    """Linear quantile regression coefficients (intercept first) over named columns."""

    cols: list[str]
    coef: list[float]
    q: float

    def column(self) -> Column:
        expr = F.lit(self.coef[0])
        for c, b in zip(self.cols, self.coef[1:]):
            expr = expr + F.col(c) * F.lit(float(b))
        return expr

    def to_json(self) -> str:
        return json.dumps({"cols": self.cols, "coef": self.coef, "q": self.q})

    @staticmethod
    def from_json(s: str) -> "LinearQuantile":
        d = json.loads(s)
        return LinearQuantile(d["cols"], d["coef"], d["q"])


def quantile_regression_oof(
    df: DataFrame, y: str, cols: Sequence[str], fold: str | None, q: float = 0.85, folds: int = 5,
    iters: int = 200, l1: float = 0.0, ridge: float = 1e-10, eps: float = 1e-6,
) -> tuple[dict[int, LinearQuantile], LinearQuantile]:
    """Quantile regression by iteratively reweighted least squares (Hunter and Lange, 2000).

    Each row counts for the models allowed to see it (every fold model
    but its own fold's, and the all-rows model), and one pass over the rows per
    iteration yields the weighted normal equations of all models; weights are
    ``q`` or ``1 - q`` over ``max(|residual|, eps)``. ``l1`` times the absolute
    coefficients is added to the mean loss by the same reweighting. The equations are solved
    with every column at the same scale. The search ends when no model's loss
    falls by a millionth any more; after ``iters`` rounds without that, it warns. Only
    the (p x p) systems reach the driver. Returns per-fold models and a model
    fitted on all rows.
    """
    cols = list(cols)
    p = len(cols) + 1
    models = list(range(folds)) + [-1] if fold else [-1]
    beta = {m: np.zeros(p) for m in models}
    rows = df.select(F.col(y).cast("double"), *[F.col(c).cast("double") for c in cols],
                     (F.col(fold).cast("double") if fold else F.lit(-2.0))).toDF(*[f"c{i}" for i in range(p + 1)]).dropna()

    def pack(batches):
        for part in batches:
            if len(part):
                yield pd.DataFrame({"rows": [part.to_numpy(float).tobytes()]})

    blocks = rows.mapInPandas(pack, "rows binary").rdd.map(
        lambda r: np.frombuffer(r[0]).reshape(-1, p + 1)).persist(StorageLevel.MEMORY_AND_DISK)

    def sums_of(now: dict, first: bool):
        """Per model: rows, loss, and the sums of the normal equations in one array."""

        def sums(part):
            total = np.zeros((len(models), 2 + p * p + p))
            for block in part:
                target, x, own = block[:, 0], np.column_stack([np.ones(len(block)), block[:, 1:p]]), block[:, p]
                for i, m in enumerate(models):
                    r, seen = target - x @ now[m], own != m
                    w = seen * (1.0 if first else np.where(r >= 0, q, 1 - q) / np.maximum(np.abs(r), eps))
                    xw = x * w[:, None]
                    total[i] += np.concatenate([[seen.sum(), seen @ np.where(r >= 0, q * r, (q - 1) * r)], (xw.T @ x).ravel(), xw.T @ target])
            yield total

        return blocks.mapPartitions(sums).fold(np.zeros((len(models), 2 + p * p + p)), np.add)

    best: dict[int, tuple] = {}
    stale = 0
    for it in range(iters):
        better = False
        for m, found in zip(models, sums_of(beta, it == 0)):
            n = found[0]
            if not n:
                continue
            loss = found[1] / n + l1 * float(np.abs(beta[m][1:]).sum())
            if loss < best.get(m, (np.inf,))[0]:
                better = better or m not in best or loss < best[m][0] * (1 - 1e-6)
                best[m] = (loss, beta[m])
            a, bv = found[2 : 2 + p * p].reshape(p, p).copy(), found[2 + p * p :]
            if l1 > 0 and it > 0:
                a[range(1, p), range(1, p)] += l1 * n / np.maximum(np.abs(beta[m][1:]), 1e-9)
            size = np.sqrt(np.maximum(np.diag(a), 1e-300))
            beta[m] = np.linalg.lstsq(a / size / size[:, None] + ridge * np.eye(p), bv / size, rcond=None)[0] / size
        stale = 0 if better else stale + 1
        if it > 1 and stale >= 2:
            break
    else:
        warnings.warn(f"quantile regression has not converged after {iters} rounds", stacklevel=2)
    beta = {m: best[m][1] if m in best else b for m, b in beta.items()}
    blocks.unpersist()
    per_fold = {m: LinearQuantile(cols, [float(v) for v in beta[m]], q) for m in models if m >= 0}
    return per_fold, LinearQuantile(cols, [float(v) for v in beta[-1]], q)


def apply_by_fold(df: DataFrame, fold: str, models: dict[int, LinearQuantile], out: str) -> DataFrame:
    """Each row scored by the model of its own fold (a model that never saw that fold)."""
    expr = None
    for m, mod in models.items():
        expr = F.when(F.col(fold) == F.lit(m), mod.column()) if expr is None else expr.when(F.col(fold) == F.lit(m), mod.column())
    return df.withColumn(out, expr)


# ------------------------------------------------------------------ metrics


def regression_metrics(df: DataFrame, y: str, cols: Sequence[str], alpha: float = 0.85) -> DataFrame:
    """RMSE, MAPE (y > 0) and pinball loss per prediction column, one row per column."""
    aggs = []
    for i, c in enumerate(cols):
        e = F.col(y) - F.col(c)
        aggs += [
            F.sqrt(F.avg(e * e)).alias(f"r{i}"),
            (F.avg(F.when(F.col(y) > 0, F.abs(e) / F.col(y))) * 100).alias(f"m{i}"),
            F.avg(pinball(e, alpha)).alias(f"p{i}"),
        ]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("model"), F.col(f"r{i}").alias("rmse"), F.col(f"m{i}").alias("mape"),
                        F.col(f"p{i}").alias("pinball_085")) for i, c in enumerate(cols)]
    return row.select(F.inline(F.array(*structs)))


def classification_scores(df: DataFrame, actual: str, pred: str, labels: Sequence[str]) -> dict[str, float]:
    """Accuracy, macro F1 and weighted F1 from one grouped count."""
    rows = df.groupBy(actual, pred).count().collect()
    cm = {(r[actual], r[pred]): r["count"] for r in rows}
    n = sum(cm.values())
    f1s, sup = [], []
    for lb in labels:
        tp = cm.get((lb, lb), 0)
        pr = sum(v for (a, p), v in cm.items() if p == lb)
        ac = sum(v for (a, p), v in cm.items() if a == lb)
        prec = tp / pr if pr else 0.0
        rec = tp / ac if ac else 0.0
        f1s.append(2 * prec * rec / (prec + rec) if prec + rec else 0.0)
        sup.append(ac)
    acc = sum(cm.get((lb, lb), 0) for lb in labels) / n if n else 0.0
    macro = float(np.mean(f1s)) if f1s else 0.0
    weighted = float(np.dot(f1s, sup) / n) if n else 0.0
    return {"accuracy": acc, "macro_f1": macro, "weighted_f1": weighted}


@dataclass
class Bundle:
    """Fitted parts of the gated ensemble, enough to score new stores."""

    labels: list[str]
    prep: PipelineModel
    gate: OvrGBT
    experts: dict[str, tuple] = field(default_factory=dict)  # name -> (model, kind)
    medians: dict[str, float] = field(default_factory=dict)
    blend_cols: list[str] = field(default_factory=list)
    blend_weights: list[float] = field(default_factory=list)
    stack: LinearQuantile | None = None
    final_weight: float = 0.5

    def score(self, df: DataFrame) -> DataFrame:
        x = self.prep.transform(df)
        x = self.gate.transform(x)
        for name, (model, kind) in self.experts.items():
            x = predict_expert(model, kind, x, f"oof_{name}")
        mix = None
        for lb in self.labels:
            t = F.col(f"p_{lb}") * F.lit(float(self.medians[lb]))
            mix = t if mix is None else mix + t
        x = x.withColumn("oof_mixture", mix)
        blend = None
        for c, w in zip(self.blend_cols, self.blend_weights):
            t = F.col(c) * F.lit(float(w))
            blend = t if blend is None else blend + t
        x = x.withColumn("oof_blend", blend).withColumn("oof_stack", self.stack.column())
        fin = F.col("oof_blend") * F.lit(self.final_weight) + F.col("oof_stack") * F.lit(1.0 - self.final_weight)
        return x.withColumn("y_hat_final", F.greatest(fin, F.lit(0.0)))

    def save(self, path: str) -> None:
        self.prep.write().overwrite().save(os.path.join(path, "prep"))
        self.gate.save(os.path.join(path, "gate"))
        kinds = {}
        for name, (model, kind) in self.experts.items():
            folder = os.path.join(path, "experts", name)
            if isinstance(model, BoostedTrees):
                model.save(folder)
            else:
                model.write().overwrite().save(folder)
            kinds[name] = [kind, type(model).__name__]
        meta = {
            "labels": self.labels,
            "medians": self.medians,
            "blend_cols": self.blend_cols,
            "blend_weights": self.blend_weights,
            "stack": self.stack.to_json() if self.stack else None,
            "final_weight": self.final_weight,
            "experts": kinds,
        }
        from pyspark.sql import SparkSession

        s = SparkSession.getActiveSession()
        s.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(
            os.path.join(path, "weights")
        )

    @staticmethod
    def load(path: str) -> "Bundle":
        from pyspark.ml import regression as R
        from pyspark.sql import SparkSession

        s = SparkSession.getActiveSession()
        meta = json.loads(s.read.json(os.path.join(path, "weights")).first()["meta"])
        experts = {}
        for name, (kind, cls) in meta["experts"].items():
            model_cls = BoostedTrees if cls == BoostedTrees.__name__ else getattr(R, cls)
            experts[name] = (model_cls.load(os.path.join(path, "experts", name)), kind)
        return Bundle(
            labels=meta["labels"],
            prep=PipelineModel.load(os.path.join(path, "prep")),
            gate=OvrGBT.load(os.path.join(path, "gate"), meta["labels"]),
            experts=experts,
            medians=meta["medians"],
            blend_cols=meta["blend_cols"],
            blend_weights=meta["blend_weights"],
            stack=LinearQuantile.from_json(meta["stack"]) if meta["stack"] else None,
            final_weight=meta["final_weight"],
        )


# ------------------------------------------------------------------ boosted quantile trees


@dataclass
class QuantileBoost:
    """Gradient boosting of regression trees on the pinball loss (Friedman, 2001).

    Each round fits a tree to the sign of the residual (the negative pinball
    gradient) and replaces each leaf's value by the q-quantile of the
    residuals that fall in it, computed as a grouped ``percentile``.
    """

    base: float
    trees: list
    leaf_values: list[dict[int, float]]
    lr: float
    features: str

    def score(self, df: DataFrame, out: str) -> DataFrame:
        x = df.withColumn(out, F.lit(self.base))
        for t, vals in zip(self.trees, self.leaf_values):
            m = t.copy()
            m.setFeaturesCol(self.features).setPredictionCol("_qp").setLeafCol("_leaf")
            x = m.transform(x)
            mapping = F.create_map(*[F.lit(v) for kv in vals.items() for v in (float(kv[0]), float(kv[1]))])
            x = x.withColumn(out, F.col(out) + F.lit(self.lr) * F.coalesce(mapping[F.col("_leaf")], F.lit(0.0)))
            x = x.drop("_qp", "_leaf")
        return x


def fit_quantile_boost(train: DataFrame, y: str, features: str, q: float = 0.85, rounds: int = 20, lr: float = 0.1,
                       depth: int = 4, min_rows: int = 10, seed: int = 42) -> QuantileBoost:
    from pyspark.ml.regression import DecisionTreeRegressor

    base = float(train.agg(F.percentile(F.col(y), q)).first()[0])
    cur = train.select(y, features).withColumn("_f", F.lit(base)).cache()
    trees, leaves = [], []
    for r in range(rounds):
        d = cur.withColumn("_g", F.when(F.col(y) - F.col("_f") > 0, F.lit(q)).otherwise(F.lit(q - 1.0)))
        tree = DecisionTreeRegressor(featuresCol=features, labelCol="_g", maxDepth=depth, minInstancesPerNode=min_rows,
                                     seed=seed + r, leafCol="_leaf").fit(d)
        scored = tree.transform(d).withColumn("_lf", F.col("_leaf"))
        vals = {int(row["_lf"]): float(row["v"]) for row in
                scored.groupBy("_lf").agg(F.percentile(F.col(y) - F.col("_f"), q).alias("v")).collect()}
        mapping = F.create_map(*[F.lit(v) for kv in vals.items() for v in (float(kv[0]), float(kv[1]))])
        nxt = scored.withColumn("_f", F.col("_f") + F.lit(lr) * F.coalesce(mapping[F.col("_lf")], F.lit(0.0)))
        nxt = nxt.select(y, features, "_f").cache()
        nxt.count()
        cur.unpersist()
        cur = nxt
        trees.append(tree)
        leaves.append(vals)
    cur.unpersist()
    return QuantileBoost(base, trees, leaves, lr, features)
