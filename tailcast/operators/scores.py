"""Operators over the append-only score log and over predictions in general.

The current score of a (store, model) is a ``max`` over a struct ordered
(run_at, logged_at, score_id): a hash aggregate that merges map-side, with no
sort and no window over a store's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailcast.functions.exprs import pinball

SCORE_VALUES = ["pred_amount", "p_low", "p_middle", "p_high", "pred_class", "lo_amount", "hi_amount"]


def latest_per(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each ``keys`` group, the row with the largest ``order`` tuple."""
    s = F.struct(*[F.col(c).alias(c) for c in order], *[F.col(c).alias(c) for c in values])
    agg = df.groupBy(*keys).agg(F.max(s).alias("_top"))
    return agg.select(*keys, *[F.col("_top")[c].alias(c) for c in list(order) + list(values)])


def current_scores(log: DataFrame) -> DataFrame:
    """Per (KEY, model): the row of the latest run, then latest delivery, then highest id."""
    return latest_per(log, ["KEY", "model"], ["run_at", "logged_at", "score_id"], SCORE_VALUES)


def with_actuals(scores: DataFrame, actuals: DataFrame, y: str = "y") -> DataFrame:
    """Scores joined to the stores' actual values (inner join on KEY)."""
    return scores.join(actuals.select("KEY", F.col(y).alias("y")), ["KEY"], "inner")


def error_metrics(df: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred_amount", alpha: float = 0.85) -> DataFrame:
    """n, pinball loss, RMSE, MAE and MAPE (over y > 0) per group."""
    e = F.col(y) - F.col(pred)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(pinball(e, alpha)).alias("pinball_085"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.avg(F.when(F.col(y) > 0, F.abs(e) / F.col(y))) * 100.0).alias("mape"),
    )


def gate_class_of(y: str) -> Column:
    """Gate class of ``max(y, 0)``: [0,100) low, [100,200) middle, >= 200 high."""
    c = F.col(y)
    return F.when(c.isNull(), F.lit(None)).when(c < 100, F.lit("low")).when(c < 200, F.lit("middle")).otherwise(F.lit("high"))


def confusion_matrix(df: DataFrame, actual: str, pred: str, labels: Sequence[str]) -> DataFrame:
    """Counts of every (actual, predicted) pair of ``labels``, zero-filled."""
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(pred).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.createDataFrame([(a, p) for a in labels for p in labels], "actual string, predicted string")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def classification_report(cm: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support per label, then accuracy, macro and weighted rows.

    Works on the (tiny) confusion matrix; 0 replaces an empty denominator.
    """
    tp = cm.filter(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("label"), F.col("n").alias("tp"))
    act = cm.groupBy(F.col("actual").alias("label")).agg(F.sum("n").alias("support"))
    prd = cm.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("predicted"))
    per = tp.join(act, "label").join(prd, "label")
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per = per.withColumn("precision", p).withColumn("recall", r)
    per = per.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") > 0,
               2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0),
    )
    per = per.select("label", "precision", "recall", "f1", F.col("support").cast("bigint"), "tp")
    tot = per.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    accuracy = tot.select(
        F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n")), F.lit(0.0)).alias("f1"),
        F.col("n").cast("bigint").alias("support"),
    )
    macro = tot.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                       F.col("mf").alias("f1"), F.col("n").cast("bigint").alias("support"))
    weighted = tot.select(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                          F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").cast("bigint").alias("support"))
    return per.drop("tp").unionByName(accuracy).unionByName(macro).unionByName(weighted)


def gate_quality(scored: DataFrame, evaluations: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Counts by predicted class, precision, recall and F1 of every class in every evaluation.

    ``scored`` has ``evaluation``, ``actual`` and ``pred_class``. Accuracy and
    the mean F1 repeat on each row of an evaluation; a class without rows counts zero.
    """
    grid = scored.sparkSession.createDataFrame([(e, lb) for e in evaluations for lb in labels], "evaluation string, actual string")
    counts = scored.groupBy("evaluation", "actual").agg(*[F.count_if(F.col("pred_class") == lb).alias(f"pred_{lb}") for lb in labels])
    counts = grid.join(counts, ["evaluation", "actual"], "left").fillna(0)
    whole = Window.partitionBy("evaluation")
    n = sum((F.col(f"pred_{lb}") for lb in labels), F.lit(0)).cast("bigint")
    hits = F.coalesce(*[F.when(F.col("actual") == lb, F.col(f"pred_{lb}")) for lb in labels])
    predicted = F.coalesce(*[F.when(F.col("actual") == lb, F.sum(f"pred_{lb}").over(whole)) for lb in labels])

    def share(part, of):
        return F.coalesce(F.try_divide(part.cast("double"), of), F.lit(0.0))

    per = counts.withColumns({"n": n, "hits": hits, "predicted": predicted})
    per = per.withColumn("f1", share(2 * F.col("hits"), F.col("n") + F.col("predicted")))
    return per.select(
        "evaluation", "actual", "n", *[f"pred_{lb}" for lb in labels],
        share(F.col("hits"), F.col("predicted")).alias("precision"), share(F.col("hits"), F.col("n")).alias("recall"), "f1",
        share(F.sum("hits").over(whole), F.sum("n").over(whole)).alias("accuracy"), F.avg("f1").over(whole).alias("macro_f1"),
    )


def log_loss(df: DataFrame, actual: str, prob_cols: dict[str, str], eps: float = 1e-15) -> DataFrame:
    """Multiclass log loss per actual class and overall ('all').

    Probabilities are normalised by their row sum; the true class's share is
    clipped below at ``eps``.
    """
    total = None
    for c in prob_cols.values():
        total = F.col(c) if total is None else total + F.col(c)
    p_true = None
    for label, c in prob_cols.items():
        p_true = F.when(F.col(actual) == label, F.col(c)) if p_true is None else p_true.when(F.col(actual) == label, F.col(c))
    loss = -F.log(F.greatest(p_true / total, F.lit(eps)))
    scored = df.withColumn("_loss", loss)
    per = scored.groupBy(F.col(actual).alias("label")).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("_loss").alias("log_loss"))
    overall = scored.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("_loss").alias("log_loss")).withColumn("label", F.lit("all"))
    return per.unionByName(overall.select("label", "n", "log_loss"))


def quantile_calibration(df: DataFrame, by: str, y: str, pred: str, probs: Sequence[float]) -> DataFrame:
    """q-quantiles of actual and predicted values per group, their gap and mean gap."""
    agg = df.groupBy(by).agg(
        F.percentile(F.col(y), list(probs)).alias("_a"), F.percentile(F.col(pred), list(probs)).alias("_p")
    )
    qs = F.array(*[F.lit(float(q)) for q in probs])
    z = agg.select(by, F.inline(F.arrays_zip(qs.alias("q"), F.col("_a").alias("actual_q"), F.col("_p").alias("pred_q"))))
    z = z.withColumn("gap", F.abs(F.col("pred_q") - F.col("actual_q")))
    return z.withColumn("quantile_mae", F.avg("gap").over(Window.partitionBy(by)))


def ks_distance(df: DataFrame, by: str, y: str, pred: str, buckets: int = 256) -> DataFrame:
    """Largest gap between the empirical distributions of ``y`` and ``pred`` per group.

    Both series are reduced to counts per distinct value. The running sums
    needed at every value are computed without ordering a whole group in one
    task: values are cut into ``buckets`` ranges by approximate quantiles,
    bucket totals give each range's starting offsets, and the running sum
    inside a range finishes the job. The result is exact.
    """
    n = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    vals = df.select(by, F.col(y).alias("v"), F.lit(1).alias("dy"), F.lit(0).alias("dp")).unionByName(
        df.select(by, F.col(pred).alias("v"), F.lit(0).alias("dy"), F.lit(1).alias("dp"))
    )
    per_value = vals.groupBy(by, "v").agg(F.sum("dy").alias("dy"), F.sum("dp").alias("dp"))
    probs = [i / buckets for i in range(1, buckets)]
    edges = per_value.groupBy(by).agg(F.percentile_approx("v", probs, 10000).alias("_e"))
    tagged = per_value.join(edges, [by]).withColumn("_b", F.size(F.filter("_e", lambda e: e <= F.col("v")))).drop("_e")
    btot = tagged.groupBy(by, "_b").agg(F.sum("dy").alias("_by"), F.sum("dp").alias("_bp"))
    w_off = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    btot = btot.select(
        by, "_b", F.coalesce(F.sum("_by").over(w_off), F.lit(0)).alias("_oy"), F.coalesce(F.sum("_bp").over(w_off), F.lit(0)).alias("_op")
    )
    w = Window.partitionBy(by, "_b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    run = tagged.join(btot, [by, "_b"]).select(
        by, (F.sum("dy").over(w) + F.col("_oy")).alias("cy"), (F.sum("dp").over(w) + F.col("_op")).alias("cp")
    )
    gaps = run.join(n, [by]).groupBy(by, "_n").agg(F.max(F.abs(F.col("cy") - F.col("cp")) / F.col("_n")).alias("ks"))
    return gaps.select(by, F.col("_n").cast("bigint").alias("n"), "ks")


def kernel_density(df: DataFrame, v: str, grid: Sequence[float], name: str) -> DataFrame:
    """Gaussian kernel density of ``v`` at each grid point, bandwidth ``sd * n^(-1/5)``.

    Values are first reduced to (value, count); each distinct value then adds
    its weighted kernel to every grid point, and the sums are grouped by
    grid point. The work is distinct values x grid points.
    """
    import math

    st = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("sd")).first()
    n, sd = st["n"], st["sd"]
    spark = df.sparkSession
    if not n or not sd:
        return spark.createDataFrame([(i, float(x), None) for i, x in enumerate(grid)], f"grid_index int, x double, {name} double")
    h = sd * n ** (-0.2)
    counts = df.filter(F.col(v).isNotNull()).groupBy(F.col(v).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    g = F.array(*[F.struct(F.lit(i).alias("grid_index"), F.lit(float(x)).alias("x")) for i, x in enumerate(grid)])
    pts = counts.select("_v", "_c", F.inline(g))
    kern = F.col("_c") * F.exp(-0.5 * F.pow((F.col("x") - F.col("_v")) / F.lit(h), 2))
    dens = pts.groupBy("grid_index", "x").agg((F.sum(kern) / F.lit(n * h * math.sqrt(2 * math.pi))).alias(name))
    return dens.select(F.col("grid_index").cast("int"), "x", name)


def interval_coverage(df: DataFrame, y: str, lo: str, hi: str, by: str) -> DataFrame:
    """n, share covered, share below and mean width per group plus an all-rows row (NULL group)."""
    cov = (F.col(lo) <= F.col(y)) & (F.col(y) <= F.col(hi))
    return df.rollup(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(cov.cast("double")).alias("coverage"),
        F.avg((F.col(y) < F.col(lo)).cast("double")).alias("below"),
        F.avg(F.col(hi) - F.col(lo)).alias("mean_width"),
    )


def missing_models(log: DataFrame, models: Sequence[str]) -> DataFrame:
    """(KEY, run_at, model) for each expected model absent from a scored (KEY, run_at)."""
    present = log.groupBy("KEY", "run_at").agg(F.collect_set("model").alias("_m"))
    expected = F.array(*[F.lit(m) for m in models])
    return present.select("KEY", "run_at", F.explode(F.array_except(expected, F.col("_m"))).alias("model"))


def run_over_run(final_rows: DataFrame) -> DataFrame:
    """Change of each store's prediction from its previous run (window per store)."""
    per_run = latest_per(final_rows, ["KEY", "run_at"], ["logged_at", "score_id"], ["pred_amount"])
    w = Window.partitionBy("KEY").orderBy("run_at")
    out = per_run.select(
        "KEY",
        "run_at",
        F.lag("run_at").over(w).alias("prev_run_at"),
        F.lag("pred_amount").over(w).alias("prev_pred"),
        F.col("pred_amount").alias("pred"),
    )
    return out.filter(F.col("prev_run_at").isNotNull()).withColumn("change", F.col("pred") - F.col("prev_pred"))


def blend_losses(df: DataFrame, y: str, cols: Sequence[str], candidates: Sequence[Sequence[float]], alpha: float,
                 chunk: int = 200) -> list[float]:
    """Mean pinball loss of each candidate weight vector, ``chunk`` candidates per scan."""
    out: list[float] = []
    yc = F.col(y)
    for start in range(0, len(candidates), chunk):
        part = candidates[start:start + chunk]
        aggs = []
        for j, w in enumerate(part):
            blend = None
            for c, wi in zip(cols, w):
                if wi == 0:
                    continue
                t = F.col(c) * F.lit(float(wi))
                blend = t if blend is None else blend + t
            blend = F.lit(0.0) if blend is None else blend
            aggs.append(F.avg(pinball(yc - blend, alpha)).alias(f"l{j}"))
        row = df.agg(*aggs).first()
        out.extend(float(row[f"l{j}"]) for j in range(len(part)))
    return out


def _simplex_grid(m: int, steps: int) -> list[tuple[float, ...]]:
    pts: list[tuple[float, ...]] = []

    def rec(prefix: list[int], left: int, k: int) -> None:
        if k == 1:
            pts.append(tuple(v / steps for v in prefix + [left]))
            return
        for i in range(left + 1):
            rec(prefix + [i], left - i, k - 1)

    rec([], steps, m)
    return pts


def convex_blend_search(df: DataFrame, y: str, cols: Sequence[str], alpha: float = 0.85, steps: int = 5,
                        rounds: int = 12) -> tuple[list[float], float]:
    """Weights >= 0 summing to 1 that minimise the mean pinball loss of the blend.

    A coarse simplex grid (plus equal weights) is scored in a few scans, then
    pairwise weight exchanges with a halving step refine the best point. Each
    scan evaluates up to a few hundred candidates as separate aggregates, so
    rows are read, never multiplied. Returns equal weights if every loss is
    undefined (no rows).
    """
    m = len(cols)
    df = df.select(y, *cols).cache()
    try:
        equal = tuple([1.0 / m] * m)
        cands = _simplex_grid(m, steps) + [equal]
        losses = blend_losses(df, y, cols, cands, alpha)
        best = min(range(len(cands)), key=lambda i: (losses[i], i))
        w, loss = list(cands[best]), losses[best]
        step = 1.0 / steps
        for _ in range(rounds):
            step /= 2
            moves = []
            for i in range(m):
                for j in range(m):
                    if i == j:
                        continue
                    for t in (step, 2 * step):
                        cand = list(w)
                        d = min(t, cand[j])
                        if d <= 0:
                            continue
                        cand[i] += d
                        cand[j] -= d
                        moves.append(tuple(cand))
            if not moves:
                break
            ml = blend_losses(df, y, cols, moves, alpha)
            k = min(range(len(moves)), key=lambda i: (ml[i], i))
            if ml[k] < loss:
                w, loss = list(moves[k]), ml[k]
        return w, loss
    except (TypeError, ValueError):
        return [1.0 / m] * m, float("nan")
    finally:
        df.unpersist()


def best_mix(df: DataFrame, y: str, a: str, b: str, alpha: float = 0.85, points: int = 101, rounds: int = 4) -> tuple[float, float]:
    """Weight ``w`` in [0, 1] minimising the pinball loss of ``w a + (1 - w) b``.

    The loss is convex in ``w``; a grid scan is refined around its best point.
    """
    df = df.select(y, a, b).cache()
    try:
        lo, hi = 0.0, 1.0
        best_w, best_l = 0.5, float("inf")
        for _ in range(rounds):
            ws = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
            ls = blend_losses(df, y, [a, b], [(w, 1.0 - w) for w in ws], alpha)
            k = min(range(len(ws)), key=lambda i: (ls[i], i))
            if ls[k] < best_l:
                best_w, best_l = ws[k], ls[k]
            width = (hi - lo) / (points - 1)
            lo, hi = max(0.0, best_w - width), min(1.0, best_w + width)
        return best_w, best_l
    finally:
        df.unpersist()
