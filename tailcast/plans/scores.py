"""Jobs over the score log: current scores, model errors, gate reports, delivery checks.

Each job takes ``(spark, table_dir)`` and returns a DataFrame; ``*_SQL``
constants state the same result in DuckDB SQL as reference answers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcast.functions.exprs import first_argmax
from tailcast.operators import scores as SC
from tailcast.operators.prepare import apply_rules, ensemble_rules
from tailcast.plans.common import STORES_CTE, run_folder, stores, write_reports, write_table
from tailcast.sources import schema as S
from tailcast.sources.tables import read_prospects, read_score_log

PRED_MODELS_EXCLUDED = ["gate"]


def _current(spark: SparkSession, table_dir: str) -> DataFrame:
    return SC.current_scores(read_score_log(spark, table_dir))


def _actuals(spark: SparkSession, table_dir: str) -> DataFrame:
    return stores(spark, table_dir, S.KEY, S.AVG_AMOUNT).select(S.KEY, F.col(S.AVG_AMOUNT).alias("y"))


def _scored_preds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current non-gate predictions with non-null prediction and actual."""
    cur = _current(spark, table_dir).filter(F.col("model") != "gate")
    df = SC.with_actuals(cur, _actuals(spark, table_dir))
    return df.filter(F.col("pred_amount").isNotNull() & F.col("y").isNotNull())


# DuckDB form of the de-duplicated log and the current scores.
LOG_CTE = STORES_CTE + """,
log AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN isnan(pred_amount) THEN NULL ELSE pred_amount END AS pred_amount,
    CASE WHEN isnan(p_low) THEN NULL ELSE p_low END AS p_low,
    CASE WHEN isnan(p_middle) THEN NULL ELSE p_middle END AS p_middle,
    CASE WHEN isnan(p_high) THEN NULL ELSE p_high END AS p_high,
    CASE WHEN isnan(lo_amount) THEN NULL ELSE lo_amount END AS lo_amount,
    CASE WHEN isnan(hi_amount) THEN NULL ELSE hi_amount END AS hi_amount)
  FROM score_log
),
cur AS (
  SELECT * FROM log
  QUALIFY row_number() OVER (PARTITION BY KEY, model ORDER BY run_at DESC, logged_at DESC, score_id DESC) = 1
),
act AS (SELECT KEY, average_target_amount_in_length_of_relationship AS y FROM stores),
preds AS (
  SELECT cur.KEY, cur.model, act.y, cur.pred_amount AS pred FROM cur JOIN act USING (KEY)
  WHERE cur.model <> 'gate' AND cur.pred_amount IS NOT NULL AND act.y IS NOT NULL
)
"""


def score_log_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest score per (KEY, model), computed in one batch."""
    cur = _current(spark, table_dir)
    return cur.select("KEY", "model", "score_id", "run_at", "logged_at", *SC.SCORE_VALUES)


SCORE_LOG_CURRENT_SQL = LOG_CTE + """
SELECT KEY, model, score_id, run_at, logged_at, pred_amount, p_low, p_middle, p_high, pred_class, lo_amount, hi_amount
FROM cur
"""


def model_error_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pinball loss, RMSE, MAE and MAPE of each model's current predictions, ranked by pinball."""
    from tailcast.operators.rank import rank_by

    m = SC.error_metrics(_scored_preds(spark, table_dir), ["model"])
    return rank_by(m, "pinball_085", "model", descending=False).select(
        "model", "n", "pinball_085", "rmse", "mae", "mape", "rank"
    )


MODEL_ERROR_REPORT_SQL = LOG_CTE + """,
m AS (
  SELECT model, count(*)::BIGINT AS n,
         avg(greatest(0.85 * (y - pred), -0.15 * (y - pred))) AS pinball_085,
         sqrt(avg((y - pred) * (y - pred))) AS rmse, avg(abs(y - pred)) AS mae,
         100 * avg(CASE WHEN y > 0 THEN abs(y - pred) / y END) AS mape
  FROM preds GROUP BY model
)
SELECT *, (row_number() OVER (ORDER BY pinball_085, model))::INTEGER AS rank FROM m
"""


def residual_diagnostics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Residual and absolute percent error per store and model, stores with positive amounts."""
    df = _scored_preds(spark, table_dir).filter(F.col("y") > 0)
    return df.select(
        "KEY", "model", "y", F.col("pred_amount").alias("pred"),
        (F.col("y") - F.col("pred_amount")).alias("residual"),
        (F.abs(F.col("y") - F.col("pred_amount")) * 100.0 / F.col("y")).alias("abs_pct_error"),
        (F.col("pred_amount") < F.col("y")).alias("under"),
    )


RESIDUAL_DIAGNOSTICS_SQL = LOG_CTE + """
SELECT KEY, model, y, pred, y - pred AS residual, 100 * abs(y - pred) / y AS abs_pct_error, pred < y AS under
FROM preds WHERE y > 0
"""


def _gate_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    cur = _current(spark, table_dir).filter(F.col("model") == "gate")
    df = SC.with_actuals(cur, _actuals(spark, table_dir)).filter(F.col("y").isNotNull())
    return df.withColumn("actual", SC.gate_class_of("y"))


GATE_CTE = LOG_CTE + """,
g AS (
  SELECT cur.*, act.y,
         CASE WHEN act.y < 100 THEN 'low' WHEN act.y < 200 THEN 'middle' ELSE 'high' END AS actual
  FROM cur JOIN act USING (KEY) WHERE cur.model = 'gate' AND act.y IS NOT NULL
)
"""


def gate_confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts of actual against predicted gate class over all nine pairs."""
    df = _gate_rows(spark, table_dir).filter(F.col("pred_class").isNotNull())
    return SC.confusion_matrix(df, "actual", "pred_class", S.GATE_LABELS)


GATE_CONFUSION_MATRIX_SQL = GATE_CTE + """
SELECT a.l AS actual, p.l AS predicted, count(g.KEY)::BIGINT AS n
FROM (VALUES ('low'), ('middle'), ('high')) a(l) CROSS JOIN (VALUES ('low'), ('middle'), ('high')) p(l)
LEFT JOIN g ON g.actual = a.l AND g.pred_class = p.l
GROUP BY a.l, p.l
"""


def gate_classification_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Precision, recall, F1, support per gate class, then accuracy, macro and weighted rows."""
    df = _gate_rows(spark, table_dir).filter(F.col("pred_class").isNotNull())
    cm = SC.confusion_matrix(df, "actual", "pred_class", S.GATE_LABELS)
    return SC.classification_report(cm, S.GATE_LABELS)


GATE_CLASSIFICATION_REPORT_SQL = GATE_CTE + """,
r AS (SELECT actual, pred_class FROM g WHERE pred_class IS NOT NULL),
lab AS (SELECT * FROM (VALUES ('low'), ('middle'), ('high')) t(label)),
per AS (
  SELECT label,
         coalesce((SELECT count(*) FROM r WHERE actual = label AND pred_class = label)
                  / nullif((SELECT count(*) FROM r WHERE pred_class = label), 0), 0.0) AS precision,
         coalesce((SELECT count(*) FROM r WHERE actual = label AND pred_class = label)
                  / nullif((SELECT count(*) FROM r WHERE actual = label), 0), 0.0) AS recall,
         (SELECT count(*) FROM r WHERE actual = label)::BIGINT AS support
  FROM lab
),
per2 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM per)
SELECT label, precision, recall, f1, support FROM per2
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT count(*) FROM r WHERE actual = pred_class) / (SELECT count(*) FROM r),
                 (SELECT count(*) FROM r)::BIGINT
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM per2
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM per2
"""


def gate_log_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Multiclass log loss of current gate probabilities, per actual class and overall."""
    df = _gate_rows(spark, table_dir).filter(
        F.col("p_low").isNotNull() & F.col("p_middle").isNotNull() & F.col("p_high").isNotNull()
    )
    return SC.log_loss(df, "actual", {"low": "p_low", "middle": "p_middle", "high": "p_high"})


GATE_LOG_LOSS_SQL = GATE_CTE + """,
r AS (
  SELECT actual, -ln(greatest(CASE actual WHEN 'low' THEN p_low WHEN 'middle' THEN p_middle ELSE p_high END
                              / (p_low + p_middle + p_high), 1e-15)) AS l
  FROM g WHERE p_low IS NOT NULL AND p_middle IS NOT NULL AND p_high IS NOT NULL
)
SELECT actual AS label, count(*)::BIGINT AS n, avg(l) AS log_loss FROM r GROUP BY actual
UNION ALL SELECT 'all', count(*)::BIGINT, avg(l) FROM r
"""


def gate_class_decision(spark: SparkSession, table_dir: str) -> DataFrame:
    """Class and confidence recomputed from each logged gate row's probabilities, with agreement."""
    df = read_score_log(spark, table_dir).filter(F.col("model") == "gate")
    label, conf = first_argmax(["p_low", "p_middle", "p_high"], S.GATE_LABELS)
    df = df.withColumn("decided_class", label).withColumn("confidence", conf)
    agrees = F.when(F.col("decided_class").isNull() | F.col("pred_class").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("decided_class") == F.col("pred_class")
    )
    return df.select("score_id", "KEY", "run_at", "decided_class", "confidence", agrees.alias("agrees"))


GATE_CLASS_DECISION_SQL = LOG_CTE + """,
d AS (
  SELECT score_id, KEY, run_at, pred_class,
         CASE WHEN p_low IS NULL OR p_middle IS NULL OR p_high IS NULL THEN NULL
              WHEN p_low >= p_middle AND p_low >= p_high THEN 'low'
              WHEN p_middle >= p_high THEN 'middle' ELSE 'high' END AS decided_class,
         CASE WHEN p_low IS NULL OR p_middle IS NULL OR p_high IS NULL THEN NULL
              ELSE greatest(p_low, p_middle, p_high) END AS confidence
  FROM log WHERE model = 'gate'
)
SELECT score_id, KEY, run_at, decided_class, confidence, decided_class = pred_class AS agrees FROM d
"""


def gate_class_medians(spark: SparkSession, table_dir: str) -> dict[str, float]:
    """Median target per gate class over the ensemble's training rows."""
    df = apply_rules(stores(spark, table_dir, S.KEY, S.AMOUNT, S.AVG_AMOUNT), ensemble_rules(S.AVG_AMOUNT, S.AMOUNT))
    rows = df.groupBy(SC.gate_class_of(S.AVG_AMOUNT).alias("c")).agg(F.median(S.AVG_AMOUNT).alias("m")).collect()
    return {r["c"]: r["m"] for r in rows if r["c"] is not None}


def gate_mixture_prediction(spark: SparkSession, table_dir: str) -> DataFrame:
    """Gate probabilities times each gate class's median amount, per currently scored store."""
    med = gate_class_medians(spark, table_dir)
    write_reports(spark, "gate_mixture_prediction", {"class_medians": spark.createDataFrame(
        [(lb, None if med.get(lb) is None else float(med[lb])) for lb in S.GATE_LABELS], "gate_class string, median double")})
    cur = _current(spark, table_dir).filter(F.col("model") == "gate")
    mix = None
    for label, col_ in zip(S.GATE_LABELS, ["p_low", "p_middle", "p_high"]):
        term = F.col(col_) * F.lit(med.get(label)).cast("double")
        mix = term if mix is None else mix + term
    return cur.select("KEY", "p_low", "p_middle", "p_high", mix.alias("mixture"))


GATE_MIXTURE_PREDICTION_SQL = LOG_CTE + """,
t AS (SELECT average_target_amount_in_length_of_relationship AS y FROM stores
      WHERE average_target_amount_in_length_of_relationship <= 1000 AND target_amount_tableau >= 30),
m AS (SELECT median(y) FILTER (WHERE y < 100) AS ml, median(y) FILTER (WHERE y >= 100 AND y < 200) AS mm,
             median(y) FILTER (WHERE y >= 200) AS mh FROM t)
SELECT KEY, p_low, p_middle, p_high, p_low * ml + p_middle * mm + p_high * mh AS mixture
FROM cur, m WHERE model = 'gate'
"""


def _wide_current(spark: SparkSession, table_dir: str, models: list[str]) -> DataFrame:
    cur = _current(spark, table_dir).filter(F.col("model").isin(models))
    wide = cur.groupBy("KEY").pivot("model", models).agg(F.first("pred_amount"))
    df = wide.join(_actuals(spark, table_dir), ["KEY"], "inner").filter(F.col("y").isNotNull())
    for m in models:
        df = df.filter(F.col(m).isNotNull())
    return df


BLEND_MODELS = ["tree_a", "tree_b", "ridge", "tweedie", "mixture"]


def blend_weight_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Convex weights over five current prediction columns minimising pinball loss at 0.85."""
    df = _wide_current(spark, table_dir, BLEND_MODELS)
    w, loss = SC.convex_blend_search(df, "y", BLEND_MODELS, 0.85)
    return spark.createDataFrame([(m, float(x), float(loss)) for m, x in zip(BLEND_MODELS, w)],
                                 "model string, weight double, pinball_085 double")


def final_blend_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Best convex mix of current blend and stack predictions by pinball loss at 0.85."""
    df = _wide_current(spark, table_dir, ["blend", "stack"])
    a, loss = SC.best_mix(df, "y", "blend", "stack", 0.85)
    return spark.createDataFrame([(float(a), float(1.0 - a), float(loss))],
                                 "weight_blend double, weight_stack double, pinball_085 double")


def tail_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """MAE and recall at 150 and MAE of the top decile, per model on current scores."""
    df = _scored_preds(spark, table_dir)
    p90 = df.groupBy("model").agg(F.percentile("y", 0.9).alias("p90"))
    e = F.abs(F.col("y") - F.col("pred_amount"))
    tail = F.col("y") >= 150
    return df.join(p90, ["model"]).groupBy("model", "p90").agg(
        F.count_if(tail).cast("bigint").alias("tail_n"),
        F.avg(F.when(tail, e)).alias("tail_mae"),
        F.avg(F.when(tail, (F.col("pred_amount") >= 150).cast("double"))).alias("tail_recall"),
        F.avg(F.when(F.col("y") >= F.col("p90"), e)).alias("top_mae"),
    ).select("model", "tail_n", "tail_mae", "tail_recall", "p90", "top_mae")


TAIL_METRICS_SQL = LOG_CTE + """,
q AS (SELECT model, quantile_cont(y, 0.9) AS p90 FROM preds GROUP BY model)
SELECT p.model, count(*) FILTER (WHERE y >= 150)::BIGINT AS tail_n,
       avg(abs(y - pred)) FILTER (WHERE y >= 150) AS tail_mae,
       avg((pred >= 150)::DOUBLE) FILTER (WHERE y >= 150) AS tail_recall,
       q.p90, avg(abs(y - pred)) FILTER (WHERE y >= q.p90) AS top_mae
FROM preds p JOIN q USING (model) GROUP BY p.model, q.p90
"""


def ks_distance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov distance between actual amounts and each model's current predictions."""
    return SC.ks_distance(_scored_preds(spark, table_dir), "model", "y", "pred_amount")


KS_DISTANCE_SQL = LOG_CTE + """,
v AS (SELECT model, y AS v, 1 AS dy, 0 AS dp FROM preds UNION ALL SELECT model, pred, 0, 1 FROM preds),
c AS (SELECT model, v, sum(dy) AS dy, sum(dp) AS dp FROM v GROUP BY model, v),
r AS (SELECT model, sum(dy) OVER w AS cy, sum(dp) OVER w AS cp FROM c
      WINDOW w AS (PARTITION BY model ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
n AS (SELECT model, count(*) AS n FROM preds GROUP BY model)
SELECT r.model, n.n::BIGINT AS n, max(abs(cy - cp)) / n.n AS ks FROM r JOIN n USING (model) GROUP BY r.model, n.n
"""


QUANTILE_PROBS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def quantile_calibration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted against actual quantiles per model at nine levels, with the mean gap."""
    out = SC.quantile_calibration(_scored_preds(spark, table_dir), "model", "y", "pred_amount", QUANTILE_PROBS)
    return out.select("model", "q", "actual_q", "pred_q", "gap", "quantile_mae")


QUANTILE_CALIBRATION_SQL = LOG_CTE + """,
z AS (SELECT model, unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q,
             unnest(quantile_cont(y, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS actual_q,
             unnest(quantile_cont(pred, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS pred_q
      FROM preds GROUP BY model)
SELECT model, q::DOUBLE AS q, actual_q, pred_q, abs(pred_q - actual_q) AS gap,
       avg(abs(pred_q - actual_q)) OVER (PARTITION BY model) AS quantile_mae
FROM z
"""


def interval_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of actual amounts inside the final model's logged interval, per run and overall."""
    log = read_score_log(spark, table_dir).filter(F.col("model") == "final")
    df = SC.with_actuals(log, _actuals(spark, table_dir))
    df = df.filter(F.col("y").isNotNull() & F.col("lo_amount").isNotNull() & F.col("hi_amount").isNotNull())
    return SC.interval_coverage(df, "y", "lo_amount", "hi_amount", "run_at").select(
        "run_at", "n", "coverage", "below", "mean_width"
    )


INTERVAL_COVERAGE_SQL = LOG_CTE + """,
f AS (SELECT log.run_at, act.y, log.lo_amount AS lo, log.hi_amount AS hi FROM log JOIN act USING (KEY)
      WHERE log.model = 'final' AND act.y IS NOT NULL AND log.lo_amount IS NOT NULL AND log.hi_amount IS NOT NULL)
SELECT run_at, count(*)::BIGINT AS n, avg((lo <= y AND y <= hi)::DOUBLE) AS coverage,
       avg((y < lo)::DOUBLE) AS below, avg(hi - lo) AS mean_width
FROM f GROUP BY ROLLUP (run_at)
"""


def prediction_density_compare(spark: SparkSession, table_dir: str, points: int = 200) -> DataFrame:
    """Kernel densities of actual amounts and latest-run final predictions on a shared grid."""
    log = read_score_log(spark, table_dir).filter(F.col("model") == "final")
    latest = log.agg(F.max("run_at").alias("r")).first()["r"]
    df = SC.with_actuals(log.filter(F.col("run_at") == F.lit(latest)), _actuals(spark, table_dir))
    df = df.filter(F.col("y").isNotNull() & F.col("pred_amount").isNotNull()).select("y", "pred_amount").cache()
    top = df.agg(F.max("y")).first()[0] or 0.0
    grid = [top * i / (points - 1) for i in range(points)]
    a = SC.kernel_density(df, "y", grid, "density_actual")
    p = SC.kernel_density(df, "pred_amount", grid, "density_pred").drop("x")
    return a.join(p, ["grid_index"]).select("grid_index", "x", "density_actual", "density_pred")


PREDICTION_DENSITY_COMPARE_SQL = LOG_CTE + """,
lr AS (SELECT max(run_at) AS r FROM log WHERE model = 'final'),
f AS (SELECT act.y, log.pred_amount AS p FROM log JOIN act USING (KEY), lr
      WHERE log.model = 'final' AND log.run_at = lr.r AND act.y IS NOT NULL AND log.pred_amount IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(y) * pow(count(*), -0.2) AS hy, stddev_samp(p) * pow(count(*), -0.2) AS hp,
             max(y) AS top FROM f),
g AS (SELECT i::INTEGER AS grid_index, s.top * i / 199 AS x FROM range(200) t(i), s)
SELECT g.grid_index, g.x,
       sum(exp(-0.5 * pow((g.x - f.y) / s.hy, 2))) / (s.n * s.hy * sqrt(2 * pi())) AS density_actual,
       sum(exp(-0.5 * pow((g.x - f.p) / s.hp, 2))) / (s.n * s.hp * sqrt(2 * pi())) AS density_pred
FROM g, f, s GROUP BY g.grid_index, g.x, s.n, s.hy, s.hp
"""


def late_score_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run and model: rows, rows arriving over a day late, their share, max and median lag."""
    df = read_score_log(spark, table_dir)
    lag = F.timestamp_diff("MICROSECOND", F.col("run_at"), F.col("logged_at")) / 1e6
    df = df.withColumn("_lag", lag)
    return df.groupBy("run_at", "model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("_lag") > 86400).cast("bigint").alias("late"),
        (F.count_if(F.col("_lag") > 86400) / F.count(F.lit(1))).alias("late_share"),
        F.max("_lag").alias("max_lag_s"),
        F.median("_lag").alias("median_lag_s"),
    )


LATE_SCORE_REPORT_SQL = LOG_CTE + """,
l AS (SELECT run_at, model, (epoch_us(logged_at) - epoch_us(run_at)) / 1e6 AS lag FROM log)
SELECT run_at, model, count(*)::BIGINT AS n, count(*) FILTER (WHERE lag > 86400)::BIGINT AS late,
       count(*) FILTER (WHERE lag > 86400) / count(*) AS late_share, max(lag) AS max_lag_s, median(lag) AS median_lag_s
FROM l GROUP BY run_at, model
"""


def missing_score_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Models without a row for a (store, run) in which some other model scored the store."""
    return SC.missing_models(read_score_log(spark, table_dir), S.LOGGED_MODELS)


MISSING_SCORE_DELIVERIES_SQL = LOG_CTE + """
SELECT k.KEY, k.run_at, m.model
FROM (SELECT DISTINCT KEY, run_at FROM log) k
CROSS JOIN (VALUES ('gate'), ('tree_a'), ('tree_b'), ('ridge'), ('tweedie'), ('mixture'), ('blend'), ('stack'), ('final')) m(model)
WHERE NOT EXISTS (SELECT 1 FROM log l WHERE l.KEY = k.KEY AND l.run_at = k.run_at AND l.model = m.model)
"""


def run_over_run_change(spark: SparkSession, table_dir: str) -> DataFrame:
    """Change in each store's final prediction from its previous scoring run."""
    final_rows = read_score_log(spark, table_dir).filter(F.col("model") == "final")
    return SC.run_over_run(final_rows).select("KEY", "run_at", "prev_run_at", "prev_pred", "pred", "change")


RUN_OVER_RUN_CHANGE_SQL = LOG_CTE + """,
f AS (SELECT KEY, run_at, pred_amount FROM log WHERE model = 'final'
      QUALIFY row_number() OVER (PARTITION BY KEY, run_at ORDER BY logged_at DESC, score_id DESC) = 1),
l AS (SELECT KEY, run_at, lag(run_at) OVER (PARTITION BY KEY ORDER BY run_at) AS prev_run_at,
             lag(pred_amount) OVER (PARTITION BY KEY ORDER BY run_at) AS prev_pred, pred_amount AS pred FROM f)
SELECT KEY, run_at, prev_run_at, prev_pred, pred, pred - prev_pred AS change FROM l WHERE prev_run_at IS NOT NULL
"""


def current_store_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every store and prospect with its current final prediction, interval and gate class."""
    cols = [S.KEY, S.CITY, S.CUISINE]
    st = stores(spark, table_dir, *cols).withColumn("is_prospect", F.lit(False))
    pr = read_prospects(spark, table_dir).select(*cols).withColumn("is_prospect", F.lit(True))
    allst = st.unionByName(pr)
    cur = _current(spark, table_dir)
    fin = cur.filter(F.col("model") == "final").select(
        "KEY", F.col("run_at").alias("final_run_at"), "pred_amount", "lo_amount", "hi_amount"
    )
    gate = cur.filter(F.col("model") == "gate").select("KEY", F.col("pred_class").alias("gate_class"))
    out = allst.join(fin, ["KEY"], "left").join(gate, ["KEY"], "left").select(
        "KEY", "is_prospect", S.CITY, S.CUISINE, "final_run_at", "pred_amount", "lo_amount", "hi_amount", "gate_class")
    return write_table(out, os.path.join(run_folder(spark, "current_store_predictions"), "stores"))


CURRENT_STORE_PREDICTIONS_SQL = LOG_CTE + """,
s AS (SELECT KEY, false AS is_prospect, CITY, CUISINE_CAT_origin FROM stores
      UNION ALL SELECT DISTINCT KEY, true, CITY, CUISINE_CAT_origin FROM prospects)
SELECT s.KEY, s.is_prospect, s.CITY, s.CUISINE_CAT_origin, f.run_at AS final_run_at, f.pred_amount, f.lo_amount,
       f.hi_amount, g.pred_class AS gate_class
FROM s LEFT JOIN (SELECT * FROM cur WHERE model = 'final') f USING (KEY)
LEFT JOIN (SELECT * FROM cur WHERE model = 'gate') g USING (KEY)
"""


def score_log_compaction(spark: SparkSession, table_dir: str) -> DataFrame:
    """The de-duplicated log written partitioned by run date, read back."""
    from tailcast.sources.files import write_partitioned

    out = os.path.join(run_folder(spark, "score_log_compaction"), "score_log")
    log = read_score_log(spark, table_dir).withColumn("run_date", F.to_date("run_at"))
    write_partitioned(log, out, ["run_date"])
    back = spark.read.parquet(out)
    return back.select("score_id", "KEY", "model", "run_at", "logged_at", "pred_amount", "pred_class")


SCORE_LOG_COMPACTION_SQL = LOG_CTE + """
SELECT score_id, KEY, model, run_at, logged_at, pred_amount, pred_class FROM log
"""


SCORE_LOG_STREAM_QUALITY_SQL = LOG_CTE + """,
j AS (SELECT log.run_at, log.model, act.y, log.pred_amount AS pred FROM log JOIN act USING (KEY)
      WHERE log.pred_amount IS NOT NULL AND act.y IS NOT NULL)
SELECT run_at, model, count(*)::BIGINT AS n, avg(greatest(0.85 * (y - pred), -0.15 * (y - pred))) AS pinball_085,
       avg(abs(y - pred)) AS mae, sqrt(avg((y - pred) * (y - pred))) AS rmse,
       100 * avg(CASE WHEN y > 0 THEN abs(y - pred) / y END) AS mape
FROM j GROUP BY run_at, model
"""

GATE_DRIFT_STREAM_SQL = LOG_CTE + """
SELECT run_at, count(*)::BIGINT AS n, avg(p_low) AS mean_p_low, avg(p_middle) AS mean_p_middle, avg(p_high) AS mean_p_high,
       count(*) FILTER (WHERE pred_class = 'low') / nullif(count(pred_class), 0) AS share_low,
       count(*) FILTER (WHERE pred_class = 'middle') / nullif(count(pred_class), 0) AS share_middle,
       count(*) FILTER (WHERE pred_class = 'high') / nullif(count(pred_class), 0) AS share_high
FROM log WHERE model = 'gate' GROUP BY run_at
"""

STORE_EXPORT_STREAM_UPSERT_SQL = STORES_CTE + """
SELECT KEY, observed_at, target_amount_tableau, average_target_amount_in_length_of_relationship, CITY,
       CUISINE_CAT_origin, NUM_SEATS
FROM stores
QUALIFY row_number() OVER (PARTITION BY KEY ORDER BY observed_at DESC) = 1
"""
