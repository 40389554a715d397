"""Data preparation: range filters, outlier audit, imputation, scaling, encoding.

Fitted preparation steps (medians, means and sds) are model-sized: one number
per feature. They are computed by one distributed aggregate and applied as
literals, the way MLlib's ``Imputer`` and ``StandardScaler`` models do, so the
apply step is a narrow projection with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailcast.operators.quantiles import exact_quantiles
from tailcast.plans.common import cut_lineage
from tailcast.functions.exprs import floor_at, key_hash, log_target, safe_label
from tailcast.operators.joins import null_safe_join


def range_filter(df: DataFrame, c: str, lo: float, hi: float) -> DataFrame:
    """Rows with ``lo < c < hi``, strict at both ends; NULL fails."""
    return df.filter((F.col(c) > F.lit(lo)) & (F.col(c) < F.lit(hi)))


def in_range(c: str, lo: float, hi: float) -> Column:
    return (F.col(c) > F.lit(lo)) & (F.col(c) < F.lit(hi))


@dataclass(frozen=True)
class Rule:
    """A keep-rule of the outlier filter; NULL fails the rule."""

    name: str
    keep: Column


# The ensemble's outlier rules, applied in this order.
def ensemble_rules(target: str, amount: str, upper: float = 1000.0, lower: float = 30.0) -> list[Rule]:
    return [
        Rule("target_le_1000", F.col(target) <= F.lit(upper)),
        Rule("amount_ge_30", F.col(amount) >= F.lit(lower)),
    ]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    for r in rules:
        df = df.filter(F.coalesce(r.keep, F.lit(False)))
    return df


def rule_audit(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows before, removed and after each rule, from one aggregate.

    Each row is tagged with the first rule it fails (a ``CASE`` chain), so a
    single pass counts every step.
    """
    first_fail = F.lit(len(rules) + 1)
    for i in reversed(range(len(rules))):
        first_fail = F.when(~F.coalesce(rules[i].keep, F.lit(False)), F.lit(i + 1)).otherwise(first_fail)
    counts = df.groupBy(first_fail.alias("_fail")).agg(F.count(F.lit(1)).alias("_n"))
    steps = df.sparkSession.createDataFrame(
        [(i + 1, r.name) for i, r in enumerate(rules)], "step int, rule string"
    )
    joined = steps.join(counts, steps.step == counts._fail, "full")
    w_all = Window.partitionBy()
    total = F.sum(F.coalesce("_n", F.lit(0))).over(w_all)
    # rows failing at a step >= s reach step s
    removed = F.coalesce(F.col("_n"), F.lit(0))
    out = joined.select(
        F.coalesce("step", "_fail").alias("step"), "rule", removed.alias("removed"), total.alias("_total")
    )
    w_run = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    out = out.withColumn("_prior", F.coalesce(F.sum("removed").over(w_run), F.lit(0)))
    out = out.filter(F.col("rule").isNotNull())
    return out.select(
        F.col("step").cast("int"),
        "rule",
        (F.col("_total") - F.col("_prior")).cast("bigint").alias("rows_before"),
        F.col("removed").cast("bigint"),
        (F.col("_total") - F.col("_prior") - F.col("removed")).cast("bigint").alias("rows_after"),
    )


def gate_labels(df: DataFrame, y: str) -> DataFrame:
    """Floored target, its log and the gate class; a NULL target is 'low'."""
    yf = floor_at(y, 0.0)
    cls = (
        F.when(F.col(y).isNull(), F.lit("low"))
        .when(yf < 100, F.lit("low"))
        .when(yf < 200, F.lit("middle"))
        .otherwise(F.lit("high"))
    )
    return df.withColumns({"y_floor": yf, "log_target": log_target(y), "gate_class": cls})


# ----------------------------------------------------------------- imputation


@dataclass
class Medians:
    """Exact medians per feature, fitted on some rows and applied to any."""

    values: dict[str, float | None] = field(default_factory=dict)

    @staticmethod
    def fit(df: DataFrame, cols: Sequence[str]) -> "Medians":
        return Medians({c: m for c, (m,) in exact_quantiles(cut_lineage(df.select(*cols)), cols, [0.5]).items()})

    def transform(self, df: DataFrame, cast_double: bool = True) -> DataFrame:
        out = {}
        for c, m in self.values.items():
            x = F.col(c).cast("double") if cast_double else F.col(c)
            out[c] = x if m is None else F.coalesce(x, F.lit(float(m)))
        return df.withColumns(out)

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(list(self.values.items()), "feature string, median double")


@dataclass
class Scaler:
    """``(x - mean) / population sd``; a constant feature maps to 0."""

    stats: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)

    @staticmethod
    def fit(df: DataFrame, cols: Sequence[str]) -> "Scaler":
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"a{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        return Scaler({c: (row[f"a{i}"], row[f"s{i}"]) for i, c in enumerate(cols)})

    def column(self, c: str, x: Column | None = None) -> Column:
        mean, sd = self.stats[c]
        x = F.col(c).cast("double") if x is None else x
        if mean is None:
            return F.lit(None).cast("double")
        if not sd:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(float(mean))) / F.lit(float(sd))

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        return df.withColumns({prefix + c: self.column(c) for c in self.stats})

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(c, m, s) for c, (m, s) in self.stats.items()], "feature string, mean double, sd double"
        )


def standardize_by_group(df: DataFrame, cols: Sequence[str], by: str, names: Sequence[str] | None = None) -> DataFrame:
    """Z-score each column within its group (population sd; sd 0 gives 0).

    Group statistics come from one grouped aggregate joined back on the key;
    rows with a NULL group get NULL scores.
    """
    names = list(names) if names else [f"z_{c}" for c in cols]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c)).alias(f"_a{i}"), F.stddev_pop(F.col(c)).alias(f"_s{i}")]
    stats = df.filter(F.col(by).isNotNull()).groupBy(by).agg(*aggs)
    joined = df.join(stats, [by], "left")
    z = {}
    for i, (c, name) in enumerate(zip(cols, names)):
        x, a, s = F.col(c), F.col(f"_a{i}"), F.col(f"_s{i}")
        z[name] = F.when(x.isNull() | a.isNull(), F.lit(None).cast("double")).when(s == 0, F.lit(0.0)).otherwise(
            (x - a) / s
        )
    return joined.withColumns(z).drop(*[f"_a{i}" for i in range(len(cols))], *[f"_s{i}" for i in range(len(cols))])


def relative_features(df: DataFrame, cols: Sequence[str], by: str, names: Sequence[str]) -> DataFrame:
    """Z-score and ratio to the group mean of each column, within its group."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c)).alias(f"_a{i}"), F.stddev_pop(F.col(c)).alias(f"_s{i}")]
    stats = df.filter(F.col(by).isNotNull()).groupBy(by).agg(*aggs)
    joined = df.join(stats, [by], "left")
    out = {}
    for i, (c, name) in enumerate(zip(cols, names)):
        x, a, s = F.col(c), F.col(f"_a{i}"), F.col(f"_s{i}")
        out[f"z_{name}"] = F.when(x.isNull() | a.isNull(), F.lit(None).cast("double")).when(
            s == 0, F.lit(0.0)
        ).otherwise((x - a) / s)
        out[f"ratio_{name}"] = F.when(x.isNull() | a.isNull() | (a == 0), F.lit(None).cast("double")).otherwise(
            x / a
        )
    return joined.withColumns(out)


# ----------------------------------------------------------------- categories


def label_codes(df: DataFrame, c: str, missing: str = "nan") -> DataFrame:
    """Code dictionary of one column: values (NULL as ``missing``) numbered 0..K-1 ascending.

    Strings compare by UTF-8 bytes, which is code point order. The dictionary
    is built over distinct values only, so the single ordered task sees one
    row per level, not per store.
    """
    levels = df.select(F.coalesce(F.col(c).cast("string"), F.lit(missing)).alias("value")).distinct()
    return levels.withColumn("code", (F.row_number().over(Window.orderBy("value")) - 1).cast("int"))


def label_encode(df: DataFrame, cols: Sequence[str], names: Sequence[str], missing: str = "nan") -> DataFrame:
    out = df
    for c, name in zip(cols, names):
        codes = label_codes(df, c, missing).withColumnRenamed("value", "_v").withColumnRenamed("code", name)
        out = out.withColumn("_v", F.coalesce(F.col(c).cast("string"), F.lit(missing))).join(codes, ["_v"], "left").drop("_v")
    return out


def align_categories(df: DataFrame, reference: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep a value only if it is a non-null level of ``reference``; else NULL.

    Adds ``n_unseen``: how many non-null values this rule nulled in the row.
    """
    out = df
    unseen = None
    for c in cols:
        levels = reference.filter(F.col(c).isNotNull()).select(F.col(c).alias("_lvl")).distinct()
        out = out.join(levels, out[c] == levels["_lvl"], "left")
        flag = (F.col(c).isNotNull() & F.col("_lvl").isNull()).cast("int")
        out = out.withColumn(f"_u_{c}", flag).withColumn(c, F.col("_lvl")).drop("_lvl")
        unseen = F.col(f"_u_{c}") if unseen is None else unseen + F.col(f"_u_{c}")
    return out.withColumn("n_unseen", unseen.cast("int")).drop(*[f"_u_{c}" for c in cols])


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights ``n / (K * n_class)`` per non-empty class."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    w = Window.partitionBy()
    return counts.select(
        F.col(label).alias("label"),
        "n_class",
        (F.sum("n_class").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_class"))).alias("weight"),
    )


def interaction_features(df: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Products of stored values; NULL if either factor is NULL."""
    return df.withColumns({name: F.col(a) * F.col(b) for name, a, b in pairs})


# ----------------------------------------------------------------- splitting


def hash_rank(df: DataFrame, key: str, by: Sequence[str] = (), seed: int = 42, buckets_bits: int = 14) -> DataFrame:
    """Exact 0-based rank of each row within ``by`` in order of ``key_hash(key)``.

    Ranking a whole class with one window would send the class to one task.
    Instead rows are split by the top bits of their hash: ranks within each
    (class, bucket) come from a small window, and bucket offsets from running
    sums over the (class, bucket) counts.
    """
    by = list(by)
    shift = 32 - buckets_bits
    tagged = df.withColumn("_h", key_hash(key, seed)).withColumn("_b", F.shiftright(F.col("_h"), shift))
    counts = tagged.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w_off = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w_off), F.lit(0))).drop("_cnt")
    joined = null_safe_join(tagged, offsets, by + ["_b"])
    w = Window.partitionBy(*by, "_b").orderBy("_h", key)
    return joined.withColumn("_rank", (F.row_number().over(w) - 1 + F.col("_off")).cast("long")).drop("_h", "_b", "_off")


def stratified_split(df: DataFrame, key: str, label: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``is_test``: a hold-out of ``ceil(test * n)`` rows that keeps class shares.

    Per class the quota is ``floor(test * n_class)``; the remaining test rows go
    to the classes with the largest remainders (ties by label). Within a class
    the rows of lowest hash are the test rows, so the split depends only on
    the seed and the keys.
    """
    ranked = hash_rank(df, key, [label], seed)
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    w = Window.partitionBy()
    # decimal arithmetic: 35 * 0.2 must be exactly 7, not 7.000000000000001
    share = F.lit(Decimal(str(test)))
    exact = F.col("_nc") * share
    counts = counts.withColumn("_base", F.floor(exact)).withColumn("_rem", exact - F.col("_base"))
    counts = counts.withColumn("_need", F.ceil(F.sum("_nc").over(w) * share) - F.sum("_base").over(w))
    counts = counts.withColumn("_order", F.row_number().over(Window.orderBy(F.desc("_rem"), F.col(label))))
    counts = counts.withColumn(
        "_quota", (F.col("_base") + F.when(F.col("_order") <= F.col("_need"), 1).otherwise(0)).cast("long")
    ).select(label, "_quota")
    out = ranked.join(counts, [label], "inner")
    return out.withColumn("is_test", F.col("_rank") < F.col("_quota")).drop("_rank", "_quota")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold``: rank in hash order within the class, modulo ``k``.

    Per class the fold sizes differ by at most one.
    """
    return hash_rank(df, key, [label], seed).withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop(
        "_rank"
    )


def random_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    return df.withColumn("fold", F.pmod(key_hash(key, seed), F.lit(k)).cast("int"))


def group_folds(df: DataFrame, key: str, group: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Folds by group hash so that a group never spans two folds.

    A row with a NULL group is a group of its own (its key is hashed).
    """
    g = F.coalesce(F.concat(F.lit("g:"), F.col(group).cast("string")), F.concat(F.lit("k:"), F.col(key)))
    return df.withColumn("fold", F.pmod(key_hash(g, seed), F.lit(k)).cast("int"))


# ----------------------------------------------------------------- encodings


def target_encode_oof(df: DataFrame, c: str, y: str, fold: str = "fold", m: float = 20.0) -> DataFrame:
    """Out-of-fold m-estimate ``(sum + m * prior) / (n + m)`` of category ``c``.

    Per (fold, level) totals are aggregated once; a row's encoding uses the
    totals of every other fold (all-fold total minus its own fold), so no row
    ever sees its own fold's targets. NULL is a level of its own.
    """
    valid = df.filter(F.col(y).isNotNull())
    per = valid.groupBy(fold, c).agg(F.sum(y).alias("_fs"), F.count(F.lit(1)).alias("_fn"))
    lvl = valid.groupBy(c).agg(F.sum(y).alias("_ls"), F.count(F.lit(1)).alias("_ln"))
    fold_tot = valid.groupBy(fold).agg(F.sum(y).alias("_ts"), F.count(F.lit(1)).alias("_tn"))
    all_tot = valid.agg(F.sum(y).alias("_as"), F.count(F.lit(1)).alias("_an")).first()
    a_s, a_n = (all_tot["_as"] or 0.0), (all_tot["_an"] or 0)
    out = null_safe_join(df, per, [fold, c], "left")
    out = null_safe_join(out, lvl, [c], "left")
    out = out.join(fold_tot, [fold], "left")
    prior = (F.lit(a_s) - F.coalesce("_ts", F.lit(0.0))) / (F.lit(a_n) - F.coalesce("_tn", F.lit(0)))
    s = F.coalesce("_ls", F.lit(0.0)) - F.coalesce("_fs", F.lit(0.0))
    n = F.coalesce("_ln", F.lit(0)) - F.coalesce("_fn", F.lit(0))
    enc = (s + F.lit(m) * prior) / (n + F.lit(m))
    return out.withColumn("enc", enc).drop("_fs", "_fn", "_ls", "_ln", "_ts", "_tn")


def quantile_edges(df: DataFrame, c: str, n_bins: int = 100) -> list[float]:
    """Edges ``e_k`` (k = 1..n_bins-1): exact k/n_bins quantiles of non-null values."""
    probs = [k / n_bins for k in range(1, n_bins)]
    row = df.agg(F.percentile(F.col(c).cast("double"), probs).alias("e")).first()
    return list(row["e"] or [])


def quantile_bin(c: str, edges: Sequence[float]) -> Column:
    """Number of edges at or below the value; NULL stays NULL."""
    arr = F.array(*[F.lit(float(e)) for e in edges])
    x = F.col(c)
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(F.size(F.filter(arr, lambda e: e <= x)).cast("int"))


def partial_pooling(df: DataFrame, by: str, x: str, y: str, m: float = 200.0) -> DataFrame:
    """Per-group least-squares line of ``y`` on ``x`` shrunk toward the global line.

    ``w = n / (n + m)``; where the group's line is undefined (fewer than two
    rows or constant ``x``) the pooled line is the global one.
    """
    g = df.agg(F.regr_slope(y, x).alias("b"), F.regr_intercept(y, x).alias("a")).first()
    gb, ga = g["b"], g["a"]
    per = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    defined = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    slope = F.when(defined, F.col("_sxy") / F.col("_sxx"))
    per = per.withColumn("local_slope", slope).withColumn(
        "local_intercept", F.when(defined, F.col("_my") - F.col("local_slope") * F.col("_mx"))
    )
    w = F.col("n") / (F.col("n") + F.lit(m))
    per = per.withColumn("w", w)
    gb_l, ga_l = F.lit(gb).cast("double"), F.lit(ga).cast("double")
    return per.select(
        by,
        F.col("n").cast("bigint"),
        "local_slope",
        "local_intercept",
        "w",
        F.when(defined, F.col("w") * F.col("local_slope") + (1 - F.col("w")) * gb_l).otherwise(gb_l).alias("pooled_slope"),
        F.when(defined, F.col("w") * F.col("local_intercept") + (1 - F.col("w")) * ga_l)
        .otherwise(ga_l)
        .alias("pooled_intercept"),
    )


def report_labels(df: DataFrame, cuisine: str, band: str) -> DataFrame:
    return df.withColumns(
        {"safe_cuisine": safe_label(cuisine), "safe_band": safe_label(band)}
    ).withColumn("label", F.concat_ws("_", "safe_cuisine", "safe_band"))
