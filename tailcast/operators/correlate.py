"""Pearson correlations on pairwise-complete rows, overall and per group.

Every coefficient is built from ``regr_sxx``, ``regr_syy`` and ``regr_sxy``,
which skip rows where either side is NULL and merge map-side, so a grouped
correlation table is one hash aggregate over the rows with ``d`` (or
``d(d-1)/2``) small buffers per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailcast.functions.exprs import pair_count, safe_corr


def correlation_matrix(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Every ordered pair (var_a, var_b) with its pairwise row count and correlation.

    The upper triangle is aggregated once and mirrored; the diagonal is 1
    unless the column has fewer than two values or is constant.
    """
    by = list(by)
    cols = list(cols)
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        x = F.col(a).cast("double")
        aggs += [F.count(x).alias(f"n_{i}_{i}"), F.stddev_pop(x).alias(f"s_{i}")]
        for j in range(i + 1, len(cols)):
            y = F.col(cols[j]).cast("double")
            aggs += [pair_count(x, y).alias(f"n_{i}_{j}"), safe_corr(x, y).alias(f"r_{i}_{j}")]
            pairs.append((i, j))
    agg = df.groupBy(*by).agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        diag = F.when((F.col(f"n_{i}_{i}") >= 2) & (F.col(f"s_{i}") > 0), F.lit(1.0))
        structs.append(F.struct(F.lit(a).alias("var_a"), F.lit(a).alias("var_b"),
                                F.col(f"n_{i}_{i}").cast("bigint").alias("n"), diag.alias("correlation")))
    for i, j in pairs:
        n, r = F.col(f"n_{i}_{j}").cast("bigint"), F.col(f"r_{i}_{j}")
        r = F.when(n >= 2, r)
        structs.append(F.struct(F.lit(cols[i]).alias("var_a"), F.lit(cols[j]).alias("var_b"), n.alias("n"), r.alias("correlation")))
        structs.append(F.struct(F.lit(cols[j]).alias("var_a"), F.lit(cols[i]).alias("var_b"), n.alias("n"), r.alias("correlation")))
    return agg.select(*by, F.inline(F.array(*structs)))


def target_correlation(
    df: DataFrame, target: str, cols: Sequence[str], by: Sequence[str] = (), min_rows: int = 11, min_pairs: int = 0
) -> DataFrame:
    """Each variable's correlation with the target per group, as long rows.

    ``d`` correlations, not a ``d x d`` matrix. A cell with fewer than
    ``min_rows`` rows gets NULL correlations, as does a variable with fewer than ``min_pairs`` rows where both
    values exist. ``group_rows`` counts the cell.
    """
    by = list(by)
    y = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).alias("group_rows")]
    for i, c in enumerate(cols):
        aggs += [safe_corr(y, F.col(c).cast("double")).alias(f"r{i}"), pair_count(y, F.col(c).cast("double")).alias(f"n{i}")]
    agg = df.groupBy(*by).agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("variable"),
            F.col(f"n{i}").cast("bigint").alias("n"),
            F.when((F.col("group_rows") >= min_rows) & (F.col(f"n{i}") >= min_pairs), F.col(f"r{i}")).alias("correlation"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(*by, "group_rows", F.inline(F.array(*structs)))


def top_correlates(corr: DataFrame, by: Sequence[str], n: int = 5, keep_null: bool = False) -> DataFrame:
    """Top ``n`` variables per group by |correlation| rounded to 6 places.

    Ties go to the variable name; NULL correlations rank last (or are
    dropped when ``keep_null`` is false). ``row_number() <= n`` over a window
    lets Spark apply the limit per group before the shuffle.
    """
    c = corr.withColumn("abs_correlation", F.abs(F.col("correlation")))
    if not keep_null:
        c = c.filter(F.col("correlation").isNotNull())
    w = Window.partitionBy(*by).orderBy(
        F.round(F.col("abs_correlation"), 6).desc_nulls_last(), F.col("variable")
    )
    return c.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def driver_summary(top: DataFrame, by: Sequence[str], n: int = 3) -> DataFrame:
    """Names of the ``n`` strongest variables per group joined by ', ' in rank order."""
    kept = top.filter(F.col("rank") <= n)
    return kept.groupBy(*by).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("rank", "variable"))), lambda s: s["variable"]), ", "
        ).alias("top_drivers")
    )


def top_correlate_matrix(top: DataFrame, band: str, bands: Sequence[str]) -> DataFrame:
    """Variables in any band's top list by band: absolute correlation, or 0."""
    return top.groupBy("variable").pivot(band, list(bands)).agg(F.max("abs_correlation")).fillna(0.0)


def wide_correlation_matrix(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """:func:`correlation_matrix` for many columns, with the pair sums taken in NumPy per partition.

    With ``d`` columns a SQL aggregate needs ``d(d-1)/2`` correlation
    aggregates, which makes planning, code generation and the aggregation
    buffers grow quadratically. Here each partition reduces its rows, per
    group, to the pairwise-complete sums of every (x, y) pair as a few
    ``d × d`` matrix products; the sums of all partitions are then added up
    by a grouped aggregate. Values are shifted by each column's overall mean
    first, so the sums keep their precision. Same output as
    :func:`correlation_matrix`.
    """
    import numpy as np
    import pandas as pd

    by = list(by)
    cols = list(cols)
    d = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([means[f"m{i}"] or 0.0 for i in range(d)], dtype=float)
    key_fields = [df.schema[b] for b in by]
    out_schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
                           + ["i int", "j int", "n double", "sx double", "sy double", "sxx double", "syy double", "sxy double"])
    ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")

    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            groups = pdf.groupby(by, dropna=False, sort=False) if by else [((), pdf)]
            for key, part in groups:
                key = key if isinstance(key, tuple) else (key,)
                x = part[cols].to_numpy(dtype=float, na_value=np.nan) - shift
                m = (~np.isnan(x)).astype(float)
                x0 = np.where(m > 0, x, 0.0)
                sums = np.stack([m.T @ m, x0.T @ m, m.T @ x0, (x0 * x0).T @ m, m.T @ (x0 * x0), x0.T @ x0])
                acc[key] = acc[key] + sums if key in acc else sums
        for key, s in acc.items():
            frame = pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "n": s[0].ravel(), "sx": s[1].ravel(),
                                  "sy": s[2].ravel(), "sxx": s[3].ravel(), "syy": s[4].ravel(), "sxy": s[5].ravel()})
            for b, v in zip(by, key):
                frame.insert(len(frame.columns) - 8, b, None if isinstance(v, float) and np.isnan(v) else v)
            yield frame[by + ["i", "j", "n", "sx", "sy", "sxx", "syy", "sxy"]]

    parts = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(partial, out_schema)
    tot = parts.groupBy(*by, "i", "j").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]])
    n = F.col("n")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    # below this share of the squares, a spread is the rounding error of a constant
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    vx = F.when(vx > 1e-12 * n * F.col("sxx"), vx).otherwise(0.0)
    vy = F.when(vy > 1e-12 * n * F.col("syy"), vy).otherwise(0.0)
    names = F.array(*[F.lit(c) for c in cols])
    corr = F.when((n >= 2) & (vx > 0) & (vy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))))
    corr = F.when(F.col("i") == F.col("j"), F.when((n >= 2) & (vx > 0), F.lit(1.0))).otherwise(corr)
    return tot.select(*by, F.element_at(names, F.col("i") + 1).alias("var_a"), F.element_at(names, F.col("j") + 1).alias("var_b"),
                      n.cast("bigint").alias("n"), corr.alias("correlation"))
