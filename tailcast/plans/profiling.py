"""Profiling jobs over the store table: bands, distributions, summaries, grids.

Each job takes ``(spark, table_dir)`` and returns a DataFrame. The ``*_SQL``
constants state the same result in DuckDB SQL over the raw tables and serve
as reference answers in the tests.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailcast.functions.bands import assign_band, band_label
from tailcast.operators import profile as P
from tailcast.operators.prepare import range_filter
from tailcast.plans.common import STORES_CTE, run_folder, stores, stores_in_range, write_reports
from tailcast.sources import schema as S
from tailcast.sources.tables import Band, read_band_scheme


def _banded(spark: SparkSession, table_dir: str, scheme: str, *cols: str) -> DataFrame:
    bands = read_band_scheme(spark, table_dir, scheme)
    return assign_band(stores(spark, table_dir, *cols), S.AMOUNT, bands)


# ------------------------------------------------------------ band profiles


def range7_band_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten-number profile of the amount in each non-empty range7 band."""
    df = _banded(spark, table_dir, "range7", S.KEY, S.AMOUNT).filter(F.col("band").isNotNull())
    prof = P.percentile_profile(df, S.AMOUNT, ["band", "band_ordinal"])
    return prof.select(
        "band", "band_ordinal", F.col("n").cast("bigint"), "mean", "sd", "min",
        "p10", "p25", "median", "p75", "p90", "max",
    )


RANGE7_BAND_PROFILE_SQL = STORES_CTE + """
SELECT e.label AS band, e.ordinal AS band_ordinal, count(*)::BIGINT AS n,
       avg(s.target_amount_tableau) AS mean, stddev_samp(s.target_amount_tableau) AS sd,
       min(s.target_amount_tableau) AS min,
       quantile_cont(s.target_amount_tableau, 0.1) AS p10,
       quantile_cont(s.target_amount_tableau, 0.25) AS p25,
       quantile_cont(s.target_amount_tableau, 0.5) AS median,
       quantile_cont(s.target_amount_tableau, 0.75) AS p75,
       quantile_cont(s.target_amount_tableau, 0.9) AS p90,
       max(s.target_amount_tableau) AS max
FROM stores s JOIN edges e
  ON e.scheme = 'range7' AND s.target_amount_tableau >= e.lo AND s.target_amount_tableau < e.hi
GROUP BY e.label, e.ordinal
"""


def band_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count and percent of stores per range7 band; all seven bands, missing amounts in the denominator."""
    bands = read_band_scheme(spark, table_dir, "range7")
    df = assign_band(stores(spark, table_dir, S.KEY, S.AMOUNT), S.AMOUNT, bands)
    return P.value_distribution(df, "band", "band_ordinal", [(b.label, b.ordinal) for b in bands])


BAND_DISTRIBUTION_SQL = STORES_CTE + """
SELECT e.label AS band, e.ordinal AS band_ordinal,
       count(s.KEY)::BIGINT AS n,
       100.0 * count(s.KEY) / (SELECT count(*) FROM stores) AS percent
FROM edges e LEFT JOIN stores s
  ON s.target_amount_tableau >= e.lo AND s.target_amount_tableau < e.hi
WHERE e.scheme = 'range7'
GROUP BY e.label, e.ordinal
"""


def feature_profile_by_band(spark: SparkSession, table_dir: str) -> DataFrame:
    """n, mean, sd, min, max of the store-clustering features per non-empty range7 band."""
    feats = ["AVG_MONTHLY_POPULATION", "NUM_SEATS", "NEAREST_STATION_INFO_count", "DINNER_PRICE", "IS_FAMILY_FRIENDLY"]
    df = _banded(spark, table_dir, "range7", S.KEY, S.AMOUNT, *feats).filter(F.col("band").isNotNull())
    out = P.feature_profile(df, feats, ["band"])
    return out.select("band", "feature", F.col("n").cast("bigint"), "mean", "sd", "min", "max")


def _feature_profile_sql(features: list[str]) -> str:
    parts = []
    for f in features:
        parts.append(
            f"SELECT band, '{f}' AS feature, count({f})::BIGINT AS n, avg({f}) AS mean, "
            f"stddev_samp({f}) AS sd, min({f})::DOUBLE AS min, max({f})::DOUBLE AS max FROM b GROUP BY band"
        )
    return "\nUNION ALL\n".join(parts)


FEATURE_PROFILE_BY_BAND_SQL = STORES_CTE + """,
b AS (
  SELECT e.label AS band, s.* FROM stores s JOIN edges e
    ON e.scheme = 'range7' AND s.target_amount_tableau >= e.lo AND s.target_amount_tableau < e.hi
)
""" + _feature_profile_sql(
    ["AVG_MONTHLY_POPULATION", "NUM_SEATS", "NEAREST_STATION_INFO_count", "DINNER_PRICE", "IS_FAMILY_FRIENDLY"]
)


def excluded_rows_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stores outside the clustering range (20, 600), including those with no amount."""
    df = stores(spark, table_dir, S.KEY, S.AMOUNT)
    inside = (F.col(S.AMOUNT) > 20) & (F.col(S.AMOUNT) < 600)
    excluded = ~F.coalesce(inside, F.lit(False))
    x = F.when(excluded, F.col(S.AMOUNT))
    row = df.agg(
        F.count_if(excluded).cast("bigint").alias("n_excluded"),
        (F.count_if(excluded) / F.count(F.lit(1))).alias("excluded_rate"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("sd"),
        F.min(x).alias("min"),
        F.percentile(x, [0.1, 0.25, 0.5, 0.75, 0.9]).alias("_q"),
        F.max(x).alias("max"),
    )
    return row.select(
        "n_excluded", "excluded_rate", "mean", "sd", "min",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p25", "median", "p75", "p90"])],
        "max",
    )


EXCLUDED_ROWS_PROFILE_SQL = STORES_CTE + """,
x AS (
  SELECT target_amount_tableau AS a,
         NOT coalesce(target_amount_tableau > 20 AND target_amount_tableau < 600, false) AS excl
  FROM stores
)
SELECT count(*) FILTER (WHERE excl)::BIGINT AS n_excluded,
       count(*) FILTER (WHERE excl) / count(*) AS excluded_rate,
       avg(a) FILTER (WHERE excl) AS mean,
       stddev_samp(a) FILTER (WHERE excl) AS sd,
       min(a) FILTER (WHERE excl) AS min,
       quantile_cont(a, 0.1) FILTER (WHERE excl) AS p10,
       quantile_cont(a, 0.25) FILTER (WHERE excl) AS p25,
       quantile_cont(a, 0.5) FILTER (WHERE excl) AS median,
       quantile_cont(a, 0.75) FILTER (WHERE excl) AS p75,
       quantile_cont(a, 0.9) FILTER (WHERE excl) AS p90,
       max(a) FILTER (WHERE excl) AS max
FROM x
"""


# ------------------------------------------------------------ table summaries


def null_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing count and percent for every column of the store export."""
    return P.null_profile(stores(spark, table_dir))


def numeric_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of every numeric store column but CHAIN_ID."""
    df = stores(spark, table_dir)
    cols = P.numeric_columns(df, exclude=[S.CHAIN])
    return P.describe_numeric(df, cols).withColumn("n", F.col("n").cast("bigint"))


# ------------------------------------------------------------ categories


def cuisine_amount_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Amount statistics per fine cuisine in (20, 600), cuisines with >= 30 stores there."""
    df = stores_in_range(spark, table_dir, 20, 600, S.KEY, S.AMOUNT, S.CUISINE)
    df = df.filter(F.col(S.CUISINE).isNotNull())
    return P.category_profile(df, S.AMOUNT, S.CUISINE, 30).withColumn("n", F.col("n").cast("bigint"))


CUISINE_AMOUNT_PROFILE_SQL = STORES_CTE + """
SELECT CUISINE_CAT_origin, count(target_amount_tableau)::BIGINT AS n,
       avg(target_amount_tableau) AS mean, stddev_samp(target_amount_tableau) AS sd,
       min(target_amount_tableau) AS min, max(target_amount_tableau) AS max,
       median(target_amount_tableau) AS median
FROM stores
WHERE target_amount_tableau > 20 AND target_amount_tableau < 600 AND CUISINE_CAT_origin IS NOT NULL
GROUP BY CUISINE_CAT_origin
HAVING count(target_amount_tableau) >= 30
"""


def amount_histogram_by_category(spark: SparkSession, table_dir: str) -> DataFrame:
    """Thirty equal-width amount bins per coarse cuisine over its own range."""
    df = stores_in_range(spark, table_dir, 20, 600, S.KEY, S.AMOUNT, S.CUISINE_GROUP)
    df = df.filter(F.col(S.CUISINE_GROUP).isNotNull())
    return P.histogram(df, S.AMOUNT, S.CUISINE_GROUP, 30).withColumn("count", F.col("count").cast("bigint"))


AMOUNT_HISTOGRAM_BY_CATEGORY_SQL = STORES_CTE + """,
r AS (
  SELECT CUISINE_CAT, target_amount_tableau AS x FROM stores
  WHERE target_amount_tableau > 20 AND target_amount_tableau < 600 AND CUISINE_CAT IS NOT NULL
),
g AS (SELECT CUISINE_CAT, min(x) AS lo, (max(x) - min(x)) / 30 AS w, count(*) AS n FROM r GROUP BY CUISINE_CAT),
b AS (
  SELECT r.CUISINE_CAT, g.lo, g.w, g.n,
         CASE WHEN g.w = 0 THEN 0 ELSE least(floor((r.x - g.lo) / g.w), 29) END::INTEGER AS bin
  FROM r JOIN g USING (CUISINE_CAT)
)
SELECT CUISINE_CAT, bin, lo + bin * w AS bin_lo, count(*)::BIGINT AS count,
       CASE WHEN w = 0 THEN NULL ELSE count(*) / (n * w) END AS density
FROM b GROUP BY CUISINE_CAT, bin, lo, w, n
"""


def amount_box_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Box statistics of the amount per coarse cuisine (NULL cuisine is its own group)."""
    df = stores_in_range(spark, table_dir, 20, 600, S.KEY, S.AMOUNT, S.CUISINE_GROUP)
    out = P.box_stats(df, S.AMOUNT, S.CUISINE_GROUP)
    return out.select(
        S.CUISINE_GROUP, F.col("n").cast("bigint"), "mean", "median", "sd", "min", "max",
        "q1", "q3", "iqr", "lower_whisker", "upper_whisker", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
    )


AMOUNT_BOX_STATS_SQL = STORES_CTE + """,
r AS (
  SELECT CUISINE_CAT, target_amount_tableau AS x FROM stores
  WHERE target_amount_tableau > 20 AND target_amount_tableau < 600
),
q AS (
  SELECT CUISINE_CAT, count(x)::BIGINT AS n, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS sd,
         min(x) AS min, max(x) AS max, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
  FROM r GROUP BY CUISINE_CAT
)
SELECT q.CUISINE_CAT, n, mean, median, sd, min, max, q1, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM q JOIN r ON q.CUISINE_CAT IS NOT DISTINCT FROM r.CUISINE_CAT
GROUP BY q.CUISINE_CAT, n, mean, median, sd, min, max, q1, q3
"""


def seats_amount_scatter_grid(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row counts on a shared 20 x 20 grid of seats against amount, per coarse cuisine and 'ALL'."""
    df = stores_in_range(spark, table_dir, 20, 600, S.KEY, S.AMOUNT, "NUM_SEATS", S.CUISINE_GROUP)
    df = df.filter(F.col("NUM_SEATS").isNotNull())
    r = df.agg(
        F.min("NUM_SEATS").alias("x0"), F.max("NUM_SEATS").alias("x1"),
        F.min(S.AMOUNT).alias("y0"), F.max(S.AMOUNT).alias("y1"),
    ).first()

    def grid_bin(c: str, lo, hi) -> F.Column:
        if lo is None or hi is None or hi == lo:
            return F.lit(0)
        w = (hi - lo) / 20.0
        return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(w)), F.lit(19)).cast("int")

    binned = df.select(
        S.CUISINE_GROUP,
        grid_bin("NUM_SEATS", r["x0"], r["x1"]).alias("x_bin"),
        grid_bin(S.AMOUNT, r["y0"], r["y1"]).alias("y_bin"),
    )
    per = binned.groupBy(S.CUISINE_GROUP, "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count"))
    overall = per.groupBy("x_bin", "y_bin").agg(F.sum("count").alias("count")).withColumn("grp", F.lit("ALL"))
    return per.withColumnRenamed(S.CUISINE_GROUP, "grp").unionByName(overall).select(
        "grp", F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), F.col("count").cast("bigint")
    )


def clustering_range_correlations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson correlation of amount and five features in (20, 600), every ordered pair."""
    from tailcast.operators.correlate import correlation_matrix

    cols = S.CLUSTERING_RANGE_VARIABLES
    df = stores_in_range(spark, table_dir, 20, 600, S.KEY, *cols)
    return correlation_matrix(df, cols)


def _corr_pairs_sql(cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                parts.append(
                    f"SELECT '{a}' AS var_a, '{b}' AS var_b, count({a})::BIGINT AS n, "
                    f"CASE WHEN count({a}) >= 2 AND stddev_pop({a}) > 0 THEN 1.0 END AS correlation FROM r"
                )
            else:
                parts.append(
                    f"SELECT '{a}' AS var_a, '{b}' AS var_b, regr_count({a}, {b})::BIGINT AS n, "
                    f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0 "
                    f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS correlation FROM r"
                )
    return "\nUNION ALL\n".join(parts)


CLUSTERING_RANGE_CORRELATIONS_SQL = STORES_CTE + """,
r AS (SELECT * FROM stores WHERE target_amount_tableau > 20 AND target_amount_tableau < 600)
""" + _corr_pairs_sql(S.CLUSTERING_RANGE_VARIABLES)


def chain_amount_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per chain: stores, distinct cities, mean, median, p90 and max of the amount."""
    df = stores(spark, table_dir, S.KEY, S.CHAIN, S.CITY, S.AMOUNT).filter(F.col(S.CHAIN).isNotNull())
    a = F.col(S.AMOUNT)
    return df.groupBy(S.CHAIN).agg(
        F.count(F.lit(1)).cast("bigint").alias("stores"),
        F.countDistinct(S.CITY).cast("bigint").alias("cities"),
        F.avg(a).alias("mean"),
        F.median(a).alias("median"),
        F.percentile(a, 0.9).alias("p90"),
        F.max(a).alias("max"),
    )


CHAIN_AMOUNT_PROFILE_SQL = STORES_CTE + """
SELECT CHAIN_ID, count(*)::BIGINT AS stores, count(DISTINCT CITY)::BIGINT AS cities,
       avg(target_amount_tableau) AS mean, median(target_amount_tableau) AS median,
       quantile_cont(target_amount_tableau, 0.9) AS p90, max(target_amount_tableau) AS max
FROM stores WHERE CHAIN_ID IS NOT NULL GROUP BY CHAIN_ID
"""


def city_band_crosstab(spark: SparkSession, table_dir: str) -> DataFrame:
    """Store counts per (city, range7 band), zero-filled, with each city's total."""
    bands = read_band_scheme(spark, table_dir, "range7")
    df = stores(spark, table_dir, S.KEY, S.CITY, S.AMOUNT).withColumn("band", band_label(F.col(S.AMOUNT), bands))
    grid = P.crosstab_counts(df, S.CITY, "band", [b.label for b in bands])
    totals = df.filter(F.col(S.CITY).isNotNull()).groupBy(S.CITY).agg(F.count(F.lit(1)).cast("bigint").alias("city_total"))
    return grid.join(totals, [S.CITY], "inner").select(S.CITY, "band", "n", "city_total")


CITY_BAND_CROSSTAB_SQL = STORES_CTE + """,
b AS (
  SELECT s.CITY, e.label AS band FROM stores s LEFT JOIN edges e
    ON e.scheme = 'range7' AND s.target_amount_tableau >= e.lo AND s.target_amount_tableau < e.hi
  WHERE s.CITY IS NOT NULL
),
c AS (SELECT DISTINCT CITY FROM b),
t AS (SELECT CITY, count(*)::BIGINT AS city_total FROM b GROUP BY CITY),
k AS (SELECT CITY, band, count(*) AS n FROM b WHERE band IS NOT NULL GROUP BY CITY, band)
SELECT c.CITY, e.label AS band, coalesce(k.n, 0)::BIGINT AS n, t.city_total
FROM c CROSS JOIN (SELECT label FROM edges WHERE scheme = 'range7') e
JOIN t ON t.CITY = c.CITY
LEFT JOIN k ON k.CITY = c.CITY AND k.band = e.label
"""


def approx_cuisine_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of the amount per fine cuisine (NULL its own group).

    ``percentile_approx`` keeps a fixed-size sketch per group, so a group of
    any size costs bounded memory; accuracy 1000 puts each answer within
    0.1% of n ranks of the requested quantile.
    """
    df = stores(spark, table_dir, S.KEY, S.CUISINE, S.AMOUNT).filter(F.col(S.AMOUNT).isNotNull())
    agg = df.groupBy(S.CUISINE).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(S.AMOUNT, [0.5, 0.9, 0.99], 1000).alias("_q"),
    )
    return agg.select(S.CUISINE, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_category_cardinality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate distinct fine cuisines and cities per non-empty range7 band and overall.

    HyperLogLog++ sketches (relative sd 1%) merge map-side, so the counts
    need no shuffle of distinct values.
    """
    bands = read_band_scheme(spark, table_dir, "range7")
    df = stores(spark, table_dir, S.KEY, S.AMOUNT, S.CUISINE, S.CITY).withColumn("band", band_label(F.col(S.AMOUNT), bands))
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.approx_count_distinct(S.CUISINE, 0.01).cast("bigint").alias("cuisines"),
        F.approx_count_distinct(S.CITY, 0.01).cast("bigint").alias("cities"),
    ]
    per_band = df.filter(F.col("band").isNotNull()).groupBy("band").agg(*aggs)
    overall = df.agg(*aggs).withColumn("band", F.lit(None).cast("string"))
    return per_band.unionByName(overall).select("band", "n", "cuisines", "cities")


def band_assignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every store's band label and ordinal under each band scheme."""
    from tailcast.functions.bands import band_ordinal
    from tailcast.sources.tables import read_band_schemes

    schemes = read_band_schemes(spark, table_dir)
    df = stores(spark, table_dir, S.KEY, S.AMOUNT)
    x = F.col(S.AMOUNT)
    per_scheme = F.array(
        *[
            F.struct(F.lit(name).alias("scheme"), band_label(x, bands).alias("band"), band_ordinal(x, bands).alias("band_ordinal"))
            for name, bands in schemes.items()
        ]
    )
    return df.select(S.KEY, S.AMOUNT, F.inline(per_scheme)).select(
        S.KEY, "scheme", F.col(S.AMOUNT).alias("amount"), "band", "band_ordinal"
    )


BAND_ASSIGNMENT_SQL = STORES_CTE + """
SELECT s.KEY, sc.scheme, s.target_amount_tableau AS amount, e.label AS band, e.ordinal AS band_ordinal
FROM stores s
CROSS JOIN (SELECT DISTINCT scheme FROM band_edges) sc
LEFT JOIN edges e ON e.scheme = sc.scheme
  AND s.target_amount_tableau >= e.lo AND s.target_amount_tableau < e.hi
"""


def gate_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ensemble's gate class and log target of every store's floored average amount."""
    from tailcast.operators.prepare import gate_labels as label

    df = stores(spark, table_dir, S.KEY, S.AVG_AMOUNT)
    return label(df, S.AVG_AMOUNT).select(S.KEY, "y_floor", "log_target", "gate_class")


GATE_LABELS_SQL = STORES_CTE + """
SELECT KEY,
       CASE WHEN y < 0 THEN 0.0 ELSE y END AS y_floor,
       ln(1 + CASE WHEN y < 0 THEN 0.0 ELSE y END) AS log_target,
       CASE WHEN y IS NULL OR y < 100 THEN 'low' WHEN y < 200 THEN 'middle' ELSE 'high' END AS gate_class
FROM (SELECT KEY, average_target_amount_in_length_of_relationship AS y FROM stores)
"""


__all__ = [
    "range7_band_profile",
    "band_distribution",
    "feature_profile_by_band",
    "excluded_rows_profile",
    "null_profile",
    "numeric_summary",
    "cuisine_amount_profile",
    "amount_histogram_by_category",
    "amount_box_stats",
    "seats_amount_scatter_grid",
    "clustering_range_correlations",
    "chain_amount_profile",
    "city_band_crosstab",
    "approx_cuisine_quantiles",
    "approx_category_cardinality",
    "band_assignment",
    "gate_labels",
]


# ------------------------------------------------------------ correlation reports


def _write_by(spark: SparkSession, job: str, tables: dict[str, DataFrame], by: str, folder: str | None = None) -> None:
    """Write each table with one sub-folder per value of ``by`` under ``folder`` (default: a fresh run folder)."""
    folder = folder or run_folder(spark, job)
    for name, df in tables.items():
        df.write.mode("overwrite").partitionBy(by).parquet(os.path.join(folder, name))


def _rank4_rows(spark: SparkSession, table_dir: str, *cols: str) -> DataFrame:
    bands = read_band_scheme(spark, table_dir, "rank4")
    df = stores_in_range(spark, table_dir, 20, 1000, S.KEY, S.AMOUNT, *cols)
    return assign_band(df, S.AMOUNT, bands)


def driver_profile(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: count, min, max, mean, median, sd and quartiles of the amount, plus the drivers' means."""
    a = F.col(S.AMOUNT)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.min(a).alias("min"), F.max(a).alias("max"),
        F.avg(a).alias("mean"), F.median(a).alias("median"), F.stddev_samp(a).alias("sd"),
        F.percentile(a, 0.25).alias("p25"), F.percentile(a, 0.75).alias("p75"),
        *[F.avg(c).alias(f"mean_{c}") for c in S.BAND_DRIVERS],
    )


def complete_profile(profile: DataFrame, scheme: Sequence[Band]) -> DataFrame:
    """A row for every band of ``scheme`` with its share of all rows; every figure of an empty band is 0."""
    bands = profile.sparkSession.createDataFrame([(b.label, b.ordinal) for b in scheme], "band string, band_ordinal int")
    rows = bands.join(profile, ["band", "band_ordinal"], "left")
    figures = [F.when(F.col("n_rows").isNull(), 0).otherwise(F.col(c)).alias(c) for c in profile.columns if c not in bands.columns]
    share = F.coalesce(F.try_divide(100.0 * F.col("n_rows"), F.sum("n_rows").over(Window.partitionBy())), F.lit(0.0))
    return rows.select("band", "band_ordinal", *figures).withColumn("share_pct", share)


def band_correlation_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each rank4 band's five variables most correlated with the amount (signed and absolute).

    The run folder also holds the band profile (all zeros for an empty band,
    with each band's share), the full correlation matrix per band and the
    variable-by-band matrix of top absolute correlations.
    """
    from tailcast.operators.correlate import target_correlation, top_correlate_matrix, top_correlates, wide_correlation_matrix

    df = _rank4_rows(spark, table_dir, *S.CORRELATION_VARIABLES).cache()
    corr = target_correlation(df, S.AMOUNT, S.CORRELATION_VARIABLES, ["band", "band_ordinal"], min_pairs=11)
    top = top_correlates(corr, ["band", "band_ordinal"], 5, keep_null=True)
    scheme = read_band_scheme(spark, table_dir, "rank4")
    labels = [b.label for b in scheme]
    prof = complete_profile(driver_profile(df.filter(F.col("band").isNotNull()), ["band", "band_ordinal"]), scheme)
    write_reports(spark, "band_correlation_report", {
        "band_profile": prof,
        "correlation_matrix": wide_correlation_matrix(
            df.filter(F.col("band").isNotNull()), [S.AMOUNT, *S.CORRELATION_VARIABLES], ["band", "band_ordinal"]),
        "top_correlate_matrix": top_correlate_matrix(top.filter(F.col("abs_correlation").isNotNull()), "band", labels),
    })
    return top.select("band", "band_ordinal", "rank", "variable", "correlation", "abs_correlation")


def _target_corr_sql(cols: list[str], group: str, min_rows: int, min_pairs: int = 0) -> str:
    parts = [
        f"SELECT {group}, '{c}' AS variable, "
        f"CASE WHEN count(*) >= {min_rows} AND regr_count(target_amount_tableau, {c}) >= {min_pairs} AND regr_sxx(target_amount_tableau, {c}) * regr_syy(target_amount_tableau, {c}) > 0 "
        f"THEN regr_sxy(target_amount_tableau, {c}) / sqrt(regr_sxx(target_amount_tableau, {c}) * regr_syy(target_amount_tableau, {c})) "
        f"END AS correlation FROM r GROUP BY {group}"
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


BAND_CORRELATION_REPORT_SQL = STORES_CTE + """,
r AS (SELECT e.label AS band, e.ordinal AS band_ordinal, s.* FROM stores s JOIN edges e
        ON e.scheme = 'rank4' AND s.target_amount_tableau >= e.lo AND s.target_amount_tableau < e.hi
      WHERE s.target_amount_tableau > 20 AND s.target_amount_tableau < 1000),
c AS (""" + _target_corr_sql(S.CORRELATION_VARIABLES, "band, band_ordinal", 0, 11) + """),
k AS (SELECT *, abs(correlation) AS abs_correlation,
             row_number() OVER (PARTITION BY band ORDER BY round(abs(correlation), 6) DESC NULLS LAST, variable) AS rank
      FROM c)
SELECT band, band_ordinal, rank::INTEGER AS rank, variable, correlation, abs_correlation FROM k WHERE rank <= 5
"""


def cuisine_band_correlation_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per common cuisine and rank4 band: row count and its three strongest amount drivers."""
    from tailcast.operators.correlate import driver_summary, target_correlation, top_correlates
    from tailcast.operators.joins import min_support_filter

    df = _rank4_rows(spark, table_dir, S.CUISINE, *S.CORRELATION_VARIABLES).filter(F.col(S.CUISINE).isNotNull())
    df = min_support_filter(df, S.CUISINE, 30)
    keys = [S.CUISINE, "band", "band_ordinal"]
    corr = target_correlation(df, S.AMOUNT, S.CORRELATION_VARIABLES, keys, min_rows=11)
    top = top_correlates(corr, keys, 5, keep_null=False)
    cells = corr.select(*keys, F.col("group_rows").cast("bigint").alias("n_rows")).distinct()
    summary = driver_summary(top, keys, 3)
    # one report folder per cuisine: the cell profiles and the signed top-five correlates
    folder_tables = {
        "cell_profile": driver_profile(df, keys),
        "top_correlates": top.select(*keys, "rank", "variable", "correlation", "abs_correlation"),
    }
    _write_by(spark, "cuisine_band_correlation_report", folder_tables, S.CUISINE)
    return summary.join(cells, keys).select(
        F.col(S.CUISINE).alias("cuisine"), "band", "band_ordinal", "n_rows", "top_drivers"
    )


CUISINE_BAND_CORRELATION_REPORT_SQL = STORES_CTE + """,
r0 AS (SELECT e.label AS band, e.ordinal AS band_ordinal, s.* FROM stores s JOIN edges e
         ON e.scheme = 'rank4' AND s.target_amount_tableau >= e.lo AND s.target_amount_tableau < e.hi
       WHERE s.target_amount_tableau > 20 AND s.target_amount_tableau < 1000 AND s.CUISINE_CAT_origin IS NOT NULL),
r AS (SELECT * FROM r0 WHERE CUISINE_CAT_origin IN
        (SELECT CUISINE_CAT_origin FROM r0 GROUP BY CUISINE_CAT_origin HAVING count(*) >= 30)),
n AS (SELECT CUISINE_CAT_origin, band, band_ordinal, count(*) AS n_rows FROM r GROUP BY ALL),
c AS (""" + _target_corr_sql(S.CORRELATION_VARIABLES, "CUISINE_CAT_origin, band, band_ordinal", 11) + """),
k AS (SELECT *, row_number() OVER (PARTITION BY CUISINE_CAT_origin, band
                                   ORDER BY round(abs(correlation), 6) DESC, variable) AS rank
      FROM c WHERE correlation IS NOT NULL)
SELECT k.CUISINE_CAT_origin AS cuisine, k.band, k.band_ordinal, n.n_rows::BIGINT AS n_rows,
       string_agg(variable, ', ' ORDER BY rank) AS top_drivers
FROM k JOIN n USING (CUISINE_CAT_origin, band, band_ordinal)
WHERE rank <= 3 GROUP BY k.CUISINE_CAT_origin, k.band, k.band_ordinal, n.n_rows
"""


def cuisine_rank_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top ten fine cuisines per rank4 band with rank, share and the band's top-ten coverage."""
    from tailcast.operators.rank import top_categories_by_band

    df = _rank4_rows(spark, table_dir, S.CUISINE).cache()
    top = top_categories_by_band(df, S.CUISINE, ["band", "band_ordinal"], 10)
    labels = [b.label for b in read_band_scheme(spark, table_dir, "rank4")]
    banded = df.filter(F.col("band").isNotNull())
    per_band = banded.groupBy("band").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                          F.countDistinct(S.CUISINE).cast("bigint").alias("cuisines"))
    overall = banded.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                         F.countDistinct(S.CUISINE).cast("bigint").alias("cuisines")).withColumn("band", F.lit("ALL"))
    counts = banded.filter(F.col(S.CUISINE).isNotNull()).groupBy(S.CUISINE).pivot("band", labels).count().fillna(0)
    total = None
    for lb in labels:
        total = F.col(f"`{lb}`") if total is None else total + F.col(f"`{lb}`")
    top20 = counts.withColumn("total", total).orderBy(F.desc("total"), S.CUISINE).limit(20)
    folder = write_reports(spark, "cuisine_rank_report", {
        "cardinality": per_band.unionByName(overall),
        "top20_by_band": top20,
    })
    _write_by(spark, "cuisine_rank_report", {"top_by_band": top}, "band", folder)
    return top.select(
        "band", "band_ordinal", "rank", F.col(S.CUISINE).alias("cuisine"),
        F.col("n_stores").cast("bigint"), "share_pct", "coverage_pct",
    )


CUISINE_RANK_REPORT_SQL = STORES_CTE + """,
r AS (SELECT e.label AS band, e.ordinal AS band_ordinal, s.CUISINE_CAT_origin AS cuisine FROM stores s JOIN edges e
        ON e.scheme = 'rank4' AND s.target_amount_tableau >= e.lo AND s.target_amount_tableau < e.hi
      WHERE s.target_amount_tableau > 20 AND s.target_amount_tableau < 1000),
t AS (SELECT band, count(*) AS band_rows FROM r GROUP BY band),
c AS (SELECT band, band_ordinal, cuisine, count(*) AS n_stores FROM r WHERE cuisine IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY band ORDER BY n_stores DESC, cuisine) AS rank FROM c),
top AS (SELECT * FROM k WHERE rank <= 10)
SELECT top.band, band_ordinal, rank::INTEGER AS rank, cuisine, n_stores::BIGINT AS n_stores,
       100.0 * n_stores / band_rows AS share_pct,
       100.0 * sum(n_stores) OVER (PARTITION BY top.band) / band_rows AS coverage_pct
FROM top JOIN t USING (band)
"""
