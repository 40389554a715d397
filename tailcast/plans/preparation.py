"""Preparation jobs: outlier audit, imputation, scaling, encodings, folds, checks.

Each job takes ``(spark, table_dir)`` and returns a DataFrame; ``*_SQL``
constants give the same result in DuckDB SQL as reference answers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcast.functions.bands import assign_band
from tailcast.functions.exprs import hash_fold, safe_label
from tailcast.operators import prepare as PR
from tailcast.operators.joins import complete_groups, min_support_filter
from tailcast.plans.common import STORES_CTE, run_folder, stores, stores_in_range, write_reports
from tailcast.sources import schema as S
from tailcast.sources.tables import read_band_scheme, read_prospects

# Portable fold hash in DuckDB: the first 8 hex digits of md5('42:' || KEY).
_DUCK_FOLD = "(('0x' || substr(md5('42:' || KEY), 1, 8))::BIGINT % 5)::INTEGER"


def _ensemble_rows(spark: SparkSession, table_dir: str, *cols: str) -> DataFrame:
    """Stores kept by the ensemble's outlier rules, in order."""
    df = stores(spark, table_dir, *cols) if cols else stores(spark, table_dir)
    return PR.apply_rules(df, PR.ensemble_rules(S.AVG_AMOUNT, S.AMOUNT))


def outlier_filter_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows before, removed and after each of the ensemble's two outlier rules.

    The rows both rules keep (the ensemble's training input) are written to
    the job's run folder.
    """
    df = stores(spark, table_dir)
    rules = PR.ensemble_rules(S.AVG_AMOUNT, S.AMOUNT)
    PR.apply_rules(df, rules).write.mode("overwrite").parquet(
        os.path.join(run_folder(spark, "outlier_filter_audit"), "kept_stores"))
    return PR.rule_audit(df.select(S.KEY, S.AMOUNT, S.AVG_AMOUNT), rules)


OUTLIER_FILTER_AUDIT_SQL = STORES_CTE + """,
a AS (SELECT count(*) AS n0,
             count(*) FILTER (WHERE average_target_amount_in_length_of_relationship <= 1000) AS n1,
             count(*) FILTER (WHERE average_target_amount_in_length_of_relationship <= 1000
                              AND target_amount_tableau >= 30) AS n2
      FROM stores)
SELECT 1 AS step, 'target_le_1000' AS rule, n0::BIGINT AS rows_before, (n0 - n1)::BIGINT AS removed, n1::BIGINT AS rows_after FROM a
UNION ALL
SELECT 2, 'amount_ge_30', n1::BIGINT, (n1 - n2)::BIGINT, n2::BIGINT FROM a
"""


def median_imputation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Nine store features with gaps filled by each feature's exact median over all stores."""
    df = stores(spark, table_dir, S.KEY, *S.CORE_FEATURES)
    medians = PR.Medians.fit(df, S.CORE_FEATURES)
    write_reports(spark, "median_imputation", {"medians": spark.createDataFrame(
        [(c, None if m is None else float(m)) for c, m in medians.values.items()], "feature string, median double")})
    return medians.transform(df).select(S.KEY, *[F.col(c).cast("double").alias(c) for c in S.CORE_FEATURES])


MEDIAN_IMPUTATION_SQL = STORES_CTE + ",\nm AS (SELECT " + ", ".join(
    f"median({c}) AS m_{c}" for c in S.CORE_FEATURES
) + " FROM stores)\nSELECT KEY, " + ", ".join(
    f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in S.CORE_FEATURES
) + " FROM stores, m"


def standardized_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Z-scores of nine store features over all stores; a constant feature gives 0."""
    df = stores(spark, table_dir, S.KEY, *S.CORE_FEATURES)
    scaler = PR.Scaler.fit(df, S.CORE_FEATURES)
    write_reports(spark, "standardized_features", {"scaler": spark.createDataFrame(
        [(c, None if a is None else float(a), None if sd is None else float(sd)) for c, (a, sd) in scaler.stats.items()],
        "feature string, mean double, sd double")})
    return df.select(S.KEY, *[scaler.column(c).alias(f"z_{c}") for c in S.CORE_FEATURES])


STANDARDIZED_FEATURES_SQL = STORES_CTE + ",\nm AS (SELECT " + ", ".join(
    f"avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}" for c in S.CORE_FEATURES
) + " FROM stores)\nSELECT KEY, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - a_{c}) / s_{c} END AS z_{c}"
    for c in S.CORE_FEATURES
) + " FROM stores, m"


def cuisine_standardized_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Foot traffic and seats z-scored within each fine cuisine (exact text)."""
    df = stores(spark, table_dir, S.KEY, S.CUISINE, "AVG_MONTHLY_POPULATION", "NUM_SEATS")
    out = PR.standardize_by_group(df, ["AVG_MONTHLY_POPULATION", "NUM_SEATS"], S.CUISINE, ["z_population", "z_seats"])
    return out.select(S.KEY, S.CUISINE, "z_population", "z_seats")


CUISINE_STANDARDIZED_FEATURES_SQL = STORES_CTE + """,
g AS (SELECT CUISINE_CAT_origin, avg(AVG_MONTHLY_POPULATION) AS ap, stddev_pop(AVG_MONTHLY_POPULATION) AS sp,
             avg(NUM_SEATS) AS a_s, stddev_pop(NUM_SEATS) AS ss
      FROM stores WHERE CUISINE_CAT_origin IS NOT NULL GROUP BY CUISINE_CAT_origin)
SELECT s.KEY, s.CUISINE_CAT_origin,
       CASE WHEN s.AVG_MONTHLY_POPULATION IS NULL OR g.ap IS NULL THEN NULL WHEN g.sp = 0 THEN 0.0
            ELSE (s.AVG_MONTHLY_POPULATION - g.ap) / g.sp END AS z_population,
       CASE WHEN s.NUM_SEATS IS NULL OR g.a_s IS NULL THEN NULL WHEN g.ss = 0 THEN 0.0
            ELSE (s.NUM_SEATS - g.a_s) / g.ss END AS z_seats
FROM stores s LEFT JOIN g ON s.CUISINE_CAT_origin = g.CUISINE_CAT_origin
"""


def category_label_codes(spark: SparkSession, table_dir: str) -> DataFrame:
    """City, coarse and fine cuisine coded 0..K-1 in code point order, NULL as the level 'nan'."""
    df = stores(spark, table_dir, S.KEY, S.CITY, S.CUISINE_GROUP, S.CUISINE)
    write_reports(spark, "category_label_codes", {
        f"codes_{c}": PR.label_codes(df, c) for c in (S.CITY, S.CUISINE_GROUP, S.CUISINE)})
    out = PR.label_encode(
        df, [S.CITY, S.CUISINE_GROUP, S.CUISINE], ["city_code", "cuisine_cat_code", "cuisine_origin_code"]
    )
    return out.select(S.KEY, "city_code", "cuisine_cat_code", "cuisine_origin_code")


CATEGORY_LABEL_CODES_SQL = STORES_CTE + """,
c AS (SELECT KEY, coalesce(CITY, 'nan') AS a, coalesce(CUISINE_CAT, 'nan') AS b,
             coalesce(CUISINE_CAT_origin, 'nan') AS o FROM stores)
SELECT KEY,
       (dense_rank() OVER (ORDER BY a) - 1)::INTEGER AS city_code,
       (dense_rank() OVER (ORDER BY b) - 1)::INTEGER AS cuisine_cat_code,
       (dense_rank() OVER (ORDER BY o) - 1)::INTEGER AS cuisine_origin_code
FROM c
"""


def prospect_category_alignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prospects' city and cuisines kept only where contracted stores have the level."""
    ref = stores(spark, table_dir, S.KEY, S.CITY, S.CUISINE_GROUP, S.CUISINE)
    pros = read_prospects(spark, table_dir).select(S.KEY, S.CITY, S.CUISINE_GROUP, S.CUISINE)
    out = PR.align_categories(pros, ref, [S.CITY, S.CUISINE_GROUP, S.CUISINE])
    return out.select(S.KEY, S.CITY, S.CUISINE_GROUP, S.CUISINE, "n_unseen")


PROSPECT_CATEGORY_ALIGNMENT_SQL = STORES_CTE + """,
p AS (SELECT DISTINCT KEY, CITY, CUISINE_CAT, CUISINE_CAT_origin FROM prospects),
a AS (
  SELECT p.KEY,
         CASE WHEN p.CITY IN (SELECT CITY FROM stores WHERE CITY IS NOT NULL) THEN p.CITY END AS CITY,
         CASE WHEN p.CUISINE_CAT IN (SELECT CUISINE_CAT FROM stores WHERE CUISINE_CAT IS NOT NULL)
              THEN p.CUISINE_CAT END AS CUISINE_CAT,
         CASE WHEN p.CUISINE_CAT_origin IN (SELECT CUISINE_CAT_origin FROM stores WHERE CUISINE_CAT_origin IS NOT NULL)
              THEN p.CUISINE_CAT_origin END AS CUISINE_CAT_origin,
         p.CITY AS c0, p.CUISINE_CAT AS c1, p.CUISINE_CAT_origin AS c2
  FROM p
)
SELECT KEY, CITY, CUISINE_CAT, CUISINE_CAT_origin,
       ((c0 IS NOT NULL AND CITY IS NULL)::INTEGER + (c1 IS NOT NULL AND CUISINE_CAT IS NULL)::INTEGER
        + (c2 IS NOT NULL AND CUISINE_CAT_origin IS NULL)::INTEGER)::INTEGER AS n_unseen
FROM a
"""


def _class3_rows(spark: SparkSession, table_dir: str, *cols: str) -> DataFrame:
    bands = read_band_scheme(spark, table_dir, "class3")
    df = stores_in_range(spark, table_dir, 20, 1000, S.KEY, S.AMOUNT, *cols)
    return assign_band(df, S.AMOUNT, bands, label="label", ordinal="label_ordinal")


def class_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Balanced weights of the class3 bands among stores with amount in (20, 1000)."""
    return PR.class_weights(_class3_rows(spark, table_dir), "label").withColumn("n_class", F.col("n_class").cast("bigint"))


CLASS_WEIGHTS_SQL = STORES_CTE + """,
l AS (SELECT e.label FROM stores s JOIN edges e ON e.scheme = 'class3'
        AND s.target_amount_tableau >= e.lo AND s.target_amount_tableau < e.hi
      WHERE s.target_amount_tableau > 20 AND s.target_amount_tableau < 1000),
c AS (SELECT label, count(*) AS n_class FROM l GROUP BY label)
SELECT label, n_class::BIGINT AS n_class,
       (SELECT sum(n_class) FROM c) / ((SELECT count(*) FROM c) * n_class) AS weight
FROM c
"""


def min_support_cuisines(spark: SparkSession, table_dir: str, min_count: int = 50) -> DataFrame:
    """Clustering-range stores whose fine cuisine has at least ``min_count`` such stores."""
    df = stores_in_range(spark, table_dir, 20, 600, S.KEY, S.AMOUNT, S.CUISINE)
    df = df.filter(F.col(S.CUISINE).isNotNull())
    out = min_support_filter(df, S.CUISINE, min_count, "cuisine_rows")
    return out.select(S.KEY, S.CUISINE, F.col("cuisine_rows").cast("bigint"))


MIN_SUPPORT_CUISINES_SQL = STORES_CTE + """,
r AS (SELECT KEY, CUISINE_CAT_origin FROM stores
      WHERE target_amount_tableau > 20 AND target_amount_tableau < 600 AND CUISINE_CAT_origin IS NOT NULL),
c AS (SELECT CUISINE_CAT_origin, count(*) AS cuisine_rows FROM r GROUP BY CUISINE_CAT_origin)
SELECT r.KEY, r.CUISINE_CAT_origin, c.cuisine_rows::BIGINT AS cuisine_rows
FROM r JOIN c USING (CUISINE_CAT_origin) WHERE c.cuisine_rows >= 50
"""


def complete_cuisine_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per fine cuisine in the clustering range: rows, incomplete rows and whether it is kept."""
    df = stores_in_range(spark, table_dir, 20, 600, S.KEY, S.AMOUNT, S.CUISINE, "AVG_MONTHLY_POPULATION", "NUM_SEATS")
    out = complete_groups(df, S.CUISINE, ["AVG_MONTHLY_POPULATION", "NUM_SEATS"], 10)
    return out.select(S.CUISINE, F.col("rows").cast("bigint"), "incomplete", "kept")


COMPLETE_CUISINE_GROUPS_SQL = STORES_CTE + """
SELECT CUISINE_CAT_origin, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE AVG_MONTHLY_POPULATION IS NULL OR NUM_SEATS IS NULL)::BIGINT AS incomplete,
       (count(*) FILTER (WHERE AVG_MONTHLY_POPULATION IS NULL OR NUM_SEATS IS NULL) = 0 AND count(*) >= 10) AS kept
FROM stores
WHERE target_amount_tableau > 20 AND target_amount_tableau < 600 AND CUISINE_CAT_origin IS NOT NULL
GROUP BY CUISINE_CAT_origin
"""


def interaction_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairwise products: distance x foot traffic, seats x rating, seats x foot traffic."""
    df = stores(spark, table_dir, S.KEY, "DISTANCE_VALUE", "AVG_MONTHLY_POPULATION", "NUM_SEATS", "RATING_SCORE")
    pairs = [
        ("dist_x_pop", "DISTANCE_VALUE", "AVG_MONTHLY_POPULATION"),
        ("seats_x_rating", "NUM_SEATS", "RATING_SCORE"),
        ("seats_x_pop", "NUM_SEATS", "AVG_MONTHLY_POPULATION"),
    ]
    return PR.interaction_features(df, pairs).select(S.KEY, "dist_x_pop", "seats_x_rating", "seats_x_pop")


INTERACTION_FEATURES_SQL = STORES_CTE + """
SELECT KEY, DISTANCE_VALUE * AVG_MONTHLY_POPULATION AS dist_x_pop,
       NUM_SEATS * RATING_SCORE AS seats_x_rating, NUM_SEATS * AVG_MONTHLY_POPULATION AS seats_x_pop
FROM stores
"""


def relative_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Seats and dinner price relative to the fine cuisine: z-score and ratio to its mean."""
    df = stores(spark, table_dir, S.KEY, S.CUISINE, "NUM_SEATS", "DINNER_PRICE")
    out = PR.relative_features(df, ["NUM_SEATS", "DINNER_PRICE"], S.CUISINE, ["seats", "dinner_price"])
    return out.select(S.KEY, "z_seats", "ratio_seats", "z_dinner_price", "ratio_dinner_price")


RELATIVE_FEATURES_SQL = STORES_CTE + """,
g AS (SELECT CUISINE_CAT_origin, avg(NUM_SEATS) AS a1, stddev_pop(NUM_SEATS) AS s1,
             avg(DINNER_PRICE) AS a2, stddev_pop(DINNER_PRICE) AS s2
      FROM stores WHERE CUISINE_CAT_origin IS NOT NULL GROUP BY CUISINE_CAT_origin)
SELECT s.KEY,
  CASE WHEN s.NUM_SEATS IS NULL OR g.a1 IS NULL THEN NULL WHEN g.s1 = 0 THEN 0.0 ELSE (s.NUM_SEATS - g.a1) / g.s1 END AS z_seats,
  CASE WHEN s.NUM_SEATS IS NULL OR g.a1 IS NULL OR g.a1 = 0 THEN NULL ELSE s.NUM_SEATS / g.a1 END AS ratio_seats,
  CASE WHEN s.DINNER_PRICE IS NULL OR g.a2 IS NULL THEN NULL WHEN g.s2 = 0 THEN 0.0 ELSE (s.DINNER_PRICE - g.a2) / g.s2 END AS z_dinner_price,
  CASE WHEN s.DINNER_PRICE IS NULL OR g.a2 IS NULL OR g.a2 = 0 THEN NULL ELSE s.DINNER_PRICE / g.a2 END AS ratio_dinner_price
FROM stores s LEFT JOIN g ON s.CUISINE_CAT_origin = g.CUISINE_CAT_origin
"""


def partial_pooling_slopes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-cuisine line of amount on seats shrunk toward the all-store line by n / (n + 200)."""
    df = stores_in_range(spark, table_dir, 20, 1000, S.KEY, S.AMOUNT, "NUM_SEATS", S.CUISINE)
    df = df.filter(F.col("NUM_SEATS").isNotNull() & F.col(S.CUISINE).isNotNull())
    return PR.partial_pooling(df, S.CUISINE, "NUM_SEATS", S.AMOUNT, 200.0)


PARTIAL_POOLING_SLOPES_SQL = STORES_CTE + """,
r AS (SELECT CUISINE_CAT_origin AS c, NUM_SEATS AS x, target_amount_tableau AS y FROM stores
      WHERE target_amount_tableau > 20 AND target_amount_tableau < 1000
        AND NUM_SEATS IS NOT NULL AND CUISINE_CAT_origin IS NOT NULL),
gl AS (SELECT regr_slope(y, x) AS gb, regr_intercept(y, x) AS ga FROM r),
l AS (SELECT c, count(*) AS n,
             CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS b,
             avg(x) AS mx, avg(y) AS my
      FROM r GROUP BY c)
SELECT c AS CUISINE_CAT_origin, n::BIGINT AS n, b AS local_slope,
       CASE WHEN b IS NOT NULL THEN my - b * mx END AS local_intercept,
       n / (n + 200.0) AS w,
       CASE WHEN b IS NOT NULL THEN n / (n + 200.0) * b + (1 - n / (n + 200.0)) * gb ELSE gb END AS pooled_slope,
       CASE WHEN b IS NOT NULL THEN n / (n + 200.0) * (my - b * mx) + (1 - n / (n + 200.0)) * ga ELSE ga END
         AS pooled_intercept
FROM l, gl
"""


def quantile_bands(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each store's equal-frequency bin (0..99) of the amount from its 99 exact percentile edges."""
    df = stores(spark, table_dir, S.KEY, S.AMOUNT)
    edges = PR.quantile_edges(df, S.AMOUNT, 100)
    write_reports(spark, "quantile_bands", {"edges": spark.createDataFrame(
        [(k + 1, (k + 1) / 100, float(e)) for k, e in enumerate(edges)], "k int, prob double, edge double")})
    return df.select(S.KEY, F.col(S.AMOUNT).alias("amount"), PR.quantile_bin(S.AMOUNT, edges).alias("bin"))


QUANTILE_BANDS_SQL = STORES_CTE + """,
e AS (SELECT unnest(quantile_cont(target_amount_tableau, [""" + ", ".join(str(k / 100) for k in range(1, 100)) + """])) AS edge
      FROM stores)
SELECT s.KEY, s.target_amount_tableau AS amount,
       CASE WHEN s.target_amount_tableau IS NULL THEN NULL
            ELSE (SELECT count(*) FROM e WHERE e.edge <= s.target_amount_tableau) END::INTEGER AS bin
FROM stores s
"""


def target_encoding_oof(spark: SparkSession, table_dir: str, m: float = 20.0) -> DataFrame:
    """Out-of-fold m-estimate of the fine cuisine by the average amount (m = 20)."""
    df = _ensemble_rows(spark, table_dir, S.KEY, S.AMOUNT, S.AVG_AMOUNT, S.CUISINE)
    df = df.withColumn("fold", hash_fold(S.KEY, 5, 42))
    return PR.target_encode_oof(df, S.CUISINE, S.AVG_AMOUNT, "fold", m).select(S.KEY, "fold", S.CUISINE, "enc")


TARGET_ENCODING_OOF_SQL = STORES_CTE + """,
t AS (SELECT KEY, CUISINE_CAT_origin AS c, average_target_amount_in_length_of_relationship AS y,
             """ + _DUCK_FOLD + """ AS fold
      FROM stores WHERE average_target_amount_in_length_of_relationship <= 1000 AND target_amount_tableau >= 30)
SELECT a.KEY, a.fold, a.c AS CUISINE_CAT_origin,
       (coalesce((SELECT sum(b.y) FROM t b WHERE b.fold <> a.fold AND b.c IS NOT DISTINCT FROM a.c), 0)
        + 20 * (SELECT avg(b.y) FROM t b WHERE b.fold <> a.fold))
       / ((SELECT count(*) FROM t b WHERE b.fold <> a.fold AND b.c IS NOT DISTINCT FROM a.c) + 20) AS enc
FROM t a
"""


def random_folds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five folds from the seeded hash of KEY alone."""
    return PR.random_folds(stores(spark, table_dir, S.KEY), S.KEY, 5, 42).select(S.KEY, "fold")


RANDOM_FOLDS_SQL = STORES_CTE + "SELECT KEY, " + _DUCK_FOLD + " AS fold FROM stores"


def chain_group_folds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five folds by chain hash, so no chain spans two folds; an independent store is its own group."""
    df = stores(spark, table_dir, S.KEY, S.CHAIN)
    return PR.group_folds(df, S.KEY, S.CHAIN, 5, 42).select(S.KEY, S.CHAIN, "fold")


CHAIN_GROUP_FOLDS_SQL = STORES_CTE + """
SELECT KEY, CHAIN_ID,
       ((('0x' || substr(md5('42:' || coalesce('g:' || CHAIN_ID::VARCHAR, 'k:' || KEY)), 1, 8))::BIGINT) % 5)::INTEGER AS fold
FROM stores
"""


def stratified_holdout_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Seeded 80/20 hold-out of class3-labelled stores that keeps class shares."""
    df = _class3_rows(spark, table_dir)
    return PR.stratified_split(df, S.KEY, "label", 0.2, 42).select(S.KEY, "label", "is_test")


STRATIFIED_HOLDOUT_SPLIT_SQL = STORES_CTE + """,
l AS (SELECT s.KEY, e.label, ('0x' || substr(md5('42:' || s.KEY), 1, 8))::BIGINT AS h
      FROM stores s JOIN edges e ON e.scheme = 'class3'
        AND s.target_amount_tableau >= e.lo AND s.target_amount_tableau < e.hi
      WHERE s.target_amount_tableau > 20 AND s.target_amount_tableau < 1000),
c AS (SELECT label, count(*) AS nc, floor(count(*) * 0.2) AS base, count(*) * 0.2 - floor(count(*) * 0.2) AS rem
      FROM l GROUP BY label),
q AS (SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                                  <= ceil((SELECT sum(nc) FROM c) * 0.2) - (SELECT sum(base) FROM c) THEN 1 ELSE 0 END AS quota
      FROM c),
r AS (SELECT KEY, label, row_number() OVER (PARTITION BY label ORDER BY h, KEY) - 1 AS rk FROM l)
SELECT r.KEY, r.label, r.rk < q.quota AS is_test FROM r JOIN q USING (label)
"""


def stratified_folds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five class-balanced folds over the ensemble's stores, stratified by gate class."""
    df = PR.gate_labels(_ensemble_rows(spark, table_dir, S.KEY, S.AMOUNT, S.AVG_AMOUNT), S.AVG_AMOUNT)
    return PR.stratified_folds(df, S.KEY, "gate_class", 5, 42).select(S.KEY, "gate_class", "fold")


STRATIFIED_FOLDS_SQL = STORES_CTE + """,
l AS (SELECT KEY,
             CASE WHEN y IS NULL OR y < 100 THEN 'low' WHEN y < 200 THEN 'middle' ELSE 'high' END AS gate_class,
             ('0x' || substr(md5('42:' || KEY), 1, 8))::BIGINT AS h
      FROM (SELECT KEY, average_target_amount_in_length_of_relationship AS y FROM stores
            WHERE average_target_amount_in_length_of_relationship <= 1000 AND target_amount_tableau >= 30))
SELECT KEY, gate_class, ((row_number() OVER (PARTITION BY gate_class ORDER BY h, KEY) - 1) % 5)::INTEGER AS fold FROM l
"""


def report_label_formatting(spark: SparkSession, table_dir: str) -> DataFrame:
    """File-safe cuisine and rank4 band labels and their combined cuisine-band label."""
    bands = read_band_scheme(spark, table_dir, "rank4")
    cuisines = stores(spark, table_dir, S.CUISINE).filter(F.col(S.CUISINE).isNotNull()).distinct()
    grid = cuisines.withColumn("band", F.explode(F.array(*[F.lit(b.label) for b in bands])))
    return PR.report_labels(grid, S.CUISINE, "band").select(S.CUISINE, "band", "safe_cuisine", "safe_band", "label")


REPORT_LABEL_FORMATTING_SQL = STORES_CTE + """
SELECT c.CUISINE_CAT_origin, b.label AS band,
       translate(c.CUISINE_CAT_origin, '/ ~', '___') AS safe_cuisine,
       translate(b.label, '/ ~', '___') AS safe_band,
       translate(c.CUISINE_CAT_origin, '/ ~', '___') || '_' || translate(b.label, '/ ~', '___') AS label
FROM (SELECT DISTINCT CUISINE_CAT_origin FROM stores WHERE CUISINE_CAT_origin IS NOT NULL) c
CROSS JOIN (SELECT label FROM band_edges WHERE scheme = 'rank4') b
"""


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """One row per (KEY, broken rule) for the basic store validation rules."""
    cat = F.col(S.CUISINE_GROUP)
    onehot_ok = None
    any_hot = None
    for level, name in zip(S.CUISINE_GROUP_LEVELS, S.ONEHOT_COLUMNS):
        expected = F.when(cat == F.lit(level), 1).otherwise(0)
        ok = F.col(name) == expected
        onehot_ok = ok if onehot_ok is None else onehot_ok & ok
        hot = F.col(name) == 1
        any_hot = hot if any_hot is None else any_hot | hot
    mismatch = F.when(cat.isNotNull(), ~onehot_ok).otherwise(any_hot)
    reasons = F.array(
        F.when(F.col(S.AMOUNT) < 0, F.lit("negative_amount")),
        F.when(F.col("DISTANCE_VALUE") == -1, F.lit("distance_sentinel")),
        F.when(F.coalesce(mismatch, F.lit(False)), F.lit("onehot_mismatch")),
    )
    return df.select(S.KEY, F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def store_export_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Store rows breaking a basic rule (negative amount, distance sentinel, one-hot mismatch), with the reason."""
    full = stores(spark, table_dir)
    df = full.select(S.KEY, S.AMOUNT, "DISTANCE_VALUE", S.CUISINE_GROUP, *S.ONEHOT_COLUMNS)
    reasons = quarantine_reasons(df)
    bad = reasons.groupBy(S.KEY).agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    write_reports(spark, "store_export_quarantine", {
        "quarantined": full.join(bad, [S.KEY], "inner"),
        "clean": full.join(bad, [S.KEY], "left_anti"),
        "reason_counts": reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")),
    })
    return reasons


STORE_EXPORT_QUARANTINE_SQL = STORES_CTE + """,
o AS (
  SELECT KEY, target_amount_tableau, DISTANCE_VALUE, CUISINE_CAT,
         CASE WHEN CUISINE_CAT IS NOT NULL THEN NOT (""" + " AND ".join(
    f"{c} = CASE WHEN CUISINE_CAT = '{lvl}' THEN 1 ELSE 0 END" for lvl, c in zip(S.CUISINE_GROUP_LEVELS, S.ONEHOT_COLUMNS)
) + """)
              ELSE (""" + " OR ".join(f"{c} = 1" for c in S.ONEHOT_COLUMNS) + """) END AS mism
  FROM stores
)
SELECT KEY, 'negative_amount' AS reason FROM o WHERE target_amount_tableau < 0
UNION ALL SELECT KEY, 'distance_sentinel' FROM o WHERE DISTANCE_VALUE = -1
UNION ALL SELECT KEY, 'onehot_mismatch' FROM o WHERE mism
"""

_ = safe_label
