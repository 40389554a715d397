"""Ingest and export jobs: the clean store table, band-partitioned exports, drift monitoring.

Each job takes ``(spark, table_dir)`` and returns a DataFrame read back from
what it wrote, so the result is what later readers will see.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcast.operators.quantiles import exact_quantiles
from tailcast.functions.bands import band_label
from tailcast.plans.common import STORES_CTE, cut_lineage, run_folder, stores
from tailcast.sources import schema as S
from tailcast.sources.files import write_partitioned
from tailcast.sources.tables import REQUIRED_STORE_COLUMNS, clean_stores, read_band_scheme, table_path

INGEST_COLUMNS = [
    S.KEY, "RST_TITLE", "menu", S.AMOUNT, S.AVG_AMOUNT, S.CITY, S.CUISINE_GROUP, S.CUISINE, S.AREA, S.CHAIN,
    "AVG_MONTHLY_POPULATION", "NUM_SEATS", "DISTANCE_VALUE", "RATING_CNT", "RATING_SCORE", "DINNER_PRICE",
    "LUNCH_PRICE", S.OBSERVED_AT,
]


def ingest_store_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Check the export's schema, turn NaN into NULL, keep one row per KEY and write ``target``.

    The schema check runs before anything is written; the write replaces any
    earlier table at ``target``, so running the job twice gives the same table.
    """
    raw = spark.read.parquet(source)
    clean = clean_stores(raw, REQUIRED_STORE_COLUMNS)
    clean.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def store_table_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean store table written and read back."""
    target = os.path.join(run_folder(spark, "store_table_ingest"), "stores")
    out = ingest_store_table(spark, table_path(table_dir, "restaurants"), target)
    return out.select(*INGEST_COLUMNS)


STORE_TABLE_INGEST_SQL = STORES_CTE + "SELECT " + ", ".join(INGEST_COLUMNS) + " FROM stores"


def band_partitioned_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stores written with one folder per range7 band (NULL band for no amount), then read back."""
    bands = read_band_scheme(spark, table_dir, "range7")
    df = stores(spark, table_dir, S.KEY, S.AMOUNT).select(
        S.KEY, F.col(S.AMOUNT).alias("amount"), band_label(F.col(S.AMOUNT), bands).alias("band")
    )
    path = os.path.join(run_folder(spark, "band_partitioned_export"), "stores_by_band")
    write_partitioned(df, path, ["band"])
    back = spark.read.schema("KEY string, amount double, band string").parquet(path)
    return back.select(S.KEY, "band", "amount")


BAND_PARTITIONED_EXPORT_SQL = STORES_CTE + """
SELECT s.KEY, e.label AS band, s.target_amount_tableau AS amount
FROM stores s LEFT JOIN edges e
  ON e.scheme = 'range7' AND s.target_amount_tableau >= e.lo AND s.target_amount_tableau < e.hi
"""


DRIFT_FEATURES = ["NUM_SEATS", "AVG_MONTHLY_POPULATION", "DINNER_PRICE"]
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def feature_drift_monitor(spark: SparkSession, table_dir: str, baseline_year: int = 2023, floor: float = 1e-4) -> DataFrame:
    """Monthly mean and population stability index of three features against a baseline year.

    Baseline deciles give ten bins per feature (model-sized edges); monthly
    bin shares are compared with the baseline shares after flooring both.
    """
    df = cut_lineage(stores(spark, table_dir, S.KEY, S.OBSERVED_AT, *DRIFT_FEATURES))
    pairs = ", ".join(f"'{c}', {c}" for c in DRIFT_FEATURES)
    long = df.selectExpr(f"{S.OBSERVED_AT}", f"stack({len(DRIFT_FEATURES)}, {pairs}) AS (feature, value)").filter(
        F.col("value").isNotNull())
    long = long.withColumn("month", F.to_date(F.date_trunc("month", S.OBSERVED_AT)))
    found = exact_quantiles(df.filter(F.year(S.OBSERVED_AT) == baseline_year), DRIFT_FEATURES, DECILES)
    edges = {feature: e for feature, e in found.items() if e[0] is not None}
    b = None
    for feat, e in edges.items():
        cond = F.col("feature") == feat
        expr = F.size(F.filter(F.array(*[F.lit(float(v)) for v in e]), lambda x: x <= F.col("value")))
        b = F.when(cond, expr) if b is None else b.when(cond, expr)
    long = long.withColumn("bin", b.cast("int"))
    base_share = long.filter(F.year(S.OBSERVED_AT) == baseline_year).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("_bn"))
    base_tot = long.filter(F.year(S.OBSERVED_AT) == baseline_year).groupBy("feature").agg(F.count(F.lit(1)).alias("_bt"))
    month = long.groupBy("month", "feature").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    counts = long.groupBy("month", "feature", "bin").agg(F.count(F.lit(1)).alias("_mn"))
    grid = month.select("month", "feature", "n").withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(9))))
    g = grid.join(counts, ["month", "feature", "bin"], "left").join(base_share, ["feature", "bin"], "left").join(base_tot, ["feature"])
    p = F.greatest(F.coalesce(F.col("_mn"), F.lit(0)) / F.col("n"), F.lit(floor))
    q = F.greatest(F.coalesce(F.col("_bn"), F.lit(0)) / F.col("_bt"), F.lit(floor))
    psi = g.groupBy("month", "feature").agg(F.sum((p - q) * F.log(p / q)).alias("psi"))
    return month.join(psi, ["month", "feature"]).select("month", "feature", F.col("n").cast("bigint"), "mean", "psi")


FEATURE_DRIFT_MONITOR_SQL = STORES_CTE + """,
l AS (SELECT observed_at, f.feature, f.value FROM stores,
        LATERAL (VALUES ('NUM_SEATS', NUM_SEATS), ('AVG_MONTHLY_POPULATION', AVG_MONTHLY_POPULATION),
                        ('DINNER_PRICE', DINNER_PRICE)) f(feature, value)
      WHERE f.value IS NOT NULL),
e AS (SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
      FROM l WHERE year(observed_at) = 2023 GROUP BY feature),
b AS (SELECT l.*, date_trunc('month', observed_at)::DATE AS month,
             len(list_filter(e.edges, lambda x: x <= l.value))::INTEGER AS bin FROM l JOIN e USING (feature)),
bs AS (SELECT feature, bin, count(*) AS bn FROM b WHERE year(observed_at) = 2023 GROUP BY ALL),
bt AS (SELECT feature, count(*) AS bt FROM b WHERE year(observed_at) = 2023 GROUP BY ALL),
m AS (SELECT month, feature, count(*) AS n, avg(value) AS mean FROM b GROUP BY ALL),
mc AS (SELECT month, feature, bin, count(*) AS mn FROM b GROUP BY ALL),
g AS (SELECT m.month, m.feature, m.n, r.bin FROM m, range(10) r(bin)),
ps AS (SELECT g.month, g.feature,
              sum((greatest(coalesce(mc.mn, 0) / g.n, 0.0001) - greatest(coalesce(bs.bn, 0) / bt.bt, 0.0001))
                  * ln(greatest(coalesce(mc.mn, 0) / g.n, 0.0001) / greatest(coalesce(bs.bn, 0) / bt.bt, 0.0001))) AS psi
       FROM g LEFT JOIN mc ON mc.month = g.month AND mc.feature = g.feature AND mc.bin = g.bin
       LEFT JOIN bs ON bs.feature = g.feature AND bs.bin = g.bin JOIN bt ON bt.feature = g.feature
       GROUP BY g.month, g.feature)
SELECT m.month, m.feature, m.n::BIGINT AS n, m.mean, ps.psi FROM m JOIN ps USING (month, feature)
"""

