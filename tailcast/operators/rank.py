"""Rankings over aggregated tables: top categories, coverage, leaderboards.

Each ranking runs on an aggregate (one row per group and category), never on
raw rows, and every ordering ends with a name so that ties are stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_categories_by_band(df: DataFrame, cat: str, by: Sequence[str], n: int = 10) -> DataFrame:
    """Most frequent categories per band with rank, share and top-n coverage.

    Rows with a NULL category are not ranked but count in the band total.
    """
    by = list(by)
    counts = df.groupBy(*by, cat).agg(F.count(F.lit(1)).alias("n_stores"))
    w_band = Window.partitionBy(*by)
    counts = counts.withColumn("_band_rows", F.sum("n_stores").over(w_band))
    ranked = counts.filter(F.col(cat).isNotNull()).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("n_stores"), F.col(cat))).cast("int")
    )
    kept = ranked.filter(F.col("rank") <= n)
    return kept.withColumns(
        {
            "share_pct": F.col("n_stores") * 100.0 / F.col("_band_rows"),
            "coverage_pct": F.sum("n_stores").over(w_band) * 100.0 / F.col("_band_rows"),
        }
    ).drop("_band_rows")


def top_categories(df: DataFrame, cat: str, n: int = 20) -> DataFrame:
    """Overall top ``n`` categories with count and percent of all rows."""
    counts = df.groupBy(cat).agg(F.count(F.lit(1)).alias("n_stores"))
    counts = counts.withColumn("_all", F.sum("n_stores").over(Window.partitionBy()))
    top = counts.filter(F.col(cat).isNotNull()).orderBy(F.desc("n_stores"), F.col(cat)).limit(n)
    return top.withColumn("pct", F.col("n_stores") * 100.0 / F.col("_all")).drop("_all")


def rank_by(df: DataFrame, metric: str, name: str, by: Sequence[str] = (), descending: bool = True) -> DataFrame:
    """Dense 1-based rank by ``metric`` (NULLs last), ties by ``name``."""
    order = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order, F.col(name))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
