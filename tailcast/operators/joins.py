"""Equi-joins used to enrich rows and to keep or drop whole groups.

Group sizes decide which rows survive, so the counts are aggregated first
(partial aggregation shrinks them to one row per group and map task) and the
rows are then filtered with a semi or anti join on the small result. Spark's
adaptive execution broadcasts that result when it measures it small, and
falls back to a shuffle join otherwise; nothing is broadcast unchecked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as a value of its own, keeping one key column."""
    keys = list(keys)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def lookup_enrich(df: DataFrame, mapping: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Left join a lookup; unmatched rows stay with NULL values."""
    on = [on] if isinstance(on, str) else list(on)
    return df.join(mapping, on, "left")


def min_support_filter(df: DataFrame, by: str, min_count: int, count_col: str = "group_rows") -> DataFrame:
    """Rows whose group (non-null ``by``) has at least ``min_count`` rows, with that count."""
    counts = df.filter(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias(count_col))
    return df.join(counts.filter(F.col(count_col) >= min_count), [by], "inner")


def complete_groups(
    df: DataFrame, by: str, cols: Sequence[str], min_rows: int = 10
) -> DataFrame:
    """Per group: rows, rows missing any of ``cols`` and whether the group is kept.

    A group is kept only if no row lacks a feature and it has ``min_rows`` rows.
    """
    incomplete = None
    for c in cols:
        incomplete = F.col(c).isNull() if incomplete is None else incomplete | F.col(c).isNull()
    return (
        df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(incomplete).cast("bigint").alias("incomplete"))
        .withColumn("kept", (F.col("incomplete") == 0) & (F.col("rows") >= min_rows))
    )


def complete_groups_filter(df: DataFrame, by: str, cols: Sequence[str], min_rows: int = 10) -> DataFrame:
    """Rows of the groups kept by :func:`complete_groups` (semi join)."""
    kept = complete_groups(df, by, cols, min_rows).filter("kept").select(by)
    return df.join(kept, [by], "left_semi")
