"""Readers for the store export, prospects, the score log and band schemes.

Every reader turns floating NaN into SQL NULL on ingest, so that later
comparisons, clips and aggregates follow SQL null semantics (``NaN > 20`` is
true in Spark, which is never what the analysis wants).
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailcast.sources import schema as S

# Columns later jobs rely on; a store export lacking one is rejected up front.
REQUIRED_STORE_COLUMNS = [
    S.KEY,
    S.AMOUNT,
    S.AVG_AMOUNT,
    S.CUISINE,
    S.CUISINE_GROUP,
    S.CITY,
    S.AREA,
    S.CHAIN,
    S.OBSERVED_AT,
    *S.CLASSIFICATION_FEATURES,
]


class SchemaError(ValueError):
    """Raised when an input lacks a required column."""


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail before any work if ``df`` lacks one of ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise SchemaError(f"{what} lacks required columns: {', '.join(missing)}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float and double column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def clean_stores(df: DataFrame, required: Iterable[str] = (S.KEY,)) -> DataFrame:
    """Schema check, NaN to NULL and one row per KEY.

    Rows that share a KEY are copies of one another, so any one is kept; the
    de-duplication is a hash aggregate on KEY with map-side combining, which
    needs no sort and no single task per key range.
    """
    require_columns(df, required, "store table")
    return nan_to_null(df).dropDuplicates([S.KEY])


def read_stores(
    spark: SparkSession,
    table_dir: str,
    table: str = "restaurants",
    required: Iterable[str] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """The clean store table: one row per KEY, NaN read as NULL.

    ``keep`` filters the rows as stored. As rows with one KEY are copies, it keeps all of them or none; it must fail for NaN.
    """
    raw = spark.read.parquet(table_path(table_dir, table))
    if required is None:
        required = REQUIRED_STORE_COLUMNS if table == "restaurants" else [
            c for c in REQUIRED_STORE_COLUMNS if c not in (S.AMOUNT, S.AVG_AMOUNT)
        ]
    require_columns(raw, required, "store table")
    return clean_stores(raw if keep is None else raw.filter(keep))


def read_prospects(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_stores(spark, table_dir, "prospects")


SCORE_LOG_COLUMNS = [
    "score_id",
    "KEY",
    "model",
    "run_at",
    "logged_at",
    "pred_amount",
    "p_low",
    "p_middle",
    "p_high",
    "pred_class",
    "lo_amount",
    "hi_amount",
]


def clean_score_log(df: DataFrame) -> DataFrame:
    """NaN to NULL and one row per score_id (repeated deliveries are copies)."""
    require_columns(df, SCORE_LOG_COLUMNS, "score log")
    return nan_to_null(df).dropDuplicates(["score_id"])


def read_score_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean_score_log(spark.read.parquet(table_path(table_dir, "score_log")))


@dataclass(frozen=True)
class Band:
    """One band of a scheme: ``lower <= x < upper``; a None edge is unbounded."""

    ordinal: int
    label: str
    lower: float | None
    upper: float | None


def read_band_scheme(spark: SparkSession, table_dir: str, scheme: str) -> list[Band]:
    """The bands of one scheme, in ordinal order.

    Band schemes are reference data of a fixed, small size, so they are read
    to the driver and turned into a ``CASE`` expression instead of a join.
    """
    rows = (
        spark.read.parquet(table_path(table_dir, "band_edges"))
        .filter(F.col("scheme") == scheme)
        .select("ordinal", "label", "lower_edge", "upper_edge")
        .distinct()
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise SchemaError(f"band scheme {scheme!r} not found")
    return [Band(r.ordinal, r.label, _edge(r.lower_edge), _edge(r.upper_edge)) for r in rows]


def read_band_schemes(spark: SparkSession, table_dir: str) -> dict[str, list[Band]]:
    rows = (
        spark.read.parquet(table_path(table_dir, "band_edges"))
        .select("scheme", "ordinal", "label", "lower_edge", "upper_edge")
        .distinct()
        .orderBy("scheme", "ordinal")
        .collect()
    )
    out: dict[str, list[Band]] = {}
    for r in rows:
        out.setdefault(r.scheme, []).append(Band(r.ordinal, r.label, _edge(r.lower_edge), _edge(r.upper_edge)))
    return out


def _edge(v: float | None) -> float | None:
    if v is None or v != v:
        return None
    return float(v)


def col_or_null(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    """The column if present, else a typed NULL (for optional columns)."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)
