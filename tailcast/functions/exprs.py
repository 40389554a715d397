"""Scalar and aggregate column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability levels of the ten-number profile.
TEN_NUMBER_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_corr(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    ``corr`` raises in ANSI mode when a side is constant; the ratio of the
    regression sums with ``try_divide`` gives NULL there instead.
    """
    y, x = col(y), col(x)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pair_count(y: str | Column, x: str | Column) -> Column:
    """Rows where both sides are non-null."""
    return F.regr_count(col(y), col(x))


def floor_at(c: str | Column, floor: float) -> Column:
    """``max(c, floor)`` that keeps NULL as NULL (``greatest`` would not)."""
    c = col(c)
    return F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)


def log_target(c: str | Column) -> Column:
    """``ln(1 + max(c, 0))``, the experts' training target."""
    return F.log1p(floor_at(c, 0.0))


def pinball(e: Column, alpha: float = 0.85) -> Column:
    """Pinball (quantile) loss of one residual ``e = y - pred``."""
    return F.greatest(F.lit(alpha) * e, F.lit(alpha - 1.0) * e)


def key_hash(key: str | Column, seed: int = 42) -> Column:
    """A portable 32-bit hash of ``seed:key``: the first 8 hex digits of its md5.

    It depends only on the seed and the key, never on row order or
    partitioning, and equals ``('0x' || substr(md5(s), 1, 8))::bigint`` in DuckDB.
    """
    s = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def hash_fold(key: str | Column, k: int = 5, seed: int = 42) -> Column:
    return F.pmod(key_hash(key, seed), F.lit(k)).cast("int")


def safe_label(c: str | Column) -> Column:
    """Replace '/', ' ' and '~' by '_' so that a label can name a file."""
    return F.translate(col(c), "/ ~", "___")


def weighted_sum(cols: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """Row-wise dot product of prediction columns and weights."""
    expr = None
    for c, w in zip(cols, weights):
        term = col(c) * F.lit(float(w))
        expr = term if expr is None else expr + term
    return expr


def first_argmax(prob_cols: Sequence[str | Column], labels: Sequence[str]) -> tuple[Column, Column]:
    """Label of the first largest probability and that probability.

    Both are NULL when any probability is NULL.
    """
    probs = [col(c) for c in prob_cols]
    top = F.greatest(*probs)
    any_null = None
    for p in probs:
        any_null = p.isNull() if any_null is None else any_null | p.isNull()
    label = None
    for p, name in zip(probs, labels):
        label = F.when(p == top, F.lit(name)) if label is None else label.when(p == top, F.lit(name))
    return (
        F.when(any_null, F.lit(None).cast("string")).otherwise(label),
        F.when(any_null, F.lit(None).cast("double")).otherwise(top),
    )
