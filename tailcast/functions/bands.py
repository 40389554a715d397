"""Band labels as ``CASE`` expressions.

``Bucketizer`` closes the top edge and rejects out-of-range values, whereas a
band here is left-closed and right-open and a value outside every band has
no band. A ``when`` chain states exactly that and stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailcast.sources.tables import Band

# Amount band schemes (lower edges inclusive, upper exclusive, None unbounded),
# used when no band_edges table is at hand.
RANGE7 = [
    Band(0, "<20", None, 20.0),
    Band(1, "20~50", 20.0, 50.0),
    Band(2, "50~150", 50.0, 150.0),
    Band(3, "150~300", 150.0, 300.0),
    Band(4, "300~600", 300.0, 600.0),
    Band(5, "600~1000", 600.0, 1000.0),
    Band(6, "1000~", 1000.0, None),
]
RANK4 = [
    Band(0, "20~75", 20.0, 75.0),
    Band(1, "75~150", 75.0, 150.0),
    Band(2, "150~300", 150.0, 300.0),
    Band(3, "300~", 300.0, 1000.0),
]
CLASS3 = [
    Band(0, "20~50", 20.0, 50.0),
    Band(1, "50~120", 50.0, 120.0),
    Band(2, "120~", 120.0, 1000.0),
]
TIER3 = [
    Band(0, "low", 20.0, 50.0),
    Band(1, "middle", 50.0, 150.0),
    Band(2, "high", 150.0, None),
]
GATE3 = [
    Band(0, "low", 0.0, 100.0),
    Band(1, "middle", 100.0, 200.0),
    Band(2, "high", 200.0, None),
]
SCHEMES = {"range7": RANGE7, "rank4": RANK4, "class3": CLASS3, "tier3": TIER3, "gate3": GATE3}


def in_band(x: Column, band: Band) -> Column:
    cond = x.isNotNull()
    if band.lower is not None:
        cond = cond & (x >= F.lit(band.lower))
    if band.upper is not None:
        cond = cond & (x < F.lit(band.upper))
    return cond


def band_label(x: Column, bands: Sequence[Band]) -> Column:
    """Label of the band holding ``x``; NULL when no band holds it."""
    expr = None
    for b in bands:
        expr = F.when(in_band(x, b), F.lit(b.label)) if expr is None else expr.when(in_band(x, b), F.lit(b.label))
    return expr


def band_ordinal(x: Column, bands: Sequence[Band]) -> Column:
    expr = None
    for b in bands:
        v = F.lit(b.ordinal).cast("int")
        expr = F.when(in_band(x, b), v) if expr is None else expr.when(in_band(x, b), v)
    return expr


def assign_band(df, col: str, bands: Sequence[Band], label: str = "band", ordinal: str = "band_ordinal"):
    """Add the band label and ordinal of ``col`` to every row."""
    x = F.col(col)
    return df.withColumns({label: band_label(x, bands), ordinal: band_ordinal(x, bands)})


def band_grid(spark, bands: Sequence[Band], label: str = "band", ordinal: str = "band_ordinal"):
    """All bands of a scheme as a small frame, for zero-filled reports."""
    return spark.createDataFrame(
        [(b.label, int(b.ordinal)) for b in bands], f"{label} string, {ordinal} int"
    )
