"""Reports of the store tables against pandas and NumPy, and the laws of the segmentation."""

import os

import numpy as np
import pandas as pd
import pytest
from conftest import table_dir

from tailcast.operators.correlate import target_correlation
from tailcast.plans import profiling
from tailcast.sources.tables import Band

AMOUNT = "target_amount_tableau"


def read_stores(folder):
    return pd.read_parquet(os.path.join(table_dir(folder), "restaurants.parquet")).drop_duplicates("KEY")


@pytest.fixture(scope="module")
def stores():
    return read_stores("sf0.001")


@pytest.fixture(scope="module")
def more_stores():
    """Enough for some cuisines to be common."""
    return read_stores("sf0.01")


def test_missing_values_of_every_column(spark, stores):
    found = {r.column_name: (r.missing, r.percent) for r in profiling.null_profile(spark, table_dir("sf0.001")).collect()}
    missing = stores.isna().sum()
    assert found == {c: (n, pytest.approx(100 * n / len(stores))) for c, n in missing.items()}


def test_summary_of_every_number(spark, stores):
    found = profiling.numeric_summary(spark, table_dir("sf0.001")).toPandas().set_index("column_name")
    numbers = stores.select_dtypes("number").drop(columns="CHAIN_ID", errors="ignore")
    assert set(found.index) == set(numbers.columns)
    wanted = numbers.astype(float).describe().T
    for name, column in zip(("n", "mean", "sd", "min", "p25", "median", "p75", "max"), wanted.columns):
        assert np.allclose(found[name].astype(float), wanted[column][found.index], equal_nan=True), name


def test_seats_and_amounts_on_a_grid(spark, stores):
    rows = stores[(stores[AMOUNT] > 20) & (stores[AMOUNT] < 600) & stores.NUM_SEATS.notna()]
    seats, amounts = (np.linspace(rows[c].min(), rows[c].max(), 21) for c in ("NUM_SEATS", AMOUNT))
    found = profiling.seats_amount_scatter_grid(spark, table_dir("sf0.001")).toPandas()
    groups = {"ALL": rows} | {c: part for c, part in rows.groupby("CUISINE_CAT")}
    for name, part in groups.items():
        grid = np.zeros((20, 20))
        own = found[found.grp == name]
        grid[own.x_bin, own.y_bin] = own["count"]
        assert (grid == np.histogram2d(part.NUM_SEATS, part[AMOUNT], (seats, amounts))[0]).all()


def test_correlations_need_enough_rows_with_both_values(spark):
    # made up for the test: 12 rows, of which a has 11 values and b has 10
    rows = [(float(i), float(i * i) if i else None, float(-i) if i > 1 else None) for i in range(12)]
    found = target_correlation(spark.createDataFrame(rows, "y double, a double, b double"), "y", ["a", "b"], min_pairs=11)
    found = {r.variable: (r.n, r.correlation) for r in found.collect()}
    assert found["b"] == (10, None)
    assert found["a"] == (11, pytest.approx(np.corrcoef(np.arange(1, 12), np.arange(1, 12) ** 2)[0, 1]))


def test_every_figure_of_an_empty_band_is_zero(spark):
    profile = spark.createDataFrame([("low", 0, 3, 7.5, None)], "band string, band_ordinal int, n_rows bigint, mean double, sd double")
    found = profiling.complete_profile(profile, [Band(0, "low", 0.0, 10.0), Band(1, "high", 10.0, None)]).collect()
    assert sorted(map(tuple, found)) == [("high", 1, 0, 0.0, 0.0, 0.0), ("low", 0, 3, 7.5, None, 100.0)]
