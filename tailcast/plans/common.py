"""Shared pieces of the ready-made jobs: inputs, output folders, lineage cuts.

Jobs read the tables of one folder (``table_dir``) and return a DataFrame.
Jobs that must write (a clean table, a bundle, a stream's state) write under
the job output root: the session setting ``spark.tailcast.outputDir`` if
present, else a folder inside the session's checkpoint directory. Each run
takes a fresh sub-folder, so a job only ever replaces what it wrote itself.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcast.sources import schema as S
from tailcast.sources.tables import read_stores

OUTPUT_DIR_CONF = "spark.tailcast.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, registering ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    sc.setCheckpointDir(conf)
    return sc._jsc.sc().getCheckpointDir().get()


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "tailcast-output")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder where ``job`` keeps its progress over ``source``; the same on every run, so a restart goes on."""
    return os.path.join(output_root(spark), job, "state-" + hashlib.sha256(source.encode()).hexdigest()[:16])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint directory and drop its lineage.

    Iterative jobs (model fitting loops, repeated scans of an out-of-fold
    table) call this so that a lost executor recomputes from the checkpoint,
    not from the start of the loop.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_reports(spark: SparkSession, job: str, tables: dict[str, DataFrame], folder: str | None = None) -> str:
    """Write each report table as Parquet under ``folder`` (default: a fresh run folder of ``job``); returns it."""
    folder = folder or run_folder(spark, job)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, name))
    return folder


def stores(spark: SparkSession, table_dir: str, *cols: str) -> DataFrame:
    """The clean store table (one row per KEY, NaN as NULL), optionally narrowed."""
    df = read_stores(spark, table_dir)
    return df.select(*cols) if cols else df


def stores_in_range(spark: SparkSession, table_dir: str, low: float, high: float, *cols: str) -> DataFrame:
    """The clean stores with ``low < amount < high``, filtered before copies are removed, so that the filter reaches the files."""
    amount = F.col(S.AMOUNT)
    return read_stores(spark, table_dir, keep=(amount > F.lit(low)) & (amount < F.lit(high))).select(*cols)


# DuckDB form of the clean store table, shared by the reference SQL below:
# one row per KEY (repeats are identical) and NaN read as NULL.
STORES_CTE = """
WITH stores AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN isnan(target_amount_tableau) THEN NULL ELSE target_amount_tableau END AS target_amount_tableau,
    CASE WHEN isnan(average_target_amount_in_length_of_relationship) THEN NULL ELSE average_target_amount_in_length_of_relationship END
      AS average_target_amount_in_length_of_relationship,
    CASE WHEN isnan(AVG_MONTHLY_POPULATION) THEN NULL ELSE AVG_MONTHLY_POPULATION END AS AVG_MONTHLY_POPULATION,
    CASE WHEN isnan(NUM_SEATS) THEN NULL ELSE NUM_SEATS END AS NUM_SEATS,
    CASE WHEN isnan(DISTANCE_VALUE) THEN NULL ELSE DISTANCE_VALUE END AS DISTANCE_VALUE,
    CASE WHEN isnan(RATING_CNT) THEN NULL ELSE RATING_CNT END AS RATING_CNT,
    CASE WHEN isnan(RATING_SCORE) THEN NULL ELSE RATING_SCORE END AS RATING_SCORE,
    CASE WHEN isnan(DINNER_PRICE) THEN NULL ELSE DINNER_PRICE END AS DINNER_PRICE,
    CASE WHEN isnan(LUNCH_PRICE) THEN NULL ELSE LUNCH_PRICE END AS LUNCH_PRICE,
    CASE WHEN isnan(AGE_RESTAURANT) THEN NULL ELSE AGE_RESTAURANT END AS AGE_RESTAURANT,
    CASE WHEN isnan(CITY_count) THEN NULL ELSE CITY_count END AS CITY_count,
    CASE WHEN isnan(rate_count) THEN NULL ELSE rate_count END AS rate_count,
    CASE WHEN isnan(seats_rate_count) THEN NULL ELSE seats_rate_count END AS seats_rate_count)
  FROM restaurants
),
edges AS (
  SELECT scheme, ordinal, label,
         coalesce(CASE WHEN isnan(lower_edge) THEN NULL ELSE lower_edge END, '-infinity'::DOUBLE) AS lo,
         coalesce(CASE WHEN isnan(upper_edge) THEN NULL ELSE upper_edge END, 'infinity'::DOUBLE) AS hi
  FROM band_edges
)
"""
