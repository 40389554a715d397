"""Streaming jobs bound to the store tables.

The score log and the store export are read as file streams from the table
folder, where a table is one file or a folder of part files. Progress is kept
in one folder per job and source, so a restarted job takes new files only. If a
file that it has read was replaced or removed, it reads the whole table again. Each job
returns its final result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcast.plans.common import state_folder, stores
from tailcast.sources import schema as S
from tailcast.sources.tables import REQUIRED_STORE_COLUMNS, table_path
from tailcast.streaming import jobs as J


def _schema(spark: SparkSession, table_dir: str, name: str):
    return spark.read.parquet(table_path(table_dir, name)).schema


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _files(spark: SparkSession, table_dir: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(table_dir, name))
    folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    return (table_path(table_dir, name), "*.parquet") if folder else (table_dir, f"{name}.parquet")


def _state(spark: SparkSession, job: str, table_dir: str, name: str) -> str:
    """The folder of a job's progress over the table as it stands.

    File streams never reread a path nor forget what it held. So every run notes the files it finds; once a noted one is gone
    or has changed, the job starts afresh in a new folder, and its result again equals the table.
    """
    folder = state_folder(spark, job, table_dir)
    noted = os.path.join(folder, "files")
    file = ["path", "modificationTime", "length"]
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path(table_dir, name)).select(*file)
    start = 0
    if _exists(spark, os.path.join(noted, "_SUCCESS")):
        before = spark.read.parquet(noted)
        start = before.agg(F.max("start")).first()[0] or 0
        before = before.where(F.col("start") == start)
        if before.join(found, file, "left_anti").isEmpty():
            found = found.join(before, file, "left_anti")
        else:
            start += 1
    found.withColumn("start", F.lit(start)).write.mode("append").parquet(noted)
    return os.path.join(folder, f"start-{start}")


def score_log_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert the score log, batch by batch, into the latest prediction per store and model."""
    out = J.score_log_upsert(spark, *_files(spark, table_dir, "score_log"), _schema(spark, table_dir, "score_log"),
                             _state(spark, "score_log_current", table_dir, "score_log"))
    return out.select("KEY", "model", "score_id", "run_at", "logged_at", "pred_amount", "p_low", "p_middle",
                      "p_high", "pred_class", "lo_amount", "hi_amount")


def score_log_stream_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streaming error metrics per scoring run and model against actual average amounts."""
    actuals = stores(spark, table_dir, S.KEY, S.AVG_AMOUNT).select(S.KEY, F.col(S.AVG_AMOUNT).alias("y"))
    return J.score_quality_stream(spark, *_files(spark, table_dir, "score_log"), _schema(spark, table_dir, "score_log"),
                                  actuals, _state(spark, "score_log_stream_quality", table_dir, "score_log"))


def gate_drift_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streaming per-run means of gate probabilities and predicted class shares."""
    return J.gate_drift_stream(spark, *_files(spark, table_dir, "score_log"), _schema(spark, table_dir, "score_log"),
                               _state(spark, "gate_drift_stream", table_dir, "score_log"))


UPSERT_VALUES = [S.AMOUNT, S.AVG_AMOUNT, S.CITY, S.CUISINE, "NUM_SEATS"]


def store_export_stream_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Store export files upserted by KEY as they arrive; later observed_at wins."""
    out = J.store_export_upsert(spark, *_files(spark, table_dir, "restaurants"), _schema(spark, table_dir, "restaurants"),
                                REQUIRED_STORE_COLUMNS, UPSERT_VALUES, _state(spark, "store_export_stream_upsert", table_dir, "restaurants"))
    return out.select(S.KEY, S.OBSERVED_AT, *UPSERT_VALUES)

