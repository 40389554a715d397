"""Structured Streaming jobs over the score log and the store exports.

Sources are folders of Parquet files read with a declared schema; each
trigger takes new files only, and progress lives in the query's checkpoint,
so a restarted query resumes where it stopped without counting a file twice.

* Monitors store the rows delivered so far (:func:`stored_deliveries`) and
  aggregate them once a run has taken in all new files, so late rows and
  files in any order count.
* Upserts (:func:`merge_latest`) merge each micro-batch into a versioned
  table with a "latest row wins" rule; the rule is a maximum over an ordering
  key, so replaying a batch or changing batch boundaries yields the same table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailcast.functions.exprs import pinball
from tailcast.operators.scores import latest_per
from tailcast.sources.tables import SchemaError, nan_to_null, require_columns


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                files_per_trigger: int = 256, keep_file: bool = False) -> DataFrame:
    """A stream of the Parquet files in ``folder`` matching ``glob``, NaN read as NULL.

    A batch takes many files, as an upsert rewrites its table once per batch. ``keep_file`` adds each row's file as ``_file``.
    """
    raw = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )
    return nan_to_null(raw.withColumn("_file", F.col("_metadata.file_path")) if keep_file else raw)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def stored_deliveries(stream: DataFrame, out_dir: str, id_col: str = "score_id") -> DataFrame:
    """Append every micro-batch of ``stream`` to a stored table and return that table, each ``id_col`` once.

    A batch has a folder of its own, which a replay writes again, so nothing is
    counted twice. No row is ever too late: repeats are found among all rows stored so far.
    """
    table = os.path.join(out_dir, "deliveries")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    run_to_end(stream.writeStream.foreachBatch(write), os.path.join(out_dir, "checkpoint"))
    return stream.sparkSession.read.schema(stream.schema).parquet(table).dropDuplicates([id_col])


# ------------------------------------------------------------ score log monitors


def score_quality_stream(spark: SparkSession, log_folder: str, log_glob: str, log_schema: T.StructType,
                         actuals: DataFrame, out_dir: str, alpha: float = 0.85) -> DataFrame:
    """Per (run_at, model): n, pinball, MAE, RMSE and MAPE of logged predictions against actual y."""
    s = stored_deliveries(file_stream(spark, log_folder, log_schema, log_glob), out_dir)
    j = s.join(actuals, ["KEY"], "inner").filter(F.col("pred_amount").isNotNull() & F.col("y").isNotNull())
    e = F.col("y") - F.col("pred_amount")
    res = j.groupBy("run_at", "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(pinball(e, alpha)).alias("_pin"),
        F.sum(F.abs(e)).alias("_ae"),
        F.sum(e * e).alias("_se"),
        F.sum(F.when(F.col("y") > 0, F.abs(e) / F.col("y"))).alias("_ape"),
        F.count(F.when(F.col("y") > 0, F.lit(1))).alias("_npos"),
    )
    return res.select(
        "run_at", "model", F.col("n").cast("bigint"),
        (F.col("_pin") / F.col("n")).alias("pinball_085"),
        (F.col("_ae") / F.col("n")).alias("mae"),
        F.sqrt(F.col("_se") / F.col("n")).alias("rmse"),
        F.when(F.col("_npos") > 0, F.col("_ape") * 100.0 / F.col("_npos")).alias("mape"),
    )


def gate_drift_stream(spark: SparkSession, log_folder: str, log_glob: str, log_schema: T.StructType, out_dir: str) -> DataFrame:
    """Per scoring run: gate rows, mean probabilities and predicted class shares."""
    stream = file_stream(spark, log_folder, log_schema, log_glob).filter(F.col("model") == "gate")
    s = stored_deliveries(stream, out_dir)
    aggs = [F.count(F.lit(1)).alias("n"), F.count("pred_class").alias("_nc")]
    for p in ["p_low", "p_middle", "p_high"]:
        aggs += [F.sum(p).alias(f"_s_{p}"), F.count(p).alias(f"_c_{p}")]
    for c in ["low", "middle", "high"]:
        aggs.append(F.count(F.when(F.col("pred_class") == c, F.lit(1))).alias(f"_k_{c}"))
    res = s.groupBy("run_at").agg(*aggs)
    return res.select(
        "run_at", F.col("n").cast("bigint"),
        *[(F.col(f"_s_{p}") / F.col(f"_c_{p}")).alias(f"mean_{p}") for p in ["p_low", "p_middle", "p_high"]],
        *[F.when(F.col("_nc") > 0, F.col(f"_k_{c}") / F.col("_nc")).alias(f"share_{c}") for c in ["low", "middle", "high"]],
    )


# ------------------------------------------------------------ upserts


def merge_latest(batch: DataFrame, table_root: str, batch_id: int, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str]) -> None:
    """Merge one micro-batch into the versioned table under ``table_root``.

    Version ``v=<batch_id>`` holds, per key, the row with the largest
    ``order`` tuple among the previous version and the batch. A replayed
    batch rewrites its own version with the same content.
    """
    spark = batch.sparkSession
    versions = _versions(spark, table_root)
    prior = [v for v in versions if v < batch_id]
    cols = list(keys) + list(order) + list(values)
    merged = batch.select(*cols)
    if prior:
        merged = merged.unionByName(spark.read.parquet(os.path.join(table_root, f"v={max(prior)}")).select(*cols))
    latest = latest_per(merged, keys, order, values)
    latest.write.mode("overwrite").parquet(os.path.join(table_root, f"v={batch_id}"))


def _versions(spark: SparkSession, table_root: str) -> list[int]:
    """Committed versions (folders with a _SUCCESS marker), via the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, table_root: str) -> DataFrame:
    versions = _versions(spark, table_root)
    if not versions:
        raise SchemaError(f"no table version under {table_root}")
    return spark.read.parquet(os.path.join(table_root, f"v={versions[-1]}"))


def upsert_stream(stream: DataFrame, out_dir: str, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  required: Sequence[str] = ()) -> DataFrame:
    """Upsert every micro-batch of ``stream`` into a table keyed by ``keys``; returns the final table.

    With ``required`` columns, each file named in ``_file`` is checked by its
    own schema first; one that lacks any fails the batch with SchemaError.
    """
    table_root = os.path.join(out_dir, "table")

    def write(batch: DataFrame, batch_id: int) -> None:
        if required:
            for row in batch.select("_file").distinct().collect():  # as many as files in a trigger
                require_columns(batch.sparkSession.read.parquet(row._file), required, row._file)
        merge_latest(batch, table_root, batch_id, keys, order, values)

    run_to_end(stream.writeStream.foreachBatch(write), os.path.join(out_dir, "checkpoint"))
    return read_latest(stream.sparkSession, table_root)


def score_log_upsert(spark: SparkSession, log_folder: str, log_glob: str, log_schema: T.StructType, out_dir: str) -> DataFrame:
    """Current predictions: per (KEY, model) the row of the latest run, then delivery, then id."""
    s = file_stream(spark, log_folder, log_schema, log_glob)
    values = ["pred_amount", "p_low", "p_middle", "p_high", "pred_class", "lo_amount", "hi_amount"]
    return upsert_stream(s, out_dir, ["KEY", "model"], ["run_at", "logged_at", "score_id"], values)


def store_export_upsert(spark: SparkSession, folder: str, glob: str, schema: T.StructType, required: Sequence[str],
                        values: Sequence[str], out_dir: str) -> DataFrame:
    """Store rows upserted by KEY; a row replaces the stored one only if its observed_at is later."""
    s = file_stream(spark, folder, schema, glob, keep_file=True)
    return upsert_stream(s, out_dir, ["KEY"], ["observed_at"], values, required)
