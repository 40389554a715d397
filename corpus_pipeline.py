"""Prepares a corpus for training: language, repeated passages, near duplicates, packing.

Each stage reads what the one before it kept. All but the last return the
columns of the documents they are given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcast.llm.language import UNKNOWN, identify_language, train_languages
from tailcast.llm.line_dedup import drop_repeated_passages
from tailcast.llm.packing import pack_documents
from tailcast.llm.simhash import near_duplicates
from tailcast.llm.tokens import read_file, tokenizer_file
from tailcast.plans.common import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one or more languages that the labelled ones teach.

    Random letters and encoded data go, as do texts that are null or have no letter. The score doesn't count here: it is a
    mean over the text, which is low for a clean text in several languages.
    """
    model = train_languages(docs, "doc_id", "text", "lang", garbage=True)
    found = identify_language(docs, "text", model)
    return found.where(F.col("language") != UNKNOWN).select("row.*")


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold; ``n_chars`` follows the text."""
    left = drop_repeated_passages(docs, "doc_id", "text")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return left.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if its row is repeated."""
    groups = near_duplicates(docs, "doc_id", "text", shingle=3, max_distance=3)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    docs = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    return docs.withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 1,024 tokens, a row for each piece of a document."""
    return pack_documents(docs, "doc_id", "text", read_file(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("passages", drop_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written before the next stage reads it."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
