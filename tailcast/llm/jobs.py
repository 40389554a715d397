"""Corpus jobs over a folder of tables, each ``job(spark, table_dir) -> DataFrame``.

The operators do the work; a job gives them the table, its production
settings and the columns of the result. Tokenizer files come from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcast.llm.alignment import align_tokenizers
from tailcast.llm.byte_codec import round_trip
from tailcast.llm.collocations import mine_collocations
from tailcast.llm.contamination import find_contamination
from tailcast.llm.counting import count_tokens
from tailcast.llm.language import identify_language, train_languages
from tailcast.llm.licenses import scan_licenses
from tailcast.llm.line_dedup import drop_repeated_passages
from tailcast.llm.near_vectors import near_vectors
from tailcast.llm.packing import pack_documents
from tailcast.llm.sharding import shuffled_shards
from tailcast.llm.simhash import near_duplicates
from tailcast.llm.tokens import read_file, tokenizer_file
from tailcast.llm.topk import top_products

TOKEN_LIMIT = 1024
SHARDS = 24
PHRASES_PER_LANGUAGE = 2000


def _documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/documents.parquet")


def _embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/embeddings.parquet")


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's text without the passages of 50 words or more that occur earlier."""
    left = drop_repeated_passages(_documents(spark, table_dir).select("doc_id", "text"), "doc_id", "text")
    return left.select("row.doc_id", "text", "removed_lines")


def license_notices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licence families and notices found in every document."""
    return scan_licenses(_documents(spark, table_dir), "doc_id", "text")


def byte_codec_digests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them."""
    ranks = read_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = round_trip(_documents(spark, table_dir), "doc_id", "text", ranks)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document; every fifth by a checksum of its id is held out of training."""
    documents = _documents(spark, table_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_languages(documents.where(~held_out), "doc_id", "text", "lang")
    found = identify_language(documents.select("doc_id", "text"), "text", model)
    found = found.select("row.doc_id", F.col("language").alias("lang_pred"), "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training window."""
    vocabulary = read_file(tokenizer_file("byte_bpe_50k.json"))
    counted = count_tokens(_documents(spark, table_dir), "doc_id", "text", vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pieces of all documents packed into training windows, with a checksum of each piece's ids."""
    vocabulary = read_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = pack_documents(_documents(spark, table_dir), "doc_id", "text", vocabulary)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with equal row counts."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    rows = _documents(spark, table_dir).select("doc_id", size.cast("bigint").alias("size"), checksum.alias("text_crc32"))
    dealt = shuffled_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_documents(spark, table_dir), "doc_id", "text", shingle=3, max_distance=3)
    printed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return found.select("doc_id", printed, "component_id")


def highest_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, over all others."""
    return top_products(_embeddings(spark, table_dir), "vec_id", "embedding", F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.9 or more; the first of a group is kept."""
    found = near_vectors(_embeddings(spark, table_dir), "vec_id", "embedding", threshold=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def aligned_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of their groups."""
    vocabulary, model = read_file(tokenizer_file("byte_bpe_50k.json")), read_file(tokenizer_file("piece_bpe_32k.model"))
    found = align_tokenizers(_documents(spark, table_dir), "doc_id", "text", vocabulary, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)


def collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return mine_collocations(_documents(spark, table_dir), "text", "lang", PHRASES_PER_LANGUAGE)


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word windows of benchmark items, with a digest of the items' ids."""
    benchmark = spark.read.parquet(f"{table_dir}/benchmark.parquet")
    found = find_contamination(_documents(spark, table_dir), "doc_id", "text", benchmark, "item_id", "text")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
