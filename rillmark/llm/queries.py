"""Queries that run each corpus operator over a full table with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, lit, octet_length, sha2, transform

from rillmark.llm import byte_bpe, packing, quality
from rillmark.llm.columns import null_to_empty
from rillmark.llm.language import identify_languages, train_language_model
from rillmark.llm.licenses import scan_licenses
from rillmark.llm.near_duplicates import find_near_duplicates
from rillmark.llm.secret_examples import generate_synthetic_findings
from rillmark.llm.secret_scan import find_secrets, train_secret_model
from rillmark.llm.sharding import assign_shards, shard_for_key
from rillmark.llm.tables import read_documents, read_table, store
from rillmark.llm.tokens import get_tokenizer_path
from rillmark.llm.top_k import is_valid_vector, top_k

NUM_SHARDS = 24
END_OF_DOCUMENT_ID = 2
NUM_NEIGHBOURS = 20


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_documents(spark, sf_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs.where("not held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's materialized quality metrics and its results under the base and standard policies."""
    metrics = store(
        quality.compute_quality_metrics(read_documents(spark, sf_dir)), "quality-ledger"
    )
    results = quality.apply_policy(metrics).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(col("failure_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *[name for name in results.columns if name not in leading_cols]
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded bytes."""
    tokenizer = byte_bpe.ByteBpe.from_rank_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    decoded = byte_bpe.encode(read_documents(spark, sf_dir), tokenizer, round_trip=True)
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded_bytes", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards, and report its shard if one more were added.

    ``size`` is the text length in bytes plus 8 for the id. ``law`` records that sharding depends only on the key.
    """
    text = null_to_empty("text")
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    manifest = assign_shards(store(records, "shard-records"), NUM_SHARDS)
    return manifest.withColumn("grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1))


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = find_near_duplicates(read_documents(spark, sf_dir))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive category, and the ids of the matched legal sentences."""
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id", "licenses", "category", "sentence_ids"
    )


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate credentials in the documents using a random forest trained on synthetic findings."""
    return find_secrets(
        read_documents(spark, sf_dir),
        train_secret_model(generate_synthetic_findings(spark)),
    )


def plan_sequences(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed 4096-token sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(
        docs,
        get_tokenizer_path("word_bpe_49k.json"),
        END_OF_DOCUMENT_ID,
        word_by_word=True,
    )
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(chunk_metadata)


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per chunk."""
    return plan_sequences(read_documents(spark, sf_dir))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    valid_rows = read_table(spark, sf_dir, "embeddings").where(
        is_valid_vector(col("embedding"))
    )
    vectors = valid_rows.withColumn(
        "embedding", transform("embedding", lambda x: floor(64 * x.cast("double")))
    )
    return top_k(
        vectors.where("vec_id % 20 = 0"), vectors, NUM_NEIGHBOURS, exclude_self=True
    )
