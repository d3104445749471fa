"""Preprocessing pipeline that turns raw documents into a packing plan for training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, and each
result is written to shared storage before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rillmark.llm.columns import unique_column_name
from rillmark.llm.language import filter_by_language_confidence, train_language_model
from rillmark.llm.near_duplicates import drop_near_duplicates
from rillmark.llm.quality import filter_by_policy
from rillmark.llm.queries import plan_sequences
from rillmark.llm.secret_examples import generate_synthetic_findings
from rillmark.llm.secret_scan import redact_secrets, train_secret_model
from rillmark.llm.tables import read_documents, store


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, and drop texts classified with low confidence.

    Null texts and texts without letters are dropped. If no document has a label, the result is empty.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any rule of the default quality policy."""
    return filter_by_policy(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows, exact duplicates and near-duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker and update ``n_chars``. No rows are dropped, and clean ones are unchanged."""
    original_length_col = unique_column_name(docs, "_earlier_length")
    redacted = redact_secrets(
        docs.withColumn(original_length_col, F.length("text")),
        train_secret_model(generate_synthetic_findings(spark)),
    )
    length = when(
        F.length("text") != col(original_length_col), F.length("text")
    ).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", length).drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return plan_sequences(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, and return the packing plan."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
