"""Read corpus tables and materialize intermediate tables in the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rillmark.plans.sizing import estimate_size_bytes, repartition_if_small
from rillmark.session import using_settings
from rillmark.sources.tables import table_path
from rillmark.storage import materialize, new_work_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across all cores if it is too small for Spark to split."""
    docs = read_table(spark, data_dir, "documents")
    return repartition_if_small(docs, "doc_id", estimate_size_bytes(docs))


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result in shared storage and clean up shuffle files that are no longer needed."""
    with using_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df, label)


def materialize_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame], label: str
) -> DataFrame | None:
    """Append DataFrames to one table, cleaning up shuffle files after each write. Return None if ``dfs`` is empty."""
    path, schema = new_work_folder(spark, label), None
    with using_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        for df in dfs:
            df.write.mode("append").parquet(path)
            schema = df.schema
    return None if schema is None else spark.read.schema(schema).parquet(path)
