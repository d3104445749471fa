"""Input tables for the built-in jobs, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillmark.plans.sizing import estimate_size_bytes, repartition_if_small

SCHEMAS = {
    "ad_click_messages": (
        "seq bigint, arrival_ts timestamp, topic string, partition_no int, msg_key string, payload string"
    ),
    "banned_users": "uid string",
    "stored_region_counts": "click_day string, province string, city string, ad_id string, click_count bigint",
    "shop_orders": (
        "seq bigint, arrival_ts timestamp, feed string, order_id string, user_id bigint, product string, "
        "amount int, money int, event_time bigint"
    ),
    "order_reviews": "review_id bigint, order_id string, stars int, review_time bigint",
    "category_sales": "seq bigint, arrival_ts timestamp, category string, price double",
    "page_event_messages": "seq bigint, arrival_ts timestamp, payload string",
    "traffic_lines": "seq bigint, arrival_ts timestamp, raw_line string",
    "text_lines": "seq bigint, file_name string, raw_line string",
    "students": "student_id bigint, student_name string, age int",
    "student_scores": "student_id bigint, subject string, score int",
    "student_name_lines": "line_no bigint, raw_line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a single file or a folder, using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if small, so that expensive per-row processing uses all cores."""
    df = read_table(spark, data_dir, name)
    return repartition_if_small(df, "seq", estimate_size_bytes(df))
