"""Batch and streaming word count jobs with file, topic and key-value sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    max_by,
    regexp_replace,
    when,
)

from rillmark.functions.text import format_record, split_words
from rillmark.jobs.folders import ArchiveRun
from rillmark.operators.partitioning import (
    PARTITION_NO,
    repartition_by_rule,
    with_partition_no,
)
from rillmark.operators.ranking import rank_by_count
from rillmark.operators.unions import union_all
from rillmark.sinks import Sink
from rillmark.sinks.console import ConsoleSink
from rillmark.sinks.key_value import FolderStore, hash_entries
from rillmark.sinks.routing import FanOutSink, TransformSink, select_columns_sink
from rillmark.sinks.text import write_lines
from rillmark.sinks.topics import FolderTopic
from rillmark.sources.tables import read_table
from rillmark.sources.text import read_lines
from rillmark.sources.topics import Subscription, as_lines, read_topics
from rillmark.storage import new_work_folder
from rillmark.streaming.runs import Run, StreamJob, start_stream

TEXT = "text_lines"
TOTALS_SCHEMA = "word string, frequency bigint"
BANNED_WORDS = ("godie",)
TOTAL_SEPARATOR = ":::"
ROUTING_RULES: dict[str, Callable[[Column], Column]] = {
    "custom": lambda word: when(word == "hello", 0).otherwise(1),
    "global": lambda word: lit(0),
}


def count_words(lines: DataFrame, banned: Sequence[str] = ()) -> DataFrame:
    """Return the ``frequency`` of each ``word`` not in ``banned``. Supports batch and streaming input."""
    words_df = lines.select(explode(split_words(col("raw_line"))).alias("word"))
    return (
        words_df.where(~col("word").isin(list(banned)))
        .groupBy("word")
        .agg(count("*").alias("frequency"))
    )


def start_word_totals(
    lines: DataFrame, sink: Sink, run: Run, *, banned: Sequence[str] = ()
) -> StreamJob:
    """Start a streaming word count that writes the totals updated by each micro-batch to ``sink``."""
    return start_stream(count_words(lines, banned), sink.write, run, mode="update")


def start_topic_word_totals(
    spark: SparkSession, subscription: Subscription, sink: Sink, run: Run
) -> StreamJob:
    """Start a streaming word count over text messages from all partitions of the subscribed topics."""
    return start_word_totals(
        as_lines(subscription.messages(spark, run.checkpoint)), sink, run
    )


def start_word_totals_to_topic(
    lines: DataFrame, topic: Sink, console: Sink, run: Run
) -> StreamJob:
    """Publish each updated total as ``word:::total`` to both a topic and the console.

    Totals increase monotonically, so the total also serves as the ``seq`` that orders a word's messages.
    """
    columns = col("frequency").alias("seq"), concat_ws(
        TOTAL_SEPARATOR, "word", "frequency"
    ).alias("payload")
    fan_out_sink = FanOutSink(topic, select_columns_sink(["payload"], console))
    return start_word_totals(
        lines,
        TransformSink(lambda totals_df: totals_df.select(*columns), fan_out_sink),
        run,
    )


def start_word_totals_to_kv_hash(
    lines: DataFrame, store: Sink, run: Run, *, hash_name: str = "WordCount"
) -> StreamJob:
    """Upsert running totals into a single hash in a key-value store, with one field per word."""
    hash_sink = TransformSink(
        lambda df: hash_entries(df, lit(hash_name), col("word"), col("frequency")),
        store,
    )
    return start_word_totals(lines, hash_sink, run)


def write_word_counts(
    lines: DataFrame, output_dir: str | None = None, *, files: int = 1
) -> str:
    """Write word counts as lines such as ``(word,7)`` to a new directory and return its path.

    If ``output_dir`` is omitted, the directory is named after the start time. The aggregation runs across
    the whole cluster; only the final totals pass through the writer tasks.
    """
    output_dir = output_dir or new_work_folder(
        lines.sparkSession, f"word-counts-{datetime.now(UTC):%Y%m%dT%H%M%SZ}"
    )
    write_lines(
        count_words(lines).select(format_record(col("word"), col("frequency"))),
        output_dir,
        writers=files,
    )
    return output_dir


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word frequencies in descending order, with the rank in ``place``. Ties share a rank."""
    ranked_df = rank_by_count(
        count_words(read_table(spark, data_dir, TEXT)), "frequency"
    )
    return ranked_df.orderBy(desc("frequency"), "word")


def word_count_to_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write word counts to a single text file and return its lines."""
    output_path = write_word_counts(read_table(spark, data_dir, TEXT), output)
    return read_lines(spark, output_path).select(col("raw_line").alias("out_line"))


def word_count_without_banned(
    spark: SparkSession, data_dir: str, banned: Sequence[str] = BANNED_WORDS
) -> DataFrame:
    """Run a streaming word count that excludes banned words and return the final totals."""
    archive_run = ArchiveRun(spark, data_dir, "word-totals")
    totals_table = archive_run.keyed_table("totals", TOTALS_SCHEMA, ["word"])
    start_word_totals(
        archive_run.stream(TEXT), totals_table, archive_run.run, banned=banned
    ).finish()
    return totals_table.read()


def word_count_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming word count with one mid-stream restart and return the latest message per word."""
    archive_run = ArchiveRun(spark, data_dir, "word-messages")
    topic = FolderTopic(archive_run.path("topics"), "word_totals")
    archive_run.replay(
        TEXT,
        ["raw_line"],
        start_word_totals_to_topic,
        topic,
        ConsoleSink("total"),
        stop_once=True,
    )
    word = regexp_replace("payload", rf"{TOTAL_SEPARATOR}[0-9]+\z", "").alias("word")
    return (
        read_topics(spark, topic.root)
        .groupBy(word)
        .agg(max_by("payload", "seq").alias("message"))
    )


def word_count_kv_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream word counts into the ``WordCount`` hash and return its final contents."""
    archive_run = ArchiveRun(spark, data_dir, "word-hash")
    store = FolderStore(spark, archive_run.path("store"))
    start_word_totals_to_kv_hash(
        archive_run.stream(TEXT), store, archive_run.run
    ).finish()
    return store.read().selectExpr(
        "store_key AS hash_name", "member AS hash_field", "value AS hash_value"
    )


def word_custom_partitions(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Callable[[Column], Column]] = ROUTING_RULES,
    partitions: int = 2,
) -> DataFrame:
    """Return each word's partition number and frequency under each partitioning rule.

    Rules depend only on the word, so counts are aggregated before repartitioning. Even a rule that
    targets a single partition then shuffles only one row per distinct word.
    """
    totals_df = count_words(read_table(spark, data_dir, TEXT))
    partitioned_dfs = [
        with_partition_no(
            repartition_by_rule(totals_df, partitions, rule(col("word")))
        ).withColumn("scheme", lit(scheme))
        for scheme, rule in rules.items()
    ]
    return union_all(*partitioned_dfs).select(
        "scheme", "word", PARTITION_NO, "frequency"
    )
