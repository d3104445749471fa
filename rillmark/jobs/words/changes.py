"""Running word counts and changelogs that emit every update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, posexplode

from rillmark.functions.text import split_words
from rillmark.jobs.folders import ArchiveRun
from rillmark.jobs.words.totals import TEXT
from rillmark.operators.changelog import validate_changelog_encoding, encode_changes
from rillmark.operators.measures import aggregate, count
from rillmark.operators.ranking import RANK, top_n_per_group
from rillmark.operators.running import running
from rillmark.plans.spans import Spans
from rillmark.session import cached
from rillmark.sinks import Sink
from rillmark.sinks.routing import TransformSink
from rillmark.sinks.tables import PartialAggregateTable
from rillmark.streaming.ordered import OrderedBatch, start_ordered
from rillmark.streaming.running import start_running
from rillmark.streaming.runs import Run, StreamJob

WORD_ORDER = ["seq", "word_no"]


def occurrences(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per word, with the line's ``seq`` and the word's 1-based position, ``word_no``."""
    words = lines.select(
        "seq", posexplode(split_words(col("raw_line"))).alias("word_no", "word")
    )
    return words.withColumn("word_no", col("word_no") + 1)


def start_running_counts(lines: DataFrame, sink: Sink, run: Run) -> StreamJob:
    """Append every occurrence of a word with its running count in ``frequency``."""
    return start_running(
        occurrences(lines),
        ["word"],
        {"frequency": count()},
        sink,
        run,
        order=WORD_ORDER,
    )


def to_frequency_changelog(counts: DataFrame, encoding: str = "retract") -> DataFrame:
    """Encode running counts as a changelog of the word frequency table."""
    return encode_changes(
        counts, "frequency", nullif(col("frequency") - 1, lit(0)), encoding
    )


def start_frequency_changelog(
    lines: DataFrame, log: Sink, run: Run, *, encoding: str = "retract"
) -> StreamJob:
    """Append the changes that each occurrence makes to the word frequency table.

    That table's rows are updated, so an insert-only ``encoding`` is rejected.
    """
    validate_changelog_encoding(encoding)
    return start_running_counts(
        lines,
        TransformSink(lambda counts: to_frequency_changelog(counts, encoding), log),
        run,
    )


def start_exact_frequency_changelog(
    lines: DataFrame, log: Sink, run: Run, *, frequency: int = 2
) -> StreamJob:
    """Append an addition when a word's count reaches ``frequency``, and a retraction when it exceeds it."""
    state = PartialAggregateTable(
        lines.sparkSession, run.state_path("seen"), ["word"], {"frequency": count()}
    )

    def process_batch(batch: OrderedBatch) -> None:
        # Only a word's first frequency + 1 occurrences can affect the output, so drop the rest before the shuffle.
        with cached(
            top_n_per_group(batch.rows, ["word"], WORD_ORDER, frequency + 1).drop(RANK)
        ) as candidates:
            previous_counts = batch.relevant(state)
            single_span = Spans.uncut(["word"], "seq")
            counts = running(
                candidates,
                ["word"],
                WORD_ORDER,
                state.measures,
                spans=single_span,
                carried=previous_counts,
            )
            changes = to_frequency_changelog(counts).where(
                col("frequency") == frequency
            )
            batch.write(
                (log, changes), (state, aggregate(candidates, ["word"], state.measures))
            )

    return start_ordered(occurrences(lines), process_batch, run)


def word_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word occurrence in the line stream with its running count."""
    archive_run = ArchiveRun(spark, data_dir, "running-words")
    counts = archive_run.append_table(
        "counts", "seq bigint, word_no int, word string, frequency bigint"
    )
    archive_run.replay(TEXT, ["raw_line"], start_running_counts, counts)
    return counts.read().withColumnRenamed("frequency", "running_count")


def word_frequency_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word frequency table as a changelog of retractions and additions."""
    archive_run = ArchiveRun(spark, data_dir, "word-changes")
    log = archive_run.append_table(
        "log", "seq bigint, word_no int, is_add boolean, word string, frequency bigint"
    )
    archive_run.replay(TEXT, ["raw_line"], start_frequency_changelog, log)
    return log.read()


def word_frequency_two_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of the set of words with a count of exactly two."""
    archive_run = ArchiveRun(spark, data_dir, "words-seen-twice")
    log = archive_run.append_table(
        "log", "word string, is_add boolean, seq bigint, word_no int, frequency bigint"
    )
    archive_run.replay(TEXT, ["raw_line"], start_exact_frequency_changelog, log)
    return log.read()
