"""Tests for text, topic, database and key-value connectors. No server is required: Kafka is tested
through its record schema, Redis with a recording client, and JDBC with an embedded database.
"""

from __future__ import annotations

import gzip
import json
import re
import threading
import uuid
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from rillmark.jobs.students import lookups
from rillmark.jobs.text.copies import start_line_copy
from rillmark.jobs.topics.receipts import (
    RECEIPT_SCHEMA,
    aggregate_receipts_by_partition,
    aggregate_receipts_by_topic,
    start_receipts,
)
from rillmark.jobs.words import totals
from rillmark.operators.unions import union_all
from rillmark.session import using_settings
from rillmark.sinks import key_value
from rillmark.sinks.console import ConsoleSink
from rillmark.sinks.text import write_lines
from rillmark.sinks.topics import FolderTopic, KafkaTopic, publish_segment
from rillmark.sources import topics
from rillmark.sources.tables import SCHEMAS
from rillmark.sources.text import read_lines, stream_lines
from rillmark.streaming.runs import Run
from tests.small_tables import arrow_table
from tests.streams import multiset, collect_multiset


def table(spark, schema, *rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def test_plain_and_compressed_files_are_read_together(spark, tmp_path):
    (tmp_path / "deeper").mkdir()
    (tmp_path / "a b+%41.txt").write_text(" x \n\n", "utf-8")
    (tmp_path / "deeper" / "名.gz").write_bytes(gzip.compress("🪁\n🪁\n".encode()))
    plain_rows = multiset(("a b+%41.txt", " x "), ("a b+%41.txt", ""))
    assert collect_multiset(read_lines(spark, str(tmp_path))) == plain_rows + multiset(
        ("名.gz", "🪁"), ("名.gz", "🪁")
    )
    assert (
        collect_multiset(read_lines(spark, str(tmp_path / "a b+%41.txt"))) == plain_rows
    )


def test_read_lines_includes_hidden_files_and_preserves_leading_bom(spark, tmp_path):
    folder = tmp_path / "lines"
    write_lines(
        table(spark, "raw_line string", ("\ufeffa",), ("\ufeffb",)),
        str(folder),
        writers=1,
    )
    names = [
        "_a.txt",
        ".b.txt",
        "_old/c.txt",
        "deep/_d +%41.txt",
        "_e=f.txt",
        "_metadata.txt",
        "_metadata_g/h.txt",
    ]
    for name in (*names, "_temporary/unfinished.txt"):
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(f"{name}\n")
    expected = ["\ufeffa", "\ufeffb", *names]
    assert collect_multiset(
        read_lines(spark, str(folder)).select("raw_line")
    ) == multiset(*zip(expected))
    assert collect_multiset(read_lines(spark, str(folder / "_a.txt"))) == multiset(
        ("_a.txt", "_a.txt")
    )


def test_stream_lines_discovers_new_files(spark, rig):
    totals_table = rig.keyed_table("totals", totals.TOTALS_SCHEMA, ["word"])
    for name, text in (("1.txt", "A B C\nA B\n"), ("_2.txt", "A\n"), (".3.txt", "a\n")):
        (rig.inbox / name).write_text(text)
        totals.start_word_totals(
            stream_lines(spark, str(rig.inbox)), totals_table, rig.run
        ).wait()
    assert dict(totals_table.read().collect()) == {"A": 3, "B": 2, "C": 1, "a": 1}


def test_line_copy_overwrites_on_first_run_and_appends_on_resume(
    spark, rig, tmp_path, capsys
):
    (tmp_path / "copy").mkdir()
    (tmp_path / "copy" / "old.txt").write_text("earlier run\n")
    batches = [[('"a"',), ("",), (" b",), (" b",)], [("c",)]]
    start = partial(
        start_line_copy, folder=rig.path("copy"), run=rig.run, writers=2, overwrite=True
    )
    rig.feed("raw_line string", batches, start)
    assert collect_multiset(
        read_lines(spark, rig.path("copy")).select("raw_line")
    ) == multiset(*batches[0], *batches[1])
    assert len(list(tmp_path.glob("copy/batch=0/part-*"))) == 2
    assert "line> (c)\n" in capsys.readouterr().out


def test_console_sink_truncates_batches_to_max_rows(spark, capsys):
    ConsoleSink("n", to_stderr=True, max_rows=2).write(spark.range(5), 9)
    assert capsys.readouterr().err.splitlines() == [
        "n> (4)",
        "n> (3)",
        "... more rows in batch 9",
    ]


def test_console_sink_fetches_less_data_than_it_prints(spark, capsys, monkeypatch):
    df = spark.range(50_000, numPartitions=2)
    fetched_sizes = []
    to_local_iterator = type(df).toLocalIterator

    def record_fetched_sizes(batch_df):
        for row in to_local_iterator(batch_df):
            fetched_sizes.append(sum(map(len, row)))
            yield row

    monkeypatch.setattr(type(df), "toLocalIterator", record_fetched_sizes)
    ConsoleSink("n").write(df, 0)
    stdout = capsys.readouterr().out
    assert sorted(stdout.splitlines()) == sorted(
        f"n> ({number})" for number in range(50_000)
    )
    assert 0 < sum(fetched_sizes) < len(stdout) / 3


def test_console_sink_handles_special_characters_nulls_and_empty_batches(spark, capsys):
    # The invalid UTF-8 byte is synthetic test data.
    binary_df = spark.createDataFrame(
        [("a\n🪁".encode(),), (b"b\xff",), (None,), (None,)], "raw binary"
    )
    text_df = binary_df.coalesce(1).select(col("raw").cast("string"))
    ConsoleSink().write(text_df.where("raw = 'absent'"), 0)
    ConsoleSink().write(text_df, 1)
    assert capsys.readouterr().out == "(a\n🪁)\n(b\ufffd)\n(null)\n(null)\n"


def test_word_counts_are_written_to_single_file_without_overwriting(spark, tmp_path):
    lines_df = table(spark, "raw_line string", ("a  a",), ("b",)).repartition(2)
    output_dir = tmp_path / "counts"
    totals.write_word_counts(lines_df, str(output_dir))
    (file,) = output_dir.glob("part-*")
    assert sorted(file.read_text().splitlines()) == ["(,1)", "(a,2)", "(b,1)"]
    with pytest.raises(AnalysisException, match="already exists"):
        totals.write_word_counts(lines_df, str(output_dir))
    assert re.search(r"word-counts-\d{8}T\d{6}Z", totals.write_word_counts(lines_df))


def test_name_lookup_keeps_last_line_per_id_across_file_splits(spark, tmp_path):
    lines = [f'1, "name {number}"' for number in range(200)] + [
        "id, name",
        '2,"Lovelace, Ada"',
    ]
    (tmp_path / "names.txt").write_text("\n".join(lines))
    scores_df = table(
        spark,
        SCHEMAS["student_scores"],
        (1, "art", 50),
        (2, "art", 70),
        (3, None, None),
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        joined_rows = collect_multiset(
            lookups.join_student_names_from_file(
                scores_df, str(tmp_path / "names.txt"), str(tmp_path / "ignored")
            )
        )
    assert joined_rows == multiset(
        ("name 199", "art", 50), ("Lovelace, Ada", "art", 70), ("", None, None)
    )
    assert collect_multiset(spark.read.text(str(tmp_path / "ignored"))) == multiset(
        ("id, name",)
    )


@pytest.fixture
def publish(spark, rig):
    def publish_message(seq, topic, partition_no=0):
        message_df = table(
            spark, topics.MESSAGE_SCHEMA, (seq, 0, topic, partition_no, None, None)
        )
        publish_segment(message_df, rig.path("topics"), f"segment-{seq}")

    return publish_message


def start_consumer(rig, receipts, **subscribe_options):
    run = Run(rig.run.checkpoint, "50 milliseconds")
    messages_df = topics.subscribe(
        rig.spark, rig.path("topics"), run.checkpoint, **subscribe_options
    )
    return start_receipts(messages_df, receipts, run)


def test_checkpoint_overrides_start_position(rig, publish):
    receipts = rig.append_table("receipts", RECEIPT_SCHEMA)
    publish(1, "t")
    with start_consumer(rig, receipts, start="latest") as consumer:
        publish(2, "t")
        consumer.catch_up()
    for seq, start in ((3, "latest"), (4, "earliest")):
        publish(seq, "t")
        start_consumer(rig, receipts, start=start).finish()
    assert collect_multiset(
        aggregate_receipts_by_partition(receipts.read())
    ) == multiset(("t", 0, 3, 2, 4))


def test_running_consumer_discovers_new_topics_and_partitions(rig, publish):
    receipts = rig.append_table("receipts", RECEIPT_SCHEMA)
    with start_consumer(rig, receipts, pattern="log_.*|audit") as consumer:
        for message in [
            (1, "log_a"),
            (2, "log_a", 5),
            (3, "audit"),
            (4, "old_log_a"),
            (5, "LOG_A"),
            (6, "audits"),
        ]:
            publish(*message)
            consumer.catch_up()
    assert collect_multiset(aggregate_receipts_by_topic(receipts.read())) == multiset(
        ("log_a", 2, 2, 1, 2), ("audit", 1, 1, 3, 3)
    )


def test_messages_with_same_key_go_to_same_partition(spark, tmp_path):
    messages_df = spark.range(50).selectExpr(
        "id AS seq", "'k' AS msg_key", "'' AS payload"
    )
    FolderTopic(str(tmp_path), "a.b").write(messages_df, 0)
    assert (
        topics.read_topics(spark, str(tmp_path), topics.exact_topic_pattern("a.b"))
        .select("partition_no")
        .distinct()
        .count()
        == 1
    )
    assert topics.read_topics(
        spark, str(tmp_path), topics.exact_topic_pattern("a..")
    ).isEmpty()


def test_messages_round_trip_through_kafka_records(spark):
    sent_df = KafkaTopic("broker:9092", "t").records(
        table(spark, "seq bigint, payload string", (7, "名"))
    )
    kafka_columns = (
        "topic",
        "binary(key) AS key",
        "binary(value) AS value",
        "2 AS partition",
        "40L AS offset",
    )
    received_df = topics.kafka_records_to_messages(
        sent_df.selectExpr(*kafka_columns, "now() AS timestamp")
    )
    assert collect_multiset(received_df.drop("arrival_ts")) == multiset(
        (40, "t", 2, "7", "名")
    )
    assert tuple(received_df.columns) == topics.MESSAGE_COLUMNS
    assert (
        topics.kafka_options("broker:9092", "t.*", "latest")["startingOffsets"]
        == "latest"
    )
    with pytest.raises(ValueError, match="start position"):
        topics.kafka_options("broker:9092", "t", "middle")


def students(spark, *rows):
    return table(spark, SCHEMAS["students"], *rows)


def test_null_score_removes_member_from_sorted_set(spark, tmp_path):
    store = key_value.FolderStore(spark, str(tmp_path))
    for batch_id, scores in enumerate([[("tea", 1), ("kites", 2)], [("tea", None)]]):
        scores_df = table(spark, "item string, score int", *scores)
        store.write(
            key_value.sorted_set_entries(
                scores_df, lit("units"), col("item"), col("score")
            ),
            batch_id,
        )
    assert collect_multiset(store.read()) == multiset(
        ("sorted_set", "units", "kites", "2")
    )


def test_redis_store_writes_absolute_values_and_appends_only_missing_list_items(
    spark, tmp_path
):
    class RecordingClient:
        def __init__(self):
            self.commands = []

        def __getattr__(self, command):
            return lambda *args: self.commands.append([command, *args])

        def pipeline(self, transaction):
            return self

        def llen(self, key):
            return 9

        def close(self):
            (tmp_path / f"{uuid.uuid4()}.json").write_text(json.dumps(self.commands))

    single_row_df = spark.range(1)
    key = lit("k")
    item = lit("tea")
    entries_df = union_all(
        key_value.list_entries(
            spark.range(12).repartition(3), lit("history"), col("id"), col("id")
        ),
        key_value.string_entries(single_row_df, key, item),
        key_value.hash_entries(single_row_df, key, item, lit(4)),
        key_value.set_entries(spark.range(2), key, item),
        key_value.sorted_set_entries(single_row_df, key, item, lit(5)),
        key_value.sorted_set_entries(single_row_df, key, lit("kites"), lit(None)),
        key_value.hyperloglog_entries(single_row_df, key, item),
        key_value.channel_entries(single_row_df, key, col("id"), item),
    )
    key_value.RedisStore(RecordingClient, commands_per_trip=2).write(entries_df, 0)

    command_logs = [json.loads(file.read_text()) for file in tmp_path.glob("*.json")]
    assert all(commands[-1] == ["execute"] for commands in command_logs)
    sent_commands = [
        command
        for commands in command_logs
        for command in commands
        if command != ["execute"]
    ]
    assert [command[2] for command in sent_commands if command[0] == "rpush"] == [
        "9",
        "10",
        "11",
    ]
    assert sorted(command for command in sent_commands if command[0] != "rpush") == [
        ["hset", "k", "tea", "4"],
        ["pfadd", "k", "tea"],
        ["publish", "k", "tea"],
        ["sadd", "k", "tea"],
        ["set", "k", "tea"],
        ["zadd", "k", {"tea": 5.0}],
        ["zrem", "k", "kites"],
    ]
