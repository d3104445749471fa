from __future__ import annotations

import pytest

from rillmark.cli import main
from rillmark.jobs.orders import reviews
from rillmark.jobs.sales import sql as sales_sql
from rillmark.jobs.words import totals
from rillmark.sources.topics import read_topics
from tests.comparing import assert_matches_sql
from tests.streams import multiset, collect_multiset


def run_cli(rig, command, source, *options):
    main(
        [
            command,
            "--source",
            source,
            "--output",
            rig.folder,
            "--checkpoint",
            rig.path(command),
            *options,
        ]
    )


def test_sequence_output_is_valid_source_for_downstream_job(spark, rig):
    for name, text in (("1.txt", "b\na\n"), ("2.txt", "a\n")):
        (rig.inbox / name).write_text(text)
        run_cli(rig, "sequence", f"text:{rig.inbox}")
        run_cli(rig, "word-totals", rig.path("rows"))
    assert collect_multiset(
        spark.read.parquet(rig.path("rows")).select("seq", "raw_line")
    ) == multiset((1, "a"), (2, "b"), (3, "a"))
    assert collect_multiset(
        rig.keyed_table("totals", totals.TOTALS_SCHEMA, ["word"]).read()
    ) == multiset(("a", 2), ("b", 1))


def test_word_count_prints_output_path(spark, tmp_path, capsys):
    (tmp_path / "text.txt").write_text("a a\n")
    main(["word-count", "--source", str(tmp_path / "text.txt")])
    assert collect_multiset(
        spark.read.text(capsys.readouterr().out.strip())
    ) == multiset(("(a,2)",))


def test_report_can_be_shown_saved_or_explained(spark, odd_tables, tmp_path, capsys):
    report_args = ["report", "sales.daily.sales_day_report", "--tables", odd_tables]
    for options in ([], ["--plan"], ["--output", str(tmp_path / "saved")]):
        main([*report_args, *options])
    stdout = capsys.readouterr().out
    assert "2025-11-11 total=" in stdout and "shuffles=2" in stdout
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "saved")), odd_tables, sales_sql.DAY_REPORTS
    )
