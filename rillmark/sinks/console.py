"""Sink that prints labelled output to stdout or stderr."""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, lit

from rillmark.functions.text import format_record
from rillmark.operators.user_code import map_batches


def _compress_lines(lines_df: DataFrame) -> DataFrame:
    """Compress the lines into one ``block`` per Arrow batch."""

    def compress(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": [zlib.compress(b"\n".join([*batch["line"].to_pylist(), b""]))]}
        )

    # Sorting improves compression and ensures that a retried task produces the same blocks.
    sorted_df = lines_df.select(col("line").cast("binary")).sortWithinPartitions("line")
    return map_batches(sorted_df, compress, "block binary")


@dataclass(frozen=True)
class ConsoleSink:
    """Prints each row as a line such as ``label> (a,b)``, limited to ``max_rows`` per batch if set.

    Executors cannot write to the driver's console, so they compress their lines into blocks that the
    driver fetches one size-bounded partition at a time. Line order within a batch is not guaranteed.
    """

    label: str = ""
    to_stderr: bool = False
    max_rows: int | None = None

    def lines(self, df: DataFrame) -> DataFrame:
        """Format each row for printing as a single ``line`` column."""
        prefix = f"{self.label}> " if self.label else ""
        return df.select(
            concat(lit(prefix), format_record(*map(col, df.columns))).alias("line")
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        output = sys.stderr if self.to_stderr else sys.stdout
        for text in self._shown(self.lines(df), batch_id):
            output.write(text)
        output.flush()

    def _shown(self, lines_df: DataFrame, batch_id: int) -> Iterable[str]:
        if self.max_rows is None:
            blocks = _compress_lines(lines_df).hint("rebalance").toLocalIterator()
            return (
                zlib.decompress(row.block).decode(errors="replace") for row in blocks
            )
        # A top-N query consumes the whole batch, which a stateful stream requires to commit its state.
        top = [
            f"{row.line}\n"
            for row in lines_df.orderBy(desc("line")).limit(self.max_rows + 1).collect()
        ]
        return (
            top
            if len(top) <= self.max_rows
            else [*top[:-1], f"... more rows in batch {batch_id}\n"]
        )
