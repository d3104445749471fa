"""Assign global sequence numbers to a stream in arrival order.

Order-dependent jobs need a ``seq`` that increases across the whole stream, which socket and text
file sources don't provide. Use this job to land such a source in a table that downstream jobs read
as a stream. For topics, this is needed only if several jobs must agree on the same ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from rillmark.operators.measures import aggregate, count
from rillmark.operators.running import running
from rillmark.session import cached
from rillmark.sinks import Sink
from rillmark.sinks.tables import PartialAggregateTable
from rillmark.streaming.runs import Run, StreamJob, start_stream


def start_sequencing(
    rows: DataFrame, tiebreakers: Sequence[str], sink: Sink, run: Run
) -> StreamJob:
    """Append the rows to ``sink`` with a gapless ``seq`` starting at 1.

    Within a micro-batch, rows are ordered by ``arrival_ts`` and then by the ``tiebreakers`` columns.
    """
    measures = {"seq": count()}
    state_table = PartialAggregateTable(
        rows.sparkSession, run.state_path("numbered"), [], measures
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, eager=False):
            df = batch_df.withColumn("_arrival", unix_micros("arrival_ts"))
            sequenced_df = running(
                df,
                [],
                ["_arrival", *tiebreakers],
                measures,
                carried=state_table.before(batch_id),
            )
            sink.write(sequenced_df.drop("_arrival"), batch_id)
            state_table.write(aggregate(batch_df, [], measures), batch_id)

    return start_stream(rows, process_batch, run)
