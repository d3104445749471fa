"""Micro-batch processing for jobs whose results depend on row arrival order.

Spark's keyed state sends all rows for a key to one task and exposes the watermark only once per batch.
These jobs instead run the skew-resistant batch operators on each micro-batch and persist small state
tables between batches. Rows may be in any order within a batch, but the batches must be in order.
This is validated, because the results would otherwise be silently wrong.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from rillmark.functions.conditions import all_not_null
from rillmark.operators import decoding
from rillmark.operators.event_clock import with_deadline_clock
from rillmark.operators.lateness import EventWindows
from rillmark.operators.unions import union_all
from rillmark.plans.spans import Spans
from rillmark.session import cached, run_in_parallel
from rillmark.sinks import Sink
from rillmark.sinks.tables import ClusteredTable
from rillmark.sources.heartbeats import stream_heartbeats
from rillmark.storage import SharedPath
from rillmark.streaming.runs import Run, StreamJob, start_stream

# Filter state to the batch's keys once the prior row count exceeds this multiple of the batch size.
NARROW_STATE_RATIO = 4


def _max_non_null(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)


@dataclass(frozen=True)
class Progress:
    """Cumulative stream progress: valid row count, last sequence number and event clock."""

    rows: int = 0
    position: int | None = None
    clock: int | None = None

    def after(self, stats: Row) -> Progress:
        position = _max_non_null(self.position, stats.last)
        clock = _max_non_null(self.clock, stats.clock)
        return Progress(self.rows + stats.valid, position, clock)


class ProgressLog:
    """Persists stream progress as one small file per batch."""

    def __init__(self, spark: SparkSession, run: Run):
        self._folder = SharedPath(spark, run.state_path("progress"))
        self._created: list[SharedPath] = []

    def before(self, batch_id: int) -> Progress:
        return (
            Progress(**(self._folder / f"{batch_id - 1}.json").read_json())
            if batch_id
            else Progress()
        )

    def record(self, batch_id: int, progress: Progress) -> None:
        file = self._folder / f"{batch_id}.json"
        if file.create_once(
            lambda staging_path: SharedPath(file.spark, staging_path).write_json(
                asdict(progress)
            )
        ):
            self._created.append(file)
        # Retain the previous file, since this batch is replayed if the job fails before committing it.
        while len(self._created) > 2:
            self._created.pop(0).discard()


@dataclass(frozen=True)
class OrderedBatch:
    """A micro-batch's cached valid rows, with the stream progress before and after it."""

    id: int
    rows: DataFrame
    order: str
    keys: Sequence[str]
    first_time: int | None
    before: Progress
    after: Progress

    @property
    def row_count(self) -> int:
        return self.after.rows - self.before.rows

    @cached_property
    def spans(self) -> Spans:
        """The plan for splitting this batch's hot keys."""
        return Spans.measure(self.rows, self.keys, self.order, self.row_count)

    def with_clock(self, windows: EventWindows) -> DataFrame:
        """Return timestamped rows with the event clock after each row, at the precision ``windows`` requires."""
        clock_range = (
            _max_non_null(self.before.clock, self.first_time),
            self.after.clock,
        )
        return with_deadline_clock(
            self.rows,
            windows.time,
            windows.step_ms,
            windows.deadlines_ms,
            order=self.order,
            clock_range=clock_range,
        )

    def relevant(self, state_table: ClusteredTable) -> DataFrame | None:
        """Load prior state for the batch's keys, or all state if it can't be much larger than the batch."""
        if self.before.rows <= NARROW_STATE_RATIO * self.row_count:
            return state_table.before(self.id)
        return state_table.matching(self.rows, self.id)

    def write(self, *outputs: tuple[Sink, DataFrame]) -> None:
        """Write the DataFrames to their sinks in parallel."""
        run_in_parallel(
            self.rows.sparkSession,
            *[partial(sink.write, rows, self.id) for sink, rows in outputs],
        )


@contextmanager
def _assign_sequence_numbers(
    rows: DataFrame, order: str, last: int | None
) -> Iterator[DataFrame]:
    """Replace a struct ``order`` with sequence numbers following ``last``. Each task numbers one range partition."""
    if not isinstance(rows.schema[order].dataType, StructType):
        yield rows
        return
    sorted_df = rows.repartitionByRange(order).sortWithinPartitions(
        order, *rows.drop(order).columns
    )
    index_cols = {
        "_range": spark_partition_id(),
        "_index": monotonically_increasing_id() % 2**33,
    }
    with cached(
        sorted_df.withColumnRenamed(order, decoding.ORIGIN).withColumns(index_cols),
        eager=False,
    ) as indexed_df:
        row_counts = Counter(dict(indexed_df.groupBy("_range").count().collect()))
        offsets = accumulate(
            (row_counts[i] for i in range(max(row_counts, default=0))),
            initial=(last or 0) + 1,
        )
        seq = lit(list(offsets))[col("_range")] + col("_index")
        yield indexed_df.withColumn(
            order, when(all_not_null(decoding.ORIGIN), seq)
        ).drop(*index_cols)


def start_ordered(
    rows: DataFrame,
    process_batch: Callable[[OrderedBatch], None],
    run: Run,
    *,
    order: str = "seq",
    keys: Sequence[str] = (),
    time: str | None = None,
    rejects: Sink | None = None,
    mode: str = "append",
    check_order: bool = True,
    close: Callable[[int], None] | None = None,
) -> StreamJob:
    """Call ``process_batch`` for each micro-batch of a stream ordered by the increasing integer column ``order``.

    ``keys`` are the columns checked for hot keys, and ``time`` is the millisecond column that
    advances the event clock. If the rows have a decoder's verdict column, ``process_batch`` receives
    the accepted rows and the rest go to ``rejects``.

    Partitioned topics have no global sequence column. For them, ``order`` is the struct built by
    ``topics.with_arrival_order``: it is used to number each batch's rows and is preserved as ``origin``.
    """
    spark = rows.sparkSession
    has_verdict = decoding.VERDICT in rows.columns
    progress_log = ProgressLog(spark, run)
    is_valid = (
        col(decoding.VERDICT) == decoding.OK if has_verdict else all_not_null(order)
    )
    event_time = col(time) if time else lit(None).cast("bigint")
    stats_exprs = [
        count(order).alias("rows"),
        count_if(is_valid).alias("valid"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
        min_by(event_time, when(event_time.isNotNull(), col(order))).alias(
            "first_time"
        ),
        F.max(event_time).alias("clock"),
    ]
    if time and run.clock_lag_ms is not None:
        # Heartbeats have an event time but no sequence number, so they advance the clock without counting as rows.
        rows = union_all(
            rows,
            stream_heartbeats(spark).withColumn(
                time, unix_millis(current_timestamp()) - run.clock_lag_ms
            ),
        )

    def write_batch(input_df: DataFrame, batch_id: int) -> None:
        before = progress_log.before(batch_id)
        with cached(input_df, eager=False), _assign_sequence_numbers(
            input_df, order, before.position
        ) as batch_df:
            stats = batch_df.agg(*stats_exprs).first()
            if (
                check_order
                and stats.rows
                and before.position is not None
                and stats.first < before.position
            ):
                raise ValueError(
                    f"{order} {stats.first} arrived after {before.position}: the input is out of order"
                )
            valid_df = (
                decoding.get_accepted_rows(batch_df)
                if has_verdict
                else batch_df.where(is_valid)
            )
            batch = OrderedBatch(
                batch_id,
                valid_df,
                order,
                keys,
                stats.first_time,
                before,
                before.after(stats),
            )
            actions = [partial(process_batch, batch)]
            if rejects and stats.valid < stats.rows:
                actions.append(
                    partial(
                        rejects.write, decoding.get_rejected_rows(batch_df), batch_id
                    )
                )
            run_in_parallel(batch_df.sparkSession, *actions)
        progress_log.record(batch_id, batch.after)

    return start_stream(rows, write_batch, run, mode=mode, close=close)
