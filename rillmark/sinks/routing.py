"""Route output to multiple sinks while reading the input only once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rillmark.session import cached, run_in_parallel
from rillmark.sinks import Sink


class FanOutSink:
    """Writes each batch to every sink, caching it so that it is computed only once."""

    def __init__(self, *sinks: Sink):
        self.sinks = sinks

    def write(self, df: DataFrame, batch_id: int) -> None:
        with cached(df):
            run_in_parallel(
                df.sparkSession,
                *[partial(sink.write, df, batch_id) for sink in self.sinks],
            )


class TransformSink:
    """Applies a transformation to each batch before writing it to another sink."""

    def __init__(self, transform: Callable[[DataFrame], DataFrame], sink: Sink):
        self.shape, self.sink = transform, sink

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.sink.write(self.shape(df), batch_id)


def select_columns_sink(columns: Sequence[str], sink: Sink) -> Sink:
    """Return a sink that writes only ``columns``, given as names or SQL expressions."""
    return TransformSink(lambda df: df.selectExpr(*columns), sink)


def side_output_sink(tag_col: str, outputs: Mapping[str, Sink]) -> Sink:
    """Return a sink that routes each row to the output named in ``tag_col``, dropping unmatched rows."""

    def make_tag_filter(name: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.where(col(tag_col) == name)

    return FanOutSink(
        *[TransformSink(make_tag_filter(name), sink) for name, sink in outputs.items()]
    )
