"""Read hidden text files, whose names begin with an underscore or a dot.

Spark's file readers silently skip these files, so tasks read them through Arrow's filesystem API.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from rillmark.storage import SharedPath

LINE_SCHEMA = "file_name string, raw_line string"
LINES_PER_BATCH = 10_000

# Spark does read partition-style names (containing "=") and folders named like Parquet summary files.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(?:^|/)(?:\.|_(?!(?:common_)?metadata[^/]*/)[^=/]*(?:/|$))"
)
# Marker files, checksums and uncommitted output written by Spark, Hadoop and this library.
_INTERNAL_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|_draft(?:-[0-9a-f]{16})?|\..*\.crc|.*\._COPYING_"
)


def read_hidden_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """Read lines from the hidden files at or under ``path``. Return None if there are no hidden files."""
    root = SharedPath(spark, path)
    if root.is_file():
        uris = [root.uri] if _is_hidden(root.name) else []
    else:
        uris = [
            f"{root.uri}/{name}" for name in root.hidden_files() if _is_hidden(name)
        ]

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            lines
            for batch in batches
            for uri in batch["uri"].to_pylist()
            for lines in _read_file(uri)
        )

    if not uris:
        return None
    return (
        spark.createDataFrame(pa.table({"uri": uris}))
        .repartition(len(uris))
        .mapInArrow(read_files, LINE_SCHEMA)
    )


def stream_hidden_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from a folder's hidden files, including files moved into it later."""
    spark.dataSource.register(HiddenTextDataSource)
    return spark.readStream.format(HiddenTextDataSource.name()).load(
        SharedPath(spark, folder).uri
    )


class HiddenTextDataSource(DataSource):
    def schema(self) -> str:
        return LINE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _HiddenTextReader(self.options["path"])


class _HiddenTextReader(DataSourceStreamReader):
    """A stream reader whose offset is the list of discovered hidden files."""

    def __init__(self, folder: str):
        self._folder = folder

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        filesystem, root = _resolve_filesystem(self._folder)
        entries = filesystem.get_file_info(
            fs.FileSelector(root, allow_not_found=True, recursive=True)
        )
        relative_paths = (
            entry.path.removeprefix(f"{root}/") for entry in entries if entry.is_file
        )
        return {"files": sorted(filter(_is_hidden, relative_paths))}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [
            InputPartition(name) for name in sorted({*end["files"]} - {*start["files"]})
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _read_file(f"{self._folder}/{partition.value}")


def _is_hidden(relative_path: str) -> bool:
    is_internal = any(map(_INTERNAL_FILE_PATTERN.fullmatch, relative_path.split("/")))
    return bool(_HIDDEN_PATH_PATTERN.search(relative_path)) and not is_internal


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI.

    Hadoop paths are not percent-encoded, so only the scheme and host are parsed as a URI.
    """
    origin, path = re.fullmatch(r"(\w+:(?://[^/]*)?)(/.*)", uri, re.DOTALL).groups()
    filesystem, root = fs.FileSystem.from_uri(f"{origin.replace('s3a:', 's3:')}/")
    return filesystem, root.rstrip("/") + path


def _read_file(uri: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(uri)
    with io.TextIOWrapper(
        filesystem.open_input_stream(path), "utf-8-sig", "replace"
    ) as file:
        while lines := [
            line.removesuffix("\n") for line in islice(file, LINES_PER_BATCH)
        ]:
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(PurePosixPath(path).name, len(lines)),
                    "raw_line": lines,
                }
            )
