"""Shared storage access through the Hadoop FileSystem API, which supports any URI scheme Spark can read."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rillmark.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class SharedPath:
    """A file or directory accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_in_this_run = False

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def new_child(self, prefix: str) -> SharedPath:
        """Return a new, unique path in this directory."""
        child = self / f"{prefix}-{uuid.uuid4().hex[:16]}"
        child._made_in_this_run = True
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[str]:
        """List the names of non-hidden direct children. Return an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_files(self) -> list[str]:
        """Recursively list the relative paths of files that are hidden or inside a hidden subdirectory."""
        relative_paths = set()
        dir_glob = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        while len(
            self._fs.globStatus(SharedPath(self.spark, f"{dir_glob}/*")._path) or ()
        ):
            for hidden_status in self._fs.globStatus(
                SharedPath(self.spark, f"{dir_glob}/[._]*")._path
            ):
                files = self._fs.listFiles(hidden_status.getPath(), True)
                while files.hasNext():
                    relative_paths.add(
                        files.next().getPath().toString().removeprefix(f"{self.uri}/")
                    )
            dir_glob += "/*"
        return sorted(relative_paths)

    def move_to(self, target: SharedPath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create or replace a small file, so readers never see a partial write."""
        staging_path = self.parent.new_child("_draft")
        stream = self._fs.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(staging_path._path, self._path):
            self._replace_with(staging_path)

    def read_json(self) -> dict:
        return json.loads(self.read_text())

    def write_json(self, content: dict) -> None:
        self.write_text(json.dumps(content))

    def create_once(self, write_fn: Callable[[str], object]) -> bool:
        """Call ``write_fn`` on a hidden staging path, then move the output here unless this path exists.

        Creation is atomic and idempotent. ``write_fn`` runs even if the path exists, because a
        stateful stream commits its state only when its batch is consumed.
        Returns whether this call created the path.
        """
        staging_path = self.parent.new_child("_draft")
        try:
            write_fn(staging_path.path)
            if self.exists():
                return False
            staging_path.move_to(self)
            self._made_in_this_run = True
            return True
        finally:
            staging_path.discard()

    def discard(self) -> None:
        """Delete a path created by ``new_child`` or ``create_once``. Raise ``PermissionError`` for any other."""
        if not self._made_in_this_run:
            raise PermissionError(f"{self} wasn't made in this run")
        self._fs.delete(self._path, True)

    def _replace_with(self, staging_path: SharedPath) -> None:
        """Rename with overwrite, for file systems such as HDFS where a plain rename fails if the target exists."""
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(staging_path._path, self._path, options)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


def work_root(spark: SparkSession) -> SharedPath:
    """Return the library's working directory under the shared checkpoint directory, required outside local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillmark-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, f"{root.rstrip('/')}/rillmark")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared working directory."""
    return work_root(spark).new_child(prefix).path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    path = new_work_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
