"""Folders on any Hadoop-compatible filesystem."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Schema = StructType | str

# By default, Spark's file source skips files that are a week older than the newest one it has seen.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "100000d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_logger = logging.getLogger(__name__)


class Folder:
    """A path that holds Parquet files, small JSON metadata files or subfolders.

    Existing data is never overwritten. Content is committed atomically by renaming a temp folder.
    """

    def __init__(self, spark: SparkSession, path: Folder | str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str | int) -> Folder:
        """Return a child path. Integers are zero-padded so that children sort numerically."""
        child = f"{name:012d}" if isinstance(name, int) else name
        return Folder(self.spark, f"{self.path}/{child}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._fs.exists(self._jpath)

    def is_file(self) -> bool:
        return self._fs.isFile(self._jpath)

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._fs.create(self._jpath, False).close()

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._fs.getContentSummary(self._jpath).getLength()

    def modified_millis(self) -> int:
        return self._fs.getFileStatus(self._jpath).getModificationTime()

    def numbers(self) -> list[int]:
        """Return the numeric child names in ascending order."""
        names = (path.rpartition("/")[2] for path in self.in_all().matches())
        return sorted(int(name) for name in names if name.isdigit())

    def last_in_row(self) -> int:
        """Return the last index among children numbered 0, 1, 2, ..., or -1 if there are none.

        Uses exponential search to avoid listing the folder.
        """
        low, high = -1, 0
        while (self / high).exists():
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if (self / mid).exists() else (low, mid)
        return low

    def edition(self, version: str) -> Folder:
        """Return the last numbered child if it matches ``version``, or create the next one."""
        last_index = self.last_in_row()
        if last_index < 0 or (self / last_index).read_note("value") != version:
            last_index += 1
            (self / last_index).note_once(lambda: version)
            if last_index:
                _logger.warning(
                    "Once complete, %s supersedes the folders before it",
                    self / last_index,
                )
        return self / last_index

    def in_all(self, name: str = "") -> Folder:
        """Return a glob for all current and future numbered children, or for a subpath of each."""
        return self / "[0-9]*" / name

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        statuses = self._fs.globStatus(self._jpath)
        if not statuses:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to avoid a Py4J call per array element.
        return (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def stream(self, schema: Schema, **options: Any) -> DataFrame:
        """Stream the Parquet files at this path. Files added later arrive in new micro-batches."""
        reader = self.spark.readStream.schema(schema).options(
            **_NO_FILE_AGE_LIMIT_OPTIONS, **options
        )
        return reader.parquet(self._stream_path())

    def file_stream(self, **options: Any) -> DataFrame:
        """Like :meth:`stream`, but return only each file's ``path`` without opening the file."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True, **_NO_FILE_AGE_LIMIT_OPTIONS, **options
        )
        return reader.load(self._stream_path()).select("path")

    def read_files(
        self, schema: Schema, paths: Sequence[str], **options: Any
    ) -> DataFrame:
        """Read specific files under this folder, given their paths from :meth:`file_stream`."""
        if not self.is_file() and self.exists():
            options = {"basePath": self.path, **options}
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        return read_parquet(self.spark, schema, escaped_paths, **options)

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read the Parquet files in this folder."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` to this folder, which must not exist yet, and read it back."""
        df.write.parquet(self.path, partitionBy=partition_by)
        return self.read(df.schema)

    def write_once(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Read this folder, first writing the result of ``build_df`` if it does not exist."""
        if self.exists():
            return self.read()
        with self.draft() as temp_folder:
            schema = temp_folder.write(build_df()).schema
        return self.read(schema)

    def read_note(self, name: str) -> Any:
        """Read the JSON metadata written by :meth:`write_note`."""
        stream = self._fs.open((self / f"_{name}.json")._jpath)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, value: Any) -> None:
        """Write a small JSON metadata file, underscore-prefixed so that Spark's readers skip it."""
        stream = self._fs.create((self / f"_{name}.json")._jpath, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def note_once(self, build_value: Callable[[], Any]) -> Any:
        """Read this folder's JSON metadata value, initializing it if the folder does not exist."""
        if not self.exists():
            with self.draft() as temp_folder:
                temp_folder.write_note("value", build_value())
        return self.read_note("value")

    @contextmanager
    def draft(self) -> Iterator[TempFolder]:
        """Yield a hidden sibling folder and atomically rename it to this path on success.

        Raises ``FileExistsError`` if a concurrent writer has created this folder.
        """
        temp_folder = TempFolder(
            Folder(self.spark, self._jpath.getParent().toString()), "_draft"
        )
        try:
            yield temp_folder
            temp_folder.move_to(self)
        except BaseException:
            temp_folder.discard()
            raise

    def _stream_path(self) -> str:
        """Return the path for Spark's file source, which accepts a single file only as a glob."""
        parent, slash, name = self.path.rpartition("/")
        return f"{parent}{slash}{{{name}}}" if self.is_file() else self.path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @property
    def _jpath(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._jpath.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )


class TempFolder(Folder):
    """A folder with a unique random name. The library never deletes any other kind of folder."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not exist."""
        renamed = not target.exists() and self._fs.rename(self._jpath, target._jpath)
        # If the target was created concurrently, the rename moves this folder inside it instead.
        nested_folder = target / self.path.rpartition("/")[2]
        if nested_folder.exists():
            self.path, renamed = nested_folder.path, False
        if not renamed:
            error_cls = FileExistsError if target.exists() else OSError
            raise error_cls(f"Could not make {target}")
        self.path = target.path

    def discard(self, child: str | None = None) -> None:
        """Recursively delete this folder, or only ``child`` if given."""
        self._fs.delete((self / child if child else self)._jpath, True)

    def discard_at_exit(self) -> None:
        self._fs.deleteOnExit(self._jpath)


def read_parquet(
    spark: SparkSession, schema: Schema, paths: Sequence[Folder | str], **options: Any
) -> DataFrame:
    """Read Parquet from ``paths``, returning an empty DataFrame if no paths are given."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*map(str, paths))
