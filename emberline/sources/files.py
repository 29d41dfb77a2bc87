"""Path operations for any file system Spark supports: HDFS, an object store or a shared mount."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer option that skips the `_SUCCESS` marker, for output whose completion is tracked elsewhere.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


class Location:
    """A file or folder, accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    @property
    def url(self) -> str:
        """The percent-encoded absolute path, as Spark reports it in `_metadata.file_path`."""
        return self._hadoop("fs.Path")(self.uri).toUri().toString()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, for use with Spark's readers."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> datetime:
        """Return the last modification time as a naive datetime in the local time zone."""
        millis = self._system.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(millis / 1000)

    def children(self) -> list[Location]:
        """List the folder's entries, sorted by name, excluding hidden ones (`_x` and `.x`)."""
        if not self.exists():
            raise FileNotFoundError(f"{self} does not exist")
        names = sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def files(self) -> list[Location]:
        """List this file, or all non-hidden files under this folder recursively, in path order."""
        if not self.exists():
            raise FileNotFoundError(f"{self} does not exist")
        if self.is_file():
            return [self]
        return [file for child in self.children() for file in child.files()]

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def lines(self) -> Iterator[Iterator[bytes]]:
        """Iterate over the decompressed lines, fetched one at a time. Meant for the first few."""
        codec_factory = self._hadoop("io.compress.CompressionCodecFactory")(
            self._system.getConf()
        )
        codec = codec_factory.getCodec(self._path)
        line = self._hadoop("io.Text")()
        stream = self._system.open(self._path)
        decompressed = codec.createInputStream(stream) if codec else stream
        with closing(self._hadoop("util.LineReader")(decompressed, b"\n")) as reader:
            yield iter(
                lambda: bytes(line.copyBytes()) if reader.readLine(line) else None, None
            )

    def create_text(self, text: str) -> None:
        """Atomically create a small text file.

        Raises `FileExistsError` if the path exists. This can detect a concurrent writer but does
        not guarantee mutual exclusion, because only HDFS rejects the rename itself.
        """
        temp_path = self._draft(text, [])
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another job")

    def write_joined(self, header: str, parts: Iterable[Location]) -> None:
        """Overwrite the file with `header` followed by `parts`. A crash keeps the old file."""
        temp_path = self._draft(header, parts)
        if not self._system.rename(temp_path, self._path):
            # HDFS and object stores need the OVERWRITE option to rename onto an existing file.
            rename_enum = self._hadoop("fs.Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context_class = self._hadoop("fs.FileContext")
            context = context_class.getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            context.rename(temp_path, self._path, options)

    def _draft(self, header: str, parts: Iterable[Location]):
        """Write a hidden temporary file in the same folder and return its Hadoop path."""
        temp_path = self._hadoop("fs.Path")(self._path.getParent(), f"_{uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as target:
            target.write(header.encode())
            for part in parts:
                with closing(part._system.open(part._path)) as source:
                    source.transferTo(target)
        return temp_path

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    @cached_property
    def _path(self):
        return self._hadoop("fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Location):
    """A uniquely named folder created by this run. No other kind of folder is ever deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
