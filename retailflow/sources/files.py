"""File operations via the Hadoop FileSystem API, for any storage that Spark supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from itertools import compress
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

MAX_PARALLEL_CALLS = 8
_VALUE_SEPARATOR = "/\0/"
_STATUS_GETTERS = ("getPath", "isFile", "getLen", "getModificationTime")


class FileEntry(NamedTuple):
    """Metadata for a file in a folder. `name` is its path relative to that folder."""

    name: str
    size: int
    modified: int


class FileSystemClient:
    """A minimal Hadoop FileSystem wrapper that never overwrites existing files."""

    def __init__(self, spark: SparkSession) -> None:
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def existing(self, paths: Collection[str]) -> list[str]:
        """Return the paths that exist, checking them concurrently."""
        with ThreadPoolExecutor(MAX_PARALLEL_CALLS) as pool:
            return list(compress(paths, pool.map(self.exists, paths)))

    def describe_all(self, paths: Collection[str]) -> list[FileEntry | None]:
        """Return each file's name, size and modification time, or None if it is missing."""

        def get_file_entry(path: str) -> FileEntry | None:
            fs, hadoop_path = self._resolve(path)
            if not fs.exists(hadoop_path):
                return None
            status = fs.getFileStatus(hadoop_path)
            name = posixpath.basename(path)
            return FileEntry(name, status.getLen(), status.getModificationTime())

        with ThreadPoolExecutor(MAX_PARALLEL_CALLS) as pool:
            return list(pool.map(get_file_entry, paths))

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path) and not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {path}")

    def list_files(self, folder: str, recursive: bool = False) -> Iterator[FileEntry]:
        """Yield the files in `folder`, or nothing if it does not exist."""
        for path, is_file, size, modified in self._children(folder, *_STATUS_GETTERS):
            name = posixpath.basename(path)
            if is_file == "true":
                yield FileEntry(name, int(size), int(modified))
            elif recursive:
                for entry in self.list_files(f"{folder}/{name}", recursive=True):
                    yield entry._replace(name=f"{name}/{entry.name}")

    def list_names(self, folder: str) -> list[str]:
        """Return the names of the files and folders directly in `folder`."""
        return [
            posixpath.basename(path) for (path,) in self._children(folder, "getPath")
        ]

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder within one file system. The destination must not exist."""
        self.make_folder(posixpath.dirname(destination))
        self._rename(source, destination)

    def move_all(self, destinations: Mapping[str, str]) -> None:
        """Move files concurrently, since each rename blocks on storage I/O."""
        for folder in {posixpath.dirname(path) for path in destinations.values()}:
            self.make_folder(folder)
        with ThreadPoolExecutor(MAX_PARALLEL_CALLS) as pool:
            list(pool.map(self._rename, destinations, destinations.values()))

    def remove_scratch(self, folder: str) -> None:
        """Recursively delete a scratch folder. It must have been created by the current job."""
        fs, hadoop_path = self._resolve(folder)
        fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first `limit` bytes of a file of any size."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_draft_{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def qualified(self, path: str) -> str:
        """Return `path` qualified with its scheme and authority, for comparing locations."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    @cached_property
    def _getters(self) -> dict[str, Any]:
        """FileStatus getters wrapped as Scala functions, to map over a listing in the JVM."""
        get_method = self._jvm.Class.forName(
            "org.apache.hadoop.fs.FileStatus"
        ).getMethod
        as_function = (
            self._jvm.org.apache.commons.lang3.function.MethodInvokers.asFunction
        )
        to_scala = self._jvm.scala.jdk.javaapi.FunctionConverters.asScalaFromFunction
        return {
            name: to_scala(as_function(get_method(name, None)))
            for name in _STATUS_GETTERS
        }

    def _rename(self, source: str, destination: str) -> None:
        fs, destination_path = self._resolve(destination, source)
        if fs.exists(destination_path):
            raise FileExistsError(destination)
        if not fs.rename(self._path(source), destination_path):
            raise OSError(f"cannot move {source} to {destination}")

    def _children(self, folder: str, *getters: str) -> list[tuple[str, ...]]:
        """Return the requested FileStatus values as strings for each entry in `folder`.

        Each getter's values are joined in the JVM, because one Py4J call per entry is slow.
        """
        fs, hadoop_path = self._resolve(folder)
        if not (
            fs.exists(hadoop_path) and (status_array := fs.listStatus(hadoop_path))
        ):
            return []
        statuses = self._jvm.scala.Predef.genericWrapArray(status_array)
        joined = (
            statuses.map(self._getters[name]).mkString(_VALUE_SEPARATOR)
            for name in getters
        )
        return list(
            zip(*(values.split(_VALUE_SEPARATOR) for values in joined), strict=True)
        )

    def _resolve(self, path: str, other_path: str = "") -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        # Hadoop's checksummed local file system cannot handle colons in file names.
        basenames = posixpath.basename(path) + posixpath.basename(other_path)
        if ":" in basenames and fs.getScheme() == "file":
            fs = fs.getRawFileSystem()
        return fs, hadoop_path
