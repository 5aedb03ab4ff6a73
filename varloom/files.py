"""File utilities built on the Hadoop FileSystem API, to support any file system Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import SparkSession

from varloom.errors import InputError

# Number of concurrent requests for multi-file operations, which are I/O-bound.
REQUEST_THREADS = 8


class FileStatus(NamedTuple):
    """Metadata for a file or directory."""

    is_file: bool
    size: int
    modified: int


class FileSystemClient:
    """Client for directory listings and small text files on a Spark session's file systems."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_type = self._java("hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _java(self, class_name: str):
        return getattr(self._jvm, f"org.apache.{class_name}")

    def _locate(self, path: str):
        hadoop_path = self._path_type(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require(self, path: str) -> str:
        """Return the path of an input, or stop if it does not exist."""
        if not self.exists(path):
            raise InputError(f"the input {path} does not exist")
        return str(path)

    def describe(self, path: str) -> FileStatus:
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        return FileStatus(
            status.isFile(), status.getLen(), status.getModificationTime()
        )

    def names(self, directory: str) -> list[str]:
        """The sorted names of what ``folder`` holds; none if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def walk(
        self, paths: Sequence[str], should_skip: Callable[[str], object]
    ) -> list[str]:
        """Recursively list qualified file paths in ``paths``, pruning names that match ``should_skip``."""

        def list_entries(directory: str) -> list[tuple[str, bool]]:
            fs, hadoop_path = self._locate(directory)
            return [
                (s.getPath().toString(), s.isFile()) for s in fs.listStatus(hadoop_path)
            ]

        file_paths, pending_paths = [], paths
        with ThreadPoolExecutor(REQUEST_THREADS) as pool:
            while pending_paths:
                entries = (
                    entry
                    for listing in pool.map(list_entries, pending_paths)
                    for entry in listing
                )
                included_entries = [
                    entry
                    for entry in entries
                    if not should_skip(entry[0].rpartition("/")[2])
                ]
                file_paths += [path for path, is_file in included_entries if is_file]
                pending_paths = [
                    path for path, is_file in included_entries if not is_file
                ]
        return sorted(set(file_paths))

    def sizes(self, directory: str) -> dict[str, int]:
        """The bytes at or below each entry of ``folder``; none if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return {}
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(fs.listStatus(hadoop_path))

        def get_entry_size(index: int) -> tuple[str, int]:
            path = paths[index]
            return path.getName(), fs.getContentSummary(path).getLength()

        with ThreadPoolExecutor(REQUEST_THREADS) as pool:
            return dict(pool.map(get_entry_size, range(len(paths))))

    def total_bytes(self, path: str) -> int | None:
        """The bytes at or below ``path``; None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else None
        )

    def parquet_layout(self, path: str) -> str:
        """Read the schema string from the footer of a Parquet file, or the first one in a directory."""
        fs, hadoop_path = self._locate(self.require(path))
        for status in fs.listStatus(hadoop_path):
            entry = status.getPath()
            if entry.getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                return self.parquet_layout(entry.toString())
            reader = self._java("parquet.hadoop.ParquetFileReader")
            footer = reader.readFooter(self._settings, entry)
            return footer.getFileMetaData().getSchema().toString()
        raise InputError(f"the input {path} holds no data file")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_lines(self, paths: Sequence[str]) -> list[str | None]:
        """Read the first non-empty line of each text file, plain or compressed."""
        codec_factory = self._java("hadoop.io.compress.CompressionCodecFactory")(
            self._settings
        )
        buffered_reader_cls = self._jvm.java.io.BufferedReader
        stream_reader_cls = self._jvm.java.io.InputStreamReader

        def read_first_line(path: str) -> str | None:
            fs, hadoop_path = self._locate(path)
            stream = fs.open(hadoop_path)
            codec = codec_factory.getCodec(hadoop_path)
            reader = buffered_reader_cls(
                stream_reader_cls(
                    codec.createInputStream(stream) if codec else stream, "UTF-8"
                )
            )
            try:
                return next(filter(None, iter(reader.readLine, None)), None)
            finally:
                reader.close()

        with ThreadPoolExecutor(REQUEST_THREADS) as pool:
            return list(pool.map(read_first_line, paths))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(
            self._path_type(source), target_path
        ):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        copy = self._java("hadoop.fs.FileUtil").copy
        copy(*self._locate(source), *self._locate(target), False, False, self._settings)

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file atomically, so that readers never see partial content."""
        fs, target_path = self._locate(path)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, target_path):
            raise OSError(f"could not publish {path}")

    def make_scratch_folder(self, path: str) -> Callable[[], None]:
        """Create a new directory that is deleted on exit, and return a callback to delete it sooner."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

        return cleanup


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))
