"""Shared storage paths, checkpointing, and I/O for individual files whose names Spark's writers cannot control."""

from __future__ import annotations

import os
import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# File systems that expose partially written files. Object stores only publish complete objects.
_ATOMIC_RENAME_FILE_SYSTEMS = ("local", "hdfs")
_FILES_PER_TASK = 20_000

Store = Callable[[DataFrame], DataFrame]


def join_path(folder: str, *parts: str) -> str:
    return posixpath.join(str(folder), *parts)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    The setting is optional only in local mode, where every task runs on the same machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="kerbsight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    # A checkpoint inherits the planner's column constraints, which for structs can break a later union.
    # Passing the rows through a generator creates fresh column attributes.
    return rows.selectExpr("inline(array(struct(*)))").checkpoint()


def _write_and_read(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write to Parquet so that the planner has real size statistics and can prune columns.

    A plain checkpoint inherits a size estimate that compounds with every round of joins until planning stalls.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession, "table"))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a unique folder path under ``parent`` and delete the folder on exit."""
    folder = join_path(parent, f"{purpose}-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        fs, path = _hadoop_path(spark, folder)
        fs.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted on exit."""
    with temporary_folder(spark, shared_folder(spark), purpose) as folder:
        yield lambda rows: _write_and_read(rows, join_path(folder, uuid.uuid4().hex))


def file_task_count(spark: SparkSession, n_files: int) -> int:
    """Return the number of tasks to use for reading or writing ``n_files`` files."""
    return max(spark.sparkContext.defaultParallelism, n_files // _FILES_PER_TASK)


def repartition_files(rows: DataFrame, key: str, n_files: int) -> DataFrame:
    """Repartition a DataFrame with one row per file by file count, since row size does not reflect the I/O cost."""
    return rows.repartition(file_task_count(rows.sparkSession, n_files), key)


def _hadoop_path(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location`` so that tasks and Spark's readers resolve it identically."""
    fs, path = _hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _hadoop_path(spark, location)
    return fs.exists(path)


def split_uri(uri: str) -> tuple[str, str]:
    """Split a qualified URI into its file system root, such as ``file:`` or ``s3a://bucket``, and its path."""
    root = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?|", uri).group()
    return root, uri[len(root) :]


class FileEntry(NamedTuple):
    """A file or folder, named relative to the listed folder. Size and mtime are null if they need an extra call."""

    name: str
    is_file: bool
    length: int | None = None
    modified_us: int | None = None

    @classmethod
    def of(cls, name: str, info: arrow_fs.FileInfo) -> FileEntry:
        return cls(name, info.is_file, info.size, (info.mtime_ns or 0) // 1000)


def _scan_mounted(folder: str, prefix: str, recursive: bool) -> Iterator[FileEntry]:
    with os.scandir(folder) as entries:
        for entry in entries:
            yield FileEntry(prefix + entry.name, entry.is_file())
            if recursive and entry.is_dir():
                yield from _scan_mounted(
                    entry.path, f"{prefix}{entry.name}/", recursive
                )


class FileClient:
    """Reads and writes individual files by qualified URI, with one connection per file system."""

    def __init__(self) -> None:
        self._systems: dict[str, tuple[arrow_fs.FileSystem, str]] = {}
        self._draft_name = f".{uuid.uuid4().hex}.draft"

    def locate(self, uri: str) -> tuple[arrow_fs.FileSystem, str]:
        root, path = split_uri(uri)
        if root not in self._systems:
            if root in ("", "file:", "file://"):
                self._systems[root] = (arrow_fs.LocalFileSystem(), "")
            else:
                self._systems[root] = arrow_fs.FileSystem.from_uri(
                    re.sub(r"^s3[an]:", "s3:", root)
                )
        fs, prefix = self._systems[root]
        return fs, prefix.rstrip("/") + path

    def info(self, uri: str) -> arrow_fs.FileInfo:
        fs, path = self.locate(uri)
        return fs.get_file_info(path)

    def exists(self, uri: str) -> bool:
        return self.info(uri).type != arrow_fs.FileType.NotFound

    def entries(self, uri: str, recursive: bool = False) -> Iterator[FileEntry]:
        """Yield a folder's entries, or nothing if it is missing. Mounted folders are listed lazily, others eagerly."""
        fs, path = self.locate(uri)
        if fs.type_name != "local":
            file_infos = fs.get_file_info(
                arrow_fs.FileSelector(path, allow_not_found=True, recursive=recursive)
            )
            yield from (
                FileEntry.of(info.path[len(path) :].lstrip("/"), info)
                for info in file_infos
            )
        elif os.path.isdir(path):
            yield from _scan_mounted(path, "", recursive)

    def make_folder(self, uri: str) -> None:
        fs, path = self.locate(uri)
        fs.create_dir(path)

    def open(self, uri: str):
        """Open a file for reading as a seekable binary stream."""
        fs, path = self.locate(uri)
        return fs.open_input_file(path)

    def read(self, uri: str) -> bytes:
        with self.open(uri) as stream:
            return stream.read()

    def holds(self, uri: str, content: bytes) -> bool:
        return self.info(uri).size == len(content) and self.read(uri) == content

    def link(self, source: str, uri: str) -> bool:
        """Hard-link a mounted file to ``uri``. Return False if the target exists or the storage cannot link it."""
        (source_fs, source_path), (target_fs, target_path) = self.locate(
            source
        ), self.locate(uri)
        if source_fs.type_name == target_fs.type_name == "local":
            with suppress(OSError):
                os.link(source_path, target_path)
                return True
        return False

    def create(self, uri: str, content: bytes, staging: str) -> bool:
        """Atomically create a mounted file from a temp file in ``staging``. Return whether :meth:`link` succeeded.

        A hard link locks only its own folder, whereas cross-folder renames are serialized across the file system.
        """
        temp_path = f"{self.locate(staging)[1]}/{self._draft_name}"
        with open(temp_path, "xb") as stream:
            stream.write(content)
        is_linked = self.link(temp_path, uri)
        os.unlink(temp_path)
        return is_linked

    def write(self, uri: str, content: bytes, staging: str | None = None) -> None:
        """Atomically create or replace a file so that readers never see a partial write.

        If this requires a temp file and a rename, the temp file goes in ``staging`` or, by default, next to the target.
        """
        fs, path = self.locate(uri)
        write_path = path
        if fs.type_name in _ATOMIC_RENAME_FILE_SYSTEMS:
            folder = self.locate(staging)[1] if staging else posixpath.dirname(path)
            write_path = join_path(folder, f".{uuid.uuid4().hex}.draft")
        with fs.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if write_path != path:
            fs.move(write_path, path)
