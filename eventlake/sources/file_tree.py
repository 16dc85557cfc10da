"""Distributed listing and reading of directories that contain very many files.

Spark's built-in readers keep every file's status on the driver and plan a task for every few small files.
"""

import functools
import itertools
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from eventlake.session import materialize, create_small_dataframe
from eventlake.sources.files import Folder

FILES_PER_TASK = 10_000
_FOLDERS_PER_TASK = 1_000
_NAMES_PER_BATCH = 10_000
_CONTENT_BYTES_PER_BATCH = 8 << 20

# Names that Spark's readers skip: hidden files, marker files, in-progress copies and invalid Unicode.
_IGNORED_NAME = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z|[\ud800-\udfff]")
_FILE_SCHEMA = pa.schema(
    {"key": pa.string(), "stored_at": pa.timestamp("us", "UTC"), "content": pa.binary()}
)


@dataclass(frozen=True)
class FileTree:
    """A directory tree accessible through PyArrow. A ``key`` is a path relative to its root."""

    file_system: fs.FileSystem
    root: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "FileTree | None":
        """Open ``path`` as Spark resolves it. Return ``None`` if it isn't a directory or PyArrow can't access it."""
        try:
            file_system, root = fs.FileSystem.from_uri(Folder(spark, path).uri())
            is_folder = file_system.get_file_info(root).type == fs.FileType.Directory
        except (pa.ArrowException, OSError, ImportError, ValueError):
            return None
        return cls(file_system, root.rstrip("/")) if is_folder else None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read every file as ``key, stored_at, content``. Only keys are shuffled; contents are read afterwards."""
        keys = self._list(spark)
        repartitioned_keys = _repartition_keys(keys, keys.count(), FILES_PER_TASK)
        return repartitioned_keys.mapInArrow(
            self._read_files, "key string, stored_at timestamp, content binary"
        )

    def _list(self, spark: SparkSession) -> DataFrame:
        """List all file keys breadth-first, processing the directories of each level in parallel."""
        folders = create_small_dataframe(spark, [("",)], "key string")
        keys_by_level = []
        while True:
            entries = materialize(
                folders.mapInArrow(self._list_folders, "key string, is_folder boolean")
            )
            keys_by_level.append(entries.where("NOT is_folder").select("key"))
            subfolders = entries.where("is_folder").select("key")
            if not (count := subfolders.count()):
                return functools.reduce(DataFrame.union, keys_by_level)
            folders = _repartition_keys(subfolders, count, _FOLDERS_PER_TASK)

    def _list_folders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            {
                "key": f"{folder}{name}/" if is_folder else f"{folder}{name}",
                "is_folder": is_folder,
            }
            for batch in batches
            for folder in batch["key"].to_pylist()
            for name, is_folder in self._entries(f"{self.root}/{folder}")
            if not _IGNORED_NAME.search(name)
        )
        while chunk := list(itertools.islice(entries, _NAMES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    def _entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_folder)`` for each entry in a directory."""
        if isinstance(self.file_system, fs.LocalFileSystem):
            # PyArrow would stat every file and hold all the results in memory.
            with os.scandir(folder) as entries:
                yield from (
                    (entry.name, entry.is_dir())
                    for entry in entries
                    if entry.is_file() or entry.is_dir()
                )
        else:
            for info in self.file_system.get_file_info(fs.FileSelector(folder)):
                yield info.base_name, info.type == fs.FileType.Directory

    def _read_files(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, buffered_bytes = [], 0
            for row_number, key in enumerate(batch["key"].to_pylist(), 1):
                files.append(self._read_file(key))
                buffered_bytes += len(files[-1]["content"])
                if (
                    buffered_bytes >= _CONTENT_BYTES_PER_BATCH
                    or row_number == batch.num_rows
                ):
                    yield pa.RecordBatch.from_pylist(files, _FILE_SCHEMA)
                    files, buffered_bytes = [], 0

    def _read_file(self, key: str) -> dict:
        path = f"{self.root}/{key}"
        with self.file_system.open_input_file(path) as file:
            return {
                "key": key,
                "stored_at": self.file_system.get_file_info(path).mtime,
                "content": file.read(),
            }


def task_count(spark: SparkSession, count: int, max_per_task: int) -> int:
    """Return the number of tasks that spreads ``count`` paths over all cores, with at most ``max_per_task`` each."""
    return max(
        1,
        min(count, spark.sparkContext.defaultParallelism),
        math.ceil(count / max_per_task),
    )


def _repartition_keys(keys: DataFrame, count: int, max_per_task: int) -> DataFrame:
    return keys.repartition(task_count(keys.sparkSession, count, max_per_task))
