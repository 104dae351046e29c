"""Distributed listing and reading of directory trees of small files.

Spark's built-in file sources list a tree in one process, and skip empty files and names that start
with ``_`` or ``.``. This module lists each level of the tree in one stage on the executors, using
Arrow file systems.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.functions.expressions import create_local_df
from wordtide.runtime import materialize, register_pickle_by_value, shuffle_partitions
from wordtide.sources import files

register_pickle_by_value(__name__)

_ENTRY_SCHEMA = "file_path string, is_folder boolean"
_MAX_BATCH_BYTES = 16 << 20
_PATHS_PER_BATCH = 10_000


def read_directory_tree(spark: SparkSession, folder: str, ending: str) -> DataFrame:
    """Return ``(file_path, file_bytes)`` for files with suffix ``ending``, using relative paths."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"No folder {folder}")
    uri = quote(
        re.sub("^s3[an]:", "s3:", files.qualify_path(spark, folder)), safe="/:@"
    )
    num_partitions = shuffle_partitions(spark)
    pending_dirs = create_local_df(spark, [("", True)], _ENTRY_SCHEMA)
    file_dfs = []
    while num_dirs := pending_dirs.count():
        dirs_df = pending_dirs.repartition(min(num_dirs, num_partitions), "file_path")
        entries = materialize(
            dirs_df.mapInArrow(partial(_list_folders, uri, ending), _ENTRY_SCHEMA)
        )
        pending_dirs = entries.where("is_folder")
        file_dfs.append(entries.where(~col("is_folder")))
    paths = reduce(DataFrame.union, file_dfs).repartition(num_partitions, "file_path")
    return paths.mapInArrow(
        partial(_read_files, uri), "file_path string, file_bytes binary"
    )


def list_folder_entries(system: FileSystem, folder: str) -> Iterator[str]:
    """Yield a directory's file and subdirectory names, the latter with a trailing slash.

    Local or mounted directories are streamed, so they can have any number of entries. For other
    file systems, Arrow loads the entire listing into memory.
    """
    if isinstance(system, LocalFileSystem):
        entries = (
            (entry.name, entry.is_dir(), entry.is_file())
            for entry in os.scandir(folder)
        )
    else:
        file_infos = system.get_file_info(FileSelector(folder))
        entries = (
            (e.base_name, e.type == FileType.Directory, e.is_file) for e in file_infos
        )
    for name, is_folder, is_file in entries:
        if is_folder or is_file:
            yield f"{name}/" if is_folder else name


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["file_path"].to_pylist())


def _list_folders(
    uri: str, ending: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    paths = (
        folder + name
        for folder in _iter_paths(batches)
        for name in list_folder_entries(fs, f"{root}/{folder}".rstrip("/"))
        if name.endswith(("/", ending))
    )
    while path_batch := list(islice(paths, _PATHS_PER_BATCH)):
        folder_flags = [path.endswith("/") for path in path_batch]
        yield pa.record_batch({"file_path": path_batch, "is_folder": folder_flags})


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    rows, batch_bytes = [], 0
    for path in _iter_paths(batches):
        with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
            rows.append({"file_path": path, "file_bytes": stream.read()})
        batch_bytes += len(path) + len(rows[-1]["file_bytes"])
        if batch_bytes >= _MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
